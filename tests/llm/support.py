"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunesift.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "X",
    "a\u00a0b\u2028c",
    "É é\x00\x1c 😀",
    "one\x0btwo\x0c\r\n",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(
        3, "doc_id"
    )


def random_prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near duplicate of ``text`` with ``n_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 words on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries, indexed by the unique column ``key``."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def stored(data_dir: str, table_name: str, columns: Sequence[str]) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator internals, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


CLASHING_COLUMNS = (
    "key",
    "_key",
    "_row",
    "row",
    "part",
    "range",
    "start",
    "root",
    "_0",
    "a.b c",
)
