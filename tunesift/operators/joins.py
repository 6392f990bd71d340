"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunesift.storage import stage

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 500_000
MAX_BROADCAST_HOT_KEYS = 2_000_000


def fits_in_bytes(table: DataFrame, max_bytes: int) -> bool:
    """Scan a table of scalars and numeric arrays to check whether it fits in ``max_bytes``."""
    size_exprs = ["16L"]
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"16 + coalesce(octet_length(`{name}`), 0)")
        elif data_type.startswith("array"):
            size_exprs.append(f"24 + 8 * coalesce(array_size(`{name}`), 0)")
        else:
            size_exprs.append("8")
    return (
        table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= max_bytes


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    *,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join ``df`` to a lookup ``table`` that has one or a few rows per join key.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled, and hot keys are salted by the ``salt_by`` column, with the number of salts
    proportional to the key's row count. Both inputs may be read twice, so materialize any that is
    expensive to compute.
    """
    join_keys = list(join_keys)
    if fits_in_bytes(table, BROADCAST_BYTES):
        return df.join(broadcast(table), join_keys, how)
    hot_keys_df = _find_hot_keys(df, join_keys)
    if not (n_hot_keys := hot_keys_df.count()):
        return df.join(table.hint("merge"), join_keys, how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        salt_counts_df = (
            broadcast(hot_keys_df)
            if n_hot_keys <= MAX_BROADCAST_HOT_KEYS
            else hot_keys_df
        )
        hashed_df = input_df.withColumn("_key_hash", xxhash64(*join_keys))
        return (
            hashed_df.join(salt_counts_df, "_key_hash", "left")
            .fillna(1, "_salts")
            .drop("_key_hash")
        )

    n_salts = col("_salts")
    salted_df = with_salt_count(df).withColumn("_salts", pmod(F.hash(salt_by), n_salts))
    salted_lookup_df = with_salt_count(table).withColumn(
        "_salts", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, "_salts"], how
    ).drop("_salts")


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hash and salt count of each key, including null, with too many rows for a task."""
    n_salts = ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    salt_counts_df = df.groupBy(xxhash64(*join_keys).alias("_key_hash")).agg(n_salts)
    return stage(salt_counts_df.filter(col("_salts") > 1))
