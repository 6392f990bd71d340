"""Find documents whose word shingle sets meet a Jaccard similarity threshold.

Identical texts are deduplicated first. The remaining texts are assigned to cells, oversized cells
are split into tiles of bounded size, and each tile is joined using an R-tree. The result is exact:
nothing is sampled or capped.

A text shorter than the shingle width counts as one shingle. A null, empty or blank text has no
shingles and never matches, even against an identical text.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tunesift.llm.jaccard.cells import assign_cells, with_prefixes
from tunesift.llm.jaccard.rtree import join_tile
from tunesift.llm.rows import KeyedTexts, named, text_or_empty, unique_column_name
from tunesift.llm.words import shingle_sets
from tunesift.operators.clustering.components import connected_components
from tunesift.operators.joins import lookup_join
from tunesift.storage import Workspace, release_shuffles, stage

# Target block size, in shingles, for splitting oversized cells. Each text adds a fixed overhead.
BLOCK_SHINGLES = 300_000
SHINGLES_PER_TEXT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the shingle ``width`` in words and the inclusive Jaccard ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        is_valid_threshold = (
            isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1
        )
        if self.width < 1 or not is_valid_threshold:
            raise ValueError(
                "expected a positive width and a Fraction above 0, at most 1"
            )


def with_near_duplicate_components(
    df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ID in a document's connected component.

    Rows with duplicate IDs are each matched on their own text. Null IDs are ignored when taking
    the minimum, so ``component_id`` is null only if every ID in the component is null.
    """
    with Workspace(df.sparkSession) as workspace:
        join = _SimilarityJoin(df, similarity, id_column, text_column, workspace)
        components_df = workspace.stage(join.classes())
        matched_df = components_df.join(
            components_df.filter("key != root").select("root").distinct(),
            "root",
            "semi",
        )
        min_ids_df = workspace.stage(
            matched_df.groupBy("root").agg(F.min("id").alias("first"))
        )
        labelled_df = lookup_join(components_df, min_ids_df, ["root"], salt_by="key")
        component_id = coalesce("first", "id").alias("component_id")
        return join.keyed.attach(
            stage(labelled_df.select("key", "n_shingles", component_id))
        )


def remove_near_duplicates(
    df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum-ID document per component, or an arbitrary one if IDs are not unique."""
    with Workspace(df.sparkSession) as workspace:
        join = _SimilarityJoin(df, similarity, id_column, text_column, workspace)
        flag_column = unique_column_name(df, "_duplicate")
        duplicates_df = stage(
            join.classes()
            .filter("key != root")
            .select("key", lit(1).alias(flag_column))
        )
    deduped_df = join.keyed.attach(duplicates_df).filter(col(flag_column).isNull())
    if not join.keyed.unique_ids:
        deduped_df = deduped_df.withColumn(flag_column, join.keyed.key).dropDuplicates(
            [flag_column]
        )
    return deduped_df.drop(flag_column)


def find_similar_pairs(
    df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the documents with a ``text_key`` column.

    Each pair has the keys ``left`` and ``right``, the intersection size ``shared`` and the union
    size ``union``. Output is quadratic in the size of a near-duplicate group, so prefer
    ``with_near_duplicate_components`` for deduplication.
    """
    with Workspace(df.sparkSession) as workspace:
        join = _SimilarityJoin(df, similarity, id_column, text_column, workspace)
        members_df = join.members.withColumns(
            {"root": col("key"), "settled": lit(False)}
        )
        pairs_df = join.links(join.all_tiles(members_df), spanning=False).distinct()
        membership_df = join.membership().select(
            "key", col("original").alias("text_key")
        )
        return stage(pairs_df), join.keyed.attach(stage(membership_df))


class _SimilarityJoin:
    """A similarity self-join and its materialized intermediate results."""

    def __init__(
        self,
        df: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
        workspace: Workspace,
    ) -> None:
        self._similarity = similarity
        self._stage = workspace.stage
        self.keyed = KeyedTexts(df, id_column, text_column)
        text = text_or_empty(text_column)
        self._digests = self._stage(
            df.select(
                self.keyed.key.alias("key"),
                named(id_column).alias("id"),
                unhex(substring(sha2(text, 256), 1, 32)).alias("digest"),
                octet_length(text).alias("bytes"),
            ).dropDuplicates(["key"])
        )
        self._copies = self._stage(self._find_copies())
        texts_df = lookup_join(
            self.keyed.distinct_rows, self._copies, ["key"], salt_by="key"
        )
        canonical_df = texts_df.filter(col("original").isNull()).drop("original")
        total_bytes = self._digests.agg(F.sum("bytes")).first()[0] or 0
        self._sets = self._stage(
            with_prefixes(
                canonical_df, total_bytes, similarity.width, similarity.threshold
            )
        )
        release_shuffles(df.sparkSession)
        self.members = self._stage(assign_cells(self._sets, workspace))

    def _find_copies(self) -> DataFrame:
        """Map the ``key`` of each exact duplicate to its canonical (minimum) key, ``original``."""
        groups_df = self._stage(
            self._digests.groupBy("digest")
            .agg(F.min("key").alias("original"), count("*").alias("rows"))
            .filter("rows > 1")
        )
        matched_df = lookup_join(
            self._digests, groups_df, ["digest"], salt_by="key", how="inner"
        )
        return matched_df.filter("key != original").select("key", "original")

    def membership(self) -> DataFrame:
        """Return each ``key`` with its ``id``, ``n_shingles`` and canonical key, ``original``."""
        df = lookup_join(
            self._digests.select("key", "id"), self._copies, ["key"], salt_by="key"
        )
        df = df.withColumn("original", coalesce("original", "key"))
        sizes_df = self._sets.select(col("key").alias("original"), "n_shingles")
        canonical_key = when(col("n_shingles") > 0, col("original")).otherwise(
            col("key")
        )
        return lookup_join(df, sizes_df, ["original"], salt_by="key").withColumn(
            "original", canonical_key
        )

    def classes(self) -> DataFrame:
        """Return the membership rows with each connected component's minimum key as ``root``."""
        roots_df = self._roots().withColumnRenamed("key", "original")
        joined_df = lookup_join(
            self.membership(), roots_df, ["original"], salt_by="key"
        )
        return joined_df.withColumn("root", coalesce("root", "original"))

    def _roots(self) -> DataFrame:
        """Map each matched canonical ``key`` to the minimum key in its component, ``root``.

        A first pass over overlapping blocks connects most of an oversized cell at linear cost.
        Only texts outside the cell's largest component are then compared with all the others.
        """
        counts_df = self._stage(
            self.members.groupBy("cell").agg(_blocks(lit(True)).alias("blocks"))
        )
        members_df = lookup_join(self.members, counts_df, ["cell"], salt_by="key")
        block_ids = [pmod(xxhash64("key", lit(seed)), "blocks") for seed in range(2)]
        tiles_df = members_df.withColumn(
            "low", explode(array_distinct(array(*block_ids)))
        ).withColumns({"high": col("low"), "block": col("low"), "root": col("key")})
        edges_df = self._stage(self.links(tiles_df, spanning=True))
        roots_df = self._components(edges_df)

        oversized_df = lookup_join(
            members_df.filter("blocks > 1"), roots_df, ["key"], salt_by="cell"
        )
        oversized_df = self._stage(
            oversized_df.withColumn("root", coalesce("root", "key"))
        )
        if oversized_df.isEmpty():
            return roots_df
        sizes_df = oversized_df.groupBy("cell", "root").count()
        largest_df = sizes_df.groupBy("cell").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        largest_df = self._stage(
            largest_df.select("cell", col("largest.root").alias("largest"))
        )
        joined_df = lookup_join(oversized_df, largest_df, ["cell"], salt_by="key")
        tiles_df = self.all_tiles(
            joined_df.withColumn("settled", col("root") == col("largest"))
        )
        new_edges_df = self._stage(self.links(tiles_df, spanning=True))
        return (
            roots_df
            if new_edges_df.isEmpty()
            else self._components(edges_df.union(new_edges_df))
        )

    def all_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles covering each pair in a cell once, unless both members are ``settled``."""
        is_settled = col("settled")
        pending_blocks = col("open")
        total_blocks = pending_blocks + col("shut")
        counts_df = members_df.groupBy("cell").agg(
            _blocks(~is_settled).alias("open"), _blocks(is_settled).alias("shut")
        )
        counts_df = self._stage(counts_df.filter(pending_blocks > 0))
        key_hash = xxhash64("key")
        block = when(is_settled, pending_blocks + pmod(key_hash, "shut")).otherwise(
            pmod(key_hash, "open")
        )
        paired_blocks = sequence(
            lit(0), when(is_settled, pending_blocks).otherwise(total_blocks) - 1
        )
        return (
            lookup_join(members_df, counts_df, ["cell"], salt_by="key", how="inner")
            .withColumn("block", block)
            .withColumn("partner", explode(paired_blocks))
            .withColumns(
                {"low": least("block", "partner"), "high": greatest("block", "partner")}
            )
        )

    def links(self, tiles_df: DataFrame, *, spanning: bool) -> DataFrame:
        """Find similar pairs between each tile's ``low`` and ``high`` blocks.

        If ``spanning`` is true, return only the pairs that merge two components.
        """
        similarity = self._similarity
        names = ["left", "right", "shared", "union"]

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            sets = shingle_sets(tile["text"].combine_chunks(), similarity.width)
            is_indexed = tile["block"].to_numpy() == tile["low"].to_numpy()
            labels = tile["root"].to_numpy() if spanning else None
            pairs = list(join_tile(sets, is_indexed, similarity.threshold, labels))
            columns = np.array(pairs, np.int64).reshape(-1, 4).T
            pair_keys = np.sort(tile["key"].to_numpy()[columns[:2]], axis=0)
            return pa.table([*pair_keys, *columns[2:]], names=names)

        texts_df = self._sets.filter(col("text").isNotNull()).select("key", "text")
        joined_df = tiles_df.select("cell", "low", "high", "block", "root", "key").join(
            texts_df, "key"
        )
        schema = ", ".join(f"`{name}` long" for name in names)
        return joined_df.groupBy("cell", "low", "high").applyInArrow(
            find_tile_pairs, schema
        )

    def _components(self, pairs_df: DataFrame) -> DataFrame:
        edges_df = pairs_df.select(lit(0), "left", "right").toDF(
            "layer", "node", "other"
        )
        return self._stage(
            connected_components(edges_df).select(col("node").alias("key"), "root")
        )


def _blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the cell members that satisfy ``condition``."""
    cost = when(condition, col("n_shingles") + SHINGLES_PER_TEXT).otherwise(0)
    return ceil(F.sum(cost) / BLOCK_SHINGLES)
