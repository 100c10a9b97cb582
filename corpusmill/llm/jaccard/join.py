"""Cluster near-duplicate documents without materializing every pair in a large cluster.

Identical shingle sets are deduplicated before the join. Each basic-prefix shingle is assigned a
*hub*: the set with the highest ``commonness`` among those with that shingle in their basic prefix.
Sets that share a hub form a *candidate group*, so every matching pair shares a group while each
set belongs to only a few. Groups are split into blocks that fit in a task. The first pass searches
within blocks, which connects a dense cluster in linear time. The second pass searches block pairs
for matches between components that are still disconnected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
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
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from corpusmill.llm.batches import arrow_schema, temp_column_name
from corpusmill.llm.jaccard.components import connected_components
from corpusmill.llm.jaccard.prefixes import (
    PREFIXED_SETS_SCHEMA,
    Tile,
    build_prefixed_sets,
)
from corpusmill.llm.jaccard.shingles import (
    bucket_count,
    assign_buckets,
    describe_sets,
    pack,
    rank_shared_shingles,
    unpack,
)
from corpusmill.operators.joins import aggregate_for_skew_join
from corpusmill.storage.workspace import ScratchSpace, scratch_space


@dataclass(frozen=True)
class JaccardJoin:
    """Match criteria and tuning options for the Jaccard similarity join.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than
    ``width`` words is one shingle. A null text or one with no words has no shingles or matches.

    The other fields only affect performance: ``max_matches`` caps the overlap an extended prefix
    can require, and ``block_sets`` and ``block_shingles`` are approximate limits on block size.
    """

    width: int = 5
    threshold: float = 0.75
    max_matches: int = 32
    block_sets: int = 512
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        sizes = self.width, self.max_matches, self.block_sets, self.block_shingles
        if min(sizes) < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component, including its own, and
    ``group_size`` is the component's row count. ``text_hash`` distinguishes rows that share an ID.
    ``is_first`` flags each group's representative, including rows with the same ID and text.

    Each row is matched on its own text, even if its ID is duplicated or null. A group with only
    null IDs has a null ``component_id``. Other columns are ignored; empty input gives empty output.
    """
    with scratch_space(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, config, scratch)
        distinct_sets = scratch.stage(_with_roots(search.classes, search.components()))
        groups = aggregate_for_skew_join(
            distinct_sets,
            ["root"],
            F.min("first_id").alias("component_id"),
            F.sum("n_rows").alias("group_size"),
            _first_node("first_id").alias("first_node"),
        )
        groups_by_set = distinct_sets.select("set_id", "root").join(groups, "root")
        is_empty = col("size") == 0
        component_id = when(is_empty, col("doc_id")).otherwise(col("component_id"))
        return scratch.keep(
            search.rows.join(groups_by_set, "set_id").select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                when(is_empty, 1).otherwise(col("group_size")).alias("group_size"),
                (is_empty | (col("node") == col("first_node"))).alias("is_first"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the minimum ID in each group from :func:`find_near_duplicate_groups`.

    Retained rows are unchanged. Rows with the same ID and text are deduplicated; otherwise,
    documents with no words are always kept.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    duplicate_col = temp_column_name()
    # Using the same key and type for the window and the join shuffles the texts only once.
    key_type = "struct<doc_id:bigint,text_hash:bigint>"
    keyed = docs.withColumn(key_col, struct("doc_id", xxhash64("text")).cast(key_type))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(lit(0)))
    deduplicated = keyed.withColumn(row_number_col, row_number).filter(
        col(row_number_col) == 1
    )
    duplicates = find_near_duplicate_groups(docs, config).filter(~col("is_first"))
    duplicate_keys = duplicates.select(
        struct("doc_id", "text_hash").cast(key_type).alias(key_col)
    ).distinct()
    flagged = deduplicated.join(
        duplicate_keys.withColumn(duplicate_col, lit(True)), key_col, "left"
    )
    return flagged.filter(isnull(duplicate_col)).drop(
        key_col, row_number_col, duplicate_col
    )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    The pairs have ``set_a``, ``set_b`` and ``jaccard``. The mapping has ``doc_id`` and ``set``,
    which is the ID of the set's first document if that ID is unique and non-null. The number of
    pairs can be quadratic, so prefer :func:`find_near_duplicate_groups` if only groups are needed.
    """
    schema = "node long, other long, jaccard double"
    pa_schema = arrow_schema(schema)
    threshold = config.exact_threshold

    def find_tile_pairs(sets: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(Tile(sets, threshold).links()), pa_schema)

    with scratch_space(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, config, scratch)
        members = search.members.withColumns(
            {"root": col("node"), "in_core": lit(False)}
        )
        pairs = (
            search.block_pairs(members).applyInArrow(find_tile_pairs, schema).distinct()
        )
        set_labels = search.classes.select("set_id", col("node").alias("set"))
        membership = search.rows.join(set_labels, "set_id").select("doc_id", "set")
        return scratch.keep(pairs.toDF("set_a", "set_b", "jaccard")), scratch.keep(
            membership
        )


class _SimilaritySearch:
    """Staged intermediate tables for one similarity join.

    ``rows`` has metadata per input row and ``classes`` per distinct shingle set. ``sets`` holds
    the sets that could have a match, and ``members`` maps them to their candidate groups.
    """

    def __init__(self, docs: DataFrame, config: JaccardJoin, scratch: ScratchSpace):
        self._join, self._scratch = config, scratch
        texts = _assign_node_ids(docs, scratch)
        self.rows = scratch.stage(describe_sets(texts, config.width))
        self.classes = scratch.stage(
            self.rows.groupBy("set_id", "size").agg(
                _first_node("doc_id").alias("node"),
                F.min("doc_id").alias("first_id"),
                count("*").alias("n_rows"),
            )
        )
        self.sets = scratch.stage(self._prefixed_sets(texts.select("node", "text")))
        self.members = scratch.stage(self._circle_members())

    def _prefixed_sets(self, texts: DataFrame) -> DataFrame:
        config = self._join
        pa_schema = arrow_schema(PREFIXED_SETS_SCHEMA)
        n_buckets = bucket_count(self.rows)

        def partition_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                sizes = batch["size"].to_numpy()
                buckets = assign_buckets(nodes, n_buckets)
                yield pa.record_batch(pack(buckets, nodes=nodes, sizes=sizes))

        def build_bucket_sets(size_blocks: pa.Table, rank_blocks: pa.Table) -> pa.Table:
            sizes = dict(
                zip(
                    *(unpack(size_blocks, name).tolist() for name in ("nodes", "sizes"))
                )
            )
            nodes = unpack(rank_blocks, "nodes")
            ranks = unpack(rank_blocks, "ranks")
            sets = build_prefixed_sets(
                sizes, nodes, ranks, config.exact_threshold, config.max_matches
            )
            return pa.Table.from_pylist(list(sets), pa_schema)

        ranked = rank_shared_shingles(
            texts, self.rows, config.width, n_buckets, self._scratch
        )
        set_sizes = self.classes.select("node", "size").mapInArrow(
            partition_sizes, "bucket int, nodes binary, sizes binary"
        )
        cogrouped = set_sizes.groupBy("bucket").cogroup(ranked.groupBy("bucket"))
        return cogrouped.applyInArrow(build_bucket_sets, PREFIXED_SETS_SCHEMA)

    def _circle_members(self) -> DataFrame:
        """Return (``hub``, ``node``, ``load``) rows; ``load`` is the set's fraction of a block."""
        config = self._join
        load = greatest(col("size") / config.block_shingles, lit(1 / config.block_sets))
        postings = self.sets.select(
            "node",
            "commonness",
            load.cast("decimal(18,9)").alias("load"),
            explode("basic_prefix").alias("rank"),
        )
        hubs = aggregate_for_skew_join(
            postings,
            ["rank"],
            F.max(struct("commonness", "node"))["node"].alias("hub"),
            count("*").alias("n_sets"),
        )
        members = postings.join(hubs.filter("n_sets > 1"), "rank")
        return members.select("hub", "node", "load").distinct()

    def components(self) -> DataFrame:
        """Return the component ``root`` of every ``node`` connected to a smaller node."""
        scratch = self._scratch
        block_counts = self.members.groupBy("hub").agg(
            _block_count(col("load")).alias("n_blocks")
        )
        large_groups = scratch.stage(block_counts.filter("n_blocks > 1"))
        roots = connected_components(
            self._merge(self._single_blocks(large_groups)), scratch
        )
        if large_groups.isEmpty():
            return roots

        members = scratch.stage(
            _with_roots(self.members.join(large_groups, "hub", "left_semi"), roots)
        )
        component_loads = members.groupBy("hub", "root").agg(
            F.sum("load").alias("load")
        )
        largest_components = aggregate_for_skew_join(
            component_loads, ["hub"], F.max(struct("load", "root")).alias("core")
        )
        in_core = col("root") == col("core.root")
        members = scratch.stage(
            members.join(largest_components, "hub").withColumn("in_core", in_core)
        )
        new_edges = scratch.stage(self._merge(self.block_pairs(members)))
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges), scratch)
        )

    def _single_blocks(self, large_groups: DataFrame) -> GroupedData:
        """Split candidate groups into overlapping blocks so components can merge across blocks.

        The hub is replicated to every block of its group; other members are hashed to up to two.
        """
        n_blocks = coalesce("n_blocks", lit(1))
        hashed_blocks = array_distinct(
            array(*(_random_block(n_blocks, salt) for salt in range(2)))
        )
        all_blocks = sequence(lit(0), n_blocks - 1)
        member_blocks = when(col("node") == col("hub"), all_blocks).otherwise(
            hashed_blocks
        )
        assignments = transform(
            member_blocks, lambda block: _tile_assignment(block, block)
        )
        members = self.members.join(large_groups, "hub", "left").withColumn(
            "root", col("node")
        )
        return self._tiles(members, assignments)

    def block_pairs(self, members: DataFrame) -> GroupedData:
        """Build tiles covering every pair in a candidate group, unless both are ``in_core``."""
        in_core = col("in_core")
        n_outer = col("n_outer")
        n_core = col("n_core")
        block_counts = aggregate_for_skew_join(
            members,
            ["hub"],
            _block_count(when(~in_core, col("load"))).alias("n_outer"),
            _block_count(when(in_core, col("load"))).alias("n_core"),
        )
        block = when(in_core, n_outer + _random_block(n_core)).otherwise(
            _random_block(n_outer)
        )
        n_tiles = when(in_core, n_outer).otherwise(n_outer + n_core)
        assignments = transform(
            sequence(lit(0), n_tiles - 1), lambda other: _tile_assignment(block, other)
        )
        return self._tiles(
            members.join(block_counts.filter(n_outer > 0), "hub"), assignments
        )

    def _tiles(self, members: DataFrame, assignments: Column) -> GroupedData:
        assigned = members.select("hub", "node", "root", assignments.alias("seats"))
        with_sets = assigned.join(self.sets.drop("basic_prefix"), "node")
        return (
            with_sets.select("*", inline("seats"))
            .drop("seats")
            .groupBy("hub", "low", "high")
        )

    def _merge(self, tiles: GroupedData) -> DataFrame:
        threshold = self._join.exact_threshold

        def merge_components(sets: pa.Table) -> pa.Table:
            return Tile(sets, threshold).merged_roots()

        return tiles.applyInArrow(merge_components, "node long, root long")


def _assign_node_ids(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``node``: the document ID, or a hash of ID and text if the ID is null or duplicated."""
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    duplicate_ids = scratch.stage(texts.groupBy("doc_id").count().filter("count > 1"))
    has_valid_id = col("doc_id").isNotNull()
    if not duplicate_ids.isEmpty():
        texts = texts.join(duplicate_ids, "doc_id", "left")
        has_valid_id &= col("count").isNull()
    node = when(has_valid_id, col("doc_id")).otherwise(
        xxhash64("doc_id", "text", lit("node"))
    )
    return texts.select(
        "doc_id", "text", node.alias("node"), xxhash64("text").alias("text_hash")
    )


def _first_node(id_col: str) -> Column:
    """Build an aggregate that selects the node with the minimum document ID, nulls last."""
    return F.min(struct(col(id_col).isNull(), id_col, "node"))["node"]


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _block_count(load: Column) -> Column:
    """Aggregate loads into a block count. Decimal loads make the sum independent of row order."""
    return coalesce(ceil(F.sum(load)).cast("long"), lit(0))


def _random_block(n_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("hub", "node", lit(salt)), n_blocks)


def _tile_assignment(block: Column, other: Column) -> Column:
    """Return the tile key and probe-side flag for a member of ``block`` paired with ``other``."""
    return struct(
        least(block, other).alias("low"),
        greatest(block, other).alias("high"),
        (block > other).alias("probes"),
    )
