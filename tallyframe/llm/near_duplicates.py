"""Near-duplicate clustering with a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first. In each of several independent trees, a node samples
MinHash tokens at random and partitions its documents into one child per token value, so two
documents collide with probability equal to their similarity. Small nodes are compared pairwise,
first by sketch and then on the full sets. Each forest level costs one aggregation and one join.

A large cluster of near-duplicates never splits into small nodes. A short first pass therefore links
such clusters block by block, and the forest only compares documents that are not yet connected.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import iter_row_blocks, lengths_to_offsets
from tallyframe.llm.components import connected_components
from tallyframe.llm.frames import annotate, aggregate_for_skew_join, stage
from tallyframe.llm.shingles import (
    SIGNATURES_SCHEMA,
    TOKEN_BYTES,
    TOKENS,
    candidate_cells,
    verify_links,
    sign,
)
from tallyframe.operators.dedup import keep_first
from tallyframe.sources.folders import ScratchFolder
from tallyframe.sources.workspace import create_scratch_folder

FIRST_PASS_TREES = 3
# The forest's first level splits on two tokens at once. In a large corpus most single shingles
# recur by chance, so splitting on one would fill the nodes with unrelated documents.
TOP_TOKENS = 2
TILE_PAIRS = 1 << 21


class NearDuplicateConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    `recall` is the probability of finding a pair that is exactly at the `threshold` and stays in
    large nodes for all `max_depth` levels. Most pairs start in a small node, where only the sketch
    filter can miss them (one in a million). Nodes of up to `leaf_size` documents count as small,
    and about `cell_shingles` shingles are compared at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_depth: int = 20
    leaf_size: int = 768
    cell_shingles: int = 1_000_000

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def fan_out(self) -> float:
        """The mean tokens per node, such that a pair at the threshold shares one child on average."""
        return 1 / self.threshold

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        extra_token_prob, min_tokens = math.modf(self.fan_out)
        hit_prob = 1.0
        for _ in range(self.max_depth - 1):
            miss_prob = 1 - self.threshold * hit_prob
            hit_prob = 1 - miss_prob**min_tokens * (
                1 - extra_token_prob + extra_token_prob * miss_prob
            )
        miss_prob = 1 - self.threshold**TOP_TOKENS * hit_prob
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )


def find_duplicate_clusters(
    documents: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, or its whole word
    sequence if that is shorter. Text is split on ASCII whitespace, with A-Z lowercased. Documents
    are linked if the Jaccard similarity of their full sets is at least the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.

    Null and blank texts have an empty set and are never linked. Rows with a null id are never
    linked and always kept. Rows with the same id share a cluster. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with create_scratch_folder(documents.sparkSession) as scratch:
        shingle_counts, sets, duplicate_links = _deduplicate_shingle_sets(
            texts, search, scratch
        )

        first_pass_cells = _build_candidate_cells(
            _first_pass_tiles(sets, search), sets, search, best_only=True
        )
        links = _build_verified_links(stage(first_pass_cells, scratch), texts, search)
        components = connected_components(duplicate_links.unionByName(links), scratch)

        tiles = _build_leaf_tiles(
            _build_forest_leaves(sets, components, search, scratch), search
        )
        forest_cells = _build_candidate_cells(tiles, sets, search, best_only=False)
        links = _build_verified_links(stage(forest_cells, scratch), texts, search)
        components = connected_components(components.unionByName(links), scratch)
        clusters = stage(_with_component_id(shingle_counts, components))
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `find_duplicate_clusters` keeps, with all of their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    clusters = find_duplicate_clusters(documents, search).dropna(subset="doc_id")
    counts = clusters.filter("kept").groupBy("doc_id").count()
    repeated_ids = stage(counts.filter("count > 1").select("doc_id"))
    dropped_ids = clusters.filter(~F.col("kept")).select("doc_id")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select(F.col("doc_id").alias("listed"))
        return documents.join(ids, documents["doc_id"] == ids["listed"], how)

    deduplicated = filter_by_ids(repeated_ids, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_ids(dropped_ids.union(repeated_ids), "left_anti").union(
        deduplicated
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, search: NearDuplicateConfig, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle counts, one signature row per distinct set, and duplicate links.

    The duplicates' signatures are deleted as soon as these three DataFrames are written.
    """
    with create_scratch_folder(texts.sparkSession) as signature_scratch:
        signatures = annotate(
            texts, ["text"], SIGNATURES_SCHEMA, partial(sign, search.shingle_words)
        )
        signatures = stage(signatures.drop("text"), signature_scratch)
        linkable = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        shingle_counts = stage(signatures.select("doc_id", "n_shingles"), scratch)
        sets = stage(keep_first(linkable, ["fingerprint"], ["doc_id"]), scratch)
        return shingle_counts, sets, stage(_copies(linkable, sets), scratch)


def _copies(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Link each duplicate to the document with the smallest id and the same shingle set."""
    members = signatures.select("fingerprint", F.col("doc_id").alias("child"))
    representatives = sets.select("fingerprint", F.col("doc_id").alias("parent"))
    return (
        members.join(representatives, "fingerprint")
        .filter("parent < child")
        .drop("fingerprint")
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        components.withColumnRenamed("child", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _child(path: Column, position: Column) -> Column:
    """Return the child node id: a hash of `path` and the document's token at `position`."""
    token = F.substring(
        "signature", (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES
    )
    return F.xxhash64(path, token)


def _top_nodes(trees: range, n_tokens: int) -> Column:
    """Return a document's node in each tree after splitting on the first `n_tokens` tokens."""

    def build_node_id(tree: int) -> Column:
        positions = range(tree * n_tokens, (tree + 1) * n_tokens)
        return reduce(
            _child, (F.lit(position % TOKENS) for position in positions), F.lit(tree)
        )

    return F.array(*map(build_node_id, trees))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), n_blocks)


def _first_pass_tiles(sets: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Hash-partition the top nodes of a few trees into blocks, which overlap across trees."""
    members = sets.select(
        "doc_id", F.explode(_top_nodes(range(FIRST_PASS_TREES), 1)).alias("node")
    )
    shared_nodes = aggregate_for_skew_join(
        members, "node", F.count("*").alias("size")
    ).filter("size > 1")
    tile = F.xxhash64("node", _block_id(F.ceil(F.col("size") / search.leaf_size)))
    return members.join(shared_nodes, "node").select(
        "doc_id", tile.alias("tile"), F.col("doc_id").alias("side")
    )


def _build_forest_leaves(
    sets: DataFrame,
    components: DataFrame,
    search: NearDuplicateConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Build the forest level by level and return the members of its leaf nodes.

    Single-component nodes cannot yield new links and are pruned. If one component covers most of a
    node and has more than `leaf_size` members there, they are counted as `settled`, and only the
    remaining members (`others`) determine whether the node is split.
    """
    trees = range(FIRST_PASS_TREES, FIRST_PASS_TREES + search.trees)
    top_nodes = _top_nodes(trees, TOP_TOKENS)
    members = _with_component_id(
        sets.select("doc_id", top_nodes.alias("nodes")), components
    )
    members = members.select("doc_id", "component_id", F.explode("nodes").alias("node"))
    signatures = sets.select("doc_id", "signature")
    leaves = []
    for depth in range(1, search.max_depth + 1):
        level_members = stage(
            members.join(_find_multi_component_nodes(members, search), "node"), scratch
        )
        should_split = (F.col("others") > search.leaf_size) & F.lit(
            depth < search.max_depth
        )
        leaves.append(level_members.filter(~should_split))
        if level_members.filter(should_split).count() == 0:
            break
        members_to_split = level_members.filter(should_split)
        signatures = stage(
            signatures.join(members_to_split, "doc_id", "left_semi"), scratch
        )
        members = _split_nodes(members_to_split, signatures, search)
    return reduce(DataFrame.unionByName, leaves)


def _find_multi_component_nodes(
    members: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the nodes that contain more than one component."""
    has_dominant = F.col("largest") > F.greatest(
        F.col("size") / 2, F.lit(search.leaf_size)
    )
    dominant_size = F.when(has_dominant, F.col("largest")).otherwise(0)
    nodes = aggregate_for_skew_join(
        members.groupBy("node", "component_id").count(),
        "node",
        F.sum("count").alias("size"),
        F.max("count").alias("largest"),
        F.max_by("component_id", "count").alias("largest_id"),
    )
    return nodes.filter("size > largest").select(
        "node",
        dominant_size.alias("settled"),
        F.when(has_dominant, F.col("largest_id")).alias("settled_id"),
        (F.col("size") - dominant_size).alias("others"),
    )


def _split_nodes(
    members: DataFrame, signatures: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Assign members to child nodes. A node's hash determines which tokens it splits on."""
    uniform_sample = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    split_indices = F.sequence(F.lit(1), F.floor(search.fan_out + uniform_sample))
    path = F.xxhash64("node", "pick")
    return (
        members.join(signatures, "doc_id")
        .withColumn("pick", F.explode(split_indices))
        .select(
            "doc_id",
            "component_id",
            _child(path, F.pmod(path, F.lit(TOKENS))).alias("node"),
        )
    )


def _build_leaf_tiles(leaves: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Split each leaf into tiles (pairs of size-bounded blocks); a small node is a single tile.

    Members of the dominant (`settled`) component are compared with the others but not each other.
    A node that is still large at the depth limit is compared in full this way, so no pair is lost.
    """
    n_other_blocks = F.ceil(F.col("others") / search.leaf_size)
    n_dominant_blocks = F.ceil(F.col("settled") / search.leaf_size)
    is_dominant = F.col("component_id") == F.col("settled_id")
    block = F.when(
        is_dominant, n_other_blocks + _block_id(n_dominant_blocks)
    ).otherwise(_block_id(n_other_blocks))
    n_partners = F.when(is_dominant, n_other_blocks).otherwise(
        n_other_blocks + n_dominant_blocks
    )
    partner = F.col("partner")
    return leaves.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        "doc_id",
        F.xxhash64("node", F.least(block, partner), F.greatest(block, partner)).alias(
            "tile"
        ),
        F.when(block == partner, F.col("component_id")).otherwise(block).alias("side"),
    )


def _build_candidate_cells(
    tiles: DataFrame, sets: DataFrame, search: NearDuplicateConfig, best_only: bool
) -> DataFrame:
    """Return (`cell`, `doc_id`) for members with similar sketches, deduplicated across trees."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_lists = batch["members"]
            for block in iter_row_blocks(
                lengths_to_offsets(member_lists.value_lengths().to_numpy() ** 2),
                TILE_PAIRS,
            ):
                candidates = candidate_cells(
                    member_lists[block], search.ratio, search.cell_shingles, best_only
                )
                yield pa.record_batch({"ids": candidates})

    member = F.struct("side", "doc_id", "n_shingles", "sketch")
    return (
        tiles.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .mapInArrow(filter_by_sketch, "ids array<long>")
        .distinct()
        .select(F.xxhash64("ids").alias("cell"), "ids")
        .select("cell", F.explode("ids").alias("doc_id"))
    )


def _build_verified_links(
    cells: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return spanning links within each cell, verified against the full shingle sets.

    The narrow cell rows are the build side of a shuffle hash join, so the texts stream through
    without a sort or a spill.
    """

    def verify_cell(cell: pa.Table) -> pa.Table:
        return verify_links(search.shingle_words, search.ratio, cell)

    cells_with_text = cells.hint("shuffle_hash").join(texts, "doc_id").distinct()
    return cells_with_text.groupBy("cell").applyInArrow(
        verify_cell, "child long, parent long"
    )
