"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

1. Documents with identical shingle bags collapse into one *node*, so all copies share one signature.
2. Nodes with the same band hash share a bucket. Each is verified only against the bucket's first node (the
   pivot), which connects a group of close copies of any size in linear time.
3. Buckets that still contain multiple clusters may have undiscovered edges. Nodes with too many unique
   shingles to match any other node are pruned, which empties buckets caused by boilerplate. The rest are
   compared in tiles of bounded size, skipping connected pairs and emitting only spanning edges.

No candidate match is lost, and the full set of pairs in a bucket is never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from turnledger.llm.arrays import chunk_batches, to_list_array
from turnledger.llm.corpus import ROW_KEY, resample, row_key, encode_utf8
from turnledger.llm.probminhash import (
    TOLERANCE,
    compute_band_hashes,
    probability_jaccard,
    build_shingle_bags,
    find_spanning_edges,
    compute_shingle_weights,
)
from turnledger.llm.tables import Materializer, lookup_join, scratch, stored
from turnledger.operators.graphs import connected_components
from turnledger.operators.joins import join_group_totals

# Each side of a tile holds about this many bytes of shingle bags, and at most about 512 bags.
TILE_BYTES = 2**21
_CHUNK_BYTES = 2**18
_REPRESENTATIVE_ORDER_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, row_digest, row)"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's ``class_id`` (the minimum ID in its cluster), ``class_size`` and ``kept`` flag.

    Two documents share an edge if the probability Jaccard similarity of their shingles is at least
    ``threshold``, ignoring case and punctuation. Clusters are the connected components. The default bands
    miss about 6 in 100,000 pairs at similarity 0.8, and practically none at 0.9.

    Texts without words match only exact duplicates, with null treated as empty. Long texts are not truncated.
    Duplicate rows are reduced to one. Null IDs sort last, so a cluster has a null ID only if all its rows do.
    Empty input returns no rows.
    """
    with scratch(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(docs, shingle_words, bands, band_size))
        representatives = sketches.groupBy("content").agg(
            expr(f"min({_REPRESENTATIVE_ORDER_SQL}) AS first"),
            first("bands").alias("bands"),
            count("*").alias("copies"),
        )
        nodes = materialize(representatives.withColumn("node", col("first.row")))
        members = materialize(_find_candidate_buckets(nodes))
        candidates = materialize(
            nodes.join(members, "node", "semi").select(
                "node", "first.doc_id", "first.row_digest"
            )
        )
        bags = materialize(_build_candidate_bags(docs, candidates, shingle_words))

        roots = connected_components(_find_pivot_edges(members, bags, threshold))
        unresolved = materialize(_find_unresolved_nodes(members, roots, materialize))
        if not unresolved.isEmpty():
            tile_candidates = materialize(
                _prune_low_overlap_nodes(unresolved, bags, threshold)
            )
            tile_edges = materialize(
                _find_edges_by_tile(tile_candidates, bags, threshold, tile_bytes)
            )
            if not tile_edges.isEmpty():
                roots = connected_components(
                    tile_edges.union(roots.select("node", "root"))
                )
        return stored(_assign_clusters(sketches, nodes, roots, materialize))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, preserving all columns."""
    return resample(docs, cluster_near_duplicates(docs, **settings), col("kept"))


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _CHUNK_BYTES):
            bags = build_shingle_bags(batch["text"], shingle_words)
            digests = pa.array(map(xxhash.xxh3_128_digest, bags), pa.binary())
            band_hashes = to_list_array(
                compute_band_hashes(bags, bands, band_size).view(np.int64).ravel(),
                bands * np.arange(len(bags) + 1),
            )
            yield batch.drop_columns("text").append_column(
                "content", digests
            ).append_column("bands", band_hashes)

    texts = docs.select(*row_key(docs), encode_utf8())
    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_digest long, content binary, bands array<long>",
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, with the bucket's ``size`` and minimum node (``pivot``)."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return join_group_totals(members, buckets.filter("size > 1"), ["bucket"])


def _build_candidate_bags(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle bags for candidates only, since storing every document's bag would exceed the corpus size."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            bags = [
                bag.tobytes()
                for bag in build_shingle_bags(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "bag": bags,
                    "bag_bytes": [len(bag) for bag in bags],
                }
            )

    texts = lookup_join(
        docs.select(*row_key(docs), encode_utf8()), candidates, ROW_KEY, "inner"
    ).select("node", "text")
    return texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, bag binary, bag_bytes long"
    )


def _unpack_bags(bags: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(bag.as_buffer(), np.uint64) for bag in bags]


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = map(
                probability_jaccard,
                _unpack_bags(batch["ours"]),
                _unpack_bags(batch["theirs"]),
            )
            yield batch.select(["source", "target"]).filter(
                np.fromiter(similarities, float) >= threshold - TOLERANCE
            )

    pairs = (
        members.filter("node != pivot")
        .selectExpr("node AS source", "pivot AS target")
        .distinct()
    )
    pairs = pairs.join(bags.selectExpr("node AS source", "bag AS ours"), "source")
    pairs = pairs.join(bags.selectExpr("node AS target", "bag AS theirs"), "target")
    return pairs.mapInArrow(verify_pairs, "source long, target long")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the non-pivot nodes of buckets where they span multiple clusters, with each bucket's ``host``.

    The host is the cluster with the most nodes in the bucket. Grouping buckets by host means a set of
    near-duplicates is compared once instead of once per band.
    """
    non_pivots = materialize(
        _with_root(
            members.filter("size > 2 AND node != pivot").select("bucket", "node"), roots
        )
    )
    cluster_counts = non_pivots.groupBy("bucket", "root").count()
    hosts = cluster_counts.groupBy("bucket").agg(
        expr("max_by(root, struct(count, -root)) AS host"), count("*").alias("n")
    )
    return (
        join_group_totals(non_pivots, hosts.filter("n > 1"), ["bucket"])
        .select("host", "node", "root")
        .distinct()
    )


def _prune_low_overlap_nodes(
    unresolved: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop nodes that share less than ``threshold`` of their shingle weight with all other nodes combined."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, column="bag"):
            bag_indices, shingles, weights = compute_shingle_weights(
                _unpack_bags(batch["bag"])
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(bag_indices),
                    "shingle": shingles.view("i8"),
                    "share": weights,
                }
            )

    shingles = bags.join(unresolved, "node", "semi").mapInArrow(
        explode_shingles, "node long, shingle long, share double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        *map(expr, ["count(*) n", "min(node) node", "min(share) share"])
    )
    unshared_weights = (
        shingle_stats.filter("n = 1").groupBy("node").agg(F.sum("share").alias("share"))
    )
    low_overlap_nodes = unshared_weights.filter(
        col("share") > 1 - threshold + TOLERANCE
    )
    return unresolved.join(low_overlap_nodes, "node", "anti").join(
        bags.select("node", "bag_bytes"), "node"
    )


def _find_edges_by_tile(
    candidates: DataFrame, bags: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Find similarity edges within each ``host`` group using blockwise comparisons.

    Nodes outside the host cluster (guests) are compared with each other and with the host's nodes. Guest
    blocks are numbered from 0 and host blocks are negative. A tile pairs a guest block (``upper``) with a
    block of equal or lower number (``lower``).
    """
    effective_bytes = greatest("bag_bytes", lit(tile_bytes // 512))
    is_guest = col("root") != col("host")
    sides = {"guest_blocks": is_guest, "host_blocks": ~is_guest}
    block_counts = [
        ceil(F.sum(when(side, effective_bytes).otherwise(0)) / tile_bytes).alias(name)
        for name, side in sides.items()
    ]
    groups = (
        candidates.groupBy("host")
        .agg(*block_counts, (F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    block = when(is_guest, pmod(xxhash64("node"), "guest_blocks"))
    with_blocks = join_group_totals(candidates, groups, ["host"]).withColumn(
        "block", block.otherwise(-1 - pmod(xxhash64("node"), "host_blocks"))
    )
    paired_blocks = sequence(
        when(is_guest, -col("host_blocks")).otherwise(0), col("guest_blocks") - 1
    )
    tiled = with_blocks.join(bags.select("node", "bag"), "node").withColumn(
        "partner", explode(paired_blocks)
    )
    tile_key_exprs = [
        "greatest(block, partner) AS upper",
        "least(block, partner) AS lower",
    ]
    tiled = tiled.selectExpr("host", *tile_key_exprs, "block", "root", "bag")

    def find_tile_edges(key: tuple, tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(tile["block"].to_numpy() == block.as_py()) for block in key[1:]
        )
        edges = []
        if len(left) and len(right):
            cluster_ids = np.concatenate(
                [left["root"].to_numpy(), right["root"].to_numpy()]
            )
            edges = list(
                find_spanning_edges(
                    _unpack_bags(left["bag"]),
                    _unpack_bags(right["bag"]),
                    cluster_ids,
                    threshold,
                )
            )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    return tiled.groupBy("host", "upper", "lower").applyInArrow(
        find_tile_edges, "source long, target long"
    )


def _assign_clusters(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame, materialize: Materializer
) -> DataFrame:
    labeled_nodes = _with_root(nodes.drop("bands"), roots)
    clusters = labeled_nodes.groupBy("root").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    duplicates = join_group_totals(
        labeled_nodes, clusters.filter("class_size > 1"), ["root"]
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "content", "head.doc_id AS head_id", "head.row AS head_row", "class_size"
        )
    )
    return lookup_join(sketches.drop("bands"), duplicates, ["content"]).selectExpr(
        *ROW_KEY,
        "nvl2(head_row, head_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
        "nvl(row = head_row, true) AS kept",
    )
