"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

1. Documents with identical shingle sets are deduplicated.
2. MinHash LSH assigns the rest to buckets, and each is compared with its bucket's leader. This
   connects a cluster of near-identical documents of any size in linear time.
3. A shared passage or template can fill a bucket with dissimilar documents. Counting how many of
   their shingles occur in any other component rules out most of them, also in linear time.
4. The rest of each bucket is split into tiles of bounded size, such that any two documents that
   could still match share a tile. No edge within a bucket is missed.

Every comparison checks the odd sketches first, and the full shingle sets only if those are close.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staylake.llm.batches import (
    concat_ranges,
    eager_shuffle_cleanup,
    iter_sorted_groups,
)
from staylake.llm.minhash import (
    SimilarityConfig,
    sketch_distance,
    with_shingles,
    with_signatures,
)
from staylake.names import unique_column_name
from staylake.operators.graphs import connected_components
from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir, materialize

# Target documents per block; a tile has two blocks. Long documents are weighted by shingle count.
BLOCK_DOCUMENTS = 256
_SHINGLES_PER_DOCUMENT = 2000


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``documents``.

    Words are split on ASCII whitespace and compared case-insensitively for A-Z; a text shorter than
    one shingle forms a single shingle. ``component_id`` is the smallest id in the connected component,
    and that document is ``kept``. A text without words matches nothing. Neither does a row with a null
    id, which is kept and has no component. Rows with the same id are each reported and share their
    edges. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long").alias("node"), "text")
    with eager_shuffle_cleanup(spark), ScratchDir(spark) as scratch:
        signatures = scratch.keep(with_signatures(texts, similarity).drop("text"))
        unique_docs = scratch.keep(
            signatures.filter(col("node").isNotNull() & (col("n_shingles") > 0))
            .groupBy("fingerprint")
            .agg(F.min(struct("node", "n_shingles", "sketch", "bands")).alias("first"))
            .select("fingerprint", "first.*")
        )
        bucket_pairs = _build_leader_pairs(unique_docs, scratch)
        pairs = scratch.keep(bucket_pairs.select("node", "leader").distinct())
        candidates = scratch.keep(
            _shingle_candidates(texts, unique_docs, pairs, similarity)
        )

        leader_components = connected_components(
            _verify_leader_pairs(pairs, candidates, similarity, scratch)
        )
        labelled = scratch.keep(
            unique_docs.join(leader_components, "node", "left").select(
                "fingerprint",
                "node",
                "n_shingles",
                "sketch",
                coalesce("component", "node").alias("component"),
            )
        )
        members = bucket_pairs.drop("leader").join(labelled.drop("fingerprint"), "node")
        tiles = _assign_tiles(
            _filter_linkable_members(
                members, candidates, similarity, block_documents, scratch
            )
        )
        edges = _links_in_tiles(tiles, candidates, similarity, scratch)
        component_roots = connected_components(edges).toDF("component", "root")

        fingerprint_components = lookup_join(
            labelled, component_roots, ["component"], "left"
        ).select("fingerprint", coalesce("root", "component").alias("component"))
        node = col("node")
        component = when(node.isNotNull(), coalesce("component", node))
        return materialize(
            lookup_join(
                signatures,
                scratch.keep(fingerprint_components),
                ["fingerprint"],
                "left",
            ).select(
                node.alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                node.eqNullSafe(component).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per :func:`group_near_duplicates` group, plus all rows with a null id.

    If several rows share a kept id, the one whose text sorts first is retained.
    """
    groups = group_near_duplicates(documents, similarity).dropna(subset="doc_id")
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    duplicate_ids = materialize(id_stats.filter(~col("kept") | (col("copies") > 1)))
    unique_rows = lookup_join(
        documents, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    shared_ids = duplicate_ids.filter("kept").select("doc_id")
    if shared_ids.isEmpty():
        return unique_rows
    rank_col = unique_column_name(documents, "_nth")
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = lookup_join(documents, shared_ids, ["doc_id"], "left_semi").withColumn(
        rank_col, rank
    )
    return unique_rows.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _build_leader_pairs(unique_docs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``bucket, node, leader`` for each LSH bucket member except the leader (the smallest node)."""
    members = unique_docs.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    leaders = scratch.keep(buckets.filter(col("size") > 1).drop("size"))
    return scratch.keep(
        lookup_join(members, leaders, ["bucket"]).filter(col("node") != col("leader"))
    )


def _shingle_candidates(
    texts: DataFrame,
    unique_docs: DataFrame,
    pairs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``node, sketch, shingles`` for documents that share a bucket; no other shingle sets are stored."""
    nodes = pairs.select(explode(array("node", "leader")).alias("node")).distinct()
    sketches = unique_docs.select("node", "sketch").join(nodes, "node")
    candidate_texts = texts.join(sketches.hint("shuffle_hash"), "node").distinct()
    return with_shingles(candidate_texts, similarity).drop("text")


def _verify_leader_pairs(
    pairs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    def join_pair_values(pair_df: DataFrame, col_name: str) -> DataFrame:
        node_values = lookup_join(
            candidates.select("node", col(col_name).alias("own")), pair_df, ["node"]
        )
        leader_values = candidates.select("node", col_name).toDF("leader", "other")
        return lookup_join(
            node_values, leader_values, ["leader"], distributed_like=pairs
        )

    node_value = col("own")
    leader_value = col("other")
    is_close = sketch_distance(node_value, leader_value) <= similarity.max_distance
    close_pairs = scratch.keep(
        join_pair_values(pairs, "sketch").filter(is_close).select("node", "leader")
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (
            array_intersect(node_value, leader_value),
            node_value,
            leader_value,
        )
    )
    return (
        join_pair_values(close_pairs, "shingles")
        .filter(similarity.reached(*sizes))
        .select("node", "leader")
        .toDF("a", "b")
    )


def _find_unresolved_buckets(members: DataFrame, block_documents: int) -> DataFrame:
    """Return ``bucket, main, inner, outer`` for buckets that may contain more edges.

    The ``inner`` blocks hold the largest set of members that need no pairwise comparison: the ``main``
    component or, if that is null, the distinctive members. The ``outer`` blocks hold the rest.
    """
    weight = ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    components = members.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * col("distinctive").cast("int")).alias("distinctive"),
    )
    main_weight = F.max("weight")
    distinctive_weight = F.sum("distinctive")
    inner_weight = greatest(main_weight, distinctive_weight)
    buckets = components.groupBy("bucket").agg(
        when(
            main_weight >= distinctive_weight,
            F.max(struct("weight", "component"))["component"],
        ).alias("main"),
        ceil(inner_weight / block_documents).alias("inner"),
        ceil((F.sum("weight") - inner_weight) / block_documents).alias("outer"),
    )
    return buckets.filter(col("outer") > 0)


def _assess_linkability(
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``node, linkable, distinctive`` for each materialized ``node, component`` row of ``nodes``.

    An edge between components depends on common shingles, those found in more than one component.
    A document is ``linkable`` if it meets the similarity threshold against just its common shingles.
    It is ``distinctive`` if it misses the threshold against an equally sized document that overlaps
    it in exactly those shingles. Two distinctive documents cannot match: the one with fewer
    non-common shingles would then also match its equally sized counterpart.
    """
    occurrences = lookup_join(candidates, nodes, ["node"]).select(
        *(
            "node",
            "component",
            xxhash64("shingles").alias("set"),
            F.size("shingles").cast("long").alias("size"),
        ),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    common_shingles = scratch.keep(shingle_flags.filter("is_common"))
    flagged = lookup_join(occurrences, common_shingles, ["shingle"], "left")
    shared_counts = flagged.groupBy("node", "set", "size").agg(
        count("is_common").alias("shared")
    )
    shared, size = col("shared"), col("size")
    return shared_counts.groupBy("node").agg(
        bool_or(similarity.reached(shared, size, shared)).alias("linkable"),
        bool_and(~similarity.reached(shared, size, size)).alias("distinctive"),
    )


def _filter_linkable_members(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``members`` that may still gain an edge in their bucket, with its ``main, inner, outer``."""
    unassessed = members.withColumn("distinctive", lit(False))
    unresolved_buckets = scratch.keep(
        _find_unresolved_buckets(unassessed, block_documents)
    )
    is_oversized = col("outer") > 1
    unresolved_members, counts = scratch.keep_measured(
        lookup_join(unassessed, unresolved_buckets, ["bucket"]),
        crowded=count_if(is_oversized),
    )
    if not counts["crowded"]:
        return unresolved_members
    oversized_members = unresolved_members.filter(is_oversized).select(members.columns)
    nodes = scratch.keep(oversized_members.select("node", "component").distinct())
    linkability = scratch.keep(
        _assess_linkability(nodes, candidates, similarity, scratch)
    )
    linkable_members = scratch.keep(
        oversized_members.join(linkability, "node").filter("linkable").drop("linkable")
    )
    remaining_buckets = scratch.keep(
        _find_unresolved_buckets(linkable_members, block_documents)
    )
    return unresolved_members.filter(~is_oversized).unionByName(
        lookup_join(linkable_members, remaining_buckets, ["bucket"])
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each unresolved member to every tile that includes its block.

    Outer blocks are numbered first. Each is paired with every later block, and is also compared with
    itself in the tile it shares with the first inner block.
    """
    outer = col("outer")
    inner = col("inner")
    partner = col("partner")
    is_inner = coalesce(col("component") == col("main"), "distinctive")
    node_hash = xxhash64("node")
    block = when(is_inner, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_inner, outer).otherwise(outer + inner) - 1
    )
    return members.withColumn(
        "partner", explode(array_remove(partner_blocks, block))
    ).select(
        xxhash64("bucket", least(block, partner), greatest(block, partner)).alias(
            "tile"
        ),
        when(greatest(block, partner) == outer, col("node"))
        .otherwise(block)
        .alias("side"),
        *("node", "component", "sketch"),
    )


def _links_in_tiles(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return edges ``a, b`` between components, forming a spanning forest of the matches in each tile."""
    close_members = scratch.keep(
        _map_tiles(tiles, partial(_filter_tile_candidates, similarity), tiles.schema)
    )
    shingled_members = lookup_join(candidates.drop("sketch"), close_members, ["node"])
    return _map_tiles(
        shingled_members,
        partial(_find_spanning_edges, similarity),
        StructType.fromDDL("a long, b long"),
    )


def _map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(len, map(func, iter_sorted_groups(batches, "tile")))

    # Sort deterministically so that a task retried after an executor failure picks the same edges.
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(map_partition, schema)
    )


def _candidate_pair_mask(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> np.ndarray:
    sides = tile["side"].to_numpy()
    components = tile["component"].to_numpy()
    distances = np.zeros((len(tile), len(tile)), np.uint16)
    for bits in (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1).T
    ):
        distances += np.bitwise_count(bits[:, None] ^ bits)
    return (
        (distances <= similarity.max_distance)
        & (sides[:, None] != sides)
        & (components[:, None] != components)
    )


def _filter_tile_candidates(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    return tile.filter(_candidate_pair_mask(similarity, tile).any(axis=1))


def _find_spanning_edges(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    shingles = tile["shingles"].flatten().to_numpy()
    sizes = tile["shingles"].value_lengths().to_numpy()
    sizes = sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    components = tile["component"].to_numpy().copy()
    edges = []
    for row, is_candidate in enumerate(np.triu(_candidate_pair_mask(similarity, tile))):
        neighbors = np.flatnonzero(is_candidate & (components != components[row]))
        if not len(neighbors):
            continue
        row_shingles = shingles[starts[row] : starts[row] + sizes[row]]
        neighbor_shingles = shingles[concat_ranges(starts[neighbors], sizes[neighbors])]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, neighbor_shingles), mode="clip"
            )
            == neighbor_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes[neighbors]) - sizes[neighbors], dtype=np.int64
        )
        for component in set(
            components[
                neighbors[similarity.reached(n_shared, sizes[row], sizes[neighbors])]
            ]
        ):
            edges.append((components[row], component))
            components[components == component] = components[row]
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
