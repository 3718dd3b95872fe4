"""Cluster near-duplicate documents using MinHash LSH and sequential Bayesian verification.

Text is split on ASCII whitespace, with A to Z lowercased. Documents with identical shingle sets are
first deduplicated into one *node*, and nodes that share too few LSH buckets with others are pruned
immediately. The rest are compared in size-bounded *blocks*, so there is never a need to collect a
whole bucket or enumerate its document pairs:

1. Each node is compared with nodes that mostly fall in the same buckets. This connects a cluster
   of near-duplicates in linear time, regardless of its size.
2. Buckets that still contain multiple components are compared exhaustively, block against block.
   Nodes with too many unique shingles to reach the threshold are pruned first, which prevents a
   passage shared by many different documents from making this step quadratic.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.llm.batches import MEGABYTE, slice_batches
from cradlewatch.llm.columns import text_or_empty
from cradlewatch.llm.components import connected_components
from cradlewatch.llm.joins import (
    DOC_KEY,
    BitmapFilter,
    document_id,
    document_key,
    to_keyed_rows,
    with_group_summary,
)
from cradlewatch.llm.minhash import (
    SimilarityConfig,
    Verifier,
    hash_shingles,
    make_signature_fn,
)
from cradlewatch.workspace import materialise

BLOCK_BYTES = 2 * MEGABYTE
# Fixed overhead added to each member's text size. This also caps the number of members per block.
_MEMBER_BYTES = 2048


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if
    that is the row's own ID. Null or blank text has no shingles and matches nothing. Duplicate rows
    get identical results. Rows that share an ID are linked only if their texts match. A row with a
    null ID is matched normally, but is kept only if every ID in its component is null. Empty input
    produces empty output.
    """
    canonical_keys = _with_canonical_key(docs, similarity, block_bytes)
    with_ids = canonical_keys.select(
        document_id().alias("own_id"), "n_shingles", "first.*"
    )
    return with_ids.select(
        F.col("own_id").alias("doc_id"),
        "n_shingles",
        document_id().alias("component_id"),
        F.col("own_id").eqNullSafe(document_id()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the full row with the smallest ID in each cluster, or one of them if several tie."""
    canonical_keys = _with_canonical_key(docs, similarity, block_bytes)
    key_counts = canonical_keys.groupBy(
        *DOC_KEY, (F.struct(*DOC_KEY) != F.col("first")).alias("goes")
    ).count()
    duplicates = materialise(
        key_counts.filter("goes OR count > 1"), "surplus-documents"
    )
    rows = to_keyed_rows(docs)
    bitmap = BitmapFilter(duplicates, ["id_key"])
    deduplicated = (
        bitmap.passing(rows)
        .dropDuplicates(DOC_KEY)
        .join(duplicates.filter("goes"), DOC_KEY, "left_anti")
    )
    return bitmap.stopped(rows).unionByName(deduplicated).select("row.*")


def _with_canonical_key(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``n_shingles`` and ``first`` (its cluster's smallest key)."""
    texts = docs.select(
        *document_key(), text_or_empty("text").cast("binary").alias("text")
    )
    sketches = materialise(_compute_sketches(texts, similarity), "sketches")
    representative = F.min(F.struct(*DOC_KEY, "n_shingles", "signature")).alias(
        "earliest"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
    )
    with_node_ids = distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "earliest.*"
    )
    nodes = materialise(with_node_ids, "shingle-sets")

    clustered = _with_component(
        nodes, _find_components(nodes, texts, similarity, block_bytes)
    )
    canonical_key = F.min(F.struct(*DOC_KEY)).alias("first")
    keys_by_digest = with_group_summary(
        clustered, "component", canonical_key, salt="node"
    )["digest", "first"]
    return sketches.join(keys_by_digest, "digest", "left").select(
        *DOC_KEY, "n_shingles", F.coalesce("first", F.struct(*DOC_KEY)).alias("first")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``DOC_KEY`` with the size, 128-bit digest and signature of each shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_signature = make_signature_fn(similarity)
        for batch in slice_batches(batches, "text"):
            shingle_sets = [
                hash_shingles(x, similarity.shingle_words)
                for x in batch["text"].to_pylist()
            ]
            sketch_columns = {
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "signature": [compute_signature(hashes) for hashes in shingle_sets],
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | sketch_columns
            )

    sketch_schema = "n_shingles bigint, digest binary, signature array<bigint>"
    return texts.mapInArrow(
        sketch_partition, f"id_key bigint, text_key bigint, {sketch_schema}"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller ID."""
    bands = nodes.select("node", F.posexplode("signature").alias("band", "value"))
    bands = bands.select("node", F.xxhash64("band", "value").alias("bucket"))
    shared_buckets = _filter_mixed_buckets(bands, "node")

    candidates = _candidates(
        shared_buckets, similarity, F.mode("lowest", deterministic=True).alias("home")
    )
    candidates = materialise(candidates.join(nodes, "node"), "candidate-sets")
    candidate_texts = (
        BitmapFilter(candidates, ["id_key"]).passing(texts).dropDuplicates(DOC_KEY)
    )
    size_bytes = F.length("text").cast("bigint") + _MEMBER_BYTES
    members = materialise(
        candidates.join(candidate_texts, DOC_KEY).withColumn("weight", size_bytes),
        "candidates",
    )

    # Only the second pass replicates blocks. The first pass is cheaper with smaller ones.
    initial_blocks = _home_blocks(
        members.withColumn("component", F.col("node")), block_bytes / 8
    )
    first_pass = connected_components(_find_verified_links(initial_blocks, similarity))
    block_pairs = _remaining_block_pairs(
        _with_component(members, first_pass), shared_buckets, similarity, block_bytes
    )
    second_pass = connected_components(_find_verified_links(block_pairs, similarity))
    remapped = _with_component(
        first_pass.toDF("member", "node"), second_pass
    ).selectExpr("member AS node", "component")
    return remapped.unionByName(second_pass)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_mixed_buckets(memberships: DataFrame, label: str) -> DataFrame:
    """Return ``node``, ``bucket`` and the ``lowest`` label for buckets with multiple labels."""
    label_bounds = F.min(label).alias("lowest"), F.max(label).alias("highest")
    mixed_buckets = with_group_summary(
        memberships, "bucket", *label_bounds, salt="node", having="lowest < highest"
    )
    return materialise(
        mixed_buckets.select("node", "bucket", "lowest"), "mixed-buckets"
    )


def _candidates(
    memberships: DataFrame, similarity: SimilarityConfig, agg_expr: Column
) -> DataFrame:
    """Return the nodes in enough buckets to be candidates, with ``agg_expr`` computed per node."""
    nodes = memberships.groupBy("node").agg(F.count("*").alias("n_buckets"), agg_expr)
    return nodes.filter(F.col("n_buckets") >= similarity.shared_bands()).drop(
        "n_buckets"
    )


def _block_count(block_bytes: float) -> Column:
    return F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")


def _block_index() -> Column:
    return F.pmod(F.xxhash64("node"), "n_blocks")


def _explode_block_indices(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def _home_blocks(members: DataFrame, block_bytes: float) -> DataFrame:
    """Split nodes sharing an anchor node (``home``) into blocks, replicating the anchor to each."""
    sized_members = with_group_summary(
        members, "home", _block_count(block_bytes), salt="node"
    )
    block_counts = members.groupBy("home").agg(_block_count(block_bytes))
    anchors = members.withColumn("home", F.col("node")).join(block_counts, "home")
    blocks = sized_members.withColumn("block", _block_index()).unionByName(
        anchors.withColumn("block", _explode_block_indices("n_blocks"))
    )
    return blocks.withColumns({"cell": F.array("home", "block"), "side": F.lit(0)})


def _remaining_block_pairs(
    members: DataFrame,
    shared_buckets: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Build block pairs that cover every candidate pair of nodes in different components."""
    labelled = shared_buckets.drop("lowest").join(
        members.select("node", "component"), "node"
    )
    mixed_buckets = _filter_mixed_buckets(labelled, "component")
    candidates = _candidates(mixed_buckets, similarity, F.min("lowest").alias("lowest"))
    candidates = _prune_by_overlap_bound(
        materialise(candidates.join(members, "node"), "unsettled"), similarity
    )

    # Each large component forms its own group ("family") and needs no internal comparisons.
    # Nodes in smaller components are pooled into groups with negative IDs.
    is_large = (8 * F.sum("weight") >= block_bytes).alias("is_large")
    flagged = with_group_summary(candidates, "component", is_large, salt="node")
    group_id = F.when(F.col("is_large"), F.col("component")).otherwise(
        -1 - F.col("lowest")
    )
    grouped_nodes = materialise(flagged.withColumn("family", group_id), "families")

    group_pairs = _candidate_group_pairs(
        grouped_nodes, mixed_buckets, similarity, block_bytes
    )
    replicated = grouped_nodes.join(group_pairs, "family").withColumn(
        "block", _explode_block_indices("n_other_blocks")
    )
    own_block = F.array("family", _block_index())
    other_block = F.array("other", "block")
    pair_key = F.concat(
        F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    side = (
        F.when(own_block < other_block, -1)
        .when(own_block > other_block, 1)
        .otherwise(0)
    )
    return replicated.withColumns({"cell": pair_key, "side": side})


def _candidate_group_pairs(
    grouped_nodes: DataFrame,
    memberships: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return group pairs (``family``, ``other``) that share enough buckets, with block counts."""
    group_buckets = memberships.join(grouped_nodes["node", "family"], "node")[
        "bucket", "family"
    ].distinct()
    pairs = group_buckets.join(group_buckets.toDF("bucket", "other"), "bucket")
    bucket_counts = (
        pairs.filter("family != other OR family < 0").groupBy("family", "other").count()
    )
    block_counts = grouped_nodes.groupBy("family").agg(_block_count(block_bytes))
    return (
        bucket_counts.filter(F.col("count") >= similarity.shared_bands())
        .join(block_counts, "family")
        .join(block_counts.toDF("other", "n_other_blocks"), "other")
    )


def _prune_by_overlap_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with all others combined to reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", MEGABYTE):
            shingle_sets = [
                hash_shingles(x, similarity.shingle_words)
                for x in batch["text"].to_pylist()
            ]
            node_ids = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {"node": node_ids, "code": np.concatenate(shingle_sets).view(np.int64)}
            )

    node_shingles = members.select("node", "text").mapInArrow(
        explode_shingles, "node bigint, code bigint"
    )
    shingle_counts = node_shingles.groupBy("code").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("n_own"))
    )
    too_many_unique = 100 * F.col("n_own") > (100 - similarity.percent) * F.col(
        "n_shingles"
    )
    return members.join(unique_counts, "node", "left").filter(
        ~too_many_unique.eqNullSafe(True)
    )


def _find_verified_links(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare members per ``cell`` and link each component to the smallest one it merges with."""
    verifier = Verifier(similarity)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                signatures = (
                    batch["signature"].flatten().to_numpy().reshape(batch.num_rows, -1)
                )
                columns = batch.drop_columns("signature").to_pydict().values()
                yield from zip(*columns, signatures, strict=True)

        edges: set[tuple[int, int]] = set()
        for _, cell_rows in groupby(iter_rows(), itemgetter(0)):
            _, labels, sides, texts, signatures = zip(*cell_rows, strict=True)
            merged_labels = verifier.merge(
                np.array(labels), np.array(sides), np.stack(signatures), texts
            )
            edges |= {
                (a, b)
                for a, b in zip(labels, merged_labels.tolist(), strict=True)
                if a != b
            }
        if edges:
            yield pa.record_batch(
                list(zip(*edges, strict=True)), names=["node", "other"]
            )

    partitioned = blocks.select(
        "cell", "component", "side", "text", "signature"
    ).repartition("cell")
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        verify_partition, "node bigint, other bigint"
    )
