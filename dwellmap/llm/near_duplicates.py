"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

No step enumerates all pairs in a bucket, so cost is roughly linear in a duplicate group's size:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is paired only with the representative (``hub``, the smallest node) of each of its
   buckets. Pairs are pruned by signature, then verified on the full text. This connects almost
   every group.
3. Edges can be missing only in buckets whose other members still span multiple components. These
   buckets are split into block pairs of bounded size, where cross-component pairs are pruned and
   verified in the same way. A bucket's largest component is never compared with itself.

Step 3 takes time proportional to the bucket size times the number of members outside that component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dwellmap.llm.arrays import Lists, run_starts
from dwellmap.llm.batches import apply_arrow_udf, whole_text
from dwellmap.llm.components import connected_components
from dwellmap.llm.joins import broadcast_if_small, row_key
from dwellmap.llm.minhash import SKETCH_TYPE, MinHashConfig, signature_matrix
from dwellmap.llm.words import shingle_sets
from dwellmap.operators.keyed import lookup
from dwellmap.runtime import materialize

# Approximate target shingle count and maximum node count for each block in a block pair.
BLOCK_SHINGLES = 400_000
BLOCK_NODES = 500


def near_duplicate_groups(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if it equals the document's id. Texts with no words never match. Rows with duplicate ids are
    evaluated independently by their text. Null ids sort last.
    """
    return _assign_duplicate_groups(documents, rule).drop("key", "is_keeper")


def drop_near_duplicates(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents according to ``near_duplicate_groups``, preserving all columns.

    Exactly one row is kept per group, even if multiple rows share its smallest id.
    """
    key_counts = (
        _assign_duplicate_groups(documents, rule)
        .groupBy("key", "is_keeper")
        .agg(count("*").alias("copies"))
    )
    duplicate_keys = materialize(
        key_counts.where("copies > 1 OR NOT is_keeper"), "affected"
    )

    def join_on_key(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("key"))
        return documents.join(keys, row_key(documents) == keys["key"], how)

    deduplicated = join_on_key(
        duplicate_keys.where("is_keeper"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_key(duplicate_keys, "left_anti").union(deduplicated)


def _assign_duplicate_groups(documents: DataFrame, rule: MinHashConfig) -> DataFrame:
    texts = documents.select(row_key(documents).alias("key"), "text")
    sketch = apply_arrow_udf(rule.sketch, SKETCH_TYPE, whole_text("text"))
    sketches = materialize(
        texts.select("key", sketch.alias("sketch")).select(
            "key", "sketch.*", monotonically_increasing_id().alias("node")
        ),
        "sketches",
    )
    nonempty = sketches.where("n_shingles > 0")
    exact_duplicates = materialize(
        _with_group_representative(nonempty.select("node", "set_digest"), "set_digest"),
        "copies",
    )
    exact_duplicates = exact_duplicates.where("node != hub").select("node", "hub")
    nodes = nonempty.join(
        broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
    )
    components = connected_components(
        _find_near_duplicate_edges(texts, nodes, rule).union(exact_duplicates)
    )

    assignments = sketches.join(broadcast_if_small(components), "node", "left").select(
        "key", "key.doc_id", "n_shingles", coalesce("root", "node").alias("root")
    )
    min_key = F.min(struct(isnull("doc_id"), "key"))["key"].alias("keeper")
    canonical_docs = (
        assignments.groupBy("root")
        .agg(min_key, count("*").alias("size"))
        .where("size > 1")
    )
    canonical_key = coalesce("keeper", "key")
    return assignments.join(
        broadcast_if_small(materialize(canonical_docs, "keepers")), "root", "left"
    ).select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
        "key",
        (canonical_key == col("key")).alias("is_keeper"),
    )


def _with_group_representative(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's smallest node (``hub``) and ``size``, dropping single-node groups."""
    groups = members.groupBy(group_col).agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return members.join(
        broadcast_if_small(materialize(groups.where("size > 1"), "hubs")), group_col
    )


def _find_near_duplicate_edges(
    texts: DataFrame, nodes: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return edges that yield the same connected components as the full set of verified pairs."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    members = materialize(_with_group_representative(node_buckets, "bucket"), "members")
    nodes = materialize(lookup(nodes, members, "node"), "candidates")
    texts = texts.join(broadcast_if_small(nodes.select("node", "key")), "key")
    texts = materialize(texts.select("node", whole_text("text").alias("text")), "texts")

    non_hub_members = members.where("node != hub")
    pairs = non_hub_members.select("node", "hub").distinct()
    pairs = _filter_pairs(pairs, nodes.select("node", "signature"), rule.may_be_linked)
    components = connected_components(_filter_pairs(pairs, texts, rule.are_linked))

    nodes = nodes.join(broadcast_if_small(components), "node", "left")
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    block_pairs = _build_block_pairs(
        non_hub_members.where("size > 2").join(nodes, "node")
    )
    node_attributes = nodes.select("node", "root", "signature", "buckets").join(
        texts, "node"
    )
    cross_component_edges = (
        block_pairs.join(node_attributes, "node")
        .groupBy("bucket", "first_block", "second_block")
        .applyInArrow(
            lambda block_pair: _find_component_edges(rule, block_pair),
            "node long, root long",
        )
    )
    return components.union(cross_component_edges)


def _filter_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Callable[..., pa.Array]
) -> DataFrame:
    """Keep the (node, hub) pairs whose values in a (node, value) lookup satisfy ``predicate``."""
    joined = pairs.join(values.toDF("hub", "theirs"), "hub").join(
        values.toDF("node", "ours"), "node"
    )
    passes = apply_arrow_udf(predicate, pa.bool_(), col("ours"), col("theirs")).alias(
        "passes"
    )
    return (
        materialize(joined.select("node", "hub", passes), "pairs")
        .where("passes")
        .drop("passes")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Assign the members of multi-component buckets to block pairs.

    In a large bucket, the component with the highest weight occupies the last blocks, which are
    paired only with the blocks of other components.
    """
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_NODES))
    members = materialize(
        members.select("node", "bucket", "root", weight.alias("weight")), "open"
    )
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "root")).alias("main"), F.sum("weight").alias("total")
    )
    isolated_weight = when(col("total") > BLOCK_SHINGLES, col("main.weight")).otherwise(
        0
    )
    block_counts = buckets.where("total > main.weight").select(
        "bucket",
        col("main.root").alias("main_root"),
        ceil(isolated_weight / BLOCK_SHINGLES).alias("main_blocks"),
        ceil((col("total") - isolated_weight) / BLOCK_SHINGLES).alias("other_blocks"),
    )
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    in_main_block = (col("root") == col("main_root")) & (main_blocks > 0)
    salt = xxhash64("node")
    block = when(in_main_block, other_blocks + pmod(salt, main_blocks))
    n_paired_blocks = when(in_main_block, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    assignments = members.join(
        broadcast_if_small(materialize(block_counts, "mixed")), "bucket"
    ).select(
        "node",
        "bucket",
        block.otherwise(pmod(salt, other_blocks)).alias("block"),
        explode(sequence(lit(0).cast("long"), n_paired_blocks - 1)).alias("partner"),
    )
    return assignments.select(
        "node",
        "bucket",
        "block",
        least("block", "partner").alias("first_block"),
        greatest("block", "partner").alias("second_block"),
    )


def _get_candidate_pairs(block_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that are in different components and collide in no earlier band."""
    blocks = block_pair["block"].to_numpy()
    roots = block_pair["root"].to_numpy()
    first_block, second_block = (
        block_pair[name][0].as_py() for name in ("first_block", "second_block")
    )
    left = np.flatnonzero(blocks == first_block)
    right = np.flatnonzero(blocks == second_block)
    is_candidate = roots[left, None] != roots[right]
    if first_block == second_block:
        is_candidate &= left[:, None] < right
    buckets = (
        pc.list_flatten(block_pair["buckets"]).to_numpy().reshape(len(block_pair), -1)
    )
    band = np.argmax(buckets[0] == block_pair["bucket"][0].as_py())
    is_candidate &= (buckets[left, None, :band] != buckets[right, :band]).all(axis=2)
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]


def _find_component_edges(rule: MinHashConfig, block_pair: pa.Table) -> pa.Table:
    """Return a spanning forest of verified edges between the components in a block pair."""
    left, right = _get_candidate_pairs(block_pair)
    candidates = rule.survivors(signature_matrix(block_pair["signature"]), left, right)
    edges = (
        _find_spanning_edges(rule, block_pair, left[candidates], right[candidates])
        if len(candidates)
        else []
    )
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "root": endpoints[:, 1]})


def _find_spanning_edges(
    rule: MinHashConfig, block_pair: pa.Table, left: np.ndarray, right: np.ndarray
) -> list[tuple[int, int]]:
    """Verify row pairs, skipping those already connected. Pairs must be sorted by ``left``."""
    shingles = shingle_sets(block_pair["text"].combine_chunks(), rule.shingle_words)
    unique_shingles, shingle_ids = np.unique(shingles.values, return_inverse=True)
    shingles = Lists(shingle_ids, shingles.bounds)
    in_current_row = np.zeros(len(unique_shingles), bool)
    roots = block_pair["root"].to_numpy().copy()
    edges = []
    group_starts = np.flatnonzero(run_starts(left))
    for row, candidates in zip(left[group_starts], np.split(right, group_starts[1:])):
        candidates = candidates[roots[candidates] != roots[row]]
        candidate_sets = shingles.take(candidates)
        in_current_row[shingles[row]] = True
        n_shared = Lists(
            in_current_row[candidate_sets.values], candidate_sets.bounds
        ).sums()
        in_current_row[shingles[row]] = False
        for root in np.unique(
            roots[
                candidates[
                    rule.links(n_shared, len(shingles[row]), candidate_sets.sizes)
                ]
            ]
        ):
            edges.append((root, roots[row]))
            roots[roots == root] = roots[row]
    return edges
