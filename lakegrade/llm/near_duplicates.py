"""Near-duplicate detection using LSH banding of SetSketch registers, with every edge verified on the full shingle sets.

Materialising all pairs in a bucket would be quadratic, so pairs are only generated inside tasks:

1. Collapse documents with identical shingle sets into one node.
2. Assign each node to one bucket per band. Matching nodes share at least `shared_bands` bands, so a node can skip one
   fewer than that many buckets without missing a match. It skips the largest, which come from common passages.
3. Compare nodes with the same anchor (the minimum node in their buckets) in bounded blocks. This finds nearly all edges.
4. Treat a bucket as resolved if its nodes are connected or were already compared. In the other buckets, prune nodes
   that provably have too many unique shingles to match, such as pages that only share a template.
5. Compare the remaining nodes outside each bucket's largest component with the rest of the bucket, block by block.

Documents with no words or a null id never match, and long documents are not truncated. The similarity threshold is
inclusive. Repeated rows count as duplicates of each other. Other columns are not read. An empty input produces an
empty result.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakegrade.llm.private_shingles import count_private_shingles
from lakegrade.llm.resemblance import Resemblance
from lakegrade.llm.selection import joined_by_id, exclude_doc_ids
from lakegrade.llm.shared_buckets import find_shared_bucket_members
from lakegrade.llm.texts import select_id_and_text, map_texts
from lakegrade.operators.components import connected_components
from lakegrade.operators.skew import skew_safe_left_join, with_group_aggregates
from lakegrade.workspace import ScratchDirectory, checkpoint_dataframe

BLOCK_NODES = 512
# Texts with more shingles count as multiple nodes towards the block size.
_SHINGLES_PER_NODE = 1024
_SALTS = 64


def near_duplicate_groups(
    docs: DataFrame, rule: Resemblance = Resemblance(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept`.

    A document is kept if it has that minimum id. Documents with no words or a null id never match and are always kept.
    Rows that share an id are treated as one document with several texts, and each produces an output row.
    """
    texts = select_id_and_text(docs)
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(
            map_texts(
                texts,
                rule.describe,
                "doc_id long, n_shingles long, fingerprint binary, sketch binary",
            )
        )
        eligible = signatures.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        by_signature = eligible.groupBy("fingerprint", "n_shingles", "sketch")
        nodes = scratch.store(by_signature.agg(F.min("doc_id").alias("node")))
        labels = _label_components(
            texts, scratch.store(_candidates(nodes, rule)), rule, block_nodes, scratch
        )

        min_ids = with_group_aggregates(
            labels, ["component"], "node", lowest=F.min("node")
        )
        lookup = nodes.join(min_ids, "node", "left").select(
            "fingerprint", coalesce("lowest", "node").alias("lowest")
        )
        joined = skew_safe_left_join(
            signatures.drop("sketch"), lookup, "fingerprint", "doc_id"
        )
        component = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
        is_canonical = component.eqNullSafe(col("doc_id"))
        return checkpoint_dataframe(
            joined.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Return the document with the minimum id in each group, unchanged. Rows that share an id are deduplicated."""
    by_doc_id = (
        near_duplicate_groups(docs, rule)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = by_doc_id.agg(every("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = checkpoint_dataframe(
        id_stats.filter(~col("kept") | (col("rows") > 1))
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return exclude_doc_ids(docs, affected_ids)
    duplicate_rows = joined_by_id(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return exclude_doc_ids(docs, affected_ids).union(deduplicated.select("row.*"))


def _candidates(nodes: DataFrame, rule: Resemblance) -> DataFrame:
    """Return candidate nodes with their retained `buckets` and the minimum node in those buckets as `anchor`."""
    members = find_shared_bucket_members(nodes, rule.bands).withColumn(
        "salt", pmod(F.hash("node"), lit(_SALTS))
    )
    # Collect each bucket's salts in a bitmask so that this aggregation, the largest, remains a plain hash aggregate.
    salt_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), col("salt"))
    ).alias("salts")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("node").alias("lowest"), salt_mask
    )
    used_salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    salted_buckets = buckets.withColumn("salt", explode(used_salts))

    by_size = sort_array(collect_list(struct("crowd", "bucket", "lowest")), asc=False)
    by_node = members.join(salted_buckets, ["bucket", "salt"]).groupBy("node")
    retained = by_node.agg(
        F.max("n_shingles").alias("n_shingles"),
        F.slice(by_size, rule.shared_bands, size(by_size)).alias("stays"),
    )
    return retained.filter(size("stays") > 0).select(
        "node",
        F.ceil(col("n_shingles") / _SHINGLES_PER_NODE).alias("weight"),
        col("stays.bucket").alias("buckets"),
        array_min("stays.lowest").alias("anchor"),
    )


def _label_components(
    texts: DataFrame,
    candidates: DataFrame,
    rule: Resemblance,
    block_nodes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    candidate_texts = joined_by_id(
        texts, candidates.select(col("node").alias("doc_id"))
    ).distinct()
    shingle_sets = map_texts(
        candidate_texts.toDF("node", "text"),
        rule.describe,
        "node long, shingles binary, sketch binary",
    )
    shingle_sets = scratch.store(shingle_sets)

    def find_edges(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.join(shingle_sets, "node").groupBy("tile")
        return by_tile.applyInArrow(
            lambda tile: rule.spanning_links(tile), "a long, b long"
        )

    blocks = scratch.store(_assign_blocks(candidates, block_nodes))
    # Overlap each anchor's blocks in a ring so that a large group stays connected across blocks.
    ring_tile = explode(array_distinct(array("block", "next_block"))).alias("tile")
    labels = connected_components(
        find_edges(
            blocks.select(
                "node",
                ring_tile,
                col("node").alias("component"),
                lit(False).alias("across"),
            )
        )
    )
    labelled = blocks.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = scratch.store(_find_unresolved_members(labelled))
    if unresolved.isEmpty():
        return labels
    regrouped = scratch.store(
        _reassign_anchors(
            _filter_by_jaccard_bound(unresolved, shingle_sets, rule, scratch)
        )
    )
    new_edges = scratch.store(
        find_edges(_block_pairs(scratch.store(_assign_blocks(regrouped, block_nodes))))
    )
    return (
        labels if new_edges.isEmpty() else connected_components(new_edges.union(labels))
    )


def _assign_blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node to a `block` of bounded weight, combining small anchor groups and splitting large ones."""
    total_weight = nodes.agg(F.sum("weight")).first()[0] or 1
    pooled = nodes.withColumn(
        "pool", pmod(xxhash64("anchor"), lit(ceil(2 * total_weight / block_nodes)))
    )
    with_slices = with_group_aggregates(
        pooled, ["pool"], "node", slices=F.ceil(F.sum("weight") / block_nodes)
    )
    slice_id = pmod(xxhash64("node"), col("slices"))
    next_slice_id = (slice_id + 1) % col("slices")
    return with_slices.withColumns(
        {
            "block": xxhash64("pool", slice_id),
            "next_block": xxhash64("pool", next_slice_id),
        }
    )


def _find_unresolved_members(labelled: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components and blocks, with each bucket's `largest` component."""
    members = labelled.select(
        "node", "weight", "component", "block", explode("buckets").alias("bucket")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("crowd"),
        F.max(struct("size", "component"))["component"].alias("largest"),
        ((count("*") > 1) & (F.min("first") != F.max("last"))).alias("open"),
    )
    return skew_safe_left_join(
        members, buckets.filter("open"), "bucket", "node"
    ).filter("open")


def _filter_by_jaccard_bound(
    members: DataFrame,
    shingle_sets: DataFrame,
    rule: Resemblance,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Prune by Jaccard upper bound: a pair's intersection is at most `shared`, and its union adds both `private` counts."""
    sets = shingle_sets.join(members, "node", "left_semi").select(
        "node", "shingles", xxhash64("shingles").alias("set")
    )
    sets = scratch.store(sets.withColumn("size", shiftright(length("shingles"), 3)))
    counts = sets.join(
        count_private_shingles(sets, sets.agg(F.sum("size")).first()[0]), "set", "left"
    ).fillna({"private": 0})
    max_shared = F.max(col("size") - col("private")).alias("shared")
    node_bounds = members.join(
        counts.groupBy("node").agg(max_shared, F.min("private").alias("private")),
        "node",
    )
    bounds = with_group_aggregates(
        node_bounds, ["bucket"], "node", fewest=F.min("private")
    )
    return bounds.filter(
        100 * col("shared")
        >= rule.percent * (col("shared") + col("private") + col("fewest"))
    )


def _reassign_anchors(members: DataFrame) -> DataFrame:
    """Return each node's `buckets` and an `anchor` that puts a large component and other nodes in separate blocks."""
    flagged = members.withColumn("outsider", col("component") != col("largest"))
    return flagged.groupBy("node", "weight", "component").agg(
        collect_list(struct("bucket", "outsider")).alias("buckets"),
        max_by(xxhash64("largest", "outsider"), struct("crowd", "bucket")).alias(
            "anchor"
        ),
    )


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Replicate each node to one `tile` per block that it must be compared with in any bucket, including its own block.

    Nodes are grouped by anchor and block first, so these joins scale with the number of blocks rather than nodes.
    """
    members = blocks.select("anchor", "block", inline("buckets"))
    groups = members.groupBy("bucket", "anchor", "block").agg(
        bool_or("outsider").alias("outsider")
    )
    targets = groups.groupBy("bucket", col("block").alias("other")).agg(
        bool_or("outsider").alias("has_outsider")
    )
    pairs = groups.filter("outsider").join(targets, "bucket")
    pairs = pairs.union(
        groups.filter(~col("outsider")).join(targets.filter("has_outsider"), "bucket")
    )
    replicated = blocks.join(
        pairs.select("anchor", "block", "other").distinct(), ["anchor", "block"]
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    return replicated.select(
        "node", tile, "component", (col("block") > col("other")).alias("across")
    )
