"""Pack documents into fixed-length training sequences with first-fit decreasing bin packing.

Documents are randomly assigned to groups, and each group is packed independently in one task. A group of a few thousand
documents has as good a mix of lengths as the whole corpus, so it needs barely more padding.

A null or empty text becomes one chunk holding only the end token, and a very long one becomes many full sequences.
Duplicate rows and rows with a null id are packed like any other. Other document columns are not read. Empty input
produces no sequences.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakegrade.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from lakegrade.llm.texts import select_id_and_text, map_texts
from lakegrade.llm.tokenizing import END_ID, ID_TYPE, broadcast_encoder
from lakegrade.llm.workers import release_memory
from lakegrade.operators.skew import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Each chunk has `doc_id`, its `start` in the document, its `length`, the document's total `doc_tokens` and its
    token `ids` as little-endian 32-bit integers.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder.value.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_indices = parent_indices(chunk_counts)
        start = capacity * concat_ranges(0, chunk_counts)
        doc_tokens = np.diff(offsets)[doc_indices]
        length = np.minimum(doc_tokens - start, capacity)
        metadata = {"start": start, "length": length, "doc_tokens": doc_tokens}
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            **metadata,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }

    return map_texts(
        select_id_and_text(docs),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def estimate_group_count(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    chunks_per_group: int = GROUP_PIECES,
) -> int:
    """Estimate the groups needed for about `chunks_per_group` chunks each, assuming at worst one token per byte."""
    row_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return max(1, ceil((row_count + (total_bytes or 0) / capacity) / chunks_per_group))


def pack(
    chunks: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Other columns pass through.

    Chunks of equal length are placed in `doc_id`, `start` order. Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # At most one chunk per document shares a sequence. Full chunks are spread across groups, however many there are.
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start", "length"), lit(groups)).cast(
        "int"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(group["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * groups + group["sequence_id"].to_numpy()
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType(chunks.schema.toNullable().fields)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # A group's id is its first sequence id. Assigning groups round-robin balances tasks better than hash partitioning.
    partitioned = chunks.withColumn("sequence_id", group_id).repartitionById(
        min(groups, get_shuffle_partitions(chunks)), "sequence_id"
    )
    return partitioned.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `capacity`, and its chunks' `doc_ids` and `lengths` in order."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    metadata_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", padded.alias("ids"), *metadata_columns)
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the first bin with enough free space. Return each item's bin index and offset in that bin.

    The leaves of a tournament tree hold each bin's free space, and internal nodes hold the maximum of their children.
    A top-down traversal finds the first bin that fits, and a bottom-up traversal propagates the update.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit into a sequence of {capacity}"
        )
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
