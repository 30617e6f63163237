"""Read and write token ids as grammar-compressed shards, ordered by document id.

A corpus is stored as a directory with two Parquet tables:

- `shards` has one row per shard of roughly `shard_tokens` tokens. `doc_ids` and `doc_tokens` index its documents, and
  the binary columns `alphabet`, `rules`, `lengths` and `sequence` hold its Re-Pair grammar (see `Grammar.to_bytes`).
  `part` identifies the shard's partition (one per file), and `start` is its token offset within that partition.
- `parts` holds each partition's global token offset. It is written last, so its presence marks the corpus as complete.

Null and empty texts are stored as just the end token, and long texts are never truncated. Duplicate rows and rows with
a null id are kept. Ties in pair frequency go to the pair with the lower symbols. Other input columns are ignored. Empty
input produces a corpus with no shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    spark_partition_id,
)

from lakegrade.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from lakegrade.llm.pair_grammar import Grammar, compress
from lakegrade.llm.texts import select_id_and_text, split_text_batches
from lakegrade.llm.tokenizing import END_ID, Encoder, broadcast_encoder

SHARD_TOKENS = 2**20

_GRAMMAR_FIELDS = ("alphabet", "rules", "lengths", "sequence")
_SHARD_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_ROW_GROUP_BYTES = 2**23


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full text, append `end_id` and write the shards to `path`, which must not already hold a corpus.

    Rows are sorted by `doc_id` (nulls first), then by `text`. Documents are never split across shards, so a very long
    one produces an oversized shard.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary_path, end_id)
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted_df.mapInArrow(
        lambda batches: _encode_shards(batches, encoder.value, shard_tokens),
        _SHARD_SCHEMA,
    )
    metadata = {
        "part": spark_partition_id(),
        "first_id": array_min("doc_ids"),
        "last_id": array_max("doc_ids"),
    }
    # Shard rows are very large, so the Parquet writer must check the row group size after every row.
    parquet_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    shards.withColumns(metadata).write.options(**parquet_options).parquet(
        f"{path}/shards"
    )

    totals = (
        _read_shard_table(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    partition_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    totals.select("part", partition_offset.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_shards(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (32-bit little-endian).

    If `id_range` is given, only documents with a `doc_id` in that inclusive range are read and decompressed.
    """
    shards = _read_shard_table(spark, path)
    if id_range:
        shards = shards.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    # Small enough to broadcast: one row per write task.
    partition_offsets = broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    )
    joined_df = shards.join(partition_offsets, "part").withColumn(
        "start", col("part_start") + col("start")
    )
    return joined_df.mapInArrow(
        lambda batches: _decode_documents(batches, id_range), _DOCUMENT_SCHEMA
    )


def _read_shard_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_SHARD_SCHEMA}, part int, first_id long, last_id long"
    ).parquet(f"{path}/shards")


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, start, end = [], 0, 0
    for batch in split_text_batches(batches, min(shard_tokens, 2**18)):
        ids, offsets = encoder.encode(batch["text"])
        buffer.append((batch["doc_id"], np.diff(offsets), ids))
        end += len(ids)
        if end - start >= shard_tokens:
            yield _build_shard(start, *zip(*buffer))
            buffer, start = [], end
    if buffer:
        yield _build_shard(start, *zip(*buffer))


def _build_shard(
    start: int, doc_ids: tuple, doc_tokens: tuple, ids: tuple
) -> pa.RecordBatch:
    lengths = np.concatenate(doc_tokens)
    offsets = np.array([0, len(lengths)])
    index = {
        "doc_ids": to_list_array(pa.concat_arrays(doc_ids), offsets),
        "doc_tokens": to_list_array(lengths, offsets),
    }
    grammar = {
        name: [data] for name, data in compress(np.concatenate(ids)).to_bytes().items()
    }
    return pa.record_batch(
        {"start": [start], "n_tokens": [lengths.sum()], **index, **grammar}
    )


def _decode_documents(
    batches: Iterable[pa.RecordBatch], id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            doc_ids = shard["doc_ids"].values
            offsets = lengths_to_offsets(shard["doc_tokens"].values.to_numpy())
            if id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                first = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
                end = doc_ids.null_count + np.searchsorted(
                    non_null_ids, id_range[1], "right"
                )
                doc_ids = doc_ids[first:end]
                offsets = offsets[first : end + 1]
            if len(doc_ids):
                grammar = Grammar.from_bytes(
                    *[shard[name].as_py() for name in _GRAMMAR_FIELDS]
                )
                ids = to_binary_array(
                    grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                starts = shard["start"].as_py() + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )
