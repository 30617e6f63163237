"""Running vectorised work over the texts of a table, a bounded portion at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lakegrade.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from lakegrade.llm.workers import limit_arrow_batch_size, release_memory
from lakegrade.operators.frames import parse_schema

# The work arrays for this much text stay in the processor's cache. A longer text is a portion by itself.
TEXT_BATCH_BYTES = 2**19
SPACE = 0x20

# Byte translations that lower-case A-Z and turn whatever separates words into a space.
SPLIT_AT_WHITE_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that every operator reads, with null texts made empty, ready to be sent to Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )


def null_to_empty(text: Column | str) -> Column:
    """A text, or the empty one for null."""
    return coalesce(text, lit(""))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut down to about `limit` bytes of `text` each."""
    for batch in batches:
        for rows in chunk_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Turn each portion of rows with a non-null `text` into the columns of `schema`. Nothing is shuffled."""
    columns = to_arrow_schema(parse_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for portion in split_text_batches(batches):
            yield pa.RecordBatch.from_pydict(work(portion), columns)

    return rows.mapInArrow(run, schema)


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """The column that `work` computes from portions of texts, one value for each."""
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def run(texts: pa.Array) -> pa.Array:
        parts = chunk_slices(pc.binary_length(texts).to_numpy(), TEXT_BATCH_BYTES)
        return pa.chunked_array(
            [work(texts[part]).cast(arrow_type) for part in parts], arrow_type
        ).combine_chunks()

    return arrow_udf(run, result_type)(null_to_empty(text))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def to_padded_utf8_buffer(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The same with a space on both sides of each text and every byte translated, and eight spaces to spare."""
    nothing = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, bounds = to_utf8_buffer(
        pc.binary_join_element_wise(nothing, texts, nothing, space)
    )
    return np.frombuffer(data.translate(translation) + b" " * 8, np.uint8), bounds


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view whose element `i` is the value of several bytes that begins at byte `i`."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def word_hashes(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of all bytes of each word, the length of each word, and the bounds of each text's words."""
    data, bounds = to_padded_utf8_buffer(texts, translation)
    inside = data != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    eights = sliding_byte_view(data, "<u8")
    hashes = (eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * GOLDEN_RATIO_64

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    rest = (
        eights[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    hashes[long] += segment_sums(
        mix64(rest + skipped.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(further),
    )
    return mix64(hashes), lengths, np.searchsorted(starts, bounds)
