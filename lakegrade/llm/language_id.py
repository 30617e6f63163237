"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, one bit per
language in each byte, so a few lookups yield a bitmask of all languages that contain an n-gram. The prediction is the
language with the most hits over the full text, after correcting for each filter's false positive rate.

Texts that are null or have no letters are labelled `und`, and long texts are not truncated. Unlabelled rows are
excluded from training, and rows are not deduplicated. Other columns pass through, except `lang_pred` and `score`, which
are overwritten. Fitting on an empty table produces filters with no languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from lakegrade.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, count_values
from lakegrade.llm.reduction import reduce_arrays
from lakegrade.llm.texts import (
    SPACE,
    sliding_byte_view,
    split_text_batches,
    to_padded_utf8_buffer,
    apply_text_udf,
)
from lakegrade.llm.workers import broadcast_model
from lakegrade.operators.frames import collect_small_table, create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRAINING_BYTES_PER_LANGUAGE = 2**24

_NGRAM_ORDERS = (2, 3, 5)
_FILTER_BITS = 21
_HASH_FACTORS = mix64(GOLDEN_RATIO_64 * np.arange(1, 3, dtype=np.uint64)) | np.uint64(1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else SPACE for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit `i % 8` of `slices[i // 8]` is the filter for `languages[i]`, with false positive rate `false_positives[i]`."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positives: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        data, offsets = _extract_letters(texts)
        bin_offsets = parent_indices(np.diff(offsets)) << 8
        histograms = np.zeros((len(self.slices), len(texts) << 8))
        ngram_counts = np.diff(offsets) * len(_NGRAM_ORDERS)
        for order in _NGRAM_ORDERS:
            ngrams, invalid_indices = _extract_ngrams(data, order)
            ngram_counts -= np.diff(np.searchsorted(invalid_indices, offsets))
            positions = _bloom_positions(ngrams)
            for histogram, bits in zip(histograms, self.slices):
                masks = np.bitwise_and.reduce(bits.take(positions))
                masks[invalid_indices] = 0
                histogram += np.bincount(bin_offsets | masks, minlength=len(histogram))
        hits = np.hstack(histograms.reshape(len(self.slices), -1, 256) @ _BITS_OF_BYTE)[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        return np.clip(
            (hit_rates - self.false_positives)
            / np.maximum(1 - self.false_positives, 1e-9),
            0,
            1,
        )


def fit_language_filters(
    docs: DataFrame,
    training_bytes: int = TRAINING_BYTES_PER_LANGUAGE,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the `text` of documents with a non-null `lang`.

    Languages with more than `training_bytes` of text are randomly downsampled by document to about that size. Labelled
    texts quote other languages, so an n-gram is added to a language's filter only if its frequency there is at least
    `min_relative_rate` times its highest frequency in any language.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    totals = labelled.groupBy("lang").agg(F.sum(octet_length("text")))
    sizes = sorted(collect_small_table(totals, "languages", MAX_LANGUAGES))
    fraction_rows = [
        (lang, lang_idx, training_bytes / size)
        for lang_idx, (lang, size) in enumerate(sizes)
    ]
    fractions = create_literal_df(
        docs.sparkSession, fraction_rows, "lang string, language long, share double"
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sample = (
        labelled.join(broadcast(fractions), "lang")
        .filter(sample_key < col("share"))
        .select("language", "text")
    )

    counts = sample.mapInArrow(
        lambda batches: map(_count_ngrams, split_text_batches(batches, 2**21)),
        "language long, gram long, count long",
    )
    sampled_bytes = lit([min(size, training_bytes) for _, size in sizes]).cast(
        "array<long>"
    )
    rate = F.sum("count") / sampled_bytes[col("language")]
    rates = (
        counts.repartition("gram").groupBy("gram", "language").agg(rate.alias("rate"))
    )
    with_max_rate = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    members = with_max_rate.filter(
        col("rate") >= min_relative_rate * col("highest")
    ).select("language", "gram")
    shape = (max(1, -(-len(sizes) // 8)), 2**_FILTER_BITS)
    slices = reduce_arrays(
        members, _insert_into_filters, shape, np.uint8, np.bitwise_or
    )

    fill_ratio = (
        np.concatenate(
            [np.bincount(bits, minlength=256) @ _BITS_OF_BYTE for bits in slices]
        )
        / 2**_FILTER_BITS
    )
    return LanguageFilters(
        tuple(lang for lang, _ in sizes),
        slices,
        fill_ratio[: len(sizes)] ** len(_HASH_FACTORS),
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language of the full text, and `score`, the fraction of its n-grams found in that language.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the filters have no languages.
    Ties are broken alphabetically.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)

    def predict(texts: pa.Array) -> pa.Array:
        labels = pa.array([*broadcast_filters.value.languages, UNDETERMINED])
        coverage = np.column_stack(
            [broadcast_filters.value.coverage(texts), np.zeros(len(texts))]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, coverage.argmax(axis=1), len(labels) - 1)
        scores = coverage[np.arange(len(texts)), best]
        return pc.make_struct(
            labels.take(best), scores, field_names=["lang_pred", "score"]
        )

    prediction = apply_text_udf(predict, "lang_pred string, score double", "text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_padded_utf8_buffer(pc.utf8_lower(texts), _LETTERS_ONLY)


def _extract_ngrams(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at each byte and the indices of those with a double space, including all that span two texts."""
    ngrams = sliding_byte_view(data, "<u8")[:-1] & np.uint64(2 ** (8 * order) - 1)
    double_space = (data[:-1] == SPACE) & (data[1:] == SPACE)
    return ngrams, np.flatnonzero(
        np.any([double_space[i : i + len(ngrams)] for i in range(order - 1)], axis=0)
    )


def _bloom_positions(ngrams: np.ndarray) -> np.ndarray:
    positions = _HASH_FACTORS[:, None] * ngrams
    positions >>= np.uint64(64 - _FILTER_BITS)
    return positions.view(np.int64)


def _count_ngrams(portion: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = _extract_letters(portion["text"])
    language_bits = np.repeat(portion["language"].to_numpy() << 48, np.diff(offsets))
    counts_by_order = []
    for order in _NGRAM_ORDERS:
        ngrams, invalid_indices = _extract_ngrams(data, order)
        counts_by_order.append(
            count_values(
                np.delete(ngrams.view(np.int64) | language_bits, invalid_indices)
            )
        )
    keys, counts = map(np.concatenate, zip(*counts_by_order))
    return pa.record_batch(
        {"language": keys >> 48, "gram": keys & (2**48 - 1), "count": counts}
    )


def _insert_into_filters(slices: np.ndarray, members: pa.RecordBatch) -> None:
    language = members["language"].to_numpy()
    for positions in _bloom_positions(members["gram"].to_numpy().view(np.uint64)):
        np.bitwise_or.at(
            slices, (language >> 3, positions), (1 << (language & 7)).astype(np.uint8)
        )
