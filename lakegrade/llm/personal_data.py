"""Detect personal data (PII) in full texts with regex patterns and a trained character-level tagger.

The tagger is trained on labelled spans, or on pattern matches when no labels exist. Training augments some spans with
alternative formats, so the tagger also finds what the patterns miss, such as `ann [at] example.org` or a phone number
without its country code. Each text is tagged in overlapping windows, and the predictions are then merged.

A null or empty text has no spans, and long texts are not truncated. Every row gets its own result, even if its id is
null or duplicated. Other columns pass through, except that an existing `spans` column is replaced. Empty input produces
no tagger and no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    instr,
    lit,
    nullif,
    octet_length,
    pmod,
    posexplode,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakegrade.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from lakegrade.llm.personal_patterns import (
    PII_KINDS,
    PII_PREFILTER_PATTERN,
    Span,
    is_plausible,
    find_pattern_spans,
    randomize_format,
)
from lakegrade.llm.tagger import Tagger, to_symbols, train
from lakegrade.llm.texts import null_to_empty, apply_text_udf
from lakegrade.operators.skew import top_n_per_group

EXAMPLES_PER_KIND = 2000
WINDOW = 384
OVERLAP = 48

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_WINDOWS_PER_BATCH = 512
_EXAMPLES_PER_SEQUENCE = 16
_CONTEXT = 40
_TRAINING_SHAPE = (48, 96)
# Number formats for negative examples: dates, times, amounts, versions and codes. # is a digit, x a hex digit.
_NON_PII_FORMATS = (
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "####-##-## ##:##:##",
    "####-####",
    "(####)",
    "##:##",
    "#",
    "##",
    "###",
    "####",
    "######",
    "#,###,###.##",
    "$##.##",
    "+#.#%",
    "#.#",
    "#.##.#",
    "[##]",
    "@xxxxx",
    "x" * 16,
    "x" * 32,
)


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Label each `text` with its pattern-matched `spans`. The Luhn check is skipped, as the tagger cannot learn it."""

    def label(texts: pa.Array) -> pa.Array:
        return _spans_to_arrow(
            [
                [(span, True) for span in spans]
                for spans in _match_patterns(texts, check_cards=False)
            ]
        )

    return docs.select(
        "text", apply_text_udf(label, _SPANS_TYPE, "text").alias("spans")
    )


def fit_tagger(
    labelled: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    steps: int = 700,
    hidden_size: int = 12,
    seed: int = 0,
) -> Tagger | None:
    """Train a tagger on texts with `spans` (`kind`, `start`, `end`). Return None if there are no spans.

    Training uses a random sample of at most `examples_per_kind` distinct spans of each kind, each with its context. The
    same limit applies to excerpts from random positions and to excerpts around numbers in texts without spans.
    """
    examples = _sample_examples(labelled, examples_per_kind, seed)
    if not any(example.spans for example in examples):
        return None
    untrained = Tagger.untrained(
        len(PII_KINDS), hidden_size, 8, np.random.default_rng(seed)
    )
    return train(untrained, _training_batches(examples, Random(seed)), steps)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add a `spans` column with the PII detected in each row's full `text`, sorted by kind and then start.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and `by_pattern`. All pattern matches are
    included. A tagger prediction is added only if it overlaps no pattern match and holds a plausible value.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        strings, spans_per_text = texts.to_pylist(), []
        predictions = tag_texts(tagger, strings) if tagger else [[] for _ in strings]
        for text, pattern_spans, tagger_spans in zip(
            strings, _match_patterns(texts), predictions
        ):
            extra_spans = (
                _filter_tagger_spans(text, pattern_spans, tagger_spans)
                if tagger_spans
                else []
            )
            spans_per_text.append(
                sorted(
                    [(span, True) for span in pattern_spans]
                    + [(span, False) for span in extra_spans]
                )
            )
        return _spans_to_arrow(spans_per_text)

    return docs.withColumn("spans", apply_text_udf(detect_spans, _SPANS_TYPE, "text"))


def redact_spans(text_column: str = "text", spans_column: str = "spans") -> Column:
    """Replace each span with a placeholder for its kind, such as `<email>`. Overlapping spans share one placeholder."""

    def redact(text: str | None, spans: list[dict] | None) -> str | None:
        parts, position = [], 0
        for span in sorted(spans or [], key=lambda span: span["start"]):
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"<{span['kind']}>"]
            position = max(position, span["end"])
        return text and "".join(parts) + text[position:]

    def redact_all(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, texts.to_pylist(), spans_per_text.to_pylist()), pa.string()
        )

    return arrow_udf(redact_all, "string")(text_column, spans_column)


def tag_texts(
    tagger: Tagger, texts: list[str], window_size: int = WINDOW, overlap: int = OVERLAP
) -> list[list[Span]]:
    """Return the tagger's predicted spans for each text, sorted and non-overlapping."""
    stride = window_size - overlap
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = np.maximum(-(-(lengths + 2 - overlap) // stride), 1)
    padded_sizes = window_counts * stride + overlap
    # Prefix each text with one space, and pad its last window with spaces.
    symbols = to_symbols(
        "".join(f" {text}".ljust(size) for text, size in zip(texts, padded_sizes))
    )
    doc_indices = parent_indices(window_counts)
    window_numbers = concat_ranges(0, window_counts)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, window_size)[
        lengths_to_offsets(padded_sizes)[doc_indices] + window_numbers * stride
    ]

    predictions: list[list[Span]] = [[] for _ in texts]
    for batch in np.array_split(
        np.arange(len(windows)), -(-len(windows) // _WINDOWS_PER_BATCH)
    ):
        tags = tagger.decode(np.ascontiguousarray(windows[batch].T)).T
        for index in batch[tags.any(axis=1)]:
            doc_index = doc_indices[index]
            offset = int(window_numbers[index]) * stride - 1
            # Leave spans entirely in the outer half of an overlap to the adjacent window, which has more context.
            core_start = overlap // 2 if window_numbers[index] else 1
            core_end = (
                window_size - overlap // 2
                if window_numbers[index] < window_counts[doc_index] - 1
                else lengths[doc_index] - offset
            )
            for kind, start, end in _tags_to_spans(tags[index - batch[0]]):
                if end > core_start and start < core_end:
                    predictions[doc_index].append(
                        Span(
                            kind,
                            max(start + offset, 0),
                            min(end + offset, len(texts[doc_index])),
                        )
                    )
    return [_merge_overlapping_spans(spans) for spans in predictions]


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Convert BIO tags to spans. A span starts at a begin tag or at the window's edge."""
    is_continuation = np.append((tags > 0) & (tags % 2 == 0), False)
    is_continuation[0] = False
    starts = np.flatnonzero((tags > 0) & ~is_continuation[:-1])
    ends = np.flatnonzero((tags > 0) & ~is_continuation[1:]) + 1
    return [
        Span(int(tags[start] - 1) // 2, start, end)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans into their union, keeping the kind of the longer one."""
    merged: list[Span] = []
    for current in sorted(spans, key=lambda span: span.start):
        if merged and current.start < merged[-1].end:
            previous = merged.pop()
            longer = max(previous, current, key=lambda span: span.end - span.start)
            current = Span(longer.kind, previous.start, max(previous.end, current.end))
        merged.append(current)
    return merged


def _filter_tagger_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> Iterator[Span]:
    pattern_mask = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = True
    for kind, start, end in tagger_spans:
        inside_word = PII_KINDS[kind] != "email" and (
            text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        )
        if (
            not pattern_mask[start:end].any()
            and not inside_word
            and is_plausible(kind, text[start:end])
        ):
            yield Span(kind, start, end)


def _match_patterns(texts: pa.Array, check_cards: bool = True) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    return [
        find_pattern_spans(text.as_py(), check_cards) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def _spans_to_arrow(spans_per_text: list[list[tuple[Span, bool]]]) -> pa.Array:
    rows = [
        [
            (PII_KINDS[kind], start, end, by_pattern)
            for (kind, start, end), by_pattern in spans
        ]
        for spans in spans_per_text
    ]
    return pa.array(rows, pa.list_(_ARROW_SPAN_TYPE))


def _sample_examples(
    labelled: DataFrame, examples_per_kind: int, seed: int
) -> list[Row]:
    """Sample excerpts (`text`, `spans`) around a random span of each kind, a random position and a non-PII digit."""
    supported_spans = F.filter(
        coalesce("spans", F.array()), lambda span: span["kind"].isin(*PII_KINDS)
    )
    texts = labelled.select(
        null_to_empty("text").alias("text"), supported_spans.alias("spans")
    )
    texts = texts.withColumn("lot", xxhash64(lit(seed), "text"))

    def sample_span(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        sampled_span = get(
            spans, pmod("lot", greatest(F.size(spans), lit(1))).cast("int")
        )
        return F.array(sampled_span["start"], sampled_span["end"])

    non_pii_position = when(F.size("spans") == 0, nullif(instr("text", "1"), lit(0)))
    positions = [
        F.array(position, position)
        for position in (pmod("lot", octet_length("text") + 1), non_pii_position)
    ]
    centres = posexplode(F.array(*map(sample_span, PII_KINDS), *positions)).alias(
        "kind", "centre"
    )
    start = greatest(col("centre")[0] - _CONTEXT, lit(0))
    end = col("centre")[1] + _CONTEXT
    excerpt_spans = F.filter(
        "spans", lambda span: (span["end"] > start) & (span["start"] < end)
    )
    relative_spans = transform(
        excerpt_spans,
        lambda span: struct(span["start"] - start, span["end"] - start, span["kind"]),
    )
    excerpt = substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    with_centres = texts.select("*", centres).filter(col("centre")[0].isNotNull())
    excerpts = with_centres.select(
        "kind", "lot", excerpt.alias("text"), array_sort(relative_spans).alias("spans")
    )
    # Sample a few rows from each of many hash buckets, so no task receives more than a few excerpts per partition.
    bucket = pmod(
        xxhash64("lot"), lit(max(examples_per_kind // _EXAMPLES_PER_SEQUENCE, 1))
    )
    sample = top_n_per_group(
        excerpts.withColumn("lane", bucket),
        ["kind", "lane"],
        ["lot"],
        min(examples_per_kind, _EXAMPLES_PER_SEQUENCE),
    )
    return [
        example
        for example, _ in groupby(
            sorted(sample.select("kind", "text", "spans").collect())
        )
    ]


def _training_batches(
    examples: list[Row], rng: Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of examples balanced by kind, concatenated and split into windows regardless of their boundaries."""
    examples_by_kind = [
        list(group) for _, group in groupby(examples, lambda example: example.kind)
    ]
    chars_per_batch = _TRAINING_SHAPE[0] * _TRAINING_SHAPE[1]
    while True:
        parts, tags = [], bytearray()
        while len(tags) < chars_per_batch:
            for part, kind in _augment_example(
                rng.choice(rng.choice(examples_by_kind)), rng
            ):
                parts.append(part)
                tags += (
                    bytes(len(part))
                    if kind is None
                    else bytes([2 * kind + 1] + [2 * kind + 2] * (len(part) - 1))
                )
        symbols_and_tags = (to_symbols("".join(parts)), np.frombuffer(tags, np.uint8))
        yield tuple(
            array[:chars_per_batch].reshape(_TRAINING_SHAPE).T
            for array in symbols_and_tags
        )


def _augment_example(example: Row, rng: Random) -> Iterator[tuple[str, int | None]]:
    """Yield (text, kind) parts, randomly reformatting spans, adding punctuation and appending a non-PII number."""
    position = rng.randrange(max(example.spans[0][0], 0) + 1) if example.spans else 0
    for start, end, kind_name in example.spans:
        kind = PII_KINDS.index(kind_name)
        value = example.text[max(start, position) : end]
        if value:
            is_complete = len(value) == end - start
            prefix, suffix = rng.choice(
                [("", "")] * 4
                + [("", "."), ("", ","), ("<", ">"), (": ", "\n"), ("=", ";")]
            )
            yield example.text[position : max(start, position)] + prefix, None
            yield is_complete and rng.random() < 0.6 and randomize_format(
                kind, value, rng
            ) or value, kind
            yield suffix, None
            position = end
    yield example.text[position : position + rng.randint(1, 2 * _CONTEXT)], None
    yield " " * rng.choice([1] * 8 + [2, _CONTEXT]), None
    if rng.random() < 0.5:
        yield re.sub(
            "x", lambda _: rng.choice("0000000000abcdef"), rng.choice(_NON_PII_FORMATS)
        ).replace("#", "0"), None
        yield rng.choice([" ", ", ", ". "]), None
