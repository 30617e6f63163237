"""Re-Pair grammar compression (Larsson and Moffat, 1999) for the token ids of one shard.

Re-Pair replaces the most frequent adjacent pair with a new symbol until no rule would save space. Here each sweep
replaces all pairs whose count is within a factor of the highest, and overlaps are resolved in favour of the more
frequent pair. This approximates the original algorithm's replacement order in about ten sweeps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakegrade.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, run_start_mask

# Storing a rule (its two symbols and its length) takes as much space as four symbols.
MIN_PAIR_COUNT = 5
_SWEEP_FACTOR = 6
_MIN_GAIN = 0.01
_MAX_UINT16_SYMBOLS = 2**16
_LOOKUP_BITS = 19


@dataclass(frozen=True)
class Grammar:
    """A grammar in which terminal `s` maps to token id `alphabet[s]` and nonterminal `s` to `rules[s - len(alphabet)]`.

    `lengths` holds each rule's expanded length in tokens, and `sequence` is the compressed symbol sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the token ids in `[start, end)`, using the rule lengths to skip symbols outside that range."""
        num_terminals = len(self.alphabet)
        symbol_lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.lengths]
        )
        left, right = (
            np.concatenate([np.arange(num_terminals), side]) for side in self.rules.T
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        end = offsets[-1] if end is None else min(end, offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - offsets[first]

        expanded = np.empty(max(offsets[last] - offsets[first], 0), np.int64)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= num_terminals)
            symbols = symbols[nonterminal_indices]
            positions = positions[nonterminal_indices]
            left_symbols = left[symbols]
            symbols = np.concatenate([left_symbols, right[symbols]])
            positions = np.concatenate(
                [positions, positions + symbol_lengths[left_symbols]]
            )
        return self.alphabet[expanded[start - offsets[first] : end - offsets[first]]]

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise the arrays as little-endian unsigned integers: 16-bit for symbols if all fit, otherwise 32-bit."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.lengths))
        dtypes = {
            "alphabet": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialise the output of `to_bytes`."""
        ids = np.frombuffer(alphabet, "<u4")
        rule_lengths = np.frombuffer(lengths, "<u4")
        symbol_dtype = _symbol_dtype(len(ids) + len(rule_lengths))
        return cls(
            ids,
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            rule_lengths,
            np.frombuffer(sequence, symbol_dtype),
        )


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that expands to `ids`. Rules are added while they save space and fit the symbol dtype."""
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present).astype("<u4")
    symbol_dtype = _symbol_dtype(len(alphabet))
    sequence = (np.cumsum(present) - 1).astype(symbol_dtype)[ids]
    rules = np.empty((0, 2), symbol_dtype)
    symbol_lengths = np.ones(len(alphabet), np.int64)
    min_count = MIN_PAIR_COUNT
    while num_free_symbols := np.iinfo(symbol_dtype).max + 1 - len(symbol_lengths):
        pairs = _pack_adjacent_pairs(sequence)
        frequent_pairs, min_count = _select_frequent_pairs(pairs, min_count)
        frequent_pairs = frequent_pairs[:num_free_symbols]
        positions, ranks = _find_pair_occurrences(pairs, frequent_pairs)
        saves_space = (
            np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
        )
        to_replace = np.flatnonzero(saves_space[ranks])
        positions = positions[to_replace]
        ranks = ranks[to_replace]

        new_rules = frequent_pairs[saves_space].view(symbol_dtype).reshape(-1, 2)
        sequence[positions] = (len(symbol_lengths) - 1 + np.cumsum(saves_space))[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[new_rules].sum(axis=1)]
        )
        if min_count == MIN_PAIR_COUNT and len(positions) <= _MIN_GAIN * len(sequence):
            break
        min_count = max(min_count // _SWEEP_FACTOR, MIN_PAIR_COUNT)
    return Grammar(alphabet, rules, symbol_lengths[len(alphabet) :], sequence)


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= _MAX_UINT16_SYMBOLS else "<u4")


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    widened = sequence.astype(f"<u{2 * sequence.itemsize}")
    return widened[:-1] | widened[1:] << 8 * sequence.itemsize


def _select_frequent_pairs(pairs: np.ndarray, min_count: int) -> tuple[np.ndarray, int]:
    """Return the pairs for one sweep, most frequent first, and the count threshold used (at least `min_count`)."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[min_count - 1 :].compress(
        sorted_pairs[min_count - 1 :]
        == sorted_pairs[: max(len(sorted_pairs) - min_count + 1, 0)]
    )
    run_starts = np.flatnonzero(run_start_mask(repeats))
    counts = np.diff(run_starts, append=len(repeats)) + min_count - 1
    min_count = max(min_count, int(counts.max(initial=0)) // _SWEEP_FACTOR**2)
    return (
        repeats[
            run_starts[
                np.argsort(-counts, kind="stable")[
                    : np.count_nonzero(counts >= min_count)
                ]
            ]
        ],
        min_count,
    )


def _find_pair_occurrences(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and ranks of non-overlapping frequent pairs. Hash collisions defer a pair to a later sweep."""

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(int(GOLDEN_RATIO_64) >> 64 - bits)
            >> bits - _LOOKUP_BITS
        )

    sentinel = len(frequent_pairs)
    rank_table = np.full(2**_LOOKUP_BITS, sentinel, np.min_scalar_type(sentinel))
    rank_table[hash_to_slot(frequent_pairs)[::-1]] = np.arange(sentinel)[::-1]
    ranks = rank_table.take(hash_to_slot(pairs))
    is_match = np.resize(frequent_pairs, sentinel + 1).take(ranks) == pairs
    np.maximum(ranks, ~is_match * ranks.dtype.type(sentinel), out=ranks)

    is_selected = ranks < sentinel
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    # Overlapping pairs in a run of one symbol have equal rank, so select every other one.
    tied = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(tied - np.arange(len(tied))), tied, 0)
    )
    is_selected[tied[(tied - run_start) % 2 == 0]] = False
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions].astype(np.int64)
