"""SetSketch (Ertl, 2021): mergeable sketches with 16-bit registers for estimating cardinality and similarity.

Each element draws an exponentially distributed value per register. A register stores the minimum, quantised to a power
of `BASE`. With a base this close to 1, the probability that two sets agree in a register approximates their Jaccard
similarity, as in MinHash, using a quarter of the memory.
"""

from __future__ import annotations

import numpy as np

from lakegrade.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, chunk_slices

BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes. An empty set has all-zero registers."""
    sizes = np.diff(offsets)
    minima = np.full((len(sizes), num_registers), np.inf)
    for chunk in chunk_slices(np.maximum(sizes, 4 * num_registers), 2**15):
        _update_minima(
            minima[chunk],
            elements[offsets[chunk.start] : offsets[chunk.stop]],
            parent_indices(sizes[chunk]),
        )
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 2**16 - 1).astype(
        REGISTER_TYPE
    )


def _update_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `minima` in place. Each element draws ascending values with exponential gaps, each for a random register.

    An element stops early once it exceeds its set's largest minimum, which takes only one or two draws in a large set.
    """
    num_registers = minima.shape[1]
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        bits = mix64(
            np.arange(num_draws + 1, 2 * num_draws + 2, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + elements
        ).view(np.int64)
        gaps = np.log(((bits & (2**40 - 1)) + 0.5) / 2**40) / (-RATE * num_registers)
        values = last_values + np.cumsum(gaps, axis=0)
        flat_indices = set_ids * num_registers + (
            (bits >> 40 & (2**24 - 1)) * num_registers >> 24
        )
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        num_draws = 2 * num_draws + 1


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_cardinality(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each set. Intended for merged sketches, whose exact size is unknown."""
    return (1 - 1 / BASE) / (
        RATE * np.log(BASE) * (BASE ** -sketches.astype(np.float64)).mean(axis=-1)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity of non-empty sets by comparing their registers.

    Given relative set sizes `u` and `v`, a `left` register is greater with probability `u - vJ` and less with
    probability `v - uJ`, up to terms of order `BASE - 1`. The likelihood peaks at the smaller root of a quadratic.
    """
    u = left_size / (left_size + right_size)
    v = 1 - u
    p_greater = (left > right).mean(axis=-1)
    p_less = (left < right).mean(axis=-1)
    u_term = u * u * (1 - p_greater)
    v_term = v * v * (1 - p_less)
    return (
        u_term
        + v_term
        - np.sqrt((u_term - v_term) ** 2 + 4 * p_greater * p_less * (u * v) ** 2)
    ) / (2 * u * v)
