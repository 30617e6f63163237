"""Task-level operations for the neighbour graph: score and rank the neighbour lists of a bounded block of nodes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakegrade.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from lakegrade.operators.matrices import to_matrix, to_normalised_matrix

NEIGHBOUR_LIST_SCHEMA = (
    "node long, others array<long>, scores array<float>, fresh array<boolean>"
)
BEAM_SCHEMA = "node long, embedding array<float>, beam array<long>, scores array<double>, open array<long>"

_LISTS_PER_BATCH = 256


class Edges(NamedTuple):
    """Directed edges with cosine scores. `fresh` marks targets not yet compared with the node's other neighbours."""

    node: np.ndarray
    other: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, neighbours: pa.Table) -> Edges:
        """Flatten `NEIGHBOUR_LIST_SCHEMA` rows into edges."""
        sources = np.repeat(
            neighbours["node"].to_numpy(),
            pc.list_value_length(neighbours["others"]).to_numpy(),
        )
        return cls(
            sources,
            *(
                pc.list_flatten(neighbours[name]).to_numpy()
                for name in ("others", "scores", "fresh")
            ),
        )

    def take(self, indices: np.ndarray) -> Edges:
        """Return the edges at `indices`."""
        return Edges(*(column[indices] for column in self))

    def best(self, k: int) -> Edges:
        """Return the top `k` distinct edges per node, by node then nearest first. Fresh only if all duplicates are."""
        sources, targets = (
            np.unique(column, return_inverse=True)[1]
            for column in (self.node, self.other)
        )
        edge_keys = sources * len(targets) + targets
        order = np.argsort(edge_keys)
        run_starts = np.flatnonzero(run_start_mask(edge_keys[order]))
        score = np.maximum.reduceat(self.score[order], run_starts)
        fresh = np.minimum.reduceat(self.fresh[order], run_starts)
        distinct = self.take(order[run_starts])._replace(score=score, fresh=fresh)
        sources = sources[order[run_starts]]
        rank_order = np.argsort(4.0 * sources - score, kind="stable")
        return distinct.take(rank_order[concat_ranges(0, np.bincount(sources)) < k])

    def to_lists(self) -> pa.Table:
        """Group the edges into one `NEIGHBOUR_LIST_SCHEMA` row per node. They must already be sorted by node."""
        run_starts = np.flatnonzero(run_start_mask(self.node))
        list_columns = [
            to_list_array(column, np.append(run_starts, len(self.node)))
            for column in self[1:]
        ]
        return pa.table(
            [self.node[run_starts], *list_columns],
            ["node", "others", "scores", "fresh"],
        )


def propose_neighbours(
    candidates: pa.Table, node_vectors: pa.Table, degree: int
) -> pa.Table:
    """Compare each list's members pairwise and propose the edges that score above a node's `worst` neighbour."""
    node_vectors = node_vectors.sort_by("node")
    ids = node_vectors["node"].to_numpy()
    unit_vectors = to_normalised_matrix(node_vectors["embedding"]).astype(np.float32)
    worst_scores = node_vectors["worst"].to_numpy()
    sizes = pc.list_value_length(candidates["others"]).to_numpy()
    mask = np.arange(sizes.max()) < sizes[:, None]
    members = np.zeros(mask.shape, np.int32)
    fresh = np.zeros(mask.shape, bool)
    members[mask] = np.searchsorted(
        ids, pc.list_flatten(candidates["others"]).to_numpy()
    )
    fresh[mask] = pc.list_flatten(candidates["fresh"]).to_numpy()

    edge_batches = []
    for start in range(0, len(members), _LISTS_PER_BATCH):
        batch, batch_mask, batch_fresh = (
            array[start : start + _LISTS_PER_BATCH] for array in (members, mask, fresh)
        )
        vectors = unit_vectors[batch]
        scores = vectors @ vectors.swapaxes(1, 2).copy()
        is_better = (
            scores > np.where(batch_mask, worst_scores[batch], np.inf)[:, :, None]
        ) & batch_mask[:, None]
        is_better &= (batch_fresh[:, :, None] | batch_fresh[:, None]) & ~np.eye(
            batch.shape[1], dtype=bool
        )
        row, source, target = np.unravel_index(
            np.flatnonzero(is_better), is_better.shape
        )
        edge_batches.append(
            (
                batch[row, source],
                batch[row, target],
                scores[row, source, target],
                np.ones(len(row), bool),
            )
        )
    proposals = Edges(*map(np.concatenate, zip(*edge_batches))).best(degree)
    return proposals._replace(
        node=ids[proposals.node], other=ids[proposals.other]
    ).to_lists()


def keep_nearest(neighbours: pa.Table, degree: int) -> pa.Table:
    """Keep each node's `degree` nearest edges and add `reversed` copies, capped at `degree` per node and block."""
    nearest = Edges.of(neighbours).best(degree)
    tables = (
        nearest.to_lists(),
        nearest._replace(node=nearest.other, other=nearest.node)
        .best(degree)
        .to_lists(),
    )
    return pa.concat_tables(tables).append_column(
        "reversed", pa.array(np.repeat([False, True], [*map(len, tables)]))
    )


def merge_reverse_neighbours(neighbours: pa.Table, degree: int) -> pa.Table:
    """Merge each node's forward neighbours with its `degree` nearest reverse neighbours."""
    forward, reverse = (
        Edges.of(neighbours.filter(pc.field("reversed") == is_reversed))
        for is_reversed in (False, True)
    )
    return (
        Edges(*map(np.concatenate, zip(forward, reverse.best(degree))))
        .best(2 * degree)
        .to_lists()
    )


def advance_beam_search(
    rows: pa.Table, node_vectors: pa.Table, beam_width: int, stable_top_n: int
) -> pa.Table:
    """Run one beam search step: score each query's candidates (`others`) and keep the best `beam_width` as its beam.

    Newly added nodes form the next frontier (`open`), which is empty if none of them ranks in the top `stable_top_n`.
    """
    queries = rows.filter(pc.field("embedding").is_valid()).sort_by("node")
    candidates = rows.filter(pc.field("others").is_valid()).sort_by("node")
    query_indices = np.searchsorted(
        queries["node"].to_numpy(), candidates["node"].to_numpy()
    )
    sizes = pc.list_value_length(candidates["others"]).to_numpy()
    offsets = lengths_to_offsets(
        np.bincount(query_indices[parent_indices(sizes)], minlength=len(queries))
    )
    id_order = np.argsort(node_vectors["node"].to_numpy())
    vectors = to_matrix(node_vectors["embedding"])
    ids = node_vectors["node"].to_numpy()[id_order]

    beams, scores, frontiers = [], [], []
    for index, candidate_ids in enumerate(
        np.split(pc.list_flatten(candidates["others"]).to_numpy(), offsets[1:-1])
    ):
        beam, beam_scores = (
            queries[name][index].values.to_numpy() for name in ("beam", "scores")
        )
        new_ids = np.setdiff1d(candidate_ids, beam)
        previous_size = len(beam)
        if len(new_ids):
            query = to_normalised_matrix(queries["embedding"][index : index + 1])
            new_vectors = vectors[id_order[np.searchsorted(ids, new_ids)]].astype(
                np.float64
            )
            cosines = (new_vectors * query).sum(axis=1) / np.linalg.norm(
                new_vectors, axis=1
            )
            beam = np.append(beam, new_ids)
            beam_scores = np.append(beam_scores, cosines)
        order = np.lexsort((beam, -beam_scores))[:beam_width]
        beams.append(beam[order])
        scores.append(beam_scores[order])
        frontiers.append(
            beam[order[order >= previous_size]]
            if (order[:stable_top_n] >= previous_size).any()
            else beam[:0]
        )
    beam_columns = {"beam": beams, "scores": scores, "open": frontiers}
    return pa.table(
        {"node": queries["node"], "embedding": queries["embedding"], **beam_columns}
    )
