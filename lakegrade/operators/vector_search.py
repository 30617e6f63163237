"""Top-k cosine search where both the questions and the index may be large.

Equal questions are searched once. Each first visits its nearest cell. The k-th best cosine there is a floor, and a
second trip goes only to the cells that may reach it. In a cell, questions and vectors meet in tiles of bounded size, so
a crowded one is spread over many tasks. A tile is one matrix product, from which at most k rows per question come out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    sort_array,
    struct,
)

from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.matrices import get_row_block_slices, to_normalised_matrix
from lakegrade.operators.skew import (
    SALT,
    top_n_per_group,
    with_salt,
    get_shuffle_partitions,
)
from lakegrade.operators.vector_index import (
    VectorIndex,
    fingerprint,
    filter_valid_embeddings,
)
from lakegrade.workspace import checkpoint_dataframe

TILE_SIZE = 8192

# How far a cell may reach toward a question, as `Cells.that_may_reach` explains.
EXACT = 1.0
APPROXIMATE = 0.5

_HITS_SCHEMA = "question_id bigint, hit_rank int, id string, cosine double"


def find_nearest_neighbours(
    questions: DataFrame,
    index: VectorIndex,
    k: int,
    reach: float = EXACT,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """The `k` nearest vectors of each stored (`question_id`, `embedding`): `question_id`, `hit_rank`, `id`, `cosine`.

    Cosines compare at nine places, and ties go to the lower id. A `reach` below 1 skips more cells and may miss a hit.
    """
    cells = index.cells
    if not cells.sizes.any():
        return create_literal_df(questions.sparkSession, [], _HITS_SCHEMA)
    asked = with_salt(filter_valid_embeddings(questions), "question_id").withColumn(
        "_query", fingerprint()
    )
    distinct = asked.groupBy("_query").agg(
        F.first("embedding").alias("embedding"), collect_set(SALT).alias(SALT)
    )
    queries = checkpoint_dataframe(
        distinct.withColumn(
            "_cells", _select_cells_to_probe(lambda units, _: cells.nearest(units, k))
        )
    )
    near = _match_in_tiles(queries, index, k, tile_side)

    best_first = F.slice(
        sort_array(collect_list(struct(_distance(), "id", "cosine"))), 1, k
    )
    visited = queries.join(
        near.groupBy("_query").agg(best_first.alias("_near")), "_query"
    )
    further = _select_cells_to_probe(
        partial(cells.that_may_reach, reach=reach), floor=array_min("_near.cosine")
    )
    queries = checkpoint_dataframe(
        visited.withColumn("_cells", array_except(further, "_cells"))
    )
    found = queries.select("_query", explode("_near").alias("hit")).select(
        "_query", "hit.id", "hit.cosine"
    )
    found = found.union(_match_in_tiles(queries, index, k, tile_side))

    def best_of(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(candidates, ["_query"], [_distance(), "id"], k)

    best = best_of(_expand_duplicate_hits(best_of(found), index, k))
    for_each_salt = best.join(queries.select("_query", SALT), "_query").withColumn(
        SALT, explode(SALT)
    )
    hits = asked.select("question_id", "_query", SALT).join(
        for_each_salt, ["_query", SALT]
    )
    return hits.select("question_id", col("_place").alias("hit_rank"), "id", "cosine")


def _distance() -> Column:
    return -rint(col("cosine") * 1e9).cast("long")


def _expand_duplicate_hits(hits: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Add the copies of each hit. Ties go to the lower id, so no later copy than the k-th can be among the best."""
    copies = (
        top_n_per_group(index.copies, ["id"], ["copy"], k)
        .groupBy("id")
        .agg(collect_list("copy").alias("copies"))
    )
    everyone = array_prepend(coalesce("copies", array()), col("id"))
    return hits.join(copies, "id", "left").select(
        "_query", explode(everyone).alias("id"), "cosine"
    )


def _select_cells_to_probe(
    choose: Callable[[np.ndarray, np.ndarray], np.ndarray], floor: Column | float = -1.0
) -> Column:
    @arrow_udf("array<int>")
    def cells_to_visit(embeddings: pa.Array, floors: pa.Array) -> pa.Array:
        units = to_normalised_matrix(embeddings)
        lowest = floors.to_numpy()
        blocks = (
            choose(units[first:][:64], lowest[first:][:64])
            for first in range(0, len(units), 64)
        )
        counts, cells = zip(
            *((chosen.sum(axis=1), np.nonzero(chosen)[1]) for chosen in blocks)
        )
        offsets = np.append(0, np.concatenate(counts).cumsum())
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(cells).astype(np.int32)
        )

    return cells_to_visit("embedding", lit(floor))


def _match_in_tiles(
    queries: DataFrame, index: VectorIndex, k: int, tile_side: int
) -> DataFrame:
    """Split each cell's vectors into shards and its questions into lanes; every shard then meets every lane."""
    probes = queries.select("_query", "embedding", explode("_cells").alias("cell"))
    grid = [
        (cell, ceil(index.cells.sizes[cell] / tile_side), ceil(load / tile_side))
        for cell, load in probes.groupBy("cell").count().collect()
    ]
    # One row for each visited cell, which is less than its centre takes.
    tile_counts = broadcast(
        create_literal_df(queries.sparkSession, grid, "cell int, shard int, lane int")
    )

    def tiled(rows: DataFrame, key: str, own: str, other: str) -> GroupedData:
        placed = rows.join(tile_counts, "cell").withColumn(
            own, pmod(F.hash(key), col(own))
        )
        copies = placed.withColumn(other, explode(sequence(lit(0), col(other) - 1)))
        # A tile is little data and much arithmetic, so partitions must not be merged by their size in bytes.
        return copies.repartition(
            get_shuffle_partitions(rows), "cell", "shard", "lane"
        ).groupBy("cell", "shard", "lane")

    def best_of_tile(lane: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        asked, found, cosines = _top_k_matches(
            to_normalised_matrix(lane["embedding"]),
            to_normalised_matrix(shard["embedding"]),
            k,
        )
        return pa.table(
            {
                "_query": lane["_query"].take(asked),
                "id": shard["id"].take(found),
                "cosine": cosines,
            }
        )

    # Members are stored in the order of their cells, so this filter spares a small batch most of the table.
    members = index.members.filter(
        f"cell IN (-1{''.join(f', {cell}' for cell, _, _ in grid)})"
    )
    tiles = tiled(probes, "_query", "lane", "shard").cogroup(
        tiled(members, "id", "shard", "lane")
    )
    return tiles.applyInArrow(
        best_of_tile,
        probes.select("_query").schema.add("id", "string").add("cosine", "double"),
    )


def _top_k_matches(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and cosines of each query's `k` best vectors. Among equals, the earlier row wins."""
    k = min(k, len(vectors))
    found = np.zeros((len(queries), k), dtype=np.int64)
    cosines = np.zeros((len(queries), k))
    scaled = np.ascontiguousarray(vectors.T * 1e9)
    for block in get_row_block_slices(queries, vectors) if k else ():
        scores = queries[block] @ scaled
        np.rint(scores, out=scores)
        for place in range(k):
            found[block, place] = best = scores.argmax(axis=1)
            cosines[block, place] = (queries[block] * vectors[best]).sum(axis=1)
            scores[np.arange(len(best)), best] = -np.inf
    return np.repeat(np.arange(len(queries)), k), found.ravel(), cosines.ravel()
