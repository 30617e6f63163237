"""Approximate nearest neighbours by cosine: beam search on an NN-descent graph (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour's neighbour is likely a neighbour. Starting from small groups formed by
random-hyperplane LSH, each round joins every node's neighbours to their vectors, compares them pairwise, and keeps the
nearest. Identical vectors share one node, and reverse neighbours are capped, so list sizes do not grow with the data.
Lists are processed in blocks, and a vector is shuffled at most once per block. Each round is written to shared storage.

Rows with a null id or an invalid vector are dropped, and duplicate rows count once. Cosine ties are broken by id. Other
columns are not read. Empty input produces an empty graph, and searching it returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    array_repeat,
    array_sort,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakegrade.llm.neighbour_lists import (
    BEAM_SCHEMA,
    NEIGHBOUR_LIST_SCHEMA,
    advance_beam_search,
    propose_neighbours,
    keep_nearest,
    merge_reverse_neighbours,
)
from lakegrade.operators.frames import create_literal_df, union_all
from lakegrade.operators.matrices import to_lists, to_matrix
from lakegrade.operators.skew import (
    top_n_per_group,
    skew_safe_left_join,
    with_group_aggregates,
)
from lakegrade.workspace import ScratchDirectory, checkpoint_dataframe

DEGREE = 32
BEAM_WIDTH = 256

_HASH_TABLES = 4
# Approximate cap on the vector components fetched per block, reached when its lists are disjoint. Search has a higher
# cap because it makes no normalised copy of the vectors.
_BUILD_COMPONENTS = 2**24
_SEARCH_COMPONENTS = 2**25
_COSINE_SENTINEL = -2.0
_TABLES = ("rows", "nodes", "doors")
_SETTINGS_SCHEMA = "dimension long, degree long, cell_bits long, seed long"


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph: indexed `rows`, `nodes` (distinct vectors with neighbours) and search entry points (`doors`)."""

    rows: DataFrame
    nodes: DataFrame
    doors: DataFrame
    dimension: int
    degree: int
    cell_bits: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = DEGREE,
        max_rounds: int = 12,
        min_change: float = 0.2,
        seed: int = 0,
    ) -> NeighbourGraph:
        """Index all rows (`vec_id`, `embedding`), iterating until the fraction of new edges is at most `min_change`.

        A row is dropped if its id is null, or if its vector is null, zero, not of the most common dimension, or has a
        null or non-finite component. Duplicate ids keep the lexicographically smallest vector.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dimension, row_count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        rows = checkpoint_dataframe(_deduplicate_vectors(vectors, dimension))
        cell_bits = int(log2(max(row_count / (2 * degree), 1)))
        num_blocks = _block_count(
            rows, row_count * 2 * degree * dimension / _BUILD_COMPONENTS
        )
        with ScratchDirectory(vectors.sparkSession, "neighbour-graph") as scratch:
            points = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))
            points = scratch.store(
                points.withColumn("cells", _lsh_buckets(dimension, cell_bits, seed))
            )
            neighbours = _run_nn_descent(
                points, degree, num_blocks, max_rounds, min_change, scratch
            )
            nodes = checkpoint_dataframe(
                points.join(neighbours, "node", "left").select(
                    "node", "embedding", "others"
                )
            )
            buckets = points.select(
                "node",
                explode(array_append("cells", xxhash64("embedding"))).alias("cell"),
            )
            entry_points = checkpoint_dataframe(
                buckets.groupBy("cell").agg(array(F.min("node")).alias("others"))
            )
        return cls(rows, nodes, entry_points, dimension, degree, cell_bits, seed)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        beam_width: int = BEAM_WIDTH,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the approximate top `k` per query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id`, `score`.

        The score is the cosine similarity in double precision, and ties go to the smaller id. Queries that would be
        invalid for indexing return no rows. Identical query vectors are searched once.
        """
        valid_queries = _deduplicate_vectors(queries, self.dimension)
        node_members = top_n_per_group(self.rows, ["embedding"], ["vec_id"], k + 1)
        node_members = node_members.select(
            "vec_id",
            F.min("vec_id").over(Window.partitionBy("embedding")).alias("beam"),
        )
        with ScratchDirectory(queries.sparkSession, "graph-search") as scratch:
            beams = self._walk(
                valid_queries,
                max(beam_width, k + 1),
                max(beam_width // 6, k + 1),
                scratch,
            )
            nearest = beams.select(
                "embedding", inline(F.slice(arrays_zip("beam", "scores"), 1, k + 1))
            )
            sorted_hits = array_sort(
                collect_list(struct((-col("scores")).alias("distance"), "vec_id"))
            )
            hits = (
                nearest.join(node_members, "beam")
                .groupBy("embedding")
                .agg(sorted_hits.alias("hits"))
            )
            query_hits = skew_safe_left_join(
                valid_queries, hits, "embedding", "vec_id"
            ).withColumnRenamed("vec_id", "query_id")
            eligible_hits = (
                F.filter("hits", lambda hit: hit["vec_id"] != col("query_id"))
                if skip_own_id
                else "hits"
            )
            ranked = query_hits.select(
                "query_id",
                posexplode(F.slice(eligible_hits, 1, k)).alias("place", "hit"),
            )
            rank = (col("place") + 1).alias("rank")
            score = (-col("hit.distance")).alias("score")
            return checkpoint_dataframe(
                ranked.select("query_id", rank, "hit.vec_id", score)
            )

    def save(self, path: str) -> None:
        """Write the graph as Parquet under `path`, which must not already contain one."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [(self.dimension, self.degree, self.cell_bits, self.seed)]
        create_literal_df(
            self.rows.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourGraph:
        """Load a graph written by `save`."""
        tables = [spark.read.parquet(f"{path}/{name}") for name in _TABLES]
        return cls(*tables, *spark.read.parquet(f"{path}/settings").first())

    def _walk(
        self,
        queries: DataFrame,
        beam_width: int,
        stable_top_n: int,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Run beam search for all queries at once, one hop per join, until each top `stable_top_n` stops changing."""
        distinct_queries = queries.groupBy("embedding").agg(
            F.min("vec_id").alias("node")
        )
        empty_beam = {
            "beam": array().cast("array<long>"),
            "scores": array().cast("array<double>"),
        }
        active = scratch.store(distinct_queries.withColumns(empty_beam))
        finished = []
        buckets = array_append(
            _lsh_buckets(self.dimension, self.cell_bits, self.seed),
            xxhash64("embedding"),
        )
        candidates = skew_safe_left_join(
            active.select("node", explode(buckets).alias("cell")),
            self.doors,
            "cell",
            "node",
        )
        active_count = active.count()
        vectors = self.nodes.drop("others")
        while active_count or not finished:
            rows = active.unionByName(
                candidates.select("node", "others"), allowMissingColumns=True
            )
            num_blocks = _block_count(
                rows,
                active_count
                * beam_width
                * self.degree
                * self.dimension
                / _SEARCH_COMPONENTS,
            )
            beams = _map_blocks_with_vectors(
                rows,
                vectors,
                num_blocks,
                lambda block, node_vectors: advance_beam_search(
                    block, node_vectors, beam_width, stable_top_n
                ),
                BEAM_SCHEMA,
            )
            beams = scratch.store(beams)
            finished.append(beams.filter(size("open") == 0))
            active = beams.filter(size("open") > 0)
            frontier = active.select("node", explode("open").alias("visited"))
            candidates = frontier.join(
                self.nodes.select(col("node").alias("visited"), "others"), "visited"
            )
            active_count = active.count()
        return union_all(finished)


def _run_nn_descent(
    points: DataFrame,
    degree: int,
    num_blocks: int,
    max_rounds: int,
    min_change: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each node's forward and reverse neighbours as `NEIGHBOUR_LIST_SCHEMA` rows."""
    candidates = _build_initial_groups(points, degree)
    neighbours = create_literal_df(points.sparkSession, [], NEIGHBOUR_LIST_SCHEMA)
    worst_score = coalesce(
        get("scores", degree - 1), lit(_COSINE_SENTINEL).cast("float")
    ).alias("worst")
    for _ in range(max_rounds + 1):
        vectors = points.join(neighbours, "node", "left").select(
            "node", "embedding", worst_score
        )
        proposals = _map_blocks_with_vectors(
            candidates,
            vectors,
            num_blocks,
            lambda block, node_vectors: propose_neighbours(block, node_vectors, degree),
            NEIGHBOUR_LIST_SCHEMA,
        )
        edges_by_block = (
            _with_fresh_flags(neighbours, False)
            .union(proposals)
            .groupBy(_block_id(num_blocks))
        )
        nearest = edges_by_block.applyInArrow(
            lambda block: keep_nearest(block, degree),
            f"{NEIGHBOUR_LIST_SCHEMA}, reversed boolean",
        )
        neighbours = nearest.groupBy(_block_id(num_blocks)).applyInArrow(
            lambda block: merge_reverse_neighbours(block, degree), NEIGHBOUR_LIST_SCHEMA
        )
        neighbours = scratch.store(neighbours)
        fresh_count, edge_count = neighbours.agg(
            F.sum(size(array_remove("fresh", False))), F.sum(size("fresh"))
        ).first()
        if not edge_count or fresh_count <= min_change * edge_count:
            break
        candidates = neighbours.filter(array_contains("fresh", True)).drop("scores")
    return neighbours


def _build_initial_groups(points: DataFrame, degree: int) -> DataFrame:
    """Hash the nodes of each LSH bucket into groups slightly larger than `degree`."""
    members = points.select("node", explode("cells").alias("cell"))
    with_counts = with_group_aggregates(
        members, ["cell"], "node", groups=F.ceil(count("*") / (1.5 * degree))
    )
    group_id = xxhash64("cell", pmod(xxhash64("cell", "node"), col("groups")))
    return _with_fresh_flags(
        with_counts.groupBy(group_id)
        .agg(sort_array(collect_list("node")))
        .toDF("node", "others"),
        True,
    )


def _with_fresh_flags(neighbours: DataFrame, fresh: bool) -> DataFrame:
    return neighbours.withColumn("fresh", array_repeat(lit(fresh), size("others")))


def _map_blocks_with_vectors(
    neighbours: DataFrame,
    vectors: DataFrame,
    num_blocks: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func` to each block of `neighbours`, cogrouped with the `vectors` rows that its `others` refer to."""
    neighbours = neighbours.withColumn("block", _block_id(num_blocks))
    required_nodes = neighbours.select(
        col("block").alias("wanted_by"), explode("others").alias("node")
    ).distinct()
    return (
        neighbours.groupBy("block")
        .cogroup(required_nodes.join(vectors, "node").groupBy("wanted_by"))
        .applyInArrow(func, schema)
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("node"), lit(num_blocks))


def _block_count(df: DataFrame, min_blocks: float) -> int:
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, ceil(min_blocks))


def _lsh_buckets(dimension: int, bits: int, seed: int) -> Column:
    """Return a vector's bucket in each random-hyperplane hash table, plus one bucket shared by all vectors."""
    hyperplanes = np.random.default_rng(seed).normal(
        size=(_HASH_TABLES, dimension, bits)
    )

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = (to_matrix(vectors) @ hyperplanes > 0) @ (1 << np.arange(bits))
        return to_lists(codes.T * _HASH_TABLES + np.arange(_HASH_TABLES))

    return array_append(
        arrow_udf(hash_vectors, "array<long>")("embedding"), lit(-1).cast("long")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<float>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        size("embedding") == dimension
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
