"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative, the minimum of its neighbourhood under some ordering, and contracts
the graph to those representatives. With a random ordering, any graph shrinks by a constant factor on average, so even a
long chain converges in a logarithmic number of iterations. Each ordering is used twice, enough to collapse any star.
Every iteration is written to shared storage to survive executor loss. Joins are salted to handle high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from lakegrade.operators.skew import SALT, skew_safe_left_join, compute_salt
from lakegrade.workspace import ScratchDirectory, checkpoint_dataframe

_EDGE_DIRECTIONS = (("a", "b"), ("b", "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by the ID of one of its nodes."""
    with ScratchDirectory(edges.sparkSession, "components") as scratch:
        edges, mappings = scratch.store(edges.select("a", "b")), []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.store(_choose_representatives(edges, order=len(mappings) // 2))
            )
            edges = scratch.store(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop().drop(SALT)
        for mapping in reversed(mappings):
            joined = skew_safe_left_join(
                mapping.drop(SALT),
                labels.toDF("component", "_final"),
                "component",
                "node",
            )
            labels = joined.select(
                "node", coalesce("_final", "component").alias("component")
            )
        return checkpoint_dataframe(labels)


def _node_sort_key(node_col: str, order: int) -> Column:
    """Return a seeded hash of the node ID, or the ID itself for order 0, as callers often link to a group's lowest ID."""
    return xxhash64(lit(order), node_col) if order else col(node_col)


def _choose_representatives(edges: DataFrame, order: int) -> DataFrame:
    candidate = least(
        *[
            struct(_node_sort_key(src, order).alias("place"), col(src).alias("node"))
            for src, _ in _EDGE_DIRECTIONS
        ]
    )
    endpoints = [
        struct(col(src).alias("node"), compute_salt(edges, dst).alias(SALT))
        for src, dst in _EDGE_DIRECTIONS
    ]
    candidates = edges.select(inline(array(*endpoints)), candidate.alias("offer"))
    representative = min_by("offer.node", "offer.place").alias("component")
    return candidates.groupBy("node").agg(representative, collect_set(SALT).alias(SALT))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    salted_mapping = mapping.withColumn(SALT, explode(SALT))
    for src, dst in _EDGE_DIRECTIONS:
        edges = edges.withColumn(SALT, compute_salt(edges, dst)).join(
            salted_mapping.toDF(src, f"to_{src}", SALT), [src, SALT]
        )
    contracted = edges.select(
        least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()
