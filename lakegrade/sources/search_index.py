"""Persistent search index for a knowledge base, including the cell-partitioned vector index used to query it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, isnotnull, isnull, sha2, struct, when

from lakegrade.concurrency import run_concurrently
from lakegrade.operators.chunking import Chunker
from lakegrade.operators.embedding import Encoder
from lakegrade.operators.matrices import to_lists, to_matrix
from lakegrade.operators.skew import apply_per_distinct_value
from lakegrade.operators.vector_index import CellStats, VectorIndex, build_vector_index
from lakegrade.operators.vector_search import EXACT, find_nearest_neighbours
from lakegrade.sources import folders
from lakegrade.sources.documents import (
    filter_markdown_files,
    read_markdown,
    normalise_line_endings,
)
from lakegrade.sources.keyed_table import DELETED, KeyedTable
from lakegrade.sources.parquet import read_parquet, store
from lakegrade.workspace import checkpoint_dataframe

PASSAGES_PER_QUESTION = 4

CHUNK_SCHEMA = "id string, source string, chunk_index int, total_chunks int, text string, embedding array<float>"

_CELL_COLUMNS = ["cell", "centre", "radius", "size"]
_INDEX_SCHEMAS = {
    "members": "id string, embedding array<float>, cell int",
    "copies": "id string, copy string",
    "cells": "cell int, centre array<double>, radius double, size bigint",
}


class ChunkIndex:
    """Stores one row per Markdown document chunk, with its text and embedding.

    Every `documents` argument accepts either a directory path or a DataFrame with `source` and `text` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder: Encoder,
        chunker: Chunker | None = None,
    ):
        self.spark = spark
        self.encoder = encoder
        self.chunker = chunker or Chunker()
        self._table = KeyedTable(spark, f"{path}/chunks", CHUNK_SCHEMA, ["id"])
        self._structure = f"{path}/search"

    def read(self) -> DataFrame:
        """Return the stored chunks."""
        return self._table.read()

    def rebuild(self, documents: DataFrame | str) -> None:
        """Overwrite the entire index. Does nothing if there are no Markdown files."""
        markdown_df = self._markdown(documents)
        if not markdown_df.isEmpty():
            self._table.replace(self._embed(self.chunker.chunk(markdown_df)))

    def ensure_built(self, documents: DataFrame | str) -> DataFrame:
        """Build the index if it is empty, and return it. A stale index is not refreshed."""
        if self.read().isEmpty():
            self.rebuild(documents)
        return self.read()

    def refresh(self, documents: DataFrame | str) -> DataFrame:
        """Update the index incrementally, embedding only chunks whose text is new or changed.

        Returns every `id` present before or after the refresh, with its `action`: insert, update, delete or keep.
        """
        text_hash = sha2("text", 256)
        stored_df = self.read().select(
            "id",
            "embedding",
            struct("total_chunks", text_hash.alias("digest")).alias("was"),
        )
        joined_df = self.chunker.chunk(self._markdown(documents)).join(
            stored_df, "id", "full"
        )
        has_new_text = isnotnull("text") & ~text_hash.eqNullSafe(col("was.digest"))
        action = (
            when(isnull("was"), "insert")
            .when(isnull("text"), "delete")
            .when(
                has_new_text | (col("total_chunks") != col("was.total_chunks")),
                "update",
            )
            .otherwise("keep")
        )
        payload = struct(
            "source",
            "chunk_index",
            "total_chunks",
            "text",
            "embedding",
            has_new_text.alias("new_text"),
        )
        change = when(action != "keep", payload).alias("to")
        diff_df = checkpoint_dataframe(
            joined_df.select("id", action.alias("action"), change)
        )

        changes_df = diff_df.filter(col("action") != "keep").select(
            "id", "to.*", isnull("to.text").alias(DELETED)
        )
        embedded_df = self._embed(
            changes_df.filter("new_text").drop("embedding")
        ).select(*changes_df.columns)
        if not changes_df.isEmpty():
            self._table.upsert(
                changes_df.filter(~col("new_text")).unionByName(embedded_df)
            )
        return diff_df.select("id", "action")

    def search(
        self,
        questions_df: DataFrame,
        k: int = PASSAGES_PER_QUESTION,
        reach: float = EXACT,
    ) -> DataFrame:
        """Return the `k` nearest chunks for each question, with their `hit_rank`, source metadata, `score` and text.

        The score is the cosine similarity, rounded half-even to three decimal places. See `find_nearest_neighbours`
        for `reach`.
        """
        embedded_df, index = run_concurrently(
            self.spark,
            lambda: checkpoint_dataframe(
                self.encoder(questions_df, "question").select(
                    "question_id", "embedding"
                )
            ),
            lambda: load_or_build_vector_index(
                self.read(), self._table.version(), self._structure
            ),
        )
        hits_df = checkpoint_dataframe(
            find_nearest_neighbours(embedded_df, index, k, reach)
        )
        enriched_df = apply_per_distinct_value(
            hits_df,
            "id",
            "question_id",
            lambda df: df.join(self.read().drop("embedding"), "id"),
        )
        source_cols = (col("id").alias("chunk_id"), "source", "chunk_index")
        return enriched_df.select(
            "question_id",
            "hit_rank",
            *source_cols,
            bround("cosine", 3).alias("score"),
            "text",
        )

    def _markdown(self, documents: DataFrame | str) -> DataFrame:
        is_path = isinstance(documents, str)
        return normalise_line_endings(
            read_markdown(self.spark, documents)
            if is_path
            else filter_markdown_files(documents)
        )

    def _embed(self, chunks_df: DataFrame) -> DataFrame:
        # Embedding is the expensive step, so rebalance to avoid processing a long document in a single task.
        return self.encoder(chunks_df.hint("rebalance", "id"), "text")


def load_or_build_vector_index(
    vectors_df: DataFrame, version: str, path: str
) -> VectorIndex:
    """Load the vector index at `path`, or build and save it if none exists for this `version` of the vectors."""
    spark = vectors_df.sparkSession
    marker_path = f"{path}/_version"
    if folders.read_marker(spark, marker_path) == version:
        members_df, duplicates_df, cells = (
            read_parquet(spark, f"{path}/{name}", schema)
            for name, schema in _INDEX_SCHEMAS.items()
        )
        cells = cells.toArrow().sort_by("cell")
        cell_stats = CellStats(
            to_matrix(cells["centre"]),
            cells["radius"].to_numpy(),
            cells["size"].to_numpy(),
        )
        return VectorIndex(members_df, duplicates_df, cell_stats)

    index = build_vector_index(vectors_df)
    cells = index.cells
    cell_stats = pa.table(
        [range(len(cells.sizes)), to_lists(cells.centres), cells.radii, cells.sizes],
        _CELL_COLUMNS,
    )
    folders.write_note(spark, marker_path)
    members_df, duplicates_df, _ = run_concurrently(
        spark,
        lambda: store(
            index.members.hint("rebalance", "cell").sortWithinPartitions("cell"),
            f"{path}/members",
        ),
        lambda: store(index.copies, f"{path}/copies"),
        lambda: store(
            spark.createDataFrame(cell_stats, _INDEX_SCHEMAS["cells"]).coalesce(1),
            f"{path}/cells",
        ),
    )
    folders.write_note(spark, marker_path, version)
    return VectorIndex(members_df, duplicates_df, cells)
