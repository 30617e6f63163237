from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakegrade.llm.tables import SCHEMAS
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_df(spark, schema, []).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
