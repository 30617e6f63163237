"""SQL warehouses for reporting tools, backed by a Spark catalog database or any JDBC database."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, raise_error, when

from lakegrade.functions.dates import utc_text
from lakegrade.functions.text import NULL_STRINGS, null_if_in
from lakegrade.operators.cleansing import Conversion, convert_columns
from lakegrade.operators.read_only_sql import escape_string_literal, quote_identifier
from lakegrade.sources import folders

MAX_GROUPED_LENGTH = 1000

# Conversions applied on export, keyed by Spark type. Other types are exported unchanged.
_EXPORT_CONVERSIONS: dict[str, Conversion] = {
    "boolean": lambda value: value.cast("int"),
    "date": lambda value: value.cast("string"),
    "timestamp": utc_text,
    "string": lambda value: null_if_in(value, NULL_STRINGS),
}


def to_export_types(df: DataFrame, keep: str | None = None) -> DataFrame:
    """Convert columns to portable database types: booleans to 0 or 1, dates and timestamps to UTC strings.

    Null placeholder strings become NULL, except in `keep`, the key column used to look up rows.
    """
    conversions = {
        name: _EXPORT_CONVERSIONS[dtype]
        for name, dtype in df.dtypes
        if dtype in _EXPORT_CONVERSIONS and name != keep
    }
    return convert_columns(df, conversions)


class Warehouse(Protocol):
    """The warehouse interface that jobs depend on."""

    def connect(self) -> None:
        """Verify that the warehouse is reachable, and raise if not."""

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Create or replace a table, partitioned by the `partition_by` column where supported.

        `keys` are the string columns that views group by.
        """

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Replace an existing table's rows without changing its definition. On failure, the old rows are preserved."""

    def create_view(self, name: str, query: str) -> None:
        """Create a view from standard SQL with backtick-quoted columns and `{name}` placeholders for tables."""

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""

    def table(self, name: str) -> DataFrame:
        """Read a table or view, with predicate pushdown and column pruning."""


class CatalogWarehouse:
    """A database in the session catalog, with Parquet tables stored under `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = folders.qualify_path(spark, location)

    def connect(self) -> None:
        name = quote_identifier(self.database)
        location = escape_string_literal(self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        writer = df.write.format("parquet").options(
            path=f"{self.location}/{name}", partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self._qualified(name), mode="overwrite", partitionBy=partition_by
        )

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Write to whichever of the table's two directories is inactive, then switch the table location to it."""
        table, (primary_path, alternate_path) = self._qualified(name), self._folders(
            name
        )
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {table} AS JSON"
        ).first()[0]
        if "partition_columns" in (metadata := json.loads(metadata_json)):
            raise ValueError(
                f"{name} is partitioned, so its rows cannot be exchanged at once"
            )
        target_path = (
            primary_path
            if metadata["location"].endswith(alternate_path.rpartition("/")[2])
            else alternate_path
        )
        df.to(self.spark.table(table).schema).write.save(
            target_path, metadata["provider"], "overwrite"
        )
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION '{escape_string_literal(target_path)}'"
        )
        self.spark.catalog.refreshTable(table)
        if target_path == alternate_path:
            folders.write_note(self.spark, f"{primary_path}/_superseded")

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE VIEW {self._qualified(name)} AS {_resolve_table_names(query, self._qualified)}"
        )

    def drop_view(self, name: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self._qualified(name)}")

    def table(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._qualified(name)):
            # An in-memory catalog loses its table metadata when the application ends, but the data files remain.
            for path in self._folders(name):
                markers = folders.glob_paths(self.spark, path, "_{SUCCESS,superseded}")
                if [marker.rpartition("/")[2] for marker in markers] == ["_SUCCESS"]:
                    return self.spark.read.parquet(path)
        return self.spark.table(self._qualified(name))

    def _folders(self, name: str) -> tuple[str, str]:
        return f"{self.location}/{name}", f"{self.location}/{name}-spare"

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"


class JdbcWarehouse:
    """A JDBC database, whose URL must be reachable from all executors.

    `options` are passed to Spark's JDBC data source, e.g. user and password.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        *,
        batch_size: int = 10_000,
        max_connections: int = 16,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.batch_size = batch_size
        self.max_connections = max_connections
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def connect(self) -> None:
        with self._connection():
            pass

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Create or replace a table, declaring `keys` as VARCHAR.

        Some databases otherwise store strings as CLOBs, which cannot be used in GROUP BY.
        """
        column_types = ", ".join(
            f"{quote_identifier(key)} VARCHAR({MAX_GROUPED_LENGTH})" for key in keys
        )
        validated_df = df.withColumns({key: _enforce_max_length(key) for key in keys})
        self._write(
            name,
            validated_df,
            "overwrite",
            **{"createTableColumnTypes": column_types} if keys else {},
        )

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Load a staging table from the executors, then replace the target's rows in a single transaction."""
        staging_table = f"staging_{uuid4().hex[:12]}"
        columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
        try:
            self._write(staging_table, df, "overwrite")
            with self._connection() as connection:
                connection.setAutoCommit(False)
                try:
                    connection.createStatement().execute(f"DELETE FROM {name}")
                    connection.createStatement().execute(
                        f"INSERT INTO {name} ({columns}) SELECT * FROM {staging_table}"
                    )
                    connection.commit()
                finally:
                    connection.rollback()
        finally:
            self._drop("TABLE", staging_table)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(name, df, "append")

    def create_view(self, name: str, query: str) -> None:
        dialect_query = re.sub(
            "`(.*?)`",
            lambda match: self._dialect.quoteIdentifier(match[1]),
            _resolve_table_names(query, str),
        )
        with self._connection() as connection:
            connection.createStatement().execute(
                f"CREATE VIEW {name} AS {dialect_query}"
            )

    def drop_view(self, name: str) -> None:
        self._drop("VIEW", name)

    def table(self, name: str) -> DataFrame:
        """Read a table or view. If it has a `row_id` column, the read is range-partitioned across connections."""
        df = self._read(dbtable=name)
        if "row_id" not in df.columns:
            return df
        column = self._dialect.quoteIdentifier("row_id")
        min_id, max_id = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
        ).first()
        partition_options = {
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
            "numPartitions": self.max_connections,
        }
        return self._read(dbtable=name, partitionColumn="row_id", **partition_options)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._read(query=sql)

    def _drop(self, object_type: str, name: str) -> None:
        with self._connection() as connection:
            if any(
                connection.getMetaData().getTables(None, None, candidate, None).next()
                for candidate in (name, name.upper())
            ):
                connection.createStatement().execute(f"DROP {object_type} {name}")

    def _read(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.batch_size, **options
        )
        return reader.options(**self.options).load()

    def _write(self, name: str, df: DataFrame, mode: str, **options: object) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.max_connections, **options
        )
        writer.jdbc(self.url, name, mode, self.options)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection through Spark's connection factory, for statements that Spark has no API for."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        jdbc_options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_options)
        connection = self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


def _enforce_max_length(key: str) -> Column:
    """Fail on values longer than `MAX_GROUPED_LENGTH`, since truncation by the database could merge distinct keys."""
    length_error = raise_error(
        f"a value of {key} is longer than {MAX_GROUPED_LENGTH} characters"
    )
    return when(length(key) > MAX_GROUPED_LENGTH, length_error).otherwise(col(key))


def _resolve_table_names(query: str, qualify_name: Callable[[str], str]) -> str:
    return re.sub(r"\{(\w+)\}", lambda match: qualify_name(match[1]), query)
