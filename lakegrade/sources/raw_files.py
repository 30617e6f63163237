"""Parse delivered CSV files whose headers may differ.

Spark's CSV reader maps fields to a schema by position and cannot number records. Instead, each file is loaded as a row
of `path` and `content` and split into records and fields with built-in functions, then matched to its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from lakegrade.functions.text import null_if_in
from lakegrade.sources import folders
from lakegrade.sources.whole_files import read_whole_files

# Strings that spreadsheets and data tools use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

# Possessive quantifiers prevent backtracking, so matching is linear and long fields cannot overflow the stack.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_files(
    spark: SparkSession, root: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read `<entity>/<name>.csv` files under `root`, except those in `skip`, as `path`, `delivered_at`, `content`."""
    entity_dirs = [
        path
        for path in folders.glob_paths(spark, root, "*")
        if folders.is_folder(spark, path)
    ]
    return read_whole_files(spark, root, entity_dirs, ".csv", skip).toDF(
        "path", "delivered_at", "content"
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per data record: `path`, `header`, 1-based `record_no`, `record` and `cells`.

    A file without data records produces one row with a null `record_no`, so that it can still be reported.
    """
    raw_records = regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    split_df = files_df.select("path", raw_records.alias("records")).select(
        "path",
        coalesce(_split_cells(get("records", 0)), array()).alias("header"),
        F.slice("records", 2, size("records")).alias("body"),
    )
    records_df = split_df.select(
        "path", "header", posexplode_outer("body").alias("index", "record")
    )
    record_no = (col("index") + 1).cast("long").alias("record_no")
    return records_df.select(
        "path",
        "header",
        record_no,
        "record",
        _split_cells(col("record")).alias("cells"),
    )


def parse_valid_records(
    records_df: DataFrame,
    columns: Sequence[str],
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Map fields to `columns` by header name, dropping records with too many fields. Missing fields are null."""
    valid_df = records_df.filter(array_size("cells") <= size("header"))
    parsed_df = valid_df.select(
        "path",
        "record_no",
        substring_index("path", "/", 1).alias("source_entity"),
        *[
            get("cells", array_position("header", name).cast("int") - 1).alias(name)
            for name in columns
        ],
    )
    return parsed_df.withColumns(
        {name: null_if_in(col(name), null_markers) for name in columns}
    )


def records_to_bronze(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid records with a `row_id`, computed as a hash of the file path plus the record number."""
    row_id = shiftright(xxhash64("path"), 1) + col("record_no")
    return parse_valid_records(records_df, columns).select(row_id.alias("row_id"), "*")


def get_overlong_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header. Any of their fields may be misaligned."""
    return records_df.filter(size("cells") > size("header")).select(
        "path",
        "record_no",
        size("header").alias("expected_cells"),
        size("cells").alias("found_cells"),
        "record",
    )


def audit_files(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file with its counts of short and long records and how its header differs from `columns`."""
    counts_df = records_df.groupBy("path", "header").agg(
        count("record_no").alias("n_records"),
        count_if(array_size("cells") < size("header")).alias("n_short"),
        count_if(array_size("cells") > size("header")).alias("n_long"),
    )
    expected_cols = lit(list(columns))
    audit_df = counts_df.withColumns(
        {
            "missing_columns": sort_array(array_except(expected_cols, "header")),
            "unknown_columns": sort_array(array_except("header", expected_cols)),
        }
    )
    issue_count = (
        col("n_short")
        + col("n_long")
        + size("missing_columns")
        + size("unknown_columns")
    )
    return audit_df.withColumn(
        "is_clean", (col("n_records") > 0) & (issue_count == 0)
    ).drop("header")


def cell_count(record: Column) -> Column:
    """Return the number of fields in a raw CSV record."""
    return array_size(_extract_raw_cells(record))


def _extract_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)


def _split_cells(record: Column) -> Column:
    unquoted = transform(_extract_raw_cells(record), _unquote_cell)
    return when(record.contains('"'), unquoted).otherwise(split(record, ",", -1))


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
