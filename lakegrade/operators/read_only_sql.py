"""Validate that SQL written by data stewards or an LLM is read-only, using Spark's own parser."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from lakegrade.concurrency import summarize_error

# Plan nodes and functions that run external code, or that hide a table or function name until analysis.
_UNSAFE_NODES = (
    "ScriptTransformation",
    "PlanWithUnresolvedIdentifier",
    "ExpressionWithUnresolvedIdentifier",
)
_UNSAFE_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_NAMED_WINDOWS = "WithWindowDefinition"
_MAX_CROSS_JOIN_SIDE_ROWS = 1000

_LITERAL_OR_COMMENT_PATTERN = re.compile(
    r"""('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`)|--[^\n]*+|/\*.*?\*/""",
    re.DOTALL,
)
# The parser already rejects these statements. This pattern only distinguishes write attempts from syntax errors.
_WRITE_PATTERN = re.compile(
    r"(^|[;)])\s*(insert|update|delete|merge|create|replace|drop|alter|truncate|grant)\s|\sinto\s+\S+\s+from\s",
    re.IGNORECASE,
)


class UnsafeQueryError(ValueError):
    """Raised when the SQL is not a single read-only query with a cost bounded by the size of its input tables."""


class InvalidQueryError(UnsafeQueryError):
    """Raised when the SQL is harmless but is not a valid query over the allowed tables."""


def validate_query(
    spark: SparkSession, sql: str | None, tables: Collection[str]
) -> str:
    """Validate that `sql` is one read-only query using only `tables`, and return it without trailing semicolons."""
    query = strip_trailing_semicolons(sql or "")
    if not query:
        raise InvalidQueryError("there is no SQL text")
    try:
        nodes = _collect_plan_nodes(_parse_plan(spark, query))
    except ParseException as error:
        if _WRITE_PATTERN.search(_mask_literals_and_comments(query)):
            raise UnsafeQueryError("the text would change a table") from None
        raise InvalidQueryError(
            f"not a valid read-only query: {summarize_error(error)}"
        ) from None

    for node_type, node in nodes:
        is_unsafe_call = (
            node_type == "UnresolvedFunction"
            and _split_identifier(node["nameParts"])[-1] in _UNSAFE_FUNCTIONS
        )
        if is_unsafe_call or node_type in _UNSAFE_NODES:
            raise UnsafeQueryError("the query could run code outside Spark SQL")
        if node_type == "UnresolvedTableValuedFunction":
            raise UnsafeQueryError("a table function could make any number of rows")
        if (
            node_type == "UnresolvedRelation"
            and (name := ".".join(_split_identifier(node["multipartIdentifier"])))
            not in tables
        ):
            # An unqualified name that is not in the catalog can only resolve to a CTE defined by the query.
            if "." in name or spark.catalog.tableExists(quote_identifier(name)):
                raise InvalidQueryError(
                    f"{name} is not among the tables that may be read"
                )
    return query


def validate_joins(df: DataFrame) -> DataFrame:
    """Reject plans containing a cross join or non-equi join, unless one side is known to be small."""
    equi_join_extractor = getattr(
        df.sparkSession._jvm,
        "org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys",
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    stack = [plan] if "Join" in plan.toString() else []
    while stack:
        node = stack.pop()
        children = list(_iter_jvm_collection(node.children()))
        if node.nodeName() == "Join" and equi_join_extractor.unapply(node).isEmpty():
            if not any(
                child.maxRows().isDefined()
                and child.maxRows().get() <= _MAX_CROSS_JOIN_SIDE_ROWS
                for child in children
            ):
                raise UnsafeQueryError(
                    "the query would pair every row of a table with every row of another"
                )
        stack += [*children, *_iter_jvm_collection(node.subqueries())]
    return df


def strip_trailing_semicolons(sql: str) -> str:
    """Remove trailing semicolons and any comments that follow them."""
    match = re.search(r";[;\s]*+\Z", _mask_literals_and_comments(sql))
    return sql[: match.start() if match else None].strip()


def bind_tables(query: str, tables: Mapping[str, str]) -> str:
    """Wrap a validated query in CTEs that bind each table name to the given SQL, shadowing any catalog tables."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes} SELECT * FROM (\n{query}\n)"


def escape_string_literal(text: str) -> str:
    """Escape a value for use inside a SQL string literal."""
    return re.sub(r"""['"\\$]""", lambda match: f"\\u{ord(match[0]):04x}", text)


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[dict[str, str]]:
    """Register the DataFrames as uniquely named temporary views and drop them on exit."""
    views = {name: f"{name}_{uuid4().hex}" for name in tables}
    try:
        for name, df in tables.items():
            df.createTempView(views[name])
        yield views
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _parse_plan(spark: SparkSession, query: str) -> JavaObject:
    """Parse the query with `spark` active, since the parser reads its config from the thread's active session."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        return spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _mask_literals_and_comments(sql: str) -> str:
    """Mask comments with spaces and quoted text with 'x', preserving character offsets."""
    return _LITERAL_OR_COMMENT_PATTERN.sub(
        lambda match: ("x" if match[1] else " ") * len(match[0]), sql
    )


def _collect_plan_nodes(plan: JavaObject) -> list[tuple[str, dict]]:
    """Return the node type and fields of every operator and expression in a parsed plan, at any depth."""
    nodes = _describe_nodes(plan)
    # A plan's JSON representation omits WINDOW clause definitions.
    if any(node_type == _NAMED_WINDOWS for node_type, _ in nodes):
        window_nodes = [
            node
            for window in _iter_named_windows(plan)
            for node in _describe_nodes(window)
        ]
        if any(node_type == _NAMED_WINDOWS for node_type, _ in window_nodes):
            raise UnsafeQueryError("a WINDOW clause within another cannot be checked")
        nodes += window_nodes
    return nodes


def _describe_nodes(tree: JavaObject) -> list[tuple[str, dict]]:
    nodes = []

    def record_node(fields: dict) -> dict:
        nodes.append((fields.get("class", "").rpartition(".")[2], fields))
        return fields

    json.loads(tree.toJSON(), object_hook=record_node)
    return nodes


def _iter_named_windows(plan: JavaObject) -> Iterator[JavaObject]:
    if plan.nodeName() == _NAMED_WINDOWS:
        yield from _iter_jvm_collection(plan.windowDefinitions().values())
    for child in [
        *_iter_jvm_collection(plan.children()),
        *_iter_jvm_collection(plan.innerChildren()),
    ]:
        yield from _iter_named_windows(child)


def _iter_jvm_collection(collection: JavaObject) -> Iterator[JavaObject]:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _split_identifier(serialised_name: str) -> list[str]:
    return serialised_name[1:-1].lower().split(", ")
