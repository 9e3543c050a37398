"""Resolve a saved query's dependencies on tables and other saved queries."""

import re
from collections.abc import Collection, Mapping, Sequence
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

# Matches an unresolved table reference at the start of a line in a Spark logical plan.
UNRESOLVED_RELATION_PATTERN = re.compile(
    r"^[ :+-]*'UnresolvedRelation \[(.*)\], \[.*\], false$", re.MULTILINE
)


def as_subquery(sql: str) -> str:
    """Wrap the SQL in a subquery so that commands such as DDL and DML are rejected."""
    return f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)"


def find_referenced_tables(spark: SparkSession, sql: str) -> list[str]:
    """Return the table names a query references, using Spark's parser. The tables do not need to exist yet.

    Matching names in columns, aliases, comments, string literals and the query's own CTEs are ignored.
    """
    try:
        parsed_plan = (
            spark._jsparkSession.sessionState().sqlParser().parseQuery(as_subquery(sql))
        )
    except ParseException as error:
        raise ValueError(f"not a query: {error}") from None
    substituted_plan = (
        spark._jvm.org.apache.spark.sql.catalyst.analysis.CTESubstitution.apply(
            parsed_plan
        )
    )
    return sorted(
        set(UNRESOLVED_RELATION_PATTERN.findall(substituted_plan.treeString()))
    )


def resolve_identifier(identifier: str, names: Collection[str]) -> str | None:
    """Resolve an identifier to its exact match, or else the first case-insensitive match in sort order, if any."""
    matches = (name for name in names if name.lower() == identifier.lower())
    return identifier if identifier in names else min(matches, default=None)


def topological_sort(
    graph: Mapping[str, Sequence[str]], roots: Collection[str]
) -> list[str]:
    """Return `roots` and their transitive dependencies, dependencies first. Raise `ValueError` on a cycle."""
    subgraph, pending = {}, list(roots)
    while pending:
        if (name := pending.pop()) not in subgraph:
            subgraph[name] = graph[name]
            pending += graph[name]
    try:
        return list(TopologicalSorter(subgraph).static_order())
    except CycleError as error:
        raise ValueError(
            f"saved queries may not form a cycle: {' reads '.join(reversed(error.args[1]))}"
        ) from None
