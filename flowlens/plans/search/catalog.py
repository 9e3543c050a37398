"""A persistent catalog of SQL queries that clients run by name."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.filters import Spec, filter_and_sort
from flowlens.operators.projection import validate_types, typed_projection
from flowlens.plans.search.dependencies import (
    as_subquery,
    topological_sort,
    resolve_identifier,
    find_referenced_tables,
)
from flowlens.storage.files import VersionedDocument
from flowlens.storage.scratch import materialize

# Maps client field names to internal ones. The two ignored fields are only used by a workflow server.
CLIENT_FIELDS = {
    "query-name": "name",
    "query-expression": "sql",
    "query-columns": "columns",
}
IGNORED_FIELDS = ("query-source", "query-target")
# Spark replans a nested query on each reference. Materialize any that expands to more queries than this, per run.
MAX_INLINED_LAYERS = 16

Definition = str | Mapping


def parse_definitions(definitions: Definition | Sequence[Definition]) -> list[dict]:
    """Parse JSON or mapping definitions, with client or internal keys, into `name`, `sql` and optional `columns`."""
    parsed = []
    for definition in (
        [definitions] if isinstance(definitions, Definition) else definitions
    ):
        document = json.loads(definition) if isinstance(definition, str) else definition
        fields = document.items() if isinstance(document, Mapping) else ()
        normalized = {
            CLIENT_FIELDS.get(key, key): value
            for key, value in fields
            if key not in IGNORED_FIELDS
        }
        if not (
            normalized.get("name")
            and normalized.get("sql")
            and set(normalized) <= set(CLIENT_FIELDS.values())
        ):
            raise ValueError(
                f"a definition has query-name, query-expression and maybe query-columns: {definition!r}"
            )
        parsed.append(normalized)
    return parsed


class QueryCatalog:
    """A catalog of saved queries, each with a name, Spark SQL text and column types.

    `datasets` maps the table names available to queries to their loader functions. Queries can also reference other
    saved queries, to any depth; in SQL, a dataset takes precedence over a query of the same name. References are
    resolved on every run, so results reflect the current data and definitions and no views remain in the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        datasets: Mapping[str, Callable[[], DataFrame]],
    ):
        self._spark = spark
        self._document = VersionedDocument(spark, path)
        self._datasets = datasets
        self._tables_read = cache(lambda sql: find_referenced_tables(spark, sql))

    def register(
        self,
        name: str,
        sql: str,
        columns: Mapping[str, str] | None = None,
        replace: bool = False,
    ) -> None:
        """Save a query. Overwriting a different definition with the same name requires `replace`."""
        self.save([{"name": name, "sql": sql, "columns": columns}], replace)

    def save(self, definitions: Sequence[Definition], replace: bool = False) -> None:
        """Save definitions atomically. Forward references are allowed, but circular dependencies are not."""
        version = self._document.latest_version()
        existing = self._document.read(version)
        updated = dict(existing)
        for query in parse_definitions(definitions):
            definition = {
                "sql": query["sql"],
                "columns": dict(query.get("columns") or {}),
            }
            validate_types(definition["columns"])
            if updated.get(query["name"], definition) != definition and not replace:
                raise ValueError(
                    f"a query named {query['name']!r} is already registered"
                )
            updated[query["name"]] = definition
        if updated != existing:
            topological_sort(self._graph(updated), updated)
            self._document.write(version + 1, updated)

    def unregister(self, name: str) -> None:
        """Remove a saved query. Raise `ValueError` if other queries depend on it."""
        self.definition(name)
        version = self._document.latest_version()
        definitions = self._document.read(version)
        if dependents := sorted(
            query
            for query, dependencies in self._graph(definitions).items()
            if name in dependencies
        ):
            raise ValueError(f"the query {name!r} is read by {dependents}")
        self._document.write(
            version + 1,
            {key: value for key, value in definitions.items() if key != name},
        )

    def names(self) -> list[str]:
        return sorted(self._document.read())

    def knows(self, name: str) -> bool:
        return name in self._datasets or name in self.names()

    def definition(self, name: str) -> dict:
        """Return the `sql` and `columns` of a saved query."""
        definitions = self._document.read()
        if name not in definitions:
            raise ValueError(
                f"unknown query {name!r}; the saved queries are {sorted(definitions)}"
            )
        return definitions[name]

    def dataset(self, name: str) -> DataFrame:
        """Return a saved query's result with its declared types, falling back to the table or view of that name."""
        definitions = self._document.read()
        load = cache(lambda dataset: self._datasets[dataset]())
        if name not in definitions:
            if name not in self._datasets:
                raise ValueError(
                    f"unknown query {name!r}; the saved queries are {sorted(definitions)}"
                )
            return load(name)
        graph = self._graph(definitions)
        results = {}
        inline_counts = {}
        for query in topological_sort(graph, [name]):
            sql, scope = definitions[query]["sql"], {}
            for table in self._tables_read(sql):
                if dataset := resolve_identifier(table, self._datasets):
                    scope[table.lower()] = load(dataset)
                elif dependency := resolve_identifier(table, definitions):
                    scope[table.lower()] = results[dependency]
            results[query] = typed_projection(
                self._bind(sql, scope), definitions[query]["columns"]
            )
            inline_counts[query] = 1 + sum(
                inline_counts[dependency] for dependency in graph[query]
            )
            if inline_counts[query] > MAX_INLINED_LAYERS and query != name:
                results[query], inline_counts[query] = materialize(results[query]), 0
        return results[name]

    def run(self, name: str, spec: Spec | None = None) -> DataFrame:
        """Run a saved query, then filter and sort its result according to `spec`, without pagination."""
        return filter_and_sort(self.dataset(name), spec)

    def _graph(self, definitions: Mapping[str, dict]) -> dict[str, list[str]]:
        """Build the dependency graph, mapping each saved query to the saved queries it references."""

        def find_dependencies(sql: str) -> list[str]:
            unresolved = (
                table
                for table in self._tables_read(sql)
                if not resolve_identifier(table, self._datasets)
            )
            return [
                dependency
                for table in unresolved
                if (dependency := resolve_identifier(table, definitions))
            ]

        return {
            name: find_dependencies(definition["sql"])
            for name, definition in definitions.items()
        }

    def _bind(self, sql: str, scope: Mapping[str, DataFrame]) -> DataFrame:
        """Run the SQL with the DataFrames in `scope` bound as CTEs."""
        if not scope:
            return self._spark.sql(as_subquery(sql))
        names = (_escape_braces(name.replace("`", "``")) for name in scope)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{i}}})" for i, name in enumerate(names)
        )
        tables = {f"table_{i}": df for i, df in enumerate(scope.values())}
        return self._spark.sql(
            f"WITH {ctes} {_escape_braces(as_subquery(sql))}", **tables
        )


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
