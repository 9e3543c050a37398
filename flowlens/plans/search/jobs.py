"""Search and export jobs that run JSON requests against saved queries and tables and write results for clients."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import filters, mappers, paging
from flowlens.operators.cursors import CURSOR
from flowlens.operators.filters import Spec
from flowlens.operators.paging import DEFAULT_PAGE_SIZE, SortKey
from flowlens.operators.projection import resolve_column, typed_projection
from flowlens.plans.events.tracking import join_variable_events
from flowlens.plans.search import exports, requests, saved
from flowlens.plans.search.catalog import Definition, parse_definitions
from flowlens.plans.search.shortlist import (
    REPORT_TIEBREAK_COLUMNS,
    enrich_page,
    build_pruned_report,
)
from flowlens.plans.tasks.report import REPORT_INPUTS, rename_task_key
from flowlens.plans.variables.values import add_task_variables, pivot_process_variables
from flowlens.plans.vocabulary import BUSINESS_KEYS
from flowlens.session import run_in_parallel
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.scratch import materialize
from flowlens.storage.tables import Store


def task_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: Spec = requests.BY_BUSINESS_KEY,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    mapper: str = mappers.POSITIONAL,
    after: str | None = None,
) -> DataFrame:
    """Search the task report with a JSON request and export one page of results.

    Reuses the standard report if `task_view` published it to the same output directory and the source has not changed
    since. Otherwise computes only the data needed for the page from the source.
    """
    store = Store(spark, output)
    report, tables = saved.read_published_view(store, source, "task_report"), None
    if report is None:
        tables = dict(zip(REPORT_INPUTS, read_tables(spark, source, *REPORT_INPUTS)))
        report = build_pruned_report(tables, spec)
    catalog = saved.open_catalog(store, source, task_report=lambda: report)
    catalog.register(**saved.TASK_SEARCH_QUERY, replace=True)
    page_df = filters.filtered_query(
        catalog.dataset(saved.TASK_SEARCH_QUERY["name"]),
        spec,
        page,
        page_size,
        REPORT_TIEBREAK_COLUMNS,
        after,
    )
    if tables:
        page_df = typed_projection(
            enrich_page(page_df, tables), saved.TASK_SEARCH_QUERY["columns"]
        )
    return _answer(store, "task_search", page_df, page_size, mapper)


def process_variable_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: Spec = requests.NEWEST_INSTANCES,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    mapper: str = mappers.POSITIONAL,
    after: str | None = None,
) -> DataFrame:
    """Search the latest process variables with a JSON request and export one page of results."""
    store = Store(spark, output)
    catalog = saved.open_catalog(store, source)
    catalog.register(**saved.PROCESS_VARIABLE_SEARCH_QUERY, replace=True)
    variables = catalog.dataset(saved.PROCESS_VARIABLE_SEARCH_QUERY["name"])
    page_df = filters.filtered_query(variables, spec, page, page_size, ["id"], after)
    return _answer(store, "process_variable_search", page_df, page_size, mapper)


def user_event_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    user: str = requests.ADMINISTRATOR,
    page: int = 0,
    page_size: int = 2,
    mapper: str = mappers.TASK_EVENTS,
    after: str | None = None,
) -> DataFrame:
    """Export one page of a user's task events with their request ids, newest first."""

    def load_events_through_page() -> DataFrame:
        tables = read_tables(spark, source, "task_event", "task_variable")
        return join_variable_events(
            *tables, first_values=None if after else (page + 1) * page_size
        )

    store = Store(spark, output)
    catalog = saved.open_catalog(
        store, source, variable_events=load_events_through_page
    )
    catalog.register(**saved.USER_EVENT_SEARCH_QUERY, replace=True)
    spec = filters.request(
        filters.condition("userId", "IN", user), order_by="logTime", ascending=False
    )
    events = catalog.dataset(saved.USER_EVENT_SEARCH_QUERY["name"])
    page_df = filters.filtered_query(
        events, spec, page, page_size, [SortKey("id", ascending=False), "value"], after
    )
    return _answer(store, "user_event_search", page_df, page_size, mapper)


def named_query(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    definitions: Sequence[Definition] = (),
    name: str = "closings",
    spec: Spec | None = None,
    page: int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    mapper: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Save query definitions to the catalog and run the named query with a JSON request.

    A definition has the keys `query-name`, `query-expression` and optionally `query-columns`, or their aliases `name`,
    `sql` and `columns`. It replaces any existing definition with the same name and may reference other saved queries.
    If `page` or a cursor is given, that page is exported. Otherwise all rows are returned, and exported if `mapper`
    is set. The default query counts task completions per container for each recently active user.
    """
    mapper_fn = mappers.MAPPERS.get(mapper or mappers.POSITIONAL)
    store = Store(spark, output)
    dataset = _save_and_load_dataset(store, source, definitions, name)
    spec = requests.SAVED_QUERY_REQUESTS.get(name) if spec is None else spec
    if page is not None or after is not None:
        page_df = filters.filtered_query(
            dataset, spec, page or 0, page_size, after=after
        )
        return _answer(
            store, "named_query", page_df, page_size, mapper or mappers.POSITIONAL
        )
    result_df = filters.filter_and_sort(dataset, spec)
    if mapper:
        store.export("named_query", mappers.as_lines(mapper_fn(result_df)))
    return result_df


def filtered_query(
    spark: SparkSession,
    source: Source,
    table: str = "task",
    spec: Spec = requests.URGENT_WORK,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    after: str | None = None,
) -> DataFrame:
    """Filter, sort and paginate any input table with a JSON request."""
    return filters.filtered_query(
        read_table(spark, source, table), spec, page, page_size, after=after
    )


def sort_rows(
    spark: SparkSession,
    source: Source,
    table: str = "task",
    order_by: str = "actualOwnerId",
    ascending: bool = False,
) -> DataFrame:
    """Sort an entire input table by one column, nulls last, and add a `row_no` column."""
    df = read_table(spark, source, table)
    order = paging.sort_order(
        resolve_column(df.columns, order_by), ascending, df.columns
    )
    return paging.number_rows(df, order)


def paginate(
    spark: SparkSession,
    source: Source,
    table: str = "process_instance",
    order_by: str = "end_date",
    ascending: bool = False,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    after: str | None = None,
) -> DataFrame:
    """Return one page of an input table sorted by one column. The `after` cursor takes precedence over `page`."""
    spec = filters.request(order_by=order_by, ascending=ascending)
    return filtered_query(
        spark, source, table, spec, page if after is None else 0, page_size, after
    )


def filter_in(
    spark: SparkSession,
    source: Source,
    specs: Mapping[str, Spec] = requests.STATUS_FILTER_REQUESTS,
) -> DataFrame:
    """Match tasks against lists of statuses."""
    tasks = rename_task_key(read_table(spark, source, "task"))
    return filters.match_requests(tasks, specs, "spec").select(
        "spec", "task_id", "status"
    )


def filter_compare(
    spark: SparkSession,
    source: Source,
    specs: Mapping[str, Spec] = requests.COUNTER_COMPARISON_REQUESTS,
) -> DataFrame:
    """Match process instances against numeric comparisons on `counter`."""
    counters = pivot_process_variables(
        read_table(spark, source, "variable_log"), {"count": "counter"}
    )
    return filters.match_requests(
        typed_projection(counters, {"counter": "NUMBER"}), specs, "operator"
    )


def filter_like(
    spark: SparkSession,
    source: Source,
    specs: Sequence[Spec] = requests.DESCRIPTION_PATTERN_REQUESTS,
) -> DataFrame:
    """Match task descriptions against SQL LIKE patterns, numbered from 1."""
    tasks = rename_task_key(read_table(spark, source, "task")).select(
        "task_id", "description"
    )
    return filters.match_requests(tasks, dict(enumerate(specs, start=1)), "pattern_no")


def filter_range_null(
    spark: SparkSession,
    source: Source,
    specs: Mapping[str, Spec] = requests.DUE_DATE_RANGE_REQUESTS,
) -> DataFrame:
    """Match tasks against range, null and NOT IN predicates on their due date and owner."""
    tasks = saved.join_task_dates(*read_tables(spark, source, "task", "audit_task"))
    return filters.match_requests(
        tasks.select("task_id", "due_date", "actual_owner"), specs, "spec"
    )


def filter_nested(
    spark: SparkSession,
    source: Source,
    specs: Mapping[str, Spec] = requests.BUSINESS_KEY_REQUESTS,
) -> DataFrame:
    """Match tasks against nested AND, OR and NOT predicates on their business keys."""
    task, task_variable = read_tables(spark, source, "task", "task_variable")
    tasks = add_task_variables(
        rename_task_key(task).select("task_id"), task_variable, BUSINESS_KEYS
    )
    return filters.match_requests(tasks, specs, "spec")


def export_positional(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "task_dates",
    spec: Spec | None = None,
) -> DataFrame:
    """Export a table, view or saved query as one JSON array per line and return the parsed output."""
    store = Store(spark, output)
    result_df = saved.open_catalog(store, source).run(name, spec)
    lines = store.export(
        _export_name(name, mappers.POSITIONAL), mappers.positional_lines(result_df)
    )
    return mappers.parse_positional(lines, result_df.schema)


def export_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "task_dates",
    spec: Spec | None = None,
) -> DataFrame:
    """Export a table, view or saved query as one JSON record per line and return the parsed output."""
    store = Store(spark, output)
    records = mappers.to_records(saved.open_catalog(store, source).run(name, spec))
    lines = store.export(
        _export_name(name, mappers.RECORDS), mappers.record_lines(records)
    )
    return mappers.parse_records(lines, records.schema)


def saved_query_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    definitions: Sequence[Definition] = (),
    name: str = "process_variables",
    spec: Spec | None = None,
    mapper_names: Sequence[str] = (mappers.POSITIONAL, mappers.RECORDS),
) -> DataFrame:
    """Save query definitions and export the full filtered, sorted result of one query with each mapper.

    Each export is written as text files under `exports/<name>/<mapper>`. Ties in the requested sort order are broken
    by `id`, if present, and then by the remaining columns. Returns every exported line with its position and the
    values it contains.
    """
    selected_mappers = {mapper: mappers.MAPPERS.get(mapper) for mapper in mapper_names}
    if not selected_mappers:
        raise ValueError("at least one mapper is needed")
    store = Store(spark, output)
    spec = requests.SAVED_QUERY_REQUESTS.get(name) if spec is None else spec
    filtered_df = materialize(
        filters.filter_rows(
            _save_and_load_dataset(store, source, definitions, name), spec
        )
    )
    tiebreak = sorted(
        filters.sortable_columns(filtered_df.schema),
        key=lambda column: column.lower() != "`id`",
    )
    sorted_df = filtered_df.orderBy(
        filters.Request.parse(spec).order(filtered_df.schema, tiebreak) or F.lit(0)
    )

    def export_with_mapper(mapper: str) -> DataFrame:
        lines = exports.export_in_order(
            store, _export_name(name, mapper), sorted_df, mapper
        )
        return exports.with_exported_values(lines, filtered_df, mapper).select(
            F.lit(mapper).alias("mapper"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, export_with_mapper, selected_mappers),
    )


def _export_name(dataset: str, mapper: str) -> str:
    """Build a relative export path, escaping special characters so it always stays inside the output directory."""
    parts = (
        re.sub(r"[^\w-]", lambda match: f"~{ord(match[0]):x}~", part)
        for part in ("exports", dataset, mapper)
    )
    return "/".join(parts)


def _save_and_load_dataset(
    store: Store, source: Source, definitions: Sequence[Definition], name: str
) -> DataFrame:
    """Save the definitions and return the dataset `name`. Nothing is saved if `name` would remain undefined."""
    catalog, new_definitions = saved.open_catalog(store, source), parse_definitions(
        definitions
    )
    provided_names = {definition["name"] for definition in new_definitions}
    if not catalog.knows(name) and name not in provided_names:
        built_in = parse_definitions(saved.BUILT_IN_QUERIES.get(name, ()))
        missing_definitions = [
            definition
            for definition in built_in
            if not catalog.knows(definition["name"])
        ]
        new_definitions = [*missing_definitions, *new_definitions] if built_in else []
    catalog.save(new_definitions, replace=True)
    return catalog.dataset(name)


def _answer(
    store: Store, name: str, page: DataFrame, page_size: int, mapper: str
) -> DataFrame:
    """Export a sorted page in the mapper's format, as a single file unless `page_size` exceeds `MAX_TOP_K`.

    The page is materialized so that the search runs only once.
    """
    mapper_fn = mappers.MAPPERS.get(mapper)
    page_df = materialize(page)
    is_large_page = page_size > paging.MAX_TOP_K
    sorted_df = (
        page_df.orderBy("position")
        if is_large_page
        else page_df.coalesce(1).sortWithinPartitions("position")
    )
    store.export(name, mappers.as_lines(mapper_fn(sorted_df.drop("position", CURSOR))))
    return sorted_df
