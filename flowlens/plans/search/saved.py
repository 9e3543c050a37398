"""Built-in saved queries and the datasets that saved queries can reference."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from flowlens.plans.events.tracking import join_variable_events
from flowlens.plans.search.catalog import QueryCatalog
from flowlens.plans.tasks.report import (
    REPORT_INPUTS,
    rename_task_key,
    build_report_options,
    task_report,
)
from flowlens.plans.variables.values import (
    get_latest_process_values,
    get_latest_process_writes,
    get_latest_task_values,
)
from flowlens.sources.fingerprints import fingerprint
from flowlens.sources.history import Source, read_table
from flowlens.sources.schemas import SCHEMAS
from flowlens.storage.tables import Store

# Maps each published view to its input tables and the options that produce the standard view.
PUBLISHED_VIEWS = {
    "task_report": (REPORT_INPUTS, build_report_options()),
    "latest_process_variables": (["variable_log"], {}),
}

# Each of the next three queries is registered and kept up to date by the job of the same name.
TASK_SEARCH_QUERY = {
    "name": "task_search",
    "sql": "SELECT * FROM task_report",
    "columns": {
        "taskId": "NUMBER",
        "taskType": "LABEL",
        "requestId": "LABEL",
        "facilityId": "LABEL",
        "partyId": "LABEL",
        "stage": "LABEL",
        "overview": "LABEL",
        "counter": "NUMBER",
        "slaDueDate": "DATE",
        "dueDate": "DATE",
        "lastModificationDate": "DATE",
        "status": "LABEL",
        "actualOwner": "LABEL",
        "potentialOwners": "LABEL",
    },
}

PROCESS_VARIABLE_SEARCH_QUERY = {
    "name": "process_variable_search",
    "sql": "SELECT process_instance_id, process_id, id, variable_id, value FROM latest_variable_rows",
    "columns": {
        "processInstanceId": "NUMBER",
        "processId": "LABEL",
        "id": "NUMBER",
        "variableId": "LABEL",
    },
}

USER_EVENT_SEARCH_QUERY = {
    "name": "user_event_search",
    "sql": "SELECT task_id, id, log_time, type, value, user_id FROM variable_events",
    "columns": {
        "taskId": "NUMBER",
        "id": "NUMBER",
        "logTime": "DATE",
        "type": "LABEL",
        "userId": "LABEL",
    },
}

PROCESS_VARIABLE_RECORDS_QUERY = {
    "query-name": "process_variables",
    "query-expression": """
        SELECT process_instance_id AS processInstanceId, process_id AS processId, id, variable_id AS variableId, value
        FROM latest_variable_rows
    """,
    "query-columns": {**PROCESS_VARIABLE_SEARCH_QUERY["columns"], "value": "LABEL"},
}

# The second version replaces the raw event query with completion counts per container and user.
CLOSINGS_QUERY_VERSIONS = (
    {"name": "closings", "sql": "SELECT * FROM task_event"},
    {
        "name": "closings",
        "sql": """
            SELECT task.container_id, done.user_id, count(*) AS completions, max(done.log_time) AS last_time
            FROM (SELECT DISTINCT id, task_id, user_id, log_time FROM task_event WHERE type = 'COMPLETED') AS done
            JOIN task ON task.id = done.task_id
            GROUP BY task.container_id, done.user_id
        """,
        "columns": {"completions": "NUMBER", "lastTime": "DATE"},
    },
)

# Open task counts by task type and process stage, built from three layers of queries.
WORKLOAD_QUERIES = (
    {
        "name": "task_values",
        "sql": "SELECT task_id, name, max_by(value, id) AS value FROM task_variable GROUP BY task_id, name",
    },
    {
        "name": "process_values",
        "sql": """
            SELECT process_instance_id, variable_id AS name, max_by(value, id) AS value
            FROM variable_log GROUP BY process_instance_id, variable_id
        """,
    },
    {
        "name": "open_work",
        "sql": """
            SELECT task.id AS task_id, status, actual_owner_id, own.value AS task_type, inherited.value AS stage
            FROM task
            LEFT JOIN task_values AS own ON own.task_id = task.id AND own.name = 'taskType'
            LEFT JOIN process_values AS inherited
                ON inherited.process_instance_id = task.process_instance_id AND inherited.name = 'stage'
            WHERE task.status IN ('Ready', 'Started')
        """,
    },
    {
        "name": "workload",
        "sql": """
            SELECT task_type, stage, count(*) AS tasks, count_if(actual_owner_id IS NULL) AS unowned
            FROM open_work GROUP BY task_type, stage
        """,
        "columns": {"tasks": "NUMBER", "unowned": "NUMBER"},
    },
)

# Definitions to save, in order, the first time each query name is requested.
BUILT_IN_QUERIES = {
    "process_variables": [PROCESS_VARIABLE_RECORDS_QUERY],
    "closings": CLOSINGS_QUERY_VERSIONS,
    "workload": WORKLOAD_QUERIES,
}


def open_catalog(
    store: Store, source: Source, **overrides: Callable[[], DataFrame]
) -> QueryCatalog:
    """Open the store's query catalog over the source tables and standard views. Loaders in `overrides` take precedence.

    A view is read from the store if `read_published_view` finds it up to date, and otherwise computed from the source.
    """
    load_table = partial(read_table, store.spark, source)
    views = {
        "task_report": lambda: task_report(*map(load_table, REPORT_INPUTS)),
        "latest_task_variables": lambda: get_latest_task_values(
            load_table("task_variable")
        ),
        "latest_variable_rows": lambda: get_latest_process_writes(
            load_table("variable_log")
        ),
        "latest_process_variables": lambda: get_latest_process_values(
            load_table("variable_log")
        ),
        "variable_events": lambda: join_variable_events(
            load_table("task_event"), load_table("task_variable")
        ),
        "task_dates": lambda: join_task_dates(
            load_table("task"), load_table("audit_task")
        ),
    }

    def read_or_compute_view(view_name: str) -> DataFrame:
        published_df = read_published_view(store, source, view_name)
        return views[view_name]() if published_df is None else published_df

    tables = {name: partial(load_table, name) for name in SCHEMAS}
    published_views = {
        view_name: partial(read_or_compute_view, view_name)
        for view_name in PUBLISHED_VIEWS
    }
    return QueryCatalog(
        store.spark,
        store.path("saved_queries"),
        {**tables, **views, **published_views, **overrides},
    )


def read_published_view(
    store: Store, source: Source, view_name: str
) -> DataFrame | None:
    """Return the published view if it has the standard options and matches the source fingerprint, otherwise None."""
    table, (inputs, options) = store.table(view_name), PUBLISHED_VIEWS[view_name]
    manifest = table.manifest()
    if manifest.notes.get("options") != options or manifest.notes["inputs"] is None:
        return None
    return (
        table.read(manifest.version)
        if manifest.notes["inputs"] == fingerprint(store.spark, source, inputs)
        else None
    )


def join_task_dates(task: DataFrame, audit_task: DataFrame) -> DataFrame:
    """Join tasks to their audit dates, returning one row per task and audit row."""
    tasks = (
        rename_task_key(task)
        .withColumnRenamed("actual_owner_id", "actual_owner")
        .join(audit_task, "task_id")
    )
    return tasks.select(
        "task_id",
        "description",
        "due_date",
        "last_modification_date",
        "status",
        "actual_owner",
    )
