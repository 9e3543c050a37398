"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "process_instance": _table(
        id=LONG,
        process_id=TEXT,
        container_id=TEXT,
        active=FLAG,
        parent_id=LONG,
        start_date=TIME,
        end_date=TIME,
    ),
    "task": _table(
        id=LONG,
        name=TEXT,
        description=TEXT,
        status=TEXT,
        actual_owner_id=TEXT,
        work_item_id=LONG,
        process_instance_id=LONG,
        container_id=TEXT,
        skippable=FLAG,
        priority=INT,
        created_on=TIME,
    ),
    "audit_task": _table(task_id=LONG, due_date=TIME, last_modification_date=TIME),
    "node_instance_log": _table(
        id=LONG,
        process_instance_id=LONG,
        node_instance_id=LONG,
        node_name=TEXT,
        node_type=TEXT,
        type=INT,
        log_date=TIME,
        work_item_id=LONG,
        sla_due_date=TIME,
    ),
    "task_variable": _table(
        id=LONG, task_id=LONG, name=TEXT, value=TEXT, modification_date=TIME
    ),
    "variable_log": _table(
        id=LONG,
        process_instance_id=LONG,
        process_id=TEXT,
        variable_id=TEXT,
        value=TEXT,
        log_date=TIME,
    ),
    "potential_owner": _table(task_id=LONG, entity_id=TEXT),
    "task_event": _table(id=LONG, task_id=LONG, log_time=TIME, type=TEXT, user_id=TEXT),
    "membership": _table(user_id=TEXT, group_id=TEXT),
    "task_command": _table(
        seq=LONG,
        requested_at=TIME,
        container_id=TEXT,
        task_id=LONG,
        action=TEXT,
        user_id=TEXT,
    ),
    "log_line": _table(file=TEXT, line_no=LONG, line=TEXT),
    "http_response": _table(
        response_id=LONG,
        kind=TEXT,
        pool_id=TEXT,
        server_id=TEXT,
        fetched_at=TIME,
        work_item_id=LONG,
        name=TEXT,
        body=TEXT,
    ),
}

# Tables stored in a workflow server's own database.
HISTORY_TABLES = (
    "task",
    "audit_task",
    "node_instance_log",
    "task_variable",
    "variable_log",
    "potential_owner",
    "task_event",
)

# Key columns of each incrementally read table. Only duplicate rows share a key. The last column is an integer.
ROW_KEYS = {
    "process_instance": ["id"],
    "task": ["id"],
    "node_instance_log": ["id"],
    "task_variable": ["id"],
    "variable_log": ["id"],
    "task_event": ["id"],
    "task_command": ["seq"],
    "log_line": ["file", "line_no"],
    "http_response": ["response_id"],
}


def get_schema(table: str) -> StructType:
    if table not in SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[table]
