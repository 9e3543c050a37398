"""Task command jobs: process get, start, complete and skip requests in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.mappers import parse_records, record_lines
from flowlens.plans.commands.decisions import SKIP, http_status
from flowlens.plans.commands.ledger import CommandLedger
from flowlens.plans.commands.lookups import look_up_tasks
from flowlens.sources.fingerprints import fingerprint
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.sources.schemas import get_schema
from flowlens.storage.tables import Store

LEDGER_INPUTS = ("task", "potential_owner", "membership")


def task_details(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    commands: str | None = None,
) -> DataFrame:
    """Process all get-task requests and export the responses as JSON records."""
    requests = _read_commands(spark, source, commands).filter(F.col("action") == "get")
    responses = look_up_tasks(
        requests,
        *read_tables(spark, source, "task", "task_variable", "potential_owner")
    )
    return parse_records(
        Store(spark, output).export(
            "task_details", record_lines(responses, responses.schema)
        ),
        responses.schema,
    )


def skip_tasks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    commands: str | None = None,
) -> DataFrame:
    """Evaluate all skip requests in order, then write their outcomes and the task table with accepted skips applied."""
    skip_commands = _read_commands(spark, source, commands).filter(
        F.col("action") == SKIP
    )
    ledger = CommandLedger(Store(spark, output), "skip_outcomes")
    _apply(ledger, skip_commands, source, copy="tasks_after_skips")
    status_code = http_status(F.col("outcome")).alias("http_status")
    return ledger.outcomes().select(
        "seq", "task_id", "outcome", "new_status", status_code
    )


def apply_task_commands(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    commands: str | None = None,
) -> DataFrame:
    """Apply start, complete and skip commands in order, then write their outcomes and the updated task table."""
    ledger = CommandLedger(Store(spark, output), "command_outcomes")
    return ledger.task_summary(
        _apply(
            ledger,
            _read_commands(spark, source, commands),
            source,
            copy="current_tasks",
        )
    )


def _apply(
    ledger: CommandLedger, commands: DataFrame, source: Source, copy: str
) -> DataFrame:
    """Apply the commands, update the stored copy of the task table, and return the source task table."""
    task_fingerprint = fingerprint(commands.sparkSession, source, ["task"])
    task, *access_tables = read_tables(commands.sparkSession, source, *LEDGER_INPUTS)
    ledger.apply(commands, task, *access_tables)
    ledger.update_copy(copy, task, task_fingerprint)
    return task


def _read_commands(spark: SparkSession, source: Source, path: str | None) -> DataFrame:
    """Read commands from Parquet at `path`, or from the source's `task_command` table if no path is given."""
    if path is None:
        return read_table(spark, source, "task_command")
    return spark.read.schema(get_schema("task_command")).parquet(path)
