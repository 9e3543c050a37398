"""Jobs for the task report, inboxes, backlogs and SLA compliance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.cursors import get_page_by_number
from flowlens.operators.paging import DEFAULT_PAGE_SIZE, all_pages, sort_keys
from flowlens.operators.projection import resolve_column
from flowlens.plans import periods
from flowlens.plans.tasks import access, conflicts, report, workload
from flowlens.plans.vocabulary import REPORT_PROCESS_VARIABLES, REPORT_TASK_VARIABLES
from flowlens.sources.fingerprints import fingerprint
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.tables import Store


def task_view(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    task_variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
    process_variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
    one_row_per_task: bool = False,
) -> DataFrame:
    """Build the task report and publish it as `task_report` for searches that use the same output directory.

    Searches reuse it until the source tables change.
    """
    input_fingerprint = fingerprint(spark, source, report.REPORT_INPUTS)
    tables = read_tables(spark, source, *report.REPORT_INPUTS)
    options = report.build_report_options(
        task_variables, process_variables, one_row_per_task
    )
    return Store(spark, output).publish(
        "task_report",
        report.task_report(*tables, **options),
        input_fingerprint,
        options,
    )


def task_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per task with its due date, SLA due date and last modification date."""
    return report.compute_deadlines(
        *read_tables(spark, source, "task", "audit_task", "node_instance_log")
    )


def potential_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task's potential owners (users and groups) as a sorted, comma-separated string."""
    return report.concat_owners(read_table(spark, source, "potential_owner"))


def active_task_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    order_by: str = "last_modification_date",
    ascending: bool = False,
    page_size: int = DEFAULT_PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Export all active tasks, sorted and paginated deterministically. If `page` is given, only return that page."""
    tables = read_tables(
        spark,
        source,
        "task",
        "audit_task",
        "task_variable",
        "variable_log",
        "potential_owner",
    )
    tasks = report.build_work_list(*tables)
    keys = sort_keys(resolve_column(tasks.columns, order_by), ascending, ["task_id"])
    if page is not None:
        return get_page_by_number(tasks, keys, page, page_size).selectExpr(
            f"{int(page)}L AS page", "*"
        )
    return Store(spark, output).save(
        "active_task_pages", all_pages(tasks, [key.order() for key in keys], page_size)
    )


def user_inbox(
    spark: SparkSession, source: Source, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of each user's inbox, based on ownership, direct offers and group membership."""
    return access.build_user_inboxes(
        *read_tables(
            spark, source, "membership", "task", "potential_owner", "audit_task"
        ),
        page_size,
    )


def owner_backlog(
    spark: SparkSession, source: Source, as_of: str = periods.AS_OF
) -> DataFrame:
    """Return open and overdue task counts and the member count for each potential owner (group or user)."""
    return access.summarize_offered_tasks(
        *read_tables(
            spark, source, "potential_owner", "task", "audit_task", "membership"
        ),
        as_of,
    )


def task_state_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find tasks whose stored status is inconsistent with their events, process step or process instance."""
    tables = read_tables(
        spark, source, "task", "task_event", "node_instance_log", "process_instance"
    )
    return conflicts.find_state_conflicts(*tables)


def unclaimable_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Find active tasks that no user in the directory is permitted to act on."""
    return access.find_unclaimable_tasks(
        *read_tables(spark, source, "task", "potential_owner", "membership")
    )


def sla_compliance(
    spark: SparkSession, source: Source, as_of: str = periods.AS_OF
) -> DataFrame:
    """Count the tasks that met or missed their SLA, by process, task name and month."""
    tables = read_tables(
        spark, source, "task", "node_instance_log", "task_event", "process_instance"
    )
    return workload.summarize_sla_by_month(*tables, as_of)


def daily_backlog(
    spark: SparkSession,
    source: Source,
    first_day: str = periods.FIRST_REPORT_DAY,
    last_day: str = periods.LAST_REPORT_DAY,
) -> DataFrame:
    """Count the tasks opened, closed and still open per process and day."""
    tables = read_tables(spark, source, "task", "task_event", "process_instance")
    return workload.compute_daily_backlog(*tables, first_day, last_day)


def approx_distinct_parties(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each process's distinct customer count, per month and overall, from stored monthly sketches."""
    tables = read_tables(spark, source, "task", "task_variable", "process_instance")
    sketches = Store(spark, output).save(
        "party_sketches", workload.build_monthly_party_sketches(*tables)
    )
    return workload.estimate_distinct_parties(sketches).unionByName(
        workload.estimate_distinct_parties(sketches, "all")
    )
