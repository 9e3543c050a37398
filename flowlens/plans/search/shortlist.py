"""Column pruning and deferred joins for task report searches.

The page is selected from a pruned report containing only the variable and owner columns that the request references.
The remaining columns are then computed only for the tasks on that page.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from flowlens.operators.cursors import CURSOR
from flowlens.operators.filters import Request, Spec
from flowlens.operators.joins import skew_join
from flowlens.plans.tasks.report import (
    join_report_inputs,
    concat_owners,
    get_report_columns,
)
from flowlens.plans.variables.values import (
    pivot_process_variables,
    pivot_task_variables,
)
from flowlens.plans.vocabulary import REPORT_PROCESS_VARIABLES, REPORT_TASK_VARIABLES
from flowlens.storage.scratch import materialize

# Report rows that tie on all of these columns are identical.
REPORT_TIEBREAK_COLUMNS = [
    "task_id",
    "sla_due_date",
    "due_date",
    "last_modification_date",
]


def build_pruned_report(tables: Mapping[str, DataFrame], spec: Spec) -> DataFrame:
    """The report's rows with their `process_instance_id`, but without the costly columns that a request ignores."""
    referenced_columns = Request.parse(spec).columns(get_report_columns())
    report_df = join_report_inputs(
        **{
            **tables,
            "potential_owner": (
                tables["potential_owner"]
                if "potential_owners" in referenced_columns
                else None
            ),
        },
        task_variables=_filter_variables_by_columns(
            REPORT_TASK_VARIABLES, referenced_columns
        ),
        process_variables=_filter_variables_by_columns(
            REPORT_PROCESS_VARIABLES, referenced_columns
        ),
    )
    return report_df.select(
        "process_instance_id",
        *(column for column in get_report_columns() if column in report_df.columns),
    )


def enrich_page(page: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the missing report columns to a page of the pruned report.

    The page is materialized first so that Spark knows its size and can semi-join on a small page without a shuffle.
    """
    result_df = materialized_page = materialize(page)
    missing_columns = set(get_report_columns()) - set(page.columns)

    def filter_to_page(table_name: str, join_key: str) -> DataFrame:
        return skew_join(
            tables[table_name],
            materialized_page.select(join_key),
            join_key,
            "left_semi",
        )

    if variables := _filter_variables_by_columns(
        REPORT_TASK_VARIABLES, missing_columns
    ):
        result_df = result_df.join(
            pivot_task_variables(filter_to_page("task_variable", "task_id"), variables),
            "task_id",
            "left",
        )
    if "potential_owners" in missing_columns:
        result_df = result_df.join(
            concat_owners(filter_to_page("potential_owner", "task_id")),
            "task_id",
            "left",
        )
    if variables := _filter_variables_by_columns(
        REPORT_PROCESS_VARIABLES, missing_columns
    ):
        process_values = pivot_process_variables(
            filter_to_page("variable_log", "process_instance_id"), variables
        )
        result_df = result_df.join(process_values, "process_instance_id", "left")
    return result_df.select(
        "position", *get_report_columns(), *({CURSOR} & set(page.columns))
    )


def _filter_variables_by_columns(
    variables: Mapping[str, str], columns: Collection[str]
) -> dict[str, str]:
    return {name: column for name, column in variables.items() if column in columns}
