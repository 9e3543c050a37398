"""Tests for recovery when intermediate data is lost mid-job, as happens on executor failure."""

import pytest

from flowlens.operators.slicing import HOT_KEY_ROWS_SETTING
from flowlens.plans.statements import get_job_sql
from flowlens.registry import JOBS
from tests.support import assert_same_table, run_sql, get_sample_folder


@pytest.mark.parametrize(
    "name",
    ["sort_rows", "variable_value_periods", "instance_roots", "linked_instances"],
)
def test_lost_shuffle_output_does_not_change_results(spark, configure, losses, name):
    configure(
        {
            HOT_KEY_ROWS_SETTING: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    source = get_sample_folder("sf0.001")
    assert_same_table(
        JOBS[name](spark, source).toArrow(), run_sql(source, get_job_sql(JOBS[name]))
    )
    assert losses
