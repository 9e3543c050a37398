"""Test that corpus jobs recover from losing shuffle output mid-run, as happens on executor failure."""

import pytest

from flowlens.llm import jobs
from tests.support import assert_same_table, get_sample_folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.near_duplicate_classes,
        jobs.packing_plan,
        jobs.archived_pages,
        jobs.formatted_conversations,
        jobs.shard_plan,
        jobs.corpus_manifest,
        jobs.hard_negatives,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, request, job):
    expected = job(spark, get_sample_folder("sf0.001")).toArrow()
    shuffle_losses = request.getfixturevalue("losses")
    assert_same_table(job(spark, get_sample_folder("sf0.001")).toArrow(), expected)
    assert shuffle_losses
