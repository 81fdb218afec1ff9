"""Tests that multi-step queries tolerate executor loss between steps."""

import pytest

from featuretide.catalog import QUERIES
from featuretide.sources.folders import Folder
from tests.support.results import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        "stream_affinity_temporal",
        "stream_late_event_counter",
        "ingest_event_messages",
        "skew_cause_attribution",
    ],
)
def test_results_are_complete_with_executor_loss_before_every_write(
    spark, awkward_logs, monkeypatch, lose_executors, name
):
    original_create = Folder.create

    def create_after_executor_loss(*args):
        lose_executors()
        original_create(*args)

    monkeypatch.setattr(Folder, "create", create_after_executor_loss)
    result = QUERIES[name](spark, awkward_logs)
    lose_executors()
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), awkward_logs)
