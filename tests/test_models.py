"""Tests for fitted models: user segments against brute force, the click model on held-out data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from featuretide.jobs.click_model import ClickModelJob, click_model_skew_impact
from featuretide.operators import shared_sql as sql
from featuretide.plans.backfill_sql import CATEGORY_AFFINITY_CURRENT
from featuretide.plans.segments import affinity_user_segments
from featuretide.session import session_settings
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS
from tests.support.results import multiset, rows_of, run_sql
from tests.support.rows import to_utc, make_change, deliver, event

EXAMPLES = f"""
WITH {sql.TIMED}, {sql.WATERMARKED},
hours AS (
    SELECT user_id, hour_s + 3600 AS hour_s, {sql.CLICK_RATE} AS rate, {sql.AVG_DWELL} AS dwell
    FROM marked GROUP BY 1, 2),
streamed AS (
    SELECT user_id, hour_s + 3600 AS hour_s, {sql.CLICK_RATE} AS rate, {sql.AVG_DWELL} AS dwell
    FROM marked WHERE mark IS NULL OR marked.hour_s + 3600 > mark GROUP BY 1, 2)
SELECT log_partition, log_offset, coalesce(event_type = 'click', false) AS label,
    b.rate AS batch_rate, b.dwell AS batch_dwell, s.rate AS stream_rate, s.dwell AS stream_dwell,
    arrived_at > (SELECT max(arrived_at) FROM user_events) - INTERVAL 48 HOURS AS held_out
FROM timed JOIN hours b USING (user_id, hour_s) LEFT JOIN streamed s USING (user_id, hour_s)
"""


def squared_centroid_distances(profiles, clusters):
    return ((profiles - profiles.groupby(clusters).transform("mean")) ** 2).sum(axis=1)


@pytest.mark.parametrize("data", ["awkward_logs", "sample_logs"])
def test_segments_converge_and_match_or_beat_top_category_baseline(
    spark, request, data
):
    log_dir = request.getfixturevalue(data)
    affinities = (
        run_sql(CATEGORY_AFFINITY_CURRENT, log_dir)
        .drop_columns("window_start")
        .to_pandas()
    )
    counts = affinities.pivot_table(
        "affinity", "user_id", "category", "sum", fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    users = (
        affinity_user_segments(spark, log_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    assert users.events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(users.segment) == set(range(users.segment.nunique())) <= set(range(8))
    assigned_distance = squared_centroid_distances(profiles, users.segment)
    np.testing.assert_allclose(users.distance, assigned_distance, atol=1e-8)

    centroids = profiles.groupby(users.segment).mean().to_numpy()
    min_distance = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_distance <= min_distance + 1e-6).mean() >= 0.99

    top_category = counts.idxmax(axis=1)
    most_common = [
        category for category, _ in Counter(sorted(top_category)).most_common(7)
    ]
    baseline_clusters = top_category.map(
        lambda c: most_common.index(c) if c in most_common else 7
    )
    assert (
        assigned_distance.sum()
        <= squared_centroid_distances(profiles, baseline_clusters).sum() + 1e-9
    )


def test_segments_are_independent_of_partitioning(spark, logs):
    rng = random.Random(1)
    preferences = {
        f"u{n}": rng.choice(["aab", "bbc", "cdef", "ghij"]) for n in range(60)
    }
    views = [
        (user, rng.choice(items))
        for user, items in preferences.items()
        for _ in range(6)
    ]
    deliver(logs, USER_EVENTS, [event("10:00:00", user=u, content=c) for u, c in views])
    deliver(
        logs,
        CONTENT_METADATA,
        [make_change(name, content=name) for name in "abcdefghij"],
    )
    expected = rows_of(affinity_user_segments(spark, logs), "user_id", "segment")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            rows_of(affinity_user_segments(spark, logs), "user_id", "segment")
            == expected
        )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def scored_examples(spark, log_dir, output):
    """Return the training examples, and the held-out examples joined with their scores."""
    examples = run_sql(EXAMPLES, log_dir).to_pandas()
    scores = click_model_skew_impact(spark, log_dir, output).toPandas()
    held_out = examples[examples.held_out].merge(scores, validate="one_to_one")
    assert len(held_out) == len(scores) == examples.held_out.sum()
    return examples[~examples.held_out], held_out


@pytest.mark.parametrize("data", ["awkward_logs", "sample_logs"])
def test_scores_depend_only_on_input_features(spark, request, output, data):
    training, held_out = scored_examples(spark, request.getfixturevalue(data), output)
    assert held_out.is_click.equals(held_out.label)
    assert held_out.batch_score.between(0, 1).all()
    assert held_out.stream_score.isna().equals(held_out.stream_rate.isna())
    scored_rows = {
        tuple(map(str, map(float, row)))
        for source in ("batch", "stream")
        for row in held_out[
            [f"{source}_rate", f"{source}_dwell", f"{source}_score"]
        ].to_numpy()
    }
    assert len(scored_rows) == len({row[:2] for row in scored_rows})
    if len(training):
        baseline_auc = roc_auc(held_out.batch_rate, held_out.label)
        assert roc_auc(held_out.batch_score, held_out.label) >= baseline_auc - 0.02
        assert held_out.batch_score.mean() == pytest.approx(
            training.label.mean(), abs=0.05
        )


def test_dropped_late_clicks_reduce_auc(spark, logs, output):
    rng, arrivals = random.Random(2), []
    for hour in range(96):
        for user, click_probability in enumerate([0.05, 0.2, 0.5, 0.8]):
            for _ in range(10):
                time = to_utc("00:00:00") + timedelta(
                    hours=hour, seconds=rng.randrange(3600)
                )
                event_type = "click" if rng.random() < click_probability else "view"
                is_late = event_type == "click" and rng.random() < 0.9
                arrivals.append(
                    (time + timedelta(hours=2 * is_late), time, event_type, f"u{user}")
                )
    events = [
        event(
            f"{time:%Y-%m-%dT%H:%M:%SZ}",
            event_type,
            rng.randrange(60000),
            user,
            arrived=arrived,
        )
        for arrived, time, event_type, user in sorted(arrivals)
    ]
    deliver(logs, USER_EVENTS, events)

    _, held_out = scored_examples(spark, logs, output)
    batch_auc = roc_auc(held_out.batch_score, held_out.label)
    stream_examples = held_out.dropna(subset="stream_score")
    stream_auc = roc_auc(stream_examples.stream_score, stream_examples.label)
    assert batch_auc >= roc_auc(held_out.batch_rate, held_out.label) - 0.02
    assert batch_auc > 0.75 > stream_auc

    metrics = rows_of(
        ClickModelJob(spark, output).quality.read(), "features", "roc_auc"
    )
    assert dict(metrics.keys()) == pytest.approx(
        {"batch": batch_auc, "stream": stream_auc}, abs=1e-3
    )


def test_model_trained_without_clicks_predicts_zero(spark, logs):
    times = ["10:00:00", "11:00:00", "2025-03-09T10:00:00Z", "2025-03-09T11:00:00Z"]
    deliver(
        logs, USER_EVENTS, [event(time, dwell=None, arrived=time) for time in times]
    )
    scores = click_model_skew_impact(spark, logs).selectExpr("round(batch_score, 6)")
    assert rows_of(scores) == multiset((0,))
