"""Measure the impact of training-serving skew on a click model.

The model predicts whether an event is a click from the user's features for the previous hour.
It is trained on batch features, then scored with both batch and streaming features.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from featuretide.functions import measures
from featuretide.functions.columns import null_to_zero
from featuretide.functions.times import HOUR, MICROS
from featuretide.functions.windows import HOURLY
from featuretide.operators.events import filter_timed_events
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import global_aggregate
from featuretide.operators.watermarks import is_on_time, with_last_dropped_window_end
from featuretide.plans.logs import VIEW_DWELL_MS
from featuretide.session import checkpointed, new_work_folder
from featuretide.sources.logs import USER_EVENTS, LogSource
from featuretide.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

SCORES_SCHEMA = (
    "log_partition bigint, log_offset bigint, is_click boolean, "
    "batch_score double, stream_score double"
)
QUALITY_SCHEMA = (
    "features string, examples bigint, clicks bigint, mean_score double, "
    "log_loss double, roc_auc double"
)

HOLD_OUT_S = 48 * HOUR

_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class QuantizationConfig:
    """Quantization settings for model inputs and scores. They never exclude examples.

    Dwell times are clipped at ``max_dwell_ms`` and scaled to [0, 1]. Inputs are rounded to
    ``input_decimals`` for training, and the ROC curve uses ``score_steps`` bins.
    """

    max_dwell_ms: int = VIEW_DWELL_MS[1]
    input_decimals: int = 2
    score_steps: int = 10_000


@dataclass(frozen=True)
class ClickModel:
    """A logistic regression on the click rate and the scaled average dwell time."""

    intercept: float
    weights: tuple[float, float]

    def score(self, inputs: Column) -> Column:
        """Return the predicted click probability, or null if the inputs are null."""
        logit = (
            self.intercept + self.weights[0] * inputs[0] + self.weights[1] * inputs[1]
        )
        return 1 / (1 + exp(-logit))


def build_hourly_inputs(
    events: DataFrame, max_dwell_ms: int = QuantizationConfig.max_dwell_ms
) -> DataFrame:
    """Build model inputs per user and hour from all events (batch) and on-time events (stream)."""
    hour_end = HOURLY.first_end("event_s")

    def aggregate_inputs(condition: Column) -> Column:
        totals = {
            name: F.sum(when(condition, col(name))) for name in measures.USER_COUNTERS
        }
        dwell = measures.avg_dwell_time(totals["dwell_sum"], totals["dwell_count"])
        scaled_dwell = least(greatest(dwell / max_dwell_ms, lit(0.0)), lit(1.0))
        rate = measures.click_rate(totals["clicks"], totals["events"])
        return when(totals["events"] > 0, array(rate, scaled_dwell))

    return (
        with_last_dropped_window_end(filter_timed_events(events))
        .filter(col("user_id").isNotNull())
        .groupBy(
            "user_id", hour_end.alias("hour_end"), is_on_time(hour_end).alias("on_time")
        )
        .agg(*measures.user_counter_aggs())
        .groupBy("user_id", "hour_end")
        .agg(
            aggregate_inputs(lit(True)).alias("batch_inputs"),
            aggregate_inputs(col("on_time")).alias("stream_inputs"),
        )
    )


def build_labelled_examples(
    events: DataFrame,
    hold_out_s: int = HOLD_OUT_S,
    max_dwell_ms: int = QuantizationConfig.max_dwell_ms,
) -> DataFrame:
    """Join each event to its user's inputs for the previous hour, dropping unmatched events.

    Events that arrived in the last ``hold_out_s`` seconds of the log are flagged as ``held_out``.
    """
    cutoff = timestamp_micros(unix_micros(F.max("arrived_at")) - hold_out_s * MICROS)
    candidates = filter_timed_events(events, "user_id").withColumns(
        {
            "hour_end": HOURLY.first_end("event_s") - HOUR,
            "is_click": measures.is_event_type("click"),
            "held_out": col("arrived_at") > global_aggregate(events, cutoff),
        }
    )
    inputs = checkpointed(build_hourly_inputs(events, max_dwell_ms))
    return lookup_join(candidates, inputs, ["user_id", "hour_end"])


def fit_click_model(
    examples: DataFrame, input_decimals: int = QuantizationConfig.input_decimals
) -> ClickModel:
    """Fit the model on the batch inputs of all examples.

    Examples are pre-aggregated into weighted bins, so the log is read once regardless of the number
    of iterations. An L1 penalty that decreases with sample size zeroes out uninformative inputs.
    """
    input_bin = array(
        *(F.round(col("batch_inputs")[i], input_decimals) for i in range(2))
    )
    bins = checkpointed(
        examples.groupBy(
            input_bin.alias("cell"), col("is_click").cast("double").alias("label")
        ).agg(count("*").alias("weight"))
    )
    example_count = bins.agg(null_to_zero(F.sum("weight"))).first()[0]
    if example_count == 0:
        return ClickModel(0.0, (0.0, 0.0))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / math.sqrt(example_count),
        elasticNetParam=1.0,
        tol=1e-5,
    )
    model = estimator.fit(bins.withColumn("features", array_to_vector(col("cell"))))
    # Clip the intercept, which is infinite when the training data contains only one class.
    intercept = max(-_MAX_LOGIT, min(_MAX_LOGIT, model.intercept))
    return ClickModel(intercept, tuple(map(float, model.coefficients)))


def evaluate_scores(
    scores: DataFrame, score_steps: int = QuantizationConfig.score_steps
) -> DataFrame:
    """Compute log loss and ROC AUC separately for batch and streaming features."""
    score = col("score")
    is_click = col("is_click")
    score_bins = (
        scores.withColumnsRenamed({"batch_score": "batch", "stream_score": "stream"})
        .unpivot("is_click", ["batch", "stream"], "features", "score")
        .filter(score.isNotNull())
        .groupBy("features", floor(score * score_steps).alias("step"))
        .agg(
            count_if(is_click).alias("hits"),
            count_if(~is_click).alias("misses"),
            F.sum(score).alias("score_sum"),
            F.sum(-log(when(is_click, score).otherwise(1 - score))).alias("loss"),
        )
    )
    positives = col("hits")
    negatives = col("misses")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("features").orderBy("step"))
        - negatives / 2
    )
    example_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        score_bins.withColumn("outranked", negatives_below)
        .groupBy("features")
        .agg(
            example_count.alias("examples"),
            F.sum(positives).alias("clicks"),
            (F.sum("score_sum") / example_count).alias("mean_score"),
            (F.sum("loss") / example_count).alias("log_loss"),
            try_divide(F.sum(positives * col("outranked")), pair_count).alias(
                "roc_auc"
            ),
        )
    )


class ClickModelJob:
    """Writes holdout scores to ``output/scores`` and evaluation metrics to ``output/quality``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        resolution: QuantizationConfig = QuantizationConfig(),
    ) -> None:
        self._resolution = resolution
        self.scores = SnapshotTable(spark, f"{output}/scores", SCORES_SCHEMA)
        self.quality = SnapshotTable(spark, f"{output}/quality", QUALITY_SCHEMA)

    def run(self, events: DataFrame) -> ClickModel:
        """Train the model and evaluate it on the holdout set. A rerun overwrites both tables."""
        examples = build_labelled_examples(
            events, max_dwell_ms=self._resolution.max_dwell_ms
        )
        model = fit_click_model(
            examples.filter(~col("held_out")), self._resolution.input_decimals
        )
        self.scores.replace(
            examples.filter("held_out").withColumns(
                {
                    "batch_score": model.score(col("batch_inputs")),
                    "stream_score": model.score(col("stream_inputs")),
                }
            )
        )
        self.quality.replace(
            evaluate_scores(self.scores.read(), self._resolution.score_steps)
        )
        for row in self.quality.read().collect():
            logger.info("Held-out quality: %s", row.asDict())
        return model


def click_model_skew_impact(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Score a click model with batch and streaming features to measure the impact of skew.

    Returns one row per holdout example: those that arrived in the last 48 hours of the log.
    Evaluation metrics for both scores are logged and written to ``output/quality``.
    """
    job = ClickModelJob(spark, output or new_work_folder(spark, "click-model"))
    job.run(USER_EVENTS.read(spark, logs))
    return job.scores.read()
