"""Registry of queries by name. Each takes ``(spark, logs)`` and returns a DataFrame.

Jobs also take an ``output`` directory, streaming jobs take run ``options``, and publishers take a
``send`` callback for their messages.
"""

from featuretide.jobs.click_model import click_model_skew_impact
from featuretide.jobs.comparison import (
    batch_feature_baseline,
    hybrid_features,
    skew_report,
)
from featuretide.jobs.feature_log import (
    feature_log_compaction,
    feature_message_encode,
    feature_update_validation,
    ingest_feature_messages,
)
from featuretide.jobs.incremental import (
    incremental_feature_merge,
    recategorized_affinity_refresh,
)
from featuretide.jobs.repair import feature_repair
from featuretide.plans.backfill import (
    avg_dwell_time_hourly,
    category_affinity_asof,
    category_affinity_current,
    click_rate_hourly,
    engagement_rate_sliding,
    trailing_user_features,
)
from featuretide.plans.estimates import (
    approx_active_entities,
    approx_feature_quantiles,
    approx_hot_entities,
    approx_lateness_quantiles,
)
from featuretide.plans.freshness import (
    feature_freshness,
    feature_outages,
    feature_publish_delay,
)
from featuretide.plans.health import (
    health_overview,
    late_counter_increases,
    metrics_poll_rollup,
    watermark_lag_timeline,
)
from featuretide.plans.lateness import (
    idle_aware_watermark,
    idle_partition_periods,
    late_events,
    late_window_drops,
    replayed_features,
    watermark_delay_sweep,
)
from featuretide.plans.logs import (
    event_quality_report,
    event_time_parse,
    topic_inventory,
)
from featuretide.plans.metadata import (
    enrich_events_asof,
    metadata_current,
    metadata_latest_published,
    metadata_version_history,
    unmatched_content,
)
from featuretide.plans.rankings import (
    creator_engagement_rollup,
    trending_content,
    user_top_categories,
)
from featuretide.plans.segments import affinity_user_segments
from featuretide.plans.serving import (
    entity_lookup,
    entity_lookup_replay,
    feature_history,
    user_feature_vectors,
)
from featuretide.plans.skew import (
    feature_distribution_skew,
    missing_feature_windows,
    sampled_skew_estimate,
    skew_by_feature_day,
    skew_run_summary,
)
from featuretide.plans.skew_causes import (
    archive_boundary_skew,
    late_data_skew,
    metadata_version_skew,
    skew_cause_attribution,
)
from featuretide.streaming.enrich import (
    stream_affinity_temporal,
    stream_enrich_live_metadata,
)
from featuretide.streaming.features import (
    stream_batch_parity,
    stream_feature_job,
    stream_progress_metrics,
)
from featuretide.streaming.ingest import (
    ingest_event_messages,
    ingest_metadata_messages,
    stream_drop_resent_events,
)
from featuretide.streaming.monitors import (
    stream_event_clock,
    stream_health_monitor,
    stream_late_event_counter,
    stream_skew_monitor,
)
from featuretide.streaming.serving import (
    stream_current_engagement,
    stream_feature_snapshot,
)
from featuretide.streaming.user_windows import (
    stream_sliding_user_features,
    stream_user_features_with_drops,
)
from featuretide.streaming.wire import (
    stream_publish_and_serve,
    wire_feature_job,
    wire_job_health,
)

REPORTS = (
    click_rate_hourly,
    avg_dwell_time_hourly,
    engagement_rate_sliding,
    category_affinity_current,
    category_affinity_asof,
    trailing_user_features,
    approx_lateness_quantiles,
    approx_feature_quantiles,
    approx_active_entities,
    approx_hot_entities,
    feature_freshness,
    feature_publish_delay,
    feature_outages,
    metrics_poll_rollup,
    health_overview,
    watermark_lag_timeline,
    late_counter_increases,
    late_events,
    late_window_drops,
    replayed_features,
    idle_aware_watermark,
    idle_partition_periods,
    watermark_delay_sweep,
    topic_inventory,
    event_time_parse,
    event_quality_report,
    metadata_current,
    metadata_latest_published,
    metadata_version_history,
    unmatched_content,
    enrich_events_asof,
    trending_content,
    user_top_categories,
    creator_engagement_rollup,
    affinity_user_segments,
    entity_lookup,
    entity_lookup_replay,
    feature_history,
    user_feature_vectors,
    skew_run_summary,
    skew_by_feature_day,
    missing_feature_windows,
    feature_distribution_skew,
    sampled_skew_estimate,
    archive_boundary_skew,
    late_data_skew,
    metadata_version_skew,
    skew_cause_attribution,
)

BATCH_JOBS = (
    batch_feature_baseline,
    skew_report,
    hybrid_features,
    feature_repair,
    incremental_feature_merge,
    recategorized_affinity_refresh,
    ingest_feature_messages,
    feature_update_validation,
    feature_log_compaction,
    feature_message_encode,
    click_model_skew_impact,
)

STREAMING_JOBS = (
    stream_feature_job,
    stream_publish_and_serve,
    wire_feature_job,
    wire_job_health,
    stream_batch_parity,
    stream_user_features_with_drops,
    stream_sliding_user_features,
    stream_affinity_temporal,
    stream_enrich_live_metadata,
    ingest_event_messages,
    ingest_metadata_messages,
    stream_drop_resent_events,
    stream_feature_snapshot,
    stream_current_engagement,
    stream_event_clock,
    stream_health_monitor,
    stream_late_event_counter,
    stream_skew_monitor,
    stream_progress_metrics,
)

QUERIES = {query.__name__: query for query in (*REPORTS, *BATCH_JOBS, *STREAMING_JOBS)}
