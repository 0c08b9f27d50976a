"""The query catalogue: every job by name, each taking ``(spark, tables folder)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import (
    alerts,
    basics,
    flows,
    forecast,
    gauges,
    health,
    history,
    ingest,
    joins,
    lateness,
    notes,
    quantiles,
    rolling,
    series,
    sites,
    timers,
    toplevels,
    windows,
    words,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "windowed_top_levels": toplevels.windowed_top_levels,
        "top_levels_window_all": toplevels.top_levels_window_all,
        "line_stream_top_levels": toplevels.line_stream_top_levels,
        "threshold_alerts": alerts.threshold_alerts,
        "dynamic_threshold_alerts": alerts.dynamic_threshold_alerts,
        "jump_alerts": alerts.jump_alerts,
        "jump_alerts_ttl": alerts.jump_alerts_ttl,
        "late_aware_window_sums": lateness.late_aware_window_sums,
        "global_window_trigger": windows.global_window_trigger,
        "window_reduce": windows.window_reduce,
        "window_process_contents": windows.window_process_contents,
        "monotonic_order_check": lateness.monotonic_order_check,
        "bounded_watermark_windows": lateness.bounded_watermark_windows,
        "computed_key_windows": lateness.computed_key_windows,
        "lateness_per_batch": lateness.lateness_per_batch,
        "lateness_per_row": lateness.lateness_per_row,
        "source_progress": lateness.source_progress,
        "allowed_lateness_revisions": lateness.allowed_lateness_revisions,
        "late_data_output": lateness.late_data_output,
        "batch_word_count": words.batch_word_count,
        "running_word_count": words.running_word_count,
        "resumable_word_count": words.resumable_word_count,
        "sensor_line_ingest": ingest.sensor_line_ingest,
        "log_record_ingest": ingest.log_record_ingest,
        "full_history_join": joins.full_history_join,
        "window_join": joins.window_join,
        "interval_join": joins.interval_join,
        "interval_join_late": joins.interval_join_late,
        "union_streams": basics.union_streams,
        "connect_co_map": basics.connect_co_map,
        "rich_map_increment": basics.rich_map_increment,
        "event_time_stamping": basics.event_time_stamping,
        "log_readings_ingest": ingest.log_readings_ingest,
        "partition_by_key": basics.partition_by_key,
        "partition_random": basics.partition_random,
        "partition_round_robin": basics.partition_round_robin,
        "partition_rescale": basics.partition_rescale,
        "partition_replicate": basics.partition_replicate,
        "partition_single": basics.partition_single,
        "partition_by_string_hash": basics.partition_by_string_hash,
        "partition_by_modulo": basics.partition_by_modulo,
        "rolling_sum": rolling.rolling_sum,
        "rolling_min": rolling.rolling_min,
        "rolling_max": rolling.rolling_max,
        "rolling_min_by": rolling.rolling_min_by,
        "rolling_max_by": rolling.rolling_max_by,
        "rolling_reduce": rolling.rolling_reduce,
        "running_top3": rolling.running_top3,
        "running_histogram": rolling.running_histogram_levels,
        "running_sum_state": rolling.running_sum_state,
        "running_average": rolling.running_average,
        "event_time_deadlines": timers.event_time_deadlines,
        "ingest_time_deadlines": timers.ingest_time_deadlines,
        "shard_record_counter": timers.shard_record_counter,
        "project_sensor_ids": basics.project_sensor_ids,
        "filter_sensor": basics.filter_sensor,
        "flat_map_conditional": basics.flat_map_conditional,
        "split_even_odd": basics.split_even_odd,
        "route_side_outputs": basics.route_side_outputs,
        "labelled_outputs": basics.labelled_outputs,
        "tumbling_window_sums": windows.tumbling_window_sums,
        "sliding_window_sums": windows.sliding_window_sums,
        "ingest_tumbling_window": windows.ingest_tumbling_window,
        "offset_daily_window": windows.offset_daily_window,
        "ingest_sliding_window": windows.ingest_sliding_window,
        "session_window": windows.session_window,
        "dynamic_gap_session": windows.dynamic_gap_session,
        "count_window_tumbling": windows.count_window_tumbling,
        "count_window_sliding": windows.count_window_sliding,
        "window_all_totals": windows.window_all_totals,
    "inbox_quarantine": ingest.inbox_quarantine,
    "log_record_quarantine": ingest.log_record_quarantine,
    "late_side_output": lateness.late_side_output,
    "late_window_rows": lateness.late_window_rows,
    "interval_join_left_late": joins.interval_join_left_late,
    "interval_join_right_late": joins.interval_join_right_late,
    "flow_rolling_sum": rolling.flow_rolling_sum,
    "valid_threshold_updates": alerts.valid_threshold_updates,
    "sensor_silences": health.sensor_silences,
    "hourly_level_flow": health.hourly_level_flow,
    "feed_silences": health.feed_silences,
    "site_status_board": health.site_status_board,
    "alert_episodes": alerts.alert_episodes,
    "sensor_health_daily": health.sensor_health_daily,
    "feed_backlog_report": health.feed_backlog_report,
    "reading_history": history.reading_history,
    "note_search_index": notes.note_search_index,
    "level_forecast": forecast.level_forecast,
    "flow_volume_daily": flows.flow_volume_daily,
    "gauge_alarms": gauges.gauge_alarms,
    "level_quantiles": quantiles.level_quantiles,
    "level_series": series.level_series,
    "unusual_levels": series.unusual_levels,
    "site_daily_report": sites.site_daily_report,
}
