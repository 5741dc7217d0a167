"""Map each query that can be expressed in SQL to the reference SQL for its expected result."""

from pricelake.queries import (
    audits,
    closes,
    daily_loads,
    feeds,
    live,
    models,
    tick_loads,
    ticks,
    upkeep,
)

EXPECTED_RESULT_SQL = {
    daily_loads.stream_daily_prices: daily_loads.CLOSES_GAINED_FROM_FILES_SQL,
    daily_loads.load_daily_prices: daily_loads.DAILY_TABLE_AFTER_LOAD_SQL,
    daily_loads.load_daily_from_notifications: daily_loads.NOTIFICATION_STATUSES_SQL,
    daily_loads.daily_load_report: daily_loads.DAILY_BATCH_COUNTS_SQL,
    daily_loads.load_daily_strict: daily_loads.STRICT_DAILY_VERDICTS_SQL,
    daily_loads.load_daily_unmatched_nulls: daily_loads.CLOSES_WITHOUT_EQUAL_KEY_SQL,
    daily_loads.compare_daily_with_stored: daily_loads.INCOMING_BESIDE_STORED_SQL,
    daily_loads.clean_daily_with_formats: daily_loads.RESCUED_CLOSES_SQL,
    daily_loads.upsert_daily_corrections: daily_loads.MERGED_DAILY_TABLE_SQL,
    daily_loads.daily_price_revisions: daily_loads.PRICE_VERSIONS_SQL,
    daily_loads.backfill_daily_from_ticks: daily_loads.CLOSES_FROM_TICKS_SQL,
    tick_loads.load_tick_files: tick_loads.HISTORY_AFTER_LOAD_SQL,
    tick_loads.load_ticks_from_queue: tick_loads.ENVELOPE_STATUSES_SQL,
    tick_loads.load_ticks_per_file: tick_loads.TICK_FILE_COUNTS_SQL,
    tick_loads.tick_load_report: tick_loads.TICK_BATCH_COUNTS_SQL,
    tick_loads.load_ticks_strict: tick_loads.VALID_BATCH_TICKS_SQL,
    tick_loads.load_ticks_with_extra_fields: tick_loads.EXTRA_FIELDS_SQL,
    tick_loads.quarantine_bad_ticks: tick_loads.REJECTED_TICKS_SQL,
    tick_loads.reload_quarantined_rows: tick_loads.RESCUED_ROWS_SQL,
    tick_loads.resume_tick_load: tick_loads.SNAPSHOT_AFTER_LOAD_SQL,
    tick_loads.load_ticks_concurrently: tick_loads.SNAPSHOT_WITH_HISTORY_TOTALS_SQL,
    tick_loads.replay_missing_ticks: tick_loads.TICKS_MISSING_FROM_HISTORY_SQL,
    feeds.notification_paths: feeds.NOTIFIED_PATHS_SQL,
    feeds.queue_paths: feeds.QUEUED_PATHS_SQL,
    feeds.reconcile_files_with_queue: feeds.FILES_BESIDE_MENTIONS_SQL,
    feeds.tick_field_drift: feeds.TICK_FIELD_TYPES_SQL,
    feeds.resent_tick_batches: feeds.RESENT_BATCHES_SQL,
    feeds.peek_stream: feeds.OLDEST_RECORDS_SQL,
    feeds.read_stream_records: feeds.DECODED_RECORDS_SQL,
    feeds.deliver_stream_records: feeds.LANDED_LINES_SQL,
    feeds.publish_ticks: feeds.PUBLISHED_RECORDS_SQL,
    feeds.publish_deliver_load_ticks: feeds.SNAPSHOT_WITH_TOTALS_SQL,
    feeds.export_daily_csv: feeds.EXPORTED_CLOSES_SQL,
    feeds.export_ticks_json: feeds.EXPORTED_TICKS_SQL,
    live.stream_ticks_to_history: live.STREAMED_HISTORY_SQL,
    live.stream_distinct_ticks: live.DISTINCT_TICKS_SQL,
    live.stream_latest_prices: live.LATEST_OF_STORED_AND_RAW_SQL,
    live.stream_last_batch_snapshot: live.LAST_VALID_BATCH_SQL,
    live.stream_tick_bars: live.FIVE_MINUTE_BARS_SQL,
    live.stream_sliding_average: live.SLIDING_AVERAGES_SQL,
    live.stream_feed_sessions: live.FEED_SESSIONS_SQL,
    live.stream_feed_health: live.HOURLY_FEED_COUNTS_SQL,
    live.stream_band_alerts: live.BAND_ALERTS_SQL,
    live.stream_price_jumps: live.PRICE_JUMPS_SQL,
    live.stream_delivery_check: live.DELIVERY_VERDICTS_SQL,
    live.stream_queue_dead_letters: live.MESSAGE_OUTCOMES_SQL,
    upkeep.latest_price_snapshot: upkeep.LATEST_PRICES_SQL,
    upkeep.register_price_tables: upkeep.TABLE_SIZES_SQL,
    upkeep.dedupe_tick_history: upkeep.DISTINCT_HISTORY_SQL,
    upkeep.repair_year_partitions: upkeep.YEAR_PARTITION_CHANGES_SQL,
    upkeep.compact_tick_history: upkeep.YEARLY_SYMBOL_TOTALS_SQL,
    upkeep.archive_old_ticks: upkeep.RETAINED_AND_ARCHIVED_SQL,
    upkeep.retire_dead_files: upkeep.PARTITION_TOTALS_SQL,
    upkeep.roll_back_tick_loads: upkeep.SNAPSHOT_AFTER_ROLLBACK_SQL,
    audits.audit_stored_tables: audits.FAULT_COUNTS_SQL,
    audits.daily_key_conflicts: audits.REPEATED_KEYS_SQL,
    audits.fill_daily_gaps: audits.FILLED_SERIES_SQL,
    audits.daily_gaps: audits.MISSING_RUNS_SQL,
    audits.reconcile_daily_with_ticks: audits.CLOSES_BESIDE_LAST_TICKS_SQL,
    audits.stale_symbols: audits.SILENT_SYMBOLS_SQL,
    audits.late_ticks_by_day: audits.LATENESS_BY_DAY_SQL,
    audits.symbol_spelling_variants: audits.SPELLING_VARIANTS_SQL,
    closes.period_performance: closes.PERIOD_PERFORMANCE_SQL,
    closes.daily_returns: closes.DAILY_RETURNS_SQL,
    closes.moving_average_crossovers: closes.MOVING_AVERAGE_CROSSOVERS_SQL,
    closes.exponential_averages: closes.EXPONENTIAL_AVERAGES_SQL,
    closes.rolling_volatility: closes.ROLLING_VOLATILITY_SQL,
    closes.trailing_year_high_low: closes.TRAILING_HIGH_LOW_SQL,
    closes.price_streaks: closes.PRICE_STREAKS_SQL,
    closes.max_drawdown: closes.MAX_DRAWDOWN_SQL,
    closes.price_summary_rollup: closes.PRICE_SUMMARY_SQL,
    closes.top_daily_movers: closes.TOP_MOVERS_SQL,
    closes.market_index: closes.MARKET_INDEX_SQL,
    closes.correlated_pairs: closes.CORRELATED_PAIRS_SQL,
    closes.comovement_groups: closes.COMOVEMENT_GROUPS_SQL,
    closes.adjust_closes_for_splits: closes.SPLIT_ADJUSTED_CLOSES_SQL,
    closes.backtest_momentum: closes.MOMENTUM_PORTFOLIOS_SQL,
    closes.backtest_value_at_risk: closes.VALUE_AT_RISK_SQL,
    ticks.rank_ticks_by_recency: ticks.RECENCY_RANKS_SQL,
    ticks.tick_bars: ticks.TICK_BARS_SQL,
    ticks.time_weighted_price: ticks.TIME_WEIGHTED_PRICE_SQL,
    ticks.ticks_with_previous_close: ticks.TICKS_WITH_PREVIOUS_CLOSE_SQL,
    ticks.month_end_snapshots: ticks.MONTH_END_PRICES_SQL,
    ticks.snapshot_change_log: ticks.SNAPSHOT_CHANGES_SQL,
    ticks.approx_busiest_symbols: ticks.BUSIEST_SYMBOLS_SQL,
    models.fit_market_model: models.MARKET_MODEL_SQL,
}
