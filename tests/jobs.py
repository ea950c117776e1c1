"""The library's batch jobs by name, as the tests call them."""

from starboard.plans import behaviour, calendar, daily, full_history, staged, stays
from starboard.streaming import reviews as stream_reviews

JOBS = {
    "months_back": calendar.months_back,
    "date_to_epoch": calendar.date_to_epoch_job,
    "snapshot_key": calendar.snapshot_key,
    "epoch_to_timestamp": full_history.epoch_to_timestamp_job,
    "epoch_to_iso": full_history.epoch_to_iso_job,
    "first_load": full_history.first_load,
    "load_staged_csv": full_history.load_staged_csv,
    "scan_csv_typed": full_history.scan_csv_typed,
    "load_truncate": full_history.load_truncate,
    "conform_schema": full_history.conform_schema,
    "project_keep": full_history.project_keep,
    "project_exclude": full_history.project_exclude_job,
    "project_alias": full_history.project_alias_job,
    "cast_integer": full_history.cast_integer,
    "scan_collection": full_history.scan_collection,
    "product_summary": full_history.product_summary,
    "product_summary_with_ids": full_history.product_summary_with_ids,
    "dense_id": full_history.dense_id,
    "sort_desc": full_history.sort_desc,
    "top_k": full_history.top_k,
    "dense_id_top_k": full_history.dense_id_top_k,
    "window_mean": full_history.window_mean,
    "window_count": full_history.window_count,
    "window_max": full_history.window_max,
    "window_min": full_history.window_min,
    "dedup_by_key": full_history.dedup_by_key,
    "distinct_reviewers_per_product": full_history.distinct_reviewers_per_product,
    "rating_histogram": full_history.rating_histogram,
    "daily_product_partials": full_history.daily_product_partials,
    "export_csv": full_history.export_csv,
    "stage_json": full_history.stage_json,
    "load_with_count": full_history.load_with_count,
    "raw_load": full_history.raw_load,
    "filter_trailing_window": daily.filter_trailing_window,
    "trailing_window_summary": daily.trailing_window_summary,
    "daily_top15": daily.daily_top15,
    "sort_asc": daily.sort_asc,
    "publish_snapshot": daily.publish_snapshot,
    "upsert_by_key": daily.upsert_by_key,
    "daily_upsert_board": daily.daily_upsert_board,
    "board_changes": daily.board_changes,
    "backfill_top15_by_run": daily.backfill_top15_by_run,
    "board_replay": daily.board_replay,
    "board_history": daily.board_history,
    "streaming_product_summary": stream_reviews.streaming_product_summary,
    "refresh_leaderboard": stream_reviews.refresh_leaderboard,
    "load_export_to_table": full_history.load_export_to_table,
    "leaderboard_stays": stays.leaderboard_stays,
    "rating_before_review": behaviour.rating_before_review,
    "ingest_review_docs": staged.ingest_review_docs,
}
