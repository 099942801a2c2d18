"""Each job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from frames import compare
from paddock.plans import audit, joined, laps, weather

CASES = {
    "clean_laps": (laps.clean_laps, laps.CLEAN_LAPS_SQL),
    "session_bounds": (laps.session_bounds, laps.SESSION_BOUNDS_SQL),
    "normalize_sessions": (laps.normalize_sessions, laps.NORMALIZE_SESSIONS_SQL),
    "decode_track_status": (laps.decode_track_status, laps.DECODE_TRACK_STATUS_SQL),
    "value_counts": (laps.value_counts, laps.VALUE_COUNTS_SQL),
    "unpivot_schedule": (laps.unpivot_schedule, laps.UNPIVOT_SCHEDULE_SQL),
    "missing_sessions": (laps.missing_sessions, laps.MISSING_SESSIONS_SQL),
    "resolve_alias": (laps.resolve_alias, laps.RESOLVE_ALIAS_SQL),
    "resolve_alias_contains": (laps.resolve_alias_contains, laps.RESOLVE_ALIAS_CONTAINS_SQL),
    "join_laps_weather": (joined.join_laps_weather, joined.JOIN_LAPS_WEATHER_SQL),
    "pace_by_compound_weather": (joined.pace_by_compound_weather, joined.PACE_BY_COMPOUND_WEATHER_SQL),
    "curate_joined_clean": (joined.curate_joined_clean, joined.CURATE_JOINED_CLEAN_SQL),
    "curate_valid_laps": (joined.curate_valid_laps, joined.CURATE_VALID_LAPS_SQL),
    "best_laps_under_flags": (joined.best_laps_under_flags, joined.BEST_LAPS_UNDER_FLAGS_SQL),
    "status_snapshots": (joined.status_snapshots, joined.STATUS_SNAPSHOTS_SQL),
    "status_share_by_session": (joined.status_share_by_session, joined.STATUS_SHARE_BY_SESSION_SQL),
    "unmatched_by_circuit": (joined.unmatched_by_circuit, joined.UNMATCHED_BY_CIRCUIT_SQL),
    "asof_backward_join": (joined.asof_backward_join, joined.ASOF_BACKWARD_JOIN_SQL),
    "enrich_features": (joined.enrich_features_job, joined.ENRICHED_LAPS_SQL),
    "weather_coverage": (audit.weather_coverage, audit.WEATHER_COVERAGE_SQL),
    "coverage_rate": (audit.coverage_rate, audit.COVERAGE_RATE_SQL),
    "season_coverage": (audit.season_coverage, audit.SEASON_COVERAGE_SQL),
    "coverage_estimate": (audit.coverage_estimate, audit.COVERAGE_ESTIMATE_SQL),
    "missingness": (audit.missingness, audit.MISSINGNESS_SQL),
    "numeric_ranges": (audit.numeric_ranges, audit.NUMERIC_RANGES_SQL),
    "duplicate_counts": (audit.duplicate_counts, audit.DUPLICATE_COUNTS_SQL),
    "table_profile": (audit.table_profile, audit.TABLE_PROFILE_SQL),
    "fill_key_from_siblings": (weather.fill_key_from_siblings, weather.FILL_KEY_FROM_SIBLINGS_SQL),
    "malformed_lines": (weather.malformed_lines, weather.MALFORMED_LINES_SQL),
    "add_local_time": (weather.add_local_time, weather.ADD_LOCAL_TIME_SQL),
    "session_joinability": (audit.session_joinability, audit.SESSION_JOINABILITY_SQL),
    "pending_windows": (audit.pending_windows, audit.PENDING_WINDOWS_SQL),
    "range_anomalies": (audit.range_anomalies, audit.RANGE_ANOMALIES_SQL),
    "alignment_audit": (audit.alignment_audit, audit.ALIGNMENT_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert compare(job(spark, root), root, sql) is None
