"""Each deterministic job equals its expected DuckDB SQL on the small and the odd dataset."""

import pytest

from tests.compare import duck, same
from tests.conftest import data_dir
from tidewater.plans import dashboard, ingest, mutations, quality, expected_sql as sql, reports, storage, streams

CASES = {
    "events_flat": (dashboard.events_flat, sql.EVENTS_FLAT),
    "time_parts": (dashboard.time_parts, sql.TIME_PARTS),
    "classify_actor": (dashboard.classify_actor, sql.CLASSIFY_ACTOR),
    "dashboard_filter": (dashboard.dashboard_filter, sql.DASHBOARD_ROWS),
    "total_events_trend": (dashboard.total_events_trend, sql.TOTAL_EVENTS_TREND),
    "activity_heatmap": (dashboard.activity_heatmap, sql.ACTIVITY_HEATMAP),
    "events_by_type": (dashboard.events_by_type, sql.EVENTS_BY_TYPE),
    "hourly_volume_top_types": (dashboard.hourly_volume_top_types, sql.HOURLY_VOLUME_TOP_TYPES),
    "top_repositories": (dashboard.top_repositories, sql.TOP_REPOSITORIES),
    "top_developers": (dashboard.top_developers, sql.TOP_DEVELOPERS),
    "top_organizations": (dashboard.top_organizations, sql.TOP_ORGANIZATIONS),
    "event_type_share": (dashboard.event_type_share, sql.EVENT_TYPE_SHARE),
    "recent_events": (dashboard.recent_events, sql.RECENT_EVENTS),
    "trending_repositories": (dashboard.trending_repositories, sql.TRENDING_REPOSITORIES),
    "most_forked_repositories": (dashboard.most_forked_repositories, sql.MOST_FORKED_REPOSITORIES),
    "pull_request_lifecycle": (dashboard.pull_request_lifecycle, sql.PULL_REQUEST_LIFECYCLE),
    "issue_resolution": (dashboard.issue_resolution, sql.ISSUE_RESOLUTION),
    "humans_vs_bots": (dashboard.humans_vs_bots, sql.HUMANS_VS_BOTS),
    "top_bots": (dashboard.top_bots, sql.TOP_BOTS),
    "partition_distribution": (dashboard.partition_distribution, sql.PARTITION_DISTRIBUTION),
    "count_records": (dashboard.count_records, sql.COUNT_RECORDS),
    "lookup_by_id": (dashboard.lookup_by_id, sql.LOOKUP_BY_GREATEST_ID),
    "lookup_by_login": (dashboard.lookup_by_login, sql.LOOKUP_BY_MOST_ACTIVE_LOGIN),
    "latest_batch": (quality.latest_batch, sql.LATEST_BATCH_ROWS),
    "check_volume": (quality.check_volume, sql.CHECK_VOLUME),
    "check_key_present": (quality.check_key_present, sql.CHECK_KEY_PRESENT),
    "check_key_unique": (quality.check_key_unique, sql.CHECK_KEY_UNIQUE),
    "check_freshness": (quality.check_freshness, sql.CHECK_FRESHNESS_AT_NEWEST_COMMIT),
    "check_partition_diversity": (quality.check_partition_diversity, sql.CHECK_PARTITION_DIVERSITY),
    "list_commits": (quality.list_commits, sql.LIST_COMMITS),
    "rows_per_commit": (quality.rows_per_commit, sql.ROWS_PER_COMMIT),
    "require_new_records": (quality.require_new_records, sql.REQUIRE_NEW_RECORDS_OF_NEWEST),
    "erasure_report": (mutations.erasure_report, sql.ERASURE_REPORT),
    "delete_keys": (mutations.delete_keys, sql.ROWS_AFTER_ALL_DELETES),
    "erase_actor": (mutations.erase_actor, sql.ROWS_AFTER_ERASURE),
    "write_by_type": (storage.write_by_type, sql.STORED_ROWS),
    "write_by_date": (storage.write_by_date, sql.ROWS_BY_DAY),
    "register_table": (storage.register_table, sql.ROWS_PER_TYPE),
    "compact_files": (storage.compact_files, sql.STORED_ROWS),
    "cluster_table": (storage.cluster_table, sql.ROWS_WITH_REPOSITORY),
    "missing_hour_alerts": (streams.missing_hour_alerts, sql.HOURS_NOT_STAGED_IN_TIME),
    "evolve_widen_type": (storage.evolve_widen_type, sql.WIDENED_NUMBERS),
    "raw_line_validation": (ingest.raw_line_validation, sql.UNREADABLE_LINES),
    "hourly_volume_alerts": (reports.hourly_volume_alerts, sql.VOLUME_AGAINST_OTHER_DAYS),
    "developer_retention": (reports.developer_retention, sql.RETURNING_DEVELOPERS),
    "repository_name_history": (reports.repository_name_history, sql.REPOSITORY_NAME_PERIODS),
    "stage_hourly_window": (ingest.stage_hourly_window, sql.NEWEST_DAY_BY_ARCHIVE_FILE),
    "query_sql": (dashboard.query_sql, sql.EVENTS_AND_ACTORS_PER_TYPE),
    "dashboard_refresh": (dashboard.dashboard_refresh, sql.ROWS_PER_CHART),
    "staging_coverage": (ingest.staging_coverage, sql.FIRST_DAY_COVERAGE),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, dataset):
    job, text = CASES[name]
    root = data_dir(dataset)
    got, want = same(job(spark, root), duck(root), text)
    assert len(got) == len(want)
    assert got == want
