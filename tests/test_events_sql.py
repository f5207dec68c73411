"""Event-level jobs against their reference SQL, on two scales and on the
table copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same_rows
from pagepulse.plans import events

CASES = [
    ("load_page_events", events.LOAD_PAGE_EVENTS_SQL),
    ("exclude_domain_prefix", events.EXCLUDE_DOMAIN_PREFIX_SQL),
    ("drop_incomplete_events", events.DROP_INCOMPLETE_EVENTS_SQL),
    ("scan_hour", events.SCAN_HOUR_SQL),
    ("domain_hourly_history", events.DOMAIN_HOURLY_HISTORY_SQL),
    ("bot_human_hourly_split", events.BOT_HUMAN_HOURLY_SPLIT_SQL),
    ("sliding_top_users", events.SLIDING_TOP_USERS_SQL),
    ("activity_by_hour_of_day", events.ACTIVITY_BY_HOUR_OF_DAY_SQL),
    ("user_activity_summary", events.USER_ACTIVITY_SUMMARY_SQL),
    ("user_lifetime_page_counts", events.USER_LIFETIME_PAGE_COUNTS_SQL),
    ("user_renames", events.USER_RENAMES_SQL),
    ("page_id_collisions", events.PAGE_ID_COLLISIONS_SQL),
    ("redelivery_audit", events.REDELIVERY_AUDIT_SQL),
    ("late_arrival_audit", events.LATE_ARRIVAL_AUDIT_SQL),
    ("late_data_final_counts", events.LATE_DATA_FINAL_COUNTS_SQL),
    ("heavy_hitter_users", events.HEAVY_HITTER_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(getattr(events, name)(spark, root), root, sql)
