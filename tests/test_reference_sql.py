"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from routehouse.plans import audits, bonus, customers, dimensions, facts, histories, ledger, legacy_orders, quality, reports
from routehouse.sources.raw import RAW_TABLES

CASES = [
    (facts.fact_deliveries, facts.FACT_DELIVERIES_SQL),
    (facts.delivery_rejects, facts.DELIVERY_REJECTS_SQL),
    (ledger.delivery_payout, ledger.DELIVERY_PAYOUT_SQL),
    (ledger.courier_ledger, ledger.COURIER_LEDGER_SQL),
    (ledger.courier_ledger_reference_mode, ledger.JULY_REFERENCE_LEDGER_SQL),
    (reports.courier_daily_activity, reports.COURIER_DAILY_ACTIVITY_SQL),
    (reports.courier_sessions, reports.COURIER_SESSIONS_SQL),
    (reports.top_couriers_monthly, reports.TOP_COURIERS_MONTHLY_SQL),
    (reports.rating_band_mix, reports.RATING_BAND_MIX_SQL),
    (reports.ledger_fact_reconciliation, reports.LEDGER_FACT_RECONCILIATION_SQL),
    (reports.restaurant_monthly_revenue, reports.RESTAURANT_MONTHLY_REVENUE_SQL),
    (reports.order_status_funnel, reports.ORDER_STATUS_FUNNEL_SQL),
    (reports.user_cohort_retention, reports.USER_COHORT_RETENTION_SQL),
    (reports.top_menu_items, reports.TOP_MENU_ITEMS_SQL),
    (bonus.bonus_order_reconciliation, bonus.BONUS_ORDER_RECONCILIATION_SQL),
    (bonus.bonus_event_volume, bonus.BONUS_EVENT_VOLUME_SQL),
    (bonus.bonus_account_duplicates, bonus.BONUS_ACCOUNT_DUPLICATES_SQL),
    (bonus.copy_bonus_users, bonus.BONUS_USERS_COPY_SQL),
    (bonus.copy_bonus_ranks, bonus.BONUS_RANKS_COPY_SQL),
    (bonus.replicate_outbox_incremental, bonus.OUTBOX_COPY_SQL),
    (bonus.outbox_replication_audit, bonus.OUTBOX_AUDIT_SQL),
    (bonus.bonus_replication_run, bonus.BONUS_REPLICATION_RUN_SQL),
    (bonus.outbox_late_commits, bonus.OUTBOX_LATE_COMMITS_SQL),
    (bonus.bonus_points_monthly, bonus.BONUS_POINTS_MONTHLY_SQL),
    (bonus.bonus_latest_balance, bonus.BONUS_LATEST_BALANCE_SQL),
    (bonus.bonus_rank_history, bonus.BONUS_RANK_HISTORY_SQL),
    (bonus.bonus_rank_review, bonus.BONUS_RANK_REVIEW_SQL),
    (bonus.outbox_event_decode, bonus.OUTBOX_EVENT_DECODE_SQL),
    (quality.page_consistency_check, quality.PAGE_CONSISTENCY_SQL),
    (quality.late_delivery_arrivals, quality.LATE_DELIVERY_ARRIVALS_SQL),
    (quality.check_required_fields, quality.REQUIRED_FIELDS_SQL),
    (quality.check_references, quality.CHECK_REFERENCES_SQL),
    (quality.payload_unknown_fields, quality.PAYLOAD_UNKNOWN_FIELDS_SQL),
    (quality.hot_key_report, quality.HOT_KEY_REPORT_SQL),
    (histories.current_couriers, histories.CURRENT_COURIERS_SQL),
    (dimensions.dim_users_flat, dimensions.USERS_FLAT_SQL),
    (dimensions.courier_rename_log, dimensions.COURIER_RENAME_LOG_SQL),
    (dimensions.user_change_log, dimensions.USER_CHANGE_LOG_SQL),
    (dimensions.check_timestamp_ranges, dimensions.TIMESTAMP_RANGES_SQL),
    (audits.courier_payout_adjustments, audits.COURIER_PAYOUT_ADJUSTMENTS_SQL),
    (audits.bonus_balance_drift, audits.BONUS_BALANCE_DRIFT_SQL),
    (audits.order_delivery_reconciliation, audits.ORDER_DELIVERY_RECONCILIATION_SQL),
    (customers.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    (legacy_orders.fact_orders_all_versions, legacy_orders.ORDERS_ALL_VERSIONS_SQL),
]


def normal(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def key(row):
    return tuple((v is None, str(v)) for v in row)


def canonical(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=key)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = f"{data_dir}/sf0.01"
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, duck, job, sql):
    got = job(spark, f"{data_dir}/sf0.01").collect()
    expected = duck.execute(sql).fetchall()
    assert canonical(got) == canonical(expected)
