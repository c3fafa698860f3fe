"""Jobs whose result can be stated exactly return the rows of their SQL statements."""

from __future__ import annotations

import pytest

from cardsentry import jobs, jobs_sql
from cardsentry.operators.checks import LoadError
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "scan_transactions": jobs_sql.SCAN_TRANSACTIONS_SQL,
    "scan_terminals": jobs_sql.SCAN_TERMINALS_SQL,
    "scan_blacklist": jobs_sql.SCAN_BLACKLIST_SQL,
    "load_summary": jobs_sql.LOAD_SUMMARY_SQL,
    "source_snapshot": jobs_sql.SOURCE_SNAPSHOT_SQL,
    "source_incremental": jobs_sql.SOURCE_INCREMENTAL_SQL,
    "complete_batches": jobs_sql.COMPLETE_BATCHES_SQL,
    "pending_batches": jobs_sql.PENDING_BATCHES_SQL,
    "check_unique": jobs_sql.CHECK_UNIQUE_SQL,
    "check_references": jobs_sql.CHECK_REFERENCES_SQL,
    "check_columns": jobs_sql.CHECK_COLUMNS_SQL,
    "card_daily_activity": jobs_sql.CARD_DAILY_ACTIVITY_SQL,
    "terminal_daily_volume": jobs_sql.TERMINAL_DAILY_VOLUME_SQL,
    "city_daily_volume": jobs_sql.CITY_DAILY_VOLUME_SQL,
    "reject_rate_by_terminal": jobs_sql.REJECT_RATE_BY_TERMINAL_SQL,
    "top_terminals_by_amount": jobs_sql.TOP_TERMINALS_BY_AMOUNT_SQL,
    "card_last_activity": jobs_sql.CARD_LAST_ACTIVITY_SQL,
    "amount_anomaly_scores": jobs_sql.AMOUNT_ANOMALY_SCORES_SQL,
    "late_transactions": jobs_sql.LATE_TRANSACTIONS_SQL,
    "repeated_deliveries": jobs_sql.REPEATED_DELIVERIES_SQL,
    "trans_id_conflicts": jobs_sql.TRANS_ID_CONFLICTS_SQL,
    "terminal_moves": jobs_sql.TERMINAL_MOVES_SQL,
    "client_card_portfolio": jobs_sql.CLIENT_CARD_PORTFOLIO_SQL,
    "fact_blacklist": jobs_sql.FACT_BLACKLIST_SQL,
    "client_fraud_summary": jobs_sql.CLIENT_FRAUD_SUMMARY_SQL,
    "fraud_events_by_day": jobs_sql.FRAUD_EVENTS_BY_DAY_SQL,
    "blacklist_hits": jobs_sql.BLACKLIST_HITS_SQL,
    "expired_passport_activity": jobs_sql.EXPIRED_PASSPORT_ACTIVITY_SQL,
    "expired_contract_activity": jobs_sql.EXPIRED_CONTRACT_ACTIVITY_SQL,
    "near_miss_chains": jobs_sql.NEAR_MISS_CHAINS_SQL,
    "retro_blacklist_events": jobs_sql.RETRO_BLACKLIST_EVENTS_SQL,
    "chain_length_sensitivity": jobs_sql.CHAIN_LENGTH_SENSITIVITY_SQL,
    "terminal_fraud_hotspots": jobs_sql.TERMINAL_FRAUD_HOTSPOTS_SQL,
    "sequence_rules": jobs_sql.SEQUENCE_RULES_SQL,
    "blocking_backtest": jobs_sql.BLOCKING_BACKTEST_SQL,
    "card_holder_history": jobs_sql.CARD_HOLDER_HISTORY_SQL,
    "rule_precision_from_cases": jobs_sql.RULE_PRECISION_FROM_CASES_SQL,
    "fraud_report_append": jobs_sql.FRAUD_REPORT_APPEND_SQL,
    "fraud_report_incremental": jobs_sql.FRAUD_REPORT_INCREMENTAL_SQL,
    "affected_cards": jobs_sql.AFFECTED_CARDS_SQL,
    "scd1_clients": jobs_sql.SCD1_CLIENTS_SQL,
    "scd1_terminals": jobs_sql.SCD1_TERMINALS_SQL,
    "quarantine_bad_rows": jobs_sql.QUARANTINE_BAD_ROWS_SQL,
}
# Their inputs at the odd scale hold an account naming no client, which fails a day.
CLEAN_ONLY = {
    "scd1_accounts": jobs_sql.SCD1_ACCOUNTS_SQL,
    "scd1_cards": jobs_sql.SCD1_CARDS_SQL,
    "scd1_change_summary": jobs_sql.SCD1_CHANGE_SUMMARY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("name", sorted(CLEAN_ONLY))
def test_matches_sql_on_clean_inputs(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, CLEAN_ONLY[name])


def test_dangling_client_fails_the_account_history(spark):
    with pytest.raises(LoadError, match="unknown client"):
        jobs.scd1_accounts(spark, data_dir("odd")).count()
