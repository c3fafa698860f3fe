"""The one-shot fraud jobs return exactly the rows their SQL statements describe."""

from __future__ import annotations

import pytest

from cardsentry import jobs, jobs_sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "enrich_transactions": jobs_sql.ENRICH_TRANSACTIONS_SQL,
    "fraud_passport": jobs_sql.FRAUD_PASSPORT_SQL,
    "fraud_contract": jobs_sql.FRAUD_CONTRACT_SQL,
    "fraud_city_hop": jobs_sql.FRAUD_CITY_HOP_SQL,
    "fraud_amount_guessing": jobs_sql.FRAUD_AMOUNT_GUESSING_SQL,
    "fraud_report": jobs_sql.FRAUD_REPORT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
