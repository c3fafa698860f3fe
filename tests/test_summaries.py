"""Profiles from daily summaries against the transactions themselves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from cardsentry import jobs
from cardsentry.operators.summaries import daily_summaries, range_profile
from cardsentry.plans.state import deduplicated_transactions
from cardsentry.sources.inputs import read_inputs
from tests.conftest import data_dir


def check(profile, rows):
    """``rows`` are (card, successful amount or None)."""
    assert profile.tx_count == len(rows)
    exact = len({card for card, _ in rows})
    assert abs(profile.cards_estimate - exact) <= 0.05 * exact
    amounts = [a for _, a in rows if a is not None]
    for q, value in ((0.5, profile.p50), (0.95, profile.p95)):
        if not amounts:
            assert value is None
            continue
        assert sum(a < value for a in amounts) <= (q + 0.02) * len(amounts)
        assert sum(a <= value for a in amounts) >= (q - 0.02) * len(amounts)


def test_summaries_answer_for_any_days(spark):
    folder = data_dir("odd")
    tx = deduplicated_transactions(read_inputs(spark, folder))
    traffic = defaultdict(list)
    for r in tx.collect():
        if None not in (r.trans_date, r.card_num, r.terminal):
            amount = float(r.amt) if r.oper_result == "SUCCESS" and r.amt is not None else None
            traffic[r.terminal, r.trans_date.date()].append((r.card_num, amount))
    profiles = jobs.terminal_week_profile(spark, folder).collect()
    assert {(p.terminal, p.last_day) for p in profiles} == set(traffic) and len(profiles) == len(traffic)
    for p in profiles:
        check(p, [row for d in range(7) for row in traffic.get((p.terminal, p.last_day - dt.timedelta(days=d)), [])])

    first, last = dt.date(2024, 2, 20), dt.date(2024, 3, 10)
    whole = defaultdict(list)
    for (terminal, day), rows in traffic.items():
        if first <= day <= last:
            whole[terminal] += rows
    profiles = range_profile(daily_summaries(tx), first, last).collect()
    assert {p.terminal for p in profiles} == set(whole)
    for p in profiles:
        check(p, whole[p.terminal])
