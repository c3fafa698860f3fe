"""Rules given as data agree with trying every run of rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from cardsentry.operators import fraud
from cardsentry.operators.sequences import SequenceRule, Step, sequence_matches

START = dt.datetime(2024, 3, 1)
RULES = (
    SequenceRule("optional", 5400, "any", (Step(0, 2, "A"), Step(1, 3, "B"), Step(0, 1, "C"), Step(1, 2, None, "SUCCESS"))),
    SequenceRule("rising", 7200, "rising", (Step(2, 4, None, "REJECT"), Step(1, 2, "A"))),
    SequenceRule("alike", 3600, "falling", (Step(1, 3, "A"), Step(1, 3, "A"))),
    SequenceRule("end", 3600, "any", (Step(1, 1, "B"), Step(0, 2, "C"))),
)


def brute(rows, rule) -> set:
    """Every ``(id, first id, length)`` by trying all counts of all steps, shortest first."""
    out = set()
    counts = sorted(itertools.product(*(range(s.least, s.greatest + 1) for s in rule.steps)), key=sum)
    for card in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == card and r[1] is not None), key=lambda r: (r[1], r[2]))
        for end in range(len(seq)):
            for c in counts:
                run = seq[end + 1 - sum(c):end + 1] if 0 < sum(c) <= end + 1 else []
                steps = [s for s, n in zip(rule.steps, c) for _ in range(n)]
                amounts = [r[3] for r in run]
                if (run and all((s.oper_type in (None, r[4])) and (s.oper_result in (None, r[5])) for s, r in zip(steps, run))
                        and (run[-1][1] - run[0][1]).total_seconds() <= rule.seconds
                        and (rule.order == "any" or None not in amounts and all(
                            (a > b) if rule.order == "falling" else (a < b) for a, b in zip(amounts, amounts[1:])))):
                    out.add((rule.name, run[-1][2], run[0][2], len(run)))
                    break
    return out


@pytest.mark.parametrize("task_rows", [200_000, 5])
def test_matches_equal_brute_force(spark, task_rows):
    pick = random.Random(4)
    rows = [(pick.choice("xyz"), pick.choice([START + dt.timedelta(minutes=10 * pick.randrange(200))] * 20 + [None]),
             f"{i:04}", pick.choice([1, 2, 3, 4, 5, 6, None]), pick.choice("AABBC"), pick.choice(["SUCCESS", "REJECT", None]))
            for i in range(500)]
    df = spark.createDataFrame(rows, "card_num string, trans_date timestamp_ntz, trans_id string, amt int, "
                                     "oper_type string, oper_result string")
    found = sequence_matches(df, RULES, fraud.SkewPolicy(task_rows=task_rows, halo_seconds=7200))
    got = {(r.rule, r.trans_id, r.first_trans_id, r.chain_rows) for r in found.collect()}
    want = set().union(*(brute(rows, rule) for rule in RULES))
    assert {name for name, *_ in want} == {r.name for r in RULES}
    assert got == want


def test_a_step_needs_room():
    with pytest.raises(ValueError):
        Step(2, 1)
    with pytest.raises(ValueError):
        SequenceRule("none", 60, "any", (Step(0, 1, "A"),))
