"""Personal data against plain searches. All addresses and numbers here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from cardsentry.llm.personal import certain_spans, find_personal_data, judge_votes


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m[0]))


def test_certain_spans_match_plain_search():
    rnd = random.Random(8)
    parts = ["a@b.co", "@", "x.y", "_", "1.2.3.4", ".", "255.256", "4111 1111 1111 1111", "-", " ", "+1 (555) 010-9999",
             "+", "7", "0", "é𝄞", "4012888888881881", "%", "(", ")", "00001.1.1.1", "m-n.org"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(14)))
        assert certain_spans(text) == plain(text), text


def test_documents_and_doubtful_numbers(documents):
    texts = [None, "", "mail bo@ex.org or +49 30 1234567", "9" * 50000, "é 10.0.0.1"]
    texts += [f"call bo@mail{i}.example.com, phone +1 (555) 010-{1000 + i}" for i in range(30)]
    texts += [f"page 12 345{i % 10} 67" for i in range(30)] + ["phone (555) 010-99887"]
    got = {r["doc_id"]: r for r in find_personal_data(documents(texts)).collect()}
    for i, text in enumerate(texts):
        names = ("email", "ip", "card", "phone")
        base = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in plain(text or ""))
        assert [got[i][f"n_{n}"] for n in names] == [base.count(n) for n in names]
        assert got[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert got[len(texts) - 1]["spans"] == "number:6:21"
    assert sum(r["n_number"] for r in got.values()) == 1
    assert find_personal_data(documents([])).count() == 0 and judge_votes({}) == {}
