"""Personal data in texts, with doubtful finds settled by weak supervision.

Addresses, card and phone numbers in their full form are certain enough to report. Numbers
in a looser form may be phone or account numbers, or anything else. Several labelers vote
on every find: the strict patterns, lists of known prefixes and endings, the words before
it, and its shape. Expectation-maximisation over how often each combination of votes
occurs estimates how reliable each labeler is, without labels. A classifier trained on
those estimates then decides on the doubtful finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored

KINDS = ("email", "ip", "card", "phone", "number")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = re.compile(r"\(?(?<![0-9.,])[0-9]{2,5}\)?(?:[\x20.-]{1,2}\(?[0-9]{2,5}\)?){1,4}(?![0-9.,]?[0-9])")

# Endings of mail domains, calling codes and card issuers' first digits known to be in use.
MAIL_ENDINGS = {"com", "net", "org", "de", "es", "fr", "edu", "gov", "io", "uk"}
CALLING_CODES = ("1", "33", "34", "41", "43", "44", "49", "7")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CONTACT = re.compile(r"(?i)\b(call|card|contact|e-?mail|fax|ip|mobile?|phone|tarjeta|tel|tel[eé]fono?|telefon|"
                     r"t[eé]l[eé]phone|whatsapp)\b[^\n]{0,16}$")
NOT_PERSONAL = re.compile(r"(?i)(\b(fig|isbn|no|page|seite|v|version)\b\.?|[$€£#§])\s*$")
VOTES = 5


def _luhn(digits: str) -> bool:
    double = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(int(c) for c in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the finds in full form, sorted."""
    spans, done = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[done:m.start()]
            start = m.start() - (len(before) - len(before.rstrip(LOCAL)))
            if start < m.start():
                spans.append((start, 0, m.end()))
                done = m.end()
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def votes(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes on a find, a bit each, and its number of digits by threes."""
    said, before = text[start:end], text[max(0, start - 30):start]
    digits = re.sub("[^0-9]", "", said)
    known = {0: said.rpartition(".")[2].lower() in MAIL_ENDINGS, 1: not digits.startswith("0"),
             2: digits.startswith(ISSUERS), 3: digits.startswith(CALLING_CODES), 4: said.startswith("(")}[kind]
    shaped = kind == 0 or len(digits) >= 9
    ballot = (kind < 4, known, bool(CONTACT.search(before)), shaped, not NOT_PERSONAL.search(before))
    return sum(v << i for i, v in enumerate(ballot)) + (min(len(digits) // 3, 7) << VOTES)


def judge_votes(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The chance that a find is personal data, for each code of :func:`votes` and its count."""
    if not counts:
        return {}
    codes, n = np.array(list(counts)), np.array(list(counts.values()), float)
    ballots = (codes[:, None] >> np.arange(VOTES)) & 1
    belief = ballots.mean(axis=1)
    for _ in range(rounds):  # reliabilities from beliefs, then beliefs from reliabilities
        odds = np.log(((belief * n).sum() + 1) / (((1 - belief) * n).sum() + 1))
        for_true = ((belief * n) @ ballots + 1) / ((belief * n).sum() + 2)
        for_false = (((1 - belief) * n) @ ballots + 1) / (((1 - belief) * n).sum() + 2)
        odds = odds + ballots @ np.log(for_true / for_false) + (1 - ballots) @ np.log((1 - for_true) / (1 - for_false))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    # The span classifier also sees the number of digits: logistic regression by gradient steps.
    sizes = (codes[:, None] >> VOTES) == np.arange(8)
    x, w = np.hstack([np.ones((len(codes), 1)), ballots, sizes]), np.zeros(1 + VOTES + 8)
    for _ in range(5000):
        p = 1 / (1 + np.exp(-(x @ w)))
        w += 0.4 * (x.T @ (n / n.sum() * (belief - p)) - 1e-4 * w)
    return dict(zip(codes.tolist(), (1 / (1 + np.exp(-(x @ w)))).tolist()))


def find_personal_data(documents: DataFrame, least: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: counts and spans of personal data.

    Returns the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_number`` (numbers in
    looser form that the classifier gives a chance of ``least``), ``base_sha256`` of the
    first four kinds' spans, and ``spans``: ``kind:start:end`` by start, comma-joined, code
    points, end exclusive. A null or empty text has none. Repeated rows give repeated results.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end", "votes")]))
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py()
                spans, at = certain_spans(text), 0
                taken = [(a, b) for a, _, b in spans]
                for m in LOOSE.finditer(text):
                    while at < len(taken) and taken[at][1] <= m.start():
                        at += 1
                    clear = all(a >= m.end() or b <= m.start() for a, b in taken[at:at + 4])
                    if clear and 7 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                        spans.append((m.start(), 4, m.end()))
                found.append([{"start": a, "kind": k, "end": b, "votes": votes(text, a, k, b)} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["id", "found"])

    kind = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(find, f"id {kind}, found array<struct<start:int,kind:int,end:int,votes:int>>"), "finds")
    # At most 2**8 different codes, however many finds.
    counts = found.select(F.explode("found.votes").alias("votes")).groupBy("votes").count().collect()
    chance = judge_votes({r["votes"]: r["count"] for r in counts})
    accepted = [v for v, p in chance.items() if p >= least]

    names = F.array(*map(F.lit, KINDS))
    kept = F.array_sort(F.filter("found", lambda s: (s["kind"] < 4) | s["votes"].isin(accepted)))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter("kept", lambda s: s["kind"] == kind)).cast("long")

    told = found.select("id", kept.alias("kept"))
    return told.select(
        F.col("id").alias(id_col),
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(listed(F.filter("kept", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("kept")).alias("spans"))
