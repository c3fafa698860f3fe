"""Credentials in texts, with weak parts linked to the parts that complete them.

Some finds stand alone: an assigned password or token, a cloud access key id, a long
hexadecimal string. Others are only telling together: a random-looking token, a login
name and a service address each occur in harmless text, but a token close to a login or
an address in the same paragraph is a working credential. Every part is a row with its
interval in the text; windows over each paragraph join a part with the nearest
intervals of the other roles before and after it, so no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.spans import match_end, match_steps, matches

# A first look at one letter spares most positions the list of words.
ASSIGN = (r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
LOGIN = (r"""(?=[AaCcLlUu])(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?"""
         r"[A-Za-z0-9@+/_.-]{3,}")

# Kind, role in a credential, and pattern, in the order in which equal starts are listed.
# The first three are reported wherever they occur, the others only next to another role.
KINDS = [
    ("assign", "secret", ASSIGN),
    ("access", "login", r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", r"[0-9a-f]{24,}"),
    ("weak_secret", "secret", r"[A-Za-z0-9+/_-]{20,}+={0,2}"),
    ("login", "login", LOGIN),
    ("endpoint", "endpoint", r"""https?://[^\s"'<>]+"""),
]
ALONE = 3
BREAK = len(KINDS)
ROLES = ("secret", "login", "endpoint")


def find_secrets(documents: DataFrame, reach: int = 200, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: counts and spans of what looks like a credential.

    ``reach`` is the largest gap, in code points, between parts that belong together;
    they must also stand in one paragraph (no blank line between them) and not overlap.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``n_linked`` (weak parts
    reported because another role is near), ``base_sha256`` of the first three kinds'
    spans, and ``spans``: ``kind:start:end`` by start, comma-joined, code points, end
    exclusive. A null or empty text has no spans. A repeated row gives a repeated result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = documents.select(F.monotonically_increasing_id().alias("row"),
                            F.col(id_col).alias("id"), text.alias("text"))
    docs = docs.select("*", *(matches(F.col("text"), pattern).alias(f"words_{k}")
                              for k, (_, _, pattern) in enumerate(KINDS)))
    none = F.array().cast("array<struct<kind:int,step:int,gap:int,word:string>>")
    found = F.concat(*(F.coalesce(match_steps(F.col("text"), F.col(f"words_{k}"), k, pattern), none)
                       for k, (_, _, pattern) in enumerate(KINDS)))
    docs = docs.select("row", "id", "text", found.alias("found"))
    blank = r"\n[\x20\t\r]*\n"
    breaks = F.when(F.size("found") > 1, match_steps(
        F.col("text"), matches(F.col("text"), blank), BREAK, blank))
    parts = (docs.select("row", "id", F.concat("found", F.coalesce(breaks, none)).alias("found"))
             .select("row", "id", F.explode_outer("found").alias("part"))
             .select("row", "id", "part.*")
             .repartition("row")
             .withColumn("end", match_end("row"))
             .withColumn("start", F.col("end") - F.length("word")))

    # Matches that fail their kind's rule only served to keep count of positions.
    kind, word = F.col("kind"), F.col("word")
    holds = (F.when(kind == 0, F.length(F.regexp_extract(word, ASSIGN, 2)) >= 6)
             .when(kind == 3, word.rlike("[0-9]") & word.rlike("[a-z]") & word.rlike("[A-Z]"))
             .otherwise(kind.isNotNull()))
    parts = parts.select("row", "id", "start", "end",
                         F.when(holds, kind).alias("kind"))
    kind = F.col("kind")
    by_start = Window.partitionBy("row").orderBy("start", "kind")
    parts = parts.withColumn("scope", F.count(F.when(kind == BREAK, 1)).over(by_start))

    scope = Window.partitionBy("row", "scope")
    same = Window.partitionBy("row", "scope", "kind").orderBy("start")
    parts = parts.select("*", F.lag("end").over(same).alias("earlier"), F.lead("start").over(same).alias("later"))

    def ahead(*order) -> Window:
        return scope.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    before, after = ahead("start", "kind"), ahead(F.desc("end"), F.desc("kind"))

    def gap(k: int) -> F.Column:
        """Distance to the nearest match of a kind that doesn't overlap this part.

        Matches of one kind never overlap, so only the nearest on each side can reach into
        this part; then the one beyond it counts.
        """
        last = F.max(F.when(kind == k, F.struct("end", "earlier"))).over(before)
        following = F.min(F.when(kind == k, F.struct("start", "later"))).over(after)
        return F.least(
            F.col("start") - F.when(last["end"] <= F.col("start"), last["end"]).otherwise(last["earlier"]),
            F.when(following["start"] >= F.col("end"), following["start"]).otherwise(following["later"]) - F.col("end"))

    near = {role: F.coalesce(F.array_min(F.array(*(gap(k) for k, x in enumerate(KINDS) if x[1] == role))) <= reach,
                             F.lit(False)) for role in ROLES}
    base = kind < ALONE
    covered = ((F.max(F.when(base, F.col("end"))).over(before) > F.col("start"))
               | (F.min(F.when(base, F.col("start"))).over(ahead(F.desc("start"), F.desc("kind"))) < F.col("end")))
    parts = parts.select("*", *(near[r].alias(f"near_{r}") for r in ROLES),
                         F.coalesce(covered, F.lit(False)).alias("covered"))
    linked = ~F.col("covered") & (
        F.when(kind == 3, F.col("near_login") | F.col("near_endpoint"))
        .when(kind.isin(4, 5), F.col("near_secret")).otherwise(False))

    name = F.element_at(F.array(*(F.lit(k) for k, _, _ in KINDS)), kind + 1)
    span = F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("said"))

    def listed(which) -> F.Column:
        spans = F.array_sort(F.collect_list(F.when(which, span)))
        return F.array_join(F.transform(spans, lambda s: s["said"]), ",")

    return parts.groupBy("row").agg(
        F.first("id").alias(id_col),
        *(F.count(F.when(kind == k, 1)).alias(f"n_{KINDS[k][0]}") for k in range(ALONE)),
        F.count(F.when(linked, 1)).alias("n_linked"),
        F.sha2(listed(kind < ALONE), 256).alias("base_sha256"),
        listed((kind < ALONE) | linked).alias("spans")).drop("row")
