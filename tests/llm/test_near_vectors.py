"""Vector links against all cosines."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cardsentry.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, least=0.98):
    ok = [v and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, v, label in rows]
    near = []
    for i, (_, v, label) in enumerate(rows):
        near.append([j for j, (_, w, other) in enumerate(rows) if i != j and ok[i] and ok[j]
                     and label == other and len(v) == len(w)
                     and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= least])
    first = [r[0] for r in rows]
    for _ in rows:
        first = [min([first[i], *(first[j] for j in near[i])]) for i in range(len(rows))]
    return {r[0]: (len(near[i]), first[i], first[i] == r[0]) for i, r in enumerate(rows)}


def test_matches_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 9)
    rnd = np.random.default_rng(5)
    vectors = [c + rnd.normal(0, s, 40) for s in (0.02, 0.12, 0.14) for c in rnd.normal(0, 1, (4, 40)) for _ in range(15)]
    rows = [[300 - i, np.float32(v).tolist(), i % 2] for i, v in enumerate(vectors)]
    rows += [[400 + i, list(rows[i][1]), rows[i][2]] for i in range(20)]
    rows += [[500 + i, v, 1] for i, v in enumerate([None, [], [0.0] * 40, [None] * 40, [float("nan")] * 40,
                                                    [float("inf")] + [1.0] * 39, [1.0, 2.0], [2.0, 4.0], [1e30] * 40, [1e-30] * 40])]
    rows += [[600, rows[0][1], None]]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit(1)).withColumn("cell", F.lit("x"))
    got = near_vectors.near_vectors(df).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {
        k: (n, c, kept) for k, (n, c, kept) in plain(rows).items()}
    assert near_vectors.near_vectors(df.limit(0)).columns == ["vec_id", "n_links", "component_id", "kept"]
    assert near_vectors.near_vectors(df.limit(0)).count() == 0
