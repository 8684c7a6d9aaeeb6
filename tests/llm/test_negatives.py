import numpy as np
from pyspark.sql import functions as F

from lodgekit.llm import negatives


def model(rows, anchors, positives=5, count=3):
    """Every anchor against every row."""
    table = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows}
    out = []
    for a in anchors:
        label, v = table[a]
        scores = [(-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in table.items() if i != a and len(w) == len(v)]
        for s, p, same in sorted(x for x in scores if x[2])[:positives]:
            fits = sorted((t, n) for t, n, same in scores if not same and 50 * -s <= 100 * -t <= 95 * -s)
            out += [(a, p, r, n, -s, -t) for r, (t, n) in enumerate(fits[:count], 1)]
    return sorted(out)


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 300)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "STEP", 64)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 8))
    x = (centres[draw.integers(0, 6, 900)] + 0.4 * draw.standard_normal((900, 8))).astype(np.float32)
    x[200:420] = x[10]  # one vector that many rows share
    x[500] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(x)] + [(1000, [1.0, 2.0], 1), (1010, [2.0, 2.0], 1), (1011, [1.0, 1.5], 2), (1020, [], 1), (1021, [], 1)]
    odd = [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [None] * 8, 1), (2030, [float("nan")] * 8, 1), (2040, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("a name that the search uses too"))
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    want = model(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_walk_ends_early_and_misses_nothing():
    draw = np.random.default_rng(5)
    v = draw.standard_normal((20000, 16))
    v[:2000] = 40 * draw.standard_normal(16) + v[:2000]  # a tight bundle, in which the members lie
    v = np.floor(256 * v)
    rows = {"id": np.arange(20000), "v": v, "label": np.zeros(20000, int)}
    members = {c: a[:50] for c, a in rows.items()} | {"low": np.full(50, negatives.NONE), "high": np.full(50, -negatives.NONE)}
    ids, scores, computed = negatives.walk(members, rows, 5, same=True)
    every = v[:50] @ v.T
    every[np.arange(50), np.arange(50)] = -np.inf
    assert (scores == -np.sort(-every, axis=1)[:, :5]).all() and (np.take_along_axis(every, ids, 1) == scores).all()
    assert computed < 50 * 20000 / 4
