import numpy as np
from pyspark.sql import functions as F

from lodgekit.llm import ann


def exact(ids, x, query, k):
    s = (x * x[query]).sum(1)
    return [int(ids[i]) for i in sorted(range(len(ids)), key=lambda i: (-s[i], ids[i])) if i != query][:k]


def test_recall_and_order_on_vectors_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK", 1500)
    draw = np.random.default_rng(2)
    x = (draw.standard_normal((4000, 24)) * draw.uniform(0.5, 2, (4000, 1))).astype(np.float32)
    x[100:160] = x[40]  # equal vectors
    odd = [(5001, None), (5002, []), (5003, [0.0] * 24), (5004, [1.0, None] * 12), (5005, [float("nan")] * 24), (5006, [float("inf")] * 24), (5020, [1.0, 2.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(7, x[7].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in ann.nearest(frame, F.col("vec_id") % 40 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        assert abs(r.score - float(x[r.query_id].astype(float) @ x[r.vec_id].astype(float))) < 1e-9
        got[r.query_id].append(r.vec_id)
    want = {q: exact(np.arange(4000), x.astype(float), q, 20) for q in range(0, 4000, 40)}
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    assert got[40] == want[40]


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = ann.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 1.0), (2, -1.0)]
    assert ann.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0
