import random
import zlib

from pyspark.sql import functions as F

from lodgekit.llm.sharding import shard


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(5)
    texts = [None, "", "é"] + ["x" * draw.randrange(300) for _ in range(3000)]
    rows = [(i, t, None if i % 7 == 0 else min(i, 900)) for i, t in enumerate(texts)] + [(3, texts[3], 3)] * 1500
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long").repartition(5)
    got = shard(docs, 7, {"id": F.col("doc_id"), "size": F.col("size")}).collect()
    assert len(got) == len(rows)
    size, slots = {}, {}
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) < 1200, size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_metadata_stays_together(spark):
    docs = spark.createDataFrame([(i, "text", i) for i in range(64)], "doc_id long, text string, day long")
    got = shard(docs, 4, {"day": F.col("day")}).collect()
    assert {r.doc_id: r.shard for r in got} == {i: i // 16 for i in range(64)}


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert shard(docs, 3, {"id": F.col("doc_id")}).count() == 1
    assert shard(docs.limit(0), 3, {"id": F.col("doc_id")}).count() == 0


def plain_shards(rows, shards, ranges, first=None):
    """Sorts each region and tries every cut: ``{doc_id: shard}`` from rows ``(doc_id, size, values)``."""
    if shards == 1:
        return {r[0]: 0 for r in rows}
    spread = lambda d: (max(r[2][d] for r in rows) - min(r[2][d] for r in rows)) / ranges[d]
    widest = max(range(len(ranges)), key=spread) if first is None else first
    rows = sorted(rows, key=lambda r: r[2][widest])
    wanted = sum(r[1] for r in rows) * (shards // 2) / shards
    cut = min(range(len(rows) + 1), key=lambda k: abs(sum(r[1] for r in rows[:k]) - wanted))
    right = plain_shards(rows[cut:], shards - shards // 2, ranges)
    return plain_shards(rows[:cut], shards // 2, ranges) | {k: shards // 2 + s for k, s in right.items()}


def test_equals_plain_tree(spark):
    draw = random.Random(9)
    for shards, n in ((2, 40), (5, 150), (8, 300)):
        days, marks = draw.sample(range(10_000), n), draw.sample(range(7_000), n)
        rows = [(i, "x" * draw.randrange(200), d, m) for i, (d, m) in enumerate(zip(days, marks))]
        docs = spark.createDataFrame(rows, "doc_id long, text string, day long, mark long").repartition(3)
        got = {r.doc_id: r.shard for r in shard(docs, shards, {"day": F.col("day"), "mark": F.col("mark")}).collect()}
        ranges = (max(days) - min(days), max(marks) - min(marks))
        # The whole table is equally wide in all dimensions, so either may be cut first.
        assert got in [plain_shards([(i, len(t) + 8, (d, m)) for i, t, d, m in rows], shards, ranges, first) for first in (0, 1)]
