from pyspark.sql import functions as F

from lodgekit.llm import jobs, mixing


def even_out(sizes, weights, most=3):
    """Targets by sharing out the excess again and again."""
    total = sum(sizes)
    targets = [total * w / sum(weights) for w in weights]
    while any(t > most * s * (1 + 1e-12) for t, s in zip(targets, sizes)):
        excess = sum(max(0, t - most * s) for t, s in zip(targets, sizes))
        open_ = sum(w for t, s, w in zip(targets, sizes, weights) if t < most * s)
        targets = [min(t, most * s) + (excess * w / open_ if t < most * s else 0) for t, s, w in zip(targets, sizes, weights)]
    return targets


def rows_of(spark, sizes):
    """``sizes`` maps each source to the sizes of its documents."""
    rows = [(i, source, size) for i, (source, size) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    return spark.createDataFrame(rows, "id long, source string, size long").withColumn("preference", F.lit(1.0))


def test_sources_meet_their_targets(spark):
    sizes = {
        "big": [10 + i * 7 % 500 for i in range(4000)], "giant text": [20000] + [5 + i % 40 for i in range(300)], "small": [3, 4, 5], "": [100] * 50, None: [0, 1, 250, 30], "nothing": [0, 0],
    }
    rows = rows_of(spark, sizes)
    weighed = mixing.weigh_in_turn(rows, (5, 2, 1))
    order = ["", "big", "giant text", "nothing", "small", None]
    assert {r.source: r.weight for r in weighed.collect()} == dict(zip(order, [5, 2, 1, 5, 2, 1]))
    mixed = mixing.mix(rows, weighed).collect()
    wanted = dict(zip(order, even_out([sum(sizes[s]) for s in order], [5, 2, 1, 5, 2, 1])))
    assert len(mixed) == sum(map(len, sizes.values())) and all(0 <= r.copies <= 3 for r in mixed)
    for source, target in wanted.items():
        own = [r for r in mixed if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * (1 + target) and r.source_size == sum(sizes[source]) for r in own)
        assert -30 <= sum(r.copies * r.size for r in own) - target <= 1e-6, source
    assert sorted(mixed) == sorted(mixing.mix(rows.repartition(5), weighed).collect())
    assert mixing.mix(rows.limit(0), weighed.limit(0)).count() == 0


def test_preferred_documents_are_taken_more_often(spark):
    rows = rows_of(spark, {"a": [10] * 6000, "b": [10] * 6000}).withColumn("preference", F.when(F.col("id") % 3 == 0, 2.0).otherwise(0.5))
    weights = spark.createDataFrame([("a", 1.0), ("b", 5.0)], "source string, weight double")
    mixed = mixing.mix(rows, weights).groupBy("source", (F.col("id") % 3 == 0).alias("liked")).agg(F.avg("copies").alias("copies")).collect()
    copies = {(r.source, r.liked): r.copies for r in mixed}
    # Expected copies: a third of source a, five thirds of source b, shared 2 to 0.5 and at most 3.
    assert abs(copies["a", True] - 2 / 3) < 0.05 and abs(copies["a", False] - 1 / 6) < 0.05
    assert abs(copies["b", True] - 3) < 0.05 and abs(copies["b", False] - 1) < 0.05


def test_words_and_odd_rows_of_a_table(spark, tmp_path):
    # Made-up documents: null and blank texts, a null source, repeated rows and a long text.
    texts = [None, "", " \t\n", "one", "two words", "a\x0bb c", "word " * 20000, "two words"]
    rows = [(i, "s" if i % 3 else None, t, 1) for i, t in enumerate(texts)] + [(4, "s", "two words", 1)]
    spark.createDataFrame(rows, "doc_id long, source string, text string, copies int").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (4, 2), (5, 2), (6, 20000), (7, 2)]
    assert all(r.taken <= 3 * r.size and (r.taken == 0 if r.size == 0 else r.taken % r.size == 0) for r in got)
