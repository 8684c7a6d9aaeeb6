"""Every stage keeps what it should, and all columns, whatever their names."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from lodgekit.llm import secrets, simhash

#: A plain text of fifty-odd different words in lines.
WORDS = "the river runs past old mills where farmers once ground their wheat and rye before winter came early one year while children played near bridges made from grey stone that masons cut by hand far up in hills above a quiet village whose only road leads down towards some distant market town".split()
GOOD = " ".join(WORDS)
CLASHES = ["copies", "_digest", "digest", "_spans", "spans", "_doc", "doc", "old", "key", "first", "print", "kept", "_kept", "size"]


@pytest.fixture
def docs(spark):
    # Made-up documents with a made-up password.
    texts = {1: GOOD, 2: GOOD, 3: " ".join(reversed(WORDS)) + " password: hunter2hunter2 and so on", 4: "too short", 5: None, 6: "", 7: " ".join(f"{w}{n}" for n in range(400) for w in WORDS)}
    rows = spark.createDataFrame([(i, "s", "en", len(t or ""), t) for i, t in texts.items()], "doc_id long, source string, lang string, n_chars long, text string")
    return rows.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHES))


def test_stages(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, "")
    assert {r.doc_id for r in good.collect()} >= {1, 2, 3} and not {r.doc_id for r in good.collect()} & {4, 5, 6}
    once = stages["near duplicates"](spark, docs, "")
    assert {r.doc_id for r in once.collect()} == {1, 3, 4, 5, 7}
    clean = stages["secrets"](spark, docs, "")
    text = {r.doc_id: r.text for r in clean.collect()}
    assert "hunter2" not in text[3] and text[3].endswith(" and so on") and all(text[r.doc_id] == r.text for r in docs.collect() if r.doc_id != 3)
    for kept in (good, once, clean):
        assert kept.columns == docs.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in CLASHES)


def test_run_leaves_every_stage_to_the_caller(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/in/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/out/secrets").collect()}
    assert {r.doc_id for r in packed.collect()} == texts.keys() >= {1, 3} and 2 not in texts


def test_empty_tables(spark, docs):
    for stage in (simhash.keep_first, secrets.redact):
        assert stage(docs.limit(0)).count() == 0
