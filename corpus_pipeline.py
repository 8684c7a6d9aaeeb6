"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept. ``run`` writes a stage's result as
Parquet and reads it again for the next one, so a lost executor never costs more than
one stage. The texts that the packed sequences refer to are in the folder ``secrets``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm import packing, quality, secrets, simhash
from lodgekit.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that fail a rule of the web-text policy."""
    # The documents travel as one struct, so that none of their columns can clash with a measurement.
    judged = quality.apply_policy(quality.ledger(docs.withColumn("_doc", F.struct(*docs.columns))), quality.WEB_TEXT, "_kept")
    return judged.filter("_kept").select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=4, most=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts and counts their characters anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the remaining texts in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; returns the packed sequences.

    Each stage's result is in ``output``, a new folder by default in the shared work folder, under the stage's name.
    """
    out = output or f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
