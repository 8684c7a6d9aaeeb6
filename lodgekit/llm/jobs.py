"""The operators applied to whole tables of a folder, each with its production settings.

Every job takes ``(spark, base_dir)`` and returns one row per row of its table
(per text piece for packing, per match for the vector search). Digests stand
for the full results, which the operators themselves return.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm import ann, bpe, chat, manifest, mixing, negatives, packing, pii, quality, secrets, sharding, simhash, warc
from lodgekit.llm.text import words
from lodgekit.session import work_dir


def _read(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet").select(*columns)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets per document: counts and digest of the strong ones, and all spans with linked weak ones."""
    found = secrets.scan(_read(spark, base, "documents", "doc_id", "text"), ["doc_id"])
    strong = F.filter("spans", lambda s: s.strong)
    return found.select(
        "doc_id",
        *(_count(strong, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_written(strong), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return ann.nearest(_read(spark, base, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's bytes go in training sequences of 2,048 to 32,768 bytes."""
    return packing.pack_texts(_read(spark, base, "documents", "doc_id", "text"))


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failed rules and verdict of the web-text policy per document, and the rule that alone rejects it, if one does."""
    entries = quality.ledger(_read(spark, base, "documents", "doc_id", "text"))
    judged = quality.apply_policy(quality.apply_policy(entries, quality.BASE, "_base"), quality.WEB_TEXT)
    return quality.with_sole_reason(judged, quality.WEB_TEXT).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("_base")).alias("base_failed"), "kept", "failures", "rejected_by_alone",
    )


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archives all pages in ``folder`` (a new one in the work folder by default), looks their URLs up and reports what is found."""
    folder = folder or f"{work_dir(spark)}/archive-{uuid.uuid4().hex}"
    pages = _read(spark, base, "pages", "page_id", "url", "html")
    return warc.look_up(warc.write_archive(pages, folder), pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_ids(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text per document.

    ``vocabulary`` defaults to the word-level file in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(_read(spark, base, "documents", "doc_id", "text"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) div 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: counts and digest of the strict spans, and all spans with voted ones."""
    found = pii.find_personal_data(_read(spark, base, "documents", "doc_id", "text"))
    strict = F.filter("spans", lambda s: s.strict)
    return found.select(
        "doc_id",
        *(_count(strict, k).alias(f"n_{k}") for k in pii.STRICT),
        F.sha2(_written(strict), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and group of near duplicates per document; a group is named by its smallest id."""
    found = simhash.near_duplicates(_read(spark, base, "documents", "doc_id", "text"), shingle=4, most=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.key").alias("component_id"))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """24 shards of nearly equal bytes, cut by id, length, language and source."""
    docs = _read(spark, base, "documents", "doc_id", "text", "lang", "source", "n_chars")
    category = lambda c: F.xxhash64(c).bitwiseAND(0xFFFFFFFF)
    dimensions = {"id": F.col("doc_id"), "length": F.col("n_chars"), "language": category("lang"), "source": category("source")}
    placed = sharding.shard(docs, 24, dimensions)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations with the marked template and reports, per conversation, what its output reads back as."""
    return chat.digest_conversations(chat.format_conversations(conversations))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best matches of every vector whose id is divisible by 50."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = _read(spark, base, "documents", "doc_id", "source", "text")
    size = F.expr(f"size({words('text')})").cast("long")
    work_dir(spark)
    rows = docs.select(F.col("doc_id").alias("id"), "source", size.alias("size"), F.lit(1.0).alias("preference")).checkpoint()
    mixed = mixing.mix(rows, mixing.weigh_in_turn(rows, (5, 2, 1)))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Builds the manifest of ``documents`` and checks the text that was received of each, column ``received``, against it."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    received = manifest.leaf(*map(F.col, fields), F.col("received"))
    rows = documents.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), manifest.leaf(*map(F.col, fields), F.col("text")).alias("leaf"), F.struct("doc_id", received.alias("received")).alias("item")
    )
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s.before, s.after)), "")
    return manifest.prove(rows).select(
        "item.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.fold(F.col("item.received"), F.col("siblings")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
