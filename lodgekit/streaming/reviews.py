"""Streaming review jobs: ingestion and live rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.jsonvals import RATING_KEYS
from lodgekit.operators.reviews import accepted_comments, ingest_comments, typed_comments
from lodgekit.session import use_utc
from lodgekit.sources import load_stream, load_table
from lodgekit.streaming.common import MergedTable, default_output, run_until_caught_up

OUTCOME_SCHEMA = (
    "request_id bigint, status string, _id string, hotel_id bigint, user_id bigint, comment_text string, "
    "ratings string, created_at timestamp"
)
PARTIAL_SCHEMA = "hotel_id bigint, " + ", ".join(f"sum_{k} double, n_{k} bigint" for k in RATING_KEYS) + ", total bigint"


def _requests(spark: SparkSession, base: str, max_files_per_trigger: int | None, source: DataFrame | None) -> DataFrame:
    return source if source is not None else load_stream(spark, base, "comment_requests", max_files_per_trigger)


def comment_ingest_stream(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Ingest posted reviews until caught up; returns every outcome so far.

    ``operators.reviews.accepted_comments`` makes rows of the review store from them.
    """
    use_utc(spark)
    out = output or default_output(spark, "comment_ingest_stream", base)
    outcomes = ingest_comments(_requests(spark, base, max_files_per_trigger, source))

    decided = MergedTable(spark, f"{out}/outcomes", OUTCOME_SCHEMA)
    run_until_caught_up(outcomes, f"{out}/checkpoint", lambda df, b: decided.add(df, b))
    return decided.rows()


def _partial_aggs() -> list:
    """Sum and count of each criterion plus the review count: partials that add across sources."""
    aggs = []
    for k in RATING_KEYS:
        aggs += [F.sum(k).alias(f"sum_{k}"), F.count(k).alias(f"n_{k}")]
    return aggs + [F.count(F.lit(1)).alias("total")]


def _add_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hotel_id").agg(*[F.sum(c).alias(c) for c in partials.columns if c != "hotel_id"])


def _partials(comments: DataFrame) -> DataFrame:
    return typed_comments(comments.where(F.col("hotel_id").isNotNull())).groupBy("hotel_id").agg(*_partial_aggs())


def rating_stats_stream(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Per-hotel rating statistics over stored reviews plus reviews accepted from the stream.

    Each micro-batch adds sums and counts of each criterion (its own
    denominators) per hotel; the stored reviews contribute the same partial
    sums, and averages are taken over all of them together.
    """
    use_utc(spark)
    out = output or default_output(spark, "rating_stats_stream", base)
    live = MergedTable(spark, f"{out}/partials", PARTIAL_SCHEMA, _add_partials)
    accepted = accepted_comments(ingest_comments(_requests(spark, base, max_files_per_trigger, source)))
    run_until_caught_up(accepted, f"{out}/checkpoint", lambda df, b: live.add(_partials(df), b))
    summed = _add_partials(_partials(load_table(spark, base, "comments")).unionByName(live.rows()))
    return summed.select(
        "hotel_id",
        *[(F.col(f"sum_{k}") / F.col(f"n_{k}")).alias(f"avg_{k}") for k in RATING_KEYS],
        F.col("total").cast("bigint").alias("total_comments"),
    )
