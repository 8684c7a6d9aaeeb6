"""Guest reviews: typed ratings, statistics, feeds and ingestion.

Reviews come from a document store, so ``ratings`` is raw JSON. A rating
counts only when it is a JSON number under its key; each average has its own
denominator and is NULL when nothing usable remains, while the review count
covers every review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import blank, month_start, plain_bigint, utc_date
from lodgekit.functions.jsonvals import RATING_KEYS, is_json_object, json_number, parsed
from lodgekit.operators.ranking import latest_before, positions_within


def typed_comments(comments: DataFrame) -> DataFrame:
    """Comments with ``ratings_raw`` kept and four DOUBLE rating columns derived."""
    v = parsed(F.col("ratings"))
    return comments.withColumn("_v", v).select(
        "_id",
        "hotel_id",
        "user_id",
        "comment_text",
        "created_at",
        F.col("ratings").alias("ratings_raw"),
        *[json_number(F.col("_v"), k).alias(k) for k in RATING_KEYS],
    )


def _rating_aggs() -> list[Column]:
    return [F.avg(k).alias(f"avg_{k}") for k in RATING_KEYS]


def rating_stats(comments: DataFrame, hotel_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Per non-null hotel_id: the four rating averages and total_comments."""
    c = comments.where(F.col("hotel_id").isNotNull())
    if isinstance(hotel_ids, DataFrame):
        c = c.join(hotel_ids.select(F.col(hotel_ids.columns[0]).alias("hotel_id")), "hotel_id", "left_semi")
    elif hotel_ids is not None:
        c = c.where(F.col("hotel_id").isin(list(hotel_ids)))
    return (
        typed_comments(c)
        .groupBy("hotel_id")
        .agg(*_rating_aggs(), F.count(F.lit(1)).alias("total_comments"))
    )


def review_activity_monthly(comments: DataFrame) -> DataFrame:
    """Reviews and rating averages per hotel and UTC month of creation."""
    t = typed_comments(comments.where(F.col("hotel_id").isNotNull()))
    return t.groupBy("hotel_id", month_start(utc_date(F.col("created_at"))).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), *_rating_aggs()
    )


def comments_feed(comments: DataFrame, hotel_ids: list[int] | None = None) -> DataFrame:
    """Each hotel's reviews numbered newest first (NULL times last, ties by ``_id``)."""
    c = comments.where(F.col("hotel_id").isNotNull())
    if hotel_ids is not None:
        c = c.where(F.col("hotel_id").isin(list(hotel_ids)))
    ranked = positions_within(c, "hotel_id", [F.col("created_at").desc_nulls_last(), F.col("_id").asc()])
    return ranked.select("hotel_id", "_id", "user_id", "comment_text", "ratings", "created_at", "position")


def orphan_comments(comments: DataFrame, hotels: DataFrame) -> DataFrame:
    """Reviews whose hotel_id is NULL (null_hotel) or names no hotel (unknown_hotel)."""
    h = hotels.select(F.col("id").alias("hotel_id"), F.lit(True).alias("_known"))
    return (
        comments.select("_id", "hotel_id")
        .join(h, "hotel_id", "left")
        .where(F.col("_known").isNull())
        .select(
            "_id",
            "hotel_id",
            F.when(F.col("hotel_id").isNull(), "null_hotel").otherwise("unknown_hotel").alias("reason"),
        )
    )


def verified_reviews(comments: DataFrame, bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every review with ``last_check_out``, the end of its author's last stay at that hotel before it, and ``verified``, whether there is one."""
    hotel_of = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    stays = bookings.join(hotel_of, "room_id").select("user_id", "hotel_id", F.col("end_date").alias("day"), F.col("end_date").alias("last_check_out"))
    reviews = comments.select("_id", "hotel_id", "user_id", utc_date(F.col("created_at")).alias("day"))
    found = latest_before(reviews, stays.distinct(), ["user_id", "hotel_id"], "day", "last_check_out")
    return found.select("_id", "hotel_id", "user_id", F.col("last_check_out").isNotNull().alias("verified"), "last_check_out")


def _falsy_json(v: Column) -> Column:
    """JSON null, false, 0 or "" — values a JavaScript truthiness test rejects."""
    kind = F.schema_of_variant(v)
    return (
        (kind == "VOID")
        | ((kind == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)") & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
    )


def comment_status(user_id: Column, text: Column, ratings: Column, hotel_text: Column, ratings_json: Column | None = None) -> Column:
    """First failing check of a posted review, else accepted.

    Several checks look at the ratings; with ``ratings_json``, a column that holds them parsed, they are parsed only once.
    """
    v = parsed(ratings) if ratings_json is None else ratings_json
    return (
        F.when(user_id.isNull(), F.lit("unauthenticated"))
        .when(blank(text) | blank(ratings) | F.coalesce(_falsy_json(v), F.lit(False)), F.lit("missing_fields"))
        .when(v.isNull(), F.lit("invalid_ratings"))
        .when(plain_bigint(hotel_text).isNull(), F.lit("invalid_hotel"))
        .otherwise(F.lit("accepted"))
    )


def review_id(request_id: Column, ts: Column) -> Column:
    """24 lower-case hex digits, like a document id: creation second, then the request id.

    Distinct for distinct request ids and the same on every run.
    """
    secs = F.lpad(F.lower(F.hex(F.unix_seconds(ts))), 8, "0")
    return F.concat(F.substring(secs, -8, 8), F.lpad(F.lower(F.hex(request_id)), 16, "0"))


def ingest_comments(requests: DataFrame) -> DataFrame:
    """One outcome per posted review; accepted rows carry the stored document's fields."""
    status = comment_status(F.col("user_id"), F.col("comment_text"), F.col("ratings"), F.col("hotel_id"), F.col("_v"))
    x = requests.withColumn("_v", parsed(F.col("ratings"))).withColumn("status", status)
    ok = F.col("status") == "accepted"
    return x.select(
        "request_id",
        "status",
        F.when(ok, review_id(F.col("request_id"), F.col("ts"))).alias("_id"),
        F.when(ok, plain_bigint(F.col("hotel_id"))).alias("hotel_id"),
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, F.col("comment_text")).alias("comment_text"),
        F.when(ok, F.col("ratings")).alias("ratings"),
        F.when(ok, F.col("ts")).alias("created_at"),
    )


def accepted_comments(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as rows of the comments store."""
    return outcomes.where(F.col("status") == "accepted").select(
        "_id", "hotel_id", "user_id", "comment_text", "ratings", "created_at"
    )


__all__ = [
    "accepted_comments",
    "comment_status",
    "comments_feed",
    "ingest_comments",
    "is_json_object",
    "orphan_comments",
    "rating_stats",
    "review_activity_monthly",
    "review_id",
    "typed_comments",
    "verified_reviews",
]
