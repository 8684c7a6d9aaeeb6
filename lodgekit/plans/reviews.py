"""Review jobs: typed load, statistics, feeds, ingestion and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.operators import reviews as R
from lodgekit.plans.shared import Decided, Open, run_job
from lodgekit.session import stored, use_utc
from lodgekit.sources import Tables, write_run


def load_comments(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Review documents with typed ratings next to the raw JSON; written to a new folder under ``output`` when given."""
    typed = R.typed_comments(Tables(spark, base).comments)
    if output:
        write_run(typed, output)
    return typed


def rating_stats_job(spark: SparkSession, base: str, hotel_ids: list[int] | None = None, output: str | None = None) -> DataFrame:
    """Per-hotel rating averages and review counts; written to a new folder under ``output`` when given."""
    stats = R.rating_stats(Tables(spark, base).comments, hotel_ids)
    if output:
        write_run(stats, output)
    return stats


def comments_feed_job(spark: SparkSession, base: str, hotel_ids: list[int] | None = None) -> DataFrame:
    """Each hotel's reviews newest first, with positions."""
    return R.comments_feed(Tables(spark, base).comments, hotel_ids)


def review_activity_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Reviews and rating averages per hotel and month."""
    use_utc(spark)
    return R.review_activity_monthly(Tables(spark, base).comments)


def orphan_comments(spark: SparkSession, base: str) -> DataFrame:
    """Reviews that belong to no hotel."""
    t = Tables(spark, base)
    return R.orphan_comments(t.comments, t.hotels)


def verified_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    """Marks each review whose author had finished a stay at that hotel before writing it."""
    t = Tables(spark, base)
    return R.verified_reviews(t.comments, t.bookings, t.rooms)


def comment_ingest_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Outcome of every posted review; with ``output`` accepted ones are added to the table ``comments``."""

    def decide(t: Tables, open_: Open) -> Decided:
        outcomes = R.ingest_comments(open_(t.comment_requests))
        if output:
            outcomes = stored(outcomes)
        return Decided(outcomes, added={"comments": R.accepted_comments(outcomes)})

    return run_job(spark, base, output, "comment_ingest_job", decide)


# Reference SQL (DuckDB, tables as views under their names) for tests of the queries above.
# A rating counts when json_type says the value is a JSON number.

_TYPED_RATINGS_SQL = r"""
t AS (
  SELECT *, coalesce(json_valid(ratings) AND json_type(ratings) = 'OBJECT', false) AS is_obj FROM comments
),
typed AS (
  SELECT _id, hotel_id, user_id, comment_text, created_at AT TIME ZONE 'UTC' AS created_at, ratings AS ratings_raw,
    CASE WHEN is_obj AND json_type(ratings, '$.cleanliness') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(ratings, '$.cleanliness') AS DOUBLE) END AS cleanliness,
    CASE WHEN is_obj AND json_type(ratings, '$.location') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(ratings, '$.location') AS DOUBLE) END AS location,
    CASE WHEN is_obj AND json_type(ratings, '$.service') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(ratings, '$.service') AS DOUBLE) END AS service,
    CASE WHEN is_obj AND json_type(ratings, '$.value_for_money') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(ratings, '$.value_for_money') AS DOUBLE) END AS value_for_money
  FROM t
)"""

TYPED_RATINGS_SQL = "WITH" + _TYPED_RATINGS_SQL + "\nSELECT * FROM typed"

RATING_AVERAGES_PER_HOTEL_SQL = (
    "WITH"
    + _TYPED_RATINGS_SQL
    + """
SELECT hotel_id, avg(cleanliness) AS avg_cleanliness, avg(location) AS avg_location, avg(service) AS avg_service,
       avg(value_for_money) AS avg_value_for_money, count(*) AS total_comments
FROM typed WHERE hotel_id IS NOT NULL GROUP BY hotel_id"""
)

MONTHLY_REVIEW_ACTIVITY_SQL = (
    "WITH"
    + _TYPED_RATINGS_SQL
    + """
SELECT hotel_id, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, count(*) AS reviews,
       avg(cleanliness) AS avg_cleanliness, avg(location) AS avg_location, avg(service) AS avg_service,
       avg(value_for_money) AS avg_value_for_money
FROM typed WHERE hotel_id IS NOT NULL GROUP BY ALL"""
)

NEWEST_FIRST_REVIEWS_SQL = """
SELECT hotel_id, _id, user_id, comment_text, ratings, created_at AT TIME ZONE 'UTC' AS created_at,
       CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY created_at DESC NULLS LAST, _id ASC) AS INTEGER) AS position
FROM comments WHERE hotel_id IS NOT NULL"""

REVIEWS_WITHOUT_HOTEL_SQL = """
SELECT c._id, c.hotel_id, CASE WHEN c.hotel_id IS NULL THEN 'null_hotel' ELSE 'unknown_hotel' END AS reason
FROM comments c WHERE c.hotel_id IS NULL OR c.hotel_id NOT IN (SELECT id FROM hotels)"""

# Invalid JSON is replaced by a JSON null first: DuckDB evaluates the JSON functions on every row.

REVIEW_INGEST_OUTCOMES_SQL = r"""
WITH c AS (
  SELECT *, coalesce(json_valid(ratings), false) AS valid,
         CASE WHEN json_valid(ratings) THEN ratings ELSE 'null' END AS j
  FROM comment_requests
),
s AS (
  SELECT *,
    CASE WHEN user_id IS NULL THEN 'unauthenticated'
         WHEN coalesce(comment_text, '') = '' OR coalesce(ratings, '') = ''
              OR (valid AND (json_type(j) = 'NULL'
                  OR (json_type(j) = 'BOOLEAN' AND NOT CAST(json_extract(j, '$') AS BOOLEAN))
                  OR (json_type(j) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(j, '$') AS DOUBLE) = 0)
                  OR (json_type(j) = 'VARCHAR' AND json_extract_string(j, '$') = ''))) THEN 'missing_fields'
         WHEN NOT valid THEN 'invalid_ratings'
         WHEN NOT coalesce(regexp_full_match(hotel_id, '-?[0-9]+') AND TRY_CAST(hotel_id AS BIGINT) IS NOT NULL, false)
              THEN 'invalid_hotel'
         ELSE 'accepted' END AS status
  FROM c
)
SELECT request_id, status,
       CASE WHEN status = 'accepted' THEN
         right(lpad(lower(hex(CAST(floor(epoch(ts)) AS BIGINT))), 8, '0'), 8)
         || lpad(lower(hex(request_id)), 16, '0') END AS _id,
       CASE WHEN status = 'accepted' THEN TRY_CAST(hotel_id AS BIGINT) END AS hotel_id,
       CASE WHEN status = 'accepted' THEN user_id END AS user_id,
       CASE WHEN status = 'accepted' THEN comment_text END AS comment_text,
       CASE WHEN status = 'accepted' THEN ratings END AS ratings,
       CASE WHEN status = 'accepted' THEN ts AT TIME ZONE 'UTC' END AS created_at
FROM s"""
