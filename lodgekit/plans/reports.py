"""Report jobs over stored stays, reviews and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.operators import integrity as I
from lodgekit.operators import reports as R
from lodgekit.operators import search as S
from lodgekit.operators import users as U
from lodgekit.session import use_utc
from lodgekit.sources import Tables


def stored_booking_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return I.stored_booking_overlaps(Tables(spark, base).bookings)


def guest_overlapping_stays(spark: SparkSession, base: str) -> DataFrame:
    return I.guest_overlapping_stays(Tables(spark, base).bookings)


def double_booking_clusters(spark: SparkSession, base: str) -> DataFrame:
    return I.double_booking_clusters(Tables(spark, base).bookings)


def booking_price_mismatches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return I.booking_price_mismatches(t.bookings, t.rooms)


def guest_stay_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.guest_stay_summary(t.bookings, t.rooms)


def hotel_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.hotel_revenue_by_month(t.bookings, t.rooms)


def approx_distinct_guests_per_hotel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.approx_distinct_guests_per_hotel(t.bookings, t.rooms)


def approx_lead_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return R.approx_lead_time_quantiles(t.bookings, t.rooms)


def approx_price_quantiles_by_location(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.approx_price_quantiles_by_location(t.rooms, t.hotels)


def approx_top_destinations(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return R.top_destinations(S.valid_searches(Tables(spark, base).search_log), n)


def email_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    return U.email_case_collisions(Tables(spark, base).users)


# Reference SQL (DuckDB, tables as views under their names) for tests of the exact queries above.

DOUBLE_BOOKED_PAIRS_SQL = """
SELECT a.id AS booking_id_a, b.id AS booking_id_b, a.room_id,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_nights
FROM bookings a JOIN bookings b ON a.room_id = b.room_id AND a.id < b.id
 AND a.start_date < b.end_date AND b.start_date < a.end_date"""

GUEST_OVERLAPPING_PAIRS_SQL = """
SELECT a.user_id, a.id AS booking_id_a, b.id AS booking_id_b, a.room_id = b.room_id AS same_room,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_nights
FROM bookings a JOIN bookings b ON a.user_id = b.user_id AND a.id < b.id
 AND a.start_date < b.end_date AND b.start_date < a.end_date"""

PRICE_DRIFT_SQL = """
SELECT b.id AS booking_id, b.room_id, CAST(b.end_date - b.start_date AS INTEGER) AS nights, r.price_per_night,
       CAST(r.price_per_night * (b.end_date - b.start_date) AS DECIMAL(21,2)) AS expected_total, b.total_price,
       CAST(b.total_price - CAST(r.price_per_night * (b.end_date - b.start_date) AS DECIMAL(21,2)) AS DECIMAL(22,2)) AS difference
FROM bookings b JOIN rooms r ON r.id = b.room_id
WHERE b.total_price <> CAST(r.price_per_night * (b.end_date - b.start_date) AS DECIMAL(21,2))"""

STAYS_PER_GUEST_SQL = """
SELECT b.user_id, count(*) AS bookings, CAST(sum(b.end_date - b.start_date) AS BIGINT) AS nights,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_spent, min(b.start_date) AS first_check_in,
       max(b.start_date) AS last_check_in, count(DISTINCT r.hotel_id) AS distinct_hotels
FROM bookings b LEFT JOIN rooms r ON r.id = b.room_id GROUP BY b.user_id"""

REVENUE_PER_HOTEL_AND_MONTH_SQL = """
SELECT r.hotel_id, CAST(date_trunc('month', b.start_date) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(b.end_date - b.start_date) AS BIGINT) AS nights, CAST(sum(b.total_price) AS DECIMAL(20,2)) AS revenue
FROM bookings b JOIN rooms r ON r.id = b.room_id GROUP BY ALL"""

CASE_FOLDED_EMAIL_GROUPS_SQL = """
WITH k AS (SELECT id AS user_id, email, lower(replace(email, 'İ', 'i' || chr(775))) AS email_key FROM users),
g AS (SELECT email_key, count(*) AS group_size FROM k GROUP BY email_key HAVING count(*) > 1)
SELECT k.user_id, k.email, k.email_key, g.group_size FROM k JOIN g USING (email_key)"""

DOUBLE_BOOKING_CLUSTERS_SQL = r"""
WITH s AS (
  SELECT id, room_id, start_date, end_date,
         max(end_date) OVER (PARTITION BY room_id ORDER BY start_date, end_date, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM bookings WHERE start_date < end_date
),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_date >= reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY room_id ORDER BY start_date, end_date, id ROWS UNBOUNDED PRECEDING) AS grp
  FROM s
),
c AS (
  SELECT *, min(id) OVER w AS cluster_id, count(*) OVER w AS cluster_size,
         min(start_date) OVER w AS cluster_start, max(end_date) OVER w AS cluster_end
  FROM g WINDOW w AS (PARTITION BY room_id, grp)
)
SELECT id AS booking_id, room_id, cluster_id, cluster_size, cluster_start, cluster_end FROM c WHERE cluster_size >= 2"""
