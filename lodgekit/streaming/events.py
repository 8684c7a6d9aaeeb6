"""Streaming jobs over the booking notification queue.

Delivery is at least once. Each micro-batch is reduced to one row per booking
id: the earliest received copy (ties by the smallest delivery tag), the first
receipt time and the delivery count. Such rows merge by the same rule, so the
final table does not depend on how messages were cut into micro-batches or on
restarts, and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.events import EVENT_FIELDS, decode_booking_events, malformed_messages
from lodgekit.operators.occupancy import DEFAULT_HORIZON_DAYS
from lodgekit.session import use_utc
from lodgekit.sources import load_stream, load_table
from lodgekit.streaming.common import MergedTable, default_output, run_until_caught_up, write_batches

COPY_SCHEMA = (
    "booking_id bigint, user_id bigint, room_id bigint, start_date date, end_date date, "
    "total_price decimal(10,2), created_at timestamp, place struct<received_at:timestamp,delivery_tag:bigint>, "
    "first_received_at timestamp, deliveries bigint"
)
QUARANTINE_SCHEMA = "delivery_tag bigint, received_at timestamp, value string"
WINDOW_SCHEMA = "window_start timestamp, messages bigint, malformed bigint"
FIRST_SCHEMA = "booking_id bigint, first_received_at timestamp"


def merge_copies(copies: DataFrame) -> DataFrame:
    """One row per booking id: the fields of its earliest copy, its first receipt and all its deliveries.

    Takes rows of its own kind, or those of ``delivered_copies``.
    """
    return (
        copies.groupBy("booking_id")
        .agg(
            F.min_by(F.struct(*EVENT_FIELDS), "place").alias("f"),
            F.min("place").alias("place"),
            F.min("first_received_at").alias("first_received_at"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("booking_id", *[F.col(f"f.{c}").alias(c) for c in EVENT_FIELDS], "place", "first_received_at", "deliveries")
    )


def delivered_copies(decoded: DataFrame) -> DataFrame:
    """Every well-formed delivery as a copy that was delivered once."""
    return decoded.where("well_formed").select(
        "booking_id",
        *EVENT_FIELDS,
        F.struct("received_at", "delivery_tag").alias("place"),
        F.col("received_at").alias("first_received_at"),
        F.lit(1).cast("bigint").alias("deliveries"),
    )


def _copies(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, COPY_SCHEMA, merge_copies)


def _quarantine(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def _events(spark: SparkSession, base: str, max_files_per_trigger: int | None, source: DataFrame | None) -> DataFrame:
    raw = source if source is not None else load_stream(spark, base, "booking_events", max_files_per_trigger)
    return decode_booking_events(raw)


def booking_event_consumer(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Consume the queue until caught up; returns the notification log (one row per booking).

    Malformed messages are set aside with their tag and receipt time, see ``quarantined``.
    ``source`` replaces the file stream under ``base`` (for example
    ``sources.broker_booking_events`` over a broker stream).
    """
    use_utc(spark)
    out = output or default_output(spark, "booking_event_consumer", base)
    log = _copies(spark, f"{out}/notifications")
    results = {_quarantine(spark, out): malformed_messages, log: lambda df: merge_copies(delivered_copies(df))}
    run_until_caught_up(
        _events(spark, base, max_files_per_trigger, source), f"{out}/checkpoint", lambda df, b: write_batches(df, results, b)
    )
    return log.rows().drop("place")


def hourly_counts(decoded: DataFrame) -> DataFrame:
    """All and malformed messages per UTC hour of receipt."""
    return decoded.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("well_formed")).alias("malformed")
    )


def first_receipts(decoded: DataFrame) -> DataFrame:
    """When each booking id was first received."""
    return decoded.where("well_formed").groupBy("booking_id").agg(F.min("received_at").alias("first_received_at"))


def _add_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("malformed").alias("malformed"))


def _earliest(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy("booking_id").agg(F.min("first_received_at").alias("first_received_at"))


def booking_event_rate(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Messages per UTC hour of receipt: all, first deliveries, redeliveries and malformed.

    Each micro-batch adds its counts per hour and the first receipt per
    booking id. First deliveries per hour are the ids whose first receipt of
    all falls in it; redeliveries are the other well-formed messages. Late
    messages simply add to their hour.
    """
    use_utc(spark)
    out = output or default_output(spark, "booking_event_rate", base)
    hours = MergedTable(spark, f"{out}/windows", WINDOW_SCHEMA, _add_counts)
    firsts = MergedTable(spark, f"{out}/firsts", FIRST_SCHEMA, _earliest)
    results = {hours: hourly_counts, firsts: first_receipts}
    run_until_caught_up(
        _events(spark, base, max_files_per_trigger, source), f"{out}/checkpoint", lambda df, b: write_batches(df, results, b)
    )
    windows = hours.rows()
    first_counts = (
        firsts.rows()
        .groupBy(F.window("first_received_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("first_deliveries"))
    )
    return windows.join(first_counts, "window_start", "left").select(
        "window_start",
        "messages",
        F.coalesce("first_deliveries", F.lit(0)).cast("bigint").alias("first_deliveries"),
        (F.col("messages") - F.col("malformed") - F.coalesce("first_deliveries", F.lit(0))).cast("bigint").alias("redeliveries"),
        "malformed",
    )


def occupancy_stream(
    spark: SparkSession,
    base: str,
    as_of: str = "2024-07-01",
    days: int = DEFAULT_HORIZON_DAYS,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Per-hotel booked nights in ``[as_of, as_of + days)`` from the queue, kept current.

    Of each booking the first copy by receipt counts, however often it is
    delivered. Hotels with rooms but no counted stays show 0.
    """
    use_utc(spark)
    out = output or default_output(spark, f"occupancy_stream-{as_of}-{days}", base)
    copies = _copies(spark, f"{out}/counted")
    # A copy without dates fills no night, so the first one that has them counts.
    dated = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    results = {copies: lambda df: merge_copies(delivered_copies(df.where(dated)))}
    run_until_caught_up(
        _events(spark, base, max_files_per_trigger, source), f"{out}/checkpoint", lambda df, b: write_batches(df, results, b)
    )
    lo = F.to_date(F.lit(as_of))
    hi = F.date_add(lo, days)
    counted = copies.rows()
    per_room = (
        counted.where((F.col("start_date") < hi) & (F.col("end_date") > lo))
        .groupBy("room_id")
        .agg(F.sum(F.datediff(F.least("end_date", hi), F.greatest("start_date", lo))).alias("nights"))
    )
    rooms = load_table(spark, base, "rooms").select(F.col("id").alias("room_id"), "hotel_id")
    hotels = load_table(spark, base, "hotels").select(F.col("id").alias("hotel_id"))
    counts = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms")).join(hotels, "hotel_id", "left_semi")
    booked = per_room.join(rooms, "room_id", "inner").groupBy("hotel_id").agg(F.sum("nights").alias("booked"))
    return counts.join(booked, "hotel_id", "left").select(
        "hotel_id",
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("total_booked_days"),
        (F.col("rooms") * days).cast("bigint").alias("total_possible_days"),
    ).withColumn(
        "occupancy_percentage",
        F.col("total_booked_days").cast("double") * 100.0 / F.col("total_possible_days").cast("double"),
    )


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Malformed deliveries a consumer run set aside."""
    return _quarantine(spark, output).rows()


# Reference SQL (DuckDB, tables as views under their names) for tests of the consumer's final result.
# Invalid JSON is replaced by a JSON null first: DuckDB evaluates the JSON functions on every row.

NOTIFICATIONS_PER_BOOKING_SQL = r"""
WITH d AS (
  SELECT delivery_tag, received_at, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS value
  FROM booking_events
),
w AS (
  SELECT delivery_tag, received_at,
         CAST(json_extract(value, '$.id') AS BIGINT) AS booking_id,
         CAST(json_extract(value, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(value, '$.room_id') AS BIGINT) AS room_id,
         substr(json_extract_string(value, '$.start_date'), 1, 10) AS s_text,
         substr(json_extract_string(value, '$.end_date'), 1, 10) AS e_text,
         json_extract_string(value, '$.total_price') AS price_text,
         json_extract_string(value, '$.created_at') AS created_text
  FROM d
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.user_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.room_id') IN ('UBIGINT', 'BIGINT')
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY received_at, delivery_tag) AS rn,
         min(received_at) OVER (PARTITION BY booking_id) AS first_at,
         count(*) OVER (PARTITION BY booking_id) AS deliveries
  FROM w
)
SELECT booking_id, user_id, room_id,
       CAST(CASE WHEN regexp_full_match(s_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s_text, '%Y-%m-%d') END AS DATE) AS start_date,
       CAST(CASE WHEN regexp_full_match(e_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e_text, '%Y-%m-%d') END AS DATE) AS end_date,
       TRY_CAST(price_text AS DECIMAL(10,2)) AS total_price,
       TRY_CAST(created_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       first_at AT TIME ZONE 'UTC' AS first_received_at,
       deliveries
FROM r WHERE rn = 1"""

# The hourly rate's final result; first copies are ranked as in the batch replica SQL.

_FIRST_EVENTS_SQL = r"""
d AS (
  SELECT delivery_tag, received_at, json_valid(value) AS valid,
         CASE WHEN json_valid(value) THEN value ELSE 'null' END AS value
  FROM booking_events
),
w AS (
  SELECT delivery_tag, received_at, value,
         coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
           AND json_type(value, '$.user_id') IN ('UBIGINT', 'BIGINT')
           AND json_type(value, '$.room_id') IN ('UBIGINT', 'BIGINT'), false) AS well_formed
  FROM d
),
r AS (
  SELECT *, CASE WHEN well_formed THEN CAST(json_extract(value, '$.id') AS BIGINT) END AS booking_id
  FROM w
),
ranked AS (
  SELECT *, CASE WHEN well_formed THEN row_number() OVER (PARTITION BY well_formed, booking_id ORDER BY received_at, delivery_tag) END AS rn
  FROM r
)"""

DELIVERIES_PER_HOUR_SQL = (
    "WITH"
    + _FIRST_EVENTS_SQL
    + r"""
SELECT time_bucket(INTERVAL 1 HOUR, received_at AT TIME ZONE 'UTC') AS window_start,
       count(*) AS messages,
       count(*) FILTER (WHERE rn = 1) AS first_deliveries,
       count(*) FILTER (WHERE well_formed AND rn > 1) AS redeliveries,
       count(*) FILTER (WHERE NOT well_formed) AS malformed
FROM ranked GROUP BY 1"""
)
