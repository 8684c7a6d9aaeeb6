"""Queue jobs over a batch export of booking deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.operators import events as E
from lodgekit.session import use_utc, work_dir
from lodgekit.sources import Tables, append_rows, has_parts, read_parts, write_table


def publish_booking_events(spark: SparkSession, base: str, sink: str | None = None) -> DataFrame:
    """One queue message per stored booking; written to ``sink`` when given."""
    use_utc(spark)
    msgs = E.encode_booking_events(Tables(spark, base).bookings)
    if sink:
        write_table(msgs, sink)
    return msgs


def event_booking_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return E.reconcile_events(E.decode_booking_events(t.booking_events), t.bookings)


def booking_replica_merge(spark: SparkSession, base: str, replica: str | None = None) -> DataFrame:
    """Merge queue bookings into a bookings replica.

    Without ``replica`` the replica is the stored table and the merged view
    is returned. With ``replica`` (a folder of parts, see ``append_rows``)
    only the events whose ids it lacks are appended as a new part — no full
    rewrite — and the replica is returned; running it again appends nothing.
    """
    t = Tables(spark, base)
    decoded = E.decode_booking_events(t.booking_events)
    if replica is None:
        return E.merge_replica(t.bookings, decoded)
    current = read_parts(spark, replica, REPLICA_SCHEMA) if has_parts(spark, replica) else None
    if current is None:
        append_rows(E.merge_replica(t.bookings, decoded), replica)
    else:
        new = E.merge_replica(current, decoded).where("source = 'event'").join(current.select("id"), "id", "left_anti")
        work_dir(spark)
        new = new.checkpoint()
        if not new.isEmpty():
            append_rows(new, replica)
    return read_parts(spark, replica, REPLICA_SCHEMA)


REPLICA_SCHEMA = (
    "id bigint, user_id bigint, room_id bigint, start_date date, end_date date, total_price decimal(10,2), "
    "created_at timestamp, source string"
)


# Reference SQL (DuckDB, tables as views under their names) for tests of the queries above.

BOOKING_MESSAGES_SQL = r"""
SELECT id AS booking_id,
  '{"id":' || id || ',"user_id":' || user_id || ',"room_id":' || room_id
  || ',"start_date":"' || strftime(start_date, '%Y-%m-%d') || 'T00:00:00.000Z"'
  || ',"end_date":"' || strftime(end_date, '%Y-%m-%d') || 'T00:00:00.000Z"'
  || ',"total_price":"' || CAST(total_price AS VARCHAR) || '"'
  || ',"created_at":' || coalesce('"' || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"', 'null')
  || '}' AS value
FROM bookings"""

# Invalid JSON is replaced by a JSON null first: DuckDB evaluates the JSON functions on every row.

EVENTS_AGAINST_BOOKINGS_SQL = r"""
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
         TRY_CAST(json_extract_string(value, '$.total_price') AS DECIMAL(10,2)) AS total_price
  FROM d
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.user_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.room_id') IN ('UBIGINT', 'BIGINT')
),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY received_at, delivery_tag) AS rn FROM w
  ) WHERE rn = 1
)
SELECT coalesce(b.id, f.booking_id) AS booking_id,
       CASE WHEN f.booking_id IS NULL THEN 'missing_event'
            WHEN b.id IS NULL THEN 'orphan_event'
            WHEN b.user_id IS DISTINCT FROM f.user_id OR b.room_id IS DISTINCT FROM f.room_id
              OR strftime(b.start_date, '%Y-%m-%d') IS DISTINCT FROM f.s_text
              OR strftime(b.end_date, '%Y-%m-%d') IS DISTINCT FROM f.e_text
              OR b.total_price IS DISTINCT FROM f.total_price THEN 'mismatch'
            ELSE 'match' END AS status
FROM bookings b FULL OUTER JOIN f ON f.booking_id = b.id"""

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

REPLICA_AFTER_MERGE_SQL = (
    "WITH"
    + _FIRST_EVENTS_SQL
    + r""",
f AS (
  SELECT booking_id AS id,
         CAST(json_extract(value, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(value, '$.room_id') AS BIGINT) AS room_id,
         substr(json_extract_string(value, '$.start_date'), 1, 10) AS s_text,
         substr(json_extract_string(value, '$.end_date'), 1, 10) AS e_text,
         TRY_CAST(json_extract_string(value, '$.total_price') AS DECIMAL(10,2)) AS total_price,
         TRY_CAST(json_extract_string(value, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM ranked WHERE rn = 1
)
SELECT id, user_id, room_id, start_date, end_date, total_price, created_at AT TIME ZONE 'UTC' AS created_at, 'table' AS source
FROM bookings
UNION ALL
SELECT id, user_id, room_id,
       CAST(CASE WHEN regexp_full_match(s_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s_text, '%Y-%m-%d') END AS DATE),
       CAST(CASE WHEN regexp_full_match(e_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e_text, '%Y-%m-%d') END AS DATE),
       total_price, created_at AT TIME ZONE 'UTC', 'event'
FROM f WHERE id NOT IN (SELECT id FROM bookings)"""
)
