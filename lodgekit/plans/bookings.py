"""Booking jobs: validation, quotes, conflicts, admission and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators import bookings as B
from lodgekit.operators import events as E
from lodgekit.operators.admission_cost import first_come_cost
from lodgekit.operators.alternatives import conflict_alternatives
from lodgekit.operators.attribution import attribute_bookings
from lodgekit.operators.catalog import hotel_markers
from lodgekit.operators.nearby import nearby_offers
from lodgekit.operators.repair import double_booking_moves, with_new_rooms
from lodgekit.plans.shared import Decided, Open, run_job
from lodgekit.session import stored, use_utc, work_dir
from lodgekit.sources import Tables, TablesChanged, publish


def validate_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Input checks of every distinct booking request."""
    return B.validate_bookings(Tables(spark, base).booking_requests)


def booking_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stored bookings each request collides with."""
    t = Tables(spark, base)
    return B.booking_conflicts(t.booking_requests, t.bookings)


def quote_bookings(spark: SparkSession, base: str) -> DataFrame:
    """List price × nights for each well-formed request."""
    t = Tables(spark, base)
    return B.quote_bookings(t.booking_requests, t.rooms)


def booking_request_quotes_with_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Per request the stored bookings in the way, the quote and the message that the booking form shows."""
    t = Tables(spark, base)
    return B.booking_form_answers(t.booking_requests, t.rooms, t.bookings)


def admission_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Full admission outcomes (with request fields) of every distinct request."""
    use_utc(spark)
    t = Tables(spark, base)
    return B.admit_bookings(t.booking_requests, t.users, t.rooms, t.bookings)


def booking_admission_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Admit the open booking requests in arrival order.

    With ``output``, the accepted stays are added to the table ``bookings`` and a
    queue message for each to ``events``, in one step with the outcomes.
    """

    def decide(t: Tables, open_: Open) -> Decided:
        last = t.last_id("bookings")
        outcomes = B.admit_bookings(open_(t.booking_requests), t.users, t.rooms, t.bookings, last)
        if output:
            outcomes = stored(outcomes)
        accepted = B.accepted_bookings(outcomes)
        short = outcomes.select("request_id", "status", "total_price", "booking_id")
        return Decided(short, added={"bookings": accepted, "events": E.encode_booking_events(accepted)}, last_ids={"bookings": last})

    return run_job(spark, base, output, "booking_admission_job", decide)


def admission_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Admission outcomes per hotel, UTC request day and status."""
    return B.admission_outcome_summary(admission_outcomes(spark, base), Tables(spark, base).rooms)


def room_contention(spark: SparkSession, base: str) -> DataFrame:
    """Competing requests and conflict losses per requested room."""
    return B.room_contention(admission_outcomes(spark, base), Tables(spark, base).rooms)


def request_contention_runs(spark: SparkSession, base: str) -> DataFrame:
    """Independent runs of overlapping requests per room."""
    return B.request_contention_runs(Tables(spark, base).booking_requests)


def booking_search_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Links every accepted booking to the guest's last search that could have led to it."""
    outcomes, t = admission_outcomes(spark, base), Tables(spark, base)
    # Only eligible requests are accepted. Naming both leaves the others out before admission joins what blocks a request.
    return attribute_bookings(outcomes.where("eligible AND status = 'accepted'"), t.search_log, t.rooms, t.hotels)


def outcomes_and_stays(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, Tables]:
    """Requests accepted or lost to a conflict, all stays once the accepted are stored, and the tables.

    The outcomes are written to the work folder, so only the columns and rows that offers need are kept.
    """
    stay, t = ["room_id", "start_date", "end_date"], Tables(spark, base)
    outcomes = stored(admission_outcomes(spark, base).where("status IN ('accepted', 'conflict')").select("request_id", *stay, "status"))
    return outcomes, t.bookings.select(stay).unionByName(outcomes.where("status = 'accepted'").select(stay)), t


def conflict_alternatives_job(spark: SparkSession, base: str) -> DataFrame:
    """Offers every request lost to a conflict the cheapest free room of the same hotel for its dates."""
    work_dir(spark)
    outcomes, stays, t = outcomes_and_stays(spark, base)
    return conflict_alternatives(outcomes, t.rooms, stays)


def nearby_offers_job(spark: SparkSession, base: str) -> DataFrame:
    """Offers guests whose hotel is full for their dates a room in the nearest hotel on the map that has one."""
    work_dir(spark)
    outcomes, stays, t = outcomes_and_stays(spark, base)
    full = conflict_alternatives(outcomes, t.rooms, stays).where("alternative_room_id IS NULL").select("request_id")
    asked = outcomes.select("request_id", "room_id", "start_date", "end_date").join(full, "request_id")
    lost = asked.join(t.rooms.select(F.col("id").alias("room_id"), "hotel_id", "capacity"), "room_id").drop("room_id")
    return nearby_offers(lost, t.rooms, stays, hotel_markers(t.hotels, t.geocodes))


def first_come_cost_job(spark: SparkSession, base: str) -> DataFrame:
    """Nights and revenue that each room loses because requests are admitted in order of arrival."""
    work_dir(spark)
    return first_come_cost(admission_outcomes(spark, base).checkpoint(), Tables(spark, base).rooms)


def double_booking_repair_job(spark: SparkSession, base: str, as_of: str = "2024-01-01", output: str | None = None) -> DataFrame:
    """Moves double-booked stays from ``as_of`` on to free rooms of their hotels; returns the stays that had to move.

    With ``output`` the table ``bookings`` is published with the new rooms. A later run
    tries the stays again for which there was no room.
    """
    use_utc(spark)
    work_dir(spark)
    while True:
        t = Tables(spark, base, output)
        bookings = t.bookings
        moves = double_booking_moves(bookings, t.rooms, as_of)
        if not output:
            return moves
        moves = moves.checkpoint()
        if moves.where("new_room_id IS NOT NULL").isEmpty():
            return moves
        try:
            publish(spark, output, t.published, {"bookings": with_new_rooms(bookings, moves)}, {"outcomes/double_booking_repair_job": moves}, t.read)
            return moves
        except TablesChanged:
            continue


def booking_history_job(spark: SparkSession, base: str, user_ids: list[int] | None = None) -> DataFrame:
    """Every user's bookings, latest check-in first."""
    t = Tables(spark, base)
    return B.booking_history(t.bookings, t.rooms, t.hotels, user_ids)


# Reference SQL (DuckDB, tables as views under their names) for tests of the queries above.

_TYPED_REQUESTS_SQL = r"""
r0 AS (SELECT DISTINCT request_id, ts, user_id, room_id, start_date, end_date FROM booking_requests),
r AS (
  SELECT *,
    CAST(CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d') END AS DATE) AS sd,
    CAST(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS DATE) AS ed
  FROM r0
)"""

BOOKING_REQUEST_INPUT_STATUS_SQL = (
    "WITH"
    + _TYPED_REQUESTS_SQL
    + """
SELECT request_id,
  CASE WHEN room_id IS NULL OR room_id = 0 OR coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'missing_fields'
       WHEN sd IS NULL OR ed IS NULL OR sd >= ed THEN 'invalid_dates' ELSE 'ok' END AS status
FROM r"""
)

STORED_BOOKINGS_HIT_BY_REQUESTS_SQL = (
    "WITH"
    + _TYPED_REQUESTS_SQL
    + """
SELECT r.request_id, b.id AS booking_id, r.room_id
FROM r JOIN bookings b ON b.room_id = r.room_id
 AND b.start_date < greatest(r.sd, r.ed, least(r.sd, r.ed) + 1) AND least(r.sd, r.ed) < b.end_date
WHERE r.sd IS NOT NULL AND r.ed IS NOT NULL"""
)

LIST_PRICE_QUOTES_SQL = (
    "WITH"
    + _TYPED_REQUESTS_SQL
    + """,
q AS (
  SELECT r.request_id, r.room_id, CAST(r.ed - r.sd AS INTEGER) AS nights, rm.price_per_night,
         CAST(rm.price_per_night AS DECIMAL(21,2)) * (r.ed - r.sd) AS total
  FROM r LEFT JOIN rooms rm ON rm.id = r.room_id
  WHERE r.room_id IS NOT NULL AND r.room_id <> 0 AND r.sd IS NOT NULL AND r.ed IS NOT NULL AND r.sd < r.ed
)
SELECT request_id, room_id, nights,
       CASE WHEN price_per_night IS NULL THEN 'room_not_found' WHEN abs(total) > 99999999.99 THEN 'too_large' ELSE 'quoted' END AS status,
       CASE WHEN price_per_night IS NOT NULL AND abs(total) <= 99999999.99 THEN CAST(total AS DECIMAL(10,2)) END AS total_price
FROM q"""
)

BOOKINGS_LATEST_CHECK_IN_FIRST_SQL = """
SELECT b.id AS booking_id, b.user_id, b.room_id, b.start_date, b.end_date, b.total_price,
       b.created_at AT TIME ZONE 'UTC' AS created_at,
       h.name AS hotel_name, r.type AS room_type,
       CAST(row_number() OVER (PARTITION BY b.user_id ORDER BY b.start_date DESC, b.id DESC) AS INTEGER) AS position
FROM bookings b JOIN rooms r ON r.id = b.room_id JOIN hotels h ON h.id = r.hotel_id"""

REQUEST_RUNS_PER_ROOM_SQL = r"""
WITH r0 AS (SELECT DISTINCT request_id, room_id, start_date, end_date FROM booking_requests),
r AS (
  SELECT request_id, room_id,
    CAST(CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d') END AS DATE) AS sd,
    CAST(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS DATE) AS ed
  FROM r0 WHERE room_id IS NOT NULL AND room_id <> 0
),
s AS (
  SELECT *, max(ed) OVER (PARTITION BY room_id ORDER BY sd, ed, request_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r WHERE sd IS NOT NULL AND ed IS NOT NULL AND sd < ed
),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR sd >= reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY room_id ORDER BY sd, ed, request_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM s
)
SELECT request_id, room_id, min(request_id) OVER w AS run_id, count(*) OVER w AS run_size
FROM g WINDOW w AS (PARTITION BY room_id, grp)"""
