"""Catalog jobs: listings, rooms, details, change logs and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators import catalog as C
from lodgekit.operators import maintenance as M
from lodgekit.operators import users as U
from lodgekit.operators.erasure import TABLES, erase_accounts
from lodgekit.operators.similarity import similar_hotels
from lodgekit.plans.shared import Decided, Open, outcomes_of, run_job
from lodgekit.session import use_utc, work_dir
from lodgekit.sources import Tables, TablesChanged, publish, write_run

DETAILS_AS_OF = "2024-07-01 00:00:00"


def find_hotels(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    """All hotels, or those with the given ids."""
    return C.find_hotels(Tables(spark, base).hotels, ids)


def hotel_rooms(spark: SparkSession, base: str, hotel_ids: list[int] | None = None) -> DataFrame:
    """Rooms of the given hotels; without a list, rooms of every listed hotel."""
    t = Tables(spark, base)
    ids = hotel_ids if hotel_ids is not None else t.hotels.select("id")
    return C.hotel_rooms(t.rooms, ids)


def featured_hotels(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """The first ``n`` hotels by id for the home page."""
    return C.featured_hotels(Tables(spark, base).hotels, n)


def hotels_without_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Hotels that have no rooms."""
    t = Tables(spark, base)
    return C.hotels_without_rooms(t.hotels, t.rooms)


def hotel_details_refresh(
    spark: SparkSession,
    base: str,
    now: str | dt.datetime = DETAILS_AS_OF,
    previous: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Detail documents kept when younger than an hour, rebuilt otherwise; written to ``output`` when given."""
    use_utc(spark)
    t = Tables(spark, base)
    prev = spark.read.parquet(previous) if previous else None
    docs = C.refresh_hotel_details(t.hotels, t.rooms, now, prev)
    if output:
        write_run(docs, output)
    return docs


def similar_hotels_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """For each hotel the ten that share most of its guests; written to a new folder under ``output`` when given."""
    work_dir(spark)
    t = Tables(spark, base)
    found = similar_hotels(t.bookings, t.rooms)
    if output:
        write_run(found, output)
    return found


def constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Constraint violations of every catalog change request."""
    t = Tables(spark, base)
    return M.constraint_check(t.catalog_changes, t.hotels)


def authorize_changes(spark: SparkSession, base: str) -> DataFrame:
    """ok, unauthenticated or forbidden for every write request."""
    t = Tables(spark, base)
    return M.authorize_changes(t.catalog_changes, t.booking_requests, t.comment_requests, t.users)


def catalog_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Catalog changes per caller, day, entity, operation and authorization outcome."""
    use_utc(spark)
    t = Tables(spark, base)
    return M.catalog_change_audit(t.catalog_changes, t.users)


def hotel_change_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Apply the open hotel changes; with ``output`` publish hotels, rooms, bookings and outcomes together."""

    def decide(t: Tables, open_: Open) -> Decided:
        last = t.last_id("hotels")
        outcomes, hotels, rooms, bookings = M.apply_hotel_changes(open_(t.catalog_changes), t.users, t.hotels, t.rooms, t.bookings, last)
        return Decided(outcomes, {"hotels": hotels, "rooms": rooms, "bookings": bookings}, last_ids={"hotels": last})

    return run_job(spark, base, output, "hotel_change_job", decide)


def room_change_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Apply the open room changes; with ``output`` publish rooms, bookings and outcomes together."""

    def decide(t: Tables, open_: Open) -> Decided:
        last = t.last_id("rooms")
        outcomes, rooms, bookings = M.apply_room_changes(open_(t.catalog_changes), t.users, t.hotels, t.rooms, t.bookings, last)
        return Decided(outcomes, {"rooms": rooms, "bookings": bookings}, last_ids={"rooms": last})

    return run_job(spark, base, output, "room_change_job", decide)


def user_registration_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Decide the open sign-ups; with ``output`` add accepted users to the table and publish outcomes (no passwords)."""

    def decide(t: Tables, open_: Open) -> Decided:
        last = t.last_id("users")
        outcomes, new_users = M.register_users(open_(t.registrations), t.users, last)
        return Decided(outcomes, added={"users": new_users}, last_ids={"users": last})

    return run_job(spark, base, output, "user_registration_job", decide)


def load_core_tables(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Check the core tables; with ``output`` publish clean tables and write a quarantine with rule names."""
    t = Tables(spark, base, output)
    checked = M.load_core_tables(t.users, t.hotels, t.rooms, t.bookings)
    if output:
        work_dir(spark)
        checked = {k: v.checkpoint() for k, v in checked.items()}
        clean = {k: v.where(F.size("violations") == 0).drop("violations") for k, v in checked.items()}
        for k, v in checked.items():
            write_run(
                v.where(F.size("violations") > 0).select(F.to_json(F.struct(*[c for c in v.columns if c != "violations"])).alias("row"), "violations"),
                f"{output}/quarantine/table_name={k}",
            )
        publish(spark, output, t.published, clean, {}, t.read)
    return M.load_summary(checked)


def delete_users(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Delete the accounts named in ``account_deletions`` and their bookings; with ``output`` publish both tables together.

    Returns each deleted account, of all runs, with the number of bookings removed.
    """
    t = Tables(spark, base, output)
    outcomes, users, bookings = M.delete_users(t.users, t.bookings, t.account_deletions.select("user_id"))
    if not output:
        return outcomes
    work_dir(spark)
    outcomes = outcomes.checkpoint()
    if not outcomes.isEmpty():
        last = {name: t.last_id(name) for name in ("users", "bookings")}
        publish(spark, output, t.published, {"users": users, "bookings": bookings}, {"outcomes/delete_users": outcomes}, t.read, last)
    earlier = outcomes_of(Tables(spark, base, output), "delete_users")
    return outcomes if earlier is None else earlier


def account_erasure_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Erase the accounts named in ``account_deletions`` from all tables, logs and queue messages included.

    Returns the number of erased rows per account and table. With ``output`` the tables without them are
    published there in one step, and counts are of all runs. The logs are tables of that folder from then on, so
    later requests are added there. ``base`` and the folders of earlier versions stay as they
    are: remove them once nobody reads them any more.
    """
    use_utc(spark)
    work_dir(spark)
    asked = Tables(spark, base).account_deletions.select("user_id").distinct()
    while True:
        t = Tables(spark, base, output)
        # An account that another job has deleted from the shared tables may still be in the logs.
        known = Tables(spark, base).users.unionByName(t.users) if output else t.users
        accounts = known.select(F.col("id").alias("user_id"), "email").distinct().join(asked, "user_id", "left_semi").checkpoint()
        counts, left = erase_accounts({name: getattr(t, name) for name in TABLES}, accounts)
        if not output:
            return counts
        counts = counts.checkpoint()
        if not counts.isEmpty():
            changed = {r.table_name for r in counts.select("table_name").distinct().collect()}
            last = {name: t.last_id(name) for name in ("users", "bookings")}
            try:
                publish(spark, output, t.published, {n: df for n, df in left.items() if n in changed}, {"outcomes/account_erasure_job": counts}, t.read, last)
            except TablesChanged:
                continue
        every = outcomes_of(Tables(spark, base, output), "account_erasure_job")
        return counts if every is None else every.groupBy("user_id", "table_name").agg(F.sum("row_count").alias("row_count"))


def users_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Resolve the emails of all login attempts to user id and role."""
    t = Tables(spark, base)
    return U.users_by_email(t.users, t.login_attempts.select("email"))


def hotel_markers(spark: SparkSession, base: str) -> DataFrame:
    """Map markers of the hotels found in the table ``geocodes``."""
    t = Tables(spark, base)
    return C.hotel_markers(t.hotels, t.geocodes)


# Reference SQL (DuckDB, tables as views under their names) for tests of the queries above.

EXACT_LOGIN_MATCHES_SQL = """
SELECT DISTINCT a.email, u.id AS user_id, u.role FROM login_attempts a JOIN users u ON u.email = a.email"""

BOOKINGS_OF_DELETED_ACCOUNTS_SQL = """
SELECT u.id AS user_id, CAST(count(b.id) AS BIGINT) AS bookings_removed
FROM users u LEFT JOIN bookings b ON b.user_id = u.id
WHERE u.id IN (SELECT user_id FROM account_deletions) GROUP BY u.id"""

ALL_HOTELS_SQL = "SELECT id, name, location, description, created_at AT TIME ZONE 'UTC' AS created_at FROM hotels"

ROOMS_OF_LISTED_HOTELS_SQL = """
SELECT id, hotel_id, room_number, type, price_per_night, capacity, created_at AT TIME ZONE 'UTC' AS created_at FROM rooms
WHERE hotel_id IN (SELECT id FROM hotels)"""

FIRST_SIX_HOTELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, name, location, description
FROM hotels ORDER BY id LIMIT 6"""

HOTEL_POSITIONS_SQL = """
SELECT h.id AS hotel_id, h.name AS title, g.lat, g.lng
FROM hotels h JOIN geocodes g ON g.address = coalesce(nullif(h.location, ''), h.name)
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY g.rank, g.geocode_id) = 1"""

HOTELS_WITHOUT_ROOMS_SQL = """
SELECT h.id AS hotel_id, h.name, h.location, h.created_at AT TIME ZONE 'UTC' AS created_at FROM hotels h
WHERE NOT EXISTS (SELECT 1 FROM rooms r WHERE r.hotel_id = h.id)"""

CATALOG_CHANGE_VIOLATIONS_SQL = r"""
WITH c AS (
  SELECT c.*, h.id IS NOT NULL AS hotel_known,
         c.entity = 'hotel' AND c.op IN ('insert', 'update') AS hw,
         c.entity = 'room' AND c.op IN ('insert', 'update') AS rw
  FROM catalog_changes c LEFT JOIN hotels h ON h.id = c.hotel_id
)
SELECT request_id, list_sort(list_filter([
  CASE WHEN hw AND name IS NULL THEN 'name:not_null' END,
  CASE WHEN hw AND location IS NULL THEN 'location:not_null' END,
  CASE WHEN hw AND length(name) > 255 THEN 'name:length' END,
  CASE WHEN rw AND room_number IS NULL THEN 'room_number:not_null' END,
  CASE WHEN rw AND type IS NULL THEN 'type:not_null' END,
  CASE WHEN rw AND price_per_night IS NULL THEN 'price_per_night:not_null' END,
  CASE WHEN rw AND capacity IS NULL THEN 'capacity:not_null' END,
  CASE WHEN rw AND length(room_number) > 50 THEN 'room_number:length' END,
  CASE WHEN rw AND length(type) > 100 THEN 'type:length' END,
  CASE WHEN rw AND price_per_night IS NOT NULL AND NOT (regexp_full_match(price_per_night, '-?[0-9]+(\.[0-9]{1,2})?')
       AND TRY_CAST(price_per_night AS DECIMAL(10,2)) IS NOT NULL) THEN 'price_per_night:type' END,
  CASE WHEN rw AND capacity IS NOT NULL AND NOT (regexp_full_match(capacity, '-?[0-9]+')
       AND TRY_CAST(capacity AS INTEGER) IS NOT NULL) THEN 'capacity:type' END,
  CASE WHEN entity = 'room' AND op = 'insert' AND hotel_id IS NULL THEN 'hotel_id:not_null' END,
  CASE WHEN entity = 'room' AND op = 'insert' AND hotel_id IS NOT NULL AND NOT hotel_known THEN 'hotel_id:foreign_key' END,
  CASE WHEN entity = 'hotel' AND op IN ('update', 'delete') AND hotel_id IS NULL THEN 'hotel_id:not_null' END,
  CASE WHEN entity = 'room' AND op IN ('update', 'delete') AND room_id IS NULL THEN 'room_id:not_null' END
], lambda x: x IS NOT NULL)) AS violations
FROM c"""

WRITE_REQUEST_AUTHORIZATION_SQL = """
SELECT 'catalog' AS source, c.request_id,
       CASE WHEN c.user_id IS NULL OR u.id IS NULL THEN 'unauthenticated'
            WHEN u.role IS DISTINCT FROM 'admin' THEN 'forbidden' ELSE 'ok' END AS status
FROM catalog_changes c LEFT JOIN users u ON u.id = c.user_id
UNION ALL
SELECT DISTINCT 'booking', request_id, CASE WHEN user_id IS NULL THEN 'unauthenticated' ELSE 'ok' END FROM booking_requests
UNION ALL
SELECT 'comment', request_id, CASE WHEN user_id IS NULL THEN 'unauthenticated' ELSE 'ok' END FROM comment_requests"""

CATALOG_CHANGES_PER_CALLER_AND_DAY_SQL = """
SELECT c.user_id, CAST(c.ts AT TIME ZONE 'UTC' AS DATE) AS change_day, c.entity, c.op,
       CASE WHEN c.user_id IS NULL OR u.id IS NULL THEN 'unauthenticated'
            WHEN u.role IS DISTINCT FROM 'admin' THEN 'forbidden' ELSE 'ok' END AS auth_status,
       count(*) AS changes
FROM catalog_changes c LEFT JOIN users u ON u.id = c.user_id
GROUP BY ALL"""


def hotel_details(spark: SparkSession, base: str) -> DataFrame:
    """Every hotel's page document with its rooms by id. The page's reviews are rows of ``comments_feed_job``."""
    t = Tables(spark, base)
    return C.hotel_details(t.hotels, t.rooms)


SIGN_UP_OUTCOMES_SQL = r"""
WITH r AS (
  SELECT *, coalesce(role, 'user') AS role_or_user,
         CASE WHEN coalesce(name, '') = '' OR coalesce(email, '') = '' OR coalesce(password, '') = '' THEN 'missing_fields'
              WHEN coalesce(role, 'user') NOT IN ('user', 'admin') THEN 'invalid_role' END AS pre
  FROM registrations
),
v AS (
  SELECT request_id, row_number() OVER (PARTITION BY email ORDER BY ts, request_id) AS rn
  FROM r WHERE pre IS NULL
),
s AS (
  SELECT r.*, CASE WHEN r.pre IS NOT NULL THEN r.pre
                   WHEN r.email IN (SELECT email FROM users) OR v.rn > 1 THEN 'email_taken'
                   ELSE 'accepted' END AS status
  FROM r LEFT JOIN v USING (request_id)
)
SELECT request_id, status,
       CASE WHEN status = 'accepted' THEN (SELECT coalesce(max(id), 0) FROM users) + request_id END AS user_id,
       name, email, role_or_user AS role
FROM s"""

QUARANTINE_COUNTS_SQL = r"""
WITH u AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_id, count(*) OVER (PARTITION BY email) AS n_email FROM users
),
h AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_id FROM hotels),
r AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_id FROM rooms),
b AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_id FROM bookings)
SELECT 'users' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE name IS NULL OR email IS NULL OR password IS NULL OR role IS NULL
         OR length(name) > 255 OR length(email) > 255 OR length(password) > 255 OR length(role) > 50
         OR role NOT IN ('admin', 'user') OR n_id > 1 OR (email IS NOT NULL AND n_email > 1)) AS rows_quarantined
FROM u
UNION ALL
SELECT 'hotels', count(*),
       count(*) FILTER (WHERE name IS NULL OR location IS NULL OR length(name) > 255 OR n_id > 1)
FROM h
UNION ALL
SELECT 'rooms', count(*),
       count(*) FILTER (WHERE hotel_id IS NULL OR room_number IS NULL OR type IS NULL OR price_per_night IS NULL
         OR capacity IS NULL OR length(room_number) > 50 OR length(type) > 100 OR n_id > 1
         OR (hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT id FROM hotels WHERE id IS NOT NULL)))
FROM r
UNION ALL
SELECT 'bookings', count(*),
       count(*) FILTER (WHERE user_id IS NULL OR room_id IS NULL OR start_date IS NULL OR end_date IS NULL
         OR total_price IS NULL OR start_date >= end_date OR n_id > 1
         OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
         OR (room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)))
FROM b"""
