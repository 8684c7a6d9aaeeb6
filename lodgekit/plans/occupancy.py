"""Occupancy jobs: the nightly report with alerts, its backfill and per-night counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgekit.operators import occupancy as O
from lodgekit.operators.forecast import forecast_occupancy
from lodgekit.session import use_utc
from lodgekit.sources import Tables, new_run, write_run, write_table

REPORT_DATE = "2024-07-01"
FORECAST_DATE = "2025-03-01"
BACKFILL_FIRST = "2024-06-01"
BACKFILL_LAST = "2024-07-31"


def nightly_occupancy_job(spark: SparkSession, base: str, as_of: str | dt.date = REPORT_DATE, output: str | None = None) -> DataFrame:
    """Occupancy for ``[as_of, as_of + 30)`` per hotel with rooms, flagged under 20%.

    With ``output`` writes the report to ``output/report/as_of=DATE/run=RUN``
    and the alerts to ``output/alerts/as_of=DATE/run=RUN``, so that a date can be
    reported again, as after a restart. Scheduling (midnight UTC and at
    start-up) belongs to the caller: ``run_nightly`` runs it for today.
    """
    use_utc(spark)
    t = Tables(spark, base)
    report = O.with_alerts(O.occupancy_report(t.hotels, t.rooms, t.bookings, as_of))
    if output:
        run = new_run()
        write_table(report.drop("alert_message"), f"{output}/report/as_of={as_of}/run={run}")
        write_table(report.where("low_occupancy").select("hotel_id", "name", "alert_message"), f"{output}/alerts/as_of={as_of}/run={run}")
    return report


def run_nightly(spark: SparkSession, base: str, output: str) -> DataFrame:
    """The start-up and midnight run: the report for today's UTC date."""
    return nightly_occupancy_job(spark, base, dt.datetime.now(dt.timezone.utc).date(), output)


def occupancy_backfill(
    spark: SparkSession, base: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST, output: str | None = None
) -> DataFrame:
    """The nightly report recomputed for every date in ``[first, last]``; one partition per date when written."""
    use_utc(spark)
    t = Tables(spark, base)
    out = O.occupancy_backfill(t.hotels, t.rooms, t.bookings, first, last)
    if output:
        write_table(out, output, partition_by=["as_of"])
    return out


def occupancy_forecast_job(spark: SparkSession, base: str, as_of: str | dt.date = FORECAST_DATE, output: str | None = None) -> DataFrame:
    """Expected occupancy of each hotel with rooms for the 30 days from ``as_of``; written to ``output/forecast/as_of=DATE/run=RUN`` when given."""
    use_utc(spark)
    t = Tables(spark, base)
    forecast = forecast_occupancy(t.hotels, t.rooms, t.bookings, as_of)
    if output:
        write_run(forecast, f"{output}/forecast/as_of={as_of}")
    return forecast


def nightly_room_occupancy(spark: SparkSession, base: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Stays in the house against rooms, per hotel and night."""
    t = Tables(spark, base)
    return O.nightly_room_occupancy(t.hotels, t.rooms, t.bookings, first, last)


# Reference SQL (DuckDB, tables as views under their names) for tests of the queries above.

STAYS_PER_HOTEL_AND_NIGHT_SQL = r"""
WITH d AS (SELECT CAST(x AS DATE) AS night FROM generate_series(DATE '2024-06-01', DATE '2024-07-31', INTERVAL 1 DAY) t(x)),
rc AS (SELECT hotel_id, count(*) AS total_rooms FROM rooms GROUP BY hotel_id),
bs AS (
  SELECT d.night, r.hotel_id, count(*) AS booked
  FROM d JOIN bookings b ON b.start_date <= d.night AND d.night < b.end_date JOIN rooms r ON r.id = b.room_id
  GROUP BY ALL
)
SELECT rc.hotel_id, d.night, CAST(rc.total_rooms AS BIGINT) AS total_rooms, CAST(coalesce(bs.booked, 0) AS BIGINT) AS booked_stays,
       CAST(coalesce(bs.booked, 0) AS DOUBLE) / rc.total_rooms AS occupancy
FROM d CROSS JOIN rc LEFT JOIN bs ON bs.night = d.night AND bs.hotel_id = rc.hotel_id"""


def low_occupancy_alerts(spark: SparkSession, base: str, as_of: str | dt.date = REPORT_DATE) -> DataFrame:
    """The alert log of a nightly run: hotels strictly under 20% for the 30 days from ``as_of``."""
    use_utc(spark)
    t = Tables(spark, base)
    return O.low_occupancy_alerts(O.occupancy_report(t.hotels, t.rooms, t.bookings, as_of)).select(
        "hotel_id", "name", "total_booked_days", "total_possible_days", "occupancy_percentage", "alert_message"
    )
