"""The forecast beats the bookings so far, and sees nothing that came later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import data_dir
from lodgekit.operators.forecast import forecast_occupancy
from lodgekit.plans import occupancy
from lodgekit.sources import Tables


@pytest.mark.parametrize("as_of", ["2025-03-01", "2024-10-15"])
def test_forecast_is_closer_than_bookings_so_far(spark, as_of):
    base = data_dir("sf0.1")
    final = {r.hotel_id: r.total_booked_days for r in occupancy.nightly_occupancy_job(spark, base, as_of).collect()}
    got = {r.hotel_id: r for r in occupancy.occupancy_forecast_job(spark, base, as_of).collect()}
    assert got.keys() == final.keys() and len(got) >= 100
    error = sum(abs(r.expected_nights - final[h]) for h, r in got.items())
    assert error <= 0.75 * sum(abs(r.booked_nights - final[h]) for h, r in got.items())
    assert all(r.expected_low == (r.expected_nights * 100 < 20 * r.total_possible_days) for r in got.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_later_bookings_change_nothing(spark, scale):
    t = Tables(spark, data_dir(scale))
    at = dt.date(2025, 3, 1)
    early = t.bookings.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit("2025-03-01").cast("timestamp")))
    want = rows_of_spark(forecast_occupancy(t.hotels, t.rooms, early, at))
    assert rows_of_spark(forecast_occupancy(t.hotels, t.rooms, t.bookings, at)) == want
    booked = {r.hotel_id: r.total_booked_days for r in occupancy.O.occupancy_report(t.hotels, t.rooms, early, at).collect()}
    assert {h: n for h, n, *_ in want} == booked


def test_gains_by_month(spark):
    # Made-up stays of one room: booked before and after their month began, over the edge of two months, and never dated.
    day = dt.date.fromisoformat
    stays = [("2024-12-05", "2024-12-08", "2024-12-04"), ("2024-12-28", "2025-01-04", "2024-12-20"), ("2025-01-10", "2025-01-12", "2024-12-30"), ("2025-01-20", "2025-01-21", None)]
    rows = [(i, 1, 1, day(a), day(b), None, c and dt.datetime.fromisoformat(c)) for i, (a, b, c) in enumerate(stays)]
    from lodgekit.operators.forecast import _gains
    from lodgekit.sources import SCHEMAS

    rooms = spark.createDataFrame([(1, 7)], "id long, hotel_id long")
    gains = _gains(spark.createDataFrame(rows, SCHEMAS["bookings"]), rooms, F.lit("2025-01-31").cast("date"), 12, 30)
    # Months begin on 2025-01-01 and 2024-12-02.
    assert {(r.hotel_id, r.month): r.gain for r in gains.collect()} == {(7, 1): 3 + 4}


def test_no_past_and_no_bookings(spark):
    t = Tables(spark, data_dir("sf0.001"))
    got = forecast_occupancy(t.hotels, t.rooms, t.bookings.limit(0), "2025-03-01").collect()
    assert got and all(r.expected_nights == 0 and r.expected_low for r in got)
