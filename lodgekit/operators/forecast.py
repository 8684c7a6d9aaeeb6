"""Expected occupancy: what is booked so far, and what past months still gained after the same point.

The time before the report date is cut into months as long as the horizon. For each, the
nights that were booked when it began are compared with those it had in the end: the gain. A
hotel's expected gain lies between its own average and its share of the gain of all hotels,
which says more about small hotels. Where between them is chosen by a back-test that predicts each
past month from the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import utc_midnight
from lodgekit.operators.occupancy import DEFAULT_HORIZON_DAYS, is_low, occupancy_report
from lodgekit.session import work_dir

#: Past months to learn from, at most.
MONTHS = 12
#: Choices that the back-test has: the weight of the hotel's own average, and a factor, since the usual gain is below the average one.
OWN, FACTOR = (0.0, 0.25, 0.5, 0.75, 1.0), (0.7, 0.8, 0.9, 1.0)


def _gains(bookings: DataFrame, rooms: DataFrame, as_of: Column, months: int, days: int) -> DataFrame:
    """Nights that each hotel gained in each past month (0 is the last) after it had begun; months without a gain have no row."""
    month_of = lambda day: F.floor((F.unix_date(as_of) - 1 - F.unix_date(day)) / days)
    first, last = month_of(F.date_sub("end_date", 1)), month_of(F.col("start_date"))
    touched = bookings.where((F.col("start_date") < as_of) & F.col("created_at").isNotNull()).withColumn("month", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    begins = F.date_sub(as_of, ((F.col("month") + 1) * days).cast("int"))
    late = touched.where((F.col("month") < months) & (F.col("created_at") >= utc_midnight(begins)))
    nights = F.datediff(F.least("end_date", F.date_add(begins, days)), F.greatest("start_date", begins))
    hotel_of = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return late.groupBy("room_id", "month").agg(F.sum(nights).alias("gain")).join(hotel_of, "room_id").groupBy("hotel_id", "month").agg(F.sum("gain").alias("gain"))


def forecast_occupancy(hotels: DataFrame, rooms: DataFrame, bookings: DataFrame, as_of: str | dt.date, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per hotel with rooms ``booked_nights`` and ``expected_nights`` in ``[as_of, as_of + days)``, and whether those are under 20%.

    Only bookings made before ``as_of`` (or at an unknown time) are used. Without a past month to learn from, nothing more is expected.
    """
    work_dir(hotels.sparkSession)
    date = F.to_date(F.lit(str(as_of)))
    known = bookings.where(F.col("created_at").isNull() | (F.col("created_at") < utc_midnight(date)))
    report = occupancy_report(hotels, rooms, known, as_of, days).select("hotel_id", F.col("total_booked_days").alias("booked_nights"), "total_possible_days").checkpoint()
    past = known.agg(F.datediff(date, F.min("start_date"))).first()[0] or 0
    months = min(MONTHS, max(0, past) // days)
    expected = F.lit(0.0)
    if months:
        gains = _gains(known, rooms, date, months, days).join(report.select("hotel_id"), "hotel_id", "left_semi").checkpoint()
        sums = gains.groupBy("hotel_id").agg(F.sum("gain").alias("gained"))
        report = report.join(sums, "hotel_id", "left").withColumn("gained", F.coalesce("gained", F.lit(0))).checkpoint()
        gained, possible = report.agg(F.sum("gained"), F.sum("total_possible_days")).first()
        share = F.col("total_possible_days") * F.lit((gained or 0) / months / (possible or 1))
        blend = lambda own, w, factor: factor * (w * own + (1 - w) * share)
        choices = [(w, factor) for w in OWN for factor in FACTOR]
        best = (0.0, 1.0)
        if months > 1:
            # Every month of every hotel, predicted from the hotel's other months.
            every = report.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).join(gains, ["hotel_id", "month"], "left")
            gain = F.coalesce("gain", F.lit(0))
            others = (F.col("gained") - gain) / (months - 1)
            errors = every.agg(*(F.sum(F.abs(blend(others, *c) - gain)).alias(str(n)) for n, c in enumerate(choices))).first()
            best = min(zip(errors, choices), key=lambda e: e[0] or 0)[1]
        expected = blend(F.col("gained") / months, *best)
    nights = F.greatest(F.lit(0.0), F.col("booked_nights") + expected)
    return report.select("hotel_id", "booked_nights", "total_possible_days", nights.alias("expected_nights")).withColumn(
        "expected_low", is_low(F.col("expected_nights"), F.col("total_possible_days"))
    )
