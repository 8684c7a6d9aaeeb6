"""Occupancy reports: booked room-nights against room capacity per hotel.

The nightly report clips each stored stay to the horizon ``[as_of, as_of +
days)``, sums the nights per room *before* joining rooms (the aggregate
before the join keeps the shuffle at one row per room), and compares with
``rooms × days``. Overlapping stays are summed, not merged.

The backfill answers that report for every date in a range without
repeating the work per date. For one stay ``[s, e)`` the clipped nights as a
function of the report date ``a`` is piecewise linear with four slope
changes (at ``s − days``, ``min(s, e − days)``, ``max(s, e − days)`` and
``e``). Each stay emits those few change points; they are summed per hotel
and date, and two running sums over the dates rebuild the exact totals.
The work grows with the stays and with hotels × dates, not with their
product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.functions import utc_date

DEFAULT_HORIZON_DAYS = 30
LOW_OCCUPANCY_PERCENT = 20


def _as_date(d: str | dt.date) -> Column:
    return F.to_date(F.lit(str(d)))


def room_counts(rooms: DataFrame) -> DataFrame:
    """total_rooms per hotel that has at least one room."""
    return rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("total_rooms"))


def booked_nights(bookings: DataFrame, rooms: DataFrame, as_of: str | dt.date, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Nights per hotel inside ``[as_of, as_of + days)``, each stay clipped to the horizon."""
    lo = _as_date(as_of)
    hi = F.date_add(lo, days)
    per_room = (
        bookings.where((F.col("start_date") < hi) & (F.col("end_date") > lo))
        .groupBy("room_id")
        .agg(F.sum(F.datediff(F.least("end_date", hi), F.greatest("start_date", lo))).alias("nights"))
    )
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return per_room.join(r, "room_id", "inner").groupBy("hotel_id").agg(F.sum("nights").alias("total_booked_days"))


def occupancy_report(
    hotels: DataFrame, rooms: DataFrame, bookings: DataFrame, as_of: str | dt.date, days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """hotel_id, name, total_booked_days, total_possible_days, occupancy_percentage for hotels with rooms."""
    counts = room_counts(rooms)
    booked = booked_nights(bookings, rooms, as_of, days)
    h = hotels.select(F.col("id").alias("hotel_id"), "name")
    possible = (F.col("total_rooms") * F.lit(days)).cast("bigint")
    return (
        h.join(counts, "hotel_id", "inner")
        .join(booked, "hotel_id", "left")
        .select(
            "hotel_id",
            "name",
            F.coalesce(F.col("total_booked_days"), F.lit(0)).cast("bigint").alias("total_booked_days"),
            possible.alias("total_possible_days"),
        )
        .withColumn(
            "occupancy_percentage",
            F.col("total_booked_days").cast("double") * F.lit(100.0) / F.col("total_possible_days").cast("double"),
        )
    )


def is_low(booked: Column, possible: Column, threshold: int = LOW_OCCUPANCY_PERCENT) -> Column:
    """Strictly under ``threshold`` percent, compared on integers so exactly 20% raises nothing."""
    return booked * F.lit(100) < F.lit(threshold) * possible


def _half_away_2dp(x: Column) -> Column:
    """Two-decimal text of a non-negative double, rounded half away from zero on its exact value."""
    from lodgekit.functions import to_fixed2

    return to_fixed2(x).cast("string")


def with_alerts(report: DataFrame, threshold: int = LOW_OCCUPANCY_PERCENT, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Adds low_occupancy and the alert text (NULL unless low)."""
    low = is_low(F.col("total_booked_days"), F.col("total_possible_days"), threshold)
    message = F.format_string(
        f'Hotel "%s" (ID: %d) has an occupancy rate of %s%% for the next {days} days.',
        F.col("name"),
        F.col("hotel_id"),
        _half_away_2dp(F.col("occupancy_percentage")),
    )
    return report.withColumn("low_occupancy", low).withColumn("alert_message", F.when(low, message))


def low_occupancy_alerts(report: DataFrame, threshold: int = LOW_OCCUPANCY_PERCENT) -> DataFrame:
    """Only the hotels under the threshold, with their alert text."""
    return with_alerts(report, threshold).where("low_occupancy")


def _grid(hotel_ids: DataFrame, first: Column, last: Column) -> DataFrame:
    return hotel_ids.select("hotel_id", F.explode(F.sequence(F.unix_date(first), F.unix_date(last))).alias("p"))


def occupancy_backfill(
    hotels: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    days: int = DEFAULT_HORIZON_DAYS,
    threshold: int = LOW_OCCUPANCY_PERCENT,
) -> DataFrame:
    """The nightly report for every ``as_of`` in ``[first, last]``, counting stays created before that midnight.

    A NULL ``created_at`` counts as created before every date. Rooms and
    stays are today's: deleted rows cannot come back.
    """
    f = F.unix_date(_as_date(first))
    l_ = F.unix_date(_as_date(last))
    s = F.unix_date("start_date")
    e = F.unix_date("end_date")
    # First report date that may count the stay: the day after its UTC creation day.
    c = F.unix_date(utc_date(F.col("created_at"))) + 1
    knots = F.array(
        F.struct((s - days).alias("q"), F.lit(1).alias("w")),
        F.struct(F.least(s, e - days).alias("q"), F.lit(-1).alias("w")),
        F.struct(F.greatest(s, e - days).alias("q"), F.lit(-1).alias("w")),
        F.struct(e.alias("q"), F.lit(1).alias("w")),
    )
    stays = bookings.where(F.col("start_date") < F.col("end_date")).select(
        "room_id", s.alias("s"), e.alias("e"), c.alias("c"), knots.alias("knots")
    )
    # Knots after the creation cut-off act as usual; at the cut-off the stay
    # enters with its value and slope at that date.
    value_at_c = F.greatest(F.lit(0), F.least(F.col("e"), F.col("c") + days) - F.greatest(F.col("s"), F.col("c")))
    slope_at_c = F.aggregate(
        F.filter("knots", lambda k: k["q"] <= F.col("c")), F.lit(0), lambda acc, k: acc + k["w"]
    )
    events = F.when(
        F.col("c").isNull(),
        F.transform("knots", lambda k: F.struct(k["q"].alias("p"), F.lit(0).alias("dv"), k["w"].alias("ds"))),
    ).otherwise(
        F.concat(
            F.array(F.struct(F.col("c").alias("p"), value_at_c.alias("dv"), slope_at_c.alias("ds"))),
            F.transform(
                F.filter("knots", lambda k: k["q"] > F.col("c")),
                lambda k: F.struct(k["q"].alias("p"), F.lit(0).alias("dv"), k["w"].alias("ds")),
            ),
        )
    )
    ev = stays.select("room_id", F.explode(events).alias("ev")).select("room_id", "ev.p", "ev.dv", "ev.ds")
    ev = ev.where((F.col("p") <= l_) & ((F.col("dv") != 0) | (F.col("ds") != 0)))
    # Change points before the range fold into the first date.
    ev = ev.select(
        "room_id",
        F.greatest(F.col("p"), f).alias("p"),
        (F.col("dv") + F.col("ds") * F.greatest(f - F.col("p"), F.lit(0))).cast("bigint").alias("dv"),
        F.col("ds").cast("bigint").alias("ds"),
    )
    per_room = ev.groupBy("room_id", "p").agg(F.sum("dv").alias("dv"), F.sum("ds").alias("ds"))
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    counts = room_counts(rooms)
    per_hotel = per_room.join(r, "room_id", "inner").groupBy("hotel_id", "p").agg(
        F.sum("dv").alias("dv"), F.sum("ds").alias("ds")
    )
    grid = _grid(counts.select("hotel_id"), _as_date(first), _as_date(last)).select(
        "hotel_id", "p", F.lit(0).cast("bigint").alias("dv"), F.lit(0).cast("bigint").alias("ds")
    )
    dense = grid.unionByName(per_hotel).groupBy("hotel_id", "p").agg(F.sum("dv").alias("dv"), F.sum("ds").alias("ds"))
    upto = Window.partitionBy("hotel_id").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    booked = (
        F.sum("dv").over(upto) + F.sum("ds").over(upto) * F.col("p") - F.sum(F.col("ds") * F.col("p")).over(upto)
    )
    out = dense.select("hotel_id", "p", booked.cast("bigint").alias("total_booked_days")).join(counts, "hotel_id", "inner")
    possible = (F.col("total_rooms") * F.lit(days)).cast("bigint")
    return out.select(
        F.date_from_unix_date(F.col("p").cast("int")).alias("as_of"),
        "hotel_id",
        "total_booked_days",
        possible.alias("total_possible_days"),
    ).withColumn(
        "occupancy_percentage",
        F.col("total_booked_days").cast("double") * F.lit(100.0) / F.col("total_possible_days").cast("double"),
    ).withColumn("low_occupancy", is_low(F.col("total_booked_days"), F.col("total_possible_days"), threshold))


def nightly_room_occupancy(
    hotels: DataFrame, rooms: DataFrame, bookings: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Per hotel with rooms and per night in ``[first, last]``: stays in the house against rooms.

    Each stay adds +1 at its first night and −1 at its check-out; a running
    sum over the nights of each hotel gives the count, with a dense grid so
    empty nights appear.
    """
    f = F.unix_date(_as_date(first))
    l_ = F.unix_date(_as_date(last))
    ev = bookings.where(F.col("start_date") < F.col("end_date")).select(
        "room_id",
        F.explode(
            F.array(
                F.struct(F.unix_date("start_date").alias("p"), F.lit(1).alias("d")),
                F.struct(F.unix_date("end_date").alias("p"), F.lit(-1).alias("d")),
            )
        ).alias("ev"),
    ).select("room_id", F.greatest(F.col("ev.p"), f).alias("p"), F.col("ev.d").alias("d"))
    ev = ev.where(F.col("p") <= l_)
    per_room = ev.groupBy("room_id", "p").agg(F.sum("d").alias("d"))
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    counts = room_counts(rooms)
    per_hotel = per_room.join(r, "room_id", "inner").groupBy("hotel_id", "p").agg(F.sum("d").alias("d"))
    grid = _grid(counts.select("hotel_id"), _as_date(first), _as_date(last)).withColumn("d", F.lit(0).cast("bigint"))
    dense = grid.unionByName(per_hotel).groupBy("hotel_id", "p").agg(F.sum("d").alias("d"))
    upto = Window.partitionBy("hotel_id").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dense.select("hotel_id", "p", F.sum("d").over(upto).cast("bigint").alias("booked_stays"))
        .join(counts, "hotel_id", "inner")
        .select(
            "hotel_id",
            F.date_from_unix_date(F.col("p").cast("int")).alias("night"),
            F.col("total_rooms").cast("bigint").alias("total_rooms"),
            "booked_stays",
            (F.col("booked_stays").cast("double") / F.col("total_rooms").cast("double")).alias("occupancy"),
        )
    )
