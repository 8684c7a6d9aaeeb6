"""Business reports over stored stays and the search log, exact and approximate.

The approximate reports use mergeable sketches (HyperLogLog for distinct
guests, quantile digests for lead times and prices), which aggregate
partially on each partition and merge after the shuffle, so their cost
stays linear in the input and their shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.functions import destination_key, month_start, utc_date

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def guest_stay_summary(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per guest: stays, nights, exact spend, first and last check-in and distinct hotels."""
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return (
        bookings.join(r, "room_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(F.datediff("end_date", "start_date")).cast("bigint").alias("nights"),
            F.sum("total_price").cast("decimal(20,2)").alias("total_spent"),
            F.min("start_date").alias("first_check_in"),
            F.max("start_date").alias("last_check_in"),
            F.countDistinct("hotel_id").alias("distinct_hotels"),
        )
    )


def hotel_revenue_by_month(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Bookings, nights and stored revenue per hotel and check-in month.

    Stays are summed per room and month first, so the join sees one row per
    room-month instead of one per stay.
    """
    per_room = bookings.groupBy("room_id", month_start(F.col("start_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.datediff("end_date", "start_date")).alias("nights"),
        F.sum("total_price").alias("revenue"),
    )
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return (
        per_room.join(r, "room_id", "inner")
        .groupBy("hotel_id", "month")
        .agg(
            F.sum("bookings").cast("bigint").alias("bookings"),
            F.sum("nights").cast("bigint").alias("nights"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def approx_distinct_guests_per_hotel(bookings: DataFrame, rooms: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per hotel: exact booking count and a HyperLogLog estimate of distinct guests.

    Sketches are built per room, then unioned per hotel after the join.
    Small sets stay in the sketch's exact list mode, so counts under a few
    hundred come out exact.
    """
    per_room = bookings.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return (
        per_room.join(r, "room_id", "inner")
        .groupBy("hotel_id")
        .agg(F.sum("bookings").cast("bigint").alias("bookings"), F.hll_union_agg("sketch").alias("sketch"))
        .select("hotel_id", "bookings", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("guests"))
    )


def approx_lead_time_quantiles(bookings: DataFrame, rooms: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hotel: median and 90th percentile of days from booking (UTC) to check-in."""
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    lead = F.datediff(F.col("start_date"), utc_date(F.col("created_at")))
    q = F.percentile_approx(lead, [0.5, 0.9], accuracy)
    return (
        bookings.where(F.col("created_at").isNotNull())
        .join(r, "room_id", "inner")
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
        .select("hotel_id", "bookings", F.col("q")[0].cast("int").alias("p50_lead_days"), F.col("q")[1].cast("int").alias("p90_lead_days"))
    )


def approx_price_quantiles_by_location(rooms: DataFrame, hotels: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hotel location text as stored: room count, median and 90th percentile nightly price."""
    h = hotels.select(F.col("id").alias("hotel_id"), "location")
    q = F.percentile_approx(F.col("price_per_night").cast("double"), [0.5, 0.9], accuracy)
    return (
        rooms.join(h, "hotel_id", "inner")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("rooms"), q.alias("q"))
        .select("location", "rooms", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def top_destinations(searches: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most searched destination keys with their counts, ranked (ties by key)."""
    counts = searches.groupBy(destination_key(F.col("destination")).alias("destination_key")).agg(
        F.count(F.lit(1)).alias("searches")
    )
    top = counts.orderBy(F.col("searches").desc(), F.col("destination_key").asc()).limit(n)
    w = Window.orderBy(F.col("searches").desc(), F.col("destination_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "destination_key", "searches")
