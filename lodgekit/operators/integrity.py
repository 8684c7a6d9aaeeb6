"""Data-quality reports over stored bookings: double bookings, clusters, price drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import exact_total
from lodgekit.operators.intervals import DEFAULT_BUCKET_DAYS, connected_runs, overlap_join


def _overlapping_pairs(bookings: DataFrame, key: str, bucket_days: int) -> DataFrame:
    a = bookings.select(
        F.col("id").alias("a_id"), F.col(key).alias("a_key"), F.col("room_id").alias("a_room"),
        F.col("start_date").alias("a_start"), F.col("end_date").alias("a_end"),
    )
    b = bookings.select(
        F.col("id").alias("b_id"), F.col(key).alias("b_key"), F.col("room_id").alias("b_room"),
        F.col("start_date").alias("b_start"), F.col("end_date").alias("b_end"),
    )
    pairs = overlap_join(a, b, "a_key", "b_key", ("a_start", "a_end"), ("b_start", "b_end"), bucket_days)
    return pairs.where(F.col("a_id") < F.col("b_id")).withColumn(
        "overlap_nights",
        F.datediff(F.least("a_end", "b_end"), F.greatest("a_start", "b_start")).cast("int"),
    )


def stored_booking_overlaps(bookings: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs of stored stays of one room whose dates overlap (double bookings)."""
    return _overlapping_pairs(bookings, "room_id", bucket_days).select(
        F.col("a_id").alias("booking_id_a"), F.col("b_id").alias("booking_id_b"),
        F.col("a_key").alias("room_id"), "overlap_nights",
    )


def guest_overlapping_stays(bookings: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs of one guest's stored stays, in any rooms, whose dates overlap."""
    return _overlapping_pairs(bookings, "user_id", bucket_days).select(
        F.col("a_key").alias("user_id"), F.col("a_id").alias("booking_id_a"), F.col("b_id").alias("booking_id_b"),
        (F.col("a_room") == F.col("b_room")).alias("same_room"), "overlap_nights",
    )


def double_booking_clusters(bookings: DataFrame) -> DataFrame:
    """Stays of each room grouped by chains of overlap; only clusters of two or more."""
    stays = bookings.where(F.col("start_date") < F.col("end_date")).select(
        F.col("id").alias("booking_id"), "room_id", "start_date", "end_date"
    )
    runs = connected_runs(stays, "room_id", "start_date", "end_date", "booking_id")
    return runs.where(F.col("run_size") >= 2).select(
        "booking_id", "room_id", F.col("run_id").alias("cluster_id"), F.col("run_size").alias("cluster_size"),
        F.col("run_start").alias("cluster_start"), F.col("run_end").alias("cluster_end"),
    )


def booking_price_mismatches(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stored bookings whose total differs from the room's current list price × nights."""
    r = rooms.select(F.col("id").alias("room_id"), "price_per_night")
    x = bookings.join(r, "room_id", "inner").withColumn("nights", F.datediff("end_date", "start_date").cast("int"))
    expected = exact_total(F.col("price_per_night"), F.col("nights")).cast("decimal(21,2)")
    return (
        x.withColumn("expected_total", expected)
        .where(F.col("total_price") != F.col("expected_total"))
        .select(
            F.col("id").alias("booking_id"), "room_id", "nights", "price_per_night", "expected_total", "total_price",
            (F.col("total_price") - F.col("expected_total")).cast("decimal(22,2)").alias("difference"),
        )
    )
