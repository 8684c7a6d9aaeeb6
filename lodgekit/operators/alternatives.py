"""Another room for a request that was lost to a conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.intervals import free_gap_buckets, mark_free, stay_span
from lodgekit.operators.layout import spread_before_expansion
from lodgekit.operators.ranking import positions_within
from lodgekit.session import stored

#: Rooms tried in the first round; each later round tries as many as all before it.
FIRST_ROUND = 4


def cheapest_free_rooms(wanted: DataFrame, rooms: DataFrame, stays: DataFrame, within: str = "hotel_id", order: tuple[str, ...] = ("price_per_night",)) -> DataFrame:
    """For each row of ``wanted`` (``hotel_id, capacity, start_date, end_date``, each once) the cheapest free room that fits.

    Adds ``alternative_room_id`` and ``price_per_night``, ties by the smaller id; rows without such a room are left out.
    The rooms of a hotel are tried in rounds, cheapest first, and a row that has found one takes no further part.
    Instead of hotels, rooms may be grouped by another column, ``within``, and tried in another ``order``.
    """
    like = [within, "capacity", "start_date", "end_date"]
    levels = wanted.select(within, F.col("capacity").alias("level")).distinct()
    fitting = rooms.withColumn("alternative_room_id", F.col("id")).join(levels, within).where("capacity >= level")
    place = fitting.select(F.struct(within, "level").alias("place"), "alternative_room_id", *dict.fromkeys(["price_per_night", *order]))
    ranked = positions_within(place, "place", [F.asc(c) for c in (*order, "alternative_room_id")])
    spans = stay_span(stays).withColumnRenamed("room_id", "alternative_room_id")
    ranked = stored(ranked.select("place", "alternative_room_id", "price_per_night", "position").join(spans, "alternative_room_id", "left"))
    # Each round reads only the gaps of rooms that it may try, which soon are few.
    turns = ranked.groupBy(F.col("alternative_room_id").alias("_g_key")).agg(F.min("position").alias("_first"), F.max("position").alias("_last"))
    gaps, most = stored(free_gap_buckets(stays).join(turns, "_g_key")), ranked.agg(F.max("position")).first()[0] or 0

    open_, found, tried = stored(wanted.withColumn("place", F.struct(within, "capacity"))), [], 0
    while tried < most and not open_.isEmpty():
        upto = 2 * tried or FIRST_ROUND
        candidates = spread_before_expansion(open_, "place", "start_date").join(ranked.where((F.col("position") > tried) & (F.col("position") <= upto)), "place")
        open_gaps = gaps.where((F.col("_last") > tried) & (F.col("_first") <= upto)).drop("_first", "_last")
        free = mark_free(candidates, None, open_gaps, key="alternative_room_id", lo="start_date", hi="end_date").where("free")
        first = F.min_by(F.struct("alternative_room_id", "price_per_night"), "position").alias("room")
        answered = stored(free.groupBy(like).agg(first).select(*like, "room.*"))
        found.append(answered)
        open_ = stored(open_.join(answered, like, "left_anti"))
        tried = upto
    every = wanted.limit(0).selectExpr("*", "CAST(NULL AS BIGINT) AS alternative_room_id", "CAST(NULL AS DECIMAL(10,2)) AS price_per_night")
    for answered in found:
        every = every.unionByName(answered)
    return every


def conflict_alternatives(outcomes: DataFrame, rooms: DataFrame, stays: DataFrame) -> DataFrame:
    """For each admission outcome ``conflict``, the cheapest free room of the same hotel with at least the same capacity.

    ``stays`` are all stays by now, those just accepted included. Requests for the same dates and a room alike
    are answered together, so a room that everybody asks for costs no more than its calendar has pairs of dates.
    """
    asked = rooms.select(F.col("id").alias("room_id"), "hotel_id", "capacity")
    lost = stored(outcomes.where("status = 'conflict'").select("request_id", "room_id", "start_date", "end_date").join(asked, "room_id", "left"))
    like = ["hotel_id", "capacity", "start_date", "end_date"]
    answers = cheapest_free_rooms(lost.where("hotel_id IS NOT NULL").select(like).distinct(), rooms, stays)
    return lost.join(answers, like, "left").select("request_id", "room_id", "alternative_room_id", "price_per_night")
