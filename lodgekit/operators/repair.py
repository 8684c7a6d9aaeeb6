"""Clears double bookings: the later stay moves to a free room of the same hotel."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.bookings import fold_admission
from lodgekit.operators.ranking import positions_within
from lodgekit.session import work_dir


def _placing_fn():
    """The pass over one partition, built as a closure so executors receive it by value.

    A hotel's rooms come first, cheapest first, with the stays that they keep; then the stays to
    place in order of their ids. A room's stays never overlap, so a new one only has to
    miss its neighbours. Dates that found no room once find none later, since rooms only fill up.
    """
    from bisect import bisect_right

    def fold(batches):
        hotel, rooms, full = None, [], set()
        for rows in batches:
            placed = []
            columns = ("hotel_id", "moves", "id", "capacity", "s", "e")
            for h, moves, i, capacity, s, e in zip(*(rows[c].tolist() for c in columns)):
                if h != hotel:
                    hotel, rooms, full = h, [], set()
                if not moves:
                    if not rooms or rooms[-1][0] != i:
                        rooms.append((i, capacity, [], []))
                    if s < e:
                        rooms[-1][2].append(s)
                        rooms[-1][3].append(e)
                    continue
                if (capacity, s, e) not in full:
                    for room, beds, starts, ends in rooms:
                        if beds < capacity:
                            continue
                        k = bisect_right(starts, s)
                        if (k == 0 or ends[k - 1] <= s) and (k == len(starts) or starts[k] >= e):
                            starts.insert(k, s)
                            ends.insert(k, e)
                            placed.append((i, room))
                            break
                    else:
                        full.add((capacity, s, e))
            yield pd.DataFrame(placed, columns=["id", "new_room_id"])

    return fold


def double_booking_moves(bookings: DataFrame, rooms: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The stays that must leave their room, ``booking_id, room_id, new_room_id``; the last is null if no room fits.

    Stays that start before ``as_of`` keep their room. The others keep it by ascending id unless they
    overlap a stay that does. Then each of the rest, again by ascending id, gets the cheapest free room
    of its hotel with at least the capacity of the old one.

    Placing is sequential within a hotel. Of stays with the same dates and capacity no more can find a
    place than the hotel has rooms, so only the first of them are tried: what one task sees is
    bounded by the hotel's calendar, not by its number of stays.
    """
    work_dir(bookings.sparkSession)
    day = F.lit(str(as_of)).cast("date")
    stays = bookings.select("id", "room_id", "start_date", "end_date")
    # Of the old stays of a room only the last check-out matters to later ones.
    old = stays.where(F.col("start_date") < day).groupBy("room_id").agg(F.max("end_date").alias("until"))
    later = stays.where(F.col("start_date") >= day).join(old, "room_id", "left").select(
        F.col("id").alias("request_id"), F.col("id").alias("at"), "room_id",
        F.unix_date("start_date").alias("s"), F.unix_date("end_date").alias("e"),
        F.coalesce(F.col("start_date") >= F.col("until"), F.lit(True)).alias("can_hold"),
    ).checkpoint()
    judged = later.join(fold_admission(later).withColumn("blocked", F.lit(True)), "request_id", "left")
    judged = judged.withColumn("moves", ~F.col("can_hold") | F.col("blocked").isNotNull()).checkpoint()

    room = rooms.select(F.col("id").alias("room_id"), "hotel_id", "capacity", "price_per_night")
    moving = judged.where("moves").select(F.col("request_id").alias("id"), "room_id", "s", "e").join(room.drop("price_per_night"), "room_id", "left").checkpoint()
    known = moving.where("hotel_id IS NOT NULL")
    number = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    like = known.select("hotel_id", F.struct("hotel_id", "capacity", "s", "e").alias("like"), "id")
    tried = positions_within(like, "like", [F.asc("id")], kind="long").join(number, "hotel_id").where("position <= rooms")

    begin = F.unix_date(day)
    kept = judged.where("NOT moves").select("room_id", "s", "e").unionByName(old.select("room_id", begin.alias("s"), F.unix_date("until").alias("e")).where("s < e"))
    held = room.join(known.select("hotel_id"), "hotel_id", "left_semi").join(kept, "room_id", "left")
    columns = ["hotel_id", "moves", "price", "id", "capacity", "s", "e"]
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    held = held.select("hotel_id", F.lit(False).alias("moves"), (F.col("price_per_night") * 100).cast("long").alias("price"), F.col("room_id").alias("id"), "capacity", zero("s"), zero("e"))
    asks = tried.select("like.*", "id").withColumns({"moves": F.lit(True), "price": F.lit(0).cast("long")}).select(columns)
    ordered = held.unionByName(asks).repartition("hotel_id").sortWithinPartitions("hotel_id", "moves", "price", "id", "s")
    placed = ordered.mapInPandas(_placing_fn(), "id bigint, new_room_id bigint")
    return moving.join(placed, "id", "left").select(F.col("id").alias("booking_id"), "room_id", "new_room_id")


def with_new_rooms(bookings: DataFrame, moves: DataFrame) -> DataFrame:
    """The table ``bookings`` after the moves; dates and totals stay as they are."""
    new = moves.where("new_room_id IS NOT NULL").select(F.col("booking_id").alias("id"), "new_room_id")
    moved = bookings.join(new, "id", "left").withColumn("room_id", F.coalesce("new_room_id", "room_id"))
    return moved.select(bookings.columns)
