"""Hotels that share most of their guests.

Pairs of hotels are counted through the guests they share, which is cheap for the usual guest
with a few hotels. A guest with very many would pair them all, though most such pairs
share nobody else and reach no list. So these guests are left out of the pairs. Hotels with the
same set of them form a group: seen from any hotel, a group's members share equally many of
them, and the smallest come first. Per number of shared guests only the first few can be listed,
so only these become pairs. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.operators.layout import spread_before_expansion

#: Guests with more hotels than this do not pair them.
MANY = 200


def similar_hotels(bookings: DataFrame, rooms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hotels most similar to each by guests: ``hotel_id, position, similar_hotel_id, shared_guests, similarity``.

    Similarity is the number of guests of both over that of guests of either.
    """
    hotel_of = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    guests = bookings.where("user_id IS NOT NULL").join(hotel_of, "room_id").select("hotel_id", "user_id").distinct().checkpoint()
    busy = guests.groupBy("user_id").agg(F.count(F.lit(1)).alias("hotels")).where(F.col("hotels") > MANY).select("user_id").checkpoint()

    few = guests.join(busy, "user_id", "left_anti")
    pairs = few.join(few.withColumnRenamed("hotel_id", "other"), "user_id").where("hotel_id <> other").groupBy("hotel_id", "other").agg(F.count(F.lit(1)).alias("shared"))

    # Every hotel with its number of guests, its busy guests and the first hotel that has the same set of these.
    sets = guests.join(busy, "user_id", "left_semi").groupBy("hotel_id").agg(F.sort_array(F.collect_list("user_id")).alias("busy"))
    hotels = guests.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("guests")).join(sets, "hotel_id", "left")
    hotels = hotels.withColumn("busy", F.coalesce("busy", F.array().cast("array<bigint>"))).withColumn("set", F.sha2(F.array_join("busy", ","), 256))
    hotels = hotels.join(hotels.groupBy("set").agg(F.min("hotel_id").alias("group")), "set").drop("set").checkpoint()

    members = hotels.where(F.size("busy") > 0)
    first = F.row_number().over(Window.partitionBy("group").orderBy("guests", "hotel_id"))
    smallest = members.withColumn("rank", first).where(F.col("rank") <= n + 1).select(F.col("group").alias("other_group"), F.col("hotel_id").alias("other"), "guests")
    groups = members.select("group", "busy").distinct().select("group", F.explode("busy").alias("user_id"))
    groups = spread_before_expansion(groups, "user_id")
    overlaps = groups.join(groups.withColumnRenamed("group", "other_group"), "user_id").groupBy("group", "other_group").agg(F.count(F.lit(1)).alias("common")).checkpoint()
    first = F.row_number().over(Window.partitionBy("group", "common").orderBy("guests", "other"))
    # One more than n, since a hotel may itself be among the first of its group.
    listed = overlaps.join(smallest, "other_group").withColumn("rank", first).where(F.col("rank") <= n + 1)
    through_busy = members.select("hotel_id", "group").join(listed, "group").where("hotel_id <> other").select("hotel_id", "other", F.lit(0).cast("bigint").alias("shared"))

    # Busy guests that two hotels share are counted once for their groups, so pairs carry no lists of guests.
    side = lambda hotel, number, group: hotels.select(F.col("hotel_id").alias(hotel), F.col("guests").alias(number), F.col("group").alias(group))
    every = pairs.unionByName(through_busy).groupBy("hotel_id", "other").agg(F.sum("shared").alias("shared"))
    every = every.join(side("hotel_id", "n1", "group"), "hotel_id").join(side("other", "n2", "other_group"), "other").join(overlaps, ["group", "other_group"], "left")
    shared = F.col("shared") + F.coalesce("common", F.lit(0))
    scored = every.select("hotel_id", F.col("other").alias("similar_hotel_id"), shared.alias("shared_guests"), (shared / (F.col("n1") + F.col("n2") - shared)).alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("hotel_id").orderBy(F.desc("similarity"), "similar_hotel_id"))
    return scored.withColumn("position", rank).where(F.col("position") <= n).select("hotel_id", "position", "similar_hotel_id", "shared_guests", "similarity")
