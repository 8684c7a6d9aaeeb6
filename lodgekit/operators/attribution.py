"""Which search led to a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import like_pattern
from lodgekit.operators.ranking import latest_before
from lodgekit.operators.search import anchor_gram, location_grams, search_status
from lodgekit.session import stored


def searched_grams(locations: DataFrame, asked: DataFrame) -> DataFrame:
    """Of the many pieces of text in each location only those that some row of ``asked`` looks for (``gram``)."""
    return location_grams(locations).join(asked.select("gram").distinct(), "gram", "left_semi")


def attribute_bookings(accepted: DataFrame, log: DataFrame, rooms: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each accepted request with the guest's last earlier search whose destination matches the booked hotel's location.

    A guest's distinct destinations meet the distinct locations that they booked, through a short piece of
    text that both contain. What matches turns their searches into events at those locations, and an
    as-of join finds the last one. So searches and bookings of a guest are never paired.
    """
    place = rooms.select(F.col("id").alias("room_id"), "hotel_id").join(hotels.select(F.col("id").alias("hotel_id"), F.lower("location").alias("location_lc")), "hotel_id", "left")
    booked = stored(accepted.select("request_id", "ts", "user_id", "room_id").join(place, "room_id", "left").drop("room_id"))

    fields = ["destination", "start_date", "end_date", "people"]
    searches = log.where((F.col("route") == "search") & F.col("user_id").isNotNull() & (search_status(*map(F.col, fields)) == "ok"))
    searches = stored(searches.select("request_id", "ts", "user_id", "destination").distinct().withColumn("pattern", like_pattern(F.col("destination"))))

    visited = booked.where("location_lc IS NOT NULL").select("user_id", "location_lc").distinct()
    asked = searches.select("user_id", "pattern").distinct().withColumn("gram", anchor_gram(F.col("pattern")))
    # Each piece is repeated for every guest who booked there.
    grams = visited.join(searched_grams(visited.select("location_lc").distinct(), asked), "location_lc")
    matches = asked.join(grams, ["user_id", "gram"]).where(F.expr("location_lc LIKE pattern")).select("user_id", "pattern", "location_lc")

    search = F.struct(F.col("request_id").alias("search_request_id"), "destination", F.col("ts").alias("searched_at"))
    events = searches.join(matches, ["user_id", "pattern"]).select("user_id", "location_lc", "ts", search.alias("search"))
    found = latest_before(booked, events, ["user_id", "location_lc"], "ts", "search")
    seconds = F.expr("(unix_micros(ts) - unix_micros(search.searched_at)) div 1000000")
    return found.select("request_id", "user_id", "hotel_id", "search.search_request_id", "search.destination", seconds.alias("seconds_between"))
