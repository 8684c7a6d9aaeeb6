"""A free room in the nearest other hotel, for guests whose own hotel is full.

Hotels at the same position form a spot. The search asks of whole spots whether any room
there is free: among the free times of its rooms that begin by the first night, does the one that lasts
longest reach the check-out? A running maximum answers that for all requests at once. Spots
are asked ring by ring outwards, and rooms are looked at only in the nearest spot that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.alternatives import cheapest_free_rooms
from lodgekit.operators.intervals import free_times, longest_free_times, with_free_room
from lodgekit.session import stored

EARTH_RADIUS_KM = 6371.0
#: Outer radius of each ring; beyond the last, all spots are asked.
RINGS_KM = (30.0, 120.0, 480.0, 1920.0, None)


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere; 0 for equal positions."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(lat: str, lng: str, width: float) -> list[Column]:
    """The cube of the given width (in Earth radii) that holds a position; positions closer than that are in the same or touching cubes."""
    x, y = F.cos(F.radians(lat)) * F.cos(F.radians(lng)), F.cos(F.radians(lat)) * F.sin(F.radians(lng))
    return [F.floor(c / width).cast("int") for c in (x, y, F.sin(F.radians(lat)))]


def spots_in_ring(from_: DataFrame, spots: DataFrame, inner: float | None, outer: float | None) -> DataFrame:
    """Pairs of spots, ``home`` and ``spot``, whose ``distance_km`` is over ``inner`` and at most ``outer``."""
    # A chord is shorter than its arc, so the radius itself is wide enough.
    width = 1.001 * outer / EARTH_RADIUS_KM if outer else 2.001
    names = ["x", "y", "z"]
    near = from_.select(F.col("spot").alias("home"), F.col("lat").alias("lat1"), F.col("lng").alias("lng1"), *(c.alias(n) for n, c in zip(names, _cells("lat", "lng", width))))
    for n in names:
        near = near.withColumn(n, F.explode(F.array(*(F.col(n) + step for step in (-1, 0, 1)))))
    pairs = near.join(spots.select("spot", "lat", "lng", *(c.alias(n) for n, c in zip(names, _cells("lat", "lng", width)))), names)
    pairs = pairs.select("home", "spot", distance_km(F.col("lat1"), F.col("lng1"), F.col("lat"), F.col("lng")).alias("distance_km"))
    if outer is not None:
        pairs = pairs.where(F.col("distance_km") <= outer)
    return pairs if inner is None else pairs.where(F.col("distance_km") > inner)


def nearby_offers(lost: DataFrame, rooms: DataFrame, stays: DataFrame, markers: DataFrame) -> DataFrame:
    """For each row of ``lost`` the cheapest free room of the nearest hotel on the map that has one.

    ``lost`` are requests (``request_id, hotel_id, capacity, start_date, end_date``) for which their own hotel has no
    free room with that capacity; ``markers`` the hotels' positions. Adds ``nearby_hotel_id``, ``distance_km``, ``room_id``
    and ``price_per_night``, null if the hotel has no position or no room is free anywhere. Requests alike are answered together.
    """
    like = ["home", "capacity", "start_date", "end_date"]
    placed = markers.select("hotel_id", "lat", "lng", F.concat_ws(",", "lat", "lng").alias("spot"))
    where = placed.select("hotel_id", F.col("spot").alias("home"))
    rooms = stored(rooms.join(placed.select("hotel_id", "spot"), "hotel_id").select("id", "hotel_id", "spot", "capacity", "price_per_night"))
    spots = placed.join(rooms.select("spot"), "spot", "left_semi").select("spot", "lat", "lng").distinct()
    # Every ring asks them again, so only what can answer is kept.
    times = stored(longest_free_times(free_times(rooms.select(F.col("id").alias("room_id"), "spot", F.col("capacity").alias("beds")), stays)))
    requests = stored(lost.join(where, "hotel_id", "left"))

    # Requests that no room at all can take are left out first, so that they don't search the whole map.
    asked = requests.where("home IS NOT NULL").select(like).distinct()
    anywhere = F.lit("anywhere").alias("spot")
    open_ = stored(with_free_room(asked.select(anywhere, *like), times.withColumn("spot", F.lit("anywhere"))).drop("spot"))
    homes, inner, nearest = placed.select("spot", "lat", "lng").distinct(), None, []
    for outer in RINGS_KM:
        if open_.isEmpty():
            break
        ring = spots_in_ring(homes.join(open_.select(F.col("home").alias("spot")), "spot", "left_semi"), spots, inner, outer)
        free = stored(with_free_room(open_.join(ring, "home"), times))
        # Spots at equal distances all count: the smallest hotel id among them decides.
        first = free.groupBy(like).agg(F.min("distance_km").alias("distance_km"))
        nearest.append(free.join(first, [*like, "distance_km"], "left_semi"))
        open_, inner = stored(open_.join(first, like, "left_anti")), outer

    found = asked.limit(0).withColumns({"spot": F.lit(""), "distance_km": F.lit(0.0)})
    for ring in nearest:
        found = found.unionByName(ring)
    found = stored(found)
    wanted = ["spot", "capacity", "start_date", "end_date"]
    answers = cheapest_free_rooms(found.select(wanted).distinct(), rooms, stays, "spot", ("hotel_id", "price_per_night"))
    answers = answers.join(rooms.select(F.col("id").alias("alternative_room_id"), F.col("hotel_id").alias("nearby_hotel_id")), "alternative_room_id")
    offer = F.struct("nearby_hotel_id", "distance_km", F.col("alternative_room_id").alias("room_id"), "price_per_night")
    best = found.join(answers, wanted).groupBy(like).agg(F.min(offer).alias("offer"))
    return requests.join(best, like, "left").select("request_id", "hotel_id", "offer.*")
