"""Catalog reads: hotel listings, rooms of hotels, detail documents and map markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOTEL_COLUMNS = ["id", "name", "location", "description", "created_at"]
ROOM_COLUMNS = ["id", "hotel_id", "room_number", "type", "price_per_night", "capacity", "created_at"]
DETAIL_TTL_SECONDS = 3600


def _id_filter(df: DataFrame, column: str, ids: list[int] | DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def find_hotels(hotels: DataFrame, ids: list[int] | DataFrame | None = None) -> DataFrame:
    """All hotels, or those whose id is in ``ids`` (a list or a one-column DataFrame)."""
    return _id_filter(hotels, "id", ids).select(*HOTEL_COLUMNS)


def hotel_rooms(rooms: DataFrame, hotel_ids: list[int] | DataFrame) -> DataFrame:
    """Rooms of the given hotels; unknown ids add nothing and raise nothing."""
    return _id_filter(rooms, "hotel_id", hotel_ids).select(*ROOM_COLUMNS)


def featured_hotels(hotels: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` hotels with the smallest ids, numbered by id (a top-n, not a ranking).

    The limit runs as a top-n per partition before one merge, so only
    ``n`` rows per partition move; the numbering then sees ``n`` rows.
    """
    top = hotels.select("id", "name", "location", "description").orderBy("id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
        "id",
        "name",
        "location",
        "description",
    )


def hotels_without_rooms(hotels: DataFrame, rooms: DataFrame) -> DataFrame:
    """Hotels with no room, which drop out of search and occupancy reports."""
    return hotels.join(rooms.select(F.col("hotel_id").alias("id")), "id", "left_anti").select(
        F.col("id").alias("hotel_id"), "name", "location", "created_at"
    )


def hotel_details(hotels: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each hotel with its rooms nested in ascending id; ``[]`` when it has none.

    Rooms are gathered per hotel *before* the join, so the join is one row per
    hotel. Reviews have no bound per hotel and stay rows: ``reviews.comments_feed``.
    """
    nested = rooms.groupBy("hotel_id").agg(
        F.array_sort(
            F.collect_list(F.struct("id", "room_number", "type", "price_per_night", "capacity", "created_at"))
        ).alias("rooms")
    )
    empty = F.array().cast(
        "array<struct<id:bigint,room_number:string,type:string,price_per_night:decimal(10,2),capacity:int,created_at:timestamp>>"
    )
    return hotels.select(F.col("id").alias("hotel_id"), "name", "location", "description", "created_at").join(
        nested, "hotel_id", "left"
    ).withColumn("rooms", F.coalesce(F.col("rooms"), empty))


def refresh_hotel_details(
    hotels: DataFrame,
    rooms: DataFrame,
    now: str | dt.datetime,
    previous: DataFrame | None = None,
    ttl_seconds: int = DETAIL_TTL_SECONDS,
) -> DataFrame:
    """Keep previous documents younger than the TTL (even stale ones); rebuild all others at ``now``."""
    now_ts = F.to_timestamp(F.lit(str(now)))
    fresh_cols = ["hotel_id", "name", "location", "description", "created_at", "built_at", "rooms"]
    rebuilt = hotel_details(hotels, rooms).withColumn("built_at", now_ts)
    if previous is None:
        return rebuilt.select(*fresh_cols)
    age_us = F.unix_micros(now_ts) - F.unix_micros(F.col("built_at"))
    kept = previous.where(age_us < F.lit(ttl_seconds * 1_000_000)).select(*fresh_cols)
    return kept.unionByName(rebuilt.join(kept.select("hotel_id"), "hotel_id", "left_anti").select(*fresh_cols))


def hotel_markers(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Place hotels on a map from a geocoding table ``(geocode_id, address, rank, lat, lng)``: ``hotel_id, title, lat, lng``.

    The lookup text is the location, or the name when the location is
    empty. The best-ranked hit (ties by the smallest id) wins; misses drop out.
    """
    best = gazetteer.groupBy("address").agg(
        F.min_by(F.struct("lat", "lng"), F.struct("rank", "geocode_id")).alias("hit")
    )
    lookup = F.coalesce(F.nullif(F.col("location"), F.lit("")), F.col("name"))
    return (
        hotels.select(F.col("id").alias("hotel_id"), F.col("name").alias("title"), lookup.alias("address"))
        .join(best, "address", "inner")
        .select("hotel_id", "title", F.col("hit.lat").alias("lat"), F.col("hit.lng").alias("lng"))
    )
