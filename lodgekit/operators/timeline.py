"""Hotels, rooms and bookings on one time line.

Hotel and room changes depend on each other: a room can only be added to a hotel
that exists at that moment, and goes with its hotel. So hotels are resolved first, then
rooms within the lives of their hotels, and bookings last, each at the price that
its room has when the request arrives. No step folds over a log: what exists when follows
from first deletes, and the latest change before a request from an as-of join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.operators import maintenance as M
from lodgekit.operators.bookings import admit_bookings, distinct_requests, typed_requests
from lodgekit.operators.ranking import latest_before, positions_within
from lodgekit.session import work_dir

VERSION_COLUMNS = ["room_id", "version", "change_id", "valid_from", "valid_to", "hotel_id", *M.ROOM_FIELDS]


@dataclass
class Replay:
    """Catalog changes after their replay: all changes with their status and target, the new tables, and when rooms ended.

    ``room_ends`` has every room that is gone: ``room_id`` and ``ends_at``, the (ts, request_id) of the change that removed it.
    """

    hotel_changes: DataFrame
    room_changes: DataFrame
    hotels: DataFrame
    rooms: DataFrame
    room_ends: DataFrame


def _ends(changes: DataFrame, name: str) -> DataFrame:
    return changes.where("status = 'ok' AND op = 'delete'").groupBy(F.col("_target").alias(name)).agg(F.min("arrival").alias("ends_at"))


def replay_changes(
    changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, last_hotel: int, last_room: int, consecutive: bool = False
) -> Replay:
    """Apply hotel and room changes together in arrival order, each on what all earlier ones have left.

    New hotels and rooms get ids above ``last_hotel`` and ``last_room``; with ``consecutive``
    rooms are numbered without gaps, in the order in which they were added.
    """
    work_dir(changes.sparkSession)
    hotel_changes = M.resolve_changes(M.check_hotel_changes(changes, users), hotels, "hotel_id", last_hotel).checkpoint()
    new_hotels, _ = M.edit_hotels(hotels, hotel_changes)
    hotel_ends = _ends(hotel_changes, "hotel_id")
    born = hotel_changes.where("status = 'ok' AND op = 'insert'").select(F.col("_target").alias("hotel_id"), F.col("arrival").alias("begins_at"))
    lives = hotels.select(F.col("id").alias("hotel_id")).unionByName(born, allowMissingColumns=True).withColumn("known", F.lit(True))

    checked = M.check_room_changes(changes, users)
    checked = checked.join(lives.join(hotel_ends, "hotel_id", "left").withColumnRenamed("hotel_id", "_new_hotel_id"), "_new_hotel_id", "left")
    now = F.struct("ts", "request_id")
    alive = F.col("known") & (F.col("begins_at").isNull() | (F.col("begins_at") < now)) & (F.col("ends_at").isNull() | (now < F.col("ends_at")))
    lost = (F.col("op") == "insert") & ~F.coalesce(alive, F.lit(False))
    checked = checked.withColumn("status", F.coalesce("status", F.when(lost, F.lit("not_found")))).drop("known", "begins_at")
    if consecutive:
        added = checked.where("op = 'insert' AND status IS NULL").select("request_id", "ts", F.lit(0).alias("all"))
        places = positions_within(added, "all", [F.asc("ts"), F.asc("request_id")], kind="bigint")
        checked = checked.join(places.select("request_id", (F.lit(last_room) + F.col("position")).alias("new_id")), "request_id", "left")
    stored = rooms.select("id", "hotel_id").join(hotel_ends, "hotel_id", "left")
    room_changes = M.resolve_changes(checked, stored, "room_id", last_room).checkpoint()
    new_rooms, _ = M.edit_rooms(rooms, room_changes)

    # A room ends with its own first delete; one that has none, with its hotel.
    added = room_changes.where("status = 'ok' AND op = 'insert'").select(F.col("_target").alias("room_id"), "ends_at")
    with_hotel = stored.select(F.col("id").alias("room_id"), "ends_at").unionByName(added).where("ends_at IS NOT NULL")
    room_ends = _ends(room_changes, "room_id").unionByName(with_hotel).groupBy("room_id").agg(F.min("ends_at").alias("ends_at"))
    new_rooms = new_rooms.join(hotel_ends, "hotel_id", "left_anti").select(*new_rooms.columns)
    return Replay(hotel_changes, room_changes, new_hotels, new_rooms, room_ends)


def room_versions(replay: Replay, rooms: DataFrame) -> DataFrame:
    """What each room was when: ``VERSION_COLUMNS``, one row per stored room and per change that gave it new values.

    ``rooms`` is the table before the replay. ``valid_to`` is null while a version is current.
    """
    new = [F.col(f"_new_{f}").alias(f) for f in M.ROOM_FIELDS]
    when = [F.col("request_id").alias("change_id"), F.col("ts").alias("valid_from")]
    ok = replay.room_changes.where("status = 'ok'")
    stored = rooms.select(F.col("id").alias("room_id"), F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("timestamp").alias("valid_from"), "hotel_id", *M.ROOM_FIELDS)
    added = ok.where("op = 'insert'").select(F.col("_target").alias("room_id"), *when, F.col("_new_hotel_id").alias("hotel_id"), *new)
    first = stored.unionByName(added)
    updated = ok.where("op = 'update'").select(F.col("_target").alias("room_id"), *when, *new).join(first.select("room_id", "hotel_id"), "room_id")
    order = [F.asc("valid_from"), F.asc("change_id")]
    numbered = positions_within(first.unionByName(updated), "room_id", order, "version").checkpoint()
    following = numbered.select("room_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("_next"))
    x = numbered.join(following, ["room_id", "version"], "left").join(replay.room_ends, "room_id", "left")
    return x.withColumn("valid_to", F.coalesce("_next", "ends_at.ts")).select(*VERSION_COLUMNS)


def replay_bookings(requests: DataFrame, users: DataFrame, rooms: DataFrame, bookings: DataFrame, replay: Replay, last_booking: int) -> DataFrame:
    """Admit booking requests among the catalog changes, each at the price of its moment.

    At equal times a change comes before a request. Once a room is gone its stays are too, so requests
    for it find no room. Returns the columns of ``admit_bookings`` and ``kept``: whether an accepted stay outlives the changes.
    """
    versions = room_versions(replay, rooms).select("room_id", F.col("valid_from").alias("ts"), F.struct("change_id", "price_per_night", F.lit(False).alias("gone")).alias("room"))
    ends = replay.room_ends.select("room_id", "ends_at.ts", F.struct(F.col("ends_at.request_id").alias("change_id"), F.lit(None).cast("decimal(10,2)").alias("price_per_night"), F.lit(True).alias("gone")).alias("room"))
    asked = latest_before(distinct_requests(requests), versions.unionByName(ends), ["room_id"], "ts", "room")
    asked = asked.withColumn("price_per_night", F.col("room.price_per_night")).withColumn("gone", F.coalesce("room.gone", F.lit(False))).drop("room").checkpoint()

    admitted = admit_bookings(asked.where("NOT gone").drop("gone"), users, None, bookings, last_booking)
    status = F.when(F.col("user_id").isNull(), "unauthenticated").otherwise(F.coalesce("input_status", F.lit("room_not_found")))
    missed = typed_requests(asked.where("gone")).select("request_id", "ts", "user_id", "room_id", F.col("start").alias("start_date"), F.col("end").alias("end_date"), status.alias("status"))
    every = admitted.unionByName(missed, allowMissingColumns=True)
    gone = replay.room_ends.select("room_id", F.lit(True).alias("_gone"))
    return every.join(gone, "room_id", "left").withColumn("kept", F.when(F.col("status") == "accepted", F.col("_gone").isNull())).drop("_gone")


def highest_named(*logs: tuple[DataFrame, dict[str, Column]]) -> dict[str, int]:
    """The greatest id of each kind that any log names, or 0.

    Each log comes with its columns of ids by kind and is read once, however many it has.
    """
    highest: dict[str, int] = {}
    for log, ids in logs:
        named = log.agg(*(F.max(column).alias(kind) for kind, column in ids.items())).first().asDict()
        highest |= {kind: max(highest.get(kind, 0), i or 0) for kind, i in named.items()}
    return highest
