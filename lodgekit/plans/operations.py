"""Jobs over the whole operation: catalog changes and bookings on one time line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.bookings import accepted_bookings
from lodgekit.operators.events import encode_booking_events
from lodgekit.operators.timeline import highest_named, replay_bookings, replay_changes, room_versions
from lodgekit.plans.shared import Decided, Open, run_job
from lodgekit.session import use_utc
from lodgekit.sources import Tables, write_run


def operations_replay_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Replay catalog changes and booking requests together, so that each booking meets the rooms, prices and stays of its moment.

    Returns one row per change (``source`` hotel or room) and request (booking): its status, the price of an
    accepted stay, and ``kept``, false if a later delete removed the stay. With ``output``, hotels, rooms
    and bookings are published together with a queue message per accepted booking, and a later run goes on from them.
    """

    def decide(t: Tables, open_: Open) -> Decided:
        changes = open_(open_(t.catalog_changes, "hotel"), "room")
        requests = open_(t.booking_requests, "booking")
        # Ids that a log already names must not come to mean a new hotel or room.
        hotel, room = {"hotels": F.col("hotel_id")}, {"rooms": F.col("room_id")}
        named = highest_named((t.catalog_changes, hotel | room), (t.booking_requests, room))
        last = {name: max(t.last_id(name), named.get(name, 0)) for name in ("hotels", "rooms", "bookings")}
        replay = replay_changes(changes, t.users, t.hotels, t.rooms, last["hotels"], last["rooms"])
        decided = replay_bookings(requests, t.users, t.rooms, t.bookings, replay, last["bookings"])
        if output:
            decided = decided.checkpoint()
        accepted = accepted_bookings(decided)
        stays = t.bookings.unionByName(accepted).join(replay.room_ends, "room_id", "left_anti").select(*t.bookings.columns)
        short = [F.lit(None).cast("decimal(10,2)").alias("total_price"), F.lit(None).cast("boolean").alias("kept")]
        outcomes = replay.hotel_changes.select(F.lit("hotel").alias("source"), "request_id", "status", *short)
        outcomes = outcomes.unionByName(replay.room_changes.select(F.lit("room").alias("source"), "request_id", "status", *short))
        outcomes = outcomes.unionByName(decided.select(F.lit("booking").alias("source"), "request_id", "status", "total_price", "kept"))
        replaced = {"hotels": replay.hotels, "rooms": replay.rooms, "bookings": stays}
        return Decided(outcomes, replaced, {"events": encode_booking_events(accepted)}, last)

    return run_job(spark, base, output, "operations_replay_job", decide)


def room_history_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Every room's number, type, price and capacity over time, from the stored rooms and the change log; written to a new folder under ``output`` when given.

    Rooms that the log adds are numbered on from the last stored one.
    """
    use_utc(spark)
    t = Tables(spark, base)
    last_hotel = max(t.last_id("hotels"), highest_named((t.catalog_changes, {"hotels": F.col("hotel_id")}))["hotels"])
    replay = replay_changes(t.catalog_changes, t.users, t.hotels, t.rooms, last_hotel, t.last_id("rooms"), consecutive=True)
    history = room_versions(replay, t.rooms)
    if output:
        write_run(history, output)
    return history
