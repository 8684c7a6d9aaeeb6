"""Everything that changes the store, in repeated runs over one shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import plain_bigint
from lodgekit.operators import bookings as B
from lodgekit.operators import maintenance as M
from lodgekit.operators import reviews as R
from lodgekit.operators.events import encode_booking_events
from lodgekit.operators.timeline import highest_named
from lodgekit.plans.shared import Decided, Open, outcomes_of, run_job
from lodgekit.session import stored, use_utc
from lodgekit.sources import Tables
from lodgekit.streaming.common import default_output

CUTS = ("2024-07-01", "2025-01-01")
Stage = Callable[[Tables, DataFrame, int], Decided]


def _sign_ups(t: Tables, requests: DataFrame, last: int) -> Decided:
    outcomes, new = M.register_users(requests, t.users, last)
    return Decided(outcomes, added={"users": new}, last_ids={"users": last})


def _hotel_changes(t: Tables, requests: DataFrame, last: int) -> Decided:
    outcomes, hotels, rooms, bookings = M.apply_hotel_changes(requests, t.users, t.hotels, t.rooms, t.bookings, last)
    return Decided(outcomes, {"hotels": hotels, "rooms": rooms, "bookings": bookings}, last_ids={"hotels": last})


def _room_changes(t: Tables, requests: DataFrame, last: int) -> Decided:
    outcomes, rooms, bookings = M.apply_room_changes(requests, t.users, t.hotels, t.rooms, t.bookings, last)
    return Decided(outcomes, {"rooms": rooms, "bookings": bookings}, last_ids={"rooms": last})


def _bookings(t: Tables, requests: DataFrame, last: int) -> Decided:
    outcomes = stored(B.admit_bookings(requests, t.users, t.rooms, t.bookings, last))
    accepted = B.accepted_bookings(outcomes)
    return Decided(outcomes, added={"bookings": accepted, "events": encode_booking_events(accepted)}, last_ids={"bookings": last})


def _reviews(t: Tables, requests: DataFrame, last: int) -> Decided:
    outcomes = stored(R.ingest_comments(requests))
    return Decided(outcomes, added={"comments": R.accepted_comments(outcomes)})


def _deletions(t: Tables, requests: DataFrame, last: int) -> Decided:
    """The first request that names a user deletes the account; later ones find nobody."""
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("ts", "request_id")) == 1
    known = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    named = requests.where("user_id IS NOT NULL").withColumn("first", first).join(known, "user_id", "left")
    ok = named.select("request_id", F.when(F.col("first") & F.col("known"), "ok").otherwise("not_found").alias("status"))
    outcomes = ok.unionByName(requests.where("user_id IS NULL").select("request_id", F.lit("not_found").alias("status")))
    _, users, bookings = M.delete_users(t.users, t.bookings, requests.select("user_id"))
    return Decided(outcomes, {"users": users, "bookings": bookings})


#: The stages of a run in order: source, log, kind of entity in the log, table whose ids it gives out, decision.
STAGES: list[tuple[str, str, str | None, str | None, Stage]] = [
    ("user", "registrations", None, "users", _sign_ups),
    ("hotel", "catalog_changes", "hotel", "hotels", _hotel_changes),
    ("room", "catalog_changes", "room", "rooms", _room_changes),
    ("booking", "booking_requests", None, "bookings", _bookings),
    ("comment", "comment_requests", None, None, _reviews),
    ("deletion", "account_deletions", None, None, _deletions),
]


def shared_store_update_job(spark: SparkSession, base: str, cuts: tuple[str, ...] = CUTS, output: str | None = None) -> DataFrame:
    """Run sign-ups, catalog changes, bookings, reviews and account deletions in turn, for the requests before each cut and then the rest.

    Every stage works on the tables as all earlier ones have left them in ``output`` (a new folder in the work folder by
    default) and publishes its own. Returns ``source``, ``request_id``, ``run`` and ``status`` of every request. What a run
    has decided stays decided, so repeating finished runs changes nothing.
    """
    use_utc(spark)
    output = output or default_output(spark, "shared_store_update_job", base)
    raw = Tables(spark, base)
    # Ids that a log already names must not come to mean somebody or something new.
    user, hotel, room = {"users": F.col("user_id")}, {"hotels": F.col("hotel_id")}, {"rooms": F.col("room_id")}
    named = highest_named(
        (raw.booking_requests, user | room),
        (raw.search_log, user | hotel),
        (raw.catalog_changes, user | hotel | room),
        (raw.comment_requests, user | {"hotels": plain_bigint(F.col("hotel_id"))}),
        (raw.account_deletions, user),
    )
    ends = [F.lit(c).cast("timestamp") for c in cuts] + [None]

    def decide(stage: tuple, run: int, t: Tables, open_: Open) -> Decided:
        _, log, entity, numbered, decision = stage
        requests = open_(getattr(t, log))
        if entity:
            requests = requests.where(F.col("entity") == entity)
        if ends[run - 1] is not None:
            requests = requests.where(F.col("ts") < ends[run - 1])
        last = max(t.last_id(numbered), named.get(numbered, 0)) if numbered else 0
        decided = decision(t, requests, last)
        decided.outcomes = decided.outcomes.select("request_id", F.lit(run).alias("run"), "status")
        return decided

    for run in range(1, len(ends) + 1):
        for stage in STAGES:
            run_job(spark, base, output, f"store_update_{stage[0]}", partial(decide, stage, run))
    t = Tables(spark, base, output)
    every = [outcomes_of(t, f"store_update_{s[0]}").select(F.lit(s[0]).alias("source"), "request_id", "run", "status") for s in STAGES]
    result = every[0]
    for outcomes in every[1:]:
        result = result.unionByName(outcomes)
    return result
