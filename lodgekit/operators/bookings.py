"""Booking requests: validation, conflicts, quotes and first-come admission.

Admission gives each request the first failing status of::

    unauthenticated, missing_fields, invalid_dates, conflict,
    room_not_found, constraint_violation, else accepted

in arrival order ``(ts, request_id)``. Only *accepted* requests block later
ones, which makes admission a sequential fold within each room: a lag or a
self anti join over earlier requests rejects requests that overlap only
rejected ones.

The plan keeps every step but the fold declarative:

1. row-local checks (caller, fields, dates);
2. conflicts with stored stays: one lookup of the free gap between a
   room's stays that holds the request's first night;
3. room and user lookups and the exact total, as joins;
4. of what remains, the earliest claim to each room and pair of dates goes
   through the fold: hash-partitioned on the room, sorted by arrival, one pass
   per partition in ``mapInPandas``. Both its input and its state are bounded
   by a room's calendar, not by how many requests the room receives;
5. every request that an earlier accepted stay overlaps is a conflict, found
   by a join on room and date bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import blank, exact_day, exact_total, fits_money, search_span, utc_date
from lodgekit.operators.intervals import DEFAULT_BUCKET_DAYS, free_gap_buckets, mark_free, overlap_join, stay_span
from lodgekit.session import stored

STATUSES = (
    "unauthenticated",
    "missing_fields",
    "invalid_dates",
    "conflict",
    "room_not_found",
    "constraint_violation",
    "accepted",
)


REQUEST_COLUMNS = ["request_id", "ts", "user_id", "room_id", "start_date", "end_date"]

#: Days per bucket of the free gaps that requests are looked up in. A gap has a row in each bucket that it touches, and
#: free times often last for months; a request meets at most half as many gaps of its room as a bucket has days.
GAP_BUCKET_DAYS = 64


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a request.

    Rows sharing a request_id are exact copies, so a hash ``distinct`` over
    the request's columns removes them with a map-side partial aggregate
    (``dropDuplicates`` on the id alone would plan a sort-based aggregate).
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def typed_requests(requests: DataFrame) -> DataFrame:
    """Adds parsed ``start``/``end`` dates and the input-check status (NULL when the input is fine)."""
    start = exact_day(F.col("start_date"))
    end = exact_day(F.col("end_date"))
    return requests.withColumn("start", start).withColumn("end", end).withColumn(
        "input_status", input_status(F.col("room_id"), F.col("start_date"), F.col("end_date"), F.col("start"), F.col("end"))
    )


def input_status(room_id: Column, start_text: Column, end_text: Column, start: Column, end: Column) -> Column:
    """missing_fields or invalid_dates, the checks made before any lookup; NULL when both pass."""
    return (
        F.when(room_id.isNull() | (room_id == 0) | blank(start_text) | blank(end_text), F.lit("missing_fields"))
        .when(start.isNull() | end.isNull() | (start >= end), F.lit("invalid_dates"))
    )


def validate_bookings(requests: DataFrame) -> DataFrame:
    """request_id and status (missing_fields, invalid_dates or ok) for each distinct request."""
    t = typed_requests(distinct_requests(requests))
    return t.select("request_id", F.coalesce("input_status", F.lit("ok")).alias("status"))


def booking_conflicts(requests: DataFrame, bookings: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Stored bookings each request collides with: request_id, booking_id, room_id.

    Dates are read as a search reads them: reversed ranges are swapped and
    a zero-length range occupies one night. Earlier requests never block here.
    """
    t = typed_requests(distinct_requests(requests)).where(
        F.col("room_id").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
    )
    lo, hi = search_span(F.col("start"), F.col("end"))
    req = t.select("request_id", "room_id", lo.alias("_lo"), hi.alias("_hi"))
    b = bookings.select(
        F.col("id").alias("booking_id"), F.col("room_id").alias("_b_room"), F.col("start_date"), F.col("end_date")
    )
    return overlap_join(req, b, "room_id", "_b_room", ("_lo", "_hi"), ("start_date", "end_date"), bucket_days).select(
        "request_id", "booking_id", "room_id"
    )


def quote_bookings(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """List price × nights for each well-formed request, or room_not_found / too_large."""
    t = typed_requests(distinct_requests(requests)).where(F.col("input_status").isNull())
    r = rooms.select(F.col("id").alias("room_id"), "price_per_night")
    q = t.join(r, "room_id", "left").withColumn("nights", F.datediff("end", "start"))
    total = exact_total(F.col("price_per_night"), F.col("nights"))
    status = (
        F.when(F.col("price_per_night").isNull(), "room_not_found")
        .when(~fits_money(total), "too_large")
        .otherwise("quoted")
    )
    return q.select(
        "request_id",
        "room_id",
        "nights",
        status.alias("status"),
        F.when(status == "quoted", total.cast("decimal(10,2)")).alias("total_price"),
    )


#: What the booking form shows for each status of ``booking_form_answers``.
FORM_MESSAGES = {
    "missing_fields": "Missing required fields: room_id, start_date, end_date",
    "invalid_dates": "Check-out date must be after the check-in date.",
    "conflict": "Room not available for the selected dates.",
    "room_not_found": "Room not found.",
    "too_large": "Server Error",
}


def booking_form_answers(requests: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """What the booking form needs per request: stored bookings in the way, nights, total, status and the message to show.

    The quote is given on a conflict too. Requests that fail the input checks have neither conflicts nor a quote.
    """
    t = typed_requests(distinct_requests(requests)).select("request_id", "room_id", "start", "end", "input_status")
    hits = booking_conflicts(requests, bookings).groupBy("request_id").agg(F.sort_array(F.collect_list("booking_id")).alias("ids"))
    x = t.join(rooms.select(F.col("id").alias("room_id"), "price_per_night"), "room_id", "left").join(hits, "request_id", "left")
    sound = F.col("input_status").isNull()
    nights = F.when(sound, F.datediff("end", "start"))
    x = x.withColumn("nights", nights).withColumn("conflict_ids", F.coalesce(F.when(sound, F.col("ids")), F.array().cast("array<bigint>")))
    total = exact_total(F.col("price_per_night"), F.col("nights"))
    status = (
        F.when(~sound, F.col("input_status"))
        .when(F.size("conflict_ids") > 0, "conflict")
        .when(F.col("price_per_night").isNull(), "room_not_found")
        .when(~fits_money(total), "too_large")
        .otherwise("ok")
    )
    messages = F.create_map(*(F.lit(x) for pair in FORM_MESSAGES.items() for x in pair))
    x = x.withColumn("status", status)
    return x.select("request_id", "status", F.try_element_at(messages, F.col("status")).alias("message"), "conflict_ids", "nights", F.when(fits_money(total), total.cast("decimal(10,2)")).alias("total_price"))


def _fold_partition_fn():
    """The per-partition admission pass, built as a closure so executors receive it by value.

    The pass reads rows sorted by room and arrival and keeps the accepted stays
    of the current room as two sorted lists; since accepted stays never
    overlap, a new stay overlaps one iff it overlaps its neighbour on either
    side of its start. It returns the accepted rows.
    """
    from bisect import bisect_right

    def fold(batches):
        room = None
        starts: list = []
        ends: list = []
        for pdf in batches:
            taken = []
            for r, s, e in zip(pdf["room_id"].tolist(), pdf["s"].tolist(), pdf["e"].tolist()):
                if r != room:
                    room, starts, ends = r, [], []
                k = bisect_right(starts, s)
                free = (k == 0 or ends[k - 1] <= s) and (k == len(starts) or starts[k] >= e)
                if free:
                    starts.insert(k, s)
                    ends.insert(k, e)
                taken.append(free)
            yield pdf[taken]

    return fold


def first_claims(pending: DataFrame) -> DataFrame:
    """The earliest request that could be accepted for each room and pair of dates.

    Once it is decided, every later request for the same dates conflicts:
    with it, or with the stay that blocked it. So no other can be accepted, and
    there are no more of these rows than the room's calendar has pairs of dates.
    """
    first = F.min(F.struct("at", "request_id")).alias("first")
    return pending.where("can_hold").groupBy("room_id", "s", "e").agg(first).select("room_id", "first.at", "first.request_id", "s", "e")


def fold_admission(pending: DataFrame) -> DataFrame:
    """The ids of the requests that an earlier accepted one blocks.

    ``pending`` needs request_id, at (arrival as a number), room_id, s, e (day
    numbers) and can_hold (the request would be accepted if nothing earlier
    blocked it). Only first claims go through the sequential pass; its accepted
    stays are then joined to all requests by room and date.
    """
    columns = "room_id bigint, at bigint, request_id bigint, s int, e int"
    ordered = first_claims(pending).repartition("room_id").sortWithinPartitions("room_id", "at", "request_id")
    day = F.date_from_unix_date
    accepted = ordered.mapInPandas(_fold_partition_fn(), columns).select(
        F.col("room_id").alias("_room"), F.struct("at", "request_id").alias("_first"), day("s").alias("_from"), day("e").alias("_to")
    )
    asked = pending.select("request_id", "room_id", F.struct("at", "request_id").alias("_me"), day("s").alias("_lo"), day("e").alias("_hi"))
    pairs = overlap_join(asked, accepted, "room_id", "_room", ("_lo", "_hi"), ("_from", "_to"))
    return pairs.where(F.col("_first") < F.col("_me")).select("request_id").distinct()


def prepare_admission(
    requests: DataFrame,
    users: DataFrame,
    rooms: DataFrame | None,
    bookings: DataFrame,
    bucket_days: int = GAP_BUCKET_DAYS,
) -> DataFrame:
    """Everything admission knows before the fold, per distinct request.

    Adds ``pre_status`` (a status decided without the fold, or NULL),
    ``free_status`` (the status if no earlier accepted stay blocks it),
    ``total`` (NULL if it is no amount that can be stored) and the day numbers ``s``/``e``.
    """
    t = typed_requests(requests)
    r = stay_span(bookings)
    if rooms is not None:
        # Stays of rooms that are gone still conflict, which is checked before whether the room exists.
        r = rooms.select(F.col("id").alias("room_id"), "price_per_night").join(r, "room_id", "full")
    u = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user_ok"))
    x = t.join(r, "room_id", "left").join(u, "user_id", "left")
    x = mark_free(x, None, free_gap_buckets(bookings, bucket_days=bucket_days), lo="start", hi="end", flag="_free", bucket_days=bucket_days)
    x = x.withColumn("_stored_conflict", (F.col("start") < F.col("end")) & ~F.col("_free"))
    total = exact_total(F.col("price_per_night"), F.datediff("end", "start"))
    pre = (
        F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
        .when(F.col("input_status").isNotNull(), F.col("input_status"))
        .when(F.col("_stored_conflict"), F.lit("conflict"))
    )
    free = (
        F.when(F.col("price_per_night").isNull(), F.lit("room_not_found"))
        .when(F.col("_user_ok").isNull() | ~fits_money(total), F.lit("constraint_violation"))
        .otherwise(F.lit("accepted"))
    )
    return x.select(
        "request_id",
        "ts",
        "user_id",
        "room_id",
        "start",
        "end",
        pre.alias("pre_status"),
        free.alias("free_status"),
        F.when(fits_money(total), total.cast("decimal(10,2)")).alias("total"),
        F.unix_date("start").alias("s"),
        F.unix_date("end").alias("e"),
    )


def admit_bookings(
    requests: DataFrame,
    users: DataFrame,
    rooms: DataFrame | None,
    bookings: DataFrame,
    first_new_id: Column | int | None = None,
    bucket_days: int = GAP_BUCKET_DAYS,
) -> DataFrame:
    """Admit or reject each distinct request in arrival order.

    Returns request_id, ts, user_id, room_id, start_date, end_date, status,
    total_price, booking_id and eligible: whether the request would be accepted
    if there were no other. New booking ids are ``first_new_id +
    request_id``: distinct, above every stored id when ``first_new_id`` is
    the stored maximum, and the same on every run. Without it the stored
    maximum is read from ``bookings``.

    Without ``rooms`` each request brings the ``price_per_night`` of its room
    (null if there is none), and no request is repeated.
    """
    if first_new_id is None:
        first_new_id = bookings.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # Read three times below: by the first claims, by the join that finds blocked requests, and for the result.
    prepared = stored(prepare_admission(requests if rooms is None else distinct_requests(requests), users, rooms, bookings, bucket_days))
    pending = prepared.where(F.col("pre_status").isNull()).withColumns(
        {"can_hold": F.col("free_status") == "accepted", "at": F.coalesce(F.unix_micros("ts"), F.lit(-(2**63)))}
    )
    x = prepared.join(fold_admission(pending).withColumn("later_conflict", F.lit(True)), "request_id", "left")
    status = F.coalesce(
        F.col("pre_status"), F.when(F.col("later_conflict"), F.lit("conflict")), F.col("free_status")
    )
    accepted = status == "accepted"
    return x.select(
        "request_id",
        "ts",
        "user_id",
        "room_id",
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
        status.alias("status"),
        F.when(accepted, F.col("total")).alias("total_price"),
        F.when(accepted, F.lit(first_new_id).cast("bigint") + F.col("request_id")).alias("booking_id"),
        (F.col("pre_status").isNull() & (F.col("free_status") == "accepted")).alias("eligible"),
    )


def accepted_bookings(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as rows of the bookings table, created at arrival time."""
    return outcomes.where(F.col("status") == "accepted").select(
        F.col("booking_id").alias("id"),
        "user_id",
        "room_id",
        "start_date",
        "end_date",
        "total_price",
        F.col("ts").alias("created_at"),
    )


def admission_outcome_summary(outcomes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Admission outcomes per (hotel of the requested room, UTC request day, status)."""
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id")
    return (
        outcomes.join(r, "room_id", "left")
        .groupBy("hotel_id", utc_date(F.col("ts")).alias("request_day"), "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def room_contention(outcomes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per existing requested room: requests, accepted, conflicts and the conflict share."""
    r = rooms.select(F.col("id").alias("room_id"))
    return (
        outcomes.where(F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
            F.count(F.when(F.col("status") == "conflict", 1)).alias("conflicts"),
        )
        .join(r, "room_id", "left_semi")
        .withColumn("conflict_share", F.col("conflicts").cast("double") / F.col("requests").cast("double"))
    )


def booking_history(bookings: DataFrame, rooms: DataFrame, hotels: DataFrame, user_ids: list[int] | None = None) -> DataFrame:
    """Each user's bookings with hotel name and room type, numbered latest check-in first.

    Numbering is range-partitioned (see ``ranking.positions_within``), so a
    guest with a very long history does not become one task.
    """
    from lodgekit.operators.ranking import positions_within

    b = bookings
    if user_ids is not None:
        b = b.where(F.col("user_id").isin(list(user_ids)))
    r = rooms.select(F.col("id").alias("room_id"), "hotel_id", F.col("type").alias("room_type"))
    h = hotels.select(F.col("id").alias("hotel_id"), F.col("name").alias("hotel_name"))
    joined = b.withColumnRenamed("id", "booking_id").join(r, "room_id", "inner").join(h, "hotel_id", "inner")
    ranked = positions_within(joined, "user_id", [F.col("start_date").desc(), F.col("booking_id").desc()])
    return ranked.select(
        "booking_id",
        "user_id",
        "room_id",
        "start_date",
        "end_date",
        "total_price",
        "created_at",
        "hotel_name",
        "room_type",
        "position",
    )


def request_contention_runs(requests: DataFrame) -> DataFrame:
    """Split each room's well-formed requests into independent runs of overlapping dates."""
    from lodgekit.operators.intervals import connected_runs

    t = typed_requests(distinct_requests(requests)).where(F.col("input_status").isNull())
    return connected_runs(
        t.select("request_id", "room_id", F.col("start").alias("start"), F.col("end").alias("end")),
        "room_id",
        "start",
        "end",
        "request_id",
    ).select("request_id", "room_id", "run_id", "run_size")
