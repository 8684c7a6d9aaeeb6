"""Table maintenance as bulk jobs over change logs.

Every change request gets one outcome row. Changes are applied in arrival
order ``(ts, request_id)``; new ids are ``last_id + request_id`` (the stored
maximum by default), which is distinct, above every existing id and the same
on every run without a global sort. Nothing is updated in place: each job returns new
tables, which ``lodgekit.sources.publish_snapshots`` makes visible together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import blank, plain_decimal_10_2, plain_int, utc_date
from lodgekit.session import stored


def _arrival() -> Column:
    return F.struct("ts", "request_id")


def _max_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def assign_ids(new_rows: DataFrame, last_id: int, order: str = "request_id", now: str | None = None) -> DataFrame:
    """Give new rows ids above ``last_id`` and a default ``created_at``.

    ``id = last_id + order`` for a distinct positive ``order`` column: no
    global sort, and the same ids on every run. Keep ``last_id`` as a
    high-water mark; ``max(id)`` would hand out the ids of deleted rows again.
    """
    out = new_rows.withColumn("id", F.lit(last_id) + F.col(order))
    if "created_at" not in new_rows.columns:
        stamp = F.col("ts") if now is None and "ts" in new_rows.columns else F.to_timestamp(F.lit(now))
        out = out.withColumn("created_at", stamp)
    return out


def with_auth(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Adds auth_status for catalog edits: unauthenticated, forbidden (not an admin) or ok."""
    u = users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"), F.lit(True).alias("_known"))
    status = (
        F.when(F.col("user_id").isNull() | F.col("_known").isNull(), "unauthenticated")
        .when(F.coalesce(F.col("_role") != "admin", F.lit(True)), "forbidden")
        .otherwise("ok")
    )
    return changes.join(u, "user_id", "left").withColumn("auth_status", status).drop("_role", "_known")


def authorize_changes(
    catalog_changes: DataFrame, booking_requests: DataFrame, comment_requests: DataFrame, users: DataFrame
) -> DataFrame:
    """source, request_id, status for every write request.

    Catalog edits need an admin known to ``users``; bookings and reviews need
    any signed-in caller (an unknown user is caught later).
    """
    catalog = with_auth(catalog_changes.select("request_id", "user_id"), users).select(
        F.lit("catalog").alias("source"), "request_id", F.col("auth_status").alias("status")
    )

    def signed_in(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "request_id",
            F.when(F.col("user_id").isNull(), "unauthenticated").otherwise("ok").alias("status"),
        )

    bookings = signed_in(booking_requests.select("request_id", "user_id").distinct(), "booking")
    comments = signed_in(comment_requests.select("request_id", "user_id"), "comment")
    return catalog.unionByName(bookings).unionByName(comments)


def catalog_change_audit(catalog_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Catalog change counts per caller, UTC day, entity, operation and authorization outcome."""
    return (
        with_auth(catalog_changes, users)
        .groupBy("user_id", utc_date(F.col("ts")).alias("change_day"), "entity", "op", "auth_status")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def _sorted_rules(*rules: Column) -> Column:
    return F.array_sort(F.array_compact(F.array(*rules)))


def _rule(cond: Column, label: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(label))


def constraint_check(changes: DataFrame, hotels: DataFrame) -> DataFrame:
    """request_id and the sorted ``column:rule`` violations each catalog change would cause."""
    known = hotels.select(F.col("id").alias("hotel_id"), F.lit(True).alias("_hotel_known"))
    c = changes.join(known, "hotel_id", "left")
    hotel = F.col("entity") == "hotel"
    room = F.col("entity") == "room"
    writes = F.col("op").isin("insert", "update")
    target_change = F.col("op").isin("update", "delete")
    insert = F.col("op") == "insert"

    def not_null(col: str, scope: Column) -> Column:
        return _rule(scope & F.col(col).isNull(), f"{col}:not_null")

    def too_long(col: str, limit: int, scope: Column) -> Column:
        return _rule(scope & (F.length(col) > limit), f"{col}:length")

    hw, rw = hotel & writes, room & writes
    rules = [
        not_null("name", hw),
        not_null("location", hw),
        too_long("name", 255, hw),
        not_null("room_number", rw),
        not_null("type", rw),
        not_null("price_per_night", rw),
        not_null("capacity", rw),
        too_long("room_number", 50, rw),
        too_long("type", 100, rw),
        _rule(rw & F.col("price_per_night").isNotNull() & plain_decimal_10_2(F.col("price_per_night")).isNull(), "price_per_night:type"),
        _rule(rw & F.col("capacity").isNotNull() & plain_int(F.col("capacity")).isNull(), "capacity:type"),
        not_null("hotel_id", room & insert),
        _rule(room & insert & F.col("hotel_id").isNotNull() & F.col("_hotel_known").isNull(), "hotel_id:foreign_key"),
        not_null("hotel_id", hotel & target_change),
        not_null("room_id", room & target_change),
    ]
    return c.select("request_id", _sorted_rules(*rules).alias("violations"))


_NO_ARRIVAL = "struct<ts:timestamp,request_id:bigint>"


def _or_null(df: DataFrame, name: str) -> Column:
    """Column ``name``, an arrival, or null where ``df`` has none."""
    return F.col(name) if name in df.columns else F.lit(None).cast(_NO_ARRIVAL).alias(name)


def resolve_changes(checked: DataFrame, stored_ids: DataFrame, target: str, new_base: int) -> DataFrame:
    """Finish the outcome of each change: the row checks' status, else not_found or ok.

    ``checked`` has request_id, ts, op, ``target`` and ``status`` (a failed
    row check, or NULL). An insert that passed gets the id ``new_base +
    request_id``. An update or delete finds its target when it is stored, or
    was created by an earlier ok insert, and no earlier ok delete removed
    it. Updates never change existence, so only the first valid delete per
    target matters and no sequential fold is needed. Adds ``_target`` (the
    id changed or created, for ok rows), ``_deleted_at`` and ``arrival``.

    Two optional columns refine this: ``ends_at`` on both sides, the arrival of a
    change that removes the row from outside, and ``new_id`` of inserts.
    """
    arrival = F.struct("ts", "request_id")
    x = checked.withColumn("arrival", arrival)
    new_id = F.col("new_id") if "new_id" in checked.columns else F.lit(new_base) + F.col("request_id")
    inserts = x.where((F.col("op") == "insert") & F.col("status").isNull())
    known = stored_ids.select(F.col("id").alias("_tid"), F.lit(None).cast(_NO_ARRIVAL).alias("_created_at"), _or_null(stored_ids, "ends_at").alias("_ends_at")).unionByName(
        inserts.select(new_id.alias("_tid"), F.col("arrival").alias("_created_at"), _or_null(x, "ends_at").alias("_ends_at"))
    ).withColumn("_known", F.lit(True))
    edits = x.where(F.col("op") != "insert").withColumn("_tid", F.col(target)).join(known, "_tid", "left")
    alive_before = F.coalesce(
        F.col("_known") & (F.col("_created_at").isNull() | (F.col("_created_at") < F.col("arrival")))
        & (F.col("_ends_at").isNull() | (F.col("arrival") < F.col("_ends_at"))),
        F.lit(False),
    )
    edits = edits.withColumn("_alive_before", alive_before)
    first_delete = (
        edits.where((F.col("op") == "delete") & F.col("status").isNull() & F.col("_alive_before"))
        .groupBy("_tid")
        .agg(F.min("arrival").alias("_deleted_at"))
    )
    edits = edits.join(first_delete, "_tid", "left")
    alive = F.col("_alive_before") & (F.col("_deleted_at").isNull() | (F.col("arrival") <= F.col("_deleted_at")))
    edits = edits.withColumn(
        "status", F.coalesce(F.col("status"), F.when(alive, F.lit("ok")).otherwise(F.lit("not_found")))
    ).withColumn("_target", F.when(F.col("status") == "ok", F.col("_tid")))
    ins = x.where(F.col("op") == "insert").withColumn("status", F.coalesce(F.col("status"), F.lit("ok")))
    ins = ins.withColumn("_target", F.when(F.col("status") == "ok", new_id))
    ins = ins.withColumn("_deleted_at", F.lit(None).cast(_NO_ARRIVAL))
    keep = x.columns + ["_target", "_deleted_at"]
    return ins.select(*keep).unionByName(edits.select(*keep))


def _apply_edits(
    stored: DataFrame, resolved: DataFrame, fields: list[str], insert_cols: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """New table rows and the deleted ids after applying ok inserts, updates and deletes."""
    ok = resolved.where(F.col("status") == "ok")
    inserted = ok.where(F.col("op") == "insert").select(
        F.col("_target").alias("id"), *[col.alias(name) for name, col in insert_cols.items()], F.col("ts").alias("created_at")
    )
    table = stored.select(*inserted.columns).unionByName(inserted)
    latest = (
        ok.where(F.col("op") == "update")
        .groupBy(F.col("_target").alias("id"))
        .agg(F.max_by(F.struct(*[F.col(f"_new_{f}").alias(f) for f in fields]), F.col("arrival")).alias("_upd"))
    )
    deleted = ok.where(F.col("op") == "delete").select(F.col("_target").alias("id")).distinct()
    table = table.join(deleted, "id", "left_anti").join(latest, "id", "left")
    table = table.select(
        *[
            F.when(F.col("_upd").isNotNull(), F.col(f"_upd.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
            for c in stored.columns
        ]
    )
    return table, deleted


HOTEL_FIELDS = ["name", "location", "description"]
ROOM_FIELDS = ["room_number", "type", "price_per_night", "capacity"]


def check_hotel_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """The hotel changes with the new values as ``_new_…`` and the first failing check that needs no hotel, or null."""
    c = with_auth(changes.where(F.col("entity") == "hotel"), users)
    writes = F.col("op").isin("insert", "update")
    missing = (writes & (F.col("name").isNull() | F.col("location").isNull())) | (
        F.col("op").isin("update", "delete") & F.col("hotel_id").isNull()
    )
    status = F.when(F.col("auth_status") != "ok", F.col("auth_status")).when(missing, F.lit("missing_fields"))
    return c.select("request_id", "ts", "op", "hotel_id", status.alias("status"), *[F.col(f).alias(f"_new_{f}") for f in HOTEL_FIELDS])


def check_room_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """The room changes with the new values as ``_new_…`` and the first failing check that needs no hotel or room, or null."""
    c = with_auth(changes.where(F.col("entity") == "room"), users)
    writes = F.col("op").isin("insert", "update")
    ins = F.col("op") == "insert"
    missing = (
        (writes & (F.col("room_number").isNull() | F.col("type").isNull() | F.col("price_per_night").isNull() | F.col("capacity").isNull()))
        | (ins & F.col("hotel_id").isNull())
        | (F.col("op").isin("update", "delete") & F.col("room_id").isNull())
    )
    price = plain_decimal_10_2(F.col("price_per_night"))
    capacity = plain_int(F.col("capacity"))
    invalid = writes & (price.isNull() | capacity.isNull())
    c = c.withColumn(
        "status",
        F.when(F.col("auth_status") != "ok", F.col("auth_status"))
        .when(missing, F.lit("missing_fields"))
        .when(invalid, F.lit("invalid_value")),
    )
    return c.select(
        "request_id", "ts", "op", "room_id", "status", F.col("hotel_id").alias("_new_hotel_id"),
        F.col("room_number").alias("_new_room_number"), F.col("type").alias("_new_type"),
        price.alias("_new_price_per_night"), capacity.alias("_new_capacity"),
    )


def edit_hotels(hotels: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hotels after the ok changes, and the ids deleted."""
    return _apply_edits(hotels.select("id", *HOTEL_FIELDS, "created_at"), resolved, HOTEL_FIELDS, {f: F.col(f"_new_{f}") for f in HOTEL_FIELDS})


def edit_rooms(rooms: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rooms after the ok changes, and the ids deleted."""
    new = {f: F.col(f"_new_{f}") for f in ["hotel_id", *ROOM_FIELDS]}
    return _apply_edits(rooms.select("id", "hotel_id", *ROOM_FIELDS, "created_at"), resolved, ROOM_FIELDS, new)


def apply_hotel_changes(
    changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame, last_id: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply hotel inserts, updates and deletes in arrival order.

    Returns (outcomes, hotels, rooms, bookings); a delete cascades to the
    hotel's rooms and their bookings. Reviews live elsewhere and stay.
    """
    base = _max_id(hotels) if last_id is None else last_id
    # Checked once: inserts, edits and deletes are resolved apart. Decided once: the outcomes and each of the new tables read it.
    checked = stored(check_hotel_changes(changes, users))
    resolved = stored(resolve_changes(checked, hotels, "hotel_id", base))
    new_hotels, deleted = edit_hotels(hotels, resolved)
    gone_rooms = rooms.join(deleted.select(F.col("id").alias("hotel_id")), "hotel_id", "left_semi").select("id")
    new_rooms = rooms.join(gone_rooms, "id", "left_anti")
    new_bookings = bookings.join(gone_rooms.select(F.col("id").alias("room_id")), "room_id", "left_anti")
    outcomes = resolved.select("request_id", "status", F.col("_target").alias("hotel_id"))
    return outcomes, new_hotels, new_rooms, new_bookings


def apply_room_changes(
    changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame, last_id: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply room inserts, updates and deletes in arrival order; returns (outcomes, rooms, bookings).

    Numbers must be plain text: a price with at most two fraction digits
    fitting DECIMAL(10,2), an integer capacity. An update replaces all four
    fields but never moves a room or reprices its bookings; a delete removes
    the room's bookings.
    """
    base = _max_id(rooms) if last_id is None else last_id
    known_hotels = hotels.select(F.col("id").alias("_new_hotel_id"), F.lit(True).alias("_hotel_known"))
    c = check_room_changes(changes, users).join(known_hotels, "_new_hotel_id", "left")
    lost = (F.col("op") == "insert") & F.col("_hotel_known").isNull()
    c = c.withColumn("status", F.coalesce("status", F.when(lost, F.lit("not_found")))).drop("_hotel_known")
    # Checked once: inserts, edits and deletes are resolved apart. Decided once: the outcomes and both new tables read it.
    resolved = stored(resolve_changes(stored(c), rooms, "room_id", base))
    new_rooms, deleted = edit_rooms(rooms, resolved)
    new_bookings = bookings.join(deleted.select(F.col("id").alias("room_id")), "room_id", "left_anti")
    outcomes = resolved.select("request_id", "status", F.col("_target").alias("room_id"))
    return outcomes, new_rooms, new_bookings


def register_users(registrations: DataFrame, users: DataFrame, last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sign-ups in arrival order; returns (outcomes without passwords, new users rows).

    The first use of an email wins, byte for byte: a request is accepted
    when its email is neither stored nor used by an earlier request that
    passed the field and role checks.
    """
    base = _max_id(users) if last_id is None else last_id
    role = F.coalesce(F.col("role"), F.lit("user"))
    pre = (
        F.when(blank(F.col("name")) | blank(F.col("email")) | blank(F.col("password")), F.lit("missing_fields"))
        .when(~role.isin("user", "admin"), F.lit("invalid_role"))
    )
    r = registrations.withColumn("status", pre).withColumn("_role", role).withColumn("arrival", _arrival())
    stored = users.select("email").distinct().withColumn("_stored", F.lit(True))
    first = r.where(F.col("status").isNull()).groupBy("email").agg(F.min("arrival").alias("_first"))
    x = r.join(stored, "email", "left").join(first, "email", "left")
    status = F.coalesce(
        F.col("status"),
        F.when(F.col("_stored").isNotNull() | (F.col("arrival") != F.col("_first")), F.lit("email_taken")),
        F.lit("accepted"),
    )
    x = x.withColumn("status", status).withColumn(
        "user_id", F.when(F.col("status") == "accepted", F.lit(base) + F.col("request_id"))
    )
    outcomes = x.select("request_id", "status", "user_id", "name", "email", F.col("_role").alias("role"))
    new_users = x.where(F.col("status") == "accepted").select(
        F.col("user_id").alias("id"), "name", "email", "password", F.col("_role").alias("role"), F.col("ts").alias("created_at")
    )
    return outcomes, new_users


def delete_users(users: DataFrame, bookings: DataFrame, user_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete accounts and their bookings; returns (outcomes, users, bookings).

    ``user_ids`` is a one-column DataFrame of ids to delete. Outcomes list
    each deleted (existing) user with the number of bookings removed.
    Reviews live in another store and are untouched.
    """
    # Found once: the outcomes and both new tables read them.
    ids = stored(user_ids.select(F.col(user_ids.columns[0]).alias("id")).distinct().join(users.select("id"), "id", "left_semi"))
    removed = (
        bookings.join(ids.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("bookings_removed"))
    )
    outcomes = ids.select(F.col("id").alias("user_id")).join(removed, "user_id", "left").select(
        "user_id", F.coalesce(F.col("bookings_removed"), F.lit(0)).cast("bigint").alias("bookings_removed")
    )
    new_users = users.join(ids, "id", "left_anti")
    new_bookings = bookings.join(ids.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return outcomes, new_users, new_bookings


# Declared limits of the stored tables, as (table, column, maximum length in code points).
LENGTH_LIMITS = [
    ("users", "name", 255), ("users", "email", 255), ("users", "password", 255), ("users", "role", 50),
    ("hotels", "name", 255), ("rooms", "room_number", 50), ("rooms", "type", 100),
]
NOT_NULL = {
    "users": ["name", "email", "password", "role"],
    "hotels": ["name", "location"],
    "rooms": ["hotel_id", "room_number", "type", "price_per_night", "capacity"],
    "bookings": ["user_id", "room_id", "start_date", "end_date", "total_price"],
    "comments": [],
}


def _duplicated(df: DataFrame, col: str, flag: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg((F.count(F.lit(1)) > 1).alias(flag))
    return df.join(counts, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_table(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``violations``: the sorted rule names a row of table ``name`` breaks."""
    x = _duplicated(df, "id", "_dup_id")
    rules = [_rule(F.col(c).isNull(), "not_null") for c in NOT_NULL[name]]
    rules += [_rule(F.length(c) > n, "length") for t, c, n in LENGTH_LIMITS if t == name]
    rules.append(_rule(F.col("_dup_id"), "primary_key"))
    if name == "users":
        x = _duplicated(x, "email", "_dup_email")
        rules.append(_rule(~F.col("role").isin("admin", "user"), "role"))
        rules.append(_rule(F.col("_dup_email"), "unique_email"))
    if name == "bookings":
        rules.append(_rule(F.col("start_date") >= F.col("end_date"), "dates"))
    for fk, parent in parents.items():
        flag = f"_fk_{fk}"
        keys = parent.select(F.col("id").alias(fk)).distinct().withColumn(flag, F.lit(True))
        x = x.join(keys, fk, "left")
        rules.append(_rule(F.col(fk).isNotNull() & F.col(flag).isNull(), "foreign_key"))
    out = x.withColumn("violations", F.array_distinct(_sorted_rules(*rules)))
    return out.select(*df.columns, "violations")


def load_core_tables(users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """Each core table with its ``violations`` column, checked against the parents as read."""
    return {
        "users": check_table("users", users, {}),
        "hotels": check_table("hotels", hotels, {}),
        "rooms": check_table("rooms", rooms, {"hotel_id": hotels}),
        "bookings": check_table("bookings", bookings, {"user_id": users, "room_id": rooms}),
    }


def load_summary(checked: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows_read, rows_quarantined for every checked table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.size("violations") > 0, 1)).alias("rows_quarantined"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined")
        for name, df in checked.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_kind(changes: DataFrame, op: str) -> DataFrame:
    return changes.where(F.col("op") == op)


def insert_hotels(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the hotel inserts of a change log; see ``apply_hotel_changes``."""
    return apply_hotel_changes(_one_kind(changes, "insert"), users, hotels, rooms, bookings)


def update_hotels(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the hotel updates (every editable field is replaced)."""
    return apply_hotel_changes(_one_kind(changes, "update"), users, hotels, rooms, bookings)


def delete_hotels(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the hotel deletes, cascading to rooms and their bookings."""
    return apply_hotel_changes(_one_kind(changes, "delete"), users, hotels, rooms, bookings)


def insert_rooms(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the room inserts (under existing hotels); see ``apply_room_changes``."""
    return apply_room_changes(_one_kind(changes, "insert"), users, hotels, rooms, bookings)


def update_rooms(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the room updates; rooms never move and bookings are never repriced."""
    return apply_room_changes(_one_kind(changes, "update"), users, hotels, rooms, bookings)


def delete_rooms(changes: DataFrame, users: DataFrame, hotels: DataFrame, rooms: DataFrame, bookings: DataFrame):
    """Apply only the room deletes, removing their bookings."""
    return apply_room_changes(_one_kind(changes, "delete"), users, hotels, rooms, bookings)
