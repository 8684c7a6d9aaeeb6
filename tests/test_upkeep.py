"""Repaired double bookings and erased accounts, against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lodgekit.functions.jsonvals import parsed
from lodgekit.operators import maintenance as M
from lodgekit.operators import reviews as R
from lodgekit.operators.erasure import TABLES
from lodgekit.operators.repair import double_booking_moves, with_new_rooms
from lodgekit.plans import bookings, catalog
from lodgekit.sources import Tables


def overlap(a, b):
    return a[0] < b[1] and b[0] < a[1]


def repaired(stays, rooms, as_of):
    """Every stay in turn against all that are kept: ``{id: (old room, new room)}``."""
    kept, moving, out = defaultdict(list), [], {}
    for i, room, s, e in stays:
        if s < as_of:
            kept[room].append((s, e))
    for i, room, s, e in sorted(x for x in stays if x[2] >= as_of):
        if any(overlap((s, e), k) for k in kept[room]):
            moving.append((i, room, s, e))
        else:
            kept[room].append((s, e))
    of = {r[0]: r for r in rooms}
    for i, room, s, e in moving:
        _, hotel, capacity, _ = of.get(room, (None, None, None, None))
        fits = sorted((price, r) for r, h, c, price in rooms if hotel is not None and h == hotel and c >= capacity and not any(overlap((s, e), k) for k in kept[r]))
        out[i] = (room, fits[0][1] if fits else None)
        if fits:
            kept[fits[0][1]].append((s, e))
    return out


@pytest.mark.parametrize("scale, as_of", [("sf0.001", "2024-01-01"), ("odd", "2024-01-01"), ("odd", "2025-03-01")])
def test_double_bookings_are_repaired(spark, scale, as_of, tmp_path):
    base, out, day = data_dir(scale), str(tmp_path / "store"), dt.date.fromisoformat(as_of)
    t = Tables(spark, base)
    stays = [(b.id, b.room_id, b.start_date, b.end_date) for b in t.bookings.collect()]
    want = repaired(stays, [(r.id, r.hotel_id, r.capacity, r.price_per_night) for r in t.rooms.collect()], day)
    got = bookings.double_booking_repair_job(spark, base, as_of, out).collect()
    assert len(got) == len(want) and {r.booking_id: (r.room_id, r.new_room_id) for r in got} == want

    after = Tables(spark, base, out).bookings
    assert after.drop("room_id").exceptAll(t.bookings.drop("room_id")).isEmpty() and after.count() == len(stays)
    rooms = {b.id: b.room_id for b in after.collect()}
    assert rooms == {i: want.get(i, (0, None))[1] or room for i, room, _, _ in stays}
    # What found no room before finds none now, and nothing else moves.
    again = bookings.double_booking_repair_job(spark, base, as_of, out)
    assert {r.booking_id for r in again.collect()} <= {i for i, (_, new) in want.items() if new is None}


def test_crowded_hotel_is_repaired(spark):
    """Small hotels with many stays for the same few dates, and a room that no longer exists."""
    import random
    from decimal import Decimal

    rng, day = random.Random(3), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rooms = [(i, 1 + i % 3, rng.randint(1, 3), Decimal(rng.randint(1, 4))) for i in range(1, 16)]
    stays = [(i, rng.randint(1, 17), day(s), day(s + rng.randint(1, 4))) for i, s in enumerate(rng.choices(range(-4, 25), k=400))]
    got = double_booking_moves(
        table := spark.createDataFrame(stays, "id bigint, room_id bigint, start_date date, end_date date"),
        spark.createDataFrame(rooms, "id bigint, hotel_id bigint, capacity int, price_per_night decimal(10,2)"),
        "2024-01-01",
    )
    want = repaired(stays, rooms, day(0))
    assert {r.booking_id: (r.room_id, r.new_room_id) for r in got.collect()} == want
    assert {new is None for _, new in want.values()} == {True, False}
    none = double_booking_moves(table.limit(0), spark.createDataFrame([], "id bigint, hotel_id bigint, capacity int, price_per_night decimal(10,2)"), "2024-01-01")
    assert none.isEmpty() and with_new_rooms(table, none).exceptAll(table).isEmpty()


def message_user(value):
    try:
        x = json.loads(value)
    except (TypeError, ValueError):
        return None
    whole = lambda v: isinstance(v, int) and not isinstance(v, bool)
    return x["user_id"] if isinstance(x, dict) and all(whole(x.get(k)) for k in ("id", "user_id", "room_id")) else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accounts_are_erased(spark, scale, tmp_path):
    base, out = data_dir(scale), str(tmp_path / "store")
    t = Tables(spark, base)
    asked = {r.user_id for r in t.account_deletions.collect()}
    email = {u.id: u.email for u in t.users.collect() if u.id in asked}
    by_email = {e: i for i, e in email.items()}
    owner = {
        "users": lambda r: r.id, "registrations": lambda r: by_email.get(r.email), "login_attempts": lambda r: by_email.get(r.email),
        "booking_events": lambda r: message_user(r.value),
    }
    want, kept = Counter(), {}
    for name in TABLES:
        rows = getattr(t, name).collect()
        users = [owner.get(name, lambda r: r.user_id)(r) for r in rows]
        want.update((u, name) for u in users if u in email)
        kept[name] = Counter(r for r, u in zip(rows, users) if u not in email)
    as_counts = lambda df: {(r.user_id, r.table_name): r.row_count for r in df.collect()}
    assert as_counts(catalog.account_erasure_job(spark, base)) == dict(want)

    # Accounts that were already deleted from the shared tables are still erased from the logs.
    catalog.delete_users(spark, base, out)
    for _ in range(2):
        got = as_counts(catalog.account_erasure_job(spark, base, out))
        assert got == {k: n for k, n in want.items() if k[1] not in ("users", "bookings")}
        after = Tables(spark, base, out)
        assert all(Counter(getattr(after, name).collect()) == kept[name] for name in TABLES)
    assert want


def test_changed_tables_do_not_decide_the_changes_again(spark):
    t = Tables(spark, data_dir("sf0.001"))
    _, *after_hotels = M.apply_hotel_changes(t.catalog_changes, t.users, t.hotels, t.rooms, t.bookings, 10**6)
    _, *after_rooms = M.apply_room_changes(t.catalog_changes, t.users, t.hotels, t.rooms, t.bookings, 10**6)
    for table in after_hotels + after_rooms:
        assert not [f for f in table.inputFiles() if "catalog_changes" in f or "users" in f]


def test_reviews_parse_their_ratings_once(spark):
    requests = Tables(spark, data_dir("sf0.001")).comment_requests

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson")

    assert parsers(R.ingest_comments(requests)) == parsers(requests.select(parsed(F.col("ratings")).alias("v"))) > 0
