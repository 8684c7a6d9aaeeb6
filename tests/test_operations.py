"""Catalog changes and bookings on one time line, against a loop over both logs."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from compare import rows_of_spark
from conftest import data_dir
from lodgekit.plans import operations
from lodgekit.sources import Tables
from test_models import MAX, change_model, day, pdf


def text(v):
    return None if v is None or pd.isna(v) else v


class Model:
    """Hotels, rooms and stays as a loop over the logs changes them."""

    def __init__(self, spark, base, new_room):
        read = lambda name: pdf(spark, base, name)
        self.role = dict(zip(read("users")["id"], read("users")["role"]))
        self.hotels = set(read("hotels")["id"])
        self.rooms = {r.id: dict(hotel_id=r.hotel_id, room_number=r.room_number, type=r.type, price_per_night=r.price_per_night, capacity=r.capacity) for r in read("rooms").itertuples()}
        self.stays = {}
        self.changes = read("catalog_changes").astype(object)
        self.new_room = new_room
        # Row checks that need no other change are those of the separate jobs' model.
        checks = [change_model(self.changes, read("users"), read("hotels"), read("rooms"), e) for e in ("hotel", "room")]
        self.failed = {i: s for c in checks for i, s in c.items() if s not in ("ok", "not_found")}
        self.versions = {i: [(None, None, v)] for i, v in self.rooms.items()}
        self.ends = {}

    def end(self, room, ts):
        del self.rooms[room]
        self.ends[room] = ts
        self.stays.pop(room, None)

    def change(self, c):
        if c.request_id in self.failed:
            return self.failed[c.request_id]
        target = text(c.hotel_id if c.entity == "hotel" else c.room_id)
        if c.entity == "hotel":
            if c.op == "insert":
                self.hotels.add(("new", c.request_id))
            elif target not in self.hotels:
                return "not_found"
            elif c.op == "delete":
                self.hotels.remove(target)
                for room in [i for i, r in self.rooms.items() if r["hotel_id"] == target]:
                    self.end(room, c.ts)
            return "ok"
        fields = dict(room_number=c.room_number, type=c.type, price_per_night=Decimal(c.price_per_night), capacity=int(c.capacity)) if c.op != "delete" else {}
        if c.op == "insert":
            if c.hotel_id not in self.hotels:
                return "not_found"
            target = self.new_room(c)
            self.rooms[target] = dict(hotel_id=c.hotel_id, **fields)
            self.versions[target] = [(c.request_id, c.ts, self.rooms[target])]
        elif target not in self.rooms:
            return "not_found"
        elif c.op == "delete":
            self.end(target, c.ts)
        else:
            self.rooms[target] = self.rooms[target] | fields
            self.versions[target].append((c.request_id, c.ts, self.rooms[target]))
        return "ok"

    def book(self, r):
        s, e = day(text(r.start_date)), day(text(r.end_date))
        room = text(r.room_id)
        if pd.isna(r.user_id):
            return "unauthenticated", None
        if room in (None, 0) or not text(r.start_date) or not text(r.end_date):
            return "missing_fields", None
        if s is None or e is None or s >= e:
            return "invalid_dates", None
        if any(a < e and s < b for a, b, _ in self.stays.get(room, [])):
            return "conflict", None
        if room not in self.rooms:
            return "room_not_found", None
        total = self.rooms[room]["price_per_night"] * (e - s).days
        if r.user_id not in self.role or abs(total) > MAX:
            return "constraint_violation", None
        self.stays.setdefault(room, []).append((s, e, r.request_id))
        return "accepted", total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_a_loop(spark, scale, tmp_path):
    base, out = data_dir(scale), str(tmp_path / "out")
    m = Model(spark, base, lambda c: ("new", c.request_id))
    for b in pdf(spark, base, "bookings").itertuples():
        m.stays.setdefault(b.room_id, []).append((b.start_date, b.end_date, None))
    requests = pdf(spark, base, "booking_requests").drop_duplicates("request_id").astype(object)
    steps = [(c.ts, 0, c.request_id, c) for c in m.changes.itertuples()] + [(r.ts, 1, r.request_id, r) for r in requests.itertuples()]
    want = {}
    for _, kind, i, row in sorted(steps, key=lambda s: s[:3]):
        want["booking" if kind else row.entity, i] = m.book(row) if kind else (m.change(row), None)
    kept = {i for stays in m.stays.values() for *_, i in stays if i is not None}

    got = operations.operations_replay_job(spark, base, out)
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        status, total = want[r.source, r.request_id]
        assert (r.status, r.total_price, r.kept) == (status, total, r.request_id in kept if status == "accepted" else None), r

    t = Tables(spark, base, out)
    assert t.hotels.count() == len(m.hotels) and t.rooms.count() == len(m.rooms)
    assert t.bookings.count() == sum(map(len, m.stays.values()))
    assert spark.read.parquet(f"{out}/events").count() == sum(s == "accepted" for s, _ in want.values())
    # A later run finds nothing to decide.
    assert rows_of_spark(operations.operations_replay_job(spark, base, out)) == rows_of_spark(got)
    assert Tables(spark, base, out).published == t.published


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_room_history_equals_a_loop(spark, scale):
    base = data_dir(scale)
    ids = iter(range(int(pdf(spark, base, "rooms")["id"].max()) + 1, 10**9))
    m = Model(spark, base, lambda c: next(ids))
    for c in sorted(m.changes.itertuples(), key=lambda c: (c.ts, c.request_id)):
        m.change(c)
    want = set()
    for room, versions in m.versions.items():
        for n, (change, ts, v) in enumerate(versions):
            until = versions[n + 1][1] if n + 1 < len(versions) else m.ends.get(room)
            want.add((room, n + 1, change, ts, until, *v.values()))
    got = operations.room_history_job(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_store_equals_loops_over_the_logs(spark, scale, tmp_path):
    from lodgekit.plans import store_update
    from test_models import registration_model

    base, out = data_dir(scale), str(tmp_path / "out")
    m = Model(spark, base, lambda c: ("new", c.request_id))
    users, hotels, rooms = (pdf(spark, base, n) for n in ("users", "hotels", "rooms"))
    for b in pdf(spark, base, "bookings").itertuples():
        m.stays.setdefault(b.room_id, []).append((b.start_date, b.end_date, ("stored", b.user_id)))
    logs = {n: pdf(spark, base, n).drop_duplicates("request_id").sort_values(["ts", "request_id"]) for n in ("registrations", "catalog_changes", "booking_requests", "account_deletions", "comment_requests")}
    asker = dict(zip(logs["booking_requests"]["request_id"], logs["booking_requests"]["user_id"]))
    reviews = {r.request_id: r.status for r in __import__("lodgekit.plans.reviews", fromlist=["x"]).comment_ingest_job(spark, base).collect()}
    want, ends = {}, [pd.Timestamp.min, *map(pd.Timestamp, store_update.CUTS), pd.Timestamp.max]
    for run, (a, b) in enumerate(zip(ends, ends[1:]), 1):
        log = {n: df[(df["ts"] >= a) & (df["ts"] < b)] for n, df in logs.items()}
        for i, status in registration_model(log["registrations"], users).items():
            want["user", i] = (run, status)
        new = log["registrations"][[want["user", i][1] == "accepted" for i in log["registrations"]["request_id"]]]
        users = pd.concat([users, new.assign(id=-new["request_id"])[["id", "email", "role"]]])
        m.role = dict(zip(users["id"], users["role"]))
        for entity in ("hotel", "room"):
            checks = change_model(log["catalog_changes"], users, hotels, rooms, entity)
            m.failed = {i: s for i, s in checks.items() if s not in ("ok", "not_found")}
            for c in log["catalog_changes"].astype(object).itertuples():
                if c.entity == entity:
                    want[entity, c.request_id] = (run, m.change(c))
        for r in log["booking_requests"].astype(object).itertuples():
            want["booking", r.request_id] = (run, m.book(r)[0])
        for i in log["comment_requests"]["request_id"]:
            want["comment", i] = (run, reviews[i])
        for d in log["account_deletions"].itertuples():
            want["deletion", d.request_id] = (run, "ok" if d.user_id in m.role else "not_found")
            m.role.pop(d.user_id, None)
            users = users[users["id"] != d.user_id]
            for room, stays in m.stays.items():
                m.stays[room] = [s for s in stays if (s[2][1] if isinstance(s[2], tuple) else asker[s[2]]) != d.user_id]

    got = store_update.shared_store_update_job(spark, base, output=out)
    assert {(r.source, r.request_id): (r.run, r.status) for r in got.collect()} == want and got.count() == len(want)
    t = Tables(spark, base, out)
    assert (t.users.count(), t.hotels.count(), t.rooms.count()) == (len(users), len(m.hotels), len(m.rooms))
    assert t.bookings.count() == sum(map(len, m.stays.values()))
    if scale == "odd":
        assert rows_of_spark(store_update.shared_store_update_job(spark, base, output=out)) == rows_of_spark(got)
        assert Tables(spark, base, out).published == t.published


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_booking_form_answers(spark, scale):
    from lodgekit.plans import bookings

    base = data_dir(scale)
    price = {r.id: r.price_per_night for r in pdf(spark, base, "rooms").itertuples()}
    stays = list(pdf(spark, base, "bookings").itertuples())
    want = {}
    for r in pdf(spark, base, "booking_requests").drop_duplicates("request_id").astype(object).itertuples():
        s, e, room = day(text(r.start_date)), day(text(r.end_date)), text(r.room_id)
        ids, nights, total = [], None, None
        if not room or not text(r.start_date) or not text(r.end_date):
            status, message = "missing_fields", "Missing required fields: room_id, start_date, end_date"
        elif not s or not e or s >= e:
            status, message = "invalid_dates", "Check-out date must be after the check-in date."
        else:
            ids, nights = sorted(b.id for b in stays if b.room_id == room and b.start_date < e and s < b.end_date), (e - s).days
            total = price[room] * nights if room in price else None
            status, message = ("conflict", "Room not available for the selected dates.") if ids else ("room_not_found", "Room not found.") if total is None else ("too_large", "Server Error") if abs(total) > MAX else ("ok", None)
            total = total if total is not None and abs(total) <= MAX else None
        want[r.request_id] = (status, message, ids, nights, total)
    got = {r[0]: tuple(r)[1:] for r in bookings.booking_request_quotes_with_conflicts(spark, base).collect()}
    assert got == want


def test_latest_before_equals_a_search(spark, monkeypatch):
    from lodgekit.operators.ranking import latest_before

    # One key holds most rows; times repeat; keys and values may be null.
    rows = [(i, None if i % 11 == 0 else 1 if i % 3 else i % 5, i * 7919 % 300) for i in range(900)]
    asked, events = rows[:400], rows[400:]
    schema = "id int, key int, at int"
    got = latest_before(spark.createDataFrame(asked, schema), spark.createDataFrame(events, schema).withColumnRenamed("id", "event"), ["key"], "at", "event")
    want = {i: max(((at2, e) for e, k, at2 in events if k == key and k is not None and at2 <= at), default=(None, None))[1] for i, key, at in asked}
    assert {r.id: r.event for r in got.collect()} == want and None in want.values()


def test_ids_named_in_logs_are_found_in_one_pass_each(spark):
    from pyspark.sql import functions as F

    from lodgekit.operators.timeline import highest_named

    user, room = {"users": F.col("user_id")}, {"rooms": F.col("room_id")}
    bookings = spark.createDataFrame([(3, 8), (None, 9), (5, None)], "user_id bigint, room_id bigint")
    deletions, changes = spark.createDataFrame([(7,), (None,)], "user_id bigint"), spark.createDataFrame([], "hotel_id bigint")
    assert highest_named((bookings, user | room), (deletions, user), (changes, {"hotels": F.col("hotel_id")})) == {"users": 7, "rooms": 9, "hotels": 0}
