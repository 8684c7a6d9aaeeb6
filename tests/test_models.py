"""Sequential jobs against plain-Python models of their rules, over whole test tables."""

import datetime as dt
import re
from decimal import Decimal

import pandas as pd
import pytest

from conftest import data_dir
from lodgekit.plans import bookings as PB
from lodgekit.plans import catalog as PC
from lodgekit.sources import Tables

MAX = Decimal("99999999.99")


def day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def pdf(spark, base, name):
    return getattr(Tables(spark, base), name).toPandas()


def admission_model(req, users, rooms, bookings):
    req = req.drop_duplicates("request_id").sort_values(["ts", "request_id"])
    user_ids = set(users["id"])
    price = dict(zip(rooms["id"], rooms["price_per_night"]))
    held = {}
    for r in bookings.itertuples():
        held.setdefault(r.room_id, []).append((r.start_date, r.end_date))
    out = {}
    for r in req.itertuples():
        s, e = day(r.start_date), day(r.end_date)
        room = None if pd.isna(r.room_id) else int(r.room_id)
        if pd.isna(r.user_id):
            out[r.request_id] = ("unauthenticated", None)
        elif room in (None, 0) or not r.start_date or not r.end_date:
            out[r.request_id] = ("missing_fields", None)
        elif s is None or e is None or s >= e:
            out[r.request_id] = ("invalid_dates", None)
        elif any(a < e and s < b for a, b in held.get(room, [])):
            out[r.request_id] = ("conflict", None)
        elif room not in price:
            out[r.request_id] = ("room_not_found", None)
        else:
            total = price[room] * (e - s).days
            if int(r.user_id) not in user_ids or abs(total) > MAX:
                out[r.request_id] = ("constraint_violation", None)
            else:
                out[r.request_id] = ("accepted", total)
                held.setdefault(room, []).append((s, e))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_admission_equals_sequential_model(spark, scale):
    base = data_dir(scale)
    want = admission_model(*(pdf(spark, base, n) for n in ("booking_requests", "users", "rooms", "bookings")))
    got = PB.booking_admission_job(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.status, r.total_price) == want[r.request_id], r.request_id
    accepted = [r.booking_id for r in got if r.status == "accepted"]
    stored_max = pdf(spark, base, "bookings")["id"].max()
    assert len(set(accepted)) == len(accepted) and min(accepted) > stored_max


def registration_model(regs, users):
    taken = set(users["email"])
    out = {}
    for r in regs.sort_values(["ts", "request_id"]).itertuples():
        role = "user" if r.role is None else r.role
        if not r.name or not r.email or not r.password:
            out[r.request_id] = "missing_fields"
        elif role not in ("user", "admin"):
            out[r.request_id] = "invalid_role"
        elif r.email in taken:
            out[r.request_id] = "email_taken"
        else:
            out[r.request_id] = "accepted"
            taken.add(r.email)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registration_equals_sequential_model(spark, scale):
    base = data_dir(scale)
    want = registration_model(pdf(spark, base, "registrations"), pdf(spark, base, "users"))
    got = {r.request_id: r.status for r in PC.user_registration_job(spark, base).collect()}
    assert got == want


def change_model(changes, users, hotels, rooms, entity):
    role = dict(zip(users["id"], users["role"]))
    hotel_ids = set(hotels["id"])
    alive = set(hotels["id"] if entity == "hotel" else rooms["id"])
    base = max(alive) if alive else 0
    out = {}
    plain_dec = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
    for c in changes[changes["entity"] == entity].sort_values(["ts", "request_id"]).itertuples():
        target = c.hotel_id if entity == "hotel" else c.room_id
        target = None if pd.isna(target) else int(target)
        uid = None if pd.isna(c.user_id) else int(c.user_id)
        if uid is None or uid not in role:
            out[c.request_id] = "unauthenticated"
            continue
        if role[uid] != "admin":
            out[c.request_id] = "forbidden"
            continue
        if entity == "hotel":
            missing = (c.op in ("insert", "update") and (c.name is None or c.location is None)) or (
                c.op in ("update", "delete") and target is None)
            invalid = False
        else:
            missing = (c.op in ("insert", "update") and any(
                v is None for v in (c.room_number, c.type, c.price_per_night, c.capacity))) or (
                c.op == "insert" and pd.isna(c.hotel_id)) or (c.op in ("update", "delete") and target is None)
            invalid = c.op in ("insert", "update") and not missing and (
                not plain_dec.fullmatch(c.price_per_night) or abs(Decimal(c.price_per_night)) > MAX
                or not re.fullmatch(r"-?[0-9]+", c.capacity) or not -2**31 <= int(c.capacity) < 2**31)
        if missing:
            out[c.request_id] = "missing_fields"
        elif invalid:
            out[c.request_id] = "invalid_value"
        elif c.op == "insert":
            if entity == "room" and int(c.hotel_id) not in hotel_ids:
                out[c.request_id] = "not_found"
            else:
                out[c.request_id] = "ok"
                alive.add(base + c.request_id)
        elif target not in alive:
            out[c.request_id] = "not_found"
        else:
            out[c.request_id] = "ok"
            if c.op == "delete":
                alive.discard(target)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("entity", ["hotel", "room"])
def test_change_log_equals_sequential_model(spark, scale, entity):
    base = data_dir(scale)
    want = change_model(*(pdf(spark, base, n) for n in ("catalog_changes", "users", "hotels", "rooms")), entity)
    job = PC.hotel_change_job if entity == "hotel" else PC.room_change_job
    got = {r.request_id: r.status for r in job(spark, base).collect()}
    assert got == want


def occupied_nights(spark, base, as_of, before=None):
    """Per hotel with rooms: nights taken among the next 30, counted night by night, and nights there are."""
    hotel_of = {r.id: r.hotel_id for r in Tables(spark, base).rooms.collect()}
    taken = {h: 0 for h in hotel_of.values()}
    nights = {as_of + dt.timedelta(n) for n in range(30)}
    for b in Tables(spark, base).bookings.collect():
        if before is None or b.created_at is None or b.created_at < before:
            stay = {b.start_date + dt.timedelta(n) for n in range((b.end_date - b.start_date).days)}
            taken[hotel_of[b.room_id]] += len(nights & stay)
    return {h: (n, 30 * list(hotel_of.values()).count(h)) for h, n in taken.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_occupancy_reports_equal_a_count_by_night(spark, scale):
    from lodgekit.plans import occupancy

    base = data_dir(scale)
    want = occupied_nights(spark, base, dt.date(2024, 7, 1))
    got = {r.hotel_id: r for r in occupancy.nightly_occupancy_job(spark, base).collect()}
    assert {h: (r.total_booked_days, r.total_possible_days) for h, r in got.items()} == want
    low = {h for h, (n, of) in want.items() if n / of < 0.2}
    assert {h for h, r in got.items() if r.low_occupancy} == low
    assert all(f"{100 * want[h][0] / want[h][1]:.1f}"[:-1] in got[h].alert_message for h in low)
    assert {r.hotel_id for r in occupancy.low_occupancy_alerts(spark, base).collect()} == low

    day = dt.date(2024, 6, 20)
    back = {r.hotel_id: (r.total_booked_days, r.total_possible_days) for r in occupancy.occupancy_backfill(spark, base).where("as_of = '2024-06-20'").collect()}
    assert back == occupied_nights(spark, base, day, dt.datetime(2024, 6, 20))
