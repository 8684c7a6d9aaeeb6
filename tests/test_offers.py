"""Missed hotels, the cost of first-come admission and offers nearby, against plain Python."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from lodgekit.operators import nearby
from lodgekit.operators.admission_cost import most_nights
from lodgekit.operators.nearby import nearby_offers
from lodgekit.operators.respelling import missed_hotels
from lodgekit.plans import bookings, catalog
from lodgekit.sources import Tables
from pyspark.sql import functions as F


def fold(text):
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M")
    return re.sub(r"\s+", " ", text.lower().replace("ı", "i")).strip()


def test_missed_spellings(spark):
    hotels = spark.createDataFrame([(1, "İzmir,  Çeşme"), (2, "100% Spa"), (3, None), (4, "IĞDIR")], "id bigint, location string")
    # Destinations as guests may type them, made up for the test.
    typed = ["izmir", "cesme", "izmir, cesme", "Çeşme", "igdir", "%", " ", "́", "ızmır"]
    log = spark.createDataFrame([(n, None, "search", d, "2024-07-01", "2024-07-02", "1") for n, d in enumerate([*typed, "cesme"])], "request_id bigint, user_id bigint, route string, destination string, start_date string, end_date string, people string")
    got = {(r.destination, r.hotel_id): r.searches for r in missed_hotels(log, hotels).collect()}
    assert got == {("izmir", 1): 1, ("cesme", 1): 2, ("izmir, cesme", 1): 1, ("igdir", 4): 1, ("ızmır", 1): 1}


def best_nights(stays):
    """The best choice by trying for each stay in turn whether to take it."""
    stays = sorted(set(stays), key=lambda x: x[1])
    best = {}
    for s, e in stays:
        before = max((n for end, n in best.items() if end <= s), default=0)
        best[e] = max(best.get(e, 0), before + (e - s).days)
    return max(best.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_first_come_cost(spark, scale):
    base = data_dir(scale)
    t = Tables(spark, base)
    price = {r.id: r.price_per_night for r in t.rooms.collect()}
    users = {r.id for r in t.users.collect()}
    held = defaultdict(list)
    for b in t.bookings.collect():
        held[b.room_id].append((b.start_date, b.end_date))
    eligible, sold = defaultdict(list), Counter()
    for r in bookings.admission_outcomes(spark, base).collect():
        s, e = r.start_date, r.end_date
        if r.user_id in users and r.room_id in price and s and e and s < e and abs(price[r.room_id] * (e - s).days) <= Decimal("99999999.99"):
            if not any(a < e and s < b for a, b in held[r.room_id]):
                eligible[r.room_id].append((s, e))
                sold[r.room_id] += (e - s).days if r.status == "accepted" else 0
    want = {(r, len(x), sold[r], best_nights(x), price[r] * (best_nights(x) - sold[r])) for r, x in eligible.items()}
    got = bookings.first_come_cost_job(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(w[3] > w[2] for w in want)


def test_most_nights_tries_every_set(spark):
    import random
    from itertools import combinations

    rng, rows, want = random.Random(5), [], {}
    for room in range(40):
        stays = [(s, s + rng.randint(1, 6)) for s in (rng.randint(0, 12) for _ in range(rng.randint(1, 7)))]
        rows += [(room, *x) for x in stays]
        free = lambda c: all(a[1] <= b[0] or b[1] <= a[0] for a, b in combinations(c, 2))
        want[room] = max(sum(e - s for s, e in c) for n in range(1, len(stays) + 1) for c in combinations(stays, n) if free(c))
    frame = spark.createDataFrame(rows, "room_id bigint, s int, e int").select("room_id", F.date_from_unix_date("s").alias("start_date"), F.date_from_unix_date("e").alias("end_date"))
    assert dict(map(tuple, most_nights(frame).collect())) == want


def km(a, b):
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def nearest(lost, rooms, stays, where):
    """Every room of every hotel, tried for each request."""
    held, out = defaultdict(list), {}
    for room, s, e in stays:
        held[room].append((s, e))
    for request, hotel, capacity, s, e in lost:
        free = [
            (round(km(where[hotel], where[r[1]]), 6), r[1], r[3], r[0]) for r in rooms
            if hotel in where and r[1] in where and r[1] != hotel and r[2] >= capacity and not any(a < e and s < b for a, b in held[r[0]])
        ]
        best = min(free, default=(None,) * 4)
        out[request] = (hotel, best[1], best[0], best[3], best[2])
    return out


def rounded(rows):
    return {r.request_id: (r.hotel_id, r.nearby_hotel_id, None if r.distance_km is None else round(r.distance_km, 6), r.room_id, r.price_per_night) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearby_offers(spark, scale):
    base = data_dir(scale)
    t = Tables(spark, base)
    full = bookings.admission_outcomes(spark, base).collect()
    rooms = [(r.id, r.hotel_id, r.capacity, r.price_per_night) for r in t.rooms.collect()]
    of = {r[0]: r for r in rooms}
    stays = [(b.room_id, b.start_date, b.end_date) for b in t.bookings.collect()] + [(r.room_id, r.start_date, r.end_date) for r in full if r.status == "accepted"]
    alone = {r.request_id for r in bookings.conflict_alternatives_job(spark, base).collect() if r.alternative_room_id is None}
    lost = [(r.request_id, of[r.room_id][1], of[r.room_id][2], r.start_date, r.end_date) for r in full if r.request_id in alone and r.room_id in of]
    where = {r.hotel_id: (r.lat, r.lng) for r in catalog.hotel_markers(spark, base).collect()}
    got = bookings.nearby_offers_job(spark, base).collect()
    assert len(got) == len(lost) and rounded(got) == nearest(lost, rooms, stays, where)


def test_nearby_offers_around_the_globe(spark):
    """Hotels on both sides of the date line, at a pole, at one position, and without any."""
    import datetime as dt

    places = {1: (10.0, 179.9), 2: (10.0, -179.9), 3: (90.0, 0.0), 4: (89.9, 120.0), 5: (10.0, -179.9), 6: (-10.0, 0.0), 7: (10.0, 179.9), 8: (-80.0, 50.0)}
    day = lambda n: dt.date(2024, 7, 1) + dt.timedelta(n)
    rooms = [(10 * h + n, h, 1 + (h + n) % 4, Decimal(50 + (7 * h + 3 * n) % 5)) for h in range(1, 10) for n in range(3)]
    stays = [(r[0], day((r[0] * k) % 17), day((r[0] * k) % 17 + 1 + r[0] % 6)) for r in rooms for k in (1, 5) if r[0] % 7]
    # A hotel only asks for what it cannot offer itself.
    held = defaultdict(list)
    for room, s, e in stays:
        held[room].append((s, e))
    own = lambda h, c, s, e: any(r[1] == h and r[2] >= c and not any(a < e and s < b for a, b in held[r[0]]) for r in rooms)
    asks = [(h, c, day(s), day(s + n)) for h in range(1, 10) for c in (1, 3, 4, 9) for s in (0, 6, 15) for n in (1, 20)]
    lost = [(i, *a) for i, a in enumerate(asks) if not own(*a)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = nearby_offers(
        frame(lost, "request_id bigint, hotel_id bigint, capacity int, start_date date, end_date date"),
        frame(rooms, "id bigint, hotel_id bigint, capacity int, price_per_night decimal(10,2)"),
        frame(stays, "room_id bigint, start_date date, end_date date"),
        frame([(h, *p) for h, p in places.items()], "hotel_id bigint, lat double, lng double"),
    ).collect()
    want = nearest(lost, rooms, stays, places)
    assert len(got) == len(want) > 50 and rounded(got) == want
    assert len({w[1] for w in want.values()}) > 4


def test_rings_ask_no_more_free_times_than_there_are_days(spark, monkeypatch):
    """A hundred rooms with the same calendar count as one, however many there are."""
    import datetime as dt

    asked, ask = [], nearby.with_free_room
    monkeypatch.setattr(nearby, "with_free_room", lambda rows, times: asked.append(times.count()) or ask(rows, times))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = nearby_offers(
        frame([(1, 1, 2, dt.date(2024, 7, 5), dt.date(2024, 7, 6))], "request_id bigint, hotel_id bigint, capacity int, start_date date, end_date date"),
        frame([(n, 2, 2, Decimal(50)) for n in range(100)], "id bigint, hotel_id bigint, capacity int, price_per_night decimal(10,2)"),
        frame([(n, dt.date(2024, 7, 1), dt.date(2024, 7, 3)) for n in range(100)], "room_id bigint, start_date date, end_date date"),
        frame([(1, 10.0, 10.0), (2, 10.0, 10.1)], "hotel_id bigint, lat double, lng double"),
    ).collect()
    assert [(r.nearby_hotel_id, r.room_id) for r in got] == [(2, 0)]
    # Free before the stay and after it.
    assert set(asked) == {2}
