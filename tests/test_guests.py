"""Reviews, searches and recommendations by guest, against plain Python."""

from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest

from conftest import data_dir
from lodgekit.operators import similarity
from lodgekit.operators.ranking import latest_before
from lodgekit.plans import bookings, catalog, reviews
from test_models import admission_model, day, pdf


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_verified_reviews(spark, scale):
    base = data_dir(scale)
    hotel_of = dict(pdf(spark, base, "rooms")[["id", "hotel_id"]].itertuples(index=False))
    ends = defaultdict(list)
    for b in pdf(spark, base, "bookings").itertuples():
        ends[b.user_id, hotel_of.get(b.room_id)].append(b.end_date)
    want = {}
    for c in pdf(spark, base, "comments").astype(object).itertuples():
        hotel = None if pd.isna(c.hotel_id) else c.hotel_id
        before = [e for e in ends.get((c.user_id, hotel), []) if e <= c.created_at.date()] if hotel else []
        want[c[1]] = (hotel, c.user_id, bool(before), max(before, default=None))
    got = {r[0]: tuple(r)[1:] for r in reviews.verified_reviews_job(spark, base).collect()}
    assert got == want and any(v[2] for v in want.values())


def test_only_searched_pieces_of_locations_are_kept(spark):
    from lodgekit.operators.attribution import searched_grams

    locations = spark.createDataFrame([("istanbul",), ("izmir",)], "location_lc string")
    asked = spark.createDataFrame([(1, "ist"), (2, "ist"), (2, ""), (3, "rom")], "user_id bigint, gram string")
    got = sorted(map(tuple, searched_grams(locations, asked).select("location_lc", "gram").collect()))
    assert got == [("istanbul", ""), ("istanbul", "ist"), ("izmir", "")]


def test_bookings_and_searches_with_gaps_are_linked_as_others(spark):
    from lodgekit.operators.attribution import attribute_bookings

    at = lambda column: f"timestamp_seconds({column}) AS ts"
    accepted = spark.createDataFrame([(1, 100, 7, 1), (2, 100, None, 1), (3, 100, 7, 2), (4, 100, 7, 9), (5, 5, 7, 1), (6, None, 7, 1), (7, 100, 8, 1)], "request_id bigint, s bigint, user_id bigint, room_id bigint")
    searches = [(11, 10, 7, "ISTAN"), (12, 20, 7, "%"), (12, 20, 7, "%"), (13, 30, None, "istan"), (14, 40, 7, " "), (15, 50, 7, None), (16, 20, 7, "rome"), (17, 99, 8, "b_l")]
    log = spark.createDataFrame(searches, "request_id bigint, s bigint, user_id bigint, destination string")
    log = log.selectExpr("request_id", at("s"), "user_id", "destination", "'search' AS route", "'2024-05-01' AS start_date", "'2024-05-02' AS end_date", "'2' AS people")
    rooms = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, hotel_id bigint")
    hotels = spark.createDataFrame([(1, "Istanbul"), (2, None)], "id bigint, location string")
    got = attribute_bookings(accepted.selectExpr("request_id", at("s"), "user_id", "room_id"), log, rooms, hotels).collect()
    none = (None, None, None)
    assert {r[0]: tuple(r)[1:] for r in got} == {
        1: (7, 1, 12, "%", 80), 2: (None, 1, *none), 3: (7, 2, *none), 4: (7, None, *none), 5: (7, 1, *none), 6: (7, 1, *none), 7: (8, 1, 17, "b_l", 1),
    }
    assert len(got) == 7


@pytest.mark.parametrize("many", [0, 3, 200])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_similar_hotels(spark, scale, many, monkeypatch):
    monkeypatch.setattr(similarity, "MANY", many)
    base = data_dir(scale)
    hotel_of = dict(pdf(spark, base, "rooms")[["id", "hotel_id"]].itertuples(index=False))
    guests = defaultdict(set)
    for b in pdf(spark, base, "bookings").itertuples():
        if b.room_id in hotel_of:
            guests[hotel_of[b.room_id]].add(b.user_id)
    want = set()
    for h, own in guests.items():
        scores = sorted((-len(own & g) / len(own | g), o, len(own & g)) for o, g in guests.items() if o != h and own & g)
        want |= {(h, n, o, shared, -s) for n, (s, o, shared) in enumerate(scores[:10], 1)}
    got = catalog.similar_hotels_job(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_sets_of_busy_guests_are_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MANY", 2)
    spread, parts = similarity.spread_before_expansion, []

    def noted(df, *keys):
        parts.append(spread(df, *keys))
        return parts[-1]

    monkeypatch.setattr(similarity, "spread_before_expansion", noted)
    # Guest g stays at every hotel whose number g divides.
    stays = [(g, h) for h in range(1, 61) for g in range(1, 21) if h % g == 0]
    bookings = spark.createDataFrame(stays, "user_id bigint, room_id bigint")
    rooms = spark.createDataFrame([(h, h) for h in range(1, 61)], "id bigint, hotel_id bigint")
    got = {(r.hotel_id, r.position): (r.similar_hotel_id, r.shared_guests) for r in similarity.similar_hotels(bookings, rooms).collect()}
    assert got[60, 1] == (30, 7) and len(got) == 600
    assert [p.rdd.getNumPartitions() for p in parts] == [8]


def test_each_round_reads_only_the_gaps_of_its_rooms(spark, monkeypatch):
    from lodgekit.operators import alternatives

    check, read = alternatives.mark_free, []

    def noted(candidates, spans, gaps, **how):
        read.append(gaps.select("_g_key").distinct().count())
        return check(candidates, spans, gaps, **how)

    monkeypatch.setattr(alternatives, "FIRST_ROUND", 1)
    monkeypatch.setattr(alternatives, "mark_free", noted)
    rooms = spark.range(1, 9).selectExpr("id", "1L AS hotel_id", "2 AS capacity", "CAST(id AS DECIMAL(10,2)) AS price_per_night")
    # All rooms are free from the 3rd on, the last of them for longer.
    stays = rooms.selectExpr("id AS room_id", "DATE'2024-05-01' AS start_date", "DATE'2024-05-03' AS end_date").unionByName(
        rooms.selectExpr("id AS room_id", "IF(id = 8, DATE'2024-05-15', DATE'2024-05-05') AS start_date", "DATE'2024-05-20' AS end_date")
    )
    wanted = spark.sql("SELECT 1L AS hotel_id, 2 AS capacity, DATE'2024-05-10' AS start_date, DATE'2024-05-12' AS end_date")
    assert [r.alternative_room_id for r in alternatives.cheapest_free_rooms(wanted, rooms, stays).collect()] == [8]
    assert read == [1, 1, 2, 4]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alternatives_for_conflicts(spark, scale, monkeypatch):
    from lodgekit.operators import alternatives

    monkeypatch.setattr(alternatives, "FIRST_ROUND", 1)
    base = data_dir(scale)
    tables = [pdf(spark, base, n) for n in ("booking_requests", "users", "rooms", "bookings")]
    requests, _, rooms, stored = tables
    status = admission_model(*tables)
    stays, asked = defaultdict(list), {r.request_id: r for r in requests.astype(object).itertuples()}
    for b in stored.itertuples():
        stays[b.room_id].append((b.start_date, b.end_date))
    for i, (s, _) in status.items():
        if s == "accepted":
            stays[asked[i].room_id].append((day(asked[i].start_date), day(asked[i].end_date)))
    room = {r.id: r for r in rooms.itertuples()}
    cheapest = sorted(room.values(), key=lambda r: (r.price_per_night, r.id))
    want = set()
    for i, (s, _) in status.items():
        if s == "conflict":
            r, a, b = room.get(asked[i].room_id), day(asked[i].start_date), day(asked[i].end_date)
            fits = (c for c in cheapest if r and c.hotel_id == r.hotel_id and c.capacity >= r.capacity and not any(x < b and a < y for x, y in stays[c.id]))
            found = next(fits, None)
            want.add((i, asked[i].room_id, found and found.id, found and found.price_per_night))
    got = bookings.conflict_alternatives_job(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(w[2] for w in want)


def test_rows_that_an_as_of_join_sorts_are_kept_compressed(spark):
    rows = spark.range(20_000).selectExpr("id % 5 AS user_id", "id AS at", "repeat('Istanbul ', 20) AS search")
    found = latest_before(rows.select("user_id", "at"), rows, ["user_id"], "at", "search")
    folders = {f.rsplit("/", 1)[0].removeprefix("file:") for f in found.inputFiles()}
    assert folders and found.where("search IS NULL").isEmpty()
    # As plain text the searches alone take 3.6 MB.
    assert sum(f.stat().st_size for d in folders for f in Path(d).iterdir()) < 1_000_000
