"""Property tests of admission on generated request tables (all values made up for the tests)."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from golden import tables
from lodgekit.operators import bookings as B
from test_models import admission_model

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE = dt.date(2024, 7, 10)

day_text = st.one_of(
    st.integers(0, 30).map(lambda n: (BASE + dt.timedelta(days=n)).isoformat()),
    st.sampled_from(["2024-02-30", "2024/07/12", " 2024-07-12", "", None, "soon"]),
)
request = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 2, 3, 77])),
    st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 4, 99])),
    day_text,
    day_text,
    st.integers(0, 5),
)


def frame(spark, rows):
    data = [(i + 1, T0 + dt.timedelta(minutes=m), u, r, s, e) for i, (u, r, s, e, m) in enumerate(rows)]
    data += data[:2]
    return spark.createDataFrame(
        data, "request_id bigint, ts timestamp, user_id bigint, room_id bigint, start_date string, end_date string"
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(request, min_size=1, max_size=25))
def test_admission_properties(spark, rows):
    users, hotels, rooms, bookings, _ = tables(spark)
    req = frame(spark, rows)
    got = B.admit_bookings(req, users, rooms, bookings).toPandas()
    want = admission_model(req.toPandas(), users.toPandas(), rooms.toPandas(), bookings.toPandas())
    assert {r.request_id: (r.status, r.total_price) for r in got.itertuples()} == want
    held = [(r.room_id, r.start_date, r.end_date) for r in bookings.toPandas().itertuples()]
    held += [(r.room_id, r.start_date, r.end_date) for r in got[got["status"] == "accepted"].itertuples()]
    for i, (ra, sa, ea) in enumerate(held):
        for rb, sb, eb in held[i + 1:]:
            assert not (ra == rb and sa < eb and sb < ea), "accepted stays overlap"


def test_admission_does_not_depend_on_partitioning(spark):
    import os

    from conftest import data_dir
    from lodgekit.sources import Tables

    t = Tables(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        out = B.admit_bookings(t.booking_requests.repartition(int(n)), t.users, t.rooms, t.bookings)
        results.append(pd.DataFrame(out.select("request_id", "status", "total_price", "booking_id").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = (r.sort_values(0).reset_index(drop=True) for r in results)
    assert a.equals(b) and os.environ["TEST_DATA_DIR"]


def test_admission_does_not_depend_on_the_width_of_gap_buckets(spark):
    users, _, rooms, _, _ = tables(spark)
    # Two stays a month apart: some of the free time between them lies in other buckets than its first night.
    stays = spark.createDataFrame([(1, dt.date(2024, 7, 1), dt.date(2024, 7, 5)), (1, dt.date(2024, 8, 5), dt.date(2024, 8, 9))], "room_id long, start_date date, end_date date")
    days = [("2024-07-05", "2024-07-07"), ("2024-07-20", "2024-07-30"), ("2024-08-01", "2024-08-05"), ("2024-08-04", "2024-08-06")]
    asked = frame(spark, [(1, 1, a, b, n) for n, (a, b) in enumerate(days)])
    for width in (3, B.GAP_BUCKET_DAYS):
        got = {r.request_id: r.status for r in B.admit_bookings(asked, users, rooms, stays, 0, bucket_days=width).collect()}
        assert got == {1: "accepted", 2: "accepted", 3: "accepted", 4: "conflict"}, width


def test_repeated_dates_do_not_grow_the_sequential_pass(spark):
    rows = [(1, n, n, 10 * (n % 3), 10 * (n % 3) + 5, n % 7 > 0) for n in range(600)]
    pending = spark.createDataFrame(rows, "room_id long, at long, request_id long, s int, e int, can_hold boolean")
    first = {(r.s, r.request_id) for r in B.first_claims(pending).collect()}
    assert first == {(0, 3), (10, 1), (20, 2)}
    assert B.fold_admission(pending).count() == 596  # all but the three accepted and request 0, which came before them
