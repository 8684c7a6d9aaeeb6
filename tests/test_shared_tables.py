"""Jobs that share one folder, in any order, repeatedly and at the same time."""

import shutil

import pytest

from compare import rows_of_spark
from conftest import data_dir
from lodgekit.plans import bookings, catalog, reviews
from lodgekit.sources import Tables, TablesChanged, publish, published

JOBS = [
    catalog.user_registration_job, catalog.hotel_change_job, catalog.room_change_job, bookings.booking_admission_job, reviews.comment_ingest_job,
]
LOGS = ["registrations", "catalog_changes", "catalog_changes", "booking_requests", "comment_requests"]
STORED = ["users", "hotels", "rooms", "bookings", "comments"]


def state(spark, base, out):
    t = Tables(spark, base, out)
    return {name: rows_of_spark(getattr(t, name)) for name in STORED}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_jobs_share_a_folder(spark, tmp_path, scale):
    base, out = data_dir(scale), str(tmp_path / "shared")
    first = [rows_of_spark(job(spark, base, out)) for job in JOBS]
    after = state(spark, base, out)
    # Every job continued from the tables that the others had published.
    t, stored = Tables(spark, base, out), Tables(spark, base)
    for name, outcomes in (("users", first[0]), ("comments", first[4])):
        assert sum(after[name].values()) == getattr(stored, name).count() + sum("accepted" in row for row in outcomes)
    assert t.rooms.join(t.hotels.selectExpr("id AS hotel_id"), "hotel_id", "left_anti").isEmpty()
    assert t.bookings.join(t.rooms.selectExpr("id AS room_id"), "room_id", "left_anti").isEmpty()
    accepted = {row[3] for row in first[3] if row[1] == "accepted"}
    assert accepted and accepted <= {r.id for r in t.bookings.select("id").collect()}
    for job, log, outcomes in zip(JOBS, LOGS, first):
        assert sum(outcomes.values()) == len({row[0] for row in outcomes}), log
    version = published(spark, out).version
    assert [rows_of_spark(job(spark, base, out)) for job in reversed(JOBS)] == first[::-1]
    assert state(spark, base, out) == after and published(spark, out).version == version


def test_overlapping_runs_lose_nothing(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "shared")
    begun = Tables(spark, base, out)
    rooms = begun.rooms.where("id <> 1")
    changes = catalog.room_change_job(spark, base, out)
    with pytest.raises(TablesChanged, match="rooms"):
        publish(spark, out, begun.published, {"rooms": rooms}, {}, begun.read)
    assert catalog.room_change_job(spark, base, out).count() == changes.count()

    # Another run admits all bookings while this one decides: it decides again, and sells no night twice.
    from lodgekit.plans import shared

    decided = []
    outcomes = lambda: bookings.booking_admission_job(spark, base, out)

    def slow(t, open_):
        decided.append(rows_of_spark(outcomes()) if not decided else None)
        return shared.Decided(open_(t.booking_requests).selectExpr("request_id", "'late' AS status", "CAST(NULL AS DECIMAL(10,2)) AS total_price", "0L AS booking_id"), added={"bookings": t.bookings.limit(0)})

    shared.run_job(spark, base, out, "booking_admission_job", slow)
    assert len(decided) == 2 and rows_of_spark(outcomes()) == decided[0]


def test_parts_of_many_runs_are_merged(spark, monkeypatch, tmp_path):
    from lodgekit.sources import sinks

    monkeypatch.setattr(sinks, "MERGE_PARTS", 3)
    root = str(tmp_path / "shared")
    sinks.publish_snapshots(spark, root, {"t": spark.range(0, 1)})
    for n in range(1, 12):
        sinks.publish(spark, root, sinks.published(spark, root), {}, {"t": spark.range(n, n + 1)})
        assert sorted(r.id for r in sinks.read_current(spark, root, "t").collect()) == list(range(n + 1))
        # One snapshot and at most two folders on each of three levels.
        kinds = [f.rpartition("/")[2].partition("=")[0] for f in sinks.published(spark, root).tables["t"]]
        assert kinds.count("snapshot") == 1 and kinds.count("part") == n % 3 and kinds.count("merged") == n // 3 % 3 + n // 9
