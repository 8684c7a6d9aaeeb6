"""Streams fed in two files across a restart equal the batch result."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from compare import diff, rows_of_spark
from lodgekit.operators import events as E
from lodgekit.operators import reviews as R
from lodgekit.plans import bookings as PB
from lodgekit.sources import Tables
from lodgekit.streaming import admission, events, reviews

STATIC = ["users", "hotels", "rooms", "bookings", "comments"]


def split_source(name, order):
    """A fresh source folder with the static tables and the first half of ``name``; returns (folder, add_rest)."""
    base = data_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="lodgekit-stream-src-")
    for t in STATIC:
        shutil.copy(os.path.join(base, f"{t}.parquet"), os.path.join(src, f"{t}.parquet"))
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, f"{name}-0001.parquet"))

    def add_rest():
        pq.write_table(table.slice(half), os.path.join(src, f"{name}-0002.parquet"))

    return src, add_rest


def same(a, b):
    extra, missing = diff(rows_of_spark(a), rows_of_spark(b))
    assert not extra and not missing, (extra, missing)


def test_admission_stream_survives_restart(spark):
    src, add_rest = split_source("booking_requests", ["ts", "request_id"])
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    first = admission.booking_admission_stream(spark, src, out).count()
    add_rest()
    got = admission.booking_admission_stream(spark, src, out)
    want = PB.booking_admission_job(spark, data_dir("sf0.001"))
    assert 0 < first < got.count()
    same(got, want)
    accepted = want.where("status = 'accepted'")
    same(admission.admitted(spark, out).selectExpr("id AS booking_id", "total_price"), accepted.select("booking_id", "total_price"))


def in_files(name, order, count):
    """A fresh source folder with the static tables; the returned function adds the next of ``count`` files of ``name``."""
    base, src = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lodgekit-stream-src-")
    for t in STATIC:
        shutil.copy(os.path.join(base, f"{t}.parquet"), src)
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // count)
    files = iter(range(count))

    def add():
        n = next(files)
        pq.write_table(table.slice(n * size, size), os.path.join(src, f"{name}-{n:04d}.parquet"))

    return src, add


def test_notifications_survive_stops_on_either_side(spark):
    src, add = in_files("booking_requests", ["ts", "request_id"], 3)
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    add()
    # Admission alone, then its consumer alone; both are stopped in between.
    for start in (admission.start_admission, admission.start_notifications):
        query = start(spark, src, out)
        query.processAllAvailable()
        query.stop()
    first = admission.notifications(spark, out).count()
    add()
    # A message is delivered again, as after a write that broke off.
    messages = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/events").limit(5).collect()
    both = [admission.start_notifications(spark, src, out), admission.start_admission(spark, src, out)]
    both[1].processAllAvailable()
    both[0].stop()
    add()
    both[1].processAllAvailable()
    both[1].stop()
    spark.createDataFrame(messages, "booking_id bigint, value string").write.parquet(f"{out}/events/again")
    got = admission.booking_notification_service(spark, src, out)
    accepted = PB.booking_admission_job(spark, data_dir("sf0.001")).where("status = 'accepted'")
    assert 0 < first < got.count() and messages
    same(got.select("booking_id", "total_price"), accepted.select("booking_id", "total_price"))
    t = Tables(spark, src)
    rooms = t.rooms.join(t.hotels.selectExpr("id AS hotel_id", "name"), "hotel_id", "left").selectExpr("id AS room_id", "room_number", "hotel_id", "name")
    assert got.join(rooms, ["room_id", "room_number", "hotel_id"]).where("hotel_name <=> name").count() == got.count()


def test_consumer_survives_restart(spark):
    src, add_rest = split_source("booking_events", ["received_at", "delivery_tag"])
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    events.booking_event_consumer(spark, src, out)
    add_rest()
    got = events.booking_event_consumer(spark, src, out)
    decoded = E.decode_booking_events(Tables(spark, data_dir("sf0.001")).booking_events)
    same(got, E.notifications(decoded))
    same(events.quarantined(spark, out), E.malformed_messages(decoded))
    same(events.booking_event_rate(spark, src), E.event_rate(decoded))


def test_review_streams_survive_restart(spark):
    src, add_rest = split_source("comment_requests", ["ts", "request_id"])
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    reviews.comment_ingest_stream(spark, src, out + "/ingest")
    reviews.rating_stats_stream(spark, src, out + "/stats")
    add_rest()
    t = Tables(spark, data_dir("sf0.001"))
    outcomes = R.ingest_comments(t.comment_requests)
    same(reviews.comment_ingest_stream(spark, src, out + "/ingest"), outcomes)
    same(reviews.rating_stats_stream(spark, src, out + "/stats"),
         R.rating_stats(t.comments.unionByName(R.accepted_comments(outcomes))))


@pytest.mark.parametrize("as_of", ["2024-07-01", "2025-01-15"])
def test_occupancy_stream_counts_each_booking_once(spark, as_of):
    src, add_rest = split_source("booking_events", ["received_at", "delivery_tag"])
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    events.occupancy_stream(spark, src, as_of, output=out)
    add_rest()
    got = events.occupancy_stream(spark, src, as_of, output=out)
    from lodgekit.operators.occupancy import occupancy_report

    t = Tables(spark, data_dir("sf0.001"))
    firsts = E.first_deliveries(E.decode_booking_events(t.booking_events).dropna(subset=["start_date", "end_date"])).withColumnRenamed("booking_id", "id")
    want = occupancy_report(t.hotels, t.rooms, firsts, as_of).drop("name")
    same(got, want)


def test_replica_merge_appends_once(spark):
    from lodgekit.plans import events as PE

    replica = tempfile.mkdtemp(prefix="lodgekit-replica-") + "/bookings"
    first = PE.booking_replica_merge(spark, data_dir("sf0.001"), replica).count()
    again = PE.booking_replica_merge(spark, data_dir("sf0.001"), replica)
    assert again.count() == first == again.select("id").distinct().count()
    assert first == PE.booking_replica_merge(spark, data_dir("sf0.001")).count()


def test_admission_job_appends_accepted(spark):
    from lodgekit.sources import read_parts

    out = tempfile.mkdtemp(prefix="lodgekit-admission-")
    outcomes = PB.booking_admission_job(spark, data_dir("sf0.001"), out)
    accepted = outcomes.where("status = 'accepted'").count()
    assert read_parts(spark, f"{out}/bookings").count() == accepted
    assert spark.read.parquet(f"{out}/events").count() == accepted


def test_broker_adapter_feeds_the_consumer(spark):
    from pyspark.sql import functions as F

    from lodgekit.sources import broker_booking_events

    base = data_dir("sf0.001")
    # A broker-shaped stream built from the queue export: partition 0, offsets in receipt order.
    src = tempfile.mkdtemp(prefix="lodgekit-broker-")
    t = Tables(spark, base).booking_events
    t.select(
        F.lit(0).alias("partition"), F.col("delivery_tag").alias("offset"),
        F.col("received_at").alias("timestamp"), F.col("value").cast("binary").alias("value"),
    ).write.parquet(src + "/feed")
    stream = spark.readStream.schema("partition int, offset bigint, timestamp timestamp, value binary").parquet(src + "/feed")
    got = events.booking_event_consumer(spark, base, source=broker_booking_events(stream))
    same(got, E.notifications(E.decode_booking_events(t)))


def test_snapshots_switch_together(spark):
    from lodgekit.sources import publish_snapshots, read_current

    root = tempfile.mkdtemp(prefix="lodgekit-snap-")
    a = spark.range(3).toDF("id")
    publish_snapshots(spark, root, {"hotels": a, "rooms": a})
    publish_snapshots(spark, root, {"rooms": spark.range(5).toDF("id")})
    assert read_current(spark, root, "hotels").count() == 3
    assert read_current(spark, root, "rooms").count() == 5


def test_streams_read_folders_that_spark_wrote(spark):
    src = tempfile.mkdtemp(prefix="lodgekit-stream-src-")
    for name in (*STATIC, "booking_requests"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{src}/{name}.parquet")
    want = PB.booking_admission_job(spark, data_dir("sf0.001"))
    same(admission.booking_admission_stream(spark, src), want)
    same(PB.booking_admission_job(spark, src), want)


def test_jobs_see_what_earlier_runs_wrote(spark):
    from lodgekit.plans import catalog as PC
    from lodgekit.plans import occupancy as PO

    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lodgekit-jobs-")
    signed_up = PC.user_registration_job(spark, base, out)
    first = signed_up.where("status = 'accepted'").count()
    assert first > 0
    same(PC.user_registration_job(spark, base, out), signed_up)
    users = Tables(spark, base, out).users
    assert users.count() == users.select("id").distinct().count() == Tables(spark, base).users.count() + first

    once = PB.booking_admission_job(spark, base, f"{out}/admission")
    held = Tables(spark, base, f"{out}/admission").bookings.count()
    assert held == Tables(spark, base).bookings.count() + once.where("status = 'accepted'").count()
    same(PB.booking_admission_job(spark, base, f"{out}/admission"), once)
    assert Tables(spark, base, f"{out}/admission").bookings.count() == held
    for _ in range(2):
        PO.nightly_occupancy_job(spark, base, output=f"{out}/nightly")


def test_job_outputs_are_written(spark):
    from lodgekit.plans import catalog as PC
    from lodgekit.plans import occupancy as PO
    from lodgekit.plans import reviews as PV
    from lodgekit.sources import read_current, read_parts

    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="lodgekit-jobs-")
    summary = {r.table_name: r for r in PC.load_core_tables(spark, base, f"{out}/load").collect()}
    quarantined = spark.read.parquet(f"{out}/load/quarantine")
    assert quarantined.count() == sum(r.rows_quarantined for r in summary.values())
    assert read_current(spark, f"{out}/load", "bookings").count() == (
        summary["bookings"].rows_read - summary["bookings"].rows_quarantined
    )
    outcomes = PC.hotel_change_job(spark, base, f"{out}/hotels")
    assert spark.read.parquet(f"{out}/hotels/outcomes").count() == outcomes.count()
    for name in ("hotels", "rooms", "bookings"):
        assert read_current(spark, f"{out}/hotels", name).count() > 0
    accepted = PC.user_registration_job(spark, base, f"{out}/users").where("status = 'accepted'").count()
    assert read_parts(spark, f"{out}/users/users").count() == accepted
    stored = PV.comment_ingest_job(spark, base, f"{out}/reviews").where("status = 'accepted'").count()
    assert read_parts(spark, f"{out}/reviews/comments").count() == stored
    PO.occupancy_backfill(spark, base, output=f"{out}/backfill")
    assert spark.read.parquet(f"{out}/backfill").select("as_of").distinct().count() == 61


def test_stream_keeps_running_from_the_command_line(spark, monkeypatch):
    from lodgekit import __main__ as cli

    src, add_rest = split_source("booking_events", ["received_at", "delivery_tag"])
    out = tempfile.mkdtemp(prefix="lodgekit-stream-out-")
    pauses = []

    def pause(seconds):
        pauses.append(seconds)
        if len(pauses) == 1:
            add_rest()
        else:
            raise KeyboardInterrupt

    monkeypatch.setattr(cli, "sleep", pause)
    with pytest.raises(KeyboardInterrupt):
        cli.main(["booking_event_consumer", src, "--output", out, "--every", "5"])
    assert pauses == [5, 5]
    decoded = E.decode_booking_events(Tables(spark, data_dir("sf0.001")).booking_events)
    same(events.booking_event_consumer(spark, src, out), E.notifications(decoded))
