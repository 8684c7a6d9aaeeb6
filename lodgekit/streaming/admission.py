"""Booking admission over an unbounded stream of requests, and the notifications that follow from it.

Each micro-batch is decided by the batch operator, against the stored stays
and those accepted in earlier micro-batches. These lie in parts by room, of which a
micro-batch reads only those of its own rooms. A request that was decided before is
recognized by its id, so a repeated delivery changes nothing. Within a micro-batch the
order is ``(ts, request_id)``; a later one always comes after an earlier one.

The decisions of a micro-batch are written first, and once. Its stays and queue
messages follow from what was written, also when it is replayed after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgekit.operators.bookings import accepted_bookings, admit_bookings
from lodgekit.operators.events import EVENT_FIELDS, decode_booking_events, encode_booking_events
from lodgekit.session import use_utc
from lodgekit.sources import load_stream, load_table
from lodgekit.streaming.common import (
    MergedTable,
    default_output,
    distinct_requests_stream,
    run_until_caught_up,
    start_stream,
    write_batch,
)

DECISION_SCHEMA = (
    "request_id bigint, ts timestamp, user_id bigint, room_id bigint, start_date date, end_date date, "
    "status string, total_price decimal(10,2), booking_id bigint"
)
STAY_SCHEMA = "room_id bigint, start_date date, end_date date"
NOTIFICATION_SCHEMA = (
    "room_id bigint, start_date date, end_date date, user_id bigint, total_price decimal(10,2), created_at timestamp, "
    "booking_id bigint, room_number string, hotel_id bigint, hotel_name string"
)


def _decisions(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/decisions", DECISION_SCHEMA)


def _notifications(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/notifications", NOTIFICATION_SCHEMA)


def _admission(spark: SparkSession, base: str, out: str) -> Callable[[DataFrame, int], None]:
    """What admission does with a micro-batch of requests that no earlier one had."""
    users, rooms, stored = (load_table(spark, base, n) for n in ("users", "rooms", "bookings"))
    first_new_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    columns = ["room_id", "start_date", "end_date"]
    stays = MergedTable(spark, f"{out}/stays", STAY_SCHEMA, start=lambda: stored.select(columns), key="room_id")
    decisions = _decisions(spark, out)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes = admit_bookings(batch, users, rooms, stays.before(batch_id, batch.select("room_id")), first_new_id)
        accepted = accepted_bookings(decisions.add(outcomes.drop("eligible"), batch_id))
        stays.add(accepted.select(columns), batch_id)
        write_batch(encode_booking_events(accepted), f"{out}/events", batch_id)
        batch.unpersist()

    return on_batch


def _requests(spark: SparkSession, base: str, max_files_per_trigger: int | None, source: DataFrame | None) -> DataFrame:
    return distinct_requests_stream(source if source is not None else load_stream(spark, base, "booking_requests", max_files_per_trigger))


def booking_admission_stream(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Admit the request stream under ``base`` until caught up; returns every decision so far.

    ``output`` holds the checkpoint, the decisions and the queue ``events``; ``admitted``
    reads the accepted bookings. Calling again with the same ``output`` resumes where
    the previous run stopped. Without it, a fresh folder under the session's
    work folder is used. ``source`` replaces the file stream of requests.
    """
    use_utc(spark)
    out = output or default_output(spark, "booking_admission_stream", base)
    run_until_caught_up(_requests(spark, base, max_files_per_trigger, source), f"{out}/checkpoint", _admission(spark, base, out))
    return _decisions(spark, out).rows().select("request_id", "status", "total_price", "booking_id")


def admitted(spark: SparkSession, output: str) -> DataFrame:
    """Every booking that the stream has accepted so far, as rows of the bookings table."""
    return accepted_bookings(_decisions(spark, output).rows())


def start_admission(spark: SparkSession, base: str, output: str, every: str = "1 second", source: DataFrame | None = None) -> StreamingQuery:
    """Admit requests as they arrive, until the returned query is stopped; each accepted booking goes to the queue ``output/events``."""
    use_utc(spark)
    return start_stream(_requests(spark, base, None, source), f"{output}/checkpoint", _admission(spark, base, output), every)


def start_notifications(spark: SparkSession, base: str, output: str, every: str = "1 second") -> StreamingQuery:
    """Turn each booking in the queue ``output/events`` into one notification, until the returned query is stopped.

    A message may be delivered more than once, for instance when admission breaks off while it writes; only
    the first copy counts. Notifications are read with ``notifications``.
    """
    use_utc(spark)
    queue = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/events")
    queue.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(queue)
    messages = spark.readStream.schema("booking_id bigint, value string").option("recursiveFileLookup", "true").parquet(f"{output}/events")
    delivered = messages.select(F.col("booking_id").alias("delivery_tag"), F.current_timestamp().alias("received_at"), "value")
    first = decode_booking_events(delivered).where("well_formed").dropDuplicates(["booking_id"]).select("booking_id", *EVENT_FIELDS)
    rooms = load_table(spark, base, "rooms").select(F.col("id").alias("room_id"), "room_number", "hotel_id")
    hotels = load_table(spark, base, "hotels").select(F.col("id").alias("hotel_id"), F.col("name").alias("hotel_name"))

    sent = _notifications(spark, output)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(rooms, "room_id", "left").join(hotels, "hotel_id", "left")
        sent.add(named.select(*(c.split()[0] for c in NOTIFICATION_SCHEMA.split(", "))), batch_id)

    return start_stream(first, f"{output}/notification-checkpoint", on_batch, every)


def notifications(spark: SparkSession, output: str) -> DataFrame:
    """Every notification so far."""
    return _notifications(spark, output).rows()


def booking_notification_service(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Run admission and its notifications side by side until all requests so far are through; returns the notifications.

    ``start_admission`` and ``start_notifications`` are the same two queries without an end.
    """
    out = output or default_output(spark, "booking_notification_service", base)
    running = [start_admission(spark, base, out), start_notifications(spark, base, out)]
    try:
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return notifications(spark, out)
