"""Run one job from the command line, e.g. under spark-submit.

    python -m lodgekit room_search_job /data/lodging --output /data/out/search
    python -m lodgekit nightly_occupancy_job /data/lodging --output /data/out/occ --as-of 2024-07-01
    python -m lodgekit booking_event_consumer /data/lodging --output /data/out/notes --every 30

Without ``--output`` the job's result is printed (first rows) instead of written.
With ``--every`` a stream keeps running: it takes up what is new, waits so many
seconds and goes on where it stopped, until it is interrupted. With
``booking_notification_service`` admission and notifications then run side by side
without an end.
"""

from __future__ import annotations

import argparse
import inspect
from time import sleep

from pyspark.sql import SparkSession

from lodgekit.plans import bookings, catalog, events, intents, occupancy, operations, reviews, search
from lodgekit.streaming import admission
from lodgekit.streaming import events as event_streams
from lodgekit.streaming import reviews as review_streams
from lodgekit.streaming import search as search_stream

JOBS = {
    "room_search_job": search.room_search_job,
    "availability_job": search.availability_job,
    "room_catalog": search.room_catalog,
    "booking_admission_job": bookings.booking_admission_job,
    "nightly_occupancy_job": occupancy.nightly_occupancy_job,
    "occupancy_backfill": occupancy.occupancy_backfill,
    "occupancy_forecast_job": occupancy.occupancy_forecast_job,
    "rating_stats_job": reviews.rating_stats_job,
    "load_comments": reviews.load_comments,
    "comment_ingest_job": reviews.comment_ingest_job,
    "hotel_change_job": catalog.hotel_change_job,
    "room_change_job": catalog.room_change_job,
    "user_registration_job": catalog.user_registration_job,
    "operations_replay_job": operations.operations_replay_job,
    "similar_hotels_job": catalog.similar_hotels_job,
    "room_history_job": operations.room_history_job,
    "missed_hotels_job": search.missed_hotels_job,
    "first_come_cost_job": bookings.first_come_cost_job,
    "nearby_offers_job": bookings.nearby_offers_job,
    "double_booking_repair_job": bookings.double_booking_repair_job,
    "account_erasure_job": catalog.account_erasure_job,
    "load_core_tables": catalog.load_core_tables,
    "hotel_details_refresh": catalog.hotel_details_refresh,
    "chat_intent_job": intents.chat_intent_job,
    "publish_booking_events": events.publish_booking_events,
}
STREAMS = {
    "booking_admission_stream": admission.booking_admission_stream,
    "booking_notification_service": admission.booking_notification_service,
    "booking_event_consumer": event_streams.booking_event_consumer,
    "booking_event_rate": event_streams.booking_event_rate,
    "occupancy_stream": event_streams.occupancy_stream,
    "comment_ingest_stream": review_streams.comment_ingest_stream,
    "rating_stats_stream": review_streams.rating_stats_stream,
    "search_stream": search_stream.search_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodgekit", description="Run one lodgekit job.")
    parser.add_argument("job", choices=sorted(JOBS | STREAMS))
    parser.add_argument("base", help="folder holding the tables as NAME.parquet")
    parser.add_argument("--output", help="folder the job writes to")
    parser.add_argument("--as-of", help="report date for occupancy jobs (yyyy-MM-dd)")
    parser.add_argument("--every", type=float, metavar="SECONDS", help="keep a stream running, with this pause between its runs")
    args = parser.parse_args(argv)
    if args.every is not None and (args.job not in STREAMS or not args.output):
        parser.error("--every needs a stream and its --output")
    spark = SparkSession.builder.appName(f"lodgekit {args.job}").getOrCreate()
    job = (JOBS | STREAMS)[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.output:
        out_param = next((p for p in ("output", "sink") if p in params), None)
        if out_param is None:
            parser.error(f"{args.job} does not write an output")
        kwargs[out_param] = args.output
    if args.as_of:
        if "as_of" not in params:
            parser.error(f"{args.job} takes no report date")
        kwargs["as_of"] = args.as_of
    if args.every is not None and job is admission.booking_notification_service:
        for start in (admission.start_admission, admission.start_notifications):
            start(spark, args.base, args.output, f"{args.every} seconds")
        return spark.streams.awaitAnyTermination()
    result = job(spark, args.base, **kwargs)
    while args.every is not None:
        sleep(args.every)
        job(spark, args.base, **kwargs)
    if not args.output:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
