"""Typed scans of the stored tables, request logs and queue exports.

Each table lives as Parquet under a base folder, one ``NAME.parquet`` per
table. Scans always pass a fixed schema, so a drifting file fails loudly
instead of changing column types, and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.sources.sinks import published, read_folders

# Stored tables (snapshots of the operational stores) and the raw inputs, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "geocodes": "geocode_id BIGINT, address STRING, rank INT, lat DOUBLE, lng DOUBLE",
    "users": (
        "id BIGINT, name STRING, email STRING, password STRING, role STRING, created_at TIMESTAMP"
    ),
    "hotels": (
        "id BIGINT, name STRING, location STRING, description STRING, created_at TIMESTAMP"
    ),
    "rooms": (
        "id BIGINT, hotel_id BIGINT, room_number STRING, type STRING, "
        "price_per_night DECIMAL(10,2), capacity INT, created_at TIMESTAMP"
    ),
    "bookings": (
        "id BIGINT, user_id BIGINT, room_id BIGINT, start_date DATE, end_date DATE, "
        "total_price DECIMAL(10,2), created_at TIMESTAMP"
    ),
    "comments": (
        "_id STRING, hotel_id BIGINT, user_id BIGINT, comment_text STRING, ratings STRING, "
        "created_at TIMESTAMP"
    ),
    "booking_requests": (
        "request_id BIGINT, ts TIMESTAMP, user_id BIGINT, room_id BIGINT, "
        "start_date STRING, end_date STRING"
    ),
    "search_log": (
        "request_id BIGINT, ts TIMESTAMP, user_id BIGINT, route STRING, destination STRING, "
        "hotel_id BIGINT, start_date STRING, end_date STRING, people STRING"
    ),
    "catalog_changes": (
        "request_id BIGINT, ts TIMESTAMP, user_id BIGINT, entity STRING, op STRING, "
        "hotel_id BIGINT, room_id BIGINT, name STRING, location STRING, description STRING, "
        "room_number STRING, type STRING, price_per_night STRING, capacity STRING"
    ),
    "registrations": (
        "request_id BIGINT, ts TIMESTAMP, name STRING, email STRING, password STRING, role STRING"
    ),
    "comment_requests": (
        "request_id BIGINT, ts TIMESTAMP, user_id BIGINT, hotel_id STRING, "
        "comment_text STRING, ratings STRING"
    ),
    "account_deletions": "request_id BIGINT, ts TIMESTAMP, user_id BIGINT",
    "login_attempts": "request_id BIGINT, ts TIMESTAMP, email STRING",
    "intent_responses": ("request_id BIGINT, ts TIMESTAMP, raw STRING"),
    "booking_events": (
        "delivery_tag BIGINT, received_at TIMESTAMP, value STRING"
    ),
}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``base``: files, or folders of files, named ``NAME.FORMAT`` or ``NAME-….FORMAT``."""
    return f"{base.rstrip('/')}/{name}{{,-*}}.{fmt}"


def load_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed batch scan of table ``name`` under ``base``; ``fmt`` may be any Spark source (``json`` for
    a document-store export, ``parquet`` by default)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(base, name, fmt))


def load_stream(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Typed streaming scan of table ``name``, laid out as for ``load_table``.

    A producer adds new files: beside the others (``NAME-0001.parquet``, …) or
    inside a folder ``NAME.parquet``, as Spark's own writers do. Each is read
    once, in the order the source discovers them.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(base, name, fmt))


class Tables:
    """Lazy typed views of every table under one base folder.

    Opening the tables pins the session time zone to UTC: every job defines
    days, months and hours in UTC, and timestamps come back as UTC wall time.

    With ``output``, a folder that jobs share, a table is what they have made of
    it by now. All tables are of the same version, and ``read`` names those asked for.
    """

    def __init__(self, spark: SparkSession, base: str, output: str | None = None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.base = base
        self.output = output
        self.published = published(spark, output) if output else None
        self.read: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        self.read.add(name)
        folders = self.published.tables.get(name, []) if self.published else []
        # Rows that were added before any snapshot was published stand beside the stored ones.
        stored = load_table(self.spark, self.base, name) if not any("/snapshot=" in f for f in folders) else None
        shared = read_folders(self.spark, folders, SCHEMAS[name]) if folders else None
        return stored.unionByName(shared) if stored and shared else stored or shared

    def last_id(self, name: str) -> int:
        """The greatest id that table ``name`` has or ever gave out."""
        stored = getattr(self, name).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        return max(stored, self.published.last_ids.get(name, 0) if self.published else 0)


def broker_booking_events(stream: DataFrame) -> DataFrame:
    """Map a message-broker stream onto the ``booking_events`` schema.

    ``stream`` has the columns Spark's Kafka source produces (``partition``,
    ``offset``, ``timestamp``, ``value`` as bytes). The delivery tag is made
    unique from partition and offset. Untested here: no broker connector
    ships with this environment.
    """
    tag = F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")
    return stream.select(
        tag.alias("delivery_tag"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )
