"""Booking events: encode committed bookings, decode queue deliveries, reconcile.

Delivery is at least once, so one booking can arrive several times under
new delivery tags; per booking id the earliest received copy (ties by the
smallest tag) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import exact_day
from lodgekit.functions.jsonvals import is_json_object, parsed

_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)"

EVENT_FIELDS = ["user_id", "room_id", "start_date", "end_date", "total_price", "created_at"]


def encode_booking_events(bookings: DataFrame) -> DataFrame:
    """booking_id and the compact JSON message the notification queue carries for it."""
    day = "yyyy-MM-dd'T'00:00:00.000'Z'"
    body = F.struct(
        F.col("id").alias("id"),
        F.col("user_id").alias("user_id"),
        F.col("room_id").alias("room_id"),
        F.date_format("start_date", day).alias("start_date"),
        F.date_format("end_date", day).alias("end_date"),
        F.col("total_price").cast("string").alias("total_price"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created_at"),
    )
    return bookings.select(F.col("id").alias("booking_id"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def _int_field(v: Column, key: str) -> Column:
    f = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(f).rlike(_INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def message_user(value: Column) -> Column:
    """The user of a well-formed message, else NULL."""
    v = parsed(value)
    ids = [_int_field(v, k) for k in ("id", "room_id", "user_id")]
    return F.when(is_json_object(v) & ids[0].isNotNull() & ids[1].isNotNull(), ids[2])


def decode_booking_events(events: DataFrame) -> DataFrame:
    """Every delivery with ``well_formed`` and the decoded booking fields (NULL when absent or unparsable)."""
    # As the only element of an array a message is parsed once; otherwise each field, and each filter on one, would parse it again.
    x = events.select("*", F.explode(F.array(parsed(F.col("value")))).alias("_v"))
    v = F.col("_v")
    ids = {k: _int_field(v, k) for k in ("id", "user_id", "room_id")}
    well_formed = is_json_object(v) & ids["id"].isNotNull() & ids["user_id"].isNotNull() & ids["room_id"].isNotNull()

    def text(k: str) -> Column:
        return F.try_variant_get(v, f"$.{k}", "string")

    return x.select(
        "delivery_tag",
        "received_at",
        "value",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        ids["id"].alias("booking_id"),
        ids["user_id"].alias("user_id"),
        ids["room_id"].alias("room_id"),
        exact_day(F.substring(text("start_date"), 1, 10)).alias("start_date"),
        exact_day(F.substring(text("end_date"), 1, 10)).alias("end_date"),
        text("total_price").try_cast("decimal(10,2)").alias("total_price"),
        text("created_at").try_cast("timestamp").alias("created_at"),
        F.substring(text("start_date"), 1, 10).alias("start_text"),
        F.substring(text("end_date"), 1, 10).alias("end_text"),
    )


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row per booking id among well-formed deliveries: the earliest copy's fields, first receipt, count."""
    order = F.struct("received_at", "delivery_tag")
    fields = F.struct(*EVENT_FIELDS, "start_text", "end_text")
    return (
        decoded.where("well_formed")
        .groupBy("booking_id")
        .agg(
            F.min_by(fields, order).alias("f"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select("booking_id", *[F.col(f"f.{c}").alias(c) for c in EVENT_FIELDS + ["start_text", "end_text"]],
                "first_received_at", "deliveries")
    )


def notifications(decoded: DataFrame) -> DataFrame:
    """The notification log: one row per booking id, as the consumer keeps it."""
    return first_deliveries(decoded).select("booking_id", *EVENT_FIELDS, "first_received_at", "deliveries")


def malformed_messages(decoded: DataFrame) -> DataFrame:
    """Deliveries that are not a JSON object with integer id, user_id and room_id."""
    return decoded.where(~F.col("well_formed")).select("delivery_tag", "received_at", "value")


def event_rate(decoded: DataFrame) -> DataFrame:
    """Messages per UTC hour of receipt: first deliveries, redeliveries and malformed."""
    order = F.struct("received_at", "delivery_tag")
    firsts = (
        decoded.where("well_formed").groupBy("booking_id").agg(F.min(order).alias("_first"))
    )
    x = decoded.join(firsts, "booking_id", "left").withColumn(
        "_is_first", F.col("well_formed") & (order == F.col("_first"))
    )
    return (
        x.groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("_is_first"), 1)).alias("first_deliveries"),
            F.count(F.when(F.col("well_formed") & ~F.col("_is_first"), 1)).alias("redeliveries"),
            F.count(F.when(~F.col("well_formed"), 1)).alias("malformed"),
        )
    )


def reconcile_events(decoded: DataFrame, bookings: DataFrame) -> DataFrame:
    """booking_id and match, mismatch, missing_event or orphan_event."""
    ev = first_deliveries(decoded).select(
        "booking_id",
        F.struct("user_id", "room_id", "start_text", "end_text", "total_price").alias("e"),
    )
    st = bookings.select(
        F.col("id").alias("booking_id"),
        F.struct(
            "user_id",
            "room_id",
            F.date_format("start_date", "yyyy-MM-dd").alias("start_text"),
            F.date_format("end_date", "yyyy-MM-dd").alias("end_text"),
            "total_price",
        ).alias("s"),
    )
    x = st.join(ev, "booking_id", "full")
    status = (
        F.when(F.col("e").isNull(), "missing_event")
        .when(F.col("s").isNull(), "orphan_event")
        .when(~F.col("s").eqNullSafe(F.col("e")), "mismatch")
        .otherwise("match")
    )
    return x.select("booking_id", status.alias("status"))


def merge_replica(replica: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert event bookings into a bookings replica: absent ids are inserted, present ones kept.

    Merging the same events again changes nothing.
    """
    base = replica.select(
        "id", "user_id", "room_id", "start_date", "end_date", "total_price", "created_at",
        (F.col("source") if "source" in replica.columns else F.lit("table")).alias("source"),
    )
    ev = first_deliveries(decoded).select(
        F.col("booking_id").alias("id"), "user_id", "room_id", "start_date", "end_date", "total_price", "created_at",
        F.lit("event").alias("source"),
    )
    return base.unionByName(ev.join(base.select("id"), "id", "left_anti"))
