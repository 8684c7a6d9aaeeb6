"""Chat intents: parse language-model replies and run the searches they ask for.

The model answers with ``{"intent": ..., "params": {...}}``, often inside
Markdown fences. Fence markers are removed wherever they occur; anything
that is not then exactly one JSON object is ``bad_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import exact_day, search_span
from lodgekit.functions.jsonvals import is_json_object, parsed
from lodgekit.operators.search import first_free_rooms

SEARCH_INTENT = "search_hotels"
TOP_ROOMS = 5

_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)"


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _people(v: Column) -> Column:
    p = F.try_variant_get(v, "$.params.people", "variant")
    kind = F.schema_of_variant(p)
    as_text = F.try_variant_get(p, "$", "string")
    return (
        F.when(kind.rlike(_INTEGER_TYPES), F.try_variant_get(p, "$", "int"))
        .when((kind == "STRING") & as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("int"))
    )


def parse_intents(responses: DataFrame) -> DataFrame:
    """request_id, parse_status (ok, bad_json, no_params), intent and the search parameters as text."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col("raw"), r"```json|```", ""), r"(?U)^\s+|\s+$", "")
    x = responses.withColumn("_v", parsed(cleaned))
    v = F.col("_v")
    params = F.try_variant_get(v, "$.params", "variant")
    is_obj = is_json_object(v)
    status = (
        F.when(F.col("raw").isNull() | ~is_obj, F.lit("bad_json"))
        .when((_text(v, "$.intent") == SEARCH_INTENT) & ~is_json_object(params), F.lit("no_params"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return x.select(
        "request_id",
        status.alias("parse_status"),
        F.when(is_obj, _text(v, "$.intent")).alias("intent"),
        F.when(ok, _text(v, "$.params.destination")).alias("destination"),
        F.when(ok, _text(v, "$.params.startDate")).alias("start_date"),
        F.when(ok, _text(v, "$.params.endDate")).alias("end_date"),
        F.when(ok, _people(v)).alias("people"),
    )


def route_intents(responses: DataFrame, rooms: DataFrame, hotels: DataFrame, bookings: DataFrame, top: int = TOP_ROOMS) -> DataFrame:
    """Label each reply (hotel_list, no_results, general_chat, error) and list its first rooms.

    Searches run anonymously, so prices are list prices. hotel_list rows
    carry the ``top`` rooms with the smallest ids, numbered from 1; other
    replies give one row with position 0.
    """
    p = parse_intents(responses)
    start, end = exact_day(F.col("start_date")), exact_day(F.col("end_date"))
    is_search = F.col("intent") == SEARCH_INTENT
    bad_search = (
        F.col("destination").isNull()
        | (F.col("destination") == "")
        | start.isNull()
        | end.isNull()
        | F.col("people").isNull()
    )
    kind = (
        F.when(F.col("parse_status") != "ok", F.lit("error"))
        .when(~F.coalesce(is_search, F.lit(False)), F.lit("general_chat"))
        .when(bad_search, F.lit("error"))
        .otherwise(F.lit("search"))
    )
    typed = p.withColumn("kind", kind).withColumn("s", start).withColumn("e", end)
    lo, hi = search_span(F.col("s"), F.col("e"))
    searches = typed.where(F.col("kind") == "search").select(
        "request_id", "destination", "people", lo.alias("lo"), hi.alias("hi")
    )
    firsts = first_free_rooms(searches, rooms, hotels, bookings, top).select(
        "request_id",
        F.lit("hotel_list").alias("reply_type"),
        F.col("position").cast("int").alias("position"),
        "room_id",
        "hotel_id",
        "hotel_name",
        "location",
        "price_per_night",
    )
    labelled = typed.join(firsts.select("request_id").distinct().withColumn("_hit", F.lit(True)), "request_id", "left")
    others = labelled.where(F.col("_hit").isNull()).select(
        "request_id",
        F.when(F.col("kind") == "search", F.lit("no_results")).otherwise(F.col("kind")).alias("reply_type"),
        F.lit(0).alias("position"),
        F.lit(None).cast("bigint").alias("room_id"),
        F.lit(None).cast("bigint").alias("hotel_id"),
        F.lit(None).cast("string").alias("hotel_name"),
        F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("decimal(10,2)").alias("price_per_night"),
    )
    return firsts.unionByName(others)


def extract_search_intents(responses: DataFrame) -> DataFrame:
    """Typed search intents from model replies to chat messages (Turkish or English).

    Unlike ``parse_intents``, takes the object out of replies that have prose
    around it: the text from the first opening to the last closing brace.

    request_id, intent, destination, start_date and end_date as DATEs (exact
    ``yyyy-MM-dd`` only), people, and ``searchable``: the reply is a search
    with a non-empty destination, two real dates and an integer party size.
    """
    inner = F.regexp_extract("raw", r"(?s)\{.*\}", 0)
    p = parse_intents(responses.withColumn("raw", F.when(inner != "", inner).otherwise(F.col("raw"))))
    start, end = exact_day(F.col("start_date")), exact_day(F.col("end_date"))
    searchable = (
        (F.col("parse_status") == "ok")
        & F.coalesce(F.col("intent") == SEARCH_INTENT, F.lit(False))
        & F.coalesce(F.col("destination") != "", F.lit(False))
        & start.isNotNull()
        & end.isNotNull()
        & F.col("people").isNotNull()
    )
    return p.select(
        "request_id",
        "parse_status",
        "intent",
        "destination",
        start.alias("start_date"),
        end.alias("end_date"),
        "people",
        searchable.alias("searchable"),
    )
