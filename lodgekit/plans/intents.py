"""Chat jobs: parse model replies and answer the searches they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgekit.operators import intents as I
from lodgekit.sources import Tables, write_table


def parse_intents(spark: SparkSession, base: str) -> DataFrame:
    return I.parse_intents(Tables(spark, base).intent_responses)


def chat_intent_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One labelled reply (with up to five rooms) per model response; written to ``output`` when given."""
    t = Tables(spark, base)
    out = I.route_intents(t.intent_responses, t.rooms, t.hotels, t.bookings)
    if output:
        write_table(out, output)
    return out


def chat_intent_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Typed destination, dates and party size of every model reply."""
    return I.extract_search_intents(Tables(spark, base).intent_responses)
