"""Hotels that searches miss because the destination is spelt differently from the location."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions import like_pattern
from lodgekit.operators.search import GRAM, location_grams, valid_searches


def folded(text: Column) -> Column:
    """The text without accents, capitals and surplus white space; a dotless ``ı`` counts as ``i``.

    Spark has no function for Unicode decomposition, so this one runs in Python: apply it to distinct texts.
    """

    def fold(texts: pd.Series) -> pd.Series:
        def one(x: str) -> str:
            letters = "".join(c for c in unicodedata.normalize("NFKD", x) if not unicodedata.category(c).startswith("M"))
            return " ".join(letters.lower().replace("ı", "i").split())

        return texts.map(one, na_action="ignore").astype(object)

    return F.pandas_udf(fold, "string")(text)


def missed_hotels(log: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each destination as typed with every hotel that only the folded texts match, and its number of valid searches.

    Distinct destinations meet distinct locations through the first letters of the folded destination, so
    neither searches nor hotels are paired before their texts match.
    """
    asked = valid_searches(log).groupBy("destination").agg(F.count(F.lit(1)).alias("searches"))
    asked = asked.withColumn("folded", folded(F.col("destination"))).where("folded <> ''")
    asked = asked.withColumns({"gram": F.substring("folded", 1, GRAM), "pattern": like_pattern(F.col("destination"))})
    places = hotels.where("location IS NOT NULL").select("location").distinct().withColumn("location_lc", folded(F.col("location")))
    alike = asked.join(location_grams(places.select("location_lc").distinct()), "gram").where(F.contains("location_lc", "folded"))
    missed = alike.join(places, "location_lc").where(F.expr("NOT lower(location) LIKE pattern"))
    return missed.join(hotels.select(F.col("id").alias("hotel_id"), "location"), "location").select("destination", "hotel_id", "location", "searches")
