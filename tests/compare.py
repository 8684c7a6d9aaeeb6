"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows, duck_rows, limit=5):
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return extra, missing
