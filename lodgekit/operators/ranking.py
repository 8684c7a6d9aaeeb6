"""Numbering rows and carrying values forward within a group, without a per-group window.

A window partitioned by the group key sorts each group in one task, so one
hotel holding a large share of the rows becomes one long task. Here the rows
are range-partitioned on (key, order…), which splits a hot key across many
partitions; each partition numbers its slice locally, a tiny table of
per-(partition, key) counts gives each slice its offset, and the position
is offset + local number. The numbered rows are stored (in the
shared work folder) before the offsets are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import stored


def positions_within(df: DataFrame, key: str, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Adds ``name``, of type ``kind``: 1-based rank of each row within its ``key`` by ``order`` (a total order)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The slice ids are materialized once: the count branch and the numbering
    # branch below must see the same rows in the same partitions, and range
    # bounds sampled twice from a differently laid-out input could differ.
    ranged = stored(
        df.repartitionByRange(parts, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    slices = ranged.groupBy("_part", key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        ranged.join(offsets, ["_part", key], "inner")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast(kind))
        .drop("_part", "_mid", "_first", "_off")
    )


def running_max(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among a group's rows up to each row by ``order``.

    Like ``positions_within`` it cuts a large group into slices: each is handled on
    its own, and starts from the greatest value of the slices before it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy("_part", *keys).agg(F.max(value).alias("_max")).withColumn("_carried", F.max("_max").over(before)).drop("_max")
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumn("_within", F.max(value).over(within))
        .join(carried, ["_part", *keys], "left")
        .withColumn(name, F.greatest("_within", "_carried"))
        .drop("_part", "_within", "_carried")
    )


def latest_before(asked: DataFrame, events: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """An as-of join: adds ``value`` of the last row of ``events`` that has the same keys and is not later.

    Both sides have ``keys`` and the time ``at``. Of events at the same time the one with the
    greatest value counts. Rows of ``asked`` without such an event, or with a null key, get null.
    The sides are never paired: both run past in order of time, and the latest event is carried along.
    """
    event = F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    known = events.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    both = asked.select(*keys, at, F.lit(1).alias("_asks"), F.struct(*asked.columns).alias("_row")).unionByName(
        known.select(*keys, at, F.lit(0).alias("_asks"), event.alias("_event")), allowMissingColumns=True
    )
    found = running_max(both, keys, [F.asc(at), F.asc("_asks")], "_event", "_latest")
    return found.where("_asks = 1").select("_row.*", F.col("_latest.value").alias(value))
