"""Interval operators over half-open date ranges ``[lo, hi)``.

Overlap is a range condition with no join key, and a plain join on the room
(or guest) key compares every stay of a busy room with every request for it.
Instead both sides are cut into fixed buckets of ``bucket_days`` nights and
joined on ``(key, bucket)`` with the overlap as a residual condition. Each
overlapping pair is emitted exactly once, in the bucket holding the first
night the two share, so no dedup shuffle follows. The work per bucket is
bounded by how many stays can cover one bucket of one room, not by how many
the room holds in total.

Whether a range is free of every stored stay of its key is answered
without pairs at all: each key's *free gaps* between stays are indexed by
bucket, and a range is free iff it lies before the first stay, after the
last, or inside the gap holding its first night (``mark_free``).

Connected runs of overlapping ranges use the gaps-and-islands method on a
*pre-aggregated* table of distinct start dates per key, so the window that
finds them sees at most one row per calendar day and key however many
ranges start that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.operators.ranking import running_max

DEFAULT_BUCKET_DAYS = 8
#: Day numbers before and after all dates.
ALWAYS, FOREVER = -(2**31), 2**31 - 1


def _bucket_of(day: Column, bucket_days: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(bucket_days)).cast("bigint")


def with_buckets(df: DataFrame, lo: str, hi: str, bucket_days: int = DEFAULT_BUCKET_DAYS, name: str = "_bucket") -> DataFrame:
    """One row per bucket the range ``[lo, hi)`` touches; rows with an empty range drop out."""
    first = _bucket_of(F.col(lo), bucket_days)
    last = _bucket_of(F.date_sub(F.col(hi), 1), bucket_days)
    return df.where(F.col(lo) < F.col(hi)).withColumn(name, F.explode(F.sequence(first, last)))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Inner join of rows whose keys are equal and whose ranges overlap, each pair once.

    Column names of the two sides must be distinct; the bucket columns are dropped.
    """
    llo, lhi = left_span
    rlo, rhi = right_span
    lb = with_buckets(left, llo, lhi, bucket_days, "_lb")
    rb = with_buckets(right, rlo, rhi, bucket_days, "_rb")
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_lb") == F.col("_rb"))
        & (F.col(rlo) < F.col(lhi))
        & (F.col(llo) < F.col(rhi))
        & (F.col("_lb") == _bucket_of(F.greatest(F.col(llo), F.col(rlo)), bucket_days))
    )
    return lb.join(rb, cond, "inner").drop("_lb", "_rb")


def connected_runs(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    member_id: str,
) -> DataFrame:
    """Label each row with the maximal run of overlapping ``[start, end)`` ranges of its key.

    Adds ``run_id`` (smallest ``member_id`` in the run), ``run_size``,
    ``run_start`` and ``run_end``. Rows with ``start >= end`` must be
    removed by the caller.
    """
    per_start = df.groupBy(key, start).agg(
        F.max(end).alias("_max_end"),
        F.min(member_id).alias("_min_id"),
        F.count(F.lit(1)).alias("_n"),
    )
    ordered = Window.partitionBy(key).orderBy(start)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        per_start.withColumn("_reach", F.max("_max_end").over(before))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col(start) >= F.col("_reach")), 1).otherwise(0))
        .withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    )
    per_run = Window.partitionBy(key, "_run")
    runs = runs.select(
        key,
        start,
        F.min("_min_id").over(per_run).alias("run_id"),
        F.sum("_n").over(per_run).alias("run_size"),
        F.min(start).over(per_run).alias("run_start"),
        F.max("_max_end").over(per_run).alias("run_end"),
    )
    return df.join(runs, [key, start], "inner")


def free_times(rooms: DataFrame, stays: DataFrame) -> DataFrame:
    """All times in which a room has no stay: the columns of ``rooms`` (``room_id``, …) and the day numbers ``free_from`` and ``free_until``."""
    taken = stays.where("start_date < end_date").groupBy("room_id", F.unix_date("start_date").alias("s")).agg(F.max(F.unix_date("end_date")).alias("e"))
    by_start = Window.partitionBy("room_id").orderBy("s")
    reach = F.max("e").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.struct(reach.alias("free_from"), F.coalesce(F.lead("s").over(by_start), F.lit(FOREVER)).alias("free_until"))
    before = F.struct(F.lit(ALWAYS).alias("free_from"), F.when(F.lag("s").over(by_start).isNull(), F.col("s")).alias("free_until"))
    free = taken.select("room_id", F.array(after, before).alias("free")).select("room_id", F.inline("free")).where("free_from < free_until")
    times = rooms.join(free, "room_id", "left")
    # Rooms without any stay are free all the time.
    return times.withColumns({"free_from": F.coalesce("free_from", F.lit(ALWAYS)), "free_until": F.coalesce("free_until", F.lit(FOREVER))})


def longest_free_times(times: DataFrame) -> DataFrame:
    """Of free times of a spot's rooms with equal ``beds`` that begin on the same day, the one that lasts longest: no more rows than days, however many rooms."""
    return times.groupBy("spot", "beds", "free_from").agg(F.max("free_until").alias("free_until"))


def with_free_room(asked: DataFrame, times: DataFrame) -> DataFrame:
    """The rows of ``asked`` (``spot, capacity, start_date, end_date``, …) for which a room of the spot is free.

    ``times`` are ``free_times`` with the room's ``spot`` and ``beds``, or only the longest of them. Among the free times that begin by the
    first night, the one that lasts longest must reach the check-out: a running maximum, so rooms and rows are never paired.
    """
    levels = asked.select("spot", "capacity").distinct()
    events = longest_free_times(times).join(levels, "spot").where("beds >= capacity").groupBy("spot", "capacity", F.col("free_from").alias("day")).agg(F.max("free_until").alias("until"))
    rows = asked.select("spot", "capacity", F.unix_date("start_date").alias("day"), F.lit(1).alias("_asks"), F.struct(*asked.columns).alias("_row"))
    both = rows.unionByName(events.withColumn("_asks", F.lit(0)), allowMissingColumns=True)
    known = running_max(both, ["spot", "capacity"], [F.asc("day"), F.asc("_asks")], "until", "longest")
    return known.where((F.col("_asks") == 1) & (F.col("longest") >= F.unix_date("_row.end_date"))).select("_row.*")


def _latest_check_outs(stays: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The latest check-out (``_e``) per key (``_g_key``) and check-in day (``_s``): a row per calendar day at most.

    Spans and gaps both begin with it, so a plan that needs both reads and
    shuffles the stays once.
    """
    return (
        stays.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
        .groupBy(F.col(key).alias("_g_key"), F.col(start).alias("_s"))
        .agg(F.max(end).alias("_e"))
    )


def stay_span(stays: DataFrame, key: str = "room_id", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Per key: first check-in and last check-out of its stays (``span_start``, ``span_end``)."""
    return (
        _latest_check_outs(stays, key, start, end)
        .groupBy(F.col("_g_key").alias(key))
        .agg(F.min("_s").alias("span_start"), F.max("_e").alias("span_end"))
    )


def free_gap_buckets(
    stays: DataFrame,
    key: str = "room_id",
    start: str = "start_date",
    end: str = "end_date",
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Interior free gaps between a key's stays, one row per bucket each gap touches.

    A gap is a maximal run of nights inside the key's span that no stay
    covers. Returns ``_g_key, _g_bucket, _g_start, _g_end``. Stays are
    first reduced to the latest check-out per (key, check-in day), so the
    window that finds the gaps sees at most one row per calendar day of a
    key, however many stays start that day.
    """
    s = _latest_check_outs(stays, key, start, end)
    before = Window.partitionBy("_g_key").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        s.withColumn("_reach", F.max("_e").over(before))
        .where(F.col("_reach") < F.col("_s"))
        .select("_g_key", F.col("_reach").alias("_g_start"), F.col("_s").alias("_g_end"))
    )
    return with_buckets(gaps, "_g_start", "_g_end", bucket_days, "_g_bucket")


def mark_free(
    candidates: DataFrame,
    spans: DataFrame,
    gap_buckets: DataFrame,
    key: str = "room_id",
    lo: str = "lo",
    hi: str = "hi",
    flag: str = "free",
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Adds ``flag``: True when no stay of the key overlaps the candidate's ``[lo, hi)``.

    Candidates with ``lo >= hi`` match no gap and are flagged by the span test alone.

    A range is free iff it lies before the key's first stay, after its last,
    or inside the one interior gap that holds night ``lo``. Each candidate
    is one lookup on ``(key, bucket of lo)``: no anti join, no pass over
    the candidates twice and no explode of the candidate side.
    ``spans`` is ``stay_span`` output; when ``candidates`` already carries
    ``span_start``/``span_end`` pass ``spans=None``.
    """
    x = candidates if spans is None else candidates.join(spans, key, "left")
    x = x.withColumn("_lo_bucket", _bucket_of(F.col(lo), bucket_days))
    cond = (
        (F.col(key) == F.col("_g_key"))
        & (F.col("_lo_bucket") == F.col("_g_bucket"))
        & (F.col(lo) < F.col(hi))
        & (F.col("_g_start") <= F.col(lo))
        & (F.col(hi) <= F.col("_g_end"))
    )
    outside = F.col("span_start").isNull() | (F.col(hi) <= F.col("span_start")) | (F.col(lo) >= F.col("span_end"))
    return (
        x.join(gap_buckets, cond, "left")
        .withColumn(flag, outside | F.col("_g_start").isNotNull())
        .drop("_lo_bucket", "_g_key", "_g_bucket", "_g_start", "_g_end", "span_start", "span_end")
    )
