"""Shards of nearly equal bytes that keep texts with similar metadata together.

The space of the metadata is cut in two again and again, as in a k-d tree:
each region along the dimension in which it is widest, at the point that
divides its bytes in the wanted proportion, until every region is one shard.

All of it runs on a narrow table of sizes and metadata, never on texts. The
weighted median of a region is found by a histogram that is refined around the
cut; a round of it serves all regions of a level, and only one row per region
reaches the driver. Positions within a dimension carry a random tail, so a
value shared by a third of the rows can be cut as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import work_dir

VALUE_BITS, TAIL_BITS = 32, 30
BINS = 1 << 14
#: A cut may miss the wanted bytes by this part of a shard, or by one row.
TOLERANCE = 0.001


def _positions(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Adds ``at``: each dimension's value, scaled to ``VALUE_BITS``, above a random tail; nulls come first."""
    bounds = rows.agg(*(f(c.cast("double")).alias(f"{n}_{f.__name__}") for n, c in dimensions.items() for f in (F.min, F.max))).first()
    tail = F.xxhash64("row").bitwiseAND((1 << TAIL_BITS) - 1)
    scaled = []
    for name, value in dimensions.items():
        low, high = bounds[f"{name}_min"] or 0.0, bounds[f"{name}_max"] or 0.0
        part = (F.coalesce(value.cast("double"), F.lit(low)) - low) / (high - low if high > low else 1.0)
        scaled.append(F.shiftleft((part * ((1 << VALUE_BITS) - 1)).cast("long"), TAIL_BITS).bitwiseOR(tail))
    return rows.withColumn("at", F.array(*scaled))


def _pick(values: list, index: Column) -> Column:
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), index)


def _cuts(rows: DataFrame, regions: list[int], dimensions: int) -> list[tuple[int, int]]:
    """For each region, given its number of shards, the dimension and position that divide its bytes."""
    widths = rows.groupBy("region").agg(F.sum("size").alias("bytes"), *(f(F.get("at", F.lit(d))).alias(f"{f.__name__}{d}") for d in range(dimensions) for f in (F.min, F.max)))
    found = {r.region: r for r in widths.collect()}
    cuts = [(0, 0)] * len(regions)
    seek = {}  # region -> dimension, lowest and highest position, bytes still wanted on the left
    for region, r in found.items():
        if regions[region] > 1:
            widest = max(range(dimensions), key=lambda d: r[f"max{d}"] - r[f"min{d}"])
            seek[region] = (widest, r[f"min{widest}"], r[f"max{widest}"], r.bytes * (regions[region] // 2) / regions[region])
            cuts[region] = (widest, r[f"min{widest}"])
    allowed = TOLERANCE * sum(r.bytes for r in found.values()) / sum(regions)
    while seek:
        column = lambda k, none=0: _pick([seek[r][k] if r in seek else none for r in range(len(regions))], F.col("region"))
        step = _pick([max(1, -(-(seek[r][2] - seek[r][1] + 1) // BINS)) if r in seek else 1 for r in range(len(regions))], F.col("region"))
        inside = (
            rows.filter(F.col("region").isin(list(seek)))
            .select("region", "size", F.get("at", column(0).cast("int")).alias("p"), column(1).alias("low"), column(2).alias("high"), step.alias("step"))
            .filter("p BETWEEN low AND high")
        )
        bins = inside.groupBy("region", F.expr("(p - low) div step").alias("bin")).agg(F.sum("size").alias("bytes"), F.min("p").alias("low"), F.max("p").alias("high"))
        wanted = _pick([int(seek[r][3]) if r in seek else 0 for r in range(len(regions))], F.col("region"))
        total = F.sum("bytes").over(Window.partitionBy("region").orderBy("bin"))
        hit = bins.withColumn("total", total).filter((F.col("total") - F.col("bytes") <= wanted) & (F.col("total") > wanted))
        hits = {r.region: r for r in hit.collect()}
        for region, (d, low, high, want) in list(seek.items()):
            r = hits.get(region)
            if r is None:  # all of it is wanted on the left
                cuts[region] = (d, high + 1)
                del seek[region]
                continue
            before = r.total - r.bytes
            if r.low == r.high or r.bytes <= allowed:
                cuts[region] = (d, r.low if want - before <= r.total - want else r.high + 1)
                del seek[region]
            else:
                seek[region] = (d, r.low, r.high, want - before)
    return cuts


def shard(docs: DataFrame, shards: int, dimensions: dict[str, Column], key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """Assigns each row of ``docs`` to one of ``shards`` shards of nearly equal bytes.

    ``dimensions`` names numeric expressions over ``docs``. A row's size is the
    UTF-8 length of its text and ``overhead``. Returns ``key``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, which counts a shard's rows from 0.

    Null and empty texts count their overhead, null metadata sorts first,
    repeated rows are placed each, and an empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(whole) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
        *(c.cast("double").alias(f"d_{n}") for n, c in dimensions.items()),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    rows = _positions(rows, {n: F.col(f"d_{n}") for n in dimensions}).select("key", "size", "text_crc32", "row", "at", F.lit(0).cast("long").alias("region"))
    regions = [shards]
    while max(regions) > 1:
        cuts = _cuts(rows, regions, len(dimensions))
        first, children = [], []
        for n in regions:
            first.append(len(children))
            children += [n // 2, n - n // 2] if n > 1 else [1]
        column = lambda k: _pick([c[k] for c in cuts], F.col("region"))
        right = _pick([int(n > 1) for n in regions], F.col("region")) * (F.get("at", column(0).cast("int")) >= column(1)).cast("long")
        rows = rows.withColumn("region", _pick(first, F.col("region")) + right).checkpoint()
        regions = children
    # Each partition of the checkpointed table numbers its own rows; a small table of counts says where it begins.
    part = F.shiftright("row", 33).alias("part")
    rows = rows.select("*", part)
    counts = rows.groupBy("region", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("region").orderBy("part")) - F.col("n")
    slot = F.row_number().over(Window.partitionBy("region", "part").orderBy("row")) - 1
    return (
        rows.withColumn("_slot", slot)
        .join(counts.select("region", "part", before.alias("_before")), ["region", "part"])
        .select(F.col("key").alias(key), "size", "text_crc32", F.col("region").cast("int").alias("shard"), (F.col("_before") + F.col("_slot")).alias("slot"))
    )
