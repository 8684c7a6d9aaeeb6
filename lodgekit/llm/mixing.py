"""Mixes sources to target weights, with whole documents.

Every source gets a share of all words by its weight, but no more than its documents
give when each is taken ``most`` times. A document's expected number of copies has a
whole part, which it gets for certain, and a rest, which is its chance of one more.
Pareto order sampling draws those extra copies: documents are ranked by random odds
divided by the odds of that chance, and the first ones are taken, as many as the
source still has words to fill. So likelier documents come first, and the size of the
sample is fixed, not random.

Ranks are compared through running totals over slices of a source, so that no task ever
holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import work_dir

#: Slices of a source by rank. A slice is what one task sorts.
SLICES = 4096
#: A document that is too large for the rest of its source's target ends a round; the next one goes on with smaller ones.
ROUNDS = 5
#: Up to so many sources (a few megabytes) go to every executor; more are joined by a shuffle.
SMALL = 50_000


def with_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Adds ``target``, the words that a source should give, from its ``source_size`` and ``weight``.

    All targets together are all words. None is above ``most`` times its source;
    what a source cannot give is shared by the others by weight, until none is above.
    """
    most_words = F.col("source_size") * F.lit(most)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    full, level = 0, (total or 0) / (weights or 1)
    while True:
        is_full = most_words <= F.col("weight") * F.lit(level)
        count, words, rest = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most_words)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == full or not rest:
            return sources.withColumn("target", F.least(most_words.cast("double"), F.col("weight") * F.lit(level)))
        full, level = count, (total - words) / rest


def mix(rows: DataFrame, sources: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``, how often the mix takes a row.

    ``rows`` has ``id``, ``source`` (null is a source too), ``size`` and ``preference``, a
    positive number: a row with twice the preference of another of its source is expected
    twice as often, up to ``most`` times. ``sources`` has one row per source with its ``weight``.

    The same rows and seed give the same mix. A source only ever falls short of its target, usually by less
    than its smallest document: if no document without an extra copy fits into the rest, the last round
    gives small ones another. Empty rows get no extra copy.
    """
    work_dir(rows.sparkSession)
    sizes = rows.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    same = F.col("_source").eqNullSafe(F.col("source"))
    targets = with_targets(sizes.join(sources, same).select("_source", "source_size", "preferred", "weight").checkpoint(), most)
    small = F.broadcast if targets.count() <= SMALL else lambda frame: frame

    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / F.lit(2.0**53)
    odds = lambda chance: chance / (1 - chance)
    expected = F.least(F.lit(float(most)), F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred")), F.lit(0.0)))
    # Odds of the source's mean chance: with them, ranks fill the slices evenly.
    usual = odds(F.greatest(F.lit(1e-9), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) % 1))
    taken = (
        rows.join(small(targets), same)
        .withColumns({"expected": expected, "usual": usual})
        .withColumn("copies", F.floor("expected"))
        .withColumn("rank", F.try_divide(odds(unit), odds(F.greatest(F.lit(1e-9), F.col("expected") - F.col("copies")))))
        .withColumn("slice", F.floor(SLICES * F.col("rank") * F.col("usual") / (1 + F.col("rank") * F.col("usual"))))
        .withColumn("open", (F.col("copies") < most) & (F.col("size") > 0))
        .select("id", "source", "size", "source_size", "target", "copies", "rank", "slice", "open")
        .checkpoint()
    )
    for n in range(ROUNDS):
        left = taken.groupBy(F.col("source").alias("_source")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("left"))
        may_get_more = F.col("open") if n < ROUNDS - 1 else (F.col("copies") < most) & (F.col("size") > 0)
        fits = may_get_more & (F.col("size") <= F.col("left"))
        asked = taken.join(small(left), same).withColumn("asked", F.when(fits, F.col("size")).otherwise(0)).drop("_source")
        before = F.sum("words").over(Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        slices = asked.groupBy(F.col("source").alias("_source"), F.col("slice").alias("_slice")).agg(F.sum("asked").alias("words"))
        slices = slices.withColumn("before", F.coalesce(before, F.lit(0)))
        within = F.sum("asked").over(Window.partitionBy("source", "slice").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
        chosen = (F.col("asked") > 0) & (F.col("before") + F.col("within") <= F.col("left"))
        taken = (
            asked.join(slices, same & (F.col("slice") == F.col("_slice")))
            .withColumn("within", within)
            .withColumn("chosen", chosen)
            .select("id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chosen").cast("int")).alias("copies"), "rank", "slice", (F.col("open") & ~F.col("chosen")).alias("open"))
            .checkpoint()
        )
    return taken.select("id", "source", "size", "source_size", "target", "copies")


def weigh_in_turn(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Every ``source`` of ``rows`` with its ``weight``: sources in code-point order, null last, take the weights in turn."""
    from lodgekit.operators.ranking import positions_within

    found = positions_within(rows.select("source").distinct().withColumn("all", F.lit(1)), "all", [F.asc_nulls_last("source")], kind="long")
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return found.select("source", F.get(turn, ((F.col("position") - 1) % len(weights)).cast("int")).alias("weight"))
