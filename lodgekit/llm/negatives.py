"""Hard negatives for contrastive training: rows of another label that lie nearly as close as a true match.

Anchors are clustered by direction. For a cluster, the angle between its centre and
its farthest member bounds what any member can score with a candidate, so the
candidates are sorted by that bound once, and all members walk the same list. A
member stops when the bound of what is left cannot reach its worst match any more;
what it has then is proved to be exact.

Candidates lie in blocks of bounded size and meet the anchors in parts of bounded
size; the best of each block are merged. So the work grows with the number of
anchors times the number of rows, however rows, labels and clusters are distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.session import work_dir

BLOCK, ANCHORS = 16384, 4096
#: Clusters of anchors. Their first centres are this many anchors, drawn by a hash of their ids.
CLUSTERS = 64
#: Candidates that the members of a cluster score in one step of their walk, a power of two.
STEP = 1024
#: Components are scaled by this factor and rounded down, which makes every score an exact integer.
SCALE = 256
#: No score that takes part.
NONE = -(2**62)

Array = np.ndarray


def shared_list(members: Array, candidates: Array) -> tuple[Array, Array]:
    """The candidates in descending order of their bound, and the bounds: the most that a member of length one can score."""
    length = np.linalg.norm(candidates, axis=1)
    directions = members / np.maximum(np.linalg.norm(members, axis=1, keepdims=True), 1e-300)
    centre = directions.sum(0)
    centre /= np.linalg.norm(centre) or 1.0
    angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
    spread = angle(directions @ centre).max()
    away = angle(candidates @ centre / np.maximum(length, 1e-300))
    # A little more than the exact bound, so that rounding never ends a walk too early.
    bound = length * np.cos(np.maximum(away - spread - 1e-6, 0)) + 1e-6 * length
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(asked: dict[str, Array], rows: dict[str, Array], k: int, same: bool) -> tuple[Array, Array, int]:
    """Ids and scores of the ``k`` best rows of each member of one cluster, ties to the smaller id.

    Members have ``id``, ``v``, ``label`` and the scores ``low`` to ``high`` that count;
    rows have ``id``, ``v`` and ``label``, which is the member's if ``same``, else another.
    Places without a match score ``NONE``. The third result is the number of scores computed.
    """
    order, bound = shared_list(asked["v"], rows["v"])
    length = np.linalg.norm(asked["v"], axis=1)
    ids, scores = np.zeros((len(length), k), np.int64), np.full((len(length), k), NONE)
    open_, computed = np.arange(len(length)), 0
    for first in range(0, len(order), STEP):
        # Only a strictly smaller bound ends a walk: an equal score with a smaller id would still count.
        open_ = open_[bound[first] * length[open_] >= np.maximum(scores[open_, -1], asked["low"][open_])]
        if not len(open_):
            break
        step = order[first : first + STEP]
        step = step[np.argsort(rows["id"][step], kind="stable")]
        found = np.rint(asked["v"][open_] @ rows["v"][step].T).astype(np.int64)
        computed += found.size
        fits = (asked["label"][open_, None] == rows["label"][step]) == same
        fits &= (found >= asked["low"][open_, None]) & (found <= asked["high"][open_, None])
        fits &= asked["id"][open_, None] != rows["id"][step]
        # Score and place in one number: places follow the ids, so the largest numbers are the best rows.
        keys = np.where(fits, found * STEP + (STEP - 1 - np.arange(len(step))), NONE)
        if len(step) > k:
            keys = np.partition(keys, -k, axis=1)[:, -k:]
        new_scores = np.where(keys == NONE, NONE, keys // STEP)
        new_ids = rows["id"][step][np.where(keys == NONE, 0, STEP - 1 - keys % STEP)]
        both = np.hstack([scores[open_], new_scores]), np.hstack([ids[open_], new_ids])
        best = np.lexsort((both[1], -both[0]), axis=-1)[:, :k]
        scores[open_], ids[open_] = (np.take_along_axis(x, best, 1) for x in both)
    return ids, scores, computed


def _arrays(frame: pd.DataFrame) -> dict[str, Array]:
    return {c: np.stack(frame[c]).astype(float) if c == "v" else frame[c].to_numpy() for c in frame}


def _best_rows(asked: DataFrame, rows: DataFrame, blocks: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of each ``id`` and ``slot`` in ``asked``, as ``found``, ``score`` and ``rank``.

    ``asked`` also has ``v``, ``label``, ``cluster`` and the limits ``low`` and ``high``.
    """

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            rows = _arrays(rows)
            for _, members in asked.groupby("cluster"):
                ids, scores, _ = walk(_arrays(members), rows, k, same)
                member, place = np.nonzero(scores != NONE)
                out.append(members[["id", "slot"]].iloc[member].assign(found=ids[member, place], score=scores[member, place]))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "slot": [], "found": [], "score": []})

    parts = -(-asked.count() // ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.withColumn("part", spread(parts)).withColumn("length", F.size("v")).withColumn("block", every(blocks))
    right = rows.withColumn("block", spread(blocks)).withColumn("length", F.size("v")).withColumn("part", every(parts))
    group = ["length", "part", "block"]
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(search, "id long, slot int, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "slot").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _clustered(anchors: DataFrame) -> DataFrame:
    """Adds ``cluster``: the nearest in direction of ``CLUSTERS`` anchors, of those with equally many components."""
    drawn = anchors.orderBy(F.xxhash64("id"), "id").limit(CLUSTERS).select("v").collect()
    centres: dict[int, list] = {}
    for row in drawn:
        centres.setdefault(len(row.v), []).append(row.v)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = pd.Series(0, index=vectors.index)
        for length, some in vectors.groupby(vectors.map(len)):
            if length in centres:
                c = np.array(centres[length], float)
                c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300)
                out[some.index] = (np.stack(some).astype(float) @ c.T).argmax(1)
        return out

    return anchors.withColumn("cluster", nearest("v"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of another.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    A score is the inner product of the scaled, rounded vectors; higher ones come first, ties by the smaller
    id. A negative counts if its score is within ``percent`` of the positive's, so that it is hard but
    not a match that lacks its label.

    Rows take no part if their key, label or vector is null, or a component is null or not finite. Only
    vectors with equally many components are compared; of rows that repeat a key, the smallest
    (label, vector) stands for all. Scores must be below 2**52, else a ValueError says so.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    one = F.min(F.struct(F.col(label).alias("label"), scaled.alias("v")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & sound)
    rows = usable.groupBy(F.col(key).cast("long").alias("id")).agg(one.alias("one"), F.max(is_anchor).alias("asks")).select("id", "one.*", "asks")
    work_dir(vectors.sparkSession)
    longest, count = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    if (longest or 0) >= 2**52:
        raise ValueError("vectors are too long for exact scores; scale them down")
    blocks = -(-count // BLOCK) or 1
    rows, anchors = rows.drop("asks"), _clustered(rows.filter("asks").drop("asks")).checkpoint()

    free = {"slot": F.lit(0), "low": F.lit(NONE), "high": F.lit(-NONE)}
    matches = _best_rows(anchors.withColumns(free), rows, blocks, positives, same=True)
    # A positive that scores below zero leaves no room between its two limits.
    limits = [F.expr(f"({percent[0]} * score + 99) div 100").alias("low"), F.expr(f"{percent[1]} * score div 100").alias("high")]
    pairs = matches.filter("score >= 0").select("id", F.col("rank").alias("slot"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), *limits)
    asked = pairs.join(anchors, "id").checkpoint()
    found = _best_rows(asked, rows, blocks, negatives, same=False)
    return found.join(asked.select("id", "slot", "positive_id", "positive_score"), ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
