"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree gives a vector a long hash string, one bit per random plane, and is a
sorted array of these strings. A query descends in all trees to the longest
prefix that any entry shares with it, then all trees ascend together, one bit
at a time, until the entries below hold enough candidates; these are scored
exactly. So prefixes are long where vectors are dense and short where not.

Vectors lie in blocks of bounded size, each with a forest of its own; blocks of
queries meet every block, and a query's best of each are merged. Inner products
become angles by one more dimension, which fills all vectors up to one length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERIES = 16384, 4096
TREES, BITS = 64, 48
#: Candidates per query as a part of a block, an entry counted once per tree. Vectors
#: without any structure, as random ones, need about half; real ones get by with less.
SHARE = 0.5


class Forest:
    """Hash-prefix trees over the rows of ``vectors``, whose lengths are at most ``longest``."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES, bits: int = BITS):
        self.bits = bits
        self.planes = np.random.default_rng(7).standard_normal((trees, vectors.shape[1] + 1, bits))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        hashes = self._hashes(np.column_stack([vectors, rest]))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, 1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits, dtype=np.int64)[::-1]
        return np.stack([(vectors @ p > 0) @ weights for p in self.planes])

    def ranges(self, queries: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the entries under the longest prefix length that gives ``enough`` in all trees."""
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        first, last = np.zeros(hashes.shape, np.int64), np.full(hashes.shape, self.order.shape[1])
        open_ = np.arange(len(queries))
        for free in range(self.bits):  # bits left out of the prefix
            low = hashes[:, open_] >> free << free
            lo = np.stack([np.searchsorted(s, h) for s, h in zip(self.sorted, low)])
            hi = np.stack([np.searchsorted(s, h + (1 << free)) for s, h in zip(self.sorted, low)])
            done = (hi - lo).sum(0) >= enough
            first[:, open_[done]], last[:, open_[done]] = lo[:, done], hi[:, done]
            open_ = open_[~done]
            if not len(open_):
                break
        return first, last

    def candidates(self, queries: np.ndarray, enough: float):
        """Yields, per query, the rows that its ranges hold."""
        for lo, hi in zip(*(x.T for x in self.ranges(queries, enough))):
            found = np.zeros(self.order.shape[1], bool)
            for order, a, b in zip(self.order, lo, hi):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of largest inner product, ties to the smaller id, without the query's own."""
    other = ids != own
    ids, vectors = ids[other], vectors[other]
    if len(ids) > k:
        rough = vectors @ query
        least = np.partition(rough, -k)[-k]
        near = rough >= least - 1e-9 * max(1.0, abs(least))
        ids, vectors = ids[near], vectors[near]
    # Row by row, so that equal vectors have equal scores wherever they stand.
    scores = (vectors * query).sum(1)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of every row for which ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows without a key and vectors that are null, zero or hold a null or a
    non-finite component take no part. Only vectors of one length are
    compared. Of rows that repeat a key, the smallest vector stands for all.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(F.col(key).isNotNull() & sound).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("v"), F.max(is_query).alias("asks"))
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, asking, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.sqrt(F.max(squares))).first()
    blocks, asks = -(-count // BLOCK) or 1, -(-asking // QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["id", "v", F.size("v").alias("length")]
    index = rows.select(*columns, spread(blocks).alias("block")).select("*", every(asks).alias("ask"))
    queries = rows.filter("asks").select(*columns, spread(asks).alias("ask")).select("*", every(blocks).alias("block"))

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            ids, x, q = index["id"].to_numpy(), np.stack(index["v"]).astype(float), np.stack(queries["v"]).astype(float)
            forest = Forest(x, longest)
            enough = max(SHARE * len(x), 4 * k * TREES)
            for own, query, rows in zip(queries["id"], q, forest.candidates(q, enough)):
                found, scores = _best(ids[rows], x[rows], query, own, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    group = ["length", "block", "ask"]
    found = index.groupBy(*group).cogroup(queries.groupBy(*group)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
