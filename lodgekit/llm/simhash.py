"""Near-duplicate texts by SimHash fingerprints, joined through Golay-code fuzzy hashing.

A fingerprint has 64 bits; two texts are linked if theirs differ in few. To
find such pairs without comparing all, a fingerprint is cut into three
segments, and each segment into two blocks. A segment is decoded with the
binary Golay code, in which every 23-bit word lies within three bits of exactly
one codeword: the codewords of the segment and of its one-bit neighbours are
one to six indices, and two segments that differ in up to two bits share one.

With four differing bits in all, some segment has at most two of them while
two blocks outside it have none. So each fingerprint gets keys of the form
(codeword index of a segment, two exact blocks of the others), fingerprints
that share a key are compared, and none within reach is missed.

Within a key, fingerprints are linked through pivots rather than pair by pair:
a group of m near copies yields m - 1 links. Equal fingerprints are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.llm.components import components
from lodgekit.session import work_dir

MOST_BITS = 4
#: First bit and width of each segment's two blocks.
SEGMENTS = (((0, 11), (11, 11)), ((22, 11), (33, 10)), ((43, 11), (54, 10)))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the (23, 12) Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error of up to three bits behind each syndrome."""
    remainder = np.zeros(1 << 12, np.int64)
    for message in range(1 << 12):
        word = message << 11
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        remainder[message] = word
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder[error >> 11] ^ (error & 0x7FF)] = error
    return remainder, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the one codeword within three bits of each 23-bit word."""
    remainder, errors = _golay()
    return (words ^ errors[remainder[words >> 11] ^ (words & 0x7FF)]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of unsigned fingerprints, and for each key the row it belongs to."""
    block = lambda at, width: ((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
    out, rows, kind = [], [], 0
    for fuzzy in SEGMENTS:
        (low, low_width), (high, high_width) = fuzzy
        segment = block(low, low_width + high_width)
        flips = np.array([0, *(1 << b for b in range(low_width + high_width))])
        near = np.sort(nearest_codeword(segment[:, None] ^ flips), axis=1)
        first = np.ones(near.shape, bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(first)
        codeword = near[row, column]
        for one, two in combinations([b for s in SEGMENTS if s is not fuzzy for b in s], 2):
            exact = (block(*one) << 11) | block(*two)
            out.append((kind << 34) | (exact[row] << 12) | codeword)
            rows.append(row)
            kind += 1
    return np.concatenate(out), np.concatenate(rows)


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all links of at most ``most`` bits among distinct fingerprints would.

    Pivots cover the group; two covers are compared only if they are not
    connected yet and their pivots are near enough for a link between them.
    """
    parent: list[int] = []
    covers: list[np.ndarray] = []
    owner = np.full(len(prints), -1)
    links = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def link(a: int, b: int, i: int, j: int) -> None:
        if root(a) != root(b):
            parent[root(a)] = root(b)
            links.append((i, j))

    pivots: list[int] = []
    for p in range(len(prints)):
        if owner[p] >= 0:
            continue
        me = len(parent)
        parent.append(me)
        pivots.append(p)
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[p]) <= most)
        fresh = near[owner[near] < 0]
        for other in np.unique(owner[near[owner[near] >= 0]]):
            link(me, int(other), p, int(near[owner[near] == other][0]))
        owner[fresh] = me
        covers.append(fresh)
        links.extend((p, int(j)) for j in fresh if j != p)
    for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(prints[pivots][:, None] ^ prints[pivots]) <= 3 * most, 1))) if len(pivots) > 1 else ():
        if root(int(a)) == root(int(b)):
            continue
        step = max(1, 1_000_000 // len(covers[b]))
        for at in range(0, len(covers[a]), step):
            left = covers[a][at : at + step]
            i, j = np.nonzero(np.bitwise_count(prints[left][:, None] ^ prints[covers[b]]) <= most)
            if len(i):
                link(int(a), int(b), int(left[i[0]]), int(covers[b][j[0]]))
                break
    return links


def _emit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            prints = batch["print"].to_numpy()[at : at + 2000].view(np.uint64)
            key, row = keys(prints)
            yield pd.DataFrame({"key": key, "print": prints[row].view(np.int64)})


def _link_groups(most: int):
    def of_group(key: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        """Links within the groups of equal keys in sorted rows."""
        bounds = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
        sizes = np.diff(bounds)
        two = bounds[:-1][sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most]
        a, b = [prints[two]], [prints[two + 1]]
        for at, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
            group = prints[at : at + size]
            if links := spanning_links(group, most):
                i, j = np.array(links).T
                a.append(group[i])
                b.append(group[j])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, prints = batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1]))
            if held and key[0] == held[-1][0][-1] and cut == 0:
                held.append((key, prints))
                continue
            held.append((key[:cut], prints[:cut]))
            yield of_group(*map(np.concatenate, zip(*held)))
            held = [(key[cut:], prints[cut:])]
        if held:
            yield of_group(*map(np.concatenate, zip(*held)))

    return run


def links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``most`` bits."""
    if most > MOST_BITS:
        raise ValueError(f"the keys find up to {MOST_BITS} differing bits")
    keyed = prints.mapInPandas(_emit_keys, "key long, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_link_groups(most), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = MOST_BITS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``digest`` (of the text), ``print`` and its group's ``first``.

    ``first`` is the struct (key is null, key, digest) of the group's first row,
    which has the smallest key. Texts without words have fingerprint 0 and are
    linked like any other; repeated rows share a group; null keys come last.
    """
    work_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    marked = docs.select(key, F.xxhash64(text).alias("digest"), prints(text).alias("print")).checkpoint()
    me = F.struct(F.col(key).isNull().alias("is_null"), F.col(key).alias("key"), "digest")
    nodes = marked.groupBy("print").agg(F.min(me).alias("first"))
    roots = components(links(marked.select("print").distinct(), most)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.drop("first").join(first, "root").select("print", "first")
    return marked.join(groups, "print").select(key, "digest", "print", "first")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = MOST_BITS) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key. Columns stay as they are."""
    chosen = near_duplicates(docs, key, text, shingle, most).groupBy("first").agg(F.count_if(F.col(key).eqNullSafe(F.col("first.key")) & (F.col("digest") == F.col("first.digest"))).alias("copies"))
    # Rows travel as one struct, so that none of their columns can clash with those added here.
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    kept = rows.join(chosen, F.col("key").eqNullSafe(F.col("first.key")) & (F.col("digest") == F.col("first.digest")))
    # Only rows repeated with their key and text need their texts grouped.
    return kept.filter("copies = 1").select("doc.*").unionByName(kept.filter("copies > 1").dropDuplicates(["key", "digest"]).select("doc.*"))
