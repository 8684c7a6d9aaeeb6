"""Best-fit packing of texts into training sequences of several permitted lengths.

Texts go into bins, the longest first, each into the open bin that it fills
best. Where none has room, a new bin is opened at the permitted length with
the least cost per unit of text, given what is still to be packed. In the end
every bin shrinks to the smallest permitted length that holds its contents.

Texts longer than the longest sequence are cut into pieces; nothing is dropped.
Each partition packs its own rows, ``BLOCK`` at most at a time, so that memory
is bounded and no row is shuffled; a block wastes at most its last few bins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1_000_000
CAPACITIES = (2048, 4096, 8192, 16384, 32768)


def attention_cost(capacity: int) -> float:
    """Relative time of one training step on a sequence: linear layers, attention and a fixed part."""
    return 256 + capacity + capacity**2 / 65536


def pack(sizes: np.ndarray, capacities: tuple[int, ...], cost: Callable[[int], float] = attention_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size its bin (from 0), its offset there, and the final capacity of that bin."""
    capacities = tuple(sorted(capacities))
    price = {c: cost(c) for c in capacities}
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    size_of: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin with exactly r units of room is open
    left = int(sizes.sum())
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: (price[c] / max(1, min(c, left)), c))
            at = len(filled)
            filled.append(0)
            size_of.append(room)
        bins[i], offsets[i] = at, filled[at]
        filled[at] += size
        left -= size
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    final = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, final[bins]


def pack_texts(docs: DataFrame, size: Column | None = None, key: str = "doc_id", text: str = "text", capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where every text goes: a row per piece of a text.

    ``size`` is the length of a row's text in the units of ``capacities``; by
    default its UTF-8 bytes and one end mark, as byte-level models read it.
    Returns ``key``, ``piece`` and ``start`` (of the piece in its text),
    ``length``, ``bin_id``, ``bin_offset`` and ``capacity``.

    A null or empty text takes up its end mark; a null size counts as 0;
    repeated rows are packed each; an empty table gives no bins.
    """
    most = max(capacities)
    size = F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1 if size is None else size
    pieces = (
        docs.select(F.col(key), F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long").alias("_size"))
        .select(key, "_size", F.explode(F.expr(f"sequence(0L, greatest(_size - 1, 0L) div {most})")).alias("piece"))
        .select(key, "piece", (F.col("piece") * most).alias("start"), F.least(F.lit(most), F.col("_size") - F.col("piece") * most).alias("length"))
        .withColumn("bin_id", F.monotonically_increasing_id())
    )

    def of_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        bins, offsets, capacity = pack(block["length"].to_numpy(), capacities)
        # There are no more bins than pieces, so ids counted from the first piece's are free.
        ids = block["bin_id"][0].as_py() + bins
        block = block.drop_columns("bin_id")
        for name, values in (("bin_id", ids), ("bin_offset", offsets), ("capacity", capacity)):
            block = block.append_column(name, pa.array(values, pa.int64()))
        yield from block.to_batches(max_chunksize=100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK:
                yield from of_block(held)
                held, rows = [], 0
        if held:
            yield from of_block(held)

    kind = dict(pieces.dtypes)[key]
    return pieces.mapInArrow(run, f"`{key}` {kind}, piece long, start long, length long, bin_id long, bin_offset long, capacity long")
