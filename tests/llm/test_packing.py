import random

import numpy as np

from lodgekit.llm import packing


def test_bins_hold_all_items_without_overlap():
    draw = random.Random(1)
    for n in (0, 1, 5, 400):
        sizes = np.array([draw.choice([0, 1, 7, 40, 64, draw.randrange(65)]) for _ in range(n)], np.int64)
        bins, offsets, capacity = packing.pack(sizes, (16, 32, 64))
        for b in set(bins.tolist()):
            items = sorted((o, s) for o, s, at in zip(offsets, sizes, bins) if at == b)
            total = sum(s for _, s in items)
            assert [o for o, _ in items] == np.cumsum([0] + [s for _, s in items])[:-1].tolist()
            assert {int(c) for c in capacity[bins == b]} == {min(c for c in (16, 32, 64) if c >= total)}


def test_items_fill_the_tightest_open_bin():
    bins, _, capacity = packing.pack(np.array([60, 50, 14, 4, 10]), (64,), lambda c: c)
    assert bins.tolist() == [0, 1, 1, 0, 2] and capacity.tolist() == [64] * 5


def test_cost_decides_the_length_that_is_opened():
    sizes = np.array([10] * 12)
    short = packing.pack(sizes, (16, 64), lambda c: c**3)
    long = packing.pack(sizes, (16, 64), lambda c: 100 + c)
    assert set(short[2].tolist()) == {16} and set(long[2].tolist()) == {64}


def test_texts_are_whole(spark):
    texts = [None, "", "é" * 5, "x" * 200, "y" * 63, "y" * 63]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "z", 0)], "doc_id long, text string, piece int").repartition(3)
    rows = packing.pack_texts(docs, capacities=(16, 64)).collect()
    length = {}
    for r in rows:
        assert r.bin_offset + r.length <= r.capacity and r.start == 64 * r.piece
        length[r.doc_id] = length.get(r.doc_id, 0) + r.length
    assert length == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)} | {None: 2}
    used = {}
    for r in rows:
        used.setdefault(r.bin_id, []).append((r.bin_offset, r.length))
    for items in used.values():
        items.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(items, items[1:]))


def test_empty_table(spark):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_best_fit(sizes, capacities, cost):
    """Looks at every open bin for every item; of equals it takes the one that was filled last."""
    room, contents, filled, left = [], [], [], sum(sizes)
    for time, i in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        size = sizes[i]
        fits = [b for b in range(len(room)) if room[b] >= size]
        if fits:
            at = min(fits, key=lambda b: (room[b], -filled[b]))
        else:
            at = len(room)
            # The least cost per unit that the bin can be filled with.
            room.append(min((c for c in capacities if c >= size), key=lambda c: cost(c) / max(1, min(c, left))))
            contents.append([])
            filled.append(time)
        room[at] -= size
        filled[at] = time
        contents[at].append(size)
        left -= size
    return sorted(sorted(b) for b in contents)


def partitions(items):
    if not items:
        yield []
        return
    for rest in partitions(items[1:]):
        yield [[items[0]], *rest]
        for k in range(len(rest)):
            yield [*rest[:k], [items[0], *rest[k]], *rest[k + 1:]]


def packed(sizes, capacities, cost):
    bins, _, capacity = packing.pack(np.array(sizes, np.int64), capacities, cost)
    contents = sorted(sorted(s for s, at in zip(sizes, bins) if at == b) for b in set(bins.tolist()))
    return contents, sum(cost(int(capacity[list(bins).index(b)])) for b in set(bins.tolist()))


def test_equals_plain_best_fit():
    draw = random.Random(7)
    for _ in range(300):
        sizes = [draw.randint(1, 64) for _ in range(draw.randint(1, 60))]
        cost = draw.choice([packing.attention_cost, lambda c: c, lambda c: c**1.5, lambda c: 30 + c])
        assert packed(sizes, (16, 32, 64), cost)[0] == plain_best_fit(sizes, (16, 32, 64), cost)


def test_cost_is_close_to_the_best_of_all_packings():
    draw, ratios = random.Random(11), []
    cost = lambda c: 8 + c
    for _ in range(60):
        sizes = [draw.randint(1, 64) for _ in range(draw.randint(1, 7))]
        price = lambda total: min(cost(c) for c in (16, 32, 64) if c >= total)
        best = min(sum(price(sum(b)) for b in p) for p in partitions(sizes) if all(sum(b) <= 64 for b in p))
        ratios.append(packed(sizes, (16, 32, 64), cost)[1] / best)
    assert min(ratios) >= 1 and max(ratios) <= 1.5 and sum(ratios) / len(ratios) <= 1.05, (max(ratios), sum(ratios) / len(ratios))
