import random
from itertools import combinations

import numpy as np
import xxhash

from lodgekit.llm import simhash
from lodgekit.llm.components import components


def plain_fingerprint(text, k=4):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=4):
    """Smallest member of each node's group when all pairs are compared."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(prints)), 2):
            if label[i] != label[j] and (prints[i] ^ prints[j]).bit_count() <= most:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for t in [None, "", " \n", "One", "one TWO", "É Ab\x85c d", "a b c d e f g a b c d", "x\x1fy z İ A b"]:
        assert simhash.fingerprint(t, 4) == plain_fingerprint(t), t


def test_two_bit_neighbours_share_a_codeword_and_four_bits_share_a_key():
    draw = random.Random(1)
    for blocks in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randrange(5)):
            b ^= 1 << bit
        key, row = simhash.keys(np.array([a, b], np.uint64))
        assert set(key[row == 0]) & set(key[row == 1]), (a, b)


def test_every_spread_of_four_errors_over_the_blocks_is_covered():
    blocks = [b for s in simhash.SEGMENTS for b in s]
    for spread in combinations([i for i in range(6) for _ in range(4)], 4):
        b = 0
        for i in set(spread):
            for n in range(spread.count(i)):
                b |= 1 << (blocks[i][0] + 2 * n)
        key, row = simhash.keys(np.array([0, b], np.uint64))
        assert set(key[row == 0]) & set(key[row == 1]), spread


def test_pivot_links_connect_like_all_pairs():
    draw = random.Random(2)
    for _ in range(60):
        seeds = [draw.getrandbits(64) for _ in range(3)]
        prints = {s ^ sum(1 << b for b in draw.sample(range(20), draw.randrange(7))) for s in seeds for _ in range(15)}
        prints = np.array(sorted(prints), np.uint64)
        label = list(range(len(prints)))
        for i, j in simhash.spanning_links(prints, 4) * len(prints):
            label[i] = label[j] = min(label[i], label[j])
        assert label == plain_groups([int(p) for p in prints])


def test_groups_match_all_pairs(spark):
    draw = random.Random(4)
    base = [" ".join(draw.choice("abcdefghijklmnop") * draw.randrange(1, 4) for _ in range(120)) for _ in range(8)]
    texts = [None, "", "one", "ONE", "two words"] + base + [t.replace("a", "b", n) for t in base for n in (1, 2, 9)] + base[:2] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, base[0], 1), (3, "ONE", 1)], "doc_id long, text string, print int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].print & (2**64 - 1) for i in range(len(texts))] == prints
    want = plain_groups(prints)
    assert [got[i].first.key for i in range(len(texts))] == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {301: 300}


def test_empty_table(spark):
    assert simhash.keep_first(spark.createDataFrame([], "doc_id long, text string")).count() == 0
