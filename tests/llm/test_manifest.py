from hashlib import sha256

from lodgekit.llm import jobs


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf the siblings before and after it on every level."""
    level, places, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for n, place in enumerate(places):
            first = place - place % 8
            paths[n].append(("".join(level[first:place]), "".join(level[place + 1 : first + 8])))
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        places = [p // 8 for p in places]
    return level[0], paths


def model(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0], leaf(*r[:5]))):
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(*r[:5]) for r in groups[g]]) for g in names]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for g, (subroot, paths), rest in zip(names, trees, above):
        for r, path in zip(groups[g], paths):
            hash_ = leaf(*r[:4], r[5])
            for before, after in path + rest:
                hash_ = digest(before + hash_ + after)
            out.append((r[0], leaf(*r[:5]), subroot, root, digest("".join(b + a for b, a in path + rest)), hash_, hash_ == root))
    return sorted(out)


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    got = sorted(map(tuple, jobs.checked_manifest(frame).collect()))
    assert got == model(rows)
    return got


def test_equals_a_plain_tree(spark):
    # Groups of one row, of whole and broken runs, of exactly one block and of more than one.
    counts = {None: 9, "": 1, "de": 64, "en": 4096, "fr": 4097 + 513, "é": 3}
    rows = [(7 * i % 10007 * 10 + n, "s" if i % 5 else None, lang, i if i % 7 else None, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}") for n, (lang, count) in enumerate(counts.items()) for i in range(count)]
    got = check(spark, rows)
    assert {verified for *_, verified in got} == {True, False}


def test_single_rows_odd_rows_and_none(spark):
    check(spark, [(1, None, None, None, None, None)])
    # Values that would read alike if they were only joined, a repeated row and a long text.
    check(spark, [(1, "a", "x", 1, "bc", "bc"), (2, "ab", "x", 1, "c", "c"), (3, "-", "x", None, "", ""), (3, "-", "x", None, "", ""), (4, None, "x", None, "é" * 200000, None)])
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, received string")
    assert jobs.checked_manifest(empty).count() == 0
