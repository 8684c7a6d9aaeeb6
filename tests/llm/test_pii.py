import random
import re

import numpy as np

from lodgekit.llm import pii


def plain_spans(text):
    """The strict patterns as written, without any shortcut."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 if c > "4" else 2 * int(c)) for i, c in enumerate(reversed(s))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_strict_spans_match_the_patterns():
    draw = random.Random(6)
    odd = ["", "a@b.c@d.e", "@x.y", "a.b@c", "1.2.3.4.5.6.7.8", "0001.2.3.0255", "256.1.1.1 +1 (974) 555-3436.", "4111 1111-1111 1111 4111111111111111"]
    texts = odd + ["".join(draw.choice("a@..--+ 0123459()%é") for _ in range(draw.randrange(60))) for _ in range(20000)]
    for t in texts:
        assert pii.strict_spans(t) == plain_spans(t), repr(t)
    assert pii.strict_spans("1" * 200_000 + "@" * 1000 + "a" * 200_000) == []


def test_reliable_votes_win_in_the_estimate():
    draw = np.random.default_rng(1)
    truth = draw.random(40000) < 0.3
    right = [0.9, 0.8, 0.55]
    votes = [np.where(draw.random(len(truth)) < r, truth, ~truth) * 2 for r in right]
    patterns = ((5 * 3 + votes[0]) * 9 + votes[1] * 3 + votes[2]) * pii.SHAPES
    kinds, counts = np.unique(patterns, return_counts=True)
    chance, rates = pii.estimate(kinds, counts.astype(float))
    assert abs(rates[0, 1, 2] - 0.9) < 0.1 and rates[0, 1, 2] > rates[1, 1, 2] > rates[2, 1, 2]
    p = pii.train(kinds, counts.astype(float))[patterns]
    assert ((p > 0.5) == truth).mean() > 0.88  # the best vote alone reaches 0.9 in expectation


def test_candidates_need_support(spark):
    # Names and numbers are made up for the test.
    texts = [
        None, "", "Write to ana@example.com or call +1 (974) 555-3436.", "Dear Maria Lopez, call 974-555-3436 today.",
        "The result was 1234567 units in Upper Saxony.", "Plain words only.", "ana@example.com" * 2,
    ] + ["mail bob@example.com from 10.1.2.3"] * 50
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, (texts[r.doc_id])[s.start : s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert got[0] == got[1] == got[4] == got[5] == []
    assert got[2] == [("email", "ana@example.com"), ("phone", "+1 (974) 555-3436")]
    assert got[3] == [("name", "Maria Lopez"), ("number", "974-555-3436")]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_listed_names_need_no_announcement(spark):
    # Names are made up for the test.
    texts = [
        "Yesterday Maria Lopez called.", "we met Xqu Thomas Zorbl there", "and Gökhan Demirel left",
        "They went to San Antonio by bus.", "It was in Upper Saxony.",
    ] + ["under the Apache License"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert [got[i] for i in range(3)] == [["Maria Lopez"], ["Xqu Thomas Zorbl"], ["Gökhan Demirel"]]
    assert all(got[i] == [] for i in range(3, len(texts)))


def test_a_missing_vote_is_not_one_against():
    text = "we saw Xqu Zorbl there"
    (found,) = pii.candidates(text)
    assert pii._parts(np.array([found["pattern"]]))[1].ravel().tolist() == [pii.NONE] * 3
    assert len(pii.GIVEN_NAMES) == 1586
