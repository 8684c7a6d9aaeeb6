import random
import uuid
from collections import Counter

from lodgekit.llm import jobs, quality
from lodgekit.session import work_dir


def measured(text):
    """Every measurement by plain counting."""
    space = " \t\n\x0b\x0c\r"
    split = lambda t: [w for w in "".join(" " if c in space else c for c in t).split(" ") if w]
    text = text or ""
    words = split(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if split(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def texts():
    draw = random.Random(3)
    odd = [None, "", " \t\n", "a", "a b", "a b c", "a a a a a", "x y z x y z", "é😀 # b\x85c\x1fd", "l \nl \nl\nl\r\n\n\n", "a b " * 400]
    return odd + ["".join(draw.choice(["a", "b", "ab", " ", " ", "\n", "#", "é"]) for _ in range(draw.randrange(400))) for _ in range(60)]


def test_measurements_match_plain_counting(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts())], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for i, t in enumerate(texts()):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(t), repr(t)


def test_policies_and_ablation_read_the_stored_bits(spark):
    entries = spark.createDataFrame([(0,), (1,), (2,), (3,), (8,), (9,)], "failures long")
    kept = [r.kept for r in quality.apply_policy(entries, quality.BASE).collect()]
    assert kept == [True, False, False, False, True, False]
    counts = {r.rule: (r.failing, r.rejected_by_it_alone) for r in quality.ablation(entries, quality.BASE).collect()}
    assert counts == {"few_words": (3, 2), "repeated_windows": (2, 1)}


def test_the_rule_that_alone_rejects_a_text_is_named(spark):
    docs = [(0, "a few words"), (1, "the same three words " * 40), (2, " ".join(f"word{n}" for n in range(60))), (3, "a a a a")]
    folder = f"{work_dir(spark)}/quality-test-{uuid.uuid4().hex}"
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.rejected_by_alone for r in jobs.quality_ledger(spark, folder).collect()}
    assert found == {0: "few_words", 1: "repeated_windows", 2: None, 3: None}


def test_empty_table(spark):
    assert quality.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
