import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgekit.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "Hello there, it's 2024!!", "aaaaaaaaaa aaaaaaaaa", "ΑΣ ΟΔΟΣ İstanbul ǅ ﬁ", "été e ́x", "a\x1cb \x1d c\x85d\xa0e　f g",
    "<|endoftext|>x <|startoftext|> y<|endoftext|><|endof", "😀👩‍👩‍👧 ½ ٣ 第一", "'s 't don't I'LL we'Re '", "\x00\x07 ﻿", "x" * 3000, "ß ẞ Å Å",
]


def test_ids_and_decoded_text_match_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, ids int")
    encoded = bpe.encode_texts(docs, VOCABULARY)
    rows = bpe.decode_ids(encoded, VOCABULARY).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        want = library.encode(TEXTS[r.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want, repr(TEXTS[r.doc_id % len(TEXTS)])
        assert r.decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("table", ["sf0.01"])
def test_whole_documents_match_the_library(spark, table):
    texts = [r.text for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "documents.parquet")).select("text").collect()]
    library = Tokenizer.from_file(VOCABULARY)
    encoder = bpe.Encoder(open(VOCABULARY, encoding="utf-8").read())
    for want, got in zip(library.encode_batch([t or "" for t in texts], add_special_tokens=False), encoder.encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == want.ids


def test_memory_is_bounded_by_starting_afresh(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    encoder = bpe.Encoder(open(VOCABULARY, encoding="utf-8").read())
    first = encoder.encode(["one two three four"])
    encoder.encode(["five"])
    assert len(encoder.runs) == 1 and encoder.encode(["one two three four"]) == first


def test_the_vocabulary_decides_about_capitals():
    spec = json.loads(open(VOCABULARY, encoding="utf-8").read())
    spec["normalizer"] = None
    library, encoder = Tokenizer.from_str(json.dumps(spec)), bpe.Encoder(json.dumps(spec))
    text = "lower case and a few more words"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.plain("Ab") == "Ab" and bpe.Encoder(open(VOCABULARY, encoding="utf-8").read()).plain("Ab") == "ab"


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="suffix"):
        bpe.Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
