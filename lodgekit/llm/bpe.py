"""Byte-pair encoding with a pair occurrence index, and decoding.

Most of a corpus is the same words again and again, so a worker encodes each
distinct word once. New words are merged together: an index maps every pair
of neighbouring symbols to all its positions, the pairs present are taken by
ascending rank, and each merge updates the lists of the pairs beside it.

The vocabulary comes from a ``tokenizers`` file, whose own normaliser and word
splitter are applied to each distinct run of non-space characters.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Runs that a task remembers; beyond them it starts afresh, so that memory is bounded.
REMEMBERED = 1_000_000
#: Python's ``split`` takes these as white space, the vocabulary's patterns don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Encoder:
    """Encodes texts with the merges of a ``tokenizers`` BPE file whose words end in a suffix."""

    def __init__(self, spec: str):
        made = json.loads(spec)
        model = made["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or made["decoder"] or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-pair vocabularies that mark the ends of words by a suffix and have no decoder are supported")
        tokenizer = Tokenizer.from_str(spec)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges]
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
        # What the normaliser makes of plain words, if they stay whole; else they go through it like all others.
        self.plain = next((f for f in (str.lower, str) if [w for w, _ in self.split(self.normalize(letters))] == [f(letters)]), None)
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        symbols: list[int] = []
        starts = []
        for word in words:
            starts.append(len(symbols))
            symbols.extend(self.ids[c] for c in word[:-1])
            symbols.append(self.ids[word[-1] + self.suffix])
            symbols.append(-1)  # no pair spans two words
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        index: dict[int, list[int]] = {}
        for at in range(n - 1):
            if (r := self.rank.get((symbols[at], symbols[at + 1]))) is not None:
                index.setdefault(r, []).append(at)
        active = list(index)
        heapq.heapify(active)

        def add(at: int, pair: tuple[int, int]) -> None:
            if (r := self.rank.get(pair)) is not None:
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(at)

        while active:
            r = heapq.heappop(active)
            left, right, new = self.merged[r]
            for at in sorted(index.pop(r)):
                other = after[at]
                if symbols[at] != left or other >= n or symbols[other] != right:
                    continue  # an earlier merge has taken one of the two
                symbols[at], symbols[other] = new, -2
                after[at] = beyond = after[other]
                before[beyond] = at
                if (previous := before[at]) >= 0:
                    add(previous, (symbols[previous], new))
                add(at, (new, symbols[beyond]))
        left = np.array(symbols, np.int64)
        ends = np.flatnonzero(left == -1)
        kept = left >= 0
        upto = np.concatenate(([0], np.cumsum(kept)))
        data = left[kept].astype("<u4").tobytes()
        return [data[4 * upto[s] : 4 * upto[e]] for s, e in zip(starts, ends)]

    def learn(self, runs: Iterable[str]) -> None:
        """Encodes runs of non-space characters that were not met before."""
        parts: dict[str, list[str | bytes]] = {}
        for run in runs:
            found = parts[run] = []
            for piece in self.specials.split(run) if self.specials else [run]:
                if piece in self.special:
                    found.append(self.special[piece].to_bytes(4, "little"))
                elif self.plain and piece.isascii() and piece.isalpha():
                    found.append(self.plain(piece))
                elif piece:
                    found.extend(word for word, _ in self.split(self.normalize(piece)))
        fresh = list({w for found in parts.values() for w in found if isinstance(w, str) and w not in self.words})
        if fresh:
            self.words.update(zip(fresh, self.merge(fresh)))
        for run, found in parts.items():
            self.runs[run] = b"".join(w if isinstance(w, bytes) else self.words[w] for w in found)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text; none for a null or blank one."""
        if len(self.runs) > REMEMBERED:
            self.runs, self.words = {}, {}
        split = [self._runs(t or "") for t in texts]
        self.learn({r for runs in split for r in runs if r not in self.runs})
        return [b"".join(map(self.runs.__getitem__, runs)) for runs in split]

    def _runs(self, text: str) -> list[str]:
        if not SEPARATORS.search(text):
            return text.split()
        return [r for r in re.split(r"[^\S\x1c-\x1f]+", text) if r]


@lru_cache(1)
def _encoder(spec: str) -> Encoder:
    """One encoder per worker process, so that tasks that follow each other share what it has learnt."""
    return Encoder(spec)


def _tokens(spec: str) -> list[bytes]:
    made = json.loads(spec)
    ids = made["model"]["vocab"] | {t["content"]: t["id"] for t in made["added_tokens"]}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token.encode()
    return tokens


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of each whole text: binary, 32-bit little-endian numbers.

    ``vocabulary`` is the path of the file on the machine that starts the job;
    its content, of a few megabytes, is sent to the executors. Null, empty and
    blank texts have no ids; repeated rows are encoded each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(encoder.encode(part.column(1).to_pylist()), pa.binary())], [key, "ids"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(run, f"`{key}` {kind}, ids binary")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, so that only their results are in memory at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` stand for: its tokens, special ones included, with spaces between.

    The vocabularies this serves name no decoder of their own, for which the
    library joins tokens in this way.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(spec.value).__getitem__
        for part in _parts(batches):
            texts = [b" ".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
