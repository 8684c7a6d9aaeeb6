"""Personal data in texts: strict patterns, and weaker spans that several labelers vote on.

E-mail addresses, IP addresses, card and phone numbers that pass their checks
are always reported. Further spans (names, and numbers that may identify
someone) are candidates: a form labeler, a word-list labeler and a context
labeler each vote for, against or not at all.

Nobody labels these spans by hand. Expectation-maximisation estimates from the
counts of vote patterns how reliable each labeler is, which gives every pattern
a probability; a logistic classifier trained on these probabilities then
decides by votes, kind and shape together. Both work on the candidates' counts over all
texts, whose number is bounded by the patterns, not by the corpus.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.session import work_dir

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "name", "number")
#: Votes of one labeler, as digits of a pattern.
AGAINST, NONE, FOR = 0, 1, 2
SHAPES = 4
PATTERNS = len(KINDS) * 27 * SHAPES

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words that open a sentence, so that their capital does not make them part of a name.
OPENERS = "|".join(
    "Yesterday Today Tomorrow Tonight Then Now When While After Before Since Until Because Although But And Or So If As At In On By For From With To Of Last Next Later Once "
    "Did Does Is Was Has Had Can Will Would Should Our My His Her Their Your This That These Those He She They We You It Thanks Thank Hello Hi Please Meet Ask Tell "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "Hier Aujourd Demain Puis Quand Après Avant Mais Et Avec Pour Chez Bonjour Merci Gestern Heute Morgen Dann Wenn Als Nach Vor Aber Und Mit Für Von Bei Hallo Danke "
    "Ayer Hoy Mañana Luego Cuando Después Antes Pero Con Para Hola Gracias Dün Bugün Yarın Sonra Ama Ve Merhaba".split()
)
NAME = re.compile(rf"(?<!\w)(?!(?:Dear|Mrs?|Ms|Dr|Herr|Frau|Señora?|Sayın|Contact|Call|Name|Signed|The|{OPENERS})\b)[A-ZÀ-ÖØ-ÞĞİŞ][a-zß-öø-ÿğış]+(?: [A-ZÀ-ÖØ-ÞĞİŞ][a-zß-öø-ÿğış]+){{1,2}}(?!\w)")
NUMBER = re.compile(r"(?<![\w.,+/-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![\w/-]|[.,][0-9])")
#: National phone numbers, social security numbers and dates of birth with separators.
NUMBER_FORM = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{2,4}")

#: 1,586 given names, most of them English, French, German, Spanish or Turkish, from the table beside this file.
GIVEN_NAMES = frozenset(pkgutil.get_data("lodgekit.llm", "given_names.txt").decode().split())
#: How often the labelers of form, other words and context, and the list of given names, are right, to begin with; the estimate goes on from there.
TRUSTED = (0.9, 0.9, 0.9, 0.995)
#: With one of these, a given name is part of a place's or an organisation's name.
PLACES = frozenset(
    "San Santa Santo Saint Sainte Sankt St Mount Lake Cape Port Fort River Island Islands Bay Beach Valley Park Garden Gardens Bridge Street Road Avenue Square "
    "Boulevard Plaza Calle Rue Hotel Hostel Resort Restaurant Museum University College School Institute Hospital Church Cathedral Airport Station Stadium "
    "City County Company Corporation Bank Foundation Prize Award Cup".split()
)
#: Words before a span that announce personal data, and ones that announce something else.
CUES_FOR = re.compile(r"(?i)\b(?:name|mr|mrs|ms|dr|dear|signed|contact|call|phone|tel|fax|mobile|ssn|passport|born|birth|e-?mail|nom|téléphone|herr|frau|telefon|señor|señora|teléfono|nombre|sayın)\b[^\w\n]*(?:\w+[^\w\n]+){0,2}$")
CUES_AGAINST = re.compile(r"(?i)\b(?:page|figure|table|chapter|isbn|issn|version|order|item|total|university|street|the|seite|capítulo|university of)\b[^\w\n]*$")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every @ sign is looked at once, with the run of address characters before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans that pass the strict patterns' checks, sorted."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pattern(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes on a span, with its kind and shape, as one number below ``PATTERNS``."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    if kind < len(STRICT):
        form = FOR
    elif kind == 4:
        form = NONE
    else:
        form = FOR if NUMBER_FORM.fullmatch(span) else NONE if re.search("[^0-9]", span) else AGAINST
    words = span.split() if kind == 4 else []
    listed = NONE if GIVEN_NAMES.isdisjoint(words) else FOR if PLACES.isdisjoint(words) and len(set(words)) == len(words) else AGAINST
    context = FOR if CUES_FOR.search(before) else AGAINST if CUES_AGAINST.search(before) else NONE
    shape = (len(span) > 12) + 2 * (start == 0 or text[start - 1] == "\n")
    return ((kind * 3 + form) * 9 + listed * 3 + context) * SHAPES + shape


def candidates(text: str | None) -> list[dict]:
    """All strict spans and candidates of a text, by start and kind, each with its vote pattern."""
    text = text or ""
    strict = strict_spans(text)
    weak = [(m.start(), 4, m.end()) for m in NAME.finditer(text)] + [(m.start(), 5, m.end()) for m in NUMBER.finditer(text)]
    taken = sorted(strict)
    free, at, reach = [], 0, 0
    for s, k, e in sorted(weak):
        while at < len(taken) and taken[at][0] < e:
            reach = max(reach, taken[at][2])
            at += 1
        if s >= reach:
            free.append((s, k, e))
    return [{"start": s, "n": k, "end": e, "pattern": _pattern(text, s, k, e)} for s, k, e in sorted(strict + free)]


def _parts(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    votes = patterns // SHAPES
    return votes // 27, np.stack([votes // 9 % 3, votes // 3 % 3, votes % 3]), patterns % SHAPES


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """By expectation-maximisation: each pattern's probability, and per labeler and class how often it casts each vote.

    A labeler that casts no vote says nothing. The starting values say that labelers
    are right more often than not (``TRUSTED``); they also count as a few observations, so
    rare patterns can't turn them round. Each kind has its own share of personal data.
    """
    kind, votes, _ = _parts(patterns)
    # On names the second labeler is the list of given names, which has a reliability of its own.
    votes = np.stack([votes[0], np.where(kind == 4, NONE, votes[1]), votes[2], np.where(kind == 4, votes[1], NONE)])
    start = np.array([[[t, 0, 1 - t], [1 - t, 0, t]] for t in TRUSTED])
    rates, prior = start.copy(), np.full(len(KINDS), 0.2)
    cast = votes != NONE
    heard = counts * cast.any(0)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior))[kind]
        for k in range(len(TRUSTED)):
            v = votes[k][cast[k]]
            odds[cast[k]] += np.log(rates[k, 1, v] / rates[k, 0, v])
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for k in range(len(TRUSTED)):
            seen = np.stack([np.bincount(votes[k], w * cast[k], 3) for w in (counts * (1 - chance), counts * chance)]) + 20 * start[k]
            rates[k] = seen / seen.sum(1, keepdims=True)
        prior = (np.bincount(kind, heard * chance, len(KINDS)) + 4) / (np.bincount(kind, heard, len(KINDS)) + 20)
    return chance, rates


def train(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The classifier's probability for each of all ``PATTERNS``, trained on the estimated ones."""
    chance, _ = estimate(patterns, counts)

    def features(x: np.ndarray) -> np.ndarray:
        kind, votes, shape = _parts(x)
        return np.concatenate([np.ones((len(x), 1)), np.eye(len(KINDS))[kind], *(np.eye(3)[v] for v in votes), np.eye(SHAPES)[shape]], 1)

    x, weight = features(patterns), np.sqrt(counts) / np.sqrt(counts).sum()
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - chance)) + 1e-3 * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), slope)
    return 1 / (1 + np.exp(-features(np.arange(PATTERNS)) @ w))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key`` and ``spans`` of every whole text: strict ones, and candidates of probability ``least`` or more.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``strict``
    and the labelers' ``pattern``. A candidate needs at least one vote for it,
    so a name that is neither in the table of given names nor announced by the words before it is not found.
    Null and empty texts have no spans; repeated rows are searched each.
    """
    work_dir(docs.sparkSession)

    @F.pandas_udf("array<struct<start:long,n:int,end:long,pattern:int>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([candidates(t) for t in texts], dtype=object)

    found = docs.select(key, search(F.col(text)).alias("spans")).checkpoint()
    seen = found.select(F.explode(F.filter("spans", lambda s: s.n >= len(STRICT)).pattern).alias("pattern")).groupBy("pattern").count().collect()  # PATTERNS rows at most
    taken: list[int] = []
    if seen:
        chance = train(np.array([r["pattern"] for r in seen]), np.array([r["count"] for r in seen], float))
        backed = (_parts(np.arange(PATTERNS))[1] == FOR).any(0)
        taken = np.flatnonzero((chance >= least) & backed).tolist()
    strict = lambda s: s.n < len(STRICT)
    kept = F.filter("spans", lambda s: strict(s) | s.pattern.isin(taken))
    names = F.array(*map(F.lit, KINDS))
    return found.select(key, F.transform(kept, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.get(names, s.n).alias("kind"), strict(s).alias("strict"), s.pattern.alias("pattern"))).alias("spans"))
