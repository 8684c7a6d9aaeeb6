"""Quality rules as a ledger: every rule is evaluated once per text, policies read the stored bits.

``measure`` takes all measurements of a text, ``ledger`` evaluates each rule
on them and stores the outcome as one bit of ``failures``. A policy is a named,
versioned set of rules; ``apply_policy`` is a bitwise AND on the stored ledger,
so a changed policy never reads the texts again. ``ablation`` counts, per rule,
what a policy would let through without it.

Everything is a DataFrame expression on one row; nothing is shuffled but the
few counts of ``ablation``.

Defined results: a null, empty or blank text has no words and fails
``few_words``; repeated rows are judged alike, each on its own; an empty table
gives an empty ledger. Columns of the input that clash with those of the
ledger are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.llm.text import let, words

SYMBOLS = "#*$%&|<>"

#: Rule name -> SQL condition on the measurements under which a text fails it. The position is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a text that fails any of them is rejected."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_windows"))
WEB_TEXT = Policy("web-text-1", tuple(RULES))


#: A position takes the low bits of a packed number, the hash of its window the others.
POSITION_BITS = 30


def _repeat_candidates(windows: str) -> str:
    """Starts of the windows whose hash agrees in its high bits with another's; all repeated ones are among them."""
    low = (1 << POSITION_BITS) - 1
    packed = f"sort_array(transform({windows}, (h, i) -> (h & ~{low}L) | i))"
    near = " OR ".join(f"shiftright(x, {POSITION_BITS}) <=> shiftright(get(o, k {n} 1), {POSITION_BITS})" for n in "-+")
    return let(packed, "o", f"transform(filter(o, (x, k) -> {near}), x -> CAST(x & {low}L AS INT))")


def _repeat_words(windows: str, candidates: str) -> str:
    """Words covered by windows that occur twice or more, found among the candidates by their full hashes."""
    by_hash = f"sort_array(transform({candidates}, i -> struct(get({windows}, i) AS h, i AS i)))"
    repeated = "filter(o, (x, k) -> x.h <=> get(o, k - 1).h OR x.h <=> get(o, k + 1).h)"
    covered = f"size(array_distinct(flatten(transform({repeated}, x -> array(x.i, x.i + 1, x.i + 2)))))"
    return f"CASE WHEN size({candidates}) = 0 THEN 0 ELSE {let(by_hash, 'o', covered)} END"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements of every whole text, as longs.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to an
    earlier one) and ``n_repeat_words`` (words within three-word windows that
    occur at least twice).
    """
    lines = f"filter(split(coalesce({text}, ''), '\\n'), l -> l RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')"
    made = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "_words", "_lines", "_windows", "_repeats", "_symbols", "_word_chars"}
    kept = [c for c in docs.columns if c.lower() not in made]
    taken = {
        "n_words": "size(_words)",
        "word_chars": "_word_chars",
        "n_symbols": "_symbols",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _repeat_words("_windows", "_repeats"),
    }
    return (
        docs.select(
            *kept,
            F.expr(words(text)).alias("_words"),
            F.expr(lines).alias("_lines"),
            F.expr(f"coalesce(regexp_count({text}, '[{SYMBOLS}]'), 0)").alias("_symbols"),
        )
        .withColumns({"_word_chars": F.expr("length(concat_ws('', _words))"), "_words": F.expr("transform(_words, w -> xxhash64(w))")})
        .withColumn("_windows", F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (h, i) -> xxhash64(h, get(_words, i + 1), get(_words, i + 2)))"))
        .withColumn("_repeats", F.expr(_repeat_candidates("_windows")))
        # A generator's output can't be pushed below it: a filter on a measurement would be, and evaluate all of this anew per word.
        .select(*kept, F.inline(F.array(F.struct(*(F.expr(f"CAST({e} AS BIGINT)").alias(n) for n, e in taken.items())))))
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements and ``failures``: bit k is set if the text fails the k-th rule of ``RULES``."""
    bits = " | ".join(f"IF({rule}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values()))
    return measure(docs, text).withColumn("failures", F.expr(bits))


def apply_policy(entries: DataFrame, policy: Policy, name: str = "kept") -> DataFrame:
    """Adds ``name``: whether a text of the ledger passes all rules of ``policy``."""
    return entries.withColumn(name, F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0)


def with_sole_reason(entries: DataFrame, policy: Policy, name: str = "rejected_by_alone") -> DataFrame:
    """Adds ``name``: the one rule without which ``policy`` would keep the text; null if it is kept or fails several."""
    rules = F.create_map(*(x for k, r in enumerate(RULES) if r in policy.rules for x in (F.lit(1 << k).cast("long"), F.lit(r))))
    return entries.withColumn(name, rules[F.col("failures").bitwiseAND(F.lit(policy.mask))])


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and those that only it rejects.

    One aggregation over the stored bits; the result has a row per rule.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    bits = {r: 1 << list(RULES).index(r) for r in policy.rules}
    counts = entries.agg(
        *(F.count_if(failed.bitwiseAND(F.lit(b)) != 0).alias(f"all_{r}") for r, b in bits.items()),
        *(F.count_if(failed == b).alias(f"only_{r}") for r, b in bits.items()),
    )
    rows = ", ".join(f"'{r}', all_{r}, only_{r}" for r in bits)
    return counts.selectExpr(f"stack({len(bits)}, {rows}) AS (rule, failing, rejected_by_it_alone)")
