"""Secret scan that links the parts of a credential.

Strong patterns are secrets on their own. Weak ones (a user name, a short
password, a random-looking token, an address of a service) are reported only
next to a complementary part: an identifier or endpoint needs a secret in its
scope, a weak secret needs an identifier or endpoint. The scope of a part is
the text within ``reach`` code points before and after it, never the part itself:
what lies within an address does not complement it. So plain links stay as they
are; a link that carries a login or a key is a credential on its own.

The scan is DataFrame work only. Each pattern runs once over the whole text
and gives the lengths between and of its matches; running sums over one
document's matches turn these into positions, and running minima and maxima
over the sorted ends of its parts find the nearest complementary part on either side. That
is the interval join in linear time: no pairs of parts are built, however many
a document holds. Only matches are shuffled, never texts.

Defined results: a null or empty text has no spans; repeated rows are scanned
each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.llm.text import let

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIER = r"""(?i:\b(?:access_?key_?id|client_?id|user_?name|user|login|account))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
#: Takes whole links as well, so that no piece of one is found as a token.
TOKEN = ENDPOINT + r"""|[A-Za-z0-9+/_=-]{20,}+(?:://[^\s"'<>]+)?"""
#: Only words and numbers, as the names in file paths are.
NAMES = r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[A-Za-z](?![A-Za-z])|[+/_=-])++$"
EXTENSION = r"^\.[A-Za-z][A-Za-z0-9]{1,4}(?![A-Za-z0-9])"
#: A link with a password before its host, or a secret among its parameters.
LOGIN = (
    r"^[a-z0-9+]+://(?:[^/?#:@]*:[^/?#@]+@"
    r"|[^?]*\?(?:.*&)?(?:[^=&?]*[_-])?(?i:(?:password|passwd|secret|token|api_?key)=[^&#]{4}|(?:key|sig|signature|auth)=[^&#]{16}))"
)


@dataclass(frozen=True)
class Part:
    """A kind of credential part: its pattern, the role it plays and the check each match must pass.

    The check is SQL on the match ``x``, its number ``i`` and the texts between matches, ``p``.
    A part in the role ``both`` holds its own complement.
    """

    kind: str
    pattern: str
    role: str
    strong: bool
    check: str = "true"


def _is_long_value(least: int, most: int) -> str:
    return f"length(regexp_extract(x, {_literal(ASSIGNMENT)}, 2)) BETWEEN {least} AND {most}"


def _is_path() -> str:
    return f"(contains(x, '/') OR get(p, i + 1) RLIKE {_literal(EXTENSION)}) AND x RLIKE {_literal(NAMES)}"


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: In the order in which kinds are listed where they start at the same place.
PARTS = (
    Part("assign", ASSIGNMENT, "secret", True, _is_long_value(12, 2**31 - 1)),
    Part("access", "AKIA[A-Z0-9]{14,}", "identifier", True),
    Part("hex", "[0-9a-f]{16,}", "secret", True),
    Part("password", ASSIGNMENT, "secret", False, _is_long_value(4, 11)),
    Part("token", TOKEN, "secret", False, f"x RLIKE '[0-9]' AND x RLIKE '[a-z]' AND x RLIKE '[A-Z]' AND NOT contains(x, '://') AND NOT ({_is_path()})"),
    Part("identifier", IDENTIFIER, "identifier", False),
    Part("endpoint", ENDPOINT, "endpoint", False),
    Part("login", ENDPOINT, "both", False, f"x RLIKE {_literal(LOGIN)}"),
)


def _matches(text: str, n: int, part: Part) -> str:
    """One struct per match of the part's pattern: the length of the text before it, its own, and whether it passes."""
    pattern = _literal(part.pattern)
    found = f"regexp_extract_all({text}, {pattern}, 0)"
    lengths = f"transform(m, (x, i) -> struct({n} AS kind, i AS i, length(get(p, i)) AS gap, length(x) AS size, {part.check} AS ok))"
    return let(found, "m", f"CASE WHEN size(m) > 0 THEN {let(f'split({text}, {pattern})', 'p', lengths)} END")


def _flag(column: str, condition) -> Column:
    """``column``, a position in ``PARTS``, is that of a part for which ``condition`` holds."""
    return F.col(column).isin([n for n, p in enumerate(PARTS) if condition(p)])


def scan(docs: DataFrame, keys: list[str], text: str = "text", reach: int = 200) -> DataFrame:
    """The ``keys`` of each row of ``docs`` and its ``spans``, by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``strong`` and ``hidden_to``: the largest end of any span before it.
    """
    found = docs.select(
        F.struct(*keys).alias("_keys"),
        F.monotonically_increasing_id().alias("_row"),
        F.expr(f"flatten(array_compact(array({', '.join(_matches(text, n, p) for n, p in enumerate(PARTS))})))").alias("_found"),
    )
    row = Window.partitionBy("_row")
    placed = (
        found.select("_row", "_keys", F.explode_outer("_found").alias("m"))
        .select("_row", "_keys", "m.*")
        .repartition("_row")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("_row", "kind").orderBy("i")))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("kind", F.when(F.col("ok"), F.col("kind")))
    )
    # Each part is there twice, at its start and at its end. Ends come first where both meet, so
    # the ends before a start and the starts after an end are those of parts that do not overlap it.
    edges = placed.select("_row", "_keys", "kind", "start", "end", F.explode(F.array(F.lit(False), F.lit(True))).alias("_opens"))
    edges = edges.withColumn("_at", F.when(F.col("_opens"), F.col("start")).otherwise(F.col("end")))
    so_far = row.orderBy("_at", "_opens").rowsBetween(Window.unboundedPreceding, -1)
    from_here = row.orderBy("_at", "_opens").rowsBetween(1, Window.unboundedFollowing)

    def near(other: Column) -> Column:
        before = F.col("start") - F.max(F.when(other & ~F.col("_opens"), F.col("end"))).over(so_far)
        after = F.min(F.when(other & F.col("_opens"), F.col("start"))).over(from_here) - F.col("end")
        return F.coalesce(F.when(F.col("_opens"), before).otherwise(after) <= reach, F.lit(False))

    secret = _flag("kind", lambda p: p.role in ("secret", "both"))
    owner = _flag("kind", lambda p: p.role != "secret")
    alone = _flag("kind", lambda p: p.strong or p.role == "both")
    linked = edges.withColumns({"_by_secret": near(secret), "_by_owner": near(owner)}).withColumn("_linked", alone | F.when(secret, F.col("_by_owner")).otherwise(F.col("_by_secret")))
    parts = linked.groupBy("_row", "kind", "start", "end").agg(F.first("_keys").alias("_keys"), F.max("_linked").alias("_linked"))
    reported = parts.withColumn("kind", F.when(F.col("_linked"), F.col("kind")))
    earlier = row.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = reported.withColumn("hidden_to", F.coalesce(F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(earlier), F.lit(0)))
    strong = _flag("kind", lambda p: p.strong)
    names = F.array(*(F.lit(p.kind) for p in PARTS))
    span = F.struct("start", F.col("kind").alias("n"), "end", F.get(names, F.col("kind")).alias("kind"), strong.alias("strong"), "hidden_to")
    return (
        spans.groupBy("_row")
        .agg(F.first("_keys").alias("_keys"), F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))
        .select("_keys.*", "spans")
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", reach: int = 200) -> DataFrame:
    """``docs`` with every reported part of a credential in ``text`` replaced by ``mark``.

    Equal texts hold equal secrets, so the spans are joined back by the text's
    digest; texts without secrets are untouched.
    """
    digest = F.sha2(F.col(text), 256)
    secrets = scan(docs.select(digest.alias("digest"), F.col(text).alias("t")), ["digest"], "t", reach).filter(F.size("spans") > 0).groupBy("digest").agg(F.first("spans").alias("spans"))
    # Slices of a fixed-width encoding cost their own length, wherever they lie in the text.
    kept = "decode(substring(t, 4 * CAST(s.hidden_to AS INT) + 1, 4 * CAST(s.start - s.hidden_to AS INT)), 'UTF-32')"
    pieces = f"transform(filter(spans, s -> s.start >= s.hidden_to), s -> concat({kept}, '{mark}'))"
    last = "aggregate(spans, 0L, (e, s) -> greatest(e, s.end))"
    rebuilt = let("encode(old, 'UTF-32')", "t", f"concat(array_join({pieces}, ''), decode(substring(t, 4 * CAST({last} AS INT) + 1), 'UTF-32'))")
    # Rows travel as one struct, so that none of their columns can clash with those added here.
    joined = docs.select(F.struct("*").alias("doc"), F.col(text).alias("old"), digest.alias("digest")).join(secrets, "digest", "left")
    clean = F.expr(f"CASE WHEN spans IS NULL THEN old ELSE {rebuilt} END")
    return joined.select(*(clean.alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns))
