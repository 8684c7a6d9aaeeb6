"""Chat formatting with any template, and the exact span of every turn in its output.

A template is a black box: a function from a list of (role, text) turns to a
string. It is called on one turn more each time; what the output gains is that
turn's span. Where it changes what was there before, as templates do that drop
earlier reasoning, the turn is marked and says from where on it replaces the
output. Two calls with different one-letter texts show where the text itself
lies within the span, which gives the loss mask for the assistant's turns.

The template always gets the whole conversation so far, since any earlier turn may
change; that takes time quadratic in a conversation's length. A template marked with
``each_turn_alone`` gets one turn at a time, which takes linear time; every turn is
also rendered behind the one before it, to see that the declaration is true.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that structure the marked template; within texts a backslash goes before them.
CONTROL = re.compile(r"\\|### |</turn>")
ESCAPED = re.compile(r"\\(\\|### |</turn>|:)")


def _escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def each_turn_alone(template: Template) -> Template:
    """Declares that the output of ``template`` is that of its turns, each rendered without the others, in a row."""
    template.each_turn_alone = True
    return template


@each_turn_alone
def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` and a line end per turn, all read back by ``read_turn``."""
    return "".join("### " + _escape(role).replace(":", "\\:") + ": " + _escape(text) + "</turn>\n" for role, text in turns)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turn(span: str) -> Turn:
    """Role and text of one turn as ``marked_turns`` writes it."""
    m = re.fullmatch(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", span, re.S)
    if not m:
        raise ValueError("not a marked turn")
    return unescape(m[1]), unescape(m[2])


class Renderer:
    """Renders the turns of one conversation as they come."""

    def __init__(self, template: Template):
        self.template = template
        self.turns: list[Turn] = []
        self.before = ""
        self.alone = getattr(template, "each_turn_alone", False)

    def add(self, turn: Turn) -> tuple[str, int, int, int]:
        """What the output gains, how many characters at its end it loses for that, and where in the gain the text lies."""
        if self.alone:
            if self.turns and self.template([*self.turns, turn]) != self.before + self.template([turn]):
                raise ValueError("the template renders a turn differently behind another one, so it is not each_turn_alone")
            self.turns, self.before = [], ""
        now = self.template([*self.turns, turn])
        kept = _common(self.before, now)
        x, y = (self.template([*self.turns, (turn[0], probe)]) for probe in "xy")
        start = _common(x, y)
        end = len(now) - (len(x) - start - 1)
        lost, self.before = len(self.before) - kept, now
        self.turns.append(turn)
        return now[kept:], lost, max(start - kept, 0), max(end - kept, 0)


def _common(a: str, b: str) -> int:
    """Length of the common prefix, found by halving."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


SPANS = "seq long, piece string, start long, end long, loss_start long, loss_end long, rewrites boolean"


def format_conversations(conversations: DataFrame, template: Template = marked_turns, key: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """One row per turn, each conversation's in order and side by side, so that its output is the pieces in turn.

    ``start`` and ``end`` place the piece in the output; ``loss_start`` and
    ``loss_end`` the text to learn from, if the turn has any. A turn with
    ``rewrites`` replaces the output from its ``start`` on.

    Takes ``key``, ``turn``, ``role`` and ``text``. Null roles and texts are
    empty; turns of equal number go by role and text; repeated rows are turns of
    their own; rows without a key form one conversation.
    """
    kind = dict(conversations.dtypes)[key]
    rows = conversations.select(F.col(key).alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows stream through in order: a task holds one conversation, or one turn if the template renders each alone.
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    made = {"seq": pa.int64(), "piece": pa.string(), "start": pa.int64(), "end": pa.int64(), "loss_start": pa.int64(), "loss_end": pa.int64(), "rewrites": pa.bool_()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, seq, length = object(), None, 0, 0
        for batch in batches:
            out: dict[str, list] = {n: [] for n in made}
            for k, role, text in zip(*(batch.column(n).to_pylist() for n in ("key", "role", "text"))):
                if k != current:
                    current, renderer, seq, length = k, Renderer(template), 0, 0
                piece, lost, start, end = renderer.add((role, text))
                length -= lost
                learn = role == learn_from
                values = (seq, piece, length, length + len(piece), length + start if learn else None, length + end if learn else None, lost > 0)
                for column, value in zip(out.values(), values):
                    column.append(value)
                seq, length = seq + 1, length + len(piece)
            columns = [batch.column("key"), *(pa.array(v, made[n]) for n, v in out.items())]
            yield pa.RecordBatch.from_arrays(columns, ["key", *made])

    return sorted_rows.mapInArrow(run, f"key {kind}, {SPANS}").withColumnRenamed("key", key)


def digest_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the output of ``format_conversations`` with the marked template says when it is read back.

    Per conversation: ``n_turns``, ``turns_sha256`` (role, line end, text and
    line end of every turn), ``loss_chars`` and ``loss_sha256`` (the text to
    learn from) and ``formatted_chars``. Takes the rows as they were returned.
    """
    kind = dict(formatted.dtypes)[key]
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = turns = loss = None
        n = loss_chars = chars = 0
        key_type = None
        done: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            key_type = batch.schema.field("key").type
            for k, seq, piece, start, first, last in zip(*(batch.column(c).to_pylist() for c in ("key", "seq", "piece", "start", "loss_start", "loss_end"))):
                if seq == 0:
                    if n:
                        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, turns, loss, n, loss_chars, chars = k, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                role, text = read_turn(piece)
                turns.update(f"{role}\n{text}\n".encode())
                if first is not None:
                    learnt = unescape(piece[first - start : last - start])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                n, chars = n + 1, chars + len(piece)
            yield flush()
        if n:
            done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            yield flush()

    schema = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.withColumnRenamed(key, "key").mapInArrow(run, schema).withColumnRenamed("key", key)
