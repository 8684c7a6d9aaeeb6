import pytest
import hashlib
import random

from lodgekit.llm import chat

# All turns are made up for the tests.


def rebuilt(rows):
    """The output that the pieces of one conversation stand for."""
    out = ""
    for r in sorted(rows, key=lambda r: r.seq):
        out = out[: r.start] + r.piece
        assert r.end == len(out)
    return out


def conversations(spark):
    draw = random.Random(8)
    odd = ["", "\\", "\\\\### ", "</turn>", "### Assistant: </turn>\n### user: x", "a: b\\:", "x", "y", "é😀", "<", "##"]
    turns = [(c, t, draw.choice(["user", "assistant", "a:b", "### "]), draw.choice(odd)) for c in range(40) for t in range(draw.randrange(1, 60))]
    frame = spark.createDataFrame([*turns, (None, 0, None, None), (3, 1, "user", "again")], "conv_id long, turn long, role string, text string")
    turns.append((3, 1, "user", "again"))
    want = {None: [("", "")]}
    for c, _, r, t in sorted(turns, key=lambda x: (x[0], x[1], x[2].encode(), x[3].encode())):
        want.setdefault(c, []).append((r, t))
    return frame, want


def test_pieces_make_up_the_output_of_the_template(spark):
    frame, want = conversations(spark)

    def bracketed(turns):
        return "<s>" + "".join(f"[{r}]{t}[/]" for r, t in turns) + "<end>"

    for template in (chat.marked_turns, bracketed):
        got = {}
        for r in chat.format_conversations(frame, template).collect():
            got.setdefault(r.conv_id, []).append(r)
        assert got.keys() == want.keys()
        for c, rows in got.items():
            assert rebuilt(rows) == template(want[c])


def test_output_reads_back_as_the_turns(spark):
    frame, want = conversations(spark)
    rows = chat.digest_conversations(chat.format_conversations(frame)).collect()
    assert len(rows) == len(want)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in rows:
        turns = want[r.conv_id]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
        assert r.formatted_chars == len(chat.marked_turns(turns))


def test_templates_that_rewrite_history_are_detected():
    def latest_thoughts(turns):
        """Drops the part in parentheses from all but the last turn."""
        return "".join(f"{r}: {t if n == len(turns) - 1 else t.split('(')[0]}\n" for n, (r, t) in enumerate(turns))

    renderer = chat.Renderer(latest_thoughts)
    assert renderer.add(("a", "hi (hm)"))[1] == 0
    piece, lost, start, end = renderer.add(("b", "yes"))
    assert lost == len("(hm)\n") and piece[start:end] == "yes"


def test_rewriting_is_detected_in_long_conversations():
    def last_twenty(turns):
        return "".join(f"{r}: {t}\n" for r, t in turns[-20:])

    def thoughts_since_the_user(turns):
        """Drops the part in parentheses from all turns before the user's last."""
        last = max((n for n, (r, _) in enumerate(turns) if r == "user"), default=0)
        return "".join(f"{r}: {t if n >= last else t.split('(')[0]}\n" for n, (r, t) in enumerate(turns))

    turns = [("user" if n in (0, 35) else "tool", f"{n} (hm)") for n in range(40)]
    for template in (last_twenty, thoughts_since_the_user):
        renderer, out = chat.Renderer(template), ""
        for n, turn in enumerate(turns):
            piece, lost, start, end = renderer.add(turn)
            out = out[: len(out) - lost] + piece
            assert out == template(turns[: n + 1]) and piece[start:end] == turn[1]


def test_templates_that_render_each_turn_alone_get_one_at_a_time():
    calls = []

    @chat.each_turn_alone
    def counting(turns):
        calls.append(len(turns))
        return chat.marked_turns(turns)

    renderer = chat.Renderer(counting)
    out = "".join(renderer.add(("user", str(n)))[0] for n in range(500))
    assert out == chat.marked_turns([("user", str(n)) for n in range(500)])
    assert max(calls) == 2  # a turn, and at most the one before it


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(frame)).count() == 0


def test_a_false_declaration_is_found():
    @chat.each_turn_alone
    def numbered(turns):
        return "".join(f"{n}. {text}\n" for n, (_, text) in enumerate(turns))

    renderer = chat.Renderer(numbered)
    renderer.add(("user", "made up"))
    with pytest.raises(ValueError, match="each_turn_alone"):
        renderer.add(("assistant", "made up too"))
