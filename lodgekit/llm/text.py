"""SQL expressions on whole texts that several operators share."""

from __future__ import annotations

#: One or more of the six ASCII white-space characters, as a Java pattern in an SQL literal.
SPACE = r"[\\x20\\x09-\\x0D]+"


def words(text: str) -> str:
    """The white-space separated words of ``text``; none for a null or blank text."""
    return f"array_remove(split(coalesce({text}, ''), '{SPACE}'), '')"


def let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is computed once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"
