"""Decoding of Python-style list literals such as ``['sql', 'power bi']``.

The public postings dataset stores each posting's skills as the text of a
Python list. ``from_json`` rejects ``None`` elements and trailing commas, so
the literal is checked and split with regular expressions instead: a valid
literal is a bracketed, comma-separated list of quoted strings and ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SP = r"[ \t\n\r\f]*"


def _patterns(hold: str) -> tuple[str, str]:
    """The pattern of a whole literal and of one element.

    ``hold`` is ``+`` for engines with possessive repetition. Java's needs it: without, each
    character and element adds to the stack, and a long list overflows it.
    """
    single = rf"'[^'\\\n]*{hold}(?:\\.[^'\\\n]*{hold})*{hold}'"
    double = single.replace("'", '"')
    element = f"(?:{single}|{double}|None)"
    whole = rf"^\[{_SP}(?:{element}{_SP}(?:,{_SP}{element}{_SP})*{hold}(?:,{_SP})?)?\]$"
    return whole, f"({single}|{double}|None)"


# Brackets around zero or more elements with an optional trailing comma; one element at a time, in order.
LIST_LITERAL_PATTERN, ELEMENT_PATTERN = _patterns("+")
# The same for engines that never backtrack and so lack possessive repetition.
PLAIN_LITERAL_PATTERN, PLAIN_ELEMENT_PATTERN = _patterns("")

_ESCAPE_PATTERN = r"(\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\.|[^\\]++)"
_CONTROL_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v"}
_EDGE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def is_list_literal(text: Column) -> Column:
    """True when ``text`` (outer spaces ignored) is a valid list literal."""
    return F.coalesce(F.regexp_replace(text, _EDGE, "").rlike(LIST_LITERAL_PATTERN), F.lit(False))


def _unescape(text: Column) -> Column:
    """Backslash escapes as Python reads them: control characters, code points, the character itself."""

    def decode(piece: Column) -> Column:
        code = F.decode(F.unhex(F.lpad(F.substring(piece, 3, 4), 4, "0")), "UTF-16BE")
        plain = F.when(~piece.startswith("\\"), piece).when(piece.rlike(r"^\\[xu]."), code)
        for letter, character in _CONTROL_ESCAPES.items():
            plain = plain.when(piece == f"\\{letter}", F.lit(character))
        return plain.otherwise(F.substring(piece, 2, 1))

    pieces = F.regexp_extract_all(text, F.lit(_ESCAPE_PATTERN), 1)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(pieces, decode), "")).otherwise(text)


def literal_strings(text: Column) -> Column:
    """The string elements of a list literal, in order, ``None`` dropped.

    Quotes are removed and escapes decoded. Only meaningful where :func:`is_list_literal` holds.
    """
    tokens = F.regexp_extract_all(text, F.lit(ELEMENT_PATTERN), 1)
    return F.transform(F.filter(tokens, lambda t: t != "None"), lambda t: _unescape(F.substring(t, 2, F.length(t) - 2)))


def decode_skill_list(text: Column) -> Column:
    """Dataset skills: the non-empty strings of a valid literal, else ``[]``.

    Null, ``[]`` and malformed text (for example a missing closing bracket)
    give an empty array, never null and never an error.
    """
    strings = F.filter(literal_strings(text), lambda v: v != "")
    return F.when(is_list_literal(text), strings).otherwise(F.array().cast("array<string>"))
