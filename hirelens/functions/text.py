"""Text clean-up rules shared by the cleaning steps.

Scraped text is padded with tabs, newlines and no-break spaces, so "white
space" here is the full Unicode set that Python's ``str.strip`` and
``str.split`` recognise, written out as one character class that both Java
and RE2 regular expressions accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII controls 9-13, the
# separators 28-31, space, NEL, no-break space, and the Unicode spaces.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_lower(col: Column) -> Column:
    """Stripped, lower-cased text: the form sentinels are compared in."""
    return F.lower(strip(col))


def collapse_whitespace(col: Column) -> Column:
    """Null becomes ''; runs of white space become one space; then stripped."""
    collapsed = F.regexp_replace(F.coalesce(col, F.lit("")), WHITESPACE_CLASS + "+", " ")
    return strip(collapsed)


def title_case(col: Column) -> Column:
    """Title case as Python's ``str.title``: every run of letters is
    capitalised, so ``node.js`` becomes ``Node.Js`` and ``ci/cd`` ``Ci/Cd``.

    Spark's ``initcap`` only capitalises after spaces, hence the split into
    letter and non-letter runs.
    """
    runs = F.regexp_extract_all(col, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")
