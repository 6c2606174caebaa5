"""Experience-level rules, from experience text or from a job title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import strip_lower

NOT_SPECIFIED = "Not Specified"
EXPERIENCE_SENTINELS = ("", "n/a", "not mentioned")
# Upper bounds (inclusive) on the mean number of years, and their level.
YEAR_LEVELS = (
    (1.0, "Entry Level"),
    (3.0, "Junior"),
    (6.0, "Mid Level"),
    (10.0, "Senior"),
)
TOP_LEVEL = "Lead / Principal"
# Words used when the text has no numbers, checked in this order.
ENTRY_WORDS = ("fresher", "entry")
SENIOR_WORDS = ("senior", "lead")

# Title keywords, matched as lower-case substrings, first group first.
TITLE_SENIOR_WORDS = ("senior", "sr.", "lead", "principal", "staff")
TITLE_ENTRY_WORDS = ("junior", "jr.", "associate", "entry")
TITLE_DEFAULT = "Mid Level"


def _contains_any(text: Column, words) -> Column:
    first, *rest = words
    cond = text.contains(first)
    for word in rest:
        cond = cond | text.contains(word)
    return cond


def level_from_experience(raw: Column) -> Column:
    """Six levels from text such as ``2 - 5 yrs``, ``Fresher`` or ``Team Lead``.

    With numbers present, the mean of the first two (or the only one)
    decides, units ignored; otherwise keywords do. Never null.
    """
    text = F.lower(raw)
    numbers = F.regexp_extract_all(text, F.lit(r"(\d+(?:\.\d+)?)"), 1)
    first = F.get(numbers, 0).try_cast("double")
    second = F.coalesce(F.get(numbers, 1).try_cast("double"), first)
    mid = (first + second) / 2

    (first_upper, first_label), *rest = YEAR_LEVELS
    by_years = F.when(mid <= F.lit(first_upper), F.lit(first_label))
    for upper, label in rest:
        by_years = by_years.when(mid <= F.lit(upper), F.lit(label))
    by_years = by_years.otherwise(F.lit(TOP_LEVEL))

    return (
        F.when(raw.isNull() | strip_lower(raw).isin(*EXPERIENCE_SENTINELS), F.lit(NOT_SPECIFIED))
        .when(F.size(numbers) > 0, by_years)
        .when(_contains_any(text, ENTRY_WORDS), F.lit("Entry Level"))
        .when(_contains_any(text, SENIOR_WORDS), F.lit("Senior"))
        .otherwise(F.lit(NOT_SPECIFIED))
    )


def level_from_title(title: Column) -> Column:
    """``Senior``, ``Entry Level`` or ``Mid Level`` from title keywords.

    Substrings match without word boundaries, so ``Staffing Analyst`` is
    Senior; null is ``Mid Level``.
    """
    text = F.lower(title)
    return (
        F.when(_contains_any(text, TITLE_SENIOR_WORDS), F.lit("Senior"))
        .when(_contains_any(text, TITLE_ENTRY_WORDS), F.lit("Entry Level"))
        .otherwise(F.lit(TITLE_DEFAULT))
    )
