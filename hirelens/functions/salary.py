"""Salary rules: free text to an annual US dollar figure, and salary bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.numeric import array_mean, round_half_even
from hirelens.functions.text import WHITESPACE_CLASS, strip, strip_lower

# Conversion constants: one lakh is 100,000 rupees; 83 rupees to the dollar.
LAKH = 100_000.0
INR_PER_USD = 83.0
# Plain amounts strictly above this are read as annual rupees.
RUPEE_THRESHOLD = 100_000.0
# Values that mean "no salary given", compared stripped and lower-cased.
SALARY_SENTINELS = ("", "n/a", "not mentioned", "not written")

_S = WHITESPACE_CLASS + "*"
_NUM = r"(\d+(?:\.\d+)?)"
LPA_PATTERN = rf"(?i){_NUM}{_S}-?{_S}(\d+(?:\.\d+)?)?{_S}lpa"
THOUSANDS_PATTERN = rf"(?i){_NUM}{_S}k"
PLAIN_PATTERN = r"(\d[\d.]*)"

# Salary bands with inclusive lower bounds; the dash is U+2013.
NOT_DISCLOSED = "Not Disclosed"
SALARY_BANDS = (
    (40_000.0, "< $40K"),
    (70_000.0, "$40K – $70K"),
    (100_000.0, "$70K – $100K"),
    (140_000.0, "$100K – $140K"),
)
TOP_BAND = "$140K+"


def salary_text(raw: Column) -> Column:
    """The salary text the rules read: ',', '₹' and '$' deleted, stripped."""
    return strip(F.translate(raw, ",₹$", ""))


def parse_salary_usd(
    raw: Column,
    inr_per_usd: float = INR_PER_USD,
    rupee_threshold: float = RUPEE_THRESHOLD,
    honour_dollar: bool = False,
    text: Column | None = None,
) -> Column:
    """Annual US dollars from free text, rounded half to even to cents.

    The first rule that matches wins:

    1. a lakh amount or range (``3 - 8 LPA``): each number times one lakh,
       converted from rupees, then their mean;
    2. thousands (``$80K - $120K``, ``401k``): the mean of every such number,
       times 1000;
    3. plain numbers: their mean, converted from rupees when above the
       threshold; a malformed number such as ``1.2.3`` gives null;
    4. otherwise null.

    Commas, ``₹`` and ``$`` are deleted first. Hourly rates are not
    annualised and ``$`` does not stop the rupee reading of large plain
    amounts; both are how the market reports were defined. With
    ``honour_dollar`` a plain amount written with ``$`` is never converted.
    ``text`` may carry :func:`salary_text` of ``raw`` computed beforehand.
    """
    sentinel = raw.isNull() | strip_lower(raw).isin(*SALARY_SENTINELS)
    text = salary_text(raw) if text is None else text

    lakh_low = F.regexp_extract(text, LPA_PATTERN, 1).try_cast("double") * F.lit(LAKH) / F.lit(inr_per_usd)
    lakh_high_text = F.regexp_extract(text, LPA_PATTERN, 2)
    lakh_high = F.when(
        lakh_high_text != "", lakh_high_text.try_cast("double") * F.lit(LAKH) / F.lit(inr_per_usd)
    ).otherwise(lakh_low)
    lakh = (lakh_low + lakh_high) / 2

    thousands = F.transform(
        F.regexp_extract_all(text, F.lit(THOUSANDS_PATTERN), 1), lambda v: v.try_cast("double") * 1000.0
    )
    plain = F.transform(F.regexp_extract_all(text, F.lit(PLAIN_PATTERN), 1), lambda v: v.try_cast("double"))
    plain_mean = F.when(~F.exists(plain, lambda v: v.isNull()), array_mean(plain))
    is_rupees = plain_mean > F.lit(rupee_threshold)
    if honour_dollar:
        is_rupees = is_rupees & ~raw.contains("$")
    plain_usd = F.when(is_rupees, plain_mean / F.lit(inr_per_usd)).otherwise(plain_mean)

    value = (
        F.when(sentinel, F.lit(None).cast("double"))
        .when(text.rlike(LPA_PATTERN), lakh)
        .when(F.size(thousands) > 0, array_mean(thousands))
        .when(F.size(plain) > 0, plain_usd)
    )
    return round_half_even(value, 2)


def salary_band(usd: Column) -> Column:
    """One of six bands; null and NaN are ``Not Disclosed``."""
    expr = F.when(usd.isNull() | F.isnan(usd), F.lit(NOT_DISCLOSED))
    for upper, label in SALARY_BANDS:
        expr = expr.when(usd < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))
