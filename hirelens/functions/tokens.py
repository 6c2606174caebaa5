"""Null tokens: text values that a CSV reader treats as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 text values read as missing when postings are loaded from CSV
# (pandas' default NA strings), compared exactly and case-sensitively.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_tokens(col: Column) -> Column:
    """``col`` with every null token replaced by a real null."""
    return F.when(~col.isin(*NULL_TOKENS), col)
