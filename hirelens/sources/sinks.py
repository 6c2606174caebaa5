"""CSV sinks for cleaned postings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Options that make a CSV round trip exact: doubled quotes, no trimming, and
# '' written as a quoted empty value so it stays distinct from null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def flatten_arrays(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Arrays joined into text, since CSV holds only flat values."""
    cols = [
        F.array_join(F.col(f.name), sep).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing what was there.

    The output is a folder of part files, one per partition. ``single_file``
    coalesces to one part, for small reports only.
    """
    out = flatten_arrays(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
