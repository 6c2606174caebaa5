"""Dictionary-driven expressions with a size check.

The alias dictionaries are small, fixed tables. When a dictionary holds at
most ``max_entries`` rows it is read once (a bounded collect of at most
``max_entries + 1`` rows) and compiled into a literal hash table, so each
posting is normalised in place with no join and no shuffle. Callers fall back
to a join when the check fails.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dictionary compiled into an expression.
MAX_INLINE_ENTRIES = 5_000


def collect_bounded(df: DataFrame, max_entries: int = MAX_INLINE_ENTRIES):
    """The rows of ``df`` if there are at most ``max_entries``, else None."""
    rows = df.limit(max_entries + 1).collect()
    return None if len(rows) > max_entries else rows


def literal_lookup(pairs) -> Callable[[Column], Column]:
    """The value of a key in (key, value) text pairs, or null, in steady time.

    A literal map is searched entry by entry. The pairs are therefore dealt by a
    checksum into an array of maps of about one entry each. It enters the plan as
    one JSON text, which the optimizer turns into a constant.
    """
    size = max(len(pairs), 1)
    slots: list[dict[str, str]] = [{} for _ in range(size)]
    for key, value in pairs:
        slots[zlib.crc32(key.encode()) % size][key] = value
    table = F.from_json(F.lit(json.dumps(slots)), "array<map<string,string>>")

    def find(key: Column) -> Column:
        return F.try_element_at(F.get(table, (F.crc32(key.cast("binary")) % size).cast("int")), key)

    return find


def longest_prefix(key: Column, pairs, whole_words: bool = False) -> Column:
    """The value of the longest of ``pairs``' keys that ``key`` starts with (equality
    included), or null: one lookup for each length that keys have, longest first.
    With ``whole_words`` the prefix must end the text or be followed by a non-letter."""
    find = literal_lookup(pairs)

    def match(size: int) -> Column:
        value = find(F.substring(key, 1, size))
        return F.when(~F.substring(key, size + 1, 1).rlike(r"^\p{L}$"), value) if whole_words else value

    sizes = sorted({len(k) for k, _ in pairs}, reverse=True)
    return F.coalesce(*map(match, sizes), F.lit(None).cast("string"))
