"""Calendar dates from the relative ages that job portals show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import strip_lower

TODAY = ("posted today", "just now")
DAYS_AGO = r"^posted ([0-9]{1,3}) days? ago\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def posted_on(age: Column, scraped: Column) -> Column:
    """The day that a posting's ``age`` names, counted back from the day it was ``scraped``.

    Null where the age names no day ('posted 30+ days ago'), where ``scraped`` is no real
    yyyy-MM-dd date, and before year 1, which calendars of most readers can't hold.
    """
    text = strip_lower(age)
    days = F.when(text.isin(*TODAY), 0).otherwise(F.regexp_extract(text, DAYS_AGO, 1).try_cast("int"))
    day = F.date_sub(F.when(scraped.rlike(ISO_DAY), scraped.try_cast("date")), days)
    return F.when(day >= F.lit("0001-01-01").cast("date"), day)
