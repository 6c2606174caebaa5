"""What the jobs report beside their rows, and the daily health of scraped fields."""

from __future__ import annotations

import datetime
import glob
import logging
import random
import tempfile

from hirelens.operators.field_health import field_health
from hirelens.plans import cleaning
from hirelens.plans.scrape_health import scrape_health


def test_steps_log_their_counts(spark, tiny, caplog):
    caplog.set_level(logging.INFO)
    raw = cleaning.read_raw(spark, tiny)
    rows = raw.collect()
    missing = {name: sum(row[name] is None for row in rows) for name in raw.columns}
    assert cleaning.load_raw_postings(spark, tiny).count() == len(rows)
    assert f"missing values per column: {({name: n for name, n in missing.items() if n})}" in caplog.text
    assert cleaning.dedupe_raw_postings(spark, tiny).count() == len(set(rows))
    assert f"{len(rows) - len(set(rows))} repeated rows removed" in caplog.text
    titled = sum(bool((row.job_title or "").strip()) for row in rows)
    assert cleaning.handle_missing(spark, tiny).count() == titled
    assert f"{len(rows) - titled} rows without a title dropped" in caplog.text


def test_a_rerun_writes_the_same_cleaned_postings(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cleaned"

    def written():
        cleaning.clean_postings(spark, tiny, folder)
        return [open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{folder}/part-*"))]

    first = written()
    assert any(first) and written() == first


def test_alarms_follow_the_days_before(spark):
    # Made-up postings of two portals; one loses its salaries on the last day.
    rng, start = random.Random(7), datetime.date(2024, 2, 20)
    rows = [("A", str(start + datetime.timedelta(days=day)), None if day == 35 or rng.random() < 0.1 else "5", "x") for day in (0, 1, 3, 20, 35) for _ in range(25)]
    rows += [(None, "2024-03-26", "  ", None)] * 30 + [(None, "2024-03-25", "1", None)] * 30 + [("A", "2024-02-30", "1", "x"), ("A", "2024-3-1", "1", "x"), ("A", None, "1", "x")]
    got = {(row.source_portal, str(row.scraped_date), row.field): row for row in field_health(spark.createDataFrame(rows, "source_portal string, scraped_date string, salary string, title string"), ["salary", "title"]).collect()}
    assert len(got) == 2 * (5 + 2)
    for (portal, date, name), row in got.items():
        day = datetime.date.fromisoformat(date)
        own = [r for r in rows if (r[0] or "Unknown") == portal and r[1] == date]
        earlier = [r for r in rows[:185] if (r[0] or "Unknown") == portal and 0 < (day - datetime.date.fromisoformat(r[1])).days <= 28]
        share = lambda part: 100 * sum(not (r[2 if name == "salary" else 3] or "").strip() for r in part) / len(part) if part else None
        usual = share(earlier)
        assert (row.postings, row.missing_pct, row.usual_pct) == (len(own), share(own), usual)
        assert row.alarm == (usual is not None and len(earlier) >= 20 and share(own) - usual > 30)
    assert [key for key, row in got.items() if row.alarm] and not any(row.alarm for row in got.values() if row.field == "title")


def test_health_covers_every_scraped_source(spark, tiny):
    health = scrape_health(spark, tiny)
    rows = health.collect()
    assert len({(row.source_portal, row.scraped_date, row.field) for row in rows}) == len(rows) > 0
    assert {"NookHire", "Unknown"} <= {row.source_portal for row in rows} and len({row.field for row in rows}) == 9
