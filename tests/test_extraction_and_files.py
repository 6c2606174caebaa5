"""Job-card extraction and CSV round trips."""

from __future__ import annotations

import html
import tempfile

from pyspark.sql import functions as F

from hirelens.plans.cleaning import CLEANED_COLUMNS, Dictionaries, clean, clean_postings_job, read_cleaned_csv
from hirelens.sources.postings import RAW_COLUMNS, read_postings_csv, read_raw_postings
from hirelens.sources.sinks import write_csv

FIXTURE_CARD = """<li class="clearfix job-bx wht-shd-bx">
  <header><h2><a href=" https://example.com/1 ">Data <b>Analyst</b></a></h2>
    <h3 class="joblist-comp-name"> Acme &amp; Co </h3></header>
  <div>Build <b>weekly</b> reports.<br></div>
  <ul class="top-jd-dtl"><li>2 - 5 yrs</li><li><i class="icon-money"></i>3 - 8 LPA</li>
    <li><span>Pune</span></li></ul>
  <span class="srp-skills"> sql , , python </span><span class="sim-posted">Posted today</span>
</li>
<li class="clearfix job-bx wht-shd-bx"><p>No heading</p></li>"""


def _card(title: str, rest: str = "") -> str:
    return f'<li class="clearfix job-bx wht-shd-bx">{title}{rest}'


def _render(card: dict) -> str:
    e = html.escape
    return (
        '<li class="clearfix job-bx wht-shd-bx">'
        f'<header class="clearfix"><h2><a href=" {e(card["url"])} ">{e(card["title"])}</a></h2>'
        f'<h3 class="joblist-comp-name"> {e(card["company"])} </h3></header>'
        f'<div class="list-job-dtl">{e(card["desc"])}<br></div>'
        '<ul class="top-jd-dtl clearfix"><li>N/A</li>'
        f'<li><i class="srp-icons experience"></i>{e(card["exp"])}</li>'
        f'<li><i class="srp-icons icon-money"></i>{e(card["salary"])}</li>'
        f'<li><span title="x">{e(card["location"])}</span></li></ul>'
        f'<span class="srp-skills"> {e(card["skills"])} </span><span class="sim-posted">{e(card["posted"])}</span>'
        "</li>"
    )


def test_csv_round_trip(spark):
    # Made-up values that exercise quoting, line breaks and null tokens.
    values = [
        ("a, b", 'say "hi"', "line1\nline2", "₹ 6,00,000", " padded ", "N/A", "", None, "Zoë", "x", "y"),
        ("plain", None, "", "NaN", "null", "-", "é", "ß", "\"", ",", "last"),
    ]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(df, f"{folder}/out")
    exact = read_postings_csv(spark, f"{folder}/out", columns=RAW_COLUMNS, tokens=False)
    assert sorted(map(tuple, exact.collect()), key=repr) == sorted(values, key=repr)
    with_tokens = read_postings_csv(spark, f"{folder}/out", columns=RAW_COLUMNS)
    tokens = {"", "N/A", "NaN", "null"}
    expected = [tuple(None if v in tokens else v for v in row) for row in values]
    assert sorted(map(tuple, with_tokens.collect()), key=repr) == sorted(expected, key=repr)


def test_cleaned_csv_reads_back_typed(spark, tiny):
    d = Dictionaries.load(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/raw_postings.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = clean_postings_job(raw, d, f"{folder}/cleaned")
    back = read_cleaned_csv(spark, f"{folder}/cleaned")
    assert back.columns == list(CLEANED_COLUMNS)
    assert dict(back.dtypes)["salary_usd"] == "double" and dict(back.dtypes)["skill_count"] == "int"
    direct = clean(raw, d)
    assert back.count() == direct.count() == report.cleaned_rows
    assert report.raw_rows == raw.count()
    assert report.duplicate_rows == raw.count() - read_raw_postings(raw).dropDuplicates().count()
    tokens = {"", "N/A"}
    expected = [tuple(None if v in tokens else v for v in r) for r in direct.collect()]
    got = [tuple(r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert direct.where(F.col("job_title") == "").count() == 0
