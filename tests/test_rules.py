"""Rule vectors for the normalisation rules, as small DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens.operators.cleaning import standardise_skills
from hirelens.functions.levels import level_from_experience, level_from_title
from hirelens.functions.literals import decode_skill_list
from hirelens.functions.salary import parse_salary_usd, salary_band
from hirelens.functions.text import collapse_whitespace, title_case
from hirelens.functions.tokens import nullify_tokens
from hirelens.operators import cleaning as ops
from hirelens.sources.postings import conform_schema, parse_posted_at


def _map(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


SALARIES = [
    ("3 - 8 LPA", 6626.51, "< $40K"),
    ("12 lpa", 14457.83, "< $40K"),
    ("3 to 8 LPA", 9638.55, "< $40K"),
    ("3 LPA - 8 LPA", 3614.46, "< $40K"),
    ("₹6,00,000 - ₹12,00,000", 10843.37, "< $40K"),
    ("$80K - $120K", 100000.0, "$100K – $140K"),
    ("80-120K", 120000.0, "$100K – $140K"),
    ("$90,000 + 401k", 401000.0, "$140K+"),
    ("$45 per hour", 45.0, "< $40K"),
    ("40000", 40000.0, "$40K – $70K"),
    ("80000", 80000.0, "$70K – $100K"),
    ("100000", 100000.0, "$100K – $140K"),
    ("100001", 1204.83, "< $40K"),
    ("$120,000", 1445.78, "< $40K"),
    ("Not Mentioned", None, "Not Disclosed"),
    ("Competitive", None, "Not Disclosed"),
    (None, None, "Not Disclosed"),
    ("1.2.3", None, "Not Disclosed"),
    ("  not written ", None, "Not Disclosed"),
    ("4.5-9 LPA", 8132.53, "< $40K"),
]


def test_salary_rules(spark):
    got = _map(spark, [s for s, _, _ in SALARIES], parse_salary_usd)
    assert got == [u for _, u, _ in SALARIES]
    df = spark.createDataFrame([(u,) for _, u, _ in SALARIES], "u double")
    bands = [r[0] for r in df.select(salary_band(F.col("u"))).collect()]
    assert bands == [b for _, _, b in SALARIES]


def test_band_treats_nan_as_not_disclosed(spark):
    assert _map(spark, [float("nan")], salary_band, "double") == ["Not Disclosed"]


LOCATIONS = [
    ("Bengaluru", "Bangalore", "India"),
    ("Bangalore (Bengaluru)", "Bangalore", "India"),
    ("Delhi / NCR", "Delhi", "India"),
    ("Hyderabad/Secunderabad", "Hyderabad", "India"),
    ("noida (sector 62), UP", "Noida", "India"),
    ("NYC", "New York", "United States"),
    ("New York, NY", "New York", "United States"),
    ("Las Vegas", "Los Angeles", "United States"),
    ("Lagos", "Los Angeles", "United States"),
    ("Work From Home", "Remote", "Remote"),
    ("Greater Mumbai", "Greater Mumbai", "Other"),
    ("winston-salem", "Winston-Salem", "Other"),
    ("(India)", "Unknown", "Other"),
    ("N/A", "Unknown", "Other"),
    (None, "Unknown", "Other"),
    ("  bengaluru\t", "Bangalore", "India"),
]


@pytest.mark.parametrize("max_inline", [5000, 2])
def test_location_rules(spark, sf001, max_inline):
    aliases = spark.read.parquet(f"{sf001}/city_aliases.parquet")
    countries = spark.read.parquet(f"{sf001}/city_countries.parquet")
    df = spark.createDataFrame([(i, loc) for i, (loc, _, _) in enumerate(LOCATIONS)], "i int, location string")
    out = ops.infer_country(ops.normalise_locations(df, aliases, max_inline=max_inline), countries)
    got = {r["i"]: (r["city"], r["country"]) for r in out.collect()}
    assert [got[i] for i in range(len(LOCATIONS))] == [(c, k) for _, c, k in LOCATIONS]


SKILLS = [
    ("py, SQL , powerbi", ["Python", "SQL", "Power BI"], "Python, SQL, Power BI", 3),
    ("['spark', 'dbt', '']", ["Apache Spark", "dbt"], "Apache Spark, dbt", 2),
    ("['sql', None]", ["SQL"], "SQL", 1),
    ("python,python3", ["Python", "Python"], "Python, Python", 2),
    ("node.js,,ci/cd", ["Node.Js", "Ci/Cd"], "Node.Js, Ci/Cd", 2),
    ("[sql, excel", ["[Sql", "Excel"], "[Sql, Excel", 2),
    ("Oracle SQL", ["Oracle SQL"], "Oracle SQL", 1),
    ("Not Available", [], "Not Listed", 0),
    ("[]", [], "Not Listed", 0),
    (None, [], "Not Listed", 0),
    ("sql|excel", ["Sql|Excel"], "Sql|Excel", 1),
]


@pytest.mark.parametrize("max_inline", [5000, 3])
def test_skill_rules(spark, sf001, max_inline):
    dictionary = spark.read.parquet(f"{sf001}/skill_dictionary.parquet")
    df = spark.createDataFrame([(i, s) for i, (s, _, _, _) in enumerate(SKILLS)], "i int, required_skills string")
    out = ops.standardise_skills(df, dictionary, max_inline=max_inline)
    out = out.withColumn("text", ops.skills_text(F.col("skills"))).withColumn("n", ops.skill_count(F.col("text")))
    got = {r["i"]: (r["skills"], r["text"], r["n"]) for r in out.collect()}
    assert [got[i] for i in range(len(SKILLS))] == [(s, t, n) for _, s, t, n in SKILLS]


def test_standardising_twice_changes_nothing(spark, sf001):
    dictionary = spark.read.parquet(f"{sf001}/skill_dictionary.parquet")
    df = spark.createDataFrame([(s,) for s, _, _, _ in SKILLS], "required_skills string")
    once = ops.standardise_skills(df, dictionary).withColumn("t1", ops.skills_text(F.col("skills")))
    again = ops.standardise_skills(once.select(F.col("t1").alias("required_skills"), "skills"), dictionary, out="s2")
    for r in again.collect():
        if r["skills"]:
            assert r["s2"] == r["skills"]


EXPERIENCE = [
    ("0-1 yrs", "Entry Level"),
    ("0 - 2 yrs", "Entry Level"),
    ("Fresher", "Entry Level"),
    ("1 - 2 yrs", "Junior"),
    ("2 - 4 yrs", "Junior"),
    ("Senior, 2 years", "Junior"),
    ("2 - 5 Years", "Mid Level"),
    ("6 months", "Mid Level"),
    ("8 - 12 yrs", "Senior"),
    ("Team Lead", "Senior"),
    ("10 - 15 yrs", "Lead / Principal"),
    ("Any", "Not Specified"),
    ("N/A", "Not Specified"),
    (None, "Not Specified"),
    ("4+ years", "Mid Level"),
]


def test_experience_rules(spark):
    assert _map(spark, [e for e, _ in EXPERIENCE], level_from_experience) == [lvl for _, lvl in EXPERIENCE]


TITLES = [
    ("Jr. Analyst", "Entry Level"),
    ("Data Entry Clerk", "Entry Level"),
    ("Data Analyst", "Mid Level"),
    ("Sr Analyst", "Mid Level"),
    (None, "Mid Level"),
    ("Senior Associate", "Senior"),
    ("Staffing Analyst", "Senior"),
]


def test_title_rules(spark):
    assert _map(spark, [t for t, _ in TITLES], level_from_title) == [lvl for _, lvl in TITLES]


def test_text_rules(spark):
    values = ["  Data  Analyst\t", None, "a\n\r b", "₹ € £  N/A"]
    assert _map(spark, values, collapse_whitespace) == ["Data Analyst", "", "a b", "₹ € £ N/A"]
    assert _map(spark, ["node.js", "ci/cd", "s3bucket", "winston-salem", ""], title_case) == [
        "Node.Js",
        "Ci/Cd",
        "S3Bucket",
        "Winston-Salem",
        "",
    ]


def test_null_tokens(spark):
    values = ["N/A", " N/A ", "NaN", "nan", "", "none", "None", "x"]
    assert _map(spark, values, nullify_tokens) == [None, " N/A ", None, None, None, "none", None, "x"]


def test_skill_list_decoding(spark):
    values = [
        "['sql', 'power bi']",
        "['sql', None]",
        "['sql', 'sql']",
        "['sql'",
        "[]",
        None,
        "[None]",
        '["a\\"b", \'\']',
        "['a',]",
    ]
    assert _map(spark, values, decode_skill_list) == [
        ["sql", "power bi"],
        ["sql"],
        ["sql", "sql"],
        [],
        [],
        [],
        [],
        ['a"b'],
        ["a"],
    ]


def test_posting_time_parsing(spark):
    values = ["2023-01-01 00:31:12", "2023-01-01T05:00:00", "2023-02-30 00:00:00", "2023-13-01 00:00:00",
              "not a date", "", None, "01/02/2023 09:00", "2023-01-01"]
    got = _map(spark, values, parse_posted_at)
    assert [str(v) if v else None for v in got] == [
        "2023-01-01 00:31:12", "2023-01-01 05:00:00", None, None, None, None, None, None, None
    ]


def test_conform_schema_prefers_canonical_then_variants(spark):
    df = spark.createDataFrame(
        [("A", "B", None, "x"), (None, "B", "C", None), (None, None, None, None)],
        "job_title string, title string, `Job Title` string, skills string",
    )
    rows = conform_schema(df).collect()
    assert [(r["job_title"], r["required_skills"], r["source_portal"]) for r in rows] == [
        ("A", "x", None),
        ("C", None, None),
        (None, None, None),
    ]
    assert conform_schema(df).columns[0] == "job_title" and len(conform_schema(df).columns) == 11


def test_handle_missing_and_derived_columns(spark):
    from hirelens.sources.postings import RAW_COLUMNS

    rows = [
        ("Analyst", "", None, None, None, None, "x" * 400, None, None, None, None),
        ("", "Acme", "Pune", "3 LPA", "sql", "2 yrs", "d", "p", "2024-01-02", "u", "s"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = ops.derive_columns(ops.handle_missing(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["company_name"] == "Unknown Company" and r["location"] == "Unknown" and r["salary"] == "N/A"
    assert r["required_skills"] == "Not Listed" and r["skill_count"] == 0 and len(r["job_description"]) == 300
    assert r["scraped_date"] is None and r["source_portal"] == "Unknown" and r["source_url"] == ""


def test_salary_can_honour_dollars(spark):
    values = ["$120,000", "120000", "₹6,00,000"]
    got = _map(spark, values, lambda c: parse_salary_usd(c, honour_dollar=True))
    assert got == [120000.0, 1445.78, 7228.92]


@pytest.mark.parametrize("max_inline", [5000, 2])
def test_locations_can_require_whole_words(spark, sf001, max_inline):
    aliases = spark.read.parquet(f"{sf001}/city_aliases.parquet")
    df = spark.createDataFrame([("Las Vegas",), ("LA, California",), ("Lagos",), ("la",)], "location string")
    out = ops.normalise_locations(df, aliases, max_inline=max_inline, whole_words=True)
    assert {r.location: r.city for r in out.collect()} == {
        "Las Vegas": "Las Vegas", "LA, California": "Los Angeles", "Lagos": "Lagos", "la": "Los Angeles"
    }


def test_long_and_escaped_skill_lists(spark):
    # Made-up lists: very long ones, malformed ones and every kind of escape.
    long_text, broken = "['" + "x" * 200_000 + "']", "['" + "x" * 200_000
    many = "[" + ", ".join(["'sql'"] * 50_000) + "]"
    escaped = r"['power\xa0bi', 'a\nb', 'it\'s', 'c\\d', '\u00e9', None, '']"
    rows = spark.createDataFrame([(1, long_text), (2, broken), (3, many), (4, escaped)], "id int, text string")
    got = {r.id: r.skills for r in rows.select("id", decode_skill_list(F.col("text")).alias("skills")).collect()}
    assert [len(got[k]) for k in (1, 2, 3)] == [1, 0, 50_000]
    assert got[4] == ["power\xa0bi", "a\nb", "it's", "c\\d", "\u00e9"]


def test_large_dictionaries_give_the_same_skills(spark):
    aliases = spark.createDataFrame([("sql", "SQL"), ("py", "Python")], "alias string, skill string")
    rows = spark.createDataFrame([("sql, py",), ("sql, py",), ("['py', 'go']",), (None,), ("",)], "required_skills string")
    inline, joined = (standardise_skills(rows, aliases, max_inline=n).select("required_skills", "skills").collect() for n in (10, 0))
    assert sorted(inline, key=repr) == sorted(joined, key=repr)
