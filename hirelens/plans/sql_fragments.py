"""Shared pieces of the DuckDB SQL that states what the reports return.

The reports are checked against plain SQL over the same stored tables. The
fragments below restate the reading rules (posting-time parsing, skill-list
decoding, NaN salaries) and the level and band rules in DuckDB's dialect, so
that each report's SQL is self-contained.
"""

from __future__ import annotations

from hirelens.functions.literals import PLAIN_ELEMENT_PATTERN, PLAIN_LITERAL_PATTERN
from hirelens.sources.postings import POSTED_AT_PATTERN


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TYPED_DATASET_CTE = f"""typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(job_posted_date, {_q(POSTED_AT_PATTERN)})
         THEN try_cast(replace(job_posted_date, 'T', ' ') AS TIMESTAMP) END AS job_posted_date,
    CASE WHEN isnan(salary_year_avg) THEN NULL ELSE salary_year_avg END AS salary_year_avg,
    CASE WHEN isnan(salary_hour_avg) THEN NULL ELSE salary_hour_avg END AS salary_hour_avg,
    CASE WHEN coalesce(regexp_matches(trim(job_skills, ' ' || chr(9) || chr(10) || chr(13) || chr(12)),
                                      {_q(PLAIN_LITERAL_PATTERN)}), false)
         THEN list_filter(
                list_transform(regexp_extract_all(job_skills, {_q(PLAIN_ELEMENT_PATTERN)}, 1),
                               lambda x: CASE WHEN x <> 'None'
                                         THEN regexp_replace(x[2:-2], '\\\\(.)', '\\1', 'g') END),
                lambda v: v IS NOT NULL AND v <> '')
         ELSE []::VARCHAR[] END AS job_skills
  )
  FROM dataset_postings
)"""

SEGMENT_CTE = """segment AS (
  SELECT * FROM typed WHERE job_country = 'United States' AND job_title_short = 'Data Analyst'
)"""


def title_level_sql(col: str) -> str:
    t = f"lower({col})"
    senior = " OR ".join(f"contains({t}, '{w}')" for w in ("senior", "sr.", "lead", "principal", "staff"))
    entry = " OR ".join(f"contains({t}, '{w}')" for w in ("junior", "jr.", "associate", "entry"))
    return f"CASE WHEN coalesce({senior}, false) THEN 'Senior' WHEN coalesce({entry}, false) THEN 'Entry Level' ELSE 'Mid Level' END"


def band_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 'Not Disclosed' "
        f"WHEN {col} < 40000 THEN '< $40K' WHEN {col} < 70000 THEN '$40K – $70K' "
        f"WHEN {col} < 100000 THEN '$70K – $100K' WHEN {col} < 140000 THEN '$100K – $140K' "
        "ELSE '$140K+' END"
    )


def round_even_sql(expr: str, digits: int) -> str:
    if digits == 0:
        return f"round_even(({expr}), 0)"
    scale = float(10**digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def pct_sql(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / nullif(CAST({whole} AS DOUBLE), 0) * 100.0)"
