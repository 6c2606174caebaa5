"""DuckDB SQL stating what the scraped-posting reports return.

The cleaning rules are restated here in DuckDB's dialect (regular
expressions shared with the Spark rules where both engines accept them), so
each report of :mod:`hirelens.plans.cleaning` and
:mod:`hirelens.plans.dashboard_jobs` can be checked against plain SQL over
the same stored tables.
"""

from __future__ import annotations

from hirelens.functions.literals import PLAIN_ELEMENT_PATTERN, PLAIN_LITERAL_PATTERN
from hirelens.functions.salary import LPA_PATTERN, PLAIN_PATTERN, THOUSANDS_PATTERN
from hirelens.functions.text import WHITESPACE_CLASS
from hirelens.functions.tokens import NULL_TOKENS
from hirelens.plans.sql_fragments import SEGMENT_CTE, TYPED_DATASET_CTE, band_sql, pct_sql, round_even_sql
from hirelens.sources.postings import RAW_COLUMNS


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, {_q(f'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$')}, '', 'g')"


def collapse_sql(x: str) -> str:
    return strip_sql(f"regexp_replace(coalesce({x}, ''), {_q(WHITESPACE_CLASS + '+')}, ' ', 'g')")


def title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\pL+|\\PL+)', 1), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def token_sql(x: str) -> str:
    tokens = ", ".join(_q(t) for t in NULL_TOKENS)
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def salary_sql(x: str) -> str:
    t = strip_sql(f"translate({x}, ',₹$', '')")
    g1 = f"CAST(regexp_extract({t}, {_q(LPA_PATTERN)}, 1) AS DOUBLE) * 100000.0 / 83.0"
    g2t = f"regexp_extract({t}, {_q(LPA_PATTERN)}, 2)"
    g2 = f"CASE WHEN {g2t} <> '' THEN CAST({g2t} AS DOUBLE) * 100000.0 / 83.0 ELSE {g1} END"
    ks = f"list_transform(regexp_extract_all({t}, {_q(THOUSANDS_PATTERN)}, 1), lambda v: CAST(v AS DOUBLE) * 1000.0)"
    ps = f"list_transform(regexp_extract_all({t}, {_q(PLAIN_PATTERN)}, 1), lambda v: try_cast(v AS DOUBLE))"
    plain_mean = f"(list_sum({ps}) / len({ps}))"
    value = (
        f"CASE WHEN {x} IS NULL OR lower({strip_sql(x)}) IN ('', 'n/a', 'not mentioned', 'not written') THEN NULL "
        f"WHEN regexp_matches({t}, {_q(LPA_PATTERN)}) THEN ({g1} + {g2}) / 2 "
        f"WHEN len({ks}) > 0 THEN list_sum({ks}) / len({ks}) "
        f"WHEN len({ps}) > 0 THEN CASE WHEN len(list_filter({ps}, lambda v: v IS NULL)) > 0 THEN NULL "
        f"WHEN {plain_mean} > 100000.0 THEN {plain_mean} / 83.0 ELSE {plain_mean} END END"
    )
    return round_even_sql(value, 2)


def level_sql(x: str) -> str:
    nums = f"regexp_extract_all(lower({x}), '(\\d+(?:\\.\\d+)?)', 1)"
    first = f"CAST({nums}[1] AS DOUBLE)"
    second = f"coalesce(CAST({nums}[2] AS DOUBLE), {first})"
    mid = f"(({first} + {second}) / 2)"
    low = f"lower({x})"
    return (
        f"CASE WHEN {x} IS NULL OR lower({strip_sql(x)}) IN ('', 'n/a', 'not mentioned') THEN 'Not Specified' "
        f"WHEN len({nums}) > 0 THEN CASE WHEN {mid} <= 1 THEN 'Entry Level' WHEN {mid} <= 3 THEN 'Junior' "
        f"WHEN {mid} <= 6 THEN 'Mid Level' WHEN {mid} <= 10 THEN 'Senior' ELSE 'Lead / Principal' END "
        f"WHEN contains({low}, 'fresher') OR contains({low}, 'entry') THEN 'Entry Level' "
        f"WHEN contains({low}, 'senior') OR contains({low}, 'lead') THEN 'Senior' ELSE 'Not Specified' END"
    )


def fallback_city_sql(x: str) -> str:
    no_parens = f"regexp_replace({strip_sql(x)}, {_q(r'\(.*?\)')}, '', 'g')"
    head = strip_sql(f"regexp_extract({strip_sql(no_parens)}, '^[^/,]*', 0)")
    return f"CASE WHEN {head} = '' THEN 'Unknown' ELSE {title_sql(head)} END"


def city_ctes(source: str, column: str = "location") -> str:
    """CTEs ``loc`` (rid, value, key) and ``cities`` (rid, city) over ``source``
    rows numbered by ``rid``."""
    return f"""loc AS (SELECT rid, {column} AS v, lower({strip_sql(column)}) AS k FROM {source}),
matched AS (SELECT rid, arg_max(a.city, length(a.alias)) AS m FROM loc JOIN city_aliases a
            ON starts_with(loc.k, a.alias) GROUP BY rid),
cities AS (SELECT loc.rid, CASE WHEN v IS NULL OR k IN ('', 'n/a', 'not mentioned') THEN 'Unknown'
                               WHEN m IS NOT NULL THEN m ELSE {fallback_city_sql('v')} END AS city
           FROM loc LEFT JOIN matched USING (rid))"""


def skills_sql(x: str) -> str:
    """Canonical skills array; expects column ``dm``, the alias map."""
    t = strip_sql(x)
    literal = (
        f"list_filter(list_transform(regexp_extract_all({t}, {_q(PLAIN_ELEMENT_PATTERN)}, 1), "
        "lambda e: CASE WHEN e <> 'None' THEN regexp_replace(e[2:-2], '\\\\(.)', '\\1', 'g') END), "
        "lambda v: v IS NOT NULL AND v <> '')"
    )
    is_literal = (
        f"starts_with({t}, '[') AND coalesce(regexp_matches(trim({t}, ' ' || chr(9) || chr(10) || chr(13) "
        f"|| chr(12)), {_q(PLAIN_LITERAL_PATTERN)}), false)"
    )
    split = f"list_filter(string_split({t}, ','), lambda p: {strip_sql('p')} <> '')"
    tokens = (
        f"list_transform(CASE WHEN {x} IS NULL OR lower({t}) IN ('', 'n/a', 'not available') THEN []::VARCHAR[] "
        f"WHEN {is_literal} THEN {literal} ELSE {split} END, lambda s: {strip_sql('s')})"
    )
    return f"list_transform({tokens}, lambda s: coalesce(map_extract_value(dm, lower(s)), {title_sql('s')}))"


def skills_text_sql(x: str) -> str:
    return f"CASE WHEN len({x}) > 0 THEN array_to_string({x}, ', ') ELSE 'Not Listed' END"


def skill_count_sql(x: str) -> str:
    pieces = f"list_transform(string_split(coalesce({x}, ''), ','), lambda p: {strip_sql('p')})"
    return f"CAST(len(list_filter({pieces}, lambda p: p <> '' AND p <> 'Not Listed')) AS INTEGER)"


_ALIAS_MAP = "dict AS (SELECT map(list(alias), list(skill)) AS dm FROM skill_dictionary)"
_TOKENS_READ = ", ".join(f"{token_sql(c)} AS {c}" for c in RAW_COLUMNS)
_COLS = ", ".join(RAW_COLUMNS)

def cleaned_ctes(source: str = "raw_postings") -> str:
    """CTEs ending in ``cleaned``: the whole cleaning job over ``source``."""
    return f"""read AS (SELECT {_TOKENS_READ} FROM {source}),
dedup AS (SELECT DISTINCT * FROM read),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM dedup),
{city_ctes('numbered')},
{_ALIAS_MAP},
norm AS (
  SELECT n.rid, {collapse_sql('n.job_title')} AS job_title, {collapse_sql('n.company_name')} AS company_name,
         c.city AS location, n.salary, {skills_text_sql(skills_sql('n.required_skills'))} AS required_skills,
         {level_sql('n.experience_level')} AS experience_level, {collapse_sql('n.job_description')} AS job_description,
         n.posting_date, n.scraped_date, n.source_url, n.source_portal,
         coalesce(cc.country, 'Other') AS country, {salary_sql('n.salary')} AS salary_usd
  FROM numbered n JOIN cities c USING (rid) CROSS JOIN dict LEFT JOIN city_countries cc ON cc.city = c.city
),
cleaned AS (
  SELECT job_title,
         CASE WHEN company_name IS NULL OR company_name = '' THEN 'Unknown Company' ELSE company_name END
           AS company_name,
         coalesce(location, 'Unknown') AS location, coalesce(salary, 'N/A') AS salary,
         coalesce(required_skills, 'Not Listed') AS required_skills,
         coalesce(experience_level, 'Not Specified') AS experience_level,
         substring(coalesce(job_description, ''), 1, 300) AS job_description,
         coalesce(posting_date, 'N/A') AS posting_date, scraped_date, coalesce(source_url, '') AS source_url,
         coalesce(source_portal, 'Unknown') AS source_portal, country, salary_usd,
         {band_sql('salary_usd')} AS salary_band, {skill_count_sql('required_skills')} AS skill_count
  FROM norm WHERE job_title <> ''
)"""


CLEANED_CTES = cleaned_ctes()

READ_RAW_POSTINGS_SQL = f"SELECT {_TOKENS_READ} FROM raw_postings"

MISSING_PROFILE_SQL = f"""WITH read AS ({READ_RAW_POSTINGS_SQL}),
c AS (UNPIVOT (SELECT {', '.join(f'count(*) - count({c}) AS {c}' for c in RAW_COLUMNS)} FROM read)
      ON {_COLS} INTO NAME column_name VALUE missing)
SELECT column_name, missing FROM c WHERE missing > 0"""

DEDUPE_RAW_POSTINGS_SQL = f"SELECT DISTINCT * FROM ({READ_RAW_POSTINGS_SQL})"

CONFORM_SCHEMA_SQL = """SELECT coalesce(job_title, title) AS job_title, company AS company_name, location, salary,
  skills AS required_skills, experience_level, job_description, posting_date, scraped_date, source_url,
  CAST(NULL AS VARCHAR) AS source_portal
FROM feed_postings"""

CLEAN_TEXT_FIELDS_SQL = (
    f"SELECT {collapse_sql('job_title')} AS job_title, {collapse_sql('company_name')} AS company_name, "
    f"{collapse_sql('job_description')} AS job_description FROM raw_postings"
)

NORMALISE_LOCATIONS_SQL = f"""WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, location FROM raw_postings),
{city_ctes('numbered')}
SELECT n.location, c.city FROM numbered n JOIN cities c USING (rid)"""

INFER_COUNTRY_SQL = f"""WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, location FROM raw_postings),
{city_ctes('numbered')}
SELECT n.location, c.city, coalesce(cc.country, 'Other') AS country
FROM numbered n JOIN cities c USING (rid) LEFT JOIN city_countries cc ON cc.city = c.city"""

STANDARDISE_SKILLS_SQL = f"""WITH {_ALIAS_MAP},
s AS (SELECT required_skills, {skills_sql('required_skills')} AS skills FROM raw_postings CROSS JOIN dict)
SELECT required_skills, skills, {skills_text_sql('skills')} AS skills_text FROM s"""

PARSE_SALARIES_SQL = f"SELECT salary, {salary_sql('salary')} AS salary_usd FROM raw_postings"

BAND_SALARIES_SQL = f"""WITH p AS ({PARSE_SALARIES_SQL})
SELECT salary_usd, {band_sql('salary_usd')} AS salary_band FROM p"""

LEVEL_FROM_EXPERIENCE_SQL = f"SELECT experience_level, {level_sql('experience_level')} AS level FROM raw_postings"

HANDLE_MISSING_SQL = f"""WITH read AS ({READ_RAW_POSTINGS_SQL}),
t AS (SELECT {collapse_sql('job_title')} AS job_title, {collapse_sql('company_name')} AS company_name, location,
             salary, required_skills, experience_level, {collapse_sql('job_description')} AS job_description,
             posting_date, scraped_date, source_url, source_portal FROM read)
SELECT job_title, CASE WHEN company_name = '' THEN 'Unknown Company' ELSE company_name END AS company_name,
  coalesce(location, 'Unknown') AS location, coalesce(salary, 'N/A') AS salary,
  coalesce(required_skills, 'Not Listed') AS required_skills,
  coalesce(experience_level, 'Not Specified') AS experience_level, job_description,
  coalesce(posting_date, 'N/A') AS posting_date, scraped_date, coalesce(source_url, '') AS source_url,
  coalesce(source_portal, 'Unknown') AS source_portal
FROM t WHERE job_title <> ''"""

DERIVE_COLUMNS_SQL = f"""WITH read AS ({READ_RAW_POSTINGS_SQL})
SELECT substring(job_description, 1, 300) AS job_description, required_skills,
       {skill_count_sql('required_skills')} AS skill_count FROM read"""

CLEAN_POSTINGS_SQL = f"WITH {CLEANED_CTES}\nSELECT * FROM cleaned"

READ_CLEANED_POSTINGS_SQL = (
    f"WITH {CLEANED_CTES}\nSELECT "
    + ", ".join(
        f"{token_sql(c)} AS {c}"
        for c in RAW_COLUMNS + ("country",)
    )
    + ", salary_usd, "
    + f"{token_sql('salary_band')} AS salary_band, skill_count FROM cleaned"
)

_CLEANED_MENTIONS = f""", {_ALIAS_MAP.replace('dict AS', 'dict2 AS')},
mentions AS (SELECT unnest(list_transform(
    list_transform(list_filter(string_split(required_skills, ','), lambda p: {strip_sql('p')} <> ''),
                   lambda s: {strip_sql('s')}),
    lambda s: coalesce(map_extract_value(d2.dm, lower(s)), {title_sql('s')}))) AS skill, salary_usd
  FROM cleaned CROSS JOIN (SELECT dm FROM dict2) d2),
cats AS (SELECT skill, min(category) AS category FROM skill_dictionary GROUP BY skill)
"""

SKILL_DEMAND_SQL = f"""WITH {CLEANED_CTES}{_CLEANED_MENTIONS}
SELECT m.skill, count(*) AS job_count, {round_even_sql('avg(salary_usd)', 2)} AS avg_salary_usd,
  {round_even_sql(pct_sql('count(*)', '(SELECT count(*) FROM cleaned)'), 2)} AS pct_of_jobs,
  coalesce(min(c.category), 'Other') AS skill_category
FROM mentions m LEFT JOIN cats c ON c.skill = m.skill GROUP BY m.skill"""

TOP_SKILLS_SQL = f"""WITH {CLEANED_CTES}{_CLEANED_MENTIONS}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank, skill,
  count(*) AS job_count FROM mentions GROUP BY skill) WHERE rank <= 20"""

RAW_TO_DASHBOARD_SQL = f"""WITH {CLEANED_CTES},
posts AS (SELECT job_title AS role, location AS city, experience_level, salary_usd AS salary,
  list_transform(list_filter(string_split(required_skills, ','), lambda p: {strip_sql('p')} <> ''),
                 lambda s: {strip_sql('s')}) AS skills FROM cleaned),
mentions AS (SELECT unnest(skills) AS skill, role, city, experience_level, salary FROM posts),
totals AS (SELECT role, city, count(*) AS postings FROM posts GROUP BY role, city),
groups AS (SELECT skill, role, city, experience_level, count(role) AS job_count, avg(salary) AS a,
                  median(salary) AS m FROM mentions GROUP BY ALL)
SELECT g.skill, g.role, g.city, g.experience_level, g.job_count, {round_even_sql('a', 0)} AS avg_salary,
  {round_even_sql('m', 0)} AS median_salary,
  {round_even_sql(pct_sql('g.job_count', 't.postings'), 1)} AS pct_of_postings
FROM groups g JOIN totals t ON g.role IS NOT DISTINCT FROM t.role AND g.city IS NOT DISTINCT FROM t.city"""

CLEAN_ALL_SOURCES_SQL = f"""WITH both_sources AS (
  SELECT {_COLS} FROM raw_postings
  UNION ALL
  SELECT coalesce(job_title, title), company, location, salary, skills, experience_level, job_description,
         posting_date, scraped_date, source_url, CAST(NULL AS VARCHAR) FROM feed_postings
), {cleaned_ctes('both_sources')}
SELECT * FROM cleaned"""

CATEGORISE_SKILLS_SQL = f"""WITH {_ALIAS_MAP},
raw_skills AS (SELECT DISTINCT unnest({skills_sql('required_skills')}) AS skill FROM raw_postings CROSS JOIN dict),
cats AS (SELECT skill, min(category) AS category FROM skill_dictionary GROUP BY skill),
{TYPED_DATASET_CTE},
ds AS (SELECT DISTINCT unnest(job_skills) AS skill FROM typed)
SELECT 'main' AS taxonomy, r.skill, coalesce(c.category, 'Other') AS category
FROM raw_skills r LEFT JOIN cats c ON c.skill = r.skill
UNION ALL
SELECT 'family', d.skill, coalesce(f.family, 'Other') FROM ds d LEFT JOIN skill_families f ON f.skill = d.skill"""

COVERAGE_REPORT_SQL = f"""WITH read AS (SELECT {_TOKENS_READ} FROM raw_postings),
dedup AS (SELECT DISTINCT * FROM read),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM dedup),
{city_ctes('numbered')},
u AS (SELECT count(*) AS n, count(DISTINCT c.city) AS cities, count({salary_sql('n.salary')}) AS salaried,
             count(*) FILTER (WHERE n.job_title IS NULL OR {strip_sql('n.job_title')} = '') AS untitled
      FROM numbered n JOIN cities c USING (rid)),
{TYPED_DATASET_CTE}, {SEGMENT_CTE},
seg AS (SELECT count(*) AS rows, count(*) FILTER (WHERE len(job_skills) > 0) AS with_skills,
               count(salary_year_avg) AS with_salary FROM segment)
SELECT (SELECT count(*) FROM raw_postings) AS raw_rows, (SELECT count(*) FROM raw_postings) - n AS duplicate_rows,
  cities AS distinct_cities, {pct_sql('salaried', 'n')} AS salary_disclosed_pct, untitled AS untitled_rows,
  n - untitled AS cleaned_rows, rows AS segment_postings, with_skills AS segment_with_skills,
  with_salary AS segment_with_salary
FROM u, seg"""

STREAM_SKILL_COUNTS_SQL = f"""WITH {TYPED_DATASET_CTE},
m AS (SELECT unnest(job_skills) AS skill FROM typed),
p AS (SELECT unnest(list_distinct(job_skills)) AS skill FROM typed),
mc AS (SELECT skill, count(*) AS mentions FROM m GROUP BY skill),
pc AS (SELECT skill, count(*) AS postings FROM p GROUP BY skill)
SELECT skill, mentions, postings FROM mc JOIN pc USING (skill)"""

STREAM_COMPANY_MONTHLY_POSTINGS_SQL = f"""WITH {TYPED_DATASET_CTE}
SELECT strftime(job_posted_date, '%Y-%m') AS month, company_name, count(*) AS postings
FROM typed WHERE job_posted_date IS NOT NULL AND company_name IS NOT NULL GROUP BY ALL"""

SALARY_BY_EXPERIENCE_SQL = f"""WITH {CLEANED_CTES}
SELECT experience_level, count(*) AS postings, count(salary_usd) AS salaried, avg(salary_usd) AS avg_salary_usd,
       median(salary_usd) AS median_salary_usd
FROM cleaned GROUP BY experience_level"""
