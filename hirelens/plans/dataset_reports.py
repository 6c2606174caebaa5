"""Reports over the stored public postings dataset, one function each.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"The segment" is US Data Analyst postings (see
:func:`hirelens.operators.dataset.filter_segment`). The ``*_SQL`` constants
state in DuckDB SQL, over the same stored tables, what each report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.levels import level_from_title as title_level
from hirelens.operators import dataset as ds
from hirelens.operators import market, salaries, skill_reports, skill_sets, trends
from hirelens.plans.dashboard import adapted_dataset, typed_dataset
from hirelens.plans.sql_fragments import (
    SEGMENT_CTE,
    TYPED_DATASET_CTE,
    band_sql,
    pct_sql,
    round_even_sql,
    title_level_sql,
)
from hirelens.plans.workspace import run_folder
from hirelens.sources.postings import read_postings_csv
from hirelens.sources.sinks import write_csv
from hirelens.sources.tables import DATASET_POSTINGS, SKILL_FAMILIES, load_table

US = "United States"


def _segment(spark: SparkSession, data_dir: str, salaried: bool = False) -> DataFrame:
    return ds.filter_segment(typed_dataset(spark, data_dir), salaried=salaried)


def _us(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_dataset(spark, data_dir).where(F.col("job_country") == US)


def _exported(report: DataFrame, name: str) -> DataFrame:
    """Write ``report`` as CSV under a fresh run folder; its rows as written."""
    folder = run_folder(report.sparkSession, name)
    write_csv(report, folder)
    text = read_postings_csv(report.sparkSession, folder, columns=report.columns, tokens=False)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in report.schema])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_T = _with(TYPED_DATASET_CTE)
_S = _with(TYPED_DATASET_CTE, SEGMENT_CTE)


# --- reading and shaping -------------------------------------------------

def read_dataset_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset with typed posting times, decoded skills and NaN-free salaries."""
    return typed_dataset(spark, data_dir)


READ_DATASET_POSTINGS_SQL = _T + "SELECT * FROM typed"


def level_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience level of each posting from keywords of its role bucket."""
    df = load_table(spark, data_dir, DATASET_POSTINGS)
    return df.select("job_title_short", title_level(F.col("job_title_short")).alias("experience_level"))


LEVEL_FROM_TITLE_SQL = (
    f"SELECT job_title_short, {title_level_sql('job_title_short')} AS experience_level FROM dataset_postings"
)


def adapt_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset postings in the cleaned-postings shape, with bands and levels."""
    return adapted_dataset(spark, data_dir)


ADAPT_DATASET_SQL = _T + f"""SELECT job_title_short AS job_title, job_location AS location,
  salary_year_avg AS salary_usd, job_skills AS required_skills, job_country AS country,
  {band_sql('salary_year_avg')} AS salary_band, {title_level_sql('job_title_short')} AS experience_level,
  company_name, job_posted_date, job_via, job_schedule_type, job_work_from_home, job_no_degree_mention,
  job_health_insurance, job_country, salary_rate, salary_hour_avg
FROM typed"""


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """US Data Analyst postings, the analysed segment."""
    return _segment(spark, data_dir)


FILTER_SEGMENT_SQL = _S + "SELECT * FROM segment"


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number, month abbreviation and year-month of each posting."""
    return ds.calendar_columns(typed_dataset(spark, data_dir))


CALENDAR_COLUMNS_SQL = _T + """SELECT job_posted_date, CAST(month(job_posted_date) AS INTEGER) AS month_no,
  strftime(job_posted_date, '%b') AS month_str, strftime(job_posted_date, '%Y-%m') AS month
FROM typed"""


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per skill mention with the posting attributes reports group by."""
    return ds.explode_skills(typed_dataset(spark, data_dir))


EXPLODE_SKILLS_SQL = _T + """SELECT job_title_short, job_country, job_location, company_name, salary_year_avg,
  job_posted_date, unnest(job_skills) AS skill
FROM typed"""


# --- market ---------------------------------------------------------------

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, posting date range, distinct countries and roles, in one row."""
    return market.dataset_overview(typed_dataset(spark, data_dir))


DATASET_OVERVIEW_SQL = _T + """SELECT count(*) AS n_rows, CAST(15 AS INTEGER) AS n_columns,
  CAST(min(job_posted_date) AS DATE) AS first_date, CAST(max(job_posted_date) AS DATE) AS last_date,
  count(DISTINCT job_country) AS countries, count(DISTINCT job_title_short) AS roles
FROM typed"""


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per role bucket, ranked."""
    return market.role_counts(load_table(spark, data_dir, DATASET_POSTINGS))


ROLE_COUNTS_SQL = """SELECT job_title_short, count(*) AS postings,
  CAST(row_number() OVER (ORDER BY count(*) DESC, job_title_short) AS INTEGER) AS rank
FROM dataset_postings WHERE job_title_short IS NOT NULL GROUP BY job_title_short"""


def _top_sql(source: str, key: str, k: int, skip: int = 0) -> str:
    return f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank, {key}, count(*) AS postings
  FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}
) WHERE rank > {skip} AND rank <= {k + skip}"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen countries with most postings."""
    return market.top_countries(load_table(spark, data_dir, DATASET_POSTINGS))


TOP_COUNTRIES_SQL = _top_sql("dataset_postings", "job_country", 15)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen segment locations with most postings, as written."""
    return market.top_cities(_segment(spark, data_dir))


TOP_CITIES_SQL = _S + _top_sql("segment", "job_location", 15)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment companies ranked 2 to 16."""
    return market.top_companies(_segment(spark, data_dir))


TOP_COMPANIES_SQL = _S + _top_sql("segment", "company_name", 15, 1)


def company_monthly_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly postings of the segment companies ranked 2 to 9."""
    return market.company_monthly_hiring(_segment(spark, data_dir))


COMPANY_MONTHLY_HIRING_SQL = _S + f""", kept AS ({_top_sql('segment', 'company_name', 8, 1)})
SELECT strftime(job_posted_date, '%Y-%m') AS month, company_name, count(*) AS postings
FROM segment WHERE job_posted_date IS NOT NULL AND company_name IN (SELECT company_name FROM kept)
GROUP BY ALL"""


def benefit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings by value of each benefit flag, with each value's share."""
    return market.benefit_shares(load_table(spark, data_dir, DATASET_POSTINGS))


BENEFIT_SHARES_SQL = """WITH long AS (
  UNPIVOT (SELECT job_work_from_home, job_no_degree_mention, job_health_insurance FROM dataset_postings)
  ON job_work_from_home, job_no_degree_mention, job_health_insurance INTO NAME flag VALUE value
), c AS (SELECT flag, value, count(*) AS postings FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT flag, value, postings, postings * 100.0 / sum(postings) OVER (PARTITION BY flag) AS pct FROM c"""


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, postings with estimated distinct employers and skills."""
    return market.approx_distinct_overview(typed_dataset(spark, data_dir))


# --- salaries -----------------------------------------------------------------

def salary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the segment's annual salaries."""
    return salaries.salary_describe(_segment(spark, data_dir))


SALARY_DESCRIBE_SQL = _S + """SELECT count(salary_year_avg) AS count, avg(salary_year_avg) AS mean,
  CASE WHEN count(salary_year_avg) >= 2 THEN stddev_samp(salary_year_avg) END AS std, min(salary_year_avg) AS min,
  quantile_cont(salary_year_avg, 0.25) AS p25, quantile_cont(salary_year_avg, 0.5) AS p50,
  quantile_cont(salary_year_avg, 0.75) AS p75, max(salary_year_avg) AS max
FROM segment WHERE salary_year_avg IS NOT NULL"""


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of the segment's annual salaries."""
    return salaries.salary_histogram(_segment(spark, data_dir))


SALARY_HISTOGRAM_SQL = _S + """, x AS (SELECT salary_year_avg AS v FROM segment WHERE salary_year_avg IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / 40.0 AS width FROM r),
g AS (SELECT CAST(floor((v - lo) / width) AS INTEGER) + 1 AS guess, v, lo, width FROM x, w),
b AS (SELECT least(greatest(CASE WHEN v < lo + (guess - 1) * width THEN guess - 1
                                  WHEN v >= lo + guess * width THEN guess + 1 ELSE guess END, 1), 40) AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * width AS bin_lo, lo + i * width AS bin_hi,
       coalesce(n, 0) AS postings
FROM w, range(1, 41) t(i) LEFT JOIN c ON c.bin = t.i"""


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the segment's salaries at 200 points."""
    return salaries.salary_density(_segment(spark, data_dir))


SALARY_DENSITY_SQL = _S + """, x AS (SELECT salary_year_avg AS v FROM segment WHERE salary_year_avg IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM x),
p AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199.0 AS gx, n, sd * pow(n, -0.2) AS h, lo, hi
      FROM s, range(0, 200) t(j) WHERE n >= 2 AND sd > 0),
k AS (SELECT point, gx, n, h, lo, hi, sum(exp(-0.5 * pow((gx - v) / h, 2))) AS ks FROM p, x GROUP BY ALL)
SELECT point, gx AS x, ks / (n * h * sqrt(2 * pi())) AS density,
       ks / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 40.0 AS scaled
FROM k"""


def salary_box_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of US salaries for the six roles with most salaried postings."""
    return salaries.salary_box_by_role(_us(spark, data_dir))


SALARY_BOX_BY_ROLE_SQL = _T + """, x AS (SELECT job_title_short AS role, salary_year_avg AS v FROM typed
  WHERE job_country = 'United States' AND salary_year_avg IS NOT NULL AND job_title_short IS NOT NULL),
kept AS (SELECT role FROM x GROUP BY role ORDER BY count(*) DESC, role LIMIT 6),
q AS (SELECT role, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM x WHERE role IN (SELECT role FROM kept) GROUP BY role),
t AS (SELECT q.role, min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_lo,
             max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_hi,
             count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
      FROM q JOIN x USING (role) GROUP BY q.role)
SELECT q.role, n, q1, median, q3, whisker_lo, whisker_hi, outliers,
       CAST(row_number() OVER (ORDER BY median DESC, q.role) AS INTEGER) AS plot_order
FROM q JOIN t USING (role)"""


def approx_role_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of US salaries for every role."""
    us = _us(spark, data_dir).where(F.col("job_title_short").isNotNull())
    return salaries.approx_quartiles(us)


# --- skills -------------------------------------------------------------------

def skill_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried segment mentions per skill and their median salary."""
    return skill_reports.skill_salary_stats(_segment(spark, data_dir, salaried=True))


_SALARIED_MENTIONS = """, sal AS (SELECT unnest(job_skills) AS skill, salary_year_avg FROM segment
  WHERE salary_year_avg IS NOT NULL),
stats AS (SELECT skill, count(*) AS salary_count, median(salary_year_avg) AS median_salary FROM sal GROUP BY skill)
"""
SKILL_SALARY_STATS_SQL = _S + _SALARIED_MENTIONS + "SELECT * FROM stats"


def approx_skill_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaried segment mentions per skill with a sketch-based median."""
    return skill_reports.skill_salary_stats(_segment(spark, data_dir, salaried=True), approx=True)


def top_paid_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten skills with the highest median salary in salaried segment postings."""
    return skill_reports.top_paid_skills(skill_salary_stats(spark, data_dir))


TOP_PAID_SKILLS_SQL = _S + _SALARIED_MENTIONS + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY median_salary DESC, skill) AS INTEGER) AS rank, skill, salary_count,
         median_salary FROM stats) WHERE rank <= 10"""


def top_demanded_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten skills mentioned most in salaried segment postings."""
    return skill_reports.top_demanded_skills(skill_salary_stats(spark, data_dir))


TOP_DEMANDED_SKILLS_SQL = _S + _SALARIED_MENTIONS + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY salary_count DESC, skill) AS INTEGER) AS rank, skill, salary_count,
         median_salary FROM stats) WHERE rank <= 10"""


def role_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """US mentions per role and skill as a share of the role's US postings."""
    return skill_reports.role_skill_share(_us(spark, data_dir))


_ROLE_SKILL_SHARE = f""", us AS (SELECT * FROM typed WHERE job_country = 'United States' AND job_title_short IS NOT NULL),
totals AS (SELECT job_title_short, count(*) AS jobs_total FROM us GROUP BY ALL),
m AS (SELECT job_title_short, unnest(job_skills) AS skill FROM us),
shares AS (SELECT job_title_short, skill, count(*) AS skill_count, jobs_total,
  {round_even_sql(pct_sql('count(*)', 'jobs_total'), 1)} AS skill_pct
  FROM m JOIN totals USING (job_title_short) GROUP BY job_title_short, skill, jobs_total)
"""
ROLE_SKILL_SHARE_SQL = _T + _ROLE_SKILL_SHARE + "SELECT * FROM shares"


def top_skills_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest skill shares in each of the three commonest US roles."""
    us = _us(spark, data_dir)
    return skill_reports.top_skills_per_role(skill_reports.role_skill_share(us), us)


TOP_SKILLS_PER_ROLE_SQL = _T + _ROLE_SKILL_SHARE + """, kept AS (
  SELECT job_title_short FROM totals ORDER BY jobs_total DESC, job_title_short LIMIT 3)
SELECT * FROM (
  SELECT job_title_short, CAST(row_number() OVER (PARTITION BY job_title_short ORDER BY skill_pct DESC, skill)
         AS INTEGER) AS rank, skill, skill_pct
  FROM shares WHERE job_title_short IN (SELECT job_title_short FROM kept)) WHERE rank <= 5"""


def skill_role_city_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """US titled mentions and mean salary per skill, role and location."""
    return skill_reports.skill_role_city_export(_us(spark, data_dir))


def export_skill_role_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skill, role and location report written as CSV, in that order, for BI tools."""
    return _exported(skill_role_city_export(spark, data_dir).orderBy("skill", "role", "city"), "skill_role_city_export")


SKILL_ROLE_CITY_EXPORT_SQL = _T + f""", m AS (SELECT unnest(job_skills) AS skill, job_title_short AS role,
  job_location AS city, job_title, salary_year_avg FROM typed WHERE job_country = 'United States')
SELECT skill, role, city, count(job_title) AS job_count, {round_even_sql('avg(salary_year_avg)', 0)} AS avg_salary
FROM m WHERE skill IS NOT NULL AND role IS NOT NULL AND city IS NOT NULL GROUP BY skill, role, city"""


def optimal_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills in more than 5% of salaried segment postings, with pay and family."""
    families = load_table(spark, data_dir, SKILL_FAMILIES)
    return skill_reports.optimal_skills(_segment(spark, data_dir, salaried=True), families)


_OPTIMAL = """, sal AS (SELECT * FROM segment WHERE salary_year_avg IS NOT NULL),
m AS (SELECT unnest(job_skills) AS skill, salary_year_avg FROM sal),
o AS (SELECT skill, count(*) AS skill_count, median(salary_year_avg) AS median_salary,
             count(*) * 100.0 / (SELECT count(*) FROM sal) AS skill_pct FROM m GROUP BY skill),
optimal AS (SELECT o.skill, skill_count, median_salary, skill_pct, coalesce(f.family, 'Other') AS category
            FROM o LEFT JOIN skill_families f ON f.skill = lower(o.skill) WHERE skill_pct > 5)
"""
OPTIMAL_SKILLS_SQL = _S + _OPTIMAL + "SELECT * FROM optimal"


def skill_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand-versus-pay quadrant of each optimal skill."""
    return skill_reports.skill_quadrants(optimal_skills(spark, data_dir))


SKILL_QUADRANTS_SQL = _S + _OPTIMAL + """, cuts AS (SELECT median(skill_pct) AS pc, median(median_salary) AS sc FROM optimal)
SELECT skill, skill_pct, median_salary, pc AS pct_cut, sc AS salary_cut,
  CASE WHEN skill_pct >= pc AND median_salary >= sc THEN 'optimal' WHEN skill_pct >= pc THEN 'in_demand'
       WHEN median_salary >= sc THEN 'well_paid' ELSE 'niche' END AS quadrant
FROM optimal, cuts"""


def skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment skill ranked, with share, median salary and salaried count."""
    return skill_reports.skill_summary(_segment(spark, data_dir))


def export_skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked skill summary written as CSV, best rank first."""
    return _exported(skill_summary(spark, data_dir).orderBy("rank"), "skill_summary")


SKILL_SUMMARY_SQL = _S + f""", m AS (SELECT unnest(job_skills) AS skill, salary_year_avg FROM segment),
a AS (SELECT skill, count(*) AS job_count, count(salary_year_avg) AS salary_count,
             median(salary_year_avg) AS med FROM m GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill) AS INTEGER) AS rank, skill, job_count,
  {round_even_sql(pct_sql('job_count', '(SELECT count(*) FROM segment)'), 1)} AS pct_of_postings,
  {round_even_sql('med', 0)} AS median_salary, salary_count
FROM a"""


# --- trends -------------------------------------------------------------------

def monthly_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment mentions per month of year and skill, zero-filled, with ranks."""
    return trends.monthly_skill_counts(_segment(spark, data_dir))


MONTHLY_SKILL_COUNTS_SQL = _S + """, m AS (SELECT CAST(month(job_posted_date) AS INTEGER) AS month_no,
  unnest(job_skills) AS skill FROM segment WHERE job_posted_date IS NOT NULL),
c AS (SELECT month_no, skill, count(*) AS n FROM m GROUP BY ALL),
r AS (SELECT skill, CAST(row_number() OVER (ORDER BY sum(n) DESC, skill) AS INTEGER) AS skill_rank
      FROM c GROUP BY skill),
months AS (SELECT DISTINCT month_no FROM c)
SELECT months.month_no, r.skill, coalesce(c.n, 0) AS mentions, r.skill_rank
FROM months CROSS JOIN r LEFT JOIN c ON c.month_no = months.month_no AND c.skill = r.skill"""


def _share_sql(top_n: int) -> str:
    return f""", d AS (SELECT * FROM segment WHERE job_posted_date IS NOT NULL),
m AS (SELECT CAST(month(job_posted_date) AS INTEGER) AS month_no, unnest(job_skills) AS skill FROM d),
r AS (SELECT skill, CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS skill_rank
      FROM m GROUP BY skill),
top AS (SELECT * FROM r WHERE skill_rank <= {top_n}),
pm AS (SELECT CAST(month(job_posted_date) AS INTEGER) AS month_no, count(*) AS postings FROM d GROUP BY ALL),
c AS (SELECT month_no, skill, count(*) AS n FROM m GROUP BY ALL),
share AS (
  SELECT pm.month_no, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][pm.month_no]
         AS month_label, top.skill, top.skill_rank, {pct_sql('coalesce(c.n, 0)', 'pm.postings')} AS pct
  FROM pm CROSS JOIN top LEFT JOIN c ON c.month_no = pm.month_no AND c.skill = top.skill)
"""


def monthly_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the top five skills, the share of each month's segment postings."""
    return trends.monthly_skill_share(_segment(spark, data_dir), top_n=5)


MONTHLY_SKILL_SHARE_SQL = _S + _share_sql(5) + "SELECT * FROM share"


def _top10_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_skill_share(_segment(spark, data_dir), top_n=10)


def skill_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month % change of each top-ten skill's monthly share."""
    return trends.skill_mom_change(_top10_share(spark, data_dir))


SKILL_MOM_CHANGE_SQL = _S + _share_sql(10) + """SELECT month_no, skill, pct,
  CASE WHEN lag(pct) OVER w <> 0 THEN (pct - lag(pct) OVER w) / lag(pct) OVER w * 100.0 END AS mom_pct
FROM share WINDOW w AS (PARTITION BY skill ORDER BY month_no)"""


def skill_net_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last-month change of each top-ten skill's share."""
    return trends.skill_net_growth(_top10_share(spark, data_dir))


_NET_GROWTH = """, g AS (SELECT skill, arg_min(pct, month_no) AS first_pct, arg_max(pct, month_no) AS last_pct
  FROM share GROUP BY skill),
growth AS (SELECT skill, first_pct, last_pct,
  CASE WHEN first_pct <> 0 THEN (last_pct - first_pct) / first_pct * 100.0 END AS net_growth FROM g)
"""
SKILL_NET_GROWTH_SQL = _S + _share_sql(10) + _NET_GROWTH + "SELECT * FROM growth"


def export_skill_summary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked skill summary with each skill's net growth, written as CSV."""
    return _exported(trends.skill_summary_growth(_segment(spark, data_dir)).orderBy("rank"), "skill_summary_growth")


SKILL_SUMMARY_GROWTH_SQL = _S + f""", m AS (SELECT unnest(job_skills) AS skill, salary_year_avg,
  month(job_posted_date) AS month_no FROM segment),
pm AS (SELECT month(job_posted_date) AS month_no, count(*) AS n FROM segment WHERE job_posted_date IS NOT NULL GROUP BY ALL),
ends AS (SELECT min(month_no) AS m1, arg_min(n, month_no) AS n1, max(month_no) AS m2, arg_max(n, month_no) AS n2 FROM pm),
a AS (SELECT skill, count(*) AS job_count, count(salary_year_avg) AS salary_count, median(salary_year_avg) AS med,
             {pct_sql('count(*) FILTER (month_no = m1)', 'any_value(n1)')} AS first_pct,
             {pct_sql('count(*) FILTER (month_no = m2)', 'any_value(n2)')} AS last_pct
      FROM m, ends GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill) AS INTEGER) AS rank, skill, job_count,
  {round_even_sql(pct_sql('job_count', '(SELECT count(*) FROM segment)'), 1)} AS pct_of_postings,
  {round_even_sql('med', 0)} AS median_salary, salary_count,
  CASE WHEN first_pct <> 0 THEN (last_pct - first_pct) / first_pct * 100.0 END AS net_growth
FROM a"""


def skill_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three fastest-rising and three fastest-falling skills."""
    return trends.skill_movers(trends.skill_net_growth(_top10_share(spark, data_dir)))


SKILL_MOVERS_SQL = _S + _share_sql(10) + _NET_GROWTH + """, d2 AS (
  SELECT CASE WHEN net_growth > 0 THEN 'rising' WHEN net_growth < 0 THEN 'falling' END AS direction, skill, net_growth
  FROM growth)
SELECT * FROM (SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY abs(net_growth) DESC, skill)
  AS INTEGER) AS rank, skill, net_growth FROM d2 WHERE direction IS NOT NULL) WHERE rank <= 3"""


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence of the segment's fifteen most mentioned skills."""
    edges = trends.skill_cooccurrence(_segment(spark, data_dir))
    return edges.select("skill_a", "skill_b", "co_occurrences")


_COOC = """, p AS MATERIALIZED (SELECT row_number() OVER () AS pid, job_skills FROM segment),
m AS MATERIALIZED (SELECT pid, unnest(job_skills) AS skill FROM p),
top AS (SELECT skill, row_number() OVER (ORDER BY count(*) DESC, skill) AS r, count(*) AS total
        FROM m GROUP BY skill QUALIFY r <= 15),
pc AS (SELECT pid, skill, count(*) AS c FROM m WHERE skill IN (SELECT skill FROM top) GROUP BY ALL),
off AS (SELECT a.skill AS skill_a, b.skill AS skill_b, sum(a.c * b.c) AS n
        FROM pc a JOIN pc b ON a.pid = b.pid AND a.skill <> b.skill GROUP BY ALL),
edges AS (SELECT ta.skill AS skill_a, tb.skill AS skill_b, ta.r AS rank_a, tb.r AS rank_b,
  CAST(CASE WHEN ta.skill = tb.skill THEN ta.total ELSE coalesce(off.n, 0) END AS BIGINT) AS co_occurrences
  FROM top ta CROSS JOIN top tb LEFT JOIN off ON off.skill_a = ta.skill AND off.skill_b = tb.skill)
"""
SKILL_COOCCURRENCE_SQL = _S + _COOC + "SELECT skill_a, skill_b, co_occurrences FROM edges"


def top_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest pairs of distinct top-fifteen skills."""
    return trends.top_skill_pairs(trends.skill_cooccurrence(_segment(spark, data_dir)))


TOP_SKILL_PAIRS_SQL = _S + _COOC + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY co_occurrences DESC, rank_a, rank_b) AS INTEGER) AS rank,
         skill_a || ' + ' || skill_b AS skill_pair, co_occurrences
  FROM edges WHERE rank_a < rank_b) WHERE rank <= 10"""


def category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, share and median salary per skill family in the segment."""
    families = load_table(spark, data_dir, SKILL_FAMILIES)
    return skill_reports.category_demand(_segment(spark, data_dir), families)


CATEGORY_DEMAND_SQL = _S + """, m AS (SELECT unnest(job_skills) AS skill, salary_year_avg FROM segment),
c AS (SELECT coalesce(f.family, 'Other') AS category, count(*) AS mentions, count(salary_year_avg) AS salary_count,
             median(salary_year_avg) AS median_salary
      FROM m LEFT JOIN skill_families f ON f.skill = lower(m.skill) GROUP BY 1)
SELECT category, mentions, CAST(mentions AS DOUBLE) / CAST(sum(mentions) OVER () AS DOUBLE) * 100.0 AS pct_of_mentions,
       salary_count, median_salary FROM c"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of skills that at least 1% of a role's postings, and ten of them, list together."""
    folder = run_folder(spark, "frequent_skill_sets")
    skill_sets.skill_baskets(typed_dataset(spark, data_dir)).write.parquet(folder)
    return skill_sets.frequent_skill_sets(spark.read.parquet(folder))
