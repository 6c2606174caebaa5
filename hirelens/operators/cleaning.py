"""Cleaning steps for scraped postings.

Each step is a DataFrame -> DataFrame function. Per-row rules are column
expressions (see :mod:`hirelens.functions`); dictionary lookups compile the
small alias tables into expressions after a size check and otherwise join
on the distinct values being looked up, so a large dictionary is never
broadcast blindly and each distinct value is resolved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.levels import NOT_SPECIFIED, level_from_experience
from hirelens.functions.literals import is_list_literal, literal_strings
from hirelens.functions.lookups import MAX_INLINE_ENTRIES, collect_bounded, literal_lookup, longest_prefix
from hirelens.functions.numeric import percent
from hirelens.functions.salary import parse_salary_usd, salary_band, salary_text
from hirelens.functions.text import collapse_whitespace, strip, strip_lower, title_case
from hirelens.sources.postings import RAW_COLUMNS

UNKNOWN = "Unknown"
LOCATION_SENTINELS = ("", "n/a", "not mentioned")
SKILL_SENTINELS = ("", "n/a", "not available")
NOT_LISTED = "Not Listed"
TEXT_FIELDS = ("job_title", "company_name", "job_description")
DESCRIPTION_CHARS = 300
# Defaults filled into missing values after the untitled rows are dropped.
FILL_DEFAULTS = {
    "company_name": "Unknown Company",
    "location": UNKNOWN,
    "salary": "N/A",
    "required_skills": NOT_LISTED,
    "experience_level": NOT_SPECIFIED,
    "job_description": "",
    "posting_date": "N/A",
    "source_url": "",
    "source_portal": UNKNOWN,
}


# --- duplicates and text ---------------------------------------------------

def dedupe(df: DataFrame) -> DataFrame:
    """Distinct rows over every column, nulls equal to nulls.

    The aggregation behind ``dropDuplicates`` removes copies map-side before
    the shuffle, so a row repeated very many times costs one row per
    partition on the wire.
    """
    return df.dropDuplicates()


def clean_text_fields(df: DataFrame, columns=TEXT_FIELDS) -> DataFrame:
    """Null to '', white-space runs to one space, outer spaces removed."""
    return df.withColumns({c: collapse_whitespace(F.col(c)) for c in columns})


# --- locations -----------------------------------------------------------------

def _fallback_city(location: Column) -> Column:
    """Rule for locations matching no alias: drop '(...)' parts, keep the text
    before the first '/' or ',', strip and title-case; '' is Unknown."""
    no_parens = F.regexp_replace(strip(location), r"\(.*?\)", "")
    head = strip(F.regexp_extract(strip(no_parens), r"^[^/,]*", 0))
    return F.when(head == "", F.lit(UNKNOWN)).otherwise(title_case(head))


def _location_key(location: Column) -> Column:
    return strip_lower(location)


def _city_rule(location: Column, matched: Column, key: Column | None = None) -> Column:
    key = _location_key(location) if key is None else key
    return (
        F.when(location.isNull() | key.isin(*LOCATION_SENTINELS), F.lit(UNKNOWN))
        .when(matched.isNotNull(), matched)
        .otherwise(_fallback_city(location))
    )


def normalise_locations(
    df: DataFrame,
    aliases: DataFrame,
    column: str = "location",
    out: str = "city",
    max_inline: int = MAX_INLINE_ENTRIES,
    whole_words: bool = False,
) -> DataFrame:
    """Add ``out``, the canonical city of ``column``.

    The stripped, lower-cased text that equals or starts with an alias maps
    to that alias's city, the longest alias winning; by default prefixes
    ignore word boundaries ('las vegas' matches 'la'), and ``whole_words``
    requires the alias to be followed by a non-letter or the end. Other text
    keeps its first part, title-cased. Never null.
    """
    loc = F.col(column)
    rows = collect_bounded(aliases.select("alias", "city"), max_inline)
    if rows is not None:
        pairs = [(r["alias"], r["city"]) for r in rows]
        # The key is computed once as a column, which every lookup then reads.
        keyed = df.withColumn("_loc_key", _location_key(loc))
        key = F.col("_loc_key")
        matched = longest_prefix(key, pairs, whole_words)
        return keyed.withColumn(out, _city_rule(loc, matched, key)).drop("_loc_key")
    return _normalise_locations_by_join(df, aliases, column, out, whole_words)


def _normalise_locations_by_join(
    df: DataFrame, aliases: DataFrame, column: str, out: str, whole_words: bool = False
) -> DataFrame:
    """Large alias tables: resolve each distinct location key once by joining
    its prefixes to the aliases, then join the mapping back."""
    longest = aliases.agg(F.max(F.length("alias"))).first()[0] or 0
    keyed = df.withColumn("_loc_key", _location_key(F.col(column)))
    keys = keyed.select("_loc_key").where(F.col("_loc_key").isNotNull()).distinct()
    prefixes = keys.select(
        "_loc_key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.length("_loc_key"), F.lit(longest)))),
                lambda i: F.substring(F.col("_loc_key"), 1, i),
            )
        ).alias("_prefix"),
    )
    if whole_words:
        follower = F.substring(F.col("_loc_key"), F.length("_prefix") + 1, 1)
        prefixes = prefixes.where(~follower.rlike(r"^\p{L}$"))
    matches = prefixes.join(aliases.select(F.col("alias").alias("_prefix"), "city"), "_prefix").groupBy(
        "_loc_key"
    ).agg(F.max_by("city", F.length("_prefix")).alias("_matched"))
    joined = keyed.join(matches, "_loc_key", "left")
    return joined.withColumn(out, _city_rule(F.col(column), F.col("_matched"))).drop("_loc_key", "_matched")


def infer_country(df: DataFrame, countries: DataFrame, city: str = "city", out: str = "country") -> DataFrame:
    """Add ``out`` from ``countries(city, country)`` by exact match, 'Other'
    when absent. An equality lookup: the planner broadcasts the dictionary
    when its measured size is small and sort-merges otherwise."""
    lookup = countries.select(F.col("city").alias("_cc_city"), F.col("country").alias("_cc_country"))
    joined = df.join(lookup, F.col(city) == F.col("_cc_city"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_cc_country"), F.lit("Other"))).drop("_cc_city", "_cc_country")


# --- skills --------------------------------------------------------------------

def skill_tokens(raw: Column, text: Column | None = None) -> Column:
    """Stripped skill tokens of a skills field, in order, repeats kept.

    Sentinels give []; a valid list literal gives its non-empty strings;
    anything else, malformed literals included, is split on commas with
    blank tokens dropped. ``text`` may carry the already stripped field.
    """
    text = strip(raw) if text is None else text
    empty = raw.isNull() | F.lower(text).isin(*SKILL_SENTINELS)
    literal = text.startswith("[") & is_list_literal(text)
    from_literal = F.filter(literal_strings(text), lambda v: v != "")
    from_split = F.filter(F.split(text, ","), lambda p: strip(p) != "")
    tokens = (
        F.when(empty, F.array().cast("array<string>"))
        .when(literal, from_literal)
        .otherwise(from_split)
    )
    return F.transform(tokens, lambda t: strip(t))


def skills_text(skills: Column) -> Column:
    """Skills joined with ', ', or 'Not Listed' when there are none."""
    return F.when(F.size(skills) > 0, F.array_join(skills, ", ")).otherwise(F.lit(NOT_LISTED))


def standardise_skills(
    df: DataFrame,
    dictionary: DataFrame,
    column: str = "required_skills",
    out: str = "skills",
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``out``: canonical skill names from the skill alias dictionary (see :func:`name_skills`)."""
    # Stripped text, then tokens, each computed once as a column.
    staged = df.withColumn("_skill_text", strip(F.col(column)))
    staged = staged.withColumn("_skill_tokens", skill_tokens(F.col(column), F.col("_skill_text")))
    return name_skills(staged, dictionary, "_skill_tokens", out, max_inline).drop("_skill_text", "_skill_tokens")


def name_skills(df: DataFrame, dictionary: DataFrame, column: str, out: str, max_inline: int = MAX_INLINE_ENTRIES) -> DataFrame:
    """Add ``out``: the canonical names of the skills listed in the array ``column``.

    Each token's lower-case form is looked up among the aliases; a miss is
    title-cased (``node.js`` -> ``Node.Js``).
    """
    rows = collect_bounded(dictionary.select("alias", "skill"), max_inline)
    if rows is None:
        return _name_skills_by_join(df, dictionary, column, out)
    find = literal_lookup([(r["alias"], r["skill"]) for r in rows])
    return df.withColumn(out, F.transform(column, lambda t: F.coalesce(find(F.lower(t)), title_case(t))))


def _name_skills_by_join(df: DataFrame, dictionary: DataFrame, column: str, out: str) -> DataFrame:
    """Large dictionaries: resolve each distinct list once by joining its tokens to the
    aliases, then join the names back on the list."""
    lists = df.select(F.col(column).alias("_list")).where(F.size("_list") > 0).distinct()
    exploded = lists.select("_list", F.posexplode("_list").alias("_pos", "_token"))
    lookup = dictionary.select(F.col("alias").alias("_alias"), F.col("skill").alias("_skill"))
    resolved = exploded.join(lookup, F.lower("_token") == F.col("_alias"), "left")
    name = F.coalesce(F.col("_skill"), title_case(F.col("_token")))
    names = resolved.groupBy("_list").agg(F.array_sort(F.collect_list(F.struct("_pos", name.alias("_name"))))["_name"].alias("_names"))
    joined = df.join(names, F.col(column) == F.col("_list"), "left")
    return joined.withColumn(out, F.coalesce("_names", column)).drop("_list", "_names")


# --- salary and experience -------------------------------------------------

def parse_salaries(df: DataFrame, column: str = "salary", out: str = "salary_usd") -> DataFrame:
    """Add ``out``, the annual dollar figure of ``column``; the cleaned text
    the rules read is computed once as a column."""
    staged = df.withColumn("_salary_text", salary_text(F.col(column)))
    return staged.withColumn(out, parse_salary_usd(F.col(column), text=F.col("_salary_text"))).drop("_salary_text")


def band_salaries(df: DataFrame, column: str = "salary_usd", out: str = "salary_band") -> DataFrame:
    return df.withColumn(out, salary_band(F.col(column)))


def level_experience(df: DataFrame, column: str = "experience_level", out: str = "level") -> DataFrame:
    return df.withColumn(out, level_from_experience(F.col(column)))


# --- missing values and derived columns ------------------------------------

def handle_missing(df: DataFrame) -> DataFrame:
    """Drop rows without a title; fill default labels into other empty fields.

    Expects the text fields already cleaned (never null). An empty company
    counts as missing. ``scraped_date`` stays null when null.
    """
    titled = df.where(F.col("job_title") != "")
    company = F.col("company_name")
    filled = titled.withColumn(
        "company_name", F.when(company.isNull() | (company == ""), F.lit(FILL_DEFAULTS["company_name"])).otherwise(company)
    )
    return filled.na.fill({k: v for k, v in FILL_DEFAULTS.items() if k != "company_name"})


def skill_count(text: Column) -> Column:
    """Comma-separated pieces that are not blank and not 'Not Listed'."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda p: strip(p))
    return F.size(F.filter(pieces, lambda p: (p != "") & (p != NOT_LISTED))).cast("int")


def derive_columns(df: DataFrame) -> DataFrame:
    """Description cut to 300 characters; ``skill_count`` of the skills text."""
    return df.withColumns(
        {
            "job_description": F.substring(F.col("job_description"), 1, DESCRIPTION_CHARS),
            "skill_count": skill_count(F.col("required_skills")),
        }
    )


# --- profiles -------------------------------------------------------------------

def missing_profile(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Null count of each column that has any, in one global aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])
    return counts.select(F.explode(rows).alias("r")).select("r.*").where(F.col("missing") > 0)


def dictionary_gaps(postings: DataFrame, skills: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Skills and cities of ``postings`` that the dictionaries don't know: ``kind`` ('skill' or
    'city'), ``term``, the number of ``postings`` with it and their ``pct`` of all rows.

    Skills are compared in lower case; cities are those that :func:`normalise_locations` gives.
    """
    located = normalise_locations(postings.select("location", "required_skills"), aliases, "location", "_city")
    asked = F.array_distinct(F.transform(skill_tokens(F.col("required_skills")), lambda t: F.lower(t)))
    terms = F.concat(
        F.transform(asked, lambda t: F.struct(F.lit("skill").alias("kind"), t.alias("term"))),
        F.array(F.struct(F.lit("city").alias("kind"), F.col("_city").alias("term"))),
    )
    found = located.select(F.explode(terms).alias("t")).select("t.*").where(~F.col("term").isin("", UNKNOWN))
    counts = found.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("postings"))
    known = skills.select(F.lit("skill").alias("kind"), F.col("alias").alias("term")).unionByName(
        countries.select(F.lit("city").alias("kind"), F.col("city").alias("term"))
    )
    total = postings.agg(F.count(F.lit(1))).scalar()
    return counts.join(known, ["kind", "term"], "left_anti").withColumn("pct", percent(F.col("postings"), total))
