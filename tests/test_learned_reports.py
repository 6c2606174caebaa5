"""Roles, pay factors, salary estimates, skill roadmaps and the unified table, on small made-up postings."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from hirelens.operators.pay_factors import skill_pay_factors
from hirelens.operators.roadmap import skill_sets, upskilling_roadmap
from hirelens.operators.role_model import RoleModel, assign_roles, learn_roles
from hirelens.operators.salary_estimates import estimate_errors, estimate_salaries
from hirelens.plans.cleaning import Dictionaries
from hirelens.plans.learned_reports import unify_postings_job
from hirelens.session import checkpoint_root
from hirelens.sources.postings import read_dataset_postings

POSTING = "job_title_short string, job_country string, job_skills array<string>, salary_year_avg double"


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def _postings(count: int, seed: int, pay=lambda role, country, skills, rng: None):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        role, country = rng.choice(["Analyst", "Engineer", None]), rng.choice(["Peru", "Chad", "Fiji", None])
        skills = rng.choice([None, [], *[rng.sample(["sql", "r", "go", "c#", "é"], k) * rng.choice([1, 2]) for k in range(1, 5)]])
        rows.append((role, country, skills, pay(role, country, skills or [], rng)))
    return rows


def _plain_roadmap(rows, steps):
    roles = defaultdict(list)
    for role, _, skills, _ in rows:
        if skills:
            roles[role].append(set(skills))
    result = []
    for role, sets in roles.items():
        known = set()
        for step in range(1, steps + 1):
            unknown = set().union(*sets) - known
            if not unknown:
                break

            def gain(skill):
                return -sum(s - known == {skill} for s in sets), -sum(skill in s for s in sets if not s <= known), skill.encode()

            skill = min(unknown, key=gain)
            before = sum(s <= known for s in sets)
            known.add(skill)
            opened = sum(s <= known for s in sets)
            result.append((role, step, skill, opened - before, opened, opened / len(sets) * 100))
    return sorted(result, key=repr)


@pytest.mark.parametrize("steps", [2, 7])
def test_roadmap_equals_a_plain_search(spark, folder, steps):
    rows = _postings(120, 3)
    got = upskilling_roadmap(skill_sets(spark.createDataFrame(rows, POSTING)), folder, steps)
    assert sorted(map(tuple, got.collect()), key=repr) == _plain_roadmap(rows, steps)


def test_roadmap_of_no_postings(spark, folder):
    assert upskilling_roadmap(skill_sets(spark.createDataFrame([], POSTING)), folder).collect() == []


def _salary(role, country, skills, rng):
    return rng.choice([None, float("inf"), 0.0, *[math.exp(11 + 0.3 * ("r" in skills) + rng.gauss(0, 0.2)) for _ in range(6)]])


def _plain_factors(rows):
    """All bases and weights at once, by least squares with one more equation for each weight."""
    paid = [row for row in rows if row[3] and math.isfinite(row[3])]
    names = sorted({skill for row in paid for skill in row[2] or []})
    bases = sorted({row[:2] for row in paid}, key=repr)
    left = [[*(float(row[:2] == base) for base in bases), *(float(name in (row[2] or [])) for name in names)] for row in paid]
    left += np.eye(len(bases) + len(names))[len(bases) :].tolist()
    weights = np.linalg.lstsq(np.array(left), np.array([math.log(row[3]) for row in paid] + [0.0] * len(names)))[0][len(bases) :]
    listed = Counter(skill for row in paid for skill in set(row[2] or []))
    return {name: (listed[name], pytest.approx(math.exp(weight), rel=1e-9)) for name, weight in zip(names, weights)}


@pytest.mark.parametrize("max_solved", [100, 0])
def test_pay_factors_equal_plain_least_squares(spark, max_solved):
    rows = _postings(150, 4, _salary)
    got = skill_pay_factors(spark.createDataFrame(rows, POSTING), max_solved).collect()
    assert {row.skill: (row.postings, row.pay_factor) for row in got} == _plain_factors(rows)


@pytest.mark.parametrize("max_solved", [100, 0])
def test_pay_factors_without_salaries(spark, max_solved):
    assert skill_pay_factors(spark.createDataFrame(_postings(5, 1), POSTING), max_solved).collect() == []


def test_estimates_find_fixed_factors(spark):
    factors = {"Analyst": 1.0, "Engineer": 1.5, None: 0.8, "Peru": 0.6, "Chad": 0.5, "Fiji": 1.2, "sql": 1.1, "r": 1.2, "go": 1.4, "c#": 0.9, "é": 1.0}

    def pay(role, country, skills, rng):
        return None if rng.random() < 0.5 else 70_000 * math.prod(factors[name] for name in {role, country, *skills})

    postings = spark.createDataFrame(_postings(2000, 5, pay), POSTING)
    errors = estimate_errors(estimate_salaries(postings)).collect()
    assert mean(row.error for row in errors) < 0.1 < mean(row.median_error for row in errors)
    assert estimate_salaries(postings).where("estimated_salary is null or estimated_salary <= 0").isEmpty()


def test_no_estimate_rests_on_its_own_salary(spark):
    rows = [(f"role {k % 4}", "Peru", [f"skill {k}"], 1000.0 * (k + 1)) for k in range(40)] + [("role 1", "Peru", ["skill 1"], 5.0)]

    def estimate(salary):
        changed = [(*row[:3], salary) if row[2] == ["skill 1"] else row for row in rows]
        result = estimate_salaries(spark.createDataFrame(changed, POSTING)).where("job_skills[0] = 'skill 1'").collect()
        return [row.estimated_salary for row in result]

    first = pytest.approx(estimate(7.0))
    assert estimate(9e8) == first
    assert estimate(None) == first


def test_estimates_from_one_or_no_salary(spark):
    rows = [("a", "Peru", ["r"], 100.0), ("b", "Peru", ["r"], None), ("c", None, None, None), (None, None, None, None)]
    got = {row.job_title_short: row.estimated_salary for row in estimate_salaries(spark.createDataFrame(rows, POSTING)).collect()}
    assert got == {"a": None, "b": pytest.approx(100), "c": pytest.approx(100), None: pytest.approx(100)}
    without = estimate_salaries(spark.createDataFrame(rows[1:], POSTING))
    assert [row.estimated_salary for row in without.collect()] == [None] * 3


TITLES = [("Data Analyst", "Analyst")] * 3 + [("data  analyst", "Clerk"), (" ", "Clerk"), (None, "Clerk")]
TITLES += [(f"{rank} {field} {role}", role) for role in ("Analyst", "Engineer", "Clerk") for rank in ("Senior", "Junior", "Lead") for field in ("Data", "Cloud", "Pay", "Tax")]


def test_roles_of_known_and_new_titles(spark, folder):
    right = learn_roles(spark.createDataFrame(TITLES, "job_title string, job_title_short string"), folder)
    assert right > 0.8
    asked = ["DATA ANALYST", "Chief Engineer (remote)", "tax clerk", "?!"]
    titles = spark.createDataFrame([(title, 1) for title in asked], "job_title string, postings int")
    got = {row.job_title: row.role for row in assign_roles(titles, RoleModel.load(spark, folder)).collect()}
    assert [got[title] for title in asked[:3]] == ["Analyst", "Engineer", "Clerk"]
    assert got["?!"] in ("Analyst", "Engineer", "Clerk")


@pytest.mark.parametrize("rows, role", [([], None), ([(" ", "Clerk")], None), ([("Data Clerk", "Clerk")], "Clerk")])
def test_roles_learned_from_next_to_nothing(spark, folder, rows, role):
    assert learn_roles(spark.createDataFrame(rows, "job_title string, job_title_short string"), folder) is None
    titles = spark.createDataFrame([("Cook",)], "job_title string")
    assert [tuple(row) for row in assign_roles(titles, RoleModel.load(spark, folder)).collect()] == [("Cook", role)]


def test_unified_postings_by_hand(spark, folder, tiny):
    learn_roles(spark.createDataFrame(TITLES, "job_title string, job_title_short string"), f"{folder}/roles")
    current = spark.createDataFrame(
        [("Data Analyst", "Acme", "Oslo", "Norway", "SQL, , R, SQL", "Senior", None, None, "u1"), ("Tax Clerk", "Acme", "Oslo", "Norway", "Not Listed", "Senior", 5.0, None, "u2")],
        "job_title string, company_name string, location string, country string, required_skills string, experience_level string, salary_usd double, posted_on date, source_url string",
    )
    stored = dict(job_title_short="Senior Clerk", job_title=" Pay  Clerk", job_location="NYC, NY", job_posted_date="2023-04-05 06:07:08", job_country=None, salary_year_avg=9.0, salary_hour_avg=None, company_name=" ", job_skills="['sql', 'python', 'zig', 'sql']")
    schema = ", ".join(f"{name} {'double' if name.startswith('salary') else 'string'}" for name in stored)
    typed = read_dataset_postings(spark.createDataFrame([tuple(stored.values())] * 2, schema))
    unified = unify_postings_job(current, typed, Dictionaries.load(spark, tiny), RoleModel.load(spark, f"{folder}/roles"), f"{folder}/postings")
    got = {row.job_title: row for row in unified.collect()}
    assert unified.count() == 3
    assert (got["Data Analyst"].role, got["Data Analyst"].skills, got["Data Analyst"].source) == ("Analyst", ["R", "SQL"], "scraped")
    assert (got["Tax Clerk"].role, got["Tax Clerk"].skills, got["Tax Clerk"].city) == ("Clerk", [], "Oslo")
    row = got["Pay Clerk"]
    assert (row.source, row.role, row.company_name, row.city, row.country) == ("stored", "Senior Clerk", "Unknown Company", "New York", "Other")
    assert (row.skills, row.experience_level, row.salary_usd, str(row.posted_on), row.source_url) == (["Python", "SQL", "Zig"], "Senior", 9.0, "2023-04-05", None)
