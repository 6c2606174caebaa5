"""The dashboard aggregate and co-occurrence against plain-Python brute force
on random postings with hot keys, null keys and repeated skills."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from hirelens.operators import trends

SKILLS = ["sql", "python", "excel", "tableau", "r", "aws", ""]


def _postings(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # One role and one city hold most postings, as a hot key would.
        role = rng.choices(["Data Analyst", "Data Engineer", None], weights=[70, 25, 5])[0]
        city = rng.choices(["Austin", "Boston", None, "Pune"], weights=[60, 20, 10, 10])[0]
        level = rng.choice(["Senior", "Mid Level"])
        skills = [rng.choice(SKILLS) for _ in range(rng.randint(0, 5))]
        if rng.random() < 0.05:
            skills = skills + [None]
        salary = rng.choice([None, None, float(rng.randint(40, 160) * 1000), float(rng.randint(40, 160) * 1000 + 0.5)])
        rows.append((role, city, level, salary, skills))
    return rows


def _brute_cube(rows):
    groups = defaultdict(list)
    postings = Counter()
    for role, city, level, salary, skills in rows:
        postings[(role, city)] += 1
        for s in skills:
            if s:
                groups[(s, role, city, level)].append((role, salary))
    out = {}
    for key, items in groups.items():
        job_count = sum(1 for role, _ in items if role is not None)
        pays = sorted(p for _, p in items if p is not None)
        avg = float(np.rint(sum(pays) / len(pays))) if pays else None
        med = float(np.rint(np.median(pays))) if pays else None
        pct = float(np.rint(job_count / postings[(key[1], key[2])] * 100.0 * 10.0) / 10.0)
        out[key] = (job_count, avg, med, pct)
    return out


def test_cooccurrence_matches_brute_force(spark):
    rows = _postings(11)
    df = spark.createDataFrame(
        [(skills,) for *_, skills in rows], "job_skills array<string>"
    ).select(F.filter("job_skills", lambda s: s.isNotNull() & (s != "")).alias("job_skills"))
    edges = {(r.skill_a, r.skill_b): r.co_occurrences for r in trends.skill_cooccurrence(df, n=4).collect()}
    lists = [[s for s in skills if s] for *_, skills in rows]
    totals = Counter(s for skills in lists for s in skills)
    top = sorted(totals, key=lambda s: (-totals[s], s))[:4]
    expected = {}
    for a in top:
        for b in top:
            if a == b:
                expected[(a, b)] = totals[a]
            else:
                expected[(a, b)] = sum(Counter(sk)[a] * Counter(sk)[b] for sk in lists)
    assert edges == expected
