"""The choice among conflicting values, on claims made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from patientweave import jobs
from patientweave.operators.best_values import best_values

CLAIMS = "ipp string, field string, value string, source string"


def test_planted_values_are_found_more_often_than_by_order_or_majority(spark):
    rng = random.Random(8)
    right = {"a": 0.95, "b": 0.9, "c": 0.4, "d": 0.4, "e": 0.4}
    truth = {str(i): str(rng.randrange(4)) for i in range(600)}
    rows = []
    for ipp, value in truth.items():
        for source, rate in right.items():
            wrong = rng.choice([v for v in "0123" if v != value])
            rows.append((ipp, "town", value if rng.random() < rate else wrong, source))
    found = {r.ipp: r.value for r in best_values(spark.createDataFrame(rows, CLAIMS)).collect()}
    given = defaultdict(list)
    for ipp, _, value, _ in rows:
        given[ipp].append(value)
    hits = lambda choice: sum(choice[i] == v for i, v in truth.items())
    majority = {i: min(Counter(v).items(), key=lambda x: (-x[1], x[0]))[0] for i, v in given.items()}
    assert hits(found) > hits(majority) > hits({i: min(v) for i, v in given.items()})
    assert hits(found) > 0.9 * len(truth)


def test_odd_claims(spark):
    rows = [("1", "sex", "f", "a"), ("1", "sex", "f", "a"), ("1", "sex", "m", None), ("2", "sex", None, "a"), (None, "sex", "f", "a"), ("3", "sex", "m", "b")]
    df = spark.createDataFrame(rows, CLAIMS)
    found = sorted((r.ipp, r.value, r.sources, r.n_values, round(r.credibility, 6)) for r in best_values(df).collect())
    assert found == [("1", "f", 1, 2, 0.5), ("3", "m", 1, 1, 1.0)]
    assert best_values(df.where("false")).count() == 0


def test_claims_of_a_patient_are_compared_where_they_are(spark):
    df = spark.createDataFrame([("1", "sex", "f", "a"), ("1", "sex", "m", "b"), ("2", "sex", "m", "b")], CLAIMS)
    plan = best_values(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_every_known_field_of_a_patient_has_one_value(spark, odd_dir):
    found = jobs.best_patient_values(spark, odd_dir).collect()
    assert found and len({(r.ipp, r.field) for r in found}) == len(found)
    assert all(0 < r.credibility <= 1 and r.value for r in found)
