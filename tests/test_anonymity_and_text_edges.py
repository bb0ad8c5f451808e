"""Groups for research, and values with line breaks or nothing but spaces."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from patientweave import jobs
from patientweave.functions import clean as C
from patientweave.operators import profiling as PR
from patientweave.operators.anonymity import anonymous_groups
from patientweave.plans import consolidate as CO
from patientweave.sources import extracts as X

NAMES = ("a", "b", "c")


def key(value):
    return (value is not None, value if value is not None else "")


def check_groups(people, groups, k):
    """people: tuples of three values; groups: least and greatest of each in turn, then the number of people."""
    members = [[] for _ in groups]
    for person in people:
        fits = [i for i, g in enumerate(groups) if all(key(g[2 * c]) <= key(v) <= key(g[2 * c + 1]) for c, v in enumerate(person))]
        assert len(fits) == 1
        members[fits[0]].append(person)
    for group, inside in zip(groups, members):
        assert len(inside) == group[6] >= k
        for c in range(3):
            values = sorted((person[c] for person in inside), key=key)
            assert (values[0], values[-1]) == group[2 * c : 2 * c + 2]
            lower = 0
            for value, n in sorted(Counter(values).items(), key=lambda item: key(item[0]))[:-1]:
                lower += n
                assert min(lower, len(values) - lower) < k


@pytest.mark.parametrize("k", [2, 7, 500])
def test_groups_are_as_fine_as_can_be(spark, k):
    rng = random.Random(k)
    people = [(rng.choice([None, *range(20)]), rng.choice("mfu"), rng.choice([None, "", "é", "Z", "a", str(rng.randrange(40))])) for _ in range(400)]
    groups = [tuple(r) for r in anonymous_groups(spark.createDataFrame(people, "a int, b string, c string").selectExpr("date_add(date '2000-01-01', a) a", "b", "c"), NAMES, k).collect()]
    if k > len(people):
        assert groups == []
        return
    days = [r[0] for r in spark.createDataFrame([(p[0],) for p in people], "a int").selectExpr("date_add(date '2000-01-01', a)").collect()]
    check_groups([(day, *p[1:]) for day, p in zip(days, people)], groups, k)


def test_research_groups_hold_every_usable_patient(spark, small_dir):
    usable = {r.ipp for r in jobs.research_usable_patients(spark, small_dir).collect()}
    rows = CO.consolidated(CO.prepare(X.load_sources(spark, small_dir))).collect()
    people = [(r.date_naissance, r.sexe, r.adresses[-1].code_postal if r.adresses else None) for r in rows if r.ipp in usable]
    found = jobs.anonymous_research_extract(spark, small_dir)
    assert found.columns == [f"{c}_{end}" for c in ("date_naissance", "sexe", "code_postal") for end in ("min", "max")] + ["patients"]
    check_groups(people, [tuple(r) for r in found.collect()], jobs.SMALLEST_GROUP)


def test_spaces_alone_are_unreadable_not_missing(spark, small_dir):
    values = spark.createDataFrame([("  ",), ("",), (None,), (" 2020-01-02 ",)], "d string")
    assert [r[0] for r in values.select(C.date_spelling("d")).collect()] == ["unreadable", "missing", "missing", "yyyy-MM-dd"]
    sources = X.load_sources(spark, small_dir)
    blank = sources.opposition.limit(1).selectExpr("ipp", "' ' as opposition", "'  ' as date_recueil")
    found = PR.value_quarantine(sources._replace(opposition=blank)).where("source = 'opposition_recherche'").collect()
    assert {tuple(r) for r in found} == {("opposition_recherche", "opposition", " ", 1), ("opposition_recherche", "date_recueil", "  ", 1)}
