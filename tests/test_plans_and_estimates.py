"""Plan shape checks, independence from partitioning, and the accuracy of the
sketch-based estimates."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from patientweave import jobs
from patientweave.operators import identity as I
from patientweave.operators import survivorship as S
from patientweave.plans import consolidate as CO
from patientweave.sources.extracts import load_sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    ["consolidate_patients", "fhir_json", "reject_audit", "source_quality_profile", "objection_conflicts"],
)
def test_plans_have_no_python_and_no_cartesian_product(spark, small_dir, job):
    plan = plan_text(getattr(jobs, job)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job} plans {node}"


def test_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.research_objection_latest(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ipp:string,nom_naissance" not in plan


def test_survivors_do_not_depend_on_partitioning(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    p = CO.prepare(src)
    base = spark_rows(S.dedupe_by_key(p.patients))
    shuffled = p.patients.repartition(13, F.rand(3)).orderBy(F.rand(5))
    assert not diff(spark_rows(S.dedupe_by_key(shuffled)), base)
    base_obj = spark_rows(CO.consolidate_objections(p.objections, p.crosswalk))
    moved = p.objections.repartition(5, F.rand(11))
    assert not diff(spark_rows(CO.consolidate_objections(moved, p.crosswalk)), base_obj)


def exact_distinct_values(spark, folder):
    rows = jobs.source_quality_profile(spark, folder).collect()
    return {(r["source"], r["col"]): r["distinct_values"] for r in rows}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = exact_distinct_values(spark, folder)
    est = {(r["source"], r["col"]): r["distinct_est"] for r in jobs.source_distinct_approx(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert est[key] == 0
        else:
            assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_patients_per_town_within_five_percent(spark, odd_dir):
    est = {r["ville"]: r["patients_est"] for r in jobs.distinct_patients_per_city_approx(spark, odd_dir).collect()}
    consolidated = jobs.consolidate_patients(spark, odd_dir)
    exact = {
        r["ville"]: r["n"]
        for r in consolidated.select("ipp", F.explode("adresses.ville").alias("ville"))
        .where(F.col("ville").isNotNull())
        .groupBy("ville")
        .agg(F.countDistinct("ipp").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for town, n in exact.items():
        assert abs(est[town] - n) <= 0.05 * n, (town, est[town], n)


def test_survivor_choice_is_limited_before_the_shuffle(spark, odd_dir):
    df = jobs.dedupe_normalized_key(spark, odd_dir)
    df.collect()
    plan = plan_text(df)
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:], "no partial group limit below the shuffle"


def test_hot_identifier_keeps_one_row_per_line(spark):
    # made-up rows: one placeholder identifier holds a third of all addresses
    fillers = ["ADRESSE{}INCONNUE", "sdf{}", "Non{}renseignee"]
    hot = [
        ("999999999", fillers[i % 3].format(" " * (1 + i % 4)), None, "Paris", None, None, None, None)
        for i in range(300)
    ]
    normal = [(f"1{i:08d}", f"{i} rue des Lilas", "75001", "Paris", "France", "actuelle", None, None) for i in range(600)]
    schema = "ipp string, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, date_debut date, date_fin date"
    rows = spark.createDataFrame(hot + normal, schema).repartition(7)
    out = S.dedupe_normalized_key(rows)
    assert out.where(F.col("ipp") == "999999999").count() == 3
    assert out.count() == 603


def test_addresses_are_chosen_and_nested_where_they_were_moved_to(spark):
    # made-up rows: one placeholder identifier holds most addresses, and identifier 2 was merged into 1
    lines = [("9", f"inconnue{' ' * (1 + i % 3)}{i % 4}", f"Ville{i}") for i in range(3000)]
    lines += [("1", "1 rue A", "Lyon"), ("2", "1 RUE A", "Nice"), ("2", "2 rue B", None), (None, "3 rue C", None), ("5", "4 rue D", None)]
    schema = "ipp string, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, date_debut date, date_fin date"
    rows = spark.createDataFrame([(i, line, None, town, None, None, None, None) for i, line, town in lines], schema)
    crosswalk = spark.createDataFrame([("9", "9", "ACTIF"), ("1", "1", "ACTIF"), ("2", "1", "DEPRECIE")], "ipp string, ipp_ref string, statut string")
    found = CO.consolidate_addresses(rows, crosswalk)
    plan = plan_text(found)
    assert plan.index("Window") < plan.index("Exchange"), "nested after another shuffle"
    assert plan.index("Join") < plan.index("Exchange"), "rows of unmerged identifiers move after the look-up"
    want = S.nest_addresses(CO.consolidate_address_rows(rows, crosswalk))
    assert not diff(spark_rows(found), spark_rows(want))
    assert {r.ipp: len(r.adresses) for r in found.collect()} == {"9": 4, "1": 2}


def test_only_rows_of_merged_identifiers_move_twice(spark):
    # made-up rows: identifier 2 was merged into 1, and 3 into itself
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b"), ("3", "c"), ("4", "d"), (None, "e")], "ipp string, v string")
    crosswalk = spark.createDataFrame([("1", "1", "ACTIF"), ("2", "1", "DEPRECIE"), ("3", "3", "DEPRECIE")], "ipp string, ipp_ref string, statut string")
    nested = I.gather_rows(rows, crosswalk).groupBy("ipp").agg(F.sort_array(F.collect_list("v")).alias("v"))
    plan = plan_text(nested)
    assert "Exchange" not in plan[: plan.index("Join")], "rows of unmerged identifiers move after the look-up"
    assert {r.ipp: r.v for r in nested.collect()} == {"1": ["a", "b", "b"], "3": ["c"]}


def test_only_the_latest_answers_of_merged_identifiers_move_twice(spark):
    # made-up rows: identifier 2 was merged into 1, and 4 is not registered
    day = dt.date(2024, 5, 1)
    answers = [("1", True, None), ("1", None, day), ("2", False, day), ("2", True, day), ("3", None, None), ("3", False, None), ("4", True, day), (None, True, day)]
    rows = spark.createDataFrame(answers * 3, "ipp string, opposition boolean, date_recueil date").repartition(5)
    crosswalk = spark.createDataFrame([("1", "1", "ACTIF"), ("2", "1", "DEPRECIE"), ("3", "3", "ACTIF")], "ipp string, ipp_ref string, statut string")
    latest = CO.consolidate_objections(rows, crosswalk)
    plan = plan_text(latest)
    assert "Exchange" not in plan[: plan.index("Join")], "answers of unmerged identifiers move after the look-up"
    assert sorted(map(tuple, latest.collect())) == [("1", True, day), ("3", False, None)]


def test_rows_move_once_if_the_crosswalk_is_broadcast(spark):
    # made-up rows: identifier 2 was merged into 1
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c"), (None, "d")], "ipp string, v string")
    crosswalk = spark.createDataFrame([("1", "1", "ACTIF"), ("2", "1", "DEPRECIE")], "ipp string, ipp_ref string, statut string")
    nested = I.gather_rows(rows, F.broadcast(crosswalk)).groupBy("ipp").agg(F.sort_array(F.collect_list("v")).alias("v"))
    plan = plan_text(nested)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Exchange" not in plan[: plan.index("Join")], "rows move after the look-up"
    assert {r.ipp: r.v for r in nested.collect()} == {"1": ["a", "b"]}
