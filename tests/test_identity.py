"""Crosswalk decisions on registry rows built here (made-up identifiers)."""

from __future__ import annotations

from patientweave.operators import identity as I

SCHEMA = "ipp string, statut string, ipp_principal string, date_modification string"


def registry(spark, rows):
    return I.registry_latest_row(spark.createDataFrame(rows, SCHEMA))


def test_active_row_with_a_target_maps_to_itself(spark):
    reg = registry(spark, [("100", "ACTIF", "200", "2020-01-01"), ("200", "ACTIF", None, "2020-01-01")])
    assert {(r["ipp"], r["ipp_ref"]) for r in I.crosswalk_from_registry(reg).collect()} == {("100", "100"), ("200", "200")}


def test_repeated_identifier_keeps_its_latest_change(spark):
    rows = [
        ("400", "ACTIF", None, "2019-01-01"),
        (" 400", "DEPRECIE", "500", "2021-06-30"),
        ("400 ", "ACTIF", None, None),
        ("400", "ACTIF", None, "2019-01-01"),
    ]
    reg = {r["ipp"]: (r["statut"], r["ipp_principal"]) for r in registry(spark, rows).collect()}
    assert reg == {"400": ("DEPRECIE", "500")}


def test_same_day_tie_goes_to_the_smaller_status_then_target(spark):
    rows = [("600", "DEPRECIE", "800", "2020-01-01"), ("600", "DEPRECIE", "700", "2020-01-01"), ("600", "ACTIF", None, "2020-01-01")]
    reg = {r["ipp"]: (r["statut"], r["ipp_principal"]) for r in registry(spark, rows).collect()}
    assert reg == {"600": ("ACTIF", None)}
    rows = rows[:2]
    reg = {r["ipp"]: (r["statut"], r["ipp_principal"]) for r in registry(spark, rows).collect()}
    assert reg == {"600": ("DEPRECIE", "700")}


def test_children_move_one_hop_only(spark):
    reg = registry(
        spark,
        [("A", "DEPRECIE", "B", "2020-01-01"), ("B", "DEPRECIE", "C", "2020-01-01"), ("C", "ACTIF", None, "2020-01-01")],
    )
    rows = spark.createDataFrame([("A", "x"), ("B", "y"), ("C", "z"), (None, "w"), ("Q", "v")], "ipp string, v string")
    moved = {(r["ipp"], r["v"]) for r in I.remap_keys(rows, I.crosswalk_from_registry(reg)).collect()}
    assert moved == {("B", "x"), ("C", "y"), ("C", "z")}
