"""Reports over a few extract rows whose results can be read off. All people and places are made up for the test."""

from __future__ import annotations

import pytest

from patientweave import jobs
from patientweave.session import run_dir
from patientweave.sources.extracts import REQUIRED_COLUMNS, TABLES

ROWS = {
    "identifiants": [
        ("1", "ACTIF", None, "2020-01-01"),
        ("2", "Déprécié", "1", "2020-01-01"),
        ("3", "DEPRECIE", " ", "2020-01-01"),  # merged into nobody
        ("4", "SUSPENDU", None, "2020-01-01"),
        ("5", "DEPRECIE", "2", "2020-01-01"),  # leads to 1, but in two steps
        ("6", "actif", None, "2020-01-01"),
        (" 6", "ACTIF", None, "2020-01-01"),  # the same row in another spelling
        ("7", "ACTIF", None, "2020-01-01"),
        ("7", "DEPRECIE", "1", "2021-01-01"),
        ("10", "ACTIF", None, None),
    ],
    "patients": [
        ("1", "DUPONT", None, '["Anne"]', "1980-01-02", "F", None, None),
        ("1", " dupont", None, '["Anne"]', "02/01/1980", "2", None, None),
        ("1", "DURAND", None, '["Anne"]', "1980-01-02", "F", None, None),
        ("2", "DUPONT", "PETIT", '["Anne"]', "02-01-1980", None, None, None),
        ("4", "ROUX", None, '["Luc"]', "1990-01-01", "M", None, None),
        ("6", None, None, None, "soon", "M", None, None),
        ("8", "ROUX", None, '["Luc"]', "1990-01-01", "M", None, None),  # not in the registry
        ("10", "LEROY", "Leroy", '["Luc"]', "1990-01-01", "M", None, None),
    ],
    "adresses": [
        ("1", "1 rue Haute", "75001", "Paris", None, "actuelle", "2020-01-01", None),
        ("2", " 1 RUE HAUTE", "69001", "Lyon", None, "actuelle", "2021-01-01", "2020-12-01"),  # ends before it starts
        ("5", "2 rue Basse", "75001", "Paris", None, "actuelle", "2020-01-01", None),
        ("3", "3 rue Basse", "75001", "Paris", None, "actuelle", "2020-01-01", None),
        (None, "4 rue Basse", "75001", "Paris", None, "actuelle", "2020-01-01", None),
        ("6", "5 rue Basse", "13001", "Marseille", None, "actuelle", None, None),
        ("6", None, "13001", "Marseille", None, "ancienne", "2019-01-01", None),
    ],
    "opposition": [
        ("1", "oui", "2020-01-01"),
        ("2", " ", "2021-01-01"),  # newer, but says nothing
        ("6", "oui", "2020-01-01"),
        ("6", "non", "2020-01-01"),
        ("5", "non", "2020-01-01"),
        ("9", "non", "2020-01-01"),
        ("3", "non", "2020-01-01"),
        (None, "non", "2020-01-01"),
    ],
}

AUDIT = [
    ("identifiants_ipp", "3", "orphan_identifier"),
    ("identifiants_ipp", "4", "unknown_status"),
    ("patients", "2", "patient_not_active"),
    ("patients", "4", "patient_not_active"),
    ("patients", "8", "patient_not_active"),
    ("adresses", "3", "address_unmapped"),
    ("adresses", None, "address_unmapped"),
    ("adresses", "5", "address_on_inactive_target"),
    ("opposition_recherche", "3", "objection_unmapped"),
    ("opposition_recherche", "5", "objection_on_inactive_target"),
    ("opposition_recherche", "9", "orphan_objection"),
    ("opposition_recherche", None, "orphan_objection"),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = run_dir(spark, "few-rows")
    for source, rows in ROWS.items():
        schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS[source])
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{TABLES[source]}.parquet")
    return path


REPORTS = {
    jobs.reject_audit: AUDIT,
    jobs.reject_rates: [
        (source, reason, n, n / size)
        for source, reason, n, size in [
            ("identifiants_ipp", "orphan_identifier", 1, 10),
            ("identifiants_ipp", "unknown_status", 1, 10),
            ("patients", "patient_not_active", 3, 8),
            ("adresses", "address_unmapped", 2, 7),
            ("adresses", "address_on_inactive_target", 1, 7),
            ("opposition_recherche", "objection_unmapped", 1, 8),
            ("opposition_recherche", "objection_on_inactive_target", 1, 8),
            ("opposition_recherche", "orphan_objection", 2, 8),
        ]
    ],
    jobs.registry_conflicts: [("6", 2, 1, False), ("7", 2, 2, True)],
    jobs.patient_row_conflicts: [("1", 3, 2)],
    jobs.objection_conflicts: [("1", False, True), ("6", True, False)],
    # the usual name and the sex differ, and only the merged record has a usual name
    jobs.deprecated_pair_comparison: [("2", "1", False, True, False, False, True, False, False, True)],
    jobs.fhir_structure_check: [
        ("1", "period_reversed", 1),
        ("6", "no_family", 1),
        ("6", "no_given", 1),
        ("6", "no_birth_date", 1),
        ("6", "null_line", 1),
        ("6", "empty_period", 1),
        ("10", "usual_equals_official", 1),
    ],
    jobs.identifier_lookup: [("1", "1", "official"), ("2", "1", "old"), ("7", "1", "old"), ("6", "6", "official"), ("10", "10", "official")],
    jobs.recovered_child_rows: [("adresses", "5", "2", "1"), ("opposition_recherche", "5", "2", "1")],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect()), key=str) == sorted(REPORTS[report], key=str)


def test_addresses_that_collapse_over_two_places(spark, folder):
    found = jobs.address_collapse_conflicts(spark, folder).collect()
    assert [(r.ipp, r.cle.lower().split(), r.rows, r.places) for r in found] == [("1", ["1", "rue", "haute"], 2, 2)]
