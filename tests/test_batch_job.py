"""The batch job end to end on small extracts written here as CSV (made-up
patients for the test), plus the publishing and read-back guarantees."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from compare import diff, spark_rows

from patientweave import jobs
from patientweave.plans import consolidate as CO
from patientweave.session import fixed_dir, path_kind
from patientweave.sources import extracts as X

AS_OF = dt.date(2025, 1, 1)

# Extracts made up for the test: no identifier, person or address is real.
PATIENTS = """ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,
310000011,kerbrat,,"[""yannig""]",1961-08-04,M,,,
290000017,KERBRAT,,"[""Yannig""]",04/08/1961,1,,,
310000012,Oulmi,Tessier,"[""inès "","" rosalie""]",19/11/1987,F,,,
310000012 ,Oulmi,Tessier,"[""inès "","" rosalie""]",19/11/1987,F,,,
310000013,ZUBIRI,,"[""ander""]",1999-02-17,homme,,,
310000014,Vandaele,,"[""Nil""]",1954/06/25,2,2021-09-13,,
310000015,Prigent,,"[""odile""]",,,,2031-03-31,
"""
REGISTRY = """ipp,statut,ipp_principal,date_modification
310000011,ACTIF,,2016-05-09
290000017,DEPRECIE,310000011,2016-05-10
310000012,ACTIF,,2017-02-20
310000013,actif,,2018-10-01
310000014,ACTIF,,
310000015,ACTIF,,
290000088,DÉPRÉCIÉ,,2014-12-03
"""
ADDRESSES = """ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin
290000017,8 chemin des Korrigans,29000,quimper,france,ancienne,2003-04-15,2011-09-30
310000011,31 place du Vieux Lavoir,56100,LORIENT,France,actuelle,2011-10-01,
310000012,6 av. des Cigognes,68000,Colmar,,domicile,2014-07-07,
310000012,6 avenue des Cigognes,68000,Colmar,France,actuelle,2015-01-20,
310000014,19 Sentier Du Héron,59140,dunkerque,France,actuelle,1998-03-12,
310000014,19 sentier du héron,59140,Dunkerque,France,actuelle,2009-11-02,
310000015,4 cour des Tonneliers,,mont-de-marsan,France,,1992-06-18,
"""
OBJECTIONS = """ipp,opposition,date_recueil
310000011,non,2022-03-08
290000017,oui,2018-11-26
310000012,Opposé,2020-06-17
310000013,,2023-01-30
310000777,oui,2021-04-22
"""


@pytest.fixture(scope="module")
def extracts(spark):
    folder = tempfile.mkdtemp(prefix="pw-extracts-")
    for name, text in (
        ("patients", PATIENTS),
        ("identifiants_ipp", REGISTRY),
        ("adresses", ADDRESSES),
        ("opposition_recherche", OBJECTIONS),
    ):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return X.load_sources(spark, folder, fmt="csv")


def test_ghost_column_dropped(extracts):
    assert extracts.patients.columns == list(X.REQUIRED_COLUMNS["patients"])


def test_consolidation_jobs_leave_one_set_of_outputs(spark, small_dir):
    for job, name in ((jobs.sink_rejects_csv, "sink_rejects_csv"), (jobs.reject_audit, "reject_audit"), (jobs.patient_index_build, "patient_index")):
        first = sorted(map(tuple, job(spark, small_dir).collect()), key=str)
        assert sorted(map(tuple, job(spark, small_dir).collect()), key=str) == first
        assert path_kind(spark, fixed_dir(spark, name, small_dir)) == "folder"


def test_totals_and_validity_by_hand(spark, extracts):
    p = CO.prepare(extracts)
    assert CO.output_totals(p, AS_OF).first().asDict() == {
        "patients": 5, "male": 2, "female": 2, "unknown_gender": 1, "active": 5, "identifiers": 6, "addresses": 6,
        "usual_names": 1, "deaths": 1, "objection_true": 1, "objection_false": 1, "objection_absent": 3,
    }
    for day, active in ((dt.date(2031, 3, 30), True), (dt.date(2031, 3, 31), False), (dt.date(2031, 4, 1), False)):
        flags = {r.ipp: r.active for r in CO.validity_flag(p, day).collect()}
        assert flags["310000015"] is active and flags["310000011"] is True
