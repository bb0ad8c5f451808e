"""Laws of the consolidation over the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from patientweave.plans import consolidate as CO
from patientweave.sources.extracts import load_sources

AS_OF = dt.date(2025, 1, 1)


def test_one_row_per_published_patient(spark, odd_dir):
    p = CO.prepare(load_sources(spark, odd_dir))
    consolidated = CO.consolidated(p)
    assert consolidated.count() == consolidated.select("ipp").distinct().count()
    published = {r["ipp"] for r in CO.published_identifiers(p).collect()}
    assert {r["ipp"] for r in consolidated.select("ipp").collect()} == published
    # a patient filed only under a deprecated identifier never becomes a resource
    deprecated = {r["ipp"] for r in p.crosswalk.where(F.col("statut") == "DEPRECIE").collect()}
    assert not published & deprecated


def test_unknown_answers_never_become_consent(spark, odd_dir):
    p = CO.prepare(load_sources(spark, odd_dir))
    usable = {r["ipp"] for r in CO.research_usable_patients(p).collect()}
    latest = {r["ipp"]: r["opposition"] for r in CO.research_objection_latest(p).collect()}
    assert usable == {ipp for ipp, answer in latest.items() if answer is False}
