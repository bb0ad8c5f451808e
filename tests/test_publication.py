"""Cleaned resources, consents, the search index and publications by chain or by change."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from patientweave import jobs
from patientweave.sources.extracts import Sources

EMPTY = (None, "", [], {})
DAY = dt.date(2024, 5, 1)


def cleaned(value):
    """The value without empty parts, and the number of those that were empty before."""
    if value in EMPTY and not isinstance(value, bool):
        return None, 1
    if not isinstance(value, (list, dict)):
        return value, 0
    parts = value.items() if isinstance(value, dict) else enumerate(value)
    kept = [(k, *cleaned(v)) for k, v in parts]
    left = [(k, v) for k, v, _ in kept if v is not None]
    return (dict(left) if isinstance(value, dict) else [v for _, v in left]) or None, sum(n for *_, n in kept)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_dir

    return data_dir(request.param)


def published(df):
    rows = {r["ipp"]: r["fhir_json"] for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_cleanup_removes_every_empty_element_and_counts_it(spark, folder):
    before = published(jobs.fhir_json(spark, folder))
    after = {r["ipp"]: r for r in jobs.fhir_cleanup(spark, folder).collect()}
    assert after.keys() == before.keys()
    for ipp, text in before.items():
        resource = json.loads(text)
        expected, removed = cleaned(resource)
        assert after[ipp]["fhir_json"] == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
        addresses = resource["address"]
        lines = sum(line in EMPTY for a in addresses for line in a["line"])
        given = sum(g in EMPTY for n in resource["name"] for g in n.get("given", []))
        periods = sum(a["period"] == {} for a in addresses)
        counts = after[ipp]["removed"], after[ipp]["empty_periods"], after[ipp]["empty_lines"], after[ipp]["blank_given"]
        assert counts == (removed, periods, lines, given)


def test_consents_state_known_answers_only(spark, folder):
    latest = {r["ipp"]: r for r in jobs.research_objection_latest(spark, folder).collect() if r["opposition"] is not None}
    rows = jobs.consent_resources(spark, folder).collect()
    assert sorted(r["ipp"] for r in rows) == sorted(latest)
    assert len({json.loads(r["consent_json"])["id"] for r in rows}) == len(rows)
    for r in rows:
        consent, answer = json.loads(r["consent_json"]), latest[r["ipp"]]
        assert cleaned(consent) == (consent, 0)
        assert consent["provision"] == {"type": "deny" if answer["opposition"] else "permit"} == {"type": r["provision"]}
        assert consent.get("dateTime") == (answer["date_recueil"] and str(answer["date_recueil"]))
        assert consent["patient"]["reference"] == f"Patient/{r['ipp']}"


def test_chain_resolution_changes_only_patients_with_longer_chains(spark, folder):
    one_hop = published(jobs.fhir_json(spark, folder))
    whole = published(jobs.chain_resolved_publication(spark, folder))
    chains = jobs.merge_chain_resolution(spark, folder).where("outcome = 'resolved'").collect()
    longer = {r["root"] for r in chains if r["hops"] > 1}
    assert whole.keys() == one_hop.keys()
    assert {ipp for ipp in whole if whole[ipp] != one_hop[ipp]} <= longer
    for ipp, text in whole.items():
        merged = sorted(r["ipp"] for r in chains if r["root"] == ipp and r["ipp"] != ipp) if ipp in longer else None
        if merged:
            assert [i["value"] for i in json.loads(text)["identifier"]] == [ipp, *merged]
