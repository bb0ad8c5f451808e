"""Close names, places, residences, answers by day and record linkage against plain searches."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patientweave import jobs
from patientweave.operators import answer_history as AH
from patientweave.operators import close_names as CL
from patientweave.operators import identity as I
from patientweave.operators import places as PL
from patientweave.operators import residence as RS
from patientweave.plans import consolidate as CO
from patientweave.sources.extracts import load_sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_dir

    return data_dir(request.param)


def edits(a, b):
    """Letters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_close_names_are_those_of_a_plain_search(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("abé-", k=rng.randint(1, 6))) for _ in range(150)} | {"de la tour du pin", "de la tour dupin", "a", "b"}
    df = spark.createDataFrame([(name, i) for i, name in enumerate(sorted(names))], "name string, patients long")
    want = {(a, b, edits(a, b)) for a in names for b in names if a < b and edits(a, b) <= 2}
    found = [tuple(r)[:3] for r in CL.close_names(df).collect()]
    assert set(found) == want and len(found) == len(want)


def test_bearers_of_close_names_are_counted_once(spark, folder):
    index = [(r.value, r.ipp) for r in jobs.patient_search_index(spark, folder).where("param = 'family'").collect()]
    bearers = Counter(name for name, _ in index)
    found = jobs.close_family_names(spark, folder).collect()
    assert found and all((r.patients_a, r.patients_b) == (bearers[r.nom_a], bearers[r.nom_b]) for r in found)
    names = sorted(bearers)[:80]
    want = {(a, b) for a in names for b in names if a < b and edits(a, b) <= 2}
    assert {(r.nom_a, r.nom_b) for r in found if r.nom_a in names and r.nom_b in names} == want


def test_every_day_has_the_address_that_started_last(spark, folder):
    patients = jobs.consolidate_patients(spark, folder).select("ipp", "adresses").where("adresses is not null").collect()
    periods = defaultdict(list)
    for r in jobs.residence_timeline(spark, folder).collect():
        periods[r.ipp].append(r)
    never, checked = dt.date(9999, 1, 1), 0
    for ipp, addresses in patients:
        held = [a for a in addresses if a.date_debut and (a.date_fin or never) >= a.date_debut]
        assert bool(held) == (ipp in periods)
        if not held:
            continue
        found = sorted(periods[ipp], key=lambda r: r.date_debut)
        assert found[0].date_debut == min(a.date_debut for a in held)
        assert (found[-1].date_fin or never) == max(a.date_fin or never for a in held)
        for r, later in zip(found, [*found[1:], None]):
            assert later is None or r.date_fin + dt.timedelta(1) == later.date_debut
            for day in {r.date_debut, r.date_fin or r.date_debut + dt.timedelta(9999)}:
                there = [a for a in held if a.date_debut <= day <= (a.date_fin or never)]
                assert r.covering == len(there) and r.ligne_adresse == (there[-1].ligne_adresse if there else None)
                checked += 1
            if later:
                assert (r.covering, r.ligne_adresse) != (later.covering, later.ligne_adresse)
    assert checked > 100


def test_gaps_and_overlaps_of_made_up_addresses(spark):
    day = lambda n: n and dt.date(2024, 1, n)
    spans = [(None, 9, "no start"), (2, 9, "a"), (4, 5, "b"), (4, 6, "c"), (8, 7, "never"), (12, 12, "d"), (20, 25, "e"), (21, 23, "f")]
    kind = "ipp string, adresses array<struct<date_debut:date,date_fin:date,ligne_adresse:string,code_postal:string,ville:string,pays:string>>"
    rows = [("1", [(day(a), day(b), line, None, None, None) for a, b, line in spans]), ("2", None), ("3", [])]
    found = RS.residence_timeline(spark.createDataFrame(rows, kind)).orderBy("date_debut").collect()
    assert [(r.date_debut.day, r.date_fin.day, r.covering, r.ligne_adresse) for r in found] == [
        (2, 3, 1, "a"), (4, 5, 3, "c"), (6, 6, 2, "c"), (7, 9, 1, "a"), (10, 11, 0, None), (12, 12, 1, "d"),
        (13, 19, 0, None), (20, 20, 1, "e"), (21, 23, 2, "f"), (24, 25, 1, "e"),
    ]


def test_answers_in_force_are_the_last_ones_before(spark, folder):
    p = CO.prepare(load_sources(spark, folder))
    to = {r.ipp: r.ipp_ref for r in p.crosswalk.collect()}
    answers = defaultdict(list)
    for ipp, answer, day in p.objections.collect():
        if ipp in to and day:
            answers[to[ipp]].append((day, {True: 2, False: 1, None: 0}[answer], answer))
    uses = p.addresses.select("ipp", F.col("date_debut").alias("date_usage"))

    def plain(ipp, day):
        before = [a for a in answers[to.get(ipp)] if day and a[0] <= day]
        collected, _, answer = max(before) if before else (None, None, None)
        return ipp, to.get(ipp), day, answer, collected, {True: "breach", False: "allowed", None: "unknown"}[answer]

    found = Counter(tuple(r) for r in AH.research_use_audit(uses, p.objections, p.crosswalk).collect())
    assert found == Counter(plain(*r) for r in uses.collect())
    later = p.objections.withColumn("date_recueil", F.date_add("date_recueil", 40_000))
    assert AH.research_use_audit(uses, later, p.crosswalk).where("verdict <> 'unknown'").count() == 0


def simple(text):
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def test_places_have_one_row_however_they_are_typed(spark, folder):
    p = CO.prepare(load_sources(spark, folder))
    rows = I.remap_keys(p.addresses, p.crosswalk)
    words = lambda text: None if text is None else " ".join(re.findall(r"[^\W_]+", simple(text)))
    spellings, patients = defaultdict(Counter), defaultdict(set)
    for r in rows.collect():
        line = " ".join(PL.STREET_WORDS.get(w, w) for w in (words(r.ligne_adresse) or "").split())
        if line:
            spellings[line, words(r.ville), r.code_postal][r.ligne_adresse] += 1
            patients[line, words(r.ville), r.code_postal].add(r.ipp)
    want = {(*place, min(s, key=lambda x: (-s[x], x)), len(s), len(patients[place])) for place, s in spellings.items()}
    found = [tuple(r) for r in PL.address_directory(rows).collect()]
    assert set(found) == want and len(found) == len(want)


def test_postcodes_are_proposed_only_if_clear(spark, folder):
    rows = [r for r in CO.prepare(load_sources(spark, folder)).addresses.collect() if r.pays in (None, "France")]
    town = lambda r: r.ville and simple(r.ville).replace("-", " ")
    whole = lambda code: bool(code and re.fullmatch("[0-9]{5}", code))
    known = defaultdict(Counter)
    for r in rows:
        if whole(r.code_postal) and r.ville:
            known[town(r)][r.code_postal] += 1
    want = set()
    for (place, code), n in Counter((town(r), r.code_postal) for r in rows if not whole(r.code_postal)).items():
        likely = {c: k for c, k in known[place].items() if code is None or code in {c[:i] + c[i + 1 :] for i in range(5)}}
        best = [c for c, k in likely.items() if k == max(likely.values())]
        clear = len(best) == 1
        want.add((place, code, n, best[0] if clear else None, round(likely[best[0]] / sum(likely.values()), 9) if clear else None))
    found = [(*r[:4], r[4] and round(r[4], 9)) for r in jobs.postcode_repairs(spark, folder).collect()]
    assert set(found) == want and len(found) == len(want) and any(r[3] for r in want)


def test_an_address_moves_to_its_place_once(spark):
    # made-up addresses
    rows = [("1", "1 r. A", "75001", "Lyon"), ("1", "1 rue A", "75001", "lyon"), ("2", "1 rue A", "75001", "Lyon"), (None, "1 RUE A", "75001", "Lyon")]
    found = PL.address_directory(spark.createDataFrame(rows, "ipp string, ligne_adresse string, code_postal string, ville string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("1 rue a", "lyon", "75001", "1 rue A", 3, 2)]
