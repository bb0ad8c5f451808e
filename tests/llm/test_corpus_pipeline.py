"""The pipeline over a small table set: what each stage keeps and what it cuts."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: prose, a copy in capitals, a shared passage, a footer, junk and odd rows."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = prose(60)
    texts = {i: f"{prose(90)}\n{prose(60)}\nAll pages end like this" for i in range(30)}
    texts |= {40: prose(300), 50: prose(100) + " " + shared, 51: shared + " " + prose(100), 60: "too short", 61: "$ # " * 100, 62: None}
    texts[41] = texts[40].upper()
    rows = [(i, t, "en", "a", len(t or ""), "extra") for i, t in texts.items()] + [(None, prose(80), None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _total string")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, docs):
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {*range(30), 40, 50, 51, None}
    assert set(seen["quality rules"]) == clean | {41}
    assert "All pages" not in seen["line dedup"][3]
    assert set(seen["SimHash near-dedup"]) == clean
    assert len(seen["substring dedup"][50].split()) == 160 and len(seen["substring dedup"][51].split()) == 100
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == clean


def test_an_empty_table_passes_all_stages(spark, docs):
    docs = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_extra_columns_and_repeated_identifiers_pass_unchanged(spark):
    """Texts are invented; the extra columns have the names that the stages use themselves."""
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abdeilnorst", k=6)) for _ in range(120))
    names = "n_words kept n_removed n_dropped base_failed others key host count _text _host _own _common _doc _starts _key known first text_key c0".split()
    first, again = prose(), prose()
    rows = [(1, first), (1, again), (1, first), (2, prose()), (3, prose()), (4, first)]
    df = spark.createDataFrame([(*row, "a", *[f"{name} {row[0]}" for name in names]) for row in rows], ", ".join(f"{c} string" for c in ["doc_id", "text", "source", *names]).replace("doc_id string", "doc_id long"))
    docs = df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.dtypes == df.dtypes
        docs = docs.cache()
    found = docs.collect()
    assert all([r[name] for name in names] == [f"{name} {r.doc_id}" for name in names] for r in found)
    assert sorted((r.doc_id, r.text) for r in found) == sorted({rows[0], rows[1], rows[3], rows[4]})
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == {1, 2, 3}
