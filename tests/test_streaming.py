"""Objection streams: any split into files and batches, including a stop and a
restart from the checkpoint, ends with the batch result."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
from compare import diff, spark_rows
from patientweave.operators import identity as I
from patientweave.operators.typed import typed_objections
from patientweave.plans import consolidate as CO
from patientweave.sources.extracts import TABLES, load_sources
from patientweave.streaming import objections as ST


def land_files(folder: str, table, start: int, stop: int, parts: int) -> None:
    """Write rows [start, stop) of the objection table as ``parts`` files, in order."""
    step = max(1, (stop - start + parts - 1) // parts)
    for n, lo in enumerate(range(start, stop, step)):
        pq.write_table(table.slice(lo, min(step, stop - lo)), os.path.join(folder, f"part-{start:07d}-{n:03d}.parquet"))
        time.sleep(0.01)


def test_latest_objection_stream_survives_stop_and_restart(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    crosswalk = I.identity_crosswalk(src.identifiants)
    expected = spark_rows(CO.consolidate_objections(CO.prepare(src).objections, crosswalk))

    table = pq.read_table(os.path.join(odd_dir, "opposition_recherche.parquet"))
    work = tempfile.mkdtemp(prefix="pw-stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "changes", "checkpoint"))
    os.makedirs(landing)
    half = table.num_rows // 2

    land_files(landing, table, 0, half, 3)
    stream = ST.objection_stream(spark, landing, max_files_per_trigger=1)
    ST.start_latest_objections(stream, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).select("batch").distinct().count()
    assert first >= 3

    land_files(landing, table, half, table.num_rows, 4)
    stream = ST.objection_stream(spark, landing, max_files_per_trigger=2)
    ST.start_latest_objections(stream, out, ckpt).awaitTermination()

    got = spark_rows(ST.read_latest_objections(spark, out, crosswalk))
    assert not diff(got, expected), diff(got, expected)


def test_csv_landing_files_keep_the_newest_answer(spark):
    work = tempfile.mkdtemp(prefix="pw-stream-csv-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # made-up answers: a newer blank answer, then a late older one that must not win
    batches = [
        "ipp,opposition,date_recueil\n P1 ,oui,2020-01-01\nP2,non,2021-05-05\n",
        "ipp,opposition,date_recueil\nP1,,2022-02-02\nX9,oui,2020-01-01\n",
        "ipp,opposition,date_recueil\nP1,non,2019-01-01\nP2,Opposé,2021-05-05\n",
    ]
    crosswalk = spark.createDataFrame([("P1", "P1"), ("P2", "P2")], "ipp string, ipp_ref string")
    for n, text in enumerate(batches):
        with open(os.path.join(landing, f"part-{n}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        time.sleep(0.01)
    stream = ST.objection_stream(spark, landing, max_files_per_trigger=1, fmt="csv")
    ST.start_latest_objections(stream, os.path.join(work, "out"), os.path.join(work, "ckpt")).awaitTermination()
    got = {r["ipp"]: (r["opposition"], str(r["date_recueil"])) for r in ST.read_latest_objections(spark, os.path.join(work, "out"), crosswalk).collect()}
    assert got == {"P1": (None, "2022-02-02"), "P2": (True, "2021-05-05")}


def test_snapshot_then_later_batches_give_the_batch_result(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    crosswalk = I.identity_crosswalk(src.identifiants)
    expected = spark_rows(CO.consolidate_objections(CO.prepare(src).objections, crosswalk))
    table = pq.read_table(os.path.join(odd_dir, "opposition_recherche.parquet"))
    work = tempfile.mkdtemp(prefix="pw-snap-")
    landing, out, ckpt, snaps = (os.path.join(work, d) for d in ("landing", "changes", "checkpoint", "snapshots"))
    os.makedirs(landing)
    half = table.num_rows // 2
    land_files(landing, table, 0, half, 2)
    ST.start_latest_objections(ST.objection_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    upto = ST.snapshot_latest_objections(spark, out, snaps)
    assert upto >= 0
    land_files(landing, table, half, table.num_rows, 2)
    ST.start_latest_objections(ST.objection_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = spark_rows(ST.read_latest_objections(spark, out, crosswalk, snaps))
    assert not diff(got, expected), diff(got, expected)
    assert not diff(spark_rows(ST.read_latest_objections(spark, out, crosswalk)), expected)


def test_running_stream_picks_up_files_that_land_later(spark):
    work = tempfile.mkdtemp(prefix="pw-stream-run-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    crosswalk = spark.createDataFrame([("P1", "P1"), ("P0", "P1")], "ipp string, ipp_ref string")
    # made-up answers: the merged identifier P0 carries the newer answer
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("ipp,opposition,date_recueil\nP1,oui,2020-01-01\n")
    stream = ST.objection_stream(spark, landing, fmt="csv")
    query = ST.start_latest_objections(
        stream, os.path.join(work, "out"), os.path.join(work, "ckpt"), available_now=False, every="1 second"
    )
    try:
        query.processAllAvailable()
        with open(os.path.join(landing, "b.csv"), "w", encoding="utf-8") as fh:
            fh.write("ipp,opposition,date_recueil\nP0,non,2023-03-03\n")
        query.processAllAvailable()
    finally:
        query.stop()
    got = [tuple(r) for r in ST.read_latest_objections(spark, os.path.join(work, "out"), crosswalk).collect()]
    assert [(ipp, answer, str(day)) for ipp, answer, day in got] == [("P1", False, "2023-03-03")]


def test_a_batch_that_lands_during_a_snapshot_is_not_lost(spark, monkeypatch):
    """Answers are made up: the opt-out arrives while the snapshot is taken."""
    work = tempfile.mkdtemp(prefix="pw-snap-race-")
    out, snaps = os.path.join(work, "changes"), os.path.join(work, "snapshots")

    def land(batch, answer):
        rows = spark.sql(f"select 'P1' ipp, {answer} opposition, date '2024-01-0{batch + 1}' date_recueil")
        rows.write.parquet(f"{out}/batch={batch}")

    assert ST.snapshot_latest_objections(spark, out, snaps) is None
    land(0, "cast(null as boolean)")
    land(1, "false")
    read = ST.latest_as_filed
    monkeypatch.setattr(ST, "latest_as_filed", lambda *args: (land(2, "true"), read(*args))[1])
    ST.snapshot_latest_objections(spark, out, snaps)
    monkeypatch.undo()
    assert [r.opposition for r in ST.latest_as_filed(spark, out, snaps).collect()] == [True]


def test_an_opt_out_moves_with_a_later_merge_or_registration(spark):
    """The people and answers are made up: P1 objects, then is merged into P2; P3 objects before it is registered."""
    work = tempfile.mkdtemp(prefix="pw-merge-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    registry = "ipp string, ipp_ref string"
    before = spark.createDataFrame([("P1", "P1"), ("P2", "P2")], registry)
    after = spark.createDataFrame([("P1", "P2"), ("P2", "P2"), ("P3", "P3")], registry)
    seen = []
    for n, (crosswalk, rows) in enumerate([(before, "P1,oui,2024-01-01\nP3,oui,2024-01-01\n"), (after, "P2,non,2023-01-01\n")]):
        with open(os.path.join(landing, f"{n}.csv"), "w", encoding="utf-8") as file:
            file.write("ipp,opposition,date_recueil\n" + rows)
        ST.start_latest_objections(ST.objection_stream(spark, landing, fmt="csv"), out, ckpt).awaitTermination()
        seen.append({r.ipp: r.opposition for r in ST.read_latest_objections(spark, out, crosswalk).collect()})
    assert seen == [{"P1": True}, {"P2": True, "P3": True}]
