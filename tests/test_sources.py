"""Reading extracts: CSV values survive quotes, commas and padding; required
columns are checked by name; only unnamed columns are dropped."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from patientweave.operators.profiling import duplicate_patient_groups
from patientweave.sources import extracts as X


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_scan_keeps_text_exactly(spark):
    folder = tempfile.mkdtemp(prefix="pw-csv-")
    # made-up values exercising quotes, commas, padding, tabs, brackets and accents
    path = write(
        folder,
        "x.csv",
        'a,b,c,\n'
        '"  padded  ","with, comma","[""Marie "","" claire""]",\n'
        '"tab\there","","Opposé",\n'
        ',"line\nbreak","say ""hi""",\n',
    )
    rows = X.csv_scan_strings(spark, path, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [
        ("  padded  ", "with, comma", '["Marie "," claire"]', None),
        ("tab\there", None, "Opposé", None),
        (None, "line\nbreak", 'say "hi"', None),
    ]
    assert X.csv_scan_strings(spark, path).columns == ["a", "b", "c", "_c3"]


def test_missing_required_column_names_source_and_column(spark):
    folder = tempfile.mkdtemp(prefix="pw-src-")
    write(folder, "patients.csv", "ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite\n1,A,,,,,,\n")
    write(folder, "identifiants_ipp.csv", "ipp,statut,ipp_principal\n1,ACTIF,\n")
    write(folder, "adresses.csv", "ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin\n")
    write(folder, "opposition_recherche.csv", "ipp,opposition,date_recueil\n")
    with pytest.raises(ValueError, match="identifiants.*date_modification"):
        X.load_sources(spark, folder, fmt="csv")


def test_only_unnamed_columns_are_ghosts():
    assert X.ghost_columns(["ipp", "_c8", "_code", " ", "_c12", "c8", "_c"]) == ["_c8", " ", "_c12"]


def test_drop_ghost_columns_keeps_real_columns_in_order(spark):
    df = spark.createDataFrame([("1", "x", None, "y")], "ipp string, _code string, _c8 string, b string")
    assert X.drop_ghost_columns(df).columns == ["ipp", "_code", "b"]


def test_source_summary_counts_rows_and_required_columns(spark, small_dir):
    rows = {r["source"]: (r["rows"], r["columns"]) for r in X.source_summary(X.load_sources(spark, small_dir)).collect()}
    assert {k: v[1] for k, v in rows.items()} == {"patients": 8, "identifiants": 4, "adresses": 8, "opposition": 3}


def test_duplicate_groups_match_a_brute_force_grouping(spark):
    # made-up people: two groups of look-alikes, one incomplete row, one loner
    people = [
        ("A1", "MARTIN", ["Jean", "Paul"], "1980-01-01"),
        ("A2", "MARTIN", ["Jean"], "1980-01-01"),
        ("A3", "MARTIN", ["Jean", None], "1980-01-01"),
        ("B1", "DURAND", ["Léa"], "1990-02-02"),
        ("B2", "DURAND", ["Léa"], "1990-02-02"),
        ("C1", "DURAND", None, "1990-02-02"),
        ("D1", "PETIT", ["Luc"], "2000-03-03"),
    ]
    df = spark.createDataFrame(people, "ipp string, nom_naissance string, prenoms array<string>, date_naissance string")
    df = df.withColumn("date_naissance", F.to_date("date_naissance"))
    got = {r["ipp"]: (r["group_ipp"], r["group_size"]) for r in duplicate_patient_groups(df).collect()}
    groups: dict[tuple, list[str]] = {}
    for ipp, name, given, born in people:
        if name and given and given[0] and born:
            groups.setdefault((name, given[0], born), []).append(ipp)
    want = {ipp: (min(m), len(m)) for m in groups.values() if len(m) > 1 for ipp in m}
    assert got == want


def test_csv_and_parquet_extracts_load_the_same_rows(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="pw-both-")
    for table in X.TABLES.values():
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (
            df.coalesce(1).write.option("header", True).option("quoteAll", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{table}.csv")
        )
    from_csv = X.load_sources(spark, folder, fmt="csv")
    from_parquet = X.load_sources(spark, small_dir)
    def blank_to_null(d):
        return d.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in d.columns])

    for a, b in zip(from_csv, from_parquet):
        assert not diff(spark_rows(a), spark_rows(blank_to_null(b)))


def test_line_breaks_in_values_are_noticed(spark, tmp_path):
    # made-up extracts
    for name, value, spans in (("plain", 'a ""b"", c', False), ("broken", "a\nb", True), ("returned", "a\rb", True)):
        (tmp_path / name).write_bytes(f'"x","y"\n"1","{value}"\n'.encode())
        assert X.values_span_lines(spark, str(tmp_path / name)) is spans
