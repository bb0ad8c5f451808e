"""Value classes of each cleaning rule, on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators.profiling import postcode_anomalies


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def apply(spark, rule, values):
    rows = one_column(spark, values).select(F.col("c"), rule(F.col("c")).alias("out")).collect()
    return {r["c"]: r["out"] for r in rows}


def test_dates_accept_four_spellings_day_first(spark):
    out = apply(
        spark,
        C.parse_date,
        ["2001-05-06", "06/05/2001", "06-05-2001", "2001/05/06", " 2001-05-06 ", "12/01/2020"],
    )
    assert set(out.values()) == {dt.date(2001, 5, 6), dt.date(2020, 1, 12)}
    assert out["12/01/2020"] == dt.date(2020, 1, 12)


@pytest.mark.parametrize(
    "junk",
    ["2001-02-30", "2001-5-6", "6/5/2001", "01/02/01", "2001-05-06 00:00:00", "\t2001-05-06", "hier", "", "20011-05-06"],
)
def test_dates_reject_junk_as_null(spark, junk):
    assert apply(spark, C.parse_date, [junk])[junk] is None


def test_dates_null_is_null(spark):
    assert apply(spark, C.parse_date, [None])[None] is None


def test_date_spelling_names_the_format(spark):
    out = apply(spark, C.date_spelling, ["2001-05-06", "06/05/2001", "06-05-2001", "2001/05/06", "x", "  ", None])
    assert out == {
        "2001-05-06": "yyyy-MM-dd",
        "06/05/2001": "dd/MM/yyyy",
        "06-05-2001": "dd-MM-yyyy",
        "2001/05/06": "yyyy/MM/dd",
        "x": "unreadable",
        "  ": "unreadable",
        None: "missing",
    }


def test_gender_codes(spark):
    values = ["M", "1", "Homme", "male", " m ", "F", "2", "Femme", "female", "", None, "H", "X", "9", "\tM"]
    out = apply(spark, C.clean_gender, values)
    assert [out[v] for v in values] == [
        "male", "male", "male", "male", "male",
        "female", "female", "female", "female",
        "unknown", "unknown", "unknown", "unknown", "unknown", "unknown",
    ]


def test_tristate_never_turns_unknown_into_false(spark):
    true_values = ["O", "oui", " oui ", "true", "1", "Opposé", "OPPOSÈ"]
    false_values = ["N", "non", "false", "0", "NON "]
    unknown = ["", None, "Opposée", "Non opposé", "?", "NSP", "peut-être", "Opposé"]
    out = apply(spark, C.clean_tristate, true_values + false_values + unknown)
    assert all(out[v] is True for v in true_values)
    assert all(out[v] is False for v in false_values)
    assert all(out[v] is None for v in unknown)


def test_family_names(spark):
    out = apply(spark, C.clean_family_name, [" dupont ", "Müller", "Straße", "   ", None, "de la Tour"])
    assert out == {
        " dupont ": "DUPONT",
        "Müller": "MÜLLER",
        "Straße": "STRASSE",
        "   ": None,
        None: None,
        "de la Tour": "DE LA TOUR",
    }


def test_given_names_keep_order_and_odd_elements(spark):
    values = [
        '["Marie "," claire"]',
        '[" JEAN-PIERRE ","paul"]',
        "[]",
        '["a",null,""]',
        '["Marie"',
        "Marie",
        None,
        '["a"] trailing',
    ]
    out = apply(spark, C.clean_given_names, values)
    assert out['["Marie "," claire"]'] == ["Marie", "Claire"]
    assert out['[" JEAN-PIERRE ","paul"]'] == ["Jean-pierre", "Paul"]
    assert out["[]"] == []
    assert out['["a",null,""]'] == ["A", None, ""]
    assert out['["Marie"'] is None
    assert out["Marie"] is None
    assert out[None] is None
    assert out['["a"] trailing'] is None


def test_status_folds_precomposed_accents_only(spark):
    decomposed = "Déprécié"
    out = apply(spark, C.clean_status, ["actif", " Actif ", "DÉPRÉCIÉ", "déprécié", "Suspendu", "", None, decomposed])
    assert out["actif"] == "ACTIF" and out[" Actif "] == "ACTIF"
    assert out["DÉPRÉCIÉ"] == "DEPRECIE" and out["déprécié"] == "DEPRECIE"
    assert out["Suspendu"] == "SUSPENDU"
    assert out[""] is None and out[None] is None
    assert out[decomposed] != "DEPRECIE"


def test_places_are_title_cased_on_spaces_only(spark):
    out = apply(spark, C.clean_place, ["aix-en-provence", " SAINT ETIENNE ", "", None])
    assert out == {"aix-en-provence": "Aix-en-provence", " SAINT ETIENNE ": "Saint Etienne", "": None, None: None}


def test_address_match_key_collapses_ascii_whitespace(spark):
    out = apply(spark, C.address_match_key, ["12  Rue\tde la\nPaix", "12 rue de la paix", None])
    assert out["12  Rue\tde la\nPaix"] == out["12 rue de la paix"] == "12 rue de la paix"
    assert out[None] is None


@pytest.mark.parametrize("text", ['["a"],["b"]', "[1,2]", '["a"', '["a",]', '{"a":1}', '["a"] x', '[["a"]]', "a"])
def test_name_lists_take_only_arrays_of_strings(spark, text):
    assert apply(spark, C.clean_given_names, [text])[text] is None


def test_name_lists_keep_null_empty_and_quoted_elements(spark):
    lists = {'["a b",null,""]': ["A B", None, ""], " [ ] ": [], '["a\\"],[\\"b"]': ['A"],["b']}
    assert apply(spark, C.clean_given_names, list(lists)) == lists


def test_postcodes_with_a_line_break_are_malformed(spark):
    rows = [("1", "75001\n"), ("2", "75001"), ("3", None)]
    df = spark.createDataFrame(rows, "ipp string, code_postal string")
    for column in ("ligne_adresse", "ville", "pays"):
        df = df.withColumn(column, F.lit(None).cast("string"))
    assert {r.ipp: r.issue for r in postcode_anomalies(df).collect()} == {"1": "malformed", "3": "missing"}
