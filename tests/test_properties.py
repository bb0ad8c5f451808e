"""Laws of the cleaning rules, checked on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patientweave.functions import clean as C

SPELLINGS = ("%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "%Y/%m/%d")


def evaluate(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    return [r["out"] for r in df.select("i", rule(F.col("c")).alias("out")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=40))
def test_a_parsed_date_keeps_its_day_whatever_the_spelling(spark, days):
    values = [d.strftime(fmt) for d in days for fmt in SPELLINGS]
    parsed = evaluate(spark, C.parse_date, values)
    assert parsed == [d for d in days for _ in SPELLINGS]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=8), min_size=1, max_size=60))
def test_unreadable_answers_are_never_false(spark, answers):
    out = evaluate(spark, C.clean_tristate, answers)
    for raw, value in zip(answers, out):
        folded = raw.strip(" ").lower().translate(str.maketrans("éèêë", "eeee"))
        if value is False:
            assert folded in C.OBJECTION_FALSE
        if folded not in C.OBJECTION_FALSE and folded not in C.OBJECTION_TRUE:
            assert value is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(["M", "f", "Homme", "femme", "1", "2", "male", "FEMALE", "x", "", "9"]), min_size=1, max_size=30),
       st.integers(min_value=0, max_value=3))
def test_case_and_surrounding_spaces_do_not_matter_for_sex(spark, codes, pad):
    padded = [" " * pad + c.swapcase() + " " * pad for c in codes]
    assert evaluate(spark, C.clean_gender, codes) == evaluate(spark, C.clean_gender, padded)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="abcdeéèABC- ", max_size=10), max_size=4), min_size=1, max_size=20))
def test_given_names_keep_their_count_and_order(spark, lists):
    import json

    values = [json.dumps(names, ensure_ascii=False) for names in lists]
    out = evaluate(spark, C.clean_given_names, values)
    for names, cleaned in zip(lists, out):
        assert len(cleaned) == len(names)
        assert [c.lower() for c in cleaned] == [n.strip(" ").lower() for n in names]
