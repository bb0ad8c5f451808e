"""The most credible value of each field where a patient's rows disagree.

A value is credible if reliable sources give it, and a source is reliable if it gives
credible values. Both are estimated in turn until they no longer move. Only the fields on
which sources disagree tell them apart, so only these are read in every turn.

All claims about a patient stay in one place, where they are compared. There are few sources,
so what is known of them goes to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators.identity import gather_rows
from patientweave.session import shared_dir
from patientweave.sources.sinks import write_bucketed

ITEM = ["ipp", "field"]
FIRST_RATE = 0.8  # how often a source is taken to be right before anything is known of it
STABLE = 0.001
MOST_TURNS = 20


def patient_claims(patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """What each raw patient row says about its reference identifier: ipp, field, value and source.

    Unknown values are left out, and so are rows whose identifier isn't in the crosswalk.

    The extract doesn't name the system that a row was typed in. Systems differ in how they
    write dates and sexes, so the shape of these two stands for the source.
    """
    shape = [F.regexp_replace(F.regexp_replace(F.coalesce(c, F.lit("")), r"\p{L}+", "a"), "[0-9]", "9") for c in ("date_naissance", "sexe")]
    sex = C.clean_gender("sexe")
    values = {
        "nom_naissance": C.clean_family_name("nom_naissance"),
        "nom_usuel": C.clean_family_name("nom_usuel"),
        "prenoms": F.array_join(C.clean_given_names("prenoms"), " "),
        "date_naissance": C.parse_date("date_naissance").cast("string"),
        "sexe": F.when(sex != "unknown", sex),
        "date_deces": C.parse_date("date_deces").cast("string"),
    }
    said = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in values.items()]))
    filed = gather_rows(patients.withColumn("ipp", C.clean_text("ipp")), crosswalk)
    rows = filed.select("ipp", F.concat_ws("|", *shape).alias("source"), said.alias("said"))
    return rows.select("ipp", "said.field", "said.value", "source").where("value <> ''")


def _credibility(claims: DataFrame, rates: DataFrame) -> DataFrame:
    """The weight of each value (weight), its sources (given_by) and the sum of the weights of its field's values (total)."""
    # where many wrong values are possible, even a poor source seldom hits on one that others give too
    vote = F.log(F.col("wrong") * F.col("rate") / (1 - F.col("rate")))
    values = claims.join(F.broadcast(rates), "source").groupBy(*ITEM, "value").agg(F.round(F.sum(vote), 9).alias("score"), F.collect_list("source").alias("given_by"))
    values = values.withColumn("weight", F.exp(F.greatest(F.least("score", F.lit(600.0)), F.lit(-600.0))))
    return values.withColumn("total", F.sum("weight").over(Window.partitionBy(*ITEM)))


def source_rates(claims: DataFrame) -> DataFrame:
    """How often each source is right (rate), from the fields on which sources disagree.

    ``claims`` also has wrong, the number of wrong values that its field may take.
    """
    item = Window.partitionBy(*ITEM)
    disputed = claims.withColumns({"least": F.min("value").over(item), "most": F.max("value").over(item)}).where("least <> most")
    disputed = disputed.select(claims.columns).checkpoint().repartition("ipp")
    rates = claims.select("source").distinct().withColumn("rate", F.lit(FIRST_RATE)).checkpoint()
    for _ in range(MOST_TURNS):
        credible = _credibility(disputed, rates).select(F.explode("given_by").alias("source"), (F.col("weight") / F.col("total")).alias("credible"))
        right = credible.groupBy("source").agg(F.sum("credible").alias("right"), F.count("*").alias("n"))
        # a source with few claims stays near the first rate
        rate = (F.coalesce("right", F.lit(0.0)) + 5 * FIRST_RATE) / (F.coalesce("n", F.lit(0)) + 5)
        rate = F.greatest(F.least(rate, F.lit(0.99)), F.lit(0.01))
        turned = rates.withColumnRenamed("rate", "before").join(right, "source", "left").select("source", "before", rate.alias("rate")).checkpoint()
        moved = turned.agg(F.max(F.abs(F.col("rate") - F.col("before")))).first()[0]
        rates = turned.drop("before")
        if moved is None or moved < STABLE:
            break
    return rates


def best_values(claims: DataFrame) -> DataFrame:
    """One row per ipp and field: the most credible value, its credibility, its sources and the number of values.

    ``claims`` has ipp, field, value and source. A source that repeats a value counts once,
    claims without identifier or value take no part, those without a source share one, and
    equally credible values go by code point. Other columns are ignored.
    """
    known = claims.where("ipp is not null and field is not null and value is not null")
    known = known.select(*ITEM, "value", F.coalesce("source", F.lit("")).alias("source")).distinct()
    known = write_bucketed(known, f"{shared_dir(claims.sparkSession)}/patientweave/claims_by_patient", "ipp")
    wrong = known.select("field", "value").distinct().groupBy("field").agg(F.greatest(F.count("*") - 1, F.lit(1)).alias("wrong")).checkpoint()
    known = known.join(F.broadcast(wrong), "field")
    order = F.struct(-F.col("score"), F.col("value"), F.col("weight"), F.size("given_by").cast("bigint").alias("sources"))
    values = _credibility(known, source_rates(known))
    best = values.groupBy(*ITEM).agg(F.min(order).alias("best"), F.max("total").alias("total"), F.count("*").alias("n_values"))
    return best.select(*ITEM, "best.value", (F.col("best.weight") / F.col("total")).alias("credibility"), "best.sources", "n_values")
