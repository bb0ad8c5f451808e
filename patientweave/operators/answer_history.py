"""Which answer on research use was in force on a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientweave.operators.survivorship import answer_rank, first_per_group


def answers_in_force(uses: DataFrame, answers: DataFrame, key: str = "ipp", day: str = "date") -> DataFrame:
    """Add to every row the patient's answer in force on its day: opposition and date_recueil.

    ``answers`` has ipp, opposition and date_recueil. In force is the latest answer collected up
    to that day; of several on one day a yes comes before a no and a no before a blank. Undated
    answers are never in force, and both columns are null where there was no answer yet, or
    without patient or day. A blank answer hides an earlier explicit one.

    The days asked about and the days with answers are merged per patient, and each takes over
    the last answer before it. Only distinct days are merged, so a patient who stands on a large
    part of all rows has no more of them than any other; the rows themselves stay spread out.
    """
    days = uses.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(F.col(key).alias("_who"), F.col(day).alias("_day")).distinct()
    dated = answers.where(F.col("ipp").isNotNull() & F.col("date_recueil").isNotNull()).select("ipp", "date_recueil", "opposition")
    given = first_per_group(dated, ["ipp", "date_recueil"], [answer_rank()])
    given = given.select(F.col("ipp").alias("_who"), F.col("date_recueil").alias("_day"), F.struct("opposition", "date_recueil").alias("_answer"))
    # answers come before questions of the same day
    so_far = Window.partitionBy("_who").orderBy("_day", F.col("_answer").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = given.unionByName(days, allowMissingColumns=True).withColumn("_last", F.last("_answer", ignorenulls=True).over(so_far))
    found = merged.where("_answer is null").select("_who", "_day", "_last.*")
    return uses.join(found, (uses[key] == found["_who"]) & (uses[day] == found["_day"]), "left").drop("_who", "_day")


def verdict(opposition: Column) -> Column:
    """Whether a use of data was allowed by the answer then in force; no answer is never consent."""
    return F.when(opposition, "breach").when(~opposition, "allowed").otherwise("unknown")


def research_use_audit(uses: DataFrame, answers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Check every use of patient data (ipp, date_usage) against the answer in force on its day.

    Uses and answers are moved to the patient's reference identifier first. Uses without one
    are kept, with an unknown verdict.
    """
    mapping = crosswalk.select("ipp", "ipp_ref")
    placed = uses.select("ipp", "date_usage").join(mapping, "ipp", "left")
    moved = answers.join(mapping, "ipp").select(F.col("ipp_ref").alias("ipp"), "opposition", "date_recueil")
    judged = answers_in_force(placed, moved, "ipp_ref", "date_usage")
    return judged.select("ipp", "ipp_ref", "date_usage", "opposition", "date_recueil", verdict(F.col("opposition")).alias("verdict"))
