"""Names that are one or two letters apart.

Two names within two edits of each other have a common remainder: some text that is left of
either after taking out at most two letters. So every name is filed under all its
remainders, names that share one meet in an ordinary join, and only these are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientweave.operators.search_index import search_form


def family_names(persons: DataFrame) -> DataFrame:
    """Each distinct birth or usual name, without case and accents, with the number of patients who bear it."""
    names = F.explode(F.array_distinct(F.array(*[search_form(F.col(c)) for c in ("nom_naissance", "nom_usuel")])))
    return persons.select("ipp", names.alias("name")).where("name <> ''").distinct().groupBy("name").agg(F.count("*").alias("patients"))


def _without_one_letter(name: Column) -> Column:
    places = F.filter(F.sequence(F.lit(0), F.length(name)), lambda i: i > 0)  # none for an empty name
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def remainders(name: Column) -> Column:
    """What is left of a name without up to two of its letters, each text once."""
    shorter = _without_one_letter(name)
    return F.array_distinct(F.concat(F.array(name), shorter, F.flatten(F.transform(shorter, _without_one_letter))))


def close_names(names: DataFrame) -> DataFrame:
    """All pairs of different names at most two edits apart: nom_a, nom_b, distance, patients_a, patients_b.

    ``names`` has each name once, with its number of patients. An edit inserts, deletes or
    replaces one character, and nom_a comes before nom_b by code point. The names grow far
    slower than the patients, and each has at most n(n + 1)/2 + 1 remainders for its n letters.
    """
    filed = names.select("name", "patients", F.explode(remainders(F.col("name"))).alias("rest")).withColumn("rest", F.xxhash64("rest"))
    other = filed.toDF("nom_b", "patients_b", "rest")
    met = filed.toDF("nom_a", "patients_a", "rest").join(other, "rest").where("nom_a < nom_b")
    met = met.withColumn("distance", F.levenshtein("nom_a", "nom_b", 2)).where("distance > 0")  # -1 if farther apart
    return met.select("nom_a", "nom_b", "distance", "patients_a", "patients_b").distinct()
