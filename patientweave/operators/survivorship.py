"""Choosing one survivor per group, and nesting histories.

Top-1-per-group is a ``row_number() == 1`` window. Spark plans it with a
partial group limit on each map task before the shuffle (``WindowGroupLimit``),
so a key holding a third of all rows leaves each task as one row, and the final
window never sees more rows per group than there are map tasks. Every column
not in the ordering is appended as a last tie-breaker, so the survivor is the
same under any partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators.typed import ADDRESS_FIELDS, PERSON_COLUMNS


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (sort expressions such as
    ``F.col("d").desc_nulls_last()``), ties broken by the other columns ascending."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    window = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def person_order() -> list[Column]:
    """Survivor order among patient rows of one identifier: every person field
    ascending, nulls last, text by code point, lists element by element."""
    return [F.col(c).asc_nulls_last() for c in PERSON_COLUMNS]


def dedupe_by_key(typed_patients: DataFrame) -> DataFrame:
    """Exactly one cleaned patient row per identifier, with a fixed survivor."""
    return first_per_group(typed_patients.select("ipp", *PERSON_COLUMNS), ["ipp"], person_order())


def address_order() -> list[Column]:
    """Latest start first (nulls last), then end descending with nulls first,
    then line, postcode, town, country and type ascending, nulls last."""
    return [
        F.col("date_debut").desc_nulls_last(),
        F.col("date_fin").desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in ("ligne_adresse", "code_postal", "ville", "pays", "type_adresse")],
    ]


ADDRESS_KEEP = (
    "ligne_adresse",
    "code_postal",
    "ville",
    "pays",
    "type_adresse",
    "date_debut",
    "date_fin",
)


def dedupe_normalized_key(addresses: DataFrame) -> DataFrame:
    """One address per identifier and normalised street line; the latest entry wins
    and keeps its own spelling. Town, postcode, type and period are not compared."""
    keyed = addresses.select("ipp", C.address_match_key("ligne_adresse").alias("cle"), *ADDRESS_KEEP)
    return first_per_group(keyed, ["ipp", "cle"], address_order())


def nest_addresses(survivors: DataFrame) -> DataFrame:
    """One row per identifier with its addresses as a sorted array of structs
    (period, line, postcode, town, country, type; ascending, nulls first)."""
    element = F.struct(*[F.col(c) for c in ADDRESS_FIELDS])
    return survivors.groupBy("ipp").agg(F.sort_array(F.collect_list(element)).alias("adresses"))


def nest_history(typed_addresses: DataFrame) -> DataFrame:
    """Each identifier's distinct addresses in one ordered list, without any
    identifier mapping; rows without identifier are left out."""
    return nest_addresses(dedupe_normalized_key(typed_addresses.where(F.col("ipp").isNotNull())))


def answer_rank() -> Column:
    """True before false before unknown, for answers collected on the same day."""
    return F.when(F.col("opposition"), F.lit(0)).when(~F.col("opposition"), F.lit(1)).otherwise(F.lit(2))


def objection_order() -> list[Column]:
    """Latest collection date first (nulls last); on a tie true, then false, then null."""
    return [F.col("date_recueil").desc_nulls_last(), answer_rank().asc()]


def objection_order_key() -> list[Column]:
    """``objection_order`` as struct fields whose minimum is the latest answer,
    for aggregations (streaming state) that cannot use a window."""
    return C.sort_key_date_desc(F.col("date_recueil")) + [answer_rank()]


def latest_per_key(objections: DataFrame) -> DataFrame:
    """The most recent objection row per identifier, even when its answer is blank."""
    rows = objections.where(F.col("ipp").isNotNull()).select("ipp", "opposition", "date_recueil")
    return first_per_group(rows, ["ipp"], objection_order())
