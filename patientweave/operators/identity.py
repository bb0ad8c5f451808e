"""Identity resolution: one registry row per identifier, the one-hop crosswalk,
moving child rows onto the surviving identifier, and merged-identifier lists.

The crosswalk has one row per identifier and grows with the registry, so joins
against it are never forced to broadcast; adaptive execution picks broadcast for
small registries and a sort-merge join, with skewed-partition splitting, for
large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators.survivorship import first_per_group
from patientweave.operators.typed import typed_registry


def registry_latest_row(identifiants: DataFrame) -> DataFrame:
    """One registry row per trimmed identifier: the latest change wins (null dates
    last), then the smaller status, then the smaller target, nulls last."""
    order = [
        F.col("date_modification").desc_nulls_last(),
        F.col("statut").asc_nulls_last(),
        F.col("ipp_principal").asc_nulls_last(),
    ]
    typed = typed_registry(identifiants).where(F.col("ipp").isNotNull())
    return first_per_group(typed, ["ipp"], order)


def crosswalk_from_registry(registry: DataFrame) -> DataFrame:
    """Usable identifiers mapped to their reference identifier, one hop.

    An active identifier maps to itself even if it names a target; a deprecated
    one with a target maps to that target, registered or not; all others are
    left out.
    """
    active = F.col("statut") == C.ACTIVE
    merged = (F.col("statut") == C.DEPRECATED) & F.col("ipp_principal").isNotNull()
    return registry.where(active | merged).select(
        "ipp",
        F.when(active, F.col("ipp")).otherwise(F.col("ipp_principal")).alias("ipp_ref"),
        "statut",
    )


def identity_crosswalk(identifiants: DataFrame) -> DataFrame:
    """The one-hop crosswalk built from the latest registry row per identifier."""
    return crosswalk_from_registry(registry_latest_row(identifiants))


def active_identifiers(crosswalk: DataFrame) -> DataFrame:
    """Identifiers whose status is active."""
    return crosswalk.where(F.col("statut") == C.ACTIVE).select("ipp")


def remap_keys(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace each row's identifier by its reference identifier, one hop.

    Rows whose identifier is null or not in the crosswalk are dropped; other
    columns and repeats are kept.
    """
    others = [c for c in rows.columns if c != "ipp"]
    mapping = crosswalk.select("ipp", "ipp_ref")
    return rows.join(mapping, "ipp", "inner").select(F.col("ipp_ref").alias("ipp"), *others)


def gather_rows(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The rows of ``remap_keys``, with all those of a reference identifier in one task.

    All rows move to their own identifier once, even if the crosswalk is small enough to be sent
    to them. Most identifiers are their own reference, so their rows stay there. Only rows of
    merged identifiers move again.
    """
    rows = rows.repartition("ipp")
    own = rows.join(crosswalk.where("ipp = ipp_ref").select("ipp"), "ipp")
    merged = remap_keys(rows, crosswalk.where("ipp <> ipp_ref")).repartition("ipp")
    return own.select(rows.columns).unionByName(merged)


def keep_active_records(typed_patients: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Patient rows filed under an active identifier; repeats kept, nothing merged."""
    return typed_patients.join(active_identifiers(crosswalk), "ipp", "left_semi")


def collect_old_identifiers(crosswalk: DataFrame) -> DataFrame:
    """Per reference identifier, the deprecated identifiers mapped to it, ascending."""
    return (
        crosswalk.where(F.col("statut") == C.DEPRECATED)
        .groupBy(F.col("ipp_ref").alias("ipp"))
        .agg(F.sort_array(F.collect_list("ipp")).alias("ipp_anciens"))
    )


def active_with_old_identifiers(crosswalk: DataFrame) -> DataFrame:
    """Every active identifier with those merged into it, from one aggregation.

    ``ipp_anciens`` is ascending, and null where nothing was merged.
    """
    old = F.sort_array(F.collect_list(F.when(F.col("statut") == C.DEPRECATED, F.col("ipp"))))
    groups = crosswalk.groupBy(F.col("ipp_ref").alias("ipp")).agg(
        F.bool_or(F.col("statut") == C.ACTIVE).alias("active"), old.alias("old")
    )
    return groups.where("active").select("ipp", F.when(F.size("old") > 0, F.col("old")).alias("ipp_anciens"))
