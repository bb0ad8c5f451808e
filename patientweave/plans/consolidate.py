"""Consolidation: one row per active patient with merged identifiers, address
history and latest research objection.

Identities are resolved before anything is joined: child rows move onto their
reference identifier first, then each child table is reduced to one row per
identifier, and only then are the pieces attached to the patients. Every join
after the reductions is one-to-one on ``ipp``, so the three left joins share
one hash partitioning and the patient side is shuffled once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators import identity as I
from patientweave.operators import survivorship as S
from patientweave.operators import typed as T
from patientweave.session import ensure_checkpoint_dir
from patientweave.sources.extracts import Sources

# From this share of all addresses on, an identifier is deduplicated before its rows are brought together.
FREQUENT_SHARE = 0.001


class Prepared(NamedTuple):
    """Typed extracts and the identity tables every plan starts from."""

    patients: DataFrame
    addresses: DataFrame
    objections: DataFrame
    registry: DataFrame
    crosswalk: DataFrame


def prepare(sources: Sources, materialize: bool = False) -> Prepared:
    """Type the extracts and build the latest-row registry and its crosswalk.

    With ``materialize``, the registry (one row per identifier) is computed once
    and checkpointed to the shared checkpoint folder before anything reads it.
    Plans that read it in several branches then scan that small table instead
    of re-reading and re-shuffling the identifier extract in each branch; each
    branch prunes it differently, so Spark would not reuse one exchange for all.
    """
    registry = I.registry_latest_row(sources.identifiants)
    if materialize:
        ensure_checkpoint_dir(sources.identifiants.sparkSession)
        registry = registry.checkpoint(eager=True)
    return Prepared(
        patients=T.typed_patients(sources.patients),
        addresses=T.typed_addresses(sources.adresses),
        objections=T.typed_objections(sources.opposition),
        registry=registry,
        crosswalk=I.crosswalk_from_registry(registry),
    )


def consolidate_address_rows(addresses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Remap address rows one hop, then keep one per identifier and street line."""
    return S.dedupe_normalized_key(I.remap_keys(addresses, crosswalk))


def collapse_frequent(addresses: DataFrame) -> DataFrame:
    """The addresses, with one per street line for identifiers that hold a large share of them.

    Such an identifier is a placeholder whose lines repeat. Without the repeats, all addresses of an
    identifier fit in one task. Deduplicating again later gives the same survivors.
    """
    frequent = [ipp for ipp in addresses.stat.freqItems(["ipp"], FREQUENT_SHARE).first()[0] if ipp is not None]
    often = F.coalesce(F.col("ipp").isin(frequent), F.lit(False))
    return addresses.where(~often).unionByName(S.dedupe_normalized_key(addresses.where(often)).select(addresses.columns))


def consolidate_addresses(addresses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each reference identifier's address history, deduplicated and sorted.

    The rows are gathered once under their reference identifier; choosing, nesting and the joins
    that follow all find them there.
    """
    gathered = I.gather_rows(collapse_frequent(addresses), crosswalk)
    return S.nest_addresses(S.dedupe_normalized_key(gathered))


def consolidate_objections(objections: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each reference identifier's most recent objection; old and active
    identifiers compete on date alone.

    Only the latest answer under each identifier can be the latest of its reference, so no
    other is moved, and only those of merged identifiers move twice.
    """
    return S.latest_per_key(I.gather_rows(S.latest_per_key(objections), crosswalk))


def published_identifiers(p: Prepared) -> DataFrame:
    """Active identifiers that have at least one patient row: one per published
    resource."""
    with_rows = p.patients.where(F.col("ipp").isNotNull()).select("ipp").distinct()
    return with_rows.join(I.active_identifiers(p.crosswalk), "ipp", "left_semi")


def active_persons(p: Prepared) -> DataFrame:
    """The surviving person fields of each published identifier."""
    return S.dedupe_by_key(p.patients).join(I.active_identifiers(p.crosswalk), "ipp", "left_semi")


def consolidate_patients(
    p: Prepared,
    with_old: bool = True,
    with_addresses: bool = True,
    with_objection: bool = True,
) -> DataFrame:
    """One consolidated row per active patient.

    Parts that a caller does not need can be left out, so lighter reports do not
    pay for joins they would discard.
    """
    if with_old:
        df = S.dedupe_by_key(p.patients).join(I.active_with_old_identifiers(p.crosswalk), "ipp")
    else:
        df = active_persons(p)
    if with_addresses:
        df = df.join(consolidate_addresses(p.addresses, p.crosswalk), "ipp", "left")
    if with_objection:
        df = df.join(consolidate_objections(p.objections, p.crosswalk), "ipp", "left")
    return df


CONSOLIDATED_COLUMNS = (
    "ipp",
    "nom_naissance",
    "nom_usuel",
    "prenoms",
    "date_naissance",
    "sexe",
    "date_deces",
    "date_fin_validite",
    "ipp_anciens",
    "adresses",
    "opposition",
    "date_recueil",
)


def consolidated(p: Prepared) -> DataFrame:
    """The full consolidated table in its published column order."""
    return consolidate_patients(p).select(*CONSOLIDATED_COLUMNS)


def research_objection_latest(p: Prepared) -> DataFrame:
    """For each active patient, the latest objection across all its identifiers;
    null when unknown, which never means consent."""
    latest = consolidate_objections(p.objections, p.crosswalk)
    return published_identifiers(p).join(latest, "ipp", "left").select(
        "ipp", "opposition", "date_recueil"
    )


def research_usable_patients(p: Prepared) -> DataFrame:
    """Active patients whose latest answer is an explicit no-objection."""
    latest = consolidate_objections(p.objections, p.crosswalk).where(
        F.col("opposition") == F.lit(False)
    )
    return latest.join(published_identifiers(p), "ipp", "left_semi").select("ipp", "date_recueil")


def counted_records(p: Prepared) -> DataFrame:
    """Each active patient with the number of its old identifiers and addresses and
    its latest objection. Child rows are counted, never gathered."""
    old = p.crosswalk.where(F.col("statut") == C.DEPRECATED).groupBy(F.col("ipp_ref").alias("ipp")).agg(F.count("*").alias("n_old"))
    addresses = consolidate_address_rows(p.addresses, p.crosswalk).groupBy("ipp").agg(F.count("*").alias("n_addresses"))
    df = active_persons(p).join(old, "ipp", "left").join(addresses, "ipp", "left")
    df = df.join(consolidate_objections(p.objections, p.crosswalk), "ipp", "left")
    return df.withColumns({c: F.coalesce(c, F.lit(0)).cast("int") for c in ("n_old", "n_addresses")})


def enrich_records(p: Prepared) -> DataFrame:
    """What each active patient carries: number of old identifiers and addresses,
    and its latest objection."""
    return counted_records(p).select("ipp", "n_old", "n_addresses", "opposition", "date_recueil")


def output_totals(p: Prepared, as_of) -> DataFrame:
    """One row summarising the resources published from these extracts."""
    counted = {
        "male": F.col("sexe") == "male",
        "female": F.col("sexe") == "female",
        "unknown_gender": F.col("sexe") == "unknown",
        "active": F.col("date_fin_validite").isNull() | (F.col("date_fin_validite") > F.lit(as_of)),
        "usual_names": F.col("nom_usuel").isNotNull(),
        "deaths": F.col("date_deces").isNotNull(),
        "objection_true": F.col("opposition"),
        "objection_false": ~F.col("opposition"),
        "objection_absent": F.col("opposition").isNull(),
    }
    totals = {name: F.count_if(condition) for name, condition in counted.items()}
    totals["patients"] = F.count("*")
    totals["identifiers"] = F.coalesce(F.sum(F.col("n_old") + 1), F.lit(0)).cast("bigint")
    totals["addresses"] = F.coalesce(F.sum("n_addresses"), F.lit(0)).cast("bigint")
    order = ["patients", "male", "female", "unknown_gender", "active", "identifiers", "addresses", "usual_names", "deaths"]
    order += ["objection_true", "objection_false", "objection_absent"]
    return counted_records(p).agg(*[totals[name].alias(name) for name in order])


def validity_flag(p: Prepared, as_of) -> DataFrame:
    """Whether each active patient's record is still valid on ``as_of``: the
    validity end is missing or strictly after it; death plays no part."""
    end = F.col("date_fin_validite")
    return active_persons(p).select(
        "ipp", end.alias("date_fin_validite"), (end.isNull() | (end > F.lit(as_of))).alias("active")
    )
