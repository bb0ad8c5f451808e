"""Ready-to-run jobs over a folder holding the four extracts.

Each job takes a session and the folder holding ``patients``,
``identifiants_ipp``, ``adresses`` and ``opposition_recherche`` (Parquet, every
column text) and returns a DataFrame. Jobs that write (sinks, the batch job,
some reports, streams) have one folder per input under the cluster's shared
checkpoint folder and return what they read back. A rerun replaces what the last
one wrote; a stream goes on from where it stopped.

Reports that depend on a date use ``REPORT_DATE`` so reruns are comparable;
the batch job's command line defaults to today.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientweave.operators import anonymity as AN
from patientweave.operators import best_values as BV
from patientweave.operators import close_names as CL
from patientweave.operators import consent as CN
from patientweave.operators import fhir as FH
from patientweave.operators import identity as I
from patientweave.operators import merge_chains as M
from patientweave.operators import places as PL
from patientweave.operators import profiling as PR
from patientweave.operators import rejects as R
from patientweave.operators import residence as RS
from patientweave.operators import search_index as SI
from patientweave.operators import survivorship as S
from patientweave.operators import typed as T
from patientweave.plans import batch_job as B
from patientweave.plans import consolidate as CO
from patientweave.plans import publication as PB
from patientweave.plans import versions as V
from patientweave.session import fixed_dir
from patientweave.sources import extracts as X
from patientweave.sources import sinks
from patientweave.streaming import objections as ST

# Fixed validity date of the reproducible reports.
REPORT_DATE = dt.date(2025, 1, 1)
# How long an objection waits for the registration of its identifier.
REGISTRATION_WAIT = "7 days"
# The fewest patients that a published group may have.
SMALLEST_GROUP = 10


def _sources(spark: SparkSession, folder: str) -> X.Sources:
    return X.load_sources(spark, folder)


def _prepared(spark: SparkSession, folder: str, shared: bool = False) -> CO.Prepared:
    """Typed extracts and identity tables; ``shared`` materialises the registry
    for plans that read it in several branches."""
    return CO.prepare(_sources(spark, folder), materialize=shared)


def _written(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Write a report to its folder for this input, replacing an earlier run's, and read it back."""
    path = fixed_dir(spark, name, folder)
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


ADDRESS_ARRAY = (
    "array<struct<date_debut:date,date_fin:date,ligne_adresse:string,code_postal:string,"
    "ville:string,pays:string,type_adresse:string>>"
)


def _resources(spark: SparkSession, folder: str, **parts) -> DataFrame:
    p = _prepared(spark, folder, shared=True)
    base = CO.consolidate_patients(p, **parts)
    for column, kind in (
        ("ipp_anciens", "array<string>"),
        ("adresses", ADDRESS_ARRAY),
        ("opposition", "boolean"),
    ):
        if column not in base.columns:
            base = base.withColumn(column, F.lit(None).cast(kind))
    return FH.fhir_patient(base, REPORT_DATE)


# Sources and sinks -----------------------------------------------------------


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four extracts with required-column checks; rows and required
    columns found per source."""
    return X.source_summary(_sources(spark, folder))


def drop_ghost_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The patients extract without the unnamed columns of a trailing comma."""
    return X.drop_ghost_columns(X.read_table(spark, folder, X.TABLES["patients"]))


def sink_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Write the resources as NDJSON and return the lines read back."""
    path = fixed_dir(spark, "sink_ndjson", folder)
    sinks.write_ndjson(FH.fhir_json(_resources(spark, folder)), path)
    return sinks.read_ndjson(spark, path)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the resource table as Parquet and return it read back."""
    path = fixed_dir(spark, "sink_parquet", folder)
    sinks.write_resource_parquet(_resources(spark, folder), path)
    return spark.read.parquet(path)


def sink_rejects_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reject ledger as CSV with a header and return it read back."""
    src = _sources(spark, folder)
    ledger = R.reject_ledger(I.registry_latest_row(src.identifiants), src.opposition)
    path = fixed_dir(spark, "sink_rejects_csv", folder)
    sinks.write_rejects_csv(ledger, path)
    return sinks.read_rejects_csv(spark, path)


# Normalisation ---------------------------------------------------------------


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Patient dates parsed from the four accepted spellings."""
    return T.normalized_dates(_sources(spark, folder).patients)


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Patient sex mapped onto male, female or unknown."""
    return T.normalized_gender(_sources(spark, folder).patients)


def normalize_tristate(spark: SparkSession, folder: str) -> DataFrame:
    """Objection answers as true, false or unknown."""
    return T.normalized_objection(_sources(spark, folder).opposition)


def normalize_family_names(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and usual names in trimmed upper case."""
    return T.normalized_family_names(_sources(spark, folder).patients)


def normalize_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Given-name lists parsed and cleaned in order."""
    return T.normalized_given_names(_sources(spark, folder).patients)


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier statuses without case or accent differences."""
    return T.normalized_status(_sources(spark, folder).identifiants)


def typed_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient row typed and cleaned."""
    return T.typed_patients(_sources(spark, folder).patients)


def typed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every address row typed and cleaned."""
    return T.typed_addresses(_sources(spark, folder).adresses)


def typed_objections(spark: SparkSession, folder: str) -> DataFrame:
    """Every objection row typed and cleaned."""
    return T.typed_objections(_sources(spark, folder).opposition)


# Identity --------------------------------------------------------------------


def registry_latest_row(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned registry row per identifier, the latest change winning."""
    return I.registry_latest_row(_sources(spark, folder).identifiants)


def identity_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable identifier mapped one hop to its reference identifier."""
    return I.identity_crosswalk(_sources(spark, folder).identifiants)


def remap_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows moved onto their reference identifier."""
    p = _prepared(spark, folder)
    return I.remap_keys(p.addresses, p.crosswalk)


def keep_active_records(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows filed under an active identifier."""
    p = _prepared(spark, folder)
    return I.keep_active_records(p.patients, p.crosswalk)


def collect_old_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Deprecated identifiers merged into each reference identifier."""
    return I.collect_old_identifiers(_prepared(spark, folder).crosswalk)


def merge_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Merge chains followed to an active identifier, with the failure reason."""
    return M.merge_chain_resolution(_prepared(spark, folder).registry)


def merge_chain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers per merge-chain outcome and length."""
    return M.merge_chain_profile(M.merge_chain_resolution(_prepared(spark, folder).registry))


def identifier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Any current or old identifier resolved to the resource that carries it."""
    return FH.identifier_lookup(_resources(spark, folder, with_addresses=False, with_objection=False))


# Survivorship ----------------------------------------------------------------


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned patient row per identifier."""
    return S.dedupe_by_key(_prepared(spark, folder).patients)


def dedupe_normalized_key(spark: SparkSession, folder: str) -> DataFrame:
    """One remapped address per patient and normalised street line."""
    p = _prepared(spark, folder)
    return CO.consolidate_address_rows(p.addresses, p.crosswalk)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest objection row per identifier, without mapping."""
    return S.latest_per_key(_prepared(spark, folder).objections)


def nest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each identifier's distinct addresses in order, without mapping."""
    return S.nest_history(_prepared(spark, folder).addresses)


# Consolidation ---------------------------------------------------------------


def consolidate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each reference identifier's deduplicated, sorted address history."""
    p = _prepared(spark, folder)
    return CO.consolidate_addresses(p.addresses, p.crosswalk)


def consolidate_objections(spark: SparkSession, folder: str) -> DataFrame:
    """Each reference identifier's latest objection."""
    p = _prepared(spark, folder)
    return CO.consolidate_objections(p.objections, p.crosswalk)


def consolidate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One consolidated row per active patient."""
    return CO.consolidated(_prepared(spark, folder, shared=True))


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    """What each active patient carries."""
    return CO.enrich_records(_prepared(spark, folder, shared=True))


def research_objection_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each active patient's latest research objection across its identifiers."""
    return CO.research_objection_latest(_prepared(spark, folder, shared=True))


def research_usable_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Active patients whose latest answer is an explicit no-objection."""
    return CO.research_usable_patients(_prepared(spark, folder, shared=True))


def validity_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each active patient's record is valid on the report date."""
    return CO.validity_flag(_prepared(spark, folder), REPORT_DATE)


# FHIR ------------------------------------------------------------------------


def fhir_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Each active patient's Patient resource as a struct, ``ipp`` beside it."""
    return _resources(spark, folder)


def fhir_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each Patient resource as compact JSON."""
    return FH.fhir_json(_resources(spark, folder))


def fhir_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier entries of each resource."""
    return FH.identifier_entries(_resources(spark, folder, with_addresses=False, with_objection=False))


def fhir_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name entries of each resource."""
    return FH.name_entries(
        _resources(spark, folder, with_old=False, with_addresses=False, with_objection=False)
    )


def fhir_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address entries of each resource in history order."""
    return FH.address_entries(_resources(spark, folder, with_old=False, with_objection=False))


def fhir_objection_extension(spark: SparkSession, folder: str) -> DataFrame:
    """The research-objection extension of each resource that has one."""
    return FH.extension_entries(_resources(spark, folder, with_old=False, with_addresses=False))


def fhir_structure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Empty or suspicious elements of each resource."""
    return FH.structure_defects(_resources(spark, folder, with_old=False, with_objection=False))


def output_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over the published resources."""
    return CO.output_totals(_prepared(spark, folder, shared=True), REPORT_DATE)


# Rejects ---------------------------------------------------------------------


def orphan_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Deprecated identifiers without a target."""
    return R.orphan_identifiers(_prepared(spark, folder).registry)


def orphan_children(spark: SparkSession, folder: str) -> DataFrame:
    """Objection rows on identifiers unknown to the registry."""
    src = _sources(spark, folder)
    return R.orphan_children(src.opposition, R.registered_identifiers(src.identifiants))


def reject_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The traced rejects with their reason."""
    src = _sources(spark, folder)
    ledger = R.reject_ledger(I.registry_latest_row(src.identifiants), src.opposition)
    return _written(spark, folder, "reject_ledger", ledger)


def _audit(p: CO.Prepared) -> DataFrame:
    return R.reject_audit(p.registry, p.patients, p.addresses, p.objections, CO.published_identifiers(p))


def reject_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped input row with its reason, silent drops included."""
    return _written(spark, folder, "reject_audit", _audit(_prepared(spark, folder, shared=True)))


def reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each drop reason's rate against its source table's size."""
    src = _sources(spark, folder)
    sizes = X.source_summary(src).select(
        F.col("source").alias("name"), F.col("rows").alias("source_rows")
    )
    names = F.create_map(*[F.lit(x) for pair in X.TABLES.items() for x in pair])
    sizes = sizes.select(names[F.col("name")].alias("source"), "source_rows")
    return R.reject_rates(_audit(CO.prepare(src, materialize=True)), sizes)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients and rejects of a run."""
    src = _sources(spark, folder)
    p = CO.prepare(src, materialize=True)
    patients = CO.published_identifiers(p).select(F.lit(1).alias("patient"), F.lit(0).alias("reject"))
    rejects = R.reject_ledger(p.registry, src.opposition).select(F.lit(0).alias("patient"), F.lit(1).alias("reject"))
    return patients.unionByName(rejects).agg(
        F.coalesce(F.sum("patient"), F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce(F.sum("reject"), F.lit(0)).cast("bigint").alias("rejects"),
    )


# Profiling and conflicts -----------------------------------------------------


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing and distinct values of every extract column."""
    return PR.source_quality_profile(X.load_sources(spark, folder, drop_ghosts=False))


def source_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct values of every extract column."""
    return PR.source_distinct_approx(X.load_sources(spark, folder, drop_ghosts=False))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How every date column is written."""
    return PR.date_format_profile(_sources(spark, folder))


def value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Present but unreadable raw values, per source column."""
    return _written(spark, folder, "value_quarantine", PR.value_quarantine(_sources(spark, folder)))


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers registered more than once, and whether their rows disagree."""
    return PR.registry_conflicts(_sources(spark, folder).identifiants)


def patient_row_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers whose cleaned patient rows still disagree."""
    return PR.patient_row_conflicts(_prepared(spark, folder).patients)


def best_patient_values(spark: SparkSession, folder: str) -> DataFrame:
    """The most credible value of every field of a patient, over the rows of all its identifiers."""
    crosswalk = _prepared(spark, folder, shared=True).crosswalk
    return BV.best_values(BV.patient_claims(_sources(spark, folder).patients, crosswalk))


def postcode_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic addresses with a missing or malformed postcode."""
    return PR.postcode_anomalies(_prepared(spark, folder).addresses)


def address_collapse_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Address groups collapsed by deduplication though they hold several places."""
    p = _prepared(spark, folder)
    return PR.address_collapse_conflicts(I.remap_keys(p.addresses, p.crosswalk))


def objection_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose latest objection rests on a date tie or hides an answer."""
    p = _prepared(spark, folder)
    return PR.objection_conflicts(I.remap_keys(p.objections, p.crosswalk))


def deprecated_pair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Merged identifiers' records compared field by field with their reference."""
    p = _prepared(spark, folder)
    return PR.deprecated_pair_comparison(p.crosswalk, S.dedupe_by_key(p.patients))


def duplicate_patient_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Active patients who look like the same person under different identifiers."""
    return PR.duplicate_patient_groups(CO.active_persons(_prepared(spark, folder)))


def distinct_patients_per_city_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active patients with an address in each town."""
    p = _prepared(spark, folder, shared=True)
    survivors = CO.consolidate_address_rows(p.addresses, p.crosswalk).join(
        CO.published_identifiers(p), "ipp", "left_semi"
    )
    return PR.distinct_patients_per_town(survivors)


def recovered_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows one-hop remapping loses that full chain resolution would place
    on a published patient."""
    p = _prepared(spark, folder, shared=True)
    published = CO.published_identifiers(p)
    chains = M.merge_chain_resolution(p.registry, cycles=False).where(F.col("outcome") == "resolved")
    roots = chains.join(
        published.select(F.col("ipp").alias("root")), "root", "left_semi"
    ).select("ipp", "root")
    lost = (
        p.crosswalk.select("ipp", "ipp_ref")
        .join(published.select(F.col("ipp").alias("ipp_ref")), "ipp_ref", "left_anti")
        .join(roots, "ipp", "inner")
    )
    rows = p.addresses.select(F.lit("adresses").alias("source"), "ipp").unionByName(
        p.objections.select(F.lit("opposition_recherche").alias("source"), "ipp")
    )
    return rows.join(lost, "ipp", "inner").select(
        "source", "ipp", F.col("ipp_ref").alias("ref_one_hop"), "root"
    )


def lost_record_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Published patients who may be those of records that lead to no active identifier."""
    p = _prepared(spark, folder, shared=True)
    return PB.lost_record_matches(p, M.merge_chain_resolution(p.registry))


def close_family_names(spark: SparkSession, folder: str) -> DataFrame:
    """Family names one or two letters apart, with how many patients bear each."""
    return CL.close_names(CL.family_names(CO.active_persons(_prepared(spark, folder))))


def residence_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Where each published patient lived on any day, gaps and overlaps included."""
    p = _prepared(spark, folder, shared=True)
    return RS.residence_timeline(CO.consolidate_patients(p, with_old=False, with_objection=False))


def address_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each place with its usual spelling, whichever ways it was typed."""
    p = _prepared(spark, folder)
    return PL.address_directory(I.remap_keys(p.addresses, p.crosswalk))


def postcode_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed postcodes for domestic addresses where they are missing or damaged."""
    return PL.postcode_repairs(_prepared(spark, folder).addresses)


# Further publications --------------------------------------------------------


def fhir_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource without its empty elements, and how many there were."""
    return FH.fhir_cleanup(_resources(spark, folder))


def consent_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Write the known answers on research use as Consent resources, one per line, and return them."""
    table = _written(spark, folder, "consents", CN.consent_resources(research_objection_latest(spark, folder)))
    sinks.write_ndjson(table.select(F.col("consent_json").alias("fhir_json")), fixed_dir(spark, "consents_ndjson", folder))
    return table


def patient_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index of published patients by name, birth date, gender and place, and return it."""
    p = _prepared(spark, folder, shared=True)
    addresses = CO.consolidate_address_rows(p.addresses, p.crosswalk).join(CO.published_identifiers(p), "ipp", "left_semi")
    return _written(spark, folder, "patient_search_index", SI.patient_search_index(CO.active_persons(p), addresses))


def anonymous_research_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write who may be studied as groups by birth date, sex and postcode, of ten patients at least, and return them."""
    p = _prepared(spark, folder, shared=True)
    patients = CO.consolidate_patients(p, with_old=False).where(~F.col("opposition"))
    postcode = F.get("adresses", F.size("adresses") - 1)["code_postal"].alias("code_postal")
    groups = AN.anonymous_groups(patients.select("date_naissance", "sexe", postcode), ("date_naissance", "sexe", "code_postal"), SMALLEST_GROUP)
    return _written(spark, folder, "anonymous_research_extract", groups)


def chain_resolved_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Write resources gathered through whole merge chains, and a report of the chains that lead nowhere."""
    p = _prepared(spark, folder, shared=True)
    chains = M.merge_chain_resolution(p.registry)
    _written(spark, folder, "broken_merge_chains", PB.broken_chains(chains))
    resources = FH.fhir_patient(CO.consolidated(PB.through_chains(p, chains)), REPORT_DATE)
    return _written(spark, folder, "chain_resolved_publication", FH.fhir_json(resources))


def incremental_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the publication of what was known on ``REPORT_DATE`` up to date, and list the changes.

    Only patients with a changed registration or answer are built again. The updated publication
    is a new version, so readers have the earlier one until all of it is written. The earlier one
    is kept in buckets of the identifier, so that only what changed moves to it.
    """

    def publication(p: CO.Prepared) -> DataFrame:
        return FH.fhir_json(FH.fhir_patient(CO.consolidated(p), REPORT_DATE))

    root, sources = fixed_dir(spark, "publication_versions", folder), _sources(spark, folder)

    def publish(write: Callable[[str], DataFrame | None]) -> DataFrame | None:
        version = V.new_version(spark, root)
        written = write(f"{version}/resources")
        V.complete(spark, root, version)
        return written

    old, new = (CO.prepare(s, materialize=True) for s in (PB.known_by(sources, REPORT_DATE), sources))
    before = publish(lambda path: sinks.write_bucketed(publication(old), root, "ipp", path))
    touched = _written(spark, folder, "touched_patients", PB.touched_patients(sources, REPORT_DATE, old.crosswalk, new.crosswalk))
    rebuilt = publication(PB.only_patients(new, touched))
    changes = _written(spark, folder, "publication_changes", PB.publication_changes(before.join(touched, "ipp", "left_semi"), rebuilt))
    publish(PB.apply_changes(before, changes).write.parquet)
    return changes


# Batch job and streams -------------------------------------------------------


def patient_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job, replacing an earlier run on this input; counts written."""
    return B.patient_index_build(spark, _sources(spark, folder), fixed_dir(spark, "patient_index", folder), REPORT_DATE)


def publish_rerunnable(spark: SparkSession, folder: str) -> DataFrame:
    """Publish into the fixed folders of this input, replacing any earlier or
    stopped run there, and report what they hold."""
    out = fixed_dir(spark, "publish", folder)
    return B.publish_rerunnable(spark, _sources(spark, folder), out, REPORT_DATE)


def objection_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest objection per patient maintained by a stream over the extract.

    A later call goes on from the saved progress."""
    out = fixed_dir(spark, "objection_latest_as_filed", folder)
    stream = ST.table_stream(spark, folder, "opposition")
    ST.start_latest_objections(stream, f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return ST.read_latest_objections(spark, f"{out}/changes", I.identity_crosswalk(_sources(spark, folder).identifiants))


def objection_waiting_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Objections placed on their patients though they may arrive before their identifier's registration.

    Returns what has become of each when all waiting is over. A later call goes on from the saved progress."""
    out = fixed_dir(spark, "objection_arrivals", folder)
    for source in ("opposition", "identifiants"):
        ST.start_arrivals(ST.table_stream(spark, folder, source), f"{out}/{source}", f"{out}/checkpoints/{source}").awaitTermination()
    objections, registry = (ST.read_arrivals(spark, f"{out}/{source}", source) for source in ("opposition", "identifiants"))
    return ST.placed_objections(objections, registry, REGISTRATION_WAIT, F.current_timestamp() + F.expr(f"interval {REGISTRATION_WAIT}"))


def orphan_objection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of objections on unknown identifiers appended by a stream.

    A later call goes on from the saved progress."""
    out = fixed_dir(spark, "orphan_objection_stream", folder)
    identifiers = R.registered_identifiers(_sources(spark, folder).identifiants)
    registered = sinks.write_bucketed(identifiers, fixed_dir(spark, "registered_by_identifier", folder), "ipp")
    stream = ST.table_stream(spark, folder, "opposition")
    ST.start_orphan_objections(stream, registered, f"{out}/rejects", f"{out}/checkpoint").awaitTermination()
    return ST.read_orphan_objections(spark, f"{out}/rejects")
