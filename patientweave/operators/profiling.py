"""Input profiling and conflict reports over the extracts and the consolidation.

Counts of distinct things are written as two aggregations (group by the thing,
then by its owner), each with map-side partial aggregation, so a hot owner or a
hot value is reduced before it is shuffled. The approximate column profile
uses HyperLogLog sketches, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.operators.typed import PERSON_COLUMNS
from patientweave.session import ensure_checkpoint_dir
from patientweave.sources.extracts import Sources

# Table name of each extract, in profile order.
SOURCE_TABLES = (
    ("identifiants_ipp", "identifiants"),
    ("patients", "patients"),
    ("adresses", "adresses"),
    ("opposition_recherche", "opposition"),
)

# Date columns of each extract.
DATE_COLUMNS = (
    ("patients", "patients", "date_naissance"),
    ("patients", "patients", "date_deces"),
    ("patients", "patients", "date_fin_validite"),
    ("identifiants_ipp", "identifiants", "date_modification"),
    ("adresses", "adresses", "date_debut"),
    ("adresses", "adresses", "date_fin"),
    ("opposition_recherche", "opposition", "date_recueil"),
)

# Size of the distinct-count sketches: 2^14 HyperLogLog buckets, a relative
# standard error of about 0.8%, so a 5% error is a six-sigma event. Small
# cardinalities are counted exactly while the sketch is still a list.
SKETCH_LG_K = 14


def _long_values(sources: Sources, all_columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Every cell of the four extracts as (source, col, value)."""
    parts = []
    for table, attr in SOURCE_TABLES:
        df = getattr(sources, attr)
        cols = all_columns[table] if all_columns else df.columns
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
        )
        parts.append(df.select(F.lit(table).alias("source"), cells.alias("cell")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.select("source", "cell.col", "cell.value")


def source_quality_profile(sources: Sources) -> DataFrame:
    """Per column of every extract: rows, missing values (null or blank after
    trimming) and exact distinct trimmed values."""
    cells = _long_values(sources).select("source", "col", C.clean_text("value").alias("v"))
    per_value = cells.groupBy("source", "col", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("source", "col").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("missing"),
        F.count("v").cast("bigint").alias("distinct_values"),
    )


def source_distinct_approx(sources: Sources, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per column of every extract: a HyperLogLog estimate of distinct trimmed values.

    Each task builds one small sketch per column and only sketches are shuffled,
    so the cost does not grow with the number of distinct values.
    """
    cells = _long_values(sources).select("source", "col", C.clean_text("value").alias("v"))
    return cells.groupBy("source", "col").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("v", lg_k)).cast("double").alias("distinct_est")
    )


def date_format_profile(sources: Sources) -> DataFrame:
    """How every date value is written: the accepted spelling that reads it,
    'unreadable' or 'missing'."""
    parts = []
    for table, attr, col in DATE_COLUMNS:
        df = getattr(sources, attr)
        parts.append(
            df.select(F.lit(table).alias("source"), F.lit(col).alias("col"), C.date_spelling(col).alias("format"))
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("source", "col", "format").agg(F.count(F.lit(1)).alias("rows"))


def value_quarantine(sources: Sources) -> DataFrame:
    """Raw values that are present but unreadable, counted per source and column; spaces alone are present."""
    checks = [(table, attr, col, C.parse_date(col).isNull()) for table, attr, col in DATE_COLUMNS]
    checks += [
        ("patients", "patients", "prenoms", C.clean_given_names("prenoms").isNull()),
        ("patients", "patients", "sexe", C.clean_gender("sexe") == C.UNKNOWN_GENDER),
        ("opposition_recherche", "opposition", "opposition", C.clean_tristate("opposition").isNull()),
        (
            "identifiants_ipp",
            "identifiants",
            "statut",
            ~F.coalesce(C.clean_status("statut").isin(C.ACTIVE, C.DEPRECATED), F.lit(False)),
        ),
    ]
    by_source: dict[str, list] = {}
    for table, attr, col, unreadable in checks:
        by_source.setdefault((table, attr), []).append((col, unreadable))
    parts = []
    for (table, attr), cols in by_source.items():
        df = getattr(sources, attr)
        flagged = F.array(
            *[
                F.when((F.col(col) != "") & bad, F.struct(F.lit(col).alias("col"), F.col(col).alias("raw")))
                for col, bad in cols
            ]
        )
        parts.append(
            df.select(F.lit(table).alias("source"), F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("q"))
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("source", F.col("q.col").alias("col"), F.col("q.raw").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def registry_conflicts(identifiants: DataFrame) -> DataFrame:
    """Identifiers registered more than once, and how many cleaned versions their
    rows hold."""
    typed = identifiants.select(
        C.clean_text("ipp").alias("ipp"),
        C.clean_status("statut").alias("statut"),
        C.clean_text("ipp_principal").alias("ipp_principal"),
        C.parse_date("date_modification").alias("date_modification"),
    )
    versions = typed.groupBy("ipp", "statut", "ipp_principal", "date_modification").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("ipp")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
        .select("ipp", "rows", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def patient_row_conflicts(typed_patients: DataFrame) -> DataFrame:
    """Identifiers whose cleaned patient rows still disagree, with the number of
    rows and of distinct versions."""
    versions = typed_patients.groupBy("ipp", *PERSON_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("ipp")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def postcode_anomalies(typed_addresses: DataFrame, domestic: str = "France") -> DataFrame:
    """Domestic addresses whose postcode is missing or not five digits, unchanged."""
    domestic_row = F.col("pays").isNull() | (F.col("pays") == domestic)
    bad = F.col("code_postal").isNull() | ~F.col("code_postal").rlike(r"^[0-9]{5}\z")
    return typed_addresses.where(domestic_row & bad).select(
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        F.when(F.col("code_postal").isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("issue"),
    )


def address_collapse_conflicts(remapped_addresses: DataFrame) -> DataFrame:
    """Address groups that deduplication collapses although they hold more than
    one (postcode, town) pair."""
    keyed = remapped_addresses.withColumn("cle", C.address_match_key("ligne_adresse"))
    places = keyed.groupBy("ipp", "cle", "code_postal", "ville").agg(F.count(F.lit(1)).alias("n"))
    return (
        places.groupBy("ipp", "cle")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("places"))
        .where(F.col("places") > 1)
    )


def objection_conflicts(remapped_objections: DataFrame) -> DataFrame:
    """Patients whose latest objection is decided by a date tie, or whose winning
    blank answer hides an older explicit one."""
    rank = (
        F.when(F.col("opposition"), F.lit(0)).when(~F.col("opposition"), F.lit(1)).otherwise(F.lit(2))
    )
    per_date = remapped_objections.groupBy("ipp", "date_recueil").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(rank).alias("best"),
        F.sum(F.when(F.col("opposition").isNotNull(), 1).otherwise(0)).alias("answered"),
    )
    winner = F.min(
        F.struct(
            *C.sort_key_date_desc(F.col("date_recueil")),
            F.col("n").alias("n"),
            F.col("best").alias("best"),
            F.col("date_recueil").alias("date"),
        )
    )
    per_ipp = per_date.groupBy("ipp").agg(winner.alias("w"), F.sum("answered").alias("answered"))
    flags = per_ipp.select(
        "ipp",
        (F.col("w.date").isNotNull() & (F.col("w.n") >= 2)).alias("tie_on_latest"),
        ((F.col("w.best") == 2) & (F.col("answered") > 0)).alias("hidden_by_null"),
    )
    return flags.where(F.col("tie_on_latest") | F.col("hidden_by_null"))


def deprecated_pair_comparison(crosswalk: DataFrame, persons: DataFrame) -> DataFrame:
    """Field-by-field comparison of each merged identifier's record with its
    reference record; ``adds_info`` when the merged record fills a gap."""
    merged = crosswalk.where(F.col("statut") == C.DEPRECATED).select("ipp", "ipp_ref")
    old = persons.select("ipp", *[F.col(c).alias(f"o_{c}") for c in PERSON_COLUMNS])
    ref = persons.select(F.col("ipp").alias("ipp_ref"), *[F.col(c).alias(f"r_{c}") for c in PERSON_COLUMNS])
    pairs = merged.join(old, "ipp", "inner").join(ref, "ipp_ref", "inner")
    differs = [(~F.col(f"o_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(f"{c}_differs") for c in PERSON_COLUMNS]
    adds = F.lit(False)
    for c in PERSON_COLUMNS:
        adds = adds | (F.col(f"r_{c}").isNull() & F.col(f"o_{c}").isNotNull())
    return pairs.select("ipp", "ipp_ref", *differs, adds.alias("adds_info"))


def duplicate_patient_groups(persons: DataFrame) -> DataFrame:
    """Active patients under different identifiers who share birth name, birth
    date and first given name, and are not merged.

    One row per patient in such a group, with the group's smallest identifier
    and size: linear in the number of patients, where listing every pair would
    grow with the square of a group.
    """
    keyed = persons.select(
        "ipp",
        "nom_naissance",
        F.get(F.col("prenoms"), 0).alias("prenom"),
        "date_naissance",
    ).where(F.col("nom_naissance").isNotNull() & F.col("prenom").isNotNull() & F.col("date_naissance").isNotNull())
    ensure_checkpoint_dir(persons.sparkSession)
    keyed = keyed.checkpoint()  # read twice below
    key = ["nom_naissance", "prenom", "date_naissance"]
    groups = keyed.groupBy(*key).agg(F.min("ipp").alias("group_ipp"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups.where(F.col("group_size") >= 2), key, "inner").select(
        "ipp", *key, "group_ipp", "group_size"
    )


def distinct_patients_per_town(survivor_addresses: DataFrame) -> DataFrame:
    """Distinct patients with an address in each town, counted exactly.

    Distinct (town, patient) pairs are formed first, with partial aggregation,
    then counted per town. This is exact and cheaper than per-town sketches,
    whose registers would be shuffled for every town and task.
    """
    pairs = survivor_addresses.where(F.col("ville").isNotNull()).select("ville", "ipp").distinct()
    return pairs.groupBy("ville").agg(F.count(F.lit(1)).cast("double").alias("patients_est"))
