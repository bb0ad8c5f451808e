"""Typing and cleaning whole extracts with the column rules.

Each function is a projection: no shuffle, one pass, fully code-generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.functions import clean as C

PATIENT_DATE_COLUMNS = ("date_naissance", "date_deces", "date_fin_validite")
PERSON_COLUMNS = (
    "nom_naissance",
    "nom_usuel",
    "prenoms",
    "date_naissance",
    "sexe",
    "date_deces",
    "date_fin_validite",
)
ADDRESS_FIELDS = (
    "date_debut",
    "date_fin",
    "ligne_adresse",
    "code_postal",
    "ville",
    "pays",
    "type_adresse",
)


def normalized_dates(patients: DataFrame) -> DataFrame:
    """Patient dates read from the accepted spellings; ``ipp`` kept as stored."""
    return patients.select("ipp", *[C.parse_date(c).alias(c) for c in PATIENT_DATE_COLUMNS])


def normalized_gender(patients: DataFrame) -> DataFrame:
    """Sex encodings mapped onto male, female or unknown; ``ipp`` kept as stored."""
    return patients.select("ipp", C.clean_gender("sexe").alias("gender"))


def normalized_objection(opposition: DataFrame) -> DataFrame:
    """Objection answers read as true, false or null; ``ipp`` kept as stored."""
    return opposition.select("ipp", C.clean_tristate("opposition").alias("opposition"))


def normalized_family_names(patients: DataFrame) -> DataFrame:
    """Birth and usual names in trimmed upper case; ``ipp`` kept as stored."""
    return patients.select(
        "ipp",
        C.clean_family_name("nom_naissance").alias("nom_naissance"),
        C.clean_family_name("nom_usuel").alias("nom_usuel"),
    )


def normalized_given_names(patients: DataFrame) -> DataFrame:
    """Given-name lists parsed and cleaned in order; ``ipp`` kept as stored."""
    return patients.select("ipp", C.clean_given_names("prenoms").alias("prenoms"))


def normalized_status(identifiants: DataFrame) -> DataFrame:
    """Identifier statuses with case and precomposed accents removed; ``ipp`` as stored."""
    return identifiants.select("ipp", C.clean_status("statut").alias("statut"))


def typed_patients(patients: DataFrame) -> DataFrame:
    """Every patient row typed and cleaned; the ghost column is not returned."""
    return patients.select(
        C.clean_text("ipp").alias("ipp"),
        C.clean_family_name("nom_naissance").alias("nom_naissance"),
        C.clean_family_name("nom_usuel").alias("nom_usuel"),
        C.clean_given_names("prenoms").alias("prenoms"),
        C.parse_date("date_naissance").alias("date_naissance"),
        C.clean_gender("sexe").alias("sexe"),
        C.parse_date("date_deces").alias("date_deces"),
        C.parse_date("date_fin_validite").alias("date_fin_validite"),
    )


def typed_addresses(adresses: DataFrame) -> DataFrame:
    """Every address row typed and cleaned; unverifiable postcodes kept as they are."""
    return adresses.select(
        C.clean_text("ipp").alias("ipp"),
        C.clean_text("ligne_adresse").alias("ligne_adresse"),
        C.clean_text("code_postal").alias("code_postal"),
        C.clean_place("ville").alias("ville"),
        C.clean_place("pays").alias("pays"),
        F.lower(C.clean_text("type_adresse")).alias("type_adresse"),
        C.parse_date("date_debut").alias("date_debut"),
        C.parse_date("date_fin").alias("date_fin"),
    )


def typed_objections(opposition: DataFrame, *others: str) -> DataFrame:
    """Every objection row typed: trimmed key, three-valued answer, collection date; ``others`` are kept as they are."""
    return opposition.select(
        C.clean_text("ipp").alias("ipp"),
        C.clean_tristate("opposition").alias("opposition"),
        C.parse_date("date_recueil").alias("date_recueil"),
        *others,
    )


def typed_registry(identifiants: DataFrame) -> DataFrame:
    """Every registry row typed: trimmed identifiers (blank target is null),
    cleaned status and parsed modification date."""
    return identifiants.select(
        C.clean_text("ipp").alias("ipp"),
        C.clean_status("statut").alias("statut"),
        C.clean_text("ipp_principal").alias("ipp_principal"),
        C.parse_date("date_modification").alias("date_modification"),
    )
