"""FHIR R4 ``Consent`` resources stating each patient's answer on research use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_SYSTEM = "http://terminology.hl7.org/CodeSystem/consentscope"
CATEGORY_SYSTEM = "http://loinc.org"
CATEGORY = "59284-0"  # patient consent document
POLICY = "Research use of care data unless the patient objects"

CONSENT = f"""named_struct(
    'resourceType', 'Consent',
    'id', sha2(ipp, 256),
    'status', 'active',
    'scope', named_struct('coding', array(named_struct('system', '{SCOPE_SYSTEM}', 'code', 'research'))),
    'category', array(named_struct('coding', array(named_struct('system', '{CATEGORY_SYSTEM}', 'code', '{CATEGORY}')))),
    'patient', named_struct('reference', concat('Patient/', ipp)),
    'dateTime', date_format(date_recueil, 'yyyy-MM-dd'),
    'policyRule', named_struct('text', '{POLICY}'),
    'provision', named_struct('type', provision))"""


def consent_resources(latest: DataFrame) -> DataFrame:
    """One resource per patient whose latest answer is known: deny if opted out, else permit.

    ``latest`` has one row per patient (ipp, opposition, date_recueil). An unknown answer
    gives no resource, so it can't be read as a permission. The id is a hash of the
    patient's identifier, the same on every run and free of characters that FHIR forbids.
    """
    provision = F.when(F.col("opposition"), F.lit("deny")).otherwise(F.lit("permit"))
    known = latest.where(F.col("opposition").isNotNull()).select("ipp", provision.alias("provision"), "date_recueil")
    return known.withColumn("consent_json", F.to_json(F.expr(CONSENT)))
