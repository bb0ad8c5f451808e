"""Reconcile patient, identifier, address and research-objection extracts into
one FHIR R4 Patient resource per active patient, with rejects and audits, as
native Spark DataFrame plans."""

__version__ = "0.1.0"
