"""Every job with a reference statement returns exactly the statement's rows,
on the small tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from patientweave import jobs
from patientweave import reference_sql as Q

PAIRS = {
    "normalize_dates": Q.NORMALIZE_DATES_SQL,
    "normalize_codes": Q.NORMALIZE_CODES_SQL,
    "normalize_tristate": Q.NORMALIZE_TRISTATE_SQL,
    "normalize_family_names": Q.NORMALIZE_FAMILY_NAMES_SQL,
    "normalize_name_lists": Q.NORMALIZE_NAME_LISTS_SQL,
    "normalize_status": Q.NORMALIZE_STATUS_SQL,
    "typed_patients": Q.TYPED_PATIENTS_SQL,
    "typed_addresses": Q.TYPED_ADDRESSES_SQL,
    "typed_objections": Q.TYPED_OBJECTIONS_SQL,
    "drop_ghost_columns": Q.DROP_GHOST_COLUMNS_SQL,
    "load_sources": Q.LOAD_SOURCES_SQL,
    "registry_latest_row": Q.REGISTRY_LATEST_ROW_SQL,
    "identity_crosswalk": Q.IDENTITY_CROSSWALK_SQL,
    "remap_keys": Q.REMAP_KEYS_SQL,
    "keep_active_records": Q.KEEP_ACTIVE_RECORDS_SQL,
    "collect_old_identifiers": Q.COLLECT_OLD_IDENTIFIERS_SQL,
    "dedupe_by_key": Q.DEDUPE_BY_KEY_SQL,
    "dedupe_normalized_key": Q.DEDUPE_NORMALIZED_KEY_SQL,
    "latest_per_key": Q.LATEST_PER_KEY_SQL,
    "nest_history": Q.NEST_HISTORY_SQL,
    "consolidate_addresses": Q.CONSOLIDATE_ADDRESSES_SQL,
    "consolidate_objections": Q.CONSOLIDATE_OBJECTIONS_SQL,
    "consolidate_patients": Q.CONSOLIDATE_PATIENTS_SQL,
    "enrich_records": Q.ENRICH_RECORDS_SQL,
    "research_objection_latest": Q.RESEARCH_OBJECTION_LATEST_SQL,
    "research_usable_patients": Q.RESEARCH_USABLE_PATIENTS_SQL,
    "validity_flag": Q.VALIDITY_FLAG_SQL,
    "orphan_identifiers": Q.ORPHAN_IDENTIFIERS_SQL,
    "orphan_children": Q.ORPHAN_CHILDREN_SQL,
    "reject_ledger": Q.REJECT_LEDGER_SQL,
    "sink_rejects_csv": Q.REJECT_LEDGER_SQL,
    "run_counts": Q.RUN_COUNTS_SQL,
    "patient_index_build": Q.PATIENT_INDEX_BUILD_SQL,
    "publish_rerunnable": Q.PUBLISH_RERUNNABLE_SQL,
    "reject_audit": Q.REJECT_AUDIT_SQL,
    "reject_rates": Q.REJECT_RATES_SQL,
    "fhir_identifiers": Q.FHIR_IDENTIFIERS_SQL,
    "fhir_names": Q.FHIR_NAMES_SQL,
    "fhir_addresses": Q.FHIR_ADDRESSES_SQL,
    "fhir_objection_extension": Q.FHIR_OBJECTION_EXTENSION_SQL,
    "fhir_structure_check": Q.FHIR_STRUCTURE_CHECK_SQL,
    "identifier_lookup": Q.IDENTIFIER_LOOKUP_SQL,
    "output_totals": Q.OUTPUT_TOTALS_SQL,
    "source_quality_profile": Q.SOURCE_QUALITY_PROFILE_SQL,
    "date_format_profile": Q.DATE_FORMAT_PROFILE_SQL,
    "value_quarantine": Q.VALUE_QUARANTINE_SQL,
    "registry_conflicts": Q.REGISTRY_CONFLICTS_SQL,
    "patient_row_conflicts": Q.PATIENT_ROW_CONFLICTS_SQL,
    "postcode_anomalies": Q.POSTCODE_ANOMALIES_SQL,
    "address_collapse_conflicts": Q.ADDRESS_COLLAPSE_CONFLICTS_SQL,
    "objection_conflicts": Q.OBJECTION_CONFLICTS_SQL,
    "deprecated_pair_comparison": Q.DEPRECATED_PAIR_COMPARISON_SQL,
    "merge_chain_resolution": Q.MERGE_CHAIN_RESOLUTION_SQL,
    "merge_chain_profile": Q.MERGE_CHAIN_PROFILE_SQL,
    "recovered_child_rows": Q.RECOVERED_CHILD_ROWS_SQL,
    "objection_latest_stream": Q.CONSOLIDATE_OBJECTIONS_SQL,
    "orphan_objection_stream": Q.ORPHAN_CHILDREN_SQL,
    "fhir_json": Q.FHIR_JSON_SQL,
    "sink_ndjson": Q.SINK_NDJSON_SQL,
    "sink_parquet": Q.SINK_PARQUET_SQL,
    "fhir_patient": Q.FHIR_PATIENT_SQL,
    "duplicate_patient_groups": Q.DUPLICATE_PATIENT_GROUPS_SQL,
    "distinct_patients_per_city_approx": Q.DISTINCT_PATIENTS_PER_CITY_APPROX_SQL,
}


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck_connection(small_dir)), "odd": (odd_dir, duck_connection(odd_dir))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job", sorted(PAIRS))
def test_job_matches_reference_statement(spark, connections, job, tables):
    folder, con = connections[tables]
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duck_rows(con, PAIRS[job])
    assert not diff(got, want), diff(got, want)
