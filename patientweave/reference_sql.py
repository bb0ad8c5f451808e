"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one self-contained statement over the four extracts registered
as views under their table names (``patients``, ``identifiants_ipp``,
``adresses``, ``opposition_recherche``). They are written independently of the
Spark code, row by row with window functions, and the tests compare every job
with its statement. Helper functions below only expand repeated SQL
expressions; they do not compute anything themselves.
"""

from __future__ import annotations

# --- expression helpers ------------------------------------------------------


def _text(x: str) -> str:
    """Trim U+0020 only; empty becomes null."""
    return f"nullif(trim({x}, ' '), '')"


def _date(x: str) -> str:
    t = _text(x)
    arms = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ]
    cases = " ".join(
        f"WHEN regexp_full_match({t}, '{rx}') AND try_strptime({t}, '{fmt}') IS NOT NULL "
        f"THEN CAST(try_strptime({t}, '{fmt}') AS DATE)"
        for rx, fmt in arms
    )
    return f"(CASE {cases} ELSE NULL END)"


def _date_format(x: str) -> str:
    t = _text(x)
    arms = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", "yyyy-MM-dd"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y", "dd/MM/yyyy"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y", "dd-MM-yyyy"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d", "yyyy/MM/dd"),
    ]
    cases = " ".join(
        f"WHEN regexp_full_match({t}, '{rx}') AND try_strptime({t}, '{fmt}') IS NOT NULL THEN '{name}'"
        for rx, fmt, name in arms
    )
    return f"(CASE WHEN coalesce({x}, '') = '' THEN 'missing' {cases} ELSE 'unreadable' END)"


def _gender(x: str) -> str:
    c = f"lower(trim({x}, ' '))"
    return (
        f"(CASE WHEN {c} IN ('m', '1', 'homme', 'male') THEN 'male' "
        f"WHEN {c} IN ('f', '2', 'femme', 'female') THEN 'female' ELSE 'unknown' END)"
    )


def _tristate(x: str) -> str:
    c = f"translate(lower(trim({x}, ' ')), 'éèêë', 'eeee')"
    return (
        f"(CASE WHEN {c} IN ('o', 'oui', 'true', '1', 'oppose') THEN true "
        f"WHEN {c} IN ('n', 'non', 'false', '0') THEN false ELSE NULL END)"
    )


def _family(x: str) -> str:
    return f"nullif(replace(upper(trim({x}, ' ')), 'ẞ', 'SS'), '')"


def _status(x: str) -> str:
    return f"nullif(translate(upper(trim({x}, ' ')), 'ÉÈÊË', 'EEEE'), '')"


def _initcap(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _place(x: str) -> str:
    return f"nullif({_initcap(f'trim({x}, chr(32))')}, '')"


def _given(x: str) -> str:
    parsed = f"try(from_json({x}, '[\"VARCHAR\"]'))"
    return (
        f"(CASE WHEN regexp_full_match({x}, '(?s)\\s*\\[.*\\]\\s*') THEN "
        f"list_transform({parsed}, lambda g: {_initcap('trim(g, chr(32))')}) END)"
    )


def _cle(x: str) -> str:
    return f"regexp_replace(lower({x}), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')"


def _list_key(x: str) -> str:
    """A sort key ordering string lists element by element, null elements first."""
    return f"list_transform({x}, lambda e: {{'n': e IS NOT NULL, 'v': coalesce(e, '')}})"


# --- shared building blocks ----------------------------------------------------

TYPED_PATIENTS = f"""
tp AS (
  SELECT {_text('ipp')} AS ipp,
         {_family('nom_naissance')} AS nom_naissance,
         {_family('nom_usuel')} AS nom_usuel,
         {_given('prenoms')} AS prenoms,
         {_date('date_naissance')} AS date_naissance,
         {_gender('sexe')} AS sexe,
         {_date('date_deces')} AS date_deces,
         {_date('date_fin_validite')} AS date_fin_validite
  FROM patients)"""

TYPED_ADDRESSES = f"""
ta AS (
  SELECT {_text('ipp')} AS ipp,
         {_text('ligne_adresse')} AS ligne_adresse,
         {_text('code_postal')} AS code_postal,
         {_place('ville')} AS ville,
         {_place('pays')} AS pays,
         lower({_text('type_adresse')}) AS type_adresse,
         {_date('date_debut')} AS date_debut,
         {_date('date_fin')} AS date_fin
  FROM adresses)"""

TYPED_OBJECTIONS = f"""
tob AS (
  SELECT {_text('ipp')} AS ipp,
         {_tristate('opposition')} AS opposition,
         {_date('date_recueil')} AS date_recueil
  FROM opposition_recherche)"""

REGISTRY = f"""
tr AS (
  SELECT {_text('ipp')} AS ipp,
         {_status('statut')} AS statut,
         {_text('ipp_principal')} AS ipp_principal,
         {_date('date_modification')} AS date_modification
  FROM identifiants_ipp),
rl AS (
  SELECT ipp, statut, ipp_principal, date_modification FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp ORDER BY date_modification DESC NULLS LAST,
             statut ASC NULLS LAST, ipp_principal ASC NULLS LAST) AS rn
    FROM tr WHERE ipp IS NOT NULL) WHERE rn = 1),
cw AS (
  SELECT ipp, CASE WHEN statut = 'ACTIF' THEN ipp ELSE ipp_principal END AS ipp_ref, statut
  FROM rl WHERE statut = 'ACTIF' OR (statut = 'DEPRECIE' AND ipp_principal IS NOT NULL))"""

PERSONS = f"""
dd AS (
  SELECT ipp, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp ORDER BY
        nom_naissance ASC NULLS LAST, nom_usuel ASC NULLS LAST,
        (prenoms IS NULL) ASC, {_list_key('prenoms')} ASC,
        date_naissance ASC NULLS LAST, sexe ASC NULLS LAST, date_deces ASC NULLS LAST,
        date_fin_validite ASC NULLS LAST) AS rn
    FROM tp) WHERE rn = 1),
pub AS (
  SELECT DISTINCT ipp FROM tp WHERE ipp IN (SELECT ipp FROM cw WHERE statut = 'ACTIF')),
ap AS (
  SELECT * FROM dd WHERE ipp IN (SELECT ipp FROM cw WHERE statut = 'ACTIF'))"""

OLD_IDS = """
oi AS (
  SELECT ipp_ref AS ipp, list(ipp ORDER BY ipp) AS ipp_anciens
  FROM cw WHERE statut = 'DEPRECIE' GROUP BY ipp_ref)"""

ADDRESS_SURVIVORS = f"""
ra AS (
  SELECT cw.ipp_ref AS ipp, ta.ligne_adresse, ta.code_postal, ta.ville, ta.pays, ta.type_adresse,
         ta.date_debut, ta.date_fin
  FROM ta JOIN cw ON ta.ipp = cw.ipp),
da AS (
  SELECT ipp, cle, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp, cle ORDER BY date_debut DESC NULLS LAST,
        date_fin DESC NULLS FIRST, ligne_adresse ASC NULLS LAST, code_postal ASC NULLS LAST,
        ville ASC NULLS LAST, pays ASC NULLS LAST, type_adresse ASC NULLS LAST) AS rn
    FROM (SELECT *, {_cle('ligne_adresse')} AS cle FROM ra)) WHERE rn = 1),
na AS (
  SELECT ipp, list({{'date_debut': date_debut, 'date_fin': date_fin, 'ligne_adresse': ligne_adresse,
                    'code_postal': code_postal, 'ville': ville, 'pays': pays, 'type_adresse': type_adresse}}
              ORDER BY date_debut ASC NULLS FIRST, date_fin ASC NULLS FIRST, ligne_adresse ASC NULLS FIRST,
                       code_postal ASC NULLS FIRST, ville ASC NULLS FIRST, pays ASC NULLS FIRST,
                       type_adresse ASC NULLS FIRST) AS adresses
  FROM da GROUP BY ipp)"""

LATEST_OBJECTIONS = """
ro AS (
  SELECT cw.ipp_ref AS ipp, tob.opposition, tob.date_recueil FROM tob JOIN cw ON tob.ipp = cw.ipp),
co AS (
  SELECT ipp, opposition, date_recueil FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp ORDER BY date_recueil DESC NULLS LAST,
        CASE WHEN opposition THEN 0 WHEN NOT opposition THEN 1 ELSE 2 END) AS rn
    FROM ro) WHERE rn = 1)"""

CONSOLIDATED = """
cp AS (
  SELECT ap.ipp, ap.nom_naissance, ap.nom_usuel, ap.prenoms, ap.date_naissance, ap.sexe, ap.date_deces,
         ap.date_fin_validite, oi.ipp_anciens, na.adresses, co.opposition, co.date_recueil
  FROM ap LEFT JOIN oi ON ap.ipp = oi.ipp LEFT JOIN na ON ap.ipp = na.ipp LEFT JOIN co ON ap.ipp = co.ipp)"""

REJECTS = """
orphans AS (
  SELECT ipp, 'IPP deprecie sans IPP principal' AS motif FROM rl
  WHERE statut = 'DEPRECIE' AND ipp_principal IS NULL),
unknown_children AS (
  SELECT tob.ipp, 'opposition sur IPP inconnu du referentiel' AS motif FROM tob
  WHERE tob.ipp IS NULL OR tob.ipp NOT IN (SELECT ipp FROM rl)),
ledger AS (SELECT * FROM orphans UNION ALL SELECT * FROM unknown_children)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


BASE = (TYPED_PATIENTS, TYPED_ADDRESSES, TYPED_OBJECTIONS, REGISTRY)
FULL = BASE + (PERSONS, OLD_IDS, ADDRESS_SURVIVORS, LATEST_OBJECTIONS, CONSOLIDATED)

# --- one statement per job ---------------------------------------------------

NORMALIZE_DATES_SQL = (
    f"SELECT ipp, {_date('date_naissance')} AS date_naissance, {_date('date_deces')} AS date_deces, "
    f"{_date('date_fin_validite')} AS date_fin_validite FROM patients"
)
NORMALIZE_CODES_SQL = f"SELECT ipp, {_gender('sexe')} AS gender FROM patients"
NORMALIZE_TRISTATE_SQL = f"SELECT ipp, {_tristate('opposition')} AS opposition FROM opposition_recherche"
NORMALIZE_FAMILY_NAMES_SQL = (
    f"SELECT ipp, {_family('nom_naissance')} AS nom_naissance, {_family('nom_usuel')} AS nom_usuel FROM patients"
)
NORMALIZE_NAME_LISTS_SQL = f"SELECT ipp, {_given('prenoms')} AS prenoms FROM patients"
NORMALIZE_STATUS_SQL = f"SELECT ipp, {_status('statut')} AS statut FROM identifiants_ipp"
TYPED_PATIENTS_SQL = _with(TYPED_PATIENTS) + " SELECT * FROM tp"
TYPED_ADDRESSES_SQL = _with(TYPED_ADDRESSES) + " SELECT * FROM ta"
TYPED_OBJECTIONS_SQL = _with(TYPED_OBJECTIONS) + " SELECT * FROM tob"
DROP_GHOST_COLUMNS_SQL = (
    "SELECT ipp, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite FROM patients"
)
LOAD_SOURCES_SQL = """
SELECT 'patients' AS source, count(*) AS rows, CAST(8 AS INTEGER) AS columns FROM patients
UNION ALL SELECT 'identifiants', count(*), CAST(4 AS INTEGER) FROM identifiants_ipp
UNION ALL SELECT 'adresses', count(*), CAST(8 AS INTEGER) FROM adresses
UNION ALL SELECT 'opposition', count(*), CAST(3 AS INTEGER) FROM opposition_recherche"""

REGISTRY_LATEST_ROW_SQL = _with(REGISTRY) + " SELECT * FROM rl"
IDENTITY_CROSSWALK_SQL = _with(REGISTRY) + " SELECT * FROM cw"
REMAP_KEYS_SQL = _with(TYPED_ADDRESSES, REGISTRY, ADDRESS_SURVIVORS) + " SELECT * FROM ra"
KEEP_ACTIVE_RECORDS_SQL = (
    _with(TYPED_PATIENTS, REGISTRY) + " SELECT * FROM tp WHERE ipp IN (SELECT ipp FROM cw WHERE statut = 'ACTIF')"
)
COLLECT_OLD_IDENTIFIERS_SQL = _with(REGISTRY, OLD_IDS) + " SELECT * FROM oi"
DEDUPE_BY_KEY_SQL = _with(TYPED_PATIENTS, REGISTRY, PERSONS) + " SELECT * FROM dd"
DEDUPE_NORMALIZED_KEY_SQL = _with(TYPED_ADDRESSES, REGISTRY, ADDRESS_SURVIVORS) + " SELECT * FROM da"
LATEST_PER_KEY_SQL = (
    _with(TYPED_OBJECTIONS)
    + """ SELECT ipp, opposition, date_recueil FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp ORDER BY date_recueil DESC NULLS LAST,
        CASE WHEN opposition THEN 0 WHEN NOT opposition THEN 1 ELSE 2 END) AS rn
    FROM tob WHERE ipp IS NOT NULL) WHERE rn = 1"""
)
NEST_HISTORY_SQL = (
    _with(TYPED_ADDRESSES)
    + f""",
nd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp, cle ORDER BY date_debut DESC NULLS LAST,
        date_fin DESC NULLS FIRST, ligne_adresse ASC NULLS LAST, code_postal ASC NULLS LAST,
        ville ASC NULLS LAST, pays ASC NULLS LAST, type_adresse ASC NULLS LAST) AS rn
    FROM (SELECT *, {_cle('ligne_adresse')} AS cle FROM ta WHERE ipp IS NOT NULL)) WHERE rn = 1)
SELECT ipp, list({{'date_debut': date_debut, 'date_fin': date_fin, 'ligne_adresse': ligne_adresse,
                  'code_postal': code_postal, 'ville': ville, 'pays': pays, 'type_adresse': type_adresse}}
            ORDER BY date_debut ASC NULLS FIRST, date_fin ASC NULLS FIRST, ligne_adresse ASC NULLS FIRST,
                     code_postal ASC NULLS FIRST, ville ASC NULLS FIRST, pays ASC NULLS FIRST,
                     type_adresse ASC NULLS FIRST) AS adresses
FROM nd GROUP BY ipp"""
)
CONSOLIDATE_ADDRESSES_SQL = _with(TYPED_ADDRESSES, REGISTRY, ADDRESS_SURVIVORS) + " SELECT * FROM na"
CONSOLIDATE_OBJECTIONS_SQL = _with(TYPED_OBJECTIONS, REGISTRY, LATEST_OBJECTIONS) + " SELECT * FROM co"
CONSOLIDATE_PATIENTS_SQL = _with(*FULL) + " SELECT * FROM cp"
ENRICH_RECORDS_SQL = (
    _with(*FULL)
    + """ SELECT ipp, CAST(coalesce(len(ipp_anciens), 0) AS INTEGER) AS n_old,
    CAST(coalesce(len(adresses), 0) AS INTEGER) AS n_addresses, opposition, date_recueil FROM cp"""
)
RESEARCH_OBJECTION_LATEST_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, LATEST_OBJECTIONS)
    + " SELECT pub.ipp, co.opposition, co.date_recueil FROM pub LEFT JOIN co ON pub.ipp = co.ipp"
)
RESEARCH_USABLE_PATIENTS_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, LATEST_OBJECTIONS)
    + " SELECT co.ipp, co.date_recueil FROM co JOIN pub ON co.ipp = pub.ipp WHERE co.opposition = false"
)
VALIDITY_FLAG_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS)
    + """ SELECT ipp, date_fin_validite,
    (date_fin_validite IS NULL OR date_fin_validite > DATE '2025-01-01') AS active FROM ap"""
)

ORPHAN_IDENTIFIERS_SQL = _with(TYPED_OBJECTIONS, REGISTRY, REJECTS) + " SELECT * FROM orphans"
ORPHAN_CHILDREN_SQL = _with(TYPED_OBJECTIONS, REGISTRY, REJECTS) + " SELECT * FROM unknown_children"
REJECT_LEDGER_SQL = _with(TYPED_OBJECTIONS, REGISTRY, REJECTS) + " SELECT * FROM ledger"
RUN_COUNTS_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, REJECTS)
    + " SELECT (SELECT count(*) FROM pub) AS patients, (SELECT count(*) FROM ledger) AS rejects"
)
PATIENT_INDEX_BUILD_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, REJECTS)
    + " SELECT 'patients' AS output, (SELECT count(*) FROM pub) AS rows"
    + " UNION ALL SELECT 'rejects', (SELECT count(*) FROM ledger)"
)
PUBLISH_RERUNNABLE_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, REJECTS)
    + " SELECT 'ndjson' AS output, (SELECT count(*) FROM pub) AS rows"
    + " UNION ALL SELECT 'parquet', (SELECT count(*) FROM pub)"
    + " UNION ALL SELECT 'rejects', (SELECT count(*) FROM ledger)"
)

_DISPOSITION = """
disp AS (
  SELECT rl.ipp,
         coalesce(rl.statut = 'ACTIF' OR (rl.statut = 'DEPRECIE' AND rl.ipp_principal IS NOT NULL), false)
           AS mapped,
         coalesce(rl.statut = 'ACTIF', false) AS is_active,
         cw.ipp_ref,
         cw.ipp_ref IS NOT NULL AND cw.ipp_ref IN (SELECT ipp FROM pub) AS ref_published
  FROM rl LEFT JOIN cw ON rl.ipp = cw.ipp),
audit AS (
  SELECT 'identifiants_ipp' AS source, ipp,
         CASE WHEN statut = 'DEPRECIE' AND ipp_principal IS NULL THEN 'orphan_identifier'
              WHEN statut IS NULL OR statut NOT IN ('ACTIF', 'DEPRECIE') THEN 'unknown_status' END AS reason
  FROM rl
  UNION ALL
  SELECT 'opposition_recherche', tob.ipp,
         CASE WHEN d.ipp IS NULL THEN 'orphan_objection'
              WHEN NOT d.mapped THEN 'objection_unmapped'
              WHEN NOT d.ref_published THEN 'objection_on_inactive_target' END
  FROM tob LEFT JOIN disp d ON tob.ipp = d.ipp
  UNION ALL
  SELECT 'adresses', ta.ipp,
         CASE WHEN d.ipp IS NULL OR NOT d.mapped THEN 'address_unmapped'
              WHEN NOT d.ref_published THEN 'address_on_inactive_target' END
  FROM ta LEFT JOIN disp d ON ta.ipp = d.ipp
  UNION ALL
  SELECT 'patients', tp.ipp,
         CASE WHEN d.ipp IS NULL OR NOT d.is_active THEN 'patient_not_active' END
  FROM tp LEFT JOIN disp d ON tp.ipp = d.ipp)"""

REJECT_AUDIT_SQL = (
    _with(*BASE, PERSONS, _DISPOSITION) + " SELECT source, ipp, reason FROM audit WHERE reason IS NOT NULL"
)
REJECT_RATES_SQL = (
    _with(*BASE, PERSONS, _DISPOSITION)
    + """,
sizes AS (
  SELECT 'identifiants_ipp' AS source, count(*) AS n FROM identifiants_ipp
  UNION ALL SELECT 'patients', count(*) FROM patients
  UNION ALL SELECT 'adresses', count(*) FROM adresses
  UNION ALL SELECT 'opposition_recherche', count(*) FROM opposition_recherche)
SELECT a.source, a.reason, count(*) AS rows, CAST(count(*) AS DOUBLE) / max(s.n) AS rate
FROM audit a JOIN sizes s ON a.source = s.source WHERE a.reason IS NOT NULL GROUP BY a.source, a.reason"""
)

FHIR_IDENTIFIERS_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS, OLD_IDS)
    + """ SELECT ap.ipp, CAST(0 AS INTEGER) AS pos, 'official' AS use, 'urn:example:ipp' AS system, ap.ipp AS value
    FROM ap
    UNION ALL
    SELECT ap.ipp, CAST(o.pos AS INTEGER), 'old', 'urn:example:ipp', o.value
    FROM ap JOIN (SELECT ipp, unnest(ipp_anciens) AS value,
                         generate_subscripts(ipp_anciens, 1) AS pos FROM oi) o ON ap.ipp = o.ipp"""
)
FHIR_NAMES_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS)
    + """ SELECT ipp, CAST(0 AS INTEGER) AS pos, 'official' AS use, nom_naissance AS family, prenoms AS given FROM ap
    UNION ALL
    SELECT ipp, CAST(1 AS INTEGER), 'usual', nom_usuel, prenoms FROM ap WHERE nom_usuel IS NOT NULL"""
)
FHIR_ADDRESSES_SQL = (
    _with(TYPED_PATIENTS, TYPED_ADDRESSES, REGISTRY, PERSONS, ADDRESS_SURVIVORS)
    + """,
ex AS (SELECT na.ipp, unnest(na.adresses) AS a, generate_subscripts(na.adresses, 1) - 1 AS pos
       FROM na WHERE na.ipp IN (SELECT ipp FROM ap))
SELECT ipp, CAST(pos AS INTEGER) AS pos,
       CASE WHEN a.type_adresse = 'ancienne' THEN 'old' ELSE 'home' END AS use,
       [a.ligne_adresse] AS line, a.code_postal AS postalCode, a.ville AS city, a.pays AS country,
       a.date_debut AS period_start, a.date_fin AS period_end
FROM ex"""
)
FHIR_OBJECTION_EXTENSION_SQL = (
    _with(TYPED_PATIENTS, TYPED_OBJECTIONS, REGISTRY, PERSONS, LATEST_OBJECTIONS)
    + """ SELECT ap.ipp, 'https://example.org/fhir/StructureDefinition/research-objection' AS url,
    co.opposition AS valueBoolean FROM ap JOIN co ON ap.ipp = co.ipp WHERE co.opposition IS NOT NULL"""
)
IDENTIFIER_LOOKUP_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS, OLD_IDS)
    + """ SELECT ipp AS identifier, ipp AS patient_id, 'official' AS use FROM ap
    UNION ALL
    SELECT unnest(oi.ipp_anciens), oi.ipp, 'old' FROM oi WHERE oi.ipp IN (SELECT ipp FROM ap)"""
)
OUTPUT_TOTALS_SQL = (
    _with(*FULL)
    + """ SELECT count(*) AS patients,
    count(*) FILTER (WHERE sexe = 'male') AS male,
    count(*) FILTER (WHERE sexe = 'female') AS female,
    count(*) FILTER (WHERE sexe = 'unknown') AS unknown_gender,
    count(*) FILTER (WHERE date_fin_validite IS NULL OR date_fin_validite > DATE '2025-01-01') AS active,
    CAST(coalesce(sum(1 + coalesce(len(ipp_anciens), 0)), 0) AS BIGINT) AS identifiers,
    CAST(coalesce(sum(coalesce(len(adresses), 0)), 0) AS BIGINT) AS addresses,
    count(*) FILTER (WHERE nom_usuel IS NOT NULL) AS usual_names,
    count(*) FILTER (WHERE date_deces IS NOT NULL) AS deaths,
    count(*) FILTER (WHERE opposition = true) AS objection_true,
    count(*) FILTER (WHERE opposition = false) AS objection_false,
    count(*) FILTER (WHERE opposition IS NULL) AS objection_absent
    FROM cp"""
)
FHIR_STRUCTURE_CHECK_SQL = (
    _with(TYPED_PATIENTS, TYPED_ADDRESSES, REGISTRY, PERSONS, ADDRESS_SURVIVORS)
    + """,
res AS (SELECT ap.*, na.adresses FROM ap LEFT JOIN na ON ap.ipp = na.ipp),
d AS (
  SELECT ipp, 'no_family' AS defect, 1 AS n FROM res WHERE nom_naissance IS NULL
  UNION ALL SELECT ipp, 'no_given', 1 FROM res WHERE prenoms IS NULL OR len(prenoms) = 0
  UNION ALL SELECT ipp, 'usual_equals_official', 1 FROM res WHERE nom_usuel = nom_naissance
  UNION ALL SELECT ipp, 'no_birth_date', 1 FROM res WHERE date_naissance IS NULL
  UNION ALL SELECT ipp, 'blank_given', len(list_filter(prenoms, lambda g: g IS NULL OR g = '')) FROM res
  UNION ALL SELECT ipp, 'null_line', len(list_filter(adresses, lambda a: a.ligne_adresse IS NULL)) FROM res
  UNION ALL SELECT ipp, 'empty_period',
                   len(list_filter(adresses, lambda a: a.date_debut IS NULL AND a.date_fin IS NULL)) FROM res
  UNION ALL SELECT ipp, 'period_reversed',
                   len(list_filter(adresses, lambda a: coalesce(a.date_fin < a.date_debut, false))) FROM res)
SELECT ipp, defect, CAST(n AS INTEGER) AS occurrences FROM d WHERE n > 0"""
)


def _cells(include_ghost: bool = True) -> str:
    tables = {
        "identifiants_ipp": ["ipp", "statut", "ipp_principal", "date_modification"],
        "patients": [
            "ipp",
            "nom_naissance",
            "nom_usuel",
            "prenoms",
            "date_naissance",
            "sexe",
            "date_deces",
            "date_fin_validite",
        ]
        + (["_c8"] if include_ghost else []),
        "adresses": [
            "ipp",
            "ligne_adresse",
            "code_postal",
            "ville",
            "pays",
            "type_adresse",
            "date_debut",
            "date_fin",
        ],
        "opposition_recherche": ["ipp", "opposition", "date_recueil"],
    }
    parts = [
        f"SELECT '{t}' AS source, '{c}' AS col, {_text(c)} AS v FROM {t}" for t, cols in tables.items() for c in cols
    ]
    return "cells AS (" + " UNION ALL ".join(parts) + ")"


SOURCE_QUALITY_PROFILE_SQL = (
    "WITH "
    + _cells()
    + """ SELECT source, col, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
    count(DISTINCT v) AS distinct_values FROM cells GROUP BY source, col"""
)

_DATE_COLUMNS = [
    ("patients", "date_naissance"),
    ("patients", "date_deces"),
    ("patients", "date_fin_validite"),
    ("identifiants_ipp", "date_modification"),
    ("adresses", "date_debut"),
    ("adresses", "date_fin"),
    ("opposition_recherche", "date_recueil"),
]
DATE_FORMAT_PROFILE_SQL = (
    "SELECT source, col, format, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS source, '{c}' AS col, {_date_format(c)} AS format FROM {t}" for t, c in _DATE_COLUMNS
    )
    + ") GROUP BY source, col, format"
)

_QUARANTINE = [(t, c, f"{_date(c)} IS NULL") for t, c in _DATE_COLUMNS] + [
    ("patients", "prenoms", f"{_given('prenoms')} IS NULL"),
    ("patients", "sexe", f"{_gender('sexe')} = 'unknown'"),
    ("opposition_recherche", "opposition", f"{_tristate('opposition')} IS NULL"),
    ("identifiants_ipp", "statut", f"coalesce({_status('statut')} NOT IN ('ACTIF', 'DEPRECIE'), true)"),
]
VALUE_QUARANTINE_SQL = (
    "SELECT source, col, raw_value, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS source, '{c}' AS col, {c} AS raw_value FROM {t} WHERE {c} <> '' AND {bad}"
        for t, c, bad in _QUARANTINE
    )
    + ") GROUP BY source, col, raw_value"
)

REGISTRY_CONFLICTS_SQL = (
    _with(REGISTRY)
    + """ SELECT ipp, count(*) AS rows,
    count(DISTINCT {'s': statut, 'p': ipp_principal, 'd': date_modification}) AS versions,
    count(DISTINCT {'s': statut, 'p': ipp_principal, 'd': date_modification}) > 1 AS conflicting
    FROM tr GROUP BY ipp HAVING count(*) >= 2"""
)
PATIENT_ROW_CONFLICTS_SQL = (
    _with(TYPED_PATIENTS)
    + """ SELECT ipp, count(*) AS rows, count(DISTINCT {'a': nom_naissance, 'b': nom_usuel, 'c': prenoms,
    'd': date_naissance, 'e': sexe, 'f': date_deces, 'g': date_fin_validite}) AS versions
    FROM tp GROUP BY ipp
    HAVING count(DISTINCT {'a': nom_naissance, 'b': nom_usuel, 'c': prenoms, 'd': date_naissance, 'e': sexe,
                           'f': date_deces, 'g': date_fin_validite}) >= 2"""
)
POSTCODE_ANOMALIES_SQL = (
    _with(TYPED_ADDRESSES)
    + """ SELECT ipp, ligne_adresse, code_postal, ville, pays,
    CASE WHEN code_postal IS NULL THEN 'missing' ELSE 'malformed' END AS issue
    FROM ta WHERE (pays IS NULL OR pays = 'France')
      AND (code_postal IS NULL OR NOT regexp_full_match(code_postal, '[0-9]{5}'))"""
)
ADDRESS_COLLAPSE_CONFLICTS_SQL = (
    _with(TYPED_ADDRESSES, REGISTRY, ADDRESS_SURVIVORS)
    + f""" SELECT ipp, cle, count(*) AS rows, count(DISTINCT {{'p': code_postal, 'v': ville}}) AS places
    FROM (SELECT *, {_cle('ligne_adresse')} AS cle FROM ra) GROUP BY ipp, cle
    HAVING count(DISTINCT {{'p': code_postal, 'v': ville}}) > 1"""
)
OBJECTION_CONFLICTS_SQL = (
    _with(TYPED_OBJECTIONS, REGISTRY, LATEST_OBJECTIONS)
    + """,
stats AS (
  SELECT ipp, max(date_recueil) AS latest,
         count(*) FILTER (WHERE opposition IS NOT NULL) AS answered FROM ro GROUP BY ipp),
flags AS (
  SELECT co.ipp,
         co.date_recueil IS NOT NULL
           AND (SELECT count(*) FROM ro WHERE ro.ipp = co.ipp AND ro.date_recueil = co.date_recueil) >= 2
           AS tie_on_latest,
         co.opposition IS NULL AND s.answered > 0 AS hidden_by_null
  FROM co JOIN stats s ON co.ipp = s.ipp)
SELECT * FROM flags WHERE tie_on_latest OR hidden_by_null"""
)
DEPRECATED_PAIR_COMPARISON_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS)
    + """ SELECT c.ipp, c.ipp_ref,
    o.nom_naissance IS DISTINCT FROM r.nom_naissance AS nom_naissance_differs,
    o.nom_usuel IS DISTINCT FROM r.nom_usuel AS nom_usuel_differs,
    o.prenoms IS DISTINCT FROM r.prenoms AS prenoms_differs,
    o.date_naissance IS DISTINCT FROM r.date_naissance AS date_naissance_differs,
    o.sexe IS DISTINCT FROM r.sexe AS sexe_differs,
    o.date_deces IS DISTINCT FROM r.date_deces AS date_deces_differs,
    o.date_fin_validite IS DISTINCT FROM r.date_fin_validite AS date_fin_validite_differs,
    (r.nom_naissance IS NULL AND o.nom_naissance IS NOT NULL) OR (r.nom_usuel IS NULL AND o.nom_usuel IS NOT NULL)
      OR (r.prenoms IS NULL AND o.prenoms IS NOT NULL)
      OR (r.date_naissance IS NULL AND o.date_naissance IS NOT NULL) OR (r.sexe IS NULL AND o.sexe IS NOT NULL)
      OR (r.date_deces IS NULL AND o.date_deces IS NOT NULL)
      OR (r.date_fin_validite IS NULL AND o.date_fin_validite IS NOT NULL) AS adds_info
    FROM cw c JOIN dd o ON c.ipp = o.ipp JOIN dd r ON c.ipp_ref = r.ipp WHERE c.statut = 'DEPRECIE'"""
)

# Merge chains walked one step at a time, carrying the visited identifiers.
MERGE_CHAIN_RESOLUTION_SQL = (
    _with(REGISTRY).replace("WITH ", "WITH RECURSIVE ", 1)
    + """,
walk AS (
  SELECT ipp AS start, ipp AS cur, [ipp] AS visited, 0 AS hops FROM rl
  UNION ALL
  SELECT w.start, r.ipp_principal, list_append(w.visited, r.ipp_principal), w.hops + 1
  FROM walk w JOIN rl r ON r.ipp = w.cur
  WHERE r.statut = 'DEPRECIE' AND r.ipp_principal IS NOT NULL
    AND r.ipp_principal IN (SELECT ipp FROM rl)
    AND NOT list_contains(w.visited, r.ipp_principal)),
last AS (
  SELECT start, cur, hops, visited FROM (
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY hops DESC) AS rn FROM walk) WHERE rn = 1)
SELECT l.start AS ipp,
       CASE WHEN r.statut = 'ACTIF' THEN l.cur END AS root,
       CAST(l.hops AS INTEGER) AS hops,
       CASE WHEN r.statut = 'ACTIF' THEN 'resolved'
            WHEN r.statut = 'DEPRECIE' AND r.ipp_principal IS NULL THEN 'orphan'
            WHEN r.statut = 'DEPRECIE' AND r.ipp_principal NOT IN (SELECT ipp FROM rl) THEN 'dangling'
            WHEN r.statut = 'DEPRECIE' THEN 'cycle'
            ELSE 'unknown_status' END AS outcome
FROM last l JOIN rl r ON r.ipp = l.cur"""
)
MERGE_CHAIN_PROFILE_SQL = (
    "WITH chains AS (" + MERGE_CHAIN_RESOLUTION_SQL + ") SELECT outcome, hops, count(*) AS rows "
    "FROM chains GROUP BY outcome, hops"
)
RECOVERED_CHILD_ROWS_SQL = (
    "WITH chains AS ("
    + MERGE_CHAIN_RESOLUTION_SQL
    + "), pubs AS ("
    + _with(TYPED_PATIENTS, REGISTRY, PERSONS)
    + " SELECT ipp FROM pub), xw AS ("
    + _with(REGISTRY)
    + " SELECT ipp, ipp_ref FROM cw), kids AS ("
    + _with(TYPED_ADDRESSES, TYPED_OBJECTIONS)
    + """ SELECT 'adresses' AS source, ipp FROM ta UNION ALL SELECT 'opposition_recherche', ipp FROM tob)
SELECT k.source, k.ipp, x.ipp_ref AS ref_one_hop, c.root
FROM kids k JOIN xw x ON k.ipp = x.ipp JOIN chains c ON c.ipp = k.ipp
WHERE x.ipp_ref NOT IN (SELECT ipp FROM pubs) AND c.outcome = 'resolved' AND c.root IN (SELECT ipp FROM pubs)"""
)


def _json_str(x: str) -> str:
    return f"to_json({x})"


def _json_date(x: str) -> str:
    return f"('\"' || strftime({x}, '%Y-%m-%d') || '\"')"


_SYSTEM = "urn:example:ipp"
_EXTENSION_URL = "https://example.org/fhir/StructureDefinition/research-objection"

# The Patient resource written as compact JSON text: concat_ws skips null
# arguments, which is how fields with a null value are left out.
_RESOURCE_JSON = f"""
'{{' || concat_ws(',',
  '"resourceType":"Patient"',
  '"id":' || {_json_str('ipp')},
  '"identifier":[' || concat_ws(',',
      '{{"use":"official","system":"{_SYSTEM}","value":' || {_json_str('ipp')} || '}}',
      nullif(array_to_string(list_transform(ipp_anciens,
          lambda x: '{{"use":"old","system":"{_SYSTEM}","value":' || to_json(x) || '}}'), ','), '')) || ']',
  '"active":' || CASE WHEN date_fin_validite IS NULL OR date_fin_validite > DATE '2025-01-01'
                      THEN 'true' ELSE 'false' END,
  '"name":[' || '{{' || concat_ws(',', '"use":"official"', '"family":' || {_json_str('nom_naissance')},
                              '"given":' || given_json) || '}}'
      || CASE WHEN nom_usuel IS NOT NULL THEN
           ',{{' || concat_ws(',', '"use":"usual"', '"family":' || {_json_str('nom_usuel')},
                               '"given":' || given_json) || '}}' ELSE '' END || ']',
  '"gender":' || {_json_str('sexe')},
  '"birthDate":' || {_json_date('date_naissance')},
  '"deceasedDateTime":' || {_json_date('date_deces')},
  '"address":[' || coalesce(array_to_string(list_transform(adresses, lambda a:
      '{{' || concat_ws(',',
          '"use":' || CASE WHEN a.type_adresse = 'ancienne' THEN '"old"' ELSE '"home"' END,
          '"line":[' || coalesce(to_json(a.ligne_adresse), 'null') || ']',
          '"postalCode":' || to_json(a.code_postal),
          '"city":' || to_json(a.ville),
          '"country":' || to_json(a.pays),
          '"period":{{' || concat_ws(',',
              '"start":"' || strftime(a.date_debut, '%Y-%m-%d') || '"',
              '"end":"' || strftime(a.date_fin, '%Y-%m-%d') || '"') || '}}') || '}}'), ','), '') || ']',
  CASE WHEN opposition IS NOT NULL THEN
    '"extension":[{{"url":"{_EXTENSION_URL}","valueBoolean":' || CASE WHEN opposition THEN 'true' ELSE 'false' END || '}}]'
  END) || '}}'"""

FHIR_JSON_SQL = (
    _with(*FULL)
    + f""",
withg AS (
  SELECT *, CASE WHEN prenoms IS NOT NULL THEN
      '[' || array_to_string(list_transform(prenoms, lambda g: coalesce(to_json(g), 'null')), ',') || ']' END
      AS given_json
  FROM cp)
SELECT ipp, {_RESOURCE_JSON} AS fhir_json FROM withg"""
)
SINK_NDJSON_SQL = "SELECT fhir_json AS value FROM (" + FHIR_JSON_SQL + ")"

_RESOURCE_FIELD_LIST = f"""
  'Patient' AS resourceType,
  ipp AS id,
  list_concat([{{'use': 'official', 'system': '{_SYSTEM}', 'value': ipp}}],
              coalesce(list_transform(ipp_anciens, lambda x: {{'use': 'old', 'system': '{_SYSTEM}', 'value': x}}),
                       [])) AS identifier,
  (date_fin_validite IS NULL OR date_fin_validite > DATE '2025-01-01') AS active,
  CASE WHEN nom_usuel IS NOT NULL
       THEN [{{'use': 'official', 'family': nom_naissance, 'given': prenoms}},
             {{'use': 'usual', 'family': nom_usuel, 'given': prenoms}}]
       ELSE [{{'use': 'official', 'family': nom_naissance, 'given': prenoms}}] END AS name,
  sexe AS gender,
  strftime(date_naissance, '%Y-%m-%d') AS birthDate,
  strftime(date_deces, '%Y-%m-%d') AS deceasedDateTime,
  coalesce(list_transform(adresses, lambda a: {{
      'use': CASE WHEN a.type_adresse = 'ancienne' THEN 'old' ELSE 'home' END,
      'line': [a.ligne_adresse], 'postalCode': a.code_postal, 'city': a.ville, 'country': a.pays,
      'period': {{'start': a.date_debut, 'end': a.date_fin}}}}), []) AS address,
  CASE WHEN opposition IS NOT NULL
       THEN [{{'url': '{_EXTENSION_URL}', 'valueBoolean': opposition}}] END AS extension"""

SINK_PARQUET_SQL = _with(*FULL) + f" SELECT ipp, {_RESOURCE_FIELD_LIST} FROM cp"
FHIR_PATIENT_SQL = (
    "SELECT ipp, {'resourceType': resourceType, 'id': id, 'identifier': identifier, 'active': active, "
    "'name': name, 'gender': gender, 'birthDate': birthDate, 'deceasedDateTime': deceasedDateTime, "
    "'address': address, 'extension': extension} AS fhir FROM (" + SINK_PARQUET_SQL + ")"
)

DUPLICATE_PATIENT_GROUPS_SQL = (
    _with(TYPED_PATIENTS, REGISTRY, PERSONS)
    + """,
keyed AS (
  SELECT ipp, nom_naissance, prenoms[1] AS prenom, date_naissance FROM ap
  WHERE nom_naissance IS NOT NULL AND prenoms[1] IS NOT NULL AND date_naissance IS NOT NULL),
groups AS (
  SELECT nom_naissance, prenom, date_naissance, min(ipp) AS group_ipp, count(*) AS group_size
  FROM keyed GROUP BY nom_naissance, prenom, date_naissance HAVING count(*) >= 2)
SELECT k.ipp, k.nom_naissance, k.prenom, k.date_naissance, g.group_ipp, g.group_size
FROM keyed k JOIN groups g USING (nom_naissance, prenom, date_naissance)"""
)
DISTINCT_PATIENTS_PER_CITY_APPROX_SQL = (
    _with(TYPED_PATIENTS, TYPED_ADDRESSES, REGISTRY, PERSONS, ADDRESS_SURVIVORS)
    + """ SELECT ville, CAST(count(DISTINCT ipp) AS DOUBLE) AS patients_est FROM da
    WHERE ville IS NOT NULL AND ipp IN (SELECT ipp FROM pub) GROUP BY ville"""
)
