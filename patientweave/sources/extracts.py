"""Reading the four patient-index extracts.

The extracts arrive as comma-separated text or as columnar copies of it. Either
way every column is handled as nullable text: no type inference, so four date
spellings and padded codes survive until the cleaning rules read them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Table names of the extracts, keyed by source name.
TABLES = {
    "patients": "patients",
    "identifiants": "identifiants_ipp",
    "adresses": "adresses",
    "opposition": "opposition_recherche",
}

# Columns each source must carry; extra columns are allowed.
REQUIRED_COLUMNS = {
    "patients": (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    "identifiants": ("ipp", "statut", "ipp_principal", "date_modification"),
    "adresses": (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
    "opposition": ("ipp", "opposition", "date_recueil"),
}

_GHOST_NAME = re.compile(r"^_c[0-9]+$")


class Sources(NamedTuple):
    """The four extracts as DataFrames of nullable text columns."""

    patients: DataFrame
    identifiants: DataFrame
    adresses: DataFrame
    opposition: DataFrame


def all_text_schema(columns: list[str] | tuple[str, ...]) -> T.StructType:
    """A schema of nullable string columns in the given order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def csv_scan_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a UTF-8 comma-separated file with a header, every column as nullable text.

    Quotes inside quoted fields are doubled; padding is kept, and empty fields
    read as null. Large files are split over tasks; ``multi_line`` lets quoted
    values span lines instead, at the price of one task per file.
    ``values_span_lines`` tells whether an extract needs it.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of a CSV extract holds a line break.

    The first line of such a value has an odd number of quotes, as inner quotes are doubled.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]+', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def ghost_columns(columns: list[str]) -> list[str]:
    """Columns a trailing header comma leaves behind: blank names, or ``_c`` and digits."""
    return [c for c in columns if not c.strip() or _GHOST_NAME.match(c)]


def drop_ghost_columns(df: DataFrame) -> DataFrame:
    """Drop unnamed columns, keeping every other column in order."""
    ghosts = set(ghost_columns(df.columns))
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in ghosts])


def check_required(name: str, df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fail with the source and column name when a required column is missing;
    otherwise return the table with every column as text."""
    present = set(df.columns)
    for column in required:
        if column not in present:
            raise ValueError(f"source {name!r} is missing required column {column!r}")
    return df.select(
        [
            F.col(f"`{c}`").cast("string").alias(c)
            if not isinstance(df.schema[c].dataType, T.StringType)
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def read_table(
    spark: SparkSession, folder: str, table: str, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Read one extract from ``folder`` as ``<table>.parquet`` or ``<table>.csv``.

    ``multi_line`` allows quoted CSV values to span lines.
    """
    if fmt == "parquet":
        return spark.read.parquet(f"{folder}/{table}.parquet")
    if fmt == "csv":
        return csv_scan_strings(spark, f"{folder}/{table}.csv", multi_line=multi_line)
    raise ValueError(f"unknown extract format {fmt!r}")


def load_sources(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    drop_ghosts: bool = True,
    multi_line: bool = False,
) -> Sources:
    """Load the four extracts as a named bundle, checking required columns by name.

    The ghost column of the patients extract is dropped unless ``drop_ghosts``
    is off (profiles describe the extracts as delivered).
    """
    frames = {}
    for name, table in TABLES.items():
        df = check_required(name, read_table(spark, folder, table, fmt, multi_line), REQUIRED_COLUMNS[name])
        if name == "patients" and drop_ghosts:
            df = drop_ghost_columns(df)
        frames[name] = df
    return Sources(**frames)


def source_summary(sources: Sources) -> DataFrame:
    """One row per source: rows read (repeats included) and required columns present."""
    parts = []
    for name in TABLES:
        df = getattr(sources, name)
        present = sum(1 for c in REQUIRED_COLUMNS[name] if c in df.columns)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("source"), "rows", F.lit(present).cast("int").alias("columns")
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union
