"""Column-level cleaning rules for the patient extracts.

Every rule takes a raw text column and returns a native Spark ``Column``, so the
rules stay inside whole-stage code generation and run on every row of a table
without Python workers. Trimming removes leading and trailing U+0020 spaces only
(Spark's ``trim``); tabs and no-break spaces are kept on purpose, because they
are part of what the extracts actually hold. An empty string counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings, tried in this order; month-first order is never tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

# Whole-text shape of each accepted date spelling: two-digit day and month,
# four-digit year, nothing before or after.
DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
}

# Sex encodings, compared after trimming and lower-casing.
MALE_CODES = ("m", "1", "homme", "male")
FEMALE_CODES = ("f", "2", "femme", "female")
UNKNOWN_GENDER = "unknown"

# Research-objection answers, compared after trimming, lower-casing and folding
# é è ê ë to e. True means the patient opted out of research use.
OBJECTION_TRUE = ("o", "oui", "true", "1", "oppose")
OBJECTION_FALSE = ("n", "non", "false", "0")

# Identifier statuses after cleaning.
ACTIVE = "ACTIF"
DEPRECATED = "DEPRECIE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def clean_text(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Read a date from the first accepted spelling that matches the whole text.

    Impossible calendar dates, one-digit fields, two-digit years, trailing times
    and words give null, never an error.
    """
    text = clean_text(c)
    return F.coalesce(
        *[F.when(text.rlike(DATE_SHAPES[fmt]), F.try_to_date(text, fmt)) for fmt in formats]
    )


def date_spelling(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Name the first accepted spelling that reads the value, else 'unreadable'
    for a present value (spaces alone are one), else 'missing'."""
    text = trim_spaces(c)
    expr = F.when(F.nullif(_col(c), F.lit("")).isNull(), F.lit("missing"))
    for fmt in formats:
        expr = expr.when(
            text.rlike(DATE_SHAPES[fmt]) & F.try_to_date(text, fmt).isNotNull(), F.lit(fmt)
        )
    return expr.otherwise(F.lit("unreadable"))


def clean_gender(
    c: Column | str,
    male: tuple[str, ...] = MALE_CODES,
    female: tuple[str, ...] = FEMALE_CODES,
    default: str = UNKNOWN_GENDER,
) -> Column:
    """Map a sex encoding onto male, female or the default; never null."""
    code = F.lower(trim_spaces(c))
    return (
        F.when(code.isin(*male), F.lit("male"))
        .when(code.isin(*female), F.lit("female"))
        .otherwise(F.lit(default))
    )


def fold_e_accents(c: Column) -> Column:
    """Replace precomposed é è ê ë by e (decomposed accents are left alone)."""
    return F.translate(c, "éèêë", "eeee")


def clean_tristate(
    c: Column | str,
    true_values: tuple[str, ...] = OBJECTION_TRUE,
    false_values: tuple[str, ...] = OBJECTION_FALSE,
) -> Column:
    """Read a yes/no answer as true, false or null; unreadable is never false."""
    answer = fold_e_accents(F.lower(trim_spaces(c)))
    return F.when(answer.isin(*true_values), F.lit(True)).when(
        answer.isin(*false_values), F.lit(False)
    )


def clean_family_name(c: Column | str) -> Column:
    """Trim and upper-case with full Unicode rules; blank becomes null."""
    return F.nullif(F.upper(trim_spaces(c)), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


# A whole JSON array whose elements are all strings or null.
_JSON_NAME = r'\s*(?:"(?:[^"\\]|\\.)*+"|null)\s*'
NAME_LIST = rf"(?s)^\s*\[(?:\s*|{_JSON_NAME}(?:,{_JSON_NAME})*+)\]\s*\z"


def clean_given_names(c: Column | str) -> Column:
    """Parse a JSON array of names, then trim and title-case each element in order.

    Text that is not a JSON array of strings gives null; null and empty elements are kept.
    """
    raw = _col(c)
    parsed = F.when(
        raw.rlike(NAME_LIST), F.from_json(raw, "array<string>")
    )
    return F.transform(parsed, lambda name: title_case(trim_spaces(name)))


def clean_status(c: Column | str) -> Column:
    """Trim, upper-case and fold É È Ê Ë to E; unknown statuses pass through."""
    return F.nullif(F.translate(F.upper(trim_spaces(c)), "ÉÈÊË", "EEEE"), F.lit(""))


def clean_place(c: Column | str) -> Column:
    """Trim and title-case a town or country; blank becomes null."""
    return F.nullif(title_case(trim_spaces(c)), F.lit(""))


def address_match_key(line: Column | str) -> Column:
    """Lower-case a street line and collapse each run of ASCII whitespace to one space."""
    return F.regexp_replace(F.lower(_col(line)), r"[ \t\n\r\f\x0B]+", " ")


def sort_key_date_desc(c: Column, nulls_last: bool = True) -> list[Column]:
    """Struct fields whose minimum is the latest date, nulls last or first, for
    choosing a row with an aggregation where a window cannot be used."""
    return [c.isNull() if nulls_last else c.isNotNull(), -F.unix_date(c)]
