"""One spelling for each place, and proposals for damaged postcodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientweave.operators.profiling import postcode_anomalies
from patientweave.operators.search_index import search_form

# Abbreviated words of street lines, written out.
STREET_WORDS = {"av": "avenue", "bd": "boulevard", "r": "rue", "all": "allee", "chem": "chemin"}


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits without accents, in words separated by one space."""
    return F.trim(F.regexp_replace(search_form(text), r"[^\p{L}\p{Nd}]+", " "))


def write_out(text: Column, words: dict[str, str]) -> Column:
    """Replace whole words of a text in plain words."""
    full = F.create_map(*[F.lit(x) for pair in words.items() for x in pair])
    return F.array_join(F.transform(F.split(text, " "), lambda word: F.coalesce(F.try_element_at(full, word), word)), " ")


def address_directory(addresses: DataFrame, words: dict[str, str] = STREET_WORDS) -> DataFrame:
    """One row per place, whatever the case, accents, punctuation or abbreviations of its spellings.

    lieu and commune are the street line and town in plain words; places with different
    postcodes are different. ligne_adresse is the most frequent spelling (the smallest of several),
    spellings counts the different ones and patients the identifiers. Addresses without a
    street line are left out.
    """
    rows = addresses.select("ipp", "ligne_adresse", "code_postal", plain_words(F.col("ville")).alias("commune"), write_out(plain_words(F.col("ligne_adresse")), words).alias("lieu"))
    place = ["lieu", "commune", "code_postal"]
    # each address moves to its place once; all that follows is counted there
    seen = rows.where("lieu <> ''").repartition(*place).groupBy(*place, "ipp", "ligne_adresse").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy(*place, "ipp").orderBy("ligne_adresse")) == 1
    seen = seen.withColumn("new", (first & F.col("ipp").isNotNull()).cast("int"))
    spelt = seen.groupBy(*place, "ligne_adresse").agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
    return spelt.groupBy(*place).agg(
        F.min(F.struct(-F.col("n"), F.col("ligne_adresse")))["ligne_adresse"].alias("ligne_adresse"),
        F.count("*").alias("spellings"),
        F.sum("new").alias("patients"),
    )


def postcode_repairs(addresses: DataFrame, domestic: str = "France") -> DataFrame:
    """For each town and its missing or damaged postcode, the one that other addresses there suggest.

    rows counts the addresses concerned. A damaged postcode may only have lost one digit. The
    proposal is the most frequent of the possible postcodes, with its share among them; both are null
    if there is none or several are equally frequent. Nothing is changed.
    """
    commune = F.translate(search_form(F.col("ville")), "-", " ").alias("commune")
    sound = addresses.where((F.col("pays").isNull() | (F.col("pays") == domestic)) & F.col("code_postal").rlike(r"^[0-9]{5}\z"))
    known = sound.select(commune, F.col("code_postal").alias("code")).where("commune is not null").groupBy("commune", "code").agg(F.count("*").alias("n"))
    damaged = postcode_anomalies(addresses, domestic).select(commune, "code_postal").groupBy("commune", "code_postal").agg(F.count("*").alias("rows"))

    lost_one = F.exists(F.sequence(F.lit(1), F.lit(5)), lambda i: F.concat(F.substring("code", F.lit(1), i - 1), F.substring("code", i + 1, F.lit(5))) == F.col("code_postal"))
    possible = damaged.join(known, "commune").where(F.col("code_postal").isNull() | lost_one)
    key = [F.col("commune"), F.col("code_postal")]
    # a town has few postcodes, so its candidates are few
    ranked = possible.withColumn("place", F.rank().over(Window.partitionBy(*key).orderBy(F.desc("n")))).groupBy(*key).agg(
        F.sum("n").alias("all"), F.max("n").alias("most"), F.count_if(F.col("place") == 1).alias("ties"), F.min(F.when(F.col("place") == 1, F.col("code"))).alias("code")
    )
    clear = ranked.where("ties = 1").select(*[k.alias(f"of_{i}") for i, k in enumerate(key)], F.col("code").alias("proposal"), (F.col("most") / F.col("all")).alias("share"))
    same = (damaged["commune"] == clear["of_0"]) & damaged["code_postal"].eqNullSafe(clear["of_1"])
    return damaged.join(clear, same, "left").select("commune", "code_postal", "rows", "proposal", "share")
