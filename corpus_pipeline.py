"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, documents, folder) and returns the
documents for the next one; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientweave.llm.common import documents, saved, set_aside
from patientweave.llm.jobs import END_ID, WINDOW_TOKENS, tokenizer_file
from patientweave.llm.line_dedup import drop_boilerplate
from patientweave.llm.packing import pack_documents
from patientweave.llm.quality_rules import judge, measure
from patientweave.llm.simhash_dedup import near_duplicates
from patientweave.llm.substring_dedup import drop_repeated_passages


def _apart(docs: DataFrame) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The columns that the stages work on, and how to get all columns of the documents back.

    The number of characters, if there is one, is brought up to date then.
    """
    work, restore = set_aside(docs, doc_id="doc_id", text="text", source="source")

    def back(changed: DataFrame) -> DataFrame:
        changed = restore(changed)
        if "n_chars" in docs.columns:
            changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        return changed

    return work, back


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only the documents that the quality rules keep."""
    work, restore = set_aside(docs, source="source", text="text")
    return restore(judge(saved(measure(work), "measured-documents")).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without boilerplate lines of their source."""
    work, back = _apart(docs)
    return back(drop_boilerplate(work))


def simhash_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest identifier.

    Rows that repeat both identifier and text are one document. Different texts that share an
    identifier are judged as documents of their own; rows without an identifier all stay.
    """
    work, restore = set_aside(docs, doc_id="doc_id", text="text")
    repeated = saved(work.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-identifiers")
    several = work.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    # a number below all identifiers that are counted up from zero, different for each text
    several = several.withColumn("key", -F.abs(F.xxhash64("doc_id", "text")))
    work = work.join(repeated, "doc_id", "left_anti").withColumn("key", F.col("doc_id").cast("long")).unionByName(several)
    gone = near_duplicates(work, shingle=4, max_bits=4, id_col="key").where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return restore(work.join(gone, "key", "left_anti"))


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of 50 words that an earlier one holds."""
    work, back = _apart(docs)
    return back(drop_repeated_passages(work, window=50))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids in sequences for training."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, WINDOW_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_dedup),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.lower().replace(' ', '-')}")
    return docs
