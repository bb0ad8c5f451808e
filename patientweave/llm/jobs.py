"""Ready jobs of the corpus operators: each takes (spark, folder) and returns a DataFrame.

The folder holds the tables ``documents``, ``labels`` and ``embeddings`` as Parquet. The
environment variable TOKENIZER_DIR names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientweave.llm.common import documents, saved, words_of
from patientweave.llm.license_scan import scan_licences
from patientweave.llm.line_dedup import drop_boilerplate
from patientweave.llm.packing import pack_documents
from patientweave.llm.piece_dropout import encode_with_dropout
from patientweave.llm.quality_classifier import classify, train
from patientweave.llm.quality_rules import judge, measure
from patientweave.llm.simhash_dedup import near_duplicates
from patientweave.llm.substring_dedup import drop_repeated_passages
from patientweave.llm.token_files import read_token_digests, write_token_files
from patientweave.llm.topk_search import top_k
from patientweave.session import run_dir

END_ID = 1
WINDOW_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and list each document's place and checksum in them."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_digests(spark, path)


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(documents(spark, folder)).select("doc_id", "source", "n_dropped", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text, its source and its language there."""
    docs = documents(spark, folder)
    return classify(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality"))


def licence_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return scan_licences(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    measured = saved(measure(documents(spark, folder).select("doc_id", "source", "text")).drop("text"), "document-measures")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder), shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    left = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"), window=50)
    kept = F.sha2(F.array_join(words_of(F.col("text")), " ").cast("binary"), 256)
    return left.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 ids."""
    pieces = pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), END_ID, WINDOW_TOKENS)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def dropout_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with a tenth of all merges dropped."""
    return encode_with_dropout(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), dropout=0.1, seed=17)
