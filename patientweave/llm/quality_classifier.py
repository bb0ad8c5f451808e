"""Document quality from a classifier, corrected by the record of its site.

A logistic regression on words and simple counts gives the evidence of the document's own
text. The mean quality of each host, and of each section within it, is estimated from the
same scores: a section is drawn towards its host and a host towards all documents, the more
the fewer documents it has. The document's log odds are then shifted by those of its
section, which are estimated without the document itself, so that its own text counts once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientweave.llm.common import prior_weight, saved, words_of

TRAINING_ROWS = 20_000  # labelled documents to train on, at most
WORD_FEATURES = 1 << 15
COUNTS = ["log_words", "word_length", "distinct_share", "symbol_share", "mark_share"]
CERTAIN = 12.0  # log odds beyond which evidence isn't counted


def features(docs: DataFrame, text_col: str) -> DataFrame:
    """Add the vector of a text's words and of counts that describe its shape."""
    docs = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn("words", words_of(F.col("_text")))
    n = F.greatest(F.size("words"), F.lit(1))
    shape = {
        "log_words": F.log1p(F.size("words")),
        "word_length": F.least(F.length("_text") / n, F.lit(50.0)),
        "distinct_share": F.size(F.array_distinct("words")) / n,
        "symbol_share": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")) / n,
        "mark_share": F.regexp_count("_text", F.lit(r"[.,;:!?]")) / n,
    }
    hashed = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="word_features")
    assembled = VectorAssembler(inputCols=[*COUNTS, "word_features"], outputCol="all_features")
    docs = assembled.transform(hashed.transform(docs.withColumns(shape)))
    # the assembler describes every single feature in the schema, which then slows down each job
    docs = docs.withColumn("features", F.col("all_features").alias("features", metadata={}))
    return docs.drop("_text", "words", "word_features", "all_features", *COUNTS)


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> LogisticRegressionModel:
    """Fit the classifier on at most ``rows`` labelled documents, chosen by a hash of their identifier."""
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = chosen.groupBy(id_col).agg(F.max(F.col(label_col)).cast("double").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    # the sample is bounded, so it may be sent to every task
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    sample = saved(features(sample, text_col).select("label", "features"), "training-documents")
    return LogisticRegression(regParam=0.01, maxIter=30).fit(sample)


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def classify(
    docs: DataFrame, model: LogisticRegressionModel, levels: tuple[str, ...] = ("source", "lang"), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The quality of every document: doc_id, evidence, site_rate, quality and kept.

    ``levels`` names the columns of the site's hierarchy, host first. evidence is the
    probability from the text alone, site_rate the mean quality of the other documents in its
    section, and quality combines both; kept is true from one half. Null texts count as empty, null
    hosts or sections as groups of their own, and repeated rows are judged as often as
    given. Other columns are ignored.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[F.col(c).alias(n) for c, n in zip(levels, names)])
    scored = model.transform(features(source, "text"))
    margin = F.greatest(F.least(F.element_at(vector_to_array("rawPrediction"), 2), F.lit(CERTAIN)), F.lit(-CERTAIN))
    scored = saved(scored.select("doc_id", *names, (1 / (1 + F.exp(-margin))).alias("evidence")), "quality-evidence")

    overall = F.lit(scored.agg(F.avg("evidence")).first()[0]).cast("double")
    sections, weights = None, []
    for depth in range(1, len(names) + 1):
        keys = names[:depth]
        n, good = f"n_{depth}", f"good_{depth}"
        groups = scored.groupBy(*keys).agg(F.count("*").cast("double").alias(n), F.sum("evidence").alias(good))
        groups = groups.withColumn("prior", overall) if sections is None else with_groups(groups, sections.withColumnRenamed("rate", "prior"), keys[:-1])
        groups = saved(groups, "site-quality")
        weights.append(F.lit(groups.agg(prior_weight(n, good, F.col("prior"))).first()[0]).cast("double"))
        rate = (F.col(good) + weights[-1] * F.col("prior")) / (F.col(n) + weights[-1])
        sections = groups.withColumn("rate", rate).drop("prior")

    judged = with_groups(scored, sections.drop("rate"), names)
    site_rate = overall
    for depth, weight in enumerate(weights, 1):
        site_rate = (F.col(f"good_{depth}") - F.col("evidence") + weight * site_rate) / (F.col(f"n_{depth}") - 1 + weight)
    judged = judged.withColumn("site_rate", site_rate)
    shifted = log_odds(F.col("evidence")) + log_odds(F.col("site_rate")) - log_odds(overall)
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-shifted)))
    return judged.select("doc_id", "evidence", "site_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add to every row the columns of its group, null keys being equal."""
    named = groups.select(*[F.col(k).alias(f"of_{k}") if k in keys else F.col(k) for k in groups.columns])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return rows.join(named, same).drop(*[f"of_{k}" for k in keys])
