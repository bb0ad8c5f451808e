"""Document rules whose strictness follows the record of the host.

Every document is measured by itself. The failures of each rule are then counted per
host, and the host's rate is shrunk towards that of all hosts by a beta prior fitted to
their rates, so that a few documents don't condemn a small host. The more often a host
fails beyond the rate of all documents, the stricter are the limits for its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.llm.common import prior_weight, saved, set_aside, words_of

SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 50
# Percent of a document's words or lines: the limit on ordinary hosts, and the strictest one.
SOFT_RULES = {
    "symbols": ("100 * n_symbols", "n_words", 30, 10),
    "lines": ("100 * n_dup_lines", "n_lines", 60, 30),
    "repeats": ("100 * n_repeat_words", "n_words", 50, 25),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of every text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    n_lines counts the lines with a word and n_dup_lines those of them that equal an
    earlier one. n_repeat_words counts the words in windows of three words found twice or
    more in the text. A null text has no words. Other columns are kept, whatever their names, but
    for earlier measures.
    """
    work, restore = set_aside(docs.drop(*MEASURES), text=text_col)
    # Windows are compared by 64-bit hashes. One sort of hashes with positions brings equal
    # windows side by side.
    steps = {
        "_text": F.coalesce("text", F.lit("")),
        "_words": words_of(F.col("_text")),
        "_lines": F.expr(r"filter(split(_text, '\n'), line -> line rlike '[^ \t-\r]')"),
        "_windows": F.expr(
            "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), "
            "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ),
        "_keys": F.expr("sort_array(transform(_windows, (hash, i) -> named_struct('hash', hash, 'start', bigint(i))))"),
        "_twins": F.expr("filter(_keys, (key, i) -> key.hash <=> get(_keys, i - 1).hash or key.hash <=> get(_keys, i + 1).hash)"),
        "_starts": F.expr("sort_array(transform(_twins, key -> key.start))"),
        "n_words": F.expr("bigint(size(_words))"),
        "word_chars": F.expr("bigint(length(array_join(_words, '')))"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.expr("bigint(size(_lines))"),
        "n_dup_lines": F.expr("bigint(size(_lines) - size(array_distinct(_lines)))"),
        # each window adds the words up to the next repeated window, three at most
        "n_repeat_words": F.expr(
            "aggregate(transform(_starts, (start, i) -> least(3L, coalesce(get(_starts, i + 1) - start, 3L))), 0L, (a, b) -> a + b)"
        ),
    }
    for name, value in steps.items():
        work = work.withColumn(name, value)
    return restore(work, *MEASURES)


def host_limits(measured: DataFrame) -> DataFrame:
    """The limit of each soft rule on each host, from its shrunk share of failing documents.

    A host that fails twice as often as all documents has half the limit, and so on down to the strictest.
    """
    failed = {name: F.expr(f"{top} > {limit} * {by}").cast("double") for name, (top, by, limit, _) in SOFT_RULES.items()}
    hosts = measured.groupBy(F.col("host").alias("_host")).agg(
        F.count("*").cast("double").alias("_n"), *[F.sum(value).alias(name) for name, value in failed.items()]
    )
    hosts = saved(hosts, "host-failures")
    overall = hosts.agg(*[F.coalesce(F.sum(name) / F.sum("_n"), F.lit(0.0)).alias(name) for name in SOFT_RULES]).first()
    weights = hosts.agg(*[F.coalesce(prior_weight("_n", name, F.lit(overall[name])), F.lit(1.0)).alias(name) for name in SOFT_RULES]).first()
    limits = []
    for name, (_, _, limit, strictest) in SOFT_RULES.items():
        rate = (F.col(name) + weights[name] * overall[name]) / (F.col("_n") + weights[name])
        excess = F.greatest(rate / overall[name], F.lit(1.0)) if overall[name] else F.lit(1.0)
        limits.append(F.greatest(limit / excess, F.lit(float(strictest))).alias(f"{name}_limit"))
    return hosts.select("_host", *limits)


def judge(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Add base_failed and kept to measured documents.

    A document fails at once with fewer than 50 words or with more than half of its words
    in repeated windows. Otherwise it goes if it breaks a limit of ``SOFT_RULES``, which lies
    between the first and the stricter second one by the host's record for that rule. Rows
    without a host form a host of their own.

    ``measured`` is read twice, so pass a stored table. It may have any other columns.
    """
    work, restore = set_aside(measured.drop("base_failed", "kept"), host=host_col, **{c: c for c in MEASURES})
    limits = host_limits(work)
    base = F.expr(f"n_words < {FEWEST_WORDS} or 100 * n_repeat_words > 50 * n_words")
    broken = F.lit(False)
    for name, (top, by, _, _) in SOFT_RULES.items():
        broken = broken | (F.expr(top) > F.col(f"{name}_limit") * F.col(by))
    judged = work.join(limits, work["host"].eqNullSafe(limits["_host"]), "left")
    return restore(judged, base.alias("base_failed"), (~base & ~broken).alias("kept"))
