"""Removal of lines that a site repeats on many of its pages.

For each host, the pages that contain a line are divided by all pages of the host. Lines
above a ratio are boilerplate (menus, notices, footers) and are dropped from the host's
pages. Lines of pages that were copied often are above it too. Boilerplate differs from them in
either of two ways. It is common on the pages that are mostly text of their own as well. Or
what else the pages have differs from page to page on most of the host, as where menus are
longer than the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientweave.llm.common import saved, set_aside

MOST_OF_PAGES = 0.05  # a line on more than this share of a host's pages is boilerplate
FEWEST_PAGES = 5  # and on at least so many pages, or on more than half of a smaller host's


def common_lines(lines: DataFrame, ratio: float, fewest: int) -> DataFrame:
    """The lines on many of a host's pages, as one array of hashes for each host.

    ``lines`` has a row for each page: _host, _lines, the hashes of its distinct lines, and
    _all, the number of the host's pages if ``lines`` lacks some of them. On hosts too small
    for ``fewest``, common lines are on more than half as many pages as the host has, and on two at least.
    The arrays are bounded: as each of its lines is on more than ``ratio`` of the pages, a
    host has fewer common lines than its pages have lines on average, divided by ``ratio``.
    """
    counts = lines.select("_host", F.explode("_lines").alias("_line")).groupBy("_host", "_line").agg(F.count("*").alias("_pages"))
    hosts = lines.groupBy(F.col("_host").alias("_site")).agg(F.count("*").alias("_total"), F.greatest(F.count("*"), F.max("_all")).alias("_all"))
    common = counts.where(F.col("_pages") >= min(fewest, 2)).join(hosts, F.col("_host").eqNullSafe(F.col("_site")))
    common = common.where((F.col("_pages") > ratio * F.col("_total")) & ((F.col("_pages") >= fewest) | (2 * F.col("_pages") > F.col("_all"))))
    return common.groupBy("_host", "_all").agg(F.collect_list("_line").alias("_common"))


def own_lines() -> Column:
    """The lines of a text that aren't among the hashes in _common."""
    return F.expr("filter(split(text, '\\n'), x -> not array_contains(_common, xxhash64(x)))")


def beside_much_else(joined: DataFrame, hashes: Column) -> DataFrame:
    """The common lines whose pages have as many different texts beside them as make up half of the host's pages."""
    rest = F.xxhash64(F.filter(own_lines(), lambda line: line.rlike(r"[^ \t-\r]"))).alias("_rest")
    beside = joined.select("_host", "_all", rest, F.explode(F.array_intersect(hashes, F.col("_common"))).alias("_line")).distinct()
    lines = beside.groupBy("_host", "_all", "_line").agg(F.count("*").alias("_texts")).where("2 * _texts > _all")
    return lines.groupBy("_host", "_all").agg(F.collect_list("_line").alias("_common"))


def boilerplate_lines(pages: DataFrame, ratio: float, fewest: int) -> DataFrame:
    """Each host's boilerplate lines as an array of hashes; ``pages`` has host and text."""
    hashes = F.expr("array_distinct(transform(filter(split(text, '\\n'), x -> x rlike '[^ \\t-\\r]'), x -> xxhash64(x)))")
    lines = pages.select(F.col("host").alias("_host"), hashes.alias("_lines"), F.lit(0).cast("long").alias("_all"))
    # stored, so that its size is known before the join: if small, whole texts aren't shuffled
    common = saved(common_lines(lines, ratio, fewest), "common-lines")
    joined = pages.join(common, pages["host"].eqNullSafe(common["_host"]))
    mostly_own = 2 * F.length(F.array_join(own_lines(), "\n")) >= F.length("text")
    framed = joined.where(mostly_own).select("_host", F.array_intersect(hashes, F.col("_common")).alias("_lines"), "_all")
    found = common_lines(saved(framed, "common-lines-of-own-pages"), ratio, fewest).unionByName(beside_much_else(joined, hashes))
    return found.groupBy("_host").agg(F.array_distinct(F.flatten(F.collect_list("_common"))).alias("_common"))


def drop_boilerplate(
    pages: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = MOST_OF_PAGES, fewest: int = FEWEST_PAGES
) -> DataFrame:
    """The pages with boilerplate lines taken out of their text, and n_dropped, the number taken out.

    Boilerplate goes from every page, however little else is on it. Lines that are common only
    on copies of other pages stay, as dropping them from every copy would lose the content. Copies
    with a difference each are told from a menu as long as they make up less than half of the
    host. Blank lines are never boilerplate. A null text stays null; pages without a host form a
    host of their own; all columns are kept, whatever their names, but for an earlier n_dropped.
    """
    work, restore = set_aside(pages.drop("n_dropped"), host=host_col, text=text_col)
    common = saved(boilerplate_lines(work, ratio, fewest), "boilerplate-lines")
    joined = work.join(common, work["host"].eqNullSafe(common["_host"]), "left")
    joined = joined.withColumn("_own", F.when(F.col("_common").isNotNull(), own_lines()))
    joined = joined.withColumn("_gone", F.coalesce(F.size(F.split("text", "\n")) - F.when(F.col("_own").isNotNull(), F.size("_own")), F.lit(0)))
    cleaned = joined.withColumn("text", F.when(F.col("_gone") > 0, F.array_join("_own", "\n")).otherwise(F.col("text")))
    return restore(cleaned, F.col("_gone").cast("long").alias("n_dropped"))
