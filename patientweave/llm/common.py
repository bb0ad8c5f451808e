"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientweave.session import run_dir

# Words are runs of characters other than space and U+0009 to U+000D.
BLANKS = r"[ \t-\r]+"


def words_of(text: Column) -> Column:
    """The white-space separated words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several later steps read to the shared folder, and read it back.

    The steps then neither repeat the work nor lose it with an executor.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, **needed: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The needed columns under the names given, with all others packed into one, so that no name can clash.

    Also returns how to get the table back: ``restore(changed, *more)`` has the columns of ``df``, in their
    order and with any changes to the needed ones, and then ``more``.
    """
    others = [c for c in df.columns if c not in needed.values()]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)] or [F.lit(0).alias("nothing")])
    known_as = {c: name for name, c in needed.items()}

    def restore(changed: DataFrame, *more: Column | str) -> DataFrame:
        back = [F.col(known_as[c] if c in known_as else f"others.c{others.index(c)}").alias(c) for c in df.columns]
        return changed.select(*back, *more)

    return df.select(*[F.col(f"`{c}`").alias(name) for name, c in needed.items()], packed.alias("others")), restore


def prior_weight(n: str, hits: str, prior: Column) -> Column:
    """How many members of a group a beta prior on their rate of hits is worth, as an aggregate over groups.

    It follows from how far the groups' rates spread beyond what chance explains.
    """
    chance = prior * (1 - prior)
    between = F.sum(F.pow(F.col(hits) - F.col(n) * prior, F.lit(2)) / F.col(n) - chance) / F.sum(n)
    return F.when(between > 0, F.greatest(F.lit(1.0), F.avg(chance) / between - 1)).otherwise(F.sum(n))
