"""Groups of people in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientweave.session import ensure_checkpoint_dir


def _best_cuts(cells: DataFrame, columns: tuple[str, ...], k: int) -> DataFrame:
    """For each group that can be divided, the column and the last value of the lower part.

    The parts have ``k`` members each at least, and are as equal in size as possible.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)]))
    counts = cells.select("group", "n", values.alias("v")).groupBy("group", "v").agg(F.sum("n").alias("n")).select("group", "v.*", "n")
    of_column = Window.partitionBy("group", "column")
    lower = F.sum("n").over(of_column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    cuts = counts.select("group", "column", "value", lower.alias("lower"), F.sum("n").over(of_column).alias("all"))
    smaller = F.least(F.col("lower"), F.col("all") - F.col("lower"))
    best = F.max_by(F.struct("column", "value"), F.struct(smaller, -F.col("column"), "value"))
    return cuts.where(smaller >= k).groupBy("group").agg(best.alias("cut")).select("group", "cut.*")


def anonymous_groups(people: DataFrame, columns: tuple[str, ...], k: int) -> DataFrame:
    """Divide people into the finest groups of at least ``k``: the range of each column, and how many patients.

    All people are halved at a value of one column, then each half, until no group can be divided
    without leaving fewer than ``k`` on one side. Equal values stay together, and nulls come before all
    others. Every person belongs to one group, and the groups' ranges don't overlap. There are no rows
    for fewer than ``k`` people.

    People with equal values are counted once at the start. Each round divides all groups at the
    same time, so their number grows with the logarithm of the number of people.
    """
    ensure_checkpoint_dir(people.sparkSession)
    cells = people.groupBy(*columns).agg(F.count("*").alias("n")).withColumn("group", F.lit("")).checkpoint()
    done = cells.where("false")
    while True:
        cuts = _best_cuts(cells, columns, k).checkpoint()
        if cuts.isEmpty():
            break
        done = done.unionByName(cells.join(cuts, "group", "left_anti"))
        value: Column = F.get(F.array(*[F.col(c).cast("string") for c in columns]), F.col("column"))
        upper = value.isNotNull() & (F.col("value").isNull() | (value > F.col("value")))
        part = F.concat("group", F.when(upper, "1").otherwise("0"))
        cells = cells.join(cuts, "group").withColumn("group", part).select(done.columns).checkpoint()

    # the least of structs, as a plain minimum would pass over nulls
    least = {f"{c}_min": F.min(F.struct(F.col(c).isNotNull().alias("known"), F.col(c).alias("value")))["value"] for c in columns}
    most = {f"{c}_max": F.max(c) for c in columns}
    ends = [(least | most)[f"{c}_{end}"].alias(f"{c}_{end}") for c in columns for end in ("min", "max")]
    return done.unionByName(cells).groupBy("group").agg(*ends, F.sum("n").alias("patients")).where(F.col("patients") >= k).drop("group")
