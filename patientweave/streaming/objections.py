"""Research objections arriving as a stream of extract files.

Three Structured Streaming jobs:

* the latest answer per identifier, kept as streaming aggregation state (the
  minimum of an ordering struct, so a late, older row never replaces a newer
  one) and emitted in update mode. Each micro-batch's changes are written to
  their own ``batch=<id>`` folder, overwritten on replay, so a restart from the
  checkpoint neither loses nor doubles a change. Answers stay under the
  identifier they were filed under; readers take the change of the highest batch
  and move it to the patient with the registry of that day, so a later merge or
  registration moves the answers that came before it as well.
* rejects of objection rows on identifiers unknown to the registry, appended
  by the exactly-once file sink. With the registry in buckets of the identifier
  (``write_bucketed``), a micro-batch moves only its own rows to join it.
* objections and registry rows appended as they arrive, in any order. Each
  objection is placed when it is read; one on an unknown identifier waits for
  its registration, and is rejected only when that time is over.

All read their progress from a checkpoint folder and resume from it after a
stop. For a long-running stream, ``snapshot_latest_objections`` writes the
current latest view as a new snapshot folder; readers given the snapshot folder
then read that snapshot plus only the change folders written after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patientweave.operators.identity import crosswalk_from_registry, registry_latest_row, remap_keys
from patientweave.operators.rejects import UNKNOWN_IDENTIFIER_REASON
from patientweave.operators.survivorship import first_per_group, latest_per_key, objection_order_key
from patientweave.operators.typed import typed_objections
from patientweave.session import path_kind
from patientweave.sources.extracts import REQUIRED_COLUMNS, TABLES, all_text_schema

LATEST = "ipp string, opposition boolean, date_recueil date"


def objection_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    source: str = "opposition",
) -> DataFrame:
    """Extract files of ``folder`` read as a stream, oldest file first; objections by default.

    Files are Parquet or CSV with a header; every column is read as text.
    """
    reader = spark.readStream.schema(all_text_schema(REQUIRED_COLUMNS[source])).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """An extract read as a stream, whether it is a folder of part files or one file."""
    path = f"{folder}/{TABLES[source]}.parquet"
    if path_kind(spark, path) == "folder":
        return objection_stream(spark, path, source=source)
    # a stream needs a folder, so a single file is picked from the one around it
    return objection_stream(spark, folder, file_glob=f"{TABLES[source]}.parquet", source=source)


def _with_trigger(writer, available_now: bool, every: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def _write_batch_changes(out_dir: str):
    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start_latest_objections(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start keeping the latest objection of each identifier, as filed, up to date. With
    ``available_now`` the files present are processed and the query stops;
    otherwise it keeps running, starting a micro-batch ``every`` interval
    (for example ``"1 minute"``) when given.
    """
    rows = typed_objections(stream).where(F.col("ipp").isNotNull())
    order = [o.alias(f"_k{i}") for i, o in enumerate(objection_order_key())]
    latest = rows.groupBy("ipp").agg(
        F.min(F.struct(*order, F.col("opposition"), F.col("date_recueil"))).alias("w")
    )
    changes = latest.select("ipp", F.col("w.opposition").alias("opposition"), F.col("w.date_recueil").alias("date_recueil"))
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(_write_batch_changes(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now, every).start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream or snapshot has written; no rows if it hasn't written yet."""
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_latest_objections(
    spark: SparkSession, out_dir: str, crosswalk: DataFrame, snapshot_dir: str | None = None
) -> DataFrame:
    """Current latest objection of each patient, by its reference identifier.

    ``crosswalk`` (ipp, ipp_ref) is the mapping of today's registry; answers on identifiers
    outside it stay stored and appear once it has them.
    """
    return latest_per_key(remap_keys(latest_as_filed(spark, out_dir, snapshot_dir), crosswalk))


def latest_as_filed(
    spark: SparkSession, out_dir: str, snapshot_dir: str | None = None, upto: int | None = None
) -> DataFrame:
    """Latest objection per identifier it was filed under: its change from the highest batch.

    With ``snapshot_dir``, the newest snapshot stands for every batch it covers,
    and only change folders written after it are read (the batch number is the
    partition column, so older folders are pruned, not scanned). ``upto`` leaves
    out later batches.
    """
    rows = _written(spark, out_dir, f"{LATEST}, batch int")
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    if snapshot_dir:
        snapshots = _written(spark, snapshot_dir, f"{LATEST}, upto int")
        newest = snapshots.agg(F.max("upto")).first()[0]
        if newest is not None:
            covered = snapshots.where(F.col("upto") == newest).withColumnRenamed("upto", "batch")
            rows = rows.where(F.col("batch") > newest).unionByName(covered)
    return first_per_group(rows, ["ipp"], [F.col("batch").desc()]).drop("batch")


def snapshot_latest_objections(spark: SparkSession, out_dir: str, snapshot_dir: str) -> int | None:
    """Write the latest objection per identifier as a new snapshot folder
    ``upto=<batch>`` and return that batch number, or null if there is none yet.

    The batch is chosen first and nothing later enters the snapshot, so a batch
    that lands meanwhile is read beside it. The newest batch may still be being
    written and is left out; all before it are complete. Earlier snapshots and
    change folders stay in place; readers given ``snapshot_dir`` skip them.
    """
    newest = _written(spark, out_dir, f"{LATEST}, batch int").agg(F.max("batch")).first()[0]
    if not newest:
        return None
    upto = newest - 1
    current = latest_as_filed(spark, out_dir, snapshot_dir, upto)
    current.write.mode("overwrite").parquet(f"{snapshot_dir}/upto={upto}")
    return upto


def start_orphan_objections(
    stream: DataFrame,
    registered: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending rejects of objection rows whose trimmed identifier is not
    in ``registered`` (one column ``ipp``), repeats kept. Triggers as in
    ``start_latest_objections``."""
    rows = typed_objections(stream).select("ipp")
    known = registered.select("ipp", F.lit(True).alias("known"))
    rejects = (
        rows.join(known, "ipp", "left")
        .where(F.col("known").isNull())
        .select("ipp", F.lit(UNKNOWN_IDENTIFIER_REASON).alias("motif"))
    )
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _with_trigger(writer, available_now, every).start()


def read_orphan_objections(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejects written so far by the orphan-objection stream."""
    return _written(spark, out_dir, "ipp string, motif string")


def start_arrivals(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Start appending the rows of an extract to a table, as they are, with their time of arrival."""
    rows = stream.withColumn("arrived", F.current_timestamp())
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _with_trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, every).start()


def read_arrivals(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """The rows of an extract that have arrived so far."""
    columns = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS[source])
    return _written(spark, out_dir, f"{columns}, arrived timestamp")


def placed_objections(objections: DataFrame, registry: DataFrame, wait: str, now: Column | None = None) -> DataFrame:
    """What has become of every objection that arrived: ipp, ipp_ref, opposition, date_recueil and outcome.

    Both tables are arrivals. An objection is placed on its patient if the registry leads from its
    identifier to one, and unmapped if it knows the identifier only. On an unknown identifier it is
    waiting for ``wait`` (such as ``"2 days"``) from its arrival, then rejected; without an
    identifier it is rejected at once. Nothing depends on the order of arrival, and an
    objection moves with a merge that comes after it.
    """
    latest = registry_latest_row(registry)
    targets = crosswalk_from_registry(latest).select("ipp", "ipp_ref")
    known = latest.select("ipp", F.lit(True).alias("known")).join(targets, "ipp", "left")
    over = F.col("arrived") + F.expr(f"interval {wait}") <= (F.current_timestamp() if now is None else now)
    outcome = (
        F.when(F.col("ipp_ref").isNotNull(), "placed").when(F.col("known"), "unmapped").when(F.col("ipp").isNull() | over, "rejected").otherwise("waiting")
    )
    typed = typed_objections(objections, "arrived").join(known, "ipp", "left")
    return typed.select("ipp", "ipp_ref", "opposition", "date_recueil", outcome.alias("outcome"))
