"""Command line of the patient-index jobs.

    python -m patientweave build --input /data/extracts --output /data/published [--format csv]
    python -m patientweave stream --registry /data/extracts --landing /data/incoming --output /data/live
    python -m patientweave snapshot --output /data/live

``build`` runs the batch job; ``stream`` keeps the latest research objection per
patient (and the rejects of objections on unknown identifiers) up to date as
objection files land, resuming from its checkpoint after a stop. Under
``spark-submit``, pass the same arguments after ``-m patientweave``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from patientweave.operators.fhir import DEFAULT_EXTENSION_URL, DEFAULT_SYSTEM
from patientweave.operators.identity import identity_crosswalk
from patientweave.operators.rejects import registered_identifiers
from patientweave.plans.batch_job import patient_index_build
from patientweave.session import apply_cluster_settings
from patientweave.sources.extracts import TABLES, load_sources, read_table
from patientweave.sources.sinks import write_bucketed
from patientweave.streaming import objections as ST


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    sources = load_sources(spark, args.input, fmt=args.format, multi_line=args.multi_line_csv)
    counts = patient_index_build(
        spark, sources, args.output, as_of, args.system, args.extension_url, args.single_file
    )
    for row in counts.collect():
        print(f"{row['output']}: {row['rows']}")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.output.rstrip("/")
    registry = read_table(spark, args.registry, TABLES["identifiants"], args.registry_format)
    # readers of the answers need the crosswalk
    identity_crosswalk(registry).write.mode("overwrite").parquet(f"{out}/static/crosswalk")
    # in buckets, so that no micro-batch moves the registry
    registered = write_bucketed(registered_identifiers(registry), f"{out}/static/registered-by-identifier", "ipp")

    def files():
        return ST.objection_stream(spark, args.landing, max_files_per_trigger=args.max_files, fmt=args.format)

    queries = [
        ST.start_latest_objections(
            files(), f"{out}/latest", f"{out}/checkpoints/latest", args.once, args.every
        ),
        ST.start_orphan_objections(
            files(), registered, f"{out}/rejects", f"{out}/checkpoints/rejects", args.once, args.every
        ),
    ]
    for query in queries:
        query.awaitTermination()


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.output.rstrip("/")
    upto = ST.snapshot_latest_objections(spark, f"{out}/latest", f"{out}/snapshots")
    print("nothing to snapshot yet" if upto is None else f"snapshot of latest objections up to batch {upto}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="patientweave", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    b = commands.add_parser("build", help="publish FHIR resources and rejects from the four extracts")
    b.add_argument("--input", required=True, help="folder holding the four extracts")
    b.add_argument("--output", required=True, help="folder receiving the three outputs")
    b.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the extracts")
    b.add_argument("--as-of", default=None, help="validity date, yyyy-MM-dd (default: today)")
    b.add_argument("--system", default=DEFAULT_SYSTEM, help="identifier system URI")
    b.add_argument("--extension-url", default=DEFAULT_EXTENSION_URL, help="research-objection extension URL")
    b.add_argument("--single-file", action="store_true", help="write each output as one file")
    b.add_argument(
        "--multi-line-csv",
        action="store_true",
        help="quoted CSV values may span lines; each CSV file is then read by one task",
    )

    s = commands.add_parser("stream", help="follow objection files as they land")
    s.add_argument("--registry", required=True, help="folder holding the identifier registry extract")
    s.add_argument("--registry-format", default="parquet", choices=("parquet", "csv"))
    s.add_argument("--landing", required=True, help="folder where objection files arrive")
    s.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the objection files")
    s.add_argument("--output", required=True, help="folder for latest answers, rejects and progress")
    s.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    s.add_argument("--once", action="store_true", help="process the files present, then stop")
    s.add_argument("--every", default=None, help="micro-batch interval when running, e.g. '1 minute'")

    n = commands.add_parser("snapshot", help="snapshot the streamed latest objections")
    n.add_argument("--output", required=True, help="output folder of the stream command")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"patient-index-{args.command}").getOrCreate()
    apply_cluster_settings(spark)
    {"build": build, "stream": stream, "snapshot": snapshot}[args.command](spark, args)


if __name__ == "__main__":
    main()
