"""Run the full pipeline on CSV deliveries, or import files into a data folder and run jobs on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from lakegrade.domains import DOMAINS
from lakegrade.jobs import JOBS
from lakegrade.operators.kpis import summarise_dashboard
from lakegrade.operators.rules import rules_from
from lakegrade.plans.medallion import STAGES, LakePaths, run_medallion
from lakegrade.session import get_session
from lakegrade.sources import folders
from lakegrade.sources.csv_folders import read_report
from lakegrade.sources.deliveries import DeliverySource
from lakegrade.sources.documents import read_markdown
from lakegrade.sources.intake import Intake
from lakegrade.sources.raw_files import NULL_MARKERS, read_files
from lakegrade.sources.settings import (
    STANDARD_RULES_FILE,
    load_entities,
    load_fx_rates,
    load_rules,
)
from lakegrade.sources.tables import LOG_SCHEMA, write_table
from lakegrade.sources.warehouse import JdbcWarehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakegrade").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakegrade", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    chain_parser = subparsers.add_parser(
        "chain", help="from CSV deliveries to the dashboard; call it again to resume"
    )
    chain_parser.add_argument(
        "deliveries", help="folder of <entity>/<domain>.csv files"
    )
    chain_parser.add_argument(
        "output", help="folder for silver, the log, the report and the warehouse"
    )
    chain_parser.add_argument("--entities", required=True, help="YAML file of entities")
    chain_parser.add_argument(
        "--rules",
        default=STANDARD_RULES_FILE,
        help="YAML file of rules (default: the standard pack)",
    )
    chain_parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the run's clock, in UTC",
    )
    chain_parser.add_argument("--run-id", required=True)
    chain_parser.add_argument(
        "--start-at", choices=STAGES, help="the first stage to run"
    )
    _add_file_arguments(chain_parser)
    warehouse_group = chain_parser.add_mutually_exclusive_group()
    warehouse_group.add_argument(
        "--database", help="name of the warehouse in Spark's catalog"
    )
    warehouse_group.add_argument(
        "--jdbc-url", help="address of a warehouse outside Spark"
    )
    chain_parser.set_defaults(command=_run_pipeline)

    import_parser = subparsers.add_parser(
        "import",
        help="turn files into the tables of a data folder, replacing those tables",
    )
    import_parser.add_argument("data_dir")
    import_parser.add_argument(
        "--deliveries",
        help="folder of <entity>/<domain>.csv files, for the three bronze tables",
    )
    _add_file_arguments(import_parser)
    import_parser.add_argument(
        "--entities", help="YAML file of entities and exchange rates"
    )
    import_parser.add_argument(
        "--rules",
        nargs="?",
        const=STANDARD_RULES_FILE,
        help="YAML file of rules, or the standard pack",
    )
    import_parser.add_argument("--report", help="CSV quality report, for the log")
    import_parser.add_argument(
        "--claim-files",
        help="folder of <entity>/<name>.csv claim files with any headers",
    )
    import_parser.add_argument("--documents", help="folder of Markdown files")
    import_parser.set_defaults(command=_import_files)

    intake_parser = subparsers.add_parser(
        "intake", help="append the new files of a landing folder to bronze and silver"
    )
    intake_parser.add_argument(
        "landing", help="folder of <entity>/<name>.csv files of one domain"
    )
    intake_parser.add_argument(
        "output", help="folder for bronze, silver, rejected records and the ledger"
    )
    intake_parser.add_argument(
        "--domain", required=True, choices=[domain.name for domain in DOMAINS]
    )
    intake_parser.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the load's clock, in UTC",
    )
    intake_parser.set_defaults(command=_run_ingestion)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet tables"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output", help="where the job keeps its tables, if it has any"
    )
    job_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the job's clock, if it needs one"
    )
    job_parser.add_argument(
        "--run-id", help="the id of the quality run, if the job makes one"
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_file_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--numbered", action="store_true", help="the deliveries have a row_id column"
    )
    command.add_argument(
        "--one-line-records",
        action="store_true",
        help="no cell has a line break: split large files",
    )


def _build_deliveries(options: argparse.Namespace) -> DeliverySource:
    return DeliverySource(
        options.deliveries,
        options.numbered,
        NULL_MARKERS,
        line_breaks=not options.one_line_records,
    )


def _run_pipeline(options: argparse.Namespace) -> None:
    spark = get_session()
    _require_paths_exist(spark, options.deliveries)
    catalog_warehouse = LakePaths(options.output).warehouse(spark, options.database)
    dashboard = run_medallion(
        spark,
        _build_deliveries(options),
        options.output,
        rules_from(load_rules(spark, options.rules)),
        load_entities(spark, options.entities),
        as_of=options.as_of,
        run_id=options.run_id,
        warehouse=(
            JdbcWarehouse(spark, options.jdbc_url)
            if options.jdbc_url
            else catalog_warehouse
        ),
        start_at=options.start_at,
        use_rule_sql=True,
    )
    summarise_dashboard(dashboard).show(truncate=False)


def _import_files(options: argparse.Namespace) -> None:
    spark = get_session()
    sources = {
        "entities": (options.entities, load_entities),
        "fx_rates": (options.entities, load_fx_rates),
        "quality_rules": (options.rules, load_rules),
        "quality_log": (options.report, partial(read_report, schema=LOG_SCHEMA)),
        "claim_files": (options.claim_files, read_files),
        "kb_documents": (options.documents, read_markdown),
    }
    _require_paths_exist(spark, options.deliveries, options.report)
    for domain in DOMAINS if options.deliveries else ():
        bronze = _build_deliveries(options).take_in(
            spark, domain, f"{options.data_dir}/delivered/{domain.name}"
        )
        write_table(bronze, options.data_dir, f"bronze_{domain.name}")
    for name, (path, reader) in sources.items():
        if path:
            write_table(reader(spark, path), options.data_dir, name)


def _run_ingestion(options: argparse.Namespace) -> None:
    spark = get_session()
    _require_paths_exist(spark, options.landing)
    intake = Intake(
        spark,
        options.output,
        next(domain for domain in DOMAINS if domain.name == options.domain),
    )
    intake.load(options.landing, options.as_of)
    intake.ledger().orderBy("load_no", ascending=False).show(truncate=False)


def _require_paths_exist(spark: SparkSession, *paths: str | None) -> None:
    """Exit if a path does not exist. A mistyped path would read as zero rows and overwrite tables with empty ones."""
    for path in paths:
        if path and not folders.exists(spark, path):
            raise SystemExit(f"{path} does not exist")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = {
        name: value
        for name in ("output", "as_of", "run_id")
        if (value := getattr(options, name))
    }
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(f"{options.name} has no use for {', '.join(unsupported)}")
    result = job(get_session(), options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list_jobs(options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )
