"""Command-line interface.

The exit code is 0 on success, 1 if a data quality check failed, 2 for invalid arguments and 3 for a
runtime error, so that a scheduler can distinguish an unstable build from a failed one.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs import discover_jobs
from tallyward.operators import compare
from tallyward.operators.conversion import normalize
from tallyward.plans.audits.configured import (
    DEFAULT_MARKERS,
    quarantine_by_rules,
    run_configured_suite,
)
from tallyward.plans.audits.external import audit_database, audit_partner_marts
from tallyward.plans.audits.marts import audit_copy, open_copy
from tallyward.plans.layers import ENTITIES, normalized_layer
from tallyward.plans.marts.catalog import MARTS, SHIPPED_MARTS
from tallyward.plans.pages.reconciliation import reconcile_report, reconcile_report_day
from tallyward.plans.rosters.validation import (
    validate_roster_files,
    validate_roster_path,
)
from tallyward.plans.warehouse.runs import nightly_load_and_audit, warehouse_end_to_end
from tallyward.plans.warehouse.synthetic import SyntheticDataGenerator
from tallyward.quality.mappings import get_mapped_target_columns
from tallyward.schemas import PARTNER_VISITS
from tallyward.session import build_session
from tallyward.sources import folders
from tallyward.sources.database import Database
from tallyward.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

SUCCESS, BAD_DATA, BROKEN_RUN = 0, 1, 3

_MAX_DISPLAY_ROWS = 60
_FAILED_CONDITION = "status = 'failed'"
_MART_PATH_OPTIONS = ("--avg-mart", "--cost-mart", "--min-mart")
_MARTS_BY_NAME = {mart.spec.name: mart for mart in MARTS}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(build_session(args.master), args)
    except Exception:
        log.exception("The run broke.")
        return BROKEN_RUN


def _generate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write synthetic source tables to a new input directory."""
    visits_per_day = tuple(args.visits_per_day)
    source = SyntheticDataGenerator(
        args.patients, args.seed, args.first_day, args.last_day, visits_per_day
    ).source_layer(spark)
    for entity in ENTITIES:
        source[entity].write.parquet(entity.source.input_path(args.output))
    return SUCCESS


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest and normalize the source data, publish the marts and write the weekly report."""
    return _show_and_get_exit_code(
        warehouse_end_to_end(spark, args.input, args.warehouse, args.cutoff).orderBy(
            "row_no"
        )
    )


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run an incremental load, republish, and audit every layer and mart."""
    summary_df = nightly_load_and_audit(spark, args.input, args.warehouse, args.cutoff)
    return _show_and_get_exit_code(summary_df, bad_if="verdict <> 'success'")


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the configured rules tagged with any of the given markers."""
    results_df = run_configured_suite(
        spark, args.input, args.output, args.marker or DEFAULT_MARKERS
    )
    exit_code = _show_and_get_exit_code(results_df, bad_if=_FAILED_CONDITION)
    return exit_code if results_df.filter("status = 'error'").isEmpty() else BROKEN_RUN


def _validate_rosters(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate rosters read from the table of raw lines or from CSV files."""
    if args.csv:
        return _show_and_get_exit_code(
            validate_roster_path(spark, args.csv, args.output), bad_if=_FAILED_CONDITION
        )
    return _show_and_get_exit_code(
        validate_roster_files(spark, args.input, args.output), bad_if=_FAILED_CONDITION
    )


def _validate_reports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the stored report pages with their mart snapshots."""
    if args.day:
        results_df = reconcile_report_day(spark, args.input, args.output, args.day)
    else:
        results_df = reconcile_report(spark, args.input, args.output)
    return _show_and_get_exit_code(results_df, bad_if="verdict <> 'equal'")


def _audit_mart(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the mart at the given path against the normalized layer."""
    mart = _MARTS_BY_NAME[args.mart]
    mart_copy = open_copy(spark, mart, args.path)
    mapped_columns = (
        get_mapped_target_columns(_read_yaml(args.mapping), args.mart)
        if args.mapping
        else ()
    )
    results_df = audit_copy(
        mart_copy,
        mart,
        mart.compute(normalized_layer(spark, args.input)),
        mapped_columns,
    )
    return _show_and_get_exit_code(
        folders.save_result(results_df, args.output, f"{args.mart}_results"),
        bad_if=_FAILED_CONDITION,
    )


def _audit_database(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the layers stored in a database and the marts published from them."""
    settings = {
        "user": args.user,
        "password": args.password_env and os.environ[args.password_env],
    }
    credentials = {name: value for name, value in settings.items() if value is not None}
    database = Database(args.url, credentials, args.connections)
    paths = [args.avg_mart, args.cost_mart, args.min_mart]
    marts = MARTS if args.all_types else SHIPPED_MARTS
    return _show_and_get_exit_code(
        audit_database(spark, database, paths, args.cutoff, args.output, marts),
        bad_if=_FAILED_CONDITION,
    )


def _audit_partners(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit partner-built marts against the partners' visits and column mappings."""
    PARTNER_VISITS.require_columns(spark, args.input)
    layer = normalized_layer(spark, args.input).with_visits(
        PARTNER_VISITS.read(spark, args.input)
    )
    paths = [args.avg_mart, args.cost_mart, args.min_mart]
    results_df = audit_partner_marts(
        layer, paths, spark.read.parquet(args.mapping), args.output
    )
    return _show_and_get_exit_code(results_df, bad_if=_FAILED_CONDITION)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Split a table into valid and quarantined rows using its configured rules."""
    result_df = quarantine_by_rules(
        spark, args.input, args.output, args.dataset, args.marker or DEFAULT_MARKERS
    )
    return _show_and_get_exit_code(
        result_df.groupBy("failed_rules").count(), bad_if="size(failed_rules) > 0"
    )


def _diff(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare two Parquet tables by whole rows, or cell by cell if join keys are given."""
    source_df, target_df = (
        normalize(spark.read.parquet(path)) for path in (args.source, args.target)
    )
    schema_diffs = compare.structure_differences(source_df, target_df)
    if schema_diffs:
        print(*schema_diffs, sep="\n")
        return BAD_DATA
    if args.key:
        value_columns = [name for name in source_df.columns if name not in args.key]
        diff_df = compare.differing_pairs(source_df, target_df, args.key, value_columns)
    else:
        diff_df = compare.differing_rows(source_df, target_df)
    return _show_and_get_exit_code(
        folders.save_result(diff_df, args.output, "differences"), bad_if="true"
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job by name and save its output as the "result" table."""
    job = discover_jobs()[args.name]
    job_options = {
        "output_dir": args.output,
        "cutoff": args.cutoff,
        "pace": TriggerConfig(every=args.every),
    }
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        args.input,
        **{k: v for k, v in job_options.items() if k in job_params and v is not None},
    )
    return _show_and_get_exit_code(
        folders.save_result(result_df, args.output, "result")
    )


def _show_and_get_exit_code(df: DataFrame, bad_if: str = "false") -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return SUCCESS if df.filter(bad_if).isEmpty() else BAD_DATA


def _read_yaml(path: Path) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Mapping files need PyYAML: install tallyward[yaml]."
        ) from error
    return yaml.safe_load(path.read_text(encoding="utf-8")) or {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    dir_help = {
        "--input": "folder of the input tables, each as NAME.parquet",
        "--warehouse": "folder in which the warehouse lives",
        "--output": "folder to write into",
        **dict.fromkeys(
            _MART_PATH_OPTIONS,
            "folder of that mart; if it is missing, its checks are skipped",
        ),
    }

    def add_command(
        name: str, command: Command, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in dir_options:
            subparser.add_argument(
                option, required=True, metavar="DIR", help=dir_help[option]
            )
        return subparser

    def day(text: str) -> date:
        return date.fromisoformat(text)

    subparser = add_command("generate", _generate, "--output")
    subparser.add_argument(
        "--patients", type=int, default=SyntheticDataGenerator.patient_count
    )
    subparser.add_argument("--seed", type=int, default=SyntheticDataGenerator.seed)
    subparser.add_argument(
        "--first-day", type=day, default=SyntheticDataGenerator.first_day
    )
    subparser.add_argument(
        "--last-day", type=day, default=SyntheticDataGenerator.last_day
    )
    subparser.add_argument(
        "--visits-per-day",
        type=int,
        nargs=2,
        default=SyntheticDataGenerator.visits_per_day,
    )

    for name, command in {"build": _build, "nightly": _run_nightly}.items():
        subparser = add_command(name, command, "--input", "--warehouse")
        subparser.add_argument(
            "--cutoff", type=day, default=date.today(), help="last visit day to load"
        )

    subparser = add_command("checks", _run_checks, "--input", "--output")
    subparser.add_argument(
        "--marker", action="append", help=f"default: {', '.join(DEFAULT_MARKERS)}"
    )

    input_group = add_command(
        "rosters", _validate_rosters, "--output"
    ).add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", metavar="DIR", help=dir_help["--input"])
    input_group.add_argument(
        "--csv", metavar="PATH", help="a CSV file, a folder of them or a glob"
    )

    subparser = add_command("reports", _validate_reports, "--input", "--output")
    subparser.add_argument(
        "--day", type=day, help="compare only this day, not the latest week"
    )

    subparser = add_command("audit-mart", _audit_mart, "--input", "--output")
    subparser.add_argument("mart", choices=list(_MARTS_BY_NAME))
    subparser.add_argument("path", help="the mart's folder")
    subparser.add_argument(
        "--mapping", type=Path, help="YAML file that lists the required columns"
    )

    subparser = add_command(
        "audit-database", _audit_database, *_MART_PATH_OPTIONS, "--output"
    )
    subparser.add_argument("--url", required=True, help="the database's JDBC URL")
    subparser.add_argument("--user")
    subparser.add_argument(
        "--password-env", metavar="NAME", help="environment variable with the password"
    )
    subparser.add_argument(
        "--connections", type=int, default=Database.connections, help="for each table"
    )
    subparser.add_argument(
        "--cutoff",
        type=day,
        default=date.today(),
        help="last visit day that was loaded",
    )
    subparser.add_argument(
        "--all-types", action="store_true", help="the average mart may hold Urgent Care"
    )

    subparser = add_command(
        "audit-partners", _audit_partners, "--input", *_MART_PATH_OPTIONS, "--output"
    )
    subparser.add_argument(
        "--mapping",
        required=True,
        help="Parquet table of the partners' column mappings",
    )

    subparser = add_command("quarantine", _quarantine, "--input", "--output")
    subparser.add_argument("dataset", help="the table to split, such as src_visits")
    subparser.add_argument(
        "--marker", action="append", help=f"default: {', '.join(DEFAULT_MARKERS)}"
    )

    subparser = add_command("diff", _diff, "--output")
    subparser.add_argument("source")
    subparser.add_argument("target")
    subparser.add_argument(
        "--key", action="append", help="a column that pairs the rows"
    )

    subparser = add_command("job", _run_job, "--input", "--output")
    subparser.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of %(choices)s",
    )
    subparser.add_argument("--cutoff", type=day, help="for jobs that take one")
    subparser.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    return parser
