"""Runs one storelens job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.forecasting.cohorts import Boosting, Split
from storelens.functions.bands import RED
from storelens.jobs import demand, exploration, gate, kpis, load, refresh, star_schema
from storelens.queries.catalog import all_queries
from storelens.runtime.session import build_session
from storelens.runtime.staging import cleanup_scratch
from storelens.sources.sinks import write_table
from storelens.sources.tables import DataFolder, read_table, read_table_stream
from storelens.streaming import ingest, live_kpis, merges, monitors

EXIT_QUALITY_GATE_FAILED = 3
DEFAULT_BATCH_BYTES = 8 << 30

BATCH_JOBS = {
    "load": load.run,
    "kpis": kpis.run,
    "explore": exploration.run,
    "plan": demand.run_plan,
    "star": star_schema.run,
}

TRAINING_JOBS = {"forecast": demand.run, "refresh": refresh.run}

STREAM_JOBS = {
    "ingest": ingest.CsvIngest,
    "routing": monitors.StoreWeekRouting,
    "duplicates": monitors.DuplicateMonitor,
    "index": live_kpis.WeeklyRevenueIndex,
    "accuracy": live_kpis.ForecastAccuracy,
}

# Maps each merge job to its target table class and source table name.
MERGE_JOBS = {
    "store_days": (merges.StoreDays, "store_sales"),
    "current_forecasts": (merges.CurrentForecasts, "forecasts"),
    "growth": (merges.MonthlyGrowth, "store_sales"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storelens").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = args.action(spark, args)
        result_df.show(truncate=60)
        gate_failed = (
            args.command in ("gate", "refresh") and result_df.first().gate_status == RED
        )
        return EXIT_QUALITY_GATE_FAILED if gate_failed else 0
    except star_schema.QualityGateError as exc:
        logging.getLogger(__name__).error("Nothing was published: %s.", exc)
        return EXIT_QUALITY_GATE_FAILED
    finally:
        cleanup_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, doc_source: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source or action)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="the folder to write under"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, job in BATCH_JOBS.items():
        add_command(name, _run_batch, job)
    gate_parser = add_command("gate", _run_gate, gate.run)
    gate_parser.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="carry unknown CSV columns along",
    )
    training_parsers = [
        add_command(name, _run_training, job) for name, job in TRAINING_JOBS.items()
    ]
    for subparser in (
        *training_parsers,
        add_command("evaluate", _run_evaluation, demand.run_evaluation),
    ):
        subparser.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            default=Split.cutoff,
            help="the first test day",
        )
    for subparser in training_parsers:
        subparser.add_argument(
            "--trees",
            type=int,
            default=Boosting.trees,
            help="the size of each cohort model",
        )

    query = add_command("query", _run_query)
    stream = add_command("stream", _run_stream)
    merge = add_command("merge", _run_merge)
    for subparser in (query, stream, merge):
        subparser.add_argument(
            "--forecasts",
            help="a forecast table to use instead of the planners', such as a model's",
        )
    _add_name_argument(query, all_queries())
    _add_name_argument(stream, STREAM_JOBS)
    stream.add_argument(
        "--follow",
        action="store_true",
        help="keep running, instead of stopping once caught up",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="how much one batch may read",
    )
    _add_name_argument(
        merge, {name: table_cls for name, (table_cls, _) in MERGE_JOBS.items()}
    )
    merge.add_argument(
        "--load-id",
        required=True,
        help="names the load, so that repeating it changes nothing",
    )
    return parser


def _add_name_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add a positional `name` argument and describe each choice in the help epilog."""
    parser.add_argument(
        "name", choices=choices, metavar="NAME", help="one of the names below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(choice).splitlines()[0]}"
        for name, choice in choices.items()
    )


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return BATCH_JOBS[args.command](spark, args.input, args.output)


def _run_gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return gate.run(spark, args.input, args.output, keep_extras=args.keep_extra_columns)


def _run_evaluation(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return demand.run_evaluation(spark, args.input, args.output, Split(args.cutoff))


def _run_training(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    split = Split(args.cutoff)
    boosting = Boosting(args.trees)
    return TRAINING_JOBS[args.command](
        spark, args.input, args.output, split=split, boosting=boosting
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query and write the result as a Parquet table."""
    return write_table(
        all_queries()[args.name](spark, _resolve_data_folder(args)),
        f"{args.output}/{args.name}",
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job to process new files in its input tables."""
    job = STREAM_JOBS[args.name](spark, f"{args.output}/{args.name}")
    writer = job.writer(
        *(
            read_table_stream(spark, _resolve_data_folder(args), name, args.batch_bytes)
            for name in job.inputs
        )
    )
    (
        writer if args.follow else writer.trigger(availableNow=True)
    ).start().awaitTermination()
    return job.result()


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the input rows into a target table as a single load."""
    table_cls, source_table = MERGE_JOBS[args.name]
    target_table = table_cls(spark, f"{args.output}/{args.name}")
    target_table.merge(
        read_table(spark, _resolve_data_folder(args), source_table), args.load_id
    )
    return target_table.read()


def _resolve_data_folder(args: argparse.Namespace) -> str:
    return (
        DataFolder(args.input, forecasts=args.forecasts)
        if args.forecasts
        else args.input
    )
