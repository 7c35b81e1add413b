"""Command-line interface with one subcommand per job. Paths ending in .csv are read as CSV, all others as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import SPELLING_STRATEGIES, CleaningSettings
from forecourt.operators.date_columns import DATE_PARSERS
from forecourt.operators.forest import ForestSettings
from forecourt.operators.segments import SEED, DEFAULT_NUM_SEGMENTS
from forecourt.operators.trend import HORIZON
from forecourt.plans import (
    cleaning,
    csv_intake,
    dashboard,
    forecasting,
    maintenance,
    profiling,
    revenue_model,
    segmentation,
    uploads,
)
from forecourt.runtime import remove_staged_tables
from forecourt.session import build_session
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import is_csv, read_path
from forecourt.streaming import feed, sales
from forecourt.streaming.runner import StreamJob, read_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _read_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_path(spark, path, SCHEMAS["vehicle_sales"])


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a table with any schema, and write an audit log and a quality summary."""
    settings = CleaningSettings(
        id_column=args.id_column,
        rules=dict(args.rule),
        formulas=dict(args.formula),
        spelling=args.spelling,
        dates=args.dates,
        day_first=args.day_first,
        missing_as_category=args.missing_as_category,
    )
    if is_csv(args.input):
        return cleaning.run_csv_cleaning(
            spark, args.input, settings, args.output
        ).summary
    return cleaning.run_cleaning(
        spark.read.parquet(args.input), settings, args.output
    ).summary


def _messy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of booked sales with injected data quality errors."""
    return cleaning.run_messy_export(
        _read_sales(spark, args.input), args.output, seed=args.seed
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the KPIs, the summaries and a flat export of the sales."""
    return dashboard.run_dashboard(
        _read_sales(spark, args.input), args.output, args.region
    )


def _segment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Segment the channels by their buying behaviour."""
    k = None if args.best_k else args.segments
    return segmentation.run_segmentation(
        _read_sales(spark, args.input), args.output, k, args.seed
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare the revenue models, and save the better one."""
    settings = ForestSettings(
        trees=args.trees, max_depth=args.max_depth, seed=args.seed
    )
    return revenue_model.run_training(
        _read_sales(spark, args.input), args.output, settings
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the revenue of quotes with a saved model."""
    return revenue_model.run_scoring(
        read_path(spark, args.input, SCHEMAS["sale_quotes"]), args.model, args.output
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast monthly revenue from its trend."""
    return forecasting.run_forecast(
        _read_sales(spark, args.input), args.output, args.by, args.horizon
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load uploaded files into a store, skipping those already loaded."""
    lines = read_path(spark, args.input, SCHEMAS["export_lines"])
    return uploads.run_incremental_load(lines, args.output, args.max_files).latest(
        "files"
    )


def _read_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read CSV files with arbitrary schemas into one table of fields, quarantining malformed records."""
    return csv_intake.run_csv_reading(spark, args.input, args.output)


def _clean_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV files with arbitrary schemas, treating each file as a separate table."""
    id_columns = spark.read.parquet(args.id_columns) if args.id_columns else None
    return csv_intake.run_cleaning_each_file(
        spark, args.input, args.output, id_columns, args.number_share
    )


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV files that are sales exports into a dated table, quarantining unparseable records."""
    return csv_intake.run_sales_load(spark, args.input, args.output)


def _clean_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean uploaded lines with arbitrary schemas, processing each header layout separately."""
    lines = read_path(spark, args.input, SCHEMAS["export_lines"])
    return uploads.run_cleaning_any_uploads(lines, args.output, args.number_share)


def _uploads_to_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, clean and report on uploaded files, reusing stages completed by a previous run."""
    return uploads.run_uploads_to_dashboard(
        read_path(spark, args.input, SCHEMAS["export_lines"]), args.output
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a feed of new sales and corrections into stored sales."""
    messages = read_path(spark, args.input, SCHEMAS["sale_feed"])
    booked = _read_sales(spark, args.booked)
    if args.by_month:
        return maintenance.run_month_refresh(
            maintenance.open_month_partitions(booked, args.output), messages
        )
    return maintenance.run_upsert(booked, messages, args.output)


def _get_required_option(args: argparse.Namespace, option: str) -> str:
    if not getattr(args, option):
        raise SystemExit(f"The job {args.job} needs --{option}")
    return getattr(args, option)


def _build_live_cleaning_job(
    raw_sales: DataFrame, args: argparse.Namespace
) -> StreamJob:
    history = _read_sales(raw_sales.sparkSession, _get_required_option(args, "history"))
    return sales.live_cleaning(
        raw_sales, sales.get_or_create_fill_values(history, args.output)
    )


# Streaming job name -> (table that defines the input schema, job factory taking the stream and the CLI arguments).
_STREAMS: dict[
    str, tuple[str, Callable[[DataFrame, argparse.Namespace], StreamJob]]
] = {
    "archive": ("sale_feed", lambda df, _: feed.message_archive(df)),
    "monthly-revenue": ("sale_feed", lambda df, _: feed.monthly_revenue(df)),
    "quality": ("sale_feed", lambda df, _: feed.quality_monitor(df)),
    "kpis": ("vehicle_sales", lambda df, _: sales.live_kpis(df)),
    "channel-features": (
        "vehicle_sales",
        lambda df, _: sales.live_channel_features(df),
    ),
    "clean": ("vehicle_sales_raw", _build_live_cleaning_job),
    "score": (
        "sale_quotes",
        lambda df, args: sales.live_scoring(df, _get_required_option(args, "model")),
    ),
}


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a stored table as Parquet files arrive in a directory."""
    table_name, build_job = _STREAMS[args.job]
    job = build_job(
        read_stream(spark, args.input, SCHEMAS[table_name], args.files_per_batch), args
    )
    job.start(args.output, args.every).awaitTermination()
    return job.result(args.output)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the library's public functions with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    plans = (
        cleaning,
        profiling,
        uploads,
        csv_intake,
        maintenance,
        dashboard,
        segmentation,
        forecasting,
        revenue_model,
    )
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return {
        name: function
        for module in (*plans, feed, sales)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__annotations__ == signature and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of the standard tables, and write its result as Parquet."""
    return OutputFolder(spark, args.output).table(
        args.name, discover_queries()[args.name](spark, args.input)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected COLUMN=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, epilog: str | None = None) -> Callable:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.add_argument("input", help="the file or folder to read")
        subparser.add_argument("output", help="the folder to write to")
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    add_arg = add_command("clean", _clean)
    add_arg("--id-column", help="a column to leave untouched")
    add_arg(
        "--rule",
        metavar="COLUMN=RULE",
        help="positive or non_negative; repeatable",
        **key_value_kwargs,
    )
    add_arg(
        "--formula",
        metavar="COLUMN=SQL",
        help="how to recompute a derived column; repeatable",
        **key_value_kwargs,
    )
    add_arg("--spelling", choices=SPELLING_STRATEGIES, default="title")
    add_arg("--dates", choices=DATE_PARSERS, default="free_form")
    add_arg("--day-first", action="store_true", help="read 09-04-2025 as 9 April")
    add_arg(
        "--missing-as-category",
        action="store_true",
        help="label missing text Nan instead of filling it",
    )

    add_command("messy", _messy)("--seed", type=int, default=SEED)
    add_command("dashboard", _dashboard)("--region", help="report on this region only")

    add_arg = add_command("segment", _segment)
    add_arg("--segments", type=int, default=DEFAULT_NUM_SEGMENTS)
    add_arg(
        "--best-k",
        action="store_true",
        help="let the silhouette choose the number of segments",
    )
    add_arg("--seed", type=int, default=SEED)

    add_arg = add_command("train", _train)
    add_arg("--trees", type=int, default=ForestSettings.trees)
    add_arg("--max-depth", type=int, default=ForestSettings.max_depth)
    add_arg("--seed", type=int, default=ForestSettings.seed)

    add_command("score", _score)(
        "--model", required=True, help="the folder 'model' that train wrote"
    )

    add_arg = add_command("forecast", _forecast)
    add_arg(
        "--by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="forecast each series of these columns",
    )
    add_arg("--horizon", type=int, default=HORIZON, help="months ahead")

    add_command("read-csv", _read_csv)
    add_arg = add_command("clean-files", _clean_files)
    add_arg(
        "--id-columns",
        help="a Parquet table of file_name and the id_column to leave untouched",
    )
    add_arg(
        "--number-share", type=float, default=1.0, help="what makes a column numeric"
    )
    add_command("load-sales", _load_sales)
    add_arg = add_command("clean-uploads", _clean_uploads)
    add_arg(
        "--number-share",
        type=float,
        default=uploads.UPLOAD_NUMERIC_THRESHOLD,
        help="what makes a column numeric",
    )
    add_command("load", _load)(
        "--max-files", type=int, help="stop after this many files"
    )
    add_command("uploads-to-dashboard", _uploads_to_dashboard)

    add_arg = add_command("upsert", _upsert)
    add_arg("--booked", required=True, help="the sales that a new store starts from")
    add_arg(
        "--by-month",
        action="store_true",
        help="keep one folder per month, and rewrite only touched months",
    )

    add_arg = add_command("stream", _stream)
    add_arg("--job", choices=_STREAMS, required=True)
    add_arg("--history", help="for clean: the booked sales to learn fill values from")
    add_arg("--model", help="for score: the folder of a saved model")
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; by default catch up and stop",
    )
    add_arg("--files-per-batch", type=int)

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    add_command("query", _query, f"queries:\n{query_help}")(
        "--name", choices=queries, metavar="NAME", required=True
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, log its outputs, and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(args.master).newSession()
    try:
        args.run(spark, args).show(truncate=40)
    finally:
        remove_staged_tables(spark)
