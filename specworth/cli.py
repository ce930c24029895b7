"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from specworth.functions.draws import DEFAULT_SEED
from specworth.jobs.consolidation import consolidate_sales
from specworth.jobs.estimator import StoredCostModel, run_price_estimator
from specworth.jobs.ingest import MalformedExportError, ingest_csv
from specworth.jobs.publish import publish_analyses, build_report_analyses
from specworth.jobs.quote_desk import (
    QuoteStore,
    RefusedRequestError,
    quote_single_request,
)
from specworth.jobs.records import RecordTable
from specworth.jobs.report import run_sales_report
from specworth.jobs.restatement import YearlyRevenueTable
from specworth.jobs.whole_files import AtomicFileLoader
from specworth.plans.catalog import QUERIES
from specworth.schema import (
    OPTION_COLUMNS,
    COMPONENTS,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    SALES_SCHEMA,
)
from specworth.session import session_builder
from specworth.shares import DEFAULT_SHARES, Shares
from specworth.sources.store import OutOfOrderError
from specworth.sources.tables import read_parquet_stream
from specworth.sources.text_lines import read_numbered_lines, stream_lines
from specworth.streaming.feed import CorrectedOsRevenue, PriceRecordAlerts
from specworth.streaming.requests import OptionDemand, QuoteStream
from specworth.streaming.sales import (
    ExportLoader,
    Leaderboard,
    LiveCostModel,
    LiveInvestmentRanking,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming jobs with a Parquet file source: name -> (job class, input schema, CLI option names).
_STREAMING_TABLES = {
    "costs": (LiveCostModel, SALES_SCHEMA, ["shares"]),
    "leaderboard": (Leaderboard, SALES_SCHEMA, []),
    "ranking": (LiveInvestmentRanking, SALES_SCHEMA, ["seed"]),
    "demand": (OptionDemand, REQUEST_SCHEMA, []),
    "os-revenue": (CorrectedOsRevenue, FEED_SCHEMA, ["shares"]),
    "price-records": (PriceRecordAlerts, FEED_SCHEMA, []),
}

_EXPECTED_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    MalformedExportError,
    OutOfOrderError,
    RefusedRequestError,
)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyse CSV exports and replace the text report."""
    lines_df = run_sales_report(
        spark, args.exports, args.report, args.seed, args.shares, args.strict
    )
    print(f"wrote {lines_df.count()} data lines to {args.report}")


def estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and store the cost model, and price a table of configurations."""
    quotes_df = run_price_estimator(
        spark, args.exports, args.configs, args.output, args.shares, args.strict
    )
    priced_count, total_count = quotes_df.agg(count("est_price"), count("*")).first()
    print(
        f"priced {priced_count} of {total_count} configurations into {args.output}/quotes"
    )


def quote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price one configuration, item by item, from a stored cost model."""
    quote_single_request(StoredCostModel(spark, args.model), vars(args)).show(
        truncate=False
    )


def options(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the values that a stored cost model can price."""
    options_df = StoredCostModel(spark, args.model).options()
    selected_df = options_df.filter(
        col("field").isin(args.field or list(OPTION_COLUMNS))
    )
    for option in selected_df.orderBy("field", "position").toLocalIterator():
        print(f"{option.field}\t{option.value}")


def desk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quote a table of requests by brand from a stored cost model, and explain each refusal."""
    quote_store = QuoteStore(spark, args.output, StoredCostModel(spark, args.model))
    quote_store.answer(spark.read.parquet(args.requests))
    print(
        f"quoted {quote_store.quotes().count()} requests and refused {quote_store.refusals().count()}"
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unite the sales history, CSV exports and the feed in one table."""
    reconciliation_df = consolidate_sales(
        spark, args.sales, args.exports, args.feed, args.output
    )
    outcomes_df = reconciliation_df.groupBy("source", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )
    outcomes_df.orderBy("source", "outcome").show()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into a typed table."""
    if args.whole_files:
        loader = AtomicFileLoader(spark, args.output)
        loader.load(read_numbered_lines(spark, args.exports))
        accepted_count, file_count = (
            loader.manifest().agg(count_if("accepted"), count("*")).first()
        )
        print(f"accepted {accepted_count} of {file_count} files")
    else:
        valid_df, quarantine_df = ingest_csv(
            spark, args.exports, args.output, args.strict
        )
        print(
            f"loaded {valid_df.count()} rows and quarantined {quarantine_df.count()} lines"
        )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the report's analyses of a typed sales table as tables."""
    analyses = build_report_analyses(args.seed, args.shares)
    manifest_df = publish_analyses(
        spark.read.parquet(args.sales), args.output, analyses, args.run
    )
    manifest_df.orderBy("analysis").show(truncate=False)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of feed messages into the table of current sales records."""
    changes_df = RecordTable(spark, args.output).merge(spark.read.parquet(args.feed))
    print(f"inserted, updated or deleted {changes_df.count()} records")


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored cost model up to date with further feed messages."""
    model = StoredCostModel(spark, args.model)
    model.refresh(spark.read.parquet(args.feed))
    model.changes().orderBy(desc("added_rows")).show()


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate stored yearly revenue from the feed; the history is read on the first run only."""
    table = YearlyRevenueTable(spark, args.output)
    table.create(spark.read.parquet(args.sales))
    table.restate(spark.read.parquet(args.feed))
    table.restatements().orderBy(desc("added_rows")).show()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if args.job == "exports":
        job = ExportLoader(spark, args.output)
        stream_df = stream_lines(spark, args.inbox, args.files_per_batch)
    elif args.job == "quotes":
        model = StoredCostModel(spark, args.model or f"{args.output}/model").load()
        job = QuoteStream(spark, args.output, model)
        stream_df = read_parquet_stream(
            spark, args.inbox, REQUEST_SCHEMA, args.files_per_batch
        )
    else:
        job_class, schema, option_names = _STREAMING_TABLES[args.job]
        job = job_class(
            spark, args.output, **{name: getattr(args, name) for name in option_names}
        )
        stream_df = read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()
    job.result().show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _shares(text: str) -> Shares:
    try:
        return Shares.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "exports": {"help": "a CSV export, or a folder of them"},
    "report": {"help": "the text file to write"},
    "configs": {"help": "a Parquet table with the seven component columns"},
    "requests": {
        "help": "a Parquet table with request_id, the seven components and company"
    },
    "sales": {"help": "a Parquet table with the 13 sales columns"},
    "feed": {"help": "a Parquet table of feed messages"},
    "output": {"help": "the folder to keep the results in"},
    "model": {"help": "the model folder that the estimate command wrote"},
    "job": {"choices": ["exports", "quotes", *_STREAMING_TABLES]},
    "inbox": {"help": "the folder in which files arrive"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_dir": {
        "help": "the folder that holds laptop_sales.parquet and the other tables"
    },
    "--exports": {
        "help": "CSV exports to fit on; without them the stored model is used"
    },
    "--output": {
        "help": "write the result there as Parquet instead of showing its first rows"
    },
    "--model": {"help": "the cost model for the quotes job (default: OUTPUT/model)"},
    "--company": {"help": "the preferred brand, whose own overhead is then used"},
    "--field": {
        "choices": OPTION_COLUMNS,
        "action": "append",
        "help": "list only this field",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the forecasts' draws",
    },
    "--shares": {
        "type": _shares,
        "default": DEFAULT_SHARES,
        "help": "such as cpu=25,gpu=10",
    },
    "--strict": {"action": "store_true", "help": "fail on any malformed line"},
    "--whole-files": {
        "action": "store_true",
        "help": "accept or refuse each file as a whole",
    },
    "--run": {"type": int, "help": "start this run rather than finish the last one"},
    "--every": {
        "help": "keep running, with this pause between batches, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files into one batch",
    },
    **{f"--{component}": {"required": True} for component in COMPONENTS},
}

_COMMANDS: dict[Command, Sequence[str]] = {
    report: ["exports", "report", "--seed", "--shares", "--strict"],
    estimate: ["configs", "output", "--exports", "--shares", "--strict"],
    quote: ["model", *(f"--{component}" for component in COMPONENTS), "--company"],
    options: ["model", "--field"],
    desk: ["model", "requests", "output"],
    consolidate: ["sales", "exports", "feed", "output"],
    ingest: ["exports", "output", "--strict", "--whole-files"],
    publish: ["sales", "output", "--seed", "--shares", "--run"],
    merge: ["feed", "output"],
    refresh: ["feed", "model"],
    restate: ["sales", "feed", "output"],
    stream: [
        *("job", "inbox", "output"),
        *("--model", "--seed", "--shares", "--every", "--files-per-batch"),
    ],
    query: ["name", "data_dir", "--output"],
}


def _format_query_list() -> str:
    return "\n".join(
        f"{name:<31}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "specworth", description="Laptop sales and price analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("specworth").setLevel(logging.INFO)
    try:
        args.command(session_builder().getOrCreate(), args)
    except _EXPECTED_ERRORS as error:
        print(f"specworth: {error}", file=sys.stderr)
        return 1
    return 0
