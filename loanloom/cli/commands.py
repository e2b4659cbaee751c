"""CLI command handlers. Each one calls a job with the parsed arguments."""

import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.cli import options
from loanloom.cli.options import Option, option
from loanloom.jobs import (
    bronze,
    daily,
    database_load,
    extracts,
    maintenance,
    marts,
    silver,
)
from loanloom.models import default_risk
from loanloom.operators import paging
from loanloom.plans import history, validation
from loanloom.plans.marts import CLIENT_VALUES, MART_KEYS
from loanloom.queries.index import discover_queries
from loanloom.schemas import (
    APPLICATION_SOURCE,
    CHANGE_FEED,
    CLIENT_ID,
    REGION,
    SNAPSHOTS,
    SOURCES,
)
from loanloom.sources.lake import DatePartitionedDataset, overwrite_and_read_table
from loanloom.streaming import applications as application_streams
from loanloom.streaming import history as history_streams
from loanloom.streaming.arrears import start_watchlist_stream
from loanloom.streaming.bronze import stream_file_paths, ingest_files, ingest_lines
from loanloom.streaming.portfolio import start_portfolio_stream
from loanloom.streaming.runner import read_stream

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def command(name: str, *command_options: Option) -> Callable[[Command], Command]:
    """Register the decorated function as a command. Its docstring becomes the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, command_options
        return handler

    return register


def _resolve_bronze_date(spark: SparkSession, args: Namespace) -> date:
    return (
        args.ingest_date
        or bronze.bronze_dataset(
            spark, args.bronze_dir, APPLICATION_SOURCE
        ).newest_date()
    )


def _read_bronze_sources(
    spark: SparkSession, args: Namespace, source_names: Sequence[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    return bronze.read_bronze(
        spark, args.bronze_dir, _resolve_bronze_date(spark, args), source_names
    )


def _read_applications(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_bronze_sources(spark, args, [APPLICATION_SOURCE])[APPLICATION_SOURCE]


def _has_gold_dir(args: Namespace) -> bool:
    if bool(args.gold_dir) == bool(args.db_url):
        raise ValueError("give either --gold-dir or --db-url")
    return bool(args.gold_dir)


def _read_stored_marts(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    if _has_gold_dir(args):
        return marts.read_gold(spark, args.gold_dir)
    return marts.read_published(spark, options.database(args))


def _read_mart_page(spark: SparkSession, args: Namespace) -> DataFrame:
    if _has_gold_dir(args):
        mart = marts.read_gold(spark, args.gold_dir)[args.mart]
        if args.after is None:
            return paging.one_page(mart, MART_KEYS[args.mart], args.page, args.size)
        return paging.page_after(mart, CLIENT_ID, args.after, args.size)
    if args.after is None:
        return marts.serve_page(
            spark, options.database(args), args.mart, args.page, args.size
        )
    return marts.serve_page_after(
        spark, options.database(args), args.mart, args.after, args.size
    )


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_stream(spark, args.input, table, args.files_per_batch)


@command(
    "load-sources",
    *options.DELIVERY_OPTIONS,
    options.QUARANTINE_DIR,
    *options.database_options("the source database"),
)
def load_sources(spark: SparkSession, args: Namespace) -> None:
    """Load the seven delivered CSV sources into the source database."""
    database_load.load_sources(
        spark,
        options.build_delivery(spark, args),
        options.database(args),
        args.quarantine_dir,
    )


@command(
    "load-applications",
    *options.DELIVERY_OPTIONS,
    options.QUARANTINE_DIR,
    *options.database_options("the mart database"),
)
def load_applications(spark: SparkSession, args: Namespace) -> None:
    """Load the delivered applications into the mart database."""
    database_load.load_applications(
        options.build_delivery(spark, args), options.database(args), args.quarantine_dir
    )


@command(
    "bronze",
    *options.DELIVERY_OPTIONS,
    options.BRONZE_DIR,
    options.QUARANTINE_DIR,
    options.WRITE_DATE,
    *options.database_options(
        "the source database, to take the applications from", required=False
    ),
    option(
        "--key-bounds",
        type=int,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="client keys to divide evenly",
    ),
    option(
        "--key-ranges", type=int, help="number of key ranges to extract in parallel"
    ),
    option(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of each source",
    ),
)
def ingest_bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest a delivery into Bronze. If a source fails, the others are still ingested before the command fails."""
    ingest_date = args.ingest_date or date.today()
    applications = None
    if args.db_url:
        applications = bronze.extract_applications(
            spark, options.database(args), args.key_bounds, args.key_ranges
        )
    delivery = options.build_delivery(spark, args)
    results = bronze.ingest(
        spark, delivery, args.bronze_dir, args.quarantine_dir, ingest_date, applications
    )
    bronze.raise_on_failures(results)
    for name in SOURCES if args.preview else ():
        print(name)
        bronze.bronze_dataset(spark, args.bronze_dir, name).read(ingest_date).show(
            args.preview
        )


@command(
    "silver",
    options.BRONZE_DIR,
    options.SILVER_DIR,
    options.QUARANTINE_DIR,
    options.READ_DATE,
    options.CATALOG_TABLE,
)
def build_silver(spark: SparkSession, args: Namespace) -> None:
    """Validate and enrich Bronze data for one ingest date, and write it to Silver and its catalog table."""
    ingest_date = _resolve_bronze_date(spark, args)
    sources = bronze.read_bronze(
        spark, args.bronze_dir, ingest_date, silver.SILVER_SOURCES
    )
    silver.build_silver(
        sources, args.silver_dir, args.quarantine_dir, ingest_date, args.table
    )


@command(
    "merge-changes",
    options.path("--feed", "Parquet table of all changes since the ingest date"),
    options.BRONZE_DIR,
    options.SILVER_DIR,
    options.READ_DATE,
    options.day(
        "--as-of", "later date to store the merged Silver under", required=True
    ),
    options.CATALOG_TABLE,
)
def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into the Silver data for an ingest date, and replace the catalog table."""
    ingest_date = _resolve_bronze_date(spark, args)
    feed = spark.read.schema(CHANGE_FEED).parquet(args.feed)
    sources = bronze.read_bronze(
        spark, args.bronze_dir, ingest_date, silver.SILVER_SOURCES
    )
    silver.merge_change_feed(feed, sources, args.silver_dir, ingest_date, args.as_of)
    silver.publish_to_catalog(spark, args.silver_dir, args.as_of, args.table)


@command(
    "publish",
    options.SILVER_DIR,
    options.READ_DATE,
    *options.database_options("the mart database"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Build the three marts from Silver and replace them in the mart database."""
    marts.publish_marts(
        silver.read_silver(spark, args.silver_dir, args.ingest_date),
        options.database(args),
    )


@command("export", options.GOLD_DIR, *options.database_options("the mart database"))
def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the three marts from the mart database to Gold."""
    marts.export_gold(spark, options.database(args), args.gold_dir)


@command(
    "daily",
    *options.DELIVERY_OPTIONS,
    options.path(
        "--lake-dir", "folder that holds bronze, silver, gold, quarantine and runs"
    ),
    options.WRITE_DATE,
    options.CATALOG_TABLE,
    option(
        "--start-over",
        action="store_true",
        help="also repeat finished stages, e.g. after a new delivery",
    ),
)
def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Process one delivery through Bronze, Silver and Gold. Rerun to resume an interrupted run."""
    lake = daily.LakeFolders.under(args.lake_dir)
    ingest_date = args.ingest_date or date.today()
    daily.run_daily(
        spark,
        options.build_delivery(spark, args),
        lake,
        ingest_date,
        args.table,
        args.start_over,
    )


@command("dashboard", *options.MART_SOURCE_OPTIONS, options.OUTPUT_DIR)
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build and write the six dashboard summary tables from the marts."""
    marts.refresh_dashboard(_read_stored_marts(spark, args), args.output_dir)


@command(
    "page",
    option("mart", choices=list(MART_KEYS)),
    *options.MART_SOURCE_OPTIONS,
    option("--page", type=int, default=1),
    option("--size", type=int, default=paging.DEFAULT_SIZE),
    option(
        "--after",
        type=int,
        metavar="CLIENT",
        help="go on after this client instead of at a page number",
    ),
)
def print_page(spark: SparkSession, args: Namespace) -> None:
    """Print one page of a mart as JSON."""
    pagination = {"page": args.page} if args.after is None else {"after": args.after}
    # Stream rows to stdout to avoid collecting an arbitrarily large page on the driver.
    rows = _read_mart_page(spark, args).toLocalIterator()
    print(
        json.dumps({**pagination, "size": args.size, "data": []}).removesuffix("]}"),
        end="",
    )
    for index, row in enumerate(rows):
        print(", " if index else "", json.dumps(row.asDict()), sep="", end="")
    print("]}")


@command(
    "compact",
    options.path(
        "--dataset-dir",
        "folder of a dataset that is partitioned by year, month and day",
    ),
    option("--files-per-date", type=int, default=4),
    option("--rows-per-file", type=int, default=1_000_000),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each date partition of a dataset without changing its rows."""
    maintenance.compact(
        DatePartitionedDataset(spark, args.dataset_dir),
        args.files_per_date,
        args.rows_per_file,
    )


@command(
    "erase",
    options.path("--feed", "Parquet table of application changes"),
    options.BRONZE_DIR,
)
def erase_clients(spark: SparkSession, args: Namespace) -> None:
    """Erase clients from all Bronze partitions if their latest change is a delete."""
    maintenance.erase_clients(
        spark.read.schema(CHANGE_FEED).parquet(args.feed), args.bronze_dir
    )


@command("wide-risk", options.BRONZE_DIR, options.GOLD_DIR, options.READ_DATE)
def build_wide_risk(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the wide risk mart in Gold with indicators from all six history tables."""
    sources = _read_bronze_sources(spark, args)
    clients = validation.valid_applications(
        sources[APPLICATION_SOURCE], [*CLIENT_VALUES, REGION]
    )
    marts.store_gold(
        history.build_wide_risk_mart(clients, sources),
        args.gold_dir,
        history.WIDE_RISK_MART,
    )


_EXTRACTS_OPTION = options.path(
    "--extracts", "Parquet table of full extracts with their ingest_date"
)


@command(
    "backfill",
    _EXTRACTS_OPTION,
    options.GOLD_DIR,
    options.day("--rebuild", "dates to redo", nargs="+", default=[]),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the portfolio mart for every unprocessed extract date."""
    extracts.backfill_portfolio(
        spark.read.schema(SNAPSHOTS).parquet(args.extracts), args.gold_dir, args.rebuild
    )


@command("history", _EXTRACTS_OPTION, options.SILVER_DIR)
def update_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new extracts into the stored SCD Type 2 client history."""
    extracts.update_history(
        spark.read.schema(SNAPSHOTS).parquet(args.extracts), args.silver_dir
    )


@command(
    "train-default-model", options.BRONZE_DIR, options.MODEL_DIR, options.READ_DATE
)
def train_default_model(spark: SparkSession, args: Namespace) -> None:
    """Train and save the default-risk model, score all clients, and record holdout metrics."""
    clients = default_risk.build_client_features(_read_bronze_sources(spark, args))
    default_risk.train(clients, args.model_dir)
    default_risk.record_holdout_metrics(
        default_risk.score(clients, args.model_dir), args.model_dir
    )


@command(
    "score-default-model", options.BRONZE_DIR, options.MODEL_DIR, options.READ_DATE
)
def score_default_model(spark: SparkSession, args: Namespace) -> None:
    """Score one ingest date's clients with the saved default-risk model, and write each score's reason codes."""
    clients = default_risk.build_client_features(_read_bronze_sources(spark, args))
    default_risk.score(clients, args.model_dir)
    overwrite_and_read_table(
        default_risk.get_reason_codes(clients, args.model_dir),
        args.model_dir,
        "reasons",
    )


@command(
    "stream-bronze",
    *options.STREAM_OPTIONS,
    option(
        "--csv",
        action="store_true",
        help="the arriving files are CSV sources, not Parquet tables of lines",
    ),
    options.BRONZE_DIR,
    options.QUARANTINE_DIR,
    options.WRITE_DATE,
)
def stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append incoming CSV lines to Bronze with exactly-once semantics."""
    if args.csv:
        ingest = ingest_files
        input_stream = stream_file_paths(spark, args.input, args.files_per_batch)
    else:
        ingest = ingest_lines
        input_stream = _read_input_stream(spark, args, "csv_lines")
    ingest(
        input_stream, args.bronze_dir, args.quarantine_dir, args.ingest_date, args.every
    ).awaitTermination()


@command("stream-applications", *options.STREAM_OPTIONS, options.OUTPUT_DIR)
def stream_applications(spark: SparkSession, args: Namespace) -> None:
    """Maintain each client's current application from the change feed."""
    feed = _read_input_stream(spark, args, "application_feed")
    application_streams.start_applications_stream(
        feed, args.output_dir, args.every
    ).awaitTermination()


@command("stream-intake", *options.STREAM_OPTIONS, options.OUTPUT_DIR)
def stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of accepted, rejected, deleted and late changes."""
    feed = _read_input_stream(spark, args, "application_feed")
    application_streams.monitor_intake(
        feed, args.output_dir, args.every
    ).awaitTermination()


@command(
    "stream-portfolio",
    *options.STREAM_OPTIONS,
    options.BRONZE_DIR,
    options.READ_DATE,
    options.OUTPUT_DIR,
)
def stream_portfolio(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the portfolio mart, starting from the applications in Bronze."""
    feed = _read_input_stream(spark, args, "application_feed")
    start_portfolio_stream(
        feed, _read_applications(spark, args), args.output_dir, args.every
    ).awaitTermination()


@command("stream-payments", *options.STREAM_OPTIONS, options.OUTPUT_DIR)
def stream_payments(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each client's payment measures."""
    payments = _read_input_stream(spark, args, "installments_payments")
    history_streams.start_payment_measures_stream(
        payments, args.output_dir, args.every
    ).awaitTermination()


@command(
    "stream-bureau",
    *options.STREAM_OPTIONS,
    options.BRONZE_DIR,
    options.READ_DATE,
    options.OUTPUT_DIR,
)
def stream_bureau(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the credit bureau measures and marketing list for the clients in Bronze."""
    reports = _read_input_stream(spark, args, "bureau")
    applications = _read_applications(spark, args)
    history_streams.start_bureau_stream(
        reports, applications, args.output_dir, args.every
    ).awaitTermination()


@command(
    "stream-arrears",
    *options.STREAM_OPTIONS,
    options.path("--cards", "like --input, for cards"),
    options.OUTPUT_DIR,
)
def stream_arrears(spark: SparkSession, args: Namespace) -> None:
    """Maintain the arrears watchlist from POS loan, cash loan and credit card statements."""
    cards = read_stream(spark, args.cards, "credit_card_balance", args.files_per_batch)
    start_watchlist_stream(
        _read_input_stream(spark, args, "pos_cash_balance"),
        cards,
        args.output_dir,
        args.every,
    ).awaitTermination()


@command(
    "query",
    option(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    options.path(
        "--data-dir",
        "the Bronze layer, or a folder with each input table as <name>.parquet",
    ),
    option(
        "--output-dir",
        metavar="PATH",
        help="store the result under results/<name> instead of printing it",
    ),
    options.key_value_option("--set", "parameter of the query, e.g. page=3"),
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = discover_queries()[args.name]
    result = query(spark, args.data_dir, **options.parse_query_parameters(query, args))
    if args.output_dir:
        overwrite_and_read_table(result, f"{args.output_dir}/results", args.name)
    else:
        result.show()
