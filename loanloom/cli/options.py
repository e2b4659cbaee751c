"""Shared command-line options and helpers that build objects from the parsed arguments."""

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from loanloom.jobs.silver import SILVER_TABLE
from loanloom.sources.database import Database
from loanloom.sources.delivery import Delivery, delivery_in_folder

Option = Callable[[ArgumentParser], object]


def option(*flags: str, **kwargs) -> Option:
    """Return a deferred ``add_argument`` call that can be applied to multiple parsers."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def path(flag: str, help_text: str) -> Option:
    return option(flag, required=True, metavar="PATH", help=help_text)


def day(flag: str, help_text: str, **kwargs) -> Option:
    return option(
        flag, type=date.fromisoformat, metavar="YYYY-MM-DD", help=help_text, **kwargs
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def key_value_option(flag: str, help_text: str) -> Option:
    """Return a repeatable option that takes one ``KEY=VALUE`` pair per occurrence."""
    return option(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def database_options(description: str, required: bool = True) -> tuple[Option, ...]:
    return (
        option("--db-url", required=required, help=f"JDBC address of {description}"),
        option(
            "--db-driver",
            metavar="CLASS",
            help="JDBC driver class; default: the usual one for the address",
        ),
        option("--db-user"),
        option(
            "--db-password-env",
            metavar="NAME",
            help="environment variable that holds the password",
        ),
        option(
            "--db-connections",
            type=int,
            default=8,
            help="parallel connections per table",
        ),
        key_value_option("--db-option", "further option of Spark's JDBC source"),
    )


COMMON_OPTIONS = (
    option("--log-dir", type=Path, help="local folder for the command's log file"),
    option(
        "--hive", action="store_true", help="keep catalog tables in the Hive metastore"
    ),
    key_value_option("--conf", "Spark setting"),
)
DELIVERY_OPTIONS = (
    path("--source-dir", "folder of the delivered CSV files"),
    option(
        "--infer-schema",
        action="store_true",
        help="take the columns from the header of the files",
    ),
    option(
        "--ignore-headers",
        action="store_true",
        help="take fields by position, whatever the header says",
    ),
)
BRONZE_DIR = path("--bronze-dir", "folder of the Bronze layer")
SILVER_DIR = path("--silver-dir", "folder of the Silver layer")
GOLD_DIR = path("--gold-dir", "folder of the Gold layer")
QUARANTINE_DIR = path("--quarantine-dir", "folder for bad lines and rejected rows")
OUTPUT_DIR = path("--output-dir", "folder for the results")
MODEL_DIR = path("--model-dir", "folder of the saved model and its scores")
CATALOG_TABLE = option("--table", default=SILVER_TABLE, help="catalog table for Silver")
WRITE_DATE = day("--ingest-date", "date to store the delivery under; default: today")
READ_DATE = day("--ingest-date", "date to read; default: the newest")
MART_SOURCE_OPTIONS = (
    option("--gold-dir", metavar="PATH", help="folder of the Gold layer"),
    *database_options("the mart database, to read instead of Gold", required=False),
)
STREAM_OPTIONS = (
    path("--input", "folder in which files arrive, by default Parquet"),
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: stop when caught up",
    ),
    option(
        "--files-per-batch",
        type=int,
        help="most input files that one micro-batch takes",
    ),
)


def database(args: Namespace) -> Database:
    """Build a ``Database`` from the parsed ``database_options``."""
    password = os.environ[args.db_password_env] if args.db_password_env else None
    return Database(
        args.db_url,
        args.db_user,
        password,
        args.db_connections,
        dict(args.db_option),
        args.db_driver,
    )


def build_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    """Build a ``Delivery`` from the parsed ``DELIVERY_OPTIONS``."""
    return delivery_in_folder(
        spark, args.source_dir, args.infer_schema, check_headers=not args.ignore_headers
    )


def parse_query_parameters(query: Callable, args: Namespace) -> dict[str, object]:
    """Parse CLI overrides for the optional parameters of ``query``, converting each to the type of its default."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    overrides = {"output_dir": args.output_dir} if "output_dir" in defaults else {}
    for name, text in args.set:
        if (default := defaults.get(name)) is None:
            raise ValueError(f"{query.__name__} has no parameter {name} to set")
        overrides[name] = (
            date.fromisoformat(text)
            if isinstance(default, date)
            else type(default)(text)
        )
    return overrides
