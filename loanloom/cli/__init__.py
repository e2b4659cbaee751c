"""Command-line interface. Run with ``python -m loanloom <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from loanloom.cli import options
from loanloom.cli.commands import COMMANDS
from loanloom.session import build_session

log = logging.getLogger("loanloom")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom", description="Consumer-credit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, command_options) in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for add_option in (*command_options, *options.COMMON_OPTIONS):
            add_option(subparser)
        subparser.set_defaults(run=handler)
    return parser


@contextmanager
def _configure_logging(log_dir: Path | None, command: str) -> Iterator[None]:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_dir:
        log_dir.mkdir(parents=True, exist_ok=True)
        handlers.append(
            logging.FileHandler(log_dir / f"{command}.log", encoding="utf-8")
        )
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
        log.addHandler(handler)
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", command, error)
        raise
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    with _configure_logging(args.log_dir, args.command):
        args.run(
            build_session(f"loanloom {args.command}", dict(args.conf), args.hive), args
        )
        log.info("%s finished", args.command)
