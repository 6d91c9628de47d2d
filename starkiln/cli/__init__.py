"""Run one warehouse job: ``starkiln GROUP COMMAND --option value ...``.

Each command is a public function in its group's module. Parameters after ``spark`` become
command-line options, and the return value is printed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from starkiln.cli import customers, lake, ledger, report, stream, table, warehouse
from starkiln.cli.options import OPTIONS
from starkiln.errors import JobError
from starkiln.session import job_session
from starkiln.sources.files import write_parquet

log = logging.getLogger(__name__)

GROUPS = (lake, warehouse, customers, ledger, table, report, stream)

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the job rejected its input or failed a check."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the command selected by ``argv``, print or write its result and return the exit code."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starkiln").setLevel(logging.INFO)
    try:
        result = command(job_session(), **options)
    except JobError as error:
        log.error("%s", error)
        return 1

    if output_path:
        write_parquet(result, output_path)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all groups and commands."""
    parser = argparse.ArgumentParser(
        prog="starkiln", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="GROUP")
    for module in GROUPS:
        group_parser = subparsers.add_parser(
            module.__name__.rpartition(".")[2], help=module.__doc__
        )
        add_commands(group_parser, module, OPTIONS)
    return parser


def add_commands(
    parser: argparse.ArgumentParser, module: ModuleType, options: Mapping
) -> None:
    """Add a subcommand per public function. ``options`` maps parameter names to argparse kwargs."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            docstring = inspect.getdoc(function)
            help_kwargs = {"help": docstring.splitlines()[0], "description": docstring}
            _add_options(
                subparsers.add_parser(_to_kebab_case(name), **help_kwargs),
                function,
                options,
            )


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, options: Mapping
) -> None:
    signature = inspect.signature(command)
    for parameter in list(signature.parameters.values())[1:]:
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **options[parameter.name], **kwargs
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    parser.set_defaults(command=command)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
