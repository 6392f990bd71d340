"""The command line: run a job, a stream or a single query on a data folder."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation

from tunesift import jobs, plans, streaming
from tunesift.session import build_session
from tunesift.sources.outputs import get_output_folder

_COMMAND_OPTIONS = {
    "k": (int, "the number of clusters that a study explains"),
    "kmeans_k": (int, "the k-means clusters that cluster_choice_job takes"),
    "ward_k": (int, "the Ward clusters that cluster_choice_job takes"),
    "radius": (float, "the DBSCAN radius to explain"),
    "seed": (int, "the seed of a study's random choices"),
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find all public jobs, streams and queries that require only ``spark`` and ``data_dir``."""
    commands = {}
    for package in (jobs, streaming, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and required == ["spark", "data_dir"]:
                    commands[name] = function
    return commands


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunesift", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="list the jobs, streams and queries")
    run_parser = subparsers.add_parser("run", help="run one of them")
    run_parser.add_argument(
        "name", choices=names, metavar="NAME", help="a name from 'tunesift list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the catalogue's tables"
    )
    run_parser.add_argument("--output", help="folder in which to publish the results")
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the library's default; may be repeated",
    )
    for name, (arg_type, help_text) in _COMMAND_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    commands = discover_commands()
    parser = _build_parser(list(commands))
    args = parser.parse_args(argv)
    if args.action == "list":
        for name, function in commands.items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunesift").setLevel(logging.INFO)
    function = commands[args.name]
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: value
        for name in _COMMAND_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        parser.error(f"{args.name} doesn't take {', '.join(unsupported)}")
    spark = build_session(args.master, dict(args.conf))
    if "report" in parameters:
        kwargs["report"] = Observation()
    if "output_dir" in parameters:
        result = function(spark, args.data, args.output, **kwargs)
    else:
        result = function(spark, args.data, **kwargs)
        # An Observation only counts the rows an action processes, so materialize the full result.
        if args.output or "report" in kwargs:
            with get_output_folder(spark, args.output, args.name).replace() as run:
                run.write(args.name, result)
            result = run.read(args.name)
    if args.show:
        result.show(args.show)
    for name, count in kwargs["report"].get.items() if "report" in kwargs else ():
        print(f"{name}: {count}")
