"""Command-line interface: one subcommand per query, job and stream, plus `init` and `status` for a store."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from typing import Any, get_args, get_origin

from tenderloom.catalog import PLANS, Plan
from tenderloom.plans.maintenance import start_empty
from tenderloom.session import start_session
from tenderloom.settings import Rules, Run
from tenderloom.sources.store import Store
from tenderloom.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenderloom").setLevel(logging.INFO)
    spark = start_session(args.master)

    if args.command == "init":
        start_empty(Store(spark, args.data, args.store))
        return
    if args.command == "status":
        store = Store(spark, args.data, args.store)
        status = {
            "tables": {table: store.paths(table) for table in store.tables},
            "latest_steps": store.history(),
        }
        print(json.dumps(status, indent=2))
        return

    plan = PLANS[args.command]
    options = {
        option.name: (
            TriggerConfig(args.every, args.files_per_batch)
            if option.annotation is TriggerConfig
            else getattr(args, option.name)
        )
        for option in _get_plan_options(plan)
    }
    result_df = plan(
        spark,
        args.data,
        Run(args.as_of, args.store, Rules(**dict(args.rule)), args.run_id),
        **options,
    )
    if args.output:
        result_df.write.parquet(args.output)
    elif args.show:
        result_df.show(args.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables; it is only read"
    )
    common_parser.add_argument(
        "--store",
        help="folder of the tables that jobs write; without it a job is a trial",
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )

    run_parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now(timezone.utc)
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="run time (default: now)",
    )
    run_parser.add_argument(
        "--run-id", help="a job that has finished under this name is not repeated"
    )
    run_parser.add_argument(
        "--rule",
        type=_parse_rule_override,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a threshold",
    )
    run_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="otherwise print this many rows (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="tenderloom", description="Public-procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "init",
        parents=[common_parser],
        help="Start a store empty instead of from the input tables.",
    )
    subparsers.add_parser(
        "status",
        parents=[common_parser],
        help="Show where each table lies and what the last jobs reported.",
    )
    for name, plan in PLANS.items():
        summary = inspect.getdoc(plan).splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, run_parser],
            help=summary,
            description=inspect.getdoc(plan),
        )
        for option in _get_plan_options(plan):
            _add_option(subparser, option)
    return parser


def _get_plan_options(plan: Plan) -> list[inspect.Parameter]:
    """Return a plan's keyword-only parameters, which become its CLI options."""
    return [
        option
        for option in inspect.signature(plan).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.annotation is TriggerConfig:
        subparser.add_argument(
            "--every",
            help='keep running, and look for files this often, as in "2 minutes"',
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files that one micro-batch takes",
        )
        return
    is_list = get_origin(option.annotation) is tuple
    subparser.add_argument(
        "--" + option.name.replace("_", "-"),
        type=_get_type_parser(
            get_args(option.annotation)[0] if is_list else option.annotation
        ),
        nargs="+" if is_list else None,
        default=option.default,
        help="default: %(default)s",
    )


def _get_type_parser(value_type: type) -> Callable[[str], Any]:
    return date.fromisoformat if value_type is date else value_type


def _parse_rule_override(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    rule_types = {rule.name: rule.type for rule in fields(Rules)}
    if name not in rule_types:
        raise argparse.ArgumentTypeError(
            f"unknown rule {name!r}; the rules are {', '.join(rule_types)}"
        )
    try:
        return name, _get_type_parser(rule_types[name])(value)
    except (ValueError, ArithmeticError) as error:
        raise argparse.ArgumentTypeError(f"{value!r} is no valid {name}") from error
