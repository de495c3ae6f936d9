"""Command-line interface. Each job's options and help are generated from its signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import itertools
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from sparkledger.commands import COMMANDS
from sparkledger.functions.currency import Rate
from sparkledger.functions.money import Number
from sparkledger.session import build_session
from sparkledger.sources.catalog import TABLES
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import Output, publish_table


def number(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def rate(text: str) -> Rate:
    source, factor, unit = text.split(":")
    return Rate(source, number(factor), unit)


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


_MAPPING_OPTION = {
    "type": assignment,
    "nargs": "*",
    "action": _StoreMapping,
    "metavar": "NAME=VALUE",
}

# Maps each parameter type to its argparse settings.
_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Number: {"type": number},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[Rate]: {"type": rate, "nargs": "+", "metavar": "CURRENCY:FACTOR:UNIT"},
    Mapping[str, str]: _MAPPING_OPTION,
}
_OPTIONS_BY_TYPE |= {
    param_type | None: option for param_type, option in _OPTIONS_BY_TYPE.items()
}

# These parameters are run-specific, so the CLI requires them even if the job defines a default.
_REQUIRED_OPTIONS = (
    "as_of closing_time month learn_from learn_to source destination amount".split()
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the paths of its published tables."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = options.pop("job")
    output = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session(job.__name__)
    inputs = _resolve_inputs(
        spark, options.pop("input"), options.pop("after"), options.pop("tables")
    )

    if "output" in inspect.signature(job).parameters:
        job(spark, inputs, output, **options)
    else:
        publish_table(job(spark, inputs, **options), output, job.__name__)
    for name, files in Output(spark, output).latest().manifest.tables.items():
        parts = itertools.chain(files.parts, files.merges, *(files.days or {}).values())
        print(name, *[f"{output}/{part}" for part in parts], sep="\t")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparkledger", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "input", help="the folder holding <table>.parquet, or a JDBC url"
    )
    subparser.add_argument("output", help="the folder to publish to")
    subparser.add_argument(
        "--tables", help="tables or feeds that lie elsewhere", **_MAPPING_OPTION
    )
    subparser.add_argument(
        "--after", metavar="OUTPUT", help="prefer the tables published there"
    )

    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name != "output":
            option = {"default": parameter.default, "help": "default: %(default)s"}
            option = {"required": True} if name in _REQUIRED_OPTIONS else option
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **option,
                **_OPTIONS_BY_TYPE[type_hints[name]],
            )


def _resolve_inputs(
    spark: SparkSession,
    input_path: str,
    upstream_path: str | None,
    overrides: Mapping[str, str] | None,
) -> Inputs:
    if not upstream_path and not overrides:
        return input_path
    published = (
        Output(spark, upstream_path).latest().as_inputs() if upstream_path else {}
    )
    if upstream_path and not published:
        raise SystemExit(f"nothing has been published to {upstream_path}")
    return {
        **{spec.name: spec.path(input_path) for spec in TABLES},
        **published,
        **(overrides or {}),
    }
