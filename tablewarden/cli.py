"""Command-line interface: `python -m tablewarden JOB --data FOLDER [--out FOLDER] [options]`.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tablewarden import plans, streaming
from tablewarden.errors import TablewardenError
from tablewarden.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find all public functions that take `spark` and `data_dir` and return a DataFrame.

    Searches the `plans` and `streaming` packages if no modules are given.
    """
    modules = modules or [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    jobs = (item for module in modules for item in inspect.getmembers(module, _is_job))
    return dict(sorted(jobs, key=lambda item: item[0]))


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tablewarden", description="Run one job on a table folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(*modules).items():
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder to read from"
        )
        subparser.add_argument("--save", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> int:
    """Run a job and return its exit code: 1 on a data error such as a failed check or backup."""
    options = vars(build_parser(*modules).parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig()
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except TablewardenError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "out_dir":
        required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            "--out", dest="out_dir", required=required, help="folder to write to"
        )
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help="default: %(default)s",
        **_get_argparse_kwargs(parameter.annotation),
    )


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    """Return the `add_argument` kwargs for a type. Mappings and dataclasses are parsed as JSON."""
    if isinstance(kind, UnionType):
        return _get_argparse_kwargs(get_args(kind)[0])
    if get_origin(kind) is Sequence:
        return {"nargs": "*"}
    if get_origin(kind) is Mapping:
        return {"type": json.loads}
    if is_dataclass(kind):
        return {"type": lambda text: kind(**json.loads(text))}
    if kind is bool:
        return {"action": "store_true"}
    return {"type": datetime.fromisoformat if kind is datetime else kind}
