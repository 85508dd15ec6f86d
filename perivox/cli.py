"""Run any job from the command line: `python -m perivox JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from perivox import plans, streaming
from perivox.session import job_session_builder
from perivox.settings import Settings, SettingsError
from perivox.sources.commits import NothingStored
from perivox.sources.models import ModelError
from perivox.sources.tables import SchemaError

_SETTINGS = inspect.signature(Settings).parameters
_FOLDERS = {
    "data_dir": "the folder that holds the input tables",
    "store_dir": "the folder of a store that earlier runs filled",
    "result_dir": "a folder of exported result files",
}
_USER_ERRORS = ModelError, SchemaError, SettingsError, NothingStored


def discover_jobs(
    modules: Sequence[types.ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `modules` whose first parameters are `spark` and a directory.

    Defaults to all modules in `plans` and `streaming`.
    """
    modules = modules or [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2]
        in [["spark", arg] for arg in _FOLDERS]
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[types.ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option for each parameter and setting."""
    parser = argparse.ArgumentParser(prog="perivox", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(discover_jobs(modules).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, dir_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_parameter.name, help=_FOLDERS[dir_parameter.name])
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        for parameter in parameters:
            for option in (
                _SETTINGS.values() if parameter.annotation is Settings else [parameter]
            ):
                _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = ()
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("perivox").setLevel(logging.INFO)
    spark = job_session_builder(job.__name__).getOrCreate()
    try:
        if "settings" in inspect.signature(job).parameters:
            options["settings"] = Settings(
                **{name: options.pop(name) for name in _SETTINGS}
            )
        result = job(spark, **options)
    except (*_USER_ERRORS, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"perivox: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, options = parameter.annotation, {}
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type):
        item_types = typing.get_args(arg_type)
        arg_type, options["nargs"] = item_types[0], (
            len(item_types) if len(item_types) > 1 else "+"
        )
    if parameter.default is parameter.empty:
        options["required"] = True
    elif parameter.default is not None:
        options.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", type=arg_type, **options
    )
