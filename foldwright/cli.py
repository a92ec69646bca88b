"""CLI entry point: ``python -m foldwright <job> <data folder> [options]``. Options are derived from job parameters."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from foldwright.plans import (
    augmentation,
    ensembles,
    evaluation,
    external,
    features,
    images,
    inference,
    ingestion,
    linear_fusion,
    networks,
    photo_folds,
    profiling,
    scoring,
    stacking,
    training_sets,
    tree_families,
    trees,
)
from foldwright.sources.storage import new_run_folder
from foldwright.streaming import jobs as streaming_jobs

JOB_MODULES = (
    ingestion,
    profiling,
    external,
    features,
    training_sets,
    images,
    photo_folds,
    augmentation,
    networks,
    linear_fusion,
    trees,
    tree_families,
    stacking,
    scoring,
    inference,
    evaluation,
    ensembles,
    streaming_jobs,
)

# Recommended Spark configuration. None of these settings is required for correctness.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Used to serialize checkpoints and boosted-tree statistics.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Checkpoint only the streaming state changes from each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Whole-stage codegen over dozens of features would produce a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training runs many short queries. These three settings reduce the time to build, explain and compile each one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in ("spark", "data_dir", "output_dir")
    ]


def _get_field_option_name(job: Job, parameter: inspect.Parameter, field: str) -> str:
    """Return the option name for a dataclass field, prefixed with its parameter name if the field name is ambiguous."""
    matching_params = [
        p
        for p in _get_job_parameters(job)
        if field in getattr(p.default, "__dataclass_fields__", ())
    ]
    return f"{parameter.name}_{field}" if len(matching_params) > 1 else field


def _iter_job_options(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each option. Dataclass parameters expand to one option per field."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield _get_field_option_name(
                    job, parameter, field.name
                ), field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwright", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output-dir", help="folder for the job's outputs and its result table"
        )
        for option, option_type, default in _iter_job_options(job):
            if option_type is bool:
                kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                is_sequence = typing.get_origin(option_type) is Sequence
                kwargs = {
                    "type": (*typing.get_args(option_type), option_type)[0],
                    "nargs": "+" if is_sequence else None,
                }
            flag = f"--{option.replace('_', '-')}"
            if default is inspect.Parameter.empty:
                subparser.add_argument(flag, required=True, **kwargs)
            else:
                subparser.add_argument(
                    flag, default=default, help=f"default: {default}", **kwargs
                )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If ``output_dir`` is set, also write its ``result`` table to a new run directory there."""
    job, options = args.function, vars(args)
    kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                name: options[_get_field_option_name(job, parameter, name)]
                for name in vars(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = options[parameter.name]
    result_df = job(spark, args.data_dir, **kwargs)
    if args.output_dir is None:
        return result_df
    path = f"{new_run_folder(spark, args.output_dir)}/result"
    result_df.write.parquet(path)
    return spark.read.parquet(path)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    with SparkSession.builder.appName(f"foldwright {args.job}").config(
        map=SETTINGS
    ).getOrCreate() as spark:
        run_job(spark, args).show()
