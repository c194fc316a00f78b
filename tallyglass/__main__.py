"""CLI with one subcommand per job, with arguments derived from the job function's signature."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators import (
    behaviour,
    conversations,
    discovery,
    documents,
    fraud_rules,
    insights,
    interactions,
    json_files,
    level_shifts,
    listings,
    memory,
    memory_upkeep,
    merchants,
    models,
    pages,
    profiles,
    questions,
    reconcile,
    repair,
    segments,
    spellings,
    transcripts,
)
from tallyglass.sources import json_array
from tallyglass.sources.storage import (
    validate_no_path_overlap,
    validate_overwrite_target,
    glob_paths,
    sample_input_files,
)
from tallyglass.streaming import chat, closing, payments, topics, windows

JOB_MODULES = (
    reconcile,
    repair,
    profiles,
    discovery,
    json_files,
    json_array,
    insights,
    interactions,
    level_shifts,
    behaviour,
    segments,
    fraud_rules,
    models,
    documents,
    questions,
    conversations,
    memory,
    memory_upkeep,
    merchants,
    spellings,
    pages,
    listings,
    transcripts,
    topics,
    payments,
    chat,
    closing,
    windows,
)

# Recommended session settings. Job results do not depend on them.
SPARK_CONFIG = {
    "spark.app.name": "tallyglass",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which wide tables and long rule lists would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries and repeated loads rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# argparse settings for each type annotation. Optional parameters of other types are only available from Python.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}
# Parameters that point to a directory of tables.
DIRECTORY_PARAMS = ("data_dir", "output", "library", "folder")


def is_path(value: str) -> bool:
    """Return whether a value looks like a file path rather than a broker address, duration or prompt."""
    return bool(re.fullmatch(r"(?!kafka:)(\w+:/)?[^:{}\[\]\n]+", value))


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return jobs by name: public functions that require a SparkSession followed only by strings and DataFrames."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and inspect.getmodule(function) is module
                and not name.startswith("_")
            ):
                required_types = [
                    p.annotation
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if required_types[:1] == [SparkSession] and set(required_types[1:]) <= {
                    str,
                    DataFrame,
                }:
                    jobs[name] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyglass", description="Run one job. Tables are given as Parquet paths."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job, result=None)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation in ARGPARSE_KWARGS_BY_TYPE:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
        if job.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--result",
                help="a Parquet table for the returned rows, which are otherwise shown",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=SPARK_CONFIG).getOrCreate()
    )

    if result_path:
        # The result may be written inside a data or output directory, but must not overwrite any job input.
        result_path = result_path if "/" in result_path else f"./{result_path}"
        candidate_paths = [
            value
            for name, value in args.items()
            if isinstance(value, str) and name not in DIRECTORY_PARAMS
        ]
        if "data_dir" in args:
            candidate_paths.append(f"{args['data_dir']}/*.parquet")
        input_paths = [
            path
            for value in candidate_paths
            if is_path(value)
            for path in glob_paths(spark, value)
        ]
        validate_no_path_overlap(spark, [result_path], input_paths)

    for name, value in args.items():
        if job.__annotations__[name] is DataFrame:
            args[name] = spark.read.parquet(value)
    result = job(spark, **args)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        validate_no_path_overlap(spark, [result_path], sample_input_files(result))
        validate_overwrite_target(spark, result_path)
        result.write.mode("overwrite").parquet(result_path)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)


if __name__ == "__main__":
    main()
