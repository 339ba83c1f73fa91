"""Command-line interface for the four text-file reports, their loaders and all table jobs."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan import plans, sources, streaming
from tallyspan.functions.columns import DEFAULT_SEED
from tallyspan.plans.classes import class_report
from tallyspan.plans.diameters import diameter_report
from tallyspan.plans.diversity import diversity_report
from tallyspan.plans.words import build_word_report
from tallyspan.sources import loaders

METHOD_TITLES = {
    "exact": "Exact",
    "sampled": "From k sampled points",
    "k_center": "From k farthest-first centers",
}


def report_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the document count, distinct word count and average word length of a corpus."""
    raw_lines = spark.read.text(args.path, recursiveFileLookup=True)
    lines = raw_lines.select(F.make_valid_utf8("value").alias("line"))
    report = build_word_report(lines, args.partitions).first()
    print(f"Documents = {report.n_docs}")
    print(f"Distinct words = {report.n_words}")
    print(f"Average word length = {report.avg_len}")


def report_classes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report class frequencies from '<id> <class>' lines."""
    lines = spark.read.text(args.path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name"),
        F.make_valid_utf8("value").alias("line"),
    )
    parsed = loaders.parse_class_lines(lines, args.strict)
    malformed = parsed.filter(F.col("status") != "ok").select(
        "file_name", "line", "status"
    )
    if args.quarantine:
        malformed.write.parquet(args.quarantine)

    # Label cardinality is unbounded, so stream rows to the driver instead of collecting them.
    top = None
    for row in class_report(parsed, args.partitions).orderBy("pos").toLocalIterator():
        print(f"({row.label},{row.cnt})")
        top = row if row.is_top else top
    print(f"Most frequent class = {f'({top.label},{top.cnt})' if top else None}")
    print(f"Largest partition = {top.max_partition_size if top else 0}")
    print(f"Malformed lines = {top.n_malformed if top else malformed.count()}")


def report_diameter(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the maximum pairwise distance: exact, from a sample and from k centers."""
    report = diameter_report(read_points(spark, args), args.k, args.seed).collect()
    print(f"Points = {report[0].n_points}")
    print(f"k = {args.k}")
    for row in report:
        print(f"\n{METHOD_TITLES[row.method]}")
        print(f"  Max distance = {row.max_distance}")
        print(f"  Running time = {row.seconds * 1000:.0f} ms")


def report_diversity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select k mutually distant points using coresets from L groups."""
    selected, timings = diversity_report(
        read_points(spark, args), args.k, args.groups, args.seed
    )
    rows = selected.orderBy("pick").collect()
    print(f"Points = {rows[0].n_points if rows else 0}")
    print(f"k = {args.k}")
    print(f"L = {args.groups}")
    for step, elapsed in timings.items():
        print(f"Time for {step} = {elapsed * 1000:.0f} ms")
    print(f"Average distance = {rows[0].avg_dist if rows else None}")
    for row in rows:
        print(",".join(map(str, row.vec)))


def read_points(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse point files, setting malformed lines aside. A point's id is its place in the input."""
    lines = loaders.read_numbered_lines(spark, args.path)
    parsed = loaders.parse_point_lines(lines, args.dimension, args.strict)
    if args.quarantine:
        malformed = parsed.filter(F.col("status") != "ok")
        malformed.select("file_name", "line_no", "line", "status").write.parquet(
            args.quarantine
        )
    return parsed.filter(F.col("status") == "ok").select(
        F.col("line_id").alias("id"), "vec"
    )


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the jobs that 'tallyspan jobs' lists, and show or write its result."""
    result = discover_table_jobs()[args.job](spark, args.path, **dict(args.options))
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(truncate=60)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library functions that take a SparkSession and an input path, keyed by name."""
    jobs = {}
    for package in (sources, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(job) and job.__module__ == module_info.name:
                    leading_params = list(inspect.signature(job).parameters)[:2]
                    if leading_params in (["spark", "data_dir"], ["spark", "path"]):
                        jobs[name] = job
    return jobs


def positive_integer(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


def job_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as a Python literal or falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyspan", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    path_help = "a text file, folder or glob"

    words_parser = commands.add_parser("words", help=report_words.__doc__)
    words_parser.set_defaults(run=report_words)
    classes_parser = commands.add_parser("classes", help=report_classes.__doc__)
    classes_parser.set_defaults(run=report_classes)
    for command in (words_parser, classes_parser):
        command.add_argument(
            "partitions", metavar="K", type=positive_integer, help="partitions"
        )
        command.add_argument("path", help=path_help)

    diameter_parser = commands.add_parser("diameter", help=report_diameter.__doc__)
    diameter_parser.set_defaults(run=report_diameter)
    diversity_parser = commands.add_parser("diversity", help=report_diversity.__doc__)
    diversity_parser.set_defaults(run=report_diversity)
    for command in (diameter_parser, diversity_parser):
        command.add_argument("path", help=path_help)
        command.add_argument("k", type=positive_integer, help="points to choose")
        command.add_argument(
            "--dimension", type=positive_integer, help="default: the commonest"
        )
        command.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="of the random choices"
        )
    diversity_parser.add_argument(
        "groups", metavar="L", type=positive_integer, help="groups"
    )

    for command in (classes_parser, diameter_parser, diversity_parser):
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
        command.add_argument(
            "--quarantine", metavar="DIR", help="new folder for malformed lines"
        )

    commands.add_parser("jobs", help="List the jobs that 'tallyspan run' can run.")
    run_parser = commands.add_parser("run", help=run_job.__doc__)
    run_parser.set_defaults(run=run_job)
    run_parser.add_argument("job", metavar="JOB", choices=discover_table_jobs())
    run_parser.add_argument(
        "path", help="the folder of the input tables, or a loader's text files"
    )
    run_parser.add_argument("options", metavar="NAME=VALUE", nargs="*", type=job_option)
    run_parser.add_argument(
        "--write", metavar="DIR", help="new folder for the result, as Parquet"
    )

    args = parser.parse_args(argv)
    if args.command == "run":
        signature = inspect.signature(discover_table_jobs()[args.job])
        options = dict(args.options)
        try:
            signature.bind(None, args.path, **options)
        except TypeError as error:
            run_parser.error(f"{args.job}: {error}")
        if "output_dir" in signature.parameters and "output_dir" not in options:
            run_parser.error(f"{args.job} stores tables; say where with output_dir=DIR")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "jobs":
        for name, job in discover_table_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyspan").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tallyspan {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Limit batches by row count only. Checking the byte size per row triples transfer time.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    try:
        args.run(spark, args)
    except (loaders.MalformedInputError, loaders.ChangedFileError) as error:
        raise SystemExit(f"tallyspan: {error}") from None
