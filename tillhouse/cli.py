"""Command-line interface for running streaming jobs, loading files into the warehouse and running queries."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.plans.dim.regions import load_region_codes
from tillhouse.plans.index import (
    JOB_NAMES,
    JOB_TIERS,
    find_queries,
    find_tables,
    register_tables,
    stages,
)
from tillhouse.plans.moderation.words import load_word_set
from tillhouse.plans.reports.text import count_words
from tillhouse.session import build_session
from tillhouse.sources.connectors import KafkaConnector
from tillhouse.sources.exports import write_csv, write_json_messages
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.warehouse import MAX_BYTES_PER_BATCH, Warehouse

LOADERS = {"words": load_word_set, "regions": load_region_codes}
WRITERS = {
    "parquet": lambda df, folder: df.write.parquet(folder),
    "json": write_json_messages,
    "csv": write_csv,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _handle_list(_: argparse.Namespace) -> None:
    jobs = {name: job for tier in JOB_TIERS for name, job in tier.items()}
    for title, functions in (("Jobs", jobs), ("Queries", find_queries())):
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:<30}{inspect.getdoc(function).splitlines()[0]}")
    print("Tables:", *sorted(find_tables()), sep="\n  ")


def _handle_run(arguments: argparse.Namespace) -> None:
    inputs = Inputs(
        build_session(),
        arguments.input,
        KafkaConnector(arguments.kafka) if arguments.kafka else None,
    )
    batch_limits = arguments.files_per_batch, arguments.bytes_per_batch
    warehouse = Warehouse(
        inputs, arguments.output, arguments.progress, arguments.every, *batch_limits
    )
    warehouse.run(*stages(JOB_NAMES if "all" in arguments.jobs else arguments.jobs))


def _load(arguments: argparse.Namespace) -> None:
    LOADERS[arguments.kind](build_session(), arguments.folder, arguments.output)


def _handle_query(arguments: argparse.Namespace) -> None:
    result_df = find_queries()[arguments.name](build_session(), arguments.input)
    if arguments.output:
        WRITERS[arguments.format](result_df, arguments.output)
    else:
        result_df.show(truncate=40)


def _handle_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    register_tables(spark, arguments.output)
    spark.sql(arguments.statement).show(arguments.rows, truncate=40)


def _handle_count_words(arguments: argparse.Namespace) -> None:
    count_words(build_session(), arguments.folder).write.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser(
        "list", help="list the jobs, queries and tables"
    ).set_defaults(command=_handle_list)

    run_parser = subparsers.add_parser(
        "run", help="run streaming jobs, carrying on where they left off"
    )
    run_parser.add_argument(
        "jobs",
        nargs="+",
        choices=["all", *JOB_NAMES],
        metavar="job",
        help="job names, or 'all'",
    )
    run_parser.add_argument(
        "--input", required=True, help="folder of the topics and lookup tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder of the warehouse's tables"
    )
    run_parser.add_argument(
        "--progress",
        required=True,
        help="folder in which the streams keep their progress",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch per interval such as '5 seconds'",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    run_parser.add_argument(
        "--bytes-per-batch",
        type=int,
        default=MAX_BYTES_PER_BATCH,
        help="or else of this many bytes",
    )
    run_parser.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these Kafka servers"
    )
    run_parser.set_defaults(command=_handle_run)

    load_parser = subparsers.add_parser(
        "load", help="load banned words or region codes from text files"
    )
    load_parser.add_argument("kind", choices=LOADERS)
    load_parser.add_argument("folder", help="folder of the text files")
    load_parser.add_argument(
        "--output", required=True, help="folder of the warehouse's tables"
    )
    load_parser.set_defaults(command=_load)

    query_parser = subparsers.add_parser(
        "query", help="evaluate a query from the raw inputs"
    )
    query_parser.add_argument("name", choices=find_queries(), metavar="name")
    query_parser.add_argument(
        "--input", required=True, help="folder of the topics and lookup tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without one, the first rows are printed",
    )
    query_parser.add_argument("--format", choices=WRITERS, default="parquet")
    query_parser.set_defaults(command=_handle_query)

    sql_parser = subparsers.add_parser(
        "sql", help="run a SQL statement over the stored tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output", required=True, help="folder of the warehouse's tables"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    sql_parser.set_defaults(command=_handle_sql)

    count_words_parser = subparsers.add_parser(
        "count-words", help="count the words in a folder tree of text files"
    )
    count_words_parser.add_argument("folder")
    count_words_parser.add_argument(
        "--output", required=True, help="new folder for the counts"
    )
    count_words_parser.set_defaults(command=_handle_count_words)
    return parser
