"""Build and update court-docket tables, run reports on them, and follow a crawl."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.catalog import discover_queries
from docketry.models import queries as model_queries
from docketry.operators.case_index import UnreadableDateError
from docketry.operators.cohorts import load_scopes
from docketry.operators.courts import build_court_dimension
from docketry.operators.extra_fields import CrawlFields
from docketry.plans import exchange, global_index
from docketry.plans.projects import ScopeChangedError, UnknownProjectError
from docketry.plans.warehouse import Warehouse
from docketry.reports import queries as report_queries
from docketry.reports.cohorts import rank_suit_codes
from docketry.reports.quality import file_problems
from docketry.session import get_spark_session
from docketry.sources.case_tree import read_case_tree
from docketry.sources.csv_files import append_csv, write_csv
from docketry.sources.inputs import Inputs
from docketry.sources.tables import TableNotBuiltError
from docketry.streaming import crawl, mentions

# Faults in what the user asked for or supplied, which are reported without a traceback.
_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    ScopeChangedError,
    TableNotBuiltError,
    UnknownProjectError,
    UnreadableDateError,
    global_index.MalformedCaseFileError,
)
_REPORTS = discover_queries(report_queries, model_queries)
_STREAMS = (
    "crawl_index",
    "daily_downloads",
    "suit_counts",
    "files_with_judges",
    "project_mentions",
    "case_judges",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command; by default that of the process, in a session of its own."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = spark or get_spark_session(web_ui=options.spark_ui)
    inputs = Inputs(
        spark, options.inputs, quoted_line_breaks=options.quoted_line_breaks
    )
    try:
        scopes = (
            load_scopes(inputs["cohort_scopes"]) if "cohort_scopes" in inputs else {}
        )
        options.run(options, inputs, Warehouse(spark, options.warehouse, scopes))
    except _USER_ERRORS as error:
        parser.exit(1, f"docketry: {error}\n")


def _archive(options: argparse.Namespace, _: Inputs, warehouse: Warehouse) -> None:
    """Convert a tree of JSON files into a case_documents table, which the reports read."""
    rejects = warehouse.table("malformed_files")
    global_index.convert_case_tree_to_parquet(
        options.case_root, options.table, rejects, strict=options.strict
    )
    print(f"{rejects.path}: {rejects.read().count()} files set aside")


def _index(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Replace the global index, from case_documents, a tree of JSON files or an exported CSV."""
    index = warehouse.global_index
    fields = _parse_crawl_fields(options)
    if options.csv:
        global_index.write_index(
            exchange.read_index_csv(inputs.spark, options.csv), index
        )
    elif options.case_root:
        rejects = warehouse.table("malformed_files")
        global_index.index_case_tree(
            options.case_root,
            _load_court_dimension(inputs),
            index,
            rejects,
            strict=options.strict,
            fields=fields,
        )
        print(f"{rejects.path}: {rejects.read().count()} files set aside")
    else:
        documents = inputs.whole_documents()
        global_index.index_archive(
            documents,
            _load_court_dimension(inputs),
            index,
            strict_dates=options.strict,
            fields=fields,
        )
    print(f"{index.path}: {index.read().count()} rows")


def _validate(
    options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse
) -> None:
    """Store the problems of the files in case_files, and print how often each occurs."""
    problems = warehouse.table("file_problems")
    problems.replace(file_problems(inputs["case_files"], options.crawler_fields))
    for problem, files in sorted(problems.read().groupBy("problem").count().collect()):
        print(f"{problem}: {files}")


def _merge(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge a crawl into the one-row-per-case index, which starts from the global index."""
    current = warehouse.current_index
    source = warehouse.global_index
    if options.reset or not current.exists():
        global_index.write_current_index(source.read(), current)
    root = options.case_root
    files = read_case_tree(inputs.spark, root) if root else inputs["case_files"]
    rejects = warehouse.table("unmerged_files")
    courts = _load_court_dimension(inputs)
    fields = _parse_crawl_fields(options)
    merged = global_index.merge_crawl(
        files, options.name, courts, current, rejects, fields
    )
    for action, cases in sorted(merged.groupBy("merge_action").count().collect()):
        print(f"{action}: {cases}")


def _build(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Build a project's missing tables, or those of all projects in cohort_scopes at once."""
    name = options.project
    project = warehouse.defined_projects() if name is None else warehouse.project(name)
    _print_written_tables(
        project.build(warehouse.global_index, inputs, reset=options.reset)
    )


def _refresh(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Bring a project up to date with merged crawls and streamed mentions."""
    merged = warehouse.current_index.exists()
    index = warehouse.current_index if merged else warehouse.global_index
    _print_written_tables(warehouse.project(options.project).refresh(index, inputs))


def _suits(options: argparse.Namespace, _: Inputs, warehouse: Warehouse) -> None:
    """Print how often each suit code occurs in a built project."""
    suits = rank_suit_codes(warehouse.read(options.project, "case_index"))
    for suit in suits.orderBy("suit_rank").toLocalIterator():
        print(f"{suit['nature_suit_code']}: {suit['count']}")


def _export(options: argparse.Namespace, _: Inputs, warehouse: Warehouse) -> None:
    """Write the global index, or a project's three tables, as CSV."""
    if options.project:
        exchange.export_project(warehouse, options.project, options.folder)
    else:
        write = append_csv if options.append else write_csv
        write(warehouse.global_index.read(), f"{options.folder}/global_index.csv")


def _report(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Run a report or model on the input tables, and store it under reports/."""
    table = warehouse.table(f"reports/{options.name}")
    table.replace(_REPORTS[options.name](inputs.spark, inputs.folder))
    print(f"{table.path}: {table.read().count()} rows")
    table.read().show(options.show)


def _stream(options: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> None:
    """Take in the files that were added to case_files or judge_mentions since the last run."""
    kind = options.name
    project = warehouse.project(options.project)
    name = (
        f"{kind}-{options.project}"
        if kind in ("suit_counts", "project_mentions")
        else kind
    )
    table = warehouse.stream_table(name)
    progress = (warehouse.checkpoint(name), options.every)
    if kind == "crawl_index":
        files = inputs.stream("case_files")
        rejects = warehouse.stream_table("malformed_files")
        crawl.start_index_stream(
            files,
            _load_court_dimension(inputs),
            table,
            rejects,
            *progress,
            _parse_crawl_fields(options),
        )
    elif kind == "daily_downloads":
        crawl.start_daily_downloads_stream(
            inputs.stream("case_files"), table, *progress
        )
    elif kind == "suit_counts":
        crawl.start_suit_counts_stream(
            inputs.stream("case_files"), project.scope, table, *progress
        )
    elif kind == "files_with_judges":
        streams = inputs.stream("case_files"), inputs.stream("judge_mentions")
        crawl.start_file_judge_join_stream(*streams, table, *progress)
    else:
        judges = inputs.stream("judge_mentions"), inputs["judge_crosswalk"]
        if kind == "case_judges":
            mentions.start_case_judges_stream(*judges, table, *progress)
        else:
            if not project.built_tables():
                project.select_cases(
                    warehouse.global_index.read(), warehouse.global_index.version
                )
            table = project.judges
            mentions.start_project_mentions_stream(*judges, project, *progress)
    if options.every:
        inputs.spark.streams.awaitAnyTermination()
    print(f"{table.path}: {table.read().count()} rows")


def _compact(options: argparse.Namespace, _: Inputs, warehouse: Warehouse) -> None:
    """Rewrite a table into one folder of current rows, its highest-numbered one."""
    warehouse.table(options.table).compact()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    parser.add_argument("--inputs", required=True, help="the folder of input tables")
    parser.add_argument(
        "--warehouse", required=True, help="the folder for stored tables"
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    parser.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="values in judge_mentions.csv may span lines, so its files cannot be split",
    )
    parser.add_argument(
        "--crawler-fields",
        type=lambda names: list(filter(None, names.split(","))),
        default=CrawlFields().dropped,
        metavar="KEY,KEY",
        help="the crawler's own fields, which case files must have and the index drops",
    )
    parser.add_argument(
        "--field",
        action="append",
        nargs=2,
        default=[],
        metavar=("KEY", "TYPE"),
        help="the SQL type of a further field of case files; may be given repeatedly",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_")
        summary = run.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(run=run)
        return added

    tree_help = "read <court>/json/<year>/<case>.json under this folder"
    archive = command(_archive)
    archive.add_argument("case_root", help=tree_help)
    archive.add_argument("table", help="the Parquet folder to replace")
    archive.add_argument(
        "--strict", action="store_true", help="fail on a malformed file"
    )

    index = command(_index)
    source = index.add_mutually_exclusive_group()
    source.add_argument("--case-root", help=tree_help)
    source.add_argument("--csv", help="load an index that was exported as CSV")
    index.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed file in the tree, or on an unreadable date in case_documents",
    )

    command(_validate)

    merge = command(_merge)
    merge.add_argument("name", help="a name for the crawl; each name is merged once")
    merge.add_argument("--case-root", help=f"{tree_help}, instead of case_files")
    merge.add_argument(
        "--reset", action="store_true", help="start again from the global index"
    )

    build = command(_build)
    build.add_argument("project", nargs="?")
    build.add_argument("--reset", action="store_true", help="rewrite all three tables")

    command(_refresh).add_argument("project")
    command(_suits).add_argument("project")

    export = command(_export)
    export.add_argument("folder")
    content = export.add_mutually_exclusive_group()
    content.add_argument("--project")
    content.add_argument(
        "--append", action="store_true", help="add to an exported index"
    )

    report = command(_report)
    report.add_argument(
        "name", choices=sorted(_REPORTS), metavar="name", help="%(choices)s"
    )
    report.add_argument("--show", type=int, default=10, help="how many rows to print")

    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--project", default="settlement", help="for suit_counts, project_mentions"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    command(_compact).add_argument(
        "table", help="its folder, relative to the warehouse"
    )
    return parser


def _load_court_dimension(inputs: Inputs) -> DataFrame:
    return build_court_dimension(inputs["courts"], inputs["caseload_lines"])


def _parse_crawl_fields(options: argparse.Namespace) -> CrawlFields:
    return CrawlFields(options.crawler_fields, dict(options.field))


def _print_written_tables(tables: list[str]) -> None:
    print(f"wrote {', '.join(tables)}" if tables else "nothing to do")
