"""Command-line interface. Each command's arguments are derived from its job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from litcurate.learning import relevance
from litcurate.operators.catalog import DATE_ORDER, PATH_ORDER
from litcurate.plans import (
    article_archive,
    catalog,
    compaction,
    coverage,
    curate,
    file_tree,
    full_texts,
    indexes,
    mentions,
    merge,
    mirror,
    packages,
    quarantine,
    rollover,
    search,
    storage,
    vocabulary,
)
from litcurate.queries import all_queries
from litcurate.scratch import discarding_scratch
from litcurate.session import build_session
from litcurate.sinks.csv import write_csv
from litcurate.sinks.parts import list_superseded_parts
from litcurate.sinks.tables import save_table
from litcurate.streaming import jobs as streams


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str, csv: bool = False
) -> None:
    """Run a predefined query on a directory of input tables and write the result."""
    result: DataFrame = all_queries()[query](spark, data_dir)
    (write_csv if csv else save_table)(result, output)


def list_superseded(spark: SparkSession, tables: Sequence[str]) -> None:
    """Print the directories of the given tables or exports that later writes have superseded."""
    for table in tables:
        for directory in list_superseded_parts(spark, table.rstrip("/")):
            print(directory)


COMMANDS: dict[str, Callable] = {
    "curate": curate.curate,
    "sync": mirror.sync_mirror,
    "sync-tree": file_tree.sync_file_tree,
    "preview-rollover": rollover.preview_rollover,
    "refresh": catalog.refresh_catalog,
    "unpack": packages.unpack_packages,
    "manifests": packages.read_package_manifests,
    "catalog": catalog.build_catalog,
    "history": catalog.build_history,
    "terms": vocabulary.build_term_list,
    "corpus": vocabulary.build_corpus,
    "archive": indexes.archive_abstracts,
    "archive-sets": article_archive.archive_sets,
    "index": indexes.index_abstracts,
    "compact-index": indexes.compact_index,
    "index-citations": indexes.index_citations,
    "search": search.search_terms,
    "index-and-search": search.index_and_search,
    "search-any-script": search.search_any_script,
    "search-full-texts": full_texts.search_full_texts,
    "tag": mentions.tag_mentions,
    "merge": merge.merge_hits,
    "merge-folders": merge.merge_folders,
    "export": merge.export_articles,
    "compact": compaction.compact_sets,
    "restore-sets": compaction.restore_sets,
    "coverage": coverage.report_coverage,
    "validate": quarantine.validate_xml,
    "screen": relevance.screen_articles,
    "score": relevance.score_articles,
    "follow-catalog": streams.follow_catalog,
    "follow-mirror": streams.follow_mirror,
    "follow-snapshots": streams.follow_snapshots,
    "follow-merged": streams.follow_merged,
    "follow-retractions": streams.follow_retractions,
    "follow-landings": streams.follow_landings,
    "follow-packages": streams.follow_packages,
    "follow-sets": streams.follow_article_sets,
    "follow-searches": streams.follow_searches,
    "query": run_query,
    "reclaim": storage.reclaim_space,
    "superseded": list_superseded,
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    choices = {
        "mode": search.MODES,
        "order": (PATH_ORDER, DATE_ORDER),
        "query": all_queries(),
    }
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == Sequence[str]:
        subparser.add_argument(parameter.name, nargs="+")
    elif parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, choices=choices.get(parameter.name))
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    elif parameter.annotation == Sequence[str] | None:
        subparser.add_argument(option, nargs="+")
    else:
        subparser.add_argument(
            option, default=parameter.default, choices=choices.get(parameter.name)
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "litcurate", description="Curate literature with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(
        filename=args.pop("log_file"),
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
    )
    logging.getLogger("litcurate").setLevel(logging.INFO)
    job, master = args.pop("job"), args.pop("master")
    spark = build_session(f"litcurate {job.__name__}", master)
    with discarding_scratch(spark):
        job(spark, **args)
