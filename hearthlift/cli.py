"""Command-line interface. Cluster settings come only from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthlift.columns import CHANNELS, DEFAULT_SEED
from hearthlift.models.forest_fitting import ForestSettings
from hearthlift.models.propensity import TREATMENT
from hearthlift.plans.campaign import Campaign, TableNames, run_campaign
from hearthlift.plans.ingestion import ingest
from hearthlift.plans.lift_studies import run_lift_summary
from hearthlift.plans.reporting import log
from hearthlift.plans.scoring import run_forest_scoring
from hearthlift.queries import catalog
from hearthlift.sources.dataset import LINE_TABLES, Dataset
from hearthlift.sources.storage import remove_intermediates
from hearthlift.sources.tables import ExternalTable
from hearthlift.sources.text_files import PART_FILES, Locations


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    arguments.command(arguments)


def run_process() -> None:
    """Run a command as a standalone process, then clean up its intermediate results."""
    main()
    if spark := SparkSession.getActiveSession():
        remove_intermediates(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthlift", description="Household-level advertising measurement."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    source_kwargs = {
        "action": "append",
        "required": True,
        "help": "household table or Parquet path; may be repeated",
    }
    pattern_kwargs = {"default": PART_FILES, "help": "names of the files to read"}
    output_kwargs = {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    }

    campaign_parser = add_command("campaign", _run_campaign)
    campaign_parser.add_argument("--source", **source_kwargs)
    campaign_parser.add_argument(
        "--feeds",
        required=True,
        nargs="+",
        help="root of channel folders, or CHANNEL=PATTERN ...",
    )
    campaign_parser.add_argument(
        "--visits", required=True, help="visit table or Parquet path"
    )
    campaign_parser.add_argument(
        "--output",
        required=True,
        help="folder for all outputs; give it again to resume",
    )
    campaign_parser.add_argument(
        "--table-prefix",
        default="",
        help="put before each table name, such as 'ads.spring_'",
    )
    campaign_parser.add_argument(
        "--treatment", default=TREATMENT, choices=[*CHANNELS, "exposurestatus"]
    )
    campaign_parser.add_argument("--trees", type=int, default=ForestSettings.trees)
    campaign_parser.add_argument(
        "--max-depth", type=int, default=ForestSettings.max_depth
    )
    campaign_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    campaign_parser.add_argument(
        "--files-per-split",
        type=int,
        default=1,
        help="CSV files for each response split",
    )
    campaign_parser.add_argument(
        "--bucketed",
        action="store_true",
        help="store the household tables by id, for large inputs",
    )

    score_parser = add_command("score", _run_score)
    score_parser.add_argument("--source", **source_kwargs)
    score_parser.add_argument(
        "--model", required=True, help="folder of an exported forest"
    )
    score_parser.add_argument("--table", required=True, help="name of the score table")
    score_parser.add_argument(
        "--output", required=True, help="path of the score table, which is overwritten"
    )

    intervals_parser = add_command("intervals", _run_intervals)
    intervals_parser.add_argument(
        "runs", nargs="+", help="root of Monte Carlo run folders, or RUN=PATTERN ..."
    )
    intervals_parser.add_argument("--pattern", **pattern_kwargs)
    intervals_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    intervals_parser.add_argument("--output", **output_kwargs)

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument(
        "--feeds", nargs="+", default=[], metavar="CHANNEL=PATTERN"
    )
    ingest_parser.add_argument("--runs", nargs="+", default=[], metavar="RUN=PATTERN")
    ingest_parser.add_argument("--output", **output_kwargs)

    archive_parser = add_command("archive", _run_archive)
    archive_parser.add_argument("table", choices=LINE_TABLES)
    archive_parser.add_argument(
        "files", help="folder under which the delivered files lie"
    )
    archive_parser.add_argument("data_dir", help="dataset folder")
    archive_parser.add_argument("--pattern", **pattern_kwargs)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("data_dir", help="dataset folder")
    query_parser.add_argument("--output", **output_kwargs)

    add_command("list", _list_queries)
    return parser


def _run_campaign(arguments: argparse.Namespace) -> None:
    """Run or resume the pipeline from raw sources to forest scores."""
    campaign = Campaign(
        sources=arguments.source,
        feeds=_parse_locations(arguments.feeds),
        visits=arguments.visits,
        output=arguments.output,
        tables=TableNames.with_prefix(arguments.table_prefix),
        treatment=arguments.treatment,
        forest=ForestSettings(trees=arguments.trees, max_depth=arguments.max_depth),
        seed=arguments.seed,
        bucketed=arguments.bucketed,
        files_per_split=arguments.files_per_split,
    )
    for job, output_dir in run_campaign(_get_spark_session(), campaign).folders.items():
        print(f"{job}: {output_dir}")


def _run_score(arguments: argparse.Namespace) -> None:
    """Score household tables with an exported forest."""
    run_forest_scoring(
        _get_spark_session(),
        arguments.source,
        arguments.model,
        ExternalTable(arguments.table, arguments.output),
    )


def _run_intervals(arguments: argparse.Namespace) -> None:
    """Summarise folders of lift replicates."""
    summary = run_lift_summary(
        _get_spark_session(),
        _parse_locations(arguments.runs),
        arguments.pattern,
        arguments.strict,
    )
    _write_or_show(summary.rows, arguments.output)


def _run_ingest(arguments: argparse.Namespace) -> None:
    """Report per-folder ingestion statistics for the named feeds and runs."""
    _write_or_show(
        ingest(
            _get_spark_session(),
            _parse_named_patterns(arguments.feeds),
            _parse_named_patterns(arguments.runs),
        ).account,
        arguments.output,
    )


def _run_archive(arguments: argparse.Namespace) -> None:
    """Store delivered text files as a line table of a dataset folder."""
    Dataset(_get_spark_session(), arguments.data_dir).archive(
        arguments.table, arguments.files, arguments.pattern
    )


def _run_query(arguments: argparse.Namespace) -> None:
    """Run one query over a dataset folder."""
    _write_or_show(
        catalog.get_all_queries()[arguments.name](
            _get_spark_session(), arguments.data_dir
        ),
        arguments.output,
    )


def _list_queries(_arguments: argparse.Namespace) -> None:
    """List the queries."""
    lines = []
    for topic in catalog.TOPICS:
        lines.append(f"{topic}\n")
        for name, query in catalog.get_topic_queries(topic).items():
            lines.append(f"  {name:<28}{inspect.getdoc(query).splitlines()[0]}\n")
    print("".join(lines), end="")


def _parse_locations(values: Sequence[str]) -> Locations:
    """Parse a single root path or NAME=PATTERN pairs. A value is a pair if ``=`` appears before any slash."""
    return (
        values[0]
        if len(values) == 1 and "=" not in values[0].partition("/")[0]
        else _parse_named_patterns(values)
    )


def _parse_named_patterns(values: Sequence[str]) -> dict[str, str]:
    patterns = {
        name: pattern
        for name, _, pattern in (value.partition("=") for value in values)
        if name and pattern
    }
    if len(patterns) < len(values):
        raise SystemExit(f"Give each source once, as NAME=PATTERN: {' '.join(values)}")
    return patterns


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
