"""Runs the jobs from the command line. Master and resources come from spark-submit, as usual."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skycurves.functions import paths
from skycurves.functions.zones import ALL_ZONES
from skycurves.operators.families import MATCH_RADIUS_ARCSEC
from skycurves.operators.matching import CATALOG_RADIUS_ARCSEC
from skycurves.plans import ingest, release, tables
from skycurves.plans.conversion import Conversion
from skycurves.plans.merges import ObjectCurveStore
from skycurves.plans.refresh import RefreshedIngest
from skycurves.queries import find_queries
from skycurves.session import build_session
from skycurves.sources import archive
from skycurves.sources.folders import Folder
from skycurves.sources.shards import ShardSet
from skycurves.sources.warehouse import Warehouse
from skycurves.streaming.jobs import STREAMS, open_stream

Job = Callable[[SparkSession, Namespace], None]

_PATH_OPTION_HELP = {
    "archive": "folder of the input tables",
    "output": "folder to write to",
    "data": "folder of the converted outputs",
    "landing": "folder in which raw detections arrive",
    "tables": "folder of named zoned tables, such as the detection table and catalog",
    "pairs": "Parquet table of id pairs",
    "curves": "folder of a store of object light curves",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skycurves").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert match files into position and data outputs."""
    job = Conversion(
        spark,
        options.archive,
        options.output,
        options.pattern,
        options.positions_only,
        options.transients,
    )
    job.run().groupBy("outcome").count().show()


def _crossmatch(spark: SparkSession, options: Namespace) -> None:
    """Group the converted sources into families."""
    ingest.crossmatch(
        spark, options.data, options.pattern, radius_arcsec=options.radius
    )


def _joindata(spark: SparkSession, options: Namespace) -> None:
    """Join the photometry of each family into one light curve."""
    ingest.joindata(spark, options.data, options.pattern)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest raw detections into a zoned table of family light curves."""
    ingest.Ingest(spark, options.archive, options.output).run(options.stage)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh a completed ingest, replacing the match files that have detections in an archive."""
    files = (
        archive.read_table(spark, options.archive, archive.SOURCES)
        .select("file_id")
        .distinct()
    )
    RefreshedIngest(spark, options.data).refresh(options.archive, files)


def _run_families(spark: SparkSession, options: Namespace) -> None:
    """Group a table of id pairs into families."""
    tables.group_stored_pairs(spark, options.pairs, options.output, options.ids)


def _run_match(spark: SparkSession, options: Namespace) -> None:
    """Crossmatch two stored tables."""
    sides = (
        tables.CrossmatchInput(*spec[:2], spec[2:])
        for spec in (options.left, options.right)
    )
    warehouse = Warehouse(spark, options.tables)
    matches = tables.crossmatch_tables(warehouse, *sides, options.radius, options.mode)
    Folder.at(spark, options.output).publish(matches)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Store the result of an SQL query over converted outputs and named tables."""
    views = tables.load_views(spark, options.data, options.tables)
    Folder.at(spark, options.output).publish(
        tables.run_sql(spark, options.statement, views)
    )


def _run_withdraw(spark: SparkSession, options: Namespace) -> None:
    """Remove the archive's withdrawn exposures from stored object light curves."""
    withdrawals = archive.read_table(
        spark, options.archive, archive.WITHDRAWN_EXPOSURES
    )
    ObjectCurveStore(spark, options.curves).withdraw(withdrawals)


def _run_bands(spark: SparkSession, options: Namespace) -> None:
    """Build the missing band shards of object light curves."""
    shards = ShardSet(spark, options.output, options.base_name)
    release.build_shards(
        Warehouse(spark, options.tables), shards, options.zones, options.radius
    )


def _run_rebuild(spark: SparkSession, options: Namespace) -> None:
    """Build and validate a full release."""
    job = release.Release(
        spark, options.archive, options.output, options.name, options.previous
    )
    job.rebuild().orderBy("measure").show(truncate=False)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process detections from the landing folder, once or on a trigger interval."""
    stream = open_stream(
        spark, options.name, options.archive, options.landing, options.output
    )
    if options.every:
        stream.start(processingTime=options.every).awaitTermination()
    else:
        stream.catch_up()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    Folder.at(spark, options.output).publish(
        find_queries()[options.name](spark, options.archive)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skycurves", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_command(name: str, job: Job, *path_names: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path_name in path_names:
            command.add_argument(path_name, help=_PATH_OPTION_HELP[path_name])
        return command

    command = add_command("convert", _convert, "archive", "output")
    command.add_argument(
        "--pattern", default=paths.MATCHFILE_PATTERN, help="files to convert"
    )
    command.add_argument(
        "--positions-only", action="store_true", help="write no photometry"
    )
    command.add_argument(
        "--transients", action="store_true", help="convert transients too"
    )

    command = add_command("crossmatch", _crossmatch, "data")
    command.add_argument(
        "--pattern", default=paths.POSITION_PATTERN, help="outputs to read"
    )
    command.add_argument(
        "--radius", type=float, default=MATCH_RADIUS_ARCSEC, help="in arcsec"
    )

    command = add_command("joindata", _joindata, "data")
    command.add_argument(
        "--pattern", default=paths.DATA_PATTERN, help="outputs to read"
    )

    command = add_command("ingest", _run_ingest, "archive", "output")
    command.add_argument("--stage", choices=["all", *ingest.STAGES], default="all")

    add_command("refresh", _run_refresh, "archive", "data")
    add_command("withdraw", _run_withdraw, "archive", "curves")

    command = add_command("families", _run_families, "pairs", "output")
    command.add_argument(
        "--ids", nargs=2, default=["id1", "id2"], help="the two id columns"
    )

    command = add_command("match", _run_match, "tables", "output")
    for side in ("--left", "--right"):
        command.add_argument(
            side, nargs="+", required=True, help="table, id column, more columns"
        )
    command.add_argument("--mode", choices=tables.MATCH_MODES, default="nearest")
    command.add_argument(
        "--radius", type=float, default=CATALOG_RADIUS_ARCSEC, help="in arcsec"
    )

    command = add_command("sql", _run_sql, "output")
    command.add_argument("statement")
    for source in ("data", "tables"):
        command.add_argument(f"--{source}", help=_PATH_OPTION_HELP[source])

    command = add_command("bands", _run_bands, "tables", "output")
    command.add_argument(
        "--base-name", default=release.OBJECTS, help="start of each shard's name"
    )
    command.add_argument(
        "--zones", type=int, nargs=2, default=ALL_ZONES, metavar=("FROM", "UP_TO")
    )
    command.add_argument(
        "--radius", type=float, default=CATALOG_RADIUS_ARCSEC, help="in arcsec"
    )

    command = add_command("rebuild", _run_rebuild, "archive", "output")
    command.add_argument("name", help="name of the release")
    command.add_argument(
        "--previous", help="name of the release in the same folder to build on"
    )

    command = add_command("stream", _run_stream, "archive", "landing", "output")
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running, with a batch every '1 hour', say"
    )

    command = add_command("query", _run_query, "archive", "output")
    command.add_argument(
        "name", choices=sorted(find_queries()), metavar="name", help="%(choices)s"
    )
    return parser
