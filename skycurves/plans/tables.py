"""Generic jobs on stored tables: crossmatching, pair grouping and SQL queries."""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.paths import DATA_PATTERN, POSITION_PATTERN
from skycurves.functions.sphere import has_valid_position
from skycurves.operators.families import group_pairs_into_families
from skycurves.operators.matching import CATALOG_RADIUS_ARCSEC, TIE_TOLERANCE_ARCSEC
from skycurves.operators.zoning import drop_zone_copies
from skycurves.plans.ingest import BIG_JOIN, RESOLVED_PAIRS
from skycurves.sources.folders import Folder
from skycurves.sources.outputs import read_data, read_positions
from skycurves.sources.warehouse import Warehouse
from skycurves.spatial.grid import JoinGrid
from skycurves.spatial.neighbours import SpatialIndex

MATCH_MODES = ("all", "nearest")

# Temp views are session-scoped, so only one statement at a time may register and resolve them.
_views_lock = threading.Lock()


@dataclass(frozen=True)
class CrossmatchInput:
    """One side of a crossmatch: a stored zoned table, its id column and passthrough columns."""

    table: str
    id_column: str
    columns: Sequence[str] = ()


def crossmatch_tables(
    warehouse: Warehouse,
    left: CrossmatchInput,
    right: CrossmatchInput,
    radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
    mode: str = "nearest",
) -> DataFrame:
    """Return `all` row pairs within the radius, or the `nearest` match for each left row.

    Zone boundary copies, duplicates and invalid positions are excluded, and stored zone values are
    ignored. Returns `sep_arcsec` plus each side's `id`, `ra`, `dec` and passthrough columns,
    prefixed with `left_` or `right_`. Ties for the nearest match are broken by the smallest id.
    """
    if mode not in MATCH_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {MATCH_MODES}")

    def load_side(side: CrossmatchInput, prefix: str) -> DataFrame:
        df = drop_zone_copies(warehouse.load(side.table)).where(has_valid_position())
        passthrough = {name: name for name in side.columns if name not in ("ra", "dec")}
        aliases = {**passthrough, "id": side.id_column}
        return df.select(
            "ra", "dec", *(df[old].alias(prefix + new) for new, old in aliases.items())
        )

    probes = load_side(left, "left_")
    targets = load_side(right, "right_")
    candidates = JoinGrid(radius_arcsec).near_any(targets, probes)
    index = SpatialIndex(
        candidates.dropDuplicates(["right_id", "ra", "dec"]), radius_arcsec
    )
    if mode == "all":
        pairs = index.pairs(probes.dropDuplicates(["left_id", "ra", "dec"]))
    else:
        pairs = index.nearest(
            probes, ["left_id", "ra", "dec"], "right_id", TIE_TOLERANCE_ARCSEC
        )
    return pairs.withColumnsRenamed(
        {
            "ra": "left_ra",
            "dec": "left_dec",
            "target_ra": "right_ra",
            "target_dec": "right_dec",
        }
    )


def group_stored_pairs(
    spark: SparkSession,
    pairs_path: str,
    output_path: str,
    id_columns: Sequence[str] = ("id1", "id2"),
) -> DataFrame:
    """Group a Parquet table of id pairs into families and write them as resolved pairs."""
    source = Folder.at(spark, pairs_path)
    target = Folder.at(spark, output_path) / RESOLVED_PAIRS
    pairs = spark.read.parquet(source.literal)
    target.publish_once(
        lambda: group_pairs_into_families(pairs, *map(F.col, id_columns)),
        {"pairs": source.path, "id_columns": list(id_columns)},
    )
    return target.read(schemas.RESOLVED_PAIRS)


def load_views(
    spark: SparkSession, data_path: str | None = None, tables_path: str | None = None
) -> dict[str, DataFrame]:
    """Load the available pipeline outputs and warehouse tables, keyed by view name.

    Conversion provides `positions` and `data`; later stages add `resolved_pairs` and `big_join`.
    """
    views = {}
    if data_path:
        folder = Folder.at(spark, data_path)
        readers = {
            "positions": (POSITION_PATTERN, lambda: read_positions(spark, data_path)),
            "data": (DATA_PATTERN, lambda: read_data(spark, data_path)),
            "resolved_pairs": (
                RESOLVED_PAIRS,
                lambda: (folder / RESOLVED_PAIRS).read(schemas.RESOLVED_PAIRS),
            ),
            "big_join": (
                BIG_JOIN,
                lambda: (folder / BIG_JOIN).read(schemas.FAMILY_CURVES),
            ),
        }
        views = {
            name: read()
            for name, (pattern, read) in readers.items()
            if folder.holds(pattern)
        }
    if tables_path:
        warehouse = Warehouse(spark, tables_path)
        views |= {name: warehouse.load(name) for name in warehouse.names()}
    return views


def run_sql(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register DataFrames as temporary views and run a SQL query against them."""
    with _views_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
