"""Builders for small test archives. All data is synthetic."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skycurves.schemas import FILTERS, PER_FILTER_COLUMNS
from skycurves.sources import archive

ARCSEC = 1 / 3600
NAN, INF = math.nan, math.inf

# Nine nights spread over two years, with four exposures per night.
NIGHTS = (58200, 58201, 58210, 58245, 58400, 58401, 58600, 58800, 58801)
EXPOSURES = [night + hour for night in NIGHTS for hour in (0.125, 0.1875, 0.25, 0.3125)]


def write_archive(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, schema in archive.TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def offset_position(
    ra: float, dec: float, east: float, north: float
) -> tuple[float, float]:
    """Offset a position by `east` and `north` arcsec, handling RA wraparound and the poles."""
    a, d = math.radians(ra), math.radians(dec)
    origin = np.array(
        [math.cos(d) * math.cos(a), math.cos(d) * math.sin(a), math.sin(d)]
    )
    eastward = np.array([-math.sin(a), math.cos(a), 0])
    x, y, z = origin + math.radians(ARCSEC) * (
        east * eastward + north * np.cross(origin, eastward)
    )
    return math.degrees(math.atan2(y, x)) % 360, math.degrees(
        math.atan2(z, math.hypot(x, y))
    )


class ArchiveBuilder:
    """Accumulates synthetic rows for each archive table."""

    def __init__(self, seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self._numbers: Counter = Counter()

    def _next(self, *sequence_key: object) -> int:
        self._numbers[sequence_key] += 1
        return self._numbers[sequence_key]

    def file(self, directory: str = "rc10/plain", **header: int | None) -> int:
        """Add a match file and return its ID. Each file gets a new field ID by default."""
        file_id = self._next("file")
        defaults = {
            "fieldid": 200 + file_id,
            "ccdid": 3,
            "quadrantid": 3,
            "rcid": 10,
            "filterid": 1,
        }
        path = f"{directory}/file{file_id}.pytable"
        self.tables[archive.MATCHFILES].append(
            {"file_id": file_id, "file_path": path, **defaults, **header}
        )
        return file_id

    def detection(
        self,
        file_id: int,
        exposure: int,
        table: str = archive.SOURCES,
        **overrides: object,
    ) -> dict:
        """Add a detection and return it. `overrides` replace the default column values."""
        mjd = EXPOSURES[exposure]
        delay_days = self.random.choice([0.75, 0.75, 0.75, 3, 300])
        float_columns = "xpos ypos psfmagerr psfflux psffluxerr chi sharp".split()
        row = {
            "det_id": self._next(table) * 7919 % 100_003,
            "file_id": file_id,
            "matchid": self._next(table, file_id),
            "expid": 2**31 - 10 + exposure,
            "mjd": mjd,
            "programid": 1 + exposure % 5 // 2,
            "ra": 10.5,
            "dec": 10.505,
            "mag": 17 + self.random.normal(0, 0.03),
            "magerr": self.random.choice([0.02, 0.03, 0.05]),
            "psfmag": 17 + exposure % 3 / 20 + self.random.normal(0, 0.03),
            "catflags": self.random.choice([0] * 12 + [1, 32768, 32770]),
            "received_at": datetime(1970, 1, 1)
            + timedelta(math.floor(mjd) - 40587 + delay_days),
            **dict(zip(float_columns, self.random.random(len(float_columns)))),
            **overrides,
        }
        self.tables[table].append(row)
        return row

    def source(
        self,
        file_id: int,
        ra: float,
        dec: float,
        exposures: Iterable[int] = range(0, len(EXPOSURES), 3),
        scatter: float = 0.1,
        table: str = archive.SOURCES,
    ) -> list[dict]:
        """Add one source's detections, scattered around a position, and return them."""
        matchid, rows = self._next(table, file_id), []
        for exposure in exposures:
            pos = (
                offset_position(ra, dec, *self.random.normal(0, scatter, 2))
                if scatter
                else (ra, dec)
            )
            rows.append(
                self.detection(
                    file_id, exposure, table, matchid=matchid, ra=pos[0], dec=pos[1]
                )
            )
        return rows

    def catalog_object(self, ra: float, dec: float, **overrides: object) -> dict:
        """Add a catalog row."""
        g_mag, r_mag, i_mag = 17 + self.random.normal(0, 0.1, 3)
        row = {
            "objid": 2**60 + self._next("object") * 37 % 1009,
            "ra": ra,
            "dec": dec,
            "zone": int((dec + 90) * 60) if math.isfinite(dec) else 0,
            "dup": 0,
            "gmeanpsfmag": g_mag,
            "rmeanpsfmag": r_mag,
            "imeanpsfmag": i_mag,
            **overrides,
        }
        self.tables[archive.CATALOG].append(row)
        return row

    def listed_star(
        self, ra: float | None, dec: float | None, **overrides: object
    ) -> None:
        """Add a known variable star."""
        defaults = {"var_type": " RRab", "period_days": 0.55, "epoch_mjd": 58500.0}
        self.tables[archive.VARIABLE_STARS].append(
            {
                "star_id": self._next("star"),
                "ra": ra,
                "dec": dec,
                **defaults,
                **overrides,
            }
        )

    def released(self, detection: dict, **overrides: object) -> None:
        """Add a detection to the previous release."""
        header = self.tables[archive.MATCHFILES][detection["file_id"] - 1]
        row = {**header, **detection}
        channel = 4 * (row["ccdid"] - 1) + row["quadrantid"] - 1
        global_id = (
            f"1{row['fieldid']:04d}{channel:02d}{row['filterid']}{row['matchid']:06d}"
        )
        per_filter = {
            f"{name}_{FILTERS[row['filterid']]}": row[name]
            for name in PER_FILTER_COLUMNS
        }
        ids = {"matchid": int(global_id), "localmatchid": row["matchid"]}
        zone_fields = {"zone": int((row["dec"] + 90) * 60), "dup": 0}
        self.tables[archive.RELEASE].append(
            {**row, **per_filter, **ids, **zone_fields, **overrides}
        )


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering RA wraparound, poles, chains, clusters, ties and corrupt rows."""
    builder = ArchiveBuilder()
    file_ids = [
        builder.file("rc10/batch=7", fieldid=202),
        builder.file("rc11/two words+año 100%", fieldid=202, filterid=2, rcid=None),
        builder.file("rc20/_x[1]{a,b}", fieldid=1500, filterid=3, rcid=63),
        builder.file("rc12/plain", fieldid=9999, ccdid=16, quadrantid=4, rcid=63),
    ]
    _add_boundary_positions(builder, file_ids)
    _add_chains_and_clusters(builder, file_ids)
    _add_edge_case_light_curves(builder, file_ids)
    _add_transients(builder, file_ids)
    _add_corrupt_rows(builder, file_ids)
    return builder.tables


def _add_boundary_positions(builder: ArchiveBuilder, file_ids: list[int]) -> None:
    ra_wraparound = [(0.0, 0.01), (0.0001, 45.0), (359.9999, 0.5), (359.7, -0.5)]
    poles = [
        (0.0, 90.0),
        (200.0, 89.9996),
        (20.0, 89.9997),
        (123.0, -90.0),
        (90.0, 89.95),
    ]
    edges = [(11.0, 0.0), (12.0 - 9 * ARCSEC, 4 * ARCSEC), (50.2, -30.5), (50.2, -31.5)]
    band_edges = [(70.3, 7000 / 60 - 90 + sign * 0.02 * ARCSEC) for sign in (-1, 1)]
    for ra, dec in ra_wraparound + poles + edges + band_edges:
        builder.catalog_object(ra, dec)
        builder.listed_star(ra, dec)
        for offset, file_id in enumerate(file_ids[:3]):
            first, second, third, *_ = builder.source(
                file_id, ra, dec, range(offset, 36, 3)
            )
            builder.released(first)
            builder.released({**second, "mag": 15.0})
            builder.released(
                {**third, "det_id": third["det_id"] + 10**6, "expid": 5, "mjd": 57900.2}
            )


def _add_chains_and_clusters(builder: ArchiveBuilder, file_ids: list[int]) -> None:
    for i in builder.random.permutation(130):
        offset = 1.4 * ARCSEC * i
        builder.source(
            file_ids[i % 4], 30.5, 20 - 70 * ARCSEC + offset, [i % 36], scatter=0
        )
        if i < 50:
            builder.source(
                file_ids[i % 3], 41 - 30 * ARCSEC + offset, 5.005, [1, 2], scatter=0.01
            )
    for _ in range(60):
        ra, dec = offset_position(100.5, 60.0, *builder.random.normal(0, 3.5, 2))
        builder.catalog_object(ra, dec)
        builder.source(builder.random.choice(file_ids), ra, dec, [3, 20])
    for _ in range(6):
        builder.catalog_object(100.5, 60.0)
    builder.listed_star(100.5, 60.0, var_type="eclipsing")
    builder.listed_star(100.5, 60.0, var_type=None, period_days=0.0)
    # Dense clusters with no catalog match: two just within linking distance, one just outside it.
    for north in (0.0, 1.45, 3.3):
        for _ in range(70):
            builder.source(
                file_ids[0],
                *offset_position(150.25, 0.2, 0, north),
                [5, 6],
                scatter=0.09,
            )


def _add_edge_case_light_curves(builder: ArchiveBuilder, file_ids: list[int]) -> None:
    positions = [(60 + i / 100, 15.007) for i in range(4)]
    flaring, with_outliers, constant, duplicated = (
        builder.source(file_ids[0], *pos, range(36)) for pos in positions
    )
    for pos in positions:
        builder.catalog_object(*pos)
        builder.source(file_ids[1], *pos, range(1, 36, 2))
    for exposure in (0, 1, 6, 10, 11, 12, 13, 20, 21, 22, 34, 35):
        flaring[exposure]["mag"] -= 2
    for exposure, mag_offset in enumerate((4, 1.5, 0.6, 0.25)):
        with_outliers[exposure].update(mag=17 + mag_offset, catflags=0)
    for row in constant:
        row["mag"] = 16.1
    for row in duplicated[:9]:
        builder.tables[archive.SOURCES].append(
            {**row, "det_id": row["det_id"] + 200_000}
        )


def _add_transients(builder: ArchiveBuilder, file_ids: list[int]) -> None:
    table = archive.TRANSIENTS
    for start in ((359.995, 3.0), (45.0, 89.995), (80.0, -10.0)):
        for exposure in range(4):
            pos = offset_position(*start, 20 * exposure, 15 * exposure)
            builder.source(file_ids[0], *pos, [exposure], scatter=0.3, table=table)
    for speed in (0.5, 80):
        for exposure in range(4, 8):
            builder.source(
                file_ids[0],
                *offset_position(85.0, 5.0, speed * exposure, 0),
                [exposure],
                table=table,
            )
    for pos in (
        (0.0, -5.0),
        (11.0, 0.0),
        offset_position(11.0, 0.0, 3, 0),
        (100.5, 60.0),
        (150.25, 0.2),
    ):
        for file_id in file_ids:
            builder.source(file_id, *pos, range(12), scatter=0.4, table=table)
    builder.tables[table] += builder.tables[table][::9]


def _add_corrupt_rows(builder: ArchiveBuilder, file_ids: list[int]) -> None:
    """Add synthetic rows that are deliberately invalid or duplicated."""
    builder.file("rc13/no detections")
    invalid_file_ids = [
        builder.file(fieldid=None),
        builder.file(ccdid=0),
        builder.file(filterid=4),
        999,
    ]
    for table in (archive.SOURCES, archive.TRANSIENTS):
        for file_id in invalid_file_ids:
            builder.detection(file_id, 0, table)
        for matchid in (-1, 10**6, 2**63 - 1, 999_999, 0):
            builder.detection(file_ids[3], 0, table, matchid=matchid)
        for ra, dec in (
            (None, 1),
            (1, None),
            (NAN, 1),
            (1, NAN),
            (360, 1),
            (-0.1, 1),
            (1, INF),
        ):
            builder.detection(file_ids[0], 0, table, ra=ra, dec=dec)
    builder.catalog_object(10.5, 10.505)
    invalid_photometry = [
        {"mag": NAN},
        {"mag": None},
        {"magerr": 0},
        {"magerr": INF},
        {"psfmag": -INF},
    ]
    for row, overrides in zip(
        builder.source(file_ids[0], 10.5, 10.505), [*invalid_photometry, {"xpos": None}]
    ):
        row.update(overrides, catflags=0)
        builder.released(row)
    builder.tables[archive.SOURCES] += builder.tables[archive.SOURCES][::17]
    builder.tables[archive.SOURCES] += [builder.tables[archive.SOURCES][3]] * 40

    valid_row = builder.source(file_ids[1], 10.5, 10.505, [4])[0]
    corruptions = [
        {"matchid": -5},
        {"matchid": 10**14},
        {"localmatchid": 1_000_007},
        {"filterid": 7},
    ]
    corruptions += [
        {"mjd_r": INF},
        {"expid_r": None},
        {"ra": 400.0},
        {"dup": 1},
        {"mag_g": 12.0},
    ]
    for i, overrides in enumerate(corruptions):
        builder.released(
            {**valid_row, "det_id": 500_000 + i, "expid": 100 + i}, **overrides
        )
    builder.tables[archive.RELEASE] += builder.tables[archive.RELEASE][::11]

    builder.catalog_object(NAN, 5.0)
    builder.catalog_object(5.0, 91.0)
    builder.catalog_object(5.0, 5.0, dup=1)
    builder.catalog_object(30.5, 20.0, zone=1, gmeanpsfmag=-999.0, rmeanpsfmag=None)
    builder.catalog_object(41.0, 5.005, rmeanpsfmag=NAN)
    for dec, duplicate_zone in ((6.0001, 5759), (7.0001, 5821), (8.008, 5879)):
        primary = builder.catalog_object(5.0, dec)
        builder.tables[archive.CATALOG] += [
            {**primary, "dup": 1, "zone": duplicate_zone},
            primary,
        ]
    for ra, dec in ((None, 1.0), (NAN, 1.0), (1.0, NAN), (360.0, 0.01), (300.0, 30.0)):
        builder.listed_star(ra, dec, remarks="né " * 5000)
    builder.listed_star(10.5, 10.505, period_days=NAN, var_type="")
    builder.listed_star(60.0, 15.007, epoch_mjd=None, var_type="Eruptive ")

    withdrawn_expids = [2**31 - 10 + exposure for exposure in (3, 3, 4, 20)] + [
        5,
        105,
        77,
        None,
    ]
    builder.tables[archive.WITHDRAWN_EXPOSURES] = [
        {"notice_id": i, "expid": expid} for i, expid in enumerate(withdrawn_expids)
    ]

    out_paths = ["rc10/batch=7/file1_data.parquet", "rc12/plain/file4_pos.parquet"] * 2
    out_paths += [
        "RC12/plain/file4_data.parquet",
        "rc10/plain/file6_pos.parquet",
        "gone_pos.parquet",
    ]
    builder.tables[archive.CONVERTED_FILES] = [
        {"out_path": path, "written_at": datetime(2020, 1, 1)} for path in out_paths
    ]
