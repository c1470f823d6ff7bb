"""Validate raw detections, assign global ids, and convert between long and wide formats.

In *long* format each measurement has one column, and `filterid` identifies its filter. In *wide*
format it has one column per filter, and only the column for the row's own filter is populated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from skycurves.functions import ids
from skycurves.functions.measurements import as_signed, is_good_measurement
from skycurves.functions.sphere import has_valid_position
from skycurves.scaling.frames import broadcast_if_small, top_n_per_key
from skycurves.scaling.groups import Groups
from skycurves.schemas import DATA_OUTPUT, FILTERS, PER_FILTER_COLUMNS

ACCEPTED_COLUMNS = (
    "det_id file_id matchid localmatchid fieldid rcid filterid filter_name expid mjd programid "
    "ra dec xpos ypos mag magerr psfmag psfmagerr psfflux psffluxerr chi sharp catflags"
).split()

_PRECISION_ORDER = ["magerr", "det_id"]

_WIDE_COLUMNS = {
    f"{name}_{band}": (name, filterid)
    for filterid, band in FILTERS.items()
    for name in PER_FILTER_COLUMNS
}


def has_usable_header() -> Column:
    """Check whether a match file's header can be packed into global ids. Never returns null."""
    is_valid = (
        F.col("fieldid").between(0, ids.MAX_FIELD)
        & F.col("ccdid").between(1, ids.CCDS)
        & F.col("quadrantid").between(1, ids.QUADRANTS)
        & F.col("filterid").isin(*FILTERS)
    )
    return F.coalesce(is_valid, F.lit(False))


def header_channel() -> Column:
    """Derive the readout channel from a header's CCD and quadrant, ignoring its `rcid`."""
    return ids.readout_channel(F.col("ccdid"), F.col("quadrantid"))


class MatchFileHeaders:
    """A lookup of match file headers, used to validate and enrich raw detections."""

    def __init__(self, matchfiles: DataFrame):
        self._known = matchfiles.select("file_id", F.lit(True).alias("_known"))
        base_id = ids.pack_match_id(
            field=F.col("fieldid"), channel=header_channel(), filter=F.col("filterid")
        )
        self._usable = broadcast_if_small(
            matchfiles.where(has_usable_header()).select(
                "file_id", "fieldid", "rcid", "filterid", base_id.alias("_first_id")
            )
        )

    def accept(
        self, raw: DataFrame, transient: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid raw detections in long format, with global match ids.

        Duplicates are preserved. `keep` lists extra raw columns to pass through. Streaming
        DataFrames are supported.
        """
        id_type = F.lit(ids.TRANSIENT_TYPE if transient else ids.SOURCE_TYPE)
        cases = " ".join(
            f"WHEN {filterid} THEN '{band}'" for filterid, band in FILTERS.items()
        )
        derived_cols = {
            "matchid": F.col("_first_id")
            + ids.pack_match_id(type=id_type, local=F.col("matchid")),
            "localmatchid": F.col("matchid"),
            "filter_name": F.expr(f"CASE filterid {cases} END"),
        }
        accepted = raw.where(_has_valid_local_id() & has_valid_position())
        accepted = accepted.join(self._usable, "file_id").withColumns(derived_cols)
        return nullify_non_finite(accepted.selectExpr(*ACCEPTED_COLUMNS, *keep))

    def reject(self, raw: DataFrame) -> DataFrame:
        """Return the rows `accept` drops, with all raw columns and the first matching `reason`."""
        validation_error = (
            F.when(F.col("_first_id").isNull(), "bad_header")
            .when(~_has_valid_local_id().eqNullSafe(True), "bad_local_id")
            .when(~has_valid_position().eqNullSafe(True), "bad_position")
        )
        reason = F.when(F.col("_known"), validation_error).otherwise("unknown_file")
        return (
            raw.join(self._usable, "file_id", "left")
            .where(validation_error.isNotNull())
            .join(self._known, "file_id", "left")
            .select(*raw.columns, reason.alias("reason"))
        )


def _has_valid_local_id() -> Column:
    return F.col("matchid").between(0, ids.MAX_LOCAL_ID)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the MJD columns and all `FloatType` columns."""

    def build_expr(name: str, is_float: bool) -> str:
        if is_float or name.split("_")[0] == "mjd":
            return f"if(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`"
        return f"`{name}`"

    return df.selectExpr(
        *(build_expr(f.name, f.dataType == FloatType()) for f in df.schema)
    )


def deduplicate_detections(detections: DataFrame) -> DataFrame:
    """Deduplicate by `det_id`, assuming rows with the same id are identical."""
    return detections.dropDuplicates(["det_id"])


def clean_detections(accepted: DataFrame) -> DataFrame:
    """Return the most precise good measurement for each source and exposure."""
    return top_n_per_key(
        _select_good_measurements(accepted), ["matchid", "expid"], _PRECISION_ORDER
    )


def clean_curves(accepted: DataFrame) -> Groups:
    """Return the rows of `clean_detections` grouped by source, using a single shuffle."""
    sources = Groups.of(_select_good_measurements(accepted), ["matchid"])
    return sources.first_per("expid", _PRECISION_ORDER)


def _select_good_measurements(accepted: DataFrame) -> DataFrame:
    return accepted.where(is_good_measurement()).selectExpr(
        *"matchid expid det_id file_id fieldid filterid programid mjd ra dec".split(),
        *(f"double({name}) AS {name}" for name in ("mag", "magerr", "psfmag")),
    )


def wide_columns() -> list[str]:
    """Return SQL expressions that project accepted detections onto the `DATA_OUTPUT` schema."""

    def build_expr(column: str) -> str:
        if column not in _WIDE_COLUMNS:
            return column
        name, filterid = _WIDE_COLUMNS[column]
        return f"if(filterid = {filterid}, {name}, NULL) AS {column}"

    return [build_expr(column) for column in DATA_OUTPUT.names]


def to_wide(accepted: DataFrame) -> DataFrame:
    """Convert accepted detections to the wide `DATA_OUTPUT` format."""
    return accepted.selectExpr(*wide_columns())


def to_long(df: DataFrame) -> DataFrame:
    """Convert from wide to long format, selecting the values for each row's own filter.

    The wide format stores the exposure id twice. The plain `expid` keeps its name, and the
    per-filter one becomes `filter_expid`.
    """

    def build_expr(name: str) -> str:
        cases = " ".join(
            f"WHEN {filterid} THEN {name}_{band}" for filterid, band in FILTERS.items()
        )
        return f"CASE filterid {cases} END AS {'filter_expid' if name == 'expid' else name}"

    passthrough_cols = (name for name in df.columns if name not in _WIDE_COLUMNS)
    return df.selectExpr(*passthrough_cols, *map(build_expr, PER_FILTER_COLUMNS))


def recast_unsigned(df: DataFrame, bit_widths: Mapping[str, int]) -> DataFrame:
    """Add `<name>_signed` per unsigned column in `bit_widths`, and a `wrapped` overflow flag."""
    signed = {name: as_signed(F.col(name), bits) for name, bits in bit_widths.items()}
    overflow_flags = F.array(
        *(~value.eqNullSafe(F.col(name)) for name, value in signed.items())
    )
    signed_cols = {f"{name}_signed": value for name, value in signed.items()}
    return df.withColumns(
        {**signed_cols, "wrapped": F.array_contains(overflow_flags, True)}
    )
