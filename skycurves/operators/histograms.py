"""Dense two-dimensional histograms and the sky footprints built from them."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import is_finite


@dataclass(frozen=True)
class HistogramAxis:
    """Binning for a column or SQL expression. Omitted bounds are inferred from the data.

    By default the bins cover `low` to `high` inclusive. With `truncate`, bin indices are truncated
    toward zero as in earlier footprints: bin 0 also includes values less than one bin below `low`,
    and `high` itself is excluded.
    """

    value: str | Column
    bins: int
    low: float | None = None
    high: float | None = None
    truncate: bool = False

    def __post_init__(self) -> None:
        if self.bins < 1:
            raise ValueError("an axis needs at least one bin")

    @property
    def has_range(self) -> bool:
        """Whether both bounds are set."""
        return self.low is not None and self.high is not None

    @property
    def step(self) -> float:
        """Width of a bin."""
        return (self.high - self.low) / self.bins

    def bin_of(self, value: Column) -> Column:
        """Return the bin index of a value, or null if it is out of range."""
        fractional_bin = (value - self.low) / self.step if self.step else F.lit(0.0)
        in_range = value.between(self.low, self.high)
        if self.truncate and self.step:
            in_range = (fractional_bin > -1) & (fractional_bin < self.bins)
        return F.when(
            in_range, F.least(fractional_bin.cast("int"), F.lit(self.bins - 1))
        )

    def low_edge(self, bin_index: Column) -> Column:
        """Return the lower edge of a bin."""
        return self.low + bin_index * self.step


# Grid used for sky coverage checks.
FOOTPRINT_RA = HistogramAxis("ra", 400, 0.0, 360.0, truncate=True)
FOOTPRINT_DEC = HistogramAxis("dec", 120, -30.0, 90.0, truncate=True)


def histogram2d(
    df: DataFrame, axis1: HistogramAxis, axis2: HistogramAxis, **counts: Column
) -> DataFrame:
    """Return one row per cell with `bin1`, `bin2`, their lower edges `low1`, `low2`, and `n_rows`.

    `counts` specifies additional count aggregates. Rows are counted only if both values are finite.
    If a range must be inferred from the data and there are no such rows, the result is empty.
    """
    values = {
        name: (F.expr(axis.value) if isinstance(axis.value, str) else axis.value).cast(
            "double"
        )
        for name, axis in (("_value1", axis1), ("_value2", axis2))
    }
    value1, value2 = map(F.col, values)
    df = df.withColumns(values).where(is_finite(value1) & is_finite(value2))
    n_cells = axis1.bins * axis2.bins
    if not (axis1.has_range and axis2.has_range):
        bounds = df.agg(
            F.min(value1), F.max(value1), F.min(value2), F.max(value2)
        ).first()
        if bounds[0] is None:
            bounds, n_cells = (0.0,) * 4, 0
        axis1, axis2 = _fill_axis_bounds(axis1, *bounds[:2]), _fill_axis_bounds(
            axis2, *bounds[2:]
        )

    counts = {"n_rows": F.count("*"), **counts}
    cell_counts = df.groupBy(
        axis1.bin_of(value1).alias("bin1"), axis2.bin_of(value2).alias("bin2")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    return (
        df.sparkSession.range(n_cells)
        .selectExpr(
            f"int(id DIV {axis2.bins}) AS bin1", f"int(id % {axis2.bins}) AS bin2"
        )
        .withColumns(
            {
                "low1": axis1.low_edge(F.col("bin1")),
                "low2": axis2.low_edge(F.col("bin2")),
            }
        )
        .join(cell_counts, ["bin1", "bin2"], "left")
        .fillna(0, list(counts))
    )


def _fill_axis_bounds(axis: HistogramAxis, low: float, high: float) -> HistogramAxis:
    return replace(
        axis,
        low=low if axis.low is None else axis.low,
        high=high if axis.high is None else axis.high,
    )


def object_footprint(zoned: DataFrame) -> DataFrame:
    """Count the rows of a zoned table per footprint cell, with and without edge copies."""
    cells = histogram2d(
        zoned, FOOTPRINT_RA, FOOTPRINT_DEC, n_objects=F.expr("count_if(dup = 0)")
    )
    return cells.selectExpr(
        "bin1 AS ra_bin",
        "bin2 AS dec_bin",
        f"bin2 + {FOOTPRINT_DEC.bins} * bin1 AS cell_index",
        "low1 AS ra_low",
        "low2 AS dec_low",
        "n_rows",
        "n_objects",
    )


def count_matches_by_cell(matched: DataFrame) -> DataFrame:
    """Count the matched stars per footprint cell."""
    cells = histogram2d(matched, FOOTPRINT_RA, FOOTPRINT_DEC)
    return cells.selectExpr("bin1 AS ra_bin", "bin2 AS dec_bin", "n_rows AS n_matched")
