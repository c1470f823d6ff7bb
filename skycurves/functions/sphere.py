"""Positions and angles on the celestial sphere. Positions are in degrees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_RADIAN = math.degrees(3600)

# Right ascension and declination.
Position = tuple[Column, Column]


def position(ra_col: str = "ra", dec_col: str = "dec") -> Position:
    """Build a position from two column names."""
    return F.col(ra_col), F.col(dec_col)


def has_valid_position() -> Column:
    """Check whether `ra` and `dec` are in range. NaN gives false; null gives null or false."""
    return F.expr("ra >= 0 AND ra < 360 AND dec >= -90 AND dec <= 90")


def unit_vector(pos: Position) -> list[Column]:
    """Convert a position to a Cartesian unit vector."""
    ra, dec = F.radians(pos[0]), F.radians(pos[1])
    return [F.cos(dec) * F.cos(ra), F.cos(dec) * F.sin(ra), F.sin(dec)]


def vector_to_position(vector: Sequence[Column]) -> Position:
    """Convert a Cartesian vector of any length to a position, with 0 <= ra < 360."""
    x, y, z = vector
    ra = F.degrees(F.atan2(y, x))
    return F.when(ra < 0, (ra + 360) % 360).otherwise(ra), F.degrees(
        F.atan2(z, F.hypot(x, y))
    )


def ra_difference(ra: Column, origin: Column) -> Column:
    """Return `ra - origin` in degrees, wrapped to [-180, 180]. East is positive."""
    difference = ra - origin
    return difference - 360 * F.rint(difference / 360)


def haversine(first: Position, second: Position) -> Column:
    """Return sin^2 of half the great-circle angle, which is numerically stable at small angles."""
    dec_term = F.sin(F.radians(first[1] - second[1]) / 2)
    ra_term = F.sin(F.radians(ra_difference(first[0], second[0])) / 2)
    cos_dec_product = F.cos(F.radians(first[1])) * F.cos(F.radians(second[1]))
    return F.pow(dec_term, 2) + cos_dec_product * F.pow(ra_term, 2)


def separation_arcsec(first: Position, second: Position) -> Column:
    """Return the great-circle angle between two positions in arcsec."""
    # For antipodal points, rounding can push the haversine above 1, where the arcsine is NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(haversine(first, second))), F.lit(math.pi / 2))
    return half_angle * (2 * ARCSEC_PER_RADIAN)


def offsets_arcsec(pos: Position, origin: Position) -> tuple[Column, Column]:
    """Return the east and north offsets of a position from a nearby origin, in arcsec."""
    east_offset = 3600 * ra_difference(pos[0], origin[0]) * F.cos(F.radians(origin[1]))
    return east_offset, 3600 * (pos[1] - origin[1])


def interpolate_great_circle(
    start: Position, end: Position, length_arcsec: Column, fraction: Column
) -> list[Column]:
    """Return an unnormalised vector to the point `fraction` along the arc from `start` to `end`."""
    angle = length_arcsec / ARCSEC_PER_RADIAN
    start_weight = F.sin((1 - fraction) * angle)
    end_weight = F.sin(fraction * angle)
    return [
        start_weight * a + end_weight * b
        for a, b in zip(unit_vector(start), unit_vector(end))
    ]
