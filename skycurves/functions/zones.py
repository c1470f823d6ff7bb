"""Zones, subzones and bands: the spatial partitioning scheme for stored tables.

A zone is a declination strip one arcminute high, a subzone is one degree of right ascension
within a zone, and a band is 150 consecutive zones. The numbering is neither wrapped at ra 0/360
nor clamped at the poles, so an edge copy may be assigned to a cell outside the valid sky range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geometry of the storage layout.
ZONE_HEIGHT_ARCSEC = 60
ZONE_MARGIN_ARCSEC = 5
SUBZONE_MARGIN_ARCSEC = 10
SUBZONES_PER_ZONE = 1000
BAND_ORIGIN = 3700
ZONES_PER_BAND = 150

NORTH_POLE_ZONE = 180 * 3600 // ZONE_HEIGHT_ARCSEC

# Half-open range of zones: [start, end).
ZoneRange = tuple[int, int]
ALL_ZONES: ZoneRange = (0, NORTH_POLE_ZONE + 1)


def _zone_coordinate(dec: Column) -> Column:
    return (dec + 90.0) / (ZONE_HEIGHT_ARCSEC / 3600)


def _boundary_offset(coordinate: Column, margin: float) -> Column:
    """Return -1 within `margin` of the integer below, 1 within `margin` of the next, else 0."""
    fraction = coordinate - F.floor(coordinate)
    return F.when(fraction < margin, -1).when(1.0 - fraction < margin, 1).otherwise(0)


def compute_zone(dec: Column) -> Column:
    """Return the zone containing a declination."""
    return F.floor(_zone_coordinate(dec))


def compute_alt_zone(dec: Column, margin_arcsec: float = ZONE_MARGIN_ARCSEC) -> Column:
    """Return the adjacent zone that needs an edge copy, or else the containing zone."""
    return compute_zone(dec) + _boundary_offset(
        _zone_coordinate(dec), margin_arcsec / ZONE_HEIGHT_ARCSEC
    )


def compute_subzone_in_zone(zone: Column, ra: Column) -> Column:
    """Return the subzone of `zone` containing a right ascension."""
    return zone * SUBZONES_PER_ZONE + F.floor(ra)


def compute_subzone(ra: Column, dec: Column) -> Column:
    """Return the subzone containing a position."""
    return compute_subzone_in_zone(compute_zone(dec), ra)


def compute_alt_subzone_in_zone(
    zone: Column, ra: Column, margin_arcsec: float = SUBZONE_MARGIN_ARCSEC
) -> Column:
    """Return the adjacent subzone in `zone` that needs an edge copy, or else the containing one."""
    return compute_subzone_in_zone(zone, ra) + _boundary_offset(
        ra, margin_arcsec / 3600
    )


def compute_band(zone: Column) -> Column:
    """Return the first zone of the band containing `zone`."""
    return zone - F.pmod(zone - BAND_ORIGIN, F.lit(ZONES_PER_BAND))


def get_overlapping_bands(zone_range: ZoneRange) -> range:
    """Return the first zone of each band that overlaps a zone range."""
    start, end = zone_range
    if start >= end:
        return range(0)
    return range(start - (start - BAND_ORIGIN) % ZONES_PER_BAND, end, ZONES_PER_BAND)


def in_ra_range(ra: Column, west: float, east: float) -> Column:
    """Check whether `ra` is in [west, east), wrapping through ra 0 if `west` exceeds `east`."""
    if west <= east:
        return (ra >= west) & (ra < east)
    return (ra >= west) | (ra < east)
