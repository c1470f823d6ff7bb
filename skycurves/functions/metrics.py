"""Flat and spherical distance metrics for sky positions.

Each embeds the sky in a Euclidean space measured in degrees. Every neighbour search can then use
a square grid in that space, with no special case for ra 0/360 or the poles.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from skycurves.functions.sphere import (
    ARCSEC_PER_RADIAN,
    Position,
    haversine,
    separation_arcsec,
    unit_vector,
)


class Metric(ABC):
    """A distance metric with an embedding whose chord length is a lower bound on the distance."""

    @abstractmethod
    def coordinates(self, pos: Position) -> list[Column]:
        """Return the coordinates of a position in the embedding."""

    @abstractmethod
    def chord(self, arcsec: float) -> float:
        """Return the Euclidean distance in the embedding between positions `arcsec` apart."""

    @abstractmethod
    def separation(self, first: Position, second: Position) -> Column:
        """Return the distance between two positions in arcsec."""

    @abstractmethod
    def within(
        self, first: Position, second: Position, arcsec: float | Column
    ) -> Column:
        """Check whether two positions are less than `arcsec` apart."""


class FlatMetric(Metric):
    """Treats ra and dec as plane coordinates: no cos(dec), and no wrap at ra 0/360."""

    def coordinates(self, pos: Position) -> list[Column]:
        return list(pos)

    def chord(self, arcsec: float) -> float:
        return arcsec / 3600

    def separation(self, first: Position, second: Position) -> Column:
        return F.hypot(first[0] - second[0], first[1] - second[1]) * 3600

    def within(
        self, first: Position, second: Position, arcsec: float | Column
    ) -> Column:
        delta_ra = first[0] - second[0]
        delta_dec = first[1] - second[1]
        radius = arcsec / 3600
        return delta_ra * delta_ra + delta_dec * delta_dec < radius * radius


class SphereMetric(Metric):
    """Measures great-circle distance."""

    def coordinates(self, pos: Position) -> list[Column]:
        return [component * math.degrees(1) for component in unit_vector(pos)]

    def chord(self, arcsec: float) -> float:
        return math.degrees(2 * math.sin(math.radians(arcsec / 3600) / 2))

    def separation(self, first: Position, second: Position) -> Column:
        return separation_arcsec(first, second)

    def within(
        self, first: Position, second: Position, arcsec: float | Column
    ) -> Column:
        # Prefilter on declination to reject most candidates before any trigonometry.
        close_in_dec = F.abs(first[1] - second[1]) <= arcsec / 3599
        threshold = F.pow(F.sin(F.lit(arcsec) / (2 * ARCSEC_PER_RADIAN)), 2)
        return close_in_dec & (haversine(first, second) < threshold)


FLAT = FlatMetric()
SPHERE = SphereMetric()
