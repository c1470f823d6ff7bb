"""Hierarchical grid boxes and bounding boxes for comparing dense point sets in bulk."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# An axis-aligned bounding box: the (min, max) coordinates on each axis.
Extent = Sequence[tuple[Column, Column]]


def box_side(length: float) -> float:
    """Return the largest power of two that does not exceed `length`."""
    return 2.0 ** math.floor(math.log2(length))


def box_key(axes: Sequence[str], box_size: float) -> Column:
    """Return the key of the box containing a point. Power-of-two sizes nest exactly at any depth.

    With a `box_size` of 0, each distinct point gets its own box.
    """
    return F.struct(
        *(
            (F.col(c) - F.col(c) % box_size if box_size else F.col(c)).alias(c)
            for c in axes
        )
    )


def extent_aggregates(axes: Sequence[str]) -> list[Column]:
    """Build the aggregates for a group's bounding box. Read the result with `get_extent`."""
    min_aggs = [F.min(axis).alias(f"{axis}_low") for axis in axes]
    return min_aggs + [F.max(axis).alias(f"{axis}_high") for axis in axes]


def get_extent(axes: Sequence[str], suffix: str = "") -> Extent:
    """Return the bounding box columns produced by `extent_aggregates`."""
    return [
        (F.col(f"{axis}_low{suffix}"), F.col(f"{axis}_high{suffix}")) for axis in axes
    ]


def squared_length(components: Iterable[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return reduce(add, (component * component for component in components))


def min_squared_distance(left: Extent, right: Extent) -> Column:
    """Return a lower bound on the squared distance between points in two bounding boxes."""
    return squared_length(
        F.greatest(a[0] - b[1], b[0] - a[1], F.lit(0.0)) for a, b in zip(left, right)
    )


def max_squared_distance(left: Extent, right: Extent) -> Column:
    """Return an upper bound on the squared distance between points in two bounding boxes."""
    return squared_length(
        F.greatest(a[1] - b[0], b[1] - a[0]) for a, b in zip(left, right)
    )
