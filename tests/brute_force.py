"""Brute-force reference implementations for verifying the search algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def pairwise_separations(left: Sequence[tuple], right: Sequence[tuple]) -> np.ndarray:
    """Return the matrix of angular separations in arcsec. Input rows must end in ra and dec."""

    def to_unit_vectors(rows: Sequence[tuple]) -> np.ndarray:
        ra, dec = np.radians([row[-2:] for row in rows]).T
        return np.stack(
            [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=1
        )

    chords = np.linalg.norm(
        to_unit_vectors(left)[:, None] - to_unit_vectors(right), axis=2
    )
    return np.degrees(2 * np.arcsin(np.minimum(chords / 2, 1))) * 3600


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return labels
