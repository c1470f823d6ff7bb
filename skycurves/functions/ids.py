"""Global match ids.

An id has the decimal layout TFFFFRRfssssss: type (1 source, 0 transient), field, readout
channel, filter, and the number of the source within its match file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each id part to its digit offset from the right and its number of digits.
ID_PARTS = {
    "type": (13, 1),
    "field": (9, 4),
    "channel": (7, 2),
    "filter": (6, 1),
    "local": (0, 6),
}
SOURCE_TYPE = 1
TRANSIENT_TYPE = 0
MAX_FIELD = 9999
MAX_LOCAL_ID = 999_999
MAX_MATCH_ID = 10**14 - 1

# Camera layout.
CCDS = 16
QUADRANTS = 4


def readout_channel(ccd: Column, quadrant: Column) -> Column:
    """Return the readout channel (0-63) for a CCD (1-16) and quadrant (1-4)."""
    return QUADRANTS * (ccd - 1) + quadrant - 1


def ccd_and_quadrant(channel: Column) -> tuple[Column, Column]:
    """Return the CCD and quadrant for a channel; the inverse of `readout_channel`."""
    return (F.floor(channel / QUADRANTS) + 1).cast("int"), channel % QUADRANTS + 1


def pack_match_id(**parts: Column) -> Column:
    """Pack the named parts into a match id. Omitted parts default to zero."""
    terms = (
        part.cast("long") * 10 ** ID_PARTS[name][0] for name, part in parts.items()
    )
    return sum(terms, F.lit(0))


def extract_id_part(matchid: Column, part_name: str) -> Column:
    """Extract one part of a match id, or return null if the id is negative or too long."""
    offset, digits = ID_PARTS[part_name]
    part = F.call_function("div", matchid, F.lit(10**offset)) % 10**digits
    return F.when(matchid.between(0, MAX_MATCH_ID), part.cast("int"))


def is_transient(matchid: Column) -> Column:
    """Check whether an id refers to a transient rather than a persistent source."""
    return extract_id_part(matchid, "type") == TRANSIENT_TYPE
