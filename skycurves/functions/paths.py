"""Path conventions and helpers for match files and their outputs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File suffixes and default glob patterns (channel folder / field folder / file).
MATCHFILE_SUFFIX = ".pytable"
POSITION_SUFFIX = "_pos.parquet"
DATA_SUFFIX = "_data.parquet"
MATCHFILE_PATTERN = "rc??/*/*.pytable"
POSITION_PATTERN = "rc??/*/*_pos.parquet"
DATA_PATTERN = "rc??/*/*_data.parquet"

_WILDCARDS = {"?": "[^/]", "*": "[^/]*"}


def build_output_path(file_path: Column, suffix: str) -> Column:
    """Return the relative path of a match file's output with the given suffix."""
    return F.replace(file_path, F.lit(MATCHFILE_SUFFIX), F.lit(suffix))


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether a path matches a glob pattern. `?` and `*` do not match a slash."""
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    return path.rlike(rf"\A{regex}\z")


def unquote_uri(uri: Column) -> Column:
    """Percent-decode a file URI. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)
