"""Column lists and declared schemas for the input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Maps each filter ID to the suffix of its per-filter columns.
FILTERS = {1: "g", 2: "r", 3: "i"}

# Columns repeated for each filter in the wide layout.
PER_FILTER_COLUMNS = (
    "mjd mag magerr psfflux psffluxerr catflags expid xpos ypos chi sharp programid rcid fieldid"
).split()

# Detection columns collected into arrays in a family light curve.
FAMILY_ARRAYS = (
    "mjd programid filterid mag magerr psfmag psfmagerr psfflux psffluxerr chi catflags sharp "
    "xpos ypos"
).split()

# Detection columns collected into per-filter arrays in an object light curve.
OBJECT_ARRAYS = (
    "mjd mag magerr psfflux psffluxerr catflags expid rcid fieldid xpos ypos".split()
)

CATALOG_MAGNITUDES = [f"{letter}meanpsfmag" for letter in FILTERS.values()]


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


MATCHFILES = schema_of(
    file_id=LONG,
    file_path=STRING,
    fieldid=INT,
    ccdid=INT,
    quadrantid=INT,
    rcid=INT,
    filterid=INT,
    history=STRING,
)

CONVERTED_FILES = schema_of(out_path=STRING, size_bytes=LONG, written_at=TIMESTAMP)

RAW_DETECTIONS = schema_of(
    det_id=LONG,
    file_id=LONG,
    matchid=LONG,
    expid=LONG,
    mjd=DOUBLE,
    programid=INT,
    ra=DOUBLE,
    dec=DOUBLE,
    xpos=FLOAT,
    ypos=FLOAT,
    mag=FLOAT,
    magerr=FLOAT,
    psfmag=FLOAT,
    psfmagerr=FLOAT,
    psfflux=FLOAT,
    psffluxerr=FLOAT,
    chi=FLOAT,
    sharp=FLOAT,
    catflags=INT,
    received_at=TIMESTAMP,
)

_RAW_TYPES = {field.name: field.dataType for field in RAW_DETECTIONS}
_DETECTION_TYPES = {**_RAW_TYPES, "fieldid": INT, "rcid": INT, "filterid": INT}
_PER_FILTER_TYPES = {
    f"{name}_{letter}": _DETECTION_TYPES[name]
    for letter in FILTERS.values()
    for name in PER_FILTER_COLUMNS
}

RELEASE_DETECTIONS = schema_of(
    det_id=LONG,
    matchid=LONG,
    localmatchid=LONG,
    filterid=INT,
    expid=LONG,
    dec=DOUBLE,
    ra=DOUBLE,
    **_PER_FILTER_TYPES,
    psfmag=FLOAT,
    psfmagerr=FLOAT,
    relphotflags=INT,
    sid=INT,
    snr=FLOAT,
    x=FLOAT,
    y=FLOAT,
    z=FLOAT,
    zone=LONG,
    dup=INT,
)

CATALOG_OBJECTS = schema_of(
    objid=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    zone=LONG,
    dup=INT,
    **dict.fromkeys(CATALOG_MAGNITUDES, DOUBLE),
)

VARIABLE_STARS = schema_of(
    star_id=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    var_type=STRING,
    period_days=DOUBLE,
    epoch_mjd=DOUBLE,
    remarks=STRING,
)

WITHDRAWN_EXPOSURES = schema_of(
    notice_id=LONG, expid=LONG, reason=STRING, issued_at=TIMESTAMP
)

REJECTED_DETECTIONS = schema_of(source_table=STRING, **_RAW_TYPES, reason=STRING)

POSITION_OUTPUT = schema_of(
    matchid=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    nrec=LONG,
    zone=LONG,
    alt_zone=LONG,
    subzone=LONG,
    alt_subzone=LONG,
)

DATA_OUTPUT = schema_of(
    det_id=LONG,
    matchid=LONG,
    localmatchid=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    filterid=INT,
    expid=LONG,
    psfmag=FLOAT,
    psfmagerr=FLOAT,
    **_PER_FILTER_TYPES,
)

RESOLVED_PAIRS = schema_of(id1=LONG, id2=LONG)

FAMILY_CURVES = schema_of(
    matchid=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    nobs_avail=LONG,
    combined_matchids=ArrayType(LONG),
    **{name: ArrayType(_DETECTION_TYPES[name]) for name in FAMILY_ARRAYS},
)


def _filter_curve_types(letter: str) -> dict[str, DataType]:
    array_types = {
        f"{name}_{letter}": ArrayType(_DETECTION_TYPES[name]) for name in OBJECT_ARRAYS
    }
    return {**array_types, f"nobs_{letter}": LONG}


OBJECT_CURVES = schema_of(
    objid=LONG,
    zone=LONG,
    band_start=LONG,
    ra=DOUBLE,
    dec=DOUBLE,
    ra_stddev=DOUBLE,
    dec_stddev=DOUBLE,
    **{f"mean_mag_{letter}": DOUBLE for letter in FILTERS.values()},
    **dict.fromkeys(CATALOG_MAGNITUDES, DOUBLE),
    ra_detections=ArrayType(DOUBLE),
    dec_detections=ArrayType(DOUBLE),
    **_filter_curve_types("g"),
    **_filter_curve_types("r"),
    **_filter_curve_types("i"),
)

CURVE_POINT = schema_of(
    expid=LONG,
    origin=STRING,
    det_id=LONG,
    sep_arcsec=DOUBLE,
    filterid=INT,
    ra=DOUBLE,
    dec=DOUBLE,
    filter_expid=LONG,
    **{name: _DETECTION_TYPES[name] for name in OBJECT_ARRAYS if name != "expid"},
)

PACKED_CURVES = schema_of(
    **{
        field.name: field.dataType
        for field in OBJECT_CURVES
        if not isinstance(field.dataType, ArrayType) and field.name != "band_start"
    },
    points=ArrayType(CURVE_POINT),
)
