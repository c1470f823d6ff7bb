"""Column expressions over the measured values of a detection."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_EPOCH_MJD = 40587

# programid values, which identify the owner of an exposure.
PUBLIC_PROGRAM = 1
COLLABORATION_PROGRAM = 2

_SIGNED_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def is_good_measurement(point: Column | None = None) -> Column:
    """Check that a row, or a struct in it, is unflagged and has a magnitude with positive error."""
    get_field = F.col if point is None else point.getField
    return (
        (get_field("catflags") == 0)
        & get_field("mag").isNotNull()
        & (get_field("magerr") > 0)
    )


def is_catalog_magnitude(value: Column) -> Column:
    """Check whether a catalog value is a valid magnitude rather than a sentinel such as -999."""
    return value.between(0, 40)


def inverse_variance() -> Column:
    """Return the weight of a magnitude, 1/magerr^2, or null where the error is 0."""
    return F.expr("try_divide(1D, double(magerr) * double(magerr))")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def as_signed(value: Column, bits: int) -> Column:
    """Reinterpret the low `bits` bits of an integer as a two's complement value of that width."""
    if bits == 64:
        # Spark reads unsigned 64-bit Parquet columns as decimals, which have no bitwise operators.
        sign_bit = F.expr(f"{2**63}BD")
        modulus = F.expr(f"{2**64}BD")
        signed = F.pmod(value.cast("decimal(20,0)") + sign_bit, modulus) - sign_bit
    else:
        sign_bit = 2 ** (bits - 1)
        signed = (
            value.cast("long").bitwiseAND(2**bits - 1).bitwiseXOR(sign_bit) - sign_bit
        )
    return signed.cast(_SIGNED_TYPES[bits])


def unix_seconds(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to Unix seconds, regardless of the session time zone."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return elapsed.cast("decimal(18,6)").cast("double")


def received_before(cutoff: datetime) -> str:
    """Return an SQL predicate for raw detections the archive received before a UTC cutoff."""
    return f"(received_at < TIMESTAMP_NTZ '{cutoff.isoformat()}')"


def hours_after(timestamp: Column, mjd: Column) -> Column:
    """Return the hours elapsed from a modified Julian date to a UTC timestamp."""
    return (unix_seconds(timestamp) - (mjd - UNIX_EPOCH_MJD) * 86400) / 3600


def fold_phase(mjd: Column, epoch: Column, period: Column) -> Column:
    """Return the phase as a non-negative fraction of the period, even before the epoch."""
    remainder = ((mjd - epoch) / period) % 1
    return F.when(remainder < 0, remainder + 1).otherwise(remainder)
