"""Integer codes as Column expressions: ring hashes, base-62 short codes, geohash cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of short codes, value 0 first: A-Z are 0-25, a-z 26-51, 0-9 52-61.
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
CODE_LENGTH = 7

# Geohash digits, value 0 first.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_GEO_PRECISION = 12


def ring_hash(col: Column) -> Column:
    """The last 4 bytes of the MD5 of the UTF-8 string, as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(col), 25, 8), 16, 10).cast("long")


def base62(id_col: str, length: int = CODE_LENGTH) -> Column:
    """``id`` in base 62, most significant digit first, left-padded with the zero digit 'A'."""
    digits = [F.expr(f"pmod({id_col} div {62 ** (length - 1 - k)}, 62)") for k in range(length)]
    return F.concat(*[F.substr(F.lit(BASE62), d + 1, F.lit(1)) for d in digits])


def base32(code_col: str, length: int) -> Column:
    """A cell number in geohash digits, most significant digit first."""
    digits = [F.shiftright(code_col, 5 * (length - 1 - k)).bitwiseAND(F.lit(31)).cast("int") for k in range(length)]
    return F.concat(*[F.substr(F.lit(BASE32), d + 1, F.lit(1)) for d in digits])


def interval_index(value: Column, lo: float, span: float, bits: Column) -> Column:
    """Index of the cell holding ``value`` after ``bits`` halvings of ``[lo, lo + span]``.

    Each halving sends a value at or above the midpoint to the upper half. The floor of the
    scaled value is corrected by one comparison each way against the exact cell edges (all
    edges are dyadic fractions of the span, so they are exact doubles), then clamped so the
    top edge belongs to the last cell.
    """
    n = F.pow(F.lit(2.0), bits)
    width = F.lit(span) / n
    guess = F.floor((value - F.lit(lo)) / width).cast("long")
    lower = F.lit(lo) + guess.cast("double") * width
    upper = F.lit(lo) + (guess + 1).cast("double") * width
    fixed = F.when(value < lower, guess - 1).when(value >= upper, guess + 1).otherwise(guess)
    top = n.cast("long") - 1
    return F.least(F.greatest(fixed, F.lit(0).cast("long")), top)


def lon_bits(precision: Column) -> Column:
    return ((precision * 5 + 1) / 2).cast("int")


def lat_bits(precision: Column) -> Column:
    return ((precision * 5) / 2).cast("int")


def geohash(lon_idx: str, lat_idx: str, precision: str) -> Column:
    """Fixed-width geohash of cell indices; bits alternate starting with longitude.

    Arguments are column names; ``precision`` may differ per row (at most 12 characters).
    """
    nlon = f"cast(({precision} * 5 + 1) / 2 as int)"
    nlat = f"cast(({precision} * 5) / 2 as int)"
    chars = []
    for c in range(MAX_GEO_PRECISION):
        parts = []
        for j in range(5):
            p = 5 * c + j
            if p % 2 == 0:
                src, width, k = lon_idx, nlon, p // 2
            else:
                src, width, k = lat_idx, nlat, (p - 1) // 2
            bit = f"(case when {k} < {width} then shiftright({src}, {width} - 1 - {k}) & 1 else 0 end)"
            parts.append(f"shiftleft({bit}, {4 - j})")
        value = F.expr(" | ".join(parts))
        chars.append(F.substr(F.lit(BASE32), value + 1, F.lit(1)))
    return F.substr(F.concat(*chars), F.lit(1), F.col(precision))
