"""Geohash encoding and decoding as pure column arithmetic (no Python per row).

A geohash interleaves longitude and latitude bisection bits, longitude first, and writes them
five at a time in the base-32 alphabet below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _cell_index(value: Column, lo: float, hi: float, bits: int) -> Column:
    """Index of the 2**bits equal cells of [lo, hi] holding ``value`` (the bisection bits as an integer)."""
    n = 2 ** bits
    idx = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(n))).cast("long")
    return F.least(F.greatest(idx, F.lit(0)), F.lit(n - 1))


def geohash_encode(lat, lon, length: int = 12) -> Column:
    """Geohash of (lat, lon) with ``length`` characters; NULL when either input is NULL."""
    total = 5 * length
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_idx = _cell_index(_c(lon), -180.0, 180.0, lon_bits)
    lat_idx = _cell_index(_c(lat), -90.0, 90.0, lat_bits)
    chars = []
    for i in range(length):
        code = F.lit(0).cast("long")
        for k in range(5):
            j = 5 * i + k  # position in the interleaved bit string, most significant first
            if j % 2 == 0:
                bit = F.shiftright(lon_idx, lon_bits - 1 - j // 2).bitwiseAND(F.lit(1))
            else:
                bit = F.shiftright(lat_idx, lat_bits - 1 - j // 2).bitwiseAND(F.lit(1))
            code = code + F.shiftleft(bit, 4 - k)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), 1))
    encoded = F.concat(*chars)
    return F.when(_c(lat).isNotNull() & _c(lon).isNotNull(), encoded)


def geohash_decode(geohash, length: int) -> tuple[Column, Column]:
    """(latitude, longitude) of the centre of the cell named by a geohash of ``length`` characters."""
    g = _c(geohash)
    total = 5 * length
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_idx = F.lit(0).cast("long")
    lat_idx = F.lit(0).cast("long")
    for i in range(length):
        code = (F.instr(F.lit(GEOHASH_ALPHABET), F.substring(g, i + 1, 1)) - 1).cast("long")
        for k in range(5):
            j = 5 * i + k
            bit = F.shiftright(code, 4 - k).bitwiseAND(F.lit(1))
            if j % 2 == 0:
                lon_idx = lon_idx + F.shiftleft(bit, lon_bits - 1 - j // 2)
            else:
                lat_idx = lat_idx + F.shiftleft(bit, lat_bits - 1 - j // 2)
    lon = F.lit(-180.0) + (lon_idx.cast("double") + 0.5) * F.lit(360.0 / 2 ** lon_bits)
    lat = F.lit(-90.0) + (lat_idx.cast("double") + 0.5) * F.lit(180.0 / 2 ** lat_bits)
    valid = g.isNotNull() & (F.length(g) == length)
    return F.when(valid, lat), F.when(valid, lon)
