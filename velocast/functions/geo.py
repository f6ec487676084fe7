"""Geodesy on WGS84 points held as two double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres (haversine, spherical Earth)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def planar_deg(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in raw degrees, the ranking the one-sink matcher uses."""
    return F.sqrt(F.pow(_c(lat2) - _c(lat1), 2) + F.pow(_c(lon2) - _c(lon1), 2))


def unit_cube_cell(lat, lon, cell_m: float) -> list[Column]:
    """Integer cell of a point on a 3-D grid over Earth-centred coordinates.

    Cells are cubes of side ``cell_m`` metres. Two points within ``cell_m``
    of each other along the great circle are also within ``cell_m`` in a
    straight line, so they sit in the same or adjacent cubes. This needs no
    special case at the poles or the date line.
    """
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_M / cell_m)
    x = r * F.cos(phi) * F.cos(lmb)
    y = r * F.cos(phi) * F.sin(lmb)
    z = r * F.sin(phi)
    return [F.floor(x).alias("cx"), F.floor(y).alias("cy"), F.floor(z).alias("cz")]

