"""State-plane feet to longitude and latitude.

The register's parcel coordinates are in the city's Lambert conformal conic
state plane, US survey feet, on the GRS80 ellipsoid. The inverse projection is
column arithmetic, so it runs inside whole-stage codegen. Equations: Snyder,
Map Projections: A Working Manual, USGS Professional Paper 1395 (1987), with
the series form for latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection parameters: GRS80 ellipsoid, standard parallels 40°40' and
# 41°02' N, origin 40°10' N 74° W, false easting 984250 ft, false northing 0,
# US survey foot.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1 = 40 + 40 / 60
STANDARD_PARALLEL_2 = 41 + 2 / 60
ORIGIN_LATITUDE = 40 + 10 / 60
CENTRAL_MERIDIAN = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 1200 / 3937


def _constants():
    f = 1 / INVERSE_FLATTENING
    e2 = f * (2 - f)
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (STANDARD_PARALLEL_1, STANDARD_PARALLEL_2, ORIGIN_LATITUDE))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = SEMI_MAJOR_M * big_f * t(p0) ** n
    e4, e6, e8 = e2 * e2, e2 ** 3, e2 ** 4
    series = (
        e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
        7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
        7 * e6 / 120 + 81 * e8 / 1120,
        4279 * e8 / 161280,
    )
    return n, big_f, rho0, series


_N, _F, _RHO0, _SERIES = _constants()


def lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees for state-plane (x, y) in feet."""
    east = (x.cast("double") - FALSE_EASTING_FT) * US_SURVEY_FOOT_M
    north = _RHO0 - (y.cast("double") - FALSE_NORTHING_FT) * US_SURVEY_FOOT_M
    rho = F.hypot(east, north)
    t = F.pow(rho / (SEMI_MAJOR_M * _F), 1 / _N)
    lon = F.lit(CENTRAL_MERIDIAN) + F.degrees(F.atan2(east, north) / _N)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = chi
    for k, coefficient in enumerate(_SERIES, start=1):
        phi = phi + coefficient * F.sin(2 * k * chi)
    return lon, F.degrees(phi)


def with_valid_coords(df, x: str, y: str):
    """Rows whose coordinates both read as numbers (text or numeric columns); (0, 0) is kept."""
    xs, ys = F.col(x).try_cast("double"), F.col(y).try_cast("double")
    return df.where(xs.isNotNull() & ys.isNotNull() & ~F.isnan(xs) & ~F.isnan(ys))


def with_lonlat(df, x: str, y: str, lon: str = "lon", lat: str = "lat"):
    """Keep rows whose coordinates are both present and add ``lon``/``lat``.

    (0, 0) is a valid coordinate pair and is kept.
    """
    lon_col, lat_col = lonlat(F.col(x).try_cast("double"), F.col(y).try_cast("double"))
    return with_valid_coords(df, x, y).withColumn(lon, lon_col).withColumn(lat, lat_col)
