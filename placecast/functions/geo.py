"""Positions, distances, point text and fix times as Spark Column expressions.

Positions are ``(latitude, longitude)`` in degrees, latitude first everywhere
(also in point text and in the ``x``/``y`` output of recommendations).

Two distances are used:

* planar distance in degrees, ``sqrt(dlat*dlat + dlon*dlon)`` with no wrap at
  180 degrees; it decides which place is nearest to a fix.  It is written with
  plain products so that ties are bit-for-bit reproducible in any engine.
* ground distance in metres on the WGS84 ellipsoid; it gates visits.  Short
  lines (under 2.5 km, away from the poles) use a closed-form local
  ellipsoid formula that agrees with the exact geodesic to well under a
  millimetre; longer lines run Vincenty's inverse iteration, vectorized over
  Arrow batches (``with_ground_metres``).  Nearly antipodal pairs, where
  Vincenty does not converge, give null.
"""

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbers import PLAIN_DECIMAL, parse_number

# The vectorized solver runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Smallest and largest radius of curvature of the ellipsoid.
EARTH_RADIUS_MIN = WGS84_B**2 / WGS84_A
EARTH_RADIUS_MAX = WGS84_A**2 / WGS84_B

SHORT_LINE_MAX_M = 2500.0
SURELY_SHORT_DEG = 0.015  # lines within so many degrees each way are under 2.4 km
SHORT_LINE_MAX_ABS_LAT = 80.0
VINCENTY_ITERATIONS = 200
VINCENTY_TOLERANCE = 1e-12


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def planar_dist(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees; the order of operations is fixed so ties are exact."""
    dlat = _c(lat1) - _c(lat2)
    dlon = _c(lon1) - _c(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def _wrapped_dlon_rad(lon1, lon2) -> Column:
    d = F.radians(_c(lon2) - _c(lon1))
    return F.pmod(d + F.lit(math.pi), F.lit(2 * math.pi)) - F.lit(math.pi)


def short_line_metres(lat1, lon1, lat2, lon2) -> Column:
    """Local ellipsoid distance: meridional and prime-vertical radii at the mid-latitude."""
    phi = F.radians((_c(lat1) + _c(lat2)) / 2.0)
    sin_phi = F.sin(phi)
    w = F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi
    m_radius = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n_radius = F.lit(WGS84_A) / F.sqrt(w)
    north = m_radius * F.radians(_c(lat2) - _c(lat1))
    east = n_radius * F.cos(phi) * _wrapped_dlon_rad(lon1, lon2)
    return F.sqrt(north * north + east * east)


def vincenty_numpy(lat1, lon1, lat2, lon2, iterations: int = VINCENTY_ITERATIONS):
    """Vincenty's inverse method on WGS84 over NumPy arrays; NaN where it does not converge."""
    import numpy as np

    f, a, b = WGS84_F, WGS84_A, WGS84_B
    phi1, phi2 = np.radians(lat1), np.radians(lat2)
    big_l = np.radians(lon2 - lon1)
    big_l = (big_l + np.pi) % (2 * np.pi) - np.pi
    u1, u2 = np.arctan((1 - f) * np.tan(phi1)), np.arctan((1 - f) * np.tan(phi2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    done = np.zeros(lam.shape, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
            cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha**2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
            c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
            nxt = big_l + (1 - c) * f * sin_alpha * (sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm**2)))
            converged = (np.abs(nxt - lam) < VINCENTY_TOLERANCE) | (sin_sigma == 0)
            lam = np.where(done, lam, nxt)
            done |= converged
            if done.all():
                break
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
        cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sin_lam / sin_sigma)
        cos2_alpha = 1 - sin_alpha**2
        cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
        u2sq = cos2_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u2sq / 16384 * (4096 + u2sq * (-768 + u2sq * (320 - 175 * u2sq)))
        big_b = u2sq / 1024 * (256 + u2sq * (-128 + u2sq * (74 - 47 * u2sq)))
        d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (cos_sigma * (-1 + 2 * cos_2sm**2)
                                                              - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)))
        s = b * big_a * (sigma - d_sigma)
    return np.where(sin_sigma == 0, 0.0, np.where(done, s, np.nan))


def _vincenty_batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    out = vincenty_numpy(lat1.to_numpy(float), lon1.to_numpy(float), lat2.to_numpy(float), lon2.to_numpy(float))
    return pd.Series(out).where(~pd.isna(out), None)


_UDFS = {}


def _vincenty_udf(*cols) -> Column:
    if "vincenty" not in _UDFS:
        _UDFS["vincenty"] = F.pandas_udf(_vincenty_batch, "double")
    return _UDFS["vincenty"](*cols)


def with_ground_metres(df: DataFrame, lat1, lon1, lat2, lon2, out: str = "metres") -> DataFrame:
    """Adds ``out``: ground distance in metres on WGS84 between two positions of each row.

    Short lines (under 2.5 km, away from the poles) take the closed-form local
    ellipsoid formula inside generated code.  Only the remaining rows (long
    lines, which are rare among nearest matches) are sent, in Arrow batches, to
    a vectorized Vincenty solver; the two parts share the upstream plan and
    are combined with a union.  Nearly antipodal pairs, where Vincenty does not
    converge, get null.
    """
    a1, o1, a2, o2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    short = short_line_metres(a1, o1, a2, o2)
    near_pole = (F.abs(a1) > SHORT_LINE_MAX_ABS_LAT) | (F.abs(a2) > SHORT_LINE_MAX_ABS_LAT)
    known = a1.isNotNull() & o1.isNotNull() & a2.isNotNull() & o2.isNotNull()
    # Most lines are told to be short by their degrees, so that their length is not worked out again for each use.
    surely_short = (F.abs(a1 - a2) < SURELY_SHORT_DEG) & (F.abs(o1 - o2) < SURELY_SHORT_DEG)
    closed = F.when((a1 == a2) & (o1 == o2), F.lit(0.0)).when(~near_pole & (surely_short | (short < SHORT_LINE_MAX_M)), short)
    is_long = known & ~((a1 == a2) & (o1 == o2)) & (near_pole | ~(surely_short | (short < SHORT_LINE_MAX_M)))
    flagged = df.select("*", closed.alias("_gm_closed"), is_long.alias("_gm_long"))
    keep = [c for c in df.columns if c != out]
    near = flagged.where(~F.col("_gm_long")).select(*keep, F.col("_gm_closed").alias(out))
    far = flagged.where(F.col("_gm_long")).select(*keep, _vincenty_udf(a1, o1, a2, o2).alias(out))
    return near.unionByName(far)


def any_line_metres(lat1, lon1, lat2, lon2) -> Column:
    """Ground distance of lines of any length by the vectorized solver alone; for tables of few rows."""
    return _vincenty_udf(_c(lat1), _c(lon1), _c(lat2), _c(lon2))


def least_metres(lat1, lon1, lat2, lon2) -> Column:
    """A lower bound of the ground distance: the angle on a sphere times the smallest radius of curvature."""
    a, b = F.radians(_c(lat1)), F.radians(_c(lat2))
    up, across = F.sin((b - a) / 2), F.sin(F.radians(_c(lon2) - _c(lon1)) / 2)
    half_chord = F.sqrt(up * up + F.cos(a) * F.cos(b) * across * across)
    return F.lit(2 * EARTH_RADIUS_MIN * (1 - 1e-9)) * F.asin(F.least(half_chord, F.lit(1.0)))


# ----------------------------------------------------------------------------- point text

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# POINT ( lat lon ) or POINT ( lat lon z ), any case, spaces around tokens.
POINT_PATTERN = r"(?i)^ *POINT *\( *(" + _NUM + r") +(" + _NUM + r")(?: +(" + _NUM + r"))? *\) *\z"


def wkt_lat(col) -> Column:
    """Latitude of a ``POINT (lat lon [z])`` text, null if the text is not such a point."""
    c = _c(col)
    return F.when(c.rlike(POINT_PATTERN), parse_number(F.regexp_extract(c, POINT_PATTERN, 1)))


def wkt_lon(col) -> Column:
    c = _c(col)
    return F.when(c.rlike(POINT_PATTERN), parse_number(F.regexp_extract(c, POINT_PATTERN, 2)))


def shortest_decimal(col, max_fraction_digits: int = 25) -> Column:
    """Fixed-point text of a double with the fewest fraction digits (at least one) that reads back exactly."""
    x = _c(col)
    tries = [
        F.when(F.format_string(f"%.{p}f", x).cast("double") == x, F.format_string(f"%.{p}f", x))
        for p in range(1, max_fraction_digits + 1)
    ]
    return F.when(x.isNotNull(), F.coalesce(*tries, _without_exponent(x.cast("string"))))


def _without_exponent(text: Column) -> Column:
    """A small number's text such as 1.5E-30 written out as 0.000...15."""
    number = r"^(-?)([0-9])\.([0-9]*?)0*E-([0-9]+)$"
    zeros = F.repeat(F.lit("0"), F.coalesce(F.regexp_extract(text, number, 4).try_cast("int"), F.lit(1)) - 1)
    digits = F.concat(F.regexp_extract(text, number, 2), F.regexp_extract(text, number, 3))
    return F.when(text.rlike(number), F.concat(F.regexp_extract(text, number, 1), F.lit("0."), zeros, digits)).otherwise(text)


def point_text(lat, lon) -> Column:
    return F.concat(F.lit("POINT ("), shortest_decimal(lat), F.lit(" "), shortest_decimal(lon), F.lit(")"))


# ----------------------------------------------------------------------------- fix times

# YYYY-MM-DD HH:MM:SS with an optional 1-6 digit fraction, then Z (UTC).
FIX_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def parse_fix_time(col) -> Column:
    """UTC timestamp of a fix time text, or null when the text does not follow the rule."""
    t = F.trim(_c(col))
    # The trailing Z pins the zone to UTC whatever the session time zone is.
    return F.when(t.rlike(FIX_TIME_PATTERN), t.try_cast("timestamp"))


__all__ = [
    "PLAIN_DECIMAL",
    "planar_dist",
    "short_line_metres",
    "with_ground_metres",
    "any_line_metres",
    "least_metres",
    "wkt_lat",
    "wkt_lon",
    "point_text",
    "shortest_decimal",
    "parse_fix_time",
]
