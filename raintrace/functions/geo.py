"""Geodesy as column arithmetic: great-circle distance and the conversion of NTF
Lambert II extended grid coordinates to WGS84 latitude and longitude.

Everything is built from native math expressions, so the conversion runs inside
generated code with no Python in the task.  The iterative steps are unrolled a
fixed number of times, well past convergence (each latitude step shrinks the
error by about e^2 ~ 0.007, so eight steps reach double precision).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# NTF Lambert II extended (EPSG:27572) on the Clarke 1880 IGN ellipsoid.
LAMBERT2E_N = 0.7289686274
LAMBERT2E_C = 11745793.393
LAMBERT2E_XS = 600000.0
LAMBERT2E_YS = 8199695.768
LAMBERT2E_E = 0.08248325676
LAMBERT2E_LON0_DEG = 2.33722917  # Paris meridian, degrees east of Greenwich
CLARKE_A = 6378249.2
CLARKE_B = 6356515.0
# Geocentric shift NTF -> WGS84, metres.
NTF_TO_WGS84_SHIFT = (-168.0, -60.0, 320.0)
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

LATITUDE_STEPS = 8
GEOCENTRIC_STEPS = 6


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body`` on it once.

    A lambda variable may be referred to any number of times without its
    expression being copied, so chained steps stay linear in plan size.
    """
    return F.transform(F.array(value), body)[0]


def wgs84_from_lambert2e(x: Column, y: Column) -> Column:
    """Struct ``(latitude, longitude)`` in WGS84 degrees of Lambert II extended metres.

    Inverse Lambert conformal conic, then geographic -> geocentric on Clarke 1880
    IGN, a (-168, -60, +320) m shift, and geocentric -> geographic on WGS84.
    Both fixed-point iterations run on the sine of the latitude, which needs no
    trigonometry per step: ``sin(2 atan(t) - pi/2) = (t^2 - 1) / (t^2 + 1)`` and
    ``sin(atan2(a, p)) = a / hypot(a, p)``; each is one ``aggregate`` over a
    short sequence.  Every intermediate is bound once (``_let``), so the
    expression is linear in size wherever the optimizer moves it.
    """
    n, c, xs, ys, e = LAMBERT2E_N, LAMBERT2E_C, LAMBERT2E_XS, LAMBERT2E_YS, LAMBERT2E_E
    e2_ntf = (CLARKE_A ** 2 - CLARKE_B ** 2) / CLARKE_A ** 2
    f = 1.0 / WGS84_INV_F
    e2_wgs = f * (2.0 - f)
    sx, sy, sz = NTF_TO_WGS84_SHIFT

    def sine_of(t: Column) -> Column:
        return (t * t - F.lit(1.0)) / (t * t + F.lit(1.0))

    def conformal_t(s: Column, expiso: Column) -> Column:
        return F.pow((F.lit(1.0) + F.lit(e) * s) / (F.lit(1.0) - F.lit(e) * s), F.lit(e / 2)) * expiso

    def from_polar(v: Column) -> Column:
        expiso, lam = v["expiso"], v["lam"]
        s = F.aggregate(F.sequence(F.lit(1), F.lit(LATITUDE_STEPS)), sine_of(expiso),
                        lambda acc, _: sine_of(conformal_t(acc, expiso)))
        phi = F.lit(2.0) * F.atan(conformal_t(s, expiso)) - F.lit(math.pi / 2)
        return _let(F.struct(F.sin(phi).alias("s"), F.cos(phi).alias("c"), lam.alias("lam")), geocentric)

    def geocentric(v: Column) -> Column:
        nu = F.lit(CLARKE_A) / F.sqrt(F.lit(1.0) - F.lit(e2_ntf) * v["s"] * v["s"])
        xyz = F.struct((nu * v["c"] * F.cos(v["lam"]) + F.lit(sx)).alias("x"),
                       (nu * v["c"] * F.sin(v["lam"]) + F.lit(sy)).alias("y"),
                       (nu * F.lit(1.0 - e2_ntf) * v["s"] + F.lit(sz)).alias("z"))
        return _let(xyz, to_wgs84)

    def to_wgs84(g: Column) -> Column:
        return _let(F.struct(g["x"].alias("x"), g["y"].alias("y"), g["z"].alias("z"),
                             F.sqrt(g["x"] * g["x"] + g["y"] * g["y"]).alias("p")), latitude_of)

    def latitude_of(g: Column) -> Column:
        def next_a(a: Column, _step: Column) -> Column:
            s = a / F.sqrt(a * a + g["p"] * g["p"])
            return g["z"] + F.lit(e2_wgs * WGS84_A) * s / F.sqrt(F.lit(1.0) - F.lit(e2_wgs) * s * s)

        a = F.aggregate(F.sequence(F.lit(1), F.lit(GEOCENTRIC_STEPS)), g["z"] / F.lit(1.0 - e2_wgs), next_a)
        return F.struct(F.degrees(F.atan2(a, g["p"])).alias("latitude"),
                        F.degrees(F.atan2(g["y"], g["x"])).alias("longitude"))

    def polar(d: Column) -> Column:
        return F.struct(F.pow(F.sqrt(d["dx"] * d["dx"] + d["dy"] * d["dy"]) / F.lit(c), F.lit(-1.0 / n)).alias("expiso"),
                        (F.lit(math.radians(LAMBERT2E_LON0_DEG)) + F.atan2(d["dx"], d["dy"]) / F.lit(n)).alias("lam"))

    offsets = F.struct((x - F.lit(xs)).alias("dx"), (F.lit(ys) - y).alias("dy"))
    return _let(offsets, lambda d: _let(polar(d), from_polar))


def with_wgs84_from_lambert2e(df: DataFrame, x: str, y: str, lat_out: str = "latitude",
                              lon_out: str = "longitude") -> DataFrame:
    """Add WGS84 ``lat_out``/``lon_out`` (degrees) from Lambert II extended metres ``x``/``y``."""
    out = df.withColumn("__w84", wgs84_from_lambert2e(F.col(x), F.col(y)))
    return out.withColumns({lat_out: F.col("__w84.latitude"), lon_out: F.col("__w84.longitude")}).drop("__w84")
