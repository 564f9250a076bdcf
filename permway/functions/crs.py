"""Coordinate transformations and geodesic distance as Spark column expressions.

All maths runs inside the JVM (whole-stage codegen); nothing goes through
Python per row. Iterative formulas are unrolled over a fixed number of steps,
each step in its own projection so that expression trees stay small.

Systems:

* EPSG 5514, S-JTSK / Krovak East North (Bessel 1841, metres; both axes are
  negative in Czechia).
* EPSG 4326, WGS 84 longitude and latitude in degrees.
* EPSG 3035, ETRS89 Lambert azimuthal equal-area (GRS 80, metres).

Heights pass through unchanged: the datum shift works on the ellipsoid surface.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dms(deg: float, minutes: float = 0.0, seconds: float = 0.0) -> float:
    """Degrees, minutes and seconds to radians."""
    return math.radians(deg + minutes / 60.0 + seconds / 3600.0)


# Ellipsoids: semi-major axis (m) and inverse flattening.
BESSEL_1841 = (6377397.155, 299.1528128)
WGS_84 = (6378137.0, 298.257223563)
GRS_80 = (6378137.0, 298.257222101)

# Krovak (EPSG method 1041) parameters of EPSG 5514: latitude of projection
# centre, longitude of origin (Greenwich), co-latitude of cone axis, latitude
# of pseudo standard parallel, scale factor on the pseudo standard parallel.
KROVAK_LAT_CENTRE = dms(49, 30)
KROVAK_LON_ORIGIN = dms(24, 50)
KROVAK_CONE_COLAT = dms(30, 17, 17.30311)
KROVAK_PSEUDO_PARALLEL = dms(78, 30)
KROVAK_SCALE = 0.9999

# Position-vector shift from S-JTSK to WGS 84: translations tx, ty, tz (m),
# rotations rx, ry, rz (arc-seconds), scale difference (ppm).
SJTSK_TO_WGS84 = (570.8, 85.7, 462.8, 4.998, 1.587, 5.261, 3.56)

# ETRS89-LAEA Europe (EPSG 3035): latitude and longitude of origin, false
# easting and false northing.
LAEA_LAT0 = math.radians(52.0)
LAEA_LON0 = math.radians(10.0)
LAEA_FALSE_EASTING = 4321000.0
LAEA_FALSE_NORTHING = 3210000.0

LATITUDE_STEPS = 6
VINCENTY_STEPS = 10


def _ellipsoid(params: tuple[float, float]) -> tuple[float, float, float]:
    a, inv_f = params
    f = 1.0 / inv_f
    e2 = f * (2.0 - f)
    return a, f, e2


class _Krovak:
    """Derived constants of the Krovak projection on Bessel 1841."""

    def __init__(self) -> None:
        a, _, e2 = _ellipsoid(BESSEL_1841)
        e = math.sqrt(e2)
        phic = KROVAK_LAT_CENTRE
        self.e = e
        self.A = a * math.sqrt(1 - e2) / (1 - e2 * math.sin(phic) ** 2)
        self.B = math.sqrt(1 + e2 * math.cos(phic) ** 4 / (1 - e2))
        g0 = math.asin(math.sin(phic) / self.B)
        self.t0 = (
            math.tan(math.pi / 4 + g0 / 2)
            * ((1 + e * math.sin(phic)) / (1 - e * math.sin(phic))) ** (e * self.B / 2)
            / math.tan(math.pi / 4 + phic / 2) ** self.B
        )
        self.n = math.sin(KROVAK_PSEUDO_PARALLEL)
        self.r0 = KROVAK_SCALE * self.A / math.tan(KROVAK_PSEUDO_PARALLEL)
        self.tan_pp = math.tan(math.pi / 4 + KROVAK_PSEUDO_PARALLEL / 2)


_K = _Krovak()


def _helmert_matrix(params) -> tuple[list[list[float]], list[float], float]:
    tx, ty, tz, rx, ry, rz, ds = params
    sec = math.pi / (180.0 * 3600.0)
    rx, ry, rz = rx * sec, ry * sec, rz * sec
    rot = [[1.0, -rz, ry], [rz, 1.0, -rx], [-ry, rx, 1.0]]
    return rot, [tx, ty, tz], 1.0 + ds * 1e-6


def _invert3(m: list[list[float]]) -> list[list[float]]:
    (a, b, c), (d, e, f), (g, h, i) = m
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return [
        [(e * i - f * h) / det, (c * h - b * i) / det, (b * f - c * e) / det],
        [(f * g - d * i) / det, (a * i - c * g) / det, (c * d - a * f) / det],
        [(d * h - e * g) / det, (b * g - a * h) / det, (a * e - b * d) / det],
    ]


def _tmp(prefix: str, i: int | str) -> str:
    return f"_crs_{prefix}_{i}"


def _drop_tmp(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_crs_")])


# --- geodetic <-> geocentric ------------------------------------------------------

def _geodetic_to_geocentric(df: DataFrame, lon_rad: str, lat_rad: str, ellipsoid, out: str) -> DataFrame:
    a, _, e2 = _ellipsoid(ellipsoid)
    phi, lam = F.col(lat_rad), F.col(lon_rad)
    df = df.withColumn(_tmp(out, "N"), F.lit(a) / F.sqrt(1 - e2 * F.sin(phi) ** 2))
    n = F.col(_tmp(out, "N"))
    return df.withColumns({
        f"{out}X": n * F.cos(phi) * F.cos(lam),
        f"{out}Y": n * F.cos(phi) * F.sin(lam),
        f"{out}Z": n * (1 - e2) * F.sin(phi),
    })


def _geocentric_to_geodetic(df: DataFrame, prefix: str, ellipsoid, lon_out: str, lat_out: str) -> DataFrame:
    a, _, e2 = _ellipsoid(ellipsoid)
    X, Y, Z = F.col(f"{prefix}X"), F.col(f"{prefix}Y"), F.col(f"{prefix}Z")
    p_name = _tmp(prefix, "p")
    df = df.withColumn(p_name, F.sqrt(X * X + Y * Y))
    p = F.col(p_name)
    df = df.withColumn(_tmp(prefix, "phi0"), F.atan2(Z, p * (1 - e2)))
    for i in range(1, LATITUDE_STEPS + 1):
        prev = F.col(_tmp(prefix, f"phi{i - 1}"))
        n = F.lit(a) / F.sqrt(1 - e2 * F.sin(prev) ** 2)
        df = df.withColumn(_tmp(prefix, f"phi{i}"), F.atan2(Z + e2 * n * F.sin(prev), p))
    return df.withColumns({
        lon_out: F.degrees(F.atan2(Y, X)),
        lat_out: F.degrees(F.col(_tmp(prefix, f"phi{LATITUDE_STEPS}"))),
    })


def _apply_helmert(df: DataFrame, src: str, dst: str, inverse: bool) -> DataFrame:
    rot, t, scale = _helmert_matrix(SJTSK_TO_WGS84)
    X, Y, Z = F.col(f"{src}X"), F.col(f"{src}Y"), F.col(f"{src}Z")
    if not inverse:
        m = [[scale * v for v in row] for row in rot]
        return df.withColumns({
            f"{dst}X": t[0] + m[0][0] * X + m[0][1] * Y + m[0][2] * Z,
            f"{dst}Y": t[1] + m[1][0] * X + m[1][1] * Y + m[1][2] * Z,
            f"{dst}Z": t[2] + m[2][0] * X + m[2][1] * Y + m[2][2] * Z,
        })
    inv = _invert3(rot)
    m = [[v / scale for v in row] for row in inv]
    dx, dy, dz = X - t[0], Y - t[1], Z - t[2]
    return df.withColumns({
        f"{dst}X": m[0][0] * dx + m[0][1] * dy + m[0][2] * dz,
        f"{dst}Y": m[1][0] * dx + m[1][1] * dy + m[1][2] * dz,
        f"{dst}Z": m[2][0] * dx + m[2][1] * dy + m[2][2] * dz,
    })


# --- Krovak -----------------------------------------------------------------------

def _krovak_inverse(df: DataFrame, x: str, y: str, lon_rad: str, lat_rad: str) -> DataFrame:
    """Krovak East North metres to Bessel geodetic longitude/latitude in radians."""
    k = _K
    ac = KROVAK_CONE_COLAT
    xp = -F.col(y)  # southing
    yp = -F.col(x)  # westing
    df = df.withColumns({
        _tmp("kv", "r"): F.sqrt(xp * xp + yp * yp),
        _tmp("kv", "theta"): F.atan2(yp, xp),
    })
    r, theta = F.col(_tmp("kv", "r")), F.col(_tmp("kv", "theta"))
    df = df.withColumns({
        _tmp("kv", "D"): theta / k.n,
        _tmp("kv", "T"): 2 * (F.atan(F.pow(F.lit(k.r0) / r, 1.0 / k.n) * k.tan_pp) - math.pi / 4),
    })
    D, Tt = F.col(_tmp("kv", "D")), F.col(_tmp("kv", "T"))
    df = df.withColumn(_tmp("kv", "U"), F.asin(math.cos(ac) * F.sin(Tt) - math.sin(ac) * F.cos(Tt) * F.cos(D)))
    U = F.col(_tmp("kv", "U"))
    df = df.withColumns({
        _tmp("kv", "V"): F.asin(F.cos(Tt) * F.sin(D) / F.cos(U)),
        _tmp("kv", "K"): F.pow(F.lit(k.t0), -1.0 / k.B) * F.pow(F.tan(U / 2 + math.pi / 4), 1.0 / k.B),
        _tmp("kv", "phi0"): U,
    })
    K = F.col(_tmp("kv", "K"))
    for i in range(1, LATITUDE_STEPS + 1):
        prev = F.col(_tmp("kv", f"phi{i - 1}"))
        es = k.e * F.sin(prev)
        df = df.withColumn(
            _tmp("kv", f"phi{i}"),
            2 * (F.atan(K * F.pow((1 + es) / (1 - es), k.e / 2)) - math.pi / 4),
        )
    return df.withColumns({
        lon_rad: KROVAK_LON_ORIGIN - F.col(_tmp("kv", "V")) / k.B,
        lat_rad: F.col(_tmp("kv", f"phi{LATITUDE_STEPS}")),
    })


def _krovak_forward(df: DataFrame, lon_rad: str, lat_rad: str, x_out: str, y_out: str) -> DataFrame:
    """Bessel geodetic longitude/latitude in radians to Krovak East North metres."""
    k = _K
    ac = KROVAK_CONE_COLAT
    phi, lam = F.col(lat_rad), F.col(lon_rad)
    es = k.e * F.sin(phi)
    df = df.withColumns({
        _tmp("kf", "U"): 2 * (F.atan(k.t0 * F.pow(F.tan(phi / 2 + math.pi / 4), k.B)
                                      / F.pow((1 + es) / (1 - es), k.e * k.B / 2)) - math.pi / 4),
        _tmp("kf", "V"): k.B * (KROVAK_LON_ORIGIN - lam),
    })
    U, V = F.col(_tmp("kf", "U")), F.col(_tmp("kf", "V"))
    df = df.withColumn(_tmp("kf", "T"), F.asin(math.cos(ac) * F.sin(U) + math.sin(ac) * F.cos(U) * F.cos(V)))
    Tt = F.col(_tmp("kf", "T"))
    df = df.withColumns({
        _tmp("kf", "D"): F.asin(F.cos(U) * F.sin(V) / F.cos(Tt)),
        _tmp("kf", "r"): k.r0 * k.tan_pp ** k.n / F.pow(F.tan(Tt / 2 + math.pi / 4), k.n),
    })
    theta = k.n * F.col(_tmp("kf", "D"))
    r = F.col(_tmp("kf", "r"))
    return df.withColumns({x_out: -(r * F.sin(theta)), y_out: -(r * F.cos(theta))})


# --- public transformations ---------------------------------------------------------

def krovak_to_wgs84(df: DataFrame, x: str, y: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """EPSG 5514 (x east, y north, metres) to WGS 84 degrees, with the S-JTSK datum shift."""
    df = _krovak_inverse(df, x, y, _tmp("g", "lon"), _tmp("g", "lat"))
    df = _geodetic_to_geocentric(df, _tmp("g", "lon"), _tmp("g", "lat"), BESSEL_1841, "_crs_b")
    df = _apply_helmert(df, "_crs_b", "_crs_w", inverse=False)
    df = _geocentric_to_geodetic(df, "_crs_w", WGS_84, lon_out, lat_out)
    return _drop_tmp(df)


def wgs84_to_krovak(df: DataFrame, lon: str, lat: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """WGS 84 degrees to EPSG 5514 metres: the exact inverse of :func:`krovak_to_wgs84`."""
    df = df.withColumns({_tmp("g", "lon"): F.radians(F.col(lon)), _tmp("g", "lat"): F.radians(F.col(lat))})
    df = _geodetic_to_geocentric(df, _tmp("g", "lon"), _tmp("g", "lat"), WGS_84, "_crs_w")
    df = _apply_helmert(df, "_crs_w", "_crs_b", inverse=True)
    df = _geocentric_to_geodetic(df, "_crs_b", BESSEL_1841, _tmp("g", "blon"), _tmp("g", "blat"))
    df = df.withColumns({
        _tmp("g", "blon"): F.radians(F.col(_tmp("g", "blon"))),
        _tmp("g", "blat"): F.radians(F.col(_tmp("g", "blat"))),
    })
    df = _krovak_forward(df, _tmp("g", "blon"), _tmp("g", "blat"), x_out, y_out)
    return _drop_tmp(df)


def bessel_to_krovak(df: DataFrame, lon: str, lat: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Krovak projection of Bessel 1841 geodetic degrees, without a datum shift."""
    df = df.withColumns({_tmp("g", "lon"): F.radians(F.col(lon)), _tmp("g", "lat"): F.radians(F.col(lat))})
    return _drop_tmp(_krovak_forward(df, _tmp("g", "lon"), _tmp("g", "lat"), x_out, y_out))


def wgs84_to_laea(df: DataFrame, lon: str, lat: str, x_out: str = "x3035", y_out: str = "y3035") -> DataFrame:
    """WGS 84 (taken as ETRS89) degrees to ETRS89-LAEA Europe metres, no axis swap."""
    a, _, e2 = _ellipsoid(GRS_80)
    e = math.sqrt(e2)

    def q_of(s):
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    qp = q_of(1.0)
    q0 = q_of(math.sin(LAEA_LAT0))
    b0 = math.asin(q0 / qp)
    rq = a * math.sqrt(qp / 2)
    d = a * (math.cos(LAEA_LAT0) / math.sqrt(1 - e2 * math.sin(LAEA_LAT0) ** 2)) / (rq * math.cos(b0))
    s = F.sin(F.radians(F.col(lat)))
    q = (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
    df = df.withColumns({
        _tmp("la", "beta"): F.asin(F.least(F.greatest(q / qp, F.lit(-1.0)), F.lit(1.0))),
        _tmp("la", "dl"): F.radians(F.col(lon)) - LAEA_LON0,
    })
    beta, dl = F.col(_tmp("la", "beta")), F.col(_tmp("la", "dl"))
    df = df.withColumn(
        _tmp("la", "B"),
        rq * F.sqrt(2 / (1 + math.sin(b0) * F.sin(beta) + math.cos(b0) * F.cos(beta) * F.cos(dl))),
    )
    B = F.col(_tmp("la", "B"))
    df = df.withColumns({
        x_out: LAEA_FALSE_EASTING + B * d * F.cos(beta) * F.sin(dl),
        y_out: LAEA_FALSE_NORTHING + (B / d) * (math.cos(b0) * F.sin(beta) - math.sin(b0) * F.cos(beta) * F.cos(dl)),
    })
    return _drop_tmp(df)


# --- geodesic distance ------------------------------------------------------------------

def with_geodesic_distance(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str, out: str) -> DataFrame:
    """Add the WGS 84 ellipsoidal geodesic distance (m) between two points (Vincenty's inverse).

    Heights are ignored. Identical points give 0; a NULL point gives NULL, and so do
    nearly opposite points of the globe, for which the steps don't settle.
    """
    a, f, _ = _ellipsoid(WGS_84)
    b = a * (1 - f)
    p = "vy"
    L = F.radians(F.col(lon2) - F.col(lon1))
    df = df.withColumns({
        _tmp(p, "L"): L,
        _tmp(p, "U1"): F.atan((1 - f) * F.tan(F.radians(F.col(lat1)))),
        _tmp(p, "U2"): F.atan((1 - f) * F.tan(F.radians(F.col(lat2)))),
    })
    L = F.col(_tmp(p, "L"))
    U1, U2 = F.col(_tmp(p, "U1")), F.col(_tmp(p, "U2"))
    df = df.withColumns({
        _tmp(p, "sU1"): F.sin(U1), _tmp(p, "cU1"): F.cos(U1),
        _tmp(p, "sU2"): F.sin(U2), _tmp(p, "cU2"): F.cos(U2),
        _tmp(p, "lam0"): L,
    })
    sU1, cU1 = F.col(_tmp(p, "sU1")), F.col(_tmp(p, "cU1"))
    sU2, cU2 = F.col(_tmp(p, "sU2")), F.col(_tmp(p, "cU2"))

    def terms(lam: Column):
        sin_sigma = F.sqrt((cU2 * F.sin(lam)) ** 2 + (cU1 * sU2 - sU1 * cU2 * F.cos(lam)) ** 2)
        cos_sigma = sU1 * sU2 + cU1 * cU2 * F.cos(lam)
        return sin_sigma, cos_sigma

    for i in range(1, VINCENTY_STEPS + 1):
        lam = F.col(_tmp(p, f"lam{i - 1}"))
        sin_sigma, cos_sigma = terms(lam)
        df = df.withColumns({_tmp(p, f"ss{i}"): sin_sigma, _tmp(p, f"cs{i}"): cos_sigma})
        ss, cs = F.col(_tmp(p, f"ss{i}")), F.col(_tmp(p, f"cs{i}"))
        sigma = F.atan2(ss, cs)
        sin_alpha = F.coalesce(F.try_divide(cU1 * cU2 * F.sin(lam), ss), F.lit(0.0))
        df = df.withColumns({_tmp(p, f"sa{i}"): sin_alpha})
        sa = F.col(_tmp(p, f"sa{i}"))
        cos2a = 1 - sa * sa
        cos2sm = F.coalesce(F.try_divide(cs * cos2a - 2 * sU1 * sU2, cos2a), F.lit(0.0))
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        new_lam = L + (1 - C) * f * sa * (sigma + C * ss * (cos2sm + C * cs * (-1 + 2 * cos2sm * cos2sm)))
        df = df.withColumn(_tmp(p, f"lam{i}"), new_lam)

    lam = F.col(_tmp(p, f"lam{VINCENTY_STEPS}"))
    sin_sigma, cos_sigma = terms(lam)
    df = df.withColumns({_tmp(p, "ss"): sin_sigma, _tmp(p, "cs"): cos_sigma})
    ss, cs = F.col(_tmp(p, "ss")), F.col(_tmp(p, "cs"))
    sa = F.coalesce(F.try_divide(cU1 * cU2 * F.sin(lam), ss), F.lit(0.0))
    df = df.withColumn(_tmp(p, "sa"), sa)
    sa = F.col(_tmp(p, "sa"))
    cos2a = 1 - sa * sa
    cos2sm = F.coalesce(F.try_divide(cs * cos2a - 2 * sU1 * sU2, cos2a), F.lit(0.0))
    df = df.withColumns({_tmp(p, "c2a"): cos2a, _tmp(p, "c2sm"): cos2sm})
    cos2a, cos2sm = F.col(_tmp(p, "c2a")), F.col(_tmp(p, "c2sm"))
    u2 = cos2a * ((a * a - b * b) / (b * b))
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bc = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    df = df.withColumns({_tmp(p, "A"): A, _tmp(p, "B"): Bc})
    A, Bc = F.col(_tmp(p, "A")), F.col(_tmp(p, "B"))
    d_sigma = Bc * ss * (cos2sm + Bc / 4 * (cs * (-1 + 2 * cos2sm * cos2sm)
                                             - Bc / 6 * cos2sm * (-3 + 4 * ss * ss) * (-3 + 4 * cos2sm * cos2sm)))
    dist = b * A * (F.atan2(ss, cs) - d_sigma)
    settled = F.abs(lam - F.col(_tmp(p, f"lam{VINCENTY_STEPS - 1}"))) < 1e-11
    df = df.withColumn(out, F.when(ss == 0, F.lit(0.0)).when(settled, dist))
    return _drop_tmp(df)
