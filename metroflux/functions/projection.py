"""Inverse Lambert conformal conic projection (two standard parallels, ellipsoidal), as column maths.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS 1987), section 15. The
constants are derived once in Python from the projection parameters; the per-point work is plain
arithmetic that Spark evaluates in generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    lat1_deg: float
    lat2_deg: float
    lat0_deg: float
    lon0_deg: float
    false_easting_m: float
    false_northing_m: float
    a: float = 6378137.0                 # GRS80 semi-major axis (m)
    inv_f: float = 298.257222101         # GRS80 inverse flattening
    unit_m: float = US_SURVEY_FOOT_M     # length of one input unit in metres

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1_deg, self.lat2_deg, self.lat0_deg))
        n = (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))
        big_f = self._m(p1) / (n * self._t(p1) ** n)
        rho0 = self.a * big_f * self._t(p0) ** n
        return n, big_f, rho0

    def forward(self, lon_deg: float, lat_deg: float) -> tuple[float, float]:
        """Plain-Python forward projection (degrees to input units), used to check the inverse."""
        n, big_f, rho0 = self.constants()
        rho = self.a * big_f * self._t(math.radians(lat_deg)) ** n
        theta = n * math.radians(lon_deg - self.lon0_deg)
        x = rho * math.sin(theta) + self.false_easting_m
        y = rho0 - rho * math.cos(theta) + self.false_northing_m
        return x / self.unit_m, y / self.unit_m

    def inverse(self, x: Column, y: Column, iterations: int = 1) -> tuple[Column, Column]:
        """(lon, lat) in degrees of projected (x, y) given in the input unit."""
        n, big_f, rho0 = self.constants()
        e = self.e
        xm = x * F.lit(self.unit_m) - F.lit(self.false_easting_m)
        ym = F.lit(rho0) - (y * F.lit(self.unit_m) - F.lit(self.false_northing_m))
        sign = 1.0 if n > 0 else -1.0
        rho = F.lit(sign) * F.sqrt(xm * xm + ym * ym)
        theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * ym)
        t = F.pow(rho / F.lit(self.a * big_f), F.lit(1.0 / n))
        # Latitude from the conformal latitude chi by Snyder's series (eq. 3-5), then one fixed-point
        # step of eq. 7-9. Each step names its input only a few times, so the expression stays small.
        chi = F.lit(math.pi / 2) - 2 * F.atan(t)
        e2 = e * e
        c2 = e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360
        c4 = 7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520
        c6 = 7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120
        c8 = 4279 * e2 ** 4 / 161280
        phi = (chi + F.lit(c2) * F.sin(2 * chi) + F.lit(c4) * F.sin(4 * chi) + F.lit(c6) * F.sin(6 * chi)
               + F.lit(c8) * F.sin(8 * chi))
        for _ in range(max(iterations, 0)):
            es = F.lit(e) * F.sin(phi)
            phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(e / 2)))
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0_deg)
        return lon, F.degrees(phi)


def _dms(deg: int, minutes: int) -> float:
    return deg + minutes / 60.0


# New York State Plane, Long Island zone (NAD83), in US survey feet.
NEW_YORK_LONG_ISLAND = LambertConic(
    lat1_deg=_dms(41, 2), lat2_deg=_dms(40, 40), lat0_deg=_dms(40, 10), lon0_deg=-74.0,
    false_easting_m=300000.0, false_northing_m=0.0,
)
