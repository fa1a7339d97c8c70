"""Code mappings, value bins and small text normalisations as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride-hail licence codes and the service brand each one stands for.
LICENSE_BRANDS = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# Taxi rate codes 1-6 and 99 (unknown) mapped to dense model codes 0-6.
RATECODE_DENSE = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 99: 6}

# Trip distance classes in miles: right-closed bins, the first one including 0.
DISTANCE_CLASSES = ((0.0, 2.0, "short"), (2.0, 7.0, "medium"), (7.0, float("inf"), "long"))

# Day parts by pickup hour.
DAY_PARTS = ((0, 6, "Night"), (7, 12, "Morning"), (13, 18, "Afternoon"), (19, 23, "Evening"))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_values(col, mapping: Mapping) -> Column:
    """Look a value up in a literal map; unmapped values and NULL give NULL."""
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(F.create_map(*pairs), _c(col))


def right_closed_bins(col, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = True) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding the value; NULL outside.

    With ``include_lowest`` the first bin also holds ``edges[0]``.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = _c(col)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (x >= F.lit(lo)) if (i == 0 and include_lowest) else (x > F.lit(lo))
        cond = lower & (x <= F.lit(hi)) if hi != float("inf") else lower
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def distance_class(miles) -> Column:
    """``short`` for [0, 2], ``medium`` for (2, 7], ``long`` above; negative and NULL give NULL."""
    edges = [DISTANCE_CLASSES[0][0]] + [hi for _, hi, _ in DISTANCE_CLASSES]
    return right_closed_bins(miles, edges, [name for _, _, name in DISTANCE_CLASSES])


def day_part(hour) -> Column:
    h = _c(hour)
    expr = None
    for lo, hi, name in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def license_brand(code) -> Column:
    return map_values(code, LICENSE_BRANDS)


def station_id(stop_id) -> Column:
    """Station key of a directional stop id: one trailing upper-case N or S removed."""
    return F.regexp_replace(_c(stop_id), "[NS]$", "")


def normalize_days(days) -> Column:
    """Lower-case operating-day text; ``7 days/week`` becomes ``all days``."""
    return F.replace(F.lower(_c(days)), F.lit("7 days/week"), F.lit("all days"))


def null_safe_flag(cond: Column) -> Column:
    """A predicate that is never NULL: unknown counts as false."""
    return F.coalesce(cond, F.lit(False))
