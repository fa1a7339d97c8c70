"""Joins: dimension lookups in several roles, parent/child spans and semi-join sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension that a lookup ships to every task instead of shuffling the facts: its rows, and
# its characters written as text.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_SIZE_LIMIT = 100_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_size: int = BROADCAST_SIZE_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking that it holds at most ``max_rows`` rows and ``max_size`` characters.

    The check reads at most ``max_rows + 1`` rows. A larger dimension is returned unmarked and the
    planner joins it by shuffle (sort-merge), with adaptive execution free to re-plan at run time.
    """
    width = F.length(F.to_json(F.struct(*dim.columns)))
    rows, size = dim.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return F.broadcast(dim) if rows <= max_rows and (size or 0) <= max_size else dim


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   columns: dict[str, str], how: str = "left", broadcast_dim: DataFrame | None = None) -> DataFrame:
    """Add dimension attributes to facts by an equi-join on one key.

    ``columns`` maps a dimension column to its output name. ``broadcast_dim`` may carry an already
    size-checked copy of the dimension so that several roles share one check.
    """
    side = broadcast_dim if broadcast_dim is not None else bounded_broadcast(dim)
    key_alias = f"__dim_key_{fact_key}"
    picked = side.select(F.col(dim_key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = facts.join(picked, facts[fact_key] == picked[key_alias], how)
    return joined.drop(key_alias)


def join_zone_roles(trips: DataFrame, zones: DataFrame, attributes: dict[str, str],
                    pickup_key: str = "PULocationID", dropoff_key: str = "DOLocationID",
                    zone_key: str = "LocationID") -> DataFrame:
    """Join the zone dimension twice, as pickup (``PU_``) and dropoff (``DO_``) roles.

    ``attributes`` maps a zone column to the suffix used in the output, e.g.
    ``{"Borough": "Borough", "service_zone": "ServiceZone"}``.
    """
    dim = bounded_broadcast(zones.select(zone_key, *attributes.keys()))
    out = join_dimension(trips, zones, pickup_key, zone_key,
                         {src: f"PU_{dst}" for src, dst in attributes.items()}, broadcast_dim=dim)
    return join_dimension(out, zones, dropoff_key, zone_key,
                          {src: f"DO_{dst}" for src, dst in attributes.items()}, broadcast_dim=dim)


def join_child_span(parents: DataFrame, children: DataFrame, key: str, start_col: str, end_col: str,
                    out_col: str, scale_seconds: float = 3600.0) -> DataFrame:
    """(latest ``end_col`` - earliest ``start_col``) of each parent's children, in ``scale_seconds`` units.

    Children are aggregated to one row per key first (partial aggregation before the shuffle),
    then left-joined, so parents without children get NULL.
    """
    spans = (children.groupBy(key)
             .agg(F.min(start_col).alias("__first"), F.max(end_col).alias("__last"))
             .select(key, ((F.col("__last") - F.col("__first")).cast("double") / F.lit(scale_seconds)).alias(out_col)))
    return parents.join(spans, on=key, how="left")


def semi_join(facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep facts whose key appears in ``keys_df`` (no columns added, no duplicates created)."""
    return facts.join(keys_df.select(*keys), on=list(keys), how="left_semi")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match each other (as pandas ``merge`` does)."""
    right_renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                                 *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        part = left[k].eqNullSafe(right_renamed[f"__r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(right_renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
