"""Dashboard queries as DataFrame functions: metric queries, filters, time ranges, grains, series
limits, paging, time shifts, row policies, ad hoc SQL, alerts and network filters.

There is no query language here: a query is described by plain arguments, and SQL fragments are
handed to Spark's own parser with ``F.expr``.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.codes import null_safe_flag
from metroflux.functions.time import ntz_literal

SIMPLE_AGGREGATES = {
    "AVG": F.avg, "COUNT": F.count, "COUNT_DISTINCT": F.count_distinct, "MAX": F.max, "MIN": F.min, "SUM": F.sum,
}


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.expr(value) if isinstance(value, str) else F.lit(value)


def filter_predicate(col: str, op: str, val=None) -> Column:
    """A predicate for one dashboard filter ``{col, op, val}``.

    Operators: ==, !=, >, <, >=, <=, LIKE, NOT LIKE, ILIKE, IS NULL, IS NOT NULL, IN, NOT IN,
    IS TRUE, IS FALSE. Equality with ``None`` means IS NULL (and != None means IS NOT NULL).
    The result is SQL three-valued; callers treat NULL as no match.
    """
    c = F.expr(col) if not isinstance(col, Column) else col
    op = op.upper()
    if op in ("==", "=") and val is None:
        return c.isNull()
    if op == "!=" and val is None:
        return c.isNotNull()
    table = {
        "==": lambda: c == F.lit(val), "=": lambda: c == F.lit(val), "!=": lambda: c != F.lit(val),
        ">": lambda: c > F.lit(val), "<": lambda: c < F.lit(val), ">=": lambda: c >= F.lit(val),
        "<=": lambda: c <= F.lit(val), "LIKE": lambda: c.like(val), "NOT LIKE": lambda: ~c.like(val),
        "ILIKE": lambda: c.ilike(val), "IS NULL": lambda: c.isNull(), "IS NOT NULL": lambda: c.isNotNull(),
        "IN": lambda: c.isin(*val), "NOT IN": lambda: ~c.isin(*val),
        "IS TRUE": lambda: c.eqNullSafe(F.lit(True)), "IS FALSE": lambda: c.eqNullSafe(F.lit(False)),
    }
    if op not in table:
        raise ValueError(f"unknown filter operator {op!r}")
    return table[op]()


def combine_filters(filters: Sequence[Mapping]) -> Column:
    """AND of several ``{col, op, val}`` filters for use in ``filter``, where a NULL outcome drops the row.

    The predicates are left bare (no NULL-to-false wrapping) so that Spark can push them into the
    Parquet scan; in a filter, NULL and false both drop the row.
    """
    cond = None
    for f in filters:
        p = filter_predicate(f["col"], f["op"], f.get("val"))
        cond = p if cond is None else cond & p
    return cond if cond is not None else F.lit(True)


def metric_query(df: DataFrame, groupby: Sequence, metrics: Mapping[str, object],
                 filters: Sequence[Mapping] = (), where: str | None = None, having: str | Column | None = None,
                 orderby: Sequence[Column] = (), row_limit: int | None = None) -> DataFrame:
    """Group by columns or expressions and compute metrics, with WHERE and HAVING.

    A metric is ``(AGGREGATE, column)`` with AVG, COUNT, COUNT_DISTINCT, MAX, MIN, SUM, or a SQL
    aggregate text such as ``"COUNT(*)"``.
    """
    out = df
    if filters:
        out = out.filter(combine_filters(filters))
    if where:
        out = out.filter(F.expr(where))
    aggs = []
    for name, spec in metrics.items():
        if isinstance(spec, tuple):
            agg, col = spec
            aggs.append(SIMPLE_AGGREGATES[agg.upper()](F.col(col) if col != "*" else F.lit(1)).alias(name))
        else:
            aggs.append(_as_column(spec).alias(name))
    keys = [_as_column(g) if not isinstance(g, str) or " " in g or "(" in g else F.col(g) for g in groupby]
    out = out.groupBy(*keys).agg(*aggs)
    if having is not None:
        out = out.filter(null_safe_flag(_as_column(having)))
    if orderby:
        out = out.orderBy(*orderby)
    if row_limit is not None:
        out = out.limit(row_limit)
    return out


# --- time ranges -----------------------------------------------------------------------------

def _add_months(d: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    import calendar
    day = min(d.day, calendar.monthrange(year, month)[1])
    return d.replace(year=year, month=month, day=day)


def time_range(name: str, anchor: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [since, until) for a named relative range around ``anchor``.

    Names: last_day, last_week, last_month, last_quarter, last_year, previous_calendar_week,
    previous_calendar_month, previous_calendar_year, current_month, next_week; or ``last_<n>_days``
    and ``next_<n>_days``.
    """
    day = anchor.replace(hour=0, minute=0, second=0, microsecond=0)
    monday = day - dt.timedelta(days=day.weekday())
    first = day.replace(day=1)
    year_start = day.replace(month=1, day=1)
    ranges = {
        "last_day": (anchor - dt.timedelta(days=1), anchor),
        "last_week": (anchor - dt.timedelta(days=7), anchor),
        "last_month": (_add_months(anchor, -1), anchor),
        "last_quarter": (_add_months(anchor, -3), anchor),
        "last_year": (_add_months(anchor, -12), anchor),
        "previous_calendar_week": (monday - dt.timedelta(days=7), monday),
        "previous_calendar_month": (_add_months(first, -1), first),
        "previous_calendar_year": (year_start.replace(year=year_start.year - 1), year_start),
        "current_month": (first, _add_months(first, 1)),
        "next_week": (anchor, anchor + dt.timedelta(days=7)),
    }
    if name in ranges:
        return ranges[name]
    parts = name.split("_")
    if len(parts) == 3 and parts[2] == "days" and parts[1].isdigit():
        n = int(parts[1])
        if parts[0] == "last":
            return anchor - dt.timedelta(days=n), anchor
        if parts[0] == "next":
            return anchor, anchor + dt.timedelta(days=n)
    raise ValueError(f"unknown time range {name!r}")


def in_time_range(ts_col: str, since: dt.datetime, until: dt.datetime, shift: dt.timedelta | None = None) -> Column:
    """since <= ts < until, optionally with both ends moved by ``shift``."""
    if shift:
        since, until = since + shift, until + shift
    return (F.col(ts_col) >= ntz_literal(since)) & (F.col(ts_col) < ntz_literal(until))


# --- series limit, paging, time shift, row policy --------------------------------------------

def series_limit(df: DataFrame, series: Sequence[str], metric: Column, limit: int) -> DataFrame:
    """Keep only rows of the ``limit`` top series by ``metric`` (ties: smaller series key).

    The top series form a table of at most ``limit`` rows, so the semi join broadcasts it.
    """
    ranked = df.groupBy(*series).agg(metric.alias("__m"))
    top = ranked.orderBy(F.col("__m").desc(), *[F.col(s).asc() for s in series]).limit(limit).select(*series)
    return df.join(F.broadcast(top), on=list(series), how="left_semi")


def page_rows(df: DataFrame, order: Sequence[Column], row_offset: int, row_limit: int,
              position_col: str = "position") -> DataFrame:
    """One sorted page (rows ``row_offset + 1`` ... ``row_offset + row_limit``) and a 1-based position.

    Planned as a top-(offset + limit) per partition followed by one small merge, never a full sort.
    """
    top = df.orderBy(*order).limit(row_offset + row_limit)
    from pyspark.sql import Window
    numbered = top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(position_col) > row_offset)


def time_shift_join(current: DataFrame, time_col: str, keys: Sequence[str], metrics: Sequence[str],
                    shift_days: int, label: str) -> DataFrame:
    """Beside each (time, keys) row, the metric values ``shift_days`` earlier (NULL-safe key match)."""
    shifted = current.select(F.date_add(F.col(time_col), shift_days).alias("__t"),
                             *[F.col(k).alias(f"__k_{k}") for k in keys],
                             *[F.col(m).alias(f"{m}__{label}") for m in metrics])
    cond = F.col(time_col) == F.col("__t")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    joined = current.join(shifted, cond, "left")
    return joined.select(*current.columns, *[f"{m}__{label}" for m in metrics])


def row_policy_filter(df: DataFrame, rules: Sequence[Mapping], role: str) -> DataFrame:
    """Rows visible to ``role`` under row-level rules.

    A rule is ``{clause, group_key, filter_type, roles}``. ``Regular`` rules apply to the listed
    roles; ``Base`` rules apply to every role except the listed ones. Clauses of one group key are
    OR-ed, groups are AND-ed, and a NULL outcome hides the row.
    """
    groups: dict[str, list[Column]] = {}
    for i, rule in enumerate(rules):
        roles = set(rule.get("roles", ()))
        applies = role in roles if rule.get("filter_type", "Regular") == "Regular" else role not in roles
        if applies:
            groups.setdefault(rule.get("group_key") or f"__rule{i}", []).append(F.expr(rule["clause"]))
    cond = F.lit(True)
    for clauses in groups.values():
        any_true = F.lit(False)
        for c in clauses:
            any_true = any_true | null_safe_flag(c)
        cond = cond & any_true
    return df.filter(cond)


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], args: Mapping | None = None,
            row_limit: int | None = None) -> DataFrame:
    """Run SQL text over the given DataFrames (referenced as ``{name}``) with bound ``:name`` arguments."""
    out = spark.sql(sql, args=dict(args or {}), **dict(tables))
    return out.limit(row_limit) if row_limit is not None else out


def threshold_alert(value: Column, operator: str, threshold: float) -> Column:
    """Whether ``value`` (NULL as 0) compares true with the threshold; ``not_null`` tests non-NULL and non-zero."""
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    t = F.lit(float(threshold))
    ops = {">": v > t, ">=": v >= t, "<": v < t, "<=": v <= t, "==": v == t, "!=": v != t}
    if operator == "not_null":
        return value.isNotNull() & (value != 0)
    return ops[operator]


# --- network filters -------------------------------------------------------------------------

# Port numbers of well-known service names.
PORT_SERVICES = {
    "http": [80], "https": [443], "ftp": [21], "ssh": [22], "telnet": [23], "smtp": [25], "dns": [53],
    "pop3": [110], "imap": [143], "ldap": [389], "mysql": [3306], "postgresql": [5432], "rdp": [3389],
}


def cidr_bounds(cidr: str) -> tuple[int, int]:
    net = ipaddress.IPv4Network(cidr, strict=False)
    return int(net.network_address), int(net.broadcast_address)


def ipv4_to_int(text) -> Column:
    """Dotted IPv4 text to its 32-bit integer; NULL unless it is exactly four octets of 0-255.

    The text is referenced once (one split, one fold), so the expression stays small even after
    the optimizer copies it into a filter.
    """
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, r"\.")

    def octet(x: Column) -> Column:
        return F.when(x.rlike(r"^[0-9]{1,3}$") & (x.try_cast("int") <= 255), x.try_cast("long"))

    folded = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("v"), F.lit(0).alias("n")),
                         lambda acc, x: F.struct((acc["v"] * 256 + octet(x)).alias("v"), (acc["n"] + 1).alias("n")))
    return F.when(folded["n"] == 4, folded["v"])


def cidr_filter(col: str, cidrs: Sequence[str], negate: bool = False) -> Column:
    """Integer address within any of the CIDR ranges (or, negated, within none of them)."""
    ranges = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for lo, hi in map(cidr_bounds, cidrs)])
    inside = F.exists(ranges, lambda r: F.col(col).between(r["lo"], r["hi"]))
    return ~inside if negate else inside


def port_filter(col: str, services: Sequence, negate: bool = False) -> Column:
    """Port equal to one of the named services (or port numbers); negated, to none of them."""
    ports = []
    for s in services:
        ports.extend(PORT_SERVICES[s.lower()] if isinstance(s, str) else [int(s)])
    inside = F.col(col).isin(*ports)
    return ~inside if negate else inside


def normalize_time(col: str, unit: str | None = None, fmt: str | None = None, offset_hours: float = 0.0,
                   shift: str | None = None) -> Column:
    """A timestamp from epoch seconds (``unit='s'``), epoch milliseconds (``'ms'``) or text in ``fmt``.

    Values that do not convert, and infinite numbers, give NULL. ``offset_hours`` moves every value
    by a fixed number of hours and ``shift`` by an interval text such as ``'1 day'``.
    """
    c = F.col(col)
    if unit in ("s", "ms"):
        x = c.cast("double")
        finite = ~x.isin(float("inf"), float("-inf")) & ~F.isnan(x)
        micros = (x * F.lit(1_000_000.0 if unit == "s" else 1_000.0)).cast("long")
        ts = F.when(finite, F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    elif fmt:
        ts = F.try_to_timestamp(c.cast("string"), F.lit(fmt)).cast("timestamp_ntz")
    else:
        ts = c.cast("string").try_cast("timestamp_ntz")
    if offset_hours:
        ts = F.timestamp_add("MICROSECOND", F.lit(int(round(offset_hours * 3_600_000_000))), ts)
    if shift:
        ts = ts + F.expr(f"INTERVAL {shift}")
    return ts


def column_values(df: DataFrame, col: str, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` distinct values of a column in ascending order (a filter list for a dashboard)."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last()).limit(limit)
