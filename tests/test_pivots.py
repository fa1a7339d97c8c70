"""Pivot levels against pandas-like aggregation of the finished cells by hand."""

import statistics

import pytest

from metroflux.operators.pivots import AGGREGATES, pivot_levels

ROWS = [("a", "x", "p", 1, 4.0), ("a", "x", "p", 2, 4.0), ("a", "x", "q", 3, -1.0), ("a", "y", "p", 4, 2.5), ("b", "x", "q", 5, 7.0),
        ("b", "x", "q", 6, 1.0), ("b", None, "p", 7, 3.0), ("b", "y", "q", 8, None)]


def values_of(name, values):
    """One aggregate of values in order; fractions are the sum or count they divide."""
    spread = statistics.variance(values) if len(values) > 1 else 0.0
    return {"count": len(values), "count_unique": len(set(values)), "sum": sum(values), "average": statistics.mean(values),
            "median": statistics.median(values), "minimum": min(values), "maximum": max(values), "variance": spread,
            "deviation": spread ** 0.5, "first": values[0], "last": values[-1]}[name.split("_of_")[0]]


@pytest.fixture(scope="module")
def table(spark):
    df = spark.createDataFrame(ROWS, "r string, s string, c string, i int, v double")
    found = pivot_levels(df, ["r", "s"], ["c"], "v", AGGREGATES, order_by="i").collect()
    return {(x["aggregate"], x["row_level"], x["col_level"], x["r"], x["s"], x["c"]): x for x in found}


def order(cell):
    return [(f is not None, f or "") for f in cell]


@pytest.mark.parametrize("name", [a for a in AGGREGATES if a != "list_unique"])
def test_cells_and_totals(table, name):
    cells = {}
    for r, s, c, _, v in ROWS:
        if v is not None:
            cells.setdefault((r, s, c), []).append(v)
    cells = {k: float(values_of(name, v)) for k, v in cells.items()}
    if "_of_" in name:
        whole = {"total": (), "row": (0, 1), "column": (2,)}[name.split("_of_")[1]]
        cells = {k: v / sum(w for j, w in cells.items() if all(j[i] == k[i] for i in whole)) for k, v in cells.items()}
    expected = {(2, 1, *k): v for k, v in cells.items()}

    def group(found, key):
        groups = {}
        for k in sorted(found, key=lambda k: order(k[2:])):
            groups.setdefault(key(k), []).append(found[k])
        return {k: float(values_of(name, v)) for k, v in groups.items()}

    expected |= group(expected, lambda k: (2, 0, k[2], k[3], None))
    finished = dict(expected)
    expected |= group(finished, lambda k: (1, k[1], k[2], None, k[4])) | group(finished, lambda k: (0, k[1], None, None, k[4]))
    got = {k[1:]: x["value"] for k, x in table.items() if k[0] == name}
    assert got == {k: pytest.approx(v) for k, v in expected.items()}


def test_unique_lists(table):
    assert table["list_unique", 2, 1, "a", "x", "p"]["items"] == [4.0]
    assert table["list_unique", 2, 0, "a", "x", None]["items"] == [-1.0, 4.0]
    assert table["list_unique", 0, 0, None, None, None]["items"] == [-1.0, 1.0, 2.5, 3.0, 4.0, 7.0]


def test_wrong_requests(spark):
    df = spark.createDataFrame(ROWS, "r string, s string, c string, i int, v double")
    for aggregates in (["mode"], ["first"]):
        with pytest.raises(ValueError):
            pivot_levels(df, ["r"], ["c"], "v", aggregates)
