"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows Y stay in Spark. Each step takes the product Y v for a block of directions v, removes what
the earlier left vectors u hold of it, and takes the product Yᵀ u, which gives the next directions. A left
vector is a combination of columns of Y, so it is kept as its few coefficients and every task makes its own
part of it; nothing that grows with the rows is stored or sent. The small matrix Uᵀ Y V is block bidiagonal
and has the singular values of Y; its right vectors turn V into the components. Blocks also find equal
singular values, which single vectors miss, and need fewer passes over the rows.

Entries are counted in whole steps of 1/``scale``, so means and deviations are exact.

Defined results: a vector that is NULL or has a NULL, NaN or infinite entry has no row; nor has one whose
length is not the most common one (the longer of two as common). Repeated rows count each time. Only
components with some variance are returned, so one vector, equal vectors or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

#: Share of all variance below which a direction holds only rounding noise.
NOISE = 1e-13


@dataclass
class Centre:
    """Row count and means of the fit list: ``middle`` is the nearest whole number, ``rest`` the sum of what is left."""

    rows: int
    middle: np.ndarray
    rest: np.ndarray


def whole_steps(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(``key``, ``steps``): the usable vectors, each entry as ``floor(scale * entry)``."""
    usable = F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))), F.lit(False))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    kept = materialize(df.sparkSession, df.filter(usable).select(F.col(key).alias("key"), steps.alias("steps")), "embedding_steps")
    usual = kept.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.filter(F.size("steps") == (usual["size"] if usual else 0))


def row_slices(column: pa.Array, most: int = 1_000_000) -> Iterator[np.ndarray]:
    """A column of equally long lists as matrices of about ``most`` entries."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = max(1, most // max(1, entries.shape[1]))
    for first in range(0, len(entries), rows):
        yield entries[first:first + rows]


def summed(steps: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all rows of the small matrix that ``part`` makes from a slice of them, cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in row_slices(batch.column(0)):
                found = part(rows)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    value = F.sum(F.col("value").cast("decimal(38,0)" if kind == "long" else kind))
    return [v for _, v in sorted(map(tuple, steps.select("steps").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(value).collect()))]


def find_centre(steps: DataFrame) -> Centre:
    """Exact row count and means."""
    found = [int(v) for v in summed(steps, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")] or [0]
    *sums, n = found
    middle = [(2 * s + n) // (2 * n) for s in sums]
    return Centre(n, np.array(middle, np.int64), np.array([s - n * m for s, m in zip(sums, middle, strict=True)], np.int64))


def extended(basis: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """``basis`` with up to ``most`` more orthonormal columns, from what ``vectors`` add to it."""
    end = min(basis.shape[0], basis.shape[1] + most)
    for column in vectors.T:
        if basis.shape[1] < end and (size := np.linalg.norm(column)) > 0:
            column = column / size
            for _ in range(2):
                column = column - basis @ (basis.T @ column)
            if (size := np.linalg.norm(column)) > NOISE:
                basis = np.hstack([basis, (column / size)[:, None]])
    return basis


def principal_components(steps: DataFrame, centre: Centre, most: int, block: int = 16, seed: int = 42) -> tuple[np.ndarray, np.ndarray, float]:
    """(unit components as columns, their variances in falling order, variance of all directions).

    ``right`` holds the directions, ``left`` the coefficients of the left vectors and ``image`` Yᵀ times
    these. The steps end when the wanted components are exact or all directions are used.
    """
    width, middle, mean = len(centre.middle), centre.middle, centre.rest / centre.rows
    random = np.random.default_rng(seed)

    def product(part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
        return np.array(summed(steps, lambda rows: part((rows - middle) - mean))).reshape(-1, columns)

    total = float(product(lambda y: np.array([np.vdot(y, y)]), 1)[0, 0])
    right = left = image = following = np.zeros((width, 0))
    values, components = np.zeros(0), right
    while total > 0 and right.shape[1] < width:
        used = right.shape[1]
        # Random directions take the place of those that hold nothing new.
        right = extended(right, np.hstack([following, random.standard_normal((width, 2 * block))]), block)
        fresh = right[:, used:]
        for _ in range(2):
            both, new = np.hstack([left, fresh]), fresh
            inner = product(lambda y, both=both, new=new: (y @ both).T @ (y @ new), new.shape[1])
            held, own = inner[:left.shape[1]], inner[left.shape[1]:]
            sizes, turn = np.linalg.eigh(own - held.T @ held)
            some = sizes > NOISE * min(total, np.trace(own))
            fresh = (fresh - left @ held) @ (turn[:, some] / np.sqrt(sizes[some]))
            if not some.any():
                break
        following = product(lambda y, new=fresh: y.T @ (y @ new), fresh.shape[1]) if fresh.shape[1] else fresh
        left, image = np.hstack([left, fresh]), np.hstack([image, following])
        turn, values, across = np.linalg.svd(image.T @ right, full_matrices=False)
        components = right @ across.T
        missed = np.linalg.norm(image @ turn - components * values, axis=0)[:most]
        if len(missed) == most and missed.max() <= 1e-14 * values[0]:
            break
    some = values[:most] ** 2 > NOISE * total
    return components[:, :most][:, some], values[:most][some] ** 2 / centre.rows, total / centre.rows


def whiten(df: DataFrame, key: str, vector: str, scale: int = 64, most: int = 32) -> DataFrame:
    """Per usable vector and component: key, ``component`` (from 1), ``n`` (vectors fitted), ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the exact squared distance from the mean in steps, times n squared. ``identity_error`` is the
    largest entry by which the covariance of the whitened values differs from the identity.
    """
    spark, kind = df.sparkSession, df.schema[key].dataType.simpleString()
    steps = whole_steps(df, key, vector, scale)
    centre = find_centre(steps)
    n, middle, rest = centre.rows, centre.middle, centre.rest
    components, variances, total = principal_components(steps, centre, most) if n else (np.zeros((0, 0)), np.zeros(0), 0.0)
    count, turn = len(variances), components / np.sqrt(variances)
    if not count:
        return spark.createDataFrame([], f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    def moments(rows: np.ndarray) -> np.ndarray:
        white = ((rows - middle) - rest / n) @ turn
        return np.hstack([white, np.ones((len(white), 1))]).T @ white

    cells = np.array(summed(steps, moments)).reshape(count + 1, count) / n
    identity_error = float(np.abs(cells[:count] - np.outer(cells[count], cells[count]) - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for rows in row_slices(batch.column(1)):
                near = rows - middle
                white = (near - rest / n) @ turn
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, count), pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array((near * near).sum(axis=1)),
                                                  pa.array(near @ rest), lists], ["key", "squares", "across", "white"])
                first += len(rows)

    # The sum of (n * near - rest)^2, multiplied out so that only two sums depend on the row.
    constant = sum(int(r) ** 2 for r in rest)
    deviation = (F.lit(Decimal(n * n)) * F.col("squares") - F.lit(Decimal(2 * n)) * F.col("across") + F.lit(Decimal(constant))).cast("decimal(38,0)")
    out = steps.mapInArrow(run, f"key {kind}, squares long, across long, white array<double>")
    explained = F.array(*[F.lit(float(v / total)) for v in variances])
    return (out.select("key", deviation.alias("deviation"), F.posexplode("white").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their 32 leading components; a deviation that no long holds is NULL."""
    table = whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return table.withColumn("deviation", F.col("deviation").try_cast("long"))
