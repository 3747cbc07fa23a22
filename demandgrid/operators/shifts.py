"""Weeks in which a series moved to a new level of demand.

A series is divided into stretches, each with its own mean, so that squared
differences plus a price for each cut are least. Dynamic programming over the places
of the next cut finds the division exactly; each step works on all series of a batch at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.dates import period_labels
from demandgrid.model import SALES, Period
from demandgrid.session import ship_package

#: Costs this close to the least, as a share of it, count as equal.
TOLERANCE = 1e-9


def level_cuts(cells: np.ndarray, least: int = 4) -> list[list[int]]:
    """For each row of ``cells``, the positions where a new level begins.

    A stretch has at least ``least`` cells. A cut costs 2 ln(n) times half the mean squared
    step between neighbours, the variance of a series that only fluctuates. Of
    equally good divisions the one with fewest cuts counts, then the one that cuts first.
    """
    rows, n = cells.shape
    # Differences from the mean keep the squares small, and with them what rounding can do.
    centred = cells - np.round(cells.mean(axis=1, keepdims=True))
    sums = np.pad(np.cumsum(centred, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(centred**2, axis=1), ((0, 0), (1, 0)))
    price = 2 * math.log(n) * (np.diff(cells, axis=1) ** 2).mean(axis=1) / 2

    def cost(start: int, ends: np.ndarray) -> np.ndarray:
        total = sums[:, ends] - sums[:, start, None]
        return np.maximum(squares[:, ends] - squares[:, start, None] - total**2 / (ends - start), 0)

    #: rest[k][:, s]: the least cost of the cells from s on with exactly k cuts in them.
    rest = [np.full((rows, n + 1), np.inf)]
    for start in range(n - least + 1):
        rest[0][:, start] = cost(start, np.array([n]))[:, 0]
    for cuts in range(1, n // least):
        costs = np.full((rows, n + 1), np.inf)
        for start in range(n - (cuts + 1) * least + 1):
            ends = np.arange(start + least, n - cuts * least + 1)
            costs[:, start] = (cost(start, ends) + price[:, None] + rest[-1][:, ends]).min(axis=1)
        rest.append(costs)
    whole = np.stack([costs[:, 0] for costs in rest])
    most = whole.min(axis=0) * (1 + TOLERANCE)
    fewest = (whole <= most).argmax(axis=0)

    found: list[list[int]] = [[] for _ in range(rows)]
    for row in np.flatnonzero(fewest):
        start, spent = 0, 0.0
        for left in range(fewest[row] - 1, -1, -1):
            ends = np.arange(start + least, n - (left + 1) * least + 1)
            total = sums[row, ends] - sums[row, start]
            own = np.maximum(squares[row, ends] - squares[row, start] - total**2 / (ends - start), 0) + price[row]
            good = spent + own + rest[left][row, ends] <= most[row] * (1 + TOLERANCE)
            place = int(good.argmax())
            start, spent = int(ends[place]), spent + own[place]
            found[row].append(start)
    return found


def level_shifts(matrix: DataFrame, period: Period, least: int = 4) -> DataFrame:
    """One row per level shift in the weekly ``matrix``: its first ``week``, and the mean units ``before`` and ``after`` it."""
    ship_package(matrix.sparkSession)
    labels = period_labels(period)
    packed = matrix.select(SALES.store, SALES.product, F.array(*labels).alias("cells"))
    kinds = [packed.schema[c].dataType.simpleString() for c in (SALES.store, SALES.product)]

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
            rows, weeks, before, after = [], [], [], []
            for row, cuts in enumerate(level_cuts(cells, least)):
                means = [float(part.mean()) for part in np.split(cells[row], cuts)]
                rows += [row] * len(cuts)
                weeks += [labels[c] for c in cuts]
                before += means[:-1]
                after += means[1:]
            keys = [batch.column(c).take(pa.array(rows, pa.int64())) for c in (SALES.store, SALES.product)]
            values = [pa.array(weeks, pa.string()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
            yield pa.RecordBatch.from_arrays([*keys, *values], names=[SALES.store, SALES.product, "week", "before", "after"])

    return packed.mapInArrow(shifts, f"{SALES.store} {kinds[0]}, {SALES.product} {kinds[1]}, week string, before double, after double")
