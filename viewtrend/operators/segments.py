"""Segments of contracts by how their viewing time is spread over content types.

Contracts are first counted in the cells of a grid over all possible spreads.  The cells are few,
whatever the number of contracts, so k-means runs on their means and weights, from many starts.
Shares are whole numbers there, whose sums don't depend on the order of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole units of a share, and steps of the grid; five shares that add up to one fill 46,376 cells at most.
UNITS = 1_000_000
STEPS = 30

STARTS = 20
ROUNDS = 100


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def weighted_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Up to ``k`` centres with a small weighted sum of squared distances; the best of many starts."""
    random, best = np.random.default_rng(seed), (np.inf, points[:0])
    for _ in range(STARTS):
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < min(k, len(points)):  # far and heavy points are likelier to start a segment
            far = _distances(points, centres).min(axis=1) * weights
            if not far.sum():
                break
            centres = np.vstack([centres, points[random.choice(len(points), 1, p=far / far.sum())]])
        for _ in range(ROUNDS):
            near = _distances(points, centres).argmin(axis=1)
            mass = np.bincount(near, weights, len(centres))
            sums = np.stack([np.bincount(near, weights * x, len(centres)) for x in points.T], axis=1)
            moved = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres)
            if np.allclose(moved, centres, rtol=0, atol=1e-9):
                break
            centres = moved
        best = min(best, (float((_distances(points, centres).min(axis=1) * weights).sum()), centres), key=lambda b: b[0])
    return best[1]


def segment(totals: DataFrame, types: list[str], k: int = 5) -> DataFrame:
    """``totals`` with the share of each type in place of its seconds, and the segment (1 to ``k``).

    Every row needs a positive sum.  Segments are numbered by falling number of rows.  The result
    does not depend on how rows are split or ordered.
    """
    whole = sum(F.col(t) for t in types)
    shares = totals.select(*[c for c in totals.columns if c not in types], *[(F.col(t) / whole).alias(t) for t in types])
    units = {t: F.round(F.col(t) * UNITS).cast("long") for t in types}
    cells = shares.select(*[u.alias(t) for t, u in units.items()]).groupBy(*[F.expr(f"`{t}` * {STEPS} div {UNITS}").alias(f"_{t}") for t in types])
    cells = cells.agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in types]).orderBy(*[f"_{t}" for t in types]).collect()
    if not cells:
        return shares.withColumn("segment", F.lit(None).cast("int"))
    weights = np.array([c.n for c in cells], float)
    points = np.array([[c[t] for t in types] for c in cells]) / weights[:, None] / UNITS
    centres = np.rint(weighted_centres(points, weights, k) * UNITS).astype(int).tolist()
    # The nearest centre in whole numbers; of equally near ones, the first.
    near = [F.struct(sum((units[t] - c) * (units[t] - c) for t, c in zip(types, centre)).alias("d"), F.lit(i).alias("i")) for i, centre in enumerate(centres)]
    found = shares.withColumn("_near", F.array_min(F.array(*near))["i"])
    sizes = sorted(found.groupBy("_near").count().collect(), key=lambda r: (-r["count"], r["_near"]))
    names = F.create_map(*[F.lit(x) for place, r in enumerate(sizes, 1) for x in (r["_near"], place)])
    return found.withColumn("segment", names[F.col("_near")]).drop("_near")
