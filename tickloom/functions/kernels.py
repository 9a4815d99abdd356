"""The two pieces of array arithmetic that run in NumPy, inside tasks, on input of a known greatest size."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# The functions travel with the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clip_to_the_end(
    prices: np.ndarray, counts: np.ndarray, deviations: float, slack: float
) -> tuple[int, float, int]:
    """Clip outliers until none is left; return the ticks kept, their mean and the rounds that dropped any."""
    rounds = 0
    while True:
        mean = np.average(prices, weights=counts)
        distance = np.abs(prices - mean)
        outside = distance > deviations * np.sqrt(
            np.average(distance**2, weights=counts)
        ) + slack * abs(mean)
        if not outside.any():
            return int(counts.sum()), float(mean), rounds
        prices = prices[~outside]
        counts = counts[~outside]
        rounds = rounds + 1


def paired_moments(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Centred moments and extremes of each left and right series over the minutes that they share.

    A series is a row of `symbol`, `minutes` and `returns`. If both sides are the same, each pair comes once.
    """
    last_minute = max(
        minutes.max() for side in (left, right) for minutes in side["minutes"]
    )
    grid = np.full((len(right), last_minute + 1), np.nan)
    for row, minutes, returns in zip(grid, right["minutes"], right["returns"]):
        row[minutes] = returns
    others = right["symbol"].to_numpy()
    parts = []
    for place, (symbol, minutes, returns) in enumerate(
        zip(left["symbol"], left["minutes"], left["returns"])
    ):
        first = place + 1 if left is right else 0
        y = grid[first:, minutes]
        overlapping = ~np.isnan(y).all(axis=1)
        y = y[overlapping]
        x = np.where(np.isnan(y), np.nan, returns)
        count = (~np.isnan(y)).sum(axis=1)
        mean_x = np.nansum(x, axis=1) / count
        mean_y = np.nansum(y, axis=1) / count
        dx = np.nan_to_num(x - mean_x[:, None])
        dy = np.nan_to_num(y - mean_y[:, None])
        parts.append(
            {
                "symbol_x": np.full(len(y), symbol, dtype=object),
                "symbol_y": others[first:][overlapping],
                "count": count,
                "mean_x": mean_x,
                "mean_y": mean_y,
                "xx": (dx * dx).sum(axis=1),
                "yy": (dy * dy).sum(axis=1),
                "xy": (dx * dy).sum(axis=1),
                "min_x": np.fmin.reduce(x, axis=1),
                "max_x": np.fmax.reduce(x, axis=1),
                "min_y": np.fmin.reduce(y, axis=1),
                "max_y": np.fmax.reduce(y, axis=1),
            }
        )
    return pd.DataFrame(
        {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    )
