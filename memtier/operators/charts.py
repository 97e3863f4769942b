"""Long series cut to a number of points that keep their shape."""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def kept_points(times: np.ndarray, values: np.ndarray, n_points: int) -> list[int]:
    """The places of the points to draw: the first, the last, and one of each group between.

    The groups are of equal size, the first ones larger by one where they cannot
    be. Each gives the point that spans the largest triangle with the point
    kept before it and the mean of the next group, the earliest of equal ones.
    Areas are whole numbers: the mean enters as a sum and a count.
    """
    n = len(times)
    if n <= n_points:
        return list(range(n))
    size, larger = divmod(n - 2, n_points - 2)
    bounds = list(accumulate([size + (i < larger) for i in range(n_points - 2)], initial=1))
    times, values = times - times[0], values.astype(object) - int(values[0])
    if int(times[-1]) * max(map(abs, values)) * (size + 1) < 1 << 60:
        values = values.astype(np.int64)
    else:
        times = times.astype(object)
    kept = [0]
    for (start, end), after in zip(pairwise(bounds), [*bounds[2:], n], strict=True):
        m, last = after - end, kept[-1]
        x, y = times[last], values[last]
        areas = abs((m * x - times[end:after].sum()) * (values[start:end] - y) - (x - times[start:end]) * (values[end:after].sum() - m * y))
        kept.append(start + int(np.argmax(areas)))
    return [*kept, n - 1]


def chart_points(points: DataFrame, n_points: int) -> DataFrame:
    """At most ``n_points`` (3 or more) of each key's series, for charts.

    Takes key, time_ms and avg_value, each time once per key. A series is read
    by one task; its length is bounded by the time covered.
    """
    if n_points < 3:
        raise ValueError("a chart needs at least 3 points")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("time_ms")
        return series.iloc[kept_points(series["time_ms"].to_numpy(), series["avg_value"].to_numpy(), n_points)]

    series = points.select("key", "time_ms", "avg_value")
    return series.groupBy("key").applyInPandas(cut, "key string, time_ms long, avg_value long")
