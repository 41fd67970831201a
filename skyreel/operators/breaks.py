"""Dates at which a station's temperatures shift lastingly against its neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skyreel.operators.neighbours import neighbour_deviations

# Values closer than this are equal: means of the same readings can differ in their last bits.
ROUNDING = 1e-9


def shifts(values: np.ndarray, least_values: int = 30, least_statistic: float = 20.0) -> Iterator[tuple[int, float, float]]:
    """Each break of a series: place of the first value after it, its statistic and the change of mean.

    A stretch is scaled to mean 0 and standard deviation 1. The statistic of a cut is the sum, over the
    two parts, of the number of values times their squared mean. The best cut that leaves ``least_values`` on
    both sides is a break if it reaches ``least_statistic``; both parts are then searched in the same way.
    """
    stretches = [(0, len(values))]
    while stretches:
        start, end = stretches.pop()
        stretch, n = values[start:end], end - start
        if n < 2 * least_values or np.ptp(stretch) < ROUNDING:
            continue
        before = np.arange(least_values, n - least_values + 1)
        sums = np.cumsum((stretch - stretch.mean()) / stretch.std())[before - 1]
        statistics = sums**2 * n / (before * (n - before))
        best = int(np.argmax(statistics >= statistics.max() * (1 - ROUNDING)))
        if statistics[best] < least_statistic:
            continue
        cut = int(before[best])
        yield start + cut, float(statistics[best]), float(stretch[cut:].mean() - stretch[:cut].mean())
        stretches += [(start, start + cut), (start + cut, end)]


def station_series_breaks(
    observations: DataFrame, stations: DataFrame, least_values: int = 30, least_statistic: float = 20.0
) -> DataFrame:
    """Lasting shifts of each station against its neighbours: station, break_date, statistic, shift_c.

    A station's series has one value per day with at least three reporting neighbours, so a task
    holds no more than a station's days, whatever the number of rows. See :func:`shifts` for the search.
    """

    def of_station(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        found = shifts(days["deviation_c"].to_numpy(), least_values, least_statistic)
        rows = [(days["station"][0], days["date"][at], statistic, shift) for at, statistic, shift in found]
        return pd.DataFrame(rows, columns=["station", "break_date", "statistic", "shift_c"])

    series = neighbour_deviations(observations, stations).select("station", "date", "deviation_c")
    return series.where("not isnan(deviation_c)").groupBy("station").applyInPandas(
        of_station, "station string, break_date date, statistic double, shift_c double"
    )
