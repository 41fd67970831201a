"""Alarms for stations that have stopped sending, raised while they are silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A week, in microseconds.
SILENCE = 7 * 24 * 3600 * 1_000_000
ALARM_SCHEMA = "station string, last_received long"


def watch_station(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, silence: int = SILENCE) -> Iterator[pd.DataFrame]:
    """Raise an alarm for each silence of one station; the state is its last arrival.

    A timer runs out when the stream's time passes the end of the allowed silence. The station is
    then forgotten until it returns, so one silence never raises two alarms.
    """
    last = state.get[0] if state.exists else None
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"station": [key[0]], "last_received": [last]})
        return
    times = sorted({int(t) for batch in arrivals for t in batch["arrived"]} | ({last} if last is not None else set()))
    silent = [before for before, after in zip(times, times[1:]) if after - before > silence]
    state.update((times[-1],))
    # The stream's time lags a millisecond behind the last arrival, and so does the timer.
    state.setTimeoutTimestamp(max((times[-1] + silence) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"station": [key[0]] * len(silent), "last_received": silent})


def station_alarms(stream: DataFrame) -> DataFrame:
    """A stream of alarms, one for each silence of more than a week: station, last_received.

    ``stream`` has observations in order of arrival. Time is what their arrivals say, so nothing depends
    on when or in which batches they are processed.
    """
    heard = stream.select("station", "received_at", F.unix_micros("received_at").alias("arrived"))
    # A row that arrives together with the last one of an earlier batch isn't late.
    return (
        heard.withWatermark("received_at", "1 millisecond")
        .groupBy("station")
        .applyInPandasWithState(watch_station, ALARM_SCHEMA, "last long", "append", GroupStateTimeout.EventTimeTimeout)
    )
