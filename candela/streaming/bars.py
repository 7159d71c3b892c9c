"""Structured Streaming jobs for polled intraday bars.

Polls arrive as files:

* the bar ingest appends the first version of each new bar to the bar table (an
  append of absent keys, so a replayed batch changes nothing);
* the session stream keeps each open session's bars as keyed state, so a micro-batch reads
  its own polls and never the stored bars.  Repeated polls of a bar are combined before the
  shuffle.  It upserts the sessions that changed as a new version of the session table;
* optionally the inference snapshot is rewritten from the stored signals and
  the current sessions.

Progress and state are checkpointed; a restart resumes from the last committed batch and
replays at most the batch in flight, under the same version number.  A session's state
goes once no bar of it can count any more: bars count until bars have been seen
that are ``LATE`` younger.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candela.functions.numeric import rounded, rounded_decimal
from candela.functions.timefn import local_date
from candela.operators import bars as B
from candela.operators import signals as S
from candela.session import materialize
from candela.sources.raw import stream_table
from candela.sources.tables import VersionedTable, append_absent

BAR_KEY = ["ticker", "bar_time"]
SESSION_KEY = ["symbol", "trade_date"]
POLL_INTERVAL = "300 seconds"
LATE = "8 days"
#: What a session's state needs of a polled bar: first what orders and names it, then its values.
SEEN = ("polled", "poll_id", "at", "ticker", "open", "high", "low", "close", "volume")
#: Polled rows that a task looks through at once for repeated bars.
GATHERED = 100_000


def poll_stream(spark: SparkSession, folder: str, name: str = "bar_polls",
                max_files: int | None = None) -> DataFrame:
    """The polled bars in ``folder`` as a stream (see ``stream_table``)."""
    return stream_table(spark, folder, name, max_files)


def start_bar_ingest(polls: DataFrame, bar_table: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Continuously append the first versions of new bars to the bar table."""
    def apply(batch: DataFrame, epoch: int) -> None:
        append_absent(B.first_bar_versions(batch), bar_table, BAR_KEY, prune_on="bar_time")

    return _start(polls, apply, checkpoint, trigger)


def _plain(column: pd.Series) -> list:
    """A column's values, with None for missing ones."""
    return [None if v != v else v for v in column.tolist()]


def _rolled_up(bars: dict[str, list]) -> dict | None:
    """One session's row from its stored bars, by ``"bar_time ticker"``."""
    kept = [bars[k] for k in sorted(bars, key=lambda k: (int(k.split(" ", 1)[0]), k)) if bars[k][3] > 0 and (bars[k][4] or 0) > 0]
    if not kept:
        return None
    opens, highs, lows, closes, volumes, polled = zip(*kept)
    return {"open_price": opens[0], "high_price": max((h for h in highs if h is not None), default=None),
            "low_price": min((low for low in lows if low is not None), default=None), "close_price": closes[-1],
            "volume": sum(volumes), "bar_count": len(kept), "turnover": math.fsum(c * v for c, v in zip(closes, volumes)), "polled": max(polled)}


def _first_versions(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Each bar's first row, by poll time and then poll; rows without a poll time come last."""
    table = pa.Table.from_batches(rows).sort_by([("polled_at", "ascending"), ("poll_id", "ascending")])
    places = table.select(BAR_KEY).append_column("place", pa.array(range(table.num_rows)))
    first = places.group_by(BAR_KEY, use_threads=False).aggregate([("place", "min")])
    return table.take(first["place_min"]).to_batches()


def combine_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Polled rows without those that repeat a bar polled earlier among ``GATHERED`` rows or so."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= GATHERED:
            yield from _first_versions(held)
            held = []
    if held:
        yield from _first_versions(held)


def session_updates(polls: DataFrame) -> DataFrame:
    """Rows of the sessions that each micro-batch of polls changes, with all their bars so far.

    The state of a session is its bars as first seen, at most one day's.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        bars = json.loads(state.get[0]) if state.exists else {}
        known, frames = len(bars), list(frames)
        session_end = int(frames[0]["session_end"].iloc[0])
        # Plain lists: a session has few rows, for which data frame operations take far longer than the work itself.
        rows = [row for frame in frames for row in zip(*(_plain(frame[c]) for c in SEEN))]
        for polled, _, at, ticker, *values in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
            bars.setdefault(f"{at} {ticker}", [*values, polled])
        state.update((json.dumps(bars),))
        state.setTimeoutTimestamp(session_end)
        found = _rolled_up(bars) if len(bars) > known else None
        if found:
            yield pd.DataFrame([{"symbol": key[0], "trade_date": key[1]} | found])

    clean = B.clean_polls(polls)
    # A poll returns its whole day, so most rows of a backlog repeat bars: they go before prices are rounded and rows shuffled.
    stored = clean.mapInArrow(combine_repeats, clean.schema).withWatermark("bar_time", LATE)
    day = local_date(F.col("bar_time"))
    rows = stored.select(
        F.replace("ticker", F.lit(".NS"), F.lit("")).alias("symbol"), day.alias("trade_date"), "bar_time", "ticker", "poll_id",
        F.unix_micros("bar_time").alias("at"), F.unix_micros("polled_at").alias("polled"), F.col("volume").cast("bigint").alias("volume"),
        # A day after the UTC midnight that ends the session's date, no zone has a bar of it left.
        (F.unix_date(F.date_add(day, 2)).cast("bigint") * 86_400_000).alias("session_end"),
        *[rounded_decimal(F.col(c), 12, 4).cast("double").alias(c) for c in B.BAR_PRICES])
    found = rows.groupBy(*SESSION_KEY).applyInPandasWithState(
        update, "symbol string, trade_date date, open_price double, high_price double, low_price double, close_price double, "
        "volume bigint, bar_count bigint, turnover double, polled bigint", "bars string", "update", GroupStateTimeout.EventTimeTimeout)
    return found.select(*SESSION_KEY, "open_price", "high_price", "low_price", "close_price", "volume", "bar_count",
                        rounded(F.try_divide("turnover", "volume"), 4).alias("vwap"), F.timestamp_micros("polled").alias("ingested_at"))


def start_session_stream(polls: DataFrame, session_root: str, checkpoint: str, trigger: dict | None = None,
                         on_sessions: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the live session table current; ``on_sessions`` gets each new version of it."""
    sessions = VersionedTable(polls.sparkSession, session_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        changed = materialize(batch, "changed-sessions")
        previous = sessions.read(before=epoch)
        if changed.isEmpty() and previous is not None:
            return
        table = changed if previous is None else previous.join(changed, SESSION_KEY, "left_anti").unionByName(changed)
        sessions.commit(table, epoch)
        if on_sessions:
            on_sessions(sessions.read(before=epoch + 1), epoch)

    return _start(session_updates(polls), apply, checkpoint, trigger, mode="update")


def start_snapshot_stream(polls: DataFrame, session_root: str, snapshot_root: str, signals: DataFrame, checkpoint: str,
                          as_of: str = "2024-01-31", trigger: dict | None = None) -> StreamingQuery:
    """Keep sessions current and rewrite the inference snapshot whenever they change.

    The snapshot joins the stored signals with the sessions of the look-back window.
    """
    def refresh(sessions: DataFrame, epoch: int) -> None:
        recent = sessions.filter(F.col("trade_date") >= F.date_sub(F.lit(as_of).cast("date"), B.LOOKBACK_DAYS))
        VersionedTable(signals.sparkSession, snapshot_root).commit(
            S.live_snapshot(signals, B.with_previous_close(recent), as_of=as_of), epoch)

    return start_session_stream(polls, session_root, checkpoint, trigger, refresh)


def _start(stream: DataFrame, apply, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.foreachBatch(apply).outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_INTERVAL}))
            .start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def session_columns(table: DataFrame) -> DataFrame:
    return table.select(*SESSION_KEY, "open_price", "high_price", "low_price", "close_price",
                        "volume", "bar_count", "vwap")
