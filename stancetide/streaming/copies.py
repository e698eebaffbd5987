"""Copies dropped from streams: records that landed twice, and posts that were sent again.

Offsets of a topic partition rise without gaps, but for records that never arrive.
So the records seen are kept as a few ranges, not as one key each, and a copy is still
known however late it lands.  Posts are remembered by a hash, for a stated time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampType

from stancetide.session import ship_package

# Parts of a topic partition, by offset, whose ranges are kept apart so that tasks can share it.
PARTS = 8
# Groups of posts, by hash, that each have one entry of state.
POST_GROUPS = 128


def add_offsets(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges, both ends included, with ``new`` offsets that were in none of them."""
    new = np.sort(new)
    breaks = np.flatnonzero(np.diff(new) > 1)
    starts = np.concatenate([starts, new[np.append(0, breaks + 1)]])
    ends = np.concatenate([ends, new[np.append(breaks, len(new) - 1)]])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def _fresh_rows(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the first row of each place that is in none of the ranges in ``state``."""
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("_place")
        place = frame["_place"].to_numpy()
        fresh = place > np.append(-1, ends)[np.searchsorted(starts, place, "right")]
        if fresh.any():
            starts, ends = add_offsets(starts, ends, place[fresh])
            yield frame[fresh].drop(columns=["_place", "_part"])
    state.update((starts.tolist(), ends.tolist()))


def _times_as_text(stream: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``stream`` with timestamps as text of equal length, and the columns that turn them back.

    Python would otherwise read them in the session's time zone.
    """
    times = [f.name for f in stream.schema if isinstance(f.dataType, TimestampType)]
    sent = stream.withColumns({t: (F.unix_micros(t) + F.lit(1 << 62)).cast("string") for t in times})
    return sent, {t: F.timestamp_micros(F.col(t).cast("long") - F.lit(1 << 62)) for t in times}


def first_landings(stream: DataFrame, key: list[str]) -> DataFrame:
    """Each record of ``stream`` once, by its ``key`` of topic, partition and offset.

    Offsets are counted from 0.  State is two numbers for each run of offsets without
    a gap, in each of ``PARTS`` parts of a partition.
    """
    ship_package(stream.sparkSession)
    *group, offset = key
    sent, times = _times_as_text(stream)
    placed = sent.withColumns({"_place": F.floor(F.col(offset) / PARTS), "_part": F.pmod(offset, F.lit(PARTS))})
    found = placed.groupBy(*group, "_part").applyInPandasWithState(
        _fresh_rows, sent.schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return found.withColumns(times)


def _fresh_posts(lifetime_ms: int, first: list[str]):
    """A step that passes on the first copy, in the order of ``first``, of posts not seen for a while."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, until = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        found = None
        for frame in frames:
            now = int(frame["_now"].iloc[0])
            known, until = known[until > now], until[until > now]
            frame = frame[~frame["_hash"].isin(known)]
            found = pd.concat([found, frame]).sort_values(first).drop_duplicates("_hash")
        if found is not None and len(found):
            known = np.concatenate([known, found["_hash"].to_numpy()])
            until = np.concatenate([until, np.full(len(found), now + lifetime_ms)])
            yield found.drop(columns=["_hash", "_part", "_now"])
        state.update((known.tolist(), until.tolist()))

    return run


def first_copies(stream: DataFrame, key: list[str], first: list[str], lifetime: timedelta) -> DataFrame:
    """The first copy of each post of ``stream``, by its ``key``.

    A post is remembered for ``lifetime`` after its first copy arrived, by 16 bytes
    of state whatever its length.  Of copies that arrive together, the first in the order
    of ``first`` stays; a micro-batch should therefore be of a size that tasks can hold.
    """
    ship_package(stream.sparkSession)
    sent, times = _times_as_text(stream)
    # On a stream the current time is that of the micro-batch.
    marks = {"_hash": F.xxhash64(*key), "_part": F.pmod(F.hash(*key), F.lit(POST_GROUPS)), "_now": F.unix_millis(F.current_timestamp())}
    marked = sent.withColumns(marks)
    found = marked.groupBy("_part").applyInPandasWithState(
        _fresh_posts(int(lifetime.total_seconds() * 1000), first), sent.schema, "hashes array<bigint>, until array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return found.withColumns(times)
