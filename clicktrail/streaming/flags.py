"""Quality flags on a stream of raw hits, with per-group state that expires.

A hit repeats its group when the group had an earlier hit at most ``gap`` before it;
a session opens when it had none.  A group's state is its runs: the first and last
time of hits that follow each other within the gap.  A hit at ``t`` repeats exactly
if a run began by ``t`` and ended no more than the gap before it, so hits that
arrive after newer ones are flagged too.  No hit is dropped for being late.

Most groups have few hits.  So many groups share a place in Spark's state and are flagged
at once.  They are told apart by 128-bit hashes.

A group's runs are kept for ``keep_ms`` after its latest arrival, which bounds the state by
the groups active within that time.  The watermark follows the time of arrival.  A hit that
arrives later still gets its row, flagged as its group's first.  A flag that was written isn't taken
back when an earlier hit of the group turns up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.values import identity_hashes

DEFAULT_GAP_MS = 30 * 60 * 1000
DEFAULT_KEEP_MS = 4 * DEFAULT_GAP_MS

# Places in the state.  A checkpoint can only be resumed with the same number.
_PLACES = 1024
_GROUP = ["group_a", "group_b"]
_RUN = [*_GROUP, "begin", "end", "arrived_ms"]
_STATE = T.StructType([T.StructField("runs", T.BinaryType())])  # rows of _RUN, as 64-bit integers


def add_to_runs(runs: pd.DataFrame, hits: pd.DataFrame, gap_ms: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(hit_id, repeats) of each hit, and the runs with the hits.

    A hit is a row of ``_RUN`` that begins and ends at its time, and has a hit_id.
    """
    rows = pd.concat([runs.assign(hit_id=0, is_hit=False), hits.assign(is_hit=True)], ignore_index=True)
    rows = rows.sort_values([*_GROUP, "begin", "is_hit", "hit_id"], ignore_index=True)
    groups = rows.groupby(_GROUP, sort=False)
    rows["arrived_ms"] = groups["arrived_ms"].transform("max")
    ended = groups["end"].cummax().shift(fill_value=0)
    rows["repeats"] = (groups.cumcount() > 0) & (rows["begin"] - ended <= gap_ms)
    joined = rows.groupby((~rows["repeats"]).cumsum()).agg(
        {**dict.fromkeys([*_GROUP, "begin", "arrived_ms"], "first"), "end": "max"})
    return rows.loc[rows["is_hit"], ["hit_id", "repeats"]], joined[_RUN]


def _repeat_flags(gap_ms: int, keep_ms: int, flag: str, invert: bool):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        hits = pd.concat(list(batches), ignore_index=True)[[*_RUN, "hit_id"]]
        stored = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(_RUN))
        flagged, runs = add_to_runs(pd.DataFrame(stored, columns=_RUN), hits, gap_ms)
        runs = runs[runs["arrived_ms"] + keep_ms > state.getCurrentWatermarkMs()]
        state.update((runs.to_numpy(np.int64).tobytes(),))
        state.setTimeoutTimestamp(int(runs["arrived_ms"].max()) + keep_ms)
        yield pd.DataFrame({"hit_id": flagged["hit_id"], flag: flagged["repeats"] != invert})
    return fn


def _flagged(hits: DataFrame, keys, gap_ms: int, keep_ms: int, flag: str, invert: bool) -> DataFrame:
    out = T.StructType([T.StructField("hit_id", T.LongType()), T.StructField(flag, T.BooleanType())])
    arriving = (hits.select("hit_id", F.col("ts_ms").alias("begin"), F.col("ts_ms").alias("end"),
                            *[h.alias(name) for h, name in zip(identity_hashes(*keys), _GROUP)],
                            F.current_timestamp().alias("arrived"))
                .withWatermark("arrived", "1 minute").withColumn("arrived_ms", F.unix_millis("arrived"))
                .withColumn("place", F.pmod("group_a", F.lit(_PLACES))))
    return arriving.groupBy("place").applyInPandasWithState(
        _repeat_flags(gap_ms, keep_ms, flag, invert), out, _STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def flag_duplicates_stream(hits: DataFrame, keys=("party_id", "session_id", "page_view_id",
                                                   "event_type"),
                           gap_ms: int = DEFAULT_GAP_MS, keep_ms: int = DEFAULT_KEEP_MS) -> DataFrame:
    """(hit_id, detected_duplicate) for each hit of a raw-hit stream."""
    return _flagged(hits, keys, gap_ms, keep_ms, "detected_duplicate", invert=False)


def flag_first_in_session_stream(hits: DataFrame, session_col: str = "session_id",
                                 gap_ms: int = DEFAULT_GAP_MS, keep_ms: int = DEFAULT_KEEP_MS) -> DataFrame:
    """(hit_id, first_in_session) for each hit of a raw-hit stream; hits
    without a session are never first."""
    flagged = _flagged(hits.where(F.col(session_col).isNotNull()), [session_col], gap_ms, keep_ms,
                       "first_in_session", invert=True)
    without = hits.where(F.col(session_col).isNull()).select(
        "hit_id", F.lit(False).alias("first_in_session"))
    return flagged.unionByName(without)
