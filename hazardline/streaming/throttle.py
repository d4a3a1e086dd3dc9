"""Stateful notification throttling per group of plant workers. Runs in Spark's Python worker processes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Timestamps are microseconds since the Unix epoch.
OUTPUT_SCHEMA = (
    "worker_id string, time long, ping_id long, zone_id string, is_restricted boolean"
)
STATE_SCHEMA = (
    f"quiet_until map<string, long>, candidates array<struct<{OUTPUT_SCHEMA}>>"
)

_FIELDS = ["worker_id", "time", "ping_id", "zone_id", "is_restricted"]
_MIN_TIMESTAMP = -(2**63)


def throttle(
    pause: int,
    tolerance: int,
    key: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit each worker's violations that occur at least ``pause`` (the cooldown) after the last one emitted.

    A violation is buffered while an earlier one could still arrive. That interval is twice the ``tolerance`` and
    shorter than the cooldown, so it yields at most one notification: a worker's state is the cooldown end and one
    candidate, regardless of the violation count. A redelivered violation is suppressed by its own cooldown.
    """
    cooldown_ends, buffered = state.get if state.exists else ({}, [])
    frames = [pd.DataFrame(buffered, columns=_FIELDS)] if buffered else []
    last_arrival = {}
    for batch in batches:
        if not state.hasTimedOut:
            frames.append(batch)
            for worker_id, arrival in zip(
                batch["worker_id"].tolist(), batch["arrival"].tolist()
            ):
                last_arrival[worker_id] = max(
                    arrival, last_arrival.get(worker_id, _MIN_TIMESTAMP)
                )

    watermark = state.getCurrentWatermarkMs() * 1000
    notifications, candidates = [], {}
    for violation in _iter_by_event_time(frames):
        worker_id, event_time = violation[:2]
        if worker_id in candidates or event_time < cooldown_ends.get(
            worker_id, _MIN_TIMESTAMP
        ):
            continue
        if event_time < max(
            watermark, last_arrival.get(worker_id, _MIN_TIMESTAMP) - tolerance
        ):
            notifications.append(violation)
            cooldown_ends[worker_id] = event_time + pause
        else:
            candidates[worker_id] = violation

    cooldown_ends = {
        worker_id: end for worker_id, end in cooldown_ends.items() if end > watermark
    }
    if candidates or cooldown_ends:
        # The next timeout either emits a candidate or evicts a group whose cooldowns have all expired.
        timeout_at = (
            min(event_time for _, event_time, *_ in candidates.values())
            if candidates
            else max(cooldown_ends.values())
        )
        state.update((cooldown_ends, list(candidates.values())))
        state.setTimeoutTimestamp(timeout_at // 1000 + 1)
    else:
        state.remove()
    if notifications:
        yield pd.DataFrame(notifications, columns=_FIELDS)


def _iter_by_event_time(frames: list[pd.DataFrame]) -> Iterator[tuple]:
    """Yield violations ordered by event time, then by ping id."""
    if frames:
        worker_ids, event_times, ping_ids, zone_ids, is_restricted = (
            np.concatenate([frame[name].to_numpy() for frame in frames])
            for name in _FIELDS
        )
        for i in np.lexsort((ping_ids, event_times)):
            yield worker_ids[i], int(event_times[i]), int(ping_ids[i]), zone_ids[
                i
            ], bool(is_restricted[i])
