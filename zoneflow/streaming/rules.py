"""Vectorized rules that derive events from the sightings of all devices in a bucket.

A *rule* takes sightings and returns two DataFrames: the events they would produce given no further
input, each with the ``time`` at which it becomes final, and the sightings to retain in state, each
with an ``expires`` time.

This module imports nothing from the package, so it can be pickled by value for the executors.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.sql.streaming.state import GroupState

# 99 pings equal 49.5 minutes, the shortest dwell that rounds to 50.
LONG_DWELL_PINGS = 99

_ROWS_PER_CHUNK = 1_000_000

RuleResult = tuple[pd.DataFrame, pd.DataFrame]
Rule = Callable[[pd.DataFrame], RuleResult]


def crossings(rows: pd.DataFrame) -> RuleResult:
    """Detect area entries and exits.

    Inactivity does not count as an exit, so the state for a device's latest areas never expires.
    """
    rows, is_new_device = _sort_and_mark_groups(rows)
    time, area, inside = (
        rows[name].to_numpy() for name in ("time", "area_id", "is_inside")
    )
    is_new_time = is_new_device | _mark_group_starts(time)
    device = is_new_device.cumsum()
    time_seq = is_new_time.cumsum() - 1
    next_time = np.append(
        np.where(is_new_device, math.inf, time)[is_new_time], math.inf
    )[time_seq + 1]

    idx = np.flatnonzero(inside)
    idx = idx[np.argsort(area[idx], kind="stable")]
    idx = idx[_mark_group_starts(area[idx], time_seq[idx])]
    # Gaps and islands: a stay is a run of one device's consecutive timestamps in one area.
    is_entry = _mark_group_starts(
        area[idx], device[idx], time_seq[idx] - np.arange(len(idx))
    )
    exit_idx = idx[np.roll(is_entry, -1) & np.isfinite(next_time[idx])]
    entries = rows.take(idx[is_entry]).assign(direction="enter")
    exits = rows.take(exit_idx).assign(time=next_time[exit_idx], direction="leave")
    return pd.concat([entries, exits]), rows.assign(
        expires=np.where(inside, next_time, time)
    )


def dwell_alerts(rows: pd.DataFrame) -> RuleResult:
    """Alert on the ping at which a device's daily dwell in an area reaches the threshold.

    Later pings are dropped from state, and the rest expire at ``day_end``.
    """
    rows, is_group_start = _sort_and_mark_groups(rows, rows["day_end"], rows["area_id"])
    first_idx = np.flatnonzero(is_group_start)[is_group_start.cumsum() - 1]
    rank = 1 + np.arange(len(rows)) - first_idx
    alert_idx = np.flatnonzero(rank == LONG_DWELL_PINGS)
    alerts = rows.take(alert_idx).assign(
        first=rows["time"].to_numpy()[first_idx[alert_idx]]
    )
    earliest = rows[rank <= LONG_DWELL_PINGS]
    return alerts, earliest.assign(expires=earliest["day_end"])


def transits(
    pairs: list[tuple[int, int]], lookback: int, rows: pd.DataFrame
) -> RuleResult:
    """Detect arrivals in each pair's destination area, with the ``started`` time in its origin."""
    rows, is_new_device = _sort_and_mark_groups(rows)
    # Complex numbers sort by real part first, so they act as a composite (device, time) search key.
    keys = is_new_device.cumsum() + 1j * rows["time"].to_numpy()
    area = rows["area_id"].to_numpy()

    def find_earliest_in_lookback(
        sorted_keys: np.ndarray, end_keys: np.ndarray
    ) -> np.ndarray:
        found = np.append(sorted_keys, 0)[
            sorted_keys.searchsorted(end_keys - 1j * lookback)
        ]
        in_lookback = (found.real == end_keys.real) & (found.imag <= end_keys.imag - 1)
        return np.where(in_lookback, found.imag, math.nan)

    events = []
    for from_area, to_area in pairs:
        idx = np.flatnonzero(area == to_area)
        idx = idx[_mark_group_starts(keys[idx])]
        started = find_earliest_in_lookback(keys[area == from_area], keys[idx])
        is_arrival = np.isnan(
            find_earliest_in_lookback(keys[idx], keys[idx])
        ) & ~np.isnan(started)
        arrivals = rows.take(idx[is_arrival]).assign(started=started[is_arrival])
        events.append(arrivals.assign(from_area=from_area, to_area=to_area))
    return pd.concat(events), rows.assign(expires=rows["time"] + lookback)


def occupancy(step: int, n_steps: int, rows: pd.DataFrame) -> RuleResult:
    """Count distinct devices and pings per area in sliding windows of ``n_steps`` steps.

    Each result's ``time`` is the end of its window.
    """
    rows, is_group_start = _sort_and_mark_groups(rows, rows["area_id"])
    start = rows["time"].to_numpy() // step * step
    gap = np.where(is_group_start, math.inf, np.diff(start, prepend=0))
    sightings = pd.DataFrame({"area_id": rows["area_id"], "n_pings": rows["count"]})
    # To count each device once, a sighting adds it only to windows starting after its previous one.
    partial_counts = [
        sightings.assign(
            time=start + (n_steps - offset) * step, n_devices=gap > offset * step
        )
        for offset in range(n_steps)
    ]
    windows = (
        pd.concat(partial_counts)
        .groupby(["area_id", "time"], as_index=False, sort=False)
        .sum()
    )
    return windows, rows.assign(expires=start + n_steps * step)


def advance(
    rule: Rule,
    names: list[str],
    lag: float,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state with new sightings, emit finalized events, and set a timeout.

    Spark advances the watermark only after the micro-batch, to ``lag`` seconds before its maximum
    event time. Events that are already final according to the bucket's own event times are emitted
    immediately, so they are never stored in state.
    """
    prev_cutoff, frames = (
        (state.get[0], [_restore_state_rows(*state.get[1:])])
        if state.exists
        else (0.0, [])
    )
    if not state.hasTimedOut:
        new_rows = pd.concat(batches, ignore_index=True)
        frames.append(new_rows[new_rows["time"] > prev_cutoff])
    rows = pd.concat(frames, ignore_index=True)
    cutoff = float(
        max(prev_cutoff, state.getCurrentWatermarkMs() / 1000, rows["time"].max() - lag)
    )
    events, rows = rule(rows)
    unexpired = rows[rows["expires"] > cutoff]
    event_times = events["time"].to_numpy()
    if len(unexpired):
        expiry_times = unexpired["expires"].to_numpy()
        payload = _serialize_rows(unexpired.drop(columns=["time", "expires"]))
        state.update((cutoff, unexpired["time"].tolist(), payload))
        next_timeout = np.append(event_times[event_times > cutoff], expiry_times).min()
        if math.isfinite(next_timeout):
            # Subtract 1 ms because a timeout fires only once the watermark exceeds it.
            state.setTimeoutTimestamp(math.ceil(1000 * next_timeout) - 1)
    else:
        state.remove()
    if (is_final := (prev_cutoff < event_times) & (event_times <= cutoff)).any():
        yield events.loc[is_final, names]


def flush(
    rule: Rule, names: list[str], states: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the pending events from state store rows, assuming no further pings arrive."""
    for batch in states:
        for cutoff, times, payload in batch.itertuples(index=False):
            events, _ = rule(_restore_state_rows(times, payload))
            if (is_pending := events["time"].to_numpy() > cutoff).any():
                yield events.loc[is_pending, names]


def move_arrivals(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Track each device's earliest hour per area, and emit count deltas by area and hour."""
    new_rows = pd.concat(batches)[["climac", "area_id", "time"]]
    state_rows = _deserialize_rows(*state.get) if state.exists else new_rows.iloc[:0]
    combined = pd.concat([state_rows, new_rows], ignore_index=True)
    rows, is_earliest = _sort_and_mark_groups(combined, combined["area_id"])
    if (has_changed := is_earliest != (rows.index < len(state_rows))).any():
        state.update((_serialize_rows(rows[is_earliest]),))
        deltas = rows.assign(n=np.where(is_earliest, 1, -1))[has_changed]
        yield deltas.groupby(["area_id", "time"], as_index=False)["n"].sum()


def earliest_rows(
    n_rows: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Keep the earliest ``n_rows`` per group in each chunk, grouping by all columns but ``time``.

    This acts as a map-side partial aggregation for a stateful function: each task shuffles only a
    few rows per MAC address, no matter how many pings that address has.
    """

    def reduce_chunk(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames, ignore_index=True).sort_values("time")
        return rows.groupby(list(rows.columns.drop("time")), sort=False).head(n_rows)

    buffer = []
    for rows in batches:
        buffer.append(rows)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield reduce_chunk(buffer)
            buffer = []
    if buffer:
        yield reduce_chunk(buffer)


def merged_sightings(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate sightings to the latest ``time`` and ``count`` per device, area and period.

    Periods are ``step`` seconds long; with 0, only identical sightings are merged. This runs within
    each task and limits shuffle skew from MAC addresses that many phones share.
    """

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(chunk)
        keys = ["climac", "area_id"]
        period = pc.floor(pc.divide(rows["time"], step)) if step else rows["time"]
        groups = rows.append_column("period", period).group_by(
            [*keys, "period"], use_threads=False
        )
        stats = groups.aggregate([("time", "max"), ("time", "count")])
        stats = stats.select([*keys, "time_max", "time_count"])
        return stats.rename_columns([*keys, "time", "count"]).to_batches(
            max_chunksize=65_536
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield from aggregate_chunk(buffer)
            buffer = []
    if buffer:
        yield from aggregate_chunk(buffer)


class PartitionAccumulatorParam(AccumulatorParam):
    """Accumulates ``{partition: value}`` entries, so retried tasks are not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, held: dict, new: dict) -> dict:
        held.update(new)
        return held


def without_left_out(
    counts: Accumulator, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop rows with a non-null ``delay``, recording ``(too_late, too_early)`` per partition."""
    too_late = too_early = 0
    for batch in batches:
        delays = batch["delay"].drop_null().to_numpy()
        too_late += int((delays > 0).sum())
        too_early += int((delays < 0).sum())
        yield batch.drop_columns("delay").filter(batch["delay"].is_null())
    counts.add({TaskContext.get().partitionId(): (too_late, too_early)})


def _sort_and_mark_groups(
    rows: pd.DataFrame, *keys: pd.Series
) -> tuple[pd.DataFrame, np.ndarray]:
    """Stably sort by device, keys and time, and flag the first row of each (device, keys) group."""
    group_keys = [pd.factorize(rows["climac"])[0], *(key.to_numpy() for key in keys)]
    order = np.lexsort([rows["time"].to_numpy(), *reversed(group_keys)])
    return rows.take(order), _mark_group_starts(
        *(values[order] for values in group_keys)
    )


def _mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_start


def _restore_state_rows(times: Iterable[float], payload: bytes) -> pd.DataFrame:
    return _deserialize_rows(payload).assign(time=np.array(times, float))


def _serialize_rows(rows: pd.DataFrame) -> bytes:
    table = pa.table({name: rows[name].to_numpy() for name in rows})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(payload: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(payload)).read_pandas(use_threads=False)
