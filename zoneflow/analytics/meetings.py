"""Task-side detection and aggregation of device meetings within one time partition.

A partition's input is its device roster, followed by its fixes grouped into time slices.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAIR_BATCH_SIZE = 1_000_000
_PACK_BATCH_SIZE = 1_000_000
_STEPS_PER_MARGIN = 16

_GROUP_KEYS = ["climac", "other", "cell_x", "cell_y"]
_AGGREGATIONS = {"time_count": "sum", "time_min": "min", "time_max": "max"}


def pack_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Group rows by key and yield ``(key, bundle)`` as compressed Arrow streams of bounded size."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in _coalesce_batches(batches):
        for key_value, rows in _split_by_key(
            table.drop_columns(key), table[key].to_numpy()
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_table(rows)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {key: pa.array([key_value], pa.int32()), "bundle": [payload]}
            )


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Deserialize ``(slice, bundle)`` rows, sorted by slice, into ``(slice, table)`` tuples."""
    packed_rows = (
        row for batch in batches for row in zip(batch["slice"], batch["bundle"])
    )
    for slice_id, rows in groupby(packed_rows, lambda row: row[0].as_py()):
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all() for _, payload in rows
        ]
        yield slice_id, pa.concat_tables(tables).combine_chunks()


def aggregate_meetings(
    slices: Iterator[tuple[int, pa.Table]],
    max_distance: float,
    cell_size: float,
    min_meetings: int,
    min_cells: int,
    max_buffered_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the meeting count and first and last meeting time per device pair and grid cell.

    The cell is taken from the fix of the device with the lower id. A pair's aggregates are
    buffered until either device's ``last_slice`` has been processed. They are dropped if they are
    below the thresholds and the devices' ``elsewhere`` bitmasks are disjoint, since the pair then
    cannot meet in another partition. A buffer exceeding ``max_buffered_rows`` is flushed unfiltered.
    """
    _, roster = next(slices, (None, None))
    if roster is None:
        return
    roster = roster.sort_by("climac")
    device_ids = roster["climac"].combine_chunks()
    last_slice = roster["last_slice"].to_numpy()
    partition_masks = (
        pc.list_flatten(roster["elsewhere"])
        .to_numpy()
        .reshape(len(device_ids), -1)
        .T.copy()
    )

    def decode_device_ids(aggregates: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in aggregates.to_batches(_PAIR_BATCH_SIZE):
            id_columns = [device_ids.take(indices) for indices in batch.columns[:2]]
            yield pa.record_batch(
                [*id_columns, *batch.columns[2:]], names=batch.column_names
            )

    buffer, n_buffered = defaultdict(list), 0
    for slice_id, fixes in slices:
        for aggregates in _tallies(fixes, device_ids, max_distance, cell_size):
            for flush_slice, chunk in _split_by_key(
                aggregates, last_slice[_get_device_pairs(aggregates)].min(axis=0)
            ):
                buffer[flush_slice].append(chunk)
            n_buffered += len(aggregates)
            if n_buffered > max_buffered_rows:
                for chunk in (chunk for chunks in buffer.values() for chunk in chunks):
                    # Set all mask bits so later meetings of the flushed pairs are also emitted.
                    partition_masks[:, _get_device_pairs(chunk)] = -1
                    yield from decode_device_ids(chunk)
                buffer, n_buffered = defaultdict(list), 0
        if slice_id in buffer:
            aggregates = pa.concat_tables(buffer.pop(slice_id))
            n_buffered -= len(aggregates)
            yield from decode_device_ids(
                _filter_candidate_pairs(
                    _merge_aggregates(aggregates),
                    partition_masks,
                    min_meetings,
                    min_cells,
                )
            )


def _tallies(
    fixes: pa.Table, names: pa.Array, max_distance: float, cell_size: float
) -> Iterator[pa.Table]:
    """Yield one slice's partial meeting aggregates, with devices as indices into sorted ``names``."""
    device_idx = pc.index_in(fixes["climac"], names).to_numpy()
    time, x, y = (fixes[name].to_numpy() for name in ("time", "x", "y"))
    for a, b in _iter_neighbour_pairs(time, x, y, max_distance * 1.001):
        dx, dy = x[a] - x[b], y[a] - y[b]
        in_range = dx * dx + dy * dy <= max_distance**2
        a, b = a[in_range], b[in_range]
        a, b = np.where(device_idx[a] < device_idx[b], [a, b], [b, a])
        cells = np.floor(np.array([x[a], y[a]]) / cell_size).astype(np.int64)
        columns = [
            device_idx[a],
            device_idx[b],
            *cells,
            np.ones(len(a), np.int64),
            time[a],
            time[a],
        ]
        yield _merge_aggregates(pa.table(columns, names=[*_GROUP_KEYS, *_AGGREGATIONS]))


def _merge_aggregates(aggregates: pa.Table) -> pa.Table:
    merged = aggregates.group_by(_GROUP_KEYS, use_threads=False).aggregate(
        list(_AGGREGATIONS.items())
    )
    return merged.rename_columns(
        {f"{name}_{func}": name for name, func in _AGGREGATIONS.items()}
    )


def _filter_candidate_pairs(
    aggregates: pa.Table, partition_masks: np.ndarray, min_meetings: int, min_cells: int
) -> pa.Table:
    """Keep the pairs that reach both thresholds or may also meet in another partition.

    Expects one row per pair and cell.
    """
    a, b = _get_device_pairs(aggregates).astype(np.int64)
    _, pair_idx, n_cells = np.unique(
        a << 32 | b, return_inverse=True, return_counts=True
    )
    n_meetings = np.bincount(pair_idx, aggregates["time_count"].to_numpy())
    is_candidate = ((n_meetings >= min_meetings) & (n_cells >= min_cells))[pair_idx]
    for word in partition_masks:
        is_candidate |= (word[a] & word[b]) != 0
    # Sort by pair for better compression.
    return aggregates.filter(is_candidate).take(np.argsort(pair_idx[is_candidate]))


def _get_device_pairs(aggregates: pa.Table) -> np.ndarray:
    return np.array([aggregates[column].to_numpy() for column in ("climac", "other")])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _PACK_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_key(rows: pa.Table, keys: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct key with a copy of its rows."""
    rows = rows.combine_chunks()
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, indices in zip(unique_keys.tolist(), np.split(order, starts[1:])):
        yield key, rows.take(indices)


def _iter_neighbour_pairs(
    time: np.ndarray, x: np.ndarray, y: np.ndarray, margin: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique candidate pairs of row indices with the same timestamp.

    The candidates include every pair less than ``margin`` apart. At each timestamp the plane is
    split into strips, which are concatenated into a 1D sort key. A row's neighbours then lie in
    two key ranges: directly after it, and around the same offset in the next strip. Keys are
    integers and runs of empty strips collapse to one, so outliers cause no loss of precision.
    """
    strips = ((y - y.min()) // margin).astype(np.int64)
    strips += np.unique(time, return_inverse=True)[1] * (strips.max() + 2)
    occupied_strips, strips = np.unique(strips, return_inverse=True)
    strips = np.diff(occupied_strips, prepend=0).clip(max=2).cumsum()[strips]
    x_bins = ((x - x.min()) // (margin / _STEPS_PER_MARGIN)).astype(np.int64)
    stride = x_bins.max() + 3 * _STEPS_PER_MARGIN
    keys = strips * stride + x_bins
    order = np.argsort(keys)
    keys, row_idx = keys[order], np.arange(len(keys))
    next_strip_starts = keys.searchsorted(keys + stride - _STEPS_PER_MARGIN)
    for range_starts, shift in ((row_idx + 1, 0), (next_strip_starts, stride)):
        sizes = (
            keys.searchsorted(keys + shift + _STEPS_PER_MARGIN, "right") - range_starts
        )
        offsets = sizes.cumsum() - sizes
        batch_bounds = np.flatnonzero(
            np.diff(offsets // _PAIR_BATCH_SIZE, prepend=-1, append=-1)
        )
        for start, end in pairwise(batch_bounds):
            a = row_idx[start:end].repeat(sizes[start:end])
            b = range_starts[a] + np.arange(len(a)) - (offsets[a] - offsets[start])
            yield order[a], order[b]
