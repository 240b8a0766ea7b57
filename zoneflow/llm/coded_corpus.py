"""Encode a corpus as integer word ids and compute exact counts of each word's neighboring labels.

Texts are encoded once into *runs*: chunks of a few million tokens that then stay in place. Each run
looks up its words' labels and pre-aggregates its *cells* (count matrix entries), so even a frequent
word emits at most two counts per class and run. The partial sums are shuffled to *pages*:
vocabulary partitions assigned round-robin in frequency order. This avoids skew, and a run sends
one row to each page.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneflow.llm.texts import END, slice_batches, tokenize, with_computed_columns
from zoneflow.operators.joins import broadcast_limit
from zoneflow.operators.ordering import number_rows
from zoneflow.workspace import materialize, stored_for_now

_TOKENS_PER_RUN = 4_000_000
_TOKENS_AT_ONCE = 50_000
# Number of words whose class counts are expanded into a dense matrix at a time.
_WORDS_PER_BATCH = 1024
# The page count only grows if the cluster has more cores or a page would exceed the word limit.
_PAGES, _MAX_WORDS_PER_PAGE = 128, 500_000
_CELL_BITS = 40

_LABELS_SCHEMA = "page long, labels array<int>, moved long"
_PACKED_LABELS_SCHEMA = "page long, labels binary, highest long, moved long"
_SUMS_SCHEMA = "page long, steps binary, counts binary"
_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class WordLabels:
    """Word labels: ``pages`` materializes all of them, ``head`` broadcasts those of frequent words."""

    pages: DataFrame
    head: Broadcast
    n_moved: int

    def release(self) -> None:
        """Destroy the broadcast to free memory. These labels cannot be used for counting afterward."""
        self.head.destroy()


class EncodedCorpus:
    """An integer-encoded corpus whose vocabulary, ``words``, has ``(word, count, word_id)``.

    The end-of-text token has id 0; other ids follow in descending frequency order. Labels of the
    most frequent words are broadcast, up to the broadcast limit. Labels of the remaining words are
    joined to the runs that contain them.
    """

    def __init__(self, texts: DataFrame, tokens_per_run: int = _TOKENS_PER_RUN):
        self._spark = texts.sparkSession
        schema = "run long, slot long, word string, count long, tokens binary"
        encoded_df = texts.mapInArrow(
            lambda batches: _encode_runs(batches, tokens_per_run), schema
        )
        with stored_for_now(encoded_df) as stored_df:
            run_words = stored_df.where("word IS NOT NULL")
            counts = run_words.groupBy("word").agg(F.sum("count").alias("count"))
            # A numeric sort key resolves nearly all comparisons, far faster than comparing strings.
            sort_key = F.pmod(F.xxhash64("word"), F.lit(1 << 16)) - F.shiftleft(
                "count", 16
            )
            counts = materialize(
                counts.withColumn("rarity", F.when(F.col("word") != END, sort_key))
            )
            ranked = number_rows(counts, ["rarity", "word"], "rank")
            self.words = materialize(
                ranked.selectExpr("word", "count", "rank - 1 AS word_id")
            )

            n_words = self.words.count()
            n_cores = self._spark.sparkContext.defaultParallelism
            n_pages = max(_PAGES, n_cores, n_words // _MAX_WORDS_PER_PAGE)
            self._n_pages = min(n_pages, 1 + n_words // _WORDS_PER_BATCH)
            n_head = min(n_words, max(broadcast_limit(texts), 0) // 4)
            self._head_slots = 1 + n_head // self._n_pages

            slot_mapping = run_words.join(self.words, "word").select(
                "run", "slot", "word_id"
            )
            run_tokens = stored_df.where("tokens IS NOT NULL").selectExpr(
                "run AS own_run", "tokens"
            )
            cogrouped = run_tokens.groupBy("own_run").cogroup(
                slot_mapping.groupBy("run")
            )
            self._runs = materialize(
                cogrouped.applyInArrow(_with_word_ids, "run long, tokens binary")
            )
            self._in_tail = F.col("word_id") >= self._head_slots * self._n_pages
            self._tail = (
                materialize(slot_mapping.where(self._in_tail))
                if n_head < n_words
                else None
            )

    def label_words(self, label_fn: Callable[[pa.Array], np.ndarray]) -> WordLabels:
        """Label each word by applying ``label_fn`` to its text."""
        labeled_df = with_computed_columns(
            self.words, lambda words: [label_fn(words)], F.col("word"), "own int"
        )
        ordered_labels = F.sort_array(F.collect_list(F.struct("word_id", "own")))["own"]
        pages = labeled_df.groupBy((F.col("word_id") % self._n_pages).alias("page"))
        return self._stored(
            pages.agg(ordered_labels.alias("labels"), F.expr("0L AS moved"))
        )

    def translated(self, labels: WordLabels, mapping: np.ndarray) -> WordLabels:
        """Replace each label with its entry in ``mapping``."""
        remapped = F.expr(
            f"transform(labels, old -> array({', '.join(map(str, mapping))})[old])"
        )
        return self._stored(labels.pages.withColumn("labels", remapped))

    def per_word(self, labels: WordLabels) -> DataFrame:
        """Return ``(word_id, label)`` with a sort-merge join hint.

        A label takes less than a byte on disk, so Spark's file-based size estimate would otherwise
        make it collect and broadcast a vocabulary of many millions of words.
        """
        exploded = labels.pages.selectExpr(
            "page", "posexplode(labels) AS (slot, label)"
        )
        word_id = f"bigint(slot) * {self._n_pages} + page AS word_id"
        return exploded.selectExpr(word_id, "label").hint("merge")

    def label_bigrams(
        self, labels: WordLabels, n_labels: int, label_limit: int
    ) -> np.ndarray:
        """Return a count matrix of the bigrams with at least one label below ``label_limit``."""
        n_pages = min(self._n_pages, n_labels)
        row_offsets = _first_cell_index(np.arange(n_labels), n_labels, n_pages)

        def compute_cells(_: np.ndarray, token_labels: np.ndarray) -> np.ndarray:
            current = token_labels[1:-1]
            following = token_labels[2:]
            return (row_offsets[current] + following)[
                np.minimum(current, following) < label_limit
            ]

        def aggregate_page(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page, _, cells, counts = _aggregate_page_counts(batches)
            yield pa.RecordBatch.from_pylist([_build_sums_row(page, cells, counts)])

        bigrams = np.zeros((n_labels, n_labels))
        totals = (
            self._partial_sums(labels, compute_cells)
            .groupBy("page")
            .applyInArrow(aggregate_page, _SUMS_SCHEMA)
        )
        for page, deltas, counts in totals.collect():
            slots, following = np.divmod(_unpack_ints(deltas).cumsum(), n_labels)
            bigrams[slots * n_pages + page, following] = _unpack_ints(counts)
        return bigrams

    def relabel(
        self,
        labels: WordLabels,
        classes: np.ndarray,
        n_classes: int,
        is_selected: Callable,
        assign_fn: Callable,
    ) -> WordLabels:
        """Relabel the words whose ids satisfy ``is_selected`` using ``assign_fn(labels, contexts)``.

        A word's context vector counts the ``classes`` of its successors' labels, those of its
        predecessors' labels and, separately, its bigrams with itself. Words with a label of
        ``n_classes`` or higher keep their label and get no context vector.
        """
        n_pages, width = self._n_pages, 2 * n_classes + 1

        def compute_cells(tokens: np.ndarray, token_labels: np.ndarray) -> np.ndarray:
            idx = 1 + np.flatnonzero(token_labels[1:-1] < n_classes)
            idx = idx[is_selected(tokens[idx])]
            words, next_idx = tokens[idx], idx + 1
            row_offsets = _first_cell_index(words, width, n_pages)
            outgoing = np.where(
                tokens[next_idx] == words,
                2 * n_classes,
                classes[token_labels[next_idx]],
            )
            incoming = row_offsets + n_classes + classes[token_labels[idx - 1]]
            return np.concatenate(
                [row_offsets + outgoing, incoming[tokens[idx - 1] != words]]
            )

        def relabel_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            page, old_labels, cells, counts = _aggregate_page_counts(batches)
            new_labels, (cell_slots, columns) = old_labels.copy(), np.divmod(
                cells, width
            )
            # Only the selected words have cells.
            word_bounds = _run_bounds(cell_slots)
            for start in range(0, len(word_bounds) - 1, _WORDS_PER_BATCH):
                bounds = word_bounds[start : start + _WORDS_PER_BATCH + 1]
                slots = cell_slots[bounds[:-1]]
                span = slice(bounds[0], bounds[-1])
                contexts = np.zeros((len(slots), width))
                contexts[
                    np.arange(len(slots)).repeat(np.diff(bounds)), columns[span]
                ] = counts[span]
                new_labels[slots] = assign_fn(old_labels[slots], contexts)
            n_moved = int((new_labels != old_labels).sum())
            yield pa.record_batch(
                {"page": [page], "labels": [new_labels], "moved": [n_moved]}
            )

        combined_df = self._partial_sums(labels, compute_cells).unionByName(
            labels.pages, allowMissingColumns=True
        )
        return self._stored(
            combined_df.groupBy("page").applyInArrow(relabel_page, _LABELS_SCHEMA)
        )

    def _stored(self, pages: DataFrame) -> WordLabels:
        pages = materialize(pages)
        head_pages = pages.withColumn("labels", F.slice("labels", 1, self._head_slots))
        head_pages = head_pages.mapInArrow(
            _pack_label_pages, _PACKED_LABELS_SCHEMA
        ).collect()
        label_dtype = np.min_scalar_type(
            max((row.highest for row in head_pages), default=0)
        )
        head = np.zeros(self._head_slots * self._n_pages, label_dtype)
        for row in head_pages:
            labels = _unpack_ints(row.labels)
            head[row.page :: self._n_pages][: len(labels)] = labels
        n_moved = sum(row.moved for row in head_pages)
        return WordLabels(pages, self._spark.sparkContext.broadcast(head), n_moved)

    def _partial_sums(self, labels: WordLabels, cell_fn: Callable) -> DataFrame:
        """Count the cells returned by ``cell_fn(tokens, token_labels)`` per run and page.

        ``cell_fn`` receives one window of tokens at a time, with one context token on each side.
        """
        head = labels.head
        page_starts = np.arange(self._n_pages + 1) << _CELL_BITS
        schema = to_arrow_schema(StructType.fromDDL(_SUMS_SCHEMA))

        def iter_window_cells(
            tokens: np.ndarray, tail: pa.Table | None
        ) -> Iterator[np.ndarray]:
            for start, end in pairwise(
                [*range(0, len(tokens), _TOKENS_AT_ONCE), len(tokens)]
            ):
                window = np.r_[
                    tokens[start - 1], tokens[start:end], tokens[end % len(tokens)]
                ]
                token_labels = head.value.take(window, mode="clip").astype(np.int64)
                if tail is not None:
                    in_tail = window >= len(head.value)
                    tail_idx = np.searchsorted(
                        tail["word_id"].to_numpy(), window[in_tail]
                    )
                    token_labels[in_tail] = tail["label"].to_numpy()[tail_idx]
                yield cell_fn(window, token_labels)

        def aggregate_runs(
            runs: pa.Table | pa.RecordBatch, tail: pa.Table | None = None
        ) -> pa.Table:
            rows = []
            tail = None if tail is None else tail.sort_by("word_id").combine_chunks()
            for packed in runs["tokens"]:
                cells = np.concatenate(
                    list(iter_window_cells(_unpack_ints(packed.as_py()), tail))
                )
                cells.sort()
                for page, (low, high) in enumerate(
                    pairwise(cells.searchsorted(page_starts))
                ):
                    if len(page_cells := cells[low:high] - page_starts[page]):
                        bounds = _run_bounds(page_cells)
                        rows.append(
                            _build_sums_row(
                                page, page_cells[bounds[:-1]], np.diff(bounds)
                            )
                        )
            return pa.Table.from_pylist(rows, schema)

        def aggregate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for runs in batches:
                yield from aggregate_runs(runs).to_batches()

        if self._tail is None:
            return self._runs.mapInArrow(aggregate_batches, _SUMS_SCHEMA)
        tail_labels = self._tail.join(
            self.per_word(labels).where(self._in_tail), "word_id"
        )
        cogrouped = self._runs.groupBy("run").cogroup(tail_labels.groupBy("run"))
        return cogrouped.applyInArrow(
            lambda run, tail: aggregate_runs(run, tail), _SUMS_SCHEMA
        )


def _encode_runs(
    batches: Iterable[pa.RecordBatch], tokens_per_run: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each run, yielding a row per distinct word and one of packed ``slot``s."""
    for run_idx, encoded in enumerate(
        _iter_token_runs(slice_batches(batches), tokens_per_run)
    ):
        run_id = TaskContext.get().partitionId() << 32 | run_idx
        slots = encoded.indices.to_numpy()
        n_words = len(encoded.dictionary)
        words = pa.table(
            {
                "run": np.full(n_words, run_id),
                "slot": np.arange(n_words),
                "word": encoded.dictionary,
                "count": np.bincount(slots),
                "tokens": pa.nulls(n_words, pa.binary()),
            }
        )
        yield from words.to_batches(max_chunksize=65_536)
        yield pa.RecordBatch.from_pylist(
            [{"run": run_id, "tokens": _pack_ints(slots)}], words.schema
        )
    # Python workers are reused, so release the memory that Arrow's pool would otherwise retain.
    encoded = words = None
    pa.default_memory_pool().release_unused()


def _iter_token_runs(
    batches: Iterable[pa.RecordBatch], tokens_per_run: int
) -> Iterator[pa.DictionaryArray]:
    """Yield runs of whole texts. The final end-of-text token is also the first text's left context."""
    pending = []
    for batch in batches:
        pending.append(tokenize(batch["text"]).flatten())
        if sum(map(len, pending)) >= tokens_per_run:
            encoded = pa.chunked_array(pending).dictionary_encode()
            pending = []
            yield encoded.combine_chunks()
    if pending:
        yield pa.chunked_array(pending).dictionary_encode().combine_chunks()


def _with_word_ids(run: pa.Table, places: pa.Table) -> pa.Table:
    word_ids = np.empty(len(places), np.int64)
    word_ids[places["slot"].to_numpy()] = places["word_id"].to_numpy()
    tokens = word_ids[_unpack_ints(run["tokens"][0].as_py())]
    return pa.table({"run": run["own_run"], "tokens": [_pack_ints(tokens)]})


def _pack_label_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, labels, n_moved in zip(
            batch["page"], batch["labels"], batch["moved"]
        ):
            values = labels.values.to_numpy()
            row = {
                "page": page.as_py(),
                "labels": _pack_ints(values),
                "highest": int(values.max()),
            }
            yield pa.RecordBatch.from_pylist([{**row, "moved": n_moved.as_py()}])


def _first_cell_index(row_ids: np.ndarray, width: int, n_pages: int) -> np.ndarray:
    """Return the first index of each ``width``-cell row, with rows assigned round-robin to pages."""
    slots, pages = np.divmod(row_ids, n_pages)
    return (pages << _CELL_BITS) + slots * width


def _build_sums_row(page: int, cells: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "page": page,
        "steps": _pack_ints(np.diff(cells, prepend=0)),
        "counts": _pack_ints(counts),
    }


def _aggregate_page_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a page's number, labels, cells and counts. Memory scales with cells, not runs."""
    labels = None
    partials = [(np.zeros(0, np.int64),) * 2]
    for batch in batches:
        page = batch["page"][0].as_py()
        for i, deltas in enumerate(batch["steps"].to_pylist()):
            if deltas is None:
                labels = batch["labels"][i].values.to_numpy()
            else:
                partials.append(
                    (
                        _unpack_ints(deltas).cumsum(),
                        _unpack_ints(batch["counts"][i].as_py()),
                    )
                )
            if len(partials) > 64:
                partials = [_merged(partials)]
    return page, labels, *_merged(partials)


def _merged(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = _run_bounds(cells)[:-1]
    return cells[starts], np.add.reduceat(counts[order], starts)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start of each group of consecutive equal, non-negative values, plus the end offset."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1) != 0)


def _pack_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    n_planes = 1 + int(values.max()).bit_length() // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:n_planes]
    data = b"".join(plane.copy().data for plane in planes)
    return struct.pack(_HEADER_FORMAT, n_planes, len(values)) + pa.compress(
        data, "zstd", asbytes=True
    )


def _unpack_ints(packed: bytes) -> np.ndarray:
    n_planes, size = struct.unpack_from(_HEADER_FORMAT, packed)
    data = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], n_planes * size, "zstd"
    )
    values = np.zeros((size, 8), np.uint8)
    for i, plane in enumerate(np.frombuffer(data, np.uint8).reshape(n_planes, size)):
        values[:, i] = plane
    return values.view("<i8").ravel()
