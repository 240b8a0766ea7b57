"""Byte-level BPE: encode texts to token ids and decode them again, without a shuffle.

Each batch of short texts, or chunk of a long one, is pre-tokenized into pieces in a single pass.
Each task caches the ids of distinct pieces, and merges cache misses with vectorized operations.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.pretokens import Pretokenizer, split_into_chunks
from zoneflow.llm.texts import (
    lengths_to_offsets,
    valid_utf8_text,
    with_computed_columns,
)

ID_TYPE = np.dtype("<i4")

_TOKENS_SCHEMA = "token_ids array<int>, token_offsets array<int>"
_NO_MERGE = np.iinfo(ID_TYPE).max
# Vectorized merging takes one pass per merge, so longer pieces are merged individually with a heap.
_LONG_PIECE_THRESHOLD = 64


class BytePairCodec:
    """A byte-level BPE codec in which a token's rank is both its id and its merge priority.

    Each task caches the ids of about ``cache_size`` pieces and clears the cache when it exceeds
    that. It processes about ``run_length`` code points at a time, regardless of text length.
    Neither setting affects the output.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        cache_size: int = 100_000,
        run_length: int = 1_000_000,
    ):
        if run_length < 1:
            raise ValueError("run_length must be at least 1")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The extra last entry is a null sentinel for unknown ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])
        self._splitter = Pretokenizer()
        self._cache_size = cache_size
        self._run_length = run_length
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset where each token starts.

        The offsets map any token range back to its span of ``text``. All rows are kept; a null or
        empty text has no tokens. Special token strings are encoded as ordinary text. Among pairs of
        equal rank, the leftmost merges first. Very long texts are not truncated, empty input gives
        empty output, and existing columns with the output names are replaced.
        """
        return with_computed_columns(
            docs_df, self.encode_batch, valid_utf8_text(), _TOKENS_SCHEMA
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes of ``token_ids``; null for null input or any unknown id."""
        return with_computed_columns(
            df, self._decode_batch, F.col("token_ids"), "decoded binary"
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in one Python UDF call instead of two."""

        def encode_and_decode(texts: pa.Array) -> list:
            token_ids, token_offsets = self.encode_batch(texts)
            return [token_ids, token_offsets, *self._decode_batch(token_ids)]

        return with_computed_columns(
            docs_df,
            encode_and_decode,
            valid_utf8_text(),
            f"{_TOKENS_SCHEMA}, decoded binary",
        )

    def encode_checked(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids`` as in :meth:`encode`, and ``round_trip``, true if they decode to the text.

        The comparison runs in the Python worker, so the decoded text is not sent back to the JVM.
        """

        def encode_and_verify(texts: pa.Array) -> list:
            token_ids = self._ids_of_texts(texts)
            return [
                token_ids,
                pc.equal(*self._decode_batch(token_ids), texts.cast(pa.binary())),
            ]

        schema = "token_ids array<int>, round_trip boolean"
        return with_computed_columns(
            docs_df, encode_and_verify, valid_utf8_text(), schema
        )

    def encode_batch(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token ids and token byte offsets of each text."""
        token_ids = self._ids_of_texts(texts)
        text_offsets = token_ids.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(self._lengths[token_ids.values.to_numpy()])
        byte_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[text_offsets[:-1]], np.diff(text_offsets)
        )
        return [token_ids, pa.ListArray.from_arrays(text_offsets, byte_offsets)]

    def _ids_of_texts(self, texts: pa.Array) -> pa.ListArray:
        # Workers are reused, so Arrow's pool would retain memory freed by earlier batches and jobs.
        pa.default_memory_pool().release_unused()
        chunks_per_text = [
            split_into_chunks(text, self._run_length) for text in texts.to_pylist()
        ]
        chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
        run_idx = lengths_to_offsets(list(map(len, chunks)))[:-1] // self._run_length
        bounds = [0, *(np.flatnonzero(np.diff(run_idx)) + 1), len(chunks)]
        encoded = pa.concat_arrays(
            [self._ids_of_run(chunks[start:end]) for start, end in pairwise(bounds)]
        )
        return _concat_lists(
            encoded, lengths_to_offsets(list(map(len, chunks_per_text)))
        )

    def _ids_of_run(self, texts: list[str]) -> pa.ListArray:
        pieces = self._splitter.split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        packed = self._packed_ids(dict_encoded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, packed), np.int64) // ID_TYPE.itemsize
        flat_ids = np.frombuffer(b"".join(packed), ID_TYPE)
        ids_per_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), flat_ids
        ).take(dict_encoded.indices)
        return _concat_lists(ids_per_piece, pieces.offsets.to_numpy())

    def _decode_batch(self, token_ids: pa.ListArray) -> list[pa.Array]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        tokens_per_row = pa.ListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return [pc.binary_join(tokens_per_row, b"")]

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece, packed as little-endian bytes."""
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        packed = list(map(self._cache.get, pieces))
        short_indices = []
        for idx in [idx for idx, ids in enumerate(packed) if ids is None]:
            piece = pieces[idx]
            if piece in self._ranks:
                packed[idx] = self._cache[piece] = self._ranks[piece].to_bytes(
                    4, "little"
                )
            elif len(piece) > _LONG_PIECE_THRESHOLD:
                packed[idx] = self._merge_alone(piece)
            else:
                short_indices.append(idx)
        if short_indices:
            for idx, ids in zip(
                short_indices,
                self._merge_side_by_side([pieces[idx] for idx in short_indices]),
            ):
                packed[idx] = self._cache[pieces[idx]] = ids
        return packed

    def _merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Run vectorized BPE: each pass merges the lowest-ranked pair of every unfinished piece."""
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64)
        unfinished = np.arange(len(pieces))
        packed = [b""] * len(pieces)
        while len(unfinished):
            bounds = lengths_to_offsets(lengths)
            ranks = self._merged[self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            ranks[bounds[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)

            finished_bytes = ids[~keep_mask].astype(ID_TYPE).tobytes()
            byte_offsets = (
                lengths_to_offsets(lengths[~can_merge]) * ID_TYPE.itemsize
            ).tolist()
            for piece_idx, (start, end) in zip(
                unfinished[~can_merge].tolist(), pairwise(byte_offsets)
            ):
                packed[piece_idx] = finished_bytes[start:end]

            left_idx = best_merges[can_merge] & 0xFFFFFFFF
            ids[left_idx], keep_mask[left_idx + 1] = ranks[left_idx], False
            ids = ids[keep_mask]
            lengths = lengths[can_merge] - 1
            unfinished = unfinished[can_merge]
        return packed

    def _merge_alone(self, piece: bytes) -> bytes:
        """Run BPE on one piece in O(n log n), using a heap and a linked list keyed by start offset."""
        end_of: list[int | None] = [*range(1, len(piece) + 1), None]
        prev_start = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int) -> None:
            end = end_of[middle]
            if (
                start >= 0
                and end
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], prev_start[end] = end, None, start
                push_candidate(prev_start[start], start)
                push_candidate(start, end)
        ids = [self._ranks[piece[start:end]] for start, end in enumerate(end_of) if end]
        return np.array(ids, ID_TYPE).tobytes()


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[bounds], lists.values)
