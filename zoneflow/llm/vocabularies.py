"""A common interface to pretrained tokenizers: encode text to ids and map ids to bytes."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from zoneflow.llm.bpe import BytePairCodec
from zoneflow.llm.texts import lengths_to_offsets

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose ``encode`` maps a batch of texts to token ids, adding a prefix space."""

    encode: Callable[[pa.Array], pa.ListArray]
    token_bytes: pa.BinaryArray

    @classmethod
    def from_byte_level_json(cls, path: str | Path) -> "Tokenizer":
        """Load a byte-level BPE tokenizer from a local JSON file. Ids must follow merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab = config["model"]["vocab"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        merge_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"The ids in {path} do not follow the order of its merges")

        byte_map = _unicode_to_bytes()
        ranks = {
            token.translate(byte_map).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        codec = BytePairCodec(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            lambda texts: codec.encode_batch(add_prefix_space(texts))[0],
            pa.array(
                [by_id.get(rank, b"") for rank in range(max(by_id) + 1)], pa.binary()
            ),
        )

    @classmethod
    def from_sentence_piece_model(cls, path: str | Path) -> "Tokenizer":
        """Load a local SentencePiece model, which adds the prefix space itself."""
        model = SentencePieceProcessor(model_file=str(path))

        def encode(texts: pa.Array) -> pa.ListArray:
            ids = [
                np.asarray(model.encode_as_numpy(text), np.int32)
                for text in texts.to_pylist()
            ]
            return pa.ListArray.from_arrays(
                lengths_to_offsets([*map(len, ids)]), np.concatenate(ids)
            )

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        return cls(encode, pa.array(map(id_to_bytes, range(len(model))), pa.binary()))

    def __len__(self) -> int:
        return len(self.token_bytes)

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to its concatenated bytes."""
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets, self.token_bytes.take(token_ids.flatten())
        )
        return pc.binary_join(tokens, b"")

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the start offset of each token in a sequence, followed by the end offset."""
        return lengths_to_offsets(pc.binary_length(self.token_bytes).to_numpy()[ids])

    def starts_with_space(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens with a leading space, which marks the start of a word."""
        return pc.starts_with(self.token_bytes, " ").to_numpy(zero_copy_only=False)[ids]


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points from U+0100 to non-printing bytes; visible Latin-1 needs no mapping."""
    non_printing = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printing, start=0x100))
