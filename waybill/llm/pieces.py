"""Encode and decode text with SentencePiece byte-pair encoding (BPE) models.

Each word is split into characters, and the highest-scoring adjacent pair is merged (leftmost on ties) until
no merge candidates remain. Pieces never cross word boundaries, so each Arrow batch encodes each distinct
word only once. All distinct words and one full text are then validated against the ``sentencepiece``
library, and any mismatch fails the job.
"""

import heapq
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waybill.llm.arrays import Ragged
from waybill.llm.documents import with_struct_fields
from waybill.llm.text import (
    SPACE,
    code_points,
    chunked_udf,
    chunk_slices,
    make_struct_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# The marker SentencePiece uses to represent a space.
WORD_MARK = "▁"

# Larger chunks contain more duplicate words, which only need to be encoded once.
_PART_BYTES = 6 << 20

# Words with at most this many symbols use the vectorised matrix merge. Longer words use a per-word heap.
_SHORT_WORD = 48

_NO_PIECE = -1
_NEVER = np.iinfo(np.int32).max

# Control pieces decode to a sentinel byte that is invalid in UTF-8: they emit no text but end a byte sequence.
_CONTROL, _ESCAPED_CONTROL = b"\xff", "\udcff"
_ESCAPED_BYTE = re.compile("[\udc80-\udcfe]")


class TokenizerMismatch(RuntimeError):
    """Raised when a result differs from the ``sentencepiece`` library's output."""


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, path: str | None = None):
        """Load the model file, by default from ``TOKENIZER_DIR``. Executors do not need access to the file."""
        proto = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=proto)

        self.size = processor.get_piece_size()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " ﬁ  A\n"
        if (
            processor.unk_id() in self._byte_ids
            or processor.normalize(probe) != f" {probe}".replace(" ", WORD_MARK)
            or any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in vocab)
        ):
            raise ValueError(
                "the model must have byte fallback, no normalisation, and no piece that spans words"
            )

        char_to_id = {
            ord(piece.replace(WORD_MARK, " ")): i
            for piece, i in vocab.items()
            if len(piece) == 1
        }
        self._characters = pd.Index(char_to_id)
        self._character_ids = np.array([*char_to_id.values(), _NO_PIECE], np.int32)
        self._merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(self._merges)
        self._pair_ids = np.array([*self._merges.values(), _NO_PIECE], np.int32)
        _, ranks = np.unique(
            [-processor.get_score(i) for i in range(self.size)], return_inverse=True
        )
        self._ranks = np.append(ranks, _NEVER).astype(np.int32)
        self._spellings = pa.array(
            [
                _decode_piece(processor, i, first)
                for first in (False, True)
                for i in range(self.size)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode valid UTF-8 texts as lists of token ids."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, WORD_MARK, " "), " "
        )
        data = Ragged.of_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_space = data.values == SPACE
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = (
            Ragged(data.values, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        distinct_word_tokens = self._merge(self._symbols(words.dictionary)).to_lists()
        word_tokens = Ragged.of_lists(distinct_word_tokens.take(words.indices))
        ids = Ragged(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(boundaries, data.offsets)],
        ).to_lists()

        self._check_words(words.dictionary, distinct_word_tokens)
        _require_equal(
            ids[:1], [self._library.encode(text) for text in texts[:1].to_pylist()]
        )
        return ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = Ragged.of_lists(id_lists)
        if not ((ids.values >= 0) & (ids.values < self.size)).all():
            raise ValueError(f"ids must be numbers from 0 to {self.size - 1}")
        is_visible = pc.not_equal(self._spellings, _CONTROL).to_numpy(
            zero_copy_only=False
        )
        starts, _, run_offsets = ids.runs(is_visible[ids.values])
        lookup_indices = ids.values.astype(np.int32)
        lookup_indices[starts[run_offsets[:-1][np.diff(run_offsets) > 0]]] += self.size

        piece_bytes = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self._spellings.take(lookup_indices)
        )
        texts = pa.array(
            [
                _decode_utf8(data)
                for data in pc.binary_join(piece_bytes, b"").to_pylist()
            ],
            pa.string(),
        )
        _require_equal(
            texts[:1],
            [
                self._library.decode(row) if row else ""
                for row in id_lists[:1].to_pylist()
            ],
        )
        return texts

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return make_struct_array(piece_ids=ids, decoded_text=self.decode(ids))

    def _check_words(self, words: pa.Array, ids: pa.Array) -> None:
        """Validate word encodings against the ``sentencepiece`` library.

        The leading space is stripped because the library adds its own. Lone spaces need no merges and are skipped.
        """
        stripped = pc.utf8_slice_codeunits(words, 1)
        is_word = pc.not_equal(stripped, "")
        stripped = stripped.filter(is_word)
        ids = ids.filter(is_word)
        for chunk in chunk_slices(stripped):
            _require_equal(
                ids[chunk],
                self._library.encode(stripped[chunk].to_pylist(), num_threads=1),
            )

    def _symbols(self, words: pa.Array) -> Ragged:
        """Map each character to its id, falling back to one id per byte for out-of-vocabulary characters."""
        data = Ragged.of_bytes(words)
        is_lead_byte = data.values & 0xC0 != 0x80
        char_ids = self._character_ids[
            self._characters.get_indexer(code_points(words).values.astype(np.int64))
        ]
        char_ids = char_ids[np.cumsum(is_lead_byte) - 1]
        is_oov = char_ids == _NO_PIECE
        symbols = np.where(is_oov, self._byte_ids[data.values], char_ids)
        return Ragged(symbols, data.offsets).where(is_lead_byte | is_oov)

    def _merge(self, words: Ragged) -> Ragged:
        merged = Ragged(np.full_like(words.values, _NO_PIECE), words.offsets)
        self._merge_short(words, merged.values)
        for word_idx in np.flatnonzero(words.lengths > _SHORT_WORD):
            span = slice(*words.offsets[word_idx : word_idx + 2])
            merged.values[span] = self._merge_long(words.values[span].tolist())
        return merged.where(merged.values != _NO_PIECE)

    def _merge_short(self, words: Ragged, merged: np.ndarray) -> None:
        """Apply BPE merges to short words, writing the ids to the start of each word's span in ``merged``.

        Words with ``length`` remaining symbols form the rows of a matrix, padded with unmergeable sentinels.
        Each iteration merges the best pair in each row and batches the result with the words one symbol shorter.
        """
        lengths = words.lengths
        max_length = min(lengths.max(initial=0), _SHORT_WORD)
        starts = np.empty(0, np.int64)
        symbols, pair_ranks = np.empty((0, max_length + 2), np.int32), np.empty(
            (0, max_length + 1), np.int32
        )
        for length in range(max_length, 0, -1):
            new_starts = words.starts[lengths == length]
            padded = np.pad(
                words.values[new_starts[:, None] + np.arange(length)],
                [(0, 0), (1, 1)],
                constant_values=-1,
            )
            starts, symbols = np.concatenate([starts, new_starts]), np.concatenate(
                [symbols, padded]
            )
            pair_ranks = np.concatenate(
                [pair_ranks, self._ranks[self._pair(padded[:, :-1], padded[:, 1:])]]
            )

            best = pair_ranks.argmin(axis=1)
            is_done = pair_ranks[np.arange(len(best)), best] == _NEVER
            merged[starts[is_done, None] + np.arange(length)] = symbols[is_done, 1:-1]
            starts, symbols, pair_ranks, best = (
                values[~is_done] for values in (starts, symbols, pair_ranks, best)
            )

            rows = np.arange(len(best))
            symbols[rows, best + 1] = self._pair(
                symbols[rows, best], symbols[rows, best + 1]
            )
            keep = np.arange(length + 2) != best[:, None]
            symbols, pair_ranks = symbols[keep].reshape(-1, length + 1), pair_ranks[
                keep[:, :-1]
            ].reshape(-1, length)
            for left in (best - 1, best):
                pair_ranks[rows, left] = self._ranks[
                    self._pair(symbols[rows, left], symbols[rows, left + 1])
                ]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word using a heap, storing each piece at the index of its first symbol.

        Stale heap entries are skipped when popped.
        """
        count = len(symbols)
        symbols = [*symbols, _NO_PIECE]
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair in self._merges:
                heapq.heappush(
                    heap, (self._ranks.item(self._merges[pair]), left, right, pair)
                )

        for left in range(count - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merges[pair], _NO_PIECE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return symbols[:count]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged piece id for each symbol pair, or ``_NO_PIECE`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ids[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
    return chunked_udf(model.encode, "array<int>", _PART_BYTES)(F.make_valid_utf8(text))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array yields an empty string; a null or out-of-range id fails the job."""
    return chunked_udf(model.decode, "string")(ids)


def tokenize(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` and ``decoded_text`` columns in a single pass without a shuffle.

    Null or empty text yields no ids and decodes to an empty string. Other text of any length round-trips
    unchanged, except that U+2581 becomes a space and invalid UTF-8 becomes U+FFFD. Duplicate rows are preserved.
    """
    return_type = "struct<piece_ids: array<int>, decoded_text: string>"
    return with_struct_fields(
        docs_df,
        chunked_udf(model.round_trip, return_type, _PART_BYTES)(
            F.make_valid_utf8("text")
        ),
    )


def _decode_piece(
    processor: SentencePieceProcessor, piece_id: int, is_first: bool
) -> bytes:
    """Decode a piece to bytes. For the first piece of a text, strip the leading space added during encoding."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_control(piece_id):
        return _CONTROL
    if processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)]).replace(_CONTROL, b"\xfe")
    return (
        (piece.removeprefix(WORD_MARK) if is_first else piece)
        .replace(WORD_MARK, " ")
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "�", data.decode(errors="surrogateescape").replace(_ESCAPED_CONTROL, "")
        )


def _require_equal(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise TokenizerMismatch(
            "the sentencepiece library gives another result with this model"
        )
