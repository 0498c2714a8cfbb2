"""Streaming byte-level BPE encoder and decoder.

The encoder accepts buffers of any size and retains only a bounded tail between calls. Future bytes can affect how
earlier ones merge only through a chain of merges of increasing rank, so the merge list determines a lookahead beyond
which tokens are stable (Berglund and van der Merwe, "Formalizing BPE tokenization"). Most tokens stabilise sooner, at
the end of their word. Each partition uses a single encoder for all its texts, regardless of their length.
"""

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.errors import ConfigError
from fleetloom.llm.arrays import (
    Texts,
    differs_from_previous,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from fleetloom.llm.batches import Columns, map_batches, rebatch_by_size
from fleetloom.llm.documents import id_and_text
from fleetloom.llm.pieces import CONTEXT_BYTES, character_classes, find_piece_starts

BUFFER_BYTES = 2 << 20

_ID_CHUNK_SIZE = 1 << 16
_NO_MERGE = np.iinfo(np.int32).max
_NO_POSITIONS = np.zeros(0, np.int64)

# Bytes that map to their own code point in a tokenizer file. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """Byte-level BPE tokens and merges, loaded from a file in the ``tokenizers`` library format."""

    def __init__(self, path: str | os.PathLike):
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        token_to_id = config["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self.specials.items()
        }
        self.tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        self.lengths = pc.binary_length(self.tokens).to_numpy()
        self.byte_ids = np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self.classes = character_classes()

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * len(self.tokens) + right)
        self.lookahead = _required_lookahead(merges, self.lengths.tolist())

    def merge(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-piece offsets. Each iteration applies the lowest-rank merge in every piece."""
        ids = self.byte_ids[pieces.data]
        piece_ids = parent_indices(pieces.offsets)
        ranks = self._ranks(ids, piece_ids, np.arange(len(ids)))
        finished = [(_NO_POSITIONS, _NO_POSITIONS)]
        while len(ids):
            piece_starts = np.flatnonzero(differs_from_previous(piece_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_starts),
                np.diff(piece_starts, append=len(ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((ids[~is_active], piece_ids[~is_active]))
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_starts = positions * differs_from_previous(
                positions - np.arange(len(positions))
            )
            positions = positions[
                (positions - np.maximum.accumulate(run_starts)) % 2 == 0
            ]
            ids[positions], is_active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            ranks[positions] = ranks[positions - 1] = -1
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            piece_ids = piece_ids[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(ids, piece_ids, stale_indices)
        ids, piece_ids = map(np.concatenate, zip(*finished, strict=True))
        return ids[np.argsort(piece_ids, kind="stable")], lengths_to_offsets(
            np.bincount(piece_ids, minlength=len(pieces))
        )

    def _ranks(
        self, ids: np.ndarray, piece_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the token at each position and the next token in its piece, or ``_NO_MERGE``."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pairs.get_indexer(
            ids[positions] * len(self.tokens) + ids[next_positions]
        )
        can_merge = (
            (ranks >= 0)
            & (next_positions > positions)
            & (piece_ids[next_positions] == piece_ids[positions])
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)


def _required_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Return the maximum number of trailing bytes in a buffer whose tokens can depend on future input.

    ``unstable_bytes`` maps each token to the maximum length of an unstable suffix with that token at its boundary.
    A merge with an unstable right token extends the suffix over the left token, which may end up merged or unmerged.
    """
    unstable_bytes = {token: 0 for token, length in enumerate(lengths) if length == 1}
    for left, right, merged in merges:
        if (
            left not in unstable_bytes
            or right not in unstable_bytes
            or merged in unstable_bytes
        ):
            raise ConfigError(
                "Each token must be made by one merge, from tokens made by earlier ones."
            )
        unstable_bytes[left] = unstable_bytes[merged] = max(
            unstable_bytes[left], unstable_bytes[right] + lengths[left]
        )
    return max(unstable_bytes.values())


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ConfigError(
            "Only byte-level BPE with the standard split pattern and no normaliser is supported."
        )


class StreamingEncoder:
    """Encodes a stream of UTF-8 bytes as token ids, buffering only unemitted bytes and a small amount of context."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._margin = CONTEXT_BYTES + max(map(len, special_tokens), default=0)
        self._reset()

    @property
    def state_bytes(self) -> int:
        return len(self._data)

    def feed(
        self,
        buffer: np.ndarray,
        text_starts: np.ndarray = _NO_POSITIONS,
        final: bool = False,
    ) -> np.ndarray:
        """Consume ``buffer`` and return the token ids that have become stable.

        Tokens never cross a boundary in ``text_starts``. Set ``final`` to flush and end the stream.
        """
        data = np.concatenate([self._data, buffer])
        n_emitted = self._emitted
        breaks = np.concatenate([self._breaks, np.zeros(len(buffer), bool)])
        breaks[len(self._data) + text_starts] = True
        breaks[-1] |= final
        special_spans = np.array(
            list(self._find_specials(data, breaks)), np.int64
        ).reshape(-1, 3)
        is_boundary = breaks.copy()
        is_boundary[special_spans[:, :2]] = True
        is_piece_start = find_piece_starts(data, is_boundary, self._vocabulary.classes)
        is_piece_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        safe_end = len(data) if final else max(n_emitted, len(data) - self._margin)
        offsets = np.concatenate(
            [
                [0],
                1 + np.flatnonzero(is_piece_start[n_emitted + 1 : safe_end]),
                [safe_end - n_emitted],
            ]
        )
        special_spans = special_spans[special_spans[:, 0] < safe_end]
        special_pieces = np.searchsorted(offsets, special_spans[:, 0] - n_emitted)
        ids, last_piece_size = self._encode(
            Texts(data[n_emitted:safe_end], offsets),
            special_pieces,
            special_spans[:, 2],
        )
        if final:
            self._reset()
            return ids

        # The last piece may continue in the next buffer, so hold back its tokens that end within the lookahead.
        token_ends = (
            n_emitted
            + offsets[-2]
            + lengths_to_offsets(
                self._vocabulary.lengths[ids[len(ids) - last_piece_size :]]
            )
        )
        n_stable = np.count_nonzero(
            token_ends[1:] <= safe_end - self._vocabulary.lookahead
        )
        n_emitted = token_ends[n_stable]
        breaks[: n_emitted + 1] = is_boundary[: n_emitted + 1]
        n_discarded = max(0, n_emitted - self._margin)
        self._data, self._breaks = (
            data[n_discarded:].copy(),
            breaks[n_discarded:].copy(),
        )
        self._emitted = n_emitted - n_discarded
        return ids[: len(ids) - last_piece_size + n_stable]

    def _reset(self) -> None:
        self._data, self._breaks, self._emitted = (
            np.zeros(0, np.uint8),
            np.ones(1, bool),
            0,
        )

    def _find_specials(
        self, data: np.ndarray, breaks: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, id)`` for each special token that does not cross a text boundary."""
        content, position = data.tobytes(), self._emitted
        while match := self._special.search(content, position):
            position = match.start() + 1
            if not breaks[position : match.end()].any():
                position = match.end()
                yield *match.span(), self._vocabulary.specials[match[0]]

    def _encode(
        self, pieces: Texts, special_pieces: np.ndarray, special_ids: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return all token ids and the last piece's token count. Pieces are deduplicated before merging."""
        dict_encoded = pieces.to_arrow().dictionary_encode()
        ids, offsets = self._vocabulary.merge(Texts.of(dict_encoded.dictionary))
        indices = dict_encoded.indices.to_numpy()
        counts = np.diff(offsets)
        ids[offsets[indices[special_pieces]]], counts[indices[special_pieces]] = (
            special_ids,
            1,
        )
        return (
            ids.astype(np.int32)[concat_ranges(offsets[indices], counts[indices])],
            counts[indices[-1]],
        )


class StreamingDecoder:
    """Decodes a stream of token ids to text, buffering at most three bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the newly completed characters. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        return self._characters.decode(
            Texts.of(self._tokens.take(valid_ids)).data.tobytes(), final
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_decoded: bool = False,
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Tokenize each document without a shuffle, returning ``doc_id`` and ``ids``.

    Special token strings in the text are encoded as their token ids. Null or empty text produces an empty array.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally, and other columns are ignored.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. ``buffer_bytes`` bounds the encoder's
    memory use and does not affect the result.
    """
    encode_partition = partial(
        _encode_texts,
        docs.sparkSession.sparkContext.broadcast(vocabulary),
        with_decoded,
        buffer_bytes,
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(docs.select(*id_and_text()), encode_partition, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to ``text``, keeping ``doc_id``. Null arrays count as empty; null and unknown ids are skipped."""
    ids = F.array_compact(F.coalesce("ids", F.array())).alias("ids")
    decode_partition = partial(
        _decode_texts, encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    )
    return map_batches(
        encoded_df.select("doc_id", ids), decode_partition, "doc_id long, text string"
    )


def _encode_texts(
    shared: Broadcast,
    with_decoded: bool,
    buffer_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    vocabulary = shared.value
    encoder = StreamingEncoder(vocabulary)
    for batch in rebatch_by_size(batches, BUFFER_BYTES):
        texts, id_chunks = Texts.of(batch["text"]), []
        for start in range(0, len(texts.data) + 1, buffer_bytes):
            end = start + buffer_bytes
            text_starts = (
                texts.offsets[slice(*np.searchsorted(texts.offsets, [start, end]))]
                - start
            )
            id_chunks.append(
                encoder.feed(
                    texts.data[start:end], text_starts, final=end > len(texts.data)
                )
            )
        ids = np.concatenate(id_chunks)
        ids = to_list_array(
            np.searchsorted(lengths_to_offsets(vocabulary.lengths[ids]), texts.offsets),
            ids,
        )
        yield {"doc_id": batch["doc_id"], "ids": ids} | (
            {"decoded": _decode_id_lists(vocabulary, ids)} if with_decoded else {}
        )


def _decode_texts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "doc_id": batch["doc_id"],
            "text": _decode_id_lists(shared.value, batch["ids"]),
        }


def _decode_id_lists(vocabulary: Vocabulary, id_lists: pa.Array) -> list[str]:
    decoder, texts = StreamingDecoder(vocabulary), []
    for ids in id_lists.to_numpy(zero_copy_only=False):
        chunk_ends = range(_ID_CHUNK_SIZE, len(ids) + _ID_CHUNK_SIZE, _ID_CHUNK_SIZE)
        texts.append(
            "".join(
                decoder.feed(ids[end - _ID_CHUNK_SIZE : end], final=end >= len(ids))
                for end in chunk_ends
            )
        )
    return texts
