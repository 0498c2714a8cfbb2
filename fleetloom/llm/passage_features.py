"""Extract character, word and repetition features for each fixed-length passage of a text."""

import string

import numpy as np
import pyarrow as pa

from fleetloom.llm.arrays import (
    Texts,
    first_occurrences,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
)

# Each punctuation mark has its own character category. All unlisted bytes share one final category.
_CHARACTER_KINDS = (
    *string.punctuation,
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    " ",
    "\n",
)
_KIND_OF_CHARACTER = {
    char: i for i, chars in enumerate(_CHARACTER_KINDS) for char in chars
}
_KIND_OF_BYTE = np.array(
    [_KIND_OF_CHARACTER.get(chr(byte), len(_CHARACTER_KINDS)) for byte in range(256)]
)
_N_KINDS = len(_CHARACTER_KINDS) + 1
_N_WORD_LENGTHS = 16
_N_WORD_BUCKETS = 32
_N_REPETITIONS = 3

N_FEATURES = _N_KINDS + _N_WORD_LENGTHS + _N_WORD_BUCKETS + 2 * _N_REPETITIONS + 1


def passage_features(
    column: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage and values in [0, 1], plus each text's row offset.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. A text with no words
    still gets one passage.
    """
    texts = Texts.of(column)
    words = texts.words()
    n_words = np.diff(words.offsets)
    text_idx = parent_indices(words.offsets)
    word_idx = np.arange(len(words.starts))
    n_passages = np.maximum(1, -(-n_words // passage_words))
    offsets = lengths_to_offsets(n_passages)
    passage_idx = (
        offsets[text_idx]
        + (word_idx - words.offsets[text_idx])
        * n_passages[text_idx]
        // n_words[text_idx]
    )
    byte_offsets = np.append(words.starts, len(texts.data))[
        np.searchsorted(passage_idx, np.arange(offsets[-1] + 1))
    ]
    byte_offsets[offsets] = texts.offsets

    def compute_sqrt_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * n_bins + bin_idx, minlength=offsets[-1] * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    hashes = words.hashes()
    passage_word_keys = hashes + passage_idx.view(np.uint64)
    trigrams = ngram_hashes(np.pad(hashes + text_idx.view(np.uint64), (0, 2)), 3)
    repetition_masks = (
        np.diff(passage_word_keys, prepend=np.uint64(0)) == 0,
        first_occurrences(passage_word_keys) < word_idx,
        first_occurrences(trigrams) < word_idx,
    )
    features = [
        compute_sqrt_frequencies(
            parent_indices(byte_offsets), _KIND_OF_BYTE.take(texts.data), _N_KINDS
        ),
        compute_sqrt_frequencies(
            passage_idx,
            np.minimum(words.ends - words.starts, _N_WORD_LENGTHS) - 1,
            _N_WORD_LENGTHS,
        ),
        compute_sqrt_frequencies(
            passage_idx, (hashes % _N_WORD_BUCKETS).view(np.int64), _N_WORD_BUCKETS
        ),
        *(compute_sqrt_frequencies(passage_idx, mask, 2) for mask in repetition_masks),
        np.bincount(passage_idx, minlength=offsets[-1])[:, None] / passage_words,
    ]
    return np.hstack(features, dtype=np.float32), offsets
