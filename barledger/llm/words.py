"""Vectorised splitting of text batches into words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barledger.llm.arrays import offsets, concat_ranges, splitmix64


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` is `vocabulary[indices[starts[i]:starts[i + 1]]]`."""

    vocabulary: pa.Array
    indices: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    starts = offsets(is_word)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `width` words and the row index of its text.

    A text shorter than `width` produces a single shingle, and a text with no words produces none.
    """
    word_counts = words.counts
    row_indices = np.arange(len(word_counts))
    # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
    starts = words.starts[:-1] + row_indices * width
    word_hashes = np.zeros(
        len(words.indices) + (len(word_counts) + 1) * width, np.uint64
    )
    word_hashes[concat_ranges(starts, word_counts)] = hash_strings(words.vocabulary)[
        words.indices
    ]
    hashes = word_hashes[:-width]
    for offset in range(1, width):
        hashes = splitmix64(hashes) + word_hashes[offset : offset - width]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return hashes[concat_ranges(starts, shingle_counts)], np.repeat(
        row_indices, shingle_counts
    )
