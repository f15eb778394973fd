"""Batch text tokenization using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from barledger.llm.arrays import offsets
from barledger.llm.words import split_words
from barledger.llm.workers import map_texts

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 1000
_PUNCTUATION_SPLIT_RULE = (r"([a-z])([.,])$", r"\1 \2")
# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = " One word,  two's\twords.\n\n3 4\r\n. .\x0b\x0cend "


class Tokenizer:
    """A tokenizer that is loaded once and broadcast to the workers. It adds no special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        return _get_encoder(self._definition.value).encode(texts)

    def count(self) -> Column:
        """Return the number of tokens in `text`, or 0 if it is null."""
        return map_texts(lambda texts: pa.array(np.diff(self.encode(texts)[1])), "long")


class _Encoder:
    """Encodes word by word and caches the results, provided the tokenizer ignores whitespace.

    Most words in a batch are cache hits, which makes this several times faster than encoding
    whole texts. The token ids are identical.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._forget()
        full_text_ids = self._of_texts([_PROBE_TEXT])
        per_word_ids = self._word_by_word(pa.array([_PROBE_TEXT]))
        self._ignores_spacing = full_text_ids.flatten() == per_word_ids.flatten()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._ignores_spacing:
            encoded = self._word_by_word(texts)
        else:
            encoded = self._of_texts(texts.to_pylist())
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        def encode_words(words: pa.Array) -> pa.Array:
            """Encode a trailing period or comma separately so the word needs one cache entry."""
            return _encode_by_word(
                pc.replace_substring_regex(words, *_PUNCTUATION_SPLIT_RULE),
                self._look_up,
            )

        return _encode_by_word(texts, encode_words)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if self._known.get_total_buffer_size() > _REMEMBERED_BYTES:
            self._forget()
        # This argument order builds the hash table on the smaller side.
        positions = pc.index_in(self._known["word"], vocabulary)
        id_chunks = self._known["ids"].filter(positions.is_valid()).chunks
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        if len(miss_indices):
            uncached_words = vocabulary.take(miss_indices)
            id_chunks.append(
                self._of_words(uncached_words.to_numpy(zero_copy_only=False).tolist())
            )
            self._remember(pa.table({"word": uncached_words, "ids": id_chunks[-1]}))
        vocabulary_order = np.append(hit_indices, miss_indices).argsort()
        return (
            pa.chunked_array(id_chunks, _TOKEN_IDS_TYPE)
            .combine_chunks()
            .take(vocabulary_order)
        )

    def _remember(self, entries: pa.Table) -> None:
        """Append entries to the cache without copying existing chunks, except a small last one."""
        chunks = self._known.to_batches()
        if chunks and chunks[-1].nbytes < _REMEMBERED_BYTES // 64:
            entries = pa.Table.from_batches(
                [chunks.pop(), *entries.to_batches()]
            ).combine_chunks()
        self._known = pa.Table.from_batches(chunks + entries.to_batches())

    def _forget(self) -> None:
        self._known = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def _of_texts(self, texts: list[str]) -> pa.Array:
        ids = (self._model.encode(text, add_special_tokens=False).ids for text in texts)
        return pa.array(
            [np.array(text_ids, np.uint32) for text_ids in ids], _TOKEN_IDS_TYPE
        )

    def _of_words(self, words: list[str]) -> pa.Array:
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            )
            ids = np.array(encoded.ids, np.uint32)
            chunks.append(pa.ListArray.from_arrays(offsets(token_counts), ids))
        return pa.concat_arrays(chunks)


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token ids, encoding each distinct whitespace-delimited word once."""
    words = split_words(texts.cast(pa.string()))
    encoded = encode_fn(words.vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(words.starts), encoded.values)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
