"""Fallback topic assignment for documents without a topic label."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from barledger.llm.words import hash_strings, split_words
from barledger.llm.workers import map_texts

_MIN_CONTENT_WORD_LENGTH = 7


def vocabulary_topic(num_topics: int = 8) -> Column:
    """Return a topic id below `num_topics` that texts with similar content words tend to share.

    Each long word in `text` is hashed to a topic and the most frequent topic is chosen, with ties
    going to the lowest id. This needs no training but is coarse; prefer real topic labels where
    available. A text that is null or has no long words gets topic 0.
    """

    def assign_topics(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        normalised = pc.ascii_lower(pc.ascii_trim(words.vocabulary, ".,;:!?\"'()"))
        is_content_word = (
            pc.utf8_length(normalised).to_numpy() >= _MIN_CONTENT_WORD_LENGTH
        )
        word_topics = (hash_strings(normalised) % num_topics).astype(np.int64)
        topic_counts = np.bincount(
            words.rows * num_topics + word_topics[words.indices],
            is_content_word[words.indices],
            len(texts) * num_topics,
        )
        return pa.array(topic_counts.reshape(-1, num_topics).argmax(axis=1), pa.int32())

    return map_texts(assign_topics, "int")
