"""A toxicity classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on toxic text and the other on non-toxic text. Each window of a text is
compressed with both, and logistic calibration maps the toxic one's byte savings to a probability.

Toxic text is mostly ordinary words, so purely frequency-based dictionaries would differ only by
noise. Training therefore selects the terms that discriminate between the classes, and texts are
encoded as fixed-width term codes so that only whole terms can match.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from barledger.llm.arrays import to_matrix, runs, splitmix64
from barledger.llm.logistic import fit_logistic, sigmoid
from barledger.llm.sampling import labelled_sample
from barledger.llm.words import Words, hash_strings, hash_shingles, split_words
from barledger.llm.workers import map_texts, iter_slices, sanitise_text
from barledger.operators.keep_last import keep_last
from barledger.storage.scratch import stage

# A word's terms are its prefixes of these lengths, plus the whole word.
_STEM_LENGTHS = (4, 5, 7, None)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’“”„–—…"
# zstandard stores a block uncompressed unless compression saves a few percent. Zero-padding each
# window guarantees that saving, so even a single match affects the compressed size.
_DICTIONARY_PADDING = bytes(256)
_FOLDS = 4
_MIN_TEXTS = 3
_NUM_MINHASHES = 3
_SPANS = (1, 2, 8)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two dictionaries and the compression window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved per text by the toxic dictionary relative to the ordinary one.

        Each column is the maximum rolling mean over a number of windows given by `_SPANS`, so a
        toxic passage is neither hidden by a window boundary nor diluted by surrounding text.
        """
        dict_size = max(len(self.toxic), len(self.ordinary)) + len(_DICTIONARY_PADDING)
        toxic = _build_compressor(self.toxic, dict_size)
        ordinary = _build_compressor(self.ordinary, dict_size)
        words = _split_plain_words(texts)
        # zstandard skips ahead when it finds no matches; zero-padding each word prevents that.
        codes = np.pad(_term_codes(words), [(0, 0), (0, 1)])
        savings = np.zeros((len(texts), len(_SPANS)))
        for row in np.flatnonzero(words.counts):
            indices = words.indices[words.starts[row] : words.starts[row + 1]]
            windows = (
                codes[indices[start : start + self.window_words]].tobytes()
                + _DICTIONARY_PADDING
                for start in range(0, len(indices), self.window_words)
            )
            bytes_saved = [
                len(ordinary.compress(window)) - len(toxic.compress(window))
                for window in windows
            ]
            spans = (min(span, len(bytes_saved)) for span in _SPANS)
            savings[row] = [
                np.convolve(bytes_saved, np.ones(n) / n, "valid").max() for n in spans
            ]
        return savings


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: Dictionaries
    intercept: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that `text` is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = _signed_sqrt(self.dictionaries.savings(texts))
            has_words = pc.match_substring_regex(texts, r"\S").to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                sigmoid(self.intercept + features @ self.weights) * has_words
            )

        return map_texts(predict_proba, "double")


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 8_000,
    window_words: int = 128,
    min_lift: float = 10.0,
    min_llr: float = 8.0,
) -> CompressionClassifier:
    """Train on the documents that `labels` (`doc_id`, `label`) marks toxic (1) or non-toxic (0).

    Up to `max_examples` labelled documents are sampled and deduplicated. Each dictionary holds up
    to `max_terms` terms that are at least `min_lift` times as common in its class as in the other,
    with a log-likelihood ratio of at least `min_llr`. Calibration uses out-of-fold scores. Null
    labels and blank texts are ignored. If only one class is present, all texts score close to that
    class; with no examples, they score 0.5.
    """
    examples_df = stage(
        _deduplicate_examples(labelled_sample(docs, labels, max_examples)).select(
            "label",
            pmod(xxhash64("doc_id"), lit(_FOLDS)).alias("fold"),
            sanitise_text().alias("text"),
        )
    )
    terms = _select_dictionary_terms(examples_df, max_terms, min_lift, min_llr)
    *fold_dictionaries, final_dictionaries = [
        Dictionaries(terms.get((fold, 1), b""), terms.get((fold, 0), b""), window_words)
        for fold in range(_FOLDS + 1)
    ]

    def compute_held_out_savings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, label, texts in _group_by_fold_and_label(batches):
            savings = fold_dictionaries[fold].savings(texts)
            yield pa.record_batch(
                {"label": [label] * len(texts), "savings": savings.tolist()}
            )

    held_out = examples_df.mapInArrow(
        compute_held_out_savings, "label LONG, savings ARRAY<DOUBLE>"
    ).toArrow()
    features = _signed_sqrt(to_matrix(held_out["savings"]).reshape(-1, len(_SPANS)))
    intercept, weights = fit_logistic(features, held_out["label"].to_numpy(), ridge=1.0)
    return CompressionClassifier(final_dictionaries, intercept, tuple(weights.tolist()))


def score_toxicity(
    docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, computed over the full text, and `predicted` (1 if score >= threshold, else 0).

    Null and blank texts score 0. Every row is scored independently, including duplicates, rows
    without an id and very long texts. Existing columns with these names are overwritten and all
    others are preserved. Empty input produces an empty result.
    """
    scored_df = docs.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows for which `score_toxicity` predicts 0, unchanged."""
    return docs.filter(model.score() < threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples that share a label and any MinHash value.

    Otherwise every rare word in a heavily duplicated toxic text would look typical of its class.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes, row_indices = hash_shingles(split_words(texts), 5)
        signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
        for minhashes in signatures:
            hashes = splitmix64(hashes)
            np.minimum.at(minhashes, row_indices, hashes.view(np.int64))
        return pa.array(signatures.T.tolist())

    deduped_df = examples.withColumn(
        "signatures", map_texts(compute_minhashes, "array<long>")
    )
    for i in range(_NUM_MINHASHES):
        deduped_df = keep_last(
            deduped_df, ("label", f"signatures[{i}]"), ("doc_id", "text")
        )
    return deduped_df


def _select_dictionary_terms(
    examples: DataFrame, max_terms: int, min_lift: float, min_llr: float
) -> dict[tuple[int, int], bytes]:
    """Return dictionary contents keyed by (held-out fold, label). Fold `_FOLDS` uses all data."""

    def count_texts_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, label, texts in _group_by_fold_and_label(batches):
            words = _split_plain_words(texts)
            for codes in _term_codes(words).T:
                unique_terms, term_indices = np.unique(codes, return_inverse=True)
                term_text_pairs = np.sort(
                    term_indices[words.indices] << 32 | words.rows
                )
                counts = np.bincount(
                    term_text_pairs[runs(term_text_pairs)[0]] >> 32,
                    minlength=len(unique_terms),
                )
                cell = np.full(len(unique_terms), 2 * fold + label)
                yield pa.record_batch(
                    {"term": unique_terms, "cell": cell, "texts": counts}
                )

    cell_sum_exprs = ", ".join(
        f"sum(if(cell = {cell}, texts, 0))" for cell in range(2 * _FOLDS)
    )
    counts_df = stage(
        examples.mapInArrow(count_texts_per_term, "term LONG, cell LONG, texts LONG")
        .groupBy("term")
        .agg(expr(f"array({cell_sum_exprs}) AS texts"))
    )
    cell_totals = counts_df.selectExpr(
        *(f"sum(texts[{cell}])" for cell in range(2 * _FOLDS))
    ).first()

    def class_counts_expr(held_out_fold: int, label: int) -> str:
        class_cells = [
            2 * fold + label for fold in range(_FOLDS) if fold != held_out_fold
        ]
        other_cells = [cell ^ 1 for cell in class_cells]
        class_total, other_total = (
            1 + sum(cell_totals[cell] or 0 for cell in cells)
            for cells in (class_cells, other_cells)
        )
        return f"""named_struct(
            'left_out', {held_out_fold}, 'label', {label},
            'share', {class_total / (class_total + other_total)}D,
            'own', {" + ".join(f"texts[{cell}]" for cell in class_cells)},
            'other', {" + ".join(f"texts[{cell}]" for cell in other_cells)}
        )"""

    count_structs = ", ".join(
        class_counts_expr(fold, label) for fold in range(_FOLDS + 1) for label in (0, 1)
    )
    llr_expr = """
        own * ln(try_divide(own, (own + other) * share))
        + coalesce(other * ln(try_divide(other, (own + other) * (1 - share))), 0)
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY left_out, label ORDER BY surprise DESC, term)"
    )
    top_terms_df = (
        counts_df.filter(
            f"aggregate(texts, 0L, (total, more) -> total + more) >= {_MIN_TEXTS}"
        )
        .selectExpr("term", f"inline(array({count_structs}))")
        .filter(f"own * (1 - share) >= {min_lift} * (other + 0.5) * share")
        .withColumn("surprise", expr(llr_expr))
        .filter(f"surprise >= {min_llr}")
        .withColumn("rank", expr(rank_expr))
        .filter(f"rank <= {max_terms}")
        .groupBy("left_out", "label")
        .agg(sort_array(collect_list("term")))
    )
    return {
        (fold, label): np.array(terms, "<i8").tobytes()
        for fold, label, terms in top_terms_df.collect()
    }


def _group_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    for batch in batches:
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for cell in np.unique(cells).tolist():
            texts = batch["text"].filter(cells == cell)
            for batch_slice in iter_slices(texts):
                yield *divmod(cell, 2), texts[batch_slice]


def _split_plain_words(texts: pa.Array) -> Words:
    """Split texts into words on whitespace and ASCII punctuation."""
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, cleaned])
    )


def _term_codes(words: Words) -> np.ndarray:
    """Return a row of case-insensitive 64-bit term codes for each word in the vocabulary."""
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
    codes = [
        splitmix64(hash_strings(pc.utf8_slice_codeunits(normalised, 0, length)) + salt)
        for salt, length in enumerate(_STEM_LENGTHS)
    ]
    return np.column_stack(codes).astype("<i8")


def _build_compressor(content: bytes, dict_size: int) -> zstandard.ZstdCompressor:
    """Build a compressor whose dictionary is padded to `dict_size`.

    Dictionaries being compared must be the same size, because size affects the match search.
    """
    padded = content.ljust(dict_size, b"\xff")
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        search_log=3,
        min_match=5,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _signed_sqrt(savings: np.ndarray) -> np.ndarray:
    return np.sign(savings) * np.sqrt(np.abs(savings))
