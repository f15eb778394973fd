"""Quality classification with a sparse ensemble of weighted rules over text statistics.

Candidate rules are extracted from boosted tree paths, and lasso logistic regression selects a small
subset (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The model compiles to
a single column expression, so scoring a corpus is one scan with no Python UDF or shuffle.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barledger.functions.sql import let
from barledger.llm.logistic import fit_logistic
from barledger.llm.sampling import labelled_sample
from barledger.llm.tree_paths import Path, fit_boosted_paths, matches_path

# Shared inputs for the statistics. `marks` is the text without lowercase letters and whitespace,
# so the other character classes are counted on a much shorter string.
_TEXT_PARTS_SQL = r"""named_struct(
    'words', array_remove(split(text, r'\s+'), ''),
    'lines', array_remove(split(text, '\n'), ''),
    'marks', regexp_replace(text, r'[\p{Ll}\s]+', ''),
    'chars', length(text)
)"""


def _share_of_characters(pattern: str) -> str:
    return f"(length(t.marks) - length(regexp_replace(t.marks, r'{pattern}+', ''))) / t.chars"


def _share_of_words(condition: str) -> str:
    return f"size(filter(t.words, (w, i) -> {condition})) / size(t.words)"


def _distinct_share(ngram_sql: str, within: int) -> str:
    """Build SQL for the distinct n-gram ratio, deduplicating per block as all long texts repeat."""
    hashes = f"transform(t.words, (w, i) -> xxhash64(i DIV {within}, {ngram_sql}))"
    return f"size(array_distinct({hashes})) / size(t.words)"


STATISTICS = {
    "log_words": "ln(size(t.words))",
    "chars_per_word": "t.chars / size(t.words)",
    "words_per_line": "size(t.words) / size(t.lines)",
    "short_word_share": _share_of_words("octet_length(w) IN (2, 3)"),
    "capital_share": _share_of_characters(r"\p{Lu}"),
    "digit_share": _share_of_characters(r"\p{N}"),
    "stop_share": _share_of_characters("[.,;:]"),
    "exclamation_share": _share_of_characters("[!?]"),
    "symbol_share": _share_of_characters(r"[^\p{L}\p{M}\p{N}.,;:]"),
    "doubled_word_share": _share_of_words("w = get(t.words, i + 1)"),
    "distinct_word_share": _distinct_share("w", within=64),
    "distinct_pair_share": _distinct_share("w, get(t.words, i + 1)", within=512),
    "distinct_line_share": "size(array_distinct(t.lines)) / size(t.lines)",
}


@dataclass(frozen=True)
class Rule:
    """Adds `weight` to the log odds when all `(statistic, operator, threshold)` conditions hold."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float

    def sql(self, statistics: str) -> str:
        predicates = (
            f"{statistics}.{name} {op} {value!r}D"
            for name, op, value in self.conditions
        )
        return f"if({' AND '.join(predicates)}, {self.weight!r}D, 0D)"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Return the probability that `text` is high quality. Unused statistics are skipped."""
        used_stats = {name for rule in self.rules for name, _, _ in rule.conditions}
        log_odds = " + ".join(
            [f"{self.intercept!r}D", *(rule.sql("s") for rule in self.rules)]
        )
        probability = let(
            "s", _statistics(sorted(used_stats)), f"1 / (1 + exp(-({log_odds})))"
        )
        return expr(rf"if(text RLIKE r'\S', {probability}, 0D)")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    sparsity: float = 0.02,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on documents marked good (1) or bad (0) in `labels` (`doc_id`, `label`).

    Statistics for at most `max_examples` labelled documents are collected to the driver. The lasso
    penalty is `sparsity` times the square root of the sample size. Null labels and blank texts are
    ignored. With only one class, all texts score near that class; with no examples, they score 0.5.
    """
    names = list(STATISTICS)
    examples = (
        labelled_sample(docs, labels, max_examples)
        .selectExpr("doc_id", "label", f"{_statistics(names)} AS statistics")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics"))
        .collect()
    )
    examples.sort()
    features = np.array([values for _, _, values in examples], float).reshape(
        -1, len(names)
    )
    targets = np.array([label for _, label, _ in examples], float)

    paths = fit_boosted_paths(features, targets, num_trees, max_depth, seed)
    matches = np.array([matches_path(features, path) for path in paths]).reshape(
        len(paths), len(targets)
    )
    intercept, weights = fit_logistic(
        matches.T, targets, lasso=sparsity * math.sqrt(len(targets))
    )

    def to_rule(path: Path, weight: float) -> Rule:
        conditions = (
            (names[i], ">" if above else "<=", threshold)
            for i, threshold, above in path
        )
        return Rule(tuple(conditions), weight)

    selected = sorted(np.flatnonzero(weights), key=lambda i: -abs(weights[i]))
    return RuleEnsemble(
        intercept, tuple(to_rule(paths[i], float(weights[i])) for i in selected)
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, computed on the full text, and `predicted` (1 if `score >= threshold`, else 0).

    Null or blank text scores 0. Rows are scored independently, including duplicates, rows with null
    IDs and very long texts. Existing `score` and `predicted` columns are overwritten, other columns
    are preserved, and empty input produces empty output.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, leaving them unchanged."""
    return docs.filter(model.score() >= threshold)


def _statistics(names: Iterable[str]) -> str:
    """Build SQL for a struct of the named statistics. `text` must contain at least one word."""
    fields = ", ".join(f"'{name}', {STATISTICS[name]}" for name in names)
    return let("t", _TEXT_PARTS_SQL, f"named_struct({fields})")
