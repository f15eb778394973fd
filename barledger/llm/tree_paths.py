"""Candidate rules from the paths of small gradient-boosted trees on a bounded labelled sample."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.5


class Split(NamedTuple):
    """One condition in a decision path: whether or not a feature exceeds a threshold."""

    feature: int
    threshold: float
    above: bool


type Path = tuple[Split, ...]


def matches_path(features: np.ndarray, path: Path) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every split in `path`."""
    return np.all(
        [(features[:, i] > threshold) == above for i, threshold, above in path], axis=0
    )


def fit_boosted_paths(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int, seed: int
) -> list[Path]:
    """Fit boosted trees and return all node paths, shortest first, deduplicated by matched rows."""
    rng = np.random.default_rng(seed)
    residuals = labels - labels.sum() / max(len(labels), 1)
    paths = []
    for _ in range(num_trees):
        sample_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        for path, delta in list(
            _grow_tree(
                features[sample_mask], residuals[sample_mask], (), max_depth, rng
            )
        ):
            residuals -= _LEARNING_RATE * delta * matches_path(features, path)
            paths.append(path)
    paths_by_mask = {}
    for path in sorted(paths, key=len):
        paths_by_mask.setdefault(
            np.packbits(matches_path(features, path)).tobytes(), path
        )
    return list(paths_by_mask.values())


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    path: Path,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[Path, float]]:
    """Yield the path to each node below `path`, with its mean residual minus its parent's."""
    if len(path) == max_depth or len(residuals) < 2:
        return
    num_features = features.shape[1]
    candidates = rng.choice(
        num_features,
        max(1, round(_FEATURE_SAMPLE_FRACTION * num_features)),
        replace=False,
    )
    gain, threshold, feature = max(
        (*_find_best_split(features[:, i], residuals), i) for i in candidates
    )
    if gain < 1e-9:
        return
    for above in (False, True):
        mask = (features[:, feature] > threshold) == above
        child_path = (*path, Split(int(feature), threshold, above))
        yield child_path, residuals[mask].mean() - residuals.mean()
        yield from _grow_tree(
            features[mask], residuals[mask], child_path, max_depth, rng
        )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and the midpoint threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_counts = np.arange(1, len(values))
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    gains = (
        left_sums**2
        * len(values)
        / (left_counts * left_counts[::-1])
        * (values[1:] > values[:-1])
    )
    best_index = gains.argmax()
    return float(gains[best_index]), float(values[best_index : best_index + 2].mean())
