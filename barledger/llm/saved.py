"""Save and load fitted classifiers and indexes for reuse across jobs.

Each is saved to its own folder on any file system that Spark can access. Parameters are stored in a
single JSON file that can be inspected, diffed and loaded without executing code. That file is
written last and atomically, so an interrupted save cannot be loaded. Attempting to overwrite a
completed save raises an error.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from barledger.llm.neighbours import PartitionIndex
from barledger.llm.quality import Rule, RuleEnsemble
from barledger.llm.routing import Router
from barledger.llm.toxicity import CompressionClassifier, Dictionaries
from barledger.storage.files import HadoopFolder

_RULE_ENSEMBLE_FILE = "rule_ensemble.json"
_COMPRESSION_CLASSIFIER_FILE = "compression_classifier.json"
_PARTITION_INDEX_FILE = "partition_index.json"


def save_rule_ensemble(spark: SparkSession, model: RuleEnsemble, folder: str) -> None:
    _write(spark, folder, _RULE_ENSEMBLE_FILE, asdict(model))


def load_rule_ensemble(spark: SparkSession, folder: str) -> RuleEnsemble:
    saved = _read(spark, folder, _RULE_ENSEMBLE_FILE)
    rules = (
        Rule(tuple(map(tuple, rule["conditions"])), rule["weight"])
        for rule in saved["rules"]
    )
    return RuleEnsemble(saved["intercept"], tuple(rules))


def save_compression_classifier(
    spark: SparkSession, model: CompressionClassifier, folder: str
) -> None:
    parameters = {
        "intercept": model.intercept,
        "weights": model.weights,
        "window_words": model.dictionaries.window_words,
        "toxic": model.dictionaries.toxic.hex(),
        "ordinary": model.dictionaries.ordinary.hex(),
    }
    _write(spark, folder, _COMPRESSION_CLASSIFIER_FILE, parameters)


def load_compression_classifier(
    spark: SparkSession, folder: str
) -> CompressionClassifier:
    saved = _read(spark, folder, _COMPRESSION_CLASSIFIER_FILE)
    toxic = bytes.fromhex(saved["toxic"])
    non_toxic = bytes.fromhex(saved["ordinary"])
    dictionaries = Dictionaries(toxic, non_toxic, saved["window_words"])
    return CompressionClassifier(
        dictionaries, saved["intercept"], tuple(saved["weights"])
    )


def save_partition_index(
    spark: SparkSession, index: PartitionIndex, folder: str
) -> None:
    """Save the index with its rows as Parquet. Unsaved rows are lost when the application ends."""
    index.rows.write.parquet(f"{folder}/rows")
    parameters = {
        "probes": index.probes,
        "recall": index.recall,
        "sizes": index.sizes.tolist(),
        "biases": index.router.biases.tolist(),
        "weights": index.router.weights.tolist(),
    }
    _write(spark, folder, _PARTITION_INDEX_FILE, parameters)


def load_partition_index(spark: SparkSession, folder: str) -> PartitionIndex:
    saved = _read(spark, folder, _PARTITION_INDEX_FILE)
    biases = np.array(saved["biases"])
    router = Router(np.array(saved["weights"]).reshape(-1, len(biases)), biases)
    rows = spark.read.parquet(f"{folder}/rows")
    return PartitionIndex(
        rows, router, np.array(saved["sizes"]), saved["probes"], saved["recall"]
    )


def _write(spark: SparkSession, folder: str, filename: str, parameters: dict) -> None:
    HadoopFolder(spark, folder).create_text(filename, json.dumps(parameters, indent=1))


def _read(spark: SparkSession, folder: str, filename: str) -> dict:
    hadoop_folder = HadoopFolder(spark, folder)
    if not hadoop_folder.glob(filename):
        raise FileNotFoundError(f"there is no {filename} in {folder}")
    return json.loads(hadoop_folder.read_text(filename))
