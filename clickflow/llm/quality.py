"""Text quality by compression: does a text compress better like good or like bad text?

One zstandard dictionary is built from good and one from bad labelled text. A text is
compressed block by block with each; the difference in size, relative to both sizes, says
which side it resembles. A small logistic model, fitted on labelled texts that the
dictionaries have not seen, turns the sizes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.samples import labelled_sample

#: Texts are compressed in blocks, as a dictionary only helps with the first bytes after it.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 1 << 16


class Compressor:
    """Sizes of texts compressed with the good and with the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.sides = [
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False, write_checksum=False, write_dict_id=False) for d in (good, bad)
        ]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The relative difference of both sizes, how far the text shrinks, and how short it is. Empty text has none of these."""
        raw = (text or "").encode()
        if not raw:
            return 0.0, 0.0, 1.0
        blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
        good, bad = (sum(len(side.compress(block)) for block in blocks) for side in self.sides)
        return (bad - good) / (bad + good), min(1.5, min(good, bad) / len(raw)), 1 / (1 + len(raw) / 100)


def expanded(features: np.ndarray) -> np.ndarray:
    """Columns of the logistic model: the difference counts for more where the text is long."""
    difference, shrunk, short = features.T
    return np.column_stack((np.ones(len(features)), difference * 10, difference * 10 * short, shrunk, shrunk**2, np.exp(-20 * shrunk), short))


@dataclass
class QualityModel:
    """What scoring needs: two dictionaries and the logistic weights. About 130 kB, whatever the corpus."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(expanded(features) @ self.weights, -30, 30)))


def logistic_weights(columns: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a slight pull to zero, by Newton's method; each row counts as `counts` rows."""
    weights = np.zeros(columns.shape[1])
    if not len(columns):
        return weights
    counts = counts / counts.mean()
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (counts * (target - guess)) - 0.1 * weights
        bend = (columns * (counts * guess * (1 - guess))[:, None]).T @ columns + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what the texts have in common. Where they are too few to find that out, it is their text itself."""
    blocks = [raw[i : i + BLOCK_BYTES] for raw in map(str.encode, texts) for i in range(0, len(raw), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, blocks)) // 8)), blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        whole = b"".join(blocks)[:DICTIONARY_BYTES]
        return whole if len(whole) >= 8 else b""


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> QualityModel:
    """Learn from `labels` (`doc_id`, `quality` 0 or 1), on at most `per_label` texts of each label.

    Two thirds of them build the dictionaries, the rest calibrate the score, weighted by how
    frequent each label is. Few labels give a weak model whose scores stay near the more frequent
    label, and no labels one that gives 0.5 to every text.
    """
    labels = labels.where(F.col("quality").isin(0, 1))
    frequent = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in labelled_sample(docs, labels, "quality", per_label):
        texts[row["quality"]].append(row["text"])
    dictionaries = {label: dictionary(own[: len(own) * 2 // 3]) for label, own in texts.items()}
    compressor = Compressor(dictionaries[1], dictionaries[0])
    features, target, counts = [], [], []
    for label, own in texts.items():
        rest = own[len(own) * 2 // 3 :]
        features += [compressor.features(text) for text in rest]
        target += [label] * len(rest)
        counts += [frequent.get(label, 0) / max(1, len(rest))] * len(rest)
    weights = logistic_weights(expanded(np.array(features).reshape(-1, 3)), np.array(target, dtype=float), np.array(counts))
    return QualityModel(dictionaries[1], dictionaries[0], weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score`, from 0 to 1: how likely the text is good. Only the text counts.

    A null text scores like an empty one, a low-information text near the model's prior. Rows
    that repeat an id are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = Compressor(shared.value.good, shared.value.bad)
        for batch in batches:
            features = np.array([compressor.features(text.as_py()) for text in batch.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.probabilities(features))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
