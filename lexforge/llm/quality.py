"""Text quality from document labels by attention over passages.

A document is a bag of passages and only the document has a label.  Each passage is
encoded from the characters and words in it; gated attention learns how much each
passage says about the document, and the weighted mean of the encodings is scored.
The model is a few thousand numbers.  It is fitted on the driver from a bounded sample
of labelled documents and scores all documents on the executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lexforge.llm.word_hashes import text_slices, word_hashes
from lexforge.session import ensure_importable

PASSAGE_BYTES = 512
TRAINING_DOCUMENTS = 6000
ENCODING, ATTENTION = 24, 12
STEPS, RATE, DECAY = 400, 0.02, 1e-4
THRESHOLD = 0.7

# Small and capital letters, digits, other control characters and bytes beyond ASCII are
# one class each; every other ASCII character is its own.
_CLASS = np.zeros(256, np.int64)
_CLASS[128:] = 1
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 2, 3, 4
_OWN = [c for c in (9, 10, *range(32, 127)) if _CLASS[c] == 0]
_CLASS[_OWN] = 5 + np.arange(len(_OWN))
FEATURES = 5 + len(_OWN) + 2
_SHAPES = {"encode": (FEATURES, ENCODING), "encode_bias": (ENCODING,), "signal": (ENCODING, ATTENTION),
           "gate": (ENCODING, ATTENTION), "attend": (ATTENTION,), "score": (ENCODING,), "score_bias": (1,)}


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each document's passages begin.

    A passage is 512 bytes of text; an empty text has one, without any characters."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer is not None else np.empty(0, np.uint8)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    bounds = np.append(0, np.cumsum(counts))
    width, n = FEATURES - 2, int(bounds[-1])

    passage = np.repeat(bounds[:-1], sizes) + (np.arange(len(data)) - np.repeat(starts, sizes)) // PASSAGE_BYTES
    shares = np.bincount(passage * width + _CLASS[data], minlength=n * width).reshape(n, width)
    words = word_hashes(texts)
    at = passage[words.begins]
    total = np.maximum(1, np.bincount(at, minlength=n))
    again = []
    for back in (1, 2):
        same = np.zeros(len(at))
        same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (words.positions()[back:] >= back)
        again.append(np.bincount(at, same, minlength=n) / total)
    features = np.column_stack([np.sqrt(shares / np.maximum(1, shares.sum(axis=1, keepdims=True))), *again])
    return features.astype(np.float32), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights by name; ``forward`` keeps what the gradient needs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(h @ w["signal"]), _sigmoid(h @ w["gate"])
        raw = (signal * gate) @ w["attend"]
        starts, sizes = bounds[:-1], np.diff(bounds)
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        bag = np.add.reduceat(share[:, None] * h, starts)
        return _sigmoid(bag @ w["score"] + w["score_bias"]), (x, h, signal, gate, share, bag)

    def gradient(self, kept: tuple, bounds: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; ``error`` is score less label."""
        w, (x, h, signal, gate, share, bag) = self.weights, kept
        starts, sizes = bounds[:-1], np.diff(bounds)
        error = error / len(error)
        to_bag = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        pull = share * (h * to_bag).sum(axis=1)
        to_raw = (pull - share * np.repeat(np.add.reduceat(pull, starts), sizes))[:, None]
        to_signal = to_raw * w["attend"] * gate * (1 - signal**2)
        to_gate = to_raw * w["attend"] * signal * gate * (1 - gate)
        to_h = (share[:, None] * to_bag + to_signal @ w["signal"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {"encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "signal": h.T @ to_signal, "gate": h.T @ to_gate,
                "attend": (signal * gate).T @ to_raw[:, 0], "score": bag.T @ error, "score_bias": error.sum(keepdims=True)}


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 3) -> QualityModel:
    """Fit on whole bags with Adam."""
    rng = np.random.default_rng(seed)
    weights = {k: (rng.normal(0, s[0] ** -0.5, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in _SHAPES.items()}
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        scores, kept = model.forward(features, bounds)
        for k, g in model.gradient(kept, bounds, (scores - labels).astype(np.float32)).items():
            g = g + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            weights[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def accepting() -> QualityModel:
    """A model that has learned nothing against any text: all score 1."""
    weights = {k: np.zeros(s, np.float32) for k, s in _SHAPES.items()}
    weights["score_bias"] += 30
    return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), weights)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of their id.

    Rows with a NULL id or label are left out.  Without any labelled document the
    model accepts every text."""
    ensure_importable(docs.sparkSession)
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            found, bounds = passages(part.column(1))
            yield pa.record_batch([part.column(0), part.column(2), pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])],
                                  names=["doc_id", "label", "passages"])

    rows = sample.select("doc_id", "text", "label").mapInArrow(described, "doc_id long, label double, passages binary").collect()
    if not rows:
        warnings.warn("no labelled documents to learn from: every text is accepted")
        return accepting()
    rows.sort(key=lambda r: (r.doc_id, r.label, bytes(r.passages)))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(np.concatenate(bags), np.append(0, np.cumsum([len(b) for b in bags])), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1, higher is better) for every whole text.

    All rows and columns of ``docs`` are returned; a column of that name is replaced.
    NULL counts as empty, and an empty text has a score too."""
    ensure_importable(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, at):
            scores, _ = shared.value.forward(*passages(part.column(at)))
            yield pa.record_batch([*part.columns, pa.array(scores.astype(np.float64))], names=[*part.schema.names, score_col])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
