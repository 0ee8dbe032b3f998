"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages of a kilobyte. Each is encoded by the kinds of its bytes and by how
much it repeats itself. A gated attention weighs the passages, and the weighted sum of their
representations is scored. Labels are only needed for whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabtext.llm.rows import read

PASSAGE_BYTES = 1024
#: Labelled documents that training takes at most. Their encoded passages, of 240 bytes, reach the driver.
TRAINING_DOCUMENTS = 6000
HIDDEN, ATTENTION = 16, 8
EPOCHS, BATCH, RATE = 40, 256, 0.01

#: Kinds of bytes; each other byte of printable ASCII punctuation is a kind of its own.
GROUPS = (range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b"\t\r\x0b\x0c", b".,", range(194, 245), range(128, 192))
PUNCTUATION = b"!\"#$%&'()*+-/:;<=>?@[]_|"
KINDS = np.zeros(256, np.int64)
for _number, _group in enumerate((*GROUPS, *[bytes([b]) for b in PUNCTUATION]), 1):
    KINDS[list(_group)] = _number
N_KINDS = len(GROUPS) + len(PUNCTUATION) + 1
N_FEATURES = N_KINDS + 2
GRAM_BITS = 12


def passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of a text; an empty or null text is one empty passage."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    passage = np.arange(len(data)) // PASSAGE_BYTES
    kinds = np.bincount(passage * N_KINDS + KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    words = data[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        words = words * np.uint32(16777619) + data[i:len(data) - 3 + i]
    seen = np.zeros(n << GRAM_BITS, bool)
    seen[(passage[:-3] << GRAM_BITS) + ((words * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS))] = True
    sizes = np.maximum(kinds.sum(axis=1), 1)
    distinct = seen.reshape(n, -1).sum(axis=1)
    return np.column_stack([np.sqrt(kinds / sizes[:, None]), distinct / sizes, np.log(sizes)]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Weights of the encoder, of the gated attention and of the final score."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES + 1, HIDDEN), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "weigh": (ATTENTION,), "score": (HIDDEN,), "bias": (1,)}
        self.mean, self.scale = mean, scale
        self.weights = {k: rng.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in shapes.items()}

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of passages; `first` has the row at which each bag begins."""
        w, bag = self.weights, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        x = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), sigmoid(h @ w["gate"])
        raw = (content * gate) @ w["weigh"]
        share = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        pooled = np.add.reduceat(share[:, None] * h, first)
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "pooled": pooled, "bag": bag,
                "p": sigmoid(pooled @ w["score"] + w["bias"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(features, first)
        error = (f["p"] - labels) / len(labels)
        pooled = error[:, None] * w["score"]
        by_share = (f["h"] * pooled[f["bag"]]).sum(axis=1)
        raw = f["share"] * (by_share - np.add.reduceat(f["share"] * by_share, first)[f["bag"]])
        content = raw[:, None] * w["weigh"] * f["gate"] * (1 - f["content"] ** 2)
        gate = raw[:, None] * w["weigh"] * f["content"] * f["gate"] * (1 - f["gate"])
        h = f["share"][:, None] * pooled[f["bag"]] + content @ w["content"].T + gate @ w["gate"].T
        return {"encode": f["x"].T @ (h * (1 - f["h"] ** 2)), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
                "weigh": (f["content"] * f["gate"]).T @ raw, "score": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Fit the model by Adam. Without any labelled document, all scores stay near one half."""
    every = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    model, rng = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.02, seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for some in np.split(order, range(BATCH, len(order), BATCH)) if len(order) else []:
            first = np.cumsum([0, *[len(bags[i]) for i in some[:-1]]])
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in some]), first, labels[some]).items():
                m, v = moments[k] = 0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g
                model.weights[k] -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from (doc_id, label) rows, at most TRAINING_DOCUMENTS of them, drawn by a hash of the id."""
    drawn = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([passages(t.as_py()).tobytes() for t in batch["text"]], pa.binary()), batch["label"]], ["bag", "label"])

    joined = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("label").cast("double"))
    rows = sorted(joined.mapInArrow(encode, "bag binary, label double").collect())
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    return train(bags, np.array([r["label"] for r in rows]))


def score(documents: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `score` from 0 to 1 and `passage`, the number of the passage with
    the largest weight. Null and empty texts are scored as one empty passage. Nothing is shuffled."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                bags = [passages(t.as_py()) for t in part["text"]]
                first = np.cumsum([0, *[len(b) for b in bags[:-1]]])
                found = model.forward(np.concatenate(bags), first)
                top = [int(share.argmax()) for share in np.split(found["share"], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found["p"], pa.float64()), pa.array(top, pa.int32())], ["doc_id", "score", "passage"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, passage int")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, by a model of four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score(documents, fit(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passage")
