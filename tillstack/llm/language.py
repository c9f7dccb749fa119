"""Language identification with a string kernel.

Two texts are as alike as the number of byte n-grams (1 to 3 bytes) present in both, over the
geometric mean of their own numbers. Landmark texts turn that kernel into a few features
(Nystroem), on which one ridge regression per language is fitted. A batch of texts is scored by two
matrix products: presences by landmarks, and similarities by weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import byte_strings, schema_with, slices, with_rank

#: Prediction for a text without a letter.
UNDETERMINED = "und"


def _codes(text: bytes) -> np.ndarray:
    """Codes of all n-grams, each length with numbers of its own."""
    x = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    two = (x[:-1] << 8) | x[1:]
    return np.concatenate([x, two + 256, ((two[:-1] << 8) | x[2:]) + 65792]) if len(x) > 2 else np.concatenate([x, two + 256])


class KernelModel:
    """`grams`: sorted codes of the landmarks' n-grams; `landmarks`: their presence; `weights`: by landmark and language."""

    def __init__(self, grams: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, languages: list[str]):
        self.grams, self.landmarks, self.weights, self.languages = grams, landmarks, weights, languages

    def presence(self, texts: list[bytes]) -> np.ndarray:
        if not hasattr(self, "column"):
            self.column = np.full(65792 + (1 << 24), len(self.grams), np.int32)
            self.column[self.grams] = np.arange(len(self.grams))
        found = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(found, texts, strict=True):
            row[self.column[_codes(text)]] = 1
        return found[:, :-1]

    def similarity(self, presence: np.ndarray) -> np.ndarray:
        norms = np.sqrt(np.outer(presence.sum(1), self.landmarks.sum(1)))
        return presence @ self.landmarks.T / np.maximum(norms, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.similarity(self.presence(texts)) @ self.weights

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "column"}


def fit(texts: list[bytes], languages: list[str], landmarks: int = 128, ridge: float = 1e-3) -> KernelModel:
    """Fit on labelled texts; the first `landmarks` of them, languages taking turns, are the landmarks."""
    names = sorted(set(languages))
    by_language = {n: [t for t, x in zip(texts, languages, strict=True) if x == n] for n in names}
    turns = [by_language[n][k] for k in range(landmarks) for n in names if k < len(by_language[n])][:landmarks]
    grams = np.unique(np.concatenate([_codes(t) for t in turns])) if turns else np.zeros(0, np.int32)
    model = KernelModel(grams, np.zeros((0, len(grams)), np.float32), np.zeros((0, len(names))), names)
    if not turns:
        return model
    model.landmarks = model.presence(turns)
    values, vectors = np.linalg.eigh(model.similarity(model.landmarks).astype(float))
    large = values > 1e-6 * values[-1]
    to_features = vectors[:, large] / np.sqrt(values[large])
    features = np.concatenate([model.similarity(model.presence(texts[k : k + 500])) for k in range(0, len(texts), 500)]) @ to_features
    goals = np.array([[x == n for n in names] for x in languages], float)
    # each language weighs the same, however many samples it has
    share = (1 / goals.sum(0))[goals.argmax(1)][:, None]
    fitted = np.linalg.solve(features.T @ (features * share) + ridge * np.eye(features.shape[1]), features.T @ (goals * share))
    model.weights = to_features @ fitted
    return model


def learn(docs: DataFrame, per_language: int = 400, seed: int = 0, landmarks: int = 128) -> KernelModel:
    """Fit on a seeded sample of at most `per_language` documents of each language.

    `docs` has doc_id, text and lang; rows with a null among them are left out.
    """
    usable = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    sample = with_rank(usable.select("doc_id", "lang"), ["lang"], ["doc_id"], seed).filter(F.col("rank") < per_language)
    rows = usable.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("rank", "doc_id").select("text", "lang").toArrow()
    return fit(byte_strings(rows["text"]), rows["lang"].to_pylist(), landmarks)


def predict(docs: DataFrame, model: KernelModel) -> DataFrame:
    """Add lang_pred and score (0 to 1). Null texts and texts without a letter get `und` and 0, as does
    every text when the model has learned no language."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_ascii_letter = re.compile(rb"[A-Za-z]").search
        for batch in slices(batches, "text", 1_000_000):
            texts = byte_strings(batch["text"])
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model.languages:
                found = model.scores(texts)
                for k, text in enumerate(texts):
                    if has_ascii_letter(text) or any(map(str.isalpha, text.decode())):
                        best = int(found[k].argmax())
                        languages[k], scores[k] = model.languages[best], min(1.0, max(0.0, float(found[k, best])))
            yield batch.append_column("lang_pred", pa.array(languages, pa.string())).append_column("score", pa.array(scores))

    return docs.mapInArrow(name, schema_with(docs, "lang_pred string, score double"))
