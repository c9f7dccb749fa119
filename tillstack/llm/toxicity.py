"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences and toxic if any sentence is: its probability is the noisy-or
1 - prod(1 - p) of its sentences' probabilities. Fitting that to document labels makes sentence
scores, which then locate the offending sentences. A sentence's log-odds are the sum of weights of
its distinct words; a word's weight is that of the whole word and of its beginnings, so that unseen
inflections of a known stem count too.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstack.llm.common import byte_strings, schema_with, slices

#: Bytes to bytes: A-Z in lower case, sentence ends as line feeds, other ASCII signs and digits as spaces.
_SIGNS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 10 if b in b".!?\n\r" else 32
    for b in range(256)
)
#: Lengths in bytes of the word beginnings that are features.
_BEGINNINGS = range(4, 10)


#: -log(1 - p) at p = 0.5.
LIMIT = math.log(2)


def _features(word: bytes, mask: int) -> list[int]:
    return [zlib.crc32(word + b"$") & mask, *(zlib.crc32(word[:n]) & mask for n in _BEGINNINGS if n <= len(word))]


class _WordWeights(dict):
    """Weights of the words met so far."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.mask = weights, len(weights) - 1

    def __missing__(self, word: bytes) -> float:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = float(self.weights[_features(word, self.mask)].sum())
        return found


class SentenceModel:
    """A sentence's log-odds are `bias` and the weights of its distinct words; the log-probability that it
    is not toxic is then multiplied by `scale`, which sets where a document's score passes 0.5."""

    def __init__(self, weights: np.ndarray, bias: float, scale: float = 1.0):
        self.weights, self.bias, self.scale = weights, bias, scale

    def scorer(self):
        """A function from a text to its probability and its sentences' (start, end) where toxic alone."""
        words, bias, scale = _WordWeights(self.weights), self.bias, self.scale

        def score(text: bytes) -> tuple[float, list[tuple[int, int]]]:
            at, spans, safe = 0, [], 0.0
            for sentence in text.translate(_SIGNS).split(b"\n"):
                if found := set(sentence.split()):
                    odds = bias + sum(map(words.__getitem__, found))
                    # log(1 + exp(odds)), the sentence's part of -log(1 - p) of the document
                    part = scale * (math.exp(odds) if odds < -20 else odds if odds > 30 else math.log1p(math.exp(odds)))
                    safe += part
                    if part >= LIMIT:
                        spans.append((at, at + len(sentence)))
                at += len(sentence) + 1
            return -math.expm1(-safe), spans

        return score


def fit(texts: list[bytes], toxic: np.ndarray, bits: int = 20, rounds: int = 200, rate: float = 0.1, penalty: float = 1e-4, least: int = 10) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    Features with fewer than `least` uses are left out. With labels of one kind only the bias is fitted.
    """
    ids: dict[bytes, int] = {}
    word, sizes, sentences = array("i"), array("i"), np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        for sentence in text.translate(_SIGNS).split(b"\n"):
            if found := set(sentence.split()):
                word.extend(ids.setdefault(w, len(ids)) for w in found)
                sizes.append(len(found))
                sentences[k] += 1
    if not sizes:
        return SentenceModel(np.zeros(2), -8.0)
    mask = (1 << bits) - 1
    word, sizes = np.frombuffer(word, np.int32), np.frombuffer(sizes, np.int32)
    width = np.fromiter((1 + sum(n <= len(w) for n in _BEGINNINGS) for w in ids), np.int64, len(ids))
    feature = np.fromiter(chain.from_iterable(_features(w, mask) for w in ids), np.int32, int(width.sum()))
    del ids
    of_word, of_sentence = np.repeat(np.arange(len(width), dtype=np.int32), width), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    document = np.repeat(np.arange(len(texts)), sentences)
    uses = np.bincount(feature, np.bincount(word, minlength=len(width))[of_word], mask + 1)
    frequent = uses[feature] >= least
    names, feature = np.unique(feature[frequent], return_inverse=True)
    weighty, of_word = np.unique(of_word[frequent], return_inverse=True)
    place = np.full(len(width), -1, np.int32)
    place[weighty] = np.arange(len(weighty))
    word = place[word]
    of_sentence, word = of_sentence[word >= 0], word[word >= 0]
    weights, bias = np.zeros(len(names)), -6.0
    moment, square, bias_moment, bias_square = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    toxic = toxic.astype(bool)
    for step in range(1, rounds + 1):
        values = np.bincount(of_word, weights[feature], len(weighty))
        odds = bias + np.bincount(of_sentence, values[word], len(sizes))
        hidden = np.bincount(document, np.logaddexp(0, odds), len(texts))
        pull = np.where(toxic, -1 / np.expm1(np.maximum(hidden, 1e-9)), 1.0)
        slope = pull[document] / (1 + np.exp(-odds)) / len(texts)
        gradient = np.bincount(feature, np.bincount(word, slope[of_sentence], len(weighty))[of_word], len(names)) + penalty * weights
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        bias_moment, bias_square = 0.9 * bias_moment + 0.1 * slope.sum(), 0.99 * bias_square + 0.01 * slope.sum() ** 2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        bias -= rate * (bias_moment / (1 - 0.9**step)) / (np.sqrt(bias_square / (1 - 0.99**step)) + 1e-6)
    every = np.zeros(mask + 1, np.float32)
    every[names] = weights
    return SentenceModel(every, bias)


def calibrated(model: SentenceModel, texts: list[bytes], toxic: np.ndarray) -> SentenceModel:
    """Scale the model so that 0.5 parts other labelled texts best: in the middle of the best cuts."""
    scorer = model.scorer()
    hidden = np.array([-math.log1p(-min(scorer(t)[0], 1 - 1e-12)) for t in texts]).clip(1e-9)
    if not 0 < toxic.sum() < len(texts):
        return model
    order = np.argsort(hidden)
    values, marked = hidden[order], toxic[order].astype(bool)
    errors = np.cumsum(marked)[:-1] + np.cumsum(~marked[::-1])[::-1][1:]  # with a cut after each text but the last
    best = np.flatnonzero(errors == errors.min())
    middle = best[len(best) // 2]
    return SentenceModel(model.weights, model.bias, LIMIT / math.sqrt(values[middle] * values[middle + 1]))


def learn(docs: DataFrame, labels: DataFrame, documents: int = 12_000, size: int = 32_000_000, seed: int = 0) -> SentenceModel:
    """Fit a model on a seeded sample of at most `documents` labelled documents and `size` bytes of text, a sixth of which calibrate it.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1; null rows are left out, and a
    document labelled twice is toxic if either label says so). The sample is fitted in a task, so that
    the driver holds nothing but the weights.
    """
    marked = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marked.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(documents)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    length = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy(*order))  # over the sample alone
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("length", length).filter(F.col("length") <= size)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += byte_strings(batch["text"])
            toxic += batch["toxic"].to_pylist()
        aside, toxic = len(texts) // 6, np.array(toxic, np.int64)
        model = calibrated(fit(texts[aside:], toxic[aside:]), texts[:aside], toxic[:aside])
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.astype(np.float32).tobytes()], "bias": [float(model.bias)], "scale": [float(model.scale)]})

    one = rows.coalesce(1).sortWithinPartitions(*order).select("text", "toxic")
    model = one.mapInArrow(fitted, "weights binary, bias double, scale double").first()
    return SentenceModel(np.frombuffer(model.weights, np.float32), model.bias, model.scale)


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add score (0 to 1), predicted (1 if the score is at least 0.5) and offending, the sentences that
    are toxic by themselves. Texts without a word score 0. Null counts as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in slices(batches, "text"):
            texts = byte_strings(batch["text"])
            found = [scorer(t) for t in texts]
            scores = np.array([s for s, _ in found])
            offending = [[t[a:b].decode(errors="replace") for a, b in spans] for t, (_, spans) in zip(texts, found, strict=True)]
            yield (
                batch.append_column("score", pa.array(scores)).append_column("predicted", pa.array((scores >= 0.5).astype(np.int32)))
                .append_column("offending", pa.array(offending, pa.list_(pa.string())))
            )

    return docs.mapInArrow(rate, schema_with(docs, "score double, predicted int, offending array<string>"))
