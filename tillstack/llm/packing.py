"""Pack tokenised documents into training sequences of a fixed capacity.

Lengths are at most the capacity, so the corpus is first reduced to one count per length. The
planner works on these counts alone: it opens a sequence with the longest piece left and looks up
the gap among the sums of one, two and three available lengths. A combination that fills the gap
exactly is used as often as the counts allow; otherwise the longest piece that fits goes in and the
smaller gap is looked up. Pieces then find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.llm.common import byte_strings, schema_with, slices, stored, with_rank


#: Text in which Unicode's normal form and letter classes leave no doubt, and no special token is written out.
_PLAIN = re.compile("[ \t-\r!-~À-ÖØ-öø-įı-ɏ]*")
#: How the vocabulary splits lower-case text before merging: contractions, letters, one digit, other signs.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Byte-level vocabularies write a byte as itself where it is printable, and the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Words(dict):
    """Ids of the plain lower-case words met so far, each tokenised when first asked for."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        parts = _PARTS.findall(word)
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            signs = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(signs)])
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of texts, for lower-casing byte-level tokenizers whose tokens never span white space.

    Each distinct plain word is tokenised once and remembered; the memory is emptied when it holds
    `remembered` words, so it does not grow with the corpus. Other words go through the whole tokenizer.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.words = _Words(self.tokenizer.model)

    def _encode(self, text: str) -> bytes:
        if "<|" not in text and _PLAIN.fullmatch(text):
            return b"".join(map(self.words.__getitem__, text.lower().split()))
        words = [w.decode() for w in text.encode().split()]
        if len(words) > 1:
            return b"".join(map(self._encode, words))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > self.remembered:
            self.words.clear()
        return [self._encode(text.decode()) for text in texts]


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise `text`, add `end_id`, and cut documents longer than `capacity` into pieces.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids (binary,
    little-endian unsigned 32-bit). Null and empty texts give a piece that holds `end_id` alone.
    Repeated rows are tokenised each; other columns are ignored. `tokenizer_path` names a file that
    every executor has, whose tokens never span ASCII white space.
    """
    width, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _tokenizer(tokenizer_path).encode(byte_strings(batch["text"])), strict=True):
                ids += end
                rows += [(doc_id, at // width, at // 4, min(width, len(ids) - at) // 4, ids[at : at + width]) for at in range(0, len(ids), width)]
            names = ("doc_id", "piece", "start", "length", "ids")
            kinds = (batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_type}, piece int, start long, length long, ids binary")


class _Complements:
    """One, two or three available lengths with a given sum; found pairs and triples stay indexed by
    their sum until a length runs out."""

    def __init__(self, left: np.ndarray):
        self.left, self.pairs, self.triples = left, {}, {}

    def available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[n] >= k for n, k in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, ...] | None:
        known = self.pairs.get(total, ())
        if known is None or known and self.available(known):
            return known
        high = np.arange(total - 1, (total - 1) // 2, -1)
        high = high[(self.left[high] > 0) & (self.left[total - high] > (high * 2 == total))]
        self.pairs[total] = found = (int(high[0]), total - int(high[0])) if len(high) else None
        return found

    def triple(self, total: int) -> tuple[int, ...] | None:
        known = self.triples.get(total, ())
        if known is None or known and self.available(known):
            return known
        found = None
        for longest in np.flatnonzero(self.left[:total])[::-1].tolist():
            if longest * 3 < total:
                break
            rest = self.pair(total - longest) if total - longest > 1 else None
            if rest and self.available((longest, *rest)):
                found = (longest, *rest)
                break
        self.triples[total] = found
        return found

    def exact(self, total: int) -> tuple[int, ...] | None:
        if self.left[total]:
            return (total,)
        return self.pair(total) or self.triple(total)


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Plan sequences for `counts[n]` pieces of each length n from 1 to `capacity`.

    Returns rows (length, first rank, pieces, first sequence, offset), sorted: that many pieces of
    the length, from that rank on, go one each to consecutive sequences, at that offset. Every plan
    step uses up a length, so the rows follow the capacity, not the corpus.
    """
    left, placed, rows, sequence = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), [], 0
    sums = _Complements(left)
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            lengths, gap = [longest], capacity - longest
            while gap:
                fill = sums.exact(gap)
                if not fill:
                    fits = np.flatnonzero(left[: gap + 1])
                    if not len(fits):
                        break
                    fill = (int(fits[-1]),)
                for n in fill:
                    left[n] -= 1
                lengths += fill
                gap -= sum(fill)
            uses = Counter(lengths)
            times = 1 + min(int(left[n]) // k for n, k in uses.items())
            for n, k in uses.items():
                left[n] -= k * (times - 1)
            offset = 0
            for n in lengths:
                rows.append((n, placed[n], times, sequence, offset))
                placed[n] += times
                offset += n
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset, keeping the other columns.

    `pieces` has doc_id, piece and length (1 to `capacity`). Sequences hold whole pieces without
    gaps. Repeated rows get places of their own; an empty table stays empty.
    """
    pieces = stored(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length up to the capacity
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ranks of all lengths on one axis, so that one search finds every row's plan step
        shift = int(plan[:, 1].max(initial=0) + plan[:, 2].max(initial=0) + 1)
        starts = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            step = plan[np.searchsorted(starts, length * shift + rank, "right") - 1]
            out = batch.drop_columns(["rank"])
            yield out.append_column("sequence_id", pa.array(step[:, 3] + rank - step[:, 1])).append_column("offset", pa.array(step[:, 4]))

    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"])
    return ranked.mapInArrow(place, schema_with(pieces, "sequence_id long, offset long"))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Pack all documents and describe each piece by the crc32 of its ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
