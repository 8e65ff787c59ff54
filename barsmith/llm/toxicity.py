"""Tag toxic words with a linear-chain conditional random field and score documents by its marginals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import labelled_sample
from barsmith.llm.words import hash_words, lower_ascii, slices, split_words, text_bytes
from barsmith.session import ship_package

BUCKETS = 1 << 18
_TRIM = np.zeros(256, bool)
_TRIM[[ord(c) for c in ".,;:!?\"')]}*"]] = True

SPANS = "array<struct<start: long, end: long, probability: double>>"


@dataclass
class Words:
    """The words of some texts: three hashed features each, byte spans, and each text's first word."""

    features: list[np.ndarray]  # of each word, its first 4 and its first 6 bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = lower_ascii(data)
    starts, ends, first = split_words(data, offsets)
    for _ in range(2):  # punctuation that follows a word is not part of it
        ends = ends - (_TRIM[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    columns = [(hash_words(data, starts, np.minimum(ends, starts + n) if n else ends) ^ np.uint64(n)) % np.uint64(BUCKETS)
               for n in (0, 4, 6)]
    return Words([c.astype(np.int32) for c in columns], starts, ends, first)


def _odds(weights: np.ndarray, words: Words) -> np.ndarray:
    return np.exp(np.clip(sum(weights[column] for column in words.features), -30, 30))


class Chains:
    """Texts of unequal length laid out so that one step moves all of them by one word."""

    def __init__(self, first: np.ndarray):
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        self.begin, self.length = first[:-1][order], length[order]
        self.active = np.searchsorted(-self.length, -np.arange(1, self.length[0] + 1), "right") if len(length) else []

    def forward(self, odds: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Odds of state 1 at each word given the words up to it; ``t`` holds the transition weights."""
        out = np.empty(len(odds))
        now = None
        for step, n in enumerate(self.active):
            at = self.begin[:n] + step
            now = odds[at] if now is None else odds[at] * (now[:n] * t[1, 1] + t[0, 1]) / (now[:n] * t[1, 0] + t[0, 0])
            out[at] = now
        return out

    def backward(self, odds: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Odds of state 1 at each word given the words after it."""
        out = np.ones(len(odds))
        for step in range(len(self.active) - 2, -1, -1):
            at = self.begin[:self.active[step + 1]] + step
            later = odds[at + 1] * out[at + 1]
            out[at] = (t[1, 0] + t[1, 1] * later) / (t[0, 0] + t[0, 1] * later)
        return out


@dataclass
class Tagger:
    """A fitted field: feature weights, transition weights, and how marginals make a score."""

    weights: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """The probability that each word is toxic, given its whole text (forward-backward)."""
        odds = _odds(self.weights, words)
        chains = Chains(words.first)
        both = chains.forward(odds, self.transitions) * chains.backward(odds, self.transitions)
        return both / (1 + both)

    def score(self, marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(marginals, first) @ self.scale, -30, 30)))


def _evidence(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, the log of the expected number of toxic words, and the largest marginal."""
    total = np.diff(np.concatenate([[0.0], np.cumsum(marginals)])[first])
    filled = np.diff(first) > 0
    most = np.zeros(len(filled))
    if filled.any():
        most[filled] = np.maximum.reduceat(marginals, first[:-1][filled])
    return np.stack([np.ones(len(total)), np.log(np.maximum(total, 0) + 1e-3), most], 1)


def label_words(texts: list[Words], toxic: np.ndarray, least_docs: int = 6, least_ratio: float = 12.0) -> list[np.ndarray]:
    """Word labels from document labels.

    A word of a toxic document is toxic if it, or one of its beginnings, occurs in at least
    ``least_docs`` toxic documents and ``least_ratio`` times as often there as in clean ones.
    """
    counts = np.zeros((3, 2, BUCKETS))
    docs = np.split(toxic, np.cumsum([len(words.first) - 1 for words in texts])[:-1])
    for words, marks in zip(texts, docs):
        doc = np.repeat(np.arange(len(marks)), np.diff(words.first))
        for k, column in enumerate(words.features):
            pairs = np.unique(doc * BUCKETS + column)
            for mark in (0, 1):
                counts[k, mark] += np.bincount(pairs[marks[pairs // BUCKETS] == mark] % BUCKETS, minlength=BUCKETS)
    ratio = (counts[:, 1] / max(1, toxic.sum())) / ((counts[:, 0] + 0.5) / max(1, (1 - toxic).sum()))
    telling = (counts[:, 1] >= least_docs) & (ratio >= least_ratio)
    return [np.any([t[column] for t, column in zip(telling, words.features)], 0)
            & np.repeat(marks == 1, np.diff(words.first)) for words, marks in zip(texts, docs)]


class Lesson:
    """Labelled words in short chains, and the slope of their likelihood."""

    def __init__(self, words: Words, label: np.ndarray, stretch: int):
        cuts = np.union1d(words.first, np.arange(0, len(label), stretch))
        inner = np.ones(len(label), bool)  # words with a next word in their chain
        inner[cuts[1:] - 1] = False
        self.words, self.label, self.chains, self.at = words, label, Chains(cuts), np.flatnonzero(inner)
        follows = 2 * label[self.at].astype(int) + label[self.at + 1]
        self.seen = np.bincount(follows, minlength=4)

    def slope(self, weights: np.ndarray, t: np.ndarray) -> np.ndarray:
        odds = _odds(weights, self.words)
        ahead, back = self.chains.forward(odds, t), self.chains.backward(odds, t)
        miss = self.label - ahead * back / (1 + ahead * back)
        later, before = (odds * back)[self.at + 1], ahead[self.at]
        pair = np.stack([np.full(len(before), t[0, 0]), t[0, 1] * later, t[1, 0] * before, t[1, 1] * before * later])
        gain = sum(np.bincount(column, miss, BUCKETS) for column in self.words.features)
        return np.concatenate([gain, self.seen - (pair / pair.sum(0)).sum(1)])


def fit(texts: list[str], toxic: list[int], steps: int = 25, rate: float = 0.3, ridge: float = 1e-4,
        stretch: int = 200) -> Tagger:
    """Fit the field to labelled words by gradient steps (Adam) on its conditional likelihood.

    Texts are cut into stretches of at most ``stretch`` words for fitting, not for scoring.
    Without a toxic and a clean example the result scores every text 0.
    """
    toxic = np.asarray(toxic, np.int64)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    parts = [read_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in slices(offsets, 2 << 20)]
    labels = label_words(parts, toxic) if parts else []
    total = sum(int(label.sum()) for label in labels)
    if not total or toxic.all():
        return Tagger(np.full(BUCKETS, -30.0), np.ones((2, 2)), np.array([-30.0, 0, 0]))
    lessons = [Lesson(words, label, stretch) for words, label in zip(parts, labels) if len(label)]
    state, mean, square = np.zeros(BUCKETS + 4), np.zeros(BUCKETS + 4), np.zeros(BUCKETS + 4)
    for step in range(1, steps + 1):
        t = np.exp(state[-4:].reshape(2, 2))
        slope = sum(lesson.slope(state[:-4], t) for lesson in lessons) / total - ridge * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state + rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    tagger = Tagger(state[:-4], np.exp(state[-4:].reshape(2, 2)), np.zeros(3))
    x = np.concatenate([_evidence(tagger.marginals(words), words.first) for words in parts])
    for _ in range(25):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ tagger.scale, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        tagger.scale = tagger.scale + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * tagger.scale)
    return tagger


def fit_tagger(docs: DataFrame, labels: DataFrame, max_docs: int = 6_000, id_col: str = "doc_id",
               text_col: str = "text") -> Tagger:
    """Fit a tagger to at most ``max_docs`` documents that ``labels`` marks with ``label`` 1 or 0.

    The sample (see ``labelled_sample``) is small enough for one task, which returns the model.
    """
    ship_package(docs.sparkSession)

    def learn(batches):
        rows = sorted((t, y) for b in batches for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        model = fit([t for t, _ in rows], [y for _, y in rows])
        parts = (model.weights, model.transitions, model.scale)
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["w", "t", "s"])

    sample = labelled_sample(docs, labels, max_docs, id_col, text_col)
    row = sample.repartition(1).mapInArrow(learn, "w binary, t binary, s binary").first()
    weights, transitions, scale = (np.frombuffer(x) for x in row)
    return Tagger(weights, transitions.reshape(2, 2), scale)


def tag_toxicity(docs: DataFrame, tagger: Tagger, threshold: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Score each whole text and list its toxic spans.

    Returns one row per input row: the id, ``score`` from 0 to 1 and ``spans`` of the words whose
    marginal reaches ``threshold``, with offsets in characters. Null and empty texts have no spans
    and the score of a text without toxic words. Only the text decides. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tagger)
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                part, cuts = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                words = read_words(part, cuts)
                marginals = model.value.marginals(words)
                hit = np.flatnonzero(marginals >= threshold)
                chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                base = chars[cuts[np.searchsorted(words.first, hit, "right") - 1]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[words.starts[hit]] - base, pa.int64()), pa.array(chars[words.ends[hit]] - base, pa.int64()),
                     pa.array(marginals[hit])], fields=list(span))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words.first), pa.int32()), spans)
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(model.value.score(marginals, words.first)),
                                       lists], names=[id_col, "score", "spans"])

    return slim.mapInArrow(run, f"`{id_col}` {slim.schema[0].dataType.simpleString()}, score double, spans {SPANS}")
