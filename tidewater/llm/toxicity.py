"""Toxicity scores by a convolutional text classifier.

Words are hashed to embeddings; filters of several widths slide over the whole
text and the strongest answer of each filter decides.  The network is trained
in numpy on a bounded sample.  A filter is linear, so its answer for a word at
each of its places is a table; scoring only adds table rows and takes maxima.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.learning import sample, sigmoid

HASHES = 1 << 22
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
STEM = 4
WORDS = re.compile(r"[^\W_]+")
# Frequent words that tell the language of a text.
FREQUENT = {
    "en": "the and of to that is was with for it",
    "de": "der die und das ist nicht mit ein den von",
    "fr": "le les des et est une dans que pour sur",
    "es": "el los las que en una por con se del",
}


class Buckets(dict):
    """Bucket of each frequent word; other words share that of their first letters, if these are frequent, or 0."""

    def __missing__(self, word: str) -> int:
        return self.get(word[:STEM] + "-", 0)


class Network:
    """The classifier: embeddings, filters, output weights, and a threshold for each detected language."""

    def __init__(self, words: Buckets, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.words = words
        self.embedding = random.normal(0, 0.3, (1 + max(words.values(), default=0), SIZE)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = random.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(FREQUENT) + 1)
        self.frequent = [{words[w] for w in text.split() if w in words} for text in FREQUENT.values()]

    def ids(self, text: str) -> np.ndarray:
        """Buckets of the words; bucket 0 means nothing."""
        found = WORDS.findall(text.lower())
        return np.fromiter(map(self.words.__getitem__, found), np.int32, len(found))

    def tables(self) -> list[list[np.ndarray]]:
        """For each filter width and place in the window, the answers to every word."""
        return [[self.embedding @ place for place in filters] for filters in self.filters]

    def answers(self, ids: np.ndarray, tables: list[list[np.ndarray]]) -> Iterator[np.ndarray]:
        """Answers of the filters at every position, width by width; short texts are padded."""
        for places in tables:
            padded = np.concatenate([ids, np.zeros(max(len(places) - 1, len(places) - len(ids)), np.int32)])
            length = len(padded) - len(places) + 1
            yield sum(table[padded[i : i + length]] for i, table in enumerate(places))

    def language(self, ids: np.ndarray) -> int:
        """Index of the language with most frequent words; the last index if there are none."""
        counts = np.bincount(ids, minlength=len(self.embedding))
        votes = [sum(counts[i] for i in words) for words in self.frequent]
        return int(np.argmax(votes)) if max(votes) else len(votes)

    def logit(self, ids: np.ndarray, tables: list[list[np.ndarray]]) -> float:
        """The output before calibration."""
        pooled = np.stack([answer.max(axis=0) for answer in self.answers(ids, tables)])
        return float((np.maximum(pooled, 0) * self.output).sum() + self.bias[0])

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 7, batch: int = 64, seed: int = 7) -> None:
        """Adam on mini-batches; only the winning window of each filter carries a gradient."""
        random = np.random.default_rng(seed)
        values = [self.embedding, *self.filters, self.output, self.bias]
        means, spreads = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                step += 1
                slopes, tables = [np.zeros_like(v) for v in values], self.tables()
                for i in order[start : start + batch]:
                    self._add_slopes(slopes, texts[i], labels[i], tables, min(batch, len(order)))
                slopes[0][0] = 0
                for value, slope, mean, spread in zip(values, slopes, means, spreads):
                    mean += 0.1 * (slope - mean)
                    spread += 0.01 * (slope**2 - spread)
                    value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)

    def _add_slopes(self, slopes: list, ids: np.ndarray, label: int, tables: list, batch: int) -> None:
        best = [answer.argmax(axis=0) for answer in self.answers(ids, tables)]
        padded = np.concatenate([ids, np.zeros(max(WIDTHS), np.int32)])
        windows = [padded[at[:, None] + np.arange(width)] for at, width in zip(best, WIDTHS)]  # filter, place
        inputs = [self.embedding[window] for window in windows]  # filter, place, embedding
        pooled = np.stack([np.einsum("fwd,wdf->f", x, filters) for x, filters in zip(inputs, self.filters)])
        error = (sigmoid((np.maximum(pooled, 0) * self.output).sum() + self.bias[0]) - label) / batch
        slopes[-1] += error
        slopes[-2] += error * np.maximum(pooled, 0)
        back = error * self.output * (pooled > 0)
        for i, (window, x) in enumerate(zip(windows, inputs)):
            slopes[1 + i] += np.einsum("f,fwd->wdf", back[i], x)
            np.add.at(slopes[0], window, np.einsum("f,wdf->fwd", back[i], self.filters[i]))

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """For each detected language, the threshold with the fewest errors, halfway between its neighbours."""
        tables = self.tables()
        logits = np.array([self.logit(ids, tables) for ids in texts])
        languages = np.array([self.language(ids) for ids in texts])
        for i in range(len(self.thresholds)):
            own = languages == i if 0 < labels[languages == i].sum() < (languages == i).sum() else np.full(len(texts), True)
            order = np.argsort(logits[own])
            sorted_logits, sorted_labels = logits[own][order], labels[own][order]
            errors = np.cumsum(sorted_labels) + (1 - sorted_labels).sum() - np.cumsum(1 - sorted_labels)
            if len(errors) > 1:
                least = np.flatnonzero(errors[:-1] == errors[:-1].min())
                cut = least[len(least) // 2]
                self.thresholds[i] = (sorted_logits[cut] + sorted_logits[cut + 1]) / 2


def fit(rows: list, word_documents: int = 60, stem_documents: int = 5) -> Network:
    """A network from rows with ``text`` and ``label``; every fifth row is kept for the thresholds.

    Words found in ``word_documents`` rows and first letters found in ``stem_documents`` are hashed to
    buckets; only used buckets are stored.
    """
    seen = Counter()
    for row in rows:
        found = set(WORDS.findall(row.text.lower()))
        seen.update(found | {word[:STEM] + "-" for word in found})
    common = {name for name, n in seen.items() if n >= (stem_documents if name[-1] == "-" else word_documents)} | {w for t in FREQUENT.values() for w in t.split()}
    hashes = {name: zlib.crc32(name.encode()) % HASHES for name in common}
    places = {value: i for i, value in enumerate(sorted(set(hashes.values())), 1)}
    network = Network(Buckets({name: places[value] for name, value in hashes.items()}))
    texts, labels = [network.ids(row.text) for row in rows], np.array([row.label for row in rows], np.int64)
    if len(set(labels)) < 2:  # nothing to learn: every score is the middle
        network.output[:] = 0
        return network
    aside = np.arange(len(rows)) % 5 == 0
    pick = lambda chosen: [texts[i] for i in np.flatnonzero(chosen)]
    network.train(pick(~aside), labels[~aside])
    network.calibrate(pick(aside), labels[aside])
    return network


def toxicity(documents: DataFrame, labels: DataFrame, *, per_class: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) for every row.

    The network learns from at most ``per_class`` labelled documents of each
    class, of up to ``max_chars`` characters, none of which is held out; whole
    texts of any length are scored, from their words alone.  Null texts count as
    empty and get the score of no words; a null id is not held out.  Without
    usable labels every score is 0.5.
    """
    crc = lambda column: F.crc32(F.col(column).cast("string").cast("binary"))
    held_out = F.coalesce(crc("doc_id") % 5 == 0, F.lit(False))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    network = documents.sparkSession.sparkContext.broadcast(fit(sample(texts, labels, "toxic", per_class, max_chars, ~held_out)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        tables = model.tables()
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                ids = model.ids(text.as_py())
                scores.append(float(sigmoid(model.logit(ids, tables) - model.thresholds[model.language(ids)])))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.withColumn("held_out", held_out).mapInArrow(score, f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
