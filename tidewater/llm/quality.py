"""Quality scores by co-training a text classifier and a page-metadata classifier.

The text view sees which bytes follow each other and how much is repeated; the
metadata view sees source, language and layout.  Each is a logistic regression.
Over several rounds each labels the documents it is surest about for the other;
then both are calibrated on labelled documents set aside and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.learning import fit_logistic, sample
from tidewater.llm.tables import written

PAIRS = 1024
PLACES = 64
PIECE = 1 << 20
WINDOW = 500
LOGITS = ["by_text", "by_metadata"]


def text_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and of words that repeat the word before or any other.

    Other words are those of the same `WINDOW` words: over a whole text the share of repeated words grows with its length.
    """
    found = np.zeros(PAIRS + 2, np.float32)
    data = np.frombuffer(text.encode(), np.uint8)
    for start in range(0, len(data) - 1, PIECE):  # long texts piece by piece, to bound memory
        part = data[start : start + PIECE + 1].astype(np.uint16)
        found[:PAIRS] += np.bincount((part[:-1] * 31 + part[1:]) % PAIRS, minlength=PAIRS)
    words = text.split()
    found[:PAIRS] /= max(1, len(data) - 1)
    found[PAIRS] = sum(map(eq, words, words[1:])) / max(1, len(words))
    different = sum(len(set(words[start : start + WINDOW])) for start in range(0, len(words), WINDOW))
    found[PAIRS + 1] = len(words) > 50 and 1 - different / len(words)
    return np.sqrt(found) * 4


def metadata_view(source: str | None, language: str | None, text: str) -> np.ndarray:
    """Hashed source and language, and steps of text length and line length."""
    found = np.zeros(3 * PLACES, np.float32)
    lines = text.count("\n") + 1
    found[zlib.crc32(f"source {source}".encode()) % PLACES] = 1
    found[PLACES + zlib.crc32(f"language {language}".encode()) % PLACES] = 1
    found[2 * PLACES + min(31, len(text).bit_length())] = 1
    found[2 * PLACES + 32 + min(31, (len(text) // lines).bit_length())] = 1
    return found


def _views(source: str | None, language: str | None, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    return text_view(text or ""), metadata_view(source, language, text or "")


def _with_one(views: np.ndarray) -> np.ndarray:
    return np.hstack([views, np.ones((len(views), 1), np.float32)])


def co_train(labelled: list, surest: Callable[[list[np.ndarray]], list] | None = None, rounds: int = 2) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views and of their combination.

    ``labelled`` holds rows of ``source``, ``lang``, ``text`` and ``label``.  In
    each round ``surest`` takes the weights of both views and returns, for each
    view, documents that the other view is sure about, as (view, label,
    features); the view is fitted again with them.
    """
    views = [np.stack(v) for v in zip(*(_views(r.source, r.lang, r.text) for r in labelled))]
    labels = np.array([r.label for r in labelled])
    aside = np.arange(len(labels)) % 4 == 0
    weights = [fit_logistic(v[~aside], labels[~aside]) for v in views]
    for _ in range(rounds if surest else 0):
        given = surest(weights)
        for i, known in enumerate(views):
            more = [(label, features) for view, label, features in given if view == i]
            both = np.vstack([known[~aside], *(features for _, features in more)])
            weights[i] = fit_logistic(both, np.concatenate([labels[~aside], [label for label, _ in more]]))
    logits = np.stack([_with_one(v[aside]) @ w for v, w in zip(views, weights)], axis=1)
    return weights, fit_logistic(logits, labels[aside], penalty=1e-2)


def view_logits(documents: DataFrame, carried: Column, weights: list[np.ndarray]) -> DataFrame:
    """``document`` (the struct ``carried``) and what each view makes of every row: ``by_text`` and ``by_metadata``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [float(view @ w[:-1] + w[-1]) for view, w in zip(_views(source.as_py(), language.as_py(), text.as_py()), weights)]
                for source, language, text in zip(*(batch.column(name) for name in ("source", "lang", "text")))
            ]
            columns = [pa.array([row[i] for row in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("document"), *columns], ["document", *LOGITS])

    rows = documents.select(carried.alias("document"), "source", "lang", "text")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {kind}, by_text double, by_metadata double")


def surest_documents(
    documents: DataFrame, weights: list[np.ndarray], most: int, labelled: DataFrame | None = None
) -> list[tuple[int, int, np.ndarray]]:
    """For each view the documents that the other view is surest about, as (view, label, features of the view).

    All documents are scored, and those named in ``labelled`` (``doc_id``) are left
    out by their ids, so that no text is moved.  At most ``most`` for each view and label, those
    with the clearest scores, and sure to 95 %, come back, as feature vectors.
    """
    identified = documents.where("doc_id is not null")
    scored = written(view_logits(identified, F.struct("doc_id"), weights).select("document.doc_id", *LOGITS), "view-scores")
    scored = scored if labelled is None else scored.join(labelled, "doc_id", "left_anti")
    chosen = []
    for view, judge in enumerate(reversed(LOGITS)):
        for label, sign in ((0, -1), (1, 1)):
            clear = scored.where(sign * F.col(judge) >= float(np.log(19))).orderBy(-sign * F.col(judge), F.xxhash64("doc_id"), "doc_id")
            chosen.append(clear.limit(most).select("doc_id", F.lit(view).alias("view"), F.lit(label).alias("label")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for source, language, text, view in zip(*(batch.column(name).to_pylist() for name in ("source", "lang", "text", "view"))):
                found.append((text_view(text or "") if view == 0 else metadata_view(source, language, text or "")).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("view"), batch.column("label"), pa.array(found, pa.binary())], ["view", "label", "features"])

    rows = identified.join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id").select("source", "lang", "text", "view", "label")
    found = rows.mapInArrow(features, "view int, label int, features binary").limit(8 * most).collect()
    return [(r.view, r.label, np.frombuffer(r.features, np.float32)) for r in found]


def quality(documents: DataFrame, labels: DataFrame, *, per_class: int = 2000, most: int = 250, max_chars: int = 20_000) -> DataFrame:
    """All columns of ``documents`` in ``document``, with ``quality_score`` (0 to 1, higher is better).

    The classifiers learn from at most ``per_class`` labelled documents of each
    class, of up to ``max_chars`` characters.  In each round they score all
    documents without a label and exchange the ``most`` surest of each class.
    Whole texts of any length are scored.  Null texts count as empty, null sources and
    languages are values of their own.  Without usable labels every score is 0.5.
    """
    learned = sample(documents, labels, "quality", per_class, max_chars)
    known = labels.where("quality is not null").select("doc_id")
    if len({row.label for row in learned}) == 2:
        weights, combined = co_train(learned, lambda now: surest_documents(documents, now, most, known))
    else:
        weights, combined = [np.zeros(PAIRS + 3), np.zeros(3 * PLACES + 1)], np.zeros(3)
    by_text, by_metadata, constant = map(float, combined)
    logit = by_text * F.col("by_text") + by_metadata * F.col("by_metadata") + constant
    return view_logits(documents, F.struct("*"), weights).select("document", (1 / (1 + F.exp(-logit))).alias("quality_score"))


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return quality(documents, labels).where(F.col("quality_score") >= least).select("document.*")


def quality_scores(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Score of every document and whether it is accepted."""
    narrow = documents.select("doc_id", "source", "lang", "text")
    score = F.col("quality_score")
    return quality(narrow, labels).select("document.doc_id", score, (score >= least).alias("accepted"))
