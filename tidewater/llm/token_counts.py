"""Exact token counts at every prefix of a text.

The count at a prefix is the number of tokens the prefix would have if it were
encoded alone.  It comes from a dynamic programme over each piece of the text:
the last token at position i is the one vocabulary entry that ends there and
fits the last token of the prefix before it, so ``count[i] = count[i - len] + 1``.
Truncation and budget questions are then look-ups, with no second encoding.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import bpe

# Pieces as the tokenizer cuts them, but a run of white space stays with the piece after it:
# where a prefix ends inside the run, the run is cut in another way than in the whole text.
WORD = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SHORT = r"'s|'t|'re|'ve|'m|'ll|'d"
UNITS = regex.compile(rf"{SHORT}|{WORD}|\s+(?!\S)(?:{WORD}|\s(?:{SHORT}|{WORD}))?|\s+")
KEPT_UNITS = 400_000
ROWS_CHARS = 4_000_000


def piece_counts(pairs: bpe.BytePairs, piece: bytes) -> list[int]:
    """Token counts at every byte prefix of one piece, the empty one included."""
    counts, last, start = [0], [b""], 0
    for end in range(1, len(piece) + 1):
        # Exactly one token fits; most often it is the one before, longer by a byte, or a new one.
        for start in (start, end - 1, *range(max(0, end - pairs.longest), end - 1)):
            token = piece[start:end]
            if token in pairs.ids and (not start or pairs.fits(last[start], token)):
                break
        counts.append(counts[start] + 1)
        last.append(token)
    return counts


class _UnitSteps(dict):
    """Changes of the count at each character of a unit, as int32 bytes; frequent units are kept."""

    def __init__(self, pairs: bpe.BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, unit: str) -> bytes:
        counts = [0]
        for piece in bpe.SPLIT.findall(unit):
            after = piece_counts(self.pairs, piece.encode())
            if piece in ("'re", "'ve", "'ll"):  # cut short, a contraction is a quote and a letter
                after[2] = 2
            if not piece.isascii():
                after = [after[end] for end in accumulate((len(c.encode()) for c in piece), initial=0)]
            before = counts[-1]
            counts += [before + tokens for tokens in after[1:]]
        spaces = len(unit) - len(unit.lstrip())
        if 1 < spaces < len(unit):  # the whole run, when the prefix ends with it, is one piece
            counts[spaces] = piece_counts(self.pairs, unit[:spaces].encode())[-1]
        steps = array("i", map(sub, counts[1:], counts)).tobytes()
        if len(self) < KEPT_UNITS and len(unit) <= 32:
            self[unit] = steps
        return steps


@lru_cache(maxsize=1)
def _steps(vocabulary: bytes) -> tuple[_UnitSteps, list[str]]:
    """The units of a vocabulary file and its special strings; a Python worker keeps them from task to task."""
    pairs, special = bpe.from_json(vocabulary)
    return _UnitSteps(pairs), special


def _counts(text: str, steps: _UnitSteps, special: list[str]) -> np.ndarray:
    """Counts after 1, 2, ... characters of a text; a whole special string is one token."""
    cuts = regex.split("|".join(map(regex.escape, special)), text) if special else [text]
    if len(cuts) == 1:
        return np.cumsum(np.frombuffer(b"".join(map(steps.__getitem__, UNITS.findall(text))), np.int32), dtype=np.int32)
    found, base, at = [], 0, 0
    for cut in cuts:
        at += len(cut)
        name = next((s for s in special if text.startswith(s, at)), "") if at < len(text) else ""
        ordinary = _counts(cut + name[:-1], steps, []) + base
        found.append(ordinary)
        if name:
            base = (ordinary[len(cut) - 1] if cut else base) + 1
            found.append(np.array([base], np.int32))
            at += len(name)
    return np.concatenate(found)


def prefix_token_counts(
    documents: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``text`` and ``prefix_tokens``: the token count after 0, 1, 2, ... characters.

    ``vocabulary`` is a byte-level BPE ``.json`` file; special strings inside a
    text count as one token, none is added.  Null texts count as empty
    (``[0]``); every input row gives one row, repeated ones too; other columns
    are left out.  Nothing is shuffled: memory is bounded by the longest text.
    """
    content = documents.sparkSession.sparkContext.broadcast(bpe.read_file(vocabulary))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, special = _steps(content.value)
        zero = np.zeros(1, np.int32)
        for batch in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                held += [zero, _counts(text.as_py(), steps, special)]
                size += len(held[-1])
                if size > ROWS_CHARS or i + 1 == len(batch):
                    ends = np.cumsum([0] + [1 + len(c) for c in held[1::2]], dtype=np.int32)
                    counts = pa.ListArray.from_arrays(ends, np.concatenate(held))
                    part = batch.slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, counts], ["id", "text", "prefix_tokens"])
                    first, held, size = i + 1, [], 0

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, text string, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda tokens, length: F.when(tokens <= budget, length)))


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokens = total_tokens(F.col("prefix_tokens")).cast("long")
    return prefix_token_counts(documents, vocabulary).select(
        F.col("id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
        (tokens > limit).alias("over_limit"),
    )
