"""Byte-level BPE encoding and decoding by tree reduction.

Encodings under "join and repair the seam" form a monoid, so a text is encoded
by halves.  The cut into pieces only looks two characters past a piece, so when
two halves meet, a window around the seam is cut again and grows until one of
its boundaries falls on one of the right half's; everything outside is proven
to stay.  Pieces longer than a few dozen bytes are encoded by halves as well
(`bpe.BytePairs.encode`).  Decoding joins the bytes of runs of ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import bpe

LEAF_CHARS = 8192
LOOKAHEAD = 2
KEPT_PIECES = 400_000
BATCH_TOKENS = 2_000_000


def cut(text: str) -> list[str]:
    """The pieces of a text that are encoded separately, found by halves."""
    if len(text) <= LEAF_CHARS:
        return bpe.SPLIT.findall(text)
    middle = len(text) // 2
    return join(cut(text[:middle]), cut(text[middle:]))


def join(left: list[str], right: list[str]) -> list[str]:
    """Pieces of two neighbouring texts as one text's: only those near the seam are cut anew."""
    reach = 2
    while True:
        tail = "".join(left[-reach:])
        window = tail + "".join(right[:reach])
        again = bpe.SPLIT.findall(window)
        if reach >= len(left) and reach >= len(right):
            return again
        theirs = {end: i for i, end in enumerate(accumulate(map(len, right[:reach]), initial=len(tail)))}
        if len(tail) >= LOOKAHEAD or reach >= len(left):
            for i, end in enumerate(accumulate(map(len, again)), 1):
                if end in theirs and end + LOOKAHEAD <= len(window):
                    return left[:-reach] + again[:i] + right[theirs[end] :]
        reach *= 2


class _PieceIds(dict):
    """Token ids of a piece, as int32 bytes; frequent pieces are kept."""

    def __init__(self, pairs: bpe.BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([self.pairs.ids[token] for token in self.pairs.encode(piece.encode())], np.int32).tobytes()
        if len(self) < KEPT_PIECES and len(piece) <= 32:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _tables(ranks: bytes) -> tuple[_PieceIds, dict[int, bytes]]:
    """The ids of pieces and the bytes of ids for a ranks file; a Python worker keeps them from task to task."""
    pairs = bpe.from_ranks(ranks)
    return _PieceIds(pairs), dict(zip(pairs.ids.values(), pairs.ids.keys()))


def encode(documents: DataFrame, ranks: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``token_ids`` of every text, and ``decoded``: the bytes that the ids stand for.

    ``ranks`` is a ``.tiktoken`` file.  Null and empty texts have no ids; special
    strings are ordinary text.  Every input row gives one row, repeated ones
    too; other columns are left out.  Nothing is shuffled: memory is bounded by
    the longest text.
    """
    content = documents.sparkSession.sparkContext.broadcast(bpe.read_file(ranks))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = _tables(content.value)
        names = ["id", "token_ids", "decoded"]
        for batch in batches:
            first, held, decoded, size = 0, [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.frombuffer(b"".join(map(known.__getitem__, cut(text.as_py()))), np.int32)
                held.append(ids)
                decoded.append(decode(ids, tokens))
                size += len(ids)
                if size > BATCH_TOKENS or i + 1 == len(batch):
                    ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(ends, np.concatenate(held))
                    column = batch.column(0).slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([column, lists, pa.array(decoded, pa.binary())], names)
                    first, held, decoded, size = i + 1, [], [], 0

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, token_ids array<int>, decoded binary")


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The bytes of a list of ids, joined up a tree."""
    if len(ids) <= LEAF_CHARS:
        return b"".join(map(tokens.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return decode(ids[:middle], tokens) + decode(ids[middle:], tokens)


def encoding_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    return encode(documents, ranks).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
