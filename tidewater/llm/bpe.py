"""Byte-pair merges: vocabulary files, whole-piece encoding, and encoding of long byte runs by halves.

Two facts carry the exact methods built on this module:

* Texts are first split by ``PATTERN``; each match is encoded on its own.
* A token sequence is *the* encoding of its bytes exactly when every pair of
  neighbours is the encoding of that pair's bytes (`BytePairs.fits`).
"""

from __future__ import annotations

import base64
import json

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
LEAF_BYTES = 64
KEPT_PAIRS = 300_000


class BytePairs:
    """Encoder of single pieces (no splitting, no special tokens).

    ``ids`` maps token bytes to ids; ``merges`` maps a pair of tokens to its
    rank, or is None when the id of the joined bytes is the rank.
    """

    def __init__(self, ids: dict[bytes, int], merges: dict[tuple[bytes, bytes], int] | None = None) -> None:
        self.ids = ids
        self._merges = merges
        self._edges: dict[bytes, tuple[list, list]] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self.longest = max(map(len, ids))

    def _rank(self, left: bytes, right: bytes) -> int | None:
        return self.ids.get(left + right) if self._merges is None else self._merges.get((left, right))

    def merge(self, piece: bytes, whole: bool = True) -> list[bytes]:
        """Tokens of a short piece: join the neighbours of lowest rank until none is left, or two parts if not ``whole``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
        while (known := [r for r in ranks if r is not None]) and (whole or len(parts) > 2):
            i = ranks.index(min(known))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self._rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self._rank(parts[i], parts[i + 1])
        return parts

    def edges(self, token: bytes) -> tuple[list, list]:
        """The parts that stand at the token's left and right edge while it is merged, last first.

        Each comes with the rank of the merge that takes it up; the token itself is never taken up.
        """
        if (known := self._edges.get(token)) is None:
            never = len(self.ids) + 1
            known = self._edges[token] = ([(token, never)], [(token, never)])
            if len(token) > 1:
                left, right = self._halves(token)
                rank = self._rank(left, right)
                for edge, (part, rest) in zip(known, ((left, self.edges(left)[0]), (right, self.edges(right)[1]))):
                    edge += [(part, rank), *rest[1:]]
        return known

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The last two parts that merge into a token."""
        parts = self.merge(token, whole=False)
        return parts[0], parts[1]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens may stand side by side in an encoding.

        They may unless two parts that meet at the seam merge before either is
        taken up on its own side; of equal ranks the leftmost merge comes first.
        """
        if (known := self._fits.get((left, right))) is None:
            known = self._meet(left, right)
            if len(self._fits) < KEPT_PAIRS:
                self._fits[left, right] = known
        return known

    def _meet(self, left: bytes, right: bytes) -> bool:
        lefts, rights = self.edges(left)[1], self.edges(right)[0]
        i, j = len(lefts) - 1, len(rights) - 1
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self._rank(a, b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if i == j == 0:
                return True
            if a_until <= b_until:
                i -= 1
            else:
                j -= 1

    def encode(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece of any length.

        Long pieces are encoded by halves.  Halves are joined by re-encoding a
        window of tokens around the seam; it grows until both of its ends fit
        the tokens beside it, which proves that those outside stay as they are.
        """
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        middle = len(piece) // 2
        left, right = self.encode(piece[:middle]), self.encode(piece[middle:])
        reach = 1
        while True:
            before, after = left[:-reach], right[reach:]
            window = self.merge(b"".join(left[-reach:] + right[:reach]))
            if (not before or self.fits(before[-1], window[0])) and (not after or self.fits(window[-1], after[0])):
                return before + window + after
            reach *= 2


def read_file(path: str) -> bytes:
    """A vocabulary file's bytes, read where the job is planned and sent to the tasks (a few MB at most)."""
    with open(path, "rb") as file:
        return file.read()


def from_ranks(content: bytes) -> BytePairs:
    """A ``.tiktoken`` file: one base64 token and its rank per line."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies in JSON write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def from_json(content: bytes) -> tuple[BytePairs, list[str]]:
    """A byte-level BPE ``.json`` file: its encoder and the special strings it finds in texts."""
    found = json.loads(content)
    letters = _byte_letters()
    special = [token["content"] for token in found["added_tokens"]]
    raw = lambda token: bytes(letters[c] for c in token)
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in found["model"]["merges"]]
    ids = {raw(token): i for token, i in found["model"]["vocab"].items() if token not in special}
    return BytePairs(ids, {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}), special
