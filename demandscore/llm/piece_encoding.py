"""Encode texts with a SentencePiece BPE model, and decode them again.

BPE joins neighbouring pieces one by one, the best-scored piece first.  The result can be found without
replaying all of that: a row of pieces is the encoding of a text if each piece fits the one before it, that
is, if joining the characters of just these two leaves the two.  So the search goes through the text once:

* An Aho-Corasick automaton finds all pieces of the vocabulary in the text.
* From the left, the longest piece that fits its predecessor is taken.  Where none fits, the search goes back
  by one piece and tries a shorter one.
* The pieces before a position are the encoding of the text before it, so there is only one way to reach
  it.  A position from which the search had to go back is marked and never entered again.

The work is in proportion to the text, however long it is without a break.  Texts are cut where no piece of
the vocabulary could span, mostly before spaces, and what lies between two cuts is encoded once for many texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from demandscore.llm.hashing import slices

SPACE = "▁"
KEPT_UNITS, KEPT_PAIRS, LONG_UNIT = 200_000, 1 << 17, 256


class PieceEncoder:
    """Encodes texts with the BPE model in the file ``path``, which must be able to fall back on bytes."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, size)):
            raise ValueError(f"{path} has no pieces for single bytes")
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        ids = {self.model.id_to_piece(i): i for i in size if not any(kind(i) for kind in special)}
        self.costs = {piece: -self.model.get_score(i) for piece, i in ids.items()}
        self.packed = {piece: np.array([i], np.int32).tobytes() for piece, i in ids.items()}
        self.end = np.array([self.model.eos_id()], np.int32).tobytes()
        joined = [piece for piece in ids if len(piece) > 1]
        letters = set().union(*joined)
        self.pieces, every = ahocorasick.Automaton(), letters.union(ids)
        for piece in every:
            self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        #: The longest piece that each piece begins with, itself aside.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in every), "") for piece in every}
        # Pieces that hold a space after another character would span the cut before a space.
        before_space = "" if any(SPACE in piece.lstrip(SPACE) for piece in joined) else SPACE
        inner = "".join(map(re.escape, sorted(letters - {before_space})))
        self.units = re.compile(f"{before_space}*[{inner}]+|{SPACE}+|." if before_space else f"[{inner}]+|.", re.DOTALL) if joined else re.compile(".", re.DOTALL)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.merges, self.fits = lru_cache(None)(self._merges), lru_cache(KEPT_PAIRS)(self._fits)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and an end id, as 32-bit integers."""
        if len(self.known) > KEPT_UNITS:  # units that come up again move on, the others go at the next turn
            self.known, self.older = {}, self.known
        split = [self.units.findall(self.model.normalize(text)) for text in texts]
        new = set().union(*split).difference(self.known)
        for unit in new:
            self.known[unit] = self.older.get(unit) or b"".join(map(self._id, self.pieces_of(unit)))
        encoded = [b"".join(map(self.known.__getitem__, units)) + self.end for units in split]
        for unit in new:
            if len(unit) > LONG_UNIT:
                del self.known[unit]
        return encoded

    def _id(self, piece: str) -> bytes:
        """The id of a piece; of its bytes if it is a character outside the vocabulary."""
        if piece not in self.packed:
            return np.array([self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()], np.int32).tobytes()
        return self.packed[piece]

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How the characters of ``piece`` become one: best score first, then leftmost.

        Gives the cost of each join and the first and last part before it, then those of the end.  None if they
        don't become one.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            cost, at = min((self.costs.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == math.inf:
                return None
            steps.append((cost, parts[0], parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*steps, (math.inf, piece, piece)]

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or stand first if that is empty: no join across the two comes first."""
        right, left = self.merges(piece), self.merges(before) if before else [(math.inf, "", "")]
        if not (left and right):
            return False
        i = j = 0
        while True:
            (left_cost, _, last), (right_cost, first, _) = left[i], right[j]
            across = self.costs.get(last + first, math.inf) if before else math.inf
            if across < left_cost and across <= right_cost:
                return False
            if left_cost <= right_cost:
                i += 1
            else:
                j += 1
            if i == len(left) or j == len(right):
                return True

    def pieces_of(self, text: str) -> list[str]:
        """The pieces of a normalised text of any length."""
        if len(text) == 1:
            return [text]
        longest = [0] * len(text)  # of the pieces that start at each character
        for last, length in self.pieces.iter(text):
            longest[last + 1 - length] = length
        failed, fits, shorter = bytearray(len(text) + 1), self.fits, self.shorter
        found, before, at = [], "", 0
        piece = text[: longest[0]]
        while True:
            while piece and (failed[at + len(piece)] or not fits(before, piece)):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                before = piece
                at += len(piece)
                if at == len(text):
                    return found
                piece = text[at : at + longest[at]]
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                piece, before = shorter[piece], found[-1] if found else ""


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process; later tasks start with what earlier ones met."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode each row of ``docs(doc_id, text)``: returns ``doc_id`` and ``ids``, the text's ids and an end id.

    ``model`` is the file of a SentencePiece BPE model with pieces for bytes; every executor must be able to read
    it.  The ids are those that the SentencePiece library gives.  A null or empty text has only the end id.  Other
    columns are ignored; doc_id is passed on as it is, null or repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in slices(batch):
                found = encoder(part["text"].fill_null("").to_pylist())
                edges = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(pa.array(edges, pa.int32()), ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Replace the column ``ids`` by ``text``, what the ids stand for; all other columns stay.

    Null or no ids give an empty text; ids that stand for no text, such as the end id, add nothing.
    """
    others = [c for c in encoded.columns if c != "ids"]
    schema = T.StructType([*(encoded.schema[c] for c in others), T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_file=model)
        for batch in batches:
            ends = np.cumsum(batch["ids"].value_lengths().fill_null(0))
            texts = [decoder.decode(ids.tolist()) if len(ids) else "" for ids in np.split(np.asarray(batch["ids"].flatten()), ends[:-1])] if len(ends) else []
            yield pa.record_batch([*(batch[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    return encoded.select(*map(F.col, others), "ids").mapInArrow(decode, schema)
