"""SentencePiece tokens of texts, for models of the merge type (byte-pair encoding).

Such a model joins the two neighbouring pieces whose union scores highest, again and again,
until no union is a piece.  Its result is the only cut of a text into pieces in which every two
neighbours are compatible: joined and merged anew they come out as the same two pieces.
So the text is cut from left to right:

1. an Aho-Corasick automaton finds the longest piece that starts at a place, and each piece
   knows its longest prefix that is a piece too;
2. the longest candidate that is compatible with the piece before it is taken;
3. if none is, the piece before is taken back and shortened.  A bit for each place remembers
   that no cut goes on from there, so no place is left twice and the work stays in proportion to
   the text, even if it has no spaces.

Models have no pieces that span, say, the place before a space.  There a text is parted into
stretches, and a worker remembers the tokens of those it met, up to a fixed number.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from slotwise.llm.texts import column

SPACE = "▁"         # how a model writes a space
KNOWN = 600_000          # stretches whose tokens a worker remembers
PAIRS = 200_000          # pairs of pieces of which it knows whether they are compatible
# Ways to part a text, the finest first: before spaces and between letters and other characters,
# before spaces, nowhere.  A model takes the first that parts none of its pieces.
STRETCHES = [re.compile(rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:[^\w{SPACE}]|[\d_¹²³])+|{SPACE}+"),
             re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile("(?s:.+)")]
NEVER = float("-inf")    # the score of no union
ROWS = 500               # texts that are taken from a batch at once


class PieceEncoder:
    """Encodes texts as the SentencePiece model in the file ``path`` does.

    The model must be of the merge type, spell unknown characters in bytes and have no
    pieces of the user's own or unused ones."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        self.ids = {model.id_to_piece(i): i for i in range(len(model)) if not special[i]}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)) or any(map(model.is_unused, range(len(model)))):
            raise ValueError("the model must spell unknown characters in bytes and use all pieces")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 1, -1) if piece[:k] in self.ids), piece[0])
                        for piece in self.ids}
        self.longest = max(map(len, self.ids))
        self.stretches = next(s for s in STRETCHES if all(map(s.fullmatch, self.ids)))
        self.history = lru_cache(None)(self._history)      # of pieces and single characters only
        self.compatible = lru_cache(PAIRS)(self._compatible)
        self.tokens = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """How a piece comes about from its characters: before each merge its first part, its
        last part and the union's score; at the end twice what is left, and ``NEVER``."""
        parts, steps = list(piece), []
        while True:
            unions = [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            score, k = max(unions, default=(NEVER, 0))
            steps.append((parts[0], parts[-1], score))
            if not unions:
                return steps
            parts[-k:2 - k] = [parts[-k] + parts[1 - k]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their characters are merged anew;
        for a text's first piece, with nothing before it, whether it comes about at all.
        Of equal scores the leftmost union goes first."""
        b = self.history(right)
        if b[-1][0] != right or not left:
            return b[-1][0] == right
        a = self.history(left)
        i = j = 0
        while True:
            end, begin = a[i], b[j]
            across = self.scores.get(end[1] + begin[0], NEVER)
            if across > end[2] and across >= begin[2]:
                return False
            if end[2] >= begin[2]:
                if end[2] == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def cut(self, text: str) -> list[str]:
        """The pieces, and unknown characters, that a normalised text is made of."""
        match, compatible, shorter, longest = self.automaton.iter_long, self.compatible, self.shorter, self.longest
        pieces, before, end, size = [], "", 0, len(text)
        failed = None        # a bit for each place, from the first failure on
        while end < size:
            # The longest piece that starts here, or the character if there is none.
            at = end
            stop, piece = next(match(text[at:at + longest]), (0, ""))
            if stop + 1 != len(piece):
                stop, piece = 0, text[at]
            end = at + stop + 1
            while failed and failed[end >> 3] >> (end & 7) & 1 or not compatible(before, piece):
                while end - at == 1:
                    failed = failed or bytearray(size // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    piece, end = pieces.pop(), at
                    at -= len(piece)
                    before = pieces[-1] if pieces else ""
                piece = shorter[piece]
                end = at + len(piece)
            pieces.append(piece)
            before = piece
        return pieces

    def _ids(self, stretch: str) -> bytes:
        """The ids of a stretch's tokens, which are remembered unless it is long."""
        found = b"".join([self.tokens.get(piece) or self._spelled(piece) for piece in self.cut(stretch)])
        if len(self.known) >= KNOWN:
            self.known.clear()
        if len(stretch) <= 64:
            self.known[stretch] = found
        return found

    def _spelled(self, character: str) -> bytes:
        return array("i", [self.bytes[b] for b in character.encode()]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text's tokens, as 32-bit numbers in the machine's order."""
        known, stretches = self.known, self.stretches.findall(self.model.normalize(text))
        return b"".join([known.get(s) or self._ids(s) for s in stretches])


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model.  A worker keeps one, with the stretches it knows, for its next task."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, keep: list[str], text: str = "text", decode: bool = False) -> DataFrame:
    """The columns ``keep`` of every row and ``ids``, the token ids of its text under the SentencePiece
    model in the file ``model``, which every executor can read: no begin or end ids, nothing sampled.

    A null or empty text has no tokens.  Texts are encoded whole, however long, repeated rows each for
    itself; an empty table gives an empty result.  With ``decode`` there is also ``decoded``, the text that the
    ids decode to, made in the same pass.  A kept column with the name of an added one gives way to it."""
    made = [StructField("ids", ArrayType(IntegerType())), *[StructField("decoded", StringType())] * decode]
    keep = [c for c in keep if c not in [f.name for f in made]]
    read = docs.select(*[column(c) for c in keep], column(text).cast("string").alias("_source_text"))
    schema = StructType([*read.schema.fields[:-1], *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)):
                *kept, texts = part.columns
                found = [encoder.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                back = [pa.array([encoder.model.decode(array("i", i).tolist()) if i else "" for i in found], pa.string())
                        for _ in range(decode)]
                yield pa.RecordBatch.from_arrays([*kept, ids, *back], names=schema.names)

    return read.mapInArrow(run, schema)


def decode_pieces(rows: DataFrame, model: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` of every row and ``decoded``, the text of its token ids under the
    SentencePiece model in the file ``model``.

    Null and empty lists give an empty text.  A kept column named ``decoded`` gives way to the result."""
    keep = [c for c in keep if c != "decoded"]
    read = rows.select(*[column(c) for c in keep], column(ids).cast("array<int>").alias("_source_ids"))
    schema = StructType([*read.schema.fields[:-1], StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_file=model)
        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)):
                *kept, lists = part.columns
                texts = [pieces.decode(found) if found else "" for found in lists.to_pylist()]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=schema.names)

    return read.mapInArrow(run, schema)
