"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves of some thousand characters, at places where a space or
line feed follows a word.  No token spans such a place, and what stands on one
side doesn't change the tokens of the other, so a text's count is the sum over its
leaves.  The sums are kept as a binary tree.  An edit encodes the leaves that
it touches, with one character of context on each side, and corrects the sums above
them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.llm.texts import column

LEAF = 1_000             # characters of a leaf, up to its next safe end
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SAFE = re.compile(r"[!-~\w](?=[ \n])")


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[str], int]:
    """Counts a text's tokens under the byte-pair ranks in the file ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


class Tree:
    """Characters and tokens below each node; node k has children 2k and 2k + 1,
    leaves follow the ``width`` inner nodes."""

    def __init__(self, text: str, count: Callable[[str], int], leaf: int = LEAF):
        parts, at = [], 0
        while at < len(text):
            safe = _SAFE.search(text, at + leaf - 1)
            end = safe.end() if safe else len(text)
            parts.append((end - at, count(text[at:end])))
            at = end
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        self.chars = [0] * self.width + [c for c, _ in parts] + [0] * (self.width - len(parts))
        self.tokens = [0] * self.width + [t for _, t in parts] + [0] * (self.width - len(parts))
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, put: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``put``: the new text, and how many
        of its characters were encoded."""
        changed = text[:start] + put + text[end:]
        first, begin = self._leaf(max(0, start - 1))
        last, stop = self._leaf(min(max(0, len(text) - 1), end))
        stop += self.chars[last] + len(changed) - len(text)
        for node in range(first, last + 1):
            self.chars[node] = self.tokens[node] = 0
        self.chars[first], self.tokens[first] = stop - begin, count(changed[begin:stop])
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2
        return changed, stop - begin


def edited_token_counts(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text",
                        edits: str = "edits") -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` is an array of structs (start, stop, put), applied in order, each to
    the text that the ones before have left; starts and stops count characters and are
    moved into the text where they lie outside.  Returns ``id``, ``tokens_before``,
    ``tokens_after``, ``chars_after`` and ``chars_encoded``, the characters that the edits
    had encoded again.  Null texts are empty, null edits and null fields change nothing.
    ``ranks`` is the path of a rank file that every executor can read.
    """
    read = docs.select(
        column(id).alias("id"), column(text).cast("string").alias("text"),
        F.transform(column(edits), lambda e: F.struct(
            e["start"].cast("long").alias("start"), e["stop"].cast("long").alias("stop"),
            e["put"].cast("string").alias("put"))).alias("edits"))
    counts = ["tokens_before", "tokens_after", "chars_after", "chars_encoded"]
    schema = StructType(read.schema.fields[:1] + StructType.fromDDL(", ".join(f"{c} long" for c in counts)).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            rows = []
            for doc, changes in zip(batch.column(1), batch.column(2)):
                now = doc.as_py() or ""
                tree = Tree(now, count)
                before, encoded = tree.total, 0
                for e in changes.as_py() or []:
                    if e is None or None in e.values():
                        continue
                    start = min(max(0, e["start"]), len(now))
                    stop = min(max(start, e["stop"]), len(now))
                    now, again = tree.edit(now, start, stop, e["put"], count)
                    encoded += again
                rows.append((before, tree.total, len(now), encoded))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]],
                names=schema.names)

    return read.mapInArrow(run, schema)
