"""Training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the
largest first.  Every piece is a sequence of its own and pieces of one length
form a bucket to draw batches from, so no sequence crosses documents and none
needs padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwise.llm.texts import column

LONGEST = 2048
END_ID = 1
KNOWN_WORDS = 300_000    # encoded words that a Python worker remembers

# Words whose tokens follow from the tokenizer's model alone: printable ASCII
# and the precomposed Latin-1 letters, which normalisation only puts in lower
# case.  "<|" could begin a special token.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# The pieces into which the tokenizer splits such a word, in lower case.
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[str], list[bytes]]:
    """Encodes texts with the tokenizer file at ``path`` as the tokenizer does
    without special tokens; one entry of little-endian 32-bit ids per word.

    The tokenizer never joins what a space or a line feed parts, so each
    different word is encoded once and remembered for the worker's life, up to a
    fixed number of words.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    model = tokenizer.model

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if not _PLAIN.fullmatch(word) or "<|" in word:
                found = _as_bytes(tokenizer.encode(word, add_special_tokens=False).ids)
            elif (pieces := _PIECES.findall(word.lower())) != [word]:
                # Put together from its pieces: stored only while there is much room.
                found = b"".join([self[p] for p in pieces])
                if len(self) >= KNOWN_WORDS // 2:
                    return found
            else:
                shown = word if word.isascii() else as_bytes.pre_tokenize_str(word)[0][0]
                found = _as_bytes([t.id for t in model.tokenize(shown)])
            if len(self) >= KNOWN_WORDS:
                self.clear()
            if len(word) <= 64:
                self[word] = found
            return found

    known = Known({"": b""})
    return lambda text: map(known.__getitem__, text.replace("\n", " ").split(" "))


def binary_lengths(total: int, longest: int = LONGEST) -> Iterator[int]:
    """Powers of two up to ``longest`` (one itself) that sum up to ``total``,
    in falling order."""
    while total:
        piece = min(longest, 1 << total.bit_length() - 1)
        yield piece
        total -= piece


def pack(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", longest: int = LONGEST,
         end_id: int = END_ID) -> DataFrame:
    """One row for each sequence:

    - ``sequence_id``: different for every sequence;
    - ``id`` of its document, ``start`` (the document's tokens before it),
      ``length`` (a power of two) and ``doc_tokens`` (the document's tokens);
    - ``ids``: its token ids as little-endian unsigned 32-bit numbers.

    ``end_id`` ends every document; a null or empty text has just that token.
    Rows with a repeated or null id are packed like any other.  ``tokenizer`` is the
    path of a tokenizer file that every executor can read.
    """
    if longest & longest - 1 or longest < 1:
        raise ValueError("longest must be a power of two")
    read = docs.select(column(id).alias("id"), column(text).cast("string").alias("text"))
    made = StructType.fromDDL("start long, length int, doc_tokens long, ids binary")
    schema = StructType(read.schema.fields[:1] + made.fields)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, doc in enumerate(batch.column(1).to_pylist()):
                tokens = b"".join(encode(doc or "")) + end
                start = 0
                for length in binary_lengths(len(tokens) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(tokens) // 4)
                    ids.append(tokens[4 * start:4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int32()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                names=schema.names)

    # The number names the place in the input: a task that runs again gives the
    # same numbers, and no shuffle moves the tokens.
    return read.mapInArrow(run, schema).select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, so that a batch
    of equal sequences is read from one place."""
    sequences.write.partitionBy("length").parquet(path)
