"""Training sequences without padding: each document is cut into pieces of power-of-two length.

A document of n tokens gives n // longest full pieces and one piece for every binary digit that is set
in the rest. Pieces of equal length form a bucket that trains as one batch shape, so no sequence
crosses documents and none needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
LONGEST = 2048


@lru_cache(maxsize=2)
def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the byte-level vocabulary ``byte_bpe_50k`` in ``folder``.

    The rank file gives the same ids as the tokenizer file, several times faster. Only a text that
    spells out a special token goes through the tokenizer file, which reads it as that token.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> np.ndarray:
        if any(t in text for t in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode_ordinary(text), "<u4")

    return encode


def binary_pieces(length: int, longest: int = LONGEST) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of ``length`` tokens, longest first."""
    start, size = 0, longest
    while start < length:
        while size > length - start:
            size //= 2
        yield start, size
        start += size


def pack(docs: DataFrame, tokenizer_folder: str | None = None, longest: int = LONGEST) -> DataFrame:
    """Cut every document's tokens, ended by token 1, into sequences of power-of-two length.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``longest`` is a power of two. The
    tokenizer folder must be readable on every executor; its default is the variable TOKENIZER_DIR.

    Returns one row per piece, which is a whole sequence: doc_id, start, length, token_ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (0). Equal values of ``length``
    are a bucket; write the result with ``partitionBy("length")`` to read one batch shape at a time.
    A null or empty text gives one piece with token 1 alone. Repeated rows are packed each. An empty
    table gives an empty result.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    if longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, starts, lengths, ids, totals = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.append(encode(text or ""), np.array([END_OF_DOCUMENT], "<u4"))
                    for start, length in binary_pieces(len(tokens), longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(tokens[start : start + length].tobytes())
                        totals.append(len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int32())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    ["doc_id", "start", "length", "token_ids", "doc_tokens"],
                )

    schema = T.StructType(
        [docs.schema["doc_id"]]
        + [T.StructField(n, T.BinaryType() if n == "token_ids" else T.LongType()) for n in ("start", "length", "token_ids", "doc_tokens")]
    )
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
