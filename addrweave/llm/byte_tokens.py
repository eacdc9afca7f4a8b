"""Token ids of byte-level tokenizer files.

The ids are those of the tokenizers library. tiktoken computes them from the same vocabulary in a third
of the time; a text that its splitting can't hold, such as a million spaces in a row, goes to the
tokenizers library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions._ship import by_value
from .bpe import byte_symbols

by_value(__name__)

#: How byte-level files split a text before merging: contractions, words, numbers, marks, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"



class ByteTokenizer:
    """Encoder for a byte-level tokenizer file whose ids follow the order of its merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.definition = definition

    def encode(self, text: str | None) -> bytes:
        """Packed little-endian unsigned 32-bit ids of a whole text; none for null."""
        text = text or ""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            exact = tokenizers.Tokenizer.from_str(self.definition)
            exact.no_truncation()
            exact.no_padding()
            ids = np.array(exact.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


def token_ids(spark: SparkSession, path: str, end: int | None = None):
    """Column function: packed little-endian unsigned 32-bit ids of each text, with the id ``end`` after the last.

    The driver reads the file and broadcasts it (its size is fixed). Null texts count as empty.
    """
    with open(path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"definition": f.read()})
    last = b"" if end is None else end.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        # Each Python worker keeps its tokenizer for later tasks.
        kept = shared.value
        if "tokenizer" not in kept:
            kept["tokenizer"] = ByteTokenizer(kept["definition"])
        return pa.array([kept["tokenizer"].encode(t.as_py()) + last for t in texts], pa.binary())

    return encode
