"""Tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stationlake.llm import arrays

# Pre-tokenization regex used by the 50k-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Long texts are encoded in chunks split at word boundaries, which leaves the tokens unchanged. Only
# runs with no boundary are hard-split, since they would overflow the tokenizer's regex engine.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?=[ \n]))|.{20000}", re.DOTALL)


class Tokenizer:
    """BPE tokenizer loaded from a token ranks file, by default the one in `TOKENIZER_DIR`.

    The file is read once and broadcast to the executors. The `end_of_text` token is appended to
    every encoded text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def _encode(self, texts: pa.Array) -> Iterator[list[int]]:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )
        for text in texts:
            ids = []
            for chunk in _CHUNK_PATTERN.findall(text.as_py().decode(errors="replace")):
                ids += encoding.encode_ordinary(chunk)
            ids.append(self.end_of_text)
            yield ids

    def count(self, text: Column) -> Column:
        """Count the tokens in `text` without sending the token ids back to the JVM."""

        def count(texts: pa.Array) -> pa.Array:
            return pa.array(map(len, self._encode(texts)), pa.int32())

        return arrow_udf(count, "int")(text.cast("binary"))

    def ids(self, text: Column) -> Column:
        """Return the token ids of `text`, which must not be null."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                encoded = self._encode(texts)
                for rows in arrays.slice_by_size(
                    pc.binary_length(texts).to_numpy(), 1 << 21
                ):
                    ids = [
                        np.array(next(encoded), np.int32)
                        for _ in range(rows.start, rows.stop)
                    ]
                    yield pa.array(ids, pa.list_(pa.int32()))

        return arrow_udf(encode, "array<int>")(text.cast("binary"))
