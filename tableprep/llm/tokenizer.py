"""Column expressions for tokenizing text with a pretrained byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from tableprep.llm.batches import map_texts

_DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that GPT-2 family tokenizers use to split text before applying BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """A BPE tokenizer loaded from a ``.tiktoken`` rank file, by default the 50k vocabulary in ``TOKENIZER_DIR``.

    The vocabulary has a fixed size and is broadcast, so only the driver needs the file. The ``end_of_text`` token,
    whose ID follows the highest rank in the file, is appended to every text.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a rank file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_FILE}"
            )
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        encoding = tiktoken.Encoding(
            path.name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_of_text = max(ranks.values()) + 1
        self.encoding = spark.sparkContext.broadcast(encoding)

    def count(self, text: Column) -> Column:
        """Return the number of tokens in a text."""
        return self._mapped(text, len, "long", pa.int64())

    def encode(self, text: Column) -> Column:
        """Encode a text as an array of token IDs."""
        return self._mapped(text, list, "array<int>", pa.list_(pa.int32()))

    def _mapped(
        self,
        text: Column,
        postprocess: Callable,
        spark_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        encoding = self.encoding
        eot_suffix = [self.end_of_text]

        def tokenize(texts: pa.Array) -> pa.Array:
            encoded = map(encoding.value.encode_ordinary, texts.to_pylist())
            return pa.array(
                [postprocess(tokens + eot_suffix) for tokens in encoded], arrow_type
            )

        return map_texts(text, tokenize, spark_type)
