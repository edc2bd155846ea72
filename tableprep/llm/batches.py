"""Helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices of about this size.
_SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Per-word values are computed once, on ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray  # index into ``distinct`` for each token
    rows: np.ndarray  # source row index for each token
    counts: np.ndarray  # word count for each text

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the tokens of each text."""
        return np.bincount(
            self.rows, np.asarray(word_values)[self.codes], len(self.counts)
        ).astype(float)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive, non-empty row slices of about one megabyte each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*start_rows.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using ``text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. Texts must be non-null; invalid UTF-8 becomes the replacement character."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in text_slices(batch)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(F.make_valid_utf8(texts))
