"""Split a batch of texts into words without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetsight.llm.arrays import ByteStringArray, lengths_to_offsets, find_true_runs


class WordArray(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Text `i` starts at `offsets[i]`."""

    vocabulary: pa.Array
    terms: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(strings: pa.Array) -> WordArray:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    data, text_offsets = ByteStringArray.of(pc.ascii_lower(strings))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    starts, ends = find_true_runs(in_word, text_offsets)
    encoded = (
        ByteStringArray(data[in_word], lengths_to_offsets(ends - starts))
        .to_arrow()
        .dictionary_encode()
    )
    return WordArray(
        vocabulary=encoded.dictionary,
        terms=encoded.indices.to_numpy(),
        offsets=np.searchsorted(starts, text_offsets),
        byte_starts=starts,
        byte_ends=ends,
    )
