"""Count byte-level BPE tokens without materialising them.

The tokenizer is compiled into a transducer cascade. Its pre-tokenizer regex depends only on a few
neighbouring characters, so word starts are marked in one vectorised pass. The marked bytes are then
fed to `BpeTransducer`. Texts are split into fixed-size chunks that run in parallel, each producing
a map from its possible entry states to an exit state and a token count. A parallel scan then
composes the maps of each text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from fleetsight.llm.arrays import (
    ByteStringArray,
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
)
from fleetsight.llm.bpe_transducer import PADDING, START_STATE_ID, BpeTransducer
from fleetsight.llm.columns import sanitize_text
from fleetsight.llm.tasks import Columns, map_batches

_CHUNK_BYTES = 64
_MAX_STATES = 500_000
_STATE_BITS = 32

_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
# Suffixes that form a single word with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def get_default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace the `text` column with `n_bytes` (its UTF-8 length) and `n_tokens`.

    `tokenizer_file` is a byte-level BPE in the JSON format of the `tokenizers` library, and is
    read on the driver. Counts match that library's. No tokens are added or truncated, and a
    special token that appears literally in a text counts as one token.

    Null text is treated as empty and has no tokens. Duplicate rows are preserved. Other columns
    pass through, including nulls, unless overwritten by an output column of the same name. Texts
    of any length are processed in full. Empty input returns an empty DataFrame.
    """
    definition = Path(tokenizer_file or get_default_tokenizer_file()).read_text("utf-8")
    _validate_tokenizer(json.loads(definition))
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)
    passthrough = struct("*").withField("text", lit(0)).alias("others")
    df = documents.drop("n_bytes", "n_tokens").select(passthrough, sanitize_text())
    schema = (
        StructType([df.schema["others"]]).add("n_bytes", "long").add("n_tokens", "long")
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = ByteStringArray.of(batch["text"])
        counts = compile_counter(definition_bc.value).count(texts)
        return {"others": batch["others"], "n_bytes": texts.lengths, "n_tokens": counts}

    return (
        map_batches(df, count_batch, schema)
        .select("others.*", "n_bytes", "n_tokens")
        .drop("text")
    )


@lru_cache(maxsize=1)
def compile_counter(definition: str) -> TokenCounter:
    """Build a counter from tokenizer JSON. Each worker caches it, with its states, across tasks."""
    return TokenCounter(json.loads(definition))


class TokenCounter:
    """Counts tokens using the compiled transducer cascade for one tokenizer."""

    def __init__(self, definition: dict) -> None:
        char_to_byte = _build_byte_mapping()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._transducer = BpeTransducer(
            [
                tuple(part.translate(char_to_byte).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def count(self, texts: ByteStringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._transducer) > _MAX_STATES:
            self._transducer.forget()
        symbols, is_word_start = self._mark_words(texts)
        chunk_offsets = lengths_to_offsets(texts.lengths // _CHUNK_BYTES + 1)
        positions = concat_ranges(chunk_offsets[:-1] * _CHUNK_BYTES, texts.lengths)
        chunks = np.full((chunk_offsets[-1], _CHUNK_BYTES), PADDING, np.uint8)
        continues_word = np.zeros(chunks.shape, bool)
        chunks.ravel()[positions], continues_word.ravel()[positions] = (
            symbols,
            ~is_word_start,
        )

        entries, exits, counts = self._state_maps(chunks, continues_word)
        # Each exit is an entry of the next chunk. A text's last chunk points to an empty sentinel.
        is_last = np.isin(exits >> _STATE_BITS, chunk_offsets)
        sentinel = len(entries)
        successors = np.append(
            np.where(is_last, sentinel, np.searchsorted(entries, exits)), sentinel
        )
        counts = np.append(counts, 0)
        # Scan by recursive doubling: each pass composes every map with its successor.
        while (successors != sentinel).any():
            counts = counts + counts[successors]
            successors = successors[successors]
        return counts[
            np.searchsorted(entries, chunk_offsets[:-1] << _STATE_BITS | START_STATE_ID)
        ]

    def _state_maps(
        self, chunks: np.ndarray, continues_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each chunk's transitions from `START_STATE_ID` and the previous chunk's exits.

        Returns the sorted entries, their exits and their token counts. Entries and exits are
        packed as `chunk << _STATE_BITS | state`.
        """
        state_mask = (1 << _STATE_BITS) - 1
        boundary_chunks = np.append(np.flatnonzero(~continues_word.all(1)), len(chunks))
        needs_state = np.append(continues_word[:, 0], False)
        entries = exits = counts = np.empty(0, np.int64)
        pending = np.arange(len(chunks)) << _STATE_BITS | START_STATE_ID
        num_passes = 0
        while len(pending):
            chunk_ids = pending >> _STATE_BITS
            states, new_counts = self._transducer.run(
                pending & state_mask, chunks[chunk_ids], continues_word[chunk_ids]
            )
            new_exits = (chunk_ids + 1) << _STATE_BITS | states * needs_state[
                chunk_ids + 1
            ]
            entries = np.append(entries, pending)
            exits = np.append(exits, new_exits)
            counts = np.append(counts, new_counts)
            pending = np.setdiff1d(new_exits[needs_state[chunk_ids + 1]], entries)
            num_passes += 1
            if num_passes > 1:
                # The exit state still depends on the entry state only in long periodic words. These
                # cycle through few states, so speculatively run each on all of the word's chunks.
                chunk_ids = pending >> _STATE_BITS
                word_ends = boundary_chunks[np.searchsorted(boundary_chunks, chunk_ids)]
                _, first_idx = np.unique(
                    word_ends << _STATE_BITS | pending & state_mask, True
                )
                num_chunks = word_ends[first_idx] - chunk_ids[first_idx] + 1
                states = np.repeat(pending[first_idx] & state_mask, num_chunks)
                candidates = (
                    concat_ranges(chunk_ids[first_idx], num_chunks) << _STATE_BITS
                    | states
                )
                pending = np.setdiff1d(candidates, entries)
        order = np.argsort(entries)
        return entries[order], exits[order], counts[order]

    def _mark_words(self, texts: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes, with each special token reduced to one byte, and a word-start mask."""
        joined = str(texts.data, "utf-8")
        code_points = np.frombuffer((joined + "\0\0\0").encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(
            np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data)
        )
        boundaries = np.searchsorted(byte_offsets, texts.offsets)
        matches = (
            self._special.finditer(joined, *bounds) for bounds in pairwise(boundaries)
        )
        special_spans = np.array([match.span() for match in chain(*matches)], np.int64)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[boundaries] = is_boundary[special_spans] = True

        is_word_start = np.zeros(len(texts.data), bool)
        starts = _find_word_starts(
            code_points, self._classify(code_points), is_boundary
        )
        is_word_start[byte_offsets[:-1]] = starts[: len(joined)]
        symbols = texts.data.copy()
        for start, end in byte_offsets[special_spans]:
            symbols[start + 1 : end] = PADDING
        return symbols, is_word_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]):
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes.take(code_points)


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word.

    A word is a contraction, a run of one character class after an optional space, or whitespace.
    """
    starts = mark_group_starts(classes) | is_boundary
    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_space = classes == _SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
    starts[:-1] |= precedes_word
    starts[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        starts[matches + 1], starts[matches + len(suffix) + 1] = False, True
    return starts


def _classify_character(character: str) -> int:
    """Classify with the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", _LETTER), ("0", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _build_byte_mapping() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (U+0100 onwards) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 0x100))


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled")
