"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

Truncating a word's encoding after any token gives the encoding of that prefix. The last token of a
prefix is therefore the unique candidate that BPE would keep separate from the preceding token
(Berglund and van der Merwe, 2023). A state only needs to track the partial vocabulary matches that
end at the current byte, each with its preceding token, so the number of states is finite. Each
transition outputs the change in token count, which is zero or negative if its byte causes a merge.
"""

from __future__ import annotations

import struct

import numpy as np

START_STATE_ID = 0
# This byte never occurs in valid UTF-8. It adds no token and transitions to `START_STATE_ID`.
PADDING = 0xFF

_NUM_BYTE_VALUES = 256
_NO_TOKEN = -1
_NUM_NIBBLE_VALUES = 16
# A compiled transition is `next_state_id << _COUNT_BITS | (count_delta + _COUNT_BIAS)`, never 0.
_COUNT_BITS = 9
_COUNT_BIAS = 1 << _COUNT_BITS - 1

# A partial match: its trie node, the preceding token, and the tokens counted since it started.
# A state packs its entries into one byte string, which uses far less memory than tuples.
_STATE_ENTRY = struct.Struct("<iih")
_START_STATE = _STATE_ENTRY.pack(0, _NO_TOKEN, 0)


class BpeTransducer:
    """A token-counting transducer built from a list of BPE merges in priority order.

    Only a small fraction of the states is ever reached, so transitions are compiled lazily.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        vocab = {bytes([byte]): byte for byte in range(_NUM_BYTE_VALUES)}
        self._halves: list[tuple[int, int]] = [
            (byte, byte) for byte in range(_NUM_BYTE_VALUES)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = vocab.get(left), vocab.get(right)
            # Skip merges whose two tokens can never be adjacent, as they have no effect.
            if None not in pair and self._stay_apart(*pair):
                vocab[left + right] = self._merged[pair] = len(self._halves)
                self._halves.append(pair)

        self._edges: dict[int, int] = {}
        self._token_at = [_NO_TOKEN]
        self._has_edges = [True]
        for token_bytes, token in vocab.items():
            node = 0
            for byte in token_bytes:
                self._has_edges[node] = True
                node = self._edges.setdefault(
                    node * _NUM_BYTE_VALUES + byte, len(self._token_at)
                )
                if node == len(self._token_at):
                    self._token_at.append(_NO_TOKEN)
                    self._has_edges.append(False)
            self._token_at[node] = token
        self.forget()

    def __len__(self) -> int:
        """Return the number of states compiled so far."""
        return len(self._states)

    def forget(self) -> None:
        """Clear the compiled states, invalidating any previously returned state ids."""
        self._states = [_START_STATE]
        self._numbers = {_START_STATE: START_STATE_ID}
        # Two-level lookup: a state and a byte's high nibble select a row, indexed by the low nibble.
        # The first row stays empty as a sentinel for rows that are not yet allocated.
        self._rows = np.zeros(_NUM_NIBBLE_VALUES, np.int32)
        self._transitions = np.zeros(_NUM_NIBBLE_VALUES, np.int32)
        self._next_row = _NUM_NIBBLE_VALUES

    def run(
        self, state_ids: np.ndarray, chunks: np.ndarray, continues_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of `chunks` from its state in lockstep. Return end states and count deltas.

        Where `continues_word` is False, a new word begins and the state resets to the start state.
        """
        counts = np.zeros(len(state_ids), np.int32)
        for symbols, in_word in zip(chunks.T.copy(), continues_word.T.copy()):
            state_ids = state_ids * in_word
            transitions = self._look_up(state_ids, symbols)
            if not transitions.all():
                misses = np.flatnonzero(transitions == 0)
                for state_id, byte in set(
                    zip(state_ids[misses].tolist(), symbols[misses].tolist())
                ):
                    self._compile(state_id, byte)
                transitions[misses] = self._look_up(state_ids[misses], symbols[misses])
            state_ids = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return state_ids, counts - _COUNT_BIAS * chunks.shape[1]

    def _look_up(self, state_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        row_offsets = self._rows.take(state_ids * _NUM_NIBBLE_VALUES + (symbols >> 4))
        return self._transitions.take(row_offsets + (symbols & 15))

    def _compile(self, state_id: int, byte: int) -> None:
        next_state, count_delta = self._step(self._states[state_id], byte)
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
            self._rows = _ensure_capacity(
                self._rows, len(self._states) * _NUM_NIBBLE_VALUES
            )
        high, low = divmod(byte, _NUM_NIBBLE_VALUES)
        if not self._rows[state_id * _NUM_NIBBLE_VALUES + high]:
            self._rows[state_id * _NUM_NIBBLE_VALUES + high] = self._next_row
            self._next_row += _NUM_NIBBLE_VALUES
            self._transitions = _ensure_capacity(self._transitions, self._next_row)
        row_offset = self._rows[state_id * _NUM_NIBBLE_VALUES + high]
        self._transitions[row_offset + low] = (
            next_state_id << _COUNT_BITS | count_delta + _COUNT_BIAS
        )

    def _step(self, state: bytes, byte: int) -> tuple[bytes, int]:
        if byte == PADDING:
            return _START_STATE, 0
        extended_matches = [
            (child, prev_token, tokens_since_start)
            for node, prev_token, tokens_since_start in _STATE_ENTRY.iter_unpack(state)
            if (child := self._edges.get(node * _NUM_BYTE_VALUES + byte))
        ]
        last_token, count_delta = next(
            (token, 1 - tokens_since_start)
            for node, prev_token, tokens_since_start in extended_matches
            if (token := self._token_at[node]) != _NO_TOKEN
            and (prev_token == _NO_TOKEN or self._stay_apart(prev_token, token))
        )
        partial_matches = [
            _STATE_ENTRY.pack(node, prev_token, tokens_since_start + count_delta)
            for node, prev_token, tokens_since_start in extended_matches
            if self._has_edges[node]
        ]
        return (
            b"".join([*partial_matches, _STATE_ENTRY.pack(0, last_token, 0)]),
            count_delta,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to those same two tokens.

        Undoes their merges in reverse order, checking at each step that the two tokens at the
        boundary have no higher-priority merge of their own. Ties go to the leftmost merge.
        """
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_VALUES:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def _ensure_capacity(table: np.ndarray, min_size: int) -> np.ndarray:
    return (
        table
        if min_size <= len(table)
        else np.concatenate([table, np.zeros_like(table)])
    )
