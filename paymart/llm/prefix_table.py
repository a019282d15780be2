"""Byte-pair encoding (BPE) implemented with dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is the encoding of its own bytes.
Therefore, among the tokens that are suffixes of a given prefix, exactly one is compatible with the last token of the
preceding bytes. Storing that token for each prefix encodes all prefixes at once, and no entry depends on later bytes.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

_PAIR_CACHE_SIZE = 1 << 18


class _MergeState(NamedTuple):
    """One step in merging bytes into a token: the first and last parts, and the rank of the next merge."""

    first: bytes
    last: bytes
    next_rank: float


class MergeRules:
    """Token pair compatibility rules, given that merges apply lowest rank first and ties go to the leftmost pair."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.longest_token = max(map(len, ranks))
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)
        self._stages = cache(self._trace)

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        right_states = self._stages(right)
        if not left or not right_states:
            return bool(right_states)
        left_states = self._stages(left)
        left_index = right_index = 0
        while True:
            left_state = left_states[left_index]
            right_state = right_states[right_index]
            boundary_rank = self.ranks.get(
                left_state.last + right_state.first, math.inf
            )
            if (
                boundary_rank < left_state.next_rank
                and boundary_rank <= right_state.next_rank
            ):
                return False
            if left_state.next_rank == right_state.next_rank == math.inf:
                return True
            if left_state.next_rank <= right_state.next_rank:
                left_index += 1
            else:
                right_index += 1

    def _trace(self, token: bytes) -> list[_MergeState]:
        """Return the merge states that produce the token, or an empty list if it is unreachable by merging."""
        parts = [bytes([value]) for value in token]
        states = []
        while len(parts) > 1:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(pair_ranks)
            if rank == math.inf:
                return []
            states.append(_MergeState(parts[0], parts[-1], rank))
            index = pair_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*states, _MergeState(token, token, math.inf)]


class PrefixTable:
    """A byte buffer that tracks the last token in the encoding of each prefix."""

    def __init__(self, rules: MergeRules, data: bytes = b"") -> None:
        self._rules = rules
        self._data = b""
        self._last_token = [b""]
        self.append(data)

    def tokens(self, length: int | None = None) -> list[bytes]:
        """Return the encoding of the first `length` bytes, or of the whole buffer by default."""
        end = len(self._data) if length is None else length
        reversed_tokens = []
        while end:
            reversed_tokens.append(self._last_token[end])
            end -= len(reversed_tokens[-1])
        return reversed_tokens[::-1]

    def append(self, data: bytes) -> None:
        """Append bytes to the buffer, leaving existing entries unchanged."""
        self._data += data
        self._fill(len(self._data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace the byte range `[start, stop)` with `data` and return the number of entries computed.

        An entry looks back at most one token. Recomputation therefore stops once `longest_token` consecutive entries
        after the edit match their previous values, because all remaining entries must match too.
        """
        old_entries = self._last_token[stop + 1 :]
        self._data = self._data[:start] + data + self._data[stop:]
        del self._last_token[start + 1 :]
        self._fill(start + len(data))
        recomputed = unchanged = 0
        while recomputed < len(old_entries) and unchanged < self._rules.longest_token:
            self._fill(len(self._last_token))
            unchanged = (
                unchanged + 1 if self._last_token[-1] == old_entries[recomputed] else 0
            )
            recomputed += 1
        self._last_token += old_entries[recomputed:]
        return len(data) + recomputed

    def _fill(self, length: int) -> None:
        data = self._data
        last_token = self._last_token
        ranks = self._rules.ranks
        may_follow = self._rules.may_follow
        for end in range(len(last_token), length + 1):
            start = end - 1
            while (token := data[start:end]) not in ranks or not may_follow(
                last_token[start], token
            ):
                start -= 1
            last_token.append(token)
