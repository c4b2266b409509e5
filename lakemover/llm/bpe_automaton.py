"""A deterministic automaton over tokens that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a self-loop for each character. Each merge rule `left + right`
then adds an arc for the merged token parallel to every path `left, right`, and redirects the arcs of `left`
to a copy of their target state that has no arc for `right`.

All arcs for a token lead to the same state, so the transition table has one row per token, listing that
state's forbidden arcs. A state without an arc for `right` never gets one for a later token that starts with it.
Arcs are numbered so that these form a contiguous range, which keeps the rows compact.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

_NO_ARC = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE tokenization DFA, stored as lookup tables indexed by arc id.

    `closed[arc]` holds the sorted bounds of the arc ranges that cannot follow `arc`. `spelling` is a trie of
    `character -> (longest matching arc, child node)`, and `shorter[arc]` is the arc of the next shorter prefix.
    """

    token_ids: list[int]
    lengths: list[int]
    closed: list[array]
    shorter: list[int]
    spelling: dict

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches `word`.

        Each prefix has exactly one path, so backtracking never visits a position twice.
        """
        lengths = self.lengths
        forbidden_ranges = self.closed
        fallback_arcs = self.shorter
        path, position, end, state = [], 0, len(word), ()
        while position < end:
            arc, node = self.spelling[word[position]]
            lookahead = position + 1
            while lookahead < end and word[lookahead] in node:
                arc, node = node[word[lookahead]]
                lookahead += 1
            while bisect_right(state, arc) % 2:
                arc = fallback_arcs[arc]
                while arc == _NO_ARC:
                    failed_arc = path.pop()
                    position, arc = (
                        position - lengths[failed_arc],
                        fallback_arcs[failed_arc],
                    )
                    state = forbidden_ranges[path[-1]] if path else ()
            path.append(arc)
            position = position + lengths[arc]
            state = forbidden_ranges[arc]
        return [self.token_ids[arc] for arc in path]


def compile_merges(
    vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
) -> TokenAutomaton:
    """Build the automaton by applying merge rules in order. Each must create a new token from existing ones."""
    alphabet = [token for token in vocabulary if len(token) == 1]
    extension_counts = Counter()
    for left, right in reversed(merges):
        extension_counts[left] += extension_counts[left + right] + 1

    # Arc ids are allocated from the end of a token's range, so the remainder covers the tokens from later merges.
    arc_ids, range_end, arc_count = {}, {}, 0
    for token in alphabet:
        arc_ids[token], range_end[token] = (
            arc_count,
            arc_count + extension_counts[token] + 1,
        )
        arc_count = range_end[token]
    target_states = dict.fromkeys(alphabet, array("H" if arc_count < 1 << 16 else "I"))
    for left, right in merges:
        merged = left + right
        if left not in arc_ids or right not in arc_ids or merged in arc_ids:
            raise ValueError(
                f"The merge {left!r} + {right!r} does not make a new token out of earlier ones"
            )
        forbidden_range = arc_ids[right], range_end[right]
        range_end[merged] = range_end[left]
        range_end[left] = arc_ids[merged] = (
            range_end[left] - extension_counts[merged] - 1
        )
        # If earlier merges leave no path for the pair, the merge never applies and its token gets no arcs.
        if (
            left in target_states
            and right in target_states
            and not bisect_right(target_states[left], arc_ids[right]) % 2
        ):
            target_states[merged] = target_states[right]
            target_states[left] = _exclude_arc_range(
                target_states[left], *forbidden_range
            )

    token_ids = [0] * arc_count
    lengths = [0] * arc_count
    forbidden_ranges = [array("H")] * arc_count
    for token, state in target_states.items():
        (
            token_ids[arc_ids[token]],
            lengths[arc_ids[token]],
            forbidden_ranges[arc_ids[token]],
        ) = (vocabulary[token], len(token), state)
    return TokenAutomaton(
        token_ids,
        lengths,
        forbidden_ranges,
        *_build_token_trie(target_states, arc_ids, arc_count),
    )


def _exclude_arc_range(state: array, start: int, end: int) -> array:
    """Return a copy of `state` that also forbids the arcs in `[start, end)`."""
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    return (
        state[:low]
        + array(state.typecode, [start][low % 2 :] + [end][high % 2 :])
        + state[high:]
    )


def _build_token_trie(
    tokens: Iterable[str], arc_ids: Mapping[str, int], arc_count: int
) -> tuple[list[int], dict]:
    fallback_arcs, root = [_NO_ARC] * arc_count, {}
    for token in sorted(tokens, key=len):
        longest_prefix_arc, node = _NO_ARC, root
        for character in token[:-1]:
            longest_prefix_arc, node = node.get(character) or node.setdefault(
                character, (longest_prefix_arc, {})
            )
        fallback_arcs[arc_ids[token]], node[token[-1]] = longest_prefix_arc, (
            arc_ids[token],
            {},
        )
    return fallback_arcs, root
