"""Count greedy WordPiece tokens in linear time without materializing them.

The automaton is LinMaxMatch, from Song et al., "Fast WordPiece Tokenization" (2021): a trie whose
failure links point to where matching resumes after the longest matched tokens are popped. This
implementation stores only the number of popped tokens for each link.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickerloom.llm.arrays import byte_strings, row_sums
from tickerloom.llm.columns import text_column, with_computed_columns
from tickerloom.llm.words import Words

# The trie has one root for word-initial pieces and another for continuation pieces.
_FIRST, _LATER, _NOWHERE = 0, 1, -1


class PieceAutomaton:
    """Counts the tokens in a word under longest-match-first tokenization."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_FIRST, piece) for piece in initial_pieces}
        terminal_nodes |= {self._insert(_LATER, piece) for piece in continuation_pieces}
        self._failure = [_NOWHERE] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_LATER, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                self._failure[node], self._pops[node] = link
                queue.append(node)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str]) -> PieceAutomaton:
        """Build an automaton from a WordPiece vocabulary, where `##` marks continuation pieces."""
        pieces = list(pieces)
        continuations = [
            piece.removeprefix("##") for piece in pieces if piece.startswith("##")
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")], continuations
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceAutomaton:
        """Build an automaton from a SentencePiece model.

        Pieces prefixed with U+2581 match only at the start of a word; the others match anywhere.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(token_id)
            for token_id in range(model.get_piece_size())
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        ]
        continuations = [piece for piece in pieces if not piece.startswith("▁")]
        return cls([piece.removeprefix("▁") for piece in pieces], continuations)

    def count(self, word: str) -> int:
        """Return the number of tokens in `word`, or 0 if greedy tokenization fails."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, n_tokens = _FIRST, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                n_tokens = n_tokens + pops[node]
                node = failure[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node not in (_LATER, _NOWHERE):
            n_tokens = n_tokens + pops[node]
            node = failure[node]
        return n_tokens if node == _LATER else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail(self, parent: int, character: str) -> tuple[int, int]:
        """Compute the failure link and pop count for a non-terminal child of `parent`."""
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _NOWHERE and character not in self._children[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (
            (_NOWHERE, 0)
            if node == _NOWHERE
            else (self._children[node][character], pops)
        )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or blank text gets zero counts. Rows are processed
    independently, so null ids and duplicate rows are preserved. Empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        distinct_words = [
            word.decode(errors="replace") for word in byte_strings(words.distinct)
        ]
        token_counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
            words.codes
        ]
        n_unknown = row_sums(words.bounds, token_counts == 0)
        return [
            np.diff(words.bounds),
            row_sums(words.bounds, token_counts) + n_unknown,
            n_unknown,
        ]

    return with_computed_columns(
        docs, text_column(), count_batch, "n_words long, n_tokens long, n_unknown long"
    )
