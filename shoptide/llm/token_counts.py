"""Incremental token counts that track edits without re-encoding the whole document.

Each document stores a segment tree in a binary column. Leaves cover short spans of pre-tokens, and
each node holds the character and token counts of its subtree. An edit locates the affected leaves
by character offset, re-encodes only those, and propagates the new sums up to the root.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shoptide.llm.columns import as_column, sanitize_text
from shoptide.llm.tasks import with_batch_results, with_row_results
from shoptide.llm.tokenizer import EncodedText, WordEncoder, broadcast_tokenizer

EDITS_TYPE = "array<struct<start:bigint,length:bigint,replacement:string>>"

_CHARS, _TOKENS = 0, 1
_WORDS_PER_LEAF = 16
# A leaf that grows to this many words through edits is split, which rebuilds the tree.
_MAX_WORDS_PER_LEAF = 4 * _WORDS_PER_LEAF


def _leaf_bounds(word_bounds: np.ndarray, words_per_leaf: int) -> np.ndarray:
    return np.append(word_bounds[:-1:words_per_leaf], word_bounds[-1])


class TokenTree:
    """Array-backed segment tree of character and token counts.

    Node ``i`` has children ``2i`` and ``2i + 1``. Leaves start at word boundaries, so each one
    produces the same tokens on its own as it does within the full text.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def of(cls, encoded: EncodedText) -> TokenTree:
        """Build a tree from a fully encoded text."""
        prefix_sums = encoded.chars_before, encoded.tokens_before
        bounds = [_leaf_bounds(offsets, _WORDS_PER_LEAF) for offsets in prefix_sums]
        return cls(cls._lay_out(np.diff(bounds).T))

    @classmethod
    def of_text(cls, text: str, encoder: WordEncoder) -> TokenTree:
        """Encode a single text and build its tree."""
        return cls.of(*encoder.encode([text]))

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize all nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def chars(self) -> int:
        """The character count of the text."""
        return int(self._nodes[1, _CHARS])

    @property
    def tokens(self) -> int:
        """The token count of the text."""
        return int(self._nodes[1, _TOKENS])

    def edit(self, new_text: str, start: int, end: int, encoder: WordEncoder) -> int:
        """Update the tree for ``new_text``, the result of replacing the range ``[start, end)``.

        Returns the number of characters re-encoded. A word boundary depends on the character on
        either side, so one character of context at each end keeps the region on word boundaries.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(min(end, self.chars - 1))
        region_end = (
            last_leaf_start
            + int(self._nodes[last_leaf, _CHARS])
            + len(new_text)
            - self.chars
        )
        self._replace(first_leaf, last_leaf, new_text[region_start:region_end], encoder)
        return region_end - region_start

    @staticmethod
    def _lay_out(leaves: np.ndarray) -> np.ndarray:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * capacity, 2), "<i4")
        nodes[capacity : capacity + len(leaves)] = leaves
        TokenTree._sum_above(nodes, capacity, 2 * capacity - 1)
        return nodes

    @staticmethod
    def _sum_above(nodes: np.ndarray, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = nodes[2 * first : 2 * last + 2]
            nodes[first : last + 1] = children[::2] + children[1::2]

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf at ``offset`` (the first leaf for empty text)."""
        node = 1
        start = 0
        char_counts = self._nodes[:, _CHARS]
        while 2 * node < len(char_counts):
            node *= 2
            if offset >= start + char_counts[node] and char_counts[node + 1]:
                start += int(char_counts[node])
                node += 1
        return node, start

    def _replace(
        self, first: int, last: int, region: str, encoder: WordEncoder
    ) -> None:
        """Re-encode ``region`` into leaves ``first`` through ``last``, rebuilding on overflow."""
        nodes = self._nodes
        word_bounds = encoder.word_bounds(region)
        words_per_leaf = -(-len(word_bounds) // (last - first + 1))
        overflows = words_per_leaf > _MAX_WORDS_PER_LEAF
        bounds = _leaf_bounds(
            word_bounds, _WORDS_PER_LEAF if overflows else words_per_leaf
        ).tolist()
        sizes = [
            (end - start, encoder.count(region[start:end]))
            for start, end in pairwise(bounds)
        ]
        leaves = np.array(sizes, np.int32).reshape(-1, 2)
        if overflows:
            leaves = np.concatenate(
                [nodes[len(nodes) // 2 : first], leaves, nodes[last + 1 :]]
            )
            self._nodes = self._lay_out(leaves[leaves[:, _CHARS] > 0])
            return
        nodes[first : last + 1] = 0
        nodes[first : first + len(leaves)] = leaves
        self._sum_above(nodes, first, last)


def with_token_tree(
    documents: DataFrame, tokenizer_path: str, *, text: Column | str = "text"
) -> DataFrame:
    """Add each full text's ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits`.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file; no special tokens are added.
    A null or empty text has no tokens. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output.
    """
    encoder = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def build_trees(texts: pa.Array) -> tuple[list[int], list[bytes]]:
        trees = list(map(TokenTree.of, encoder.value.encode(texts.to_pylist())))
        return [tree.tokens for tree in trees], [tree.to_bytes() for tree in trees]

    output_ddl = "n_tokens bigint, token_tree binary"
    return with_batch_results(documents, build_trees, [sanitize_text(text)], output_ddl)


def apply_edits(
    documents: DataFrame, edits: Column | str, tokenizer_path: str
) -> DataFrame:
    """Apply ``edits`` to each ``text`` and update its ``token_tree`` and ``n_tokens``.

    ``edits`` is an array column of ``(start, length, replacement)``. Edits are applied in order,
    each to the previous result, using zero-based code point offsets. Token counts match a full
    re-encoding; ``encoded_chars`` reports how many characters were actually encoded.

    Ranges are clamped to the text. A null ``length`` is treated as 0, and a null text or
    ``replacement`` as empty. Null edits and edits with a null ``start`` are skipped. If the tree is
    null or was built for a text of a different length, it is first rebuilt from the full text.
    """
    encoder = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def apply_row_edits(
        text: str, tree_bytes: bytes | None, row_edits: list[dict | None] | None
    ) -> tuple:
        tree = TokenTree.from_bytes(tree_bytes) if tree_bytes else None
        encoded_chars = 0
        if tree is None or tree.chars != len(text):
            tree = TokenTree.of_text(text, encoder.value)
            encoded_chars = len(text)
        for edit in row_edits or ():
            if edit and edit["start"] is not None:
                bounds = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
                start, end = (min(max(bound, 0), len(text)) for bound in bounds)
                text = text[:start] + (edit["replacement"] or "") + text[end:]
                encoded_chars += tree.edit(text, start, end, encoder.value)
        return text, tree.tokens, tree.to_bytes(), encoded_chars

    return with_row_results(
        documents,
        apply_row_edits,
        [
            sanitize_text("text"),
            as_column("token_tree"),
            as_column(edits).cast(EDITS_TYPE),
        ],
        "text string, n_tokens bigint, token_tree binary, encoded_chars bigint",
    )
