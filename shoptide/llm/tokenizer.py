"""Tokenizer loading and text encoding with the ``tokenizers`` library and a per-word cache."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptide.llm.tasks import code_points, unpack_ragged_array, pack_ragged_array

# Character classes used to detect word boundaries.
_OTHER, _LETTER, _STOP, _SPACE, _BLANK = range(5)
_CHAR_CLASSES = np.zeros(0x110000, np.uint8)
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _LETTER
_CHAR_CLASSES[[ord("."), ord(",")]] = _STOP
_CHAR_CLASSES[ord(" ")] = _SPACE
# All other Unicode whitespace.
_CHAR_CLASSES[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]] = _BLANK
_CHAR_CLASSES[[0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _BLANK

# Word split rules, finest first. Each lists the pairs of character classes to split between.
_BEFORE_SPACE = [(char_class, _SPACE) for char_class in (_OTHER, _LETTER, _STOP)]
_BEFORE_BLANK = [(char_class, _BLANK) for char_class in (_OTHER, _LETTER, _STOP)]
_SPLIT_RULES = [*_BEFORE_SPACE, *_BEFORE_BLANK, (_LETTER, _STOP)], _BEFORE_SPACE
# A split rule that preserves this text's token ids is assumed to be safe for any text.
_PROBE_TEXT = (
    "It's  one of the  \n words,\tin a 1 23 é x.\n. . ΟΔΟΣ 你 好\r\n\n a.com, x,y.. "
)

# These limits on entry count and word length cap the cache at about 200 MB.
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32
_NEW_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _cuts(
    codepoints: np.ndarray, text_offsets: np.ndarray, rule: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return the word boundary offsets in a batch of concatenated texts."""
    split_table = np.zeros(25, bool)
    split_table[[5 * left + right for left, right in rule]] = True
    char_classes = _CHAR_CLASSES.take(codepoints)
    is_boundary = np.ones(len(codepoints) + 1, bool)
    is_boundary[1:-1] = split_table.take(5 * char_classes[:-1] + char_classes[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class EncodedText(NamedTuple):
    """A text's token ids, with the character and token offsets of each word and the text's end."""

    ids: np.ndarray
    chars_before: np.ndarray
    tokens_before: np.ndarray


class WordEncoder:
    """Encodes texts without adding special tokens, caching the token ids of each word.

    In common BPE and WordPiece tokenizers, pre-tokens never cross word boundaries, so a text's ids
    are the concatenation of its words' ids, and most words are cache hits. For tokenizers without
    this property, the whole text is treated as one word.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return type(self), (self._definition,)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def word_bounds(self, text: str) -> np.ndarray:
        """Return the start offset of each word, followed by the end offset of the text.

        Each boundary depends only on the two adjacent characters.
        """
        return _cuts(*code_points([text]), self._rule)

    def count(self, text: str) -> int:
        """Count the tokens in a single short text."""
        return len(self._tokenizer.encode(text))

    def encode(self, texts: Sequence[str]) -> Iterator[EncodedText]:
        """Encode a batch of texts, yielding one result per text."""
        codepoints, text_offsets = code_points(texts)
        word_bounds = _cuts(codepoints, text_offsets, self._rule)
        words = pack_ragged_array(codepoints, word_bounds).dictionary_encode()
        dict_codepoints, dict_offsets = unpack_ragged_array(words.dictionary, np.uint32)
        dict_text = dict_codepoints.tobytes().decode("utf-32-le")
        distinct_words = [
            dict_text[start:end] for start, end in pairwise(dict_offsets.tolist())
        ]
        packed_ids = pa.array(self._look_up(distinct_words), pa.large_binary())
        ids, token_offsets = unpack_ragged_array(
            packed_ids.take(words.indices), np.uint32
        )
        for first, last in pairwise(word_bounds.searchsorted(text_offsets).tolist()):
            char_pos = word_bounds[first : last + 1]
            token_pos = token_offsets[first : last + 1]
            yield EncodedText(
                ids[token_pos[0] : token_pos[-1]],
                char_pos - char_pos[0],
                token_pos - token_pos[0],
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _rule(self) -> Sequence[tuple[int, int]]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(
            f" {token.content} a{token.content}." for token in added_tokens
        )
        for rule in _SPLIT_RULES:
            spans = pairwise(_cuts(*code_points([probe]), rule))
            if b"".join(
                self._pack(probe[start:end]) for start, end in spans
            ) == self._pack(probe):
                return rule
        return ()

    def _pack(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text).ids).tobytes()

    def _pack_together(self, words: list[str]) -> list[bytes]:
        """Encode ``words`` in one tokenizer call, which takes a third less time than one per word.

        The words must keep their boundaries when concatenated.
        """
        encoding = self._tokenizer.encode("".join(words))
        token_starts = [start for start, _ in encoding.offsets]
        byte_offsets = 4 * np.searchsorted(
            token_starts, np.cumsum([0, *map(len, words)])
        )
        packed_ids = array("I", encoding.ids).tobytes()
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Return the packed ids of distinct words, encoding cache misses and updating the cache."""
        cached_ids = list(map(self._known.get, words))
        cache_misses = [
            word for word, ids in zip(words, cached_ids, strict=True) if ids is None
        ]
        cacheable = [
            word
            for word in cache_misses
            if len(word) <= _MAX_CACHED_WORD_LENGTH and self._rule
        ]
        batchable = [
            word for word in cacheable if word[0] == " " and not word[-1].isspace()
        ]
        new_ids: dict[str, bytes] = {}
        for start in range(0, len(batchable), _NEW_WORDS_PER_CALL):
            batch = batchable[start : start + _NEW_WORDS_PER_CALL]
            new_ids.update(zip(batch, self._pack_together(batch), strict=True))
        new_ids.update(
            {word: self._pack(word) for word in cache_misses if word not in new_ids}
        )

        self._known.update(zip(cacheable, map(new_ids.get, cacheable), strict=True))
        for oldest in list(
            islice(self._known, max(len(self._known) - _MAX_CACHED_WORDS, 0))
        ):
            del self._known[oldest]
        return [
            new_ids[word] if ids is None else ids
            for word, ids in zip(words, cached_ids, strict=True)
        ]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[WordEncoder]:
    """Broadcast an encoder for a ``tokenizers`` JSON file, so only the driver needs the file."""
    return spark.sparkContext.broadcast(
        WordEncoder(Path(path).read_text(encoding="utf-8"))
    )
