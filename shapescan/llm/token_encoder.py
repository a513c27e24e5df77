"""Batch encoding with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shapescan.llm.buffers import (
    build_byte_mask,
    split_at_offsets,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
)

_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1000
_ASCII_LETTER = build_byte_mask(string.ascii_letters.encode())
_ASCII_OTHER = build_byte_mask(range(0x80)) & ~_ASCII_LETTER
_NEVER_STARTS_SPACE = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class TokenEncoder:
    """Produces the same token ids as encoding full texts with ``add_special_tokens=False``.

    Plain byte-level BPE never merges across a space that starts a word, or across the end of a run of
    letters. Texts are split at those boundaries and the ids are cached per word, which is several times faster.
    Other tokenizers encode full texts. With ``special_as_text``, special tokens are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_as_text = special_as_text
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._by_word = _is_plain_byte_bpe(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as ``dtype``."""
        self._tokenizer.encode_special_tokens = self._special_as_text
        if not self._by_word:
            packed = (
                self._ids(text.as_py(), is_pretokenized=False).tobytes()
                for text in texts
            )
            return pa.array(packed, pa.large_binary())
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        n_cached = len(self._words)
        self._words, word_indices = distinct(
            pa.concat_arrays([self._words, split_at_offsets(data, boundaries)])
        )
        batch_starts = range(n_cached, len(self._words), _WORDS_PER_CALL)
        encoded = (
            self._encode_words(self._words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        ids, word_offsets = flatten_bytes(self._word_ids.take(word_indices[n_cached:]))
        return split_at_offsets(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of word boundaries. Texts containing an added token are not split."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _NEVER_STARTS_SPACE[data[1:]]
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= _ASCII_LETTER[data[:-1]] & _ASCII_OTHER[data[1:]]
        for token in self._added:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[offsets[i] : offsets[i + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        The library is faster on long strings, so words that its pre-tokenizer will split anyway are concatenated.
        """
        data, offsets = flatten_bytes(words)
        second_bytes = data.take(offsets[1:-1] + 1, mode="clip")
        is_pretokenizer_split = (
            (data[offsets[1:-1]] == ord(" "))
            & _NEVER_STARTS_SPACE[second_bytes]
            & (np.diff(offsets[1:]) > 1)
        )
        joined = split_at_offsets(data, offsets[~np.pad(is_pretokenizer_split, 1)])
        ids = self._ids(
            joined.cast(pa.large_string()).to_pylist(), is_pretokenized=True
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return split_at_offsets(ids.view(np.uint8), token_offsets * self.dtype.itemsize)

    def _ids(self, sequence: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(map(_is_plain_token, config.get("added_tokens", ())))
    )


def _is_plain_token(added: dict) -> bool:
    """Return whether an added token matches exactly one byte per character and contains no spaces."""
    return bool(re.fullmatch("[!-~]+", added["content"])) and not (
        added.get("lstrip") or added.get("rstrip")
    )
