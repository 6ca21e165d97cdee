"""Tokenize text with a ``tokenizers`` vocabulary file, which must be readable on every executor."""

from __future__ import annotations

import functools
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from arcwalk.llm.arrays import concat_ranges, segment_sums
from arcwalk.llm.tasks import apply_arrow_udf

# Each distinct word is looked up once per slice, so larger slices amortize lookups over more repeated words.
SLICE_BYTES = 4 << 20
_MOST_REMEMBERED_BYTES = 48 << 20
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(string.punctuation)}]*)")
_PROBE = f" It's  a\tTest,\n\nof 12 Wörds?! \r\n(and\vblanks) . {_LETTERS}{string.punctuation} "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If a probe string shows that the tokenizer drops whitespace and encodes words independently, each distinct word is
    encoded once and stored in a size-bounded cache. This is many times faster than encoding every text.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._symbols = {
            ord(character): self._symbol(character)
            for character in _LETTERS + string.punctuation
        }
        probe = " ".join(
            [
                _PROBE,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._word_ids(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text. Null texts have no tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            encoded = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        return self._tokens[concat_ranges(starts[codes], lengths)], segment_sums(
            lengths, split.offsets.to_numpy()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _symbol(self, character: str) -> str:
        """Return a character after normalization and pre-tokenization, as passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word. Latin letters followed by punctuation go directly to the model, avoiding most of the cost."""
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for run in match.groups()
                if run
                for token in self._merge(run.translate(self._symbols))
            ]
        return self._ids(word)

    def _forget(self) -> None:
        self._words, self._tokens, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, int),
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        if (
            self._words.nbytes + self._tokens.nbytes + self._bounds.nbytes
            > _MOST_REMEMBERED_BYTES
        ):
            self._forget()
        positions = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        tokens, end_offsets = array("I"), array("q")
        for word in words.to_pylist():
            tokens.extend(self._word_ids(word))
            end_offsets.append(len(tokens))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._tokens) + np.array(end_offsets)]
        )
        self._tokens = np.concatenate([self._tokens, tokens])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder for a vocabulary file, so that tasks share its word cache."""
    return Encoder(path)


def token_count(tokenizer_path: str) -> Column:
    """Count the tokens in the ``text`` column, returning 0 for nulls."""
    return apply_arrow_udf(
        lambda texts: encoder(tokenizer_path).encode(texts)[1],
        "BIGINT",
        "text",
        size=SLICE_BYTES,
    )
