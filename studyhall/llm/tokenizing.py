"""Encode texts as token ids using a ``tokenizers`` definition file."""

import json
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from studyhall.llm.arrays import lengths_to_offsets
from studyhall.llm.texts import Texts
from studyhall.llm.word_cache import WordCache

# A tokenizer with this config lowercases, drops whitespace and encodes each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, for which normalization is equivalent to lowercasing.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[]{}'))
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_BYTE = 0xCC
_WORDS_PER_BATCH = 1 << 15


class TextEncoder:
    """A serializable tokenizer for use on executors. Its output matches ``encode(text, add_special_tokens=False)``.

    If the config guarantees that tokenization never crosses whitespace, each word is encoded only once per worker.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self.is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                for token in config["added_tokens"]
            )
            and not config["model"].get("dropout")
        )

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return the flattened token ids and the count per text."""
        ids, offsets = (
            self._by_words(texts) if self.is_wordwise else self._by_texts(texts)
        )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _by_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = [
            text.decode(errors="replace") for text in texts.to_arrow().to_pylist()
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word using the cache.

        Splitting off punctuation and lowercasing first letters, as the tokenizer would, improves the cache hit rate.
        """
        data = np.append(texts.data, np.uint8(0))
        punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data))
        split_points = punct_positions[
            data[punct_positions - 1] - np.uint8(ord("a")) < 26
        ]
        words = Texts(texts.data, np.union1d(texts.offsets, split_points)).words()
        uppercase_starts = words.starts[
            data.take(words.starts) - np.uint8(ord("A")) < 26
        ]
        data[
            uppercase_starts[data[uppercase_starts + 1] < _FIRST_COMBINING_BYTE]
        ] += ord("a") - ord("A")

        encoded_batches = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for i in range(0, len(words.starts), _WORDS_PER_BATCH):
            starts = words.starts[i : i + _WORDS_PER_BATCH]
            ends = words.ends[i : i + _WORDS_PER_BATCH]
            batch_bytes = data[starts[0] : ends[-1]].tobytes()
            encoded_batches.append(
                self._cache.look_up(batch_bytes, starts - starts[0], ends - starts[0])
            )
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        return ids, lengths_to_offsets(counts)[words.starts.searchsorted(texts.offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize
        translation_table = [
            (
                tokenizer.pre_tokenizer.pre_tokenize_str(char.lower())[0][0]
                if char.isalpha()
                else None
            )
            for char in map(chr, range(0x100))
        ]

        def encode_word(word: bytes) -> list[int]:
            """Encode one word.

            Words of Latin-1 letters go directly to the model; normalizing and pre-tokenizing take three times as long.
            """
            if word.isalpha():
                return [token.id for token in tokenize(word.lower().decode())]
            text = word.decode("utf-8", "replace")
            if _PLAIN_WORD.fullmatch(text):
                return [
                    token.id for token in tokenize(text.translate(translation_table))
                ]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return WordCache(encode_word)
