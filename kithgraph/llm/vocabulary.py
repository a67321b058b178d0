"""Tokenizer loading, and pre-tokenization at split points that leave every token unchanged.

The substrings between split points are called pre-tokens. They repeat often, so each distinct one
is encoded once and cached, and the token ids of full texts are then assembled with Arrow.
"""

from __future__ import annotations

import json
import os
import re
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from kithgraph.llm.batches import (
    strings_to_bytes,
    list_offsets,
    lists_of,
    to_python_strings,
    bytes_to_strings,
)

ID_BYTES = 4

_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 32
_MERGE_BATCH_SIZE = 4096

# A serialized no-op SentencePiece normalizer: no character map, no dummy prefix and no whitespace
# removal. Appending it to a serialized model overrides the model's own normalizer.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Matches words that the byte-level regex does not split, so only the BPE merges need to run.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


class WordEncoder:
    """Encodes lists of pre-tokens to token ids, using a bounded cache."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def __call__(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        packed = pa.array(
            self._packed_ids(to_python_strings(dict_encoded.dictionary)), pa.binary()
        )
        data, offsets = strings_to_bytes(packed.take(dict_encoded.indices))
        return lists_of(
            offsets[list_offsets(pre_tokens)] // ID_BYTES, data.view(np.int32)
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _MERGE_BATCH_SIZE):
            indices = cache_misses[start : start + _MERGE_BATCH_SIZE]
            for index, ids in zip(
                indices, self._encode_words([words[i] for i in indices])
            ):
                packed[index] = array("i", ids).tobytes()
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = packed[index]
        return packed


class Vocabulary(ABC):
    """Base class for tokenizers. ``spellings`` maps each token id to its bytes, and ``special``
    lists the strings that are encoded as special tokens when they occur in a text."""

    spellings: pa.BinaryArray
    special: Sequence[str] = ()

    @abstractmethod
    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the normalization that the tokenizer runs before its merges."""

    @abstractmethod
    def strings(self) -> list[str]:
        """Return the vocabulary entries made of complete characters, in normalized form."""

    @abstractmethod
    def merge(self, words: list[str]) -> list[list[int]]:
        """Encode each pre-token to token ids with the underlying tokenizer library."""

    @abstractmethod
    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte except the first, whether it is safe to split before it."""

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens whose concatenated ids equal the ids of the full text."""
        data, offsets = strings_to_bytes(self.normalize(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._safe_cuts(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        return lists_of(
            np.searchsorted(split_points, offsets), bytes_to_strings(data, split_points)
        )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def _absent_byte_pairs(entries: Iterable[str]) -> np.ndarray:
    """Return a 256 by 256 mask of the byte pairs that occur in none of the entries."""
    is_absent = np.ones((256, 256), bool)
    for pair in {pair for entry in entries for pair in pairwise(entry.encode())}:
        is_absent[pair] = False
    return is_absent


def decode_token_ids(token_bytes: pa.BinaryArray, ids: pa.ListArray) -> list[str]:
    """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
    data, offsets = strings_to_bytes(token_bytes.take(ids.flatten()).fill_null(b""))
    text_offsets = offsets[list_offsets(ids)]
    return [
        str(data[start:end].data, "utf-8", "replace")
        for start, end in pairwise(text_offsets)
    ]


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback.

    Texts are split between characters that are adjacent in no piece, as no token can span them.
    """

    def __init__(self, model_proto: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self._merger = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the SentencePiece model must have byte fallback")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = range(processor.get_piece_size())
        self.pieces = {
            processor.id_to_piece(i): i
            for i in ids
            if not any(f(i) for f in reserved_checks)
        }
        self.scores = [processor.get_score(i) for i in ids]
        bytes_by_id = {
            i: piece.replace("▁", " ").encode() for piece, i in self.pieces.items()
        }
        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.spellings = pa.array(
            [bytes_by_id.get(i) or processor.decode([i]).encode() for i in ids]
        )
        is_lead_byte = np.arange(256) & 0xC0 != 0x80
        self._cut_pairs = (_absent_byte_pairs(self.pieces) & is_lead_byte).ravel()

    def is_unigram(self) -> bool:
        """Return whether this is a unigram model, which selects pieces by score, not by merges."""
        try:
            self._library.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    def normalize(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._library.normalize, to_python_strings(texts)), pa.string()
        )

    def strings(self) -> list[str]:
        return list(self.pieces)

    def merge(self, words: list[str]) -> list[list[int]]:
        return self._merger.encode(words, num_threads=1)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids, stripping the dummy prefix space added by encoding."""
        prefix = " " if self._library.normalize("a").startswith("▁") else ""
        return pa.array(
            [
                text.removeprefix(prefix)
                for text in decode_token_ids(self.spellings, ids)
            ]
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._cut_pairs[_byte_pairs(data)]


class ByteBPEVocabulary(Vocabulary):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    Its regex has no lookbehind, and always splits after a run of letters and before a space that is
    followed by a visible character. Texts are split at those points, except around special tokens.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                _PLAIN_WORD_PATTERN.fullmatch(token["content"])
                for token in added_tokens
            )
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError("the tokenizer must be plain byte-level BPE")
        self._definition = tokenizer_json
        self.special = [token["content"] for token in added_tokens]

        # Visible Latin-1 bytes map to themselves; the rest map to code points from U+0100 upward.
        alphabet = sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
        char_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 256)
        )
        self._signs = {byte: byte for byte in range(256)} | {
            b: c for c, b in char_to_byte.items()
        }
        bytes_by_id = {token["id"]: token["content"].encode() for token in added_tokens}
        for entry, i in config["model"]["vocab"].items():
            bytes_by_id[i] = bytes_by_id.get(i) or entry.translate(char_to_byte).encode(
                "latin-1"
            )
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )

        all_bytes = np.arange(256)
        is_letter = np.isin(all_bytes, list(string.ascii_letters.encode()))
        ends_letter_run = np.outer(is_letter, ~is_letter & (all_bytes < 0x80))
        self._free_pairs = _absent_byte_pairs(self.special).ravel()
        self._cut_pairs = ends_letter_run.ravel() & self._free_pairs
        ambiguous_bytes = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self.special),
        ]
        self._visible = (all_bytes > 0x20) & ~np.isin(all_bytes, ambiguous_bytes)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        """The underlying tokenizer, built lazily on first use, normally on an executor."""
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def normalize(self, texts: pa.Array) -> pa.Array:
        return texts

    def strings(self) -> list[str]:
        entries = (
            entry.decode(errors="replace")
            for entry in to_python_strings(self.spellings)
        )
        return [entry for entry in entries if "\ufffd" not in entry]

    def merge(self, words: list[str]) -> list[list[int]]:
        model = self._library.model
        encode = self._library.encode

        def encode_word(word: str) -> list[int]:
            if not _PLAIN_WORD_PATTERN.fullmatch(word):
                return encode(word, add_special_tokens=False).ids
            byte_level_word = word.encode().decode("latin-1").translate(self._signs)
            return [token.id for token in model.tokenize(byte_level_word)]

        return list(map(encode_word, words))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        pairs = _byte_pairs(data)
        is_split = self._cut_pairs[pairs]
        spaces = np.flatnonzero(data[1:-1] == 0x20)
        is_split[spaces] |= (
            self._visible[data[spaces + 2]] & self._free_pairs[pairs[spaces]]
        )
        return is_split


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model`` or byte-level BPE ``.json``. Only the driver reads it."""
    content = Path(path).read_bytes()
    return (
        ByteBPEVocabulary(content.decode())
        if path.endswith(".json")
        else SentencePieceVocabulary(content)
    )
