"""Token id encoding for Spark: each sequence is one binary value of little-endian unsigned 32-bit integers."""

import codecs
import json
import os
import re
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scaletrend.llm.texts import BoundedCache, TaskLocalCacheMixin
from scaletrend.llm.words import EncodedWords

ID_BYTES = 4

# Preprocessing steps of lowercasing word tokenizers. No step crosses a word boundary, and whitespace is dropped.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# A simple word (these letters, then ASCII punctuation) only needs lowercasing and a split before the punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its byte-level BPE character: itself if visible, otherwise a code point from U+0100 up."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    }


class FileTokenizer(TaskLocalCacheMixin):
    """Produces the same ids as the ``tokenizers`` library for a file, without special tokens, truncation or padding.

    The file is read on construction and its contents are serialised with this object. Word tokenizers encode each
    distinct word once; all other tokenizers encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        preprocessors = (config["normalizer"] or {}).get("normalizers", [])
        preprocessors += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens_are_tags = all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        self._by_word = preprocessors == _WORD_NORMALIZERS and added_tokens_are_tags

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(map(self._encode, texts.to_pylist()), pa.binary())
        words = EncodedWords(texts)
        suffixes = pc.utf8_ltrim(words.distinct, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, punctuation), "")
        stem_ids = _lookup_word_ids(
            self._stems,
            pc.if_else(
                is_simple,
                pc.utf8_lower(pc.ascii_rtrim(words.distinct, punctuation)),
                "",
            ),
        )
        remainder_ids = _lookup_word_ids(
            self._other_words, pc.if_else(is_simple, suffixes, words.distinct)
        )
        return words.joined(pc.binary_join_element_wise(stem_ids, remainder_ids, b""))

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _stems(self) -> BoundedCache:
        """Cache of packed ids per stem. Skips preprocessing, where offset tracking dominates the library's time."""
        tokenize = self._tokenizer.model.tokenize
        alphabet = "".join(bytes_to_unicode().values())

        def encode_stem(stem: str) -> bytes:
            mapped_stem = (
                stem
                if stem.isascii()
                else codecs.charmap_decode(stem.encode(), "strict", alphabet)[0]
            )
            return pack_ids([token.id for token in tokenize(mapped_stem)])

        return BoundedCache(encode_stem, max_bytes=48 << 20)

    @cached_property
    def _other_words(self) -> BoundedCache:
        return BoundedCache(self._encode, max_bytes=16 << 20)


def _lookup_word_ids(cache: BoundedCache, words: pa.Array) -> pa.Array:
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(cache.__getitem__, distinct)), pa.binary()).take(
        encoded.indices
    )
