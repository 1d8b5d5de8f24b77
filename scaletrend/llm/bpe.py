"""Byte-level BPE using longest-match search with pairwise checks and backtracking, instead of replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that pair's
text. The encoder therefore picks the longest token compatible with the previous one, and backtracks if there is none.
Only one valid sequence ends at any position, so failed positions are never revisited and encoding takes linear time.
"""

import codecs
import json
import re
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, pre_tokenizers

from scaletrend.llm.texts import (
    BoundedCache,
    TaskLocalCacheMixin,
    map_documents,
    iter_text_chunks,
    sanitised_text,
)
from scaletrend.llm.token_ids import bytes_to_unicode, pack_ids

# Tokens are numbered by rank: the 256 byte values first, then the result of each merge in order.
_NUM_BYTE_VALUES = 256
_NONE = -1

# Pre-tokenization regex that splits text into words, with placeholders for the letter, number and whitespace classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WORD_START = re.compile(r"(?<=\S)[ \n]")

# Character classes limited to the BMP match much faster. All letters and numbers are in the first four Unicode planes.
_UNICODE_PLANE_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile(f"[^\0-{chr(_UNICODE_PLANE_SIZE - 1)}]")

_IDS_PER_CHUNK = 1 << 18


class MergeTable(TaskLocalCacheMixin):
    """Encodes single words using a list of ``merges``. Words and ``tokens`` use one character per byte."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.tokens = [
            *bytes_to_unicode().values(),
            *(left + right for left, right in merges),
        ]
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self._parts = [(_NONE, _NONE)] * _NUM_BYTE_VALUES + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        if len(ranks) < len(self.tokens) or any(
            max(parts) >= token for token, parts in enumerate(self._parts)
        ):
            raise ValueError("every merge must make a new token out of older ones")
        self._merged = {
            parts: token
            for token, parts in enumerate(self._parts)
            if token >= _NUM_BYTE_VALUES
        }

        # A token is unreachable if BPE would not produce it from its own text.
        reachable = dict(zip(self.tokens, range(_NUM_BYTE_VALUES)))
        for token, (left, right) in enumerate(merges, _NUM_BYTE_VALUES):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(*self._parts[token], until=token)
            ):
                reachable[left + right] = token
        self._usable = list(reachable.values())
        self._lengths = [len(token) for token in self.tokens]
        self._next_shorter = [
            next(
                (
                    reachable[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in reachable
                ),
                _NONE,
            )
            for token in self.tokens
        ]

    def encode(self, word: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        # The longest untried token at each position. Matches are ordered by end index, so the longest is written last.
        candidates = [_NONE] * len(word)
        for end_index, token in self._automaton.iter(word):
            candidates[end_index + 1 - lengths[token]] = token
        tokens, position, end = [], 0, len(word)
        while position < end:
            token = candidates[position]
            if token == _NONE:
                position -= lengths[tokens.pop()]
                continue
            candidates[position] = next_shorter[token]
            if not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += lengths[token]
        return tokens

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether no merge with a rank below ``until`` crosses the boundary between two tokens.

        Merges at the boundary are undone in reverse rank order. Each pair that was adjacent there must have been
        consumed before its own merge applied. Equal-rank merges apply left to right, so a merge across the boundary
        wins a tie against one on its right.
        """
        while self._merged.get((left, right), until) >= until:
            if max(left, right) < _NUM_BYTE_VALUES:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False

    @cached_property
    def _compatible(self) -> BoundedCache:
        """Token pair compatibility cache, populated lazily because the full table would have billions of entries."""
        return BoundedCache(
            lambda pair: self._stay_apart(*pair, until=len(self.tokens)),
            max_entries=300_000,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._usable:
            automaton.add_word(self.tokens[token], token)
        automaton.make_automaton()
        return automaton


class BytePairCodec(TaskLocalCacheMixin):
    """Byte-level BPE codec loaded from a ``tokenizers`` JSON file.

    The file is read on construction and its contents are serialized with the object. Added tokens, such as
    ``<|endoftext|>``, are encoded as those tokens wherever their strings appear in a text.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._merges = MergeTable(
            [
                tuple(merge.split(" ") if isinstance(merge, str) else merge)
                for merge in merges
            ]
        )
        self._ids = [pack_ids([vocabulary[token]]) for token in self._merges.tokens]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._usual_words = build_word_pattern(planes=1)
        self._any_words = build_word_pattern(planes=4)

        byte_decoder = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        bytes_by_id = {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
        # A trailing empty entry acts as the sentinel for all out-of-vocabulary ids.
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids, packed as little-endian unsigned 32-bit integers."""
        parts = self._added_pattern.split(text)
        ids = [b""] * len(parts)
        ids[::2] = [
            b"".join(map(self._encode_stretch, iter_text_chunks(part, _WORD_START)))
            for part in parts[::2]
        ]
        ids[1::2] = [pack_ids([self._added[token]]) for token in parts[1::2]]
        return b"".join(ids)

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = np.minimum(np.frombuffer(packed_ids, "<u4"), len(self._offsets) - 2)
        parts = []
        for start in range(0, len(ids), _IDS_PER_CHUNK):
            chunk = ids[start : start + _IDS_PER_CHUNK]
            ends = self._offsets[chunk + 1]
            sizes = ends - self._offsets[chunk]
            parts.append(
                self._bytes[
                    np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                ].tobytes()
            )
        return b"".join(parts).decode(errors="replace")

    def _encode_stretch(self, chunk: str) -> bytes:
        pattern = (
            self._any_words if _NON_BMP_PATTERN.search(chunk) else self._usual_words
        )
        return b"".join(map(self._words.__getitem__, re.findall(pattern, chunk)))

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _words(self) -> BoundedCache:
        encode = self._merges.encode
        get_id = self._ids.__getitem__
        charmap = "".join(bytes_to_unicode().values())

        def encode_word(word: str) -> bytes:
            return b"".join(
                map(
                    get_id,
                    encode(codecs.charmap_decode(word.encode(), "strict", charmap)[0]),
                )
            )

        return BoundedCache(encode_word)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents into ``(doc_id, ids)`` without a shuffle. ``round_trip`` adds the decoded ``text``.

    A null or empty text produces no ids. Encoding time is linear even for very long texts, but a text and its ids must
    fit in one task. Each row is encoded independently, even if its ``doc_id`` is null or duplicated. Other columns are
    ignored, and empty input produces an empty result.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = pa.array(map(codec.encode, texts.to_pylist()), pa.binary())
        return {"ids": ids, **(_decode_batch(ids, codec) if round_trip else {})}

    return map_documents(
        docs,
        sanitised_text(),
        encode_batch,
        "ids binary, text string" if round_trip else "ids binary",
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)``. Null ``ids`` decode to an empty string."""
    return map_documents(
        encoded_df,
        coalesce("ids", lit(b"")),
        lambda ids: _decode_batch(ids, codec),
        "text string",
    )


def _decode_batch(ids: pa.Array, codec: BytePairCodec) -> dict[str, pa.Array]:
    return {"text": pa.array(map(codec.decode, ids.to_pylist()), pa.string())}


def build_word_pattern(planes: int) -> str:
    """Build the pre-tokenization regex, expanding character classes to match the Unicode version of ``tokenizers``."""
    characters = "".join(
        chr(code)
        for code in range(planes * _UNICODE_PLANE_SIZE)
        if not 0xD800 <= code <= 0xDFFF
    )

    def expand_class(character_class: str) -> str:
        runs = pre_tokenizers.Split(
            Regex(f"{character_class}+"), "removed", invert=True
        ).pre_tokenize_str(characters)
        return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    return _WORD_PATTERN_TEMPLATE.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


def validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normalizer or word markers, is supported"
        )
