"""Align two tokenisations of a text into groups that span the same bytes, and extract token links from the groups.

An alignment consists of four binary values. ``a_ids`` and ``b_ids`` hold the token ids as little-endian integers of the
smallest width that fits the vocabulary. ``a_cuts`` and ``b_cuts`` hold one byte per token: 1 if the token ends a group.
"""

import codecs
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from scaletrend.llm.bpe import validate_byte_level_bpe, build_word_pattern
from scaletrend.llm.texts import BoundedCache, TaskLocalCacheMixin, blocks
from scaletrend.llm.token_ids import ID_BYTES, bytes_to_unicode, pack_ids

ALIGNMENT_COLUMNS = ["a_ids", "a_cuts", "b_ids", "b_cuts"]
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

_TOKENS_PER_BLOCK = 500_000
_SPACE = ord(" ")

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Tokenizer(Protocol):
    token_bytes: list[bytes]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word. Every word must start with a space."""


class ByteLevelTokenizer(TaskLocalCacheMixin):
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` file. Special token strings are treated as plain text."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        validate_byte_level_bpe(json.loads(self._definition))
        self._parts = build_word_pattern(planes=4)
        byte_decoder = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = re.compile(self._parts).findall
        lookup_ids = self._merged.__getitem__
        packed = [b"".join(map(lookup_ids, split(word))) for word in words]
        return (
            np.frombuffer(b"".join(packed), "<u4"),
            np.fromiter(map(len, packed), np.int64) // ID_BYTES,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)

    @cached_property
    def _merged(self) -> BoundedCache:
        """Cache of packed ids per pre-token. Only runs BPE merges, as offset tracking dominates the library's time."""
        merge = self._tokenizer.model.tokenize
        alphabet = "".join(bytes_to_unicode().values())

        def encode_part(part: str) -> bytes:
            return pack_ids(
                [
                    token.id
                    for token in merge(
                        codecs.charmap_decode(part.encode(), "strict", alphabet)[0]
                    )
                ]
            )

        return BoundedCache(encode_part, max_entries=400_000)


class SentencePieceTokenizer(TaskLocalCacheMixin):
    """Tokenizer loaded from a SentencePiece model file. The model adds the leading space itself."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("pieces that span several words are not supported")
        self.token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._model.encode([word[1:] for word in words], num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


class TokenLinks(NamedTuple):
    """One entry per distinct id pair per group: the ``text`` index within the block, the pair code and link count."""

    text: np.ndarray
    pair: np.ndarray
    occurrences: np.ndarray


class _TokenBatch(NamedTuple):
    """One tokenizer's concatenated tokens for several texts. ``bounds`` holds the offsets of the texts."""

    ids: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray

    def group_sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.cuts), prepend=-1)

    def group_bounds(self) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(self.cuts), self.bounds)


class Aligner(TaskLocalCacheMixin):
    """Aligns the tokens produced by tokenizers ``a`` and ``b``. Each text is prefixed with a space first."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        self._tokenizers = a, b
        self.layout = AlignmentLayout(len(a.token_bytes), len(b.token_bytes))

    def vocabularies(self) -> Iterator[pa.Table]:
        """Yield the ``(a_id, a_token)`` and ``(b_id, b_token)`` tables that map each token id to its bytes."""
        for side, tokens in zip("ab", self._spellings, strict=True):
            yield pa.table(
                {f"{side}_id": np.arange(len(tokens)), f"{side}_token": tokens}
            )

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the :data:`SIZE_COLUMNS` and :data:`ALIGNMENT_COLUMNS` for each text.

        A text gets no tokens unless it round-trips exactly through both tokenizers.
        """
        words, offsets = _words(texts)
        distinct, codes = words.dictionary, words.indices.to_numpy()
        encoded = [
            tokenizer.encode(distinct.to_pylist()) for tokenizer in self._tokenizers
        ]
        lossless = np.ones(len(distinct), bool)
        for token_bytes, (ids, counts) in zip(self._spellings, encoded, strict=True):
            decoded = pc.binary_join(
                _to_list_array(token_bytes.take(ids), _sizes_to_offsets(counts)), b""
            )
            lossless &= pc.equal(decoded, distinct.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        a, b = self._cut(
            [
                (ids[np.repeat(lossless, counts)], counts * lossless)
                for ids, counts in encoded
            ]
        )

        text_mask = np.logical_and.reduceat(lossless[codes], offsets[:-1])
        codes, offsets = codes[
            np.repeat(text_mask, np.diff(offsets))
        ], _sizes_to_offsets(np.diff(offsets) * text_mask)
        groups = a.group_bounds()
        links = segment_sums(a.group_sizes() * b.group_sizes(), groups)
        sizes = (
            segment_sums(size[codes], offsets)
            for size in (*map(np.diff, (a.bounds, b.bounds, groups)), links)
        )
        per_word = (
            _to_binary_array(values, side.bounds)
            for side in (a, b)
            for values in (side.ids, side.cuts)
        )
        per_text = (
            pc.binary_join(_to_list_array(values.take(codes), offsets), b"")
            for values in per_word
        )
        return dict(
            zip(
                SIZE_COLUMNS + ALIGNMENT_COLUMNS,
                [*map(pa.array, sizes), *per_text],
                strict=True,
            )
        )

    def _cut(
        self, encoded: list[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[_TokenBatch]:
        """Flag the tokens that end at the same byte offset as a token from the other tokenizer."""
        lengths = (
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        )
        ends = [
            np.cumsum(length[ids])
            for length, (ids, _) in zip(lengths, encoded, strict=True)
        ]
        for (ids, counts), own, other, id_type in zip(
            encoded, ends, ends[::-1], self.layout.id_types, strict=True
        ):
            yield _TokenBatch(
                ids.astype(id_type),
                np.isin(own, other, kind="table"),
                _sizes_to_offsets(counts),
            )

    @cached_property
    def _spellings(self) -> list[pa.Array]:
        return [
            pa.array(tokenizer.token_bytes, pa.binary())
            for tokenizer in self._tokenizers
        ]


class AlignmentLayout(TaskLocalCacheMixin):
    """Decodes alignments for two vocabularies of the given sizes. An id pair is encoded as ``a * b_size + b``."""

    def __init__(self, a_size: int, b_size: int) -> None:
        self.a_size, self.b_size = a_size, b_size
        self.id_types = [
            np.min_scalar_type(size - 1).newbyteorder("<") for size in (a_size, b_size)
        ]

    @staticmethod
    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield from (
            batch[rows]
            for rows in blocks(
                pc.binary_length(batch["a_cuts"]).to_numpy(), _TOKENS_PER_BLOCK
            )
        )
        pa.default_memory_pool().release_unused()

    def links(self, batch: pa.RecordBatch) -> TokenLinks:
        """Return the token links of each group.

        Ids are deduplicated within a group before pairing, so a long run of one character is not quadratic.
        """
        a, b = self._sides(batch)
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = _count_ids_per_group(
            a
        ), _count_ids_per_group(b)
        b_offsets = _sizes_to_offsets(np.bincount(b_groups))
        fanout = np.diff(b_offsets)[a_groups]
        b_indices = np.arange(fanout.sum()) + np.repeat(
            b_offsets[a_groups] - _sizes_to_offsets(fanout)[:-1], fanout
        )
        text_indices = np.repeat(np.arange(len(batch)), np.diff(a.group_bounds()))[
            a_groups
        ]
        pair_codes = np.repeat(a_ids * self.b_size, fanout) + b_ids[b_indices]
        return TokenLinks(
            np.repeat(text_indices, fanout),
            pair_codes,
            np.repeat(a_counts, fanout) * b_counts[b_indices],
        )

    def notation(self, batch: pa.RecordBatch) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = self._sides(batch)
        sizes = np.column_stack([a.group_sizes(), b.group_sizes()])
        a_mask = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        terms = np.empty(len(a_mask), np.int32)
        terms[a_mask] = a.ids.astype(np.int32) * 3 + a.cuts
        terms[~a_mask] = b.ids.astype(np.int32) * 3 + b.cuts * np.int32(2)
        return pc.ascii_rtrim(
            pc.binary_join(
                _to_list_array(self._terms.take(terms), a.bounds + b.bounds), ""
            ),
            ";",
        )

    def _sides(self, batch: pa.RecordBatch) -> Iterator[_TokenBatch]:
        for side, id_type in zip("ab", self.id_types, strict=True):
            ids, cuts = (
                b"".join(batch[f"{side}_{name}"].to_pylist())
                for name in ("ids", "cuts")
            )
            counts = pc.binary_length(batch[f"{side}_cuts"]).to_numpy()
            yield _TokenBatch(
                np.frombuffer(ids, id_type),
                np.frombuffer(cuts, bool),
                _sizes_to_offsets(counts),
            )

    @cached_property
    def _terms(self) -> pa.Array:
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(self.a_size, self.b_size))
                for sep in ",|;"
            ]
        )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(_sizes_to_offsets(values)[offsets])


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts into a flat, dictionary-encoded array of words, and return it with each text's offset.

    A word starts at a space that is neither preceded by a space nor followed by whitespace. Neither tokenizer type
    looks across such a boundary, so each distinct word only needs to be processed once per block.
    """
    prefixed = pc.binary_join_element_wise(" ", texts, "")
    text_offsets = _sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1])
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = (
        (data[1:-1] == _SPACE)
        & (data[:-2] != _SPACE)
        & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return _to_binary_array(data, word_offsets).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _count_ids_per_group(
    tokens: _TokenBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and count for each distinct id in each group."""
    sizes = tokens.group_sizes()
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens.ids, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view(np.uint8))],
    )
