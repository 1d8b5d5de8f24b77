"""Credential detection in text. All rules are compiled into one automaton that scans each text in a single pass."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scaletrend.llm.automaton import SEPARATOR, Match, PatternSet
from scaletrend.llm.texts import map_documents, sanitised_text


class SecretRule(NamedTuple):
    """A detection rule for one ``kind`` of secret.

    If ``pattern`` ends in a repetition, that part is the secret value and must be at least ``min_value`` bytes long. A
    match with a shorter value is dropped but still consumes its input. With no minimum, the whole match is the value.
    """

    kind: str
    pattern: str
    min_value: int = 0


# Provider-independent heuristics: an assignment to a sensitive name, an access key id, a long hex string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 12),
    SecretRule("hex", r"[0-9a-f]+", 32),
)

# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY( BLOCK)?-----[\sA-Za-z0-9+/=\\]*",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 16),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", 36),
    SecretRule("google", r"AIza[\w-]+", 35),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, value_start: long, end: long>>"
)


class SecretScanner:
    """A scanner that compiles its ``rules`` on construction, so only the transition tables are sent to executors.

    Any number of rules is supported. Multiple passes are needed only if they do not fit in one automaton.
    """

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._kinds = [rule.kind for rule in rules]
        self._min_values = np.array([rule.min_value for rule in rules])
        self.patterns = PatternSet([rule.pattern for rule in rules])

    def spans(self, texts: pa.Array) -> dict[str, pa.Array]:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), bytes([SEPARATOR]), b""
        )
        text_offsets = np.append(
            0, np.cumsum(pc.binary_length(terminated_texts).to_numpy())
        )
        data = np.frombuffer(terminated_texts.buffers()[2], np.uint8, text_offsets[-1])

        matches = np.fromiter(
            self.patterns.matches(data, self._min_values),
            (np.int64, len(Match._fields)),
        )
        rule_ids, starts, tail_starts, ends = matches[
            np.argsort(matches[:, 1], kind="stable")
        ].T
        span_offsets = (
            starts,
            np.where(self._min_values[rule_ids], tail_starts, starts),
            ends,
        )
        list_offsets = np.searchsorted(starts, text_offsets)
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = np.repeat(
            to_char_offsets(text_offsets[:-1]), np.diff(list_offsets)
        )
        fields = [
            pa.array(self._kinds).take(rule_ids),
            *(to_char_offsets(offsets) - text_starts for offsets in span_offsets),
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "value_start", "end"]
        )
        return {
            "spans": pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)
        }


@cache
def default_scanner() -> SecretScanner:
    return SecretScanner(BASE_RULES + FORMAT_RULES)


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return ``(doc_id, spans)``, with the ``kind``, ``start``, ``value_start`` and ``end`` of each detected secret.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by rule
    order. Spans of the same kind never overlap; spans of different kinds may.

    A null or empty text has no spans. A very long text is scanned in full, in linear time and with about 20 bytes of
    memory per input byte. Rows are scanned independently, without a shuffle, even if their ids are null or duplicated.
    Other columns are ignored, and empty input gives an empty result.
    """
    return map_documents(
        docs, sanitised_text(), (scanner or default_scanner()).spans, _SPANS_SCHEMA
    )
