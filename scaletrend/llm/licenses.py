"""Licence detection by matching digests of canonicalised text.

The canonical form follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, comment and list
markers, copyright statements, the holder's name and equivalent spellings. It is built from the token stream, so line
breaks have no effect. Any other change to a word changes the digest.

The copyright holder's name is the only free-text field. It ends at the first stopword that signals a sentence or a
condition, so that added conditions are not stripped along with it.

``python -m scaletrend.llm.licenses FILE...`` prints the digest and length of licence files, for the built-in catalog.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from scaletrend.llm.joins import broadcast_if_small
from scaletrend.llm.license_texts import LONG_LICENSES, iter_license_variants
from scaletrend.llm.texts import map_documents, apply_text_kernel, sanitised_text
from scaletrend.sources.scratch import materialize

# Maps spellings that are equivalent in a licence to their canonical form.
_EQUIVALENT_WORDS = {
    "&": "and",
    "a": "an",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "©": "copyright",
}

# Words that start a sentence or state a condition, and so are never treated as part of a holder's name.
_NAME_STOPWORDS = """
    all allowed any are as at be by can cannot commercial confidential copyright distributed do everyone except
    forbidden if is it licence licenced license licensed may must never no non noncommercial nor not only permission
    permitted prohibited proprietary redistribution released required reserved restricted see shall spdx this to under
    unless use with without you
""".split()

_NAME_WORD = rf"(?!(?:{'|'.join(_NAME_STOPWORDS)})\b)\w++"
_SIGN = r"(?:copyright|\(c\)|©)"
_YEAR = r"(?:\d{4}|year|yyyy)\b"
_URL_OR_EMAIL = r"(?:https?://|[\w.+-]++@)[\w./-]*\w"
# The holder's name ends at a full stop, unless the full stop follows an initial.
_HOLDER = rf"(?:(?:[^\w.]|(?<=\W\w)\.)*+(?:{_URL_OR_EMAIL}|{_NAME_WORD})){{0,10}}"
_COPYRIGHT = re.compile(
    rf"{_SIGN}(?:[^\w(©]{{0,80}}+(?:{_SIGN}|{_YEAR}(?:[-–](?:\d\d|present)\b)?))++{_HOLDER}"
)
_NAMED_HOLDER = re.compile(
    rf"(?<=neither the name of )(?:copyright |{_NAME_WORD} ){{1,10}}(?=nor )"
    rf"|(?<=is provided by )(?:copyright |{_NAME_WORD} ){{1,10}}(?=as is )"
    rf"|(?<=in no event shall )(?:copyright |{_NAME_WORD} ){{1,10}}(?=be liable )"
)
_LIST_MARKER = re.compile(r"\s\(?(?:(\d{1,2})|[a-z]|[ivx]{2,4})[.)](?!\S)")
_BEFORE_VERSION = re.compile(
    r"\b(?:version|v\.?|[al]?gpl|gfdl|[em]pl|apache|licen[cs]e)[^\w.:;]*\Z"
)
_WORD = re.compile(r"[^\W_]+|[&©]")
_RIGHTS_RESERVED_CANONICAL = "allrightsreserved"

_PASSAGES_SCHEMA = (
    "passages array<struct<first_line: int, last_line: int, digest: binary>>"
)


def canonical_text(text: str) -> str:
    """Strip everything but the licence terms and concatenate the words, so that hyphenation has no effect."""
    normalised = _COPYRIGHT.sub(" ", unicodedata.normalize("NFKC", text).casefold())
    words = _WORD.findall(
        _LIST_MARKER.sub(_strip_marker_unless_version, f" {normalised}")
    )
    wording = " ".join(map(_EQUIVALENT_WORDS.get, words, words))
    if " nor " in wording or " as is " in wording or " liable " in wording:
        wording = _NAMED_HOLDER.sub("", wording)
    wording = wording.replace(" ", "")
    # "All rights reserved" counts as a notice only on its own; otherwise it is part of the copyright statement.
    return wording.replace(_RIGHTS_RESERVED_CANONICAL, "") or wording


def canonical_digest(text: str) -> bytes:
    """Return the SHA-256 digest of a text's canonical form."""
    return _digest(canonical_text(text))


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Return ``(digest, length, license_id)`` for common licences, their standard headers and one-line notices."""
    id_by_wording = {
        canonical_text(text): license_id for license_id, text in iter_license_variants()
    }
    rows = [
        (_digest(wording), len(wording), license_id)
        for wording, license_id in id_by_wording.items()
    ]
    rows += [
        (bytes.fromhex(digest), length, license_id)
        for digest, length, license_id in LONG_LICENSES
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["digest", "length", "license_id"])
    )


def build_catalog(licenses_df: DataFrame) -> DataFrame:
    """Build ``(digest, length, license_id)`` from ``(license_id, text)`` rows, e.g. the SPDX list or custom terms."""

    def fingerprint_texts(texts: pa.Array) -> dict[str, pa.Array]:
        wordings = list(map(canonical_text, texts.to_pylist()))
        return {
            "digest": pa.array(map(_digest, wordings), pa.binary()),
            "length": pa.array(map(len, wordings)),
        }

    entries_df = licenses_df.select(
        apply_text_kernel(
            sanitised_text(), fingerprint_texts, "digest binary, length long"
        ).alias("it"),
        "license_id",
    )
    return entries_df.select("it.*", "license_id")


def scan_licenses(docs: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, canonical_sha256, license_id, notices, license_ids, partial)`` from matches in ``catalog_df``.

    ``license_id`` is the licence matching the full text, if any. Individual lines and runs of consecutive paragraphs
    are also looked up, and their matches are listed in ``notices`` as ``(first_line, last_line, license_id)``, 1-based.
    ``license_ids`` holds the sorted, distinct ids of all matches. ``partial`` is true if only part of the text matches,
    in which case the rest may add conditions. The scan emits only digests, and only matches are shuffled.

    Null texts and texts without words match nothing, and each text must fit in one task. If licences share a digest,
    the alphabetically first id is used. Rows with the same id (including null) and canonical text are deduplicated.
    Other columns are ignored, and empty input gives an empty result.
    """
    grouped_catalog = catalog_df.filter(col("length") > 0).groupBy("digest", "length")
    deduped_catalog_df = materialize(
        grouped_catalog.agg(F.min("license_id").alias("license_id"))
    )
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest licence.
    lengths = deduped_catalog_df.agg(collect_set("length")).first()[0]

    def hash_passages(texts: pa.Array) -> dict[str, pa.Array]:
        passage_type = pa.struct(
            {"first_line": pa.int32(), "last_line": pa.int32(), "digest": pa.binary()}
        )
        passages = [list(_iter_passages(text, lengths)) for text in texts.to_pylist()]
        return {"passages": pa.array(passages, pa.list_(passage_type))}

    lookup_df = broadcast_if_small(deduped_catalog_df.drop("length"))
    hashed_df = map_documents(
        docs, sanitised_text(), hash_passages, _PASSAGES_SCHEMA
    ).withColumn("entire", col("passages")[0]["digest"])
    passages_df = hashed_df.select("doc_id", "entire", inline("passages"))
    is_full_text = isnull("first_line")
    matches_df = passages_df.join(lookup_df, "digest", "left").filter(
        is_full_text | isnotnull("license_id")
    )
    notice = when(~is_full_text, struct("first_line", "last_line", "license_id"))
    result_df = matches_df.groupBy(
        "doc_id", lower(F.hex("entire")).alias("canonical_sha256")
    ).agg(
        F.min(when(is_full_text, col("license_id"))).alias("license_id"),
        sort_array(collect_set(notice)).alias("notices"),
        sort_array(collect_set("license_id")).alias("license_ids"),
    )
    return result_df.withColumn("partial", isnull("license_id") & (size("notices") > 0))


def _iter_passages(
    text: str, lengths: Sequence[int]
) -> Iterator[tuple[int | None, int | None, bytes]]:
    """Yield digests of the full text (no line numbers), each line, and paragraph runs with a length in ``lengths``."""
    yield None, None, canonical_digest(text)
    paragraphs = []
    for has_words, run in groupby(
        enumerate(text.split("\n"), 1), key=lambda line: bool(_WORD.search(line[1]))
    ):
        if has_words:
            line_numbers, lines = zip(*run, strict=True)
            canonical_lines = {
                lineno: wording
                for lineno, wording in zip(line_numbers, map(canonical_text, lines))
                if wording
            }
            yield from (
                (lineno, lineno, _digest(wording))
                for lineno, wording in canonical_lines.items()
            )
            if canonical_lines and (
                wording := canonical_text("\n".join(lines))
            ) not in ("", _RIGHTS_RESERVED_CANONICAL):
                paragraphs.append((min(canonical_lines), max(canonical_lines), wording))

    index_by_offset = {
        offset: i
        for i, offset in enumerate(
            accumulate((len(wording) for *_, wording in paragraphs), initial=0)
        )
    }
    for start, start_index in index_by_offset.items():
        for end in index_by_offset.keys() & [start + length for length in lengths]:
            run = paragraphs[start_index : index_by_offset[end]]
            yield run[0][0], run[-1][1], _digest(
                "".join(wording for *_, wording in run)
            )


def _strip_marker_unless_version(marker: re.Match) -> str:
    is_version = marker[1] and _BEFORE_VERSION.search(
        marker.string, max(marker.start() - 200, 0), marker.start()
    )
    return marker[0] if is_version else " "


def _digest(wording: str) -> bytes:
    return sha256(wording.encode()).digest()


if __name__ == "__main__":
    for file in map(Path, sys.argv[1:]):
        canonical = canonical_text(file.read_text(encoding="utf-8"))
        print(f'("{_digest(canonical).hex()}", {len(canonical)}, "{file.name}"),')
