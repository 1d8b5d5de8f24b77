"""Split texts into words on ASCII whitespace. Each text ends with one empty word as an end-of-text marker."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scaletrend.llm.texts import iter_text_blocks, sanitised_text

WordNormaliser = Callable[[pa.Array], pa.Array]

# Real words are never empty, so the empty string is safe to use as the end-of-text sentinel.
END = ""


def lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def lower_unicode(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


class EncodedWords:
    """The words of a block of texts, dictionary-encoded as indices into ``distinct``."""

    def __init__(self, texts: pa.Array) -> None:
        # Splitting yields an empty word for leading or trailing whitespace, so trim the start and pad the end.
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, " ", ""))
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._offsets = word_lists.offsets.to_numpy()

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self._codes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.add.reduceat(values[self._codes], self._offsets[:-1])

    def joined(self, values: pa.Array) -> pa.Array:
        """Concatenate ``values`` over the words of each text, given one binary value per distinct word."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self._offsets, values.take(self._codes)), b""
        )

    def only(self, mask: np.ndarray) -> pa.Array:
        """Return each text's words filtered by ``mask``, which holds one boolean per distinct word."""
        end_offsets = np.cumsum(self.totals(mask.astype(np.int64)))
        words = self.distinct.take(self._codes[mask[self._codes]])
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, end_offsets), pa.int32()), words
        )


def count_words(docs: DataFrame, normalise: WordNormaliser, label: Column) -> DataFrame:
    """Return ``(label, word, n)``: the count of each normalised word, including :data:`END`, per integer label.

    Counts are pre-aggregated per block of texts, so a frequent word shuffles only one row per block and label.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in (batch.columns for batch in batches):
            for block in iter_text_blocks(texts):
                for label_value in labels[block].unique():
                    words = EncodedWords(
                        normalise(
                            texts[block].filter(pc.equal(labels[block], label_value))
                        )
                    )
                    columns = [
                        pa.repeat(label_value, len(words.distinct)),
                        words.distinct,
                        words.counts(),
                    ]
                    yield pa.record_batch(columns, names=["label", "word", "n"])

    labelled_df = docs.select(
        label.cast("int").alias("label"), sanitised_text().alias("text")
    )
    partial_counts = labelled_df.mapInArrow(
        count_partition, "label int, word string, n long"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
