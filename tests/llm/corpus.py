"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scaletrend.sources.snapshot import table_path

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_metadata content count digest document fingerprint ids kept label lang_pred least length line lines locator "
    "offset position row score sequence_id word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "\n\nA line\r\nand ÀNOTHER İstanbul ΣΊΣΥΦΟΣ ǅ ß\n",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1cseparator \x1d \u2028end",
    "e\u0301 \u0301combining 漢字かな 😀👩\u200d👩\u200d👧 \x00 \ufffd ▁ \U00011de0\u0558a",
    "it's we'LL 12345 3.14 a_b--c ...",
    "before  <|endoftext|> <|ENDOFTEXT|><|startoftext|>after",
]


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns
) -> DataFrame:
    """Build a DataFrame of ``texts`` with a dummy column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        name: ["noise"] * len(texts) for name in CONFLICTING_COLUMN_NAMES
    } | extra_columns
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns})
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate ``num_words`` random words of one to four ``syllables`` each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
