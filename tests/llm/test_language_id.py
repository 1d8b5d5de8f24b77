import base64
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when
from sentencepiece import SentencePieceProcessor

from scaletrend.llm import language_id, queries
from scaletrend.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from scaletrend.llm.piece_model import PieceModel
from scaletrend.llm.token_ids import tokenizer_file
from tests.llm import test_lattice as small
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, rows_of

VOCABULARY_FILE = tokenizer_file(queries.PIECE_VOCABULARY)
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung ver keit zu",
    "cc": "да не то ми ло",
}


@pytest.fixture(scope="module")
def model(spark):
    labels = [*SYLLABLES] * 5
    texts = [
        generate_text(seed, 200, SYLLABLES[label]) for seed, label in enumerate(labels)
    ]
    return fit_language_model(
        documents(spark, [*texts, None, "unlabelled"], lang=[*labels, "dd", None]),
        VOCABULARY_FILE,
    )


def test_held_out_documents_are_identified(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert sum(held_out_correct) / len(held_out_correct) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(20)])
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labelled_df = docs.withColumn("lang", when(is_held_out, "hidden").otherwise("aa"))
    assert queries.train_language_model(labelled_df).languages == ["aa"]


def test_edge_case_rows_are_classified_from_full_text(spark, model):
    mixed_language_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 100_000, SYLLABLES['bb'])}"
    texts = [
        None,
        "",
        "12 + 34 😀",
        mixed_language_text,
        "ДАНЕ ТОМИ",
        "kalo",
        "kalo",
        *EDGE_CASE_TEXTS[3:],
    ]
    ids = [0, 1, 2, 3, None, 4, 4, *range(10, len(EDGE_CASE_TEXTS) + 7)]
    rows = rows_of(identify_languages(documents(spark, texts, ids), model))
    assert model.languages == ["aa", "bb", "cc"]
    assert rows[:3] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [row[:2] for row in [*rows[3:6], rows[-1]]] == [
        (3, "bb"),
        (4, "aa"),
        (4, "aa"),
        (None, "cc"),
    ]
    assert all(
        language in SYLLABLES and 1 / 3 <= score <= 1 for _, language, score in rows[3:]
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = documents(spark, ["kalo mine", "verkeit", None, "1234"])
    assert filter_by_language(docs, model).collect() == docs.limit(2).collect()
    assert rows_of(filter_by_language(docs, model, languages=["bb"]), "doc_id") == [
        (1,)
    ]


def test_ties_resolve_to_first_language(spark):
    docs = documents(spark, ["same", "same"], lang=["zz", "yy"])
    tied_model = fit_language_model(docs, VOCABULARY_FILE, em_steps=1)
    assert rows_of(identify_languages(docs, tied_model)) == [
        (0, "yy", 0.5),
        (1, "yy", 0.5),
    ]


def test_training_sample_is_capped_per_language(spark):
    docs = documents(
        spark,
        [str(n) for n in range(403)],
        [None] * 200 + [7] * 203,
        lang=["aa"] * 400 + ["bb"] * 3,
    )
    languages, sample_df = language_id._sample_per_language(docs, limit=10)
    assert languages == ["aa", "bb"]
    assert rows_of(sample_df.groupBy("lang").count()) == [("aa", 10), ("bb", 3)]


def test_untrained_model_predicts_undetermined_and_handles_empty_input(spark):
    empty_df = documents(spark, [], lang=[])
    untrained_model = fit_language_model(empty_df, VOCABULARY_FILE)
    assert rows_of(
        identify_languages(documents(spark, ["words"]), untrained_model)
    ) == [(0, "und", 0)]
    assert rows_of(
        filter_by_language(documents(spark, ["words", "123"]), untrained_model), "text"
    ) == [("words",)]
    assert identify_languages(empty_df, untrained_model).collect() == []


def test_filter_drops_noise_and_unseen_languages_and_keeps_clean_documents(
    spark, sample_dir
):
    # All six texts are synthetic.
    rng = random.Random(0)
    out_of_distribution_texts = [
        "Сегодня утром мы долго гуляли по берегу реки и говорили о погоде.",
        "今天早上我们沿着河边走了很久，一直在聊天气。",
        base64.b64encode(rng.randbytes(600)).decode(),
        '#include <stdio.h>\nint main(void) { for (int i = 0; i < 9; i++) printf("%d", i); return 0; }',
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=600)),
        "x" * 500,
    ]
    docs = queries.read_corpus_table(spark, sample_dir)
    model = queries.train_language_model(docs)
    held_out_df = docs.filter(crc32(col("doc_id").cast("string")) % 4 == 2)
    assert filter_by_language(
        documents(spark, out_of_distribution_texts), model
    ).isEmpty()
    assert filter_by_language(held_out_df, model).count() >= 0.99 * held_out_df.count()


@pytest.mark.parametrize("blocks", [[[0, 1, 2]], [[0], [1, 2]]])
def test_prediction_matches_brute_force_sum_over_segmentations(blocks):
    def compute_likelihoods(word):
        return sum(
            np.exp(small.LOG_PROBS[path].sum(axis=0))
            for path in small.enumerate_segmentations(small.spelled(word))
        )

    texts = ["aba", "BAB é", "aa aab baé", "b b b", "ééé a"]
    expected = np.array(
        [
            np.prod(
                [compute_likelihoods(word) for word in [*text.lower().split(), ""]], 0
            )
            for text in texts
        ]
    )
    expected **= np.array([[(len(text.split()) + 1) ** -0.5] for text in texts])
    models = [
        PieceModel(small.VOCABULARY, small.LOG_PROBS[:, columns])
        for columns in ([0], *blocks)
    ]
    predictions = LanguageModel(["x", "y", "z"], models[1:], models[0]).predict(
        pa.array(texts)
    )
    assert predictions["lang_pred"].to_pylist() == [
        "xyz"[best_index] for best_index in expected.argmax(axis=1)
    ]
    assert predictions["score"].to_pylist() == pytest.approx(
        expected.max(axis=1) / expected.sum(axis=1)
    )


def test_fits_many_languages_in_blocks(spark):
    pieces = SentencePieceProcessor(model_file=VOCABULARY_FILE).id_to_piece(
        list(range(5_000))
    )
    labels = [piece[1:] for piece in pieces if re.fullmatch("▁[a-z]{4,}", piece)][:501]
    texts = [f"{label} " * 999 for label in labels]
    large_model = fit_language_model(
        documents(spark, texts, lang=labels), VOCABULARY_FILE, em_steps=1
    )
    assert (
        len(large_model.languages) == 501
        and large_model.predict(pa.array(labels))["lang_pred"].to_pylist() == labels
    )
