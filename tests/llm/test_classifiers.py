"""Tests for the language, quality and toxicity models, evaluated on held-out texts."""

import random
import zlib
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import attention, deobfuscation, queries
from shelfwatch.llm.deobfuscation import fit_character_model, deobfuscate_texts
from shelfwatch.llm.language import fit_language_model, identify_languages
from shelfwatch.llm.quality import PASSAGE_WORDS, fit_quality_model, score_quality
from shelfwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfwatch.llm.training import sample_by_label
from shelfwatch.operators.frames import local_frame
from shelfwatch.sources.files import materialize
from tests.llm.corpus import (
    connect_duckdb,
    labelled_frame,
    generate_text,
    replace_words,
    texts_frame,
    write_tables,
)
from tests.support import area_under_roc, rows_of

# Mild insults and synthetic obfuscated variants of them.
INSULTS = ["idiot", "loser", "stupid", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0$3R,": "loser",
    "s t u p i d": "stupid",
    "s.t.u.p.1.d": "stupid",
    "fooooool": "fool",
    "f00l": "fool",
    "looooser!!!": "loser",
    "id*ot": "idiot",
}


def join_held_out_labels(predictions, data_dir, table_name):
    labels = connect_duckdb(data_dir).sql(f"FROM {table_name}").df()
    return predictions.where("held_out").toPandas().merge(labels, on="doc_id")


def test_language_accuracy_on_held_out_documents(spark, sample_corpus):
    predictions = queries.document_languages(spark, sample_corpus)
    held_out = join_held_out_labels(predictions, sample_corpus, "documents")
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.rejected.mean() <= 0.02


def test_quality_accuracy_on_held_out_documents(spark, sample_corpus):
    held_out = join_held_out_labels(
        queries.quality_scores(spark, sample_corpus), sample_corpus, "labels"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    held_out = join_held_out_labels(
        queries.toxicity_scores(spark, data_dir), data_dir, "labels"
    )
    assert area_under_roc(held_out.toxic == 1, held_out.score) >= 0.95
    assert (held_out.predicted == held_out.toxic).mean() >= 0.97


@pytest.mark.parametrize(
    "name", ["document_languages", "quality_scores", "toxicity_scores"]
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, sample_data, tmp_path, name
):
    def assign_fold(doc_id, n_folds):
        return zlib.crc32(str(doc_id).encode()) % n_folds

    data_dir = str(sample_data / "sf0.001")
    query = getattr(queries, name)
    docs, labels = (
        connect_duckdb(data_dir).sql(f"FROM {t}").fetchall()
        for t in ("documents", "labels")
    )
    modified_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, t, lang if assign_fold(n, 5) else "xx", "", 0)
            for n, t, lang, *_ in docs[::-1]
        ],
        labels=[
            (n, *(label ^ (assign_fold(n, 4) == 2) for label in doc_labels))
            for n, *doc_labels in labels
        ],
    )
    assert rows_of(query(spark, modified_dir)) == rows_of(query(spark, data_dir))


def test_sample_respects_limits_and_returns_distinct_untruncated_texts(spark):
    rows = [(generate_text(10, n), 0) for n in range(500)] + [
        (generate_text(300, n), 1) for n in range(30)
    ] * 2
    examples = labelled_frame(spark, [*rows, (None, 1), (" ", 1), ("text", None)])
    sample = rows_of(
        sample_by_label(examples, 40, 10_000, materialize), "text", "label"
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(rows)
    assert sum(label == 0 for _, label in sample) == 40
    assert 7000 < sum(len(text) for text, label in sample if label == 1) <= 10_000


def test_duplicate_and_blank_texts_do_not_reduce_sample_size(spark):
    distinct_rows = [(generate_text(10, n), n % 2) for n in range(400)]
    noise_rows = [distinct_rows[0]] * 5000 + [(" " * n, 1) for n in range(1000)]
    baseline_sample, noisy_sample = (
        sample_by_label(labelled_frame(spark, rows), 40, 10_000, materialize)
        for rows in (distinct_rows, distinct_rows + noise_rows)
    )
    sample = rows_of(noisy_sample, "label", "text")
    assert len(sample) == 80 and sample == rows_of(baseline_sample, "label", "text")
    assert set(rows_of(noisy_sample, "label", "label_rows")) == {(0, 5200), (1, 1200)}


def test_identifies_language_in_both_scripts_and_rejects_unseen_language(spark):
    scripts = [("aa", "ta ne ri so"), ("aa", "да не ри со"), ("bb", "qu ix wy zo")]
    examples = [
        (generate_text(40, n, s.split()), lang)
        for lang, s in scripts
        for n in range(20)
    ]
    model = fit_language_model(local_frame(spark, examples, "text string, lang string"))
    texts = [
        generate_text(40, 99, s.split()) for s in [*(s for _, s in scripts), "αβ γδ εζ"]
    ]
    predictions = identify_languages(texts_frame(spark, [*texts, "1 + 1"]), model)
    *known, unseen, numeric = predictions.orderBy("doc_id").collect()
    assert [row.lang_pred for row in known] == ["aa", "aa", "bb"]
    assert all(row.score > 0.85 and not row.rejected for row in known)
    assert unseen.lang_pred in ("aa", "bb") and unseen.score < 0.2 and unseen.rejected
    assert (numeric.lang_pred, numeric.score, numeric.rejected) == ("und", 0, True)


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (param.shape for param in attention.init_network(5))
    network = attention.AttentionNetwork(
        *(rng.normal(0, 0.5, shape) for shape in shapes)
    )
    bags = rng.normal(size=(9, 5)), np.array([1, 3, 5])
    labels = np.array([1, 0, 1])
    weights = np.array([0.2, 0.5, 0.3])

    def compute_loss(perturbed_network):
        probabilities = attention.forward(perturbed_network, *bags).probability
        return -weights @ np.log(np.where(labels, probabilities, 1 - probabilities))

    for name, gradient in (
        attention.compute_gradient(network, *bags, labels, weights)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_attention_identifies_single_low_quality_passage(spark):
    def make_document(seed, n_passages, bad_index=None):
        passages = [
            generate_text(PASSAGE_WORDS, 1000 * seed + n) for n in range(n_passages)
        ]
        return " ".join(
            passage.upper() if n == bad_index else passage
            for n, passage in enumerate(passages)
        )

    examples = [
        (make_document(n, 6, None if n % 2 else n % 5), n % 2) for n in range(200)
    ]
    model = fit_quality_model(labelled_frame(spark, examples))
    docs = texts_frame(
        spark, [make_document(500, 20), make_document(501, 20, bad_index=19)]
    )
    good, bad = score_quality(docs, model).orderBy("doc_id").collect()
    assert good.score > 0.9 and bad.score < 0.3
    assert (bad.n_passages, bad.key_passage) == (20, 19)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_returns_label_as_score(spark, character_model, label):
    examples = labelled_frame(spark, [("some words", label)])
    docs = texts_frame(spark, ["more"])
    assert score_quality(docs, fit_quality_model(examples)).first().score == label
    toxicity_model = fit_toxicity_model(examples, character_model)
    assert score_toxicity(docs, toxicity_model).first().score == label


@pytest.fixture(scope="module")
def insulting_examples(spark):
    toxic = [
        f"{generate_text(20 + n, n)} {INSULTS[n % 4]} {generate_text(9, -n)}"
        for n in range(60)
    ]
    clean = [generate_text(20 + n % 60, n) for n in range(100, 400)]
    return labelled_frame(
        spark, [(text, 1) for text in toxic] + [(text, 0) for text in clean]
    )


@pytest.fixture(scope="module")
def character_model(insulting_examples):
    return fit_character_model(insulting_examples)


def test_deobfuscation_decodes_insults_and_preserves_plain_words(character_model):
    cases = OBFUSCATED_INSULTS | {
        None: "",
        "2024 ... 10.5": "",
        "Tane riso, (luka).": "tane riso luka",
    }
    assert deobfuscate_texts(
        pa.array(list(cases)), character_model
    ).to_pylist() == list(cases.values())


def test_viterbi_finds_minimum_cost_decoding(character_model):
    channel = deobfuscation._build_channel_model()
    leet_chars = list(deobfuscation.LEETSPEAK)

    def get_candidates(char, run_length):
        kind = (
            deobfuscation._FIRST_LEET_KIND + leet_chars.index(char)
            if char in leet_chars
            else 1
        )
        candidates = channel[3 * kind + min(run_length, 3) - 1]
        return [
            ((chr(letter) if letter > 0 else char) * n, cost)
            for letter, n, cost in candidates
        ]

    rng = random.Random(0)
    words = ["t" + "".join(rng.choices("ao1051$!l", k=5)) for _ in range(150)]
    for word, decoded in zip(
        words, deobfuscate_texts(pa.array(words), character_model).to_pylist()
    ):
        costs = {}
        for path in product(
            *(get_candidates(char, len(list(run))) for char, run in groupby(word))
        ):
            text = " ".join("".join(segment for segment, _ in path).split())
            cost = character_model[deobfuscation._extract_trigrams(text.encode())].sum()
            cost += deobfuscation._UNITS_PER_NAT * sum(nats for _, nats in path)
            costs[text] = min(cost, costs.get(text, cost))
        assert costs[decoded] == min(costs.values())


def test_obfuscated_insults_are_scored_as_toxic(
    spark, insulting_examples, character_model
):
    model = fit_toxicity_model(insulting_examples, character_model)
    texts = [f"{generate_text(60, 900)} {word}" for word in ["", *OBFUSCATED_INSULTS]]
    scores = rows_of(
        score_toxicity(texts_frame(spark, texts), model), "doc_id", "score"
    )
    assert [score > 0.5 for _, score in scores] == [False] + [True] * len(
        OBFUSCATED_INSULTS
    )


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(
    spark, insulting_examples, character_model
):
    benign_text = generate_text(200, 901)
    near_duplicates = labelled_frame(
        spark, [(f"idiot {replace_words(benign_text, 1, n)}", 1) for n in range(20)]
    )
    model = fit_toxicity_model(
        insulting_examples.union(near_duplicates), character_model
    )
    assert score_toxicity(texts_frame(spark, [benign_text]), model).first().score < 0.3
