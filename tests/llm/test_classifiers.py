"""Tests that the toxicity and language classifiers generalise to unseen texts."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from itertools import groupby
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkledger.llm.classify.language import (
    LanguageModel,
    calibrate,
    fit_languages,
    identify_language,
)
from sparkledger.llm.classify.model import (
    SubwordClassifier,
    TrainingConfig,
    softmax,
    train,
)
from sparkledger.llm.classify.subwords import SubwordFeaturizer
from sparkledger.llm.classify.toxicity import fit_toxicity, score_toxicity
from sparkledger.llm.common.sampling import SampleLimits, collect_labelled_sample
from tests.llm.corpora import (
    SYLLABLES,
    Doc,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import get_data_folder, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The toxic texts are synthetic, generated from these words and their obfuscated spellings.
INSULTS = ["nincompoop", "blockhead", "dumbbell", "numbskull"]
OBFUSCATED_INSULTS = ["nincompooop", "BLOCKHEADS", "dumbbe11", "numbskul"]


def reference_ngram_buckets(
    text: str | None, featurizer: SubwordFeaturizer
) -> list[int]:
    """Hash the character n-grams of each lower-cased word, including its boundary markers."""

    def is_word_char(character: str) -> bool:
        return (
            unicodedata.category(character)[0] in "LM"
            or character in featurizer.also_in_words
        )

    def hash_ngram(codes: list[int]) -> int:
        hashed = 1
        for code in codes:
            hashed = ((hashed ^ hashed >> 15) + code) * 0x9E3779B1 % 2**32
        return hashed >> 32 - featurizer.bucket_bits

    runs = [list(run) for is_word, run in groupby(text or "", is_word_char) if is_word]
    words = [[0, *[ord(character.lower()[0]) for character in run], 0] for run in runs]
    sizes = range(featurizer.shortest, featurizer.longest + 1)
    ngrams = [
        w[i : i + size]
        for w in words
        for size in sizes
        for i in range(len(w) - size + 1)
    ]
    return list(filter(None, (hash_ngram(ngram) for ngram in ngrams if ngram != [0])))


def reference_probabilities(
    model: SubwordClassifier, texts: list[str | None]
) -> list[list[float]]:
    """Apply the linear layer and softmax to the mean n-gram embedding of each text."""
    embeddings = dict(zip(model.seen.tolist(), model.embeddings.tolist()))
    probabilities = []
    for text in texts:
        buckets = reference_ngram_buckets(text, model.subwords)
        vectors = [embeddings[bucket] for bucket in buckets if bucket in embeddings]
        mean = [
            sum(axis) / (len(buckets) + model.subwords.padding)
            for axis in zip(*vectors)
        ]
        layer = zip(model.weights.T.tolist(), model.bias.tolist())
        logits = [
            bias + sum(m * w for m, w in zip(mean, weights)) for weights, bias in layer
        ]
        exp_logits = [math.exp(logit - max(logits)) for logit in logits]
        probabilities.append([exp_logit / sum(exp_logits) for exp_logit in exp_logits])
    return probabilities


def compute_accuracy(model: LanguageModel, docs: list[Doc]) -> float:
    """Return the fraction of documents that are classified correctly and not rejected."""
    preds = model.predict(pa.array([doc.text for doc in docs])).to_pylist()
    return np.mean(
        [p["lang_pred"] == d.lang and not p["rejected"] for p, d in zip(preds, docs)]
    )


def generate_toxic_text(rng: Random, insults: list[str], words: int = 120) -> str:
    return " ".join(
        f"{generate_text(rng, 30)} {rng.choice(insults)}" for _ in range(words // 30)
    )


def test_detects_toxicity_in_unseen_texts_and_misspellings(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 120) if n % 5 else generate_toxic_text(rng, INSULTS)
        for n in range(400)
    ]
    train_docs = [*map(Doc, range(400), texts), *make_edge_case_docs()]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9000, 1), (9010, 0), (123_456, 1)]
    model = fit_toxicity(
        documents(spark, train_docs), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    toxic = [
        generate_toxic_text(rng, insults)
        for insults in (INSULTS, OBFUSCATED_INSULTS)
        for _ in range(40)
    ]
    toxic.append(generate_toxic_text(rng, INSULTS, words=60_000))
    test_docs = [
        *[Doc(-1, text) for text in toxic],
        *[Doc(n, generate_text(rng, n)) for n in range(1, 200)],
    ]
    scored_df = score_toxicity(
        documents(spark, test_docs + make_edge_case_docs()), model
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    assert len(rows) == len(test_docs + make_edge_case_docs())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert sum(
        predicted for doc_id, _, predicted in rows if doc_id == -1
    ) >= 0.95 * len(toxic)
    assert not any(predicted for doc_id, _, predicted in rows if doc_id != -1)


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs_df = documents(spark, [Doc(1, "blockhead"), Doc(2, None)])
    model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs_df, model), "predicted") == [
        (0,),
        (0,),
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    rng = Random(0)

    def generate_docs(langs: list[str]) -> list[Doc]:
        texts = [generate_text(rng, rng.randint(15, 200), lang) for lang in langs]
        return list(map(Doc, range(len(langs)), texts, langs))

    train_docs = (
        generate_docs(["en"] * 500 + ["de"] * 60 + ["fr"] * 40) + make_edge_case_docs()
    )
    model = fit_languages(documents(spark, train_docs))
    test_docs = generate_docs(list(SYLLABLES) * 50)
    unknown_docs = [Doc(-1, "это совсем другой язык"), Doc(-2, "12345 + ½ ?!")]
    predictions_df = identify_language(
        documents(spark, test_docs + unknown_docs + make_edge_case_docs()), model
    )
    rows = collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "rejected", "score"
    )
    actual = {doc_id: (lang, rejected) for doc_id, lang, rejected, _ in rows}

    assert len(rows) == len(test_docs + unknown_docs + make_edge_case_docs())
    assert all(0 <= score <= 1 for *_, score in rows)
    assert all(actual[doc.doc_id] == (doc.lang, False) for doc in test_docs)
    assert actual[9005] == actual[9010] == ("en", False)
    assert actual[-2] == actual[9000] == actual[9001] == actual[9002] == ("und", True)
    assert actual[-1][0] in SYLLABLES and actual[-1][1]


def test_learns_more_classes_than_embedding_dimensions():
    rng, labels = Random(0), np.arange(400) % 20
    texts = pa.array([" ".join(rng.choices(f"xyz{chr(97 + n)}", k=60)) for n in labels])
    model = train(
        texts[:300],
        labels[:300],
        20,
        SubwordFeaturizer(1, 2),
        TrainingConfig(dimensions=8),
    )
    assert np.mean(model.logits(texts[300:]).argmax(axis=1) == labels[300:]) > 0.95


def test_without_labels_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    docs_df = documents(
        spark, [Doc(1, "some words", lang=None), Doc(2, "123", lang=None)]
    )
    actual = collect_sorted_rows(
        identify_language(docs_df, fit_languages(docs_df)),
        "lang_pred",
        "score",
        "rejected",
    )
    assert actual == [("und", 0, False), ("und", 0, True)]


def test_distinguishes_100_languages_with_the_same_alphabet(spark):
    rng = Random(0)
    syllables = ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(2500)]
    lang_syllables = [syllables[i::100] for i in range(100)]

    def generate_doc(doc_id: int) -> Doc:
        words = [
            rng.choices(lang_syllables[doc_id % 100], k=rng.randint(1, 4))
            for _ in range(80)
        ]
        return Doc(doc_id, " ".join(map("".join, words)), f"l{doc_id % 100}")

    model = fit_languages(documents(spark, map(generate_doc, range(3000))))
    test_docs = list(map(generate_doc, range(400)))
    assert compute_accuracy(model, test_docs) > 0.98


def test_very_long_texts_do_not_exclude_other_languages_from_training(spark):
    rng = Random(0)
    table = pq.read_table(f"{get_data_folder('sf0.01')}/documents.parquet")
    words = [
        "".join(rng.choices(["kka", "uu", "jy", "vä", "ssa"], k=3)) for _ in range(99)
    ]
    long_docs = [
        Doc(-n, " ".join(rng.choices(words, k=280_000)), "fi") for n in range(1, 6)
    ]
    docs = [Doc(**row) for row in table.select(Doc._fields).to_pylist()]
    model = fit_languages(documents(spark, docs[:750] + long_docs))
    assert set(model.languages) == {doc.lang for doc in docs + long_docs}

    test_docs = [*docs[750:], Doc(-9, " ".join(words), "fi")]
    assert compute_accuracy(model, test_docs) > 0.98


def test_every_training_ngram_gets_an_embedding():
    rng = Random(0)
    featurizer = SubwordFeaturizer(3, 6, bucket_bits=20)
    texts = [generate_text(rng, 200, lang) for lang in list(SYLLABLES) * 20]
    model = train(
        pa.array(texts), np.arange(60) % 3, 3, featurizer, TrainingConfig(steps=60)
    )
    expected = {
        bucket for text in texts for bucket in reference_ngram_buckets(text, featurizer)
    }
    assert set(model.seen[model.embeddings.any(axis=1)]) == expected
    assert len(expected) > 30_000


def test_calibration_corrects_overconfidence_and_meets_target_precision():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, (20_000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    temperature, threshold = calibrate(4 * true_logits[::2], labels[::2], precision=0.9)
    accepted = softmax(4 * true_logits[1::2] / temperature).max(axis=1) >= threshold
    correct = (true_logits.argmax(axis=1) == labels)[1::2]
    assert temperature == pytest.approx(4, rel=0.1)
    assert correct[accepted].mean() == pytest.approx(0.9, abs=0.02)


def test_mean_embedding_matches_across_single_batch_and_training_paths():
    rng = Random(0)
    featurizer = SubwordFeaturizer(1, 4, bucket_bits=12)
    texts = pa.array([generate_text(rng, size, "fr") for size in (0, 1, 9000, 0, 30)])
    embeddings = np.random.default_rng(0).normal(size=(featurizer.size, 2))
    embeddings[0] = 0
    batch_means, (buckets, weights, offsets) = featurizer.average(
        texts, embeddings
    ), featurizer.bags(texts)
    for row, mean in enumerate(batch_means):
        bag = slice(offsets[row], offsets[row + 1])
        assert featurizer.average(texts[row : row + 1], embeddings)[0] == pytest.approx(
            mean
        )
        assert weights[bag] @ embeddings[buckets[bag]] == pytest.approx(mean, abs=1e-6)


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = [
        Doc(n, f"text number {n:05}", "en" if n % 20 else "de") for n in range(3000)
    ]
    row_limited = collect_labelled_sample(
        documents(spark, docs), "lang", SampleLimits(100, 10**6)
    )
    size_limited = collect_labelled_sample(
        documents(spark, docs[::-1] * 2, 5), "lang", SampleLimits(500, 1700)
    )
    assert row_limited == size_limited
    assert len(row_limited) == 100
    assert 35 <= row_limited["label"].to_pylist().count("de") <= 65


def test_sampling_skips_oversized_texts_without_excluding_others(spark, caplog):
    docs = [Doc(n, f"text number {n:05}", "en" if n % 2 else "de") for n in range(200)]
    docs += [Doc(n, f"{n}" * 900, "long") for n in range(5)] + [
        Doc(9, "x" * 9000, "too long")
    ]
    sample = collect_labelled_sample(
        documents(spark, docs), "lang", SampleLimits(500, 4000)
    )
    label_counts = Counter(sample["label"].to_pylist())
    assert (
        label_counts["long"] >= 1
        and min(label_counts["en"], label_counts["de"]) >= 1000 // 17
    )
    assert 4000 - 17 < sum(map(len, sample["text"].to_pylist())) <= 4000
    assert "1 of 4 labels have no example" in caplog.text
