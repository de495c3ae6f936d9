"""Test the queries on the sample tables against reference SQL or held-out rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkledger.llm import queries, query_sql
from sparkledger.llm.pii.candidates import BASE_KINDS
from tests.llm.test_classifiers import reference_probabilities
from tests.llm.test_packing import END, encode_text
from tests.llm.test_pii import reference_pii_matches
from tests.llm.test_quality import COUNT_COLUMNS, reference_quality_counts
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows


def read_sample_column(scale: str, table: str, column: str) -> dict:
    data = pq.read_table(f"{get_data_folder(scale)}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, query_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.embedding_clusters, query_sql.EMBEDDING_CLUSTERS_SQL),
        (queries.near_duplicate_report, query_sql.NEAR_DUPLICATES_SQL),
        (queries.repeated_bytes_report, query_sql.REPEATED_BYTES_SQL),
        (queries.repeated_passages_report, query_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["embeddings", "clusters", "near_duplicates", "bytes", "passages"],
)
def test_query_matches_sql(spark, query, sql):
    assert_matches_sql(
        query(spark, get_data_folder("sf0.001")), sql, get_data_folder("sf0.001")
    )


def test_pii_report_hashes_strict_matches_and_finds_additional_spans(spark):
    texts = read_sample_column("sf0.01", "documents", "text")
    docs_with_extra_spans = 0
    report_df = queries.personal_data_report(spark, get_data_folder("sf0.01"))
    for doc_id, *counts, digest, spans in collect_sorted_rows(report_df):
        base_matches = reference_pii_matches(texts.pop(doc_id))
        base_spans = [":".join(map(str, span)) for span in base_matches]
        assert counts == [
            sum(span[0] == kind for span in base_matches) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(","))
        docs_with_extra_spans += spans != ",".join(base_spans)
    assert docs_with_extra_spans and not texts


def test_toxicity_predictions_are_accurate_on_held_out_rows_without_label_leakage(
    spark, tmp_path
):
    labels = read_sample_column("sf0.1", "labels", "toxic")
    perturbed = [
        label if assign_fold(doc_id, 5) else 1 - label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": perturbed}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_data_folder('sf0.1')}/documents.parquet"
    )
    rows = collect_sorted_rows(queries.toxicity_scores(spark, get_data_folder("sf0.1")))
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == rows

    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) for doc_id, held_out, *_ in rows
    )
    confusion = Counter(
        (labels.get(doc_id), pred) for doc_id, held_out, _, pred in rows if held_out
    )
    assert confusion[1, 1] > 18 * max(confusion[1, 0], confusion[0, 1])


def test_language_predictions_are_accurate_on_held_out_documents(spark):
    langs = read_sample_column("sf0.01", "documents", "lang")
    rows = collect_sorted_rows(
        queries.language_predictions(spark, get_data_folder("sf0.01")).filter(
            "held_out"
        )
    )
    assert [row[0] for row in rows] == sorted(
        doc_id for doc_id in langs if assign_fold(doc_id, 4) == 2
    )
    assert (
        np.mean(
            [
                lang == langs[doc_id] and not rejected
                for doc_id, _, lang, _, rejected in rows
            ]
        )
        > 0.98
    )


def test_toxicity_and_language_scores_match_reference_implementation(
    spark, monkeypatch
):
    texts = read_sample_column("sf0.001", "documents", "text")
    models = []

    def spy_on_fit(fit):
        def fit_and_capture(*args):
            models.append(fit(*args))
            return models[-1]

        return fit_and_capture

    # These strings must match the names `queries` binds fit_toxicity and fit_languages to.
    for name in ("fit_toxicity", "fit_languages"):
        monkeypatch.setattr(queries, name, spy_on_fit(getattr(queries, name)))
    toxicity_rows = collect_sorted_rows(
        queries.toxicity_scores(spark, get_data_folder("sf0.001"))
    )[::3]
    probs = reference_probabilities(models[0], [texts[row[0]] for row in toxicity_rows])
    assert [row[2] for row in toxicity_rows] == pytest.approx(
        [toxic for _, toxic in probs], abs=1e-5
    )

    language_rows = collect_sorted_rows(
        queries.language_predictions(spark, get_data_folder("sf0.001"))
    )[::3]
    probs = reference_probabilities(
        models[1].classifier, [texts[row[0]] for row in language_rows]
    )
    scaled = np.array(probs) ** (1 / models[1].temperature)
    assert [row[2] for row in language_rows] == [
        models[1].languages[i] for i in scaled.argmax(axis=1)
    ]
    scores = scaled.max(axis=1) / scaled.sum(axis=1)
    assert [row[3] for row in language_rows] == pytest.approx(scores, abs=1e-5)


def test_quality_filter_keeps_good_documents_and_rejects_more_than_base_rules(spark):
    texts = read_sample_column("sf0.01", "documents", "text")
    labels = read_sample_column("sf0.01", "labels", "quality")
    report_df = queries.quality_report(spark, get_data_folder("sf0.01"))
    rows = collect_sorted_rows(
        report_df, "doc_id", "base_failed", "kept", *COUNT_COLUMNS
    )
    assert {row[0]: row[3:] for row in rows} == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }
    confusion = Counter(
        (labels.get(doc_id), kept) for doc_id, failed, kept, *_ in rows if not failed
    )
    assert confusion[1, True] > 50 * confusion[1, False]
    assert confusion[0, False] > 2 * confusion[0, True]


def test_source_mixture_meets_per_source_word_targets(spark):
    rows = collect_sorted_rows(queries.source_mixture(spark, get_data_folder("sf0.01")))
    sampled_words = Counter()
    for _, size, _, target, words, source, copies in rows:
        assert words == size * copies <= 3 * size
        sampled_words[source, target] += words
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row[1] for row in rows)
    )
    assert all(
        words == pytest.approx(target, rel=1e-3)
        for (_, target), words in sampled_words.items()
    )


def test_packed_piece_checksums_match_their_tokens(spark):
    texts = read_sample_column("sf0.001", "documents", "text")
    token_ids = {
        doc_id: np.array([*encode_text(text), END], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = collect_sorted_rows(
        queries.packed_pieces(spark, get_data_folder("sf0.001"))
    )
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, doc_tokens, _, offset, _ in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id]) and offset + length <= 4096
