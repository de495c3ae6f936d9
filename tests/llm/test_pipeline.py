"""Tests that each pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sparkledger.llm.common.frames import Workspace
from sparkledger.storage.folders import Folder
from sparkledger.storage.scratch import get_shared_folder
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    Doc,
    make_documents_table,
    documents,
    make_edge_case_docs,
    generate_text,
    words_of,
)
from tests.llm.test_packing import encode_text
from tests.support import assert_same_rows, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture(autouse=True)
def default_buffers(spark):
    """Unset the session configs that stages set so they do not leak into the next test."""
    yield
    spark.conf.unset(BATCH_BYTES_KEY)
    spark.conf.unset(VECTORED_READS_KEY)


@pytest.fixture(scope="module")
def odd() -> list[Doc]:
    """Return edge-case documents, including a text over 1 MB and ties on text or word count."""
    rng = Random(1)
    tied_docs = [Doc(n, generate_text(rng, 50), source="tied") for n in range(20)]
    return [
        *make_edge_case_docs(long_words=170_000),
        *tied_docs,
        tied_docs[0]._replace(doc_id=20),
    ]


def run_stage(spark, stage: str, docs: list[Doc]) -> list[Doc]:
    """Run one stage and return its documents, asserting that conflicting columns are unchanged."""
    input_df = documents(spark, docs)
    result_df = STAGES[stage](spark, input_df, "unused")
    assert result_df.dtypes == input_df.dtypes
    rows = collect_sorted_rows(result_df)
    assert {row[5:] for row in rows} == {tuple(CONFLICTING_COLUMNS)}
    assert all(
        n_chars == (text and len(text) or n_chars)
        for _, text, _, _, n_chars, *_ in rows
    )
    return [Doc(*row[:4]) for row in rows]


def test_language_stage_drops_texts_without_letters(spark, odd):
    expected = [doc for doc in odd if words_of(doc.text)]
    assert_same_rows(run_stage(spark, "language_id", odd), expected)


def test_language_stage_logs_and_passes_through_unlabelled_corpus(spark, odd, caplog):
    unlabelled = [doc._replace(lang=None) for doc in odd]
    expected = [doc for doc in unlabelled if words_of(doc.text)]
    assert_same_rows(run_stage(spark, "language_id", unlabelled), expected)
    assert "no text has a language to learn from" in caplog.text


def test_dedup_stage_drops_duplicate_rows_and_later_copies(spark, odd):
    expected = {doc for doc in odd if doc.doc_id != 20}
    assert_same_rows(run_stage(spark, "near_dedup", odd + odd[:2]), expected)


def test_redaction_stage_changes_only_pii(spark, odd):
    def append_suffix(suffix: str) -> list[Doc]:
        return [d._replace(text=f"{d.text} {suffix}") if d.text else d for d in odd]

    # The email address is synthetic.
    assert_same_rows(
        run_stage(spark, "pii", append_suffix("ann@example.org")),
        append_suffix("<EMAIL>"),
    )


def test_mixing_stage_upsamples_small_sources_without_truncating_rows(spark, odd):
    input_counts = Counter(odd)
    output_counts = Counter(run_stage(spark, "mixing", odd))
    assert set(output_counts) <= set(input_counts)
    for doc, count in input_counts.items():
        assert (
            output_counts[doc] <= count
            if doc.source == "web"
            else output_counts[doc] == 3 * count
        )
    assert output_counts[max(odd, key=lambda doc: len(doc.text or ""))] == 1


def test_packing_stage_packs_all_tokens_contiguously(spark, odd):
    packed_df = STAGES["packing"](spark, documents(spark, odd), "unused")
    pieces = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "start", "doc_id", "doc_tokens"
    )
    expected = [(doc.doc_id, len(encode_text(doc.text or "")) + 1) for doc in odd]
    assert_same_rows([piece[4:] for piece in pieces if piece[3] == 0], expected)
    starts = [4096 * sequence_id + offset for sequence_id, offset, *_ in pieces]
    ends = [start + piece[2] for start, piece in zip(starts, pieces)]
    assert [*starts, sum(num_tokens for _, num_tokens in expected)] == [0, *ends]


def test_chained_stages_transform_corpus_and_preserve_columns(spark):
    rng, langs = Random(0), list(SYLLABLES) * 60
    sources = rng.choices(["books", "news", "web"], [6, 3, 1], k=len(langs))
    texts = [generate_text(rng, rng.randint(60, 200), lang) for lang in langs]
    # The email address is synthetic.
    texts[1] += " ann@example.org"
    valid_docs = list(map(Doc, range(len(langs)), texts, langs, sources))
    docs_to_drop = [
        Doc(500, "1 2 3 4"),
        Doc(501, texts[0]),
        Doc(502, f"{texts[0]} the end"),
    ]
    docs_df = input_df = documents(
        spark, valid_docs + docs_to_drop + make_edge_case_docs(long_words=3000)
    )

    workspace, stage_outputs = Workspace(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = workspace.keep(stage(spark, docs_df, "unused"))
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            assert set(collect_sorted_rows(docs_df, "Score", "size", "`a.b`")) == {
                ("Score", "size", "a.b")
            }
    id_counts = {
        name: Counter(row[0] for row in collect_sorted_rows(df, "doc_id"))
        for name, df in stage_outputs.items()
    }

    assert not {500, 9000, 9001, 9002} & set(id_counts["language_id"])
    assert id_counts["language_id"] - id_counts["near_dedup"] == {
        501: 1,
        502: 1,
        9008: 1,
    }
    assert (
        id_counts["pii"] == id_counts["near_dedup"] >= Counter(range(len(valid_docs)))
    )
    redacted = texts[1].replace("ann@example.org", "<EMAIL>")
    changed_df = stage_outputs["pii"].exceptAll(stage_outputs["near_dedup"])
    assert collect_sorted_rows(changed_df, "text", "n_chars") == [
        (redacted, len(redacted))
    ]

    words_before, words_after = Counter(), Counter()
    for word_counts, name in ((words_before, "pii"), (words_after, "mixing")):
        for source, text in collect_sorted_rows(stage_outputs[name], "source", "text"):
            word_counts[source] += len(words_of(text))
    words_per_weight = (words_before.total() - 3 * words_before[None]) / 6
    assert all(
        abs(words_after[s] - weight * words_per_weight) < 2
        for weight, s in enumerate(["books", "news", "web"], 1)
    )
    assert (
        Counter(
            row[0] for row in collect_sorted_rows(docs_df.filter("start = 0"), "doc_id")
        )
        == id_counts["mixing"]
    )


def test_run_handles_empty_corpus_and_removes_intermediate_outputs(spark, tmp_path):
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_count = len(shared_folder.names("*"))
    pq.write_table(
        make_documents_table([], clashing=False), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(shared_folder.names("*")) == initial_count + 1


@pytest.mark.parametrize("stage", ["language_id", "pii", "packing"])
def test_stage_limits_arrow_batches_to_about_one_megabyte(spark, stage):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    columns = (
        "id AS doc_id",
        "repeat('word ', 2000) || id AS text",
        "string(null) AS lang",
    )
    result_df = STAGES[stage](
        spark, spark.range(600, numPartitions=1).selectExpr(*columns), "unused"
    )
    batch_sizes = [
        size
        for (size,) in result_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) > 4_000_000
    assert max(batch_sizes) < 1_200_000
    assert spark.conf.get(VECTORED_READS_KEY) == "false"


def test_run_restores_session_buffer_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    documents(spark, [Doc(1, "one text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.conf.set(BATCH_BYTES_KEY, "8m")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert (
        spark.conf.get(BATCH_BYTES_KEY),
        spark.conf.get(VECTORED_READS_KEY, None),
    ) == ("8m", None)
