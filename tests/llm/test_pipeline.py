from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farehouse.llm.queries import table
from farehouse.operators.frames import create_literal_df
from farehouse.storage import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    REPEATED,
    collect_by_id,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stages(spark, docs_df, data_dir: str) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs_df.columns == results["language_id"].columns
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_removes_expected_documents(spark, small_dir):
    """The texts are synthetic; the near-duplicate has the same words with different line breaks."""
    benchmark_text = (
        table(spark, small_dir, "benchmark").orderBy("item_id").first().text
    )
    texts = {n: generate_text(100, n) for n in range(20)} | {
        20: "12345 ???",
        21: "Это совсем другой язык и письмо",
        22: f"{generate_text(50, 22)}\n{generate_text(100, 1).splitlines()[2]}",
        23: generate_text(100, 2).replace("\n", " ") + " more",
        24: f"{generate_text(100, 24)}\n{benchmark_text}",
    }
    rows = [
        (n, text, "aa" if n != 21 else None, "s", len(text))
        for n, text in texts.items()
    ]
    results = stages(spark, create_literal_df(spark, rows, DOCUMENTS_SCHEMA), small_dir)
    removed_ids = [
        sorted(texts.keys() - collect_by_id(result_df, "doc_id").keys())
        for result_df in results.values()
    ]
    assert removed_ids == [
        [20, 21],
        [20, 21],
        [20, 21, 23],
        [20, 21, 23, 24],
        [20, 21, 23, 24],
    ]
    assert collect_by_id(results["line_dedup"], "text", "n_chars")[22] == (
        generate_text(50, 22),
        len(generate_text(50, 22)),
    )
    assert (
        results["byte_bpe"].filter(F.col("lossless") & (F.col("n_tokens") > 0)).count()
        == 21
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_cases_and_empty_input(spark, small_dir, rows):
    input_rows = [
        (doc_id, text, "aa" if doc_id else None, None, None) for doc_id, text in rows
    ]
    output_columns = {
        name: F.lit(name)
        for name in (
            "n_tokens",
            "token_ids",
            "decoded",
            "lossless",
            "lang_pred",
            "spans",
        )
    }
    docs_df = with_colliding_columns(
        create_literal_df(spark, input_rows, DOCUMENTS_SCHEMA)
    ).withColumns(output_columns)
    actual = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, small_dir)
        assert result_df.columns == docs_df.columns and preserves_colliding_columns(
            output_rows := result_df.collect()
        )
        actual[name] = Counter((row.doc_id, row.text) for row in output_rows)
    blank_docs = Counter(rows[:2])
    duplicate_docs = Counter([(3, REPEATED), (None, REPEATED)])
    assert actual == {
        "language_id": Counter(rows) - blank_docs,
        "line_dedup": Counter(rows)
        - duplicate_docs
        + Counter([(3, ""), (None, "")] if rows else []),
        "jaccard_join": Counter(rows) - blank_docs - duplicate_docs,
        "decontamination": Counter(rows),
    }
    tokenized = corpus_pipeline.tokenize(spark, docs_df, small_dir).collect()
    assert Counter((row.doc_id, row.n_tokens > 0) for row in tokenized) == Counter(
        (n, bool(t)) for n, t in rows
    )
    assert all(
        row.lossless is True and len(row.token_ids) == 4 * row.n_tokens
        for row in tokenized
    )


def test_near_duplicates_and_blank_texts_are_not_tokenized(spark, small_dir):
    results = stages(spark, table(spark, small_dir, "documents"), small_dir)
    texts = collect_by_id(results["line_dedup"], "text")
    tokenized = collect_by_id(results["byte_bpe"], "lossless")
    representative_ids = {
        cluster_id
        for cluster_id, _ in brute_force.find_jaccard_clusters(texts).values()
        if texts[cluster_id].strip()
    }
    assert (
        tokenized.keys()
        <= collect_by_id(results["jaccard_join"], "text").keys()
        == representative_ids
    )
    assert 0.75 * len(texts) < len(tokenized) < len(texts) and all(tokenized.values())


def test_pipeline_filters_to_requested_languages(spark, small_dir):
    languages = collect_by_id(table(spark, small_dir, "documents"), "lang")
    [(target_lang, input_count)] = Counter(languages.values()).most_common(1)
    output_counts = Counter(
        languages[row.doc_id]
        for row in corpus_pipeline.run_pipeline(
            spark, small_dir, [target_lang]
        ).collect()
    )
    assert (
        output_counts[target_lang] > 0.75 * input_count
        and output_counts.total() - output_counts[target_lang] <= 2
    )
