import random

from farehouse.llm import queries
from farehouse.llm.line_dedup import dedup_lines, drop_shared_lines
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import (
    LONG,
    REPEATED,
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
)

FOOTER = "All rights reserved"


def test_query_matches_reference_sql(spark, small_dir, small_tables):
    result_df = queries.shared_line_removal(spark, small_dir)
    assert_matches_sql(
        result_df, small_tables, queries.get_reference_sql("shared_line_removal")
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_keeps_shared_line_only_in_earliest_document(spark):
    texts = {
        -5: f"{FOOTER}\nshort\n{FOOTER}",
        2: f"\t{FOOTER.upper()} \r\nshort\n\nmine alone, twice\nmine alone, twice\n",
        3: FOOTER,
        4: "Éclair au café\nnine char",
        5: "éclair au café\nnine char\nÉCLAIR AU CAFé\n\u00a0Éclair au café",
    }
    assert collect_by_id(
        dedup_lines(make_documents_df(spark, texts)),
        "kept_text",
        "n_lines",
        "n_dropped",
    ) == {
        -5: (texts[-5], 3, 0),
        2: ("short\n\nmine alone, twice\nmine alone, twice\n", 6, 1),
        3: ("", 1, 1),
        4: (texts[4], 2, 0),
        5: ("éclair au café\nnine char\n\u00a0Éclair au café", 4, 1),
    }


def test_threshold_counts_distinct_documents_and_frequent_line_is_deduplicated(spark):
    texts = {n: f"{FOOTER}\nline of its own {n}" for n in range(300)}
    texts |= {300: "shared by two\n" * 5, 301: "shared by two"}
    dropped_counts = collect_by_id(
        dedup_lines(make_documents_df(spark, texts), min_documents=3), "n_dropped"
    )
    assert dropped_counts == {n: int(0 < n < 300) for n in texts}


def test_handles_edge_case_rows(spark):
    rows = dedup_lines(make_edge_case_documents_df(spark)).collect()
    assert preserves_colliding_columns(rows)
    assert sorted(row.kept_text for row in rows if row.doc_id == 3) == ["", REPEATED]
    actual = {row.doc_id: (row.kept_text, row.n_lines) for row in rows}
    assert (actual[1], actual[2], actual[None], actual[5]) == (
        ("", 1),
        ("", 1),
        ("", 5),
        (LONG, 5000),
    )


def test_preserves_null_text_and_handles_empty_input(spark):
    deduped_df = drop_shared_lines(
        make_documents_df(spark, {1: None, 2: FOOTER, 3: FOOTER})
    )
    assert collect_by_id(deduped_df, "text") == {1: None, 2: FOOTER, 3: ""}
    assert dedup_lines(make_documents_df(spark, {})).collect() == []


def test_random_line_variants_match_brute_force(spark):
    rng = random.Random(0)
    base_lines = [
        "",
        "short",
        "nine char",
        "ten chars!",
        "Ünïcode LINE",
        "ünïcode line",
    ]
    base_lines += [f"Line {n:05}" for n in range(60)]
    lines = [
        padding + case_fn(line) + padding
        for line in base_lines
        for case_fn in (str, str.upper)
        for padding in ("", " \r", "\xa0")
    ]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randrange(6)))
        for n in rng.sample(range(-99, 999), 200)
    }
    actual = collect_by_id(
        dedup_lines(make_documents_df(spark, texts)),
        "kept_text",
        "n_lines",
        "n_dropped",
    )
    assert actual == brute_force.remove_shared_lines(texts)
