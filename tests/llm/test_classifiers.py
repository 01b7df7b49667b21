"""Tests for language ID, quality scoring and URL filtering. The junk texts and all URLs are synthetic."""

import itertools
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import quality, queries, url_filter
from farehouse.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from farehouse.llm.quality import (
    QualityModel,
    fit_quality_model,
    forward_backward,
    score_quality,
)
from farehouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from farehouse.operators.frames import create_literal_df
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    preserves_colliding_columns,
    make_edge_case_documents_df,
    generate_text,
    with_colliding_columns,
)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (generate_text(1 + n, n, lang), lang)
        for n in range(60)
        for lang in ("aa", "bb")
    ] + [("qqq", None), (None, "cc")]
    return fit_language_model(
        create_literal_df(spark, rows, "text string, lang string"), sample_size=40
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = queries.table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.005


def test_language_id_rejects_outliers_but_accepts_short_texts(spark, languages):
    assert set(languages.languages) == {"aa", "bb"} and len(languages.languages) > 2
    texts = {
        1: generate_text(50, 99, "bb"),
        2: "KALO",
        3: "Это совсем другой язык и письмо",
        4: "12 + 3 = 15 🙂",
    }
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, texts), languages),
        "lang_pred",
        "rejected",
    )
    assert actual == {
        1: ("bb", False),
        2: ("aa", False),
        3: (actual[3][0], True),
        4: ("und", True),
    }
    assert actual[3][0] in ("aa", "bb")
    assert collect_by_id(
        drop_unidentified(make_documents_df(spark, texts), languages), "text"
    ).keys() == {1, 2}
    assert collect_by_id(
        drop_unidentified(make_documents_df(spark, texts), languages, wanted=["bb"]),
        "text",
    ).keys() == {1}


def test_language_scores_match_tf_idf_cosine_similarity_and_ties_pick_first_language(
    spark,
):
    def count_ngrams(text: str) -> Counter:
        padded = re.sub(r"[\W\d_]", " ", f" {text.lower()} ")
        ngrams = [
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        ]
        return Counter(
            ngram
            for ngram in ngrams
            if (ngram[1] if len(ngram) == 3 else ngram).strip()
        )

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def compute_tf_idf(text: str) -> Counter:
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rows = [
        (generate_text(20, n, source_lang), lang)
        for n in range(5)
        for lang, source_lang in [("zz", "aa"), ("bb", "bb"), ("aa", "aa")]
    ]
    doc_freq = Counter(ngram for text, _ in rows for ngram in count_ngrams(text))
    centroids = {
        lang: l2_normalize(
            sum((compute_tf_idf(t) for t, label in rows if label == lang), Counter())
        )
        for lang in ("aa", "bb")
    }
    texts_df = create_literal_df(
        spark,
        [(lang, generate_text(30, 99, lang)) for lang in centroids],
        "lang string, text string",
    )
    model = fit_language_model(
        create_literal_df(spark, rows, "text string, lang string"), clusters=1
    )
    for row in identify_languages(texts_df, model).collect():
        cosine = sum(
            weight * centroids[row.lang][ngram]
            for ngram, weight in compute_tf_idf(row.text).items()
        )
        assert (row.lang_pred, row.score) == (row.lang, pytest.approx(cosine, rel=1e-4))


def test_language_id_handles_edge_case_rows(spark, languages):
    rows = identify_languages(make_edge_case_documents_df(spark), languages).collect()
    assert len(rows) == 8 and preserves_colliding_columns(rows)
    assert all(
        row.lang_pred == ("aa" if row.text else "und")
        and (row.score > 0) == bool(row.text)
        for row in rows
    )
    assert identify_languages(make_documents_df(spark, {}), languages).collect() == []


def test_learns_language_from_single_duplicated_text(spark):
    duplicates_df = spark.range(5000).select(
        F.lit(generate_text(20, 0)).alias("text"), F.lit("aa").alias("lang")
    )
    assert fit_language_model(duplicates_df, sample_size=5).languages == ["aa"]


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(create_literal_df(spark, [], "text string, lang string"))
    result_df = identify_languages(
        make_documents_df(spark, {1: "word", 2: None}), model
    )
    assert collect_by_id(result_df, "lang_pred", "rejected") == {
        1: ("und", False),
        2: ("und", True),
    }


@pytest.mark.parametrize("block_lines", [64, 3, 1])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, block_lines):
    monkeypatch.setattr(quality, "_BLOCK_LINES", block_lines)
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 7, 10, 23])
    emissions = rng.normal(size=23)
    transitions = rng.normal(size=(2, 2))
    marginals = 1 / (
        1 + np.exp(-sum(forward_backward(emissions, transitions, offsets)))
    )
    for start, stop in itertools.pairwise(offsets):
        labels = np.array(list(itertools.product((0, 1), repeat=stop - start)))
        weights = np.exp(
            labels @ emissions[start:stop]
            + transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        )
        assert marginals[start:stop] == pytest.approx(weights @ labels / weights.sum())


def make_random_quality_model() -> QualityModel:
    rng = np.random.default_rng(1)
    return QualityModel(
        rng.normal(size=21),
        1 + rng.random(21),
        rng.normal(size=64) / 5,
        rng.normal(size=(2, 2)),
    )


def test_quality_scores_match_brute_force(monkeypatch):
    def extract_features(line: str, lines: list[str]) -> list[float]:
        char_classes = ["a-z\x80-\xff", "A-Z", "0-9", " \t-\r", ".,;:'\"()-", "!?"]
        counts = [
            len(re.findall(f"[{char_class}]", f"{line}\n"))
            for char_class in char_classes
        ]
        ratios = np.array([*counts, len(line) + 1 - sum(counts)]) / (len(line) + 1)
        words = re.findall(b"[a-z0-9\x80-\xff]+", line.encode("latin-1").lower())
        repeats = sum(a == b for a, b in itertools.pairwise(words)), len(words) - len(
            set(words)
        )
        mean_word_length, *repeats = np.array([sum(map(len, words)), *repeats]) / max(
            len(words), 1
        )
        flags = line.endswith(tuple('.!?"')), lines.count(line) > 1
        return [
            *ratios,
            *np.sqrt(ratios),
            *np.log1p([len(line), len(words), mean_word_length]),
            *repeats,
            *flags,
        ]

    monkeypatch.setattr(quality, "_SLAB_BYTES", 200)
    model = make_random_quality_model()
    texts = [
        generate_text(60, 0, "bb"),
        "",
        "BUY now now $$ 12 buy!\n\nmenu\n(a)\nmenu",
        "menu",
    ]
    for text, actual in zip(texts, model.score([text.encode() for text in texts])[0]):
        lines = text.encode().decode("latin-1").split("\n")
        features = (
            np.array([extract_features(line, lines) for line in lines]) - model.mean
        ) / model.scale
        padded = np.vstack([features[:1], features, features[-1:]])
        emissions = (
            np.hstack([features, padded[:-2], padded[2:]]) @ model.weights[:-1]
            + model.weights[-1]
        )
        labels = np.array(list(itertools.product((0, 1), repeat=len(lines))))
        weights = np.exp(
            labels @ emissions
            + model.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        )
        marginals = weights @ labels / weights.sum()
        assert actual == pytest.approx(
            np.average(marginals, weights=[len(line) + 1 for line in lines]), rel=1e-5
        )


def test_scores_million_line_text_within_memory_limit():
    tracemalloc.start()
    [score], [line_scores] = make_random_quality_model().score([b"a\n" * 999_999])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak < 150e6
        and len(line_scores) == 10**6
        and score == pytest.approx(line_scores[500_000], rel=1e-3)
    )


def test_quality_recall_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    rows = scores_df.join(
        queries.table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    def generate_junk(seed: int) -> str:
        return generate_text(36, seed).upper().replace(" ", "$$$ ")

    texts = {n: generate_junk(n) if n % 2 else generate_text(36, n) for n in range(80)}
    labels = [(n, 1 - n % 2) for n in texts] + [(0, None), (None, 1), (1, 1)]
    model = fit_quality_model(
        make_documents_df(spark, texts),
        create_literal_df(spark, labels, "doc_id long, quality int"),
    )
    mixed_text = f"{generate_text(120, 200)}\n{generate_junk(201)}"
    [row] = score_quality(make_documents_df(spark, {1: mixed_text}), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 10 + [False] * 3
    weights = [len(line) + 1 for line in mixed_text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=weights))
    rows = score_quality(make_edge_case_documents_df(spark), model).collect()
    assert (
        len(rows) == 8
        and preserves_colliding_columns(rows)
        and all((0.5 if row.text else 0) <= row.score <= 1 for row in rows)
    )
    assert score_quality(make_documents_df(spark, {}), model).collect() == []


def test_quality_score_is_one_half_without_labels(spark):
    documents_df = make_documents_df(spark, {1: "a\nb", 2: None})
    model = fit_quality_model(
        documents_df, create_literal_df(spark, [], "doc_id long, quality int")
    )
    assert collect_by_id(score_quality(documents_df, model), "score") == {
        1: 0.5,
        2: 0.5,
    }


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_literal_df(spark, [(url,) for url in expected], "url string"),
        queries.URL_RULES,
    )
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == expected


def test_rules_match_brute_force_and_block_wins_ties(spark):
    rules = [
        *queries.URL_RULES,
        Rule(ALLOW, "b.org", "/e"),
        Rule(BLOCK, "org", "/en/"),
        Rule(ALLOW, "net", "/fr/"),
    ]
    hosts = [
        prefix + tld
        for prefix in ("", "www.", "b.", "example.", "www.example.", "xb.")
        for tld in ("com", "net", "org")
    ]
    host_paths = list(
        itertools.product(hosts, ["", "/", "/e", "/en", "/en/x", "/es/", "/fr/"])
    )
    pages_df = create_literal_df(
        spark, [(f"http://{host}{path}",) for host, path in host_paths], "url string"
    )
    actual = {
        (row.host, row.path): row.verdict
        for row in apply_rules(pages_df, rules).collect()
    }
    for host, path in host_paths:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert (
            actual[host, path]
            == max(
                ((len(r.host + r.path), r.verdict) for r in matching_rules),
                default=(0, None),
            )[1]
        )
    assert actual["b.org", "/en/x"] == actual["net", "/fr/"] == BLOCK


def test_url_features_match_reference_without_same_host_label_leakage(spark):
    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    labelled_urls = [
        ("http://a-1.b.one/x/y.html?p=1&q=22#top", 1.0),
        ("https://c.two/z/", 0.0),
        ("ftp://d.three", 0.0),
    ]
    sample_df = create_literal_df(spark, labelled_urls, "url string, label double")
    for url, _, features in url_filter._out_of_fold_features(sample_df, 0.25).collect():
        _, host, path, query, _ = urlsplit(url)
        size_features = [
            *map(len, (url, host, path, query)),
            len(path.replace("/", " ").split()),
            host.count(".") + 1,
        ]
        digit_ratios = [sum(map(str.isdigit, text)) / len(text) for text in (url, host)]
        param_counts = len(query.replace("&", " ").split()), query.count("=")
        suffix_lengths = len(host.rpartition(".")[2]), len(path.partition(".")[2])
        lexical_features = [
            *size_features,
            host.count("-"),
            *digit_ratios,
            entropy(url),
            entropy(host),
            *param_counts,
            *suffix_lengths,
        ]
        assert list(features) == pytest.approx([*lexical_features, 0.25, 0.25, 0, 0])


def test_url_model_generalizes_to_held_out_hosts(spark):
    """Each host has a unique path segment whose block rate would leak the label during training."""
    urls = [
        (f"http://h{n}.test/s{n}/{'go?id=' if n % 2 else 'p'}{page}", n)
        for n in range(300)
        for page in range(3)
    ]
    pages_df = create_literal_df(spark, urls, "url string, n int").withColumn(
        "truth", F.lit([ALLOW, BLOCK])[F.col("n") % 2]
    )
    noisy_label = F.when(F.col("n") % 10 == 0, BLOCK).otherwise(F.col("truth"))
    model = fit_url_model(
        pages_df.filter("n < 200").withColumn("verdict", noisy_label), trees=3, depth=1
    )
    assert (
        filter_urls(pages_df.filter("n >= 200"), [], model)
        .filter("verdict <> truth")
        .isEmpty()
    )


def test_url_model_classifies_unseen_urls_when_no_rule_matches(spark):
    rng = random.Random(0)

    def generate_url(is_blocked: bool) -> str:
        name = generate_text(1, rng.random()).strip(".")
        number = rng.getrandbits(30)
        return (
            f"http://{name}{number % 999}.test/go?a=1&id={number}"
            if is_blocked
            else f"http://{name}.test/a/b"
        )

    train_rows = [
        (generate_url(n % 2), BLOCK if n % 2 else ALLOW) for n in range(200)
    ] + [(None, ALLOW), ("x", None)]
    model = fit_url_model(
        create_literal_df(spark, train_rows, "url string, verdict string"), trees=3
    )
    test_rows = [
        (generate_url(n % 2), BLOCK if n % 2 else ALLOW) for n in range(50)
    ] + [("http://a.net/es/", BLOCK)] * 2
    edge_case_rows = [(None, None), ("", None), ("http://a.org/" + "x" * 200_000, None)]
    pages_df = with_colliding_columns(
        create_literal_df(spark, test_rows + edge_case_rows, "url string, truth string")
    ).withColumn("features", F.lit(1))
    rows = filter_urls(pages_df, queries.URL_RULES, model).collect()
    assert len(rows) == 55 and preserves_colliding_columns(rows)
    assert all(
        row.verdict in ([row.truth] if row.truth else [ALLOW, BLOCK]) for row in rows
    )


@pytest.mark.parametrize(
    ("urls", "verdict"),
    [
        ([], None),
        (["http://a.org/"], ALLOW),
        (["http://a.org/", "http://a.net/fr/"], BLOCK),
    ],
)
def test_falls_back_to_constant_verdict_with_too_few_labels(spark, urls, verdict):
    rows = filter_urls(
        create_literal_df(spark, [(url,) for url in urls], "url string"),
        queries.URL_RULES,
    ).collect()
    assert [row.verdict for row in rows] == [verdict] * len(urls)


def test_url_query_classifies_every_page(spark, small_dir):
    rows = queries.url_verdicts(spark, small_dir).collect()
    assert len(rows) == queries.table(spark, small_dir, "pages").count()
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}


def test_url_model_agrees_with_rules_on_held_out_urls(spark, medium_dir):
    matched_df = apply_rules(
        queries.table(spark, medium_dir, "pages"), queries.URL_RULES
    ).filter("rule IS NOT NULL")
    model = fit_url_model(matched_df.filter("page_id % 3 <> 0"), trees=5)
    held_out_df = matched_df.filter("page_id % 3 = 0").select(
        "url", F.col("verdict").alias("truth")
    )
    assert (
        np.mean(
            [
                row.verdict == row.truth
                for row in filter_urls(held_out_df, [], model).collect()
            ]
        )
        > 0.95
    )
