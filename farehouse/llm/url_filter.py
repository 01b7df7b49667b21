"""Allow or block pages by URL using rules, falling back to gradient-boosted trees when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.corpus import (
    lower_ascii,
    bind_once,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from farehouse.storage import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudo-count, in URLs, for smoothing each token's block rate towards the global rate.
_PRIOR_WEIGHT = 10
_NUM_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A fitted URL classifier.

    ``tokens`` holds statistics per host suffix and first path segment; ``block_rate`` is the default for unseen
    tokens. ``trees`` is None if the labels had fewer than two classes, in which case every URL scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    tokens: DataFrame
    block_rate: float


def _extract_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, 2)


def _tokens(url: Column) -> list[Column]:
    """Return the host suffix and first path segment, hashed so that keys stay small regardless of URL length."""
    suffix = F.substring_index(_extract_host(url), ".", -1)
    segment = F.regexp_extract(_extract_path(url), "^/([^/]*)/", 1)
    return [F.xxhash64(F.lit("suffix"), suffix), F.xxhash64(F.lit("section"), segment)]


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return bind_once(probability, lambda p: acc - p * F.log2(p))

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""),
        F.lit(0.0),
        add_entropy_term,
    )


def _features(url: Column, token_stats: Sequence[Column], block_rate: float) -> Column:
    """Build a feature vector from the URL's lexical features and its token statistics from the labelled data."""
    host, path, query = (
        _extract_host(url),
        _extract_path(url),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    features = [
        *(F.length(part) for part in (url, host, path, query)),
        count_matches(path, "[^/]+"),
        count_matches(host, r"[^.]+"),
        count_matches(host, "-"),
        digit_ratio(url),
        digit_ratio(host),
        bind_once(url, _entropy),
        bind_once(host, _entropy),
        count_matches(query, "[^&]+"),
        count_matches(query, "="),
        F.length(F.substring_index(host, ".", -1)),
        F.length(F.regexp_extract(F.substring_index(path, "/", -1), r"\.([^.]*)$", 1)),
        *(F.coalesce(stats["block_rate"], F.lit(block_rate)) for stats in token_stats),
        *(F.coalesce(stats["urls"], F.lit(0)) for stats in token_stats),
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _with_features(
    pages: DataFrame, model: UrlModel, output_col: str, fold: Column | None = None
) -> DataFrame:
    """Add the feature vector. Broadcasting is safe: the model has at most two tokens per URL of a bounded sample."""
    url, stats_cols = text_or_empty("url"), []
    for token in _tokens(url):
        stats_cols.append(column := unique_column_name(pages, "_token"))
        stats_df = F.broadcast(model.tokens.select(F.struct("*").alias(column)))
        in_fold = F.lit(True) if fold is None else fold == F.col(column)["fold"]
        pages = pages.join(
            stats_df, (token == F.col(column)["token"]) & in_fold, "left"
        )
    return pages.withColumn(
        output_col,
        _features(url, [F.col(column) for column in stats_cols], model.block_rate),
    ).drop(*stats_cols)


def _token_statistics(
    sample_df: DataFrame, block_rate: float, *group_cols: str
) -> DataFrame:
    smoothed_rate = (F.sum("label") + _PRIOR_WEIGHT * block_rate) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    by_token = sample_df.withColumn(
        "token", F.explode(F.array(*_tokens(F.col("url"))))
    ).groupBy(*group_cols, "token")
    return by_token.agg(F.count("*").alias("urls"), smoothed_rate.alias("block_rate"))


def _out_of_fold_features(sample_df: DataFrame, block_rate: float) -> DataFrame:
    """Build features with out-of-fold target encoding, assigning folds by host. This prevents target leakage and
    lets the trees learn how well token statistics generalize to unseen hosts."""
    fold = F.pmod(F.xxhash64(_extract_host(F.col("url"))), F.lit(_NUM_FOLDS))
    out_of_fold_df = sample_df.withColumn(
        "fold", F.explode(F.lit(list(range(_NUM_FOLDS))))
    ).filter(F.col("fold") != fold)
    stats_df = _token_statistics(out_of_fold_df, block_rate, "fold").withColumn(
        "urls", F.col("urls") * _NUM_FOLDS / (_NUM_FOLDS - 1)
    )
    return _with_features(
        sample_df, UrlModel(None, stats_df, block_rate), "features", fold
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``. The last two are null if none matches.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Block rules take
    precedence among rules of equal length. Rules are treated as configuration and inlined into the query plan.
    """
    url = text_or_empty("url")
    parsed_df = with_struct_fields(
        pages,
        F.struct(_extract_host(url).alias("host"), _extract_path(url).alias("path")),
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_name = F.lit(rule.host + rule.path).alias("rule")
        best_match = best_match.when(
            is_match, F.struct(rule_name, F.lit(rule.verdict).alias("verdict"))
        )
    return with_struct_fields(parsed_df, best_match)


def fit_url_model(
    labelled_df: DataFrame, sample_size: int = 50_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Train on ``url`` and ``verdict``, using a hash-based sample of at most ``sample_size`` distinct rows.

    Rows whose verdict is not ``allow`` or ``block`` are ignored. If no rows remain, the model blocks nothing.
    """
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        text_or_empty("url").alias("url"), label
    )
    sample_df = materialize(
        valid_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(sample_size)
    )
    block_rate = sample_df.agg(F.avg("label")).first()[0] or 0.0
    model = UrlModel(
        None, materialize(_token_statistics(sample_df, block_rate)), block_rate
    )
    if 0 < block_rate < 1:
        train_df = materialize(
            _out_of_fold_features(sample_df, block_rate).select("label", "features")
        )
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=5, seed=0
        )
        # The sample is bounded, and boosting's many small iterations run fastest on a single partition.
        model = model._replace(trees=classifier.fit(train_df.coalesce(1)))
        release_materialized(train_df)
    release_materialized(sample_df)
    return model


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``apply_rules`` columns and the model's ``block_score``, and assign every page a ``verdict``.

    A page with no matching rule is blocked if its score exceeds ``threshold``. If no model is given, one is
    trained on the URLs labelled by the rules.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows get the same verdict.
    Pages are never shuffled, so a hot host causes no skew. Column name collisions and empty inputs follow
    the package conventions.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_df)
    features_col = unique_column_name(labelled_df, "_features")
    prob_col = unique_column_name(labelled_df, "_probability")
    if model.trees is None:
        scored_df = labelled_df.withColumn(
            "block_score", F.lit(float(model.block_rate))
        )
    else:
        trees = (
            model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        scored_df = (
            trees.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(_with_features(labelled_df, model, features_col))
        )
        scored_df = scored_df.withColumn(
            "block_score", vector_to_array(F.col(prob_col))[1]
        ).drop(features_col, prob_col)
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
