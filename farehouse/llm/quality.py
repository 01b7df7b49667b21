"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad based on its own features, those of its two neighbours and the
transition weights. Forward-backward gives every line's probability of being good, and a document's
score is their length-weighted mean.

Labels exist for documents only. Training therefore assigns each line its document's label and
concatenates short passages from different documents, so that the model also sees label transitions.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    GOLDEN,
    offsets,
    is_run_start,
    map_texts,
    concat_ranges,
    is_duplicated,
    run_starts,
    span_hashes,
    split_words,
)
from farehouse.llm.corpus import text_or_empty, with_struct_fields

# Bytes not listed here form one extra class of other symbols. Non-ASCII bytes count as lower case.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\x0b\f\r",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 1) + 7

_SLAB_BYTES, _BYTES_PER_LINE = 2**21, 64
_BLOCK_LINES = 64
_PASSAGE_LINES = 8
_SCAN_BLOCK_LINES = 48
_STEPS = 200
_LEARNING_RATE = 0.05
_MOMENTUM = 0.9
_DECAY = 1e-3


class _LineBatch:
    """The lines of a batch of texts. ``first`` holds the index of each text's first line, then the total line count."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join([*texts, b""])
        self.bounds = np.append(
            0, np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 0x0A) + 1
        )
        self.lengths = np.diff(self.bounds) - 1
        self.first = np.searchsorted(
            self.bounds, offsets(len(text) + 1 for text in texts)
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the features of all lines, one slab of bounded size at a time."""
        text_indices = np.repeat(
            np.arange(len(self.first) - 1, dtype=np.uint64), np.diff(self.first)
        )
        is_duplicate = is_duplicated(
            span_hashes(self.joined, self.bounds[:-1], self.lengths)
            + text_indices * GOLDEN
        )
        slab_starts = run_starts(
            np.cumsum(self.lengths + _BYTES_PER_LINE) // _SLAB_BYTES
        ).tolist()
        for start, stop in zip(slab_starts, [*slab_starts[1:], len(self.lengths)]):
            slab = self.joined[self.bounds[start] : self.bounds[stop]]
            yield _line_features(
                slab, self.lengths[start:stop], is_duplicate[start:stop]
            )


def _line_features(
    joined: bytes, lengths: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Compute features for complete lines. ``is_duplicate`` flags those that occur more than once in their text."""
    data = np.frombuffer(joined, np.uint8)
    num_lines = len(lengths)
    starts = offsets(lengths + 1)[:-1]
    ends = starts + lengths

    classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    counts = [
        np.add.reduceat(classes == class_id, starts, dtype=np.int32)
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]
    class_fractions = np.stack(counts, axis=1) / (lengths[:, None] + 1)

    words = split_words([joined])
    line_indices = np.searchsorted(ends, words.starts - 1)
    n_words = np.bincount(line_indices, minlength=num_lines)
    word_keys = words.hashes + line_indices.astype(np.uint64) * GOLDEN
    # The line index is in the high bits, so sorting only reorders words within each line.
    sorted_word_keys = np.sort(
        line_indices.astype(np.uint64) << np.uint64(32) | words.hashes >> np.uint64(32)
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, num_lines) / np.maximum(n_words, 1)

    other_features = [
        np.log1p(lengths),
        np.log1p(n_words),
        np.log1p(mean_per_line(words.stops - words.starts)),
        mean_per_line(~is_run_start(word_keys)),
        mean_per_line(~is_run_start(sorted_word_keys)),
        np.isin(data[ends - 1], _SENTENCE_ENDS),
        is_duplicate,
    ]
    return np.column_stack(
        [class_fractions, np.sqrt(class_fractions), *other_features]
    ).astype(np.float32)


def _neighbour_indices(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next index for each line. At the ends of a chain, a line is its own neighbour."""
    prev_indices = np.arange(first[-1]) - 1
    next_indices = np.arange(first[-1]) + 1
    prev_indices[first[:-1]], next_indices[first[1:] - 1] = first[:-1], first[1:] - 1
    return prev_indices, next_indices


def _add_neighbour_features(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Append the neighbouring lines' features and a bias term to each line's features."""
    prev_indices, next_indices = _neighbour_indices(first)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features), features.dtype),
        ]
    )


def _log_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two stacks of 2 by 2 matrices in log space."""
    return np.logaddexp(left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:])


def _incoming_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    block_starts: np.ndarray,
    block_indices: np.ndarray,
) -> np.ndarray:
    """Return the forward message, as log-odds, into each block's first line. ``block_indices`` are per chain."""
    label_mask = np.array([[0], [1]])
    steps = (
        transitions + emissions[block_starts - lag, None, None] * label_mask
        for lag in range(_BLOCK_LINES, 0, -1)
    )
    transfer = reduce(_log_matmul, steps)
    for shift in 2 ** np.arange(int(block_indices.max()).bit_length()):
        active = np.flatnonzero(block_indices > shift)
        transfer[active] = _log_matmul(transfer[active - shift], transfer[active])
    return np.diff(np.logaddexp(transfer[:, 0], transfer[:, 1]))[:, 0]


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Run a blocked scan: find each block's incoming message by recursive doubling, then advance all blocks together."""
    log_odds = emissions.astype(np.float64)
    block_counts = -(-np.diff(first) // _BLOCK_LINES)
    block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
    lines, stops = np.repeat(
        first[:-1], block_counts
    ) + block_indices * _BLOCK_LINES, np.repeat(first[1:], block_counts)
    if block_indices.any():
        log_odds[lines[block_indices > 0]] += _incoming_messages(
            emissions,
            transitions,
            lines[block_indices > 0],
            block_indices[block_indices > 0],
        )
    for _ in range(_BLOCK_LINES - 1):
        lines, stops = lines[lines + 1 < stops] + 1, stops[lines + 1 < stops]
        messages = [
            np.logaddexp(
                transitions[0, label], log_odds[lines - 1] + transitions[1, label]
            )
            for label in (0, 1)
        ]
        log_odds[lines] += messages[1] - messages[0]
    return log_odds


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For chains that start at ``first``, return each line's forward log-odds of being good, given the lines up to it,
    and the backward log-odds that later lines add. The number of steps is logarithmic in the chain length.
    """
    reverse_log_odds = _forward_pass(
        emissions[::-1], transitions.T, len(emissions) - first[::-1]
    )[::-1]
    return _forward_pass(emissions, transitions, first), reverse_log_odds - emissions


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class QualityModel(NamedTuple):
    """A fitted CRF. ``mean`` and ``scale`` standardise features; ``transitions[a, b]`` scores label a followed by b."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        lines = _LineBatch(texts)
        weight_matrix = self.weights[:-1].reshape(3, _NUM_FEATURES).T
        lengths, first, (prev_indices, next_indices) = (
            lines.lengths,
            lines.first,
            _neighbour_indices(lines.first),
        )
        # Keep only three values per line from each slab: its contributions to its own and each neighbour's emission.
        contributions = np.concatenate(
            [
                (features - self.mean) / self.scale @ weight_matrix
                for features in lines.features()
            ]
        )
        emissions = (
            contributions[:, 0]
            + contributions[prev_indices, 1]
            + contributions[next_indices, 2]
            + self.weights[-1]
        )
        line_scores = _sigmoid(
            sum(forward_backward(emissions, self.transitions, first))
        )
        scores = np.add.reduceat(
            line_scores * (lengths + 1), first[:-1]
        ) / np.add.reduceat(lengths + 1, first[:-1])
        return scores.clip(0, 1), np.split(line_scores, first[1:-1])


def _train_crf(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Maximise the L2-regularised conditional log-likelihood of consecutive lines by gradient ascent with momentum."""
    if not len(labels):
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros(3 * _NUM_FEATURES + 1),
            np.zeros((2, 2)),
        )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    first = np.append(np.arange(0, len(labels), _SCAN_BLOCK_LINES), len(labels))
    inputs = _add_neighbour_features((features - mean) / scale, first)
    successors = concat_ranges(first[:-1] + 1, np.diff(first) - 1)
    observed_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )
    parameters = np.zeros(inputs.shape[1] + 4)
    velocity = 0
    for _ in range(_STEPS):
        emissions = inputs @ parameters[:-4].astype(np.float32)
        transitions = parameters[-4:].reshape(2, 2)
        forward, backward = forward_backward(emissions, transitions, first)
        left = forward[successors - 1]
        right = (emissions + backward)[successors]
        pair_scores = np.stack(
            [0 * left, right, left, left + right]
        ) + transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        errors = (labels - _sigmoid(forward + backward)).astype(np.float32)
        gradient = (
            np.append(errors @ inputs, observed_counts - expected_counts) / len(labels)
            - _DECAY * parameters
        )
        velocity = _MOMENTUM * velocity + gradient
        parameters += _LEARNING_RATE * velocity
    return QualityModel(mean, scale, parameters[:-4], parameters[-4:].reshape(2, 2))


def _extract_passages(texts: list[bytes]) -> Iterable:
    lines = _LineBatch(texts)
    yield [
        [
            features[start : start + _PASSAGE_LINES].tobytes()
            for start in range(0, len(features), _PASSAGE_LINES)
        ]
        for features in np.split(
            np.concatenate(list(lines.features())), lines.first[1:-1]
        )
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 10_000,
) -> QualityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and ``quality`` (1 good, 0 bad).

    At most ``max_documents`` labelled documents are sampled by hash, and from those at most
    ``max_passages`` passages of up to eight lines. Null labels are ignored and conflicting ones count as bad.
    With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("good"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    passages_col = map_texts(
        F.col("text"), "passages array<binary>", lambda: _extract_passages
    )["passages"]
    passages = texts.select(
        "doc_id", "good", F.posexplode(passages_col).alias("place", "lines")
    )
    sample = (
        passages.orderBy(F.xxhash64("doc_id", "place"), "lines")
        .limit(max_passages)
        .toArrow()
    )
    features = [
        np.frombuffer(passage, np.float32).reshape(-1, _NUM_FEATURES)
        for passage in sample["lines"].to_pylist()
    ]
    line_labels = np.repeat(
        sample["good"].to_numpy(),
        np.array([len(passage) for passage in features], np.int64),
    )
    return _train_crf(
        np.concatenate([np.zeros((0, _NUM_FEATURES), np.float32), *features]),
        line_labels,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and each line's probability of being good as ``line_scores``.

    Scores depend only on the text. Each line is weighted by its byte length plus one, so a null or empty text,
    which counts as one empty line, also gets a score. Long texts are not truncated and need only a few values
    in memory per line. Rows are scored independently, so duplicate rows get the same score and there is no
    shuffle. Column name collisions and empty tables follow the package conventions.
    """
    scores = map_texts(
        text_or_empty(), "score double, line_scores array<double>", lambda: model.score
    )
    return with_struct_fields(documents, scores)
