"""Input features for the toxicity network and training from document-level labels.

Each word's input to the recurrent network is its word embedding concatenated with the sum of its character n-gram
embeddings, which covers out-of-vocabulary spellings. A document's logit is a smooth maximum over its top-k windows: one
clear insult is enough, weak signals reinforce each other, and length alone adds nothing. There are no window-level
labels, so training alternates between scoring all windows and fitting on the top-k windows of each document.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from adfunnel.llm import recurrent
from adfunnel.llm.arrays import distinct_in_segments, segment_ids, sigmoid
from adfunnel.llm.word_windows import WordWindows

_EMBEDDING_TABLES = ("words", "characters")

# Maps each embedding table to parallel arrays of (embedding row index, word code).
EmbeddingUsage = dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. To limit overfitting, each step shrinks all embeddings towards their initial values
    by `sparsity` times the learning rate."""

    window: int = 32
    stride: int = 24
    vocabulary_size: int = 1000
    embedding_size: int = 4
    units: int = 8
    passes: int = 3
    steps_per_pass: int = 100
    documents_per_step: int = 64
    windows_per_document: int = 6
    softness: float = 4.0
    learning_rate: float = 0.02
    sparsity: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must lie between 1 and window, or words would be skipped"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """The recurrent network's `weights`, including two embedding tables, and the vocabulary of each table."""

    settings: NetworkSettings
    vocabularies: dict[str, pd.Index]
    weights: recurrent.Weights

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        windows = WordWindows(texts, self.settings.window, self.settings.stride)
        logits = self.window_logits(windows, self.usage(windows))
        top_windows = _top_k_windows(
            logits, np.unique(windows.bounds), self.settings.windows_per_document
        )
        scores = np.zeros(len(texts))
        scores[np.diff(windows.bounds) > 0] = sigmoid(
            _smooth_max(logits[top_windows], self.settings.softness)
        )
        return scores

    def usage(self, windows: WordWindows) -> EmbeddingUsage:
        usage = {}
        for table, features in _features(windows).items():
            lookups = (
                (self.vocabularies[table].get_indexer(keys), codes)
                for keys, codes in features
            )
            rows, codes = np.hstack(
                [(rows[rows >= 0], codes[rows >= 0]) for rows, codes in lookups]
            )
            usage[table] = rows, codes
        return usage

    def embed(self, usage: EmbeddingUsage, n_words: int) -> np.ndarray:
        return np.hstack(
            [
                _sum_by_group(codes, self.weights[table][rows], n_words)
                for table, (rows, codes) in usage.items()
            ]
        )

    def window_logits(self, windows: WordWindows, usage: EmbeddingUsage) -> np.ndarray:
        embeddings = self.embed(usage, len(windows.word_keys))
        return windows.map(
            lambda codes, mask: self.trace(embeddings, codes, mask).logits
        )

    def trace(
        self, embeddings: np.ndarray, codes: np.ndarray, mask: np.ndarray
    ) -> recurrent.ForwardCache:
        inputs = embeddings.take(codes, axis=0)
        inputs[~mask] = 0
        return recurrent.forward(self.weights, inputs, mask)


def fit_toxicity(
    texts: list[bytes],
    is_toxic: np.ndarray,
    base_rate: float,
    settings: NetworkSettings,
) -> ToxicityModel:
    """Train on texts that all contain words. Scores are calibrated to `base_rate`, regardless of class balance."""
    rng = np.random.default_rng(settings.seed)
    windows = WordWindows(texts, settings.window, settings.stride)
    model = _init_model(windows, is_toxic, settings, rng)
    if is_toxic.any() and not is_toxic.all():
        _train(model, windows, is_toxic, rng)
    else:
        model.weights["output"][:] = 0
    model.weights["output_bias"] += np.log(base_rate / (1 - base_rate))
    return model


def _features(
    windows: WordWindows,
) -> dict[str, Iterable[tuple[np.ndarray, np.ndarray]]]:
    """Return chunks of (feature keys, word codes) for the distinct words, per embedding table."""
    return dict(
        zip(
            _EMBEDDING_TABLES,
            [
                [(windows.word_keys, np.arange(len(windows.word_keys)))],
                windows.character_grams(),
            ],
        )
    )


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


def _init_model(
    windows: WordWindows,
    is_toxic: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Select the most discriminative words and n-grams and initialise their embeddings from their toxicity evidence."""
    doc_freqs = _document_frequencies(windows, is_toxic)
    vocab_size = settings.vocabulary_size
    vocabularies = {}
    weights = recurrent.init_weights(2 * settings.embedding_size, settings.units, rng)
    for table, features in _features(windows).items():
        candidates = [
            _shrunk_log_ratios(keys, codes, doc_freqs).nlargest(vocab_size, "evidence")
            for keys, codes in features
        ]
        selected = pd.concat(candidates).nlargest(vocab_size, "evidence")
        vocabularies[table] = selected.index
        weights[table] = np.zeros((len(selected), settings.embedding_size), np.float32)
        # Square the evidence so that many weak, spurious associations don't add up to a strong one.
        weights[table][:, 0] = (
            selected["is_toxic"] * selected["evidence"].clip(lower=0) ** 2 / 4
        )
    return ToxicityModel(settings, vocabularies, weights)


def _document_frequencies(
    windows: WordWindows, is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return each distinct word's document frequency in toxic and in non-toxic texts."""
    codes, _, bounds = distinct_in_segments(windows.codes, windows.word_bounds)
    in_toxic = np.repeat(is_toxic, np.diff(bounds))
    return [
        np.bincount(codes[mask], minlength=len(windows.word_keys))
        for mask in (in_toxic, ~in_toxic)
    ]


def _shrunk_log_ratios(
    keys: np.ndarray, codes: np.ndarray, doc_freqs: list[np.ndarray]
) -> pd.DataFrame:
    """Return each key's associated label and its absolute log ratio minus two standard errors."""
    key_ids, unique_keys = pd.factorize(keys)
    toxic_counts, other_counts = (
        np.bincount(key_ids, freqs[codes], len(unique_keys)) + 0.5
        for freqs in doc_freqs
    )
    log_ratio = np.log(toxic_counts / (doc_freqs[0].sum() + 1)) - np.log(
        other_counts / (doc_freqs[1].sum() + 1)
    )
    evidence = np.abs(log_ratio) - 2 * np.sqrt(1 / toxic_counts + 1 / other_counts)
    return pd.DataFrame({"is_toxic": log_ratio > 0, "evidence": evidence}, unique_keys)


def _train(
    model: ToxicityModel,
    windows: WordWindows,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> None:
    settings = model.settings
    usage = model.usage(windows)
    optimiser = recurrent.Adam(model.weights, epsilon=1e-4)
    lr_schedule = np.linspace(
        settings.learning_rate,
        0,
        settings.passes * settings.steps_per_pass,
        endpoint=False,
    )
    initial_embeddings = {
        table: model.weights[table].copy() for table in _EMBEDDING_TABLES
    }
    sampling_probs = np.where(is_toxic, 0.5 / is_toxic.sum(), 0.5 / (~is_toxic).sum())
    # The network is untrained on the first pass, so rank windows by the evidence of their words instead.
    evidence = model.embed(usage, len(windows.word_keys)).sum(axis=1) ** 2
    window_scores = windows.map(
        lambda codes, mask: (evidence[codes] * mask).sum(axis=0)
    )
    for pass_index, pass_lrs in enumerate(np.split(lr_schedule, settings.passes)):
        if pass_index:
            window_scores = model.window_logits(windows, usage)
        top_windows = _top_k_windows(
            window_scores, windows.bounds, settings.windows_per_document
        )
        for lr in pass_lrs.tolist():
            batch = rng.choice(
                len(is_toxic), settings.documents_per_step, p=sampling_probs
            )
            optimiser.step(
                loss_gradients(
                    model,
                    usage,
                    *windows.take(top_windows[batch].ravel()),
                    is_toxic[batch]
                ),
                lr,
            )
            for table, initial in initial_embeddings.items():
                drift = model.weights[table] - initial
                model.weights[table] -= np.clip(
                    drift, -lr * settings.sparsity, lr * settings.sparsity
                )


def _top_k_windows(scores: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each text's `k` highest-scoring windows, repeating them if the text has fewer."""
    ranked = np.lexsort((-scores, segment_ids(bounds)))
    return ranked[bounds[:-1, None] + np.arange(k) % np.diff(bounds)[:, None]]


def _smooth_max(logits: np.ndarray, temperature: float) -> np.ndarray:
    """Return the row-wise log-mean-exp, which approaches the max at low `temperature` and the mean at high."""
    return temperature * (
        np.logaddexp.reduce(logits / temperature, axis=1) - math.log(logits.shape[1])
    )


def loss_gradients(
    model: ToxicityModel,
    usage: EmbeddingUsage,
    codes: np.ndarray,
    mask: np.ndarray,
    is_toxic: np.ndarray,
) -> recurrent.Weights:
    """Compute the gradients of the mean logistic loss over documents, given the same number of top windows for each."""
    batch_codes, batch_words = pd.factorize(codes.ravel())
    indexers = {
        table: pd.Index(batch_words).get_indexer(word_codes)
        for table, (_, word_codes) in usage.items()
    }
    usage = {
        table: (usage[table][0][indexer >= 0], indexer[indexer >= 0])
        for table, indexer in indexers.items()
    }
    cache = model.trace(
        model.embed(usage, len(batch_words)), batch_codes.reshape(codes.shape), mask
    )

    logits = cache.logits.reshape(len(is_toxic), -1)
    temperature = model.settings.softness
    pooled = _smooth_max(logits, temperature)[:, None]
    d_logits = (
        np.exp((logits - pooled) / temperature)
        * (sigmoid(pooled) - is_toxic[:, None])
        / logits.size
    )
    gradients, d_inputs = recurrent.backward(model.weights, cache, d_logits.ravel())
    d_embeddings = _sum_by_group(
        batch_codes[mask.ravel()], d_inputs[mask], len(batch_words)
    )
    for (table, (rows, word_codes)), d_table in zip(
        usage.items(), np.hsplit(d_embeddings, len(usage))
    ):
        gradients[table] = _sum_by_group(
            rows, d_table[word_codes], len(model.weights[table])
        )
    return gradients
