"""A convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014) over hashed word embeddings.

A word's vector is the sum of its word and stem embeddings. Filters of several widths are convolved
over the whole text, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from kithgraph.llm.batches import sizes_to_offsets
from kithgraph.llm.training import (
    Adam,
    iter_minibatches,
    iter_sample_batches,
    sigmoid,
    sum_by_row,
)
from kithgraph.llm.words import DIGIT, WordBatch, mix64, hash_shingles

_STEM_LENGTH = 5
_WINDOW_BATCH_SIZE = 1 << 13
_COUNT_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 32
_MIN_TRAIN_STEPS = 400
# Priors for terms that predict the positive class: their precision and their share of all terms.
_TELLING_PRECISION, _TELLING_SHARE = 0.95, 0.001
# Occurrences are not independent, so scale down the log odds to avoid overconfidence.
_TEMPERATURE = 3


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. ``filters`` is the number of filters per width."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 3
    seed: int = 0


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hash and stem hash of every word, and the word offsets of each text."""
    words = WordBatch.of(texts, DIGIT)
    return (
        np.stack([words.hashes(), mix64(words.hashes(_STEM_LENGTH))], axis=1),
        words.offsets,
    )


def _deduplicate_examples(sample: pa.Table) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the word keys and label of one text per group of near-duplicates.

    Many copies of one positive text would make all its rare words look predictive.
    """
    seen = set()
    for batch in iter_sample_batches(sample):
        keys, offsets = _hash_words_and_stems(batch["text"])
        shingles, shingle_offsets = hash_shingles(keys[:, 0], offsets, 5)
        min_hashes = [
            np.minimum.reduceat(h, shingle_offsets[:-1])
            for h in (shingles, mix64(shingles))
        ]
        for dedup_key, (start, end) in zip(
            zip(batch["label"].to_numpy(), *min_hashes), pairwise(offsets)
        ):
            if dedup_key not in seen:
                seen.add(dedup_key)
                yield keys[start:end], dedup_key[0]


def _count_text_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's unique keys and counts: 1 for a word, the distinct word count for a stem."""
    return np.unique_counts(keys[np.unique(keys[:, 0], return_index=True)[1]])


class _TermStatistics:
    """Running per-class counts that estimate how predictive each word or stem is."""

    def __init__(self, examples: Iterator[tuple[np.ndarray, int]]):
        self.keys = np.empty(0, np.uint64)
        self._counts = np.empty((0, 2))
        for chunk in batched(examples, _COUNT_BATCH_SIZE):
            text_counts = [(*_count_text_keys(keys), label) for keys, label in chunk]
            keys, counts = sum_by_row(
                np.concatenate([keys for keys, _, _ in text_counts]),
                np.vstack(
                    [
                        np.outer(counts, [1 - label, label])
                        for _, counts, label in text_counts
                    ]
                ),
            )
            new_keys = keys[~np.isin(keys, self.keys, assume_unique=True)]
            positions = np.searchsorted(self.keys, new_keys)
            self.keys = np.insert(self.keys, positions, new_keys)
            self._counts = np.insert(self._counts, positions, 0, axis=0)
            self._counts[np.searchsorted(self.keys, keys)] += counts
        base_rates = (self._counts.sum(axis=0) + 1) / (self._counts.sum() + 2)
        self._weights = np.log(
            [1 - _TELLING_PRECISION, _TELLING_PRECISION] / base_rates
        )

    def of_repeated_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys counted more than once and the probability that each is predictive."""
        is_repeated = self._counts.sum(axis=1) > 1
        return self.keys[is_repeated], self._chances(self._counts[is_repeated])

    def own_share(self, keys: np.ndarray, label: int) -> np.ndarray:
        """Return a training text's leave-one-out contribution to the score of each of its keys."""
        unique_keys, text_counts = _count_text_keys(keys)
        counts = self._counts[np.searchsorted(self.keys, unique_keys)]
        contribution = self._chances(counts) - self._chances(
            counts - np.outer(text_counts, [1 - label, label])
        )
        return contribution[np.searchsorted(unique_keys, keys)].astype(np.float32)

    def _chances(self, counts: np.ndarray) -> np.ndarray:
        log_odds = math.log(_TELLING_SHARE) + counts @ self._weights
        return sigmoid(log_odds / _TEMPERATURE) * (counts.sum(axis=1) > 1)


class TextCNN:
    """A convolutional text classifier. Call an instance to score a batch of texts.

    With max pooling, one hash collision with a predictive word could determine a text's score. Each
    bucket therefore stores the full hash of its key, and other words map to the zero embedding.
    """

    def __init__(self, config: NetworkConfig):
        self._shape = config
        self._span = max(config.widths)
        self._owners = np.zeros(config.buckets, np.uint64)
        self.embeddings = np.zeros((config.buckets + 1, config.dimensions), np.float32)
        # All filters are columns of one matrix, in which the narrower ones are masked.
        widths = np.repeat(config.widths, config.filters)
        self._mask = (
            np.arange(self._span * config.dimensions)[:, None]
            < widths * config.dimensions
        )
        noise = np.random.default_rng(config.seed).normal(0, 0.1, self._mask.shape)
        self.filters = (noise * self._mask).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths) + 1)

    @classmethod
    def fit(cls, sample: pa.Table, config: NetworkConfig) -> TextCNN:
        """Minimize logistic loss on ``text, label``. Scores are constant if a class is missing."""
        network = cls(config)
        rng = np.random.default_rng(config.seed)
        labels = sample["label"].to_numpy()
        network.output[-1] = math.log((labels.sum() + 0.1) / ((1 - labels).sum() + 0.9))
        if len(set(labels)) < 2:
            return network
        examples = list(network._prepare(sample))
        dense_optimizers = [
            Adam(param, 0.02)
            for param in (network.filters, network.biases, network.output)
        ]
        sparse_optimizer = Adam(network.embeddings, 0.0003, floor=0.1)
        steps = max(
            _MIN_TRAIN_STEPS, config.epochs * len(examples) // _TRAIN_BATCH_SIZE
        )
        for batch in iter_minibatches(len(examples), _TRAIN_BATCH_SIZE, steps, rng):
            inputs, targets, corrections = zip(*(examples[i] for i in batch))
            offsets = sizes_to_offsets([len(indices) for indices in inputs])
            *dense_grads, (indices, embedding_grads) = network.gradients(
                np.vstack(inputs),
                offsets,
                np.array(targets),
                np.concatenate(corrections),
            )
            for optimizer, grad in zip(dense_optimizers, dense_grads):
                optimizer.step(grad)
            sparse_optimizer.step(embedding_grads, indices)
            network.embeddings[-1] = 0
        return network

    @classmethod
    def from_weights(cls, weights: list[np.ndarray], config: NetworkConfig) -> TextCNN:
        """Restore a network from the arrays returned by ``weights()``."""
        network = cls(config)
        network._owners, network.embeddings, *dense_weights = weights
        network.filters, network.biases, network.output = dense_weights
        return network

    def weights(self) -> list[np.ndarray]:
        """Return all learned parameters, including the key assigned to each bucket."""
        return [self._owners, self.embeddings, self.filters, self.biases, self.output]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        keys, offsets = _hash_words_and_stems(texts)
        return self.score(self._rows(keys), offsets)

    def score(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score texts given as embedding indices. Long texts are max-pooled block by block."""
        indices, bounds = self._padded(indices, offsets)
        pooled = np.full((len(bounds) - 1, len(self.biases)), -np.inf, np.float32)
        for start in range(0, bounds[-1], _WINDOW_BATCH_SIZE):
            stop = min(start + _WINDOW_BATCH_SIZE, bounds[-1])
            vectors = self._vectors(indices[start : stop + self._span - 1])
            feature_maps = self.filters.T @ self._windows(vectors).T
            first, end = np.searchsorted(bounds, [start + 1, stop])
            text_starts = np.maximum(bounds[first - 1 : end] - start, 0)
            running_max = pooled[first - 1 : end]
            np.maximum(
                running_max,
                np.maximum.reduceat(feature_maps, text_starts, axis=1).T,
                out=running_max,
            )
        return sigmoid((self._hidden(pooled) * self.output).sum(axis=1))

    def gradients(
        self,
        indices: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        correction: np.ndarray,
    ) -> tuple:
        """Return mean-loss gradients for filters, biases, output and ``(indices, embeddings)``.

        ``correction`` is subtracted from each word's first embedding dimension to remove leakage
        from the text's own label, so the filters learn how term scores generalize to unseen texts.
        """
        indices, bounds = self._padded(indices, offsets)
        vectors = self._vectors(indices)
        vectors[:, 0] -= np.insert(correction, np.repeat(offsets, self._span), 0)
        windows = self._windows(vectors)
        feature_maps = self.filters.T @ windows.T
        peaks = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(bounds)
            ]
        )
        hidden = self._hidden(np.take_along_axis(feature_maps.T, peaks, axis=0))
        logit_grads = (sigmoid(hidden @ self.output) - labels) / len(labels)
        pooled_grads = (logit_grads[:, None] * self.output * (hidden > 0))[:, :-1]
        filter_grads = (
            np.einsum("tfw,tf->wf", windows[peaks], pooled_grads) * self._mask
        )
        word_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, self._shape.dimensions
        )
        peak_indices = indices[peaks[:, :, None] + np.arange(self._span)].ravel()
        embedding_grads = sum_by_row(peak_indices, np.repeat(word_grads, 2, axis=0))
        return (
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            embedding_grads,
        )

    def _prepare(
        self, sample: pa.Table
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Initialize weights from a sample; yield each example's indices, label and correction."""
        term_stats = _TermStatistics(_deduplicate_examples(sample))
        self._start_from(*term_stats.of_repeated_keys())
        for keys, label in _deduplicate_examples(sample):
            indices = self._rows(keys)
            contributions = term_stats.own_share(keys, label) * (
                indices < self._shape.buckets
            )
            yield indices, label, contributions.sum(axis=1).astype(np.float16)

    def _start_from(self, keys: np.ndarray, scores: np.ndarray) -> None:
        """Assign each bucket its top-scoring key, with the score as the first embedding dimension.

        One filter per width is initialized to sum these scores, so a few hundred labels are enough.
        """
        order = np.argsort(-scores, kind="stable")
        buckets, best_indices = np.unique(
            keys[order] % len(self._owners), return_index=True
        )
        self._owners[buckets] = keys[order][best_indices]
        self.embeddings[buckets, 0] = scores[order][best_indices]
        self.filters[:: self._shape.dimensions, :: self._shape.filters] = 1
        self.filters *= self._mask
        self.output[: -1 : self._shape.filters] = 1

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        buckets = (keys % len(self._owners)).astype(np.int32)
        return np.where(self._owners[buckets] == keys, buckets, len(self._owners))

    def _padded(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with the zero embedding and return the indices and window offsets."""
        padded = np.insert(
            indices, np.repeat(offsets, self._span), len(self._owners), axis=0
        )
        return padded, offsets + self._span * np.arange(len(offsets))

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        return self.embeddings.take(indices[:, 0], axis=0) + self.embeddings.take(
            indices[:, 1], axis=0
        )

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        flat_windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), len(self.filters)
        )
        return np.ascontiguousarray(flat_windows[:: self._shape.dimensions])

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.maximum(pooled + self.biases, 0), np.ones(len(pooled))]
        )
