"""A convolutional text classifier (after Kim, 2014) on hashed word embeddings.

A word's vector is the sum of four embeddings: two for the whole word, so that a single hash
collision does not conflate two words, and one each for its prefix and suffix, so that unseen forms
resemble known ones. Filters of several widths are convolved over the vectors, followed by global
max pooling. A short phrase therefore has the same effect regardless of document length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from steadydose.llm.learning import Adam, Weights, init_weights, sigmoid
from steadydose.llm.words import (
    Words,
    build_byte_lookup,
    hash_bytes,
    counts_to_group_indices,
)

# Indices of the negative (label 0) texts, followed by those of the positive (label 1) texts.
ClassIndices = list[np.ndarray]

AFFIX_BYTES = 4
WORDS_PER_PASS = 1 << 15

_WORD_BYTES = build_byte_lookup(
    (ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100))
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
_PADDING = 0

# For the count-based dimension: the significance threshold in standard deviations, the pseudocount
# of negative texts per word, the noisy-OR leak probability, and the number of EM iterations.
_CHANCE = 3.0
_DOUBT = 2.0
_LEAK = 0.01
_COMPETITIONS = 4


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.05
    word_dropout: float = 0.2
    label_noise: float = 0.5
    folds: int = 5
    seed: int = 0


class TextCnn:
    """Binary classifier that scores texts from 0 to 1. An unfitted model returns a constant score."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        self._rng = np.random.default_rng(settings.seed)
        self._span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._in_width = (np.arange(self._span) < widths[:, None])[:, :, None]

        filters = init_weights(
            self._rng, 0.1, len(widths), self._span, settings.dimensions
        )
        filters[:, :, 0] += 1 / widths[:, None]
        self.embeddings = np.zeros(
            (settings.buckets + 1, settings.dimensions), np.float32
        )
        self.weights: Weights = {
            "filters": filters * self._in_width,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.full(len(widths), 0.2, np.float32),
            "output_bias": np.full(1, -2.0, np.float32),
        }

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as a ``(4, n_words)`` array of embedding bucket ids."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        words = Words.of(normalized, _WORD_BYTES)
        word_hashes = words.hashes()
        affix_lengths = np.minimum(words.ends - words.starts, AFFIX_BYTES)
        prefix_hashes = hash_bytes(
            words.data, words.starts, words.starts + affix_lengths
        )
        suffix_hashes = hash_bytes(words.data, words.ends - affix_lengths, words.ends)
        hashes = np.stack(
            [word_hashes, word_hashes >> 32, prefix_hashes >> 11, suffix_hashes >> 22]
        ).astype(np.uint32)
        bucket_ids = hashes % self.settings.buckets + 1
        return [
            bucket_ids[:, start:end] for start, end in pairwise(words.bounds.tolist())
        ]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        pooled = np.stack(
            [self._pool(self._padded(text))[0] for text in self.encode(texts)]
        )
        return self._read_out(pooled.astype(np.float64))[1]

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Train on encoded texts. If either class has fewer than two, fit only the class prior.

        The first embedding dimension is computed from counts rather than learned. Training uses
        out-of-fold values for it, so the network learns how well it generalises to unseen texts.
        """
        settings = self.settings
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        n_folds = min(settings.folds, *map(len, class_indices))
        if n_folds < 2:
            self.weights["output_bias"][0] = np.log(
                (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
            )
            return

        n_embeddings = len(self.embeddings)
        folds = [
            [indices[fold::n_folds] for indices in class_indices]
            for fold in range(n_folds)
        ]
        doc_freqs = _count_document_frequencies(texts, class_indices, n_embeddings)
        out_of_fold_evidence = []
        for fold in folds:
            other_indices = list(map(np.setdiff1d, class_indices, fold))
            out_of_fold_evidence.append(
                _compute_positive_evidence(
                    texts,
                    other_indices,
                    doc_freqs - _count_document_frequencies(texts, fold, n_embeddings),
                )
            )
        self._descend(texts, labels, folds, out_of_fold_evidence)
        self.embeddings[:, 0] = _compute_positive_evidence(
            texts, class_indices, doc_freqs
        )

    def _descend(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        folds: list[ClassIndices],
        out_of_fold_evidence: list[np.ndarray],
    ) -> None:
        settings = self.settings
        optimiser = Adam(self.weights, settings.rate, settings.steps)
        for class_indices, evidence in islice(
            cycle(zip(folds, out_of_fold_evidence)), settings.steps
        ):
            self.embeddings[:, 0] = evidence
            batch = np.concatenate(
                [
                    self._rng.choice(indices, settings.batch_size // 2)
                    for indices in class_indices
                ]
            )
            windows = np.stack([self._peak_windows(texts[i]) for i in batch], axis=1)
            gradients, word_gradients = self.gradients(windows, labels[batch])
            optimiser.step(gradients)
            for bucket_ids in windows:
                np.subtract.at(
                    self.embeddings,
                    bucket_ids,
                    settings.embedding_rate * word_gradients,
                )
            self.embeddings[_PADDING] = 0

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights and word vectors.

        After max pooling, only each filter's highest-activation window contributes. ``windows``
        holds their bucket ids with axes (hash, text, filter, position). The loss assumes a text can
        be labelled 1 regardless of its words, with probability ``label_noise``, which keeps the
        model from memorising mislabelled texts.
        """
        vectors = self.embeddings[windows].sum(axis=0)
        filters = self.weights["filters"]
        hidden, scores = self._read_out((vectors * filters).sum(axis=(2, 3)))
        noise = self.settings.label_noise
        soft_labels = labels * scores / (noise + (1 - noise) * scores)
        logit_gradients = ((scores - soft_labels) / len(labels)).astype(hidden.dtype)
        pooled_gradients = (
            logit_gradients[:, None] * self.weights["output"] * (hidden > 0)
        )
        gradients = {
            "filters": np.einsum("tf,tfpd->fpd", pooled_gradients, vectors)
            * self._in_width,
            "filter_bias": pooled_gradients.sum(axis=0),
            "output": logit_gradients @ hidden,
            "output_bias": logit_gradients.sum(keepdims=True),
        }
        return gradients, pooled_gradients[:, :, None, None] * filters

    def _padded(self, text: np.ndarray) -> np.ndarray:
        return np.hstack([text, np.full((len(text), self._span), _PADDING, text.dtype)])

    def _peak_windows(self, text: np.ndarray) -> np.ndarray:
        """Apply word dropout and return each filter's highest-activation window."""
        text = self._padded(
            text[:, self._rng.random(text.shape[1]) >= self.settings.word_dropout]
        )
        return text[:, self._pool(text)[1][:, None] + np.arange(self._span)]

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value and position of each filter's maximum activation over a padded text."""
        filters = self.weights["filters"].reshape(len(self._in_width), -1)
        max_values = np.full(len(filters), -np.inf, np.float32)
        max_positions = 0
        for start in range(0, text.shape[1] - self._span + 1, WORDS_PER_PASS):
            bucket_ids = text[:, start : start + WORDS_PER_PASS + self._span - 1]
            vectors = self.embeddings.take(bucket_ids, axis=0).sum(axis=0)
            n_windows = len(vectors) - self._span + 1
            activations = (
                filters
                @ np.hstack([vectors[n : n + n_windows] for n in range(self._span)]).T
            )
            chunk_max = activations.max(axis=1)
            max_positions = np.where(
                chunk_max > max_values,
                start + activations.argmax(axis=1),
                max_positions,
            )
            max_values = np.maximum(max_values, chunk_max)
        return max_values, max_positions

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        return hidden, sigmoid(
            hidden @ self.weights["output"] + self.weights["output_bias"]
        )


def _count_document_frequencies(
    texts: Sequence[np.ndarray], class_indices: ClassIndices, n_embeddings: int
) -> np.ndarray:
    """Return the per-class document frequency of each embedding bucket."""
    doc_freqs = np.zeros((2, n_embeddings), np.float32)
    for label, indices in enumerate(class_indices):
        for i in indices:
            doc_freqs[label, texts[i]] += 1
    return doc_freqs


def _compute_positive_evidence(
    texts: Sequence[np.ndarray], class_indices: ClassIndices, doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each embedding bucket causes a positive label.

    With max pooling, only a few words per text receive a gradient in each step. A count-based
    dimension steers the filters towards predictive words, even with few examples. A G-test selects
    the buckets that are more frequent in positive texts. A noisy-OR model is then fitted to them
    with EM, so a word gets no credit for merely co-occurring with a predictive one.
    """
    class_sizes = np.float32(list(map(len, class_indices)))
    is_predictive = doc_freqs[1] * class_sizes[0] > doc_freqs[0] * class_sizes[1]
    observed = doc_freqs[:, is_predictive]
    expected = np.outer(class_sizes / class_sizes.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / expected)).sum(axis=0)
    is_predictive[is_predictive] = g_statistic > _CHANCE**2

    buckets_per_text = [
        np.unique(texts[i][is_predictive[texts[i]]]) for i in class_indices[1]
    ]
    bucket_ids, (text_indices, _) = np.concatenate(
        buckets_per_text
    ), counts_to_group_indices(list(map(len, buckets_per_text)))
    smoothed_freqs = doc_freqs.sum(axis=0) + _DOUBT
    evidence = is_predictive * doc_freqs[1] / smoothed_freqs
    for _ in range(_COMPETITIONS):
        negative_probs = np.exp(
            np.bincount(text_indices, np.log1p(-evidence[bucket_ids]))
        ) * (1 - _LEAK)
        responsibilities = np.bincount(
            bucket_ids, evidence[bucket_ids] / (1 - negative_probs[text_indices])
        )
        evidence[bucket_ids] = responsibilities[bucket_ids] / smoothed_freqs[bucket_ids]
    return evidence
