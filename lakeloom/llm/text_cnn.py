"""A small convolutional text classifier in numpy, for use inside tasks.

Hashed word embeddings pass through filters of several widths, each filter's maximum over the whole
text is kept, and a logistic unit weighs these maxima, after Kim, "Convolutional Neural Networks for
Sentence Classification" (2014). The unit also sees the text's length, because a maximum over more
words is higher by chance alone.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeloom.llm.documents import WordBatch, to_bytes_list, hash_texts, split_words
from lakeloom.llm.tasks import lengths_to_offsets

_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¿¡…–—"
# Small enough that the activations stay in the processor's cache, however long a text is.
_WINDOW_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class Architecture:
    """A word's embedding sums those of the word and of its stems, which its inflections share."""

    bucket_bits: int = 18
    stem_lengths: tuple[int, ...] = (3, 5, 7)
    dimensions: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8

    def hash_words(self, texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
        """The words of texts without their punctuation, and the buckets of each distinct one."""
        spaced = pa.array(
            [text.translate(_SEPARATORS) for text in to_bytes_list(texts)], pa.binary()
        )
        words = split_words(spaced.cast(pa.string()))
        whole = pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION)
        forms = [
            whole,
            *(pc.utf8_slice_codeunits(whole, 0, size) for size in self.stem_lengths),
        ]
        buckets = np.empty((len(whole), len(forms)), np.int32)
        for place, form in enumerate(map(pc.dictionary_encode, forms)):
            # An odd factor of its own keeps a stem apart from the word that is spelt the same.
            hashes = hash_texts(form.dictionary) * np.uint64(2 * place + 1)
            buckets[:, place] = (hashes >> 64 - self.bucket_bits)[
                form.indices.to_numpy()
            ]
        return words, buckets


@dataclass(frozen=True)
class TrainingConfig:
    """Mini-batch Adam for the filters and the output, and plain gradient steps for embeddings."""

    epochs: int = 6
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass
class TextCnn:
    architecture: Architecture
    embeddings: np.ndarray  # Buckets by dimensions.
    kernels: (
        np.ndarray
    )  # Filters by words by dimensions; zero beyond a filter's own width.
    biases: np.ndarray
    output: (
        np.ndarray
    )  # A weight for each filter, one for the length, and the intercept.

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        words, buckets = self.architecture.hash_words(texts)
        vectors = self._embed(buckets)
        owners = words.owners()
        peaks = np.zeros((len(self.kernels), len(texts)), np.float32)
        for places, activations in self._convolve(vectors, words.codes, owners):
            firsts = np.flatnonzero(np.diff(owners[places], prepend=-1))
            present = owners[places[firsts]]
            highest = np.maximum.reduceat(activations, firsts, axis=1)
            peaks[:, present] = np.maximum(peaks[:, present], highest)
        return _sigmoid(_build_pooled_features(peaks.T, words.lengths) @ self.output)

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, tuple]:
        """Of the mean cross-entropy on texts given as their words' buckets, none of them empty.

        Returns those of the kernels, biases and output, and the used buckets with theirs. Only the
        window at which a filter peaks has any.
        """
        buckets = np.concatenate(texts)
        lengths = np.array([len(text) for text in texts])
        vectors = self._embed(buckets)
        codes = np.arange(len(buckets))
        owners = np.repeat(np.arange(len(texts)), lengths)
        offsets = lengths_to_offsets(lengths)
        activations = np.hstack(
            [part for _, part in self._convolve(vectors, codes, owners)]
        )
        best = np.array(
            [a + activations[:, a:b].argmax(1) for a, b in zip(offsets, offsets[1:])]
        )
        peaks = np.maximum(activations[np.arange(len(self.kernels)), best], 0)
        pooled = _build_pooled_features(peaks, lengths)

        errors = (_sigmoid(pooled @ self.output) - labels) / len(texts)
        at_peaks = np.outer(errors, self.output[:-2]) * (peaks > 0)
        windows = self._windows(best, codes, owners)
        of_kernels = np.einsum("tf,tfwd->fwd", at_peaks, vectors[windows])
        of_kernels *= _build_kernel_mask(self.architecture)
        of_words = np.einsum("tf,fwd->tfwd", at_peaks, self.kernels)
        real = windows >= 0
        dense = [of_kernels, at_peaks.sum(0), errors @ pooled]
        return dense, (
            buckets[windows[real]],
            of_words[real][:, None].astype(np.float32),
        )

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        """The vector of each word, and last a zero vector for what lies beyond a text's end."""
        vectors = np.zeros((len(buckets) + 1, self.embeddings.shape[1]), np.float32)
        for form in buckets.T:
            vectors[:-1] += self.embeddings.take(form, axis=0)
        return vectors

    def _windows(
        self, places: np.ndarray, codes: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """The codes of the words from each place on, and -1 beyond the end of its text."""
        ahead = places[..., None] + np.arange(self.kernels.shape[1])
        inside = (ahead < len(codes)) & (
            owners.take(ahead, mode="clip") == owners[places, None]
        )
        return np.where(inside, codes.take(ahead, mode="clip"), -1)

    def _convolve(
        self, vectors: np.ndarray, codes: np.ndarray, owners: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Consecutive places, each time with the activation of every filter at them."""
        kernels = self.kernels.reshape(len(self.kernels), -1)
        for start in range(0, len(codes), _WINDOW_BATCH_SIZE):
            places = np.arange(start, min(start + _WINDOW_BATCH_SIZE, len(codes)))
            windows = vectors.take(self._windows(places, codes, owners), axis=0)
            yield places, kernels @ windows.reshape(len(places), -1).T + self.biases[
                :, None
            ]


def fit(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    architecture: Architecture,
    schedule: TrainingConfig,
) -> TextCnn:
    """Train on texts given as their words' buckets. With one label only, all scores are alike."""
    random = np.random.default_rng(schedule.seed)
    reach = _build_kernel_mask(architecture)
    model = TextCnn(
        architecture,
        np.zeros((1 << architecture.bucket_bits, architecture.dimensions), np.float32),
        (random.normal(0, 0.3, reach.shape) * reach).astype(np.float32),
        np.zeros(len(reach), np.float32),
        np.zeros(len(reach) + 2),
    )
    model.output[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    usable = np.flatnonzero([len(text) for text in texts])
    if len(set(labels[usable])) < 2:
        return model

    model.embeddings[:] = random.normal(0, 0.01, model.embeddings.shape)
    model.embeddings[:, 0] += _compute_label_log_ratios(
        texts, labels, len(model.embeddings)
    )
    parameters = [model.kernels, model.biases, model.output]
    moments = [np.zeros((2, *values.shape)) for values in parameters]
    steps = max(
        schedule.min_steps, schedule.epochs * len(usable) // schedule.batch_size
    )
    for step in range(1, steps + 1):
        batch = random.choice(usable, schedule.batch_size)
        dense, (buckets, of_buckets) = model.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        decay = 1 - (step - 1) / steps
        np.subtract.at(
            model.embeddings, buckets, schedule.embedding_rate * decay * of_buckets
        )
        for values, gradient, (mean, square) in zip(parameters, dense, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            spread = np.sqrt(square / (1 - 0.999**step)) + 1e-8
            values -= schedule.learning_rate * decay * mean / (1 - 0.9**step) / spread
    return model


def _compute_label_log_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """How much more often than chance each bucket occurs in texts of label 1, as a logarithm.

    Max pooling passes gradients only to the words that already stand out, so the embeddings start
    from this. Two standard errors are taken off, which leaves nothing for rare words.
    """
    counts = np.zeros((2, buckets))
    for text, label in zip(texts, labels):
        distinct_words = text[np.unique(text[:, 0], return_index=True)[1]]
        np.add.at(counts[label], distinct_words.ravel(), 1)
    share = counts.sum(1, keepdims=True) / counts.sum()
    others, marked = np.log(counts / share + 2)
    return np.maximum(marked - others - 2 * np.sqrt((1 / (counts + 1)).sum(0)), 0)


def _build_kernel_mask(architecture: Architecture) -> np.ndarray:
    """In the shape of the kernels: whether a weight lies within its filter's width."""
    widths = np.repeat(architecture.filter_widths, architecture.filters_per_width)
    within = np.arange(widths.max()) < widths[:, None]
    return np.repeat(within[:, :, None], architecture.dimensions, axis=2)


def _build_pooled_features(peaks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # The logarithm of the length is centred near that of a page of text.
    return np.column_stack([peaks, np.log1p(lengths) - 5.5, np.ones(len(lengths))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
