"""A small causal self-attention language model: context windowing, forward pass and gradient step.

One attention layer with a linear distance bias (Press et al., 2022) feeds one hidden layer. The softmax is factored
(Goodman, 2001): the network predicts the next token's class, and P(token | class) is estimated from corpus counts.
The probabilities are exactly normalised, at a cost that does not depend on the vocabulary size. Classes are
initialised as ranges of the sorted vocabulary, and later reassigned by clustering the learned embeddings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.ragged import RaggedArray, concat_ranges

_DISTANCE_SLOPE = 0.5
_MAX_SCORE = np.float32(20)
_WEIGHT_DECAY = 0.02
_MIN_DAMPING = 4
# The arrays for this many tokens fit in the CPU cache, and BLAS multiplies them without first copying them.
_ROWS_PER_MATMUL = 768
_CACHE_LINE_BYTES = 64
_KMEANS_ITERATIONS = 10
# Context is most predictive of how the next word starts, so word-initial tokens get most of the classes.
_WORD_START_CLASS_FRACTION = 0.75
_EPSILON = np.float32(1e-30)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. A window of ``context`` tokens predicts next tokens at its last ``stride`` positions."""

    width: int = 16
    hidden: int = 32
    classes: int = 32
    context: int = 24
    stride: int = 16
    windows_per_step: int = 128
    learning_rate: float = 0.01
    embedding_rate: float = 0.2

    def __post_init__(self):
        if self.width % 2 or not 0 < self.stride <= self.context:
            raise ValueError(
                "the width must be even, and the stride from 1 to the context length"
            )
        if self.classes < 2:
            raise ValueError(
                "tokens that start a word and tokens that continue one each need a class"
            )


class ContextWindows(NamedTuple):
    """Overlapping context windows. ``is_token`` is false for the padding targets in a document's last window."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    documents: np.ndarray


def build_context_windows(
    ids: RaggedArray, config: ModelConfig, end_id: int
) -> ContextWindows:
    """Make every token the target of exactly one window. Documents are left-padded with end ids and share no window."""
    left_pad = config.context + 1 - config.stride
    window_counts = -(-ids.lengths // config.stride)
    padded_lengths = left_pad + window_counts * config.stride
    doc_starts = np.cumsum(padded_lengths) - padded_lengths
    stream = np.full(
        max(padded_lengths.sum(), config.context + 1), end_id, ids.values.dtype
    )
    stream[concat_ranges(doc_starts + left_pad, ids.lengths)] = ids.values
    documents = np.repeat(np.arange(len(ids)), window_counts)
    window_offsets = concat_ranges(0, window_counts) * config.stride
    spans = sliding_window_view(stream, config.context + 1)[
        doc_starts[documents] + window_offsets
    ]
    is_token = (
        np.arange(config.stride) < (ids.lengths[documents] - window_offsets)[:, None]
    )
    return ContextWindows(spans[:, :-1], spans[:, left_pad:], is_token, documents)


class _ActivationBuffers(NamedTuple):
    """Buffers for a block of windows. ``odds`` has one column per prediction; the others are indexed by window."""

    seen: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_totals: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    zeros: np.ndarray
    like_hidden: np.ndarray
    like_attention: np.ndarray

    @staticmethod
    def sizes(config: ModelConfig, num_windows: int) -> list[tuple[int, ...]]:
        query, attention, hidden = (
            (num_windows, config.stride, n)
            for n in (config.width, config.context, config.hidden)
        )
        embedded = (num_windows, config.context, config.width)
        keys = (num_windows, config.width, config.context)
        logits = (config.classes, num_windows * config.stride)
        return [
            embedded,
            keys,
            query,
            query,
            attention,
            query,
            query,
            hidden,
            logits,
            hidden,
            hidden,
            attention,
        ]


@dataclass(frozen=True)
class AttentionModel:
    """A flat weight vector, plus each token's class and log P(token | class). The last id marks end of document."""

    shape: ModelConfig
    weights: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray
    corpus_tokens: int

    @classmethod
    def untrained(
        cls,
        config: ModelConfig,
        tokens: Sequence[bytes | str],
        counts: np.ndarray,
        seed: int,
    ) -> AttentionModel:
        """Initialise random weights. Classes are equal-frequency bins of the sorted vocabulary, grouping by prefix."""
        smoothed_counts = counts + 0.5
        order = np.array(
            [len(tokens), *sorted(range(len(tokens)), key=tokens.__getitem__)]
        )
        quantiles = (
            np.cumsum(smoothed_counts[order]) - smoothed_counts[order] / 2
        ) / smoothed_counts.sum()
        token_class = np.empty(len(smoothed_counts), np.intp)
        token_class[order] = np.unique(
            (quantiles * config.classes).astype(int), return_inverse=True
        )[1]
        class_counts = np.bincount(token_class, smoothed_counts)
        config = replace(config, classes=len(class_counts))
        rng = np.random.default_rng(seed)
        embedding_shape, *layer_shapes = _matrix_shapes(config, len(smoothed_counts))
        parts = [
            rng.normal(0, 0.1, embedding_shape),
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in layer_shapes),
        ]
        weights = np.concatenate([part.ravel() for part in parts], dtype=np.float32)
        return cls(
            config,
            weights,
            token_class,
            np.log(smoothed_counts / class_counts[token_class]),
            int(counts.sum()),
        )

    def regrouped(
        self, num_classes: int, starts_word: np.ndarray, counts: np.ndarray
    ) -> AttentionModel:
        """Return a model with tokens clustered by embedding into at most ``num_classes`` classes.

        The output layer is zeroed and needs retraining. Word-initial and continuation tokens never share a class.
        """
        smoothed_counts = counts + 0.5
        network = Network(self)
        num_initial = int(num_classes * _WORD_START_CLASS_FRACTION)
        labels = np.empty(len(smoothed_counts), np.intp)
        for mask, offset, k in (
            (starts_word, 0, num_initial),
            (~starts_word, num_initial, num_classes - num_initial),
        ):
            labels[mask] = offset + _weighted_kmeans(
                network.embeddings[mask], smoothed_counts[mask], k
            )
        token_class = np.unique(labels, return_inverse=True)[1]
        class_counts = np.bincount(token_class, smoothed_counts)
        return replace(
            self,
            shape=replace(self.shape, classes=len(class_counts)),
            weights=np.pad(
                self.weights[: -network.output.size],
                (0, self.shape.hidden * len(class_counts)),
            ),
            token_class=token_class,
            log_share=np.log(smoothed_counts / class_counts[token_class]),
        )

    @property
    def end_id(self) -> int:
        return len(self.token_class) - 1

    def log10_probabilities(self, ids: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each row of token ids."""
        network = Network(self)
        windows = build_context_windows(ids, self.shape, self.end_id)
        labels = self.token_class.astype(np.int32).take(windows.targets)
        target_scores, normalisers = np.empty(
            (2, *labels.shape), self.weights.dtype.type
        )
        for block in network.blocks(len(labels)):
            scores = network.forward(windows.inputs[block])[0].odds
            scores.take(
                labels[block].ravel() * scores.shape[1] + np.arange(scores.shape[1]),
                out=target_scores[block].ravel(),
            )
            scores.sum(axis=0, out=normalisers[block].ravel())
        log_probs = self.log_share.take(windows.targets)
        log_probs += np.log(target_scores + _EPSILON) - np.log(normalisers)
        window_log_probs = np.einsum("ij,ij->i", log_probs, windows.is_token)
        return np.bincount(windows.documents, window_log_probs, len(ids)) / np.log(10)

    def trained_on(self, chunks: Iterable[RaggedArray]) -> tuple[AttentionModel, int]:
        """Train a copy of the model for one epoch over the chunks. Return it and the number of tokens processed."""
        model = replace(
            self, weights=_aligned_zeros(len(self.weights), self.weights.dtype)
        )
        model.weights[:] = self.weights
        network = Network(model)
        rng = np.random.default_rng(0)
        num_tokens = 0
        for ids in chunks:
            windows = build_context_windows(ids, self.shape, self.end_id)
            num_steps = max(1, len(windows.inputs) // self.shape.windows_per_step)
            for batch in np.array_split(
                rng.permutation(len(windows.inputs)), num_steps
            ):
                network.descend(
                    windows.inputs[batch],
                    self.token_class[windows.targets[batch]],
                    windows.is_token[batch],
                )
            num_tokens += len(ids.values)
        return model, num_tokens


def _weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return cluster labels from weighted k-means, initialised with the ``k`` highest-weighted points."""
    centroids = points[np.argsort(-weights, kind="stable")[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.argmin(
            (centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1
        )
        labels = np.unique(labels, return_inverse=True)[1]
        sums = np.column_stack(
            [np.bincount(labels, weights * component) for component in points.T]
        )
        centroids = sums / np.bincount(labels, weights)[:, None]
    return labels


def _matrix_shapes(config: ModelConfig, vocab_size: int) -> list[tuple[int, int]]:
    """Return the shapes of the embedding, query, current-token, attended-context and output matrices."""
    to_hidden = (config.width, config.hidden)
    return [
        (vocab_size, config.width),
        (config.width, config.width),
        to_hidden,
        to_hidden,
        (config.hidden, config.classes),
    ]


class Network:
    """Matrix views of a model's weights, plus the optimiser state.

    Windows are processed in small blocks that reuse the same buffers.
    """

    def __init__(self, model: AttentionModel):
        self.shape = config = model.shape
        shapes = _matrix_shapes(config, len(model.token_class))
        parts = np.split(
            model.weights, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
        )
        (
            self.embeddings,
            self.query,
            self.from_current,
            self.from_attended,
            self.output,
        ) = map(np.reshape, parts, shapes)
        self.layers = model.weights[self.embeddings.size :]
        distance = np.arange(config.context - config.stride, config.context)[
            :, None
        ] - np.arange(config.context)
        self.causal_mask = np.where(
            distance >= 0, np.exp(-_DISTANCE_SLOPE * np.abs(distance)), 0
        ).astype(np.float32)
        self.repeats = np.zeros(len(self.embeddings), np.float32)
        self.steps, self.momentum, self.variance = (
            0,
            np.zeros_like(self.layers),
            np.zeros_like(self.layers),
        )
        self._block = max(1, _ROWS_PER_MATMUL // config.stride)
        self._memory = [
            _aligned_zeros(prod(shape), model.weights.dtype)
            for shape in _ActivationBuffers.sizes(config, self._block)
        ]
        self._spare = _aligned_zeros(max(map(len, self._memory)), model.weights.dtype)
        self._rooms: dict[int, _ActivationBuffers] = {}
        self._ones = np.ones((config.context, config.width), model.weights.dtype.type)

    def blocks(self, num_windows: int) -> Iterator[slice]:
        return (
            slice(start, start + self._block)
            for start in range(0, num_windows, self._block)
        )

    def _room(self, num_windows: int) -> _ActivationBuffers:
        if num_windows not in self._rooms:
            parts = zip(
                self._memory,
                _ActivationBuffers.sizes(self.shape, num_windows),
                strict=True,
            )
            self._rooms[num_windows] = _ActivationBuffers(
                *(part[: prod(shape)].reshape(shape) for part, shape in parts)
            )
        return self._rooms[num_windows]

    def _spare_like(self, array: np.ndarray) -> np.ndarray:
        return self._spare[: array.size].reshape(array.shape)

    def forward(
        self, inputs: np.ndarray
    ) -> tuple[_ActivationBuffers, np.ndarray | None]:
        """Return one block's activations and a mask of clipped attention scores (``None`` if none were clipped).

        The next call overwrites the activations. ``odds`` holds the unnormalised class probabilities for the last
        ``stride`` positions of each window.
        """
        buffers = self._room(len(inputs))
        (
            embedded,
            keys,
            current,
            queries,
            scores,
            totals,
            attended,
            hidden,
            logits,
            zeros,
            attended_proj,
            _,
        ) = buffers
        self.embeddings.take(inputs, axis=0, out=embedded, mode="clip")
        current[:] = embedded[:, -self.shape.stride :]
        keys[:] = embedded.mT
        np.matmul(_matmul_windows(current, self.query, queries), keys, out=scores)
        is_clipped = None
        if max(scores.max(), -scores.min()) >= _MAX_SCORE:
            is_clipped = (scores >= _MAX_SCORE) | (scores <= -_MAX_SCORE)
            scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
        attention = np.exp(scores, out=scores)
        attention *= self.causal_mask
        np.matmul(attention, embedded, out=attended)
        attended /= _matmul_windows(attention, self._ones, totals)
        _matmul_windows(current, self.from_current, hidden)
        hidden += _matmul_windows(attended, self.from_attended, attended_proj)
        np.maximum(hidden, zeros, out=hidden)
        np.matmul(self.output.T, _flatten_windows(hidden).T, out=logits)
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        return buffers, is_clipped

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the input embeddings and layer weights."""
        transposed_layers = [
            layer.T.copy()
            for layer in (
                self.query,
                self.from_current,
                self.from_attended,
                self.output,
            )
        ]
        grad_embedded = np.empty((*inputs.shape, self.shape.width), self.layers.dtype)
        grad_layers = 0
        for block in self.blocks(len(inputs)):
            grad_embedded[block], block_grad = self._block_gradients(
                inputs[block], labels[block], loss_mask[block], transposed_layers
            )
            grad_layers += block_grad
        return grad_embedded, grad_layers

    def _block_gradients(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        loss_mask: np.ndarray,
        transposed_layers: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate one block. Gradients overwrite activations that are no longer needed."""
        w_query_t, w_current_t, w_attended_t, w_output_t = transposed_layers
        buffers, is_clipped = self.forward(inputs)
        (
            embedded,
            keys,
            current,
            queries,
            attention,
            totals,
            attended,
            hidden,
            grad_logits,
            _,
            grad_hidden,
            grad_scores,
        ) = buffers
        loss_mask = loss_mask.ravel().astype(np.float32)
        grad_logits *= loss_mask / grad_logits.sum(axis=0)
        np.subtract.at(
            grad_logits.ravel(),
            labels.ravel() * len(loss_mask) + np.arange(len(loss_mask)),
            loss_mask,
        )
        grad_w_output = _flatten_windows(hidden).T @ grad_logits.T
        np.matmul(grad_logits.T, w_output_t, out=_flatten_windows(grad_hidden))
        grad_hidden *= hidden > 0
        grad_w_current, grad_w_attended = (
            _flatten_windows(x).T @ _flatten_windows(grad_hidden)
            for x in (current, attended)
        )
        grad_attended = np.divide(
            _matmul_windows(grad_hidden, w_attended_t, self._spare_like(totals)),
            totals,
            out=totals,
        )
        np.matmul(grad_attended, keys, out=grad_scores)
        attended *= grad_attended
        grad_scores -= _matmul_windows(
            attended, self._ones.reshape(keys.shape[1:]), self._spare_like(grad_scores)
        )
        grad_scores *= attention
        if is_clipped is not None:
            # The loss is flat in a clipped score, and propagating a gradient would make the weights grow without bound.
            grad_scores[is_clipped] = 0
        grad_queries = np.matmul(grad_scores, embedded, out=attended)
        grad_embedded = np.matmul(attention.mT, grad_attended, out=embedded)
        grad_embedded += np.matmul(
            grad_scores.mT, queries, out=self._spare_like(embedded)
        )
        grad_current = _matmul_windows(grad_hidden, w_current_t, queries)
        grad_current += _matmul_windows(grad_queries, w_query_t, totals)
        grad_embedded[:, -self.shape.stride :] += grad_current
        grad_layers = [
            _flatten_windows(current).T @ _flatten_windows(grad_queries),
            grad_w_current,
            grad_w_attended,
            grad_w_output,
        ]
        return grad_embedded, np.concatenate(grad_layers, axis=None)

    def descend(
        self, inputs: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Take one optimiser step: AdamW for layers, and clipped SGD damped by in-batch token count for embeddings."""
        tokens = inputs.astype(np.intp)
        grad_embedded, grad_layers = self.gradients(tokens, labels, loss_mask)
        tokens = tokens.ravel()
        updates = _flatten_windows(grad_embedded.clip(-1, 1, out=grad_embedded))
        self.repeats[tokens] = _MIN_DAMPING
        np.add.at(self.repeats, tokens, np.float32(1))
        updates = np.einsum(
            "ij,i->ij", updates, -self.shape.embedding_rate / self.repeats.take(tokens)
        )
        # View the floats as complex numbers to scatter-add two components at once.
        for column, update in zip(
            self.embeddings.view(np.complex64).T,
            updates.view(np.complex64).T,
            strict=True,
        ):
            np.add.at(column, tokens, update)
        self.steps += 1
        self.momentum += 0.1 * (grad_layers - self.momentum)
        self.variance += 0.01 * (grad_layers**2 - self.variance)
        denominator = np.sqrt(self.variance / (1 - 0.99**self.steps)) + 1e-3
        self.layers -= self.shape.learning_rate * (
            self.momentum / denominator + _WEIGHT_DECAY * self.layers
        )


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _matmul_windows(
    windows: np.ndarray, matrix: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Write ``windows @ matrix`` to ``out`` using a single matrix product instead of one per window."""
    np.matmul(_flatten_windows(windows), matrix, out=_flatten_windows(out))
    return out


def _aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned vector of zeros, so that SIMD accesses do not cross cache line boundaries."""
    buffer = np.zeros(size * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][
        : size * dtype.itemsize
    ].view(dtype.type)
