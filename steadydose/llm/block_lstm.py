"""A bidirectional LSTM that classifies each block of a page as main content or boilerplate.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model",
2020. A block's input concatenates the sum of its tag path embeddings, the mean of its hashed word
embeddings, and its numeric features. One LSTM runs forward over the page and one backward, so each
prediction has the whole page as context.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from steadydose.llm.html_blocks import Block, BlockFeatures
from steadydose.llm.learning import Adam, Weights, init_weights, sigmoid
from steadydose.llm.words import Words, counts_to_offsets, counts_to_group_indices

Page = Sequence[Block]

# A tag or name must appear in this many training pages to get an embedding. Rarer ones are ignored.
MIN_PAGES_PER_MARKUP_TOKEN = 2


@dataclass(frozen=True)
class LstmSettings:
    """Architecture and training hyperparameters."""

    path_dimensions: int = 16
    word_dimensions: int = 4
    word_buckets: int = 1 << 14
    hidden: int = 24
    epochs: int = 6
    batch_pages: int = 24
    rate: float = 0.02
    word_decay: float = 0.1
    seed: int = 0


class EncodedPages(NamedTuple):
    """Concatenated blocks of a batch of pages. ``marks`` and ``words`` are embedding indices."""

    page_lengths: np.ndarray
    marks: np.ndarray
    mark_counts: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    shapes: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation, per direction and in time step order."""

    order: np.ndarray
    steps: list[tuple[int, int]]
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class BlockLabeller:
    """BiLSTM block classifier with an embedding per markup token (tag or name) in ``marks``."""

    def __init__(self, marks: Sequence[str], settings: LstmSettings = LstmSettings()):
        self.settings = settings
        self._mark_rows = {token: index for index, token in enumerate(marks, 1)}
        rng = np.random.default_rng(settings.seed)
        hidden_size = settings.hidden
        input_size = (
            settings.path_dimensions
            + settings.word_dimensions
            + len(BlockFeatures._fields)
        )
        self.weights: Weights = {
            "marks": init_weights(rng, 0.01, len(marks) + 1, settings.path_dimensions),
            "words": np.zeros(
                (settings.word_buckets, settings.word_dimensions), np.float32
            ),
            "input": init_weights(
                rng, input_size**-0.5, 2, input_size, 4 * hidden_size
            ),
            "recurrent": init_weights(
                rng, 0.5 * hidden_size**-0.5, 2, hidden_size, 4 * hidden_size
            ),
            "gate_bias": np.zeros((2, 1, 4 * hidden_size), np.float32),
            "output": init_weights(rng, hidden_size**-0.5, 2, hidden_size, 1),
            "direct": init_weights(rng, input_size**-0.5, 2, input_size, 1),
        }

    @classmethod
    def fit(
        cls,
        pages: Sequence[Page],
        labels: Sequence[Sequence[bool]],
        settings: LstmSettings = LstmSettings(),
    ) -> "BlockLabeller":
        """Train a model on ``pages``, where ``labels`` is true for main-content blocks."""
        page_counts = Counter(
            token for page in pages for token in set().union(*(b.path for b in page))
        )
        model = cls(
            sorted(
                token
                for token, n in page_counts.items()
                if n >= MIN_PAGES_PER_MARKUP_TOKEN
            ),
            settings,
        )
        batch_bounds = pairwise(
            [*range(0, len(pages), settings.batch_pages), len(pages)]
        )
        batches = [
            (model.encode(pages[a:b]), np.concatenate(labels[a:b]))
            for a, b in batch_bounds
        ]

        rng = np.random.default_rng(settings.seed)
        optimiser = Adam(model.weights, settings.rate, settings.epochs * len(batches))
        for _ in range(settings.epochs):
            for batch_index in rng.permutation(len(batches)):
                optimiser.step(model.gradients(*batches[batch_index]))
                # Apply weight decay to the word embeddings to avoid overfitting on rare words.
                model.weights["words"] *= 1 - settings.word_decay
        return model

    def probabilities(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return each block's probability of being main content, as one array per page."""
        if not any(pages):
            return [np.zeros(0) for _ in pages]
        encoded = self.encode(pages)
        return np.split(self._forward(encoded)[0], np.cumsum(encoded.page_lengths)[:-1])

    def encode(self, pages: Sequence[Page]) -> EncodedPages:
        """Encode pages as arrays. Each path includes index 0; each block has at least one word."""
        texts, paths, features = zip(*chain.from_iterable(pages))
        ids_by_path = {
            p: sorted({0, *(self._mark_rows.get(token, 0) for token in p)})
            for p in set(paths)
        }
        markup_ids = [ids_by_path[path] for path in paths]
        words = Words.of(pc.utf8_lower(pa.array(texts, pa.large_string())))
        return EncodedPages(
            page_lengths=np.array(list(map(len, pages))),
            marks=np.fromiter(chain.from_iterable(markup_ids), np.int32),
            mark_counts=np.array(list(map(len, markup_ids))),
            words=(words.hashes() % self.settings.word_buckets).astype(np.int32),
            word_counts=np.diff(words.bounds),
            shapes=np.fromiter(chain.from_iterable(features), np.float32).reshape(
                len(texts), -1
            ),
        )

    def gradients(self, pages: EncodedPages, labels: np.ndarray) -> Weights:
        """Compute mean log loss gradients by backpropagation through time in both directions."""
        weights = self.weights
        hidden_size = self.settings.hidden
        probabilities, cache = self._forward(pages)
        logit_grads = ((probabilities - labels) / len(labels))[cache.order][:, :, None]

        state_grads = (logit_grads * weights["output"].mT).astype(cache.states.dtype)
        cell_grads = np.zeros_like(cache.cells)
        gate_grads = np.zeros_like(cache.gates)
        prev_states = np.zeros_like(cache.states)
        tanh_cells = np.tanh(cache.cells)
        gate_derivatives = cache.gates * (1 - cache.gates)
        gate_derivatives[..., -hidden_size:] = 1 - cache.gates[..., -hidden_size:] ** 2
        for step in reversed(range(len(cache.steps))):
            curr, prev = _get_step_slices(cache.steps, step)
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[:, curr]
            )
            state_grad = state_grads[:, curr]
            cell_grad = cell_grads[:, curr] + state_grad * output_gate * (
                1 - tanh_cells[:, curr] ** 2
            )
            prev_cell = cache.cells[:, prev] if step else 0
            output_gate_grad = state_grad * tanh_cells[:, curr]
            activation_grads = (
                cell_grad * candidate,
                cell_grad * prev_cell,
                output_gate_grad,
                cell_grad * input_gate,
            )
            gate_grads[:, curr] = (
                np.concatenate(activation_grads, axis=2) * gate_derivatives[:, curr]
            )
            if step:
                state_grads[:, prev] += gate_grads[:, curr] @ weights["recurrent"].mT
                cell_grads[:, prev] = cell_grad * forget_gate
                prev_states[:, curr] = cache.states[:, prev]

        input_grads = (
            gate_grads @ weights["input"].mT + logit_grads * weights["direct"].mT
        )
        input_grads = _sum_directions(input_grads, cache.order)
        path_end = self.settings.path_dimensions
        word_grads = input_grads[:, path_end : path_end + self.settings.word_dimensions]
        word_grads = word_grads / pages.word_counts[:, None]
        return {
            "marks": _accumulate_embedding_gradients(
                input_grads, pages.marks, pages.mark_counts, weights["marks"].shape
            ),
            "words": _accumulate_embedding_gradients(
                word_grads, pages.words, pages.word_counts, weights["words"].shape
            ),
            "input": cache.inputs.mT @ gate_grads,
            "recurrent": prev_states.mT @ gate_grads,
            "gate_bias": gate_grads.sum(axis=1, keepdims=True),
            "output": cache.states.mT @ logit_grads,
            "direct": cache.inputs.mT @ logit_grads,
        }

    def _forward(self, pages: EncodedPages) -> tuple[np.ndarray, _ForwardCache]:
        weights = self.weights
        hidden_size = self.settings.hidden
        path_embeddings = np.add.reduceat(
            weights["marks"][pages.marks], counts_to_offsets(pages.mark_counts)[:-1]
        )
        word_embeddings = np.add.reduceat(
            weights["words"][pages.words], counts_to_offsets(pages.word_counts)[:-1]
        )
        word_embeddings /= pages.word_counts[:, None]
        order, steps = _pack_sequences(pages.page_lengths)
        inputs = np.hstack([path_embeddings, word_embeddings, pages.shapes])[order]

        gates = inputs @ weights["input"] + weights["gate_bias"]
        cells, states = np.zeros((2, *order.shape, hidden_size), gates.dtype)
        for step in range(len(steps)):
            curr, prev = _get_step_slices(steps, step)
            preactivations = gates[:, curr] + (
                states[:, prev] @ weights["recurrent"] if step else 0
            )
            gates[:, curr, :-hidden_size] = sigmoid(preactivations[..., :-hidden_size])
            gates[:, curr, -hidden_size:] = np.tanh(preactivations[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            cells[:, curr] = input_gate * candidate + (
                forget_gate * cells[:, prev] if step else 0
            )
            states[:, curr] = output_gate * np.tanh(cells[:, curr])

        direction_logits = states @ weights["output"] + inputs @ weights["direct"]
        logits = _sum_directions(direction_logits, order)[:, 0]
        return sigmoid(logits), _ForwardCache(
            order, steps, inputs, gates, cells, states
        )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the time-major block order for each direction and the index range of each time step.

    Pages are sorted longest first within a step, so the active sequences need no padding.
    """
    page_index, position = counts_to_group_indices(lengths)
    reverse_position = lengths[page_index] - 1 - position
    order = np.stack(
        [
            np.lexsort((page_index, -lengths[page_index], step))
            for step in (position, reverse_position)
        ]
    )
    return order, list(pairwise(counts_to_offsets(np.bincount(position)).tolist()))


def _get_step_slices(steps: list[tuple[int, int]], step: int) -> tuple[slice, slice]:
    """Return the block slices for a time step and for the same pages at the previous step."""
    (start, end), prev_start = steps[step], steps[step - 1][0]
    return slice(start, end), slice(prev_start, prev_start + end - start)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(*gates.shape[:2], 4, -1).transpose(2, 0, 1, 3)


def _sum_directions(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sum the values from both directions, restoring the original block order."""
    total = np.zeros_like(values[0])
    total[order[0]] = values[0]
    total[order[1]] += values[1]
    return total


def _accumulate_embedding_gradients(
    grads: np.ndarray, indices: np.ndarray, counts: np.ndarray, shape: tuple
) -> np.ndarray:
    """Scatter-add the leading columns of each block's gradient into the embedding rows it used."""
    columns = (np.repeat(grads[:, column], counts) for column in range(shape[1]))
    return np.column_stack(
        [np.bincount(indices, column, shape[0]) for column in columns]
    )
