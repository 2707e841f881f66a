"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A document is a bag of passages, and only the bag has a label. Let x be a passage's features concatenated with its
mean word embedding:

    h = tanh(W x + b)                             passage encoding
    a = softmax(w . (tanh(V h) * sigmoid(U h)))   attention weight within the document
    score = sigmoid(c . sum(a h) + d)             document score from the pooled representation
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from reelmill.llm.batches import lengths_to_offsets, range_sums, concat_ranges

WORD_BUCKETS = 1 << 14
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 24
ATTENTION_SIZE = 12

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """A batch of documents with at least one passage each. Each passage has a feature vector and word bucket IDs."""

    passage_counts: np.ndarray
    measures: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Bags":
        """Return the documents at the given indices."""
        passage_idx = concat_ranges(
            lengths_to_offsets(self.passage_counts)[doc_idx],
            self.passage_counts[doc_idx],
        )
        word_idx = concat_ranges(
            lengths_to_offsets(self.word_counts)[passage_idx],
            self.word_counts[passage_idx],
        )
        counts = self.passage_counts[doc_idx]
        return Bags(
            counts,
            self.measures[passage_idx],
            self.word_counts[passage_idx],
            self.words[word_idx],
        )


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The output layer starts at zero, so every document initially scores 0.5."""

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(np.float32)

    return {
        "embeddings": np.zeros((WORD_BUCKETS, EMBEDDING_SIZE), np.float32),
        "encoder": init_layer(num_features + EMBEDDING_SIZE, HIDDEN_SIZE),
        "encoder_bias": np.zeros(HIDDEN_SIZE, np.float32),
        "content": init_layer(HIDDEN_SIZE, ATTENTION_SIZE),
        "gate": init_layer(HIDDEN_SIZE, ATTENTION_SIZE),
        "attention": init_layer(ATTENTION_SIZE),
        "output": np.zeros(HIDDEN_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, bags: Bags) -> SimpleNamespace:
    """Run the forward pass and return all activations, including per-passage `attention` and per-document `scores`."""
    offsets = lengths_to_offsets(bags.passage_counts)
    doc_idx = np.repeat(np.arange(len(bags.passage_counts)), bags.passage_counts)
    embedded = range_sums(
        weights["embeddings"].take(bags.words, axis=0),
        lengths_to_offsets(bags.word_counts),
    )
    embedded /= np.maximum(bags.word_counts, 1)[:, None]
    inputs = np.hstack([bags.measures, embedded])
    hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = _sigmoid(hidden @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets[:-1])[doc_idx])
    attention = exp_logits / range_sums(exp_logits, offsets)[doc_idx]
    pooled = range_sums(attention[:, None] * hidden, offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    activations = {
        "inputs": inputs,
        "hidden": hidden,
        "content": content,
        "gate": gate,
        "pooled": pooled,
    }
    return SimpleNamespace(
        owners=doc_idx, attention=attention, scores=scores, **activations
    )


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean log loss by backpropagation."""
    fwd = forward(weights, bags)
    d_logit = (fwd.scores - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[fwd.owners]
    d_attention = fwd.attention * (
        (fwd.hidden - fwd.pooled[fwd.owners]) * d_pooled
    ).sum(axis=1)
    d_gated = np.outer(d_attention, weights["attention"])
    d_content = d_gated * fwd.gate * (1 - fwd.content**2)
    d_gate = d_gated * fwd.content * fwd.gate * (1 - fwd.gate)
    d_hidden = (
        fwd.attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded = d_hidden * (1 - fwd.hidden**2)
    d_embedded = (
        d_encoded
        @ weights["encoder"][-EMBEDDING_SIZE:].T
        / np.maximum(bags.word_counts, 1)[:, None]
    )
    d_word = np.repeat(d_embedded.T, bags.word_counts, axis=1)
    return {
        "embeddings": np.column_stack(
            [np.bincount(bags.words, row, WORD_BUCKETS) for row in d_word]
        ),
        "encoder": fwd.inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": fwd.hidden.T @ d_content,
        "gate": fwd.hidden.T @ d_gate,
        "attention": d_attention @ (fwd.content * fwd.gate),
        "output": d_logit @ fwd.pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def fit(
    bags: Bags,
    labels: np.ndarray,
    batch_size: int = 64,
    learning_rate: float = 0.02,
    l2_penalty: float = 2e-4,
    tolerance: float = 1e-3,
    steps_per_eval: int = 100,
) -> Weights:
    """Train with Adam on random mini-batches of documents, applying L2 regularization to all weights.

    Whenever `steps_per_eval` steps improve the loss by less than `tolerance`, the learning rate is divided by three.
    Training stops at the third such plateau. The result is deterministic for a given input.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(bags.measures.shape[1], rng)
    moments = {
        name: (np.zeros_like(value), np.zeros_like(value))
        for name, value in weights.items()
    }
    labels = labels.astype(np.float32)
    best_loss = np.inf
    step = 0
    num_plateaus = 0
    while len(labels) and num_plateaus < 3:
        for step in range(step + 1, step + steps_per_eval + 1):
            batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
            step_size = (
                learning_rate
                / 3**num_plateaus
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in compute_gradients(
                weights, bags.take(batch), labels[batch]
            ).items():
                first_moment, second_moment = moments[name]
                gradient += l2_penalty * weights[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
                )
        chunks = np.array_split(np.arange(len(labels)), -(-len(labels) // 1024))
        scores = np.concatenate(
            [forward(weights, bags.take(chunk)).scores for chunk in chunks]
        )
        loss = -np.log(np.where(labels, scores, 1 - scores) + 1e-7).mean()
        num_plateaus += 0 if loss < best_loss - tolerance else 1
        best_loss = min(best_loss, loss)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
