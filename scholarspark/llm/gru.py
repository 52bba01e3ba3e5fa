"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have the axes (step, window, feature). Both directions are computed together along a separate axis, and
the weights of the reset gate, the update gate and the candidate state are stacked along another.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(fan_in: int, *shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

    return {
        "input": sample_normal(input_size, 3, 2, input_size, hidden_size),
        "recurrent": sample_normal(4 * hidden_size, 3, 2, hidden_size, hidden_size),
        "gate_bias": np.zeros((3, 2, 1, hidden_size), np.float32),
        "attention": sample_normal(2 * hidden_size, 2 * hidden_size),
        "output": sample_normal(2 * hidden_size, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each window."""
    _, pooled = _apply_attention(
        weights, _compute_hidden_states(weights, _stack_bidirectional(inputs), None)
    )
    return pooled @ weights["output"] + weights["output_bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
    stacked_inputs = _stack_bidirectional(inputs)
    tape = []
    states = _compute_hidden_states(weights, stacked_inputs, tape)
    attention, pooled = _apply_attention(weights, states)
    d_logit = (
        sigmoid(pooled @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)

    d_pooled = d_logit[:, None] * weights["output"]
    d_energy = attention * ((states - pooled) * d_pooled).sum(axis=2)
    d_states = (
        attention[..., None] * d_pooled + d_energy[..., None] * weights["attention"]
    )
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    } | {
        "attention": np.einsum("sw,swh->h", d_energy, states),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }

    d_forward, d_backward = np.split(d_states, 2, axis=2)
    d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)
    d_stacked_inputs = np.zeros_like(stacked_inputs)
    d_state = 0
    for step in reversed(range(len(inputs))):
        prev_state, reset, update, hidden_proj, candidate = tape[step]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj = np.stack([d_reset, d_update, d_candidate])
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
        gradients["input"] += stacked_inputs[step].mT @ d_input_proj
        gradients["recurrent"] += prev_state.mT @ d_hidden_proj
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_stacked_inputs[step] = (d_input_proj @ weights["input"].mT).sum(axis=0)
        d_state = d_state * update + (d_hidden_proj @ weights["recurrent"].mT).sum(
            axis=0
        )
    return gradients, d_stacked_inputs[:, 0] + d_stacked_inputs[::-1, 1]


def make_adam_optimizer(weights: Weights) -> Callable[[Weights, float], None]:
    """Return a function that applies one Adam update to ``weights`` in place (Kingma and Ba, 2015)."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    n_steps = 0

    def step(gradients: Weights, learning_rate: float) -> None:
        nonlocal n_steps
        n_steps += 1
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient * gradient - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**n_steps)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**n_steps) / denominator
            )

    return step


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _compute_hidden_states(
    weights: Weights, stacked_inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Compute each step's forward and backward states, saving activations for backpropagation to ``tape`` if given."""
    n_steps, _, n_windows, _ = stacked_inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, n_windows, 2 * hidden_size), stacked_inputs.dtype)
    state = np.zeros((2, n_windows, hidden_size), stacked_inputs.dtype)
    bias = np.repeat(weights["gate_bias"], n_windows, axis=2)
    for step in range(n_steps):
        input_proj = stacked_inputs[step] @ weights["input"] + bias
        hidden_proj = state @ weights["recurrent"]
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if tape is not None:
            tape.append((state, reset, update, hidden_proj[2], candidate))
        state = candidate + update * (state - candidate)
        states[step, :, :hidden_size], states[-1 - step, :, hidden_size:] = state
    return states


def _apply_attention(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    energy = states @ weights["attention"]
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("sw,swh->wh", attention, states)
