"""NumPy implementation of the forecasting network, run by each task on its own windows.

The layers are LSTM(32), dropout, LSTM(16), dropout, dense(8, ReLU) and dense(1, sigmoid). All
weights are stored in one flat vector so that Spark can average them. Activations have shape
(step, unit, window).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

INPUTS = 3
FIRST_UNITS, SECOND_UNITS, DENSE_UNITS = 32, 16, 8
DROPOUT = 0.2

# Adam hyperparameters (Kingma and Ba, 2015).
LEARNING_RATE = 1e-3
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-7

WINDOWS_PER_BLOCK = 256

# A layer's columns are its input weights, its recurrent weights (if any) and its bias.
# An LSTM's rows are its input, forget and output gates and its candidate cell state.
_LAYER_SHAPES = (
    (4 * FIRST_UNITS, INPUTS + FIRST_UNITS + 1),
    (4 * SECOND_UNITS, FIRST_UNITS + SECOND_UNITS + 1),
    (DENSE_UNITS, SECOND_UNITS + 1),
    (1, DENSE_UNITS + 1),
)
_LAYER_END_OFFSETS = np.cumsum([rows * columns for rows, columns in _LAYER_SHAPES])
WEIGHT_COUNT = int(_LAYER_END_OFFSETS[-1])

# A layer's backward pass: maps the output gradient to the weight and input gradients.
Backward = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class TrainingState(NamedTuple):
    """The model weights, Adam's first and second moment estimates, and the step count."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: int


def initial_state(rng: np.random.Generator) -> TrainingState:
    """Initialize Glorot-uniform input weights, orthogonal recurrent weights and unit forget bias."""
    weights = np.zeros(WEIGHT_COUNT, np.float32)
    for layer, recurrent_units in zip(
        _unpack_layers(weights), (FIRST_UNITS, SECOND_UNITS, 0, 0)
    ):
        fan_out = len(layer)
        fan_in = layer.shape[1] - recurrent_units - 1
        layer[:, :fan_in] = rng.uniform(-1, 1, (fan_out, fan_in)) * np.sqrt(
            6 / (fan_out + fan_in)
        )
        if recurrent_units:
            layer[:, fan_in:-1] = np.linalg.qr(
                rng.normal(size=(fan_out, recurrent_units))
            ).Q
            layer[recurrent_units : 2 * recurrent_units, -1] = 1
    return TrainingState(weights, np.zeros_like(weights), np.zeros_like(weights), 0)


def predict(weights: np.ndarray, histories: np.ndarray) -> np.ndarray:
    """Return one forecast per history. ``histories`` has shape (window, step, input)."""
    lstm1, lstm2, dense, head = _unpack_layers(weights)
    forecasts = []
    for block in np.split(
        histories, range(WINDOWS_PER_BLOCK, len(histories), WINDOWS_PER_BLOCK)
    ):
        lstm1_out, _ = _lstm(lstm1, block.transpose(1, 2, 0))
        lstm2_out, _ = _lstm(lstm2, lstm1_out)
        dense_out, _ = _dense(dense, lstm2_out[-1])
        logits, _ = _dense(head, np.maximum(dense_out, 0))
        forecasts.append(_sigmoid(logits[0]))
    return np.concatenate(forecasts)


def gradient(
    weights: np.ndarray,
    histories: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Compute a batch's mean squared error and its gradient, with dropout applied."""
    lstm1, lstm2, dense, head = _unpack_layers(weights)
    lstm1_out, lstm1_backward = _lstm(lstm1, histories.transpose(1, 2, 0))
    lstm1_mask = _dropout_mask(lstm1_out, rng)
    lstm2_out, lstm2_backward = _lstm(lstm2, lstm1_out * lstm1_mask)
    lstm2_mask = _dropout_mask(lstm2_out[-1], rng)
    dense_out, dense_backward = _dense(dense, lstm2_out[-1] * lstm2_mask)
    logits, head_backward = _dense(head, np.maximum(dense_out, 0))
    forecast = _sigmoid(logits)
    error = forecast - targets

    grad_head, grad = head_backward(
        2 * error * forecast * (1 - forecast) / len(targets)
    )
    grad_dense, grad = dense_backward(grad * (dense_out > 0))
    grad_lstm2_out = np.zeros_like(lstm2_out)
    grad_lstm2_out[-1] = grad * lstm2_mask
    grad_lstm2, grad = lstm2_backward(grad_lstm2_out)
    grad_lstm1, _ = lstm1_backward(grad * lstm1_mask)
    layer_grads = (grad_lstm1, grad_lstm2, grad_dense, grad_head)
    return float(np.mean(error**2)), np.concatenate(
        [layer_grad.ravel() for layer_grad in layer_grads]
    )


def train_epoch(
    state: TrainingState,
    histories: np.ndarray,
    targets: np.ndarray,
    batch_size: int,
    rng: np.random.Generator,
) -> tuple[TrainingState, float]:
    """Run one epoch of Adam over shuffled mini-batches and return the new state and mean loss."""
    weights, first_moment, second_moment, steps = state
    total_loss = 0.0
    for batch_idx in np.split(
        rng.permutation(len(targets)), range(batch_size, len(targets), batch_size)
    ):
        loss, grad = gradient(weights, histories[batch_idx], targets[batch_idx], rng)
        total_loss += loss * len(batch_idx)
        steps += 1
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * grad
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * grad**2
        step_size = (
            LEARNING_RATE * (1 - SQUARE_DECAY**steps) ** 0.5 / (1 - MEAN_DECAY**steps)
        )
        weights = weights - step_size * first_moment / (
            np.sqrt(second_moment) + EPSILON
        )
    return TrainingState(weights, first_moment, second_moment, steps), total_loss / len(
        targets
    )


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    return [
        part.reshape(shape)
        for part, shape in zip(
            np.split(weights, _LAYER_END_OFFSETS[:-1]), _LAYER_SHAPES
        )
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _dropout_mask(inputs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return (rng.random(inputs.shape, np.float32) >= DROPOUT).astype(inputs.dtype) / (
        1 - DROPOUT
    )


def _dense(layer: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    def backward(grad_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.column_stack([grad_out @ inputs.T, grad_out.sum(axis=1)]),
            layer[:, :-1].T @ grad_out,
        )

    return layer[:, :-1] @ inputs + layer[:, -1:], backward


def _lstm(layer: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    (steps, input_size, batch_size), units = inputs.shape, len(layer) // 4
    concat_inputs = np.zeros((steps + 1, layer.shape[1], batch_size), layer.dtype)
    concat_inputs[:steps, :input_size], concat_inputs[:, -1] = inputs, 1
    gates = np.empty((steps, 4, units, batch_size), layer.dtype)
    cell_states = np.zeros((steps + 1, units, batch_size), layer.dtype)
    for step in range(steps):
        preact = (layer @ concat_inputs[step]).reshape(4, units, batch_size)
        gates[step, :3], gates[step, 3] = _sigmoid(preact[:3]), np.tanh(preact[3])
        input_gate, forget_gate, output_gate, candidate = gates[step]
        cell_states[step + 1] = forget_gate * cell_states[step] + input_gate * candidate
        concat_inputs[step + 1, input_size:-1] = output_gate * np.tanh(
            cell_states[step + 1]
        )

    def backward(grad_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_layer = np.zeros_like(layer)
        grad_concat = np.zeros_like(concat_inputs)
        grad_cell = 0
        for step in reversed(range(steps)):
            input_gate, forget_gate, output_gate, candidate = gates[step]
            tanh_cell = np.tanh(cell_states[step + 1])
            grad_hidden = grad_out[step] + grad_concat[step + 1, input_size:-1]
            grad_cell = grad_cell + grad_hidden * output_gate * (1 - tanh_cell**2)
            grad_preact = gates[step] * (1 - gates[step])
            grad_preact[0] *= grad_cell * candidate
            grad_preact[1] *= grad_cell * cell_states[step]
            grad_preact[2] *= grad_hidden * tanh_cell
            grad_preact[3] = grad_cell * input_gate * (1 - candidate**2)
            grad_preact = grad_preact.reshape(4 * units, batch_size)
            grad_layer += grad_preact @ concat_inputs[step].T
            grad_concat[step] = layer.T @ grad_preact
            grad_cell = grad_cell * forget_gate
        return grad_layer, grad_concat[:steps, :input_size]

    return concat_inputs[1:, input_size:-1], backward
