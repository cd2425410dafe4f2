"""NumPy implementation of a bidirectional LSTM with a linear output layer, backpropagation and the Adam optimizer.

Arrays have shape (step, feature, sequence), so every operation is vectorized over a batch of sequences.
The two directions run in the same loop, stacked on an extra axis. There are no bias terms: callers supply a
constant input instead. Zero inputs therefore leave a zero state unchanged, so padding needs no mask.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np


def stack_directions(steps: np.ndarray) -> np.ndarray:
    """Stack a sequence and its reverse on a new second axis."""
    return np.stack([steps, steps[::-1]], axis=1)


def sum_directions(steps: np.ndarray) -> np.ndarray:
    """Sum the forward and backward values at each position."""
    return steps[:, 0] + steps[::-1, 1]


@dataclass(frozen=True)
class BiLstm:
    """BiLSTM. `gates` maps input and hidden state to each direction's output, input, forget and candidate gates."""

    gates: np.ndarray
    readout: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        hidden_size: int,
        output_size: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        """Initialize random weights. The first input is assumed to be 1 and gives the forget gates a positive bias."""
        gates = rng.normal(
            0,
            0.7 * (input_size + hidden_size) ** -0.5,
            (2, 4 * hidden_size, input_size + hidden_size),
        )
        gates[:, 2 * hidden_size : 3 * hidden_size, 0] = 0.5
        readout = rng.normal(0, 0.5 * hidden_size**-0.5, (2, output_size, hidden_size))
        return cls(gates.astype(np.float32), readout.astype(np.float32))

    def sweep(
        self, steps: Iterable[np.ndarray], batch_size: int, tape: list | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the hidden state for each (direction, feature, sequence) input. The next step overwrites it."""
        hidden_size = self.readout.shape[2]
        gate_inputs = np.zeros((2, self.gates.shape[2], batch_size), np.float32)
        gates = np.empty((2, 4 * hidden_size, batch_size), np.float32)
        cell, scratch = np.zeros((2, 2, hidden_size, batch_size), np.float32)
        output_gate, input_gate, forget_gate, candidate = np.split(gates, 4, axis=1)
        inputs = gate_inputs[:, :-hidden_size]
        state = gate_inputs[:, -hidden_size:]
        sigmoid_gates = gates[:, :-hidden_size]
        for step in steps:
            inputs[:] = step
            np.tanh(np.matmul(self.gates, gate_inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            if tape is not None:
                tape.append((gate_inputs.copy(), gates.copy(), cell.copy()))
            yield np.multiply(output_gate, np.tanh(cell, out=scratch), out=state)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the output scores for inputs of shape (step, feature, sequence)."""
        states = self.sweep(stack_directions(inputs), inputs.shape[2])
        return sum_directions(np.array([self.readout @ state for state in states]))

    def differentiate(
        self, inputs: np.ndarray, loss_gradient: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate the loss gradient of the outputs and return gradients for `gates`, `readout` and the inputs."""
        tape: list[tuple[np.ndarray, ...]] = []
        states = np.array(
            [
                state.copy()
                for state in self.sweep(stack_directions(inputs), inputs.shape[2], tape)
            ]
        )
        gate_inputs, gates, cells = map(np.array, zip(*tape))
        grad_scores = stack_directions(
            loss_gradient(sum_directions(self.readout @ states)).astype(np.float32)
        )
        grad_states = self.readout.swapaxes(1, 2) @ grad_scores

        output_gate, input_gate, forget_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        gate_pairs = (
            (tanh_cells, output_gate),
            (candidate, input_gate),
            (prev_cells, forget_gate),
        )
        gate_derivatives = [2 * value * gate * (1 - gate) for value, gate in gate_pairs]
        grad_gates = np.stack(
            [*gate_derivatives, input_gate * (1 - candidate**2)], axis=2
        )

        hidden_size = self.readout.shape[2]
        transposed_weights = np.ascontiguousarray(self.gates.swapaxes(1, 2))
        grad_state_next = grad_cell_next = 0
        for step in reversed(range(len(inputs))):
            grad_state = grad_states[step] + grad_state_next
            grad_cell = grad_state * dstate_dcell[step] + grad_cell_next
            grad_gates[step, :, 0] *= grad_state
            grad_gates[step, :, 1:] *= grad_cell[:, None]
            grad_state_next = transposed_weights[:, -hidden_size:] @ grad_gates[
                step
            ].reshape(gates.shape[1:])
            grad_cell_next = grad_cell * forget_gate[step]
        grad_gates = grad_gates.reshape(gates.shape)
        return (
            (grad_gates @ gate_inputs.swapaxes(2, 3)).sum(axis=0),
            (grad_scores @ states.swapaxes(2, 3)).sum(axis=0),
            sum_directions(transposed_weights[:, :-hidden_size] @ grad_gates),
        )


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015), decaying the rate over the second half of the steps."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.98**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.02 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
