"""The network that each task trains or applies: a gated recurrent unit with a class-factored softmax.

A symbol's probability is that of its class times its own within the class. Frequent symbols are in small classes
(Mikolov et al., "Extensions of Recurrent Neural Network Language Model", 2011), so the average step costs at most about
twice the square root of the number of symbols.

Many stretches of text advance side by side in lanes, a window of steps at a time. The state is carried from window to
window and cleared only after an ``END``; gradients stop at the window's edge.

Arrays of steps are laid out as (step, feature, lane).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from taktline.llm.arrays import lengths_to_offsets

END = 0

Weights = dict[str, np.ndarray]

_TRAINING_LANES = 256
_MIN_UPDATES = 64
_MOMENT_DECAYS = 0.9, 0.99
_DAMPING = 0.1

# In scoring, the recurrent layer is fastest in small windows, and the softmax with many states for each class.
_SCORING_LANES = 256
_SCORING_TOKENS = 2048
_WINDOWS_PER_SOFTMAX = 16

# Work on large arrays is done in tiles of this many values, a few of which fit the processor's cache.
_TILE_VALUES = 2**15

# States lie between -1 and 1, and output weights are held so that they add at most this much to a logit. Its
# exponential is then safe in single precision without first subtracting the largest.
_LOGIT_REACH = 64


@dataclass(frozen=True)
class Classes:
    """The ``ranks`` of the symbols by falling mass, and the ``bounds`` between which a class has its ranks."""

    ranks: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_frequency(cls, masses: np.ndarray) -> "Classes":
        """Classes in which the roots of the probabilities add up to one, which makes the average step cheapest."""
        order = np.argsort(-masses, kind="stable")
        roots = np.sqrt(masses[order] / masses.sum())
        _, begins = np.unique(np.floor(np.cumsum(roots) - roots / 2), return_index=True)
        return cls(np.argsort(order).astype(np.uint16), np.append(begins, len(masses)))


def init_weights(
    masses: np.ndarray, classes: Classes, hidden: int, seed: int
) -> Weights:
    """Random recurrent weights, under an output layer that starts by predicting symbols in proportion to their mass."""
    ranked = masses[np.argsort(classes.ranks)]
    class_masses = np.add.reduceat(ranked, classes.bounds[:-1])
    uniform = np.random.default_rng(seed).uniform
    # The last column of each layer is its bias.
    weights = {
        "embedding": uniform(-0.3, 0.3, (len(masses), hidden)),
        "input": uniform(-1, 1, (3 * hidden, hidden + 1)) / math.sqrt(hidden),
        "recurrent": uniform(-1, 1, (3 * hidden, hidden)) / math.sqrt(hidden),
        "classes": np.zeros((len(class_masses), hidden + 1)),
        "members": np.zeros((len(masses), hidden + 1)),
    }
    weights["classes"][:, -1] = np.log(class_masses / masses.sum())
    weights["members"][:, -1] = np.log(
        ranked / class_masses.repeat(np.diff(classes.bounds))
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


class RecurrentWindow:
    """One window of the recurrent layer, with what its gradient needs.

    A step is ``given`` the state before it, the embedded input and a one. A single product with the ``joint`` weights
    turns those into its four ``gates``: reset, update, the state's echo, and the proposed state without that echo.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        size, (steps, lanes) = len(state), inputs.shape
        self.embedding = weights["embedding"]
        self.inputs = inputs
        self.carries = (inputs != END).astype(state.dtype)
        self.joint = np.zeros((4 * size, 2 * size + 1), state.dtype)
        self.joint[: 3 * size, :size] = weights["recurrent"]
        self.joint[_input_gate_rows(size), size:] = weights["input"]
        self.given = np.empty((steps, 2 * size + 1, lanes), state.dtype)
        self.given[:, size:-1], self.given[:, -1] = (
            self.embedding.take(inputs, axis=0).transpose(0, 2, 1),
            1,
        )
        self.gates = np.empty((steps, 4 * size, lanes), state.dtype)
        states = np.empty((steps, size, lanes), state.dtype)

        # The logistic function of x is (1 + tanh(x / 2)) / 2, and the weights of the two gates do the first halving.
        half = np.array(0.5, state.dtype)
        halved = self.joint.copy()
        halved[: 2 * size] *= half

        # A very long text leaves few lanes, so that a step costs little but its calls. It works in place, on views.
        parts = (
            self.given[:, :size],
            self.gates[:, : 2 * size],
            *np.split(self.gates, 4, axis=1),
        )
        for (
            carry,
            given,
            gates,
            after,
            before,
            both,
            reset,
            update,
            echo,
            proposed,
        ) in zip(self.carries, self.given, self.gates, states, *parts):
            np.multiply(state, carry, out=before)
            np.dot(halved, given, out=gates)
            np.tanh(both, out=both)
            both *= half
            both += half
            echo *= reset
            proposed += echo
            state = np.subtract(before, np.tanh(proposed, out=proposed), out=after)
            state *= update
            state += proposed
        self.last = state
        self.outputs = states.transpose(0, 2, 1).reshape(-1, size)

    def gradients(self, d_outputs: np.ndarray) -> Weights:
        """Propagate the gradient of the ``outputs`` back through the steps of the window."""
        (steps, lanes), size = self.inputs.shape, len(self.last)
        d_states = np.ascontiguousarray(
            d_outputs.reshape(steps, lanes, size).transpose(0, 2, 1)
        )
        d_gates = np.empty_like(self.gates[0])
        d_joint = np.zeros_like(self.joint)
        d_embedded = np.empty_like(d_states)
        d_reset, d_update, d_echo, d_proposed = np.split(d_gates, 4)
        backward = self.joint[:, :-1].T.copy()
        one = np.array(1, d_gates.dtype)
        carried = 0
        for step in reversed(range(steps)):
            (reset, update, echo, proposed), given = (
                self.gates[step].reshape(4, size, lanes),
                self.given[step],
            )
            d_state = d_states[step] + carried
            d_kept = d_state * update
            d_state -= d_kept
            np.subtract(one, np.square(proposed, out=d_proposed), out=d_proposed)
            d_proposed *= d_state
            np.subtract(given[:size], proposed, out=d_update)
            d_update *= update
            d_update *= d_state
            np.subtract(
                d_proposed, np.multiply(d_proposed, reset, out=d_echo), out=d_reset
            )
            d_reset *= echo
            d_joint += np.dot(d_gates, given.T)
            d_before, d_embedded[step] = np.dot(backward, d_gates).reshape(
                2, size, lanes
            )
            carried = (d_kept + d_before) * self.carries[step]
        cells = (
            self.inputs[:, None, :].astype(np.intp) * size + np.arange(size)[:, None]
        )
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding.reshape(-1), cells.ravel(), d_embedded.ravel())
        return {
            "embedding": d_embedding,
            "input": d_joint[_input_gate_rows(size), size:],
            "recurrent": d_joint[: 3 * size, :size],
        }


def _input_gate_rows(size: int) -> np.ndarray:
    """The gates that the input reaches: all but the echo."""
    return np.r_[: 2 * size, 3 * size : 4 * size]


class _Softmax:
    """For each state, a softmax over those rows of a layer that lie between the same ``bounds`` as its target.

    The targets rise, so the states that need the same rows are neighbours and take one product together. Logits exist
    only a tile at a time, and all that is needed of a tile is taken while it is in the processor's cache.
    """

    def __init__(
        self,
        layer: np.ndarray,
        bounds: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ):
        self.layer = layer
        self.bounds = bounds
        self.states = states
        self.cuts = np.searchsorted(targets, bounds)
        # Where each state's logits would start if all lay in a row, and where its target's would be.
        self.starts = lengths_to_offsets(np.diff(bounds).repeat(np.diff(self.cuts)))
        self.chosen = (
            self.starts[:-1] + targets - bounds[:-1].repeat(np.diff(self.cuts))
        )
        self.ones = np.ones(len(layer), states.dtype)

    def _tiles(self) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Some states, their rows of the layer, their logits, and the places of the targets among those."""
        for (begin, end), (first, last) in zip(
            pairwise(self.cuts.tolist()), pairwise(self.bounds.tolist())
        ):
            columns = self.layer[first:last].T.copy()
            height = 1 + _TILE_VALUES // (last - first)
            for top in range(begin, end, height):
                rows = slice(top, min(top + height, end))
                yield rows, slice(first, last), self.states[rows].dot(
                    columns
                ), self.chosen[rows] - self.starts[top]

    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each state's target."""
        own, totals = np.empty((2, len(self.states)), self.states.dtype)
        for rows, units, tile, chosen in self._tiles():
            own[rows] = tile.take(chosen)
            np.exp(tile, out=tile).dot(self.ones[units], out=totals[rows])
        return own - np.log(totals)

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """The gradients by the layer and by the states. The totals divide the states, which are the smaller array."""
        totals = np.empty(len(self.states), self.states.dtype)
        unbiased = self.layer[:, :-1].copy()
        d_layer = np.zeros_like(self.layer)
        d_states = np.empty_like(self.states[:, :-1])
        for rows, units, tile, chosen in self._tiles():
            total = np.exp(tile, out=tile).dot(self.ones[units], out=totals[rows])
            tile.ravel()[chosen] -= total
            d_layer[units] += tile.T.dot(self.states[rows] / total[:, None])
            tile.dot(unbiased[units], out=d_states[rows])
        d_states /= totals[:, None]
        return d_layer, d_states


class FactoredSoftmax:
    """The class-factored softmax at a number of states, each with the symbol that came next."""

    def __init__(
        self,
        weights: Weights,
        classes: Classes,
        states: np.ndarray,
        targets: np.ndarray,
    ):
        ranks = classes.ranks.take(targets)
        order = np.argsort(ranks, kind="stable")
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        biased = np.ones((len(order), states.shape[1] + 1), states.dtype)
        biased[:, :-1] = states.take(order, axis=0)
        ranks = ranks.take(order).astype(np.intp)
        n_classes = len(weights["classes"])
        numbers = np.arange(n_classes).repeat(
            np.diff(np.searchsorted(ranks, classes.bounds))
        )
        self.of_class = _Softmax(
            weights["classes"], np.array([0, n_classes]), biased, numbers
        )
        self.in_class = _Softmax(weights["members"], classes.bounds, biased, ranks)

    @property
    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each symbol."""
        return (
            self.of_class.log_probabilities() + self.in_class.log_probabilities()
        ).take(self.places)

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """The gradient of the negative log-likelihood by the output weights, and by the states."""
        (d_classes, by_class), (d_members, by_member) = (
            self.of_class.gradients(),
            self.in_class.gradients(),
        )
        return {"classes": d_classes, "members": d_members}, (
            by_class + by_member
        ).take(self.places, axis=0)


class Adam:
    """Updates of some weights in place, by Adam (Kingma and Ba, 2015), a tile at a time.

    The moments are kept as decaying sums. The factors that would make them means go into the step size instead.
    """

    def __init__(self, weights: Weights, rate: float):
        self.weights = weights
        self.rate = rate
        self.updates = 0
        self.sums = {
            name: np.zeros((2, values.size), values.dtype)
            for name, values in weights.items()
        }

    def descend(self, gradients: Weights) -> None:
        """Take one step. The gradients serve as working space and are lost."""
        self.updates += 1
        first_decay, second_decay = _MOMENT_DECAYS
        unbiased = math.sqrt(1 - second_decay**self.updates) / (
            1 - first_decay**self.updates
        )
        step_size = (
            self.rate * unbiased * (1 - first_decay) / math.sqrt(1 - second_decay)
        )
        damping = _DAMPING / math.sqrt(1 - second_decay)
        for name, whole in gradients.items():
            arrays = self.weights[name].reshape(-1), whole.reshape(-1), *self.sums[name]
            for begin in range(0, whole.size, _TILE_VALUES):
                values, gradient, first, second = (
                    array[begin : begin + _TILE_VALUES] for array in arrays
                )
                first *= first_decay
                first += gradient
                second *= second_decay
                second += np.square(gradient, out=gradient)
                step = np.sqrt(second, out=gradient)
                step += damping
                np.divide(first, step, out=step)
                step *= step_size
                values -= step


def train(
    weights: Weights, classes: Classes, symbols: np.ndarray, window: int, rate: float
) -> Weights:
    """The weights after one pass of Adam over consecutive documents, with an update for each window."""
    weights = {name: values.copy() for name, values in weights.items()}
    adam = Adam(weights, rate)
    lanes = int(np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _TRAINING_LANES))
    # The last lane is filled up with the start of the text.
    shape = lanes, -(-len(symbols) // lanes)
    targets = np.resize(symbols, shape).T.copy()
    inputs = np.resize(np.roll(symbols, 1), shape).T.copy()
    state = np.zeros((weights["recurrent"].shape[1], lanes), np.float32)
    for begin in range(0, len(targets), window):
        steps = RecurrentWindow(weights, inputs[begin : begin + window], state)
        predictions = FactoredSoftmax(
            weights, classes, steps.outputs, targets[begin : begin + window].ravel()
        )
        gradients, d_outputs = predictions.gradients()
        adam.descend(gradients | steps.gradients(d_outputs))
        for layer in (weights["classes"], weights["members"]):
            biases = layer[:, -1].copy()
            layer.clip(-_LOGIT_REACH / len(state), _LOGIT_REACH / len(state), out=layer)
            layer[:, -1] = biases
        state = steps.last
    return weights


def log_likelihoods(
    weights: Weights, classes: Classes, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log probability of each whole document, given as its symbols up to and including ``END``."""
    lengths = np.diff(offsets)
    lanes = int(np.clip(len(symbols) // lengths.max(), 1, _SCORING_LANES))
    lane_of, begins = _assign_lanes(lengths, lanes)
    depth = int((begins + lengths).max())
    grid = np.full((lanes, depth + 1), END, symbols.dtype)
    for lane, begin, document in zip(lane_of, begins, np.split(symbols, offsets[1:-1])):
        grid[lane, begin + 1 : begin + 1 + len(document)] = document
    grid = grid.T.copy()

    state = np.zeros_like(
        weights["recurrent"], shape=(weights["recurrent"].shape[1], lanes)
    )
    scores = np.empty((depth, lanes), np.float32)
    window = _SCORING_TOKENS // lanes
    for begin in range(0, depth, window * _WINDOWS_PER_SOFTMAX):
        end = min(begin + window * _WINDOWS_PER_SOFTMAX, depth)
        outputs = []
        for first in range(begin, end, window):
            steps = RecurrentWindow(
                weights, grid[first : min(first + window, end)], state
            )
            outputs.append(steps.outputs)
            state = steps.last
        predictions = FactoredSoftmax(
            weights, classes, np.concatenate(outputs), grid[begin + 1 : end + 1].ravel()
        )
        scores[begin:end] = predictions.log_probabilities.reshape(-1, lanes)
    return np.array(
        [
            scores[b : b + n, lane].sum(dtype=np.float64)
            for lane, b, n in zip(lane_of, begins, lengths)
        ]
    )


def _assign_lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's lane and first step, when the longest go first and each to the emptiest lane."""
    lane_of, begins = np.empty((2, len(lengths)), np.int64)
    filled = [(0, lane) for lane in range(lanes)]
    for document in np.argsort(-lengths, kind="stable"):
        begins[document], lane_of[document] = used, lane = filled[0]
        heapq.heapreplace(filled, (used + int(lengths[document]), lane))
    return lane_of, begins


def flatten(weights: Weights) -> np.ndarray:
    """All weights in one array."""
    return np.concatenate(list(weights.values()), axis=None)


def unflatten(flat: np.ndarray, like: Weights) -> Weights:
    """Undo :func:`flatten`."""
    parts = np.split(
        flat, lengths_to_offsets([values.size for values in like.values()])[1:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(like.items(), parts)
    }
