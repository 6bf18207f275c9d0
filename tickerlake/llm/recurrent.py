"""A gated recurrent language model in numpy, with an output layer factored into word classes.

The model predicts each word of a text, then its end, from all words before
it.  Words are numbered by falling frequency.  The first ones, the model's own
words, stand in classes of about equal size: the model gives a probability to
the class, then to the word within it.  One more class holds all other words;
the model predicts only the class for them.
"""

from __future__ import annotations

import math

import numpy as np

START = 0.1


class RecurrentModel:
    """Weights of the model, kept in one vector so that copies can be averaged.

    ``word_counts`` are the training counts of the model's own words and
    ``other_count`` that of all others; they set the output layer, so that an
    untrained model predicts each word by its frequency.
    """

    def __init__(self, word_counts: np.ndarray, other_count: float, size: int = 32, values: np.ndarray | None = None):
        self.counts = word_counts, other_count
        self.words = len(word_counts)
        self.per_class = max(1, math.ceil(math.sqrt(self.words)))
        self.classes = math.ceil(self.words / self.per_class)
        self.size = size
        self.shapes = {
            "inputs": (self.words + 1, size),
            "gates_in": (size, 3 * size),
            "gates_bias": (3 * size,),
            "gates_state": (size, 3 * size),
            # The last row is for a constant 1 after each state.
            "to_class": (size + 1, self.classes + 1),
            "to_word": (self.classes, size + 1, self.per_class),
        }
        if values is None:
            values = self._first_values(word_counts, other_count)
        self.values = values
        self.parts = self.views(values)

    def copy(self) -> RecurrentModel:
        return RecurrentModel(*self.counts, self.size, self.values.copy())

    def views(self, values: np.ndarray) -> dict[str, np.ndarray]:
        found, start = {}, 0
        for name, shape in self.shapes.items():
            end = start + math.prod(shape)
            found[name] = values[start:end].reshape(shape)
            start = end
        return found

    def _first_values(self, word_counts: np.ndarray, other_count: float) -> np.ndarray:
        values = np.zeros(sum(map(math.prod, self.shapes.values())), dtype=np.float32)
        parts, source = self.views(values), np.random.default_rng(11)
        for name in ("inputs", "gates_in", "gates_state"):
            parts[name][:] = source.normal(0, 1 / math.sqrt(self.size), parts[name].shape)
        slots = np.zeros(self.classes * self.per_class)
        slots[: self.words] = word_counts + START
        slots = slots.reshape(self.classes, self.per_class)
        parts["to_word"][:, -1] = np.log(np.maximum(slots, 1e-12))
        parts["to_class"][-1, :-1] = np.log(slots.sum(axis=1))
        parts["to_class"][-1, -1] = math.log(other_count + START)
        return values

    def step(self, drive: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state, and the state's own part of the fresh one, with a column for each text.

        ``drive`` is the input's part of the gates.  It is overwritten with the
        gates: how much to keep, how much to reset, and the fresh state.
        """
        size = self.size
        own = self.parts["gates_state"].T @ state
        gates, fresh = drive[: 2 * size], drive[2 * size :]
        gates += own[: 2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        fresh += gates[size:] * own[2 * size :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= gates[:size]
        after += fresh
        return after, own[2 * size :]

    def outputs(self, states: np.ndarray, targets: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Natural log-probability of each target word from the state before it.

        Both come in blocks of equal length, each state with a 1 after it.  With ``slopes``, adds the slopes
        of the summed log-probabilities to them and also returns those of the
        states.
        """
        parts, size = self.parts, self.size + 1
        classes = np.minimum(targets // self.per_class, self.classes)
        classes[targets >= self.words] = self.classes
        logits = parts["to_class"].T @ states.transpose(0, 2, 1)
        found, back = _log_softmax(logits, classes, slopes is not None)
        if slopes is not None:
            slopes["to_class"] += (back @ states).sum(axis=0).T
            state_slopes = back.transpose(0, 2, 1) @ parts["to_class"].T
        # Words of one class lie side by side, so each class takes one product and all share the rest.
        classes = classes.ravel()
        order = np.argsort(classes.astype(np.min_scalar_type(self.classes)), kind="stable")
        borders = np.searchsorted(classes[order], np.arange(self.classes + 1))
        order = order[: borders[-1]]
        spans = [(number, slice(borders[number], borders[number + 1])) for number in np.flatnonzero(np.diff(borders))]
        own = states.reshape(-1, size).take(order, axis=0)
        logits = np.empty((self.per_class, len(order)), dtype=states.dtype)
        for number, at in spans:
            np.matmul(parts["to_word"][number].T, own[at].T, out=logits[:, at])
        within, back = _log_softmax(logits[None], (targets.ravel()[order] % self.per_class)[None], slopes is not None)
        found.reshape(-1)[order] += within[0]
        if slopes is None:
            return found
        own_slopes, back = np.empty_like(own), back[0]
        for number, at in spans:
            own_back = back[:, at]
            slopes["to_word"][number] += (own_back @ own[at]).T
            np.matmul(own_back.T, parts["to_word"][number].T, out=own_slopes[at])
        state_slopes.reshape(-1, size)[order] += own_slopes
        return found, state_slopes

    def learn(self, words: np.ndarray, most_lanes: int = 256, steps: int = 16, updates: int = 64, rate: float = 0.2) -> None:
        """One pass over the texts in ``words``, each followed by the end (word 0).

        The stream is cut into lanes read side by side, fewer for short streams
        so that the weights still change ``updates`` times.  Slopes go back
        ``steps`` words at most; the state is carried on from one such window
        to the next and starts anew with each text.
        """
        lanes = max(1, min(most_lanes, len(words) // (steps * updates)))
        length = len(words) // lanes
        targets = np.minimum(words[: lanes * length], self.words).reshape(lanes, length).T
        before = np.concatenate([np.zeros((1, lanes), dtype=targets.dtype), targets[:-1]])
        state = np.zeros((lanes, self.size), dtype=np.float32)
        squares = np.full_like(self.values, 1e-2)
        for start in range(0, length, steps):
            slopes = np.zeros_like(self.values)
            state = self._window(before[start : start + steps], targets[start : start + steps], state, self.views(slopes))
            slopes /= lanes
            squares += slopes**2
            slopes *= rate
            slopes /= np.sqrt(squares)
            self.values += slopes

    def _window(self, before: np.ndarray, targets: np.ndarray, state: np.ndarray, slopes: dict) -> np.ndarray:
        parts, size = self.parts, self.size
        inputs = parts["inputs"].take(before, axis=0)
        # From here to the gates' slopes each text is a column, so that every gate is one block of memory.
        drives = parts["gates_in"].T @ inputs.transpose(0, 2, 1)
        drives += parts["gates_bias"][:, None]
        goes_on = (before != 0).astype(np.float32)
        first, state = state, state.T
        states, kept = np.ones((*before.shape, size + 1), dtype=inputs.dtype), []
        for drive, on, found in zip(drives, goes_on, states):
            old = state * on
            state, own = self.step(drive, old)
            found[:, :size] = state.T
            kept.append((old, own))
        _, back = self.outputs(states, targets, slopes)
        gate_slopes, fresh_slopes, later = np.empty_like(drives), np.empty_like(drives[:, :size]), np.zeros_like(state)
        for at in range(len(targets) - 1, -1, -1):
            old, own = kept[at]
            keep, reset, fresh = drives[at].reshape(3, size, -1)
            to_keep, to_reset, to_fresh = gate_slopes[at].reshape(3, size, -1)
            total = back[at, :, :size].T + later
            kept_slope = total * keep
            fresh_slope = np.multiply(total - kept_slope, 1 - fresh * fresh, out=fresh_slopes[at])
            np.multiply(fresh_slope, reset, out=to_fresh)
            np.multiply(to_fresh * own, 1 - reset, out=to_reset)
            np.multiply(kept_slope * (old - fresh), 1 - keep, out=to_keep)
            later = parts["gates_state"] @ gate_slopes[at]
            later += kept_slope
            later *= goes_on[at]
        olds = np.concatenate([first[None], states[:-1, :, :size]]) * goes_on[:, :, None]
        slopes["gates_state"] += (gate_slopes @ olds).sum(axis=0).T
        gate_slopes[:, 2 * size :] = fresh_slopes
        slopes["gates_in"] += (gate_slopes @ inputs).sum(axis=0).T
        slopes["gates_bias"] += gate_slopes.sum(axis=(0, 2))
        input_slopes = (gate_slopes.transpose(0, 2, 1) @ parts["gates_in"].T).reshape(-1, size)
        words = before.ravel()
        order = np.argsort(words.astype(np.min_scalar_type(self.words)), kind="stable")
        words = words[order]
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        slopes["inputs"][words[starts]] += np.add.reduceat(input_slopes.take(order, axis=0), starts, axis=0)
        return state.T

    def score(self, texts: list[np.ndarray], lanes: int = 256, steps: int = 32, most_states: int = 1 << 13) -> np.ndarray:
        """Natural log-probability of each whole text, given as word numbers with the end.

        Texts of similar length are read side by side, ``steps`` words at a
        time; each state is carried on to its text's end.  The output layer
        takes the states of several such windows together, ``most_states`` or
        a window more.
        """
        drive_table = self.parts["inputs"] @ self.parts["gates_in"] + self.parts["gates_bias"]
        found = np.zeros(len(texts))
        waiting, held = [], 0

        def add_up() -> None:
            states, targets, owners = map(np.concatenate, zip(*waiting))
            found[:] += np.bincount(owners, self.outputs(states[None], targets[None])[0], len(texts))

        order = sorted(range(len(texts)), key=lambda number: -len(texts[number]))
        for first in range(0, len(order), lanes):
            chosen = np.array(order[first : first + lanes])
            lengths = np.array([len(texts[number]) for number in chosen])
            words = np.minimum(np.concatenate([texts[number] for number in chosen]), self.words)
            ends = np.cumsum(lengths)
            state = np.zeros((self.size, len(chosen)), dtype=drive_table.dtype)
            last = np.zeros(len(chosen), dtype=words.dtype)
            for start in range(0, lengths[0], steps):
                active = int(np.searchsorted(-lengths, -start))
                width = min(steps, lengths[0] - start)
                places = (ends - lengths)[:active] + np.arange(start, start + width)[:, None]
                targets = words[np.minimum(places, ends[:active] - 1)]
                before = np.concatenate([last[None, :active], targets[:-1]])
                state, last = state[:, :active], targets[-1]
                states = np.ones((width, active, self.size + 1), dtype=drive_table.dtype)
                for own, kept in zip(before, states):
                    state, _ = self.step(np.ascontiguousarray(drive_table.take(own, axis=0).T), state)
                    kept[:, :-1] = state.T
                inside = np.arange(start, start + width)[:, None] < lengths[:active]
                flat = inside.ravel()
                owners = np.broadcast_to(chosen[:active], inside.shape)[inside]
                waiting.append((states.reshape(-1, self.size + 1)[flat], targets.ravel()[flat], owners))
                held += len(owners)
                if held >= most_states:
                    add_up()
                    waiting, held = [], 0
        if waiting:
            add_up()
        return found


def _log_softmax(logits: np.ndarray, chosen: np.ndarray, sloped: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the chosen row of each column of each block and, if ``sloped``, its slopes by the logits."""
    logits -= logits.max(axis=1, keepdims=True)
    picked = np.arange(len(chosen))[:, None], chosen, np.arange(chosen.shape[1])
    own = logits[picked]
    shares = np.exp(logits, out=logits)
    total = shares.sum(axis=1)
    found = (own - np.log(total)).astype(np.float64)
    if not sloped:
        return found, None
    shares *= (-1 / total)[:, None]
    shares[picked] += 1
    return found, shares
