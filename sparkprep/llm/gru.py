"""A gated recurrent network that predicts the next class of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 24
#: Steps that gradients flow back through; the state itself is carried on.
WINDOW = 32
STREAMS = 128
#: Steps that a training run on few texts should still make.
STEPS = 100


def new_model(classes: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Small random weights; row ``classes`` of the input table stands for the start of a text."""
    rng = np.random.default_rng(seed)
    return {"input": rng.normal(0, 0.1, (classes + 1, 3 * HIDDEN)).astype(np.float32),
            "state": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
            "output": np.zeros((HIDDEN, classes), np.float32), "bias": np.zeros(classes, np.float32)}


def _step(given: np.ndarray, held: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gates (keep, reset), proposed state and next state; one column per text.  Overwrites ``given``."""
    gates = given[:2 * HIDDEN]
    gates += held[:2 * HIDDEN]
    np.negative(gates, out=gates)
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    new = held[2 * HIDDEN:] * gates[HIDDEN:]
    new += given[2 * HIDDEN:]
    np.tanh(new, out=new)
    after = h - new
    after *= gates[:HIDDEN]
    after += new
    return gates, new, after


def _window_gradients(model: dict, x: np.ndarray, y: np.ndarray, h: np.ndarray, start: int) -> tuple[dict, np.ndarray]:
    """Gradients of one window (``x`` and ``y``: steps x streams) and the state after it (units x streams)."""
    steps, n = x.shape
    kind = h.dtype
    table, state = np.ascontiguousarray(model["input"].T), np.ascontiguousarray(model["state"].T)
    before, new, after = (np.empty((steps, HIDDEN, n), kind) for _ in range(3))
    gates, fresh = np.empty((steps, 2 * HIDDEN, n), kind), np.empty((steps, HIDDEN, n), kind)
    live = (x != start).astype(kind)
    for t in range(steps):
        before[t] = h * live[t]
        held = state @ before[t]
        fresh[t] = held[2 * HIDDEN:]
        gates[t], new[t], after[t] = _step(np.take(table, x[t], 1), held, before[t])
        h = after[t]
    miss = model["output"].T @ after
    miss += model["bias"][:, None]
    miss -= miss.max(1, keepdims=True)
    np.exp(miss, out=miss)
    miss /= miss.sum(1, keepdims=True) * x.size
    each, every = np.arange(steps)[:, None], np.arange(n)
    miss[each, y, every] -= 1 / x.size
    pull = model["output"] @ miss
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    to_new = (1 - keep) * (1 - new * new)
    to_keep = (before - new) * keep * (1 - keep)
    to_reset = fresh * reset * (1 - reset)
    given, back = np.empty((steps, 3 * HIDDEN, n), kind), np.zeros_like(h)
    held = np.empty_like(given)
    for t in range(steps - 1, -1, -1):
        back += pull[t]
        own = given[t]
        np.multiply(back, to_keep[t], out=own[:HIDDEN])
        np.multiply(back, to_new[t], out=own[2 * HIDDEN:])
        np.multiply(own[2 * HIDDEN:], to_reset[t], out=own[HIDDEN:2 * HIDDEN])
        held[t, :2 * HIDDEN] = own[:2 * HIDDEN]
        np.multiply(own[2 * HIDDEN:], reset[t], out=held[t, 2 * HIDDEN:])
        back *= keep[t]
        back += model["state"] @ held[t]
        back *= live[t]
    which = np.zeros((steps, len(model["input"]), n), kind)
    which[each, x, every] = 1
    return {"input": (which @ given.transpose(0, 2, 1)).sum(0), "state": (before @ held.transpose(0, 2, 1)).sum(0),
            "output": (after @ miss.transpose(0, 2, 1)).sum(0), "bias": miss.sum((0, 2))}, h


def train(model: dict[str, np.ndarray], texts: list[np.ndarray], rate: float = 0.01, last_rate: float = 0.001,
          epochs: int = 1) -> dict[str, np.ndarray]:
    """Go on fitting ``model`` by truncated backpropagation on texts laid end to end in parallel streams.

    Each text starts from an empty state.  The fewer tokens there are, the fewer
    streams share a step, so that few texts still make many steps.  Without texts the model stays as it is.
    """
    if not texts:
        return model
    model = {k: v.copy() for k, v in model.items()}
    classes = len(model["bias"])
    following = np.concatenate(texts)
    given = np.concatenate([np.concatenate((np.array([classes], t.dtype), t[:-1])) for t in texts])
    width = min(STREAMS, max(8, len(following) // (WINDOW * STEPS)), len(following))
    length = len(following) // width
    x, y = (np.ascontiguousarray(a[:width * length].reshape(width, length).T) for a in (given, following))
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step, total = 0, epochs * -(-length // WINDOW)
    for _ in range(epochs):
        h = np.zeros((HIDDEN, width), np.float32)
        for at in range(0, length, WINDOW):
            grads, h = _window_gradients(model, x[at:at + WINDOW], y[at:at + WINDOW], h, classes)
            step += 1
            now = rate + (last_rate - rate) * step / total
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                model[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def log_likelihoods(model: dict[str, np.ndarray], texts: list[np.ndarray], together: int = 512) -> np.ndarray:
    """The natural log probability of each whole class sequence.

    Texts of similar length run side by side; their states are carried from
    window to window until the last class.  Arrays hold one column per text, so
    that each gate is one block of memory.
    """
    classes = len(model["bias"])
    given, held, output = (np.ascontiguousarray(model[k].T) for k in ("input", "state", "output"))
    bias, ones = model["bias"][:, None], np.ones(classes, np.float32)
    total = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for at in range(0, len(order), together):
        own = order[at:at + together]
        sizes = np.array([len(texts[i]) for i in own])
        h, last = np.zeros((HIDDEN, len(own)), np.float32), np.full(len(own), classes)
        for begin in range(0, int(sizes[0]), WINDOW):
            live = int((sizes > begin).sum())
            steps = min(WINDOW, int(sizes[0]) - begin)
            part = np.full((live, steps), -1)
            for j in range(live):
                piece = texts[own[j]][begin:begin + steps]
                part[j, :len(piece)] = piece
            part = np.ascontiguousarray(part.T)
            h, last = np.ascontiguousarray(h[:, :live]), last[:live]
            chance = np.empty((steps, live), np.float32)
            every = np.arange(live)
            for t in range(steps):
                h = _step(np.take(given, last, 1), held @ h, h)[2]
                last = part[t]
                scores = output @ h
                scores += bias
                if scores.max() > 60:
                    scores -= scores.max(0)
                chance[t] = scores[last, every]
                np.exp(scores, out=scores)
                chance[t] -= np.log(ones @ scores)
            total[own[:live]] += np.where(part >= 0, chance, 0).sum(0)
    return total
