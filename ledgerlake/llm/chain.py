"""A linear-chain conditional random field with two labels, 0 and 1.

Sequences lie one after the other in flat arrays. Forward and backward messages are
exact: the tokens are cut into lanes, each lane's transfer matrix links it to the
next, and then all lanes run side by side."""

from __future__ import annotations

import numpy as np

LANE_TOKENS = 256


def marginals(potential: np.ndarray, first: np.ndarray, links: np.ndarray):
    """For every token the probability of label 1, and of each pair of labels with the
    token before it (zero for the first token of a sequence).

    ``potential`` is the log weight of label 1 over label 0 by token, ``first`` tells
    where sequences start, ``links`` (2 x 2) holds the log weights of label pairs."""
    n = len(potential)
    lanes = max(1, -(-n // LANE_TOKENS))
    each = -(-n // lanes) if n else 1
    size = lanes * each
    one = np.ones(size)
    one[:n] = np.exp(np.clip(potential, -50, 50))
    start = np.ones(size, bool)
    start[:n] = first
    pairs = np.exp(links)
    # step[i, j] carries label i of the token before to label j
    step = np.where(start, 1.0, pairs[:, :, None]) * np.stack([np.ones(size), one])[None]
    step = np.ascontiguousarray(step.reshape(2, 2, lanes, each).transpose(3, 0, 1, 2))
    whole = np.repeat(np.eye(2)[:, :, None], lanes, 2)
    for t in step:
        whole = whole[:, :1] * t[None, 0] + whole[:, 1:] * t[None, 1]
        whole /= whole.sum((0, 1))
    ahead, behind = np.full((2, lanes), 0.5), np.full((2, lanes), 0.5)
    for k in range(1, lanes):
        x = ahead[:, k - 1] @ whole[:, :, k - 1]
        ahead[:, k] = x / x.sum()
        x = whole[:, :, lanes - k] @ behind[:, lanes - k]
        behind[:, lanes - k - 1] = x / x.sum()
    before, forward, backward = np.empty((each, 2, lanes)), np.empty((each, 2, lanes)), np.empty((each, 2, lanes))
    for k, t in enumerate(step):
        before[k] = ahead
        ahead = ahead[0] * t[0] + ahead[1] * t[1]
        ahead /= ahead.sum(0)
        forward[k] = ahead
    for k in range(each - 1, -1, -1):
        backward[k] = behind
        behind = step[k, :, 0] * behind[0] + step[k, :, 1] * behind[1]
        behind /= behind.sum(0)
    flat = lambda x: np.moveaxis(x, 0, -1).reshape(*x.shape[1:-1], size)[..., :n]
    both = flat(forward * backward)
    joint = flat(before[:, :, None] * step * backward[:, None])
    return both[1] / both.sum(0), np.where(first, 0, joint / joint.sum((0, 1)))


def fit(features: np.ndarray, count: int, first: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-6):
    """Weights that make the ``labels`` of the tokens likely: one per feature with a
    bias last, and the label pairs. ``features`` has one row per token; ``count``
    stands for none."""
    weights = np.zeros(count + 5)  # features, bias, four label pairs
    weights[count] = -4.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    present = features < count
    observed = np.bincount(features[present], np.repeat(labels, features.shape[1]).reshape(features.shape)[present], count)
    pair = np.where(first[1:], -1, 2 * labels[:-1] + labels[1:])
    pairs = np.bincount(pair[pair >= 0], minlength=4)
    for k in range(1, rounds + 1):
        p, joint = marginals(potentials(features, weights[:count + 1]), first, weights[count + 1:].reshape(2, 2))
        expected = np.bincount(features[present], np.broadcast_to(p[:, None], features.shape)[present], count)
        slope = np.concatenate([observed - expected, [labels.sum() - p.sum()], pairs - joint.sum(-1).ravel()]) / max(len(labels), 1) - decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-9)
    return weights[:count + 1], weights[count + 1:].reshape(2, 2)


def potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log weight of label 1 by token: the bias and its features' weights."""
    return weights[-1] + np.append(weights[:-1], 0.0)[features].sum(1)
