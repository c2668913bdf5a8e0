"""A small NumPy network: one-step LSTM layers and dense layers, with Adam.

With a single time step and zero initial state an LSTM layer reduces to
``c = sigmoid(i) * act(g)`` and ``h = sigmoid(o) * act(c)`` where ``i``, ``g``
and ``o`` are affine in the input; that is what ``lstm`` computes, with
exact gradients.  Networks are lists of layer specs:

    ("lstm", units, activation) | ("dense", units, activation)

Activations: "relu", "tanh", "sigmoid", "linear".  Weights live in a flat
dict of arrays so they can be broadcast, averaged and saved as a table.
"""

from __future__ import annotations

import numpy as np


def _act(name, z):
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "tanh":
        return np.tanh(z)
    if name == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
    return z


def _dact(name, z, a):
    if name == "relu":
        return (z > 0).astype(z.dtype)
    if name == "tanh":
        return 1.0 - a * a
    if name == "sigmoid":
        return a * (1.0 - a)
    return np.ones_like(z)


def _sig(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def init_params(spec, n_in: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform weights, zero biases (unit forget-gate bias is irrelevant for one step)."""
    rng = np.random.default_rng(seed)
    params, d = {}, n_in
    for k, (kind, units, _act_name) in enumerate(spec):
        width = 4 * units if kind == "lstm" else units
        lim = np.sqrt(6.0 / (d + width))
        params[f"W{k}"] = rng.uniform(-lim, lim, size=(d, width))
        params[f"b{k}"] = np.zeros(width)
        d = units
    return params


def forward(spec, params, x, keep=False):
    caches, a = [], x
    for k, (kind, units, act) in enumerate(spec):
        z = a @ params[f"W{k}"] + params[f"b{k}"]
        if kind == "lstm":
            zi, zg, zo = z[:, :units], z[:, 2 * units:3 * units], z[:, 3 * units:]
            i, o = _sig(zi), _sig(zo)
            g = _act(act, zg)
            c = i * g
            ac = _act(act, c)
            h = o * ac
            if keep:
                caches.append((a, zi, zg, zo, i, g, o, c, ac))
            a = h
        else:
            out = _act(act, z)
            if keep:
                caches.append((a, z, out))
            a = out
    return (a, caches) if keep else a


def backward(spec, params, caches, grad_out):
    grads, g_a = {}, grad_out
    for k in range(len(spec) - 1, -1, -1):
        kind, units, act = spec[k]
        if kind == "lstm":
            a_in, zi, zg, zo, i, g, o, c, ac = caches[k]
            d_o = g_a * ac * o * (1 - o)
            dc = g_a * o * _dact(act, c, ac)
            di = dc * g * i * (1 - i)
            dg = dc * i * _dact(act, zg, g)
            dz = np.concatenate([di, np.zeros_like(di), dg, d_o], axis=1)
        else:
            a_in, z, out = caches[k]
            dz = g_a * _dact(act, z, out)
        grads[f"W{k}"] = a_in.T @ dz
        grads[f"b{k}"] = dz.sum(axis=0)
        g_a = dz @ params[f"W{k}"].T
    return grads


def loss_and_grad(spec, params, x, y, loss: str, l2: float = 0.0):
    """Mean loss over rows and its gradient; ``loss`` is "mse" or "bce"."""
    pred, caches = forward(spec, params, x, keep=True)
    n = max(len(x), 1)
    if loss == "bce":
        p = np.clip(pred, 1e-7, 1 - 1e-7)
        value = float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
        # output layer is a sigmoid: d(loss)/d(pre-activation) folds into (p - y); undo the sigmoid derivative
        grad = (p - y) / (p * (1 - p)) / n
    else:
        diff = pred - y
        value = float(np.mean(diff * diff))
        grad = 2.0 * diff / (n * diff.shape[1])
    grads = backward(spec, params, caches, grad)
    if l2:
        for k in grads:
            if k.startswith("W"):
                grads[k] += 2 * l2 * params[k]
    return value, grads


class Adam:
    def __init__(self, params, lr=0.001, b1=0.9, b2=0.999, eps=1e-7):
        self.lr, self.b1, self.b2, self.eps, self.t = lr, b1, b2, eps, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, params, grads, clip: float | None = None):
        self.t += 1
        for k, g in grads.items():
            if clip is not None:
                g = np.clip(g, -clip, clip)
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * g
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * g * g
            mh = self.m[k] / (1 - self.b1 ** self.t)
            vh = self.v[k] / (1 - self.b2 ** self.t)
            params[k] = params[k] - self.lr * mh / (np.sqrt(vh) + self.eps)
        return params


def local_epochs(spec, params, x, y, loss, lr, batch, epochs, seed, l2=0.0):
    """Mini-batch Adam over one shard; returns new params and the mean loss of the last epoch."""
    params = {k: v.copy() for k, v in params.items()}
    opt = Adam(params, lr)
    rng = np.random.default_rng(seed)
    last = 0.0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        total, count = 0.0, 0
        for s in range(0, len(x), batch):
            idx = order[s:s + batch]
            value, grads = loss_and_grad(spec, params, x[idx], y[idx], loss, l2)
            params = opt.step(params, grads, clip=5.0)
            total += value * len(idx)
            count += len(idx)
        last = total / max(count, 1)
    return params, last
