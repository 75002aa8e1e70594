"""The occupancy network as NumPy kernels, used inside Spark tasks.

Layers 11 -> 64 -> 32 -> 16 -> 1, ReLU on hidden layers, linear output,
dropout 0.2 after the first two hidden layers while training, mean squared
error, Adam (learning rate 0.001, betas 0.9 and 0.999, epsilon 1e-7),
batches of 32 and Glorot-uniform initial kernels with zero biases.

Parameters travel as one flat vector: per layer the kernel (inputs x
outputs, row-major by input) followed by the bias.
"""

from __future__ import annotations

import numpy as np

LEARNING_RATE = 0.001
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7
BATCH_SIZE = 32
DROPOUT = 0.2
DROPOUT_AFTER = (0, 1)  # hidden layers followed by dropout


def n_params(sizes) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def unpack(flat: np.ndarray, sizes):
    out, off = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        k = flat[off:off + a * b].reshape(a, b)
        off += a * b
        out.append((k, flat[off:off + b]))
        off += b
    return out


def glorot_init(sizes, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        lim = np.sqrt(6.0 / (a + b))
        parts.append(rng.uniform(-lim, lim, size=a * b))
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def forward(flat: np.ndarray, sizes, x: np.ndarray) -> np.ndarray:
    """Network output for standardised inputs ``x`` (n x inputs)."""
    h = x
    layers = unpack(flat, sizes)
    for li, (k, b) in enumerate(layers):
        h = h @ k + b
        if li < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def standardise(x: np.ndarray, mean, scale) -> np.ndarray:
    s = np.asarray(scale, dtype=float)
    s = np.where(s == 0, 1.0, s)
    return (x - np.asarray(mean, dtype=float)) / s


def loss_and_grad(flat, sizes, x, y, rng=None, dropout: float = DROPOUT):
    """Mean squared error and its gradient; dropout applies when ``rng`` is given."""
    layers = unpack(flat, sizes)
    acts, masks = [x], []
    h = x
    for li, (k, b) in enumerate(layers):
        z = h @ k + b
        if li < len(layers) - 1:
            h = np.maximum(z, 0.0)
            if rng is not None and li in DROPOUT_AFTER and dropout > 0:
                m = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
                h = h * m
            else:
                m = None
            masks.append(m)
        else:
            h = z
        acts.append(h)
    pred = h[:, 0]
    err = pred - y
    loss = float(np.mean(err ** 2))
    grads = []
    delta = (2.0 / len(y)) * err[:, None]
    for li in range(len(layers) - 1, -1, -1):
        k, _ = layers[li]
        a_in = acts[li]
        grads.append((a_in.T @ delta, delta.sum(axis=0)))
        if li > 0:
            delta = delta @ k.T
            m = masks[li - 1]
            if m is not None:
                delta = delta * m
            delta = delta * (acts[li] > 0)
    grads.reverse()
    return loss, np.concatenate([np.concatenate([g.reshape(-1), gb]) for g, gb in grads])


def _stacked_layers(flat: np.ndarray, sizes) -> list[np.ndarray]:
    """The layers of several networks (one a row of ``flat``) as views; a layer's last row is its bias."""
    out, off = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(flat[:, off:off + (a + 1) * b].reshape(-1, a + 1, b))
        off += (a + 1) * b
    return out


def _kept_units(rngs, shape: tuple[int, ...]) -> np.ndarray:
    """Which units dropout keeps, ``shape`` for each generator."""
    n = int(np.prod(shape))
    drawn = np.stack([rng.bit_generator.random_raw(-(-n // 4)).view(np.uint16)[:n] for rng in rngs])
    return (drawn >= round(DROPOUT * 65536)).reshape(-1, *shape)


def adam_epoch(flat: np.ndarray, m: np.ndarray, v: np.ndarray, t: np.ndarray, sizes, xs, ys, rngs,
               batch_size: int = BATCH_SIZE, lr: float = LEARNING_RATE, dropout: bool = True) -> np.ndarray:
    """One shuffled pass of mini-batch Adam for several networks side by side.

    Network ``k`` has row ``k`` of ``flat``, ``m`` and ``v``, step count ``t[k]``,
    rows ``xs[k]`` and ``ys[k]`` and generator ``rngs[k]``; those with most rows come
    first.  All of them take a step together, as single networks are too small to
    keep a core busy.  Computes in the type of ``flat`` (single precision is enough
    for training), updates in place and returns each network's summed batch loss.
    """
    kind = flat.dtype.type
    counts = np.array([len(y) for y in ys])
    n_batches = -(-counts // batch_size)
    # A constant input of 1 stands for the bias, here and after every hidden layer.
    x = np.concatenate([np.concatenate(xs), np.ones((counts.sum(), 1))], axis=1, dtype=flat.dtype)
    y = np.concatenate(ys, dtype=flat.dtype)
    order = np.zeros((len(counts), n_batches.max() * batch_size), np.int64)
    for own, start, n, rng in zip(order, np.cumsum(counts) - counts, counts, rngs):
        own[:n] = start + rng.permutation(n)
    grads, spare, total = np.empty_like(flat), np.empty_like(flat), np.zeros(len(counts))
    acts = [np.ones((len(counts), batch_size, size + 1), flat.dtype) for size in sizes[1:-1]]
    ahead, k = 16, None
    # Both moments are kept without their constant factors meanwhile, which saves passes over them.
    m /= 1 - BETA1
    v /= 1 - BETA2
    for step in range(n_batches.max()):
        busy = int(np.count_nonzero(n_batches > step))
        if busy != k:
            k = busy
            layers, g_layers = _stacked_layers(flat[:k], sizes), _stacked_layers(grads[:k], sizes)
            w, g, s, m_k, v_k = flat[:k], grads[:k], spare[:k], m[:k], v[:k]
        if dropout and step % ahead == 0:
            kept = {li: _kept_units(rngs[:k], (ahead, batch_size, sizes[li + 1])) for li in DROPOUT_AFTER}
        idx = order[:k, step * batch_size:(step + 1) * batch_size]
        inputs, passes = [x.take(idx, 0)], []
        for li, layer in enumerate(layers[:-1]):
            h = inputs[-1] @ layer
            active = h > 0
            if dropout and li in DROPOUT_AFTER:
                active &= kept[li][:k, step % ahead]
                passes.append(np.multiply(active, kind(1 / (1 - DROPOUT)), dtype=flat.dtype))
            else:
                passes.append(active.astype(flat.dtype))
            np.multiply(h, passes[-1], out=acts[li][:k, :, :-1])
            inputs.append(acts[li][:k])
        err = (inputs[-1] @ layers[-1])[..., 0]
        err -= y.take(idx)
        n_rows = np.minimum(batch_size, counts[:k] - step * batch_size)[:, None]
        if n_rows.min() < batch_size:
            err *= np.arange(batch_size) < n_rows
        total[:k] += np.einsum("ij,ij->i", err, err)
        delta = (err * (2 / n_rows).astype(flat.dtype))[..., None]
        for li in range(len(layers) - 1, -1, -1):
            np.matmul(inputs[li].transpose(0, 2, 1), delta, out=g_layers[li])
            if li > 0:
                back = layers[li][:, :-1].transpose(0, 2, 1)
                delta = delta * back if delta.shape[-1] == 1 else delta @ back
                delta *= passes[li - 1]
        t[:k] += 1
        alpha = lr * np.sqrt(1 - BETA2 ** t[:k]) / (1 - BETA1 ** t[:k]) * (1 - BETA1) / np.sqrt(1 - BETA2)
        m_k *= kind(BETA1)
        m_k += g
        v_k *= kind(BETA2)
        g *= g
        v_k += g
        np.sqrt(v_k, out=s)
        s += kind(EPSILON / np.sqrt(1 - BETA2))
        np.divide(m_k, s, out=s)
        s *= alpha.astype(flat.dtype)[:, None]
        w -= s
    m *= 1 - BETA1
    v *= 1 - BETA2
    return total
