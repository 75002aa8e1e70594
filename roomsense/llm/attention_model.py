"""A small causal self-attention language model in NumPy.

One attention layer over a window of symbols predicts the next symbol.  Symbols
are small integers; the last one marks the end (and the start) of a text.  A
table of log bigram probabilities is added to the output, so that training only
has to learn what a longer context adds.

The output has two levels (Goodman 2001): first the group of the next symbol, then
the symbol among those of its group.  Symbols that follow the same ones form a
group, and there are about as many groups as symbols in each, so a place takes some
2 * sqrt(n) outputs instead of n.  Probabilities still add up to 1 over all symbols.
"""

from __future__ import annotations

import math

import numpy as np

WINDOW, CONTEXT = 32, 8
WIDTH = 16


def grouping(n_symbols: int) -> tuple[int, int]:
    """The number of groups, and the places for symbols in each."""
    size = math.isqrt(n_symbols - 1) + 1
    return -(-n_symbols // size), size


def initial(n_symbols: int, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    groups, size = grouping(n_symbols)
    # Queries, keys and values are made in one product.
    shapes = {"embed": (n_symbols, WIDTH), "place": (WINDOW, WIDTH), "heads": (WIDTH, 3 * WIDTH), "group": (WIDTH, groups),
              "out": (groups, WIDTH, size)}
    return {k: (rng.standard_normal(s) * (0.02 if k in ("group", "out") else 0.3)).astype(np.float32)
            for k, s in shapes.items()}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def shaped(values: np.ndarray, n_symbols: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for k, w in initial(n_symbols).items():
        out[k] = values[at:at + w.size].reshape(w.shape).astype(np.float32, copy=False)
        at += w.size
    return out


_CAUSAL = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def attend(w: dict[str, np.ndarray], x: np.ndarray) -> tuple:
    """What the layer makes of the windows ``x`` (last), and the parts that training reuses."""
    e = w["embed"].take(x, 0)
    e += w["place"][:x.shape[1]]
    heads = (e.reshape(-1, WIDTH) @ w["heads"]).reshape(*x.shape, 3 * WIDTH)
    q, k, v = (heads[..., at:at + WIDTH] for at in range(0, 3 * WIDTH, WIDTH))
    q *= WIDTH ** -0.5
    a = q @ k.transpose(0, 2, 1).copy()  # in one piece, which makes the many small products faster
    np.exp(np.clip(a, -60, 60, out=a), out=a)
    a *= _CAUSAL[:x.shape[1], :x.shape[1]]
    a /= (a @ np.ones(x.shape[1], a.dtype))[..., None]
    found = a @ v
    return e, q, k, v, a, found, e + found


def two_levels(bigram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of every symbol, and the log bigram table by groups and within them.

    Group ``g`` has the slots from ``g * size``.  The symbols are halved again and
    again along the direction in which their columns of the table differ most.
    """
    n = len(bigram)
    groups, size = grouping(n)

    def halved(symbols: np.ndarray, parts: int) -> list[np.ndarray]:
        if parts == 1:
            return [symbols]
        columns = bigram[:, symbols].astype(float)
        columns -= columns.mean(1, keepdims=True)
        columns -= columns.mean(0)
        along = np.linalg.eigh(columns.T @ columns)[1][:, -1]
        symbols = symbols[np.argsort(along, kind="stable")]
        return halved(symbols[:parts // 2 * size], parts // 2) + halved(symbols[parts // 2 * size:], parts - parts // 2)

    slots = np.empty(n, np.int64)
    slots[np.concatenate(halved(np.arange(n), groups))] = np.arange(n)
    within = np.full((n, groups * size), -1e9, bigram.dtype)
    within[:, slots] = bigram
    within = within.reshape(n, groups, size)
    return slots, np.log(np.exp(within).sum(-1)), within.reshape(-1, size)


def outputs(w: dict[str, np.ndarray], bigram: np.ndarray, h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Log probabilities of all symbols after the symbols ``x``, where the layer gave ``h``."""
    slots, by_group, within = two_levels(bigram)
    rows, x = h.reshape(-1, WIDTH), x.ravel()
    first = rows @ w["group"] + by_group[x]
    second = np.einsum("nw,gws->ngs", rows, w["out"]) + within.reshape(len(bigram), *w["out"].shape[::2])[x]
    first -= np.log(np.exp(first).sum(-1, keepdims=True))
    second -= np.log(np.exp(second).sum(-1, keepdims=True))
    return (first[..., None] + second).reshape(len(x), -1)[:, slots]


def _odds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    odds = np.minimum(values, 80)
    np.exp(odds, out=odds)
    return odds, odds @ np.ones(odds.shape[1], odds.dtype)


class _Choice:
    """Both levels' outputs at some places, after the symbols ``x`` and before the symbols ``y``.

    Places are put in the order of the next symbol's group, so that each group's
    weights are used once.
    """

    def __init__(self, w: dict[str, np.ndarray], levels: tuple, rows: np.ndarray, x: np.ndarray, y: np.ndarray):
        slots, by_group, within = levels
        groups, _, size = w["out"].shape
        slot = slots.take(y)
        # Small numbers are sorted by radix.
        self.order = np.argsort((slot // size).astype(np.uint16), kind="stable")
        self.rows, x = rows.take(self.order, 0), x.take(self.order)
        group, place = np.divmod(slot.take(self.order), size)
        ends = np.searchsorted(group, np.arange(groups + 1)).tolist()
        self.parts = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        first, second = self.rows @ w["group"], np.empty((len(y), size), self.rows.dtype)
        first += by_group.take(x, 0)
        for g, part in self.parts:
            np.matmul(self.rows[part], w["out"][g], out=second[part])
        second += within.take(x * groups + group, 0)
        at = np.arange(len(y))
        self.levels = [(first, at * groups + group), (second, at * size + place)]

    def log_probabilities(self) -> np.ndarray:
        found = np.empty(len(self.order), self.rows.dtype)
        found[self.order] = sum(values.take(right) - np.log(_odds(values)[1]) for values, right in self.levels)
        return found

    def errors(self) -> list[np.ndarray]:
        """Each level's gradient of the mean negative log probability."""
        found = []
        for values, right in self.levels:
            odds, sums = _odds(values)
            odds *= (1 / (len(odds) * sums))[:, None]
            odds.ravel()[right] -= 1 / len(odds)
            found.append(odds)
        return found


def next_log_probabilities(w: dict[str, np.ndarray], levels: tuple, x: np.ndarray, y: np.ndarray,
                           chosen: np.ndarray) -> np.ndarray:
    """Of the symbols ``y`` that follow the ``chosen`` places of the windows ``x``."""
    places = np.flatnonzero(chosen)
    return _Choice(w, levels, attend(w, x)[-1].reshape(-1, WIDTH).take(places, 0), x.take(places),
                   y.take(places)).log_probabilities()


def gradients(w: dict[str, np.ndarray], bigram: np.ndarray, x: np.ndarray, y: np.ndarray,
              levels: tuple | None = None) -> dict[str, np.ndarray]:
    """Of the mean negative log probability of the next symbols ``y``.

    ``levels`` are the :func:`two_levels` of ``bigram``, if they are at hand.
    """
    e, q, k, v, a, found, h = attend(w, x)
    choice = _Choice(w, levels or two_levels(bigram), h.reshape(-1, WIDTH), x.ravel(), y.ravel())
    first, second = choice.errors()
    by_place, out = first @ w["group"].T, np.zeros_like(w["out"])
    for g, part in choice.parts:
        by_place[part] += second[part] @ w["out"][g].T
        np.matmul(choice.rows[part].T, second[part], out=out[g])
    dh = np.empty_like(h)
    dh.reshape(-1, WIDTH)[choice.order] = by_place
    heads = np.empty((*x.shape, 3 * WIDTH), h.dtype)
    dq, dk, dv = (heads[..., at:at + WIDTH] for at in range(0, 3 * WIDTH, WIDTH))
    np.matmul(a.transpose(0, 2, 1), dh, out=dv)
    ds = dh @ v.transpose(0, 2, 1).copy()
    ds -= np.einsum("bij,bij->bi", dh, found)[..., None]
    ds *= a
    np.matmul(ds, k, out=dq)
    dq *= WIDTH ** -0.5
    np.matmul(ds.transpose(0, 2, 1), q, out=dk)
    heads = heads.reshape(-1, 3 * WIDTH)
    de = dh + (heads @ w["heads"].T).reshape(h.shape)
    cells = x.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    embed = np.bincount(cells.ravel(), de.ravel(), w["embed"].size).reshape(w["embed"].shape)
    place = np.zeros_like(w["place"])
    place[:x.shape[1]] = de.sum(0)
    return {"embed": embed.astype(de.dtype), "place": place, "heads": e.reshape(-1, WIDTH).T @ heads,
            "group": choice.rows.T @ first, "out": out}


class Trainer:
    """Adam over batches of windows."""

    def __init__(self, w: dict[str, np.ndarray], bigram: np.ndarray, rate: float, levels: tuple | None = None):
        self.bigram, self.rate, self.steps, self.levels = bigram, rate, 0, levels or two_levels(bigram)
        # All weights are one vector, of which ``w`` holds views.
        self.all = flat(w)
        self.w = shaped(self.all, len(bigram))
        self.m, self.s = np.zeros_like(self.all), np.zeros_like(self.all)

    def step(self, windows: np.ndarray) -> None:
        self.steps += 1
        g = flat(gradients(self.w, self.bigram, windows[:, :-1], windows[:, 1:], self.levels))
        self.m += 0.1 * (g - self.m)
        self.s += 0.01 * (g * g - self.s)
        self.all -= self.rate / (1 - 0.9 ** self.steps) * self.m / (np.sqrt(self.s / (1 - 0.99 ** self.steps)) + 1e-8)


def log_probabilities(w: dict[str, np.ndarray], bigram: np.ndarray, texts: list[np.ndarray],
                      batch: int = 192, levels: tuple | None = None) -> np.ndarray:
    """The natural log probability of every symbol of every text, one text after the other.

    Windows overlap by ``CONTEXT`` symbols: those are only read again as
    context, so each symbol is scored once.  ``levels`` are the :func:`two_levels`
    of ``bigram``, if they are at hand.
    """
    end, levels = len(bigram) - 1, levels or two_levels(bigram)
    step = WINDOW - CONTEXT
    lengths = np.array([len(t) for t in texts])
    # One long line of symbols, every text led in by an end mark.
    line = np.concatenate([np.concatenate(([end], t)) for t in texts]).astype(np.int64) if texts else np.zeros(0, int)
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    owner = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros(len(line), np.float32)
    places = np.arange(WINDOW)
    for at in range(0, len(owner), batch):
        who, first = owner[at:at + batch], number[at:at + batch] * step
        inside = first[:, None] + places < lengths[who][:, None]
        where = np.where(inside, begins[who][:, None] + first[:, None] + places, 0)
        x, y = line.take(where), line.take(where + 1, mode="clip")
        fresh = inside & ((first[:, None] == 0) | (places >= CONTEXT))
        out[where[fresh] + 1] = next_log_probabilities(w, levels, x, y, fresh)
    return np.delete(out, begins)
