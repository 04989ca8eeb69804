"""A small convolutional network over bytes, trained and applied with numpy alone."""

from __future__ import annotations

import numpy as np

WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
CODE = 8  # numbers that stand for a byte
AT_ONCE = 1 << 15  # bytes


def windows(data: bytes, size: int, overlap: int = 0) -> np.ndarray:
    """Cover a text with windows of ``size`` bytes; the last is filled with zero bytes."""
    step = size - overlap
    count = max(1, -(-(len(data) - overlap) // step))
    padded = np.zeros(count * step + overlap, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


class ByteNetwork:
    """Byte codes, filters of several widths, the maximum of each over a window, and a linear layer."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        longest, n = max(WIDTHS), FILTERS * len(WIDTHS)
        # A filter of lesser width is one of the greatest whose last weights stay zero.
        self.mask = np.concatenate([np.repeat(np.arange(longest) < w, CODE)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
        self.code = rng.normal(0, 1, (256, CODE)).astype(np.float32)
        self.filters = (rng.normal(0, 0.2, (longest * CODE, n)) * self.mask).astype(np.float32)
        self.bias = np.zeros(n, np.float32)
        self.out = rng.normal(0, 0.1, (n, classes)).astype(np.float32)
        self.out_bias = np.zeros(classes, np.float32)

    def _patches(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        longest = max(WIDTHS)
        padded = np.pad(texts, ((0, 0), (0, longest - 1)))
        code = self.code[padded].reshape(len(texts), -1)
        view = np.lib.stride_tricks.sliding_window_view(code, longest * CODE, axis=1)[:, ::CODE]
        return padded, np.ascontiguousarray(view)

    def logits(self, texts: np.ndarray) -> np.ndarray:
        """One row of class scores for each window."""
        step, out = max(1, AT_ONCE // texts.shape[1]), []
        for at in range(0, len(texts), step):
            _, patches = self._patches(texts[at : at + step])
            pooled = (patches @ self.filters).max(1) + self.bias
            out.append(np.maximum(pooled, 0) @ self.out + self.out_bias)
        return np.concatenate(out)

    def chances(self, texts: list[bytes], size: int) -> np.ndarray:
        """The class probabilities of each text, averaged over its windows. Short texts go through the network together."""
        out, some, held = [np.zeros((0, len(self.out_bias)))], [], 0
        for i, text in enumerate(texts, 1):
            some.append(windows(text, size))
            held += len(text)
            if held >= AT_ONCE or i == len(texts):
                counts = np.array([len(w) for w in some])
                sums = np.add.reduceat(softmax(self.logits(np.concatenate(some))), np.cumsum(counts) - counts)
                out.append(sums / counts[:, None])
                some, held = [], 0
        return np.concatenate(out)

    def train(self, texts: np.ndarray, labels: np.ndarray, steps: int = 2_000, batch: int = 64, seed: int = 1) -> ByteNetwork:
        """Adam on the cross entropy of the windows' labels, for ``steps`` batches however many windows there are."""
        rng = np.random.default_rng(seed)
        weights = [self.code, self.filters, self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(1 + steps * batch // len(texts))])
        for step in range(1, steps + 1):
            some = order[(step - 1) * batch : step * batch]
            rate = 0.005 * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, self._gradients(texts[some], labels[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, texts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        padded, patches = self._patches(texts)
        values = patches @ self.filters
        place = values.argmax(1)
        pooled = np.take_along_axis(values, place[:, None], 1)[:, 0] + self.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ self.out + self.out_bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (pooled > 0)
        rows = np.arange(len(texts))[:, None]
        filters = np.einsum("nf,nfp->pf", back, patches[rows, place]) * self.mask
        longest = max(WIDTHS)
        spread = (back[:, :, None] * self.filters.T).reshape(-1, CODE)
        seen = padded[rows[:, :, None], place[:, :, None] + np.arange(longest)].ravel()
        code = np.stack([np.bincount(seen, spread[:, c], 256) for c in range(CODE)], 1).astype(np.float32)
        return [code, filters, back.sum(0), active.T @ error, error.sum(0)]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)
