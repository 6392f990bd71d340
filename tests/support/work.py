"""Instrumentation for measuring the computational cost of a search."""

import numpy as np


def record_matmul_sizes(monkeypatch) -> list[int]:
    """Patch ``np.matmul`` and return a list that records the output size of each call."""
    original_matmul, sizes = np.matmul, []

    def matmul_spy(left, right, **kwargs):
        sizes.append(len(left) * right.shape[1])
        return original_matmul(left, right, **kwargs)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    return sizes
