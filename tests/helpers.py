"""Row comparison with a tolerance for floating-point sums."""

from __future__ import annotations

import math
import os


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def normalize(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) and not isinstance(b, bool):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def sort_key(row) -> str:
    return str([x for x in row if not isinstance(x, (float, tuple))])


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=sort_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected), key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert close(x, y, rel), f"{x} != {y}"
