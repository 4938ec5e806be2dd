"""Working through Arrow batches of texts in parts of bounded size.

Spark sends a task up to 64 MB of text at a time. Arrays built per word are many times
larger than the text, so operators that build them take a few megabytes of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20


def text_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[list[bytes | None]]:
    """All texts in order, in lists of about ``part_bytes`` (a longer text is a list of its own size)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - 1).clip(0) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start).to_pylist()
