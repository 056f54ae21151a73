"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def text_groups(batches: Iterable[pa.RecordBatch], max_chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """Split ``(id, text)`` batches into groups of bounded size: ids and texts, NULL texts as empty.

    A group ends once it holds ``max_chars`` characters, so what a task holds
    besides its batch depends on the longest document, not on the batch size.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            value = text.as_py() or ""
            ids.append(key)
            texts.append(value)
            size += len(value) + 50
            if size >= max_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
