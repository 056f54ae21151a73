"""Reading JSON files that hold one object or an array of objects over many lines.

Spark reads such a file into memory whole. Here a task goes through it a piece at a time and
passes on the text of one document after the other.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterable, Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from repolens.sources.shared_files import open_system

_PIECE = 1 << 20  # characters read at once
_BLANKS = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder(parse_int=str)  # only where a value ends matters, so numbers stay text
_SCHEMA = pa.schema([("file", pa.string()), ("record_pos", pa.int32()), ("part", pa.int32()), ("text", pa.string())])


def json_documents(source: TextIO, piece: int = _PIECE) -> Iterator[str]:
    """The texts of the objects in a file that is one object or an array of objects and nulls.

    Raises ``ValueError`` where the file turns out to be anything else.
    """
    buffer, at = "", 0

    def following() -> str:
        """The next character that is not blank; empty at the end of the file."""
        nonlocal buffer, at
        while (at := _BLANKS.match(buffer, at).end()) == len(buffer):
            buffer, at = source.read(piece), 0
            if not buffer:
                return ""
        return buffer[at]

    def document(openings: set[str]) -> str:
        nonlocal buffer, at
        if following() not in openings:
            raise ValueError("not an object")
        while True:
            try:
                start, at = at, _DECODER.raw_decode(buffer, at)[1]
                return buffer[start:at]
            except json.JSONDecodeError as error:
                # An error within the last characters, or an open string, may only mean that the rest is still unread.
                cut_off = error.pos > len(buffer) - 16 or error.msg.startswith("Unterminated string")
                more = source.read(max(piece, len(buffer) - at)) if cut_off else ""
                if not more:
                    raise
                buffer, at = buffer[at:] + more, 0

    if following() == "[":
        at += 1
        ended = following() == "]"
        while not ended:
            yield document({"{", "n"})
            ended = following() == "]"
            if not ended and following() != ",":
                raise ValueError("no comma between documents")
            at += not ended
        at += 1
    else:
        yield document({"{"})
    if following():
        raise ValueError("text after the end")


def _open_text(path: str) -> TextIO:
    system, inside = open_system(path)
    return io.TextIOWrapper(system.open_input_stream(inside), encoding="utf-8", errors="replace", newline="")


def _file_texts(path: str) -> Iterator[tuple[int | None, int | None, str]]:
    """``(record_pos, part, text)`` of a file's documents, or of the file itself if it is not valid."""
    try:
        with _open_text(path) as source:
            for _ in json_documents(source):
                pass
    except (ValueError, RecursionError):
        with _open_text(path) as source:
            for part, text in enumerate(iter(lambda: source.read(16 * _PIECE), "")):
                yield None, part, text
    else:
        with _open_text(path) as source:
            for pos, text in enumerate(json_documents(source)):
                yield pos, None, text


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rows, size = [], 0
            for pos, part, text in _file_texts(row["path"]):
                rows.append({"file": row["file"], "record_pos": pos, "part": part, "text": text})
                size += len(text)
                if size > 4 * _PIECE:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_json_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document of every file below ``input_dir`` → ``(file, record_pos, part, text)``.

    ``record_pos`` counts a file's documents from 0. A file that is not valid JSON gives its whole text instead, without
    ``record_pos`` and cut into rows numbered by ``part``. Each file is read by one task, twice: its first
    document counts only once its last one is known to be valid.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(input_dir)
    files = files.select("path", F.col("_metadata.file_path").alias("file"))
    return files.mapInArrow(_split, "file string, record_pos int, part int, text string")
