"""Token ids in seekable Zstandard files.

A file holds one independent frame per document (its ids as little-endian unsigned
32-bit integers), then one frame that lists the documents' ids, then the
seek table of the Zstandard seekable format: a skippable frame with every
frame's compressed size, plain size and checksum. A reader fetches the end of the
file, finds the frames of the documents it wants, and decompresses only those.

Documents are range-partitioned by id, so files and documents follow in ascending order
and each task writes one file. A file's name is unique to the attempt that wrote it; the
returned manifest names the files that count, so a repeated task leaves at most
an unread file behind.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from repolens.llm.batches import text_groups
from repolens.session import materialize
from repolens.sources.shared_files import open_system, qualified

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_WITH_CHECKSUMS = 0x80
_MAX_WORDS = 900_000  # remembered per task process

MANIFEST = "path string, first_id long, n_docs long, n_ids long"


class WordEncoder:
    """Encodes texts with a tokenizers file whose rules never look across white space.

    Words between blanks are encoded once and looked up afterwards, which gives the
    same ids as encoding the text whole; :func:`splits_at_blanks` says for which files.
    Where the file only cuts words by one pattern and writes bytes as letters, new
    words are cut here and just their unseen parts go to the library's merge model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = splits_at_blanks(self.tokenizer)
        self.pattern = _cutting_pattern(self.tokenizer)
        added = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = regex.compile("|".join([r"\s", *added]))  # words that only the library takes apart
        self.known: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as packed unsigned 32-bit integers."""
        if not self.by_word:
            return [_packed(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        words = [text.replace("\n", " ").split(" ") for text in texts]
        used = set(chain.from_iterable(words))
        if len(self.known) > _MAX_WORDS:  # frequent words are in every group of texts
            self.known = {word: self.known[word] for word in used.intersection(self.known)} | {"": b""}
        new = list(used.difference(self.known))
        for at in range(0, len(new), 1000):
            self._learn(new[at : at + 1000])
        return [b"".join(map(self.known.__getitem__, some)) for some in words]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if not self.whole.search(word)] if self.pattern else []
        normal = self.tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ") if plain else []
        if len(normal) == len(plain):
            for word, form in zip(plain, normal):
                self.known[word] = b"".join([self._part(part) for part in self.pattern.findall(form)])
        rest = [word for word in words if word not in self.known]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = _packed(found.ids)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) > _MAX_WORDS:
                self.parts.clear()
            spelt = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = self.parts[part] = _packed([token.id for token in self.tokenizer.model.tokenize(spelt)])
        return ids


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _cutting_pattern(tokenizer: Tokenizer) -> regex.Pattern | None:
    """The one pattern whose matches are the parts of a text, if that is all the file's rules do."""
    rules = json.loads(tokenizer.to_str())
    steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    if rules["post_processor"] or not rules["normalizer"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, spelling = steps
    matches = split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
    if not matches or spelling["add_prefix_space"] or spelling["use_regex"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def splits_at_blanks(tokenizer: Tokenizer) -> bool:
    """Whether blanks and line ends only separate words, judged by the rules and a probe.

    True when the pre-tokenizer drops white space: a blank or line end then
    leaves no id and words on either side encode as they do alone.
    """
    probe = ["a", "b's", "1", "x-y", "É", "...", "<|endoftext|>"]
    alone = list(chain.from_iterable(tokenizer.encode(w, add_special_tokens=False).ids for w in probe))
    return all(
        tokenizer.encode(blank.join(probe), add_special_tokens=False).ids == alone for blank in (" ", "\n", "  ", " \n ")
    )


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per task process."""
    return WordEncoder(path)


class FrameWriter:
    """Writes byte strings as independent frames, then the seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []

    def add(self, data: bytes) -> None:
        if len(data) >= 1 << 32:
            raise ValueError("a frame of the seekable format holds less than 4 GiB")
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self.entries, _ENTRY).tobytes()
        footer = _FOOTER.pack(len(self.entries), _WITH_CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Random access to the frames of one file."""

    def __init__(self, source, size: int):
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        source.seek(size - _FOOTER.size)
        frames, descriptor, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != _SEEKABLE or not descriptor & _WITH_CHECKSUMS:
            raise ValueError("not a seekable Zstandard file with checksums")
        source.seek(size - _FOOTER.size - frames * _ENTRY.itemsize)
        self.table = np.frombuffer(source.read(frames * _ENTRY.itemsize), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.table)

    def frame(self, number: int) -> bytes:
        """The plain bytes of one frame; raises if they do not match their checksum."""
        entry = self.table[number]
        self.source.seek(int(self.offsets[number]))
        packed = self.source.read(int(entry["packed"]))
        data = self.unpacker.decompress(packed, max_output_size=int(entry["plain"]) or 1)
        if len(data) != entry["plain"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"frame {number} does not match its checksum")
        return data


def _pack_keys(keys: list[int | None]) -> bytes:
    return np.array([k or 0 for k in keys], "<i8").tobytes() + bytes(k is None for k in keys)


def _unpack_keys(data: bytes) -> list[int | None]:
    n = len(data) // 9
    return [None if missing else k for k, missing in zip(np.frombuffer(data, "<i8", n).tolist(), data[8 * n :])]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode every text and write the ids below ``folder`` → the manifest, one row per file.

    ``end_id`` is appended to each document. Files follow in ascending
    ``doc_id``; documents without an id come first, repeated rows are written as often as they
    occur, and a NULL text counts as empty. Returns ``(path, first_id, n_docs, n_ids)``;
    an empty table gives no file. ``tokenizer_path`` must be readable on every
    machine, ``folder`` must be shared by them. The files are written once, before this returns.
    """
    spark = docs.sparkSession
    target = qualified(spark, folder).rstrip("/")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        end = b"" if end_id is None else _packed([end_id])
        keys, n_ids, writer, path = [], 0, None, f"{target}/tokens-{uuid.uuid4().hex}.zst"
        for some, texts in text_groups(batches):
            if writer is None:
                system, inside = open_system(path)
                system.create_dir(inside.rsplit("/", 1)[0], recursive=True)
                writer = FrameWriter(system.open_output_stream(inside, compression=None))
            for ids in words.encode(texts):
                writer.add(ids + end)
                n_ids += len(ids + end) // 4
            keys += some
        if writer is None:
            return
        writer.add(_pack_keys(keys))
        writer.finish()
        writer.stream.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "first_id": keys[0], "n_docs": len(keys), "n_ids": n_ids}],
            pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
        )

    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back → ``(doc_id, start, ids)``, ``ids`` as packed little-endian integers.

    ``start`` is the number of ids of all documents before this one. With ``doc_ids``
    only the frames of those documents are fetched and decompressed, and
    ``start`` is still counted over all. Every frame is checked against its checksum.
    """
    return _read(manifest, doc_ids, lambda ids: ids, "ids binary", pa.binary())


def token_checksums(manifest: DataFrame) -> DataFrame:
    """Read every document back → ``(doc_id, start, n_tokens, ids_crc32)``.

    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as stored.
    """
    sums = _read(
        manifest, None, lambda ids: {"n": len(ids) // 4, "crc": zlib.crc32(ids)},
        "ids struct<n: long, crc: long>", pa.struct([("n", pa.int64()), ("crc", pa.int64())]),
    )
    return sums.select("doc_id", "start", F.col("ids.n").alias("n_tokens"), F.col("ids.crc").alias("ids_crc32"))


def _read(manifest: DataFrame, doc_ids: list[int] | None, of, column: str, kind: pa.DataType) -> DataFrame:
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, inside = open_system(row["path"])
                with system.open_input_file(inside) as source:
                    frames = FrameReader(source, source.size())
                    keys = _unpack_keys(frames.frame(len(frames) - 1))
                    sizes = frames.table["plain"][:-1].astype(np.int64) // 4
                    starts = row["start"] + np.cumsum(sizes) - sizes
                    picked = [i for i, key in enumerate(keys) if wanted is None or key in wanted]
                    for at in range(0, len(picked), 256):
                        some = picked[at : at + 256]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([keys[i] for i in some], pa.int64()),
                                pa.array(starts[some], pa.int64()),
                                pa.array([of(frames.frame(i)) for i in some], kind),
                            ],
                            ["doc_id", "start", "ids"],
                        )

    # One row per file: small enough for one task, whatever the files hold.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(parts).mapInArrow(read, f"doc_id long, start long, {column}")
