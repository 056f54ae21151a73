"""SentencePiece encoding that keeps, for every piece, its byte span in the source text.

The text is normalised by longest-prefix matches through the model's compiled
character map; every normalised byte remembers the source byte it came from.
Pieces lie end to end in the normalised text, so their lengths locate them
there, and the alignment projects them back onto the source.

The library's own BPE search makes the pieces. No merge can join a letter to a
following word marker unless the vocabulary has such a piece, so texts are
encoded chunk by chunk (a word with the blanks before it) and repeated chunks are
looked up. A model with such pieces, or with rules that change characters, gets
each text whole.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from repolens.llm.batches import text_groups

MARK = "▁"  # stands for a blank in the pieces
_MAX_CHUNKS = 400_000  # remembered per task process
_CHUNK = re.compile(" +[^ ]*|[^ ]+")


class CharacterMap:
    """The compiled rules of a model: a double-array trie over UTF-8 and the replacement strings.

    The first four bytes give the trie's size; its 32-bit cells follow, then
    the replacements, each ended by a zero byte. A cell holds a label (low byte),
    a flag for a value below it (bit 8) and the offset of its children.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.cells = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest rule that matches at ``start``."""
        if not self.cells:
            return None
        found, at = None, _children(self.cells[0])
        for i in range(start, len(data)):
            at ^= data[i]
            if at >= len(self.cells) or self.cells[at] & 0x800000FF != data[i]:
                break
            cell = self.cells[at]
            at ^= _children(cell)
            if cell >> 8 & 1:
                found = (self.cells[at] & 0x7FFFFFFF, i + 1 - start)
        if found is None:
            return None
        value, length = found
        return self.replacements[value : self.replacements.index(0, value)], length


def _children(cell: int) -> int:
    return cell >> 10 << ((cell & 0x200) >> 6)


class Normalizer:
    """Normalised UTF-8 bytes of a text, with the source offset of every one of them."""

    def __init__(self, spec):
        self.rules = CharacterMap(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces
        self.blank = MARK.encode() if spec.escape_whitespaces else b" "
        self.plain = not self.rules.cells and not self.squeeze

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes and one offset more than there are bytes: where each begins, then the end."""
        data = text.encode("utf-8", "replace")
        if self.plain:
            return self._escaped(data)
        out, source, at = bytearray(), [], 0
        after_blank = self.squeeze
        while at < len(data):
            piece, length = self.rules.longest(data, at) or _character(data, at)
            while after_blank and piece.startswith(b" "):
                piece = piece[1:]
            if piece:
                if self.prefix and not out:
                    out += self.blank
                    source += [at] * len(self.blank)
                escaped = piece.replace(b" ", self.blank)
                out += escaped
                source += [at] * len(escaped)
                after_blank = self.squeeze and piece.endswith(b" ")
            at += length
        end = at
        while self.squeeze and out.endswith(self.blank):
            end = source[-len(self.blank)]
            del out[-len(self.blank) :], source[-len(self.blank) :]
        return bytes(out), np.array([*source, end if out else 0], np.int64)

    def _escaped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        if not data:
            return b"", np.zeros(1, np.int64)
        widths = np.where(np.frombuffer(data, np.uint8) == 0x20, len(self.blank), 1)
        source = np.repeat(np.arange(len(data), dtype=np.int64), widths)
        lead = self.blank if self.prefix else b""
        return lead + data.replace(b" ", self.blank), np.concatenate(
            [np.zeros(len(lead), np.int64), source, [len(data)]]
        )


def _character(data: bytes, at: int) -> tuple[bytes, int]:
    lead = data[at]
    length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
    return data[at : at + length], length


class PieceEncoder:
    """Encodes texts to ids, piece spans and decoded text with one SentencePiece model."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.normalize = Normalizer(proto.normalizer_spec)
        self.end = self.model.eos_id()
        self.lengths = np.array(
            [1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in proto.pieces]
        )
        bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        joined = any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces)
        defined = any(p.type == p.USER_DEFINED for p in proto.pieces)
        known = proto.trainer_spec.byte_fallback  # else unknown characters side by side become one piece
        self.by_chunk = bpe and known and self.normalize.plain and self.normalize.prefix and not joined and not defined
        self.blank_id = self.model.piece_to_id(MARK)
        # Flat values (packed ids, decimal ids), which the garbage collector need not walk.
        self.known: dict[str, bytes] = {}
        self.decimal: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, str]]:
        """For every text its ids, the end id last, and the same ids in decimal, one space between."""
        if not self.by_chunk:
            every = self.model.encode(texts, add_eos=True, num_threads=1)
            return [(np.array(ids, np.int32), " ".join(map(str, ids))) for ids in every]
        parts = [_chunks(text) for text in texts]
        used = set(chain.from_iterable(parts))
        if len(self.known) > _MAX_CHUNKS:  # frequent chunks are in every group of texts
            frequent = used.intersection(self.known)
            self.known = {chunk: self.known[chunk] for chunk in frequent}
            self.decimal = {chunk: self.decimal[chunk] for chunk in frequent}
        new = list(used.difference(self.known))
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            for chunk, ids in zip(some, self.model.encode(some, num_threads=1)):
                ids = ids or [self.blank_id]  # the library takes a lone word marker for an empty text
                self.known[chunk] = array("i", ids).tobytes()
                self.decimal[chunk] = " ".join(map(str, ids))
        end, end_text = array("i", [self.end]).tobytes(), str(self.end)
        return [
            (
                np.frombuffer(b"".join([*map(self.known.__getitem__, chunks), end]), np.int32),
                " ".join([*map(self.decimal.__getitem__, chunks), end_text]),
            )
            for chunks in parts
        ]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every piece in the UTF-8 source; the end id is empty, at the end."""
        normal, source = self.normalize(text)
        widths = self.lengths[ids]
        unknown = self.model.unk_id()
        if not self.by_chunk and unknown in ids:
            widths = self._measured(text, ids)
        ends = np.minimum(np.cumsum(widths), len(normal))
        return source[ends - widths], source[ends]

    def _measured(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Piece lengths taken from the pieces themselves: an unknown id stands for text of any length."""
        pieces = self.model.encode(text, out_type=str)
        return np.array([*(len(p.encode()) if i not in self._bytes else 1 for p, i in zip(pieces, ids)), 0])

    @functools.cached_property
    def _bytes(self) -> set[int]:
        return {i for i in range(self.model.get_piece_size()) if self.model.is_byte(i)}


def _chunks(text: str) -> list[str]:
    """Words with the blanks before them, less the first blank, which encoding adds again."""
    if MARK in text:
        text = text.replace(MARK, " ")  # the two are one character to the model
    if not text:
        return []
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [chunk[1:] for chunk in _CHUNK.findall(" " + text)]


@functools.lru_cache(maxsize=2)
def encoder(model_path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per task process."""
    return PieceEncoder(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text → ``(doc_id, ids, starts, ends)``, the end id last.

    ``starts`` and ``ends`` are byte offsets in the UTF-8 text, one pair per id.
    A NULL text counts as empty and gives the end id alone. Repeated rows and NULL ids are kept as they are; other columns
    are not read. ``model_path`` must be readable on every machine.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_path)
        for keys, texts in text_groups(batches):
            every = [ids for ids, _ in model.encode(texts)]
            spans = [model.spans(text, ids) for text, ids in zip(texts, every)]
            lists = [every, [starts for starts, _ in spans], [ends for _, ends in spans]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *[pa.array(values, pa.list_(pa.int32())) for values in lists]],
                ["doc_id", "ids", "starts", "ends"],
            )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text; return digests instead of the ids.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256, source_bytes)``:
    the number of ids with the end id, SHA-256 of the decimal ids joined by one space,
    SHA-256 of the library's decoded text, and the source bytes that the
    pieces' spans cover. Ids stay inside the tasks, so a corpus can be
    compared with another encoder's output without storing either. NULL
    texts, repeated rows and NULL ids as in :func:`encode_documents`.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_path)
        for keys, texts in text_groups(batches):
            encoded = model.encode(texts)
            decoded = model.model.decode([ids.tolist() for ids, _ in encoded], num_threads=1)
            covered = []
            for text, (ids, _) in zip(texts, encoded):
                starts, ends = model.spans(text, ids)
                covered.append(int((ends - starts).sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array([len(ids) for ids, _ in encoded], pa.int64()),
                    pa.array([hashlib.sha256(line.encode()).hexdigest() for _, line in encoded]),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded]),
                    pa.array(covered, pa.int64()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source_bytes"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, source_bytes long"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)
