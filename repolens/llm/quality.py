"""Text quality from compression.

Two Zstandard dictionaries are trained, one on good and one on bad labelled text. A
document is compressed with each: whichever dictionary resembles it saves more
bytes. The difference of the two sizes, relative to the size without a dictionary, and that
plain size relative to the text (text that repeats itself shrinks to nothing
under any dictionary) go through a logistic fit on other labelled texts, which
turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from repolens.llm.batches import text_groups
from repolens.llm.labels import labelled_sample
from repolens.llm.logistic import fit_logistic, sigmoid

_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the fit, and the size of the blocks that are compressed."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    block: int = 1000


class QualityScorer:
    """Scores texts with a model."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.packers = [
            zstandard.ZstdCompressor(level=_LEVEL, dict_data=_dictionary(data), write_content_size=False, write_dict_id=False)
            for data in (model.good, model.bad)
        ]
        self.plain = zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False)

    def features(self, text: str) -> tuple[float, ...]:
        """Normalised size difference, and how far the text alone shrinks; every byte is compressed.

        Dictionaries work on blocks: in one long run a text would soon be compressed with
        its own past instead.
        """
        data, block = text.encode("utf-8", "replace"), self.model.block
        parts = [data[i : i + block] for i in range(0, len(data), block)]
        good, bad = (sum(len(packer.compress(part)) for part in parts) for packer in self.packers)
        own = len(self.plain.compress(data))
        difference = (bad - good) / (good + bad + 1)
        shrunk = np.log((own + 20) / (len(data) + 20))
        return difference, shrunk, shrunk * shrunk, difference * shrunk

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that a reader marks each text as good."""
        x = np.array([self.features(text) for text in texts])
        return sigmoid(x @ np.array(self.model.weights[:-1]) + self.model.weights[-1])


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    out = zstandard.ZstdCompressionDict(data)
    out.precompute_compress(level=_LEVEL)
    return out


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 20_000, dictionary_bytes: int = 112_640
) -> QualityModel:
    """Train on labelled texts: half of a bounded sample for the dictionaries, half for the fit.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). At most ``max_rows`` texts of at
    most ``max_chars`` characters are used, however large the tables are. Without
    texts of both kinds there is nothing to learn: every score is then the share of good labels.
    """
    share = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    share = min(max(0.5 if share is None else share, 0.001), 0.999)
    sample = labelled_sample(docs, labels, "quality", max_rows, max_chars)
    blocks = {mark: _blocks([t for t, m in sample if m == mark][::2], 1000) for mark in (0, 1)}
    rest = [pair for mark in (0, 1) for pair in [p for p in sample if p[1] == mark][1::2]]
    if min(len(b) for b in blocks.values()) < 8 or len({mark for _, mark in rest}) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0, 0.0, float(np.log(share / (1 - share)))))
    good, bad = (_train(blocks[mark], dictionary_bytes) for mark in (1, 0))
    scorer = QualityScorer(QualityModel(good, bad, (0.0,) * 5))
    x = np.array([scorer.features(text) for text, _ in rest])
    y = np.array([mark for _, mark in rest])
    prior = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    return QualityModel(good, bad, tuple(fit_logistic(x, y, prior).tolist()))


def _blocks(texts: list[str], size: int) -> list[bytes]:
    return [data[i : i + size] for data in map(str.encode, texts) for i in range(0, len(data), size)]


def _train(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the blocks themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 4), blocks, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text → ``(doc_id, score)``, higher for better text.

    Only the text is looked at. NULL texts count as empty and get the score of an
    empty text; repeated rows and NULL ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityScorer(shared.value)
        for keys, texts in text_groups(batches):
            columns = [pa.array(keys, pa.int64()), pa.array(scorer.scores(texts), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = QualityScorer(shared.value)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(at))
            good = [bool(scorer.scores([text])[0] >= threshold) for text in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
