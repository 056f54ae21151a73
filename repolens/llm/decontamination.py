"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units become typed placeholders, other words
lose their case and punctuation. Windows of consecutive template words are looked up by hash among the benchmark's. A match
counts only if its words are equal and its slots are consistent: within one occurrence each value in the question must
always correspond to the same value in the text, and no two to the same.

Short items and windows of mostly slots would match any text of their shape. They are looked up by their exact
words instead, and so is text in scripts without blanks, where every character is a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from repolens.llm.batches import text_groups

# Units after which a quantity is the same question.
_UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg ton tons ounce ounces pound pounds ml l litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros percent % $ € £ degrees celsius fahrenheit kmh mph km/h m/s".split()
)
_EDGES = ".,;:!?\"'()[]{}«»“”‘’…*#&"
# Thai, Lao, Burmese, Khmer, kana and Han, with their punctuation.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff"
_HAS_UNSPACED, _PIECES = re.compile(f"[{_UNSPACED}]"), re.compile(f"[{_UNSPACED}]|[^\\s{_UNSPACED}]+")
_MAX_WORDS = 400_000  # remembered per task process
LEAKS = "doc_id long, item_id long, share double, slots map<string, string>"


def placeholder(word: str) -> str:
    """The template form of a word: ``<num>``, ``<unit>``, ``<name>`` or the bare word in lower case."""
    bare = word.strip(_EDGES) or word
    if any(c.isdigit() for c in bare):
        return "<num>"
    if bare.lower() in _UNITS:
        return "<unit>"
    return "<name>" if bare[0].isupper() else bare.lower()


def bare_word(word: str) -> str:
    """The word itself without punctuation around it."""
    return word.strip(_EDGES) or word


def exact_words(text: str) -> list[str]:
    """Words between blanks; in scripts without blanks, characters."""
    return _PIECES.findall(text) if not text.isascii() and _HAS_UNSPACED.search(text) else text.split()


class Templates:
    """Template words of texts as hashes, each distinct word worked out once."""

    def __init__(self, form: Callable[[str], str] = placeholder) -> None:
        self.form, self.known = form, {}

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.known) > _MAX_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(self.form(word)) | 1
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` words."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return total


def _usable(words: list[str], size: int) -> list[int]:
    """Where the windows start that a template can tell from chance: of four words and more, at most half of them slots."""
    width, forms = min(size, len(words)), [placeholder(word) for word in words]
    starts = range(len(words) - width + 1) if width >= 4 else ()
    return [j for j in starts if sum(f[0] != "<" for f in forms[j : j + width]) * 2 >= width]


def needs_exact(text: str, size: int) -> bool:
    """Whether templates cannot serve the whole item."""
    words = text.split()
    return bool(words) and (exact_words(text) != words or len(_usable(words, size)) < max(len(words) - size, 0) + 1)


class BenchmarkIndex:
    """The windows of a block of benchmark items, sorted by hash: as templates, or with ``exact`` by their words."""

    def __init__(self, items: list[tuple[int, str]], size: int, exact: bool = False):
        self.size, self.items, self.form = size, [], bare_word if exact else placeholder
        templates, parts = Templates(self.form), defaultdict(list)
        for item_id, text in items:
            words = exact_words(text) if exact else text.split()
            width = min(size, len(words))
            usable = list(range(len(words) - width + 1)) if exact else _usable(words, size)
            if not words or not usable:
                continue
            hashes = _windows(templates(words), width)
            parts[width].append((hashes[usable], np.full(len(usable), len(self.items)), np.array(usable)))
            self.items.append((item_id, words, [self.form(word) for word in words], len(usable)))
        self.tables = {}
        for width, found in parts.items():
            hashes, item, at = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(hashes, kind="stable")
            self.tables[width] = (hashes[order], item[order], at[order])

    def leaks(self, words: list[str], hashes: np.ndarray, min_share: float) -> Iterator[tuple[int, float, dict[str, str]]]:
        """Items of which the text holds at least ``min_share`` of the windows, with the slots' values."""
        matches = defaultdict(list)
        for width, (table, item, at) in self.tables.items():
            windows = _windows(hashes, width)
            first = np.searchsorted(table, windows)
            hits = np.nonzero(table[np.minimum(first, len(table) - 1)] == windows)[0]
            for i in hits.tolist():
                k = int(first[i])
                while k < len(table) and table[k] == windows[i]:
                    matches[int(item[k])].append((int(at[k]), i, width))
                    k += 1
        for number, found in matches.items():
            item_id, asked, forms, total = self.items[number]
            if len({j for j, _, _ in found}) < min_share * total:
                continue
            seen, slots = self._best_occurrence(found, asked, forms, words, min_share * total)
            if seen >= min_share * total:
                yield item_id, seen / total, slots

    def _best_occurrence(self, found, asked, forms, words, least: float) -> tuple[int, dict[str, str]]:
        """The most windows of an item that one occurrence holds with consistent slots, and the slots' values.

        Windows of one occurrence lie equally far into the text and into the item, but for words put in or left out. So
        each shift between the two is tried with slots of its own, nearer shifts first. An item whose
        parts are scattered over the text is tried last, as one occurrence.
        """
        found.sort(key=lambda match: (match[1] - match[0], match[0]))
        shifts = [i - j for j, i, _ in found]
        every, best = len({j for j, _, _ in found}), (0, {})
        for shift in [*dict.fromkeys(shifts), None]:
            if best[0] == every or shift is None and best[0] >= least:
                break
            if shift is None:
                near = sorted(found)
            else:
                near = found[bisect_left(shifts, shift - len(asked)) : bisect_right(shifts, shift + len(asked))]
                if len(near) < least or len(near) <= best[0]:
                    continue
                near.sort(key=lambda match: (abs(match[1] - match[0] - shift), match[0]))
            seen, there, back = set(), {}, {}
            for j, i, width in near:
                if j not in seen and self._consistent(asked[j : j + width], forms[j : j + width], words[i : i + width], there, back):
                    seen.add(j)
            if len(seen) > best[0]:
                best = len(seen), there
        return best

    def _consistent(self, asked, forms, words, there: dict[str, str], back: dict[str, str]) -> bool:
        """Whether the window's words are equal and its slots agree with those before; if so they are added."""
        new = {}
        for ours, form, word in zip(asked, forms, words):
            if self.form(word) != form:
                return False
            if self.form is placeholder and form[0] == "<" and form != "<unit>":
                ours, word = ours.strip(_EDGES), word.strip(_EDGES)
                if new.get(ours, there.get(ours, word)) != word or back.get(word, ours) != ours:
                    return False
                new[ours] = word
        there.update(new)
        back.update({word: ours for ours, word in new.items()})
        return True


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5, block_chars: int = 20_000_000
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains → ``(doc_id, item_id, share, slots)``.

    ``share`` is the part of the item's windows found with consistent slots, at least ``min_share``; ``slots`` maps
    the question's numbers and names to the document's. Items of fewer than four words, windows mostly of slots and text
    without blanks are found by their exact words only, with no slots; an item of one word is in every document that has the
    word. NULL texts count as empty, repeated rows are searched each.

    The items go to the tasks in blocks of about ``block_chars`` characters, every block against all
    documents, so a task's memory does not depend on the benchmark's size.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, items.where(part == i).dropDuplicates(), window, min_share) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, block: DataFrame, window: int, min_share: float) -> DataFrame:
    rows = [(row["item_id"], row["text"]) for row in block.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, templates = BenchmarkIndex(shared.value, window), Templates()
        rest = [(item_id, text) for item_id, text in shared.value if needs_exact(text, window)]
        exact, spelt = BenchmarkIndex(rest, window, exact=True), Templates(bare_word)
        for keys, texts in text_groups(batches):
            found = []
            for key, text in zip(keys, texts):
                words = text.split()
                leaks = list(index.leaks(words, templates(words), min_share))
                if rest:
                    words, known = exact_words(text), {item_id for item_id, _, _ in leaks}
                    leaks += [leak for leak in exact.leaks(words, spelt(words), min_share) if leak[0] not in known]
                found += [(key, item_id, share, list(slots.items())) for item_id, share, slots in leaks]
            columns = zip(*found) if found else ([], [], [], [])
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.map_(pa.string(), pa.string())]
            arrays = [pa.array(list(column), kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "share", "slots"])

    return docs.select("doc_id", "text").mapInArrow(search, LEAKS)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns as they were, rows without an id stay."""
    leaked = find_leaks(docs, benchmark, window, min_share).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
