"""Removal of benchmark passages from training text with a generalised suffix automaton.

The automaton of all test items tells, after each word of a text, the length
of the longest run of words that ends there and occurs in some item.  A run of
``window`` words or more, or a whole shorter item, is a hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from courierlake.llm.common import free_name

WINDOW = 10

# Words of the shortest test item that is cut out of a text.  Shorter ones, such as "yes" or "New York", are part of clean text too.
LEAST_ITEM = 3

# Words of test items held by one automaton (about 50 MB); more items make more automata.
BLOCK_WORDS = 100_000

# Lower-cases A-Z and turns the other ASCII characters, except digits and letters, into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

_SPAN = StructType()
for _name in ("start", "end", "first", "last", "whole"):
    _SPAN = _SPAN.add(_name, IntegerType())
LEAKS = StructType().add("n_words", LongType()).add("spans", ArrayType(_SPAN)).add("items", ArrayType(StringType()))


def words(text: str | None) -> list[bytes]:
    """Normalised words: runs of ASCII digits and lower-cased letters and of all non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item_words in items:
            state = 0
            for word in item_words:
                state = self._extend(state, word)
        self.owners: list[set[str]] = [set() for _ in self.link]
        self.ends: dict[int, list[tuple[int, str]]] = {}
        for item, item_words in items:
            state = 0
            for word in item_words:
                state = self.moves[state][word]
                self.owners[state].add(item)
            if item_words:
                self.ends.setdefault(state, []).append((len(item_words), item))
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # What ends with a run also ends with the run's suffixes.
        for state in reversed(by_length):
            self.owners[self.link[state]] |= self.owners[state]
        # The nearest state on the way of suffix links at which whole items end.
        self.ends_up = [0] * len(self.link)
        for state in by_length:
            self.ends_up[state] = state if state in self.ends else self.ends_up[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        moves, link, length = self.moves, self.link, self.length
        known = moves[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state({}, 0, length[last] + 1)
            while last >= 0 and word not in moves[last]:
                moves[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = moves[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        split = self._state(dict(moves[known]), link[known], length[last] + 1)
        link[known] = split
        while last >= 0 and moves[last].get(word) == known:
            moves[last][word] = split
            last = link[last]
        if new is None:
            return split
        link[new] = split
        return new

    def _state(self, moves: dict[bytes, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def matches(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges ``[start, end)`` covered by windows, merged and ascending, and the items they come from."""
        spans, items = self.passages(text_words)
        return [(start, end) for start, end, _ in spans], items

    def passages(self, text_words: list[bytes]) -> tuple[list[tuple[int, int, int]], set[str]]:
        """The same, with the length of the longest item that lies in each range as a whole (0 if none does)."""
        moves, link, length, window, ends_up = self.moves, self.link, self.length, self.window, self.ends_up
        spans: list[tuple[int, int, int]] = []
        items: set[str] = set()
        state, run = 0, 0
        for at, word in enumerate(text_words):
            ahead = moves[state].get(word)
            if ahead is None:
                while state and ahead is None:
                    state = link[state]
                    ahead = moves[state].get(word)
                if ahead is None:
                    run = 0
                    continue
                run = length[state]
            state = ahead
            run += 1
            hit = whole = 0
            if run >= window:
                hit, up = window, state
                while length[link[up]] >= window:
                    up = link[up]
                items |= self.owners[up]
            up = ends_up[state]
            while up:
                for size, item in self.ends[up]:
                    if run >= size:
                        whole = max(whole, size)
                        items.add(item)
                up = ends_up[link[up]]
            if hit := max(hit, whole):
                start = at + 1 - hit
                while spans and spans[-1][1] >= start:
                    before, _, longest = spans.pop()
                    start, whole = min(start, before), max(whole, longest)
                spans.append((start, at + 1, whole))
        return spans, items


def _item_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Test items with their words, in blocks of about ``block_words`` words; one block is on the driver at a time."""
    block, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), text).toLocalIterator():
        item_words = words(row[1])
        if item_words:
            block.append((row[0] or "", item_words))
            size += len(item_words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block or size == 0:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add column ``leaks``: ``n_words``, the hit ``spans`` and the sorted ids of the ``items`` found in each text.

    A span has the range of its words (``start``, ``end``) and of its code
    points (``first``, ``last``), ends exclusive, and the words of the longest
    item that it holds as a ``whole`` (0 if none).  A null or empty text has no
    words and no hits; a null item id counts as the empty string; equal items
    are all reported.  A column called ``leaks`` is replaced.  Items go to the
    tasks in blocks of bounded size, each of which reads every text once.
    """
    kept = [c for c in docs.columns if c.lower() != "leaks"]
    found = docs.select(*kept)
    blocks = []
    for number, block in enumerate(_item_blocks(benchmark, item, item_text, block_words)):
        shared = docs.sparkSession.sparkContext.broadcast((block, window))
        blocks.append(free_name(docs, f"_leaks_{number}"))
        found = found.withColumn(blocks[-1], _matcher(shared)(F.col(text)))
    if len(blocks) == 1:
        return found.withColumnRenamed(blocks[0], "leaks")
    merged = F.struct(
        F.col(blocks[0]).n_words.alias("n_words"),
        _union(F.array_sort(F.flatten(F.array(*[F.col(b).spans for b in blocks])))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(b)["items"] for b in blocks])))).alias("items"),
    )
    return found.select(*kept, merged.alias("leaks"))


def _union(spans: Column) -> Column:
    """Joins sorted spans whose word ranges overlap or touch."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(
            last.start.alias("start"), F.greatest(last.end, span.end).alias("end"),
            last.first.alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
            F.greatest(last.whole, span.whole).alias("whole"),
        )
        grown = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        return F.when(last.end >= span.start, grown).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def _matcher(shared: Broadcast):
    """A column function that runs texts through the automaton of the broadcast items."""

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ItemAutomaton(*shared.value)
        for texts in batches:
            yield pa.array([_leaks(automaton, text.as_py()) for text in texts], to_arrow_type(LEAKS))

    # Declared so that a filter on the result doesn't make Spark read each text twice.
    return F.arrow_udf(match, LEAKS).asNondeterministic()


def _leaks(automaton: ItemAutomaton, text: str | None) -> dict:
    text_words = words(text)
    hits, items = automaton.passages(text_words)
    at = [m.span() for m in _WORD.finditer(text)] if hits else []
    spans = [{"start": a, "end": b, "first": at[a][0], "last": at[b - 1][1], "whole": whole} for a, b, whole in hits]
    return {"n_words": len(text_words), "spans": spans, "items": sorted(items)}


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", max_words: int = WINDOW - 1, max_share: float = 0.5,
    least_item: int = LEAST_ITEM, **options,
) -> DataFrame:
    """Cut benchmark passages of more than ``max_words`` words, and whole items of ``least_item`` words or more, out of the texts.

    A shorter item that touches such a passage is cut with it.  A text of which
    more than ``max_share`` of the words are hit is dropped whole.  All other
    rows stay, with their columns; texts without such a passage, null ones
    included, are unchanged.
    """
    found = find_leaks(docs, benchmark, text, **options)
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    cut_spans = F.reverse(F.filter("leaks.spans", lambda s: (s.end - s.start > max_words) | (s.whole >= least_item)))
    cut = F.aggregate(
        cut_spans, F.col(text),
        lambda t, s: F.concat(F.substring(t, F.lit(1), s.first), F.substring(t, s["last"] + 1, F.length(t))),
    )
    return found.where(hit <= max_share * F.col("leaks.n_words")).withColumn(text, cut).drop("leaks")
