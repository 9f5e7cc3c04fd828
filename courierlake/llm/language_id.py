"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of four-character sequences.  A text is assigned to
the language whose model needs the fewest bits per character, and rejected if
even that one needs clearly more than it does for texts of its own language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

ORDER = 4
UNKNOWN = "und"

# Characters of labelled text, per language, that a model is fitted on (about; whole texts are drawn).
TRAINING_CHARS = 2_000_000
# The same for the texts that calibrate the rejection.
CALIBRATION_CHARS = 500_000

# Share of a language's calibration texts that set its limit; up to as many as the others may have a wrong label.
TRUSTED = 0.95
# Least deviation that the limit allows for.  Three times it is well under the 36 and more that texts
# of 25 characters or more in other languages have, and above nearly all texts of the own language.
LEAST_DEVIATION = 8.0

# Characters scored at the same time; bounds the memory of a task.
_BLOCK = 1 << 19

PREDICTION = StructType().add("language", StringType()).add("score", DoubleType()).add("bits", DoubleType()).add("rejected", BooleanType())


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def normalise(text: str) -> np.ndarray:
    """Code points of the lower-cased text with one space for each run of other characters than letters.

    Starts with ``ORDER - 1`` spaces as the first history; empty if there is no letter.  Characters
    beyond the 65,536 of the basic plane count as one and the same.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, dtype=np.uint64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.concatenate((np.full(ORDER - 1, 32), np.where(letter, np.minimum(points, 0xFFFF), 32)[kept])).astype(np.uint64)


def _keys(points: np.ndarray) -> np.ndarray:
    """Key of each sequence of ``ORDER`` characters, 16 bits a character."""
    keys = points[: len(points) - ORDER + 1].copy()
    for ahead in range(1, ORDER):
        keys <<= np.uint64(16)
        keys |= points[ahead : len(points) - ORDER + 1 + ahead]
    return keys


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits by key and language, 0 for unknown keys, and the places of these."""
    known, bits = table
    at = np.searchsorted(known, keys)
    missing = np.flatnonzero(known.take(at, mode="clip") != keys)
    found = bits.take(at, axis=0, mode="clip")
    found[missing] = 0
    return found, missing


def _evidence(length: np.ndarray) -> np.ndarray:
    """How much the mean over a text of this length says: chance falls with the root, then topic and style remain."""
    return np.sqrt(np.minimum(length, 200))


@dataclass
class LanguageModels:
    """Models of all languages over shared sorted key arrays, and the limits of rejection."""

    languages: list[str]
    characters: int = 0
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # by order: keys, bits by language
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # by order: keys, backoff bits
    normal: np.ndarray | None = None  # bits per character of a language's own texts
    limit: np.ndarray | None = None  # most bits above that, times the evidence of the length

    @classmethod
    def fit(cls, languages: list[str], keys: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """Sequence ``keys`` were seen ``counts`` times in the language numbered ``language``."""
        model = cls(languages, len(np.unique(keys & np.uint64(0xFFFF))) + 1)
        grams, at = np.unique(keys, return_inverse=True)
        seen = np.zeros((len(grams), len(languages)))
        np.add.at(seen, (at, language), counts)
        levels = [(grams, seen)]
        for order in range(ORDER - 1, 0, -1):
            # Lower orders count in how many different characters a sequence follows.
            grams, at = np.unique(levels[0][0] & np.uint64((1 << 16 * order) - 1), return_inverse=True)
            follows = np.zeros((len(grams), len(languages)))
            np.add.at(follows, at, levels[0][1] > 0)
            levels.insert(0, (grams, follows))
        below_keys, below = np.zeros(1, dtype=np.uint64), np.full((1, len(languages)), 1 / model.characters)
        for order, (grams, seen) in enumerate(levels, 1):
            once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
            discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
            contexts, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            known = total > 0
            backoff = np.where(known, discount * kinds / np.maximum(total, 1), 1.0)
            suffix = np.searchsorted(below_keys, grams & np.uint64((1 << 16 * (order - 1)) - 1))
            share = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + backoff[at] * below[suffix]
            model.grams.append((grams, -np.log2(share).astype(np.float32)))
            model.contexts.append((contexts, -np.log2(backoff).astype(np.float32)))
            below_keys, below = grams, share
        return model

    def _bits(self, points: np.ndarray) -> np.ndarray:
        """Bits that each model needs for each character after the first history."""
        keys = _keys(points)
        bits, missing = _look_up(self.grams[-1], keys)
        keys = keys[missing]
        # Sequences that no language has back off to a shorter history, at a cost if the history is known.
        for order in range(ORDER, 1, -1):
            backoff, _ = _look_up(self.contexts[order - 1], keys >> np.uint64(16))
            keys &= np.uint64((1 << 16 * (order - 1)) - 1)
            shorter, left = _look_up(self.grams[order - 2], keys)
            bits[missing] += backoff + shorter
            missing, keys = missing[left], keys[left]
        bits[missing] += self.contexts[0][1][0] + math.log2(self.characters)
        return bits

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by text and language, and the number of characters (0 without a letter)."""
        sizes = np.zeros(len(texts), dtype=np.int64)
        bits = np.zeros((len(texts), len(self.languages)))
        block: list[np.ndarray] = []
        rows: list[int] = []
        held = 0
        for row, text in enumerate(texts):
            points = normalise(text or "")
            for start in range(0, max(len(points) - ORDER + 1, 0), _BLOCK):
                part = points[start : start + _BLOCK + ORDER - 1]
                block.append(part)
                rows.append(row)
                held += len(part)
                if held >= _BLOCK:
                    self._add(block, rows, bits, sizes)
                    block, rows, held = [], [], 0
        if block:
            self._add(block, rows, bits, sizes)
        return bits / np.maximum(sizes, 1)[:, None], sizes

    def _add(self, block: list[np.ndarray], rows: list[int], bits: np.ndarray, sizes: np.ndarray) -> None:
        lengths = np.array([len(b) for b in block])
        starts = np.cumsum(lengths) - lengths
        # Sequences that reach from one text into the next belong to neither.
        own = lengths - ORDER + 1
        each = self._bits(np.concatenate((*block, np.full(1, 32, dtype=np.uint64))))
        sums = np.add.reduceat(each, np.stack((starts, starts + own), axis=1).ravel(), axis=0, dtype=np.float64)
        np.add.at(bits, rows, sums[::2])
        np.add.at(sizes, rows, own)

    def calibrate(self, texts: list[str], language: np.ndarray) -> None:
        """Set what is normal for each language, and limits that its texts don't come near; single texts with a wrong label move neither."""
        bits, sizes = self.cross_entropy(texts)
        self.normal, self.limit = np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)
        for number in range(len(self.languages)):
            own = (language == number) & (sizes > 0)
            if own.any():
                of, length = bits[own, number], sizes[own]
                order = np.argsort(of)
                below = np.cumsum(length[order])
                self.normal[number] = of[order[np.searchsorted(below, below[-1] / 2)]]
                deviation = np.quantile((of - self.normal[number]) * _evidence(length), TRUSTED, method="lower")
                self.limit[number] = 3 * max(LEAST_DEVIATION, deviation)

    def predict(self, texts: list[str | None]) -> list[dict]:
        """The language of each whole text, with its share of belief, bits per character and rejection."""
        nothing = {"language": UNKNOWN, "score": 0.0, "bits": None, "rejected": True}
        if not self.languages:
            return [nothing for _ in texts]
        bits, sizes = self.cross_entropy(texts)
        best = bits.argmin(1)
        rows = np.arange(len(texts))
        least = bits[rows, best]
        # Neighbouring characters say nearly the same, so a text counts as a few independent ones.
        belief = 1 / np.exp2((least[:, None] - bits) * np.minimum(sizes, 64)[:, None] / 4).sum(1)
        normal, limit = (np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)) if self.normal is None else (self.normal, self.limit)
        far = (least - normal[best]) * _evidence(sizes) > limit[best]
        return [
            {"language": self.languages[b], "score": float(p), "bits": float(h), "rejected": bool(r)} if n else nothing
            for b, p, h, r, n in zip(best, belief, least, far, sizes)
        ]


def _sample(labelled: DataFrame, text: str, language: str, chars: int, seed: int) -> DataFrame:
    """Whole texts drawn by hash, about ``chars`` characters of each language."""
    totals = labelled.groupBy(language).agg(F.sum(F.length(text)).alias("_total"))
    draw = F.xxhash64(F.lit(seed), *labelled.columns) / F.lit(2.0**64) + 0.5
    return labelled.join(F.broadcast(totals), language).where(draw * F.col("_total") < chars).select(language, text)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", chars: int = TRAINING_CHARS, calibration_chars: int = CALIBRATION_CHARS) -> LanguageModels:
    """Fit and calibrate the models on bounded samples of the labelled texts.

    Rows with a null text or language are ignored.  The sequences are counted
    by Spark; only the distinct ones of the sample reach the driver.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                points = normalise(value.as_py())
                if len(points):
                    by_language.setdefault(name, []).append(_keys(points))
            for name, windows in by_language.items():
                keys, counts = np.unique(np.concatenate(windows), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["language", "key", "n"])

    sample = _sample(labelled, text, language, chars, 1)
    rows = sample.mapInArrow(count, "language string, key bigint, n bigint").groupBy("language", "key").agg(F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return LanguageModels([])
    names = rows["language"].to_pylist()
    languages = sorted(set(names))
    number = {name: i for i, name in enumerate(languages)}
    model = LanguageModels.fit(languages, rows["key"].to_numpy().view(np.uint64), np.array([number[n] for n in names]), rows["n"].to_numpy())
    held = _sample(labelled, text, language, calibration_chars, 2).where(F.col(language).isin(languages)).collect()
    model.calibrate([r[1] for r in held], np.array([number[r[0]] for r in held], dtype=np.int64))
    return model


def predict(docs: DataFrame, model: LanguageModels, text: str = "text") -> Column:
    """Prediction for each whole text: ``language``, ``score`` from 0 to 1, ``bits`` per character, ``rejected``.

    A null text, or one without a letter, is of the unknown language with
    score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for start in range(0, len(texts), 500):
                found += shared.value.predict(texts[start : start + 500].to_pylist())
            yield pa.array(found, pa.struct([("language", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("rejected", pa.bool_())]))

    # Declared so that a filter on the result doesn't make Spark score each text twice.
    return F.arrow_udf(run, PREDICTION).asNondeterministic()(F.col(text))
