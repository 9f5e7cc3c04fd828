"""Token counts of whole texts under a unigram model, with the work shared between words.

Texts are split into pre-tokens (words with their leading space, numbers,
runs of signs).  The distinct new pre-tokens of some texts form a trie, which is
walked once in sorted order: the forward scores of a prefix are computed for
the first word that has it and reused by all others.  Each word's count is
stored where it ends, and a text's count is the sum over its words.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The split of byte-level vocabularies: contractions, words, numbers, signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Most pieces that are sent to every task.
MAX_PIECES = 1_000_000

# Texts whose words are held at the same time, and words whose counts are kept for later texts.
TEXTS_AT_ONCE = 500
MAX_KNOWN = 1_000_000

# Longer pre-tokens are rarely met again, and not kept.
LONGEST_KNOWN = 100


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces and their scores from a rank file (``base64 rank`` per line).

    Such files hold no probabilities, so a piece gets the logarithm of its
    share under Zipf's law: the piece of rank r is used 1 / (r + 1) times as
    often as the first.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    if len(ranks) > MAX_PIECES:
        raise ValueError(f"{path} has more than {MAX_PIECES} pieces")
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


def count_pieces(words: Iterable[bytes], pieces: dict[bytes, float]) -> dict[bytes, int]:
    """Number of pieces on the best path of each distinct word; of equal paths the shorter one counts.

    A byte that no piece covers counts as one piece with a very low score.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10.0
    score, count = [0.0], [0]
    counts: dict[bytes, int] = {}
    last = b""
    find = pieces.get
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((last, word)))
        del score[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, n = score[end - 1] + unknown, count[end - 1] + 1
            for start in range(max(0, end - longest), end):
                own = find(word[start:end])
                if own is not None:
                    own += score[start]
                    if own > best or (own == best and count[start] < n - 1):
                        best, n = own, count[start] + 1
            score.append(best)
            count.append(n)
        counts[word] = count[-1]
        last = word
    return counts


def _counter(shared: Broadcast, pattern: str):
    """A column function that counts the pieces of each text."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = shared.value, regex.compile(pattern)
        known: dict[str, int] = {}
        for texts in batches:
            totals: list[int] = []
            for part in range(0, len(texts), TEXTS_AT_ONCE):
                words = [split.findall(text.as_py() or "") for text in texts[part : part + TEXTS_AT_ONCE]]
                new = {word: word.encode("utf-8", "surrogatepass") for word in set().union(*words).difference(known)}
                if len(known) > MAX_KNOWN:
                    known = {}
                    new = {word: word.encode("utf-8", "surrogatepass") for word in set().union(*words)}
                counts = count_pieces(new.values(), pieces)
                known.update((word, counts[code]) for word, code in new.items())
                totals += [sum(map(known.__getitem__, own)) for own in words]
                for word in new:
                    if len(word) > LONGEST_KNOWN:
                        del known[word]
            yield pa.array(totals, pa.int64())

    return F.arrow_udf(count, LongType())


def token_count(spark: SparkSession, text: Column, pieces: dict[bytes, float], pattern: str = PRE_TOKENS) -> Column:
    """Number of tokens of each whole text; 0 for a null or empty one."""
    return _counter(spark.sparkContext.broadcast(pieces), pattern)(text)


def with_token_counts(docs: DataFrame, path: str | None = None, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; a column called ``name`` is replaced.

    ``path`` names the rank file; by default it is the many-language one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.withColumn(name, token_count(docs.sparkSession, F.col(text), read_pieces(path)))
