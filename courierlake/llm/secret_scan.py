"""Secrets in text, told apart by who else has them.

Credentials of three fixed forms are always reported.  Other strings that look
random are only candidates: samples from documentation are copied between many
owners, while a live credential stays with its owner.  So the hash of each
string is counted over the whole corpus by owner and repository, and a
candidate that many owners have is reported as copied, not as live.  Everything runs on Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlake.llm.common import free_name, saved

# Forms that are always reported, in their order: pattern, group with the secret, its least length.
# A shorter run of the last two can't be part of a longer one, so their patterns ask for the length at once.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Candidates: runs of 20 characters or more that mix digits with small and capital letters.
CANDIDATE, COPIED = "live", "copied"
CANDIDATES = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}"

# Spans that are added to one list before lists are joined.
SPANS_AT_ONCE = 128

# Owners that may have a live string.  Texts are copied, and their credentials with them, so a few owners don't make a sample.
MAX_OWNERS = 10


def _spans(text: Column, found: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The strings ``found`` by ``pattern`` as spans in code points; the pieces between them give their places."""
    empty = F.expr("CAST(array() AS array<struct<start: int, kind_no: int, kind: string, end: int, hash: bigint>>)")
    number = [*FORMS, CANDIDATE].index(kind)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["piece"])
        end = start + F.length(pair["found"])
        secret = F.regexp_extract(pair["found"], pattern, group) if group else pair["found"]
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(secret).alias("hash")
        )
        spans = F.when(F.length(secret) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_part(pairs: Column, done: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(pairs, first + 1, F.lit(SPANS_AT_ONCE)), F.struct(done["at"].alias("at"), empty.alias("spans")), add)
        return F.transform(F.array(own), lambda o: F.struct(o["at"].alias("at"), F.concat(done["parts"], F.array(o["spans"])).alias("parts")))[0]

    def joined(pairs: Column) -> Column:
        # Adding to an array copies it, so long lists are built from parts.
        firsts = F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(SPANS_AT_ONCE))
        start = F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("parts"))
        return F.aggregate(firsts, start, lambda done, first: add_part(pairs, done, first), lambda done: F.flatten(done["parts"]))

    pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(pieces, found, lambda p, f: F.struct(p.alias("piece"), f.alias("found")))
    # Evaluated for found strings only: the sequence of an empty array would run backwards.
    spans = F.transform(F.array(pairs), joined)[0]
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def scan(docs: DataFrame, text: str = "text", repository: str = "source", owner: Column | None = None, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Replace ``text`` by ``secrets``: its spans, sorted by start and then by kind.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    and ``owners`` and ``repositories`` that have the same string.  A string is
    live-looking if it has at most ``max_owners`` owners; other candidates are
    of the kind ``copied``.  Those within a span of a fixed form are left out.
    ``owner`` is by default the part of ``repository`` before the first slash;
    null counts as an owner.  A null or empty text has no spans.  All rows stay,
    repeated ones too; a column called ``secrets`` is replaced.
    """
    forms = FORMS | {CANDIDATE: (CANDIDATES, 0, 20)}
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "secrets")]
    row, spans, repo, own = (free_name(docs, x) for x in ("_row", "_spans", "_repository", "_owner"))
    found = docs.withColumns({f"{row}_{k}": F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(p), F.lit(0)) for k, (p, _, _) in forms.items()})
    each = found.withColumns({f"{row}_{k}": _spans(F.col(text), F.col(f"{row}_{k}"), k, *form) for k, form in forms.items()})
    fixed = F.concat(*[F.col(f"{row}_{k}") for k in FORMS])
    others = F.filter(f"{row}_{CANDIDATE}", lambda c: ~F.exists(spans, lambda s: (s.start <= c.start) & (c.end <= s.end)))
    # Written once, so that texts are searched once and row numbers stay what they are.
    scanned = saved(
        each.withColumn(spans, fixed).select(
            *kept,
            F.concat(spans, others).alias(spans),
            F.monotonically_increasing_id().alias(row),
            F.col(repository).cast("string").alias(repo),
            (F.substring_index(F.col(repository).cast("string"), "/", 1) if owner is None else owner).alias(own),
        ),
        "secrets",
    )
    strings = scanned.select(row, repo, own, F.explode(spans).alias("span"))
    # Repositories belong to one owner, so their counts per owner add up; no step gathers a string's rows.
    owners = (
        strings.select(F.col("span.hash").alias("hash"), own, repo).distinct()
        .groupBy("hash", own).agg(F.count("*").alias("n"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    kind = F.when((F.col("span.kind") == CANDIDATE) & (F.col("owners") > max_owners), COPIED).otherwise(F.col("span.kind")).alias("kind")
    judged = (
        strings.join(owners, F.col("span.hash") == F.col("hash"))
        .groupBy(row)
        .agg(F.array_sort(F.collect_list(F.struct("span.start", "span.kind_no", kind, "span.end", "owners", "repositories"))).alias("secrets"))
    )
    none = F.expr("CAST(array() AS array<struct<start: int, kind_no: int, kind: string, end: int, owners: bigint, repositories: bigint>>)")
    return scanned.join(judged, row, "left").select(*kept, F.coalesce("secrets", none).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
