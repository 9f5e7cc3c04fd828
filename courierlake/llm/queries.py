"""Runnable text jobs: each applies one operator to a whole table and returns a digest of its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm import chat, decontamination, html_text, jaccard_join, language_id, mixing, secret_scan, sharding, token_counts, warc
from courierlake.llm.common import read_table, saved
from courierlake.session import new_work_dir


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and which items leaked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "leaks.n_words",
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and code points of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs)
    return counted.select("doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), size="size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that all hold the same mixture of sources.

    ``law`` names what is kept equal; ``grown_shard`` is null, since one more
    shard would move rows between all of them.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.interleave(saved(docs, "sizes"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of the labels is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits", "found.rejected")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by fixed form, and all spans, candidates included.

    ``n_live`` counts the spans whose string few enough sources have to be live.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = secret_scan.scan(docs)
    fixed = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.FORMS))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.FORMS],
        F.sha2(secret_scan.listed(fixed), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.owners <= secret_scan.MAX_OWNERS)).cast("long").alias("n_live"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each page."""
    return html_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without those that a longer one begins with."""
    return chat.render(read_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of at least 75 % equal five-word shingles connect."""
    return jaccard_join.groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Index of a new web archive of all pages, as read back from its files: what each record holds or refers to."""
    archive = new_work_dir(spark, "archive")
    warc.write(read_table(spark, folder, "pages").select("page_id", "url", "html"), archive)

    def page(record):
        return F.regexp_extract(record, "^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")

    return warc.read(spark, archive).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"), "error"
    )
