"""Each corpus operator applied to the tables of a landing folder, as ``job(spark, root)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm import (cap_filters, exact_copies, language, mixing, near_copies, packing, quality, repeats,
                           secret_parts, url_rules, warc)
from hourvault.session import checkpoint_dir, snapshot

URL_RULES = [
    url_rules.UrlRule(url_rules.BLOCK, "net"),
    url_rules.UrlRule(url_rules.ALLOW, "example.net", "/en/"),
    url_rules.UrlRule(url_rules.BLOCK, "example.com", "/de/"),
    url_rules.UrlRule(url_rules.ALLOW, "org", "/fr/"),
]
#: One source holds a third of all rows; it is a domain of its own and gets a third of the tokens at most.
#: Every known source has its own weight, so a large one can't take the share of the small ones.
MIXTURE = mixing.Mixture(domain_weights={"crawl": 1.0, mixing.OTHER: 2.0},
                         language_weights={"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0, mixing.OTHER: 0.5},
                         source_weights={f"src{n}": 2.0 if n in (1, 2) else 1.0 for n in range(20)} | {mixing.OTHER: 1.0},
                         domains={"src0": "crawl"})


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and report what reading them back gives per page."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, root, "pages"), folder)
    page = F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long")
    return (warc.http_payloads(warc.reassemble(warc.read_records(spark, folder)))
            .select(page.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                    F.expr(r"try_cast(regexp_extract(refers_to, '(-?\\d+)$', 1) AS long)").alias("refers_to"), "whole"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by the allow and block rules."""
    return url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def group_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link near-duplicate vectors of equal labels."""
    return cap_filters.similar_vectors(_table(spark, root, "embeddings"))


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere in the documents."""
    return repeats.remove_repeats(_table(spark, root, "documents"), with_text=False).drop("kept")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Choose documents for 80 % of all tokens by the target mixture, reading small leaves up to four times."""
    return mixing.mix_sources(_table(spark, root, "documents"), MIXTURE, share=0.8, max_epochs=4)


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_copies.near_duplicates(_table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and place secrets and linked credential parts in every document."""
    spans = F.col("spans")

    def of(kind: str):
        return F.filter(spans, lambda s: s["kind"] == secret_parts.KINDS.index(kind))

    strong = F.filter(spans, lambda s: s["kind"] < len(secret_parts.STRONG))
    return secret_parts.scan_secrets(_table(spark, root, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_parts.STRONG),
        F.sha2(secret_parts.spans_text(strong).cast("binary"), 256).alias("base_sha256"),
        secret_parts.spans_text(spans).alias("spans"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a network trained on the labels of those not held out."""
    docs = _table(spark, root, "documents")
    return (language.with_language(docs.select("doc_id", "text"), language.learn_languages(docs))
            .select("doc_id", language.held_out().alias("held_out"), "language.*"))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group equal documents: the lower half of the ids is the history, the upper half comes in new."""
    digests = snapshot(exact_copies.text_digests(_table(spark, root, "documents")))
    return exact_copies.duplicate_groups(*exact_copies.split_by_id(digests)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a machine fitted to the quality labels of those not held out."""
    docs, metadata = _table(spark, root, "documents"), ["n_chars"]
    machine = quality.learn_quality(docs, _table(spark, root, "labels"), ~language.held_out(), metadata=metadata)
    return quality.with_quality(docs, machine, metadata=metadata).select(
        F.col("id").alias("doc_id"), language.held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
