"""Turn a raw document table into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written as Parquet and read again, so a lost executor or a stopped
job costs one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm import exact_copies, language, mixing, near_copies, packing
from hourvault.llm.jobs import MIXTURE
from hourvault.session import checkpoint_dir, snapshot


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are NULL or have no letter, and label all others with the language they are written in.

    The network reads every text, so wrong labels are put right too; labels that it had no text to learn from stay.
    Without any labelled document there is nothing to learn from, and all languages stay NULL.
    """
    net, lettered = language.learn_languages(docs), docs.where(language.has_letter("text"))
    if net is None:
        return lettered
    unlearned = F.when(~F.col("lang").isin(net.languages), F.col("lang"))
    return (language.with_language(lettered, net, into="_language")
            .withColumn("lang", F.coalesce(unlearned, "_language.lang_pred")).select(docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, so that rows which share an id or have none stay apart."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    # written down, so that a repeated task gives the same numbers
    return snapshot(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; the upper half of the rows is looked up in an index of the lower."""
    numbered = _numbered(docs)
    digests = snapshot(exact_copies.text_digests(numbered, "_row"))
    groups = exact_copies.duplicate_groups(*exact_copies.split_by_id(digests))
    dropped = groups.where("NOT kept").select(F.col("id").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    numbered = _numbered(docs)
    dropped = near_copies.near_duplicates(numbered, key="_row").where("NOT kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep nine tenths of all tokens, chosen so that languages and sources come close to their target weights."""
    numbered = _numbered(docs)
    chosen = mixing.mix_sources(numbered, MIXTURE, share=0.9, max_epochs=1, key="_row").select(F.col("doc_id").alias("_row"))
    return numbered.join(chosen, "_row", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens, with their ids, into sequences of 2048."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
