"""A document corpus made into packed training sequences, stage by stage.

Documents without a recognisable language go, then exact copies, then all but
one of each group of near-duplicates. Personal data in what is left gets
pseudonyms, and the texts are packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import mark_copies, with_fingerprint
from ledgerlens.llm.jaccard_join import shingle_components
from ledgerlens.llm.language_id import UNKNOWN, held_out, identify, learn
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.personal_data import pseudonymise
from ledgerlens.llm.storage import quoted, saved, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is found; a missing label is filled in."""
    found = identify(docs, *learn(docs.where(~held_out()))).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*quoted(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_copies(with_fingerprint(docs)).where("kept").select(*quoted(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles.

    Rows that share an id stay if one of them does, as do rows without id.
    """
    groups = shingle_components(docs)
    stays = F.max(F.col("component_id") == F.col("doc_id")).alias("stays")
    dropped = saved(groups.groupBy("doc_id").agg(stays).where("not stays").select("doc_id"), "near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*quoted(docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymise(docs, key).select(*quoted(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; each is written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
