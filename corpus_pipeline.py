"""From raw documents to packed training sequences.

Toxic documents go, repeated passages stay once, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the rest is packed into
sequences. Each stage is written before the next reads it, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepanel.llm import line_chunks, near_duplicates, source_mixing, token_packing, toxicity
from lodgepanel.llm.tables import read_table, written

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored as toxic go; the labels of the data folder are learned from."""
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document has are taken out of the later ones."""
    return line_chunks.remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that agree in 80 percent of their five-word shingles, the first stays."""
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeat as often as the target weight of their source asks for."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents, with token ids and places in the training sequences."""
    return token_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
