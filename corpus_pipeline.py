"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the ``docs`` of the next one. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.llm.exact_dedup import drop_exact_duplicates
from starboard.llm.mixing import mix_documents
from starboard.llm.packing import pack_documents
from starboard.llm.simhash import drop_near_duplicates
from starboard.llm.tables import read_corpus, stored
from starboard.llm.toxicity import fit_toxicity, with_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic, learned from all labels."""
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return with_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts whose SimHashes are linked."""
    return drop_near_duplicates(docs, width=4, radius=4)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that each source contributes at its target weight."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return pack_documents(docs, with_ids=True)


STAGES = [("toxicity", without_toxic), ("exact duplicates", without_copies),
          ("near duplicates", without_near_copies), ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
