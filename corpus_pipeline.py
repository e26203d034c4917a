"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes all documents that its predecessor kept and returns those that go
on, with the columns of ``documents``; the last returns the token files' contents.
Between stages the documents are written as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from changelake.llm.decontaminate import benchmark_passages
from changelake.llm.jaccard_join import similar_components
from changelake.llm.jobs import tokenizer_json
from changelake.llm.language_id import fit_languages, identify_languages
from changelake.llm.scratch import saved
from changelake.llm.source_mix import mixed_documents
from changelake.llm.token_files import read_checksums, token_folder, write_tokens


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labels name; those without any letter go."""
    return identify_languages(docs, fit_languages(docs)).where("lang_pred != 'und'").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (5-word shingles, Jaccard 0.8 or more): the one with the smallest id.

    Documents without an id cannot be compared and stay; rows that repeat an id with the same text leave one.
    """
    found = similar_components(docs, width=5, percent=80).where("doc_id is not null and doc_id != component_id")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns).distinct()


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep_rows=True)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix of sources; a document may stand in it up to twice."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token files and return each document's place, length and checksum in them."""
    shards = write_tokens(docs, token_folder(spark), tokenizer_json(), end_id=1, by_word=True)
    return read_checksums(shards, docs.schema["doc_id"].dataType)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmark_text),
    ("source mix", weighted_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k < len(STAGES) - 1:
            docs = saved(docs, f"stage-{k + 1}")
    return docs
