"""Named corpus jobs over a folder of tables: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.decontaminate import benchmark_passages
from changelake.llm.fill_in_middle import fill_in_middle, restored_text
from changelake.llm.jaccard_join import similar_components
from changelake.llm.language_id import fit_languages, identify_languages
from changelake.llm.line_dedup import drop_common_lines
from changelake.llm.page_text import extract_text
from changelake.llm.prefix_trie import ending_digests, prefix_trie
from changelake.llm.private_data import KINDS, private_spans, spans_text
from changelake.llm.quality_rules import quality_rules, ratio_weights
from changelake.llm.repeated_passages import repeated_passages
from changelake.llm.source_mix import mix_sources
from changelake.llm.token_files import read_checksums, token_folder, write_tokens
from changelake.llm.warc_bundle import bundle_folder, read_records, write_bundles


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of texts that are near copies (4-word shingles, Jaccard 0.85 or more)."""
    return similar_components(_table(spark, data_dir, "documents"))


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default that of the setting TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and read each document's place, length and checksum back."""
    docs = _table(spark, data_dir, "documents")
    return read_checksums(write_tokens(docs, token_folder(spark), tokenizer_json(), end_id=1, by_word=True), docs.schema["doc_id"].dataType)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web-archive bundles and read the records back."""
    index = write_bundles(_table(spark, data_dir, "pages"), bundle_folder(spark))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common with another document."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from labelled documents outside a held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    models = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), models).select("doc_id", "held_out", "lang_pred", "score")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the exact rules' spans, and all spans."""
    found = private_spans(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(spans_text(F.col("exact")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("exact", "added"))).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document; documents labelled good and not toxic are the trusted target."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    # the ids grow with the corpus, so they are not broadcast; hashing them spares sorting the texts
    trusted = docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi")
    return quality_rules(docs, ratio_weights(docs, trusted))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place."""
    return benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening that conversations share or have alone, with its place in the trie and what sharing it saves."""
    nodes, ends = prefix_trie(turns, conversations)
    found = nodes.join(ending_digests(ends), "node", "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("node")


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents rewritten for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, how many of them other documents share and a digest of those that stay."""
    kept = drop_common_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
