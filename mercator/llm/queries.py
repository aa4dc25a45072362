"""The corpus operators as queries over a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .decontaminate import contaminated
from .language import held_out, identify_languages, train_language_model, training_sample
from .mixing import sampling_probabilities
from .ngram_join import similar_documents
from .personal_data import KINDS, find_personal_data, labelled_spans, spans_text, train_span_model
from .repeats import remove_repeats
from .token_files import read_token_files, write_token_files
from .top_k import top_inner_products
from .toxicity import score_toxicity, train_toxicity_model
from .toxicity import training_sample as toxicity_sample
from .url_filter import judge_urls, labelled_urls, train_url_model
from .warc import read_archives, write_archives
from .whitening import whitened_components

_log = logging.getLogger(__name__)
TOKENIZER_FILE = "word_bpe_49k.json"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' URLs may be crawled, by site rules and a classifier for the rest."""
    return judge_urls(_read(spark, tables_dir, "pages"), train_url_model(labelled_urls(spark)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document, and how much of exact form there is."""
    found = find_personal_data(_read(spark, tables_dir, "documents"), *train_span_model(labelled_spans(spark)))
    counts = [
        F.size(F.filter("base", lambda s: s["kind"] == place)).cast("long").alias(f"n_{kind}")
        for place, kind in enumerate(KINDS)
    ]
    digest = F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = _read(spark, tables_dir, "documents")
    model = train_language_model(training_sample(documents))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    found = remove_repeats(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability in a sample with set shares of sources, languages and topics."""
    found = sampling_probabilities(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and written as Huffman-coded files; what the files hold per document."""
    path = work_dir(spark, "token-files")
    write_token_files(_read(spark, tables_dir, "documents"), path, tokenizer_path())
    return read_token_files(spark, path, with_ids=False)


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_inner_products(_read(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links to other texts."""
    found = similar_documents(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "set_id", "n_links")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, replaced words allowed."""
    return contaminated(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives, and the records read back from them."""
    path = work_dir(spark, "archives")
    write_archives(_read(spark, tables_dir, "pages"), f"{path}/written")
    read_archives(spark, f"{path}/written", payloads=False).write.parquet(f"{path}/records")
    found = spark.read.parquet(f"{path}/records")
    gaps, lost = found.where("problem is not null").agg(F.count("*"), F.sum(F.col("end") - F.col("start"))).first()
    if gaps:
        _log.warning("%d damaged stretches of %d bytes in the archives; see problem in %s/records", gaps, lost, path)
    return found.where("problem is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, uncorrelated and of unit variance."""
    return whitened_components(_read(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and its offending sentences, learned from two thirds of the labels."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    tested = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _read(spark, tables_dir, "labels").where(~tested)
    model = train_toxicity_model(toxicity_sample(documents, labels))
    found = score_toxicity(documents, model)
    score = F.col("toxicity.score")
    return found.select(
        "doc_id",
        F.coalesce(tested, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )
