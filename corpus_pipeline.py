"""Raw documents to token files: language, near copies, benchmark passages, mixture, tokens.

    import corpus_pipeline
    corpus_pipeline.run(spark, "tables/")

Each stage takes the documents that its predecessor kept. Its result is written as
Parquet to the shared work folder and read again by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.decontaminate import drop_contaminated
from mercator.llm.language import UNKNOWN, has_letters, predicted_language, train_language_model, training_sample
from mercator.llm.mixing import sample_mixture
from mercator.llm.ngram_join import drop_near_copies
from mercator.llm.queries import tokenizer_path
from mercator.llm.token_files import read_token_files, write_token_files
from mercator.session import work_dir
from mercator.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those that are null or have no letters.

    Without labelled documents to learn from, all others stay too.
    """
    model = train_language_model(training_sample(docs))
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    return docs.where(predicted_language(F.col("text"), model, spark.sparkContext)["lang_pred"] != UNKNOWN)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class whose five-word n-grams are alike by 0.8 or more."""
    return drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target shares of sources, languages and topics."""
    return sample_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids as compact files; one row per document in them."""
    path = work_dir(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_path())
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; the last stage's result.

    Documents need a ``doc_id`` and a ``text``, which may be null like every other column;
    those without text go in the first stage. Other columns stay as they are up to the
    token files. An empty table gives no rows.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    path = work_dir(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs
