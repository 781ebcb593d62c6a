"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All but the
last filter the documents and preserve their columns. Classifiers are trained on the labelled documents in
the data directory, so their predictions do not depend on which rows earlier stages removed.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.frames import stored
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.language import fit_language_model, filter_by_language
from shelfcast.llm.packing import pack_mixture
from shelfcast.llm.pretokens import tokenizer_path
from shelfcast.llm.queries import END_ID, TOKENIZER, read_corpus_table
from shelfcast.llm.toxicity import drop_toxic, fit_toxicity_model


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in one of the corpus languages, including null and empty texts."""
    return filter_by_language(
        docs, fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage. Null and empty texts are kept."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(training_docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest id. Null/empty texts are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the source mixture and return their segments with ids. Null text is empty."""
    return pack_mixture(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
