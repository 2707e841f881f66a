"""LLM corpus pipeline: language filtering, quality filtering, deduplication, decontamination and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Filter stages
return rows unchanged and preserve the input schema, regardless of column names. All stages process text without
truncation, document their edge cases, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.decontamination import drop_contaminated
from reelmill.llm.jaccard import drop_near_duplicates
from reelmill.llm.language import UNDETERMINED, identify_languages, train_language_model
from reelmill.llm.lattice import Vocabulary
from reelmill.llm.packing import tokenize_and_split, pack_pieces
from reelmill.llm.quality import score_quality, train_quality_model
from reelmill.llm.queries import (
    LANGUAGE_VOCABULARY,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
)
from reelmill.llm.tokens import tokenizer_file
from reelmill.sources.folders import Scratch, materialize

# Keep a document if its predicted language is at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents without a confident prediction.

    Texts with no letters, including null and empty ones, are dropped. If no document is labelled, this is the only
    filter applied. A tie between two languages is kept. Each row is evaluated on its text, including duplicates
    and rows without an ID or label.
    """
    model = train_language_model(
        docs, Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY))
    )
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_languages(_nest_source_row(docs), model)
        .filter(is_identified)
        .select("document.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents predicted to be low quality.

    Null text is scored as an empty string. A score of exactly 0.5 passes, so nothing is dropped if there are no
    labels. Each row is evaluated on its text, including duplicates and rows without an ID.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_source_row(docs), model)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Identical rows are kept once. Rows with null, empty or blank text, or without an ID, are never treated as
    duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. The search is fitted on all input documents.

    Null and empty texts are kept. Rows that share an ID are kept or dropped together, and rows without an ID are
    evaluated on their own text.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks of token IDs into 2048-token sequences.

    Null or empty text yields only the end token. All rows are packed, including duplicates and rows without an ID,
    and equal-length chunks are placed in a deterministic order. Only the ID and text columns are used.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID)
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with Scratch(spark) as scratch:
        for stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside `text`, so model outputs cannot overwrite source columns."""
    return docs.select(F.struct("*").alias("document"), "text")
