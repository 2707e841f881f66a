"""Ready-to-run jobs for the corpus operators. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.decontamination import flag_contaminated
from reelmill.llm.embeddings import cluster_by_embedding
from reelmill.llm.jaccard import cluster_by_jaccard
from reelmill.llm.language import identify_languages, train_language_model
from reelmill.llm.lattice import Vocabulary
from reelmill.llm.licenses import scan_licenses
from reelmill.llm.packing import tokenize_and_split, pack_pieces
from reelmill.llm.quality import score_quality, train_quality_model
from reelmill.llm.records import read_token_records, write_token_records
from reelmill.llm.tokens import ID_TYPE, tokenizer_file
from reelmill.llm.urls import ALLOW, BLOCK, ListRule, filter_urls, mine_token_rules
from reelmill.sources.folders import resolve_output_folder

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0

# Manually curated allowlist and blocklist rules for domains and paths.
SITE_RULES = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster, using cosine similarity >= 0.95."""
    return cluster_by_embedding(read_corpus_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL. Pages that match a site rule provide the labels used to classify the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    token_rules = mine_token_rules(filter_urls(pages, SITE_RULES, default=None))
    classified = filter_urls(pages, SITE_RULES, token_rules)
    return classified.drop("url").withColumn("evidence", F.array_join("evidence", " "))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match and all licenses detected in it."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    all_licenses = F.array_join(F.sort_array(F.array_distinct("matches.license")), " ")
    return scanned.select(
        "doc_id", "license", "coverage", all_licenses.alias("all_licenses")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, 3)
    scored = score_quality(
        documents, train_quality_model(documents, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def token_record_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's token offset, length and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        documents, folder, tokenizer_file(RECORD_TOKENIZER), RECORD_END_ID
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    records = read_token_records(spark, folder)
    return records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY))
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
