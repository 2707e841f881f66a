"""Language identification using unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language assigns a probability to every subword piece in a shared public vocabulary. A word's likelihood is
summed over all of its segmentations (Kudo, 2018), so no language's score depends on a particular tokenization.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    byte_view,
    map_texts,
    prepare_workers,
    concat_ranges,
    sanitize_text,
    with_fields,
)
from reelmill.llm.lattice import Lattice, Vocabulary
from reelmill.llm.words import Words, letters, map_characters, split_words
from reelmill.operators.ranking import top_per_group
from reelmill.operators.skew import ensure_min_parallelism
from reelmill.sources.folders import Scratch
from reelmill.sources.tables import create_local_table

UNDETERMINED = "und"

# Sanity limit on the number of distinct language labels. Also bounds the model size.
MAX_LANGUAGES = 1_000

# Probability mass that each model spreads uniformly over all pieces, including unseen ones.
SMOOTHING = 1e-3

# Probability that a word is a loanword from any language. Prevents names and codes from dominating a text's score.
BORROWING = 0.01

# Number of cells (words times languages) scored per lattice.
_LATTICE_CELLS = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of every piece (rows) in every language (columns)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2_000,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities to rows of `text` and `lang` using expectation-maximization (EM) on Spark.

    Each language is trained on at most `texts_per_language` distinct, untruncated texts, sampled by hash, so
    duplicates count once. Rows with a null language or no letters are ignored. Training stops when the relative
    improvement in log likelihood falls below `tolerance`. Empty input produces a model with no languages.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    languages, sample = _sample_per_language(labelled, texts_per_language)
    uniform = np.full(
        (len(vocabulary), len(languages)), -np.log(len(vocabulary)), np.float32
    )
    model = LanguageModel(vocabulary, languages, uniform)
    likelihood = -np.inf
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0))
    counts = (
        sample.select("language", word.alias("word"))
        .groupBy("language", "word")
        .count()
    )
    with Scratch(spark) as scratch:
        space_prefixed = counts.withColumn("word", F.concat(F.lit(" "), "word"))
        word_counts = ensure_min_parallelism(
            scratch.store(space_prefixed)
        ).sortWithinPartitions("language")
        while languages:
            model, new_likelihood = _run_em_iteration(model, word_counts)
            if new_likelihood - likelihood <= tolerance * abs(new_likelihood):
                break
            likelihood = new_likelihood
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its probability among known languages.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Input columns are preserved unless they share a name with an output
    column. Duplicate rows are each scored, and large tables are not shuffled.
    """
    spark = documents.sparkSession
    identify = partial(_identify_batch, spark.sparkContext.broadcast(model))
    return with_fields(
        ensure_min_parallelism(documents),
        map_texts(spark, text_col, identify, "lang_pred string, score double"),
    )


def _sample_per_language(
    labelled: DataFrame, texts_per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and the sampled texts with their `language` index."""
    rows = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    hashed = rows.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    bottom_k = top_per_group(
        hashed.select("lang", "draw").distinct(),
        ["lang"],
        [F.col("draw")],
        texts_per_language,
    )
    cutoffs = sorted(
        bottom_k.groupBy("lang").agg(F.max("draw")).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    cutoff_rows = [(*cutoff, index) for index, cutoff in enumerate(cutoffs)]
    cutoff_table = create_local_table(
        labelled.sparkSession, cutoff_rows, "lang string, last_draw long, language int"
    )
    sample = hashed.join(F.broadcast(cutoff_table), "lang").where(
        F.col("draw") <= F.col("last_draw")
    )
    return (
        tuple(lang for lang, _ in cutoffs),
        sample.select("language", "text").distinct(),
    )


def _run_em_iteration(
    model: LanguageModel, word_counts: DataFrame
) -> tuple[LanguageModel, float]:
    """Run one EM iteration and return the updated model and the log likelihood under the input model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    partials = word_counts.mapInArrow(
        partial(_expectation_step, broadcast_model),
        "language int, piece long, uses double, likelihood double",
    )
    totals = partials.groupBy("language", "piece").sum("uses", "likelihood").toArrow()
    broadcast_model.destroy()
    language, piece, expected_counts, likelihood = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[piece, language] = expected_counts
    smoothed = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
    return (
        LanguageModel(
            model.vocabulary, model.languages, np.log(smoothed).astype(np.float32)
        ),
        likelihood.sum(),
    )


def _expectation_step(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield expected piece counts per batch and language, with the log likelihood split evenly across the rows."""
    model: LanguageModel = shared.value
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            words = batch.filter(languages == language)
            lattice = Lattice(model.vocabulary, *byte_view(words["word"]))
            log_probabilities = model.log_probabilities[:, language].astype(np.float64)
            counts, likelihood = lattice.expected_counts(
                log_probabilities, words["count"].to_numpy()
            )
            pieces = np.flatnonzero(counts)
            columns = [
                np.full(len(pieces), language),
                pieces,
                counts[pieces],
                np.full(len(pieces), likelihood / len(pieces)),
            ]
            yield pa.record_batch(columns, ["language", "piece", "uses", "likelihood"])


def _identify_batch(shared: Broadcast, batch: pa.Array) -> list[np.ndarray]:
    model: LanguageModel = shared.value
    texts = batch.to_pylist()
    has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
    if not (model.languages and has_letters.any()):
        return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
    words = split_words(texts, letters)
    codes, uniques = pd.factorize(words.hashes)
    word_indices = np.empty(len(uniques), np.int64)
    word_indices[codes] = np.arange(len(codes))
    chunks = np.array_split(
        word_indices, -(-len(word_indices) * len(model.languages) // _LATTICE_CELLS)
    )
    word_scores = np.concatenate(
        [_word_log_likelihoods(model, words, chunk) for chunk in chunks]
    )
    text_indices = words.owners
    totals = np.column_stack(
        [
            np.bincount(text_indices, column.take(codes), len(texts))
            for column in word_scores.T.copy()
        ]
    )
    scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return [
        np.where(
            has_letters, np.array(model.languages)[totals.argmax(axis=1)], UNDETERMINED
        ),
        scores * has_letters,
    ]


def _word_log_likelihoods(
    model: LanguageModel, words: Words, word_indices: np.ndarray
) -> np.ndarray:
    """Return each selected word's log likelihood per language, up to an additive constant shared by all languages."""
    # Include the separator before each word, normalized to a space.
    positions = concat_ranges(
        words.starts[word_indices] - 1,
        words.ends[word_indices] - words.starts[word_indices] + 1,
    )
    normalized = np.maximum(map_characters(words.points[positions], letters), ord(" "))
    data = np.frombuffer(
        normalized.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    lattice = Lattice(
        model.vocabulary, data, np.append(np.flatnonzero(data == ord(" ")), len(data))
    )
    log_likelihoods = lattice.log_likelihoods(model.log_probabilities)
    relative_likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), dtype=np.float64
    )
    return np.log(
        (1 - BORROWING) * relative_likelihoods
        + BORROWING * relative_likelihoods.mean(axis=1, keepdims=True)
    )
