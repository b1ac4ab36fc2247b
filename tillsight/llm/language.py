"""Language identification with a unigram model per language, over one fixed public vocabulary.

The likelihood of a text is marginalized over all subword segmentations (Kudo, ACL 2018), so it does
not depend on the single segmentation a tokenizer would choose. Piece probabilities are fitted by
expectation maximization (EM). The corpus is read once to count words; each iteration then runs
over the distinct words only.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TillsightError
from tillsight.llm.documents import apply_arrow_kernel, sanitize_text
from tillsight.llm.kernels.lattice import (
    PieceTrie,
    best_languages,
    count_words,
    expected_counts,
    word_scores,
)
from tillsight.llm.kernels.words import WorkerLocal
from tillsight.llm.vocabularies import read_vocabulary
from tillsight.plans.names import unique_column_name
from tillsight.plans.scratch import materialize

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# With 50,000 pieces, this caps each task's copy of the model at about 50 MB.
MAX_LANGUAGES = 256

# Probability mass distributed uniformly within each language to cover unseen pieces.
SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by piece (rows) and language (columns), with a log prior per language."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its posterior probability `score`, based only on the full text.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language by name. All rows and other columns are preserved.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        context = documents.sparkSession.sparkContext
        model = (
            WorkerLocal(context, word_scores, self.trie, self.log_probs),
            self.log_priors,
        )
        scores = apply_arrow_kernel(
            best_languages, "language long, score double", sanitize_text(), *model
        )
        best_col = unique_column_name(documents, "_best")
        has_letter = sanitize_text().rlike(r"\p{L}")
        language = F.lit(self.languages)[F.col(best_col)["language"]]
        prediction_cols = {
            "lang_pred": F.when(has_letter, language).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col(best_col)["score"]).otherwise(0.0),
        }
        return (
            documents.withColumn(best_col, scores)
            .withColumns(prediction_cols)
            .drop(best_col)
        )


def fit_language_model(
    training_df: DataFrame, vocabulary: str = VOCABULARY, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, without deduplicating rows.

    Rows with a null language or no letters in the text are ignored. `vocabulary` is a tiktoken rank
    file. Raises `TillsightError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    entries = read_vocabulary(vocabulary).splitlines()
    trie = PieceTrie([base64.b64decode(entry.split()[0]) for entry in entries])
    examples = training_df.select("lang", sanitize_text().alias("text"))
    examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise TillsightError(
            f"the column lang has more than {MAX_LANGUAGES} distinct values"
        )

    log_probs = np.full(
        (trie.n_pieces, len(lang_counts)), -np.log(trie.n_pieces), np.float32
    )
    if lang_counts:
        lang_idx = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
        partial_counts = examples.select(lang_idx.alias("language"), "text").mapInArrow(
            count_words, "language long, word binary, count long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        for _ in range(iterations):
            log_probs = _run_em_step(word_counts, trie, log_probs)
    priors = np.array(list(lang_counts.values())) / max(sum(lang_counts.values()), 1)
    return LanguageModel(list(lang_counts), trie, log_probs, np.log(priors))


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. The data collected to the driver is bounded by the model size."""
    partial_counts = word_counts.mapInArrow(
        lambda batches: expected_counts(batches, trie, log_probs),
        "cell long, count double",
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    smoothed = (1 - SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=0
    ) + SMOOTHING_WEIGHT / trie.n_pieces
    return np.log(smoothed).astype(np.float32)
