"""An ordinal quality classifier trained on hashed text features and applied to a whole corpus."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from rowtide.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    count_occurrences,
    segment_ids,
    factorize_rows,
    run_start_mask,
    to_binary_array,
)
from rowtide.llm.corpus import keyed, map_text_batches, format_report
from rowtide.llm.ordinal import SparseFeatures, OrdinalModel
from rowtide.llm.words import (
    SHAPE_COUNT,
    MemoizedFunction,
    tokenize,
    hash_words,
    compute_word_shapes,
)

_OUTER_PUNCTUATION = "!\"'(),.:;?[]"
_WORD_FEATURE_OFFSET = SHAPE_COUNT + 4
_GRADE_SCHEMA = "score double, expected_grade double, tail_probabilities array<double>"


class HashingVectorizer:
    """Vectorizes texts as square-rooted relative frequencies of hashed words, shapes and repeats.

    The repeat features record whether a word equals the previous word, and whether that bigram
    occurs more than once in the text.
    """

    def __init__(self, num_features: int):
        if num_features <= _WORD_FEATURE_OFFSET:
            raise ValueError(
                f"shapes and repeats alone take {_WORD_FEATURE_OFFSET} slots"
            )
        self._slots = num_features
        self._slots_once = MemoizedFunction(self._slots_of)

    def __call__(self, texts: pa.Array) -> SparseFeatures:
        words = tokenize(texts)
        shape_ids, word_ids = map(np.asarray, self._slots_once(words.values).flatten())
        row_offsets = segment_ids(words.sizes) * self._slots
        prev_word_ids = np.where(run_start_mask(row_offsets), 0, np.roll(word_ids, 1))
        in_repeated_bigram = (
            count_occurrences(factorize_rows([row_offsets + word_ids, prev_word_ids]))
            > 1
        )
        repeat_ids = SHAPE_COUNT + 2 * in_repeated_bigram + (word_ids == prev_word_ids)
        flat_indices, counts = np.unique(
            row_offsets + [shape_ids, repeat_ids, word_ids], return_counts=True
        )
        doc_indices, feature_indices = np.divmod(flat_indices, self._slots)
        values = np.sqrt(counts / words.sizes[doc_indices]).astype(np.float32)
        return SparseFeatures(
            feature_indices.astype(np.int32),
            values,
            np.bincount(doc_indices, minlength=len(texts)),
        )

    def _slots_of(self, words: pa.Array) -> pa.Array:
        hashes = hash_words(pc.utf8_lower(pc.utf8_trim(words, _OUTER_PUNCTUATION)))
        feature_indices = [
            compute_word_shapes(words),
            _WORD_FEATURE_OFFSET + hashes % (self._slots - _WORD_FEATURE_OFFSET),
        ]
        return pa.StructArray.from_arrays(
            [indices.astype(np.int32) for indices in feature_indices], ["shape", "word"]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Ordinal regression on hashed text. Model size depends only on the number of features."""

    model: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade_count: int,
        max_examples: int = 20_000,
        num_features: int = 2**18,
        prior_std: float = 100.0,
    ) -> Self:
        """Train on the documents that have a `grade` from 0 to `grade_count - 1` in `ratings`.

        Ratings with a null or unmatched `doc_id`, or a null or out-of-range grade, are dropped. A
        document with several ratings gets its lowest grade, and documents are deduplicated by
        `doc_id`. With no ratings, the model predicts a uniform distribution over the grades.

        Args:
            max_examples: Maximum number of rated documents to train on, since the model is fitted
                on the driver. The documents with the lowest `doc_id` hashes are sampled.
            num_features: The number of features, and therefore of weights.
            prior_std: The prior standard deviation of a highly predictive word's weight.
        """
        if grade_count < 2:
            raise ValueError("there must be at least two grades")
        valid_ratings = ratings.filter(col("grade").between(0, grade_count - 1))
        labels = valid_ratings.groupBy("doc_id").agg(
            F.min("grade").cast("int").alias("grade")
        )
        labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        vectorizer = HashingVectorizer(num_features)

        def encode_features(texts: pa.Array) -> list[pa.Array]:
            features = vectorizer(texts)
            return [
                to_binary_array(array, features.sizes)
                for array in (features.slots, features.values)
            ]

        labelled_docs = (
            keyed(docs, "doc_id")
            .drop("doc_key")
            .join(broadcast(sampled_labels), "doc_id")
        )
        features_df = map_text_batches(
            labelled_docs, encode_features, "slots binary, values binary"
        )
        features_df = features_df.groupBy("doc_id", "grade").agg(
            F.max(struct("slots", "values")).alias("one")
        )
        examples = (
            features_df.select("doc_id", "grade", "one.*").toArrow().sort_by("doc_id")
        )
        feature_indices, sizes = from_binary_array(examples["slots"], np.int32)
        features = SparseFeatures(
            feature_indices, from_binary_array(examples["values"], np.float32)[0], sizes
        )
        grades = examples["grade"].to_numpy()
        prior_stds = prior_std * _compute_feature_relevance(
            features, grades, grade_count, num_features
        )
        return cls(OrdinalModel.fit(features, grades, grade_count, prior_stds))

    def grade(self, docs: DataFrame) -> DataFrame:
        """Grade every document in a single pass, without a shuffle.

        Null or empty text scores zero. Duplicate rows each get their own result.

        Returns:
            `doc_id`, the latent `score`, `expected_grade`, `tail_probabilities` (element k is
            P(grade >= k)) and `doc_key`.
        """
        model = self.model
        vectorizer = HashingVectorizer(len(self.model.weights))

        def predict_batch(texts: pa.Array) -> list:
            scores = vectorizer(texts).scores(model.weights)
            tail_probs = model.tail_probabilities(scores)
            all_tail_probs = np.column_stack([np.ones(len(scores)), tail_probs])
            offsets = sizes_to_offsets(np.full(len(scores), all_tail_probs.shape[1]))
            return [
                scores,
                tail_probs.sum(axis=1),
                pa.ListArray.from_arrays(offsets, all_tail_probs.ravel()),
            ]

        return format_report(
            map_text_batches(keyed(docs), predict_batch, _GRADE_SCHEMA)
        )


def _compute_feature_relevance(
    features: SparseFeatures, grades: np.ndarray, grade_count: int, num_features: int
) -> np.ndarray:
    """Score each feature: about one if it predicts the grade, and zero if it is uninformative.

    Most words are uninformative, yet numerous enough to overfit any ratings. A word's relevance is
    therefore based on how far its G-test statistic against the grades exceeds the chance level,
    normalised by its document frequency.
    """
    flat_indices = (
        np.repeat(grades, features.sizes).astype(np.int64) * num_features
        + features.slots
    )
    observed = np.bincount(flat_indices, minlength=grade_count * num_features).reshape(
        grade_count, num_features
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        len(flat_indices), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    dof = grade_count - 1
    excess = 2 * (observed * np.log(ratios)).sum(axis=0) - dof - 4 * np.sqrt(2 * dof)
    relevance = np.sqrt(excess.clip(0) / observed.sum(axis=0).clip(1))
    # Shape and repeat features are too few to overfit, so they always get full relevance.
    relevance[:_WORD_FEATURE_OFFSET] = 1
    return relevance
