"""Detect toxic spans with a conditional random field (CRF) and score documents from its predictions.

``fit_toxicity`` trains on texts with labelled spans. If only document-level labels are available, derive the spans
first with ``sample_labelled`` and ``label_spans``. ``score_toxicity`` tags any number of documents without a shuffle.
Words are runs of ASCII letters, digits and non-ASCII characters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    octet_length,
    size,
    split,
    transform,
    xxhash64,
)

from holdfast.llm.columns import SPANS_SCHEMA, bind, quoted_column, sanitized_text
from holdfast.llm.crf import CrfTagger, fit_tagger, extract_word_forms
from holdfast.llm.tasks import with_arrow_columns, iter_chunk_slices, distribute_library
from holdfast.llm.texts import (
    NON_ALPHANUMERIC,
    Texts,
    Words,
    list_offsets,
    key_change_mask,
    coverage_mask,
)
from holdfast.runtime import materialize

DOCUMENTS_PER_CLASS = 1_500
TRAINING_BYTES = 12 * 2**20
_FALSE_CUE_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that convert its marginals to a document score."""

    tagger: CrfTagger
    calibration: np.ndarray

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and toxic spans of each text."""
        words = _words(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(_document_features(words, marginals) @ self.calibration)
        return scores, words.texts.spans(*words.byte_ranges(marginals >= 0.5))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_spans`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    A span is a run of words that each have a toxicity probability of at least 0.5. The score depends only on the full,
    untruncated text, so duplicate rows get the same score. Null or empty text has no spans and scores as a text with
    no toxic words. Input columns with the same names as the output columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_arrow_columns(
        docs,
        [sanitized_text(text_col)],
        f"score double, toxic_spans {SPANS_SCHEMA}",
        lambda texts: broadcast_model.value.apply(texts),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = DOCUMENTS_PER_CLASS,
) -> DataFrame:
    """Sample up to ``per_class`` ids from each class by id hash and return their ``text`` and ``toxic`` (boolean).

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic. Exact duplicates and
    most near-duplicates are removed so that rare words in a heavily duplicated document don't appear to predict its class.
    """
    texts = docs.select(
        quoted_column(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    labelled_ids = (
        labels.groupBy(quoted_column(id_col).alias("id"))
        .agg(F.max(quoted_column(label_col).cast("boolean")).alias("toxic"))
        .join(texts.select("id"), "id", "left_semi")
    )
    clean_ids, toxic_ids = (
        labelled_ids.filter(col("toxic") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(per_class)
        for label in (False, True)
    )
    min_hash = bind(
        split("text", r"\s+"),
        lambda words: array_min(
            transform(
                words,
                lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2)),
            )
        ),
    )
    # At most ``2 * per_class`` ids are broadcast.
    sample_df = texts.join(broadcast(clean_ids.union(toxic_ids)), "id").withColumn(
        "family", min_hash
    )
    return materialize(
        sample_df.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def label_spans(
    examples: DataFrame,
    min_ratio: float = 20.0,
    max_cues: int = 10_000,
    passes: int = 4,
) -> DataFrame:
    """Derive ``spans`` from ``text`` and ``toxic`` by tagging words in toxic texts whose surface form or stem is a cue.

    Each word is counted once per text. A cue is a term that is at least ``min_ratio`` times as frequent in toxic texts
    as in clean ones, with a likelihood ratio that is significant after correcting for multiple comparisons. Each pass
    selects the top ``max_cues`` terms. Later passes exclude toxic texts that already contain a cue, which helps find
    cues in less common languages.
    """
    distribute_library(examples.sparkSession)
    untagged_df = examples.filter(col("toxic").isNotNull()).select(
        sanitized_text("text").alias("text"), "toxic"
    )
    cues, min_odds = [], None
    for _ in range(passes):
        if untagged_df.filter("toxic").isEmpty():
            break
        partial_counts = untagged_df.mapInArrow(
            _count_terms, "form bigint, term binary, toxic double, clean double"
        )
        term_counts = materialize(
            partial_counts.groupBy("form", "term")
            .sum("toxic", "clean")
            .toDF(*partial_counts.columns)
        )
        n_words, n_toxic, n_clean = (
            term_counts.filter("form = 0")
            .agg(count("*"), F.sum("toxic"), F.sum("clean"))
            .first()
        )
        if not (n_toxic and n_clean):
            break
        min_odds = min_odds or min_ratio * n_toxic / n_clean
        toxic, clean = col("toxic"), col("clean")
        pooled_rate = (toxic + clean) / (n_toxic + n_clean)
        log_likelihood_ratio = toxic * log(toxic / n_toxic / pooled_rate) + coalesce(
            clean * log(clean / n_clean / pooled_rate), lit(0)
        )
        significant_terms = term_counts.filter(
            (toxic >= min_odds * clean)
            & (log_likelihood_ratio >= math.log(n_words / _FALSE_CUE_RATE))
        )
        new_cues = (
            significant_terms.orderBy(log_likelihood_ratio.desc(), "form", "term")
            .limit(max_cues)
            .collect()
        )
        if not new_cues:
            break
        cues += [(cue.form, bytes(cue.term)) for cue in new_cues]
        untagged_df = materialize(
            _tag_cues(untagged_df, cues).filter(size("spans") == 0).drop("spans")
        )
    return _tag_cues(examples, cues)


def _tag_cues(examples: DataFrame, cues: list[tuple[int, bytes]]) -> DataFrame:
    """Add ``spans`` for cues in toxic texts. Each cue pairs an index into ``extract_word_forms`` output with a term."""
    broadcast_cues = examples.sparkSession.sparkContext.broadcast(cues)

    def find_cue_spans(texts: pa.Array, is_toxic: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        codes, unique_words = words.encode(lower=True)
        is_cue = np.zeros(len(unique_words), bool)
        for form_index, terms in enumerate(extract_word_forms(unique_words)):
            cue_terms = pa.array(
                [term for form, term in broadcast_cues.value if form == form_index],
                terms.type,
            )
            is_cue |= pc.is_in(terms, cue_terms).to_numpy(zero_copy_only=False)
        toxic_word_mask = (
            is_cue[codes] & is_toxic.to_numpy(zero_copy_only=False)[words.rows]
        )
        return [words.texts.spans(*words.byte_ranges(toxic_word_mask))]

    return with_arrow_columns(
        examples,
        [sanitized_text("text"), col("toxic").eqNullSafe(True)],
        f"spans {SPANS_SCHEMA}",
        find_cue_spans,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of each word and stem in toxic and clean texts, counting each word once per text."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch[0]):
            words, labels = _words(batch[0][chunk]), batch[1][chunk].to_numpy(
                zero_copy_only=False
            )
            codes, unique_words = words.encode(lower=True)
            occurrences = np.sort(words.rows * len(unique_words) + codes)
            rows, occurrences = np.divmod(
                occurrences[key_change_mask(occurrences)], len(unique_words)
            )
            for form, terms in enumerate(
                values.dictionary_encode()
                for values in extract_word_forms(unique_words)[:-1]
            ):
                n_terms, term_indices = (
                    len(terms.dictionary),
                    terms.indices.to_numpy()[occurrences],
                )
                counts = [
                    np.bincount(term_indices, labels[rows] == label, n_terms).astype(
                        float
                    )
                    for label in (True, False)
                ]
                columns = [
                    np.full(n_terms, form),
                    terms.dictionary.cast(pa.binary()),
                    *counts,
                ]
                yield pa.record_batch(columns, ["form", "term", "toxic", "clean"])


def fit_toxicity(
    examples: DataFrame,
    max_documents: int = 2 * DOCUMENTS_PER_CLASS,
    max_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on ``text``, ``spans`` and ``toxic`` (boolean), labelling words that overlap a span as toxic.

    Training runs in a single process on full texts. Up to ``max_documents`` are sampled by hash, and the longest are
    dropped if their total size exceeds ``max_bytes``. Rows with a null label are ignored. The rest are deduplicated by
    text and label, keeping the spans that sort last. A toxic text without spans provides no token labels, so it is
    only used for calibration. If there are no toxic examples, every score is below 0.5.

    A tagger is more confident on its training data than on unseen texts, so the score is calibrated on out-of-fold
    predictions from a two-fold split.
    """
    sample = _training_sample(examples, max_documents, max_bytes)
    texts, spans, is_toxic = (
        sample[name].combine_chunks() for name in ("text", "spans", "toxic")
    )
    is_toxic = is_toxic.to_numpy(zero_copy_only=False)
    has_token_labels = ~is_toxic | (np.diff(list_offsets(spans)) > 0)

    def fit_subset(train_mask: np.ndarray) -> CrfTagger:
        words = _words(texts.filter(train_mask))
        return fit_tagger(words, _words_in_spans(words, spans.filter(train_mask)))

    features = np.empty((len(texts), 3))
    in_first_fold = (
        np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % 2 == 0
    )
    for fold_mask in (in_first_fold, ~in_first_fold):
        tagger = fit_subset(has_token_labels & ~fold_mask)
        holdout_texts = texts.filter(fold_mask)
        rows = np.flatnonzero(fold_mask)
        for chunk in iter_chunk_slices(holdout_texts, 2**20):
            chunk_words = _words(holdout_texts[chunk])
            features[rows[chunk]] = _document_features(
                chunk_words, tagger.marginals(chunk_words)
            )
    return ToxicityModel(
        fit_subset(has_token_labels), _fit_calibration(features, is_toxic)
    )


def _training_sample(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a training sample, selecting by hash and size only so no task gathers more text than the sample limit."""
    labelled_df = examples.select(
        sanitized_text("text").alias("text"), col("spans").cast(SPANS_SCHEMA), "toxic"
    )
    labelled_df = labelled_df.dropna(subset="toxic").withColumn(
        "hash", xxhash64("text")
    )
    keys = ["hash", "toxic"]
    sizes = (
        labelled_df.select(*keys, octet_length("text").alias("size"))
        .distinct()
        .orderBy(*keys)
        .limit(max_documents)
    )
    cumulative_sizes = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("size", *keys))
    )
    # At most ``max_documents`` hashes are broadcast.
    sample_df = labelled_df.join(
        broadcast(cumulative_sizes.filter(col("total") <= max_bytes)), keys, "left_semi"
    )
    deduplicated_df = sample_df.groupBy(*keys, "text").agg(
        F.max("spans").alias("spans")
    )
    return deduplicated_df.toArrow().sort_by([(key, "ascending") for key in keys])


def _words(texts: pa.Array) -> Words:
    return Words(Texts.of(texts), NON_ALPHANUMERIC)


def _words_in_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    to_char_offsets = words.texts.character_offsets
    text_bounds = to_char_offsets(words.texts.bounds)
    rows = np.repeat(np.arange(len(spans)), np.diff(list_offsets(spans)))
    starts, ends = (
        np.clip(
            text_bounds[rows] + field.fill_null(0).to_numpy(),
            text_bounds[rows],
            text_bounds[rows + 1],
        )
        for field in spans.flatten().flatten()
    )
    first_word_indices = np.searchsorted(
        to_char_offsets(words.ends), starts[starts < ends], "right"
    )
    return coverage_mask(
        len(words),
        first_word_indices,
        np.searchsorted(to_char_offsets(words.starts), ends[starts < ends]),
    )


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the log-scaled soft count and percentage of toxic words.

    Squaring the marginals keeps small per-word probabilities from accumulating over very long texts.
    """
    soft_counts = words.totals(marginals**2)
    toxic_percent = 100 * soft_counts / np.maximum(words.counts, 1)
    return np.column_stack(
        [np.ones(len(soft_counts)), np.log1p(soft_counts), np.log1p(toxic_percent)]
    )


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a unit-variance Gaussian prior that predicts clean by default."""
    prior_mean = np.array([-3.0, 2.0, 2.0])
    weights = np.zeros(3)
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + np.eye(3)
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + weights - prior_mean
        )
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
