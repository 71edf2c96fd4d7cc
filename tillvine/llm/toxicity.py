"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Training needs confirmed toxic documents but no labelled clean examples. Given the class prior, the
loss on clean documents can be estimated as the loss on unlabelled text minus the contribution of
toxic documents. A flexible model can overfit and push that estimate below zero, so it is clamped
at zero: the non-negative risk estimator of Kiryo et al. (2017).

The model is linear in term rates. Terms are lower-cased words and their prefixes, which generalise
to unseen inflections. Spark runs feature selection over all sampled terms, and numpy fits the
selected ones. A text's score is the maximum over its passages and phrases. Long texts have more
phrases that could score high by chance, so phrases use a separate threshold calibrated on the
samples. Padding cannot hide abuse that reaches this threshold, but can hide milder abuse that would
be rejected on its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import limit_arrow_batches, materialise, text_bytes
from tillvine.llm.words import (
    Words,
    combine_fingerprints,
    lowercase_utf8,
    offsets,
    span_fingerprints,
    expand_group_indices,
)
from tillvine.operators.joins import lookup, semi_join
from tillvine.session import checkpoint

TOXICITY_THRESHOLD = 0.5

_PREFIX_BYTES = (4, 5, 6, 7)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Length normalisation of term counts becomes significant at about this many words.
_SHORT_TEXT_WORDS = 150

_EPOCHS, _STEP_SIZE = 400, 0.1

# Weights are summed in fixed point with this unit, so a score is independent of its batch.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters and sample size limits for single-process training.

    At most ``max_toxic`` and ``max_unlabelled`` distinct texts are sampled. A discriminative term
    is selected if its likelihood-ratio statistic is at least ``min_evidence``. ``penalty`` is the
    L1 regularisation strength, relative to the summed loss on toxic documents. Each window of
    ``passage_words`` words is scored as a standalone text; shorter passages detect shorter abuse
    but give more false positives. Windows of ``phrase_words`` words use the lowest threshold that
    adds at most ``phrase_false_alarms`` to the estimated false positive rate.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    min_evidence: float = 4.0
    penalty: float = 0.2
    passage_words: int = 600
    phrase_words: int = 30
    phrase_false_alarms: float = 0.001


@dataclass(frozen=True)
class TermRates:
    """A sparse document-term matrix in coordinate (COO) format, with ``size`` rows."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of term rates for each text."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term fingerprints, their weights, and the passage and phrase scoring parameters."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int
    phrase_words: int
    phrase_bias: float = -np.inf

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Long texts are not truncated; null and empty texts get the lowest score. Rows are scored
        independently, so duplicates, null ids and empty tables need no special handling. Existing
        ``score`` and ``predicted`` columns are overwritten, and all others are preserved.
        """
        scored = docs.withColumn("score", self._toxicity(docs))
        return scored.withColumn(
            "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`score` predicts as toxic, leaving the rest unchanged."""
        return docs.filter(self._toxicity(docs) < TOXICITY_THRESHOLD)

    def _toxicity(self, docs: DataFrame) -> Column:
        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(self._margins(texts.to_pylist())))

        limit_arrow_batches(docs.sparkSession)
        return score_texts(text_bytes())

    def _margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's maximum log odds over the full text, its passages and its phrases."""
        passages, phrases = self._worst_rates(texts)
        return np.maximum(self.bias + passages, self.phrase_bias + phrases)

    def _worst_rates(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum weighted rates for (full text or passage, phrase)."""
        words, positions, terms = _term_occurrences(texts, self.terms)
        quantised_weights = np.rint(self.weights / _WEIGHT_UNIT).astype(np.int64)
        prefix_sums = offsets(quantised_weights[np.searchsorted(self.terms, terms)])

        def sum_weights(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            first, last = np.searchsorted(positions, [starts, ends])
            return (prefix_sums[last] - prefix_sums[first]) * _WEIGHT_UNIT

        passages = sum_weights(words.bounds[:-1], words.bounds[1:]) * _length_damping(
            words.counts
        )
        phrases = np.zeros(len(texts))
        rows = words.owners()[positions]
        for max_rates, length in (
            (passages, self.passage_words),
            (phrases, self.phrase_words),
        ):
            ends = np.minimum(positions + length, words.bounds[rows + 1])
            np.maximum.at(
                max_rates, rows, sum_weights(positions, ends) * _length_damping(length)
            )
        return passages, phrases


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on ``toxic`` documents and ``unlabelled`` ones, of which a fraction ``prior`` is toxic.

    Texts are deduplicated, so ``prior`` is a fraction of the distinct texts.
    If either input is empty, the model predicts every text as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior is a share between 0 and 1")
    limit_arrow_batches(toxic.sparkSession)
    toxic_sample = _sample_distinct_texts(toxic, settings.max_toxic).withColumn(
        "toxic", F.lit(True)
    )
    unlabelled_sample = _sample_distinct_texts(
        unlabelled, settings.max_unlabelled
    ).withColumn("toxic", F.lit(False))
    sample = materialise(toxic_sample.union(unlabelled_sample), "toxicity-sample")
    toxic_count, unlabelled_count = sample.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    lengths = settings.passage_words, settings.phrase_words
    if not (toxic_count and unlabelled_count and prior):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf, *lengths)
    terms = _select_discriminative_terms(
        sample, toxic_count / (toxic_count + unlabelled_count), prior, settings
    )
    rates, is_toxic = _collect_rates(sample, terms)
    weights, bias = minimise_risk(rates, len(terms), is_toxic, prior, settings.penalty)
    model = ToxicityModel(terms, weights, bias, *lengths)
    return _calibrate_phrase_bias(model, sample, prior, settings.phrase_false_alarms)


def fit_toxicity_to_labels(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train with documents labelled ``toxic`` = 1 as positives and all ``docs`` as unlabelled.

    ``labels`` is assumed to cover a random sample of the corpus, so its mean is used as the prior.
    Duplicate texts with the same label count once, and null labels are ignored.
    """
    texts = docs.select("doc_id", "text", _text_key())
    labels_by_doc = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.col("toxic") == 1).alias("verdicts"))
    )
    labelled = lookup(texts, labels_by_doc, ["doc_id"], "inner")
    text_labels = checkpoint(
        labelled.select("key", F.explode("verdicts").alias("toxic")).distinct()
    )
    prior = text_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    toxic_keys = _sample_keys(text_labels.filter("toxic"), settings.max_toxic)
    return fit_toxicity(semi_join(texts, toxic_keys), texts, prior or 0.0, settings)


def minimise_risk(
    rates: TermRates,
    term_count: int,
    is_toxic: np.ndarray,
    prior: float,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under logistic loss with Adam; return the weights and bias.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones.
    """
    toxic_weights, clean_weights = _sample_weights(is_toxic, prior)
    l1_gradient = np.append(np.full(term_count, penalty * prior / is_toxic.sum()), 0)
    parameters, moment1, moment2 = np.zeros((3, term_count + 1))
    for epoch in range(1, _EPOCHS + 1):
        margins = rates.times(parameters) + parameters[-1]
        scores = _sigmoid(margins)
        clean_risk = clean_weights @ np.logaddexp(0, margins)
        if clean_risk >= 0:
            margin_grads = toxic_weights * (scores - 1) + clean_weights * scores
        else:
            margin_grads = -clean_weights * scores
        term_grads = np.bincount(
            rates.columns, rates.values * margin_grads[rates.rows], term_count
        )
        gradient = np.append(term_grads, margin_grads.sum()) + l1_gradient
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**epoch) / (np.sqrt(moment2 / (1 - 0.999**epoch)) + 1e-12)
        )
        parameters -= _STEP_SIZE * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_weights(
    is_toxic: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-sample weights for the toxic-class and clean-class estimates."""
    toxic_weights = prior * is_toxic / is_toxic.sum()
    return toxic_weights, ~is_toxic / (~is_toxic).sum() - toxic_weights


def _calibrate_phrase_bias(
    model: ToxicityModel, sample: DataFrame, prior: float, max_added_fpr: float
) -> ToxicityModel:
    """Calibrate the phrase threshold. A phrase never scores higher than it would on its own."""

    @F.arrow_udf("struct<passage double, phrase double>")
    def compute_max_rates(texts: pa.Array) -> pa.Array:
        rates = model._worst_rates(texts.to_pylist())
        return pa.StructArray.from_arrays(
            list(map(pa.array, rates)), ["passage", "phrase"]
        )

    table = (
        sample.select("toxic", compute_max_rates("text").alias("row"))
        .select("toxic", "row.*")
        .toArrow()
    )
    table = table.sort_by([("phrase", "descending"), ("toxic", "ascending")])
    is_toxic, passages, phrases = (column.to_numpy() for column in table.columns)
    _, clean_weights = _sample_weights(is_toxic, prior)
    added_false_positives = np.cumsum(clean_weights * (model.bias + passages < 0))
    threshold = phrases[added_false_positives > max_added_fpr * (1 - prior)].max(
        initial=0
    )
    return replace(model, phrase_bias=min(model.bias, -float(threshold) - _WEIGHT_UNIT))


def _text_key() -> Column:
    return F.xxhash64(text_bytes()).alias("key")


def _sample_keys(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct keys. Keys are hashes, so the lowest form a random sample."""
    return rows.select("key").distinct().orderBy("key").limit(size)


def _sample_distinct_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` full texts as bytes. Duplicates add no probability or weight."""
    texts = docs.select(_text_key(), text_bytes().alias("text"))
    sampled = semi_join(texts, _sample_keys(texts, size))
    return sampled.groupBy("key").agg(F.max("text").alias("text")).drop("key")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _length_damping(word_counts: np.ndarray | int) -> np.ndarray | float:
    return 1 / (1 + word_counts / _SHORT_TEXT_WORDS)


def _term_occurrences(
    texts: Sequence[bytes], vocabulary: np.ndarray | None
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return words, term positions and term fingerprints. ``vocabulary`` filters terms if given."""
    words = Words.of(
        [lowercase_utf8(text).translate(_PUNCTUATION_TO_SPACE) for text in texts]
    )
    starts, lengths, word_ids = words.distinct()
    terms = [span_fingerprints(words.data, starts, lengths)]
    mask = [lengths > 0]
    for size in _PREFIX_BYTES:
        terms.append(
            combine_fingerprints(
                span_fingerprints(words.data, starts, np.minimum(lengths, size)), size
            )
        )
        mask.append(lengths > size)
    terms = np.column_stack(terms)
    mask = np.column_stack(mask)
    if vocabulary is not None:
        mask &= (
            np.append(vocabulary, np.uint64(0))[np.searchsorted(vocabulary, terms)]
            == terms
        )

    term_counts = mask.sum(axis=1)
    positions, term_offsets = expand_group_indices(term_counts[word_ids])
    return (
        words,
        positions,
        terms[mask][offsets(term_counts)[word_ids[positions]] + term_offsets],
    )


def _term_rates(
    texts: Sequence[bytes], vocabulary: np.ndarray | None = None
) -> TermRates:
    """Return an entry per term occurrence (in ``vocabulary`` if given), with fingerprint columns."""
    words, positions, terms = _term_occurrences(texts, vocabulary)
    rows = words.owners()[positions]
    return TermRates(len(texts), rows, terms, _length_damping(words.counts)[rows])


def _vocabulary_term_rates(texts: Sequence[bytes], terms: np.ndarray) -> TermRates:
    """Return one entry per (text, term) pair present, for the sorted vocabulary ``terms``."""
    occurrences = _term_rates(texts, terms)
    cells = occurrences.rows * len(terms) + np.searchsorted(terms, occurrences.columns)
    cells, inverse = np.unique(cells, return_inverse=True)
    rows, columns = np.divmod(cells, max(len(terms), 1))
    return TermRates(
        occurrences.size,
        rows,
        columns,
        np.bincount(inverse, occurrences.values).astype(float),
    )


def _select_discriminative_terms(
    sample: DataFrame, toxic_fraction: float, prior: float, settings: ToxicitySettings
) -> np.ndarray:
    """Select all terms that are significantly over-represented in the toxic sample.

    In a large sample even a small effect is significant, so a term must also raise the probability
    that a text is toxic to the square root of ``prior``, which is halfway to 1 on a log scale.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = _term_rates(batch["text"].to_pylist())
            terms, term_ids = np.unique(occurrences.columns, return_inverse=True)
            cells, inverse = np.unique(
                term_ids * occurrences.size + occurrences.rows, return_inverse=True
            )
            term_ids, rows = np.divmod(cells, occurrences.size)
            # Cap each text's contribution at one observation, however often it repeats the term.
            counts = np.minimum(np.bincount(inverse, occurrences.values), 1.0)
            toxic_counts = counts * batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            sums = [
                np.bincount(term_ids, values).astype(float)
                for values in (toxic_counts, counts)
            ]
            yield pa.record_batch(
                [terms.view(np.int64), *sums], ["term", "toxic", "total"]
            )

    toxic, total = F.col("toxic"), F.col("total")
    log_likelihood_ratios = [
        F.coalesce(observed * F.log(observed / (total * fraction)), F.lit(0.0))
        for observed, fraction in (
            (toxic, toxic_fraction),
            (total - toxic, 1 - toxic_fraction),
        )
    ]
    has_min_lift = toxic / toxic_fraction * prior**0.5 >= (total - toxic) / (
        1 - toxic_fraction
    )
    selected = (
        sample.mapInArrow(count_terms, "term bigint, toxic double, total double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .withColumn("evidence", F.round(2 * sum(log_likelihood_ratios), 6))
        .filter(has_min_lift & (F.col("evidence") >= settings.min_evidence))
    )
    return np.sort(selected.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _collect_rates(
    sample: DataFrame, terms: np.ndarray
) -> tuple[TermRates, np.ndarray]:
    """Collect the sample's rates for ``terms`` and its toxic labels in a deterministic order."""

    @F.arrow_udf("struct<columns array<int>, rates array<float>>")
    def vectorise(texts: pa.Array) -> pa.Array:
        rates = _vocabulary_term_rates(texts.to_pylist(), terms)
        bounds = np.searchsorted(rates.rows, np.arange(rates.size + 1)).astype(np.int32)
        parts = (rates.columns.astype(np.int32), rates.values.astype(np.float32))
        lists = [pa.ListArray.from_arrays(bounds, part) for part in parts]
        return pa.StructArray.from_arrays(lists, ["columns", "rates"])

    features = sample.select(
        "toxic", F.xxhash64("text").alias("key"), vectorise("text").alias("row")
    )
    table = features.select("toxic", "key", "row.*").toArrow()
    table = table.sort_by([("toxic", "ascending"), ("key", "ascending")])
    columns, values = (table[name].combine_chunks() for name in ("columns", "rates"))
    entries = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        TermRates(len(table), *(part.to_numpy() for part in entries)),
        table["toxic"].to_numpy(),
    )
