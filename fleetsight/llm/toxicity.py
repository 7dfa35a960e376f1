"""Tag toxic spans with a conditional random field (CRF) and score documents from them.

Labels are usually document-level, so training first derives token labels: it finds cues (words and
word stems that occur almost only in toxic documents) and tags them in those documents. The CRF is
trained on these tags, and a logistic regression converts its marginals into a document score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from fleetsight.llm.arrays import (
    ByteStringArray,
    mark_group_starts,
    concat_ranges,
    splitmix64,
    build_struct_lists,
    find_true_runs,
)
from fleetsight.llm.columns import doc_id, sanitize_text
from fleetsight.llm.crf import forward_backward, minimize_lbfgs
from fleetsight.llm.tasks import Columns, map_batches
from fleetsight.llm.words import split_words

# A word's forms are the full word plus its stems (prefixes) of these byte lengths.
_STEM_LENGTHS = range(3, 13)
_FEATURE_BITS = 20
_CUE_PURITY = 0.95
_PASSAGE_WORDS = 8
_CLEAN_PASSAGE_SAMPLE_SIZE = 25_000
_WEIGHT_DECAY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the CRF's hashed features and for calibrating the document score."""

    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on `documents` using `labels`, which has `doc_id` and `toxic` (1 or 0).

    Training samples whole texts up to `max_documents` and `max_bytes`, with a third of each budget
    reserved for toxic documents. Null labels are ignored, and a document with conflicting labels
    is toxic. Exact duplicates and most near-duplicates count once. Unless both classes are
    present, the model tags no spans.
    """
    return _fit_model(
        *_sample_training_data(documents, labels, max_documents, max_bytes)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1 and the toxic `spans` for each row.

    A span is a run of words that each have a marginal probability above 0.5. `start` and `end`
    (exclusive) are code point offsets, and `probability` is the highest marginal in the span.

    Text that is null or has no words scores 0. Duplicate rows and rows with a null ID are
    preserved. Other columns are ignored. Texts of any length are processed in full. Empty input
    returns an empty DataFrame.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        documents.select(doc_id(), sanitize_text()),
        lambda batch: _score_batch(model_bc.value, batch),
        "doc_id bigint, score double, "
        "spans array<struct<start: bigint, end: bigint, probability: double>>",
    )


class _TokenizedTexts:
    """A batch of tokenized texts, with the hashed forms of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.terms, self.offsets = self.words.terms, self.words.offsets
        self.lengths = np.diff(self.offsets)
        self.documents = np.repeat(np.arange(len(texts), dtype=np.int32), self.lengths)
        self.follows = ~mark_group_starts(self.documents)

        vocabulary = ByteStringArray.of(
            pc.utf8_lower(self.words.vocabulary.cast(pa.large_string()))
        )
        starts = vocabulary.offsets[:-1]
        sizes = vocabulary.lengths
        sums = np.zeros(len(vocabulary.data) + 1, np.uint64)
        np.cumsum(
            splitmix64(concat_ranges(0, sizes) << 8 | vocabulary.data), out=sums[1:]
        )
        stems = [
            sums[starts + np.minimum(sizes, size)] - sums[starts]
            for size in _STEM_LENGTHS
        ]
        # Use 0 as a placeholder when a word is shorter than the stem length.
        self.forms = np.stack(
            [
                ~(sums[starts + sizes] - sums[starts]),
                *(stem * (sizes >= size) for stem, size in zip(stems, _STEM_LENGTHS)),
            ]
        )

    def features(self) -> np.ndarray:
        """Return each distinct word's feature IDs for the next token, previous token and itself."""
        context_hashes = [
            splitmix64(self.forms[0] + np.uint64(side)) for side in (1, 2)
        ]
        return (np.vstack([*context_hashes, self.forms]) >> 64 - _FEATURE_BITS).view(
            np.int64
        )

    def marginals(self, model: ToxicityModel) -> np.ndarray:
        scores = _compute_emissions(
            model.weights[self.features()].astype(float), self.terms, self.follows
        )
        return forward_backward(
            scores + model.bias, model.coupling, self.follows
        ).inside

    def first_of_near_copies(self, is_toxic: np.ndarray) -> np.ndarray:
        """Return the first non-empty document's index per label and five-word shingle MinHash."""
        hashes = shingles = self.forms[0][self.terms]
        for _ in range(4):
            shingles = splitmix64(np.roll(shingles, 1) * self.follows + hashes)
        non_empty = np.flatnonzero(self.lengths)
        minhashes = np.minimum.reduceat(shingles, self.offsets[non_empty])
        return np.sort(
            non_empty[np.unique(minhashes + is_toxic[non_empty], return_index=True)[1]]
        )


def _compute_emissions(
    weights: np.ndarray, terms: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Compute each token's emission score from the weights of `_TokenizedTexts.features`."""
    from_previous = np.roll(weights[0][terms], 1) * has_previous
    from_next = np.roll(weights[1][terms] * has_previous, -1)
    return weights[2:].sum(0)[terms] + from_previous + from_next


def _build_document_features(
    tokens: _TokenizedTexts, marginals: np.ndarray
) -> np.ndarray:
    """Build per-document features: an intercept, log toxic probability mass and log length.

    Marginals are squared so that many low-probability words do not add up to a high score.
    """
    mass = np.bincount(tokens.documents, marginals**2, len(tokens.lengths))
    return np.column_stack(
        [np.ones(len(mass)), np.log1p(4 * mass), np.log1p(tokens.lengths / 500)]
    )


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    tokens = _TokenizedTexts(batch["text"])
    texts = ByteStringArray.of(batch["text"])
    marginals = tokens.marginals(model)
    span_starts, span_ends = find_true_runs(marginals > 0.5, tokens.offsets)
    doc_indices = tokens.documents[span_starts]
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    doc_starts = to_char_offsets(texts.offsets[doc_indices])
    return {
        "doc_id": batch["doc_id"],
        "score": _sigmoid(
            _build_document_features(tokens, marginals) @ model.calibration
        )
        * (tokens.lengths > 0),
        "spans": build_struct_lists(
            doc_indices,
            len(batch),
            start=to_char_offsets(tokens.words.byte_starts[span_starts]) - doc_starts,
            end=to_char_offsets(tokens.words.byte_ends[span_ends - 1]) - doc_starts,
            probability=np.maximum.reduceat(marginals, span_starts),
        ),
    }


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a stratified sample of texts, their labels and their inverse sampling weights."""
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    # The hash distinguishes texts that share an ID, so only those within the budget are collected.
    texts = documents.select(doc_id(), sanitize_text()).withColumn(
        "draw", xxhash64("doc_id", "text")
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    candidates = sizes.join(doc_labels, "doc_id").drop("doc_id").distinct()
    label_by_hash: dict[int, bool] = {}
    for toxic, fraction in ((True, 1 / 3), (False, 2 / 3)):
        remaining_bytes = max_bytes * fraction
        stratum = candidates.filter(col("toxic") == toxic).orderBy("draw")
        for row in stratum.take(int(max_documents * fraction)):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                label_by_hash[row.draw] = toxic

    sampled_hashes = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash.keys(), pa.int64())})
    )
    sample = (
        texts.join(broadcast(sampled_hashes), "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = np.array(
        [label_by_hash[doc_hash] for doc_hash in sample["draw"].to_pylist()], bool
    )
    num_labelled = np.where(
        is_toxic, class_counts.get(True, 0), class_counts.get(False, 0)
    )
    num_sampled = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    return sample["text"].combine_chunks(), is_toxic, num_labelled / num_sampled


def _fit_model(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    unique_idx = _TokenizedTexts(texts).first_of_near_copies(is_toxic)
    tokens = _TokenizedTexts(texts.take(unique_idx))
    is_toxic = is_toxic[unique_idx]
    model = _fit_crf(tokens, _label_tokens(tokens, is_toxic))
    features = _build_document_features(tokens, tokens.marginals(model))
    return replace(
        model, calibration=_fit_logistic(features, is_toxic, sample_weights[unique_idx])
    )


def _label_tokens(tokens: _TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the tokens in toxic documents that have a cue among their forms.

    The search is repeated on toxic documents that have no tags yet, where cues from
    low-resource languages are easier to detect.
    """
    in_toxic_doc = is_toxic[tokens.documents]
    tags = np.zeros(len(in_toxic_doc), bool)
    is_untagged_toxic = is_toxic
    while (has_cue := _find_cue_words(tokens, is_untagged_toxic, ~is_toxic)).any():
        tags |= in_toxic_doc & has_cue[tokens.terms]
        is_untagged_toxic = is_toxic & (np.bincount(tokens.documents, tags) == 0)
    return tags


def _find_cue_words(
    tokens: _TokenizedTexts, is_toxic: np.ndarray, is_clean: np.ndarray
) -> np.ndarray:
    """Return a mask of distinct words with a form that separates toxic from clean documents.

    A likelihood-ratio test compares "nearly all documents with this form are toxic" against the
    base rate. The ratio must exceed the vocabulary size, to correct for multiple comparisons.
    """
    base_rate = (
        tokens.lengths @ is_toxic / max(tokens.lengths @ (is_toxic | is_clean), 1)
    )
    has_cue = np.zeros(tokens.forms.shape[1], bool)
    if not 0 < base_rate < _CUE_PURITY:
        return has_cue
    toxic_llr, clean_llr = np.log(
        [_CUE_PURITY / base_rate, (1 - base_rate) / (1 - _CUE_PURITY)]
    )
    doc_llr = toxic_llr * is_toxic - clean_llr * is_clean
    term_docs, counts = np.unique_counts(
        tokens.terms.astype(np.int64) << 32 | tokens.documents
    )
    for forms in tokens.forms:
        form_ids = np.unique_inverse(forms).inverse_indices
        form_docs, inverse = np.unique_inverse(
            form_ids[term_docs >> 32] << 32 | term_docs & 0xFFFFFFFF
        )
        form_idx = form_docs >> 32
        doc_idx = form_docs & 0xFFFFFFFF
        # Sublinear term frequency: repeats in a document count, but less than separate documents.
        form_llr = np.bincount(
            form_idx, doc_llr[doc_idx] * (1 + np.log(np.bincount(inverse, counts)))
        )
        is_cue = (form_llr > np.log(len(forms))) & (
            np.bincount(form_idx, is_toxic[doc_idx]) > 1
        )
        has_cue |= is_cue[form_ids] & (forms != 0)
    return has_cue


def _fit_crf(tokens: _TokenizedTexts, tags: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of `tags` on all tagged passages and a sample of untagged ones."""
    passage_ids = np.arange(len(tags)) // _PASSAGE_WORDS
    is_selected = np.bincount(passage_ids, tags) > 0
    is_selected[
        np.random.default_rng(0).permutation(len(is_selected))[
            :_CLEAN_PASSAGE_SAMPLE_SIZE
        ]
    ] = True
    train_idx = np.flatnonzero(is_selected[passage_ids])
    has_previous = tokens.follows[train_idx] & (np.diff(train_idx, prepend=-2) == 1)
    tags = tags[train_idx].astype(float)
    num_tagged_pairs = tags @ (np.roll(tags, 1) * has_previous)
    vocabulary, terms = np.unique(tokens.terms[train_idx], return_inverse=True)
    hash_buckets, features = np.unique(
        tokens.features()[:, vocabulary], return_inverse=True
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = parameters[:-2], parameters[-2:]
        scores = _compute_emissions(weights[features], terms, has_previous) + bias
        posterior = forward_backward(scores, coupling, has_previous)
        errors = posterior.inside - tags
        term_gradients = np.empty(features.shape)
        term_gradients[0] = np.bincount(terms, np.roll(errors * has_previous, -1))
        term_gradients[1] = np.bincount(terms, np.roll(errors, 1) * has_previous)
        term_gradients[2:] = np.bincount(terms, errors)
        gradient = np.append(
            np.bincount(features.ravel(), term_gradients.ravel()),
            [errors.sum(), posterior.both_inside.sum() - num_tagged_pairs],
        )
        loss = posterior.log_partition - scores @ tags - coupling * num_tagged_pairs
        decay = _WEIGHT_DECAY * parameters
        return loss + decay @ parameters / 2, gradient + decay

    initial = np.append(
        np.zeros(len(hash_buckets)), [np.log((tags.sum() + 1) / (len(tags) + 100)), 0]
    )
    fitted = minimize_lbfgs(loss_and_gradient, initial) if tags.any() else initial
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[hash_buckets] = fitted[:-2]
    return ToxicityModel(weights, *fitted[-2:], calibration=np.zeros(0))


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    normalised_weights = (
        sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    )
    # With few or no labels, the prior predicts clean unless the document has a toxic span.
    prior = np.array([-3.0, 2.0, 0.0])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ weights
        decay = _WEIGHT_DECAY * (weights - prior)
        loss = normalised_weights @ (np.logaddexp(0, scores) - scores * is_toxic)
        gradient = (normalised_weights * (_sigmoid(scores) - is_toxic)) @ features
        return loss + decay @ (weights - prior) / 2, gradient + decay

    return minimize_lbfgs(loss_and_gradient, prior)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))
