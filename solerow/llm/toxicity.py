"""Sentence-level toxicity scoring, trained on document-level labels only.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores.
Features are words and word prefixes, which generalize to unseen inflections. Weights are
non-negative, so adding benign text cannot lower the score of toxic content.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from solerow.functions.columns import col
from solerow.llm import noisy_or
from solerow.llm.corpus import select_texts, sanitize_text
from solerow.llm.tasks import Batches, map_batches, prepare_workers, slices
from solerow.sources.workspace import materialize_with_metrics
from solerow.validation import require_columns

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
MAX_TRAINING_DOCS = 30_000
MAX_FEATURES = 20_000
MIN_TOXIC_DOCS = 3
MIN_LIFT = 3
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
# In a large feature set, some features reach about this log-likelihood ratio by chance.
# Regularization is strong near it and negligible well above it, so a toxic term keeps its weight
# even if it never occurs alone in the training data.
LLR_THRESHOLD = 7.0

# Matches cover the text without gaps. A sentence with no terminator is split at the first
# whitespace after 400 characters.
_SENTENCE = re.compile(
    r"(?=.)[^.!?。！？\n]{0,400}[^\s.!?。！？]*[\s.!?。！？]*", re.DOTALL
)
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—。！？、，"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier where a sentence's logit is ``bias`` plus its feature weights.

    A feature is either a lowercase word followed by a space or a word prefix.
    """

    weights: dict[str, float]
    bias: float

    def assess(self, text: Column) -> Column:
        """Return a struct column with the text's ``score`` and its ``offending`` sentences."""

        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(batch_slice) for batch_slice in slices(texts)]
            )

        schema = "score DOUBLE, offending ARRAY<STRUCT<start: LONG, end: LONG, score: DOUBLE>>"
        return arrow_udf(assess_texts, schema)(sanitize_text(text))

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        sentences = Sentences(texts)
        weights = np.array([*self.weights.values()])
        sentence_ids, feature_ids = sentences.find(pa.array(self.weights, pa.string()))
        logits = self.bias + np.bincount(
            sentence_ids, weights[feature_ids], len(sentences)
        )
        hazards = noisy_or.hazard(logits) * sentences.has_words
        sentence_scores = noisy_or.probability(hazards)
        flagged = np.flatnonzero(sentence_scores >= SENTENCE_THRESHOLD)
        span_columns = [*sentences.spans(flagged), sentence_scores[flagged]]
        offending = pa.ListArray.from_arrays(
            np.searchsorted(sentences.document[flagged], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(span_columns, ["start", "end", "score"]),
        )
        doc_scores = noisy_or.probability(
            np.bincount(sentences.document, hazards, len(texts))
        )
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_docs`` labelled documents, sampled by a hash of their ids.

    Spark counts the sample's features and selects the ``MAX_FEATURES`` most predictive of
    toxicity. Only their occurrences are collected to the driver for fitting, not the texts.

    Null ids and labels are ignored. Documents are deduplicated by id, keeping the maximum text,
    and are toxic if any of their labels is 1. With no toxic examples the model scores every text
    close to 0, and with no clean examples close to 1.
    """
    require_columns(labels, id_col=[id_col], label_col=[label_col])
    sampled_labels = (
        labels.groupBy(col(id_col).cast("long").alias("doc_id"))
        .agg(F.max(col(label_col).cast("int") == 1).alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sample, metrics = materialize_with_metrics(
        select_texts(docs, id_col, text_col)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text")),
        n_toxic=count_if("toxic"),
        n_clean=count_if(~F.col("toxic")),
    )
    feature_llrs = _select_features(sample, metrics["n_toxic"], metrics["n_clean"])
    penalties = (LLR_THRESHOLD / np.array([*feature_llrs.values()])) ** 4
    weights, bias = noisy_or.fit(_collect_bags(sample, [*feature_llrs]), penalties)
    return ToxicityModel(
        {feature: w for feature, w in zip(feature_llrs, weights.tolist()) if w > 0},
        bias,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``offending`` sentences.

    A sentence has ``start`` and exclusive ``end`` offsets in code points, and its own ``score``. A
    null or blank text scores 0. Every row is scored on its text, regardless of id, with no shuffle.
    """
    prepare_workers(docs.sparkSession)
    prediction = model.assess(F.col("text")).alias("verdict")
    return (
        select_texts(docs, id_col, text_col)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    require_columns(docs, text_col=[text_col])
    prepare_workers(docs.sparkSession)
    return docs.filter(model.assess(col(text_col))["score"] < threshold)


class Sentences:
    """A batch of texts split into sentences. Features are extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        doc_sentences = [_SENTENCE.findall(text) for text in texts.to_pylist()]
        self.document = np.repeat(
            np.arange(len(texts)), [len(sentences) for sentences in doc_sentences]
        )
        self._sentences = pa.array(chain.from_iterable(doc_sentences), pa.string())
        tokens = pc.utf8_split_whitespace(self._sentences)
        encoded = tokens.flatten().dictionary_encode()
        self._sentence_of = pc.list_parent_indices(tokens).to_numpy()
        self._word_of = encoded.indices.to_numpy()
        self._words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
        self._word_lengths = pc.utf8_length(self._words).to_numpy()
        self.has_words = np.zeros(len(self), bool)
        self.has_words[self._sentence_of[self._word_lengths[self._word_of] > 0]] = True

    def __len__(self) -> int:
        return len(self.document)

    def find(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into ``features`` of each feature occurrence."""
        matches = []
        for word_features in self._features():
            feature_ids = (
                pc.index_in(word_features, features)
                .fill_null(-1)
                .to_numpy()[self._word_of]
            )
            matches.append(
                (self._sentence_of[feature_ids >= 0], feature_ids[feature_ids >= 0])
            )
        return tuple(np.concatenate(column) for column in zip(*matches))

    def document_counts(self, is_toxic: np.ndarray) -> Batches:
        """Yield batches of each feature's document frequency in toxic and in clean texts."""
        for word_features in self._features():
            encoded = word_features.dictionary_encode()
            feature_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[self._word_of]
            )
            pairs = np.sort(
                (feature_ids * len(is_toxic) + self.document[self._sentence_of])[
                    feature_ids >= 0
                ]
            )
            feature_ids, doc_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(is_toxic)
            )
            n_toxic, n_clean = (
                np.bincount(feature_ids[class_mask], minlength=len(encoded.dictionary))
                for class_mask in (is_toxic[doc_indices], ~is_toxic[doc_indices])
            )
            counts = {"feature": encoded.dictionary, "toxic": n_toxic, "clean": n_clean}
            yield pa.record_batch(counts)

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts."""
        offsets = np.append(0, np.cumsum(pc.utf8_length(self._sentences).to_numpy()))
        text_start = offsets[
            np.searchsorted(self.document, self.document[sentence_ids])
        ]
        return (
            offsets[sentence_ids] - text_start,
            offsets[sentence_ids + 1] - text_start,
        )

    def _features(self) -> Iterator[pa.Array]:
        """Yield one array per feature type, with a value per distinct word (null if too short)."""
        whole_words = pc.binary_join_element_wise(self._words, "", " ")
        yield pc.if_else(self._word_lengths > 0, whole_words, None)
        for length in PREFIX_LENGTHS:
            prefix = pc.utf8_slice_codeunits(self._words, 0, length)
            yield pc.if_else(self._word_lengths >= length, prefix, None)


def _select_features(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Return the features most predictive of toxicity, mapped to their log-likelihood ratios."""
    if not n_toxic or not n_clean:
        return {}

    def count_features(batches: Batches) -> Batches:
        for batch_slice in chain.from_iterable(map(slices, batches)):
            is_toxic = batch_slice["toxic"].to_numpy(zero_copy_only=False)
            yield from Sentences(batch_slice["text"]).document_counts(is_toxic)

    def compute_llr_term(count_col: str, class_size: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * class_size / (n_toxic + n_clean)
        return F.col(count_col) * log(greatest(count_col, lit(1)) / expected)

    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 1) / (n_clean + 1))
    top_features = (
        map_batches(sample, count_features, "feature STRING, toxic LONG, clean LONG")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= MIN_TOXIC_DOCS) & (lift >= MIN_LIFT))
        .withColumn(
            "evidence",
            compute_llr_term("toxic", n_toxic) + compute_llr_term("clean", n_clean),
        )
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_FEATURES)
    )
    return {row.feature: row.evidence for row in top_features.collect()}


def _collect_bags(sample: DataFrame, features: list[str]) -> noisy_or.Bags:
    schema = """
        doc_id LONG, toxic BOOLEAN, n_sentences LONG, sentences ARRAY<INT>, features ARRAY<INT>
    """
    rows = (
        map_batches(sample, partial(_build_bags, features), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    bag_ids = pc.list_parent_indices(rows["sentences"].combine_chunks()).to_numpy()
    sentence_ids = pc.list_flatten(rows["sentences"]).to_numpy()
    instance_keys, instances = np.unique(
        bag_ids << 32 | sentence_ids, return_inverse=True
    )
    return noisy_or.Bags(
        labels=rows["toxic"].to_numpy(),
        n_plain=rows["n_sentences"].to_numpy()
        - np.bincount(instance_keys >> 32, minlength=len(rows)),
        bag_of=instance_keys >> 32,
        instances=instances,
        features=pc.list_flatten(rows["features"]).to_numpy(),
    )


def _build_bags(features: list[str], batches: Batches) -> Batches:
    for batch_slice in chain.from_iterable(map(slices, batches)):
        sentences = Sentences(batch_slice["text"])
        sentence_ids, feature_ids = sentences.find(pa.array(features, pa.string()))
        order = np.argsort(sentence_ids, kind="stable")
        offsets = np.searchsorted(
            sentences.document[sentence_ids[order]], np.arange(len(batch_slice) + 1)
        )
        doc_indices = sentences.document[sentences.has_words]
        yield pa.record_batch(
            {
                "doc_id": batch_slice["doc_id"],
                "toxic": batch_slice["toxic"],
                "n_sentences": np.bincount(doc_indices, minlength=len(batch_slice)),
                "sentences": pa.ListArray.from_arrays(
                    offsets, sentence_ids[order].astype(np.int32)
                ),
                "features": pa.ListArray.from_arrays(offsets, feature_ids[order]),
            }
        )
