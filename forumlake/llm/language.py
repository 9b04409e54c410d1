"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits, and each bit is predicted by a binary logistic
classifier over hashed character n-grams. A text is assigned the language with the nearest codeword
under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which weights each bit's logistic
loss by its accuracy for that language. Codewords differ in half their bits, so decoding tolerates
a few classifier errors. A text nearly equidistant from two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.columns import map_texts, sanitize_text, with_struct_fields
from forumlake.sources.scratch import short_lived_scratch, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 256

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
TRAINING_SHARDS = 8
EPOCHS = 3
LEARNING_RATE = 4.0
# Also train on one excerpt of this length per sampled text, so the model handles short texts.
EXCERPT_CHARACTERS = 48

_CHUNK_CHARACTERS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("runner_up", pa.string()),
        ("ambiguous", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` have shape (languages, bits), ``weights`` (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each binary classifier's margin: the log odds that its bit is +1."""
        features, values = extract_ngram_features(text)
        return values @ self.weights.take(features, axis=0)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over the negated weighted codeword losses."""
        losses = np.logaddexp(0, -self.codewords * margins.astype(np.float64))
        distance = np.average(losses, axis=1, weights=self.reliability)
        # Two codewords differ in half their bits, so twice the gap is the log odds between them.
        odds = np.exp(2 * (distance.min() - distance))
        return odds / odds.sum()

    def predict(
        self, text: str, min_score_gap: float
    ) -> tuple[str, float, str | None, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, False
        scores = self.decode(self.margins(text))
        best, runner_up = np.argsort(-scores, kind="stable")[:2]
        ambiguous = bool(scores[best] - scores[runner_up] < min_score_gap)
        return self.languages[best], scores[best], self.languages[runner_up], ambiguous


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2_000,
) -> LanguageModel:
    """Train a model on a sample of up to about ``texts_per_language`` distinct texts per label.

    Rows with no label or no letters are ignored, and duplicates are counted once. Sampling is by
    text hash, so the model doesn't depend on row order or partitioning. Shards are trained
    independently on the executors, and only their weights are collected and averaged. With no
    training data, the model has no languages.
    """
    training_df = labelled_df.select(
        F.col(label).cast("string"), sanitize_text(text)
    ).toDF("label", "text")
    training_df = training_df.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    training_df = training_df.withColumn("draw", F.xxhash64("text"))
    label_counts = dict(
        training_df.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    languages = sorted(label_counts)
    code_matrix = codewords(len(languages))
    initial_weights = np.zeros((1 << FEATURE_BITS, code_matrix.shape[1]), np.float32)
    model = LanguageModel(
        languages, code_matrix, initial_weights, np.ones(code_matrix.shape)
    )
    if len(languages) < 2:
        return model
    with short_lived_scratch():
        sample_df = stage(
            _sample_training_texts(training_df, label_counts, texts_per_language)
        )
        model = replace(
            model,
            weights=_fit_bit_classifiers(
                sample_df, dict(zip(languages, code_matrix, strict=True))
            ),
        )
        return replace(model, reliability=_evaluate_bit_accuracy(sample_df, model))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score_gap: float = 0.05,
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    Predictions use the full text and no other column. A prediction is ambiguous if its score
    exceeds the runner-up's by less than ``min_score_gap``; ties go to the first language in sort
    order. If the text is null or has no letters, or the model has no languages, the result is
    ``und``, ambiguous, with score 0. Duplicate rows get identical results, and empty input gives
    an empty result. Input columns with these four names are overwritten; all others are preserved.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(document_text: str) -> tuple:
        return LanguageModel(**model_bc.value).predict(document_text, min_score_gap)

    return with_struct_fields(documents, map_texts(text, predict, _PREDICTION_TYPE))


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: an exhaustive code for up to five languages, else a Hadamard code."""
    index = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> index
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (n_languages - 1).bit_length()) & index
        )
    return np.where(bits & 1, 1, -1).astype(np.float32)


def extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and the square roots of their frequencies (unit L2 norm)."""
    counts = 0
    for start in range(0, len(text) + 1, _CHUNK_CHARACTERS):
        chunk = f" {text[start : start + _CHUNK_CHARACTERS]} ".lower().encode()
        utf32_bytes = (
            chunk.translate(_PUNCTUATION_TO_SPACE).decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, "<u4")
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            )
        buckets = np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)
        chunk_counts = np.bincount(buckets, minlength=1 << FEATURE_BITS)
        counts = counts + chunk_counts if start else chunk_counts
    features = np.flatnonzero(counts > 0)
    frequencies = counts[features].astype(np.float32)
    return features, np.sqrt(frequencies / frequencies.sum())


def _sample_training_texts(
    training_df: DataFrame, label_counts: dict[str, int], per_language: int
) -> DataFrame:
    fractions = (
        (F.lit(label), F.lit(per_language / max(count, 1)))
        for label, count in label_counts.items()
    )
    uniform_hash = F.shiftrightunsigned("draw", 11) / 2**53
    sample_df = training_df.where(
        uniform_hash < F.create_map(*chain(*fractions))[F.col("label")]
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("shard", "label").orderBy("draw")
    )
    return (
        sample_df.withColumn("shard", F.pmod("draw", TRAINING_SHARDS))
        .withColumn("place", row_number)
        .where(F.col("place") <= -(-per_language // TRAINING_SHARDS))
        .select("shard", "label", "draw", "text", _extract_excerpt(0).alias("excerpt"))
    )


def _extract_excerpt(seed: int) -> Column:
    max_start = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(1))
    start = F.pmod(F.hash("draw", F.lit(seed)), max_start) + 1
    return F.substring("text", start, F.lit(EXCERPT_CHARACTERS))


def _fit_bit_classifiers(
    sample_df: DataFrame, codebook: dict[str, np.ndarray]
) -> np.ndarray:
    """Fit logistic regression for all bits at once with SGD per shard, then average the weights."""
    n_bits = len(next(iter(codebook.values())))

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = np.zeros((1 << FEATURE_BITS, n_bits), np.float32)
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        for epoch in range(EPOCHS):
            for index in np.random.default_rng(epoch).permutation(len(shard)):
                target = codebook[shard["label"][index].as_py()]
                for column in ("text", "excerpt"):
                    features, values = extract_ngram_features(
                        shard[column][index].as_py()
                    )
                    active_weights = weights.take(features, axis=0)
                    error = (target - np.tanh(values @ active_weights / 2)) / 2
                    step = LEARNING_RATE / (epoch + 1) * error
                    weights[features] = active_weights + np.outer(values, step)
        return pa.table({"shard": shard["shard"][:1], "weights": [weights.tobytes()]})

    weights_df = sample_df.groupBy("shard").applyInArrow(
        fit_shard, "shard long, weights binary"
    )
    shard_weights = [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(weights_df.collect())
    ]
    return (sum(shard_weights) / len(shard_weights)).reshape(-1, n_bits)


def _evaluate_bit_accuracy(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, using new excerpts of the training texts."""
    model_bc = sample_df.sparkSession.sparkContext.broadcast(vars(model))

    def compute_margins(text: str) -> np.ndarray:
        return LanguageModel(**model_bc.value).margins(text)

    bit_margins = F.posexplode(
        map_texts(_extract_excerpt(1), compute_margins, pa.list_(pa.float32()))
    )
    smoothed_rate = (F.count_if(F.col("margin") > 0) + 1) / (F.count("*") + 2)
    rates_df = (
        sample_df.select("label", bit_margins.alias("bit", "margin"))
        .groupBy("label", "bit")
        .agg(smoothed_rate)
    )
    positive_rates = np.full(model.codewords.shape, 0.5)
    for label, bit, rate in rates_df.collect():
        positive_rates[model.languages.index(label), bit] = rate
    return np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
