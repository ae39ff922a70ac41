"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each n-gram present in a text is weighted by the log ratio of its counts in good and bad texts. A linear SVM is
trained on these features, and its margins are calibrated on held-out texts that neither step has seen.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.batches import slice_batches
from hirescope.llm.columns import append_struct_fields, let, quoted_col, text_or_empty
from hirescope.llm.linear_svm import fit_linear_svm, fit_platt_scaling, sigmoid
from hirescope.llm.ngrams import count_buckets, hash_ngrams
from hirescope.llm.sampling import sampling_key, sample_within_budget
from hirescope.session import materialize_to_parquet

_HASH_BITS = 18
_NUM_BUCKETS = 2**_HASH_BITS
_SMOOTHING = 1.0
_PRIOR_SLOPE = 3.0
_CALIBRATION_FOLDS = 5


def _byte_shape(byte: int) -> int:
    character = chr(byte) if byte < 128 else "a"
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0") if character.isdigit() else byte


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint32)


@dataclass(frozen=True)
class QualityClassifier:
    """Fixed-size model: a log-count ratio and weight per hash bucket (bias last), plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = _PRIOR_SLOPE
    intercept: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(
            self.weights.take(buckets) @ _scale_features(self.ratios, buckets)
            + self.weights[-1]
        )

    def score(self, text: bytes) -> float:
        return float(
            sigmoid(
                self.slope * self.margin(_extract_binary_features(text))
                + self.intercept
            )
        )


def fit_quality_classifier(
    labelled_df: DataFrame,
    *,
    texts_per_class: int = 4_000,
    bytes_per_class: int = 32 * 1024**2,
    cost: float = 1.0,
    label_column: str = "quality",
    text_column: str = "text",
) -> QualityClassifier:
    """Fit a binary classifier on labels 0 and 1, ignoring rows with any other label or a null label.

    One fifth of the texts is held out for calibration, and the log-count ratios are computed on the rest. The SVM
    and the calibration are fitted in a single task, on a sample of whole texts bounded by ``texts_per_class`` and
    ``bytes_per_class``. Texts are deduplicated per label, and both splitting and sampling use a hash of the text.
    If either class is missing, return a constant model that predicts the smoothed proportion of label 1.
    """
    text = text_or_empty(text_column).cast("binary")
    label = quoted_col(label_column).try_cast("int")
    df = labelled_df.select(label.alias("label"), text.alias("text")).where(
        "label IN (0, 1)"
    )
    df = df.withColumn("digest", F.xxhash64("text")).dropDuplicates(["digest", "label"])
    is_calibration = F.pmod(F.hash("digest"), F.lit(_CALIBRATION_FOLDS)) == 0
    df = materialize_to_parquet(
        df.withColumns(
            {
                "draw": sampling_key("text"),
                "is_spare": is_calibration,
                "size": F.length("text"),
            }
        )
    )

    class_stats = (
        df.groupBy("label")
        .agg(F.count("*"), F.sum("size"), F.count_if(~F.col("is_spare")))
        .collect()
    )
    if len(class_stats) < 2:
        counts = {label: count for label, count, *_ in class_stats}
        odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
        return QualityClassifier(
            np.zeros(_NUM_BUCKETS, np.float32),
            np.zeros(_NUM_BUCKETS + 1),
            0.0,
            float(np.log(odds)),
        )
    if not all(train_count for *_, train_count in class_stats):
        df = df.withColumn("is_spare", F.lit(False))

    ratios = _compute_log_count_ratios(df.where(~F.col("is_spare")))
    sample_rates = [
        min(1.0, texts_per_class / count, bytes_per_class / max(size, 1))
        for _, count, size, _ in sorted(class_stats)
    ]
    downsampled_df = df.where(F.col("draw") < F.get(F.lit(sample_rates), "label"))
    sample_df = sample_within_budget(
        downsampled_df, "label", texts_per_class, F.col("size"), bytes_per_class
    )
    fit_partition = partial(
        _fit_on_sample, labelled_df.sparkSession.sparkContext.broadcast(ratios), cost
    )
    single_partition_df = sample_df.repartition(1).sortWithinPartitions("draw", "label")
    fitted = single_partition_df.mapInArrow(
        fit_partition, "weights binary, slope double, intercept double"
    ).first()
    if fitted is None:
        raise ValueError(
            "the sample is empty; raise texts_per_class and bytes_per_class"
        )
    # Correct the intercept: sampling the classes at different rates scales the calibrated odds by the rate ratio.
    intercept = fitted.intercept - float(np.log(sample_rates[1] / sample_rates[0]))
    return QualityClassifier(
        ratios, np.frombuffer(fitted.weights), fitted.slope, intercept
    )


def classify_quality(
    docs: DataFrame,
    model: QualityClassifier,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold`` and 0 otherwise.

    The full text is scored, and null text is treated as empty. No shuffle is needed: duplicate rows get the same
    score, and empty input gives empty output. Existing columns are preserved unless an output column replaces them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.score(text.as_py()) for text in texts], pa.float64()
        )

    prediction = let(
        score(text_or_empty(text_column).cast("binary")),
        lambda prob: F.struct(
            prob.alias("score"), (prob >= threshold).cast("int").alias("predicted")
        ),
    )
    return append_struct_fields(docs, prediction, ["score", "predicted"])


def _extract_binary_features(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets for n-grams of words, character shapes, and word and line repetition."""
    word_hashes = np.fromiter(map(crc32, text.split()), np.uint32)
    line_hashes = np.fromiter(map(crc32, filter(None, text.split(b"\n"))), np.uint32)
    shapes = _BYTE_SHAPES.take(np.frombuffer(b"\n" + text + b"\n", np.uint8))
    shapes = shapes[np.append(True, shapes[1:] != shapes[:-1])]
    feature_groups = (
        (word_hashes, 2),
        (shapes, 5),
        (_repetition_features(word_hashes), 4),
        (_repetition_features(line_hashes), 3),
    )
    buckets = [
        hash_ngrams(codes, max_n, _HASH_BITS, seed)
        for seed, (codes, max_n) in enumerate(feature_groups, 1)
    ]
    return count_buckets(np.concatenate(buckets))[0]


def _repetition_features(codes: np.ndarray) -> np.ndarray:
    """Return the bit length of each code's consecutive repeat count, which binary features alone cannot capture."""
    positions = np.arange(len(codes))
    run_start = np.maximum.accumulate(
        np.where(codes != np.roll(codes, 1), positions, 0)
    )
    return np.frexp(positions - run_start)[1].astype(np.uint32)


def _scale_features(ratios: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Weight binary features by their log-count ratios, then L2-normalize so long and short texts are comparable."""
    values = ratios.take(buckets)
    return values / (np.linalg.norm(values) or 1)


def _compute_log_count_ratios(df: DataFrame) -> np.ndarray:
    partial_counts = df.select("label", "text").mapInArrow(
        _count_features, "slot int, bad long, good long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("bad"), F.sum("good")).toArrow()
    counts = np.full((2, _NUM_BUCKETS), _SMOOTHING)
    counts[:, totals["slot"].to_numpy()] += [
        column.to_numpy() for column in totals.columns[1:]
    ]
    log_prob_bad, log_prob_good = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (log_prob_good - log_prob_bad).astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_BUCKETS), np.int64)
    for batch in slice_batches(batches, "text"):
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            counts[label][_extract_binary_features(text)] += 1
    buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [buckets.astype(np.int32), counts[0][buckets], counts[1][buckets]],
        ["slot", "bad", "good"],
    )


def _fit_on_sample(
    shared_ratios: Broadcast, cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ratios = shared_ratios.value
    train_set = []
    calibration_set = []
    for batch in slice_batches(batches, "text"):
        for row in batch.to_pylist():
            (calibration_set if row["is_spare"] else train_set).append(
                (_extract_binary_features(row["text"]), row["label"])
            )

    features = [buckets for buckets, _ in train_set]
    targets = np.array([2.0 * label - 1 for _, label in train_set])
    model = QualityClassifier(
        ratios,
        fit_linear_svm(
            features,
            [_scale_features(ratios, buckets) for buckets in features],
            targets,
            _NUM_BUCKETS,
            cost,
        ),
    )
    margins = np.array([model.margin(buckets) for buckets, _ in calibration_set])
    slope, intercept = fit_platt_scaling(
        margins, np.array([label for _, label in calibration_set], bool), _PRIOR_SLOPE
    )
    yield pa.record_batch(
        {
            "weights": [model.weights.tobytes()],
            "slope": [slope],
            "intercept": [intercept],
        }
    )
