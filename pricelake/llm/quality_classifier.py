"""Score document quality by co-training two classifiers (Blum and Mitchell, 1998).

One classifier uses the text's content and the other the page's metadata. In each iteration both
score the whole corpus, and the high-confidence predictions of one become pseudo-labels for the
other. A held-out set of labelled documents is used to calibrate each view and to fit the weights
that combine them.

Texts are read once. All later steps run on a materialized table of compact features, and only the
training examples, whose number `CoTrainingSettings` bounds, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, to_json, xxhash64

from pricelake.llm.joins import filter_by_row_keys
from pricelake.llm.labels import sample_labelled_rows
from pricelake.llm.logistic import (
    LinearModel,
    Scaler,
    fit_logistic,
    fit_scaler,
    sigmoid,
)
from pricelake.llm.quality_views import (
    VIEWS,
    build_document_views,
    unpack_features,
    get_view_dimensions,
)
from pricelake.session import stored

_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingSettings:
    """Input columns and hyperparameters for co-training.

    ``tags`` and ``measures`` name the categorical and numeric metadata columns. At most
    ``max_labelled`` labelled documents are used. In each of ``exchanges`` iterations, each view
    labels at most ``pseudo_labels`` documents for the other, requiring a calibrated probability of
    at least ``confidence``. Their sample weight is ``pseudo_weight``, versus 1 for true labels.
    """

    label: str = "quality"
    tags: tuple[str, ...] = ("lang", "source")
    measures: tuple[str, ...] = ("n_chars",)
    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    penalty: float = 5.0
    threshold: float = 0.5

    def row_hash(self) -> Column:
        """Hash all columns that a document's score depends on."""
        metadata = to_json(struct("doc_id", *self.tags, *self.measures))
        return xxhash64("text", metadata)


class ViewModel(NamedTuple):
    """The scaler, classifier and output calibration for one feature view."""

    view: str
    scaler: Scaler
    classifier: LinearModel
    calibration: LinearModel

    def log_odds(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the calibrated log-odds that each document is high quality."""
        features = unpack_features(rows[self.view], len(self.classifier.weights))
        return self.calibration(self.classifier(self.scaler(features))[:, None])


class QualityModel(NamedTuple):
    """The per-view models, the model that combines them, and each view's pseudo-label count."""

    views: list[ViewModel]
    combination: LinearModel
    taught: dict[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and a 0/1 label) and score every row of ``docs``.

    Returns ``doc_id``, ``row_hash``, the probabilities ``content_score``, ``metadata_score`` and
    ``score`` that the document is high quality, and ``kept``: whether ``score`` reaches the
    threshold.

    A null or blank text is never kept. Null metadata is treated as a regular value. Rows with a
    null or duplicate id are scored independently. Without labels every score is 0.5, so all texts
    are kept. Other columns are ignored, and empty input returns no rows.
    """
    views = stored(
        build_document_views(
            docs, settings.row_hash(), settings.tags, settings.measures
        )
    )
    scores = apply_model(views, cotrain(views, labels, settings))
    is_accepted = (col("score") >= settings.threshold) & (col("n_words") > 0)
    return scores.withColumn("kept", is_accepted).drop("n_words")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns."""
    rejected = score_quality(docs, labels, settings).filter(~col("kept"))
    rejected_keys = stored(rejected.select("doc_id", "row_hash").distinct())
    return filter_by_row_keys(docs, settings.row_hash(), rejected_keys, "left_anti")


def cotrain(
    views: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> QualityModel:
    """Fit both classifiers on the materialized output of `build_document_views`."""
    sample = sample_labelled_rows(
        views, labels, settings.label, settings.max_labelled
    ).toArrow()
    sample = sample.sort_by([("is_good", "ascending"), ("row_hash", "ascending")])
    is_holdout = np.arange(len(sample)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    train_set = sample.filter(~is_holdout)
    calibration_set = sample.filter(is_holdout)
    pseudo_labels = {view: sample.slice(0, 0) for view in VIEWS}
    model = _fit_quality_model(train_set, pseudo_labels, calibration_set, settings)

    positive_rate = pc.mean(sample["is_good"]).as_py() or 0.0
    for _ in range(settings.exchanges if 0 < positive_rate < 1 else 0):
        labelled_keys = pa.concat_tables([sample, *pseudo_labels.values()]).select(
            ["row_hash"]
        )
        unlabelled = views.join(
            broadcast(views.sparkSession.createDataFrame(labelled_keys)),
            "row_hash",
            "left_anti",
        )
        new_examples = _sample_pseudo_labels(unlabelled, model, positive_rate, settings)
        if not len(new_examples):
            break
        for view in VIEWS:
            view_examples = new_examples.filter(pc.field("pupil") == view).select(
                sample.column_names
            )
            pseudo_labels[view] = pa.concat_tables(
                [pseudo_labels[view], view_examples.cast(sample.schema)]
            )
        model = _fit_quality_model(train_set, pseudo_labels, calibration_set, settings)
    return model


def apply_model(views: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `build_document_views` features with per-view scores and a combined ``score``."""
    passthrough_cols = ["doc_id", "row_hash", "n_words"]
    score_cols = [*(f"{view}_score" for view in VIEWS), "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = [view_model.log_odds(batch) for view_model in model.views]
            log_odds.append(model.combination(np.column_stack(log_odds)))
            columns = [*batch.select(passthrough_cols).columns, *map(sigmoid, log_odds)]
            yield pa.record_batch(columns, names=[*passthrough_cols, *score_cols])

    schema = ", ".join(
        [
            *(f"{c} bigint" for c in passthrough_cols),
            *(f"{c} double" for c in score_cols),
        ]
    )
    return views.mapInArrow(score_batches, schema)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    positive_rate: float,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Sample each view's confident predictions as pseudo-labels for the other view (``pupil``).

    Documents are skipped if the other view confidently predicts the opposite class. Sampling is
    stratified to preserve the class proportions of the labelled data.
    """
    scores = stored(apply_model(unlabelled, model))
    samples = []
    for teacher, student in (VIEWS, VIEWS[::-1]):
        for is_positive, class_prior in (
            (True, positive_rate),
            (False, 1 - positive_rate),
        ):
            is_eligible = _is_confident(
                teacher, is_positive, settings
            ) & ~_is_confident(student, not is_positive, settings)
            sample_size = int(class_prior * settings.pseudo_labels)
            sample = (
                scores.filter(is_eligible)
                .select("row_hash")
                .orderBy("row_hash")
                .limit(sample_size)
            )
            samples.append(
                sample.withColumns({"pupil": lit(student), "is_good": lit(is_positive)})
            )
    examples = unlabelled.join(broadcast(reduce(DataFrame.union, samples)), "row_hash")
    return examples.distinct().toArrow().sort_by("row_hash")


def _is_confident(view: str, is_positive: bool, settings: CoTrainingSettings) -> Column:
    score = col(f"{view}_score")
    return (score if is_positive else 1 - score) >= settings.confidence


def _fit_quality_model(
    train_set: pa.Table,
    pseudo_labels: dict[str, pa.Table],
    calibration_set: pa.Table,
    settings: CoTrainingSettings,
) -> QualityModel:
    view_models = [
        _fit_view(view, train_set, pseudo_labels[view], calibration_set, settings)
        for view in VIEWS
    ]
    log_odds = np.column_stack(
        [view_model.log_odds(calibration_set) for view_model in view_models]
    )
    combination = fit_logistic(
        log_odds, _extract_labels(calibration_set), settings.penalty, prior_weight=0.5
    )
    return QualityModel(
        view_models, combination, {view: len(pseudo_labels[view]) for view in VIEWS}
    )


def _fit_view(
    view: str,
    train_set: pa.Table,
    pseudo_labels: pa.Table,
    calibration_set: pa.Table,
    settings: CoTrainingSettings,
) -> ViewModel:
    examples = pa.concat_tables([train_set, pseudo_labels])
    sample_weights = np.repeat(
        [1.0, settings.pseudo_weight], [len(train_set), len(pseudo_labels)]
    )
    features = unpack_features(
        examples[view], get_view_dimensions(settings.measures)[view]
    )
    scaler = fit_scaler(features)
    classifier = fit_logistic(
        scaler(features), _extract_labels(examples), settings.penalty, sample_weights
    )
    uncalibrated = ViewModel(view, scaler, classifier, LinearModel(np.ones(1), 0.0))
    margins = uncalibrated.log_odds(calibration_set)[:, None]
    platt_model = fit_logistic(
        margins, _extract_labels(calibration_set), settings.penalty, prior_weight=1.0
    )
    return uncalibrated._replace(calibration=platt_model)


def _extract_labels(examples: pa.Table) -> np.ndarray:
    return examples["is_good"].to_numpy().astype(np.float64)
