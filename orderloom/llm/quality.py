"""A quality classifier from few labels, by co-training.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One logistic
regression sees a document's text content and another its page metadata. In each round both score
all unlabelled documents, and those that one is confident about become training rows of the other.
Each view is calibrated on true labels that it was not fitted to. The same labels then weigh the two
against each other for the final score, because real views are never quite independent.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_matrix
from orderloom.llm.quality_views import VIEW_WIDTHS, with_feature_views
from orderloom.llm.tables import stages
from orderloom.sources.workspace import materialize

_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}
_FOLDS = 4
_MAX_NEWTON_STEPS = 50
# A feature that varies less than this is not stretched any further, which would only amplify its noise.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class LogOdds:
    """A linear function of features, read as the log-odds of good quality."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Logistic regression by Newton's method, with a ridge of 1 on standardized features; 0 without rows."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        spread = np.maximum(features.std(axis=0), _MIN_SPREAD)
        design = np.column_stack([(features - mean) / spread, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            chance = (1 + np.tanh(design @ weights / 2)) / 2
            curvature = design.T * (chance * (1 - chance)) @ design + np.eye(
                len(weights)
            )
            weights += (
                step := np.linalg.solve(
                    curvature, design.T @ (labels - chance) - weights
                )
            )
            if np.abs(step).max() < 1e-6:
                break
        return cls(
            weights[:-1] / spread, float(weights[-1] - weights[:-1] @ (mean / spread))
        )

    def of(self, features: np.ndarray) -> np.ndarray:
        """The value for each row of a matrix."""
        return features @ self.weights + self.bias

    def column(self, view: str) -> Column:
        """The value for an array column."""
        terms = [
            f"{weight!r}D * {view}[{index}]"
            for index, weight in enumerate(self.weights.tolist())
        ]
        return F.expr(" + ".join([f"{self.bias!r}D", *terms]))


@dataclass(frozen=True)
class QualityModel:
    """Each view's calibrated log-odds, how to combine them, and how many pseudo-labels each view learned from."""

    views: Mapping[str, LogOdds]
    combined: LogOdds
    n_pseudo_labels: Mapping[str, int]

    def score(self, viewed: DataFrame) -> DataFrame:
        """To a result of ``with_views``, add each view's probability of good quality and the joint ``score``."""
        odds = viewed.withColumn(
            "_odds",
            F.array(*[model.column(view) for view, model in self.views.items()]),
        )
        scores = {
            f"{view}_score": F.col("_odds")[index]
            for index, view in enumerate(self.views)
        }
        scores["score"] = self.combined.column("_odds")
        return odds.withColumns(
            {name: 1 / (1 + F.exp(-value)) for name, value in scores.items()}
        ).drop("_odds")


@dataclass(frozen=True)
class CoTraining:
    """How to learn. The regressions are fitted on bounded samples; everything else covers all documents.

    They see at most ``max_labelled`` true labels. A view offers every unlabelled document whose class
    it gives a probability of ``confidence``, and the other draws about ``pseudo_labels_per_round`` more
    of these each round, in the ratio of the true classes. Draws follow a hash, so reruns agree.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 20_000
    pseudo_labels_per_round: int = 2_000

    def classify(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Score every row of ``docs``: doc_id, content_score, metadata_score, score, and ``kept`` from one half.

        ``labels`` gives the ``quality``, 0 or 1, of some ``doc_id``. Null, conflicting and unknown
        labels are ignored, and without any label every score is one half. Texts are read whole. A
        null text counts as empty, a null size as 0, and a null source or language as a value of its own.
        Repeated rows and rows without an id are all scored, other columns are ignored, and an empty
        table gives an empty one.
        """
        agreed = (
            labels.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        agreed = agreed.where("label IN (0, 1)").withColumn(
            "label", F.col("label").cast("int")
        )
        with stages(docs.sparkSession) as store:
            viewed = store(
                with_feature_views(docs)
                .select("doc_id", *VIEW_WIDTHS)
                .join(agreed, "doc_id", "left")
            )
            scores = (
                self.fit(viewed)
                .score(viewed)
                .select("doc_id", "content_score", "metadata_score", "score")
            )
            return materialize(
                scores.withColumn("kept", F.col("score") >= 0.5), "quality"
            )

    def fit(self, viewed: DataFrame) -> QualityModel:
        """Learn from a stored result of ``with_views`` whose ``label`` is 0, 1 or null."""
        labelled = viewed.where("label IS NOT NULL").withColumn(
            "stratum", F.lit("labelled")
        )
        truth = _stratified_sample(labelled, {"labelled": self.max_labelled})
        good_share = (truth["label"].to_numpy().sum() + 1) / (len(truth) + 2)
        lessons = dict.fromkeys(VIEW_WIDTHS, truth[:0])
        model = _fit_views(truth, lessons)
        for done in range(1, self.rounds + 1):
            n_wanted = done * self.pseudo_labels_per_round
            by_label = {
                0: round(n_wanted * (1 - good_share)),
                1: round(n_wanted * good_share),
            }
            quotas = {
                f"{view}/{label}": quota
                for view in VIEW_WIDTHS
                for label, quota in by_label.items()
            }
            drawn = _stratified_sample(
                self._confident(model.score(viewed.where("label IS NULL"))), quotas
            )
            lessons = {
                view: drawn.filter(pc.field("teacher") == teacher)
                for view, teacher in _TEACHER_VIEW.items()
            }
            model = _fit_views(truth, lessons)
        return model

    def _confident(self, scored: DataFrame) -> DataFrame:
        """A row for each document and each ``teacher`` view that is confident of its ``label``.

        A label that the joint score contradicts is withheld, or a weak view would teach its mistakes to a strong one.
        """
        opinions = [
            F.struct(
                F.lit(view).alias("teacher"), F.col(f"{view}_score").alias("chance")
            )
            for view in _TEACHER_VIEW
        ]
        is_good = F.col("score") >= 0.5
        offered = scored.select("*", F.inline(F.array(*opinions))).withColumn(
            "label", is_good.cast("int")
        )
        confident = offered.where(
            F.when(is_good, F.col("chance")).otherwise(1 - F.col("chance"))
            >= self.confidence
        )
        return confident.withColumn("stratum", F.concat_ws("/", "teacher", "label"))


def _stratified_sample(rows: DataFrame, quotas: Mapping[str, int]) -> pa.Table:
    """About the quota of rows from each ``stratum``, and never more than the sum of the quotas, in hash order."""
    rate = F.lit(0.0)
    for stratum, n_rows in rows.groupBy("stratum").count().collect():
        rate = F.when(F.col("stratum") == stratum, quotas[stratum] / n_rows).otherwise(
            rate
        )
    lots = rows.withColumn(
        "lot",
        F.shiftrightunsigned(F.xxhash64("stratum", "doc_id", "content"), 11) / 2.0**53,
    )
    return (
        lots.where(F.col("lot") < rate)
        .orderBy("lot")
        .limit(sum(quotas.values()))
        .toArrow()
    )


def _fit_views(truth: pa.Table, lessons: Mapping[str, pa.Table]) -> QualityModel:
    views, unseen = zip(
        *(_fit_calibrated(view, truth, rows) for view, rows in lessons.items())
    )
    combined = LogOdds.fit(np.column_stack(unseen), truth["label"].to_numpy())
    return QualityModel(
        dict(zip(lessons, views)),
        combined,
        {view: len(rows) for view, rows in lessons.items()},
    )


def _fit_calibrated(
    view: str, truth: pa.Table, lessons: pa.Table
) -> tuple[LogOdds, np.ndarray]:
    """Fit on true and pseudo-labels, then rescale by what such fits predict for true labels left out of them.

    Also returns those predictions, rescaled alike.
    """
    features = np.concatenate(
        [to_matrix(rows[view], VIEW_WIDTHS[view]) for rows in (truth, lessons)],
        dtype=float,
    )
    labels = np.concatenate([rows["label"].to_numpy() for rows in (truth, lessons)])
    folds = np.append(np.arange(len(truth)) % _FOLDS, np.full(len(lessons), _FOLDS))
    unseen = np.zeros(len(labels))
    for fold in range(_FOLDS):
        is_left_out = folds == fold
        unseen[is_left_out] = LogOdds.fit(
            features[~is_left_out], labels[~is_left_out]
        ).of(features[is_left_out])
    unseen = unseen[: len(truth), None]
    fitted = LogOdds.fit(features, labels)
    scaling = LogOdds.fit(unseen, labels[: len(truth)])
    slope = float(scaling.weights[0])
    return LogOdds(
        slope * fitted.weights, slope * fitted.bias + scaling.bias
    ), scaling.of(unseen)
