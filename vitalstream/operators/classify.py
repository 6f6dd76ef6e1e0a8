"""Learning the clinician health status from bedside vital signs.

A Spark ML pipeline: null vitals are replaced by a sentinel next to a
null flag, the label text is indexed, and a random forest is trained on
executors.  Training and scoring are distributed; the fitted pipeline is
saved to a folder and can be loaded for later scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEALTH_FEATURES = ["temperature", "systolic_bp", "diastolic_bp", "heart_rate"]
# Value standing in for a missing measure; the null flag tells the model it was missing.
MISSING = -1.0


def feature_columns(df: DataFrame, features: Sequence[str] = HEALTH_FEATURES) -> DataFrame:
    """Adds ``f_<name>`` (value or sentinel) and ``null_<name>`` (0/1) per feature."""
    cols = {}
    for name in features:
        c = F.col(name).cast("double")
        cols[f"f_{name}"] = F.coalesce(c, F.lit(MISSING))
        cols[f"null_{name}"] = F.col(name).isNull().cast("double")
    return df.withColumns(cols)


def _inputs(features: Sequence[str]) -> list[str]:
    return [f"f_{n}" for n in features] + [f"null_{n}" for n in features]


def train_health_model(
    train: DataFrame,
    label: str = "target_health_status",
    features: Sequence[str] = HEALTH_FEATURES,
    trees: int = 20,
    depth: int = 6,
    seed: int = 7,
) -> PipelineModel:
    """Fits label indexing, feature assembly and a random forest on ``train``."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=_inputs(features), outputCol="_features")
    forest = RandomForestClassifier(
        labelCol="_label",
        featuresCol="_features",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
    )
    stages = [indexer, assembler, forest]
    model = Pipeline(stages=stages).fit(feature_columns(train, features))
    labels = model.stages[0].labelsArray[0]
    to_text = IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels)
    return PipelineModel(stages=[*model.stages[1:], to_text])


def predict_health(model: PipelineModel, rows: DataFrame, features: Sequence[str] = HEALTH_FEATURES) -> DataFrame:
    """Adds ``predicted``, one of the training labels, to every row."""
    scored = model.transform(feature_columns(rows, features))
    drop = [c for c in scored.columns if c.startswith(("f_", "null_", "_"))]
    return scored.drop(*drop)


def save_model(model: PipelineModel, path: str) -> str:
    """Saves the fitted pipeline to ``path``, which must not exist yet."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
