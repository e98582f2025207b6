"""Model bundles: a trained model packaged with everything needed to score raw rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.models.encoding import (
    FEATURES_COL,
    PAIRED_FEATURES_COL,
    Encoding,
    ModelInputs,
)
from farelane.models.weight_tables import MAX_CLASSES, ClassWeights, FareWeights
from farelane.sources.tables import SCHEMAS
from farelane.storage import files
from farelane.storage.versions import get_current_version_path

_MANIFEST_FILE = "bundle.json"
_METRICS_FILE = "metrics.json"


class Model(Protocol):
    """Scoring interface shared by bundles and weight tables."""

    name: str

    def predict(self, df: DataFrame, output_col: str) -> DataFrame: ...


@dataclass(frozen=True)
class Bundle:
    """A fitted model with its name, feature encoding and, for classifiers, sorted class labels."""

    name: str
    encoding: Encoding
    model: PipelineModel
    classes: tuple[str, ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Classifiers also add a `top_probability` column."""
        input_cols = [
            stage.getOrDefault("featuresCol")
            for stage in self.model.stages
            if stage.hasParam("featuresCol")
        ]
        features_col = (
            PAIRED_FEATURES_COL if PAIRED_FEATURES_COL in input_cols else FEATURES_COL
        )
        scored = self.model.transform(self.encoding.vectorize(df, features_col))
        if not self.classes:
            return scored.select(*df.columns, F.col("prediction").alias(output_col))
        top_probability = (
            F.array_max(vector_to_array(F.col("probability")))
            if len(self.classes) > 1
            else F.lit(1.0)
        )
        predicted_label = F.get(
            F.lit(list(self.classes)), F.col("prediction").cast("int")
        )
        return scored.select(
            *df.columns,
            predicted_label.alias(output_col),
            top_probability.alias("top_probability"),
        )

    def save(self, bundle_dir: str, metrics: dict | None = None) -> None:
        """Write the bundle and optional training metrics to a new directory."""
        layout = self.encoding.layout
        layout.write.parquet(f"{bundle_dir}/encoding")
        self.model.save(f"{bundle_dir}/model")
        manifest = {
            "model_name": self.name,
            **self.encoding.inputs._asdict(),
            "classes": self.classes,
        }
        files.write_json(
            layout.sparkSession, f"{bundle_dir}/{_MANIFEST_FILE}", manifest
        )
        if metrics is not None:
            files.write_json(
                layout.sparkSession, f"{bundle_dir}/{_METRICS_FILE}", metrics
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load the current version under `path`, or a specific bundle directory. No training data is needed."""
        bundle_dir = get_current_version_path(spark, path)
        manifest = files.read_json(spark, f"{bundle_dir}/{_MANIFEST_FILE}")
        inputs = ModelInputs(tuple(manifest["categories"]), tuple(manifest["numbers"]))
        encoding = Encoding.load(spark, f"{bundle_dir}/encoding", inputs)
        model = PipelineModel.load(f"{bundle_dir}/model")
        return cls(manifest["model_name"], encoding, model, tuple(manifest["classes"]))


def load_fare_model(spark: SparkSession, path: str) -> Model:
    """Load the fare model from a saved bundle or Parquet weight table at `path`."""
    if _is_bundle(spark, path):
        return Bundle.load(spark, path)
    return FareWeights(spark.read.schema(SCHEMAS["price_weights"]).parquet(path))


def load_classifier(
    spark: SparkSession, path: str, max_classes: int = MAX_CLASSES
) -> Model:
    """Load the traveller classifier from a saved bundle or Parquet weight table at `path`."""
    if _is_bundle(spark, path):
        return Bundle.load(spark, path)
    return ClassWeights(
        spark.read.schema(SCHEMAS["gender_weights"]).parquet(path),
        max_classes=max_classes,
    )


def load_metrics(spark: SparkSession, path: str) -> dict:
    """Load the training metrics saved with the bundle at `path`."""
    return files.read_json(
        spark, f"{get_current_version_path(spark, path)}/{_METRICS_FILE}"
    )


def _is_bundle(spark: SparkSession, path: str) -> bool:
    return _MANIFEST_FILE in files.list_names(
        spark, get_current_version_path(spark, path)
    )
