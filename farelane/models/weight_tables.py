"""Linear models stored as weight tables.

A score is the sum of `weight * (x - center) / spread` over the table's rows, with a zero spread
treated as 1. For the `intercept` feature, x is 1. For a row with a `category`, x is 1 if the record
has exactly that value and 0 otherwise. For a numeric feature, x is the record's value. Rows that
do not match a model input are ignored.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.models.encoding import FARE_INPUTS, TRAVELLER_INPUTS, ModelInputs
from farelane.operators.lookup import Lookup

# Each class becomes a column expression, so larger models are rejected unless the caller raises the limit.
MAX_CLASSES = 1_000

# Class scores that are equal when rounded to this many decimal places are treated as tied.
_TIE_DECIMALS = 9


class _LinearScores:
    """Linear scorer that reduces each class's weights to a constant, numeric slopes and categorical effects."""

    def __init__(
        self,
        weights: DataFrame,
        class_col: Column,
        inputs: ModelInputs,
        max_classes: int,
    ):
        feature = F.col("feature")
        category = F.col("category")
        is_intercept = feature == "intercept"
        is_categorical = feature.isin(*inputs.categories) & category.isNotNull()
        is_numeric = feature.isin(*inputs.numbers) & category.isNull()
        slope = F.col("weight") / F.when(
            F.col("spread") != 0, F.col("spread")
        ).otherwise(1.0)
        offset = slope * (is_intercept.cast("double") - F.col("center"))
        terms = weights.select(
            class_col.alias("class_name"),
            F.when(is_categorical | is_numeric, feature).alias("feature"),
            category,
            slope.alias("slope"),
            F.when(is_intercept | is_categorical | is_numeric, offset)
            .otherwise(0.0)
            .alias("constant"),
        )
        self._inputs = inputs
        self._terms = Lookup.of(terms)

        feature_totals = self._terms.table.groupBy("class_name", "feature").agg(
            F.sum("slope"), F.sum("constant")
        )
        max_rows = max_classes * (len(inputs.categories) + len(inputs.numbers) + 1)
        self._constants = defaultdict(float)
        self._slopes = defaultdict(dict)
        for class_name, feature_name, total_slope, constant in sorted(
            feature_totals.head(max_rows + 1), key=str
        ):
            self._constants[class_name] += constant
            if feature_name in inputs.numbers:
                self._slopes[class_name][feature_name] = total_slope
        self.classes = sorted(self._constants)
        if len(self.classes) > max_classes:
            raise ValueError(
                f"The weights have more than {max_classes} classes; raise max_classes if that is right."
            )

    def with_scores(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return `df` joined to its categorical effects, and one score expression per class."""
        if not self.classes:
            return df, []
        for feature in self._inputs.categories:
            df = self._terms.narrow(self._effects, feature).attach(df, [feature])
        return df, [
            self._score(class_index, class_name)
            for class_index, class_name in enumerate(self.classes)
        ]

    def terms(self, class_index: int) -> dict[str, Column]:
        """Return each weighted feature's contribution to a class score, for use on the output of `with_scores`."""
        effects = {
            name: F.coalesce(f"{name}_effect_{class_index}", F.lit(0.0))
            for name in self._inputs.categories
        }
        return effects | {
            name: F.col(name) * slope
            for name, slope in self._slopes[self.classes[class_index]].items()
        }

    def _effects(self, terms: DataFrame, feature: str) -> DataFrame:
        effects = [
            F.sum(F.when(F.col("class_name") == class_name, F.col("slope"))).alias(
                f"{feature}_effect_{class_index}"
            )
            for class_index, class_name in enumerate(self.classes)
        ]
        return (
            terms.filter(F.col("feature") == feature)
            .groupBy(F.col("category").alias(feature))
            .agg(*effects)
        )

    def _score(self, class_index: int, class_name: str) -> Column:
        return sum(self.terms(class_index).values(), F.lit(self._constants[class_name]))


class FareWeights:
    """A fare model defined by a weight table."""

    name = "linear"

    def __init__(self, weights: DataFrame):
        self._scores = _LinearScores(
            weights, F.lit("price"), FARE_INPUTS, max_classes=1
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`."""
        joined_df, scores = self._scores.with_scores(df)
        return joined_df.select(
            *df.columns, (scores[0] if scores else F.lit(0.0)).alias(output_col)
        )

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like `predict`, but also add `terms`, a struct of per-feature contributions (up to a constant)."""
        joined_df, scores = self._scores.with_scores(df)
        score, contributions = (
            (scores[0], self._scores.terms(0)) if scores else (F.lit(0.0), {})
        )
        terms = [
            contributions.get(name, F.lit(0.0)).alias(name)
            for name in FARE_INPUTS.categories + FARE_INPUTS.numbers
        ]
        return joined_df.select(
            *df.columns, score.alias(output_col), F.struct(*terms).alias("terms")
        )


class ClassWeights:
    """A traveller classifier defined by a weight table. `label` names the column holding each row's class."""

    name = "linear"

    def __init__(
        self, weights: DataFrame, label: str = "gender", max_classes: int = MAX_CLASSES
    ):
        self._scores = _LinearScores(
            weights, F.col(label), TRAVELLER_INPUTS, max_classes
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the top-scoring class as `output_col` and its softmax `top_probability`, breaking ties by name."""
        joined_df, scores = self._scores.with_scores(df)
        rounded_scores = F.array(
            *[F.round(score, _TIE_DECIMALS) for score in scores]
        ).cast("array<double>")
        best_index = (
            F.array_position(rounded_scores, F.array_max(rounded_scores)) - 1
        ).cast("int")
        scored_df = joined_df.withColumns(
            {"_scores": F.array(*scores).cast("array<double>"), "_best": best_index}
        )
        sum_exp = F.aggregate(
            "_scores",
            F.lit(0.0),
            lambda acc, score: acc + F.exp(score - F.get("_scores", "_best")),
        )
        return scored_df.select(
            *df.columns,
            F.get(F.lit(self._scores.classes).cast("array<string>"), "_best").alias(
                output_col
            ),
            F.try_divide(F.lit(1.0), sum_exp).alias("top_probability"),
        )
