"""Feature encoding: one-hot categorical features followed by standardized numeric features."""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.flight_features import (
    FARE_CATEGORICAL_COLUMNS,
    FARE_NUMERIC_COLUMNS,
)
from farelane.operators.lookup import Lookup
from farelane.operators.ordering import with_row_number
from farelane.operators.profiles import (
    TRAVELLER_CATEGORICAL_COLUMNS,
    TRAVELLER_NUMERIC_COLUMNS,
)
from farelane.sources.tables import read_parquet


class ModelInputs(NamedTuple):
    """A model's input columns, in feature vector order."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def slot_columns(self) -> list[str]:
        return [f"{name}_slot" for name in self.categories]

    @property
    def scaled_columns(self) -> list[str]:
        return [f"z_{name}" for name in self.numbers]


FARE_INPUTS = ModelInputs(FARE_CATEGORICAL_COLUMNS, FARE_NUMERIC_COLUMNS)
TRAVELLER_INPUTS = ModelInputs(TRAVELLER_CATEGORICAL_COLUMNS, TRAVELLER_NUMERIC_COLUMNS)

# Column names for the two feature vector representations.
FEATURES_COL = "features"
PAIRED_FEATURES_COL = "paired_features"


def unpivot_inputs(
    df: DataFrame, inputs: ModelInputs, *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per non-null input, with its `feature` name and its `category` or numeric `value`."""

    def to_feature_struct(name: str) -> Column:
        category, value = (
            (F.col(name), F.lit(None))
            if name in inputs.categories
            else (F.lit(None), F.col(name))
        )
        typed_cols = category.cast("string").alias("category"), value.cast(
            "double"
        ).alias("value")
        return F.struct(F.lit(name).alias("feature"), *typed_cols)

    structs = F.array(*map(to_feature_struct, inputs.categories + inputs.numbers))
    return df.select(*passthrough_cols, F.inline(structs)).filter(
        F.col("category").isNotNull() | F.col("value").isNotNull()
    )


def fit_layout(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Compute the feature vector layout in one scan: one row per zero-based `slot`, or none for empty input.

    Each non-null `category` of a categorical `feature` gets a slot, in sorted order. Each numeric feature
    gets one slot, with its mean as `center` and its population standard deviation as `spread` (1 if constant).
    """
    value = F.col("value")
    is_constant = F.min(value) == F.max(value)
    slots = (
        unpivot_inputs(df, inputs)
        .groupBy("feature", "category")
        .agg(
            F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("center"),
            F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)).alias("spread"),
            F.count("*").alias("fitted_rows"),
        )
    )
    sort_keys = [
        F.array_position(
            F.lit([*inputs.categories, *inputs.numbers]), F.col("feature")
        ),
        "category",
    ]
    return with_row_number(slots, "slot", sort_keys).select(
        (F.col("slot") - 1).cast("int").alias("slot"),
        "feature",
        "category",
        "center",
        "spread",
        "fitted_rows",
    )


class Encoding:
    """Feature encoder backed by a fitted layout. Unseen categories are encoded as all zeros."""

    def __init__(self, inputs: ModelInputs, layout: DataFrame):
        self.inputs = inputs
        self._slots = Lookup.of(layout)
        min_aggs = [F.min(name).alias(name) for name in ("slot", "center", "spread")]
        count_aggs = F.count("*").alias("width"), F.sum("fitted_rows").alias(
            "fitted_rows"
        )
        feature_stats = self.layout.groupBy("feature").agg(*count_aggs, *min_aggs)
        self._features = {row.feature: row.asDict() for row in feature_stats.collect()}

    @classmethod
    def fit(cls, df: DataFrame, inputs: ModelInputs) -> Encoding:
        return cls(inputs, fit_layout(df, inputs))

    @classmethod
    def load(cls, spark: SparkSession, path: str, inputs: ModelInputs) -> Encoding:
        """Load an encoding from a layout saved as Parquet."""
        return cls(inputs, read_parquet(spark, path))

    @property
    def layout(self) -> DataFrame:
        return self._slots.table

    @property
    def size(self) -> int:
        return sum(feature["width"] for feature in self._features.values())

    @property
    def fitted_rows(self) -> int:
        """Number of rows the layout was fitted on, taken as the highest non-null count of any feature."""
        return max(
            (feature["fitted_rows"] for feature in self._features.values()), default=0
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the compact feature representation: `<category>_slot` and `z_<number>` columns."""
        encoded = df
        for name, slot in zip(
            self.inputs.categories, self.inputs.slot_columns, strict=True
        ):
            encoded = self._slots.narrow(_category_slots, name, slot).attach(
                encoded, [name]
            )
        scaled_cols = dict(
            zip(
                self.inputs.scaled_columns,
                map(self._scaled, self.inputs.numbers),
                strict=True,
            )
        )
        return encoded.select(*df.columns, *self.inputs.slot_columns).withColumns(
            scaled_cols
        )

    def hot_slots(self) -> Column:
        """Return the active one-hot indices of an encoded row, in ascending order."""
        return F.array_compact(F.array(*self.inputs.slot_columns))

    def vectorize(self, df: DataFrame, features_col: str = FEATURES_COL) -> DataFrame:
        """Encode `df` and add an MLlib vector as `features_col`. Missing numeric values are imputed with the mean.

        `PAIRED_FEATURES_COL` is for tree models, which scan every element of every row. Indicators of the
        same feature are mutually exclusive, so each pair is packed into one element as -1 and 1. That
        element's two thresholds produce the same splits as the separate indicators.
        """
        fitted_cols = [
            name for name in self.inputs.categories if name in self._features
        ]
        index_cols = [f"{name}_index" for name in fitted_cols]
        indicator_cols = [f"{name}_indicators" for name in fitted_cols]
        encoded = self.encode(df).fillna(0.0, subset=self.inputs.scaled_columns)
        slots_per_element = 2 if features_col == PAIRED_FEATURES_COL else 1
        if fitted_cols:
            encoded = encoded.select(
                "*",
                *map(partial(self._index, slots_per_element), fitted_cols, index_cols),
            )
            encoded = (
                OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols)
                .fit(encoded)
                .transform(encoded)
            )
        if features_col == PAIRED_FEATURES_COL:
            encoded = reduce(self._signed, fitted_cols, encoded)
            indicator_cols = [f"{name}_signed" for name in fitted_cols]
        assembler = VectorAssembler(
            inputCols=[*indicator_cols, *self.inputs.scaled_columns],
            outputCol=features_col,
        )
        vector_size = sum(
            math.ceil(feature["width"] / slots_per_element)
            for feature in self._features.values()
        )
        # Trees produce the same splits for a continuous 0/1 feature as for a binary categorical one, but much faster.
        return assembler.transform(encoded).withMetadata(
            features_col, {"ml_attr": {"num_attrs": vector_size}}
        )

    def _scaled(self, name: str) -> Column:
        stats = self._features.get(name, {})
        mean, stddev = stats.get("center"), stats.get("spread") or 1.0
        if stddev != 1.0 and math.isfinite(stddev):
            # Round off the low-order bits, which depend on summation order. Otherwise a value midway between
            # two others could fall on either side of a tree's split threshold.
            step = math.ulp(stddev) * 2**14
            mean, stddev = (
                value - math.remainder(value, step) for value in (mean, stddev)
            )
        return (F.col(name).cast("double") - F.lit(mean)) / F.lit(stddev)

    def _index(self, slots_per_element: int, name: str, alias: str) -> Column:
        # Unseen values map to an extra last index, which the one-hot encoder drops.
        first_slot = self._features[name]["slot"]
        width = self._features[name]["width"]
        index = ((F.col(f"{name}_slot") - first_slot) / slots_per_element).cast("int")
        unseen_index = math.ceil(width / slots_per_element)
        return F.coalesce(index, F.lit(unseen_index)).alias(
            alias, metadata=nominal_metadata(unseen_index + 1)
        )

    def _signed(self, df: DataFrame, name: str) -> DataFrame:
        sign = F.when(
            (F.col(f"{name}_slot") - self._features[name]["slot"]) % 2 == 0, -1.0
        ).otherwise(1.0)
        interaction = Interaction(
            inputCols=[f"{name}_sign", f"{name}_indicators"], outputCol=f"{name}_signed"
        )
        return interaction.transform(df.withColumn(f"{name}_sign", sign))


def nominal_metadata(cardinality: int) -> dict:
    """Build metadata declaring an index column's cardinality, which saves MLlib a pass over the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


def _category_slots(layout: DataFrame, name: str, slot: str) -> DataFrame:
    return layout.filter(F.col("feature") == name).select(
        F.col("category").alias(name), F.col("slot").alias(slot)
    )
