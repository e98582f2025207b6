"""Traveller profiles and the classifier built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.jobs.scoring import predict_traveller_classes
from farelane.jobs.training import train_classifiers
from farelane.jobs.tuning import tune_classifier
from farelane.models.encoding import TRAVELLER_INPUTS, Encoding
from farelane.models.learners import ClassForest, Logistic
from farelane.models.training import fit_and_predict
from farelane.operators import metrics, profiles
from farelane.operators.splits import stratified_split
from farelane.session import materialize, new_work_dir
from farelane.sources.tables import BOOKING_TABLES, table, table_path, read_tables


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's name, company and age, keeping the first row per user code."""
    return profiles.build_traveller_lookup(table(spark, data_dir, "users"))


def user_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight count, distance, price and cabin class shares per traveller."""
    return profiles.build_flight_profiles(table(spark, data_dir, "flights"))


def user_hotel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hotel stay count, duration, price and distinct places per traveller."""
    return profiles.build_hotel_profiles(
        profiles.build_hotel_partial_aggregates(table(spark, data_dir, "hotels"))
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's training table with 13 flight and hotel features per traveller."""
    return profiles.build_traveller_features(
        *read_tables(spark, data_dir, *BOOKING_TABLES)
    )


def stratified_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled travellers 80/20 into train and test sets, stratified by gender."""
    return stratified_split(
        table(spark, data_dir, "users").select("row_no", "user_code", "gender"),
        "gender",
        "row_no",
    )


def user_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled travellers as a one-hot company index followed by standardized numeric features."""
    labelled_df = materialize(_get_labelled_users(spark, data_dir))
    encoding = Encoding.fit(labelled_df, TRAVELLER_INPUTS)
    size = F.lit(encoding.size).alias("vector_size")
    scaled = F.array(*TRAVELLER_INPUTS.scaled_columns).alias("scaled")
    return encoding.encode(labelled_df).select(
        "row_no", "gender", size, "company_slot", scaled
    )


def fit_logistic_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on labelled travellers and return in-sample predictions and probabilities."""
    predictions_df = fit_and_predict(
        Logistic(), _get_labelled_users(spark, data_dir), TRAVELLER_INPUTS, "gender"
    )
    return predictions_df.select(
        "row_no", "gender", "predicted_gender", "top_probability"
    )


def fit_forest_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its predictions for the train and test sets."""
    split_df = stratified_split(user_features(spark, data_dir), "gender", "row_no")
    predictions_df = fit_and_predict(
        ClassForest(), split_df, TRAVELLER_INPUTS, "gender"
    )
    return predictions_df.select("row_no", "gender", "is_test", "predicted_gender")


def train_gender_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers, save the best one and return test metrics with the majority-class baseline."""
    return train_classifiers(
        *read_tables(spark, data_dir, *BOOKING_TABLES),
        new_work_dir(spark, "classifier-training"),
    )


def tune_gender_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four classifier configurations and evaluate the best one on the test set."""
    return tune_classifier(
        *read_tables(spark, data_dir, *BOOKING_TABLES),
        new_work_dir(spark, "classifier-tuning"),
    )


def classify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each traveller's class with the saved classifier."""
    return predict_traveller_classes(
        *read_tables(spark, data_dir, *BOOKING_TABLES),
        table_path(data_dir, "gender_weights"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix."""
    return metrics.confusion_counts(
        classify_users(spark, data_dir), "gender", "predicted_gender"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's accuracy and macro-averaged metrics with the majority-class baseline."""
    return metrics.classification_summary(confusion_matrix(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's per-class precision, recall, F1 and support, with their averages."""
    return metrics.class_report(confusion_matrix(spark, data_dir))


def _get_labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_features(spark, data_dir).filter(F.col("gender").isNotNull())
