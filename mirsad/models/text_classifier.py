"""A binary text classifier: feature hashing followed by any Spark ML classifier, saved as a Spark ML pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once
from mirsad.models.features import text_terms
from mirsad.sources.files import Location
from mirsad.sources.scratch import materialize, scratch_scope
from mirsad.sources.tables import create_literal_df

# Feature hashing keeps the model size independent of the vocabulary, so the model can be sent to every task.
FEATURE_BUCKETS = 2**16


@dataclass(frozen=True)
class TextClassifier:
    """Wraps a fitted pipeline whose input column is ``terms``."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_col: str,
        label_col: str,
        estimator: Estimator | None = None,
        num_features: int = FEATURE_BUCKETS,
    ) -> TextClassifier:
        """Fit on a text column and a 0/1 label column, using logistic regression by default."""
        estimator = estimator or LogisticRegression(
            regParam=1e-3, standardization=False, maxIter=25
        )
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        labeled = examples.select(
            text_terms(text_col).alias("terms"),
            F.col(label_col).cast("double").alias("label"),
        )
        # Add an empty example per class to keep scores finite when a class is missing from the training data.
        dummies = create_literal_df(
            examples.sparkSession,
            [([], 0.0), ([], 1.0)],
            "terms array<string>, label double",
        )
        with scratch_scope():
            training = materialize(labeled.union(dummies).hint("rebalance"), "training")
            return cls(Pipeline(stages=[hashing_tf, estimator]).fit(training))

    @classmethod
    def load(cls, location: Location) -> TextClassifier:
        if not (location / "metadata").exists():
            raise FileNotFoundError(f"no saved classifier at {location.path}")
        return cls(PipelineModel.load(location.path))

    def save(self, location: Location) -> None:
        """Save the pipeline to a new folder. An existing model is never overwritten."""
        self.pipeline.save(location.path)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``predicted`` and ``score``, the positive-class margin (log-odds for logistic regression).

        The score is null if the pipeline does not output raw predictions.
        """
        scored = self.pipeline.transform(
            df.select(F.struct("*").alias("row"), text_terms(text_col).alias("terms"))
        )
        score = F.lit(None).cast("double")
        if "rawPrediction" in scored.columns:
            raw = vector_to_array("rawPrediction")
            score = (raw[1] - raw[0]) / 2
        prediction = F.struct(
            score.alias("score"), F.col("prediction").cast("int").alias("predicted")
        )
        return scored.select("row", evaluate_once(prediction).alias("opinion")).select(
            "row.*", "opinion.*"
        )
