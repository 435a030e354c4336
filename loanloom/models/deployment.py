"""A random forest trained on all loans and saved with its preprocessor to score new applications."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.decisions.pricing import Policy, price
from loanloom.features.model_inputs import ModelInputs
from loanloom.features.preprocessing import Preprocessor
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.models.forest import ForestModel, ForestSettings
from loanloom.models.training import fit_forest
from loanloom.schema import LOAN_KEY
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import deduplicate_applications


@dataclass(frozen=True)
class ApplicationScorer:
    """The fitted preprocessor and forest needed to score applications. Holds no training data."""

    preprocessor: Preprocessor
    forest: ForestModel

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        settings: ForestSettings = ForestSettings(),
        seed: int = DEFAULT_SEED,
        keys: Sequence[str] = LOAN_KEY,
    ) -> Self:
        """Train on all `loans`, identified by `keys`, with class balancing and no test split."""
        inputs = ModelInputs.prepare(loans, keys, seed, test_share=0)
        return cls(inputs.preprocessor, fit_forest(inputs, settings, seed))

    def score(self, applications: DataFrame, policy: Policy = Policy()) -> DataFrame:
        """Return default probability, risk tier and expected loss per deduplicated application.

        Expected loss uses the original loan amount, before preprocessing.
        """
        deduplicated = deduplicate_applications(applications).withColumn(
            "own_amount", F.col("loan_amnt")
        )
        features = self.preprocessor.transform(
            deduplicated, ["application_id"], keep=["own_amount"]
        )
        scored = self.forest.score(features).withColumn(
            "loan_amnt", F.col("own_amount")
        )
        return price(scored, policy).select(
            "application_id", "loan_amnt", "default_prob", "risk_tier", "el"
        )

    def save(self, spark: SparkSession, output: OutputFolder) -> None:
        """Save the preprocessor's medians and category codes, and the forest."""
        self.preprocessor.save(output)
        self.forest.save(spark, output)

    @classmethod
    def load(cls, spark: SparkSession, folder: OutputFolder) -> Self:
        """Load a scorer written by `save`."""
        return cls(Preprocessor.load(spark, folder), ForestModel.load(folder))
