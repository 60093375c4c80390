"""Model artifacts for scoring new statements, fitted on the panel and persisted to a store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmrisk.functions.numbers import zero_to_null
from firmrisk.operators.binning import QuantileBins
from firmrisk.operators.encoding import apply_label_codes, fix_spellings
from firmrisk.operators.survival.cox import CoxModel
from firmrisk.plans.experiment import fit_cox_model, write_cox_model
from firmrisk.plans.preparation import add_ratios, prepare_for_model, write_model_table
from firmrisk.plans.settings import Settings
from firmrisk.schema import BALANCE_AMOUNTS, CODED_LABELS, RATIOS
from firmrisk.sources.store import Store
from firmrisk.sources.tables import read_table


@dataclass(frozen=True)
class Scorecard:
    """A Cox model with the spelling fixes, bin edges and label codes used to train it."""

    fixes: DataFrame
    bins: QuantileBins
    codes: DataFrame
    model: CoxModel

    @classmethod
    def learn(
        cls, spark: SparkSession, data_dir: str, store: Store, settings: Settings
    ) -> Scorecard:
        """Fit on the whole panel unless the store already has a scorecard; return the stored copy."""
        if not store.table("label_fixes").exists():
            model_table = write_model_table(
                prepare_for_model(spark, data_dir, store, settings), store
            )
            write_cox_model(fit_cox_model(model_table, store), store)
            store.write("label_fixes", read_table(spark, data_dir, "label_fixes"))
        return cls.load(store)

    @classmethod
    def load(cls, store: Store) -> Scorecard:
        """Load a scorecard saved by `learn`."""
        bins = QuantileBins.from_table(store.read("bin_edges"), RATIOS)
        return cls(
            store.read("label_fixes"),
            bins,
            store.read("label_codes"),
            CoxModel.load(store),
        )

    def score(self, statements: DataFrame) -> DataFrame:
        """Add the covariates and `partial_hazard`, which is null if a ratio or label code is missing.

        Statements are scored independently, so no values are imputed from other years.
        """
        cleaned = statements.withColumns(
            {name: zero_to_null(name) for name in BALANCE_AMOUNTS}
        )
        encoded = apply_label_codes(
            fix_spellings(cleaned, CODED_LABELS, self.fixes), CODED_LABELS, self.codes
        )
        return self.model.transform(self.bins.transform(add_ratios(encoded)))
