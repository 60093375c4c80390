"""Analysis parameters that can be configured per study."""

from __future__ import annotations

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Configuration passed as `settings` to the jobs that need it."""

    as_of: datetime.date = datetime.date(2025, 12, 31)
    """The reference date for computing firm ages."""
    seed: int = 42
    """The random seed for all splits, synthetic rows and trees."""
    test_share: float = 0.2
    """The fraction of rows or firms held out for testing."""
    n_bins: int = 5
    """The number of equal-frequency bins per ratio."""
    n_riskiest: int = 20
    """The number of highest-risk rows to report."""
    n_trees: int = 100
    """The number of trees in a random forest."""
    max_depth: int = 8
    """The maximum tree depth in a random forest, at most 30."""
    max_forest_rows: int | None = None
    """The approximate cap on labelled rows used to train a forest (no cap by default). All rows are still scored."""

    @property
    def forest_options(self) -> dict[str, int | None]:
        """The keyword arguments for `Forest.fit`."""
        tree_params = {"n_trees": self.n_trees, "max_depth": self.max_depth}
        return {"seed": self.seed, **tree_params, "max_rows": self.max_forest_rows}


DEFAULT_SETTINGS = Settings()
