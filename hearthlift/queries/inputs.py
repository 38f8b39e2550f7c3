"""Derived input tables shared by the queries, and helpers for creating output locations."""

from pyspark.sql import DataFrame

from hearthlift.models.forest import Forest
from hearthlift.models.forest_fitting import fit_forest
from hearthlift.operators.exposure import with_exposure
from hearthlift.operators.response import (
    RESPONSE,
    Windows,
    build_household_outcomes,
    with_outcomes,
)
from hearthlift.operators.scores import select_highest_scores
from hearthlift.operators.universe import (
    union_complete_rows,
    get_distinct_households,
    prepare_model_rows,
)
from hearthlift.sources import storage
from hearthlift.sources.dataset import SOURCES, Dataset
from hearthlift.sources.tables import ExternalTable


class Inputs(Dataset):
    """A dataset with accessors for its derived tables."""

    def feeds(self) -> DataFrame:
        """Return the valid exposure feed records."""
        return self.records("exposure_lines")

    def described(self, *extra_columns: str) -> DataFrame:
        """Return the source rows with no null covariates, including duplicates."""
        return union_complete_rows(self.sources().values(), also=extra_columns)

    def universe(self) -> DataFrame:
        """Return the deduplicated source rows with no null covariates."""
        return get_distinct_households(self.sources().values())

    def typed_universe(self) -> DataFrame:
        """Return the distinct rows with a non-null id and no null covariates after casting."""
        return prepare_model_rows(self.described()).distinct()

    def model_rows(self) -> DataFrame:
        """Return the model input rows: the typed universe with exposure flags."""
        return with_exposure(self.typed_universe(), self.feeds())

    def with_outcomes(self, df: DataFrame) -> DataFrame:
        """Add the channel flags and the ``exposed`` and ``response`` columns."""
        return with_outcomes(df, self.feeds(), self.table("visits"))

    def households(self, windows: Windows = RESPONSE) -> DataFrame:
        """Return one row per household in the universe, with its outcomes."""
        return build_household_outcomes(
            self.described(), self.feeds(), self.table("visits"), windows
        )

    def scored_households(self) -> DataFrame:
        """Return one row per household in the saved scores, with its covariates, ``ps`` and outcomes."""
        return self.with_outcomes(select_highest_scores(self.table("prior_scores")))

    def source_views(self) -> list[str]:
        return [self.view(name) for name in SOURCES]

    def saved_universe(self) -> str:
        """Save the universe as input for a downstream job and return the table name."""
        return self._saved("universe", self.universe())

    def saved_exposure(self) -> str:
        """Save the exposure table as input for a downstream job and return the table name."""
        return self._saved("exposure", with_exposure(self.universe(), self.feeds()))

    def forest(self) -> Forest:
        """Fit a forest on all saved scores, which are assumed to contain no duplicate rows."""
        scores_df = self.table("prior_scores")
        return fit_forest(scores_df, "probability_1", key=scores_df.columns)

    def exported_forest(self) -> str:
        """Fit and export the forest, and return the export path."""
        path = self.new_folder("forest")
        self.forest().save(path)
        return path

    def new_folder(self, label: str) -> str:
        return storage.new_scratch_path(self.spark, label)

    def new_table(self, label: str) -> ExternalTable:
        return ExternalTable(storage.make_unique_name(label), self.new_folder(label))

    def _saved(self, label: str, df: DataFrame) -> str:
        table = ExternalTable(
            storage.make_unique_name(label),
            storage.new_intermediate_path(self.spark, label),
        )
        table.overwrite(df)
        return table.name
