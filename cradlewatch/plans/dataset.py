"""Access to a data directory's tables and the intermediate DataFrames shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.functions.clinical import clinical_features
from cradlewatch.functions.immunisation import milestone_features
from cradlewatch.ml.examples import select_valid_cases
from cradlewatch.operators import cleaning
from cradlewatch.operators.preparation import prepare
from cradlewatch.operators.schedule import Schedule
from cradlewatch.sources.tables import read_table, stream_table
from cradlewatch.workspace import new_scratch_path


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def paths(self, *names: str) -> list[str]:
        return [f"{self.data_dir}/{name}.parquet" for name in names]

    def output(self, name: str) -> str:
        """Return a new path in the shared scratch directory for a query's job output."""
        return new_scratch_path(self.spark, name)

    def records(self) -> DataFrame:
        """Return all observations with typed columns."""
        return cleaning.cast_fields(self.table("observations"))

    def visits(self) -> DataFrame:
        """Return the complete observations with typed columns."""
        return cleaning.visits(self.table("observations"))

    def flagged_visits(self) -> DataFrame:
        """Return visits with all derived columns that do not depend on the vaccine schedule."""
        return self.visits().withColumns(clinical_features() | milestone_features())

    def schedule(self) -> Schedule:
        return Schedule.of(self.table("vaccine_schedule"))

    def prepared(self) -> DataFrame:
        return prepare(self.table("observations"), self.schedule())

    def charts(self) -> DataFrame:
        return self.table("growth_standards")

    def cases(self) -> DataFrame:
        """Return the study cases with a valid feature vector, including unlabelled ones."""
        return select_valid_cases(self.table("case_vectors"))

    def labelled_cases(self) -> DataFrame:
        return self.cases().filter("label IS NOT NULL")
