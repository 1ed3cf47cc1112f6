"""Batch and streaming readers for the input tables used by jobs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.operators.rows import repartition_if_small
from docketry.sources import deliveries, filesystem, schemas

# Table name -> (file extension, loader) to fall back to when there is no Parquet table.
_FALLBACK_SOURCES = {
    "judge_mentions": ("csv", deliveries.read_mentions_csv),
    "judge_crosswalk": ("csv", deliveries.read_crosswalk_csv),
    "judge_bios": ("csv", deliveries.read_bios_csv),
    "courts": ("csv", deliveries.read_courts_csv),
    "caseload_lines": ("csv", deliveries.read_caseload_lines),
    "cohort_scopes": ("json", deliveries.read_scopes_json),
}


class Inputs:
    """Reads the tables in `schemas.INPUT_SCHEMAS` from a folder, e.g. `inputs["courts"]`.

    A table is a file or folder named `<table>.parquet`. Judge and court tables can fall back to
    the publisher's raw file, named `<table>.csv`, and scopes to a hand-written
    `cohort_scopes.json`. Set `quoted_line_breaks` if `judge_mentions.csv` has multiline values;
    the other files are small and always allow them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, quoted_line_breaks: bool = False
    ):
        self.spark = spark
        self.quoted_line_breaks = quoted_line_breaks
        self.folder = str(folder).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        path = self._required_path(name)
        if not path.endswith(".parquet"):
            _, loader = _FALLBACK_SOURCES[name]
            if name == "judge_mentions":
                return loader(
                    self.spark, path, quoted_line_breaks=self.quoted_line_breaks
                )
            return loader(self.spark, path)
        df = self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)
        if name == "judge_bios":
            return df.toDF(
                *map(schemas.biography_column, schemas.JUDGE_BIOS_SCHEMA.names)
            )
        return df

    def whole_documents(self) -> DataFrame:
        """Read `case_documents` with its declared schema plus any extra fields in its files."""
        path = self._required_path("case_documents")
        declared_schema = schemas.CASE_DOCUMENTS_SCHEMA
        inferred_schema = (
            self.spark.read.option("mergeSchema", True).parquet(path).schema
        )
        extra_fields = [
            field
            for field in inferred_schema
            if field.name.lower() not in declared_schema.names
        ]
        documents_df = self.spark.read.schema(
            StructType([*declared_schema, *extra_fields])
        ).parquet(path)
        return repartition_if_small(documents_df)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a Parquet table as a stream that picks up new files as they are added."""
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        # Use a glob pattern so that the source can be either a single file or a folder.
        pattern = f"{filesystem.escape_glob(self.folder)}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def _find(self, name: str) -> str | None:
        extensions = ["parquet", *_FALLBACK_SOURCES.get(name, ())[:1]]
        paths = (f"{self.folder}/{name}.{extension}" for extension in extensions)
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )

    def _required_path(self, name: str) -> str:
        if path := self._find(name):
            return filesystem.escape_glob(path)
        raise FileNotFoundError(f"{self.folder} has no table {name}")
