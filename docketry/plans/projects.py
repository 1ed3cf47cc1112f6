"""Research projects: a cohort's cases, their judge mentions and a per-case judge table."""

import abc
import dataclasses
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from docketry.functions.text import quoted
from docketry.operators import judges
from docketry.operators.cohorts import Scope, explode_by_cohort
from docketry.operators.joins import skew_join
from docketry.session import session_setting
from docketry.sources.inputs import Inputs
from docketry.sources.scratch import materialize
from docketry.sources.tables import (
    MAX_OPEN_FILES,
    Table,
    TableNotBuiltError,
    TableVersion,
)

# In dependency order: each table is derived from the previous one.
TABLES = ("case_index", "judges", "processed_judges")

_MENTIONS_PER_TASK = 500_000
# Mentions compress so well that a default-sized file split holds millions of cases and judges.
_MENTION_SPLIT_BYTES = 16 << 20


class UnknownProjectError(LookupError):
    """Raised when no scope is defined for a project name."""

    def __init__(self, name: str, known_names: Iterable[str]):
        super().__init__(
            f"unknown project {name!r}; the projects are {', '.join(sorted(known_names))}"
        )


class ScopeChangedError(ValueError):
    """Raised when a refresh would mix cases selected under the old scope and the new one."""


class _ProjectTables(abc.ABC):
    """Base class for the three project tables persisted in one folder.

    Each table records the version of its upstream table. Rewriting a table therefore invalidates
    all downstream tables, no matter where a build is interrupted.
    """

    _partition_by: tuple[str, ...] = ()
    # Table metadata describing the projects that the tables were built for.
    _note = ""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {name: Table(spark, f"{folder}/{name}") for name in TABLES}
        self.case_index, self.judges, self.processed_judges = self.tables.values()

    def built_tables(self) -> list[str]:
        """Return the names of the tables that are complete and up to date with their upstream."""
        built, upstream_version = [], None
        for name, table in self.tables.items():
            if not self._is_usable(table) or (
                built and table.made_from != upstream_version
            ):
                break
            built.append(name)
            upstream_version = table.version
        return built

    def read(self, name: str) -> DataFrame:
        """Read a built table. Judge counts are 0 for cases written before a label first appeared."""
        if name not in self.built_tables():
            raise TableNotBuiltError(
                f"{self.tables[name].path} is missing or out of date"
            )
        df = self.tables[name].read()
        count_columns = [
            column for column in df.columns if column.startswith(judges.COUNT_PREFIX)
        ]
        return df.withColumns(
            {column: zeroifnull(quoted(column)) for column in count_columns}
        )

    def build(self, index: Table, inputs: Inputs, *, reset: bool = False) -> list[str]:
        """Build the first missing or stale table and all downstream tables; return their names.

        Built tables are skipped even if a scope or the index has changed; `reset` rebuilds all.
        """
        pending = TABLES[0 if reset else len(self.built_tables()) :]
        if "case_index" in pending:
            self.select_cases(index.read(), index.version)
        if "judges" in pending:
            self.extract_mentions(inputs["judge_mentions"], inputs["judge_crosswalk"])
        if "processed_judges" in pending:
            self.summarize_judges(inputs["judge_bios"])
        return list(pending)

    def select_cases(
        self, index: DataFrame, upstream_version: TableVersion | None = None
    ) -> None:
        """Overwrite `case_index` with the index rows that are in scope.

        If the rows come from a persisted index, pass its version to enable incremental refreshes.
        """
        self._replace(self.case_index, self._cases(index), upstream_version)

    def extract_mentions(self, mentions: DataFrame, crosswalk: DataFrame) -> None:
        """Overwrite `judges` with the mentions of the selected cases."""
        cohort_mentions = self._mentions(mentions, self.case_index.read(), crosswalk)
        self._replace(self.judges, cohort_mentions, self.case_index.version)

    def summarize_judges(self, bios: DataFrame) -> None:
        """Overwrite `processed_judges`, with one count column per counted label."""
        summary_df = self._summary(self.case_index.read(), self.judges.read(), bios)
        self._replace(self.processed_judges, summary_df, self.judges.version)

    def _is_usable(self, table: Table) -> bool:
        return table.exists()

    @abc.abstractmethod
    def _cases(self, index: DataFrame) -> DataFrame:
        """Compute the `case_index` rows."""

    @abc.abstractmethod
    def _mentions(
        self, mentions: DataFrame, cases: DataFrame, crosswalk: DataFrame
    ) -> DataFrame:
        """Compute the `judges` rows."""

    def _summary(
        self, cases: DataFrame, mentions: DataFrame, bios: DataFrame
    ) -> DataFrame:
        """Compute the `processed_judges` rows; label discovery and counting share one aggregate."""
        spark = mentions.sparkSession
        split_bytes = min(_MENTION_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            first_mentions = materialize(judges.get_first_mentions(mentions))
        labels_by_column = judges.map_columns_to_labels(
            judges.collect_counted_labels(first_mentions), exact=judges.DEFAULT_LABELS
        )
        case_judges = judges.case_judges(first_mentions, labels_by_column)
        return judges.processed_judges(cases, case_judges, bios, self._partition_by)

    def _replace(
        self, table: Table, df: DataFrame, upstream_version: TableVersion | None
    ) -> None:
        table.replace(
            df,
            partition_by=self._partition_by,
            made_from=upstream_version,
            note=self._note,
        )


class Project(_ProjectTables):
    """The persisted tables of a single cohort."""

    def __init__(self, spark: SparkSession, folder: str, scope: Scope):
        super().__init__(spark, folder)
        self.scope = scope
        settings = {
            name: value for name, value in dataclasses.asdict(scope).items() if value
        }
        self._note = json.dumps(settings, default=str)

    def refresh(self, index: Table, inputs: Inputs) -> list[str]:
        """Propagate index changes through the three tables and return the names of those written.

        Each table recomputes only the cases that changed upstream since the last version it
        processed, so an interrupted refresh can resume. Mentions appended to `judges` are picked
        up too. If the changed keys are unknown, e.g. after the index was overwritten, the remaining
        tables are rebuilt. Raises `ScopeChangedError` if the scope has changed since the build.
        """
        if self.case_index.note not in (None, self._note):
            raise ScopeChangedError(
                f"{self.case_index.path} was built for the scope {self.case_index.note}; reset it"
            )
        written, upstream = [], index
        for name, table in self.tables.items():
            processed_version = table.made_from
            latest_version = upstream.version
            if processed_version is None or processed_version != latest_version:
                if (
                    keys := upstream.keys_changed_since(processed_version, "ucid")
                ) is None:
                    return written + self.build(index, inputs, reset=upstream is index)
                changed_keys = materialize(keys)
                updates_df = self._redone(name, changed_keys, index, inputs)
                table.upsert(
                    updates_df, ["ucid"], removed=changed_keys, made_from=latest_version
                )
                written.append(name)
            upstream = table
        return written

    def _redone(
        self, name: str, changed_keys: DataFrame, index: Table, inputs: Inputs
    ) -> DataFrame:
        """Recompute the rows of table `name` for the changed cases."""

        def read_changed_rows(table: Table, salt_column: str) -> DataFrame:
            return skew_join(
                table.read(), changed_keys, ["ucid"], "left_semi", spread_by=salt_column
            )

        if name == "case_index":
            changed_df = read_changed_rows(index, "file_path")
            # Null case ids never match in the join, but their rows are replaced as a single key.
            if not changed_keys.filter("ucid IS NULL").isEmpty():
                changed_df = changed_df.unionByName(index.read().filter("ucid IS NULL"))
            return self._cases(changed_df)
        cases = read_changed_rows(self.case_index, "file_path")
        if name == "judges":
            # Materialize for an accurate size estimate, so a small id set is broadcast and the
            # mentions are not shuffled.
            case_ids = materialize(cases.select("ucid"))
            return self._mentions(
                inputs["judge_mentions"], case_ids, inputs["judge_crosswalk"]
            )
        return self._summary(
            cases, read_changed_rows(self.judges, "mention_seq"), inputs["judge_bios"]
        )

    def _cases(self, index: DataFrame) -> DataFrame:
        return index.filter(self.scope.predicate())

    def _mentions(
        self, mentions: DataFrame, cases: DataFrame, crosswalk: DataFrame
    ) -> DataFrame:
        return judges.get_cohort_mentions(mentions, cases, crosswalk)


class ProjectGroup(_ProjectTables):
    """Multiple projects built together, with one pass over the index and one over the mentions.

    The tables are partitioned by `cohort_name`, so reading one project scans only its partition.
    Adding or removing a project invalidates the tables, so the next build rewrites them.
    """

    _partition_by = ("cohort_name",)

    def __init__(self, spark: SparkSession, folder: str, scopes: Mapping[str, Scope]):
        super().__init__(spark, folder)
        self.scopes = dict(scopes)
        self._note = json.dumps(sorted(scopes))

    def read(self, name: str, project: str | None = None) -> DataFrame:
        """Read a built table for one project or all; an empty cohort keeps the same schema."""
        # Spark reads an empty-string partition value back as null.
        df = (
            super()
            .read(name)
            .withColumn("cohort_name", expr("coalesce(cohort_name, '')"))
        )
        if project is None:
            return df
        if project not in self.scopes:
            raise UnknownProjectError(project, self.scopes)
        return df.filter(col("cohort_name") == project).drop("cohort_name")

    def _is_usable(self, table: Table) -> bool:
        return table.note == self._note

    def _replace(
        self, table: Table, df: DataFrame, upstream_version: TableVersion | None
    ) -> None:
        # Rebalance by cohort when there are more projects than a task can write concurrently.
        if len(self.scopes) > MAX_OPEN_FILES:
            df = df.hint("rebalance", *self._partition_by)
        super()._replace(table, df, upstream_version)

    def _cases(self, index: DataFrame) -> DataFrame:
        return explode_by_cohort(index, self.scopes)

    def _mentions(
        self, mentions: DataFrame, cases: DataFrame, crosswalk: DataFrame
    ) -> DataFrame:
        # Explode by cohort only after the join, so each mention is shuffled at most once.
        memberships = cases.groupBy("ucid").agg(
            expr("collect_set(coalesce(cohort_name, '')) AS cohorts")
        )
        columns = judges.MENTION_COLUMNS
        default_parallelism = mentions.sparkSession.sparkContext.defaultParallelism
        cohort_mentions = skew_join(
            mentions.select(*columns),
            memberships,
            ["ucid"],
            "inner",
            spread_by="mention_seq",
            tasks=max(default_parallelism, 1 + mentions.count() // _MENTIONS_PER_TASK),
        )
        return judges.with_biography_ids(cohort_mentions, crosswalk).selectExpr(
            *columns, "fjc_nid", "explode(cohorts) AS cohort_name"
        )
