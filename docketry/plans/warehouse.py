"""Storage layout for job output tables and streaming checkpoints."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.cohorts import SCOPE_PRESETS, Scope
from docketry.plans.projects import Project, ProjectGroup, UnknownProjectError
from docketry.sources.scratch import create_scratch_folder
from docketry.sources.tables import Table


class Warehouse:
    """A collection of tables persisted under one root folder.

    `scopes` defines projects by name, in addition to the `pathways` and `settlement` presets.
    """

    def __init__(
        self, spark: SparkSession, root: str, scopes: Mapping[str, Scope] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.scopes = dict(scopes or {})
        self.global_index = self.table("global_index")
        self.current_index = self.table("current_index")

    @classmethod
    def temporary(
        cls, spark: SparkSession, scopes: Mapping[str, Scope] | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark), scopes)

    def table(self, name: str) -> Table:
        """Return the table in the `name` subfolder of the root."""
        return Table(self.spark, f"{self.root}/{name}")

    def stream_table(self, stream_name: str) -> Table:
        """Return a stream's sink table."""
        return self.table(f"streams/{_escape_folder_name(stream_name)}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{_escape_folder_name(stream_name)}"

    def project(self, name: str) -> Project:
        """Return the named project, or raise `UnknownProjectError` if it is not defined."""
        all_scopes = SCOPE_PRESETS | self.scopes
        if name not in all_scopes:
            raise UnknownProjectError(name, all_scopes)
        return Project(
            self.spark,
            f"{self.root}/projects/{_escape_folder_name(name)}",
            all_scopes[name],
        )

    def defined_projects(self) -> ProjectGroup:
        """Return all projects in `scopes` as a group that is built in one run."""
        return ProjectGroup(self.spark, f"{self.root}/defined_projects", self.scopes)

    def read(self, project_name: str, table_name: str) -> DataFrame:
        """Read a project's built table from its own folder, falling back to the group build."""
        standalone_project = self.project(project_name)
        if project_name in self.scopes and not standalone_project.built_tables():
            return self.defined_projects().read(table_name, project_name)
        return standalone_project.read(table_name)


def _escape_folder_name(name: str) -> str:
    """Percent-encode a user-supplied name, including slashes and dots, to prevent path traversal."""
    if not name:
        raise ValueError("a project or stream needs a name to have a folder of its own")
    return quote(name, safe="").replace(".", "%2E")
