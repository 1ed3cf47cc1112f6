"""Court-docket analytics on Spark: a case index, research cohorts and per-case judge tables."""

from docketry.operators.cohorts import PATHWAYS, SETTLEMENT, Scope
from docketry.plans.projects import Project, ProjectGroup
from docketry.plans.warehouse import Warehouse
from docketry.sources.inputs import Inputs
from docketry.sources.tables import Table

__all__ = [
    "PATHWAYS",
    "SETTLEMENT",
    "Inputs",
    "Project",
    "ProjectGroup",
    "Scope",
    "Table",
    "Warehouse",
]
