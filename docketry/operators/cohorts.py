"""Cohorts: sets of cases selected by a declarative filter, called a scope."""

import dataclasses
import datetime
import functools
import operator
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

MAX_COHORTS = 1_000


@dataclasses.dataclass(frozen=True)
class Scope:
    """Six optional filters, all of which an index row must satisfy.

    A filter that is None, empty or false is skipped. The date bounds are inclusive, apply to
    `filing_date` and may be given as strings. A null case type or date fails any filter on that
    column, but a null court or suit code is never excluded.
    """

    case_type: str | None = None
    min_date: datetime.date | str | None = None
    max_date: datetime.date | str | None = None
    closed_only: bool | None = False
    exclude_courts: Iterable[str | None] | None = ()
    exclude_nos_codes: Iterable[int | None] | None = ()

    def __post_init__(self):
        for name in ("min_date", "max_date"):
            bound = getattr(self, name)
            object.__setattr__(
                self, name, pd.Timestamp(bound).date() if bound else None
            )
        for name in ("exclude_courts", "exclude_nos_codes"):
            values = getattr(self, name) or ()
            if isinstance(values, str):
                raise TypeError(
                    f"{name} takes a list of values, not the text {values!r}"
                )
            object.__setattr__(self, name, tuple(sorted(set(values) - {None})))

    def checks(self) -> dict[str, Column]:
        """Return the predicate for each active filter. A null result counts as a failure."""
        settings = dataclasses.asdict(self)
        return {
            name: _SCOPE_PREDICATES[name](value)
            for name, value in settings.items()
            if value
        }

    def predicate(self) -> Column:
        """Combine all checks with AND, in a form that supports Parquet predicate pushdown."""
        return functools.reduce(operator.and_, self.checks().values(), lit(True))


def null_safe_not_in(col_name: str, values: Iterable) -> Column:
    """Return whether a column is not in `values`. Unlike a plain NOT IN, this is true for null."""
    column = col(col_name)
    return column.isNull() | ~column.isin(*values)


_SCOPE_PREDICATES = {
    "case_type": lambda case_type: col("case_type") == case_type,
    "min_date": lambda date: expr(f"filing_date >= DATE '{date.isoformat()}'"),
    "max_date": lambda date: expr(f"filing_date <= DATE '{date.isoformat()}'"),
    "closed_only": lambda _: col("is_closed"),
    "exclude_courts": lambda courts: null_safe_not_in("court", courts),
    "exclude_nos_codes": lambda codes: null_safe_not_in("nature_suit_code", codes),
}
SCOPE_SETTINGS = tuple(_SCOPE_PREDICATES)

# Federal nature-of-suit codes that the preset studies exclude.
FORECLOSURE_SUITS = (220,)
BANKRUPTCY_SUITS = (422, 423)
IMMIGRATION_SUITS = (462, 463, 465)
PRISONER_PETITIONS = (510, 530, 535, 540, 560)
SOCIAL_SECURITY_SUITS = (861, 862, 863, 864, 865)

UNFILTERED_SCOPE = Scope()
PATHWAYS = Scope(
    case_type="cv",
    min_date="2016-01-01",
    max_date="2017-12-31",
    exclude_nos_codes=(
        BANKRUPTCY_SUITS
        + IMMIGRATION_SUITS
        + PRISONER_PETITIONS
        + SOCIAL_SECURITY_SUITS
    ),
)
SETTLEMENT = dataclasses.replace(
    PATHWAYS,
    closed_only=True,
    exclude_nos_codes=FORECLOSURE_SUITS + PATHWAYS.exclude_nos_codes,
)
SCOPE_PRESETS = {"pathways": PATHWAYS, "settlement": SETTLEMENT}


def load_scopes(definitions: DataFrame) -> dict[str, Scope]:
    """Load the scopes from a `cohort_scopes` table, keyed by cohort name.

    Scopes are configuration that becomes part of the query plan, so a table with more than
    `MAX_COHORTS` rows is rejected.
    """
    rows = definitions.select("cohort_name", *SCOPE_SETTINGS).take(MAX_COHORTS + 1)
    if len(rows) > MAX_COHORTS:
        raise ValueError(
            f"more than {MAX_COHORTS} cohorts; divide them between several runs"
        )
    return {
        name: Scope(*settings)
        for name, *settings in sorted(rows, key=lambda row: row[0])
    }


def matching_cohort_names(scopes: Mapping[str, Scope]) -> Column:
    """Return an array of the names of the scopes that an index row matches."""
    names = [when(scope.predicate(), name) for name, scope in scopes.items()]
    return array_compact(array(*names).cast("array<string>"))


def explode_by_cohort(index: DataFrame, scopes: Mapping[str, Scope]) -> DataFrame:
    """Emit each index row once per matching scope, tagged with `cohort_name`, in a single scan."""
    return index.withColumn("cohort_name", explode(matching_cohort_names(scopes)))
