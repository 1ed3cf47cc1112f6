"""Unpivot judicial appointments and look up the appointment as of a given date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from docketry.functions.dates import lenient_date, lenient_dates
from docketry.operators.joins import lookup_join
from docketry.sources.schemas import PERSONAL_FIELDS, SLOT_FIELDS

MAX_SLOT = 5
DISTRICT_COURT = "U.S. District Court"

# Labels of judges who may hold a district-court commission.
APPOINTED_LABELS = ("Nondescript Judge", "Article III Judge", "District Judge")

PERSONAL_COLUMNS = tuple(f"fjc_{field}" for field in PERSONAL_FIELDS)
SLOT_COLUMNS = (
    "fjc_court_type",
    "fjc_court_name",
    "fjc_party_of_appointing_pres",
    "fjc_commission_date",
)
APPOINTMENT_COLUMNS = (*SLOT_COLUMNS, "fjc_position_used", *PERSONAL_COLUMNS)


def is_appointment_eligible() -> Column:
    """Return whether `judge_label` is eligible for an appointment lookup; never null."""
    return col("judge_label").isin(*APPOINTED_LABELS).eqNullSafe(True)


def unpivot_appointments(bios: DataFrame, max_slot: int = MAX_SLOT) -> DataFrame:
    """Unpivot a wide biography table to one row per judge and populated `slot`, of any court type."""
    fields = ", ".join(SLOT_COLUMNS)
    return (
        _with_slot_arrays(bios, max_slot)
        .selectExpr("*", f"posexplode(arrays_zip({fields})) AS (place, held)")
        .selectExpr("fjc_nid", "bigint(place + 1) AS slot", "held.*", *PERSONAL_COLUMNS)
        .dropna(how="all", subset=SLOT_COLUMNS)
        .withColumn("fjc_commission_date", lenient_date("fjc_commission_date"))
    )


def with_appointment(
    judges: DataFrame, bios: DataFrame, as_of_col: str, max_slot: int = MAX_SLOT
) -> DataFrame:
    """Add `APPOINTMENT_COLUMNS` and `has_biography` to rows with `judge_label` and `fjc_nid`.

    Selects the highest-numbered district-court slot commissioned on or before the date in
    `as_of_col`, even if a lower slot has a later date. If no slot matches, the personal fields are
    null too. The slot is selected within each row, which avoids a shuffle and row fan-out.
    """
    district_only_sql = (
        f"(court_type, text) -> if(court_type = '{DISTRICT_COURT}', text, null)"
    )
    commission_dates = lenient_dates(
        f"zip_with(fjc_court_type, fjc_commission_date, {district_only_sql})"
    )
    slots = _with_slot_arrays(bios, max_slot).withColumn(
        "fjc_commission_date", commission_dates
    )
    when_clauses = " ".join(
        f"WHEN fjc_commission_date[{slot - 1}] <= {as_of_col} THEN {slot}"
        for slot in range(max_slot, 0, -1)
    )
    output_exprs = {
        name: f"element_at({name}, fjc_position_used)" for name in SLOT_COLUMNS
    }
    output_exprs |= {
        name: f"nvl2(fjc_position_used, {name}, null)" for name in PERSONAL_COLUMNS
    }
    output_exprs["fjc_position_used"] = "bigint(fjc_position_used)"
    output_exprs["has_biography"] = "fjc_court_type IS NOT NULL"
    position = when(is_appointment_eligible(), expr(f"CASE {when_clauses} END"))
    return (
        lookup_join(judges, slots, "fjc_nid")
        .withColumn("fjc_position_used", position)
        .withColumns({name: expr(sql) for name, sql in output_exprs.items()})
    )


def _with_slot_arrays(bios: DataFrame, max_slot: int) -> DataFrame:
    """Return each biography with its `SLOT_COLUMNS` as string arrays, in slot order."""

    def slot_columns_sql(field: str) -> str:
        return ", ".join(f"`fjc_{field}_({slot})`" for slot in range(1, max_slot + 1))

    array_exprs = (f"array({slot_columns_sql(field)})" for field in SLOT_FIELDS)
    passthrough_cols = ("fjc_nid", *PERSONAL_COLUMNS)
    return bios.selectExpr(*passthrough_cols, *array_exprs).toDF(
        *passthrough_cols, *SLOT_COLUMNS
    )
