"""Declared schemas of the input tables. All fields are nullable."""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_TEXT = StringType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE, _TIMESTAMP = DateType(), TimestampNTZType()


def make_struct_type(**fields: DataType) -> StructType:
    """Build a `StructType` with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, _TEXT)


_PARTY_FIELDS = {
    **_string_fields("name", "party_type"),
    "counsel": ArrayType(make_struct_type(name=_TEXT)),
}

# Crawler metadata. The index drops these fields unless the caller specifies a different list.
CRAWLER_FIELDS = {
    "is_multi": _BOOLEAN,
    "case_system_id": _TEXT,
    "download_url": _TEXT,
    "n_docket_reports": _LONG,
}

CASE_DOCUMENTS_SCHEMA = make_struct_type(
    **_string_fields("file_path", "ucid", "court", "case_type", "case_name"),
    **_string_fields("filing_date", "terminating_date", "download_timestamp"),
    **_string_fields("nature_suit", "cause", "jury_demand"),
    case_flags=ArrayType(_TEXT),
    lead_case_id=_TEXT,
    related_cases=ArrayType(_TEXT),
    docket=ArrayType(make_struct_type(date_filed=_TEXT, docket_text=_TEXT)),
    parties=ArrayType(make_struct_type(**_PARTY_FIELDS)),
    **CRAWLER_FIELDS,
)

# Schema of a JSON case file. `case_flags` is a variant because it can be an array or a string.
_CASE_JSON_FIELDS = {field.name: field.dataType for field in CASE_DOCUMENTS_SCHEMA[1:]}
CASE_JSON_SCHEMA = make_struct_type(**_CASE_JSON_FIELDS | {"case_flags": VariantType()})

# Pruned version for indexing. It omits the docket text, which indexing does not need to parse,
# and the crawler fields, which the caller can configure.
INDEXED_CASE_JSON_SCHEMA = make_struct_type(
    **{
        name: data_type
        for name, data_type in _CASE_JSON_FIELDS.items()
        if name not in CRAWLER_FIELDS
    }
    | {
        "case_flags": VariantType(),
        "docket": ArrayType(make_struct_type(date_filed=_TEXT)),
    }
)

CASE_FILES_SCHEMA = make_struct_type(
    file_path=_TEXT, received_at=_TIMESTAMP, file_text=_TEXT
)

# Columns common to every index. Other document fields are passed through as extra columns.
CASE_INDEX_SCHEMA = make_struct_type(
    **_string_fields(
        "file_path", "ucid", "court", "case_type", "case_name", "nature_suit"
    ),
    filing_date=_DATE,
    terminating_date=_DATE,
    download_timestamp=_TIMESTAMP,
    first_entry_date=_DATE,
    last_entry_date=_DATE,
    num_entries=_LONG,
    has_pro_se_party=_BOOLEAN,
    num_defendants=_LONG,
    num_plaintiffs=_LONG,
    num_parties=_LONG,
    nature_suit_code=_LONG,
    is_closed=_BOOLEAN,
    **_string_fields("court_name", "circuit", "district"),
    pending_cases_civil=_LONG,
    pending_cases_criminal=_LONG,
)

JUDGE_MENTIONS_SCHEMA = make_struct_type(
    mention_seq=_LONG,
    **_string_fields(
        "ucid", "sjid", "judge_label", "_entity_extraction_method", "docket_source"
    ),
    docket_index=IntegerType(),
    extracted_entity=_TEXT,
)

JUDGE_CROSSWALK_SCHEMA = make_struct_type(sjid=_TEXT, nid=_LONG, judge_name=_TEXT)

# Personal fields appear once per biography; appointment fields repeat for each numbered slot.
PERSONAL_FIELDS = (
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "birth_year",
    "gender",
    "race_or_ethnicity",
)
SLOT_FIELDS = (
    "court_type",
    "court_name",
    "party_of_appointing_president",
    "commission_date",
)

JUDGE_BIOS_SCHEMA = make_struct_type(
    nid=_LONG,
    **_string_fields(*PERSONAL_FIELDS),
    **_string_fields(
        *(f"{field}_{slot}" for slot in range(1, 7) for field in SLOT_FIELDS)
    ),
)

COURTS_SCHEMA = make_struct_type(
    **_string_fields("abbreviation", "name", "circuit", "cardinal")
)

CASELOAD_LINES_SCHEMA = make_struct_type(line_no=_LONG, line_text=_TEXT)

COHORT_SCOPES_SCHEMA = make_struct_type(
    cohort_name=_TEXT,
    case_type=_TEXT,
    min_date=_DATE,
    max_date=_DATE,
    closed_only=_BOOLEAN,
    exclude_courts=ArrayType(_TEXT),
    exclude_nos_codes=ArrayType(_LONG),
)

SETTLEMENT_CODINGS_SCHEMA = make_struct_type(
    ucid=_TEXT, coder=_TEXT, settled=_BOOLEAN, coded_at=_TIMESTAMP
)

EVENT_RULES_SCHEMA = make_struct_type(
    rule_no=_LONG, **_string_fields("phrase", "event", "stage", "outcome")
)

PARTY_LISTINGS_SCHEMA = make_struct_type(
    **_string_fields("ucid", "court", "filing_date", "nature_suit"),
    parties=ArrayType(make_struct_type(**_PARTY_FIELDS, address=_TEXT)),
)

INPUT_SCHEMAS = {
    "case_documents": CASE_DOCUMENTS_SCHEMA,
    "case_files": CASE_FILES_SCHEMA,
    "judge_mentions": JUDGE_MENTIONS_SCHEMA,
    "judge_crosswalk": JUDGE_CROSSWALK_SCHEMA,
    "judge_bios": JUDGE_BIOS_SCHEMA,
    "courts": COURTS_SCHEMA,
    "caseload_lines": CASELOAD_LINES_SCHEMA,
    "cohort_scopes": COHORT_SCOPES_SCHEMA,
    "settlement_codings": SETTLEMENT_CODINGS_SCHEMA,
    "event_rules": EVENT_RULES_SCHEMA,
    "party_listings": PARTY_LISTINGS_SCHEMA,
}


def biography_column(header: str) -> str:
    """Normalize a biography header to its column name.

    `First Name` becomes `fjc_first_name`; `Court Type (1)` and `court_type_1` both become
    `fjc_court_type_(1)`.
    """
    return re.sub(r"_(\d+)$", r"_(\1)", f"fjc {header}".lower().replace(" ", "_"))
