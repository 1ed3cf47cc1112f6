"""Entry points that run each report on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import crawl
from docketry.operators.case_index import (
    get_current_cases,
    build_index_rows,
    with_courts,
)
from docketry.operators.cohorts import (
    UNFILTERED_SCOPE,
    PATHWAYS,
    SETTLEMENT,
    Scope,
    load_scopes,
)
from docketry.operators.courts import rename_court_columns
from docketry.operators.rows import filter_without_pushdown
from docketry.plans.queries import court_dimension_build, build_project_cohort
from docketry.plans.warehouse import Warehouse
from docketry.reports import (
    changes,
    cohorts,
    courts,
    dockets,
    durations,
    identities,
    judges,
    motions,
    networks,
    parties,
    pathways,
    quality,
    settlements,
)
from docketry.sources.inputs import Inputs

_ANALYSIS_COLUMNS = (
    "ucid",
    "court",
    "circuit",
    "pending_cases_civil",
    "filing_date",
    "last_entry_date",
    "duration_days",
    "nature_suit_code",
    "num_entries",
    "num_parties",
    "has_pro_se_party",
    "judge_count_bankruptcy_judge",
    "judge_count_district_judge",
    "judge_count_magistrate_judge",
    "judge_count_nondescript_judge",
    "judge_label",
    "sjid",
    "fjc_nid",
    "fjc_position_used",
    "fjc_party_of_appointing_pres",
    "fjc_commission_date",
    "fjc_gender",
    "fjc_race_or_ethnicity",
)


def case_files_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find crawl files that would be skipped, are malformed or lack required fields."""
    return quality.file_problems(Inputs(spark, folder)["case_files"])


def case_files_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in crawl files, including when each appeared."""
    return quality.profile_json_fields(Inputs(spark, folder)["case_files"])


def case_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the completeness and validity of document dates and suit codes per court."""
    return quality.compute_field_quality(Inputs(spark, folder)["case_documents"])


def reference_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and orphaned keys in cases, courts, mentions, crosswalk and biographies."""
    inputs = Inputs(spark, folder)
    return quality.check_referential_integrity(
        inputs["case_documents"], inputs["courts"], *_load_judge_tables(inputs)
    )


def judge_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find judges who are labelled inconsistently within a case."""
    return quality.find_label_conflicts(Inputs(spark, folder)["judge_mentions"])


def coder_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each human coder agrees with the others on whether a case settled."""
    return quality.compute_intercoder_agreement(
        Inputs(spark, folder)["settlement_codings"]
    )


def suit_frequency_report(
    spark: SparkSession, folder: str, project: str = "settlement"
) -> DataFrame:
    """Rank the suit codes in a preset project's stored cohort by descending frequency."""
    return cohorts.rank_suit_codes(
        build_project_cohort(spark, folder, project).read("case_index")
    )


def top_suits_per_court(spark: SparkSession, folder: str) -> DataFrame:
    """Return each court's five most common suit codes in the pathways cohort."""
    return cohorts.get_top_suit_codes(
        filter_without_pushdown(
            _build_archive_index(Inputs(spark, folder)), PATHWAYS.predicate()
        )
    )


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that each filter removes from each user-defined cohort."""
    inputs = Inputs(spark, folder)
    return cohorts.compute_attrition(
        _build_archive_index(inputs), load_scopes(inputs["cohort_scopes"])
    )


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the case overlap between user-defined cohorts."""
    inputs = Inputs(spark, folder)
    return cohorts.compute_cohort_overlap(
        _build_archive_index(inputs), load_scopes(inputs["cohort_scopes"])
    )


def cohort_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the settlement analysis table of cases with their court and judges."""
    inputs = Inputs(spark, folder)
    table = Warehouse.temporary(spark).table("settlement_analysis")
    cases_df = with_courts(
        _cases(inputs, SETTLEMENT), court_dimension_build(spark, folder)
    )
    table.replace(
        cohorts.build_analysis_table(cases_df, *_load_judge_tables(inputs)).select(
            *_ANALYSIS_COLUMNS
        )
    )
    return table.read()


def cohort_coding_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of uncoded settlement cases per court for manual coding."""
    inputs = Inputs(spark, folder)
    return cohorts.sample_uncoded_cases(
        _cases(inputs, SETTLEMENT), inputs["settlement_codings"]
    )


def cohort_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cases that the crawl adds to or removes from the settlement cohort."""
    inputs = Inputs(spark, folder)
    return changes.diff_cohort_membership(
        _build_archive_index(inputs), _build_crawl_index(inputs), SETTLEMENT
    )


def case_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each case's status history, with validity periods, from the archive and the crawl."""
    inputs = Inputs(spark, folder)
    return changes.build_status_history(
        _build_archive_index(inputs), _build_crawl_index(inputs)
    )


def docket_entry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the docket entries that the crawl adds to or removes from each case."""
    inputs = Inputs(spark, folder)
    return changes.diff_docket_entries(inputs["case_documents"], inputs["case_files"])


def settlement_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute settlement rates of hand-coded cases, overall and by suit code, court and judge."""
    inputs = Inputs(spark, folder)
    codings = inputs["settlement_codings"]
    mentions = inputs["judge_mentions"]
    return settlements.compute_settlement_rates(
        _cases(inputs, SETTLEMENT), codings, mentions
    )


def court_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the archive by circuit, court and filing year, with subtotals."""
    inputs = Inputs(spark, folder)
    return courts.compute_yearly_rollup(
        _build_archive_index(inputs), rename_court_columns(inputs["courts"])
    )


def pending_caseload_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive's pending cases with each court's published caseload."""
    cases_df = _cases(Inputs(spark, folder))
    return courts.compute_caseload_coverage(
        cases_df, court_dimension_build(spark, folder)
    )


def monthly_court_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings, terminations and pending cases per court and month."""
    return courts.compute_monthly_backlog(_cases(Inputs(spark, folder)))


def filing_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weekly spikes in filings by court and suit code."""
    return courts.detect_weekly_surges(_cases(Inputs(spark, folder)))


def time_to_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of case duration in the settlement cohort."""
    return durations.compute_duration_percentiles(
        _cases(Inputs(spark, folder), SETTLEMENT)
    )


def case_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of pathways cases still pending at each age, by suit code."""
    return durations.compute_survival_curve(_cases(Inputs(spark, folder), PATHWAYS))


def pro_se_matched_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Match each pro se settlement case to its nearest comparable represented case."""
    return durations.match_controls(_cases(Inputs(spark, folder), SETTLEMENT))


def docket_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find dockets whose first entry is not the earliest or whose last is not the latest."""
    return dockets.find_out_of_order_dockets(Inputs(spark, folder)["case_documents"])


def docket_entry_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each docket's active days, longest gap and bursts of activity."""
    return dockets.compute_docket_activity(Inputs(spark, folder)["case_documents"])


def approx_entry_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the time from case filing to docket entry."""
    return dockets.estimate_entry_age_quantiles(Inputs(spark, folder)["case_documents"])


def docket_event_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events, timing, dismissal flag and pathway category of each pathways case."""
    return pathways.build_event_pathways(
        Inputs(spark, folder)["case_documents"], PATHWAYS
    )


def pathway_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and median duration of event transitions in pathways cases."""
    return pathways.compute_event_transitions(
        Inputs(spark, folder)["case_documents"], PATHWAYS
    )


def motion_ruling_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each motion for dismissal or summary judgment in pathways cases, its ruling and its wait."""
    inputs = Inputs(spark, folder)
    rules = inputs["event_rules"]
    mentions = inputs["judge_mentions"]
    return motions.compute_ruling_times(
        inputs["case_documents"], PATHWAYS, rules, mentions
    )


def pro_se_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize plaintiff and defendant representation in pathways cases by suit code."""
    return parties.summarize_representation(
        Inputs(spark, folder)["case_documents"], PATHWAYS
    )


def repeat_litigants(spark: SparkSession, folder: str) -> DataFrame:
    """Find parties who appear in three or more cases."""
    return parties.find_frequent_litigants(Inputs(spark, folder)["case_documents"])


def counsel_judge_familiarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lawyer's prior experience as of each case, overall and with the same judge."""
    inputs = Inputs(spark, folder)
    return parties.compute_lawyer_experience(
        inputs["case_documents"], inputs["judge_mentions"]
    )


def approx_distinct_litigants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct party names per court, per circuit and overall."""
    inputs = Inputs(spark, folder)
    return parties.estimate_distinct_names(
        inputs["case_documents"], rename_court_columns(inputs["courts"])
    )


def approx_frequent_counsel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lawyers who appear most often, with approximate counts."""
    return parties.estimate_frequent_counsel(Inputs(spark, folder)["case_documents"])


def similar_defendant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find defendant names that are likely misspellings of each other."""
    return parties.find_similar_defendant_names(Inputs(spark, folder)["case_documents"])


def litigant_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each party to an identity, merging spelling variants but not unrelated namesakes."""
    return identities.resolve_litigant_identities(
        Inputs(spark, folder)["case_documents"]
    )


def listed_litigant_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve party identities across both the archive and the courts' party listings."""
    inputs = Inputs(spark, folder)
    return identities.resolve_litigant_identities(
        inputs["case_documents"], inputs["party_listings"]
    )


def appointment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize per court why pathways cases do or do not match a judicial appointment."""
    inputs = Inputs(spark, folder)
    return judges.compute_appointment_coverage(
        _cases(inputs, PATHWAYS), *_load_judge_tables(inputs)
    )


def judge_yearly_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Count assigned cases per judge and filing year."""
    inputs = Inputs(spark, folder)
    mentions = inputs["judge_mentions"]
    crosswalk = inputs["judge_crosswalk"]
    return judges.compute_yearly_caseloads(_cases(inputs), mentions, crosswalk)


def outcomes_by_judge_background(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize settlement cases by their judge's appointing party and gender."""
    inputs = Inputs(spark, folder)
    analysis_df = cohorts.build_analysis_table(
        _cases(inputs, SETTLEMENT), *_load_judge_tables(inputs)
    )
    return judges.summarize_outcomes_by_background(analysis_df)


def magistrate_involvement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the courts' use of magistrate judges in pathways cases."""
    inputs = Inputs(spark, folder)
    return judges.summarize_magistrate_use(
        _cases(inputs, PATHWAYS), inputs["judge_mentions"]
    )


def assignment_randomness(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chi-square test per court of whether suit codes are independent of the judge."""
    inputs = Inputs(spark, folder)
    return judges.compute_assignment_chi_square(
        _cases(inputs, PATHWAYS), inputs["judge_mentions"]
    )


def judge_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reassignments between district judges within each docket."""
    return judges.compute_district_judge_spells(Inputs(spark, folder)["judge_mentions"])


def judge_load_at_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the assigned judge's caseload as of each case's filing date."""
    inputs = Inputs(spark, folder)
    return judges.compute_caseload_at_filing(_cases(inputs), inputs["judge_mentions"])


def mention_appointment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each docket mention of a district judge to the appointment held as of its date."""
    inputs = Inputs(spark, folder)
    return judges.join_mention_appointments(
        inputs["case_documents"], *_load_judge_tables(inputs)
    )


def related_case_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group cases into families connected by lead-case and related-case links."""
    return networks.find_case_families(Inputs(spark, folder)["case_documents"])


def lead_case_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each case's root lead case and flag cycles."""
    return networks.resolve_root_lead_cases(_cases(Inputs(spark, folder)))


def judge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly pairs of judges co-occur on the same cases."""
    return networks.compute_judge_cooccurrence(Inputs(spark, folder)["judge_mentions"])


def judge_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each judge's PageRank in the graph of shared cases."""
    return networks.compute_judge_pagerank(Inputs(spark, folder)["judge_mentions"])


def _build_archive_index(inputs: Inputs) -> DataFrame:
    return build_index_rows(inputs["case_documents"])


def _build_crawl_index(inputs: Inputs) -> DataFrame:
    return crawl.filter_accepted(
        crawl.index_and_deduplicate_files(inputs["case_files"])
    )


def _cases(inputs: Inputs, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    return get_current_cases(_build_archive_index(inputs), scope)


def _load_judge_tables(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs["judge_mentions"], inputs["judge_crosswalk"], inputs["judge_bios"]
