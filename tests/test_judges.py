import pytest

from docketry.operators import judges
from docketry.operators.appointments import with_appointment
from tests.builders import (
    make_biography,
    parse_iso_date,
    make_input_df,
    make_mention,
    settings,
    values,
)

APPEALS = ("U.S. Court of Appeals", "2012-01-01")
BIOGRAPHY = make_biography(
    1, "2010-01-01", "2005-01-01", APPEALS, "2016-06-02", "pending", "2011-01-01"
)


def firsts(spark, *mentions):
    return judges.get_first_mentions(
        make_input_df(spark, "judge_mentions", mentions[::-1]).repartition(3)
    )


def test_counts_judges_by_first_resolved_label(spark):
    first_mentions_df = firsts(
        spark,
        make_mention(1, "A", "recoded", "Article III Judge"),
        make_mention(2, "A", "recoded", "Magistrate Judge"),
        make_mention(3, "A", "resolved later", "Ambiguous"),
        make_mention(4, "A", "resolved later", "District Judge"),
        make_mention(5, "A", "unlabelled first", None),
        make_mention(6, "A", "unlabelled first", "Bankruptcy Judge"),
        make_mention(7, "A", None, "Special Master"),
        make_mention(8, "A", None, "Magistrate Judge"),
        make_mention(9, None, "recoded"),
    )
    assert values(judges.count_judges_by_label(first_mentions_df)) == [
        ("A", "District Judge", 2),
        ("A", "Special Master", 1),
    ]


def test_pivot_creates_one_column_per_counted_label(spark):
    labels = ["Visiting Judge", "visiting judge", "U.S. `Judge`"]
    first_mentions_df = firsts(
        spark,
        *(make_mention(n, "A", f"J{n}", label) for n, label in enumerate(labels)),
        make_mention(7, "A", "J0", "Never Counted"),
        make_mention(8, "B", "J0", "Bankruptcy Judge"),
        make_mention(9, "uncounted", "J0", "Inconclusive"),
    )
    pivoted_df = judges.pivot_judge_counts(first_mentions_df)
    suffixes = ["bankruptcy_judge", "u.s._`judge`", "visiting_judge"]
    assert pivoted_df.columns == [
        "ucid",
        *(f"judge_count_{suffix}" for suffix in suffixes),
    ]
    assert values(pivoted_df) == [("A", 0, 1, 2), ("B", 1, 0, 0)]
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(ValueError):
        judges.pivot_judge_counts(first_mentions_df)


def test_selects_first_assignment_regardless_of_label(spark):
    mentions = [
        make_mention(3, "A", "J3", assigned=True),
        make_mention(2, "A", None, "Ambiguous", assigned=True),
        make_mention(1, "A", "J1"),
        make_mention(0, "A", "J0", assigned=True) | {"docket_source": "party_metadata"},
    ]
    assigned_df = judges.get_assigned_judges(
        make_input_df(spark, "judge_mentions", mentions)
    )
    assert values(assigned_df, "ucid", "sjid", "judge_label") == [
        ("A", None, "Ambiguous")
    ]


@pytest.mark.parametrize(
    ("label", "nid", "cutoff", "max_slot", "slot"),
    [
        ("Article III Judge", 1, "2016-06-01", 5, 2),
        ("Nondescript Judge", 1, "2016-06-02", 5, 4),
        ("District Judge", 1, "2016-06-02", 6, 6),
        ("District Judge", 1, "2004-12-31", 5, None),
        ("District Judge", 1, None, 5, None),
        ("District Judge", 2, "2016-06-01", 5, None),
        ("Magistrate Judge", 1, "2016-06-01", 5, None),
    ],
)
def test_selects_highest_district_slot_commissioned_by_cutoff(
    spark, label, nid, cutoff, max_slot, slot
):
    judge_df = spark.sql(
        "SELECT :label AS judge_label, bigint(:nid) AS fjc_nid, date(:cutoff) AS cutoff",
        {"label": label, "nid": nid, "cutoff": cutoff},
    )
    result_df = with_appointment(
        judge_df, make_input_df(spark, "judge_bios", [BIOGRAPHY]), "cutoff", max_slot
    )
    commission_date = slot and parse_iso_date(BIOGRAPHY[f"commission_date_{slot}"])
    columns = ["fjc_nid", "fjc_position_used", "fjc_commission_date", "fjc_last_name"]
    assert values(result_df, *columns) == [
        (nid, slot, commission_date, slot and "Last1")
    ]
