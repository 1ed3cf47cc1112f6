import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from docketry.reports import queries
from docketry.reports.identities import resolve_litigant_identities
from tests.builders import document, make_input_df, make_party, values
from tests.comparison import run_reference_sql

# Synthetic parties. Maps each ground-truth identity to its (party, case field overrides) pairs.
IDENTITIES = {
    "manufacturer": [
        *60 * [(make_party("Norvane Medical Devices, Inc.", "defendant"), {})],
        (make_party("NORVANE  MEDICAL DEVICES INC ", "defendant"), {"court": "sud"}),
        (make_party("Norvane Medcal Devices, Inc.", "defendant"), {}),
        (make_party("Norvane Medical DeviceseInc.", "defendant"), {}),
        (make_party("Nórvane Medical Devices, Inc."), {}),
    ],
    "fund two": 60 * [(make_party("Harbor Growth Fund II LLC"), {})],
    "fund three": [(make_party("Harbor Growth Fund III LLC"), {})],
    "one family firm": 3 * [(make_party("Hansen Freight Corp."), {})],
    "another family firm": 2 * [(make_party("Hanson Freight Corp."), {})],
    "client who changed lawyers": [
        (make_party("Ann Q. Roe", "plaintiff", "Bo Lind"), {}),
        (make_party("ANN Q ROE", "plaintiff", "Bo Lind", "Cy Marsh"), {}),
        (make_party("Ann Q. Roe", "defendant", "CY MARSH"), {"court": "sud"}),
        (make_party("Roe, Ann", "plaintiff", "Cy Marsh"), {}),
    ],
    "namesake": [(make_party("Ann Q. Roe", "plaintiff", "Di North"), {})],
    "another client of the lawyer": [
        (make_party("Eve Stone", "plaintiff", "Bo Lind"), {})
    ],
    "repeat filer": 3 * [(make_party("Gil Park", "plaintiff", "Gil Park"), {})],
    "namesake elsewhere": [
        (make_party("Gil Park", "plaintiff", "Gil Park"), {"court": "sud"})
    ],
    "in consolidated cases": 2
    * [(make_party("Ida West", "defendant"), {"lead_case_id": "lead"})],
    "downloaded twice": 2 * [(make_party("Ida West"), {"ucid": "one case"})],
    "unknown, downloaded twice": 2
    * [(make_party("John Doe"), {"ucid": "another case"})],
    "one unknown": [(make_party("John Doe", "defendant", "Bo Lind"), {})],
    "another unknown": [(make_party("John Doe", "defendant", "Bo Lind"), {})],
    "one nameless": [(make_party(None), {})],
    "another nameless": [(None, {})],
    "firm named like a placeholder": 2 * [(make_party("Sealed Box Corp."), {})],
}


@pytest.fixture(scope="module")
def resolved(spark):
    documents = [
        document(f"{identity} {i}", file_path=f"{identity}/{i}", parties=[party])
        | overrides
        for identity, listings in IDENTITIES.items()
        for i, (party, overrides) in enumerate(listings)
    ]
    return resolve_litigant_identities(
        make_input_df(spark, "case_documents", documents)
    ).collect()


def test_merges_name_variants_but_not_distinct_parties_with_same_name(resolved):
    assert len(resolved) == sum(map(len, IDENTITIES.values()))
    true_identities_by_id = {}
    for row in resolved:
        true_identities_by_id.setdefault(row.litigant_id, set()).add(
            row.file_path.split("/")[0]
        )
    assert sorted(map(sorted, true_identities_by_id.values())) == [
        [name] for name in sorted(IDENTITIES)
    ]


def test_canonical_name_is_most_frequent_spelling(resolved):
    rows = [row for row in resolved if row.file_path.startswith("manufacturer")]
    assert {(row.litigant_kind, row.canonical_name) for row in rows} == {
        ("organisation", "norvane medical devices inc")
    }


def test_matches_on_full_opponent_set_regardless_of_order(spark):
    firms = [make_party(f"Firm {n} LLC", "defendant") for n in range(1_250)]
    people = [make_party("Ann Roe"), *(make_party(f"Person {n}") for n in range(1_249))]
    parties_by_ucid = {
        "first": people + firms,
        "shuffled": random.Random(9).sample(people + firms, 2_500),
        "other opponents": [people[0], firms[0], make_party("Bolt Inc.", "defendant")],
    }
    documents = [
        document(ucid, parties=parties) for ucid, parties in parties_by_ucid.items()
    ]
    rows = resolve_litigant_identities(
        make_input_df(spark, "case_documents", documents)
    ).collect()
    id_by_ucid = {
        row.ucid: row.litigant_id for row in rows if row.party_name == "Ann Roe"
    }
    assert (
        id_by_ucid["first"] == id_by_ucid["shuffled"] != id_by_ucid["other opponents"]
    )
    assert (len(rows), len({row.litigant_id for row in rows})) == (5_003, 2_502)


def test_injected_typos_resolve_to_original_party(spark, data_dir):
    documents = pq.read_table(data_dir / "sf0.01/case_documents.parquet").to_pylist()
    parties = [party for case in documents for party in case["parties"] or [] if party]
    name_counts = Counter(party["name"] for party in parties)
    rng = random.Random(8)
    corrections = {}
    for party in parties:
        name = party["name"]
        if (
            name
            and name_counts.pop(name, 0) >= 8
            and not name.lower().startswith("unnamed")
        ):
            position = rng.choice([n for n, char in enumerate(name) if char.isalpha()])
            party["name"] = (
                name[:position] + rng.choice(["", "q"]) + name[position + 1 :]
            )
            corrections[party["name"]] = name

    resolved_df = resolve_litigant_identities(
        make_input_df(spark, "case_documents", documents)
    )
    id_by_name = dict(values(resolved_df, "party_name", "litigant_id"))
    assert len(corrections) >= 25
    assert sum(
        id_by_name[typo] == id_by_name[name] for typo, name in corrections.items()
    ) >= 0.9 * len(corrections)


def test_precision_and_recall_on_held_out_reviews(spark, data_dir):
    resolved_df = queries.listed_litigant_identities(spark, str(data_dir / "sf0.01"))
    id_by_party = {
        (row.ucid, row.party_no - 1): row.litigant_id for row in resolved_df.collect()
    }
    confusion_matrix = Counter()
    for review in pq.read_table(data_dir / "sf0.01/party_reviews.parquet").to_pylist():
        id_a, id_b = (
            id_by_party.get((review[f"ucid_{x}"], review[f"party_index_{x}"]))
            for x in "ab"
        )
        if id_a and id_b:
            confusion_matrix[id_a == id_b, review["same_litigant"]] += 1
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) >= 0.9
    assert true_positives / (true_positives + confusion_matrix[False, True]) >= 0.8


def test_every_edge_case_party_gets_one_identity(spark, awkward_dir, as_if_large):
    resolved_df = queries.litigant_identity_resolution(spark, awkward_dir).filter(
        "litigant_id IS NOT NULL"
    )
    parties_sql = "SELECT file_path, generate_subscripts(parties, 1) FROM case_documents ORDER BY ALL"
    assert values(resolved_df, "file_path", "party_no") == run_reference_sql(
        awkward_dir, parties_sql
    )
