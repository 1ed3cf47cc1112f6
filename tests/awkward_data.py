"""Small synthetic dataset dense in edge cases: nulls, duplicates, ties, malformed values and skew."""

import datetime
import json
import random

from tests import builders

_CASE_IDS = [f"case {n}" for n in range(150)] + ["Case 1", "é", "😀", "～", "N/A"]
_JUDGE_IDS = [f"J{n}" for n in range(8)]
_NAMES = [
    *(
        "Acme Medical Devices, Inc.",
        "ACME MEDICAL  DEVICES INC ",
        "Acme Medical Devises, Inc.",
    ),
    *(
        "Acne Medicol Devices Inc",
        "Zoë Ångström-Weiß",
        "Zoe Ångström-Weiß",
        "ZOË ÅNGSTRÖM-WEIß",
    ),
    *("Bo\tLind", "Cy Marsh", "Di North", "Unnamed Person 3", "", " ", ".,", None),
]
_LABELS = [
    *("District Judge", "Article III Judge") * 3,
    *(
        "Magistrate Judge",
        "Bankruptcy Judge",
        "Nondescript Judge",
        "Ambiguous",
        "Inconclusive",
    ),
    *(
        "Special Master",
        "special master",
        "U.S. `Visiting` Judge (ret.)",
        "N/A",
        "",
        None,
    ),
]
_CAPTIONS = [
    'A, "B" v. C\\',
    "line\nbreak\r\nagain",
    " padded ",
    "N/A",
    "",
    '#1 v. \\"x',
    None,
]
_SUITS = ["440 Rights"] * 6 + [
    "0440",
    " 190\tContract",
    "190 Contract",
    "220 Lien",
    "530 Habeas",
]
_SUITS += ["440:", "Rights", "", None]
_DATE_FORMATS = [
    "%m/%d/%Y",
    "%Y-%m-%d",
    " %m/%d/%y\t",
    "%B %d, %Y",
    "%Y-%m-%dT23:30:00-06:00",
]
_FILING_DAY_OFFSETS = [-1, 0, 0, 1, 3, 45, 90, 91, 180, 181, 364, 730, 731]
_INVALID_DATES = [None, "", " ", "unknown", "N/A", "02/30/2017"]
# 02:30 on 2018-03-11 falls in the US daylight saving time gap.
_DOWNLOAD_TIMESTAMPS = [
    "2018-03-11 02:30:00",
    "3/11/2018 3:10:00",
    "2019-05-01T10:00:00.000001Z",
    "5/1/19",
]
_DOWNLOAD_TIMESTAMPS += [
    "2016-01-02",
    "2020-01-01 00:00:00",
    "2020-01-01T00:00:00+09:00",
    "sealed",
    None,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "case_documents": [_random_document(rng, n) for n in range(330)],
        "case_files": _random_deliveries(rng),
        "judge_mentions": [
            _random_mention(rng, seq) for seq in rng.sample(range(-50, 9_000), 1_500)
        ],
        "judge_crosswalk": [
            {"sjid": sjid, "nid": nid, "judge_name": f"Judge {sjid}"}
            for sjid, nid in zip(_JUDGE_IDS, [1, 2, 2, 2**60 + 1, None, 99, 3])
        ],
        "judge_bios": [
            builders.make_biography(
                1, "1/1/2010", "1/1/2005", None, "2016-06-02", None, "2011-01-01"
            ),
            builders.make_biography(2, ("Other", "2001-01-01"), "March 5, 2016")
            | {"suffix": " "},
            builders.make_biography(3, "pending", ("N/A", "")) | {"middle_name": "N/A"},
            builders.make_biography(2**60 + 1, "1/1/99")
            | {"gender": None, "birth_year": "ca. 1950"},
            builders.make_biography(5),
        ],
        "caseload_lines": builders.caseload_lines(
            [
                *builders.CASELOAD,
                "nord,1,1,2,",
                "NORD,2,2,4,",
                "old,0,1.5",
                "gone,5,5,10,",
                "x",
            ]
        ),
        "cohort_scopes": [
            {"cohort_name": "all"},
            {
                "cohort_name": "007",
                "case_type": "",
                "exclude_courts": [None, "sud", "sud"],
            },
            {
                "cohort_name": "a/b=c d",
                "closed_only": True,
                "exclude_nos_codes": [440, None],
            },
            {
                "cohort_name": "",
                "case_type": "cv",
                "max_date": builders.parse_iso_date("2016-03-01"),
            },
            {
                "cohort_name": "Reversed",
                "min_date": builders.parse_iso_date("2018-01-01"),
                "max_date": builders.parse_iso_date("2016-01-01"),
            },
        ],
        "settlement_codings": [
            {
                "ucid": _random_case_id(rng),
                "coder": rng.choice("ab"),
                "settled": settled,
            }
            for settled in rng.choices([True, False, None], k=120)
        ],
    }


def _random_case_id(rng):
    """Return a random case ID or None, skewed so that one hot key gets a third of all rows."""
    return rng.choices([_CASE_IDS[0], rng.choice(_CASE_IDS), None], [33, 64, 3])[0]


def _random_date(rng, start_date, day_offsets):
    if rng.random() < 0.1:
        return rng.choice(_INVALID_DATES)
    date = builders.parse_iso_date(start_date) + datetime.timedelta(
        rng.choice(day_offsets)
    )
    return date.strftime(rng.choice(_DATE_FORMATS))


def _random_list(rng, make_item, max_size):
    """Return a random list that may be null, be empty or contain nulls."""
    if rng.random() < 0.07:
        return None
    return [
        None if rng.random() < 0.07 else make_item()
        for _ in range(rng.randint(0, max_size))
    ]


def _random_document(rng, file_number):
    def make_entry():
        return {
            "date_filed": _random_date(rng, "2016-01-01", range(0, 400, 15)),
            "docket_text": None,
        }

    def make_party():
        return {
            "name": rng.choice(_NAMES),
            "party_type": rng.choice(
                ["plaintiff", "defendant"] * 3 + ["Defendant", None]
            ),
            "counsel": _random_list(rng, lambda: {"name": rng.choice(_NAMES)}, 3),
        }

    return builders.document(
        _random_case_id(rng),
        file_path=f"nord/json/{rng.choice(['2016', 'é 1%20+', '_x'])}/{file_number}.json",
        court=rng.choice(["nord"] * 7 + ["sud", "sud", "NORD", "", None]),
        case_type=rng.choice(["cv"] * 12 + ["cr", "CV", None]),
        case_name=rng.choice(_CAPTIONS),
        filing_date=_random_date(rng, "2016-01-01", _FILING_DAY_OFFSETS),
        terminating_date=rng.choice(
            [None] + [_random_date(rng, "2016-01-01", [0, 90, 365, 800])] * 3
        ),
        download_timestamp=rng.choice(_DOWNLOAD_TIMESTAMPS),
        nature_suit=rng.choice(_SUITS),
        case_flags=_random_list(
            rng, lambda: rng.choice(["CLOSED", "closed", "CLOSED_APPEAL"]), 1
        ),
        lead_case_id=rng.choice([None, _random_case_id(rng)]),
        related_cases=_random_list(
            rng, lambda: rng.choice([*_CASE_IDS[:9], "ghost"]), rng.random() < 0.1
        ),
        docket=_random_list(rng, make_entry, 6),
        parties=_random_list(rng, make_party, 5),
    )


def _random_deliveries(rng):
    rows = []
    for file_number in range(300, 400):
        payload = _random_document(rng, file_number)
        path = payload.pop("file_path")
        payload["case_flags"] = rng.choice(
            [payload["case_flags"], "JURY, CLOSED_APPEAL", "closed", ""]
        )
        payload |= rng.choice(
            [
                {},
                {"jurisdiction": "Federal"},
                {"circuit": 9, "Court": [1]},
                {"a.b": {}, "n": "12"},
            ]
        )
        fields = rng.sample(sorted(payload), len(payload) - rng.choice([0, 0, 0, 2]))
        text = json.dumps(
            {name: payload[name] for name in fields}, indent=rng.choice([None, 1])
        )
        received_at = rng.choice(
            ["2018-03-12 02:30", "2018-03-12 03:10:01", "2022-01-31 23:59:59"]
        )
        rows.append(builders.make_delivery(path, text, received_at))
    # Synthetic file contents and paths, deliberately malformed for the tests.
    bad_texts = [
        "",
        " ",
        "null",
        "[{}]",
        '{"ucid": "cut',
        "{} {}",
        "<html></html>",
        "{}",
        "\n{ }\n",
    ]
    rows += [
        builders.make_delivery(f"sud/json/x/_{n}.json", text)
        for n, text in enumerate(bad_texts)
    ]
    bad_paths = [
        "sud/JSON/x/1.json",
        "sud/json/1.json",
        "sud/json/x/y/1.json",
        "sud/json/x/1.json.tmp",
    ]
    rows += [builders.make_delivery(path, rows[0]["file_text"]) for path in bad_paths]
    return rows + rng.choices(rows, k=20)


def _random_mention(rng, seq):
    return builders.make_mention(
        seq,
        _random_case_id(rng),
        rng.choice([*_JUDGE_IDS, _JUDGE_IDS[0], _JUDGE_IDS[0], None]),
        rng.choice(_LABELS),
        assigned=rng.random() < 0.3,
        index=rng.choice([None, -1, 0, 1, 2, 5, rng.randrange(-2_000, 5_000)]),
    ) | {"extracted_entity": rng.choice(_CAPTIONS)}
