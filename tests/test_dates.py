import datetime
import random

import pytest

from docketry.functions.dates import lenient_date, lenient_dates, lenient_timestamp
from tests.builders import settings

PARSEABLE_DATES = {
    "2016-03-05": "2016-03-05",
    " \t2016-03-05\r\n": "2016-03-05",
    "2016-03-05 23:59:59": "2016-03-05 23:59:59",
    "2016-03-05T23:30:00-06:00": "2016-03-05 23:30:00",
    "2016-03-05T00:00:01.25Z": "2016-03-05 00:00:01.25",
    "2016-03-05T00:00:01.123456789+09:00": "2016-03-05 00:00:01.123456",
    "2018-03-11 02:30:00": "2018-03-11 02:30:00",
    "3/5/2016": "2016-03-05",
    "03/05/2016 7:08:09": "2016-03-05 07:08:09",
    "02/29/2016": "2016-02-29",
    "13/5/2016": "2016-05-13",
    "March 5, 2016": "2016-03-05",
    "May 31, 2016": "2016-05-31",
    "DEC 05, 2016": "2016-12-05",
    "1/2/68": "2068-01-02",
    "1/2/69": "1969-01-02",
    "2/29/00": "2000-02-29",
    "0001-01-01": "0001-01-01",
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        " ",
        "unknown",
        "N/A",
        "2016",
        "2016-03",
        "2016-3-5",
        "20160305",
        "0000-01-01",
    ),
    *(
        "02/30/2017",
        "00/00/0000",
        "13/13/2016",
        "13/5/16",
        "13/5/2016 1:00:00",
        "3/5/201",
    ),
    *("2016-03-05 24:00:00", "2016-03-05 1:00:00", "2016-03-05 10:00", "2016-03-05Z"),
    *(
        "3/5/2016 7:60:00",
        "2016-03-05\nx",
        "x\n2016-03-05",
        "\x0b2016-03-05",
        "٣/٥/٢٠١٦",
    ),
    *(
        "Sept 5, 2016",
        "March 5 2016",
        "February 30, 2016",
        "2016-03-05T",
        "today",
        "M",
        "$1",
    ),
]


def read(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = df.select("text", lenient_date("text"), lenient_timestamp("text")).toArrow()
    return {
        text: parsed
        for text, *parsed in zip(*(column.to_pylist() for column in table.columns))
    }


@pytest.mark.parametrize(
    ("zone", "ansi"),
    [("UTC", "true"), ("America/Chicago", "false"), ("Asia/Tokyo", "true")],
)
def test_parsing_is_independent_of_time_zone_and_ansi_mode(spark, zone, ansi):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        actual = read(spark, [*PARSEABLE_DATES, *UNPARSEABLE_DATES])
    timestamps = {
        text: datetime.datetime.fromisoformat(iso)
        for text, iso in PARSEABLE_DATES.items()
    }
    expected = {
        text: [timestamp.date(), timestamp] for text, timestamp in timestamps.items()
    }
    assert actual == expected | dict.fromkeys(UNPARSEABLE_DATES, [None, None])


def test_random_dates_round_trip_in_each_format(spark):
    rng = random.Random(1)
    start_date = datetime.date(1969, 1, 1)
    days = [start_date + datetime.timedelta(rng.randrange(36_500)) for _ in range(400)]
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
        "%-m/%-d/%y",
        "%B %-d, %Y",
        "%b %d, %Y",
    ]
    dates_by_text = {day.strftime(fmt): day for day in days for fmt in formats}
    assert {
        text: date for text, (date, _) in read(spark, dates_by_text).items()
    } == dates_by_text


def test_array_parsing_preserves_order_and_nulls(spark):
    df = spark.sql("SELECT array('3/5/2016', 'sealed', null, '2015-01-01') AS texts")
    (dates,) = df.select(lenient_dates("texts")).first()
    assert dates == [datetime.date(2016, 3, 5), None, None, datetime.date(2015, 1, 1)]
