"""Small hand-made tables with the dirt the jobs must handle.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import csv
import io

from crowdtally.sources.tables import PROJECT_COLUMNS, PROJECTS_SCHEMA, RATINGS_SCHEMA

# Made-up campaigns: quoted commas and quotes, two date orders, a tie on goal, sums above 2^31,
# an unparseable backers count, a case variant of the state and an unreadable deadline.
PROJECTS_CSV = """\
id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real
1,Dice Tower,Tabletop,Games,USD,2017-01-31,1000,2017-01-01 18:00:00,9000,successful,100,US,9000,9000.00,1000.50
2,Card Quest,Tabletop,Games,USD,2017-03-30,5000,2017-03-01 09:00:00,6000,successful,50,US,6000,6000.00,5000.00
3,"Rock, Paper",Indie,Music,USD,2017-06-30,2000,2017-05-01 10:00:00,2500,successful,40,US,2500,2500.00,2000.49
4,First Album,Indie,Music,USD,15-02-2017,5000,01-01-2017 7:30,5100,successful,30,US,5100,5100.00,5000.00
5,Pixel Run,Video Games,Games,USD,2017-04-11,300,2017-04-01 12:00:00,450,successful,9,US,450,450.00,300.00
6,"A ""Lamp"", Mk2",Product Design,Design,USD,2017-08-30,800,2017-07-01 08:00:00,900,successful,12,US,900,900.00,800.00
7,Moon Base,Space,Technology,USD,2017-01-31,2000000000,2017-01-01 08:00:00,10,failed,2,US,10,10.00,2000000000.00
8,Mars Base,Space,Technology,USD,2017-01-31,2000000000,2017-01-01 08:00:00,0,canceled,n/a,US,,0.00,2000000000.00
9,No Date,Indie,Music,USD,unknown,70,2017-01-01 08:00:00,80,Successful,1,US,80,80.00,70.00
"""


def project_rows(repeat_ids: tuple[int, ...] = (1, 7)) -> list[tuple]:
    """The campaigns as table rows (text fields, empty text as NULL), with ``repeat_ids``
    appearing twice as exact copies."""
    reader = csv.reader(io.StringIO(PROJECTS_CSV))
    next(reader)
    rows = []
    for rec in reader:
        row = tuple([int(rec[0])] + [v if v != "" else None for v in rec[1:]])
        rows.append(row)
        if row[0] in repeat_ids:
            rows.append(row)
    return rows


def projects_df(spark, repeat_ids: tuple[int, ...] = (1, 7)):
    return spark.createDataFrame(project_rows(repeat_ids), PROJECTS_SCHEMA)


def export_lines_df(spark, lines: list[str], file: str = "exports/a.csv"):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(lines)],
                                 "file string, line_no bigint, value string")


HEADER = ",".join(PROJECT_COLUMNS)

# Made-up rating rows: ties for the best episode, a series row ('null' episode), a film, a
# later year of the same title, a best rating of 0.0, an exact repeat, a short row and bad ratings.
RATING_ROWS = [
    ("rt1", "10", "9.0", "Harbor", "2001", "Drama", "TV_SERIES", "Pilot (#1.1)"),
    ("rt2", "10", "9.0", "Harbor", "2001", "Drama", "TV_SERIES", "Finale (#1.3)"),
    ("rt3", "10", "6.0", "Harbor", "2001", "Drama", "TV_SERIES", "Fog (#1.2)"),
    ("rt4", "10", "9.9", "Harbor", "2001", "Drama", "TV_SERIES", "null"),
    ("rt5", "10", "7.5", "Harbor", "2015", "Drama", "TV_SERIES", '"Again" (#1.1)'),
    ("rt6", "10", "8.0", "Harbor", "2001", "Drama", "FILM", "Extra"),
    ("rt7", None, "0.0", "Static", "1999", None, "TV_SERIES", "Noise (#1.1)"),
    ("rt7", None, "0.0", "Static", "1999", None, "TV_SERIES", "Noise (#1.1)"),
    ("rt8", "3", "n/a", "Static", "1999", None, "TV_SERIES", "Hum (#1.2)"),
    ("rt9", "3", "NaN", "Static", "1999", None, "TV_SERIES", "Buzz (#1.3)"),
    ("rt10", "3", "7.0", "Harbor", "2001", None, None, None),
    ("rt11", "1", "8.0", "Harbor ", "2001", None, "TV_SERIES", "Space (#2.1)"),
    ("rt12", "1", "5.0", "Harbor", "2001", None, "tv_series", "Lower (#1.4)"),
    ("rt13", "1", "4.0", "Harbor", "2001", None, "TV_SERIES", ""),
]


def ratings_df(spark):
    return spark.createDataFrame(RATING_ROWS, RATINGS_SCHEMA)


# Made-up text lines covering the split rules.
TEXT_LINES = ["a b a", "A a,", " b", "a  b  ", "", "   ", "a\tb"]


def text_lines_df(spark, lines=TEXT_LINES, source="text/updates/x.txt"):
    return spark.createDataFrame([(source, i + 1, v) for i, v in enumerate(lines)],
                                 "source string, line_no bigint, value string")

# A made-up export line with placeholders for the fields a test varies.
GOOD_LINE_TEMPLATE = ("{id},Name {id},{category},Games,USD,2017-01-31,100,2017-01-01 10:00:00,120,{state},"
                      "3,US,120,120.00,100.00")
