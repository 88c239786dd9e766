"""Landed campaign CSV export lines: classify, parse with a declared schema, quarantine.

Each row of ``project_csv`` is one line of an export file.  A line is

* ``header``   -- exactly the 15 column names joined by commas (exports can repeat it mid-file);
* ``empty``    -- the empty string;
* ``accepted`` -- a CSV record (comma separator, fields optionally in double quotes, a doubled
  quote inside a quoted field for one quote, commas inside quotes kept) of exactly 15 fields
  whose first field is a whole number;
* ``rejected`` -- anything else: an unclosed quote, a short line, a line with an unquoted comma
  in a field (16 fields), a bad id.

The shape check is one anchored regular expression with possessive quantifiers, so it runs in
linear time on long lines and never recurses deeply.  Accepted lines are then parsed by Spark's
own CSV parser (``from_csv``) against a declared all-text schema; empty fields become NULL.
Both run exactly once per line (see ``operators.relational.compute_once``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtally.functions.parsing import cents, landed_date, whole_number, whole_units
from crowdtally.operators.relational import compute_once
from crowdtally.sources.tables import PROJECT_COLUMNS

HEADER_LINE = ",".join(PROJECT_COLUMNS)

# One CSV field: a quoted run with doubled quotes inside, or unquoted text without commas/quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD_PATTERN = "^" + _FIELD + "(?:," + _FIELD + "){" + str(len(PROJECT_COLUMNS) - 1) + "}$"

# Every field kept as text; the declared schema of the raw record.
RECORD_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in PROJECT_COLUMNS)
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Export fields holding amounts of money.
MONEY_COLUMNS = ["goal", "pledged", "usd_pledged", "usd_pledged_real", "usd_goal_real"]


def _record(value: Column) -> Column:
    return F.from_csv(value, RECORD_TEXT_SCHEMA, CSV_OPTIONS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (header, empty, accepted, rejected), ``reason`` for rejected lines and
    ``record``, the 15 text fields of any line that is a 15-field CSV record (headers and lines
    with a bad id included)."""
    value = F.col("value")
    # The shape check and the parse each run once per line, however many steps read them.
    checked = compute_once(lines, shaped=value.rlike(RECORD_PATTERN))
    with_record = compute_once(checked, record=F.when(F.col("shaped"), _record(value)))
    shaped = F.col("shaped")
    id_ok = whole_number(F.col("record.id")).isNotNull()
    kind = (
        F.when(value == F.lit(HEADER_LINE), F.lit("header"))
        .when(value == F.lit(""), F.lit("empty"))
        .when(shaped & id_ok, F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    quotes = F.length(value) - F.length(F.regexp_replace(value, '"', ""))
    fields = F.size(F.split(value, ",", -1))
    reason = (
        F.when(quotes % 2 == 1, F.lit("unclosed quote"))
        .when(~shaped & (fields < len(PROJECT_COLUMNS)), F.lit("too few fields"))
        .when(~shaped, F.lit("too many fields"))
        .otherwise(F.lit("id not a whole number"))
    )
    return (with_record.withColumn("line_kind", kind)
            .withColumn("reason", F.when(F.col("line_kind") == "rejected", reason))
            .drop("shaped"))


def successful_record_lines(lines: DataFrame) -> DataFrame:
    """Lines that are 15-field CSV records, not headers, whose state field is exactly
    'successful' -- the lines the extract job copies, unchanged."""
    classified = classify_lines(lines)
    keep = ((F.col("line_kind") != "header") & F.col("record").isNotNull()
            & F.coalesce(F.col("record.state") == F.lit("successful"), F.lit(False)))
    return classified.filter(keep).select("file", "line_no", "value")


def accepted_records(lines: DataFrame) -> DataFrame:
    """Accepted lines as ``file, line_no`` plus the 15 campaign fields kept as text, ``id`` as
    bigint -- the shape of the ``projects`` table."""
    classified = classify_lines(lines).filter(F.col("line_kind") == "accepted")
    fields = [whole_number(F.col("record.id")).alias("id")]
    fields += [F.col(f"record.{c}").alias(c) for c in PROJECT_COLUMNS[1:]]
    return classified.select("file", "line_no", *fields)


def latest_records(records: DataFrame) -> DataFrame:
    """The current record of each id: its line in the greatest file, then greatest line_no."""
    newest = records.groupBy("id").agg(
        F.max(F.struct("file", "line_no", *PROJECT_COLUMNS[1:])).alias("r"))
    return newest.select("id", *[F.col(f"r.{c}").alias(c) for c in ["file", "line_no", *PROJECT_COLUMNS[1:]]])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither header nor empty and do not parse, with the reason."""
    return (classify_lines(lines).filter(F.col("line_kind") == "rejected")
            .select("file", "line_no", "value", "reason"))


def typed_projects(records: DataFrame) -> DataFrame:
    """Type the text fields of accepted records: money to cents, backers to a whole number
    (0 when unreadable), dates from the text before the first space."""
    cols = [F.col("file"), F.col("line_no"), F.col("id")]
    for c in PROJECT_COLUMNS[1:]:
        if c in MONEY_COLUMNS:
            cols.append(cents(c).alias(c))
        elif c in ("deadline", "launched"):
            cols.append(landed_date(c).alias(c))
        elif c == "backers":
            cols.append(whole_units(c).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)
