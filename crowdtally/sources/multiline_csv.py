"""CSV exports whose quoted fields hold line breaks, read in parallel from numbered lines.

Whether a line starts inside a quoted field depends on all lines before it.  Each line is therefore
seen as a switch with two positions, closed and open: it may keep the position, turn it over, or set
it, whatever came before.  The position before a line is that of the last line that set it, turned
over once for every line since that turns it.  This is worked out within blocks of lines first and
then over the blocks of a file, so a file is never read by a single task.

The rules: commas separate fields and line breaks separate records.  A field that starts with a
double quote runs to the closing quote, commas and line breaks included, and a doubled quote in it
stands for one; what follows the closing quote is appended.  Quotes elsewhere are ordinary text.  The
end of a file closes an open field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtally.operators.relational import compute_once
from crowdtally.sources.tables import PROJECT_COLUMNS

BLOCK_LINES = 50_000

_INSIDE = r'(?:[^"]++|"")*+'  # quoted text up to the closing quote or the end
_FIELD = rf'(?:"{_INSIDE}(?:"[^,]*+)?|[^",][^,]*+|)'
_CLOSED_FIELDS = rf'(?:(?:"{_INSIDE}"(?!")[^,]*+|[^",][^,]*+|),)*+'
# A line that starts outside quotes and ends inside, and one that starts and ends inside.
_OPENS = rf'(?s)^{_CLOSED_FIELDS}"{_INSIDE}$'
_STAYS_OPEN = rf'(?s)^{_INSIDE}(?:"(?!")[^,]*+,{_CLOSED_FIELDS}"{_INSIDE})?+$'


def _before(order: Window, sets: Column, to: Column, turns: Column) -> Column:
    """The switch's position before each row, NULL where only the position before all rows decides."""
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turned = F.coalesce(F.sum(turns.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    last = F.last(F.when(sets, F.struct(to.alias("to"), turned.alias("turned"))), ignorenulls=True).over(earlier)
    since = F.coalesce(F.sum(turns.cast("long")).over(earlier), F.lit(0)) - F.coalesce(last["turned"], F.lit(0))
    return F.struct(last["to"].alias("to"), (since % 2 == 1).alias("turned"))


def _position(before: Column, start: Column) -> Column:
    """The position that ``_before`` stands for when all rows are entered in position ``start``."""
    return F.coalesce(before["to"], start) != before["turned"]


def lines_by_record(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``first_line`` to numbered ``lines`` (file, line_no, value): where the record of each line starts."""
    value = F.col("value")
    plain = ~value.contains('"')
    switches = compute_once(lines, from_closed=~plain & value.rlike(_OPENS), from_open=plain | value.rlike(_STAYS_OPEN))
    # A line sets the position if both ways lead to the same, and turns it if each leads to the other.
    marked = switches.select("file", "line_no", "value", F.floor(F.col("line_no") / block_lines).alias("block"),
                             (F.col("from_closed") == F.col("from_open")).alias("sets"), F.col("from_open").alias("to"),
                             (F.col("from_closed") & ~F.col("from_open")).alias("turns"))
    in_block = Window.partitionBy("file", "block").orderBy("line_no")
    placed = marked.withColumn("before", _before(in_block, F.col("sets"), F.col("to"), F.col("turns")))

    # One row for each block: what it does to the position as a whole.
    after = F.max_by(F.struct("before", "sets", "to", "turns"), "line_no").alias("last")
    blocks = placed.groupBy("file", "block").agg(after)
    known = F.col("last.sets") | F.col("last.before.to").isNotNull()
    end = F.when(F.col("last.sets"), F.col("last.to")).otherwise(_position(F.col("last.before"), F.lit(False)) != F.col("last.turns"))
    whole = blocks.select("file", "block", known.alias("sets"), end.alias("to"), (~known & end).alias("turns"))
    in_file = Window.partitionBy("file").orderBy("block")
    starts = whole.select("file", "block", _position(_before(in_file, F.col("sets"), F.col("to"), F.col("turns")), F.lit(False)).alias("starts_open"))

    opened = placed.join(starts, ["file", "block"]).withColumn("open", _position(F.col("before"), F.col("starts_open")))
    first = F.when(~F.col("open"), F.col("line_no"))
    own = opened.withColumn("first_line", F.max(first).over(in_block))
    earlier = own.groupBy("file", "block").agg(F.max("first_line").alias("newest")).select(
        "file", "block", F.max("newest").over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    return own.join(earlier, ["file", "block"]).select("file", "line_no", "value", F.coalesce("first_line", "carried").alias("first_line"))


def _fields(record: Column) -> Column:
    """The fields of a record's text, unquoted."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"(?s),({_FIELD})"), 1)

    def plain(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf'(?s)^"({_INSIDE})', 1)
        rest = F.regexp_extract(field, rf'(?s)^"{_INSIDE}"(.*)$', 1)
        return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    return F.transform(found, plain)


def multiline_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of exports as (file, line_no, n_lines, n_fields, 15 campaign fields as text).

    ``line_no`` is a record's first line.  Empty and missing fields are NULL.  Empty lines between
    records and repeated headers are left out.  A field that is never closed runs to the end of its
    file, so such a record can be as long as the file.
    """
    record = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda r: r["value"]), "\n")
    whole = lines_by_record(lines, block_lines).groupBy("file", F.col("first_line").alias("line_no")).agg(F.count("*").alias("n_lines"), record.alias("record"))
    parsed = compute_once(whole.where("record <> ''"), fields=_fields(F.col("record")))
    header = F.array(*map(F.lit, PROJECT_COLUMNS))
    columns = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(PROJECT_COLUMNS)]
    return parsed.where(F.col("fields") != header).select("file", "line_no", "n_lines", F.size("fields").cast("long").alias("n_fields"), *columns)
