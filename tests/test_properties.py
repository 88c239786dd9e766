"""Property tests on generated inputs: CSV line classification and token splitting.

Each example is a whole batch of generated lines, so one Spark job checks many lines.
"""

from __future__ import annotations

import csv

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from crowdtally.sources import HEADER_LINE, classify_lines
from crowdtally.functions import space_tokens
from fixtures import export_lines_df, text_lines_df

PLAIN = st.text(alphabet="ab1 .-é\t", max_size=6)
QUOTED_BODY = st.text(alphabet='ab, "\t', max_size=6)


@st.composite
def csv_line(draw):
    n = draw(st.sampled_from([14, 15, 15, 15, 16]))
    fields = []
    for i in range(n):
        if i == 0:
            fields.append(draw(st.sampled_from(["12", "007", "x9", "", '"34"', "-5"])))
        elif draw(st.booleans()):
            fields.append('"' + draw(QUOTED_BODY).replace('"', '""') + '"')
        else:
            fields.append(draw(PLAIN))
    line = ",".join(fields)
    mutation = draw(st.sampled_from(["none", "none", "truncate", "unclose"]))
    if mutation == "truncate" and line:
        line = line[: draw(st.integers(0, len(line) - 1))]
    elif mutation == "unclose" and '"' in line:
        cut = line.rindex('"')
        line = line[:cut] + line[cut + 1:]
    return line


def strict_fields(line: str) -> list[str] | None:
    """Split a line as strict CSV: quotes only around whole fields, doubled inside; None when
    a quote is unclosed, text follows a closing quote, or an unquoted field holds a quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            chunk = line[i:] if j < 0 else line[i:j]
            if '"' in chunk:
                return None
            fields.append(chunk)
            if j < 0:
                return fields
            i = j + 1


def expected_kind(line: str) -> str:
    if line == HEADER_LINE:
        return "header"
    if line == "":
        return "empty"
    fields = strict_fields(line)
    if fields is None or len(fields) != 15:
        return "rejected"
    head = fields[0]
    digits = head[1:] if head[:1] in ("+", "-") else head
    return "accepted" if digits.isdigit() else "rejected"


def test_strict_fields_agrees_with_python_csv_on_good_lines():
    line = '12,,"a ""b"", c",x'
    assert strict_fields(line) == next(csv.reader([line]))


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(csv_line(), min_size=1, max_size=40))
def test_line_kinds_follow_a_strict_csv_reading(spark, lines):
    got = {r.line_no: r.line_kind for r in classify_lines(export_lines_df(spark, lines)).collect()}
    want = {i + 1: expected_kind(line) for i, line in enumerate(lines)}
    assert got == want


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(alphabet=" ab\t ,", max_size=12), min_size=1, max_size=40))
def test_tokens_follow_the_split_rules(spark, lines):
    got = [r[0] for r in text_lines_df(spark, lines).orderBy("line_no").select(space_tokens("value")).collect()]
    want = []
    for line in lines:
        if line == "":
            want.append([""])
        elif line.rstrip(" ") == "":
            want.append([])
        else:
            want.append(line.rstrip(" ").split(" "))
    assert got == want


def python_whole(text):
    """Half up toward plus infinity, 0 when the trimmed text is not a finite decimal number."""
    import decimal
    try:
        d = decimal.Decimal(text.strip(" "))
    except (decimal.InvalidOperation, AttributeError):
        return 0
    if not d.is_finite() or abs(d) >= 10 ** 18:
        return 0
    return int((d + decimal.Decimal("0.5")).to_integral_value(rounding=decimal.ROUND_FLOOR))


NUMBER_TEXT = st.one_of(
    st.decimals(min_value=-10 ** 9, max_value=10 ** 9, allow_nan=False, allow_infinity=False, places=3).map(str),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(-999, 999), st.integers(-3, 5)),
    st.builds(lambda n: f" {n} ", st.integers(-10 ** 6, 10 ** 6)),
    st.sampled_from(["", "n/a", "NaN", "Infinity", "-", "1.5.2", "12.0", "+3", ".5", "5."]),
)


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=60))
def test_whole_units_follow_decimal_rounding(spark, texts):
    from crowdtally.functions import whole_units
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(whole_units("s")).collect()]
    assert got == [python_whole(t) for t in texts]


def python_date(text):
    import datetime as dt
    import re
    head = text.split(" ", 1)[0]
    for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy")):
        m = re.fullmatch(pattern, head, flags=re.ASCII)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, b, a)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


DATE_TEXT = st.builds(
    lambda y, m, d, iso, tail: (f"{y:04d}-{m}-{d:02d}" if iso else f"{d}-{m:02d}-{y:04d}") + tail,
    st.integers(1900, 2030), st.integers(0, 13), st.integers(0, 32), st.booleans(),
    st.sampled_from(["", " 10:00:00", " 7:30", "x"]))


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_landed_dates_follow_the_calendar(spark, texts):
    from crowdtally.functions import landed_date
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(landed_date("s")).collect()]
    assert got == [python_date(t) for t in texts]
