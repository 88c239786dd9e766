"""Secrets in texts, told apart by how many owners hold the same value.

Patterns find candidates in every whole text.  A value that turns up with many owners is an example
that people copy; one that a few owners hold is taken for a live credential, unless it looks like a
placeholder or a plain number.  Everything is Spark SQL, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.tables import load, spans_as_text, spans_of, stored, unused_name, with_text, workspace
from crowdtally.operators.relational import compute_once

# Kind, pattern, the group that holds the secret value, its least length.
BASE_PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Keys whose prefix names the service that issued them.
ISSUED_PATTERN = ("issued", r"(?:gh[opsru]_[A-Za-z0-9]{30,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{20,}"
                  r"|AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{16,}"
                  r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})", 0, 20)
MIN_COPYING_OWNERS = 3
MIN_VARIETY = 4  # distinct characters; about 1 in 16,000 random passcodes of 12 digits has fewer
MASK = "[secret]"
BLOCK_MATCHES = 256  # matches whose spans are gathered at a time

# Tables hold where a value lies and its digest, never the value itself.
SPAN = "struct<start: bigint, kind_order: int, end: bigint, kind: string, value_start: bigint, value_hash: string, likely: boolean>"


def looks_live(kind: str, value: Column) -> Column:
    """Whether a value may be a credential in use, judged by itself.

    The prefix of access and issued keys says enough.  An assigned value may be all letters or all
    digits, but not a filler such as "xxxxxxxxxxxx".  A bare run of hex digits needs a letter and a
    digit; otherwise it is a number or a drawn-out word.
    """
    if kind in ("access", ISSUED_PATTERN[0]):
        return F.lit(True)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return mixed | (F.size(F.array_distinct(F.split(value, ""))) >= MIN_VARIETY) if kind == "assign" else mixed


def _parts(text: Column, pattern: str, group: int) -> Column:
    """Each match of a pattern with the text before it and the secret value in it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    return F.when(F.size(found) > 0, F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("found"), values.alias("value")))


def _spans(parts: Column, order: int, kind: str, least: int) -> Column:
    """Leftmost non-overlapping matches with code-point positions, from the texts in between.

    ``parts`` is a column that is there already: the steps read it many times.  Appending copies
    what has been gathered, so spans are gathered in blocks, and time stays in proportion to the text.
    """
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end, value = start + F.length(part["found"]), part["value"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                        (end - F.length(value)).alias("value_start"), F.sha2(value, 256).alias("value_hash"), looks_live(kind, value).alias("likely"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(F.length(value) >= least, F.array(span.cast(SPAN))).otherwise(nothing)).alias("spans"))

    def block(done: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(parts, first, F.lit(BLOCK_MATCHES)), F.struct(done["at"].alias("at"), nothing.alias("spans")), step)
        return F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(done["spans"], F.array(x["spans"])).alias("spans")))[0]

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
    firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
    return F.when(parts.isNull(), nothing).otherwise(F.flatten(F.aggregate(firsts, start, block, lambda done: done["spans"])))


def find_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Candidates of each text: (doc_id, text_key, owner, repository, base, issued).

    ``base`` and ``issued`` are arrays of spans.  A NULL or empty text has none.  ``text_key`` tells
    rows of one ``doc_id`` apart, should their texts differ.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = (*BASE_PATTERNS, ISSUED_PATTERN)
    named = docs.select("doc_id", F.xxhash64(text).alias("text_key"), owner.alias("owner"), repository.alias("repository"), text.alias("text"))
    parts = compute_once(named, **{kind: _parts(F.col("text"), pattern, group) for kind, pattern, group, _ in patterns})
    spans = [_spans(F.col(kind), i, kind, least) for i, (kind, _, _, least) in enumerate(patterns)]
    return parts.select("doc_id", "text_key", "owner", "repository", F.array_sort(F.concat(*spans[:-1])).alias("base"), spans[-1].alias("issued"))


def copied_values(found: DataFrame, min_owners: int = MIN_COPYING_OWNERS) -> DataFrame:
    """Hashes of values that at least ``min_owners`` owners hold, with owners and repositories counted.

    Pairs of value and owner are made distinct before they are counted, so a value that stands in
    a third of all texts is reduced where it is read.  An unknown owner counts as one owner.
    """
    values = found.select("owner", "repository", F.explode(F.concat("base", "issued")).alias("span"))
    places = values.select(F.col("span.value_hash"), F.coalesce("owner", F.lit("")).alias("owner"),
                           F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    owners = places.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return owners.groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")).where(F.col("n_owners") >= min_owners)


def scan_documents(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                   min_owners: int = MIN_COPYING_OWNERS) -> DataFrame:
    """Secrets of every text: (doc_id, text_key, base, added, live).

    ``added`` holds the issued keys that are not widely copied; ``live`` all spans whose value looks
    like a credential in use (``looks_live``) and has few owners.  By default a text's repository is
    its ``source`` and the owner is the part of it before the first slash.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.split_part(F.col("source"), F.lit("/"), F.lit(1)) if owner is None else owner
    with workspace(docs.sparkSession):
        found = stored(find_secrets(docs, owner, repository), "secrets-found")
        copied = stored(copied_values(found, min_owners).select("value_hash"), "secrets-copied")
        spans = found.select("doc_id", "text_key", F.explode(F.concat("base", "issued")).alias("span")).distinct()
        live = (spans.where("span.likely").withColumn("value_hash", F.col("span.value_hash")).join(copied, "value_hash", "left_anti")
                .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
                .agg(F.array_sort(F.collect_list("span")).alias("live")))
        scanned = found.join(live, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
            "doc_id", "text_key", "base", F.coalesce("live", F.array().cast(f"array<{SPAN}>")).alias("live"),
        ).withColumn("added", spans_of("live", ISSUED_PATTERN[0]))
        return stored(scanned, "secrets-scanned", result=True)


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with the value of each live secret replaced by ``mask``; every other text stays as it is."""
    found = scan_documents(docs).where(F.size("live") > 0).select("doc_id", "text_key", "live").distinct()
    key, text_key, live = (unused_name(docs, name) for name in ("secret_doc", "secret_text", "secret_spans"))
    found = stored(found, "secrets-live").toDF(key, text_key, live)
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(text_key))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(done["rest"], (done["at"] - done["from"] + 1).cast("int"), (span["value_start"] - done["at"]).cast("int"))
        return F.when(span["value_start"] < done["at"], done).otherwise(  # inside the span before it
            F.struct(done["from"].alias("from"), done["rest"].alias("rest"), span["end"].alias("at"), F.concat(done["text"], before, F.lit(mask)).alias("text")))

    def block(done: Column, first: Column) -> Column:
        # Looking up a position reads the text up to there, so a block of spans works on its own stretch.
        spans = F.slice(live, first, F.lit(BLOCK_MATCHES))
        stretch = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(F.array_max(F.transform(spans, lambda s: s["end"])) - done["at"], F.lit(0)).cast("int"))
        inner = F.aggregate(spans, F.struct(done["at"].alias("from"), stretch.alias("rest"), done["at"].alias("at"), F.lit("").alias("text")), step)
        return F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(done["texts"], F.array(x["text"])).alias("texts")))[0]

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("texts"))
    masked = F.aggregate(F.sequence(F.lit(1), F.size(live), F.lit(BLOCK_MATCHES)), nothing, block, lambda done: F.concat(
        F.array_join(done["texts"], ""), F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    joined = docs.join(found, same, "left")
    return with_text(joined, F.when(F.col(live).isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern matches, and all spans."""
    found = scan_documents(load(spark, data_dir, "documents"))
    counts = [F.size(spans_of("base", kind)).cast("long").alias(f"n_{kind}") for kind, *_ in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spans_as_text("base").cast("binary"), 256).alias("base_sha256"),
                        spans_as_text(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("live").cast("long").alias("n_live"))
