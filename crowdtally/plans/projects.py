"""Campaign analytics over the ``projects`` table.

``projects`` holds one row per campaign with every field landed as text (except ``id``).  A row
can arrive more than once; copies share their id, so each job first keeps one row per id over
only the columns it needs (a narrow shuffle keyed by id, with map-side collapsing of copies).
State, category and main category are compared exactly as stored.

Each ``*_of(projects)`` function is the DataFrame plan; each ``run_*(spark, data_dir, out=None)``
reads ``projects`` from ``data_dir``, runs the plan and, given ``out``, writes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions.parsing import (
    cents,
    decimal_number,
    duration_bucket,
    is_successful,
    landed_date,
    whole_units,
)
from crowdtally.operators.relational import (
    dense_rank_within,
    distinct_by_key,
    global_positions,
    share_of_total,
    success_counts,
    top_k,
    top_k_per_group,
)
from crowdtally.plans._output import emit_table, emit_tuple_lines
from crowdtally.session import checkpoint_root
from crowdtally.sources.tables import PROJECT_COLUMNS, load_projects

# The canonical campaign states, exactly as spelled in the data.
STATES = ["successful", "failed", "canceled", "live", "suspended", "undefined"]



def _successful(projects: DataFrame) -> DataFrame:
    return projects.filter(is_successful("state"))


def _rows(projects: DataFrame, deduplicated: bool, *cols: str) -> DataFrame:
    """One row per id over ``cols``.

    Every plan here takes ``deduplicated``: pass True when the campaigns are already one row per
    id (a merged snapshot, or a table de-duplicated once for many queries) to skip the
    de-duplicating shuffle."""
    return projects.select("id", *cols) if deduplicated else distinct_by_key(projects, "id", *cols)


def _launch_to_deadline_bucket() -> F.Column:
    return duration_bucket(landed_date("launched"), landed_date("deadline"))


# --- the successful-campaign extract and the report queries ------------------------------------

def successful_projects_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct campaigns whose state is exactly 'successful', all 15 fields unchanged."""
    return _rows(_successful(projects), deduplicated, *PROJECT_COLUMNS[1:])


def top_categories_of(projects: DataFrame, k: int = 3, deduplicated: bool = False) -> DataFrame:
    """The ``k`` categories with most successful campaigns (a count, not a rate)."""
    rows = _rows(_successful(projects).filter(F.col("category").isNotNull()), deduplicated, "category")
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_successful"))
    return top_k(counts, k, [F.desc("n_successful"), F.asc("category")])


def top_main_category_of(projects: DataFrame, k: int = 1, deduplicated: bool = False) -> DataFrame:
    """The main category with most successful campaigns; one row even on a tie."""
    rows = _rows(_successful(projects).filter(F.col("main_category").isNotNull()), deduplicated,
                 "main_category")
    counts = rows.groupBy("main_category").agg(F.count(F.lit(1)).alias("n_successful"))
    return top_k(counts, k, [F.desc("n_successful"), F.asc("main_category")])


def top_projects_by_goal_of(projects: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """The ``k`` successful campaigns with the largest USD goal in whole dollars."""
    rows = _rows(_successful(projects), deduplicated, "name", "usd_goal_real")
    ranked = rows.select("id", "name", whole_units("usd_goal_real").alias("goal_usd"))
    return top_k(ranked, k, [F.desc("goal_usd"), F.asc_nulls_last("name"), F.asc("id")])


def backers_by_main_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Backers summed per main category over every state, largest first."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()), deduplicated, "main_category", "backers")
    sums = rows.groupBy("main_category").agg(F.sum(whole_units("backers")).alias("total_backers"))
    return sums.orderBy(F.desc("total_backers"), F.asc("main_category"))


def goal_by_duration_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Whole-dollar USD goal summed per campaign length in 30-day periods, over every state."""
    rows = _rows(projects, deduplicated, "usd_goal_real", "launched", "deadline")
    sums = (rows.select(_launch_to_deadline_bucket().alias("duration_bucket"),
                        whole_units("usd_goal_real").alias("goal_usd"))
            .groupBy("duration_bucket").agg(F.sum("goal_usd").alias("total_goal_usd")))
    return sums.orderBy(F.desc("total_goal_usd"), F.asc("duration_bucket"))


def category_goal_share_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each category's whole-dollar USD goal and its percentage of the grand total."""
    rows = _rows(projects.filter(F.col("category").isNotNull()), deduplicated, "category", "usd_goal_real")
    sums = rows.groupBy("category").agg(F.sum(whole_units("usd_goal_real")).alias("total_goal_usd"))
    return share_of_total(sums, "total_goal_usd", "pct").orderBy("category")


def top_projects_by_pledged_of(projects: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """The ``k`` successful campaigns that raised most in USD, with their categories."""
    rows = _rows(_successful(projects), deduplicated, "name", "main_category", "category",
                           "usd_pledged_real")
    ranked = (rows.select("id", "name", "main_category", "category",
                          cents("usd_pledged_real").alias("pledged_usd"))
              .filter(F.col("pledged_usd").isNotNull()))
    return top_k(ranked, k, [F.desc("pledged_usd"), F.asc_nulls_last("name"), F.asc("id")])


# --- counts and rates -----------------------------------------------------------------------

def project_state_counts_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns per state value exactly as stored."""
    rows = _rows(projects, deduplicated, "state")
    counts = rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("state"))


def _success_rate(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(*success_counts("ok"))


def success_rate_by_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns, successes and success rate per category as stored (NULL category left out):
    which sub-categories tend to succeed."""
    rows = _rows(projects.filter(F.col("category").isNotNull()), deduplicated, "category", "state")
    return _success_rate(rows.withColumn("ok", is_successful()), "category")


def success_rate_by_main_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns, successes and success rate per main category (NULL left out)."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()), deduplicated, "main_category", "state")
    return _success_rate(rows.withColumn("ok", is_successful()), "main_category")


def success_rate_by_country_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns, successes and success rate per country; a NULL country is a group of its own."""
    rows = _rows(projects, deduplicated, "country", "state")
    return _success_rate(rows.withColumn("ok", is_successful()), "country")


def success_rate_by_duration_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Success rate per campaign length in whole 30-day periods (0 when a date is unreadable):
    whether longer campaigns fare better."""
    rows = _rows(projects, deduplicated, "launched", "deadline", "state")
    keyed = rows.select(_launch_to_deadline_bucket().alias("duration_bucket"), is_successful().alias("ok"))
    return _success_rate(keyed, "duration_bucket")


def goal_band() -> F.Column:
    """Number of decimal digits of the whole-dollar goal; 0 when the goal is 0 or less."""
    goal = whole_units("usd_goal_real")
    return F.when(goal > 0, F.length(goal.cast("string")).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def success_rate_by_goal_band_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Success rate per order of magnitude of the whole-dollar USD goal: how ambition relates to
    success."""
    rows = _rows(projects, deduplicated, "usd_goal_real", "state")
    keyed = rows.select(goal_band().alias("goal_band"), is_successful().alias("ok"))
    return _success_rate(keyed, "goal_band")


def success_rate_by_launch_year_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns, successes and success rate per launch year and main category; rows without a
    readable launch date or main category are left out."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()),
                 deduplicated, "main_category", "launched", "state")
    keyed = (rows.select(F.year(landed_date("launched")).alias("launch_year"), "main_category",
                         is_successful().alias("ok"))
             .filter(F.col("launch_year").isNotNull()))
    return keyed.groupBy("launch_year", "main_category").agg(*success_counts("ok"))


def state_counts_by_main_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Cross-tab of campaigns per main category by exact state; variants count as other."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()), deduplicated, "main_category", "state")
    per_state = [F.count_if(F.col("state") == s).alias(s) for s in STATES]
    other = F.count_if(~F.col("state").isin(*STATES) | F.col("state").isNull()).alias("n_other")
    return rows.groupBy("main_category").agg(*per_state, other)


def goal_by_duration_and_main_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns and whole-dollar USD goal per main category and 30-day campaign length."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()),
                 deduplicated, "main_category", "usd_goal_real", "launched", "deadline")
    keyed = rows.select("main_category", _launch_to_deadline_bucket().alias("duration_bucket"),
                        whole_units("usd_goal_real").alias("goal_usd"))
    return keyed.groupBy("main_category", "duration_bucket").agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("goal_usd").alias("total_goal_usd"))


# --- money ----------------------------------------------------------------------------------

def _cents_or_zero(c: str) -> F.Column:
    return F.coalesce(cents(c), F.lit(0).cast("decimal(18,2)"))


def monthly_launches_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Launches, successes and USD pledged per launch month."""
    rows = _rows(projects, deduplicated, "launched", "state", "usd_pledged_real")
    keyed = (rows.select(F.trunc(landed_date("launched"), "month").alias("month"),
                         is_successful().alias("ok"), _cents_or_zero("usd_pledged_real").alias("p"))
             .filter(F.col("month").isNotNull()))
    return keyed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_launched"), F.count_if("ok").alias("n_successful"),
        F.sum("p").cast("decimal(22,2)").alias("pledged_usd"))


def cumulative_pledged_by_month_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Running USD pledged of successful campaigns per main category by deadline month.

    The running sum is a window over the monthly totals (one row per main category and month),
    not over campaigns.
    """
    rows = _rows(_successful(projects).filter(F.col("main_category").isNotNull()),
                 deduplicated, "main_category", "deadline", "usd_pledged_real")
    keyed = (rows.select("main_category", F.trunc(landed_date("deadline"), "month").alias("month"),
                         _cents_or_zero("usd_pledged_real").alias("p"))
             .filter(F.col("month").isNotNull()))
    monthly = keyed.groupBy("main_category", "month").agg(
        F.sum("p").cast("decimal(22,2)").alias("month_pledged_usd"))
    upto = Window.partitionBy("main_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_pledged_usd",
                              F.sum("month_pledged_usd").over(upto).cast("decimal(22,2)"))


def funding_ratio_by_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """USD pledged against USD asked per category (amounts to cents, unreadable as 0); the
    ratio is NULL when nothing was asked."""
    rows = _rows(projects.filter(F.col("category").isNotNull()),
                 deduplicated, "category", "usd_pledged_real", "usd_goal_real")
    sums = rows.groupBy("category").agg(
        F.sum(_cents_or_zero("usd_pledged_real")).cast("decimal(22,2)").alias("pledged_usd"),
        F.sum(_cents_or_zero("usd_goal_real")).cast("decimal(22,2)").alias("goal_usd"))
    ratio = F.when(F.col("goal_usd") != 0,
                   F.col("pledged_usd").cast("double") / F.col("goal_usd").cast("double"))
    return sums.withColumn("funding_ratio", ratio)


def pledged_by_currency_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Campaigns and money pledged per currency, in local currency and in USD; a NULL currency is
    a group of its own."""
    rows = _rows(projects, deduplicated, "currency", "pledged", "usd_pledged_real")
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.sum(_cents_or_zero("pledged")).cast("decimal(22,2)").alias("pledged_local"),
        F.sum(_cents_or_zero("usd_pledged_real")).cast("decimal(22,2)").alias("pledged_usd"))


def avg_backers_by_category_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean backers and USD pledged per backer of successful campaigns, per category."""
    rows = _rows(_successful(projects).filter(F.col("category").isNotNull()),
                 deduplicated, "category", "backers", "usd_pledged_real")
    keyed = rows.select("category", whole_units("backers").alias("b"),
                        F.coalesce(decimal_number("usd_pledged_real"), F.lit(0).cast("decimal(37,17)")).alias("p"))
    sums = keyed.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_successful"), F.sum("b").alias("sum_b"), F.sum("p").alias("sum_p"))
    return sums.select(
        "category", "n_successful",
        (F.col("sum_b").cast("double") / F.col("n_successful")).alias("avg_backers"),
        F.when(F.col("sum_b") != 0, F.col("sum_p").cast("double") / F.col("sum_b").cast("double"))
        .alias("usd_per_backer"))


# --- rankings -------------------------------------------------------------------------------

def top_categories_by_year_of(projects: DataFrame, k: int = 3, deduplicated: bool = False) -> DataFrame:
    """For each launch year, the ``k`` categories with most successful campaigns, ranked 1..k
    (ties by category).  The per-year limit is applied partially before the shuffle."""
    rows = _rows(_successful(projects).filter(F.col("category").isNotNull()), deduplicated, "category", "launched")
    counts = (rows.select(F.year(landed_date("launched")).alias("launch_year"), "category")
              .filter(F.col("launch_year").isNotNull())
              .groupBy("launch_year", "category").agg(F.count(F.lit(1)).alias("n_successful")))
    ranked = top_k_per_group(counts, ["launch_year"], k, [F.desc("n_successful"), F.asc("category")])
    return ranked.select("launch_year", "rank", "category", "n_successful")


def category_rank_within_main_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Dense rank of each (main category, category) pair by successful campaigns within its main
    category; pairs with no success rank too."""
    rows = _rows(projects.filter(F.col("category").isNotNull() & F.col("main_category").isNotNull()),
                 deduplicated, "main_category", "category", "state")
    counts = rows.groupBy("main_category", "category").agg(F.count_if(is_successful()).alias("n_successful"))
    return dense_rank_within(counts, ["main_category"], [F.desc("n_successful")])


def top_projects_per_main_category_of(projects: DataFrame, k: int = 3, deduplicated: bool = False) -> DataFrame:
    """The ``k`` successful campaigns that raised most in USD in each main category, ranked
    1..k (ties by name, NULL names last, then id).  The per-group limit is applied partially
    before the shuffle, so the largest main category never sorts all its campaigns in one task."""
    rows = _rows(_successful(projects).filter(F.col("main_category").isNotNull()),
                 deduplicated, "main_category", "name", "usd_pledged_real")
    priced = (rows.select("main_category", "id", "name", cents("usd_pledged_real").alias("pledged_usd"))
              .filter(F.col("pledged_usd").isNotNull()))
    ranked = top_k_per_group(priced, ["main_category"], k,
                             [F.desc("pledged_usd"), F.asc_nulls_last("name"), F.asc("id")])
    return ranked.select("main_category", "rank", "id", "name", "pledged_usd")


def projects_ranked_by_goal_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every campaign with its 1-based place in one global order by whole-dollar goal."""
    rows = _rows(projects, deduplicated, "usd_goal_real")
    goals = rows.select("id", whole_units("usd_goal_real").alias("goal_usd"))
    ranked = global_positions(goals, [F.desc("goal_usd"), F.asc("id")])
    return ranked.select("position", "id", "goal_usd")


# --- launch timing and trends -------------------------------------------------------------------

def success_rate_by_launch_weekday_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Success rate per weekday of launch (1 = Monday ... 7 = Sunday), over every state; rows
    without a readable launch date are left out."""
    rows = _rows(projects, deduplicated, "launched", "state")
    launch = landed_date("launched")
    keyed = (rows.select((F.weekday(launch) + 1).cast("int").alias("launch_weekday"),
                         F.date_format(launch, "EEEE").alias("weekday_name"), is_successful().alias("ok"))
             .filter(F.col("launch_weekday").isNotNull()))
    return keyed.groupBy("launch_weekday", "weekday_name").agg(*success_counts("ok"))


def category_success_trend_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per category and launch year: campaigns, successes, success rate, and the change from the
    category's previous launch year with campaigns.

    The year-over-year step is a window over the per-(category, year) rows, a few per category."""
    rows = _rows(projects.filter(F.col("category").isNotNull()), deduplicated, "category", "launched", "state")
    yearly = (rows.select("category", F.year(landed_date("launched")).alias("launch_year"),
                          is_successful().alias("ok"))
              .filter(F.col("launch_year").isNotNull())
              .groupBy("category", "launch_year").agg(*success_counts("ok")))
    before = Window.partitionBy("category").orderBy("launch_year")
    previous = F.lag("success_rate").over(before)
    return (yearly.withColumn("previous_success_rate", previous)
            .withColumn("rate_change", F.col("success_rate") - F.col("previous_success_rate")))


# --- the cleaned table and load checks -------------------------------------------------------

def clean_projects_of(projects: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Typed campaigns, one row per id: whole-unit USD amounts, dates and 30-day buckets."""
    rows = _rows(projects, deduplicated, "name", "category", "main_category", "currency", "state",
                           "country", "usd_goal_real", "usd_pledged_real", "backers", "launched", "deadline")
    launch, deadline = landed_date("launched"), landed_date("deadline")
    return rows.select(
        "id", "name", "category", "main_category", "currency", "state", "country",
        whole_units("usd_goal_real").alias("goal_usd"), whole_units("usd_pledged_real").alias("pledged_usd"),
        whole_units("backers").alias("backers"), launch.alias("launch_date"), deadline.alias("deadline_date"),
        duration_bucket(launch, deadline).alias("duration_bucket"))


def duplicate_project_ids_of(projects: DataFrame) -> DataFrame:
    """Ids found in more than one row: ``copies`` rows, ``versions`` distinct rows among them.

    Rows are first counted per distinct full row (NULLs equal), then per id: both steps are
    partial aggregates, so a heavily repeated id costs nothing extra."""
    per_row = projects.groupBy(*PROJECT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_row.groupBy("id").agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("copies") > 1)


# The field checks of the validation report, in report order.
VALIDATION_CHECKS = [
    "state_not_canonical", "goal_unparseable", "backers_unparseable", "deadline_unparseable",
    "launched_unparseable", "category_null", "main_category_null", "duplicate_row",
]


def project_validation_summary_of(projects: DataFrame) -> DataFrame:
    """Distinct rows failing each field check (always all eight checks, zeros kept)."""
    # One row per distinct row of the checked columns, with its number of copies: a hash
    # aggregate keyed by the row (copies share their id, so this is one row per id).
    per_id = projects.groupBy("id", "state", "usd_goal_real", "backers", "deadline", "launched",
                              "category", "main_category").agg(F.count(F.lit(1)).alias("copies"))
    counts = per_id.agg(
        F.count_if(~F.coalesce(F.col("state").isin(*STATES), F.lit(False))).alias("state_not_canonical"),
        F.count_if(decimal_number("usd_goal_real").isNull()).alias("goal_unparseable"),
        F.count_if(decimal_number("backers").isNull()).alias("backers_unparseable"),
        F.count_if(landed_date("deadline").isNull()).alias("deadline_unparseable"),
        F.count_if(landed_date("launched").isNull()).alias("launched_unparseable"),
        F.count_if(F.col("category").isNull()).alias("category_null"),
        F.count_if(F.col("main_category").isNull()).alias("main_category_null"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_row"))
    return counts.unpivot([], VALIDATION_CHECKS, "check", "n_rows").select(
        "check", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


# --- approximate and sampled views -------------------------------------------------------------

def approx_goal_percentiles_by_main_category_of(projects: DataFrame, accuracy: int = 10000,
                                                deduplicated: bool = False) -> DataFrame:
    """Approximate quartiles and 90th percentile of the USD goal per main category.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error about
    1/accuracy), so the largest main category is summarized map-side like any other."""
    rows = _rows(projects.filter(F.col("main_category").isNotNull()), deduplicated, "main_category", "usd_goal_real")
    goals = (rows.select("main_category", decimal_number("usd_goal_real").cast("double").alias("goal"))
             .filter(F.col("goal").isNotNull()))
    summary = goals.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.percentile_approx("goal", [0.25, 0.5, 0.75, 0.9], accuracy).alias("p"))
    return summary.select("main_category", "n_projects",
                          *[F.col("p")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def bernoulli_draw(key: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) drawn from a hash of ``key`` and ``seed``.

    The draw depends only on the row's key, so it does not change with partitioning or retries,
    and copies of a row get the same draw."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)


def stratified_sample_of(projects: DataFrame, fraction: float = 0.01, seed: int = 17,
                         strata: str = "main_category", fractions: dict[str, float] | None = None) -> DataFrame:
    """Each distinct campaign kept independently with the probability of its stratum.

    ``fractions`` maps stratum values to probabilities (others use ``fraction``).  The draw comes
    before de-duplication, so only the sample is shuffled."""
    p = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(lookup[F.col(strata)], p)
    chosen = projects.filter(bernoulli_draw(F.col("id"), seed) < p)
    return distinct_by_key(chosen, "id", *PROJECT_COLUMNS[1:])


# --- the report job ---------------------------------------------------------------------------

# The campaign fields the five report parts need.
REPORT_COLUMNS = ["name", "category", "main_category", "state", "backers", "usd_goal_real", "launched", "deadline"]


def report_base(projects: DataFrame) -> DataFrame:
    """The one read of the campaigns that the report shares: the distinct rows of the columns its
    five parts need, checkpointed so every part reads the same rows and none re-reads the input."""
    checkpoint_root(projects.sparkSession)
    return distinct_by_key(projects, "id", *REPORT_COLUMNS).checkpoint(eager=True)


def project_report_of(base: DataFrame) -> dict[str, DataFrame]:
    """The five report results from the shared, de-duplicated campaigns (``report_base``)."""
    return {
        "top_categories": top_categories_of(base, deduplicated=True),
        "top_main_category": top_main_category_of(base, deduplicated=True),
        "top_projects_by_goal": top_projects_by_goal_of(base, deduplicated=True),
        "backers_by_main_category": backers_by_main_category_of(base, deduplicated=True),
        "goal_by_duration": goal_by_duration_of(base, deduplicated=True),
    }


def _report_rows(name: str, df: DataFrame, label: F.Column, value: str, order: list) -> DataFrame:
    return df.select(F.lit(name).alias("report"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                     label.cast("string").alias("label"), F.col(value).cast("bigint").alias("value"))


def project_report_rows(results: dict[str, DataFrame], campaign_label: str = "id") -> DataFrame:
    """The report results in one long table: (report, rank, label, value).

    Campaigns are labelled by ``campaign_label``, their id or name.  Each window numbers the rows of a small, already ranked result."""
    parts = [
        _report_rows("top_categories", results["top_categories"], F.col("category"), "n_successful",
                     [F.desc("n_successful"), "category"]),
        _report_rows("top_main_category", results["top_main_category"], F.col("main_category"), "n_successful",
                     [F.desc("n_successful"), "main_category"]),
        _report_rows("top_projects_by_goal", results["top_projects_by_goal"], F.col(campaign_label), "goal_usd",
                     [F.desc("goal_usd"), F.asc_nulls_last("name"), "id"]),
        _report_rows("backers_by_main_category", results["backers_by_main_category"], F.col("main_category"),
                     "total_backers", [F.desc("total_backers"), "main_category"]),
        _report_rows("goal_by_duration", results["goal_by_duration"], F.col("duration_bucket"), "total_goal_usd",
                     [F.desc("total_goal_usd"), "duration_bucket"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def project_report_layout_of(projects: DataFrame) -> DataFrame:
    """The report for readers, with campaign names: (part, rank, label, value), ranks 1, 2, 3 ... in each part."""
    rows = project_report_rows(project_report_of(report_base(projects)), campaign_label="name")
    return rows.select(F.col("report").alias("part"), F.col("rank").cast("bigint").alias("rank"), "label", "value")


# --- jobs -----------------------------------------------------------------------------------

def run_successful_projects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(successful_projects_of(load_projects(spark, data_dir)), out)


def run_top_categories(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(top_categories_of(load_projects(spark, data_dir)), out,
                      [F.desc("n_successful"), "category"])


def run_top_main_category(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(top_main_category_of(load_projects(spark, data_dir)), out)


def run_top_projects_by_goal(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(top_projects_by_goal_of(load_projects(spark, data_dir)), out,
                      [F.desc("goal_usd"), F.asc_nulls_last("name"), "id"])


def run_backers_by_main_category(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_tuple_lines(backers_by_main_category_of(load_projects(spark, data_dir)), out,
                            ["main_category", "total_backers"])


def run_goal_by_duration(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_tuple_lines(goal_by_duration_of(load_projects(spark, data_dir)), out,
                            ["duration_bucket", "total_goal_usd"])


def run_category_goal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_goal_share_of(load_projects(spark, data_dir))


def run_top_projects_by_pledged(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_projects_by_pledged_of(load_projects(spark, data_dir))


def run_project_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_state_counts_of(load_projects(spark, data_dir))


def run_success_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_category_of(load_projects(spark, data_dir))


def run_success_rate_by_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_main_category_of(load_projects(spark, data_dir))


def run_success_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_duration_of(load_projects(spark, data_dir))


def run_success_rate_by_goal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_goal_band_of(load_projects(spark, data_dir))


def run_success_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_country_of(load_projects(spark, data_dir))


def run_success_rate_by_launch_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_launch_year_of(load_projects(spark, data_dir))


def run_state_counts_by_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_counts_by_main_category_of(load_projects(spark, data_dir))


def run_monthly_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_launches_of(load_projects(spark, data_dir))


def run_cumulative_pledged_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_pledged_by_month_of(load_projects(spark, data_dir))


def run_funding_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_ratio_by_category_of(load_projects(spark, data_dir))


def run_goal_by_duration_and_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_by_duration_and_main_category_of(load_projects(spark, data_dir))


def run_pledged_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pledged_by_currency_of(load_projects(spark, data_dir))


def run_avg_backers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_backers_by_category_of(load_projects(spark, data_dir))


def run_top_categories_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_by_year_of(load_projects(spark, data_dir))


def run_category_rank_within_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rank_within_main_of(load_projects(spark, data_dir))


def run_top_projects_per_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_projects_per_main_category_of(load_projects(spark, data_dir))


def run_projects_ranked_by_goal(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the table in position order: each part file holds one contiguous range."""
    ranked = projects_ranked_by_goal_of(load_projects(spark, data_dir))
    if out is not None:
        ranked.write.mode("errorifexists").parquet(out)
    return ranked


def run_clean_projects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return emit_table(clean_projects_of(load_projects(spark, data_dir)), out)


def run_duplicate_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_project_ids_of(load_projects(spark, data_dir))


def run_project_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_validation_summary_of(load_projects(spark, data_dir))


def run_approx_goal_percentiles_by_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_goal_percentiles_by_main_category_of(load_projects(spark, data_dir))


def run_stratified_project_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample_of(load_projects(spark, data_dir))


def run_project_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report job: one de-duplicated read of the campaigns feeds all five parts.

    Given ``out_dir``, writes ``top_categories``, ``top_main_category`` and
    ``top_projects_by_goal`` as tables and ``backers_by_main_category`` and ``goal_by_duration``
    as '(key,total)' lines in rank order under it.  Returns the five results as one long table
    (report, rank, label, value), from the same checkpointed campaigns.
    """
    results = project_report_of(report_base(load_projects(spark, data_dir)))
    if out_dir is not None:
        root = out_dir.rstrip("/")
        for name in ("top_categories", "top_main_category", "top_projects_by_goal"):
            results[name].write.mode("errorifexists").parquet(f"{root}/{name}")
        for name, columns in {"backers_by_main_category": ["main_category", "total_backers"],
                              "goal_by_duration": ["duration_bucket", "total_goal_usd"]}.items():
            emit_tuple_lines(results[name], f"{root}/{name}", columns)
    return project_report_rows(results)


def run_project_report_layout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The report as one table; given ``out``, it is written there."""
    return emit_table(project_report_layout_of(load_projects(spark, data_dir)), out)


def run_success_rate_by_launch_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_launch_weekday_of(load_projects(spark, data_dir))


def run_category_success_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_success_trend_of(load_projects(spark, data_dir))
