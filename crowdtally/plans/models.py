"""Models over campaigns: a success classifier and a k-means segmentation.

Both use Spark ML on features built with Spark SQL expressions, so feature extraction runs in
generated code next to the scan and training is distributed (gradient and centre updates are
tree aggregates over the partitions).  Neither collects rows to the driver; only the fitted
parameters (a coefficient vector, eight centres) live there.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.parsing import decimal_number, landed_date
from crowdtally.operators.relational import distinct_by_key, global_positions
from crowdtally.plans._output import emit_table
from crowdtally.session import checkpoint_root, scratch_path
from crowdtally.sources.project_csv import accepted_records, latest_records
from crowdtally.sources.tables import load_project_csv, load_projects

# Launch-time text fields used as categorical features.
CATEGORICAL = ["category", "main_category", "currency", "country"]
TRAIN_BEFORE = "2016-01-01"


# --- success classifier -------------------------------------------------------------------------

def _category_level(c: str) -> Column:
    """The text as a category level; NULL and empty text get names of their own."""
    return (F.when(F.col(c).isNull(), F.lit("(missing)")).when(F.col(c) == "", F.lit("(empty)"))
            .otherwise(F.col(c)).alias(c))


def launch_features(projects: DataFrame) -> DataFrame:
    """One row per campaign with what is known at launch, and its label where it has one.

    Features: the four categorical fields, log10 of the USD goal, campaign length in days, and
    the launch month and weekday.  Pledged amounts and backers are never used.  ``label`` is 1 for
    'successful', 0 for 'failed', NULL otherwise or without a readable launch date.
    """
    rows = distinct_by_key(projects, "id", *CATEGORICAL, "usd_goal_real", "launched", "deadline", "state")
    launch, deadline = landed_date("launched"), landed_date("deadline")
    goal = F.greatest(F.coalesce(decimal_number("usd_goal_real").cast("double"), F.lit(0.0)), F.lit(0.0))
    label = (F.when(launch.isNull(), F.lit(None))
             .when(F.col("state") == "successful", F.lit(1.0))
             .when(F.col("state") == "failed", F.lit(0.0)))
    return rows.select(
        "id", *[_category_level(c) for c in CATEGORICAL],
        F.log10(F.lit(1.0) + goal).alias("log_goal"),
        F.coalesce(F.datediff(deadline, launch), F.lit(0)).cast("double").alias("days"),
        F.coalesce(F.month(launch), F.lit(0)).cast("double").alias("launch_month"),
        F.coalesce(F.dayofweek(launch), F.lit(0)).cast("double").alias("launch_weekday"),
        launch.alias("launch_date"), label.alias("label"))


def success_pipeline() -> Pipeline:
    """Index and one-hot encode the categorical fields, assemble them with the numeric launch
    features, and fit a regularized logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["log_goal", "days", "launch_month", "launch_weekday"],
        outputCol="features")
    # Elastic-net regularization keeps the many one-hot category weights from over-fitting small
    # training sets; this setting held up on held-out years at every data size tried.
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.03,
                               elasticNetParam=0.5, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def score_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` (see ``launch_features``) reduced to id, launch date and label, with ``p_success``."""
    return model.transform(features).select("id", "launch_date", "label", vector_to_array("probability")[1].alias("p_success"))


def fit_success_classifier(projects: DataFrame) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on labelled campaigns launched before 2016; return the model, the area under the ROC
    curve on labelled campaigns launched from 2016 on, and ``p_success`` for every campaign."""
    features = launch_features(projects)
    # Every pipeline stage reads the features; keep them instead of re-reading the campaigns.
    kept = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled = kept.filter(F.col("label").isNotNull())
        train = labelled.filter(F.col("launch_date") < F.lit(TRAIN_BEFORE).cast("date"))
        held_out = labelled.filter(F.col("launch_date") >= F.lit(TRAIN_BEFORE).cast("date"))
        model = success_pipeline().fit(train)
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                                  metricName="areaUnderROC")
        auc = evaluator.evaluate(model.transform(held_out))
    finally:
        kept.unpersist()
    return model, auc, score_features(model, features).select("id", "p_success")


def success_calibration_of(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Success rate against predicted probability, in ``groups`` equal parts ordered by prediction.

    ``scored`` comes from ``score_features``; labelled campaigns launched after the training period
    count.  Positions come from a distributed sort, so no task sees all campaigns.
    """
    later = scored.where(F.col("label").isNotNull() & (F.col("launch_date") >= F.lit(TRAIN_BEFORE).cast("date")))
    placed = global_positions(later.select("id", "label", "p_success"), [F.asc("p_success"), F.asc("id")], "place")
    n = placed.agg(F.count("*")).first()[0]
    size, larger = divmod(n, groups)  # the first ``larger`` groups hold one more
    place, in_larger = F.col("place") - 1, larger * (size + 1)
    decile = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(size, 1))).cast("int") + 1
    return placed.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_projects"), F.count_if(F.col("label") == 1).alias("n_successful"),
        (F.count_if(F.col("label") == 1) / F.count("*")).alias("success_rate"),
        F.avg(F.col("p_success").cast("decimal(20,18)")).cast("double").alias("avg_predicted"))


def new_campaigns_of(projects: DataFrame, lines: DataFrame) -> DataFrame:
    """Newest record of each campaign in the export ``lines`` that ``projects`` does not hold yet."""
    return latest_records(accepted_records(lines)).join(projects.select("id").distinct(), "id", "left_anti")


def run_project_success_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save the model (with its held-out AUC in ``<model_dir>/metrics``) and score every
    campaign.  ``model_dir`` must not hold a model yet; without it the model goes to a new folder
    under the checkpoint root."""
    model, auc, scored = fit_success_classifier(load_projects(spark, data_dir))
    target = model_dir or scratch_path(spark, "success-classifier")
    model.write().save(f"{target}/model")
    metrics = spark.createDataFrame([(float(auc),)], "held_out_auc double")
    metrics.write.mode("errorifexists").parquet(f"{target}/metrics")
    return scored


def run_project_success_calibration(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the classifier and compare its predictions for later years with what happened."""
    projects = load_projects(spark, data_dir)
    model, _, _ = fit_success_classifier(projects)
    return emit_table(success_calibration_of(score_features(model, launch_features(projects))), out)


def run_score_new_projects(spark: SparkSession, data_dir: str, out: str | None = None,
                           saved_model: str | None = None) -> DataFrame:
    """Score campaigns that are new in the exports with the saved classifier in ``saved_model``, the
    folder that ``run_project_success_classifier`` wrote.  Without one, it is trained and saved first."""
    if saved_model is None:
        saved_model = scratch_path(spark, "success-classifier")
        run_project_success_classifier(spark, data_dir, saved_model)
    model = PipelineModel.load(f"{saved_model.rstrip('/')}/model")
    new = new_campaigns_of(load_projects(spark, data_dir), load_project_csv(spark, data_dir))
    return emit_table(score_features(model, launch_features(new)).select("id", "p_success"), out)


# --- k-means segments ---------------------------------------------------------------------------

# The three coordinates of a campaign's segment point.
SEGMENT_DIMENSIONS = ["log_goal", "months", "log_backers"]


def segment_points(projects: DataFrame) -> DataFrame:
    """One point per campaign: log10(1 + goal), days / 30 and log10(1 + backers).

    Goal and backers are read as finite decimal numbers, else 0, and floored at 0; days is the
    deadline minus the launch date, 0 when either is unreadable."""
    rows = distinct_by_key(projects, "id", "usd_goal_real", "backers", "launched", "deadline")

    def non_negative(c: str) -> Column:
        return F.greatest(F.coalesce(decimal_number(c).cast("double"), F.lit(0.0)), F.lit(0.0))

    days = F.coalesce(F.datediff(landed_date("deadline"), landed_date("launched")), F.lit(0)).cast("double")
    return rows.select("id", F.log10(F.lit(1.0) + non_negative("usd_goal_real")).alias("log_goal"),
                       (days / F.lit(30.0)).alias("months"),
                       F.log10(F.lit(1.0) + non_negative("backers")).alias("log_backers"))


def _nearest(centres: list[tuple[float, ...]]) -> tuple[Column, Column]:
    """The index of the nearest centre and the distance to it, as expressions over the point."""
    sq = [sum((F.col(d) - F.lit(c[i])) ** 2 for i, d in enumerate(SEGMENT_DIMENSIONS)) for c in centres]
    best = F.least(*sq)
    index = F.lit(None).cast("int")
    for i in reversed(range(len(centres))):
        index = F.when(sq[i] == best, F.lit(i)).otherwise(index)
    return index, F.sqrt(best)


def _centres_of(assigned: DataFrame, k: int) -> tuple[list[tuple[float, ...]] | None, int]:
    """Mean point of each cluster (k small rows to the driver) and the number of empty clusters."""
    stats = assigned.groupBy("cluster").agg(*[F.avg(d).alias(d) for d in SEGMENT_DIMENSIONS]).collect()
    by_cluster = {r["cluster"]: tuple(float(r[d]) for d in SEGMENT_DIMENSIONS) for r in stats}
    if len(by_cluster) < k:
        return None, k - len(by_cluster)
    return [by_cluster[i] for i in range(k)], 0


def fit_segments(projects: DataFrame, k: int = 8, seed: int = 11, max_rounds: int = 1000
                 ) -> tuple[list[tuple[float, ...]], DataFrame]:
    """k-means centres that are a fixed point of Lloyd's step, and each campaign's cluster.

    Spark ML's k-means (k-means|| start) does the bulk of the work.  Lloyd rounds then run as
    DataFrame aggregations until no campaign changes its cluster and no cluster is empty, so that
    every centre is the mean of its members; not getting there is an error; an empty cluster is re-seeded with the point farthest from its centre.  The points
    are checkpointed once, so every round reads the same data.
    """
    spark = projects.sparkSession
    checkpoint_root(spark)
    points = segment_points(projects).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=SEGMENT_DIMENSIONS, outputCol="features").transform(points)
    # A loose tolerance here; the Lloyd rounds below finish the job exactly.
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-4, featuresCol="features").fit(assembled)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        index, distance = _nearest(centres)
        assigned = points.select("id", *SEGMENT_DIMENSIONS, index.alias("cluster"), distance.alias("distance"))
        means, empty = _centres_of(assigned, k)
        if means is None:
            used = {r["cluster"] for r in assigned.select("cluster").distinct().collect()}
            far = assigned.orderBy(F.desc("distance"), "id").first()
            centres = [c if i in used else tuple(far[d] for d in SEGMENT_DIMENSIONS) for i, c in enumerate(centres)]
            continue
        centres = means
        if assigned.where(F.col("cluster") != _nearest(means)[0]).isEmpty():
            break
    else:
        raise RuntimeError(f"campaigns still change their cluster after {max_rounds} rounds")
    index, distance = _nearest(centres)
    result = points.select("id", index.alias("cluster"), distance.alias("distance"))
    return centres, result


def run_project_clusters(spark: SparkSession, data_dir: str, centres_out: str | None = None) -> DataFrame:
    """Cluster every campaign into eight segments and save the centres to ``centres_out`` (which
    must not exist), or to a new folder under the checkpoint root."""
    centres, result = fit_segments(load_projects(spark, data_dir))
    target = centres_out or scratch_path(spark, "segment-centres")
    rows = [(i, *c) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{d} double" for d in SEGMENT_DIMENSIONS)) \
        .write.mode("errorifexists").parquet(target)
    return result
