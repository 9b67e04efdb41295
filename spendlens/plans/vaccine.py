"""Keyword-labelled vaccine classification jobs over the transaction archive.

The label comes from the requirement text; the models only see categorical columns, so
they learn which vendors, industries and agencies buy vaccines. Rows stay on executors:
only coefficients, level vocabularies and importances reach the driver."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import fiscal_year
from spendlens.functions.labels import probability_to_label
from spendlens.ml import cohort as C
from spendlens.ml.encode import level_vocabulary
from spendlens.ml.evaluate import classification_summary, evaluate_probabilities
from spendlens.ml.kernel import fit_kernel_svm
from spendlens.ml.knn import knn_predict
from spendlens.ml.selection import shadow_feature_selection
from spendlens.ml.svm import (
    MODEL, fit_calibrated_svm, fit_linear_svm, fit_stacked_encoder, fit_stacked_sigmoids, fit_stacked_svm,
    holdout_flag, load_calibrated_svm, stack_by_model,
)
from spendlens.operators.folds import assign_folds
from spendlens.plans.ingest import read_delivery
from spendlens.session import fresh_dir
from spendlens.sources.archive import read_award_actions
from spendlens.sources.tables import write_table

ROW_KEY = ["action_id", "last_modified"]
FOLD_ORDER = ["date_signed", "action_id", "last_modified"]
FOLDS = 10
COHORT_YEARS = range(2013, 2018)


def labeled_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.labeled_cohort(read_award_actions(spark, source_dir))


def vaccine_labeled_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled health-department drug purchases in the notebook's eight columns,
    complete rows only, with action_id and last_modified naming each row."""
    return labeled_cohort(spark, source_dir)


def vaccine_year_ahead_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled fiscal 2016 training frame and the unlabelled fiscal 2017 scoring frame,
    stacked with a `frame` column."""
    train, score = C.year_ahead_frames(read_award_actions(spark, source_dir))
    return (train.select(F.lit("training").alias("frame"), *train.columns)
            .unionByName(score.select(F.lit("scoring").alias("frame"), *score.columns)))


def cohort_fiscal_year_frames(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[int, DataFrame]:
    """One table of the labelled cohort per fiscal year 2013-2017. The archive is read once, into one
    folder for each year."""
    rows = labeled_cohort(spark, source_dir).withColumn("fiscal_year", fiscal_year("date_signed"))
    table = write_table(rows.where(F.col("fiscal_year").isin(list(COHORT_YEARS))),
                        output_dir or fresh_dir(spark, "vaccine_cohort_years"), partition_by=["fiscal_year"])
    return {y: table.where(F.col("fiscal_year") == y) for y in COHORT_YEARS}


def vaccine_cohort_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and positives of the labelled cohort's table for each fiscal year 2013-2017."""
    years = reduce(DataFrame.unionByName, cohort_fiscal_year_frames(spark, source_dir).values())
    return years.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("row_count"), F.sum("vaccine").cast("long").alias("positives"))


def categorical_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted level vocabulary of each categorical input of the fiscal 2016 frame."""
    train, _ = C.year_ahead_frames(read_award_actions(spark, source_dir))
    return level_vocabulary(train, C.YEAR_AHEAD_FEATURES)


def folded_cohort(spark: SparkSession, source_dir: str, k: int = FOLDS) -> DataFrame:
    """The labelled cohort with contiguous positional folds by (date, id, version), without the
    requirement text, which no model reads."""
    return assign_folds(labeled_cohort(spark, source_dir).drop("description_of_requirement"), FOLD_ORDER, k)


def vaccine_assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten contiguous, unshuffled folds of the labelled cohort by row position."""
    return folded_cohort(spark, source_dir).select("action_id", "last_modified", "date_signed", "fold")


def linear_svm_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit a linear SVM (cost 1) for the label on four categorical columns over the whole
    cohort, save it, and give each row its margin and predicted class."""
    rows = labeled_cohort(spark, source_dir).withColumnRenamed("vaccine", "label")
    svm = fit_linear_svm(rows, C.LINEAR_FEATURES)
    svm.save(model_dir or fresh_dir(spark, "linear_svm_model"))
    scored = svm.margins(rows)
    return scored.select(*ROW_KEY, "label", "margin", (F.col("margin") > 0).cast("int").alias("predicted"))


def svm_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margins of the whole-cohort SVM turned into class-1 probabilities by a sigmoid
    fitted on held-out margins."""
    rows = labeled_cohort(spark, source_dir).withColumnRenamed("vaccine", "label")
    model = fit_calibrated_svm(rows, C.LINEAR_FEATURES, ROW_KEY)
    return model.probabilities(rows).select(*ROW_KEY, "label", "margin", "probability")


def save_vaccine_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> str:
    """Fit the linear SVM and its sigmoid on the whole cohort and save both. Returns the folder, which
    must be new."""
    path = model_dir or fresh_dir(spark, "vaccine_model")
    rows = labeled_cohort(spark, source_dir).withColumnRenamed("vaccine", "label")
    fit_calibrated_svm(rows, C.LINEAR_FEATURES, ROW_KEY).save(path)
    return path


def score_delivered_purchases(spark: SparkSession, delivery_dir: str, model_dir: str) -> DataFrame:
    """Delivered drug purchases scored by a saved model, to find vaccines whose description doesn't say
    so: probability, predicted (1 above 0.5), and keyword, which is 1 if the description does say so.

    Nothing is fitted. Every record of every file that belongs to the cohort and has all inputs is
    scored, whatever its date; levels that the model doesn't know count as none."""
    purchases = C.cohort(read_delivery(spark, delivery_dir)).dropna(how="any", subset=C.LINEAR_FEATURES)
    scored = load_calibrated_svm(model_dir).probabilities(purchases)
    return scored.select("file_name", *ROW_KEY, "probability", probability_to_label("probability").alias("predicted"),
                         F.col("vaccine").alias("keyword"))


def yearly_predictions(rows: DataFrame, years: Sequence[int], features: list[str]) -> dict[int, DataFrame]:
    """For each fiscal year its rows (with `label` and `fiscal_year`), predicted by a linear SVM that was
    fitted on all rows of earlier years. Without earlier rows, `predicted` is null.

    Rows are collapsed once, with counts; each collapsed row trains the models of all later years. Every
    model has a fit of its own, so labels of later years can't sway it, and the fits run at once."""
    counts = rows.groupBy(*features, "label", "fiscal_year").agg(F.count(F.lit(1)).cast("double").alias("weight")).cache()
    first = counts.agg(F.min("fiscal_year")).first()[0]

    def predict(year: int) -> DataFrame:
        own = rows.where(F.col("fiscal_year") == year)
        if first is None or first >= year:
            return own.withColumn("predicted", F.lit(None).cast("int"))
        model = fit_linear_svm(counts.where(F.col("fiscal_year") < year), features, weight="weight")
        return model.margins(own).withColumn("predicted", (F.col("margin") > 0).cast("int")).drop("margin")

    with ThreadPoolExecutor(max_workers=len(years)) as pool:
        frames = dict(zip(years, pool.map(predict, years)))
    counts.unpersist()
    return frames


def vaccine_yearly_backtest(spark: SparkSession, source_dir: str, output_dir: str | None = None, show: bool = True) -> DataFrame:
    """Purchases of fiscal 2013-2017 predicted as vaccine or not by models that know only earlier years.
    Written as a table for each year, `fy<year>`; prints each year's accuracy."""
    rows = labeled_cohort(spark, source_dir).withColumnRenamed("vaccine", "label").withColumn("fiscal_year", fiscal_year("date_signed"))
    out = output_dir or fresh_dir(spark, "vaccine_yearly_backtest")
    frames = {year: write_table(frame.select("fiscal_year", *ROW_KEY, "label", "predicted"), f"{out}/fy{year}")
              for year, frame in yearly_predictions(rows, COHORT_YEARS, C.LINEAR_FEATURES).items()}
    table = reduce(DataFrame.unionByName, frames.values())
    if show:
        right = F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
        for row in table.groupBy("fiscal_year").agg(right).orderBy("fiscal_year").collect():
            print(f"fiscal {row.fiscal_year} accuracy {row.accuracy}")
    return table


def cross_validated_probabilities(rows: DataFrame, features: list[str], k: int = FOLDS) -> DataFrame:
    """Out-of-fold probabilities: for each fold, an SVM fit on the other folds scores that
    fold, through a sigmoid fitted on margins of held-out rows of those other folds from a
    second SVM that did not see them.

    Rows are collapsed once to (features, label, fold, held-out flag) with counts. The k
    fold models are then fitted together as disjoint coefficient blocks of one MLlib SVM
    (each collapsed row stacked once per model that trains on it), as are the k calibration
    models and the k sigmoids, so every optimiser iteration is one pass for all folds."""
    rows = rows.withColumn("holdout", holdout_flag(ROW_KEY))
    weighted = (rows.groupBy(*features, "label", "fold", "holdout")
                .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    folds = list(range(1, k + 1))
    stacked = stack_by_model(weighted, "fold", folds).cache()
    encoder = fit_stacked_encoder(stacked, features, folds)
    with ThreadPoolExecutor(max_workers=2) as pool:
        final = pool.submit(fit_stacked_svm, stacked, features, encoder)
        inner = pool.submit(fit_stacked_svm, stacked.where(~F.col("holdout")), features, encoder)
        held = inner.result().margins(stacked.where(F.col("holdout")))
        sigmoids = fit_stacked_sigmoids(held, folds)
        model = final.result()
    scored = model.margins(rows.withColumn(MODEL, F.col("fold")))
    a = F.element_at(F.array(*[F.lit(sigmoids[f].a) for f in folds]), F.col(MODEL))
    b = F.element_at(F.array(*[F.lit(sigmoids[f].b) for f in folds]), F.col(MODEL))
    probability = 1.0 / (1.0 + F.exp(a * F.col("margin") + b))
    return scored.withColumn("probability", probability).drop(MODEL)


def vaccine_cv_svm(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   show: bool = True) -> DataFrame:
    """Ten-fold out-of-fold vaccine probabilities from a linear SVM on four categorical
    columns; predicted is 1 above 0.5. Written as a table; prints accuracy over all rows."""
    rows = folded_cohort(spark, source_dir).withColumnRenamed("vaccine", "label")
    scored = cross_validated_probabilities(rows, C.LINEAR_FEATURES)
    result = scored.select(*ROW_KEY, "fold", "label", "probability",
                           probability_to_label("probability").alias("predicted"))
    out = output_dir or fresh_dir(spark, "vaccine_cv_svm")
    result.write.parquet(out)
    table = spark.read.parquet(out)
    if show:
        accuracy = table.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
        print(f"accuracy {accuracy}")
    return table


def vaccine_cv_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and AUC of the out-of-fold
    probabilities."""
    return evaluate_probabilities(vaccine_cv_svm(spark, source_dir, show=False))


def feature_selection(spark: SparkSession, source_dir: str, output_dir: str | None = None, **options):
    """Shadow-feature selection of the five candidate columns over the labelled cohort; the
    per-run importance history is written as a table."""
    rows = labeled_cohort(spark, source_dir).withColumnRenamed("vaccine", "label")
    result = shadow_feature_selection(rows, C.CANDIDATE_FEATURES, **options)
    out = output_dir or fresh_dir(spark, "vaccine_feature_selection")
    result.history.write.parquet(f"{out}/importance_history")
    result.decisions.write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions"), spark.read.parquet(f"{out}/importance_history")


def vaccine_feature_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of five categorical columns predict the label better than shuffled copies:
    decision, runs and median, minimum and maximum finite importance per feature."""
    return feature_selection(spark, source_dir)[0]


def importance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-run importance of each candidate feature and of the shadow summary attributes."""
    return feature_selection(spark, source_dir)[1]


def importance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features and shadow summaries by median importance, smallest first, with the numbers of a
    box plot; importances that are not finite are left out."""
    finite = importance_history(spark, source_dir).where("abs(importance) < double('infinity')")
    quartile = lambda share: F.percentile("importance", F.lit(share))
    ranked = finite.groupBy("feature").agg(
        F.count("*").alias("finite_runs"), F.min("importance").alias("min_importance"),
        quartile(0.25).alias("first_quartile"), F.median("importance").alias("median_importance"),
        quartile(0.75).alias("third_quartile"), F.max("importance").alias("max_importance"))
    # One row per feature, so a single window is enough.
    rank = F.row_number().over(Window.orderBy("median_importance", "feature"))
    return ranked.select(rank.alias("importance_rank"), *ranked.columns).orderBy("importance_rank")


def year_ahead(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    train, score = C.year_ahead_frames(read_award_actions(spark, source_dir))
    return train.withColumnRenamed("vaccine", "label").cache(), score.drop("vaccine")


def kernel_svm_predictions(train: DataFrame, score: DataFrame) -> DataFrame:
    return fit_kernel_svm(train, C.YEAR_AHEAD_FEATURES).predict(score)


def vaccine_kernel_svm_year_ahead(spark: SparkSession, source_dir: str) -> DataFrame:
    """A radial-kernel SVM (random Fourier features) trained on fiscal 2016 cohort rows
    scores fiscal 2017 rows."""
    train, score = year_ahead(spark, source_dir)
    return kernel_svm_predictions(train, score).select(*ROW_KEY, "predicted")


def vaccine_knn_year_ahead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest neighbours among fiscal 2016 rows score fiscal 2017 rows; k chosen on
    held-out training rows."""
    train, score = year_ahead(spark, source_dir)
    return knn_predict(train, score, C.YEAR_AHEAD_FEATURES, ROW_KEY).select(*ROW_KEY, "predicted", "k")


def vaccine_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year-ahead classifiers judged on fiscal 2017 rows against their keyword labels."""
    actions = read_award_actions(spark, source_dir)
    train, score = year_ahead(spark, source_dir)
    truth = C.scoring_truth(actions).select(*ROW_KEY, F.col("vaccine").alias("label"))
    # The three models are fitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        kernel = pool.submit(kernel_svm_predictions, train, score)
        knn = pool.submit(knn_predict, train, score, C.YEAR_AHEAD_FEATURES, ROW_KEY)
        linear = pool.submit(fit_linear_svm, train, C.YEAR_AHEAD_FEATURES)
        predictions = {
            "kernel_svm": kernel.result().select(*ROW_KEY, "predicted"),
            "knn": knn.result().select(*ROW_KEY, "predicted"),
            "linear_svm": linear.result().margins(score).select(
                *ROW_KEY, (F.col("margin") > 0).cast("int").alias("predicted")),
        }
    positives = truth.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    majority = None
    if positives.n:
        majority = max(positives.pos, positives.n - positives.pos) / positives.n
    rows = []
    for name, pred in predictions.items():
        # Copies share a row key, so predictions are deduplicated by key before judging.
        judged = truth.join(pred.dropDuplicates(ROW_KEY), ROW_KEY)
        summary = classification_summary(judged)
        rows.append(summary.select(F.lit(name).alias("model"),
                                   (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("row_count"),
                                   "accuracy", "precision_ratio", "recall",
                                   F.lit(majority).cast("double").alias("majority_share")))
    return reduce(DataFrame.unionByName, rows)
