"""Model properties on small data the tests plant, and metric arithmetic on fixed scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from spendlens.ml.evaluate import evaluate_probabilities
from spendlens.ml.kernel import fit_kernel_svm
from spendlens.ml.knn import fit_level_numbers, predict_all_k
from spendlens.ml.selection import importance_summary, shadow_feature_selection
from spendlens.ml.svm import fit_calibrated_svm, fit_linear_svm
from spendlens.operators.folds import assign_folds
from spendlens.plans.vaccine import cross_validated_probabilities


def planted(spark, n=600, seed=3):
    """Vendors V0-V9 and industries I0-I3: label 1 for even vendors in industries I0-I1,
    with 5% of labels flipped; the agency is noise and the product constant."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vendor, industry = rng.randrange(10), rng.randrange(4)
        label = int(vendor % 2 == 0 and industry < 2)
        if rng.random() < 0.05:
            label = 1 - label
        rows.append((i, f"V{vendor}", f"I{industry}", f"AG{rng.randrange(5)}", "DRUGS", label))
    return spark.createDataFrame(rows, "action_id long, vendor string, industry string, agency string, "
                                       "product string, label int").withColumn("last_modified", F.lit(0))


def test_metrics_on_fixed_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1)], "label int, probability double") \
              .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    r = evaluate_probabilities(df).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (1, 1, 1, 1)
    assert r.accuracy == r.precision_ratio == r.recall == r.f1 == 0.5
    assert abs(r.auc - 0.75) < 1e-12


def test_confusion_counts_and_summary(spark):
    from spendlens.ml.evaluate import classification_summary, confusion_counts
    pairs = [(1, 1)] * 4 + [(1, 0)] * 3 + [(0, 0)] * 2 + [(0, 1)] + [(None, 1)]
    df = spark.createDataFrame(pairs, "predicted int, label int")
    assert {tuple(r) for r in confusion_counts(df).collect()} == {(1, 1, 4), (1, 0, 3), (0, 0, 2), (0, 1, 1), (None, 1, 1)}
    r = classification_summary(df).first()
    assert (r.tp, r.fp, r.tn, r.fn, r.accuracy, r.precision_ratio, r.recall) == (4, 3, 2, 1, 0.6, 4 / 7, 0.8)
    assert classification_summary(df.limit(0)).first().tp == 0


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.7), (0, 0.2)], "label int, probability double") \
              .withColumn("predicted", F.lit(0))
    assert abs(evaluate_probabilities(df).first().auc - (1 + 1 + 1 + 0.5) / 4) < 1e-12


def test_importance_ranking_sorts_by_median(spark):
    from spendlens.ml.selection import importance_ranking
    history = spark.createDataFrame([(1, "a", 0.5), (2, "a", 0.7), (1, "b", 0.1), (2, "b", float("-inf")),
                                     (1, "shadowMax", 0.3), (2, "shadowMax", 0.2)],
                                    "run int, feature string, importance double")
    assert [r.feature for r in importance_ranking(history).collect()] == ["b", "shadowMax", "a"]


def test_importance_median_ignores_infinite(spark):
    history = spark.createDataFrame([(1, "f", 1.0), (2, "f", 3.0), (3, "f", float("-inf"))],
                                    "run int, feature string, importance double")
    row = importance_summary(history).first()
    assert (row.runs, row.median_importance, row.min_importance, row.max_importance) == (2, 2.0, 1.0, 3.0)


def test_linear_svm_beats_majority_and_is_deterministic(spark):
    df = planted(spark)
    svm = fit_linear_svm(df, ["vendor", "industry", "agency"])
    scored = svm.margins(df).withColumn("predicted", (F.col("margin") > 0).cast("int"))
    assert scored.count() == df.count()
    per_tuple = scored.groupBy("vendor", "industry", "agency").agg(F.countDistinct("margin").alias("m"))
    assert per_tuple.where(F.col("m") > 1).count() == 0
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    majority = max(df.agg(F.avg("label")).first()[0], 1 - df.agg(F.avg("label")).first()[0])
    assert acc > majority


def test_unseen_levels_score(spark):
    df = planted(spark)
    svm = fit_calibrated_svm(df, ["vendor", "industry", "agency"], ["action_id", "last_modified"])
    new = spark.createDataFrame([(999, "NEW VENDOR", "I9", "AG0")], "action_id long, vendor string, industry string, agency string")
    row = svm.probabilities(new).first()
    assert 0.0 <= row.probability <= 1.0


def test_probabilities_monotone_in_margin(spark):
    df = planted(spark)
    model = fit_calibrated_svm(df, ["vendor", "industry", "agency"], ["action_id", "last_modified"])
    rows = model.probabilities(df).select("margin", "probability").distinct().orderBy("margin").collect()
    probs = [r.probability for r in rows]
    assert all(0 <= p <= 1 for p in probs)
    assert model.sigmoid.a < 0 and probs == sorted(probs)


def test_cross_validation_scores_each_row_once(spark):
    df = assign_folds(planted(spark, 400), ["action_id"], 10)
    out = cross_validated_probabilities(df, ["vendor", "industry", "agency"])
    assert out.count() == df.count()
    assert out.select("action_id").distinct().count() == df.count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_kernel_learns_xor_that_linear_cannot(spark):
    rows = [(i, a, b, int(a != b)) for i, (a, b) in enumerate([("x", "x"), ("x", "y"), ("y", "x"), ("y", "y")] * 50)]
    df = spark.createDataFrame(rows, "action_id long, a string, b string, label int")
    kernel = fit_kernel_svm(df, ["a", "b"], cost=10.0, gamma=1.0).predict(df)
    linear = fit_linear_svm(df, ["a", "b"], cost=10.0).margins(df).withColumn("predicted", (F.col("margin") > 0).cast("int"))
    acc = lambda s: s.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc(kernel) == 1.0
    assert acc(linear) <= 0.75


@pytest.mark.parametrize("cell_tuples", [256, 5])
def test_knn_matches_brute_force(spark, cell_tuples):
    rng = random.Random(5)
    features = ["f1", "f2", "f3"]
    train_rows = [(i, f"a{rng.randrange(6)}", f"b{rng.randrange(4)}", f"c{rng.randrange(7)}", int(rng.random() < 0.4))
                  for i in range(300)]
    query_rows = [(1000 + i, f"a{rng.randrange(8)}", f"b{rng.randrange(4)}", f"c{rng.randrange(9)}", None)
                  for i in range(60)]
    schema = "action_id long, f1 string, f2 string, f3 string, label int"
    train, queries = spark.createDataFrame(train_rows, schema), spark.createDataFrame(query_rows, schema)
    got = {(r.action_id, r.k): r.predicted for r in predict_all_k(train, queries, features, cell_tuples=cell_tuples).collect()}

    numbers = fit_level_numbers(train, features)
    tables = {f: {r["_level"]: r[f"s_{f}"] for r in numbers.tables[f].collect()} for f in features}
    point = lambda row: [tables[f].get(row[1 + j], numbers.prior) for j, f in enumerate(features)]
    train_points = [(point(r), r[4]) for r in train_rows]
    for q in query_rows:
        qp = point(q)
        dists = sorted((sum(abs(a - b) for a, b in zip(qp, tp)), y) for tp, y in train_points)
        for k in (1, 3, 5, 7, 9):
            d_k = dists[k - 1][0]
            votes = [y for d, y in dists if d <= d_k + 1e-12]
            want = int(sum(votes) > len(votes) - sum(votes))
            assert got[(q[0], k)] == want, (q, k)


def test_knn_cells_stay_small_where_tuples_crowd(spark):
    from spendlens.ml.knn import _cell_path, build_cells, neighbour_votes
    rng = random.Random(9)
    points = {(round(0.5 + rng.gauss(0, 1e-4), 12), round(rng.choice([0.25, 1.0]), 12)) for _ in range(4_000)} | {(0.0, 0.0), (1.0, 1.0)}
    rows = [(*p, rng.randint(0, 2), 1) for p in sorted(points)]
    train = spark.createDataFrame(rows, "t_a double, t_b double, pos long, neg long")
    levels = build_cells(train.withColumn("path", _cell_path(["t_a", "t_b"])), ["a", "b"], cell_tuples=100)
    whole = [r.cell for cells in levels for r in cells.where("whole").collect()]
    paths = [r[0] for r in train.select(_cell_path(["t_a", "t_b"])).collect()]
    held = [sum(p.startswith(c) for p in paths) for c in whole]
    assert max(held) <= 100 and sum(held) == len(rows)
    asked = [(0.5, 0.25), (0.5001, 0.9), (0.0, 0.1), (1.0, 0.0)]
    found = neighbour_votes(spark.createDataFrame(asked, "q_a double, q_b double"), train, ["a", "b"], (1, 9), cell_tuples=100).collect()
    for r in found:
        near = sorted((abs(a - r.q_a) + abs(b - r.q_b), pos, neg) for a, b, pos, neg in rows)
        reach = next(d for i, (d, *_) in enumerate(near) if sum(p + n for _, p, n in near[:i + 1]) >= r.k)
        inside = [x for x in near if x[0] <= reach]
        assert (r.pos, r.neg) == (sum(x[1] for x in inside), sum(x[2] for x in inside))
    assert len(found) == 2 * len(asked)


@pytest.mark.slow
def test_selection_confirms_signal_and_rejects_constant(spark):
    df = planted(spark, 800)
    result = shadow_feature_selection(df, ["vendor", "industry", "agency", "product"], max_runs=24,
                                      num_trees=30, max_depth=6, parallel_runs=4)
    decisions = {r.feature: r.decision for r in result.decisions.collect()}
    assert decisions["vendor"] == "Confirmed"
    assert decisions["industry"] == "Confirmed"
    assert decisions["product"] == "Rejected"
    history = result.history
    runs = sorted({r.run for r in history.select("run").distinct().collect()})
    assert runs == list(range(1, len(runs) + 1))
    assert {"shadowMax", "shadowMean", "shadowMin"} <= {r.feature for r in history.select("feature").distinct().collect()}
    assert not math.isnan(result.decisions.where(F.col("feature") == "vendor").first().median_importance)


def test_selection_numbers_few_levels_without_moving_rows(spark, monkeypatch):
    """Rows were shuffled for each input of each forest, and one task merged what came out of the joins."""
    from pyspark.ml.classification import RandomForestClassifier

    class Seen(Exception):
        pass

    def stop(self, df):
        raise Seen(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(RandomForestClassifier, "fit", stop)
    with pytest.raises(Seen) as seen:
        shadow_feature_selection(planted(spark), ["vendor", "industry"])
    assert "BroadcastHashJoin" in str(seen.value)
    assert "SortMergeJoin" not in str(seen.value) and "Coalesce" not in str(seen.value)


@pytest.mark.parametrize("small", [True, False])
def test_a_level_is_numbered_by_the_rows_of_other_folds(spark, small):
    from spendlens.ml.selection import level_numbers, number_levels
    rows = spark.createDataFrame([(1, 7, 0, 1.0), (2, 7, 1, 0.0), (3, 7, 1, 1.0), (4, 8, 0, 1.0)], "id int, a long, fold long, label double")
    got = number_levels(rows, ["a"], level_numbers(rows, ["a"], 0.5), small)
    assert {r.id: r.a for r in got.collect()} == {1: 2 / 4, 2: 2 / 3, 3: 2 / 3, 4: 0.5}


@pytest.mark.slow
def test_selection_finds_a_signal_that_only_rare_levels_hold(spark):
    rng = random.Random(4)
    rows = []
    for i in range(24_000):
        rare = i % 2
        vendor = rng.randrange(1_000, 5_000) if rare else rng.randrange(1_000)
        label = vendor % 2 if rare else rng.randrange(2)
        rows.append((f"V{vendor}", f"AG{rng.randrange(2_000)}", label))
    df = spark.createDataFrame(rows, "vendor string, agency string, label int")
    decisions = {r.feature: r.decision for r in shadow_feature_selection(df, ["vendor", "agency"], max_runs=12, num_trees=15, max_depth=5).decisions.collect()}
    assert decisions["vendor"] == "Confirmed" and decisions["agency"] != "Confirmed"


def test_stacked_fold_models_equal_separate_fits(spark):
    """Each block of the stacked fit solves its fold's own SVM: same signs, nearly the same
    margins and the same weighted hinge loss as a separate fit (both solvers stop near the
    unique optimum, not at it)."""
    from spendlens.ml.svm import MODEL, fit_stacked_encoder, fit_stacked_svm, stack_by_model
    df = assign_folds(planted(spark, 500), ["action_id"], 5)
    feats = ["vendor", "industry", "agency"]
    weighted = df.groupBy(*feats, "label", "fold").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    folds = [1, 2, 3, 4, 5]
    stacked = stack_by_model(weighted, "fold", folds)
    joint = fit_stacked_svm(stacked, feats, fit_stacked_encoder(stacked, feats, folds), tol=1e-6, max_iter=500)
    hinge = F.greatest(F.lit(0.0), 1 - (2 * F.col("label") - 1) * F.col("margin")) * F.col("weight")
    for fold in (4,):
        train = weighted.where(F.col("fold") != fold)
        alone = fit_linear_svm(df.where(F.col("fold") != fold), feats, tol=1e-6, max_iter=500)
        a = {(r.vendor, r.industry, r.agency): r.margin for r in alone.margins(weighted).collect()}
        b = {(r.vendor, r.industry, r.agency): r.margin
             for r in joint.margins(weighted.withColumn(MODEL, F.lit(fold))).collect()}
        assert sum((a[key] > 0) == (b[key] > 0) for key in a) / len(a) >= 0.97
        assert sum(abs(a[key] - b[key]) for key in a) / len(a) < 0.1
        loss_alone = alone.margins(train).agg(F.sum(hinge)).first()[0]
        loss_joint = joint.margins(train.withColumn(MODEL, F.lit(fold))).agg(F.sum(hinge)).first()[0]
        assert abs(loss_alone - loss_joint) <= 0.05 * loss_alone


def test_indicator_columns_carry_no_level_names(spark):
    """With them, the plan of every later step would grow with the levels."""
    from spendlens.ml.encode import fit_indicators
    from spendlens.ml.svm import MODEL, fit_stacked_encoder
    df = spark.range(3_000).select(F.concat(F.lit("VENDOR "), "id").alias("vendor"), (F.col("id") % 3).cast("int").alias(MODEL))
    df = df.union(spark.createDataFrame([(None, 0)], "vendor string, model int"))
    for encoder, levels in ((fit_indicators(df, ["vendor"]), 3_000), (fit_stacked_encoder(df, ["vendor"], [0, 1, 2]), 3_003)):
        encoded = encoder.transform(df)
        assert len(encoded.schema.json()) < 2_000
        vectors = {r.vendor: r.features for r in encoded.collect()}
        assert {v.size for v in vectors.values()} == {levels}
        assert len({tuple(v.indices) for v in vectors.values()}) == 3_001


def plan_of_fit(monkeypatch, fit):
    """The plan of the rows that an SVM is fitted on."""
    from pyspark.ml.classification import LinearSVC
    plans, original = [], LinearSVC.fit
    monkeypatch.setattr(LinearSVC, "fit", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or original(self, df))
    fit()
    return plans[0]


def test_linear_fit_gets_rows_that_were_shuffled_into_its_partitions(spark, monkeypatch):
    """A task that merges partitions would aggregate the tuples of all of them."""
    assert "Coalesce" not in plan_of_fit(monkeypatch, lambda: fit_linear_svm(planted(spark), ["vendor", "industry"]))


def test_kernel_fit_projects_rows_where_they_were_shuffled_to(spark, monkeypatch):
    """A task that merges the partitions of joins would sort the wide rows of all of them."""
    plan = plan_of_fit(monkeypatch, lambda: fit_kernel_svm(planted(spark), ["vendor", "industry"]))
    assert "Coalesce" not in plan and "Join" not in plan


def test_kernel_scores_levels_that_training_lacked(spark):
    rows = planted(spark).withColumn("industry", F.when(F.col("industry") != "I3", F.col("industry")))
    model = fit_kernel_svm(rows, ["vendor", "industry"])
    asked = [("V1", "new"), ("V1", None), ("V2", "I0"), ("V2", "new"), ("V2", None)]
    got = {(r.vendor, r.industry): r.predicted for r in model.predict(spark.createDataFrame(asked, "vendor string, industry string")).collect()}
    assert got.keys() == set(asked) and got["V2", "I0"] == 1
    assert got["V1", "new"] == got["V1", None] and got["V2", "new"] == got["V2", None]


@pytest.mark.slow
def test_year_ahead_models_beat_majority_share(spark, sf01):
    from spendlens.plans.vaccine import vaccine_model_comparison
    rows = {r.model: r for r in vaccine_model_comparison(spark, sf01).collect()}
    assert set(rows) == {"kernel_svm", "knn", "linear_svm"}
    counts = {r.row_count for r in rows.values()}
    assert len(counts) == 1
    for r in rows.values():
        assert r.accuracy > r.majority_share


def test_a_saved_model_scores_without_a_fit(spark, tmp_path, monkeypatch):
    from pyspark.ml.classification import LinearSVC, LogisticRegression

    from spendlens.ml.svm import load_calibrated_svm
    rows = planted(spark)
    model = fit_calibrated_svm(rows, ["vendor", "industry"], ["action_id"])
    model.save(f"{tmp_path}/model")
    fit_linear_svm(rows.where("label = 1"), ["vendor"]).save(f"{tmp_path}/constant")
    want = {r.action_id: r.probability for r in model.probabilities(rows).collect()}
    for kind in (LinearSVC, LogisticRegression):
        monkeypatch.setattr(kind, "fit", None)
    loaded = load_calibrated_svm(f"{tmp_path}/model")
    assert {r.action_id: r.probability for r in loaded.probabilities(rows).collect()} == want
    unseen = spark.createDataFrame([("new", "new")], "vendor string, industry string")
    assert 0 <= loaded.probabilities(unseen).first().probability <= 1
    from spendlens.ml.svm import load_linear_svm
    assert load_linear_svm(f"{tmp_path}/constant").margins(unseen).first().margin == 1.0


def test_a_years_labels_change_no_prediction_up_to_that_year(spark):
    from spendlens.plans.vaccine import yearly_predictions
    rows = planted(spark).withColumn("fiscal_year", (F.lit(2012) + F.col("action_id") % 5).cast("int"))
    rows = rows.withColumn("label", F.when(F.col("fiscal_year") == 2012, 1).otherwise(F.col("label")))
    years, features = [2012, 2013, 2014, 2015, 2016], ["vendor", "industry"]

    def predict(frame):
        frames = yearly_predictions(frame, years, features)
        return {y: {r.action_id: r.predicted for r in f.collect()} for y, f in frames.items()}

    before = predict(rows)
    after = predict(rows.withColumn("label", F.when(F.col("fiscal_year") == 2014, 1 - F.col("label")).otherwise(F.col("label"))))
    assert set(before[2012].values()) == {None} and set(before[2013].values()) == {1}
    assert all(before[y] == after[y] for y in (2012, 2013, 2014)) and before[2015] != after[2015]
    truth = {r.action_id: r.label for r in rows.where("fiscal_year = 2016").collect()}
    positives = sum(truth.values())
    assert sum(truth[i] == p for i, p in before[2016].items()) > max(positives, len(truth) - positives)
