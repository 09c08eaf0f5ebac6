"""Classifier, metric and study jobs over the prepared crash pair.

The pair (six numeric features, 0/1 injury target, 70/30 split in time) is
built once and checkpointed; models fit on its train rows and score its test
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify, evaluate, neighbors, perceptron, scale
from quarry.operators.depth_trees import DepthTrees
from quarry.plans.crashes import PAIR_FEATURES, crashes, model_pair, prepared_pair, standardised_pair
from quarry.session import checkpoint, job_folder, save_columns
from quarry.sources import write_table

KNN_METRICS = ["manhattan", "euclidean", "chebyshev"]
ODD_K = list(range(1, 20, 2))
APPROACH_K = [1, 5, 10, 15, 20, 25]
MLP_SETTING = perceptron.Setting((16,), 0.5, "constant", 500)
NB_ORDER = ["gaussian", "multinomial", "bernoulli"]


def _split(pair: DataFrame, name: str) -> DataFrame:
    return pair.where(F.col("split") == name)


def gaussian_predictions(pair: DataFrame) -> DataFrame:
    model = classify.GaussianNB(PAIR_FEATURES, "target").fit(_split(pair, "train"))
    return model.transform(pair)


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes fitted on train, predicting test rows with the
    posterior probability of injury as score."""
    pred = gaussian_predictions(prepared_pair(spark, data_dir))
    return _split(pred, "test").select("crash_record_id", "target", "prediction", "score")


def multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (alpha 1) on the raw non-negative features."""
    pair = prepared_pair(spark, data_dir)
    model = classify.MultinomialNB(PAIR_FEATURES, "target", 1.0).fit(_split(pair, "train"))
    return model.transform(_split(pair, "test")).select("crash_record_id", "target", "prediction")


def bernoulli_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on the standardised pair, features binarised at > 0."""
    pair = standardised_pair(spark, data_dir)
    model = classify.BernoulliNB(PAIR_FEATURES, "target", 1.0).fit(_split(pair, "train"))
    return model.transform(_split(pair, "test")).select("crash_record_id", "target", "prediction")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-1 metrics of the Gaussian naive Bayes test predictions."""
    return evaluate.binary_metrics(gaussian_nb(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and area of the Gaussian naive Bayes scores."""
    return evaluate.roc_curve(gaussian_nb(spark, data_dir), "score", "target")


def train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics of the Gaussian naive Bayes model on both splits."""
    pred = gaussian_predictions(prepared_pair(spark, data_dir))
    return evaluate.binary_metrics(pred, by=["split"])


def nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the three naive Bayes variants, labelled by model."""
    pair = prepared_pair(spark, data_dir)
    std = standardised_pair(spark, data_dir)
    g = gaussian_predictions(pair)
    m = classify.MultinomialNB(PAIR_FEATURES, "target").fit(_split(pair, "train")).transform(pair)
    b = classify.BernoulliNB(PAIR_FEATURES, "target").fit(_split(std, "train")).transform(std)
    cols = ["crash_record_id", "target", "prediction", "split"]
    return (
        g.select(*cols, F.lit("gaussian").alias("model"))
        .unionByName(m.select(*cols, F.lit("multinomial").alias("model")))
        .unionByName(b.select(*cols, F.lit("bernoulli").alias("model")))
    )


def nb_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian, multinomial and Bernoulli naive Bayes compared by five test metrics."""
    pred = nb_predictions(spark, data_dir).where(F.col("split") == "test")
    return evaluate.binary_metrics(pred, by=["model"])


def knn_votes(std: DataFrame, metric: str, ks, queries: str = "test") -> DataFrame:
    """Votes of the k nearest training crashes for each k in ``ks``; one search
    at the largest k serves them all."""
    train = _split(std, "train")
    q = _split(std, queries)
    nn = neighbors.nearest_neighbors(q, train, "crash_record_id", "crash_record_id", PAIR_FEATURES, max(ks), metric, carry=["target"])
    votes = neighbors.count_votes(nn, "target", ks)
    return votes.join(q.select(F.col("crash_record_id").alias("q_id"), "target"), "q_id")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crashes classified by the uniform vote of their 5 nearest (Euclidean)."""
    v = knn_votes(standardised_pair(spark, data_dir), "euclidean", [5])
    return v.select(F.col("q_id").alias("crash_record_id"), "target", F.col("prediction").cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True x predicted counts of the nearest-neighbour test predictions."""
    return evaluate.confusion_matrix(knn_classify(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and weighted precision, recall and F1 of the nearest-neighbour predictions."""
    return evaluate.class_report(knn_classify(spark, data_dir))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 nearest training crashes (Manhattan) of each test crash."""
    std = standardised_pair(spark, data_dir)
    nn = neighbors.nearest_neighbors(
        _split(std, "test"), _split(std, "train"), "crash_record_id", "crash_record_id", PAIR_FEATURES, 19, "manhattan"
    )
    return nn.select(F.col("q_id").alias("test_id"), F.col("r_id").alias("train_id"), "distance", "rank")


def knn_study_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = save_columns(model_pair(crashes(spark, data_dir)).drop("crash_ts"))
    std = scale.apply_standard(pair, scale.fit_standard(_split(pair, "train"), PAIR_FEATURES))
    shares = neighbors.vote_accuracies(std, _split(std, "train"), "crash_record_id", PAIR_FEATURES, "target", ODD_K, KNN_METRICS, by=["split"])
    of = lambda split: F.max(F.when(F.col("split") == split, F.col("accuracy")))
    both = shares.groupBy(F.col("metric").alias("distance"), "k").agg(of("test").alias("accuracy"), of("train").alias("train_accuracy"))
    return both.where("accuracy is not null and train_accuracy is not null")


def knn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and train accuracy of nearest-neighbour voting for odd k up to 19
    and three distances."""
    return knn_study_frame(spark, data_dir)


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning trial of the nearest-neighbour study in grid order (a trial
    wins only by beating the best so far by more than 0.001)."""
    rows = knn_study_frame(spark, data_dir).collect()
    order = {m: i for i, m in enumerate(KNN_METRICS)}
    trials = sorted((r.asDict() for r in rows), key=lambda r: (order[r["distance"]], r["k"]))
    best = evaluate.select_best(trials, "accuracy", 0.001)
    return spark.createDataFrame([(best["distance"], best["k"], best["accuracy"])], "distance string, k int, accuracy double")


def evaluate_approach_rows(pair: DataFrame, std: DataFrame, spark: SparkSession) -> list[tuple]:
    """Best naive Bayes (by test accuracy, earlier on ties) and best Euclidean
    KNN over k in 1, 5, 10, 15, 20, 25 (smaller k on ties), five metrics each."""
    g = gaussian_predictions(pair)
    m = classify.MultinomialNB(PAIR_FEATURES, "target").fit(_split(pair, "train")).transform(pair)
    b = classify.BernoulliNB(PAIR_FEATURES, "target").fit(_split(std, "train")).transform(std)
    nb = {}
    for name, pred in (("gaussian", g), ("multinomial", m), ("bernoulli", b)):
        rows = evaluate.binary_metrics(_split(pred, "test")).collect()
        nb[name] = {r["metric"]: r["value"] for r in rows}
    best_nb = max(NB_ORDER, key=lambda n: (nb[n]["accuracy"], -NB_ORDER.index(n)))
    train, test = _split(pair, "train"), _split(pair, "test")
    nn = neighbors.nearest_neighbors(test, train, "crash_record_id", "crash_record_id", PAIR_FEATURES, max(APPROACH_K), "euclidean", carry=["target"])
    votes = neighbors.count_votes(nn, "target", APPROACH_K).join(
        test.select(F.col("crash_record_id").alias("q_id"), "target"), "q_id"
    )
    per_k = {r["k"]: r for r in evaluate.binary_metrics(votes, by=["k"]).groupBy("k").pivot("metric").agg(F.first("value")).collect()}
    best_k = max(APPROACH_K, key=lambda k: (per_k[k]["accuracy"], -k))
    rows = [("naive_bayes", best_nb, metric, float(nb[best_nb][metric])) for metric in evaluate.BINARY_METRICS]
    rows += [("knn", f"euclidean k={best_k}", metric, float(per_k[best_k][metric])) for metric in evaluate.BINARY_METRICS]
    return rows


def evaluate_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best naive Bayes and best Euclidean nearest-neighbour model with five metrics each."""
    rows = evaluate_approach_rows(prepared_pair(spark, data_dir), standardised_pair(spark, data_dir), spark)
    return spark.createDataFrame(rows, "family string, setting string, metric string, value double")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 and L2 logistic regression (C = 1, up to 500 iterations) test predictions."""
    std = standardised_pair(spark, data_dir)
    parts = []
    for penalty in ("l1", "l2"):
        model = classify.logistic_regression(_split(std, "train"), PAIR_FEATURES, "target", penalty, 1.0, 500)
        pred = classify.predict(model, _split(std, "test"), PAIR_FEATURES)
        parts.append(pred.select(F.lit(penalty).alias("penalty"), "crash_record_id", "target", "prediction", "probability"))
    return parts[0].unionByName(parts[1])


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 boosted trees of depth 3 with logistic loss; test predictions."""
    pair = prepared_pair(spark, data_dir)
    model = classify.gradient_boosting(_split(pair, "train"), PAIR_FEATURES, "target", 50, 3)
    return classify.predict(model, _split(pair, "test"), PAIR_FEATURES).select("crash_record_id", "target", "prediction", "probability")


def fit_perceptrons(std: DataFrame, settings: list[perceptron.Setting]) -> dict[perceptron.Setting, perceptron.Model]:
    """Perceptron classifiers trained together on the train rows of a standardised pair."""
    return perceptron.fit(_split(std, "train"), F.array(*PAIR_FEATURES), "target", perceptron.CLASSIFIER, settings)


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron with a sigmoid hidden layer trained by stochastic gradient descent at a constant rate of 0.5."""
    std = standardised_pair(spark, data_dir)
    model = fit_perceptrons(std, [MLP_SETTING])[MLP_SETTING]
    test = _split(std, "test")
    scored = test.withColumn("probability", perceptron.predictions(test, [model], F.array(*PAIR_FEATURES))[0])
    return scored.select("crash_record_id", "target", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def baseline_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five model families tuned on the standardised pair, each best model scored
    on test by accuracy and support-weighted precision, recall and F1; the
    results table and best settings are written."""
    std = standardised_pair(spark, data_dir)
    train, test = _split(std, "train"), _split(std, "test")
    candidates = []

    def score(pred: DataFrame) -> float:
        return pred.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).collect()[0][0]

    g = classify.GaussianNB(PAIR_FEATURES, "target").fit(train).transform(test)
    candidates.append(("naive_bayes", "gaussian", g, score(g)))
    best_lr = None
    for penalty in ("l1", "l2"):
        pred = classify.predict(classify.logistic_regression(train, PAIR_FEATURES, "target", penalty, 1.0, 500), test, PAIR_FEATURES)
        s = score(pred)
        if best_lr is None or s > best_lr[3]:
            best_lr = ("logistic_regression", f"penalty={penalty}", pred, s)
    candidates.append(best_lr)
    best_knn = None
    for metric in KNN_METRICS:
        nn = neighbors.nearest_neighbors(test, train, "crash_record_id", "crash_record_id", PAIR_FEATURES, max(ODD_K), metric, carry=["target"])
        votes = checkpoint(
            neighbors.count_votes(nn, "target", ODD_K).join(
                test.select(F.col("crash_record_id").alias("q_id"), "target"), "q_id"
            )
        )
        accs = {r["k"]: r["a"] for r in votes.groupBy("k").agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("a")).collect()}
        k = max(ODD_K, key=lambda kk: (accs[kk], -kk))
        if best_knn is None or accs[k] > best_knn[3]:
            best_knn = ("knn", f"metric={metric} k={k}", votes.where(F.col("k") == k), accs[k])
    candidates.append(best_knn)
    best_tree = None
    for criterion in ("entropy", "gini"):
        trees = DepthTrees(PAIR_FEATURES, "target", criterion, (2, 4, 6, 8, 10, 12, 16, 20, 25, 30)).fit(train)
        for depth, s in trees.accuracies(test).items():
            pred = trees.transform(test).select("target", F.col(f"depth_{depth}").alias("prediction"))
            if best_tree is None or s > best_tree[3]:
                best_tree = ("decision_tree", f"criterion={criterion} depth={depth}", pred, s)
    candidates.append(best_tree)
    best_mlp = None
    for rate in (0.5, 0.05, 0.005):
        pred = classify.predict(classify.mlp(train, PAIR_FEATURES, "target", (16,), rate, 300), test, PAIR_FEATURES)
        s = score(pred)
        if best_mlp is None or s > best_mlp[3]:
            best_mlp = ("mlp", f"rate={rate}", pred, s)
    candidates.append(best_mlp)
    rows = []
    for model, params, pred, acc in candidates:
        report = {r["label"]: r for r in evaluate.class_report(pred).collect()}
        w = report["weighted"]
        rows.append((model, params, float(acc), float(w["precision"]), float(w["recall"]), float(w["f1"])))
    result = spark.createDataFrame(rows, "model string, best_params string, accuracy double, precision double, recall double, f1 double")
    folder = job_folder(spark, "baseline_model_comparison")
    write_table(result, folder + "/results")
    write_table(result.select("model", "best_params"), folder + "/best_settings")
    return spark.read.parquet(folder + "/results")
