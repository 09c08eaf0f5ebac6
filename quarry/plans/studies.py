"""Model studies, persisted pipelines and multi-stage preparation chains."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cyclic import TWO_PI
from quarry.functions.dates import parse_crash_date
from quarry.operators import classify, encode, evaluate, impute, neighbors, outliers, perceptron, sampling, scale, select
from quarry.operators.correlation import correlation_values
from quarry.operators.depth_trees import DepthTrees
from quarry.operators.ordering import global_rank
from quarry.plans import crash_models
from quarry.plans import crashes as crash_jobs
from quarry.plans import flights as flight_jobs
from quarry.plans.crashes import PAIR_FEATURES as CRASH_FEATURES
from quarry.session import checkpoint, job_folder, save_columns
from quarry.sources import write_table

DEPTHS = [2, 4, 6, 8, 10, 12, 16, 20, 25, 30]
MLP_GRID = [
    perceptron.Setting((16,), rate, schedule, limit)
    for schedule in perceptron.SCHEDULES for rate in (0.5, 0.05, 0.005, 0.0005) for limit in (500, 1000, 1500, 2000, 2500)
]


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def _accuracy(pred: DataFrame) -> float:
    return pred.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).collect()[0][0]


def nb_knn_scores(train: DataFrame, test: DataFrame, features: list[str], id_col: str, k: int = 5) -> tuple[float, float]:
    """Test accuracy of Gaussian naive Bayes and of a k-nearest-neighbour vote."""
    nb = classify.GaussianNB(features, "target").fit(train).transform(test)
    votes = neighbors.vote_accuracies(test, train, id_col, features, "target", [k]).first()
    return _accuracy(nb), votes["accuracy"] if votes else None


# ---------------------------------------------------------------- tree studies


def best_crash_tree(spark: SparkSession, data_dir: str) -> tuple[DecisionTreeClassificationModel, str, int]:
    pair = crash_jobs.prepared_pair(spark, data_dir)
    train, test = _split(pair, "train"), _split(pair, "test")
    best = None
    for criterion in ("entropy", "gini"):
        for depth, acc in DepthTrees(CRASH_FEATURES, "target", criterion, DEPTHS).fit(train).accuracies(test).items():
            if best is None or acc > best[0] + 0.001:
                best = (acc, criterion, depth)
    return classify.decision_tree(train, CRASH_FEATURES, "target", *best[1:]), best[1], best[2]


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the best crash decision tree: split feature and threshold,
    samples and class counts per node, read from the saved model."""
    model, criterion, depth = best_crash_tree(spark, data_dir)
    folder = job_folder(spark, "tree_rules")
    model.write().overwrite().save(folder + "/tree")
    nodes = spark.read.parquet(folder + "/tree/data")
    names = F.array(*[F.lit(c) for c in CRASH_FEATURES])
    split_feature = F.when(F.col("leftChild") >= 0, F.element_at(names, F.col("split.featureIndex") + 1))
    threshold = F.when(F.col("leftChild") >= 0, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1))
    return nodes.select(
        F.col("id").alias("node"), split_feature.alias("feature"), threshold.alias("threshold"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x).cast("long").alias("samples"),
        F.transform("impurityStats", lambda x: x.cast("long")).alias("class_counts"),
        F.col("prediction").cast("int").alias("prediction"), "leftChild", "rightChild",
        F.lit(f"{criterion} depth={depth}").alias("tree"),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute logistic coefficient and tree importance of each crash feature."""
    std = crash_jobs.standardised_pair(spark, data_dir)
    lr = classify.logistic_regression(_split(std, "train"), CRASH_FEATURES, "target", "l2", 1.0, 500)
    coefs = lr.coefficientMatrix.toArray()
    model, _, _ = best_crash_tree(spark, data_dir)
    imp = model.featureImportances.toArray()
    rows = [("logistic_regression", f, float(abs(coefs[:, i]).mean())) for i, f in enumerate(CRASH_FEATURES)]
    rows += [("decision_tree", f, float(imp[i])) for i, f in enumerate(CRASH_FEATURES)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per iteration of the perceptron classifier on the crash pair."""
    model = crash_models.fit_perceptrons(crash_jobs.standardised_pair(spark, data_dir), [crash_models.MLP_SETTING])[crash_models.MLP_SETTING]
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(model.losses)], "iteration int, loss double")


def overfitting_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy of crash decision trees along the depth."""
    pair = crash_jobs.prepared_pair(spark, data_dir)
    train, test = _split(pair, "train"), _split(pair, "test")
    trees = DepthTrees(CRASH_FEATURES, "target", "gini", DEPTHS).fit(train)
    on_train, on_test = trees.accuracies(train), trees.accuracies(test)
    rows = [("depth", float(depth), on_train[depth], on_test[depth]) for depth in DEPTHS]
    return spark.createDataFrame(rows, "parameter string, value double, train_accuracy double, test_accuracy double")


def grid_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out grids of logistic regression (penalty x iterations), trees
    (criterion x depth) and perceptrons (schedule x rate x iterations) on the
    standardised crash pair; the best trial per family by the grid-order rule."""
    std = crash_jobs.standardised_pair(spark, data_dir)
    train, test = _split(std, "train"), _split(std, "test")
    trials = []
    for penalty in ("l1", "l2"):
        for iters in (10, 100, 500):
            m = classify.logistic_regression(train, CRASH_FEATURES, "target", penalty, 1.0, iters)
            trials.append({"family": "logistic_regression", "setting": f"penalty={penalty} max_iter={iters}", "accuracy": _accuracy(classify.predict(m, test, CRASH_FEATURES))})
    for criterion in ("entropy", "gini"):
        for depth, share in DepthTrees(CRASH_FEATURES, "target", criterion, DEPTHS).fit(train).accuracies(test).items():
            trials.append({"family": "decision_tree", "setting": f"criterion={criterion} depth={depth}", "accuracy": share})
    models = crash_models.fit_perceptrons(std, MLP_GRID)
    made = perceptron.predictions(test, [models[s] for s in MLP_GRID], F.array(*CRASH_FEATURES))
    right = F.transform(made, lambda p: ((p > 0.5).cast("int") == F.col("target")).cast("double"))
    shares = test.select(F.posexplode(right).alias("place", "right")).groupBy("place").agg(F.avg("right").alias("share")).orderBy("place").collect()
    trials += [{"family": "mlp", "setting": str(s), "accuracy": r["share"]} for s, r in zip(MLP_GRID, shares)]
    rows = []
    for family in ("logistic_regression", "decision_tree", "mlp"):
        fam = [t for t in trials if t["family"] == family]
        best = evaluate.select_best(fam, "accuracy", 0.0)
        rows += [(t["family"], t["setting"], float(t["accuracy"]), t is best) for t in fam]
    return spark.createDataFrame(rows, "family string, setting string, accuracy double, is_best boolean")


def with_folds(df: DataFrame, target: str, key: str, folds: int) -> DataFrame:
    """Add ``fold``: a fixed random deal of the rows that gives every fold the same share of each class."""
    dealt = global_rank(df, [target, F.xxhash64(key), key], "fold")
    return dealt.withColumn("fold", (F.col("fold") % folds).cast("int"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated grid search of decision trees on the crash
    training rows; the mean accuracy of every setting and the chosen one."""
    train = _split(crash_jobs.prepared_pair(spark, data_dir), "train")
    data = checkpoint(with_folds(train, "target", "crash_record_id", 5))
    means = {}
    for criterion in ("entropy", "gini"):
        trees = DepthTrees(CRASH_FEATURES, "target", criterion, DEPTHS)
        folds = [trees.fit(data.where(F.col("fold") != i)).accuracies(data.where(F.col("fold") == i)) for i in range(5)]
        means |= {(criterion, depth): sum(fold[depth] or 0.0 for fold in folds) / 5 for depth in DEPTHS}
    best = max(means, key=means.get)  # the first of equals
    rows = [(*setting, mean, setting == best) for setting, mean in means.items()]
    return spark.createDataFrame(rows, "criterion string, depth int, mean_accuracy double, is_best boolean")


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a tree on crash features, dropping the least important 10% (at
    least one) each round until half remain."""
    train = _split(crash_jobs.prepared_pair(spark, data_dir), "train")
    feats = list(CRASH_FEATURES)
    target_n = max(1, len(feats) // 2)
    rows, rnd = [], 0
    while True:
        model = classify.decision_tree(train, feats, "target", "gini", 5)
        imp = model.featureImportances.toArray()
        if len(feats) <= target_n:
            rows.append((rnd, len(feats), ",".join(feats), None))
            break
        step = max(1, int(0.1 * len(feats)))
        step = min(step, len(feats) - target_n)
        order = sorted(range(len(feats)), key=lambda i: (imp[i], feats[i]))
        drop = [feats[i] for i in order[:step]]
        rows.append((rnd, len(feats), ",".join(feats), ",".join(drop)))
        feats = [f for f in feats if f not in drop]
        rnd += 1
    return spark.createDataFrame(rows, "round int, n_features int, features string, dropped string")


def variance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes and nearest-neighbour test accuracy on crash features kept
    at each sample-variance threshold from 0 to 1 by 0.05 (min-max scaled)."""
    pair = crash_jobs.prepared_pair(spark, data_dir)
    fitted = scale.fit_minmax(_split(pair, "train"), CRASH_FEATURES)
    scaled = checkpoint(scale.apply_minmax(pair, fitted))
    train, test = _split(scaled, "train"), _split(scaled, "test")
    variances = {r["feature"]: r["variance"] for r in select.low_variance(train, CRASH_FEATURES, 0.0).collect()}
    rows, cache = [], {}
    for i in range(21):
        t = round(0.05 * i, 2)
        kept = [f for f in CRASH_FEATURES if (variances[f] or 0.0) >= t]
        if not kept:
            rows.append((t, 0, None, None))
            continue
        key = tuple(kept)
        if key not in cache:
            cache[key] = nb_knn_scores(train, test, kept, "crash_record_id")
        rows.append((t, len(kept), *cache[key]))
    return spark.createDataFrame(rows, "threshold double, n_features int, nb_accuracy double, knn_accuracy double")


def redundancy_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes and nearest-neighbour test accuracy on flight features kept
    at each correlation threshold from 0.9 to 1 by 0.05."""
    pair = flight_jobs.prepared_pair(spark, data_dir)
    train, test = _split(pair, "train"), _split(pair, "test")
    feats = flight_jobs.PAIR_FEATURES
    rows, cache, correlations = [], {}, correlation_values(train, feats)
    for t in (0.9, 0.95, 1.0):
        kept = [f for f, _, dropped in select.redundant_by_partners(train, feats, t, correlations) if not dropped]
        key = tuple(kept)
        if key not in cache:
            cache[key] = nb_knn_scores(train, test, kept, "row_id")
        rows.append((t, len(kept), *cache[key]))
    return spark.createDataFrame(rows, "threshold double, n_features int, nb_accuracy double, knn_accuracy double")


# ---------------------------------------------------------------- encoding pipelines


def crash_encode_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes ordered by date and split 70/30 in time; fixed ordinal ranks,
    the training injury share of the first crash type (risk), cyclic hour,
    weekday and month by training maxima; test aligned to the training
    columns; both tables written."""
    raw = crash_jobs.distinct_dated(crash_jobs.crashes(spark, data_dir))
    split = checkpoint(sampling.temporal_split(raw, ["crash_ts", "crash_record_id"], 0.7))
    train = _split(split, "train")
    shares = encode.target_shares(train.where(F.col("crash_type").isNotNull()), "first_crash_type", crash_jobs.injury_flag())
    maxima = encode.fit_maxima(train, ["crash_hour", "crash_day_of_week", "crash_month"])
    curvature, grade = encode.split_compound(F.col("alignment"))
    encoded = split.join(shares, "first_crash_type", "left").select(
        "crash_record_id", "split",
        encode.ordinal(F.col("intersection_related_i"), crash_jobs.INTERSECTION_RANKS).alias("intersection"),
        encode.ordinal(F.col("lighting_condition"), crash_jobs.LIGHTING_RANKS).alias("lighting"),
        encode.ordinal(F.col("damage"), crash_jobs.DAMAGE_RANKS).alias("damage"),
        encode.ordinal(F.col("roadway_surface_cond"), crash_jobs.SURFACE_RANKS).alias("surface"),
        encode.ordinal(F.col("road_defect"), crash_jobs.DEFECT_RANKS).alias("defect"),
        curvature.alias("alignment_curvature"), grade.alias("alignment_grade"),
        F.col("first_crash_type_share").alias("first_crash_type_risk"),
        "num_units",
        *[x for c in ("crash_hour", "crash_day_of_week", "crash_month") for x in encode.cyclic_by_max(F.col(c), maxima[c], c, 6)],
        encode.ordinal(F.col("crash_type"), crash_jobs.TARGET_RANKS).alias("target"),
    )
    folder = job_folder(spark, "crash_encode_split")
    write_table(_split(encoded, "train").drop("split"), folder + "/train")
    write_table(_split(encoded, "test").drop("split"), folder + "/test")
    tr, te = spark.read.parquet(folder + "/train"), spark.read.parquet(folder + "/test")
    return tr.withColumn("split", F.lit("train")).unionByName(te.select(*tr.columns).withColumn("split", F.lit("test")))


def flight_encoder(train: DataFrame) -> PipelineModel:
    """Fit the flight encoder: alphabetical codes of tail number, airlines and
    airports, the share of cancelled flights of each state (unseen: null), then
    one projection of time blocks, dates and cyclic terms."""
    coded = ["Tail_Number", "Operating_Airline", "Marketing_Airline_Network", "Origin", "Dest", "OriginState", "DestState"]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_code", stringOrderType="alphabetAsc", handleInvalid="keep") for c in coded
    ]
    blocks = ["0001-0559"] + [f"{h:02d}00-{h:02d}59" for h in range(6, 24)]
    case = " ".join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(blocks))
    clock = lambda c: f"CASE WHEN {c} >= 0 AND floor({c} / 100) <= 23 AND pmod(cast({c} AS BIGINT), 100) <= 59 THEN floor({c} / 100) * 60 + pmod(cast({c} AS BIGINT), 100) END"
    shares = train.groupBy("OriginState").agg(F.avg(flight_jobs.cancelled_flag().cast("double")).alias("share")).where("OriginState is not null").collect()
    scores = "CASE {} " + " ".join("WHEN '{}' THEN {:.6f}D".format(r["OriginState"].replace("'", "''"), r["share"]) for r in sorted(shares)) + " END"
    statement = f"""SELECT *,
      {scores.format("OriginState") if shares else "0.0D"} AS OriginState_score, {scores.format("DestState") if shares else "0.0D"} AS DestState_score,
      CASE DepTimeBlk {case} END AS dep_block, CASE ArrTimeBlk {case} END AS arr_block,
      unix_date(coalesce(try_to_date(trim(FlightDate), 'dd-MM-yyyy'), try_to_date(trim(FlightDate), 'dd/MM/yyyy'))) AS flight_day,
      coalesce(round(sin({TWO_PI} * ({clock('CRSDepTime')}) / 1440), 6), 0.0) AS dep_sin,
      coalesce(round(cos({TWO_PI} * ({clock('CRSDepTime')}) / 1440), 6), 1.0) AS dep_cos,
      sin({TWO_PI} * pmod(Month - 1, 12) / 12) AS month_sin, cos({TWO_PI} * pmod(Month - 1, 12) / 12) AS month_cos,
      sin({TWO_PI} * pmod(DayOfWeek - 1, 7) / 7) AS weekday_sin, cos({TWO_PI} * pmod(DayOfWeek - 1, 7) / 7) AS weekday_cos
    FROM __THIS__"""
    return Pipeline(stages=[*indexers, SQLTransformer(statement=statement)]).fit(train)


def flights_encode_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the flight encoder on months 1-4, save it, reload it and encode the
    later flights."""
    df = flight_jobs.flights(spark, data_dir, declared=True)
    folder = job_folder(spark, "flights_encode_score")
    flight_encoder(df.where(F.col("Month") <= 4)).write().overwrite().save(folder + "/encoder")
    encoder = PipelineModel.load(folder + "/encoder")
    return encoder.transform(df.where(F.col("Month") >= 5)).select(
        "FlightDate", "Tail_Number", "Tail_Number_code", "Operating_Airline_code", "Marketing_Airline_Network_code",
        "Origin_code", "Dest_code", "OriginState_code", "DestState_code", "OriginState_score", "DestState_score", "dep_block", "arr_block", "flight_day", "dep_sin", "dep_cos",
        "month_sin", "month_cos", "weekday_sin", "weekday_cos",
    )


# ---------------------------------------------------------------- preparation chains


def crash_preparation_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy chain over the crash pair: each stage scores two candidates by
    naive Bayes and nearest-neighbour test accuracy, keeps the winner (ties:
    the first) and writes it before the next stage."""
    base = crash_jobs.pair_with_nulls(crash_jobs.crashes(spark, data_dir))
    pair = save_columns(sampling.temporal_split(base, ["crash_ts", "crash_record_id"], 0.7))
    feats = list(CRASH_FEATURES)
    folder = job_folder(spark, "crash_preparation_tournament")
    log = []

    def run_stage(stage: str, candidates: list[tuple[str, DataFrame, list[str]]]):
        nonlocal pair, feats
        best = None
        for name, cand, cols in candidates:
            cand = save_columns(cand)
            nb, knn = nb_knn_scores(_split(cand, "train"), _split(cand, "test"), cols, "crash_record_id")
            log.append((stage, name, nb, knn))
            if best is None or (nb + knn) > best[0]:
                best = (nb + knn, name, cand, cols)
        pair, feats = best[2], best[3]
        write_table(pair, f"{folder}/{stage}")
        pair = spark.read.parquet(f"{folder}/{stage}")
        return best[1]

    winners = {}
    modes = impute.fit_modes(_split(pair, "train"), feats, "double")
    winners["missing_values"] = run_stage("missing_values", [
        ("drop_rows", pair.na.drop(subset=feats), feats),
        ("train_mode", pair.na.fill({c: float(v) for c, v in modes.items() if v is not None}), feats),
    ])
    train = _split(pair, "train")
    winners["outliers"] = run_stage("outliers", [
        ("keep", pair, feats),
        ("zscore", outliers.zscore_filter(train, feats, 3.0).unionByName(_split(pair, "test")), feats),
    ])
    train = _split(pair, "train")
    winners["scaling"] = run_stage("scaling", [
        ("minmax", scale.apply_minmax(pair, scale.fit_minmax(train, feats)), feats),
        ("standard", scale.apply_standard(pair, scale.fit_standard(train, feats)), feats),
    ])
    train = _split(pair, "train")
    winners["balancing"] = run_stage("balancing", [
        ("none", pair, feats),
        ("undersample", sampling.undersample(train, "target", 42, key=["crash_record_id"]).unionByName(_split(pair, "test")), feats),
    ])
    train = _split(pair, "train")
    low = [r["feature"] for r in select.low_variance(train, feats, 0.01).collect() if not r["dropped"]] or feats
    red = [f for f, dropped in select.redundant_by_order(train, feats, 0.75) if not dropped]
    winners["feature_selection"] = run_stage("feature_selection", [
        ("low_variance", pair, low),
        ("redundancy", pair, red),
    ])
    rows = [(s, n, nb, knn, winners[s] == n) for s, n, nb, knn in log]
    return spark.createDataFrame(rows, "stage string, candidate string, nb_accuracy double, knn_accuracy double, chosen boolean")


def flights_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight flight chain: every cancelled flight and 40% of the others,
    missing delays filled with training means, SMOTE to balance the training
    rows, min-max scaling, redundancy selection, then naive Bayes and
    nearest-neighbour test scores."""
    from quarry.plans.flight_models import smote_rows

    df = flight_jobs.flights(spark, data_dir)
    pair = save_columns(flight_jobs.model_pair(df, keep_missing=True))
    means = impute.fit_frequent(_split(pair, "train"), flight_jobs.PAIR_FEATURES)
    pair = impute.fill_values(pair, means)
    counts = sampling.class_counts(pair, F.col("target"))
    keep = {k: (v if k == "1" else int(0.4 * v + 0.5)) for k, v in counts.items()}
    cand = save_columns(pair.withColumn("_q_u", (F.shiftrightunsigned(F.xxhash64(F.lit(42), "row_id"), 11).cast("double")) / F.lit(float(1 << 53))))
    kept = sampling.quota_flag(cand, "_q_u", ["row_id"], keep, F.col("target")).where("_q_in").drop("_q_in", "_q_u")
    kept = save_columns(kept)
    feats = flight_jobs.PAIR_FEATURES
    fitted = scale.fit_minmax(_split(kept, "train"), feats)
    scaled = save_columns(scale.apply_minmax(kept, fitted))
    balanced = smote_rows(_split(scaled, "train"), feats, 42).withColumn("row_id", F.coalesce("row_id", -F.monotonically_increasing_id() - 1))
    balanced = save_columns(balanced)
    chosen = [f for f, dropped in select.redundant_by_order(balanced, feats, 0.75) if not dropped]
    nb, knn = nb_knn_scores(balanced, _split(scaled, "test"), chosen, "row_id")
    rows = [("naive_bayes", ",".join(chosen), float(nb)), ("knn", ",".join(chosen), float(knn))]
    return spark.createDataFrame(rows, "model string, features string, test_accuracy double")
