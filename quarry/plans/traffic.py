"""Jobs over the 15-minute traffic counts.

Raw readings become clean keyed series (one reading per site and slot);
profiling, windows and forecasts run per site.  "Hourly" series are buckets
of four consecutive records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import traffic_slot
from quarry.functions.tokens import coerce_number
from quarry.operators import autoregression, forecast, perceptron, timeseries
from quarry.session import checkpoint, job_folder, save_columns
from quarry.sources import load_table, write_table

KEY = "site_id"
COUNTS = ["CarCount", "BikeCount", "BusCount", "TruckCount", "Total"]
BUCKET_SUMS = {"CarCount": "car", "BikeCount": "bike", "BusCount": "bus", "TruckCount": "truck", "Total": "total"}
ARIMA_ORDERS = [(p, d, q) for d in (0, 1, 2) for p in (1, 2, 3, 5, 7, 10) for q in (0, 1, 3, 5, 7)]
#: Past hours that a perceptron sees, and the shapes, rates and epoch limits it is tuned over.
MLP_WINDOW = 10
MLP_SETTINGS = [
    perceptron.Setting(hidden, rate, "constant", limit)
    for hidden in ((32,), (64,), (64, 32)) for rate in (0.1, 0.01, 0.001) for limit in (500, 1000, 2000)
]
#: Tenths of the train part at which forecasts start to choose a setting.
VALIDATION_TENTHS = (8, 9)
#: How much an earlier week counts beside the next one in day-ahead forecasts, and other weekdays beside the same one.
WEEK_FADE = 0.85
OTHER_DAYS = 1e-6
ALPHAS = [round(0.1 * i, 1) for i in range(1, 10)]


def readings(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return load_table(spark, data_dir, "traffic_counts", declared)


def clean_series(raw: DataFrame) -> DataFrame:
    """One reading per (site, slot): unparsable times and null totals dropped;
    among repeated readings the largest Total, then Car, Bike, Bus, Truck."""
    staged = raw.withColumn("t", traffic_slot(F.col("Date"), F.col("Time"))).where(
        F.col("t").isNotNull() & F.col("Total").isNotNull()
    )
    best = timeseries.dedupe_slots(staged, KEY, "t", ["Total", "CarCount", "BikeCount", "BusCount", "TruckCount"])
    return best.select(KEY, "t", "CarCount", "BikeCount", "BusCount", "TruckCount", "Total")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(clean_series(readings(spark, data_dir)))


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keyed 15-minute series: one reading per site and time slot."""
    return clean_series(readings(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns read as text and parsed as numbers; non-numbers become null."""
    return readings(spark, data_dir).select(KEY, *[coerce_number(F.col(c).cast("string")).alias(c) for c in COUNTS])


def ts_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, first and last time of each series."""
    return timeseries.extent(series(spark, data_dir), KEY, "t")


def ts_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Total per site over calendar hours, days and weeks (from Monday)."""
    return timeseries.calendar_means(series(spark, data_dir), KEY, "t", "Total", ["hour", "day", "week"])


def bucket_table(s: DataFrame, sizes=(4, 96, 672)) -> DataFrame:
    return timeseries.bucket_rows(s, KEY, "t", BUCKET_SUMS, list(sizes))


def ts_bucket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets of 4, 96 and 672 consecutive records: first time and count sums."""
    return bucket_table(series(spark, data_dir)).select(KEY, F.col("size").cast("int"), "bucket", "first_t", "car", "bike", "bus", "truck", "total")


def hourly(s: DataFrame) -> DataFrame:
    """Totals of buckets of four consecutive records, per site."""
    return bucket_table(s, (4,)).select(KEY, "bucket", "first_t", "total")


def profile_frame(s: DataFrame) -> DataFrame:
    records = s.select(KEY, F.lit(1).alias("size"), F.col("Total").alias("total"))
    buckets = bucket_table(s).select(KEY, F.col("size").cast("int").alias("size"), "total")
    return records.unionByName(buckets)


def ts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, quartiles and 20 bin counts of Total per site at record, hourly,
    daily and weekly bucket sizes."""
    return timeseries.profile_by_size(profile_frame(series(spark, data_dir)), KEY, "size", "total", 20)


def ts_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total shifted by 1 to 4 records within each series."""
    return timeseries.lags(series(spark, data_dir), KEY, "t", "Total", [1, 2, 3, 4])


def ts_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centred autocorrelation of Total at lags 1 to 96."""
    return timeseries.autocorrelation(series(spark, data_dir), KEY, "t", "Total", 96)


def ts_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive decomposition of hourly totals with period 24."""
    h = hourly(series(spark, data_dir))
    return timeseries.decompose(h, KEY, "bucket", "total", 24)


def ts_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of Total in ten equal segments of each series."""
    return timeseries.segment_profile(series(spark, data_dir), KEY, "t", "Total", 10)


def ts_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each hourly series."""
    return forecast.adf_by_key(hourly(series(spark, data_dir)), KEY, "bucket", "total")


def ts_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of Total over 3, 5, 10 and 15 records."""
    return timeseries.trailing_means(series(spark, data_dir), KEY, "t", "Total", [3, 5, 10, 15])


def ts_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second differences of Total."""
    return timeseries.differences(series(spark, data_dir), KEY, "t", "Total")


def ts_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total standardised within each series."""
    return timeseries.standardise(series(spark, data_dir), KEY, "t", "Total")


def ts_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 4 records with the next Total as target, inside each 90/10 split."""
    s = timeseries.split_in_order(series(spark, data_dir), KEY, "t", 0.9)
    return timeseries.sliding_windows(s, KEY, "t", "Total", 4)


def hourly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per site, first 90% of buckets train."""
    return checkpoint(timeseries.split_in_order(hourly(series(spark, data_dir)), KEY, "bucket", 0.9))


def persistence(h: DataFrame) -> DataFrame:
    return forecast.persistence_predictions(h, KEY, "bucket", "total")


def forecast_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous hourly total as the forecast; RMSE, MAE and R2 per site and split."""
    scores = timeseries.regression_scores(persistence(hourly_split(spark, data_dir)), [KEY, "split"])
    return scores.select(KEY, "split", "rmse", "mae", "r2")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R2 and MAPE of the persistence forecast per site and split."""
    scores = timeseries.regression_scores(persistence(hourly_split(spark, data_dir)), [KEY, "split"])
    metrics = ["mse", "rmse", "mae", "r2", "mape"]
    return scores.select(
        KEY, "split", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("s")
    ).select(KEY, "split", "s.metric", "s.value")


def linear_predictions(h: DataFrame, index: str = "bucket") -> DataFrame:
    fit = forecast.linear_fit(h.where(F.col("split") == "train"), KEY, index, "total")
    return h.join(fit, KEY).select(
        KEY, "split", "slope", "intercept", F.col("total").cast("double").alias("actual"),
        (F.col("intercept") + F.col("slope") * F.col(index)).alias("predicted"),
    )


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line on the bucket index fitted on train, scored on both splits."""
    pred = linear_predictions(hourly_split(spark, data_dir))
    scores = timeseries.regression_scores(pred, [KEY, "split"])
    coef = pred.groupBy(KEY).agg(F.first("slope").alias("slope"), F.first("intercept").alias("intercept"))
    return scores.join(coef, KEY).select(KEY, "split", "slope", "intercept", "rmse", "mae", "r2")


def smoothing_scores(h: DataFrame, key: str = KEY) -> DataFrame:
    """Errors of the flat forecast of each series' test part from its final smoothed level, for every alpha."""
    levels = forecast.exp_smoothing_levels(h.where(F.col("split") == "train"), key, "_q_i", "total", ALPHAS)
    test = h.where(F.col("split") == "test").select(key, F.col("total").cast("double").alias("actual"))
    scores = timeseries.regression_scores(test.join(levels, key).withColumn("predicted", F.col("level")), [key, "alpha"])
    return scores.join(levels, [key, "alpha"]).select(key, "alpha", "level", "rmse", "mae", "r2")


def forecast_exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple exponential smoothing with alpha 0.1 to 0.9; the final training
    level forecasts every test bucket."""
    return smoothing_scores(hourly_split(spark, data_dir))


def arima_scores(h: DataFrame, key: str = KEY) -> DataFrame:
    """Errors of the forecast of each series' test part for every ARIMA order."""
    pred = autoregression.arima_forecasts(h, key, "bucket", "total", "split", ARIMA_ORDERS)
    return timeseries.regression_scores(pred, [key, "setting"])


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA forecasts of each site's hourly test totals for a grid of orders, scored."""
    return arima_scores(hourly_split(spark, data_dir))


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, information criteria and residual quartiles of each site's ARIMA models."""
    return autoregression.arima_diagnostics(hourly_split(spark, data_dir), KEY, "bucket", "total", "split", ARIMA_ORDERS)


def forecast_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car, bike, bus and truck counts of each site forecast together from four past hours; their total is scored."""
    hours = timeseries.split_in_order(bucket_table(series(spark, data_dir), (4,)), KEY, "bucket", 0.9)
    pred = autoregression.var_forecasts(hours, KEY, "bucket", ["car", "bike", "bus", "truck"], "split")
    return timeseries.regression_scores(pred, [KEY])


def mlp_forecasts(h: DataFrame, settings: list[perceptron.Setting]) -> DataFrame:
    """Next-value forecasts of one perceptron per setting for all series of ``h`` (site_id, bucket, total, split).

    Returns site_id, split (validate or test), setting, actual and predicted.  The
    last tenth of each training part is for validation: no network learns from it,
    and values are scaled by the mean and deviation of what is before it.
    """
    past = timeseries.split_in_order(h.where(F.col("split") == "train").select(KEY, "bucket", "total"), KEY, "bucket", 0.9)
    past = past.withColumn("split", F.when(F.col("split") == "test", "validate").otherwise("train"))
    parts = past.select(KEY, "bucket", "total", "split").unionByName(h.where(F.col("split") == "test").select(KEY, "bucket", "total", "split"))
    spread = F.stddev_pop("total")
    scales = past.where(F.col("split") == "train").groupBy(KEY).agg(F.avg("total").alias("mean"), F.when(spread > 0, spread).otherwise(1.0).alias("spread"))
    scaled = parts.join(scales, KEY).withColumn("scaled", (F.col("total") - F.col("mean")) / F.col("spread"))
    windows = checkpoint(timeseries.sliding_windows(scaled, KEY, "bucket", "scaled", MLP_WINDOW).join(scales, KEY))
    models = perceptron.fit(windows.where(F.col("split") == "train"), F.col("window"), "target", perceptron.REGRESSOR, settings)
    unseen = windows.where(F.col("split") != "train")
    made = unseen.select("*", F.posexplode(perceptron.predictions(unseen, [models[s] for s in settings], F.col("window"))).alias("place", "made"))
    names = F.array(*[F.lit(str(s)) for s in settings])
    return made.select(
        KEY, "split", F.get(names, "place").alias("setting"), "place",
        *[(F.col(c) * F.col("spread") + F.col("mean")).alias(name) for c, name in (("target", "actual"), ("made", "predicted"))],
    )


def forecast_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of perceptrons that forecast each site's next hourly total, over shapes, rates and epoch limits.

    ``best`` marks the setting with the least error on the site's validation hours.
    """
    scores = timeseries.regression_scores(mlp_forecasts(hourly_split(spark, data_dir), MLP_SETTINGS), [KEY, "split", "setting", "place"])
    validated = scores.where(F.col("split") == "validate").select(KEY, "setting", F.col("rmse").alias("validation_rmse"))
    first = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("validation_rmse").asc_nulls_last(), "place"))
    tested = scores.where(F.col("split") == "test").join(validated, [KEY, "setting"], "left")
    return tested.select(KEY, "setting", "rmse", "mae", "r2", "validation_rmse", (first == 1).alias("best"))


def earlier_forecasts(h: DataFrame) -> DataFrame:
    """The train part of each series cut at earlier forecast starts: ``series`` names site and start.

    Each cut trains on what is before its start and tests on the next tenth.
    """
    past = h.where(F.col("split") == "train")
    cuts = past.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY))).withColumn("_start", F.explode(F.array(*map(F.lit, VALIDATION_TENTHS))))
    place = F.col("_q_i") * 10
    return cuts.where(place < (F.col("_start") + 1) * F.col("_n")).select(
        F.concat_ws(":", KEY, "_start").alias("series"), KEY, "bucket", "total", "_q_i", F.when(place < F.col("_start") * F.col("_n"), "train").otherwise("test").alias("split")
    )


def forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of all smoothing, ARIMA and perceptron settings per site, with the best setting of each family.

    The best setting is that of the least mean error over earlier forecasts within
    the train part; it never sees the test part.
    """
    h = hourly_split(spark, data_dir)
    cuts = checkpoint(earlier_forecasts(h))

    def both(scores, family: str, setting: str) -> DataFrame:
        named = lambda df, *keys: df.select(*keys, F.col(setting).cast("string").alias("setting"), "rmse", "mae", "r2")
        site = F.split_part("series", F.lit(":"), F.lit(1)).cast(dict(h.dtypes)[KEY]).alias(KEY)
        earlier = named(scores(cuts, "series"), site).groupBy(KEY, "setting").agg(F.avg("rmse").alias("validation_rmse"))
        return named(scores(h), KEY).join(earlier, [KEY, "setting"], "left").withColumn("family", F.lit(family))

    place = F.row_number().over(Window.partitionBy(KEY, "family").orderBy(F.col("validation_rmse").asc_nulls_last(), "setting"))
    columns = [KEY, "family", "setting", "rmse", "mae", "r2", "validation_rmse", "best"]
    classic = both(smoothing_scores, "smoothing", "alpha").unionByName(both(arima_scores, "arima", "setting")).withColumn("best", place == 1)
    return classic.select(*columns).unionByName(forecast_mlp(spark, data_dir).withColumn("family", F.lit("perceptron")).select(*columns))


def prepared_series(s: DataFrame) -> DataFrame:
    """Half-hour means of each site, smoothed over 15 rows, split in time and scaled by the site's train rows.

    A site's first 14 half hours have no full window and are left out.
    """
    half_hours = s.groupBy(KEY, F.window("t", "30 minutes").start.alias("t")).agg(F.avg("Total").alias("mean"))
    w = Window.partitionBy(KEY).orderBy("t")
    smoothed = half_hours.select(KEY, "t", F.avg("mean").over(w.rowsBetween(-14, 0)).alias("smoothed"), F.row_number().over(w).alias("_n")).where("_n >= 15")
    parts = timeseries.split_in_order(smoothed.drop("_n"), KEY, "t", 0.9).drop("_q_i")
    trained = F.when(F.col("split") == "train", F.col("smoothed"))
    site = Window.partitionBy(KEY)
    same = F.min(trained).over(site) == F.max(trained).over(site)
    scaled = (F.col("smoothed") - F.avg(trained).over(site)) / F.stddev_pop(trained).over(site)
    return parts.select(KEY, "t", "smoothed", F.when(same, 0.0).when(~same, scaled).alias("scaled"), "split")


def traffic_forecast_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared series of every site; the train and test tables are written and read back."""
    out, folder = checkpoint(prepared_series(traffic_series(spark, data_dir))), job_folder(spark, "traffic_forecast_preparation")
    parts = [spark.read.schema(out.schema).parquet(write_table(out.where(F.col("split") == name), f"{folder}/{name}")) for name in ("train", "test")]
    return parts[0].unionByName(parts[1])


def day_ahead_forecasts(s: DataFrame) -> DataFrame:
    """Half-hour means of each site's last seven days and the coming day, each forecast from what was before it.

    ``s`` is a clean series.  A forecast is the mean of the same half hour on the same
    weekday of earlier weeks, each week counting ``WEEK_FADE`` of the one after it.
    Other weekdays hardly count, but serve where that weekday has no reading; a half
    hour without any reading gets the site's mean.  One aggregate per site and half
    hour serves all eight days.  Days with no reading before them are left out.
    """
    half_hour = (F.hour("t") * 2 + F.floor(F.minute("t") / 30)).cast("int").alias("half_hour")
    means = s.groupBy(KEY, F.to_date("t").alias("day"), half_hour).agg(F.avg("Total").alias("mean"))
    last = s.groupBy(KEY).agg(F.to_date(F.max("t")).alias("last"))
    past = means.join(last, KEY).withColumn("back", F.datediff("last", "day"))

    def sums(ahead: int) -> list[Column]:
        """Weighted sum and weights of all readings before the day ``ahead`` days after the last one."""
        age = F.col("back") + ahead
        weight = F.when(age > 0, F.pow(F.lit(WEEK_FADE), age / 7) * F.when(age % 7 == 0, 1.0).otherwise(OTHER_DAYS))
        return [F.sum(weight * F.col("mean")).alias("total"), F.sum(weight).alias("weight"), F.max(F.when(age == 0, F.col("mean"))).alias("actual")]

    days = range(-6, 2)
    flat = past.groupBy(KEY, "last", "half_hour").agg(*[c.alias(f"{name}_{i}") for i, d in enumerate(days) for name, c in zip(("total", "weight", "actual"), sums(d))])
    every = last.select(KEY, "last", F.explode(F.sequence(F.lit(0), F.lit(47))).alias("half_hour"))
    cells = F.array(*[F.struct(F.lit(d).alias("ahead"), *[F.col(f"{n}_{i}").alias(n) for n in ("total", "weight", "actual")]) for i, d in enumerate(days)])
    rows = every.join(flat, [KEY, "last", "half_hour"], "left").select(KEY, "last", "half_hour", F.inline(cells))
    site_day = Window.partitionBy(KEY, "ahead")
    whole = F.sum("total").over(site_day) / F.sum("weight").over(site_day)
    start = F.date_add("last", F.col("ahead")).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("half_hour") * 30)
    return rows.select(KEY, start.alias("t"), "actual", F.coalesce(F.col("total") / F.col("weight"), whole).alias("forecast"), "ahead").where("forecast is not null")


def traffic_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coming day of every site by half hours, and how such forecasts did on its last seven days.

    The coming day's forecasts are written as a table.
    """
    out = checkpoint(day_ahead_forecasts(traffic_series(spark, data_dir)))
    write_table(out.where("ahead = 1").select(KEY, "t", "forecast"), job_folder(spark, "traffic_day_ahead") + "/coming_day")
    return out.drop("ahead")


def preparation_candidates(s: DataFrame) -> DataFrame:
    """Candidate series per site: record or hourly level, trailing mean of 10 or
    15 or none, differencing 0, 1 or 2; records re-numbered after nulls drop.

    Returns the place ``_i``, value ``v``, value before it and 90/10 split of every
    record of every candidate.  All candidates of a level are read off one sorted
    row per record, so no task sorts more than the series themselves.
    """
    records = timeseries.positions(s, KEY, "t", "_o").select(
        KEY, "_o", F.col("Total").cast("double").alias("v"), F.lit("record").alias("agg")
    )
    hours = hourly(s).select(KEY, F.col("bucket").alias("_o"), F.col("total").cast("double").alias("v"), F.lit("hourly").alias("agg"))
    w = Window.partitionBy(KEY, "agg").orderBy("_o")
    n = F.row_number().over(w)
    windows = records.unionByName(hours).select(
        KEY, "agg", "_o", n.alias("_n"), F.count(F.lit(1)).over(Window.partitionBy(KEY, "agg")).alias("_all"),
        *[F.when(n >= size, F.avg("v").over(w.rowsBetween(1 - size, 0))).alias(f"s{size}") for size in (10, 15)], F.col("v").alias("s1"),
    )
    sizes = (10, 15, 1)
    rows = save_columns(windows.select(
        KEY, "agg", "_n", "_all", *[(F.lag(f"s{size}", k).over(w) if k else F.col(f"s{size}")).alias(f"s{size}_{k}") for size in sizes for k in range(4)]
    ))
    cells = []
    for size in sizes:
        v = [F.col(f"s{size}_{k}") for k in range(4)]
        values = [v[:2], [v[0] - v[1], v[1] - v[2]], [v[0] - 2 * v[1] + v[2], v[1] - 2 * v[2] + v[3]]]
        for diff, (now, before) in enumerate(values):
            missing = size - 1 + diff  # records at the start that the candidate has no value for
            place, length = F.col("_n") - 1 - missing, F.col("_all") - missing
            name = F.concat("agg", F.lit(f"|smooth={size if size > 1 else 'none'}|diff={diff}"))
            split = F.when(place < F.floor(0.9 * length), "train").otherwise("test")
            cells.append(F.struct(name.alias("candidate"), place.alias("_i"), now.alias("v"), before.alias("before"), split.alias("split")))
    return rows.select(KEY, F.inline(F.array(*cells))).where("v is not null")


CANDIDATE_ORDER = [
    f"{a}|smooth={s}|diff={d}" for a in ("record", "hourly") for s in ("10", "15", "none") for d in (0, 1, 2)
]


def ts_preparation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R2 of persistence and linear forecasts for every preparation
    candidate of every series, with the best candidate per site and model."""
    staged = preparation_candidates(series(spark, data_dir))
    grp = [KEY, "candidate"]
    pers = staged.select(*grp, "split", F.col("v").alias("actual"), F.col("before").alias("predicted")).where(F.col("predicted").isNotNull())
    fit = staged.where(F.col("split") == "train").groupBy(*grp).agg(F.regr_slope("v", "_i").alias("b"), F.regr_intercept("v", "_i").alias("a"))
    lin = staged.join(fit, grp).select(*grp, "split", F.col("v").alias("actual"), (F.col("a") + F.col("b") * F.col("_i")).alias("predicted"))
    scored = timeseries.regression_scores(pers.where(F.col("split") == "test"), grp).select(*grp, F.lit("persistence").alias("model"), "r2").unionByName(
        timeseries.regression_scores(lin.where(F.col("split") == "test"), grp).select(*grp, F.lit("linear").alias("model"), "r2")
    )
    order = F.create_map(*[x for i, c in enumerate(CANDIDATE_ORDER) for x in (F.lit(c), F.lit(i))])
    wb = Window.partitionBy(KEY, "model").orderBy(F.col("r2").desc_nulls_last(), F.element_at(order, F.col("candidate")))
    return scored.withColumn("best", F.row_number().over(wb) == 1).select(KEY, "candidate", "model", "r2", "best")


def traffic_granularity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole traffic profiling job: raw readings read with a declared schema,
    the extent and bucket tables written, and per (site, size) the count, mean
    and maximum of bucket totals."""
    s = checkpoint(clean_series(readings(spark, data_dir, declared=True)))
    folder = job_folder(spark, "traffic_granularity_profile")
    write_table(timeseries.extent(s, KEY, "t"), folder + "/extent")
    write_table(bucket_table(s), folder + "/buckets", partition_by=["size"])
    buckets = spark.read.parquet(folder + "/buckets").select(KEY, F.col("size").cast("int"), "total")
    records = s.select(KEY, F.lit(1).alias("size"), F.col("Total").alias("total"))
    frame = records.unionByName(buckets)
    return frame.groupBy(KEY, "size").agg(
        F.count("total").alias("cnt"), F.avg("total").cast("double").alias("mean"), F.max("total").cast("double").alias("max")
    )
