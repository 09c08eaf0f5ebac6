"""Jobs over the flight records table.

The class target is ``Cancelled``, a free-text boolean token read with
``binary_flag``.  The flight table has no key, so repeated identical rows are
separate candidates wherever rows are sampled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import wide_hash
from quarry.functions.cyclic import period_angle, sin_cos
from quarry.functions.hierarchies import lookup, right_closed_bin
from quarry.functions.hashing import seeded_uniform
from quarry.functions.tokens import binary_flag
from quarry.operators import encode, impute, outliers, profile, sampling, scale
from quarry.operators.correlation import correlation_matrix as correlation_frame
from quarry.session import checkpoint, job_folder, save_columns
from quarry.sources import load_table, write_table

SEED = 42
PAIR_FEATURES = ["CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "DistanceGroup", "Month", "DayofMonth", "DayOfWeek"]
DELAY_TAXI = ["DepDelay", "TaxiOut", "TaxiIn", "AirTime"]
CLOCKS = ["CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", "WheelsOff", "WheelsOn"]

# The modelling columns kept from raw flights, in output order.
MODEL_COLUMNS = [
    "FlightDate", "Cancelled", "CRSDepTime", "CRSElapsedTime", "Distance", "Quarter", "Month",
    "DayofMonth", "DayOfWeek", "Marketing_Airline_Network", "Operated_or_Branded_Code_Share_Partners",
    "Operating_Airline", "Tail_Number", "OriginAirportID", "OriginCityMarketID", "OriginState",
    "DestAirportID", "DestCityMarketID", "DestState", "DepTimeBlk", "CRSArrTime", "ArrTimeBlk", "DistanceGroup",
]

# Right-closed bin edges of departure delay, distance and air time.
DEP_DELAY_EDGES = [0, 15, 30, 60, 120]
DISTANCE_EDGES = [250, 500, 1000, 1500, 2500]
AIR_TIME_EDGES = [60, 90, 120, 180, 240, 360]

# Census regions of two-letter state codes (Territory for PR, VI, TT).
REGION_STATES = {
    "Northeast": "CT ME MA NH RI VT NJ NY PA",
    "Midwest": "IL IN MI OH WI IA KS MN MO NE ND SD",
    "South": "DE FL GA MD NC SC VA WV AL KY MS TN AR LA OK TX",
    "West": "AZ CO ID MT NV NM UT WY AK CA HI OR WA",
    "Territory": "PR VI TT",
}
# Coastal states; every other value is Interior.
COAST_STATES = {
    "East Coast": "ME NH MA RI CT NY NJ DE MD VA NC SC GA FL",
    "West Coast": "WA OR CA AK HI",
}

# Arrival-side columns dropped and departure-side columns zero-filled by the
# first missing-value approach.
ARRIVAL_COLUMNS = ["ArrTime", "ArrDelayMinutes", "ArrDelay", "ArrDel15", "ArrivalDelayGroups", "AirTime", "ActualElapsedTime", "WheelsOn", "TaxiIn"]
DEPARTURE_ZERO_FILL = ["DepTime", "DepDelayMinutes", "DepDelay", "DepDel15", "DepartureDelayGroups", "TaxiOut", "WheelsOff"]


def flights(spark: SparkSession, data_dir: str, declared: bool = False) -> DataFrame:
    return load_table(spark, data_dir, "flights", declared)


def cancelled_flag() -> Column:
    return binary_flag(F.col("Cancelled"))


def _state_map(groups: dict[str, str]) -> dict[str, str]:
    return {s: name for name, states in groups.items() for s in states.split()}


def is_training_month() -> Column:
    return F.col("Month").between(1, 4)


# ---------------------------------------------------------------- tokens and encodings


def to_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and Diverted tokens read as 0/1."""
    return flights(spark, data_dir).select(
        "Cancelled", "Diverted", binary_flag(F.col("Cancelled")).alias("cancelled_flag"), binary_flag(F.col("Diverted")).alias("diverted_flag")
    )


def cyclic_encode_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of quarter, month, weekday and day of month by fixed periods."""
    periods = [("Quarter", 4), ("Month", 12), ("DayOfWeek", 7), ("DayofMonth", 31)]
    return flights(spark, data_dir).select(*[x for c, p in periods for x in sin_cos(period_angle(F.col(c), p), c)])


def clock_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the minute of day of every HHMM clock column."""
    df = flights(spark, data_dir)
    return df.select(*encode.clock_encode(df, CLOCKS))


def time_block_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival time blocks ranked by start time, with period-19 terms."""
    df = flights(spark, data_dir)
    ranks = encode.time_block_ranks(df, ["DepTimeBlk", "ArrTimeBlk"])
    coded = df.select("DepTimeBlk", "ArrTimeBlk")
    for text, name in (("DepTimeBlk", "dep_block"), ("ArrTimeBlk", "arr_block")):
        coded = coded.join(ranks.select(F.col("block").alias(text), F.col("rank").alias(name)), text, "left")
    return coded.select(
        "DepTimeBlk", "ArrTimeBlk", "dep_block", "arr_block",
        *encode.block_terms(F.col("dep_block"), "dep_block"), *encode.block_terms(F.col("arr_block"), "arr_block"),
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail number and operating airline coded in string order, fitted on months 1-4."""
    df = flights(spark, data_dir)
    model = encode.fit_label_codes(df.where(is_training_month()), ["Tail_Number", "Operating_Airline"])
    coded = encode.label_encode(df, model, ["Tail_Number", "Operating_Airline"], ["tail_code", "operating_code"])
    return coded.select("Month", "Tail_Number", "Operating_Airline", "tail_code", "operating_code")


def shared_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination airports share one dictionary, city markets another."""
    df = flights(spark, data_dir)
    train = df.where(is_training_month())
    airports = encode.fit_shared_codes(train, ["OriginAirportID", "DestAirportID"], "airport")
    markets = encode.fit_shared_codes(train, ["OriginCityMarketID", "DestCityMarketID"], "market")
    out = df.select("OriginAirportID", "DestAirportID", "OriginCityMarketID", "DestCityMarketID")
    out = encode.apply_codes(out, airports.labels, "OriginAirportID", "origin_airport_code")
    out = encode.apply_codes(out, airports.labels, "DestAirportID", "dest_airport_code")
    out = encode.apply_codes(out, markets.labels, "OriginCityMarketID", "origin_market_code")
    out = encode.apply_codes(out, markets.labels, "DestCityMarketID", "dest_market_code")
    return out.select("OriginAirportID", "DestAirportID", "origin_airport_code", "dest_airport_code", "origin_market_code", "dest_market_code")


def delay_distance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay, distance and air time in fixed right-closed bins."""
    return flights(spark, data_dir).select(
        "DepDelay", "Distance", "AirTime",
        right_closed_bin(F.col("DepDelay"), DEP_DELAY_EDGES).alias("dep_delay_bin"),
        right_closed_bin(F.col("Distance"), DISTANCE_EDGES).alias("distance_bin"),
        right_closed_bin(F.col("AirTime"), AIR_TIME_EDGES).alias("air_time_bin"),
    )


def state_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per origin census region and coast."""
    df = flights(spark, data_dir)
    region = lookup(F.col("OriginState"), _state_map(REGION_STATES), "Other")
    coast = lookup(F.col("OriginState"), _state_map(COAST_STATES), "Interior")
    return df.groupBy(region.alias("origin_region"), coast.alias("origin_coast")).agg(F.count(F.lit(1)).alias("flights"))


# ---------------------------------------------------------------- profiling


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute pairwise-complete Pearson correlation of all numeric columns."""
    df = flights(spark, data_dir)
    return correlation_frame(df, profile.numeric_columns(df))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    return profile.summary_stats(flights(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the delay, taxi, air-time, distance and elapsed columns."""
    cols = ["DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "AirTime", "Distance", "CRSElapsedTime"]
    return profile.boxplot_stats(flights(spark, data_dir), cols)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and outlier counts of every numeric column by the 2-std and 1.5-IQR rules."""
    df = flights(spark, data_dir)
    return profile.outlier_counts(df, profile.numeric_columns(df))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin equal-width histograms of delays, distance and air time."""
    return profile.histogram(flights(spark, data_dir), ["DepDelay", "ArrDelay", "Distance", "AirTime"], 20)


def fit_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal, exponential and log-normal fits of distance and scheduled elapsed time."""
    return profile.fit_distributions(flights(spark, data_dir), ["Distance", "CRSElapsedTime"])


# ---------------------------------------------------------------- missing values and outliers


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without any null or NaN (axis rows) and the columns without nulls
    (axis columns)."""
    df = flights(spark, data_dir)
    rows = df.agg(F.count_if(impute.complete_rows(df)).alias("kept_rows")).select(
        F.lit("rows").alias("axis"), F.lit(None).cast("string").alias("column_name"), "kept_rows"
    )
    nulls = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    cols = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])).alias("s"), "_n"
    ).where(F.col("s.nulls") == 0).select(F.lit("columns").alias("axis"), F.col("s.column_name").alias("column_name"), F.col("_n").alias("kept_rows"))
    return rows.unionByName(cols)


def drop_missing_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns at least 10% filled, then rows filled in at least half of the
    original columns."""
    return impute.drop_missing_by_threshold(flights(spark, data_dir), 0.1, 0.5)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls filled by type: -1 for numbers (NaN too), NA for text."""
    return impute.impute_constant(flights(spark, data_dir), -1, "NA", False)


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights outside the interquartile bounds of any delay or taxi column dropped."""
    df = flights(spark, data_dir)
    return outliers.drop_outliers(df, outliers.fit_bounds(df, DELAY_TAXI, "iqr", 1.5)).select(*DELAY_TAXI)


def truncate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and taxi values clamped to mean +- 2 sample standard deviations."""
    df = flights(spark, data_dir)
    return outliers.truncate_outliers(df, outliers.fit_bounds(df, DELAY_TAXI, "std", 2.0)).select(*DELAY_TAXI)


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and taxi values outside the interquartile bounds replaced by the median."""
    return outliers.replace_outliers(flights(spark, data_dir), DELAY_TAXI, 1.5).select(*DELAY_TAXI)


def scale_maxabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay, taxi, air-time and distance shifted by the overall minimum and
    divided by their largest absolute values."""
    cols = ["DepDelay", "TaxiOut", "AirTime", "Distance"]
    return scale.scale_maxabs(flights(spark, data_dir).select(*cols), cols)


def missing_values_first_approach(df: DataFrame) -> DataFrame:
    dropped = df.drop(*ARRIVAL_COLUMNS)
    fills = {c: 0.0 for c in DEPARTURE_ZERO_FILL if c in dropped.columns}
    if "Tail_Number" in dropped.columns:
        fills["Tail_Number"] = "0"
    filled = dropped.na.fill(fills)
    return impute.drop_missing_by_threshold(filled, 0.7, 0.9)


def flights_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First missing-value approach: arrival columns dropped, departure columns
    zero-filled, sparse columns then sparse rows dropped; written, then read back."""
    out = missing_values_first_approach(flights(spark, data_dir))
    path = write_table(out, job_folder(spark, "flights_missing_values") + "/filled")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sampling and splits


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of exactly 500,000 flights (all when fewer)."""
    return sampling.sample_rows(flights(spark, data_dir), 500000, SEED)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% sample keeping the share of each Cancelled class."""
    df = flights(spark, data_dir)
    return sampling.stratified_sample(df, cancelled_flag(), 0.1, SEED).select("Cancelled", cancelled_flag().alias("cancelled_flag"))


def balanced_split(df: DataFrame, keep_negative: float = 0.4, train_fraction: float = 0.7) -> DataFrame:
    """All cancelled flights and round(keep_negative * n0) of the others, then a
    per-class round(train_fraction * n_c) train split."""
    import math

    cand = checkpoint(
        sampling.candidate_rows(df)
        .withColumn("target", cancelled_flag())
        .withColumn("_q_u", seeded_uniform(SEED, F.col("_q_key"), F.col("_q_copy")))
    )
    counts = sampling.class_counts(cand, F.col("target"))
    quotas = {k: (v if k == "1" else int(math.floor(keep_negative * v + 0.5))) for k, v in counts.items()}
    kept = sampling.quota_flag(cand, "_q_u", ["_q_key", "_q_copy"], quotas, F.col("target")).where("_q_in").drop("_q_in", "_q_u")
    split = sampling.per_class_split(kept, F.col("target"), train_fraction, SEED)
    return split.drop("_q_key", "_q_copy")


def flights_balanced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights plus 40% of the others, split 70/30 per class; the
    train and test tables are written and read back."""
    out = checkpoint(balanced_split(flights(spark, data_dir)))
    folder = job_folder(spark, "flights_balanced_split")
    write_table(out.where(F.col("split") == "train"), folder + "/train")
    write_table(out.where(F.col("split") == "test"), folder + "/test")
    return spark.read.parquet(folder + "/train").unionByName(spark.read.parquet(folder + "/test"))


def column_dropper(df: DataFrame, keep: list[str]) -> PipelineModel:
    """Fitted column dropper: the listed columns present in ``df``, in order."""
    present = [c for c in keep if c in df.columns]
    select = SQLTransformer(statement="SELECT " + ", ".join(f"`{c}`" for c in present) + " FROM __THIS__")
    return PipelineModel([select])


def flights_variable_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights reduced to the 23 modelling columns; the fitted dropper is
    saved, reloaded and applied, and the reduced table written."""
    df = flights(spark, data_dir)
    folder = job_folder(spark, "flights_variable_drop")
    column_dropper(df, MODEL_COLUMNS).write().overwrite().save(folder + "/dropper")
    reduced = PipelineModel.load(folder + "/dropper").transform(df)
    path = write_table(reduced, folder + "/reduced")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- the prepared model pair


def distinct_flights(df: DataFrame, *columns: Column) -> DataFrame:
    """``row_id`` and the given columns of each distinct flight.  Flights are told
    apart by a wide hash of all their cells, so only these columns are shuffled."""
    row = wide_hash(*[F.col(c) for c in df.columns])
    return df.select(row["a"].alias("row_id"), row["b"].alias("_q_b"), *columns).distinct().drop("_q_b")


def model_pair(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Distinct flights with the eight numeric features, the Cancelled target and
    a month split (train months 1-4).  Rows that lack a feature are dropped
    unless ``keep_missing``."""
    pair = distinct_flights(
        df,
        *[F.col(c).cast("double").alias(c) for c in PAIR_FEATURES],
        cancelled_flag().alias("target"),
    ).withColumn("split", F.when(F.col("Month") <= 4, "train").otherwise("test"))
    return pair if keep_missing else pair.na.drop(subset=PAIR_FEATURES)


def training_targets(df: DataFrame) -> DataFrame:
    """``row_id`` and ``target`` of the training rows of ``model_pair``.

    Rows are chosen before repeated flights are dropped, so no feature is shuffled or stored.
    """
    values = [F.col(c).cast("double") for c in PAIR_FEATURES]
    lacking = F.greatest(*[(v.isNull() | F.isnan(v)).cast("int") for v in values])
    return distinct_flights(df.where((F.col("Month").cast("double") <= 4) & (lacking == 0)), cancelled_flag().alias("target"))


def flight_model_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared flight train/test pair used by the classifiers and selectors."""
    return model_pair(flights(spark, data_dir))


def prepared_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_columns(model_pair(flights(spark, data_dir)))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair scaled to [0, 1] by training minimum and maximum."""
    pair = prepared_pair(spark, data_dir)
    return scale.apply_minmax(pair, scale.fit_minmax(pair.where(F.col("split") == "train"), PAIR_FEATURES))


def redundant_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped for correlation above 0.75 with an earlier feature."""
    from quarry.operators import select

    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    rows = select.redundant_by_order(train, PAIR_FEATURES, 0.75)
    return spark.createDataFrame(rows, "feature string, dropped boolean")


def redundant_by_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped as partners of a feature with more than one partner."""
    from quarry.operators import select

    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    rows = select.redundant_by_partners(train, PAIR_FEATURES, 0.9)
    return spark.createDataFrame(rows, "feature string, partners int, dropped boolean")


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by ANOVA F against the target; the best half kept."""
    from quarry.operators import select

    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    rows = select.select_k_best(train, PAIR_FEATURES, "target")
    return spark.createDataFrame(rows, "feature string, f_stat double, rank int, kept boolean")


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training minority class redrawn with replacement up to the majority count."""
    train = save_columns(training_targets(flights(spark, data_dir)))
    return sampling.oversample(train, "target", "row_id", SEED).select("row_id", "target")
