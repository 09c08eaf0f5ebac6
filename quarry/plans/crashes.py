"""Jobs over the crash reports table.

The class target is ``crash_type``; ``INJURY AND / OR TOW DUE TO CRASH`` is the
positive class.  ``UNKNOWN`` marks missing text values.  Fitted steps learn
from crashes dated before 2022 (the training period) and apply to all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import date_parts as date_part_columns
from quarry.functions.dates import parse_crash_date
from quarry.functions.hierarchies import first_keyword_rule
from quarry.operators import encode, impute, outliers, profile, sampling, scale
from quarry.operators.ordering import global_rank
from quarry.session import checkpoint
from quarry.sources import load_table

TARGET = "crash_type"
INJURY = "INJURY AND / OR TOW DUE TO CRASH"
NO_INJURY = "NO INJURY / DRIVE AWAY"
TRAIN_BEFORE = "2022-01-01 00:00:00"
SEED = 42

# Fixed ranks of the ordered crash variables (text trimmed and upper-cased).
INTERSECTION_RANKS = {"N": 0, "Y": 1}
LIGHTING_RANKS = {"DAYLIGHT": 1, "DAWN": 2, "DUSK": 3, "DARKNESS, LIGHTED ROAD": 4, "DARKNESS": 5}
DAMAGE_RANKS = {"$500 OR LESS": 1, "$501 - $1,500": 2, "OVER $1,500": 3}
SURFACE_RANKS = {"OTHER": 0, "DRY": 1, "SAND, MUD, DIRT": 2, "WET": 3, "SNOW OR SLUSH": 4, "ICE": 5}
DEFECT_RANKS = {"OTHER": 0, "NO DEFECTS": 1, "WORN SURFACE": 2, "SHOULDER DEFECT": 3, "RUT, HOLES": 4, "DEBRIS ON ROADWAY": 5}
TARGET_RANKS = {NO_INJURY: 0, INJURY: 1}

# Primary-cause families: the first family with a keyword contained in the
# upper-cased cause wins; anything else is Other.
CAUSE_FAMILIES = [
    ("Distracted", ["PHONE", "TEXTING", "DISTRACTION", "ELECTRONIC"]),
    ("Sign_Signal_Violation", ["DISREGARDING", "STOP SIGN", "YIELD", "RED LIGHT"]),
    ("Speed_Aggressive", ["SPEED", "FOLLOWING", "ERRATIC", "RECKLESS"]),
    ("Impairment", ["ALCOHOL", "DRINKING", "DRUGS", "PHYSICAL"]),
    ("Improper_Maneuver", ["IMPROPER", "WRONG SIDE", "TURNING"]),
    ("External_Factor", ["ANIMAL", "WEATHER", "VISION", "ROAD", "OBSTRUCTED"]),
]

LEAKING = [
    "most_severe_injury",
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
    "injuries_no_indication",
]

PAIR_FEATURES = ["num_units", "crash_hour", "crash_day_of_week", "crash_month", "damage", "lighting"]


def crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crashes")


def category_columns(df: DataFrame) -> list[str]:
    """Text variables: every string column but the id, the date text and the target."""
    return [c for c in profile.string_columns(df) if c not in ("crash_record_id", "crash_date", TARGET)]


def is_training(df: DataFrame) -> Column:
    return parse_crash_date(F.col("crash_date")) < F.lit(TRAIN_BEFORE).cast("timestamp_ntz")


def injury_flag() -> Column:
    return (F.col(TARGET) == F.lit(INJURY)).cast("int")


# ---------------------------------------------------------------- profiling


def class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of injury crashes within each category of each text variable."""
    df = crashes(spark, data_dir)
    return profile.class_rates(df, TARGET, INJURY, category_columns(df))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every symbolic and binary crash column."""
    df = crashes(spark, data_dir)
    cols = [c for c in profile.string_columns(df) if c not in ("crash_record_id", "crash_date")]
    return profile.value_counts(df, cols)


def sparsity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells of a 10 x 10 grid for each pair of numeric crash columns, per class."""
    df = crashes(spark, data_dir)
    return profile.sparsity_grid(df, profile.numeric_columns(df), TARGET, 10)


def cause_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash count and injury share per primary-cause family."""
    df = crashes(spark, data_dir)
    family = first_keyword_rule(F.col("prim_contributory_cause"), CAUSE_FAMILIES, "Other")
    return (
        df.select(family.alias("family"), F.when(F.col(TARGET).isNotNull(), injury_flag()).alias("_inj"))
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("crashes"), F.avg("_inj").cast("double").alias("injury_share"))
    )


def granularity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts at each level of the date hierarchy and of the crash-type
    and cause properties, each level counted on its own."""
    df = crashes(spark, data_dir)
    ts = parse_crash_date(F.col("crash_date"))
    levels = df.select(
        F.date_format(ts, "yyyy").alias("year"),
        F.concat(F.date_format(ts, "yyyy"), F.lit("-Q"), F.quarter(ts).cast("string")).alias("quarter"),
        F.date_format(ts, "yyyy-MM").alias("month"),
        F.date_format(ts, "yyyy-MM-dd").alias("day"),
        "first_crash_type",
        "prim_contributory_cause",
    )
    return profile.value_counts_with_nulls(levels, levels.columns, "level")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month and day of month of every crash date."""
    ts = parse_crash_date(F.col("crash_date"))
    return crashes(spark, data_dir).select(
        "crash_record_id", ts.alias("crash_ts"), *date_part_columns(ts, "crash_date")
    )


# ---------------------------------------------------------------- cleaning and encoding


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows where any text column is exactly UNKNOWN; nulls never drop a row."""
    df = crashes(spark, data_dir)
    hit = F.lit(False)
    for c in profile.string_columns(df):
        hit = hit | F.coalesce(F.col(c) == F.lit("UNKNOWN"), F.lit(False))
    return df.where(~hit)


def alignment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road alignment text split into curvature and grade codes."""
    curvature, grade = encode.split_compound(F.col("alignment"))
    return crashes(spark, data_dir).select(
        "crash_record_id", "alignment", curvature.alias("alignment_curvature"), grade.alias("alignment_grade")
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed ranks of intersection, lighting, damage, surface, defect and target text."""
    return crashes(spark, data_dir).select(
        "crash_record_id",
        encode.ordinal(F.col("intersection_related_i"), INTERSECTION_RANKS).alias("intersection"),
        encode.ordinal(F.col("lighting_condition"), LIGHTING_RANKS).alias("lighting"),
        encode.ordinal(F.col("damage"), DAMAGE_RANKS).alias("damage"),
        encode.ordinal(F.col("roadway_surface_cond"), SURFACE_RANKS).alias("surface"),
        encode.ordinal(F.col("road_defect"), DEFECT_RANKS).alias("defect"),
        encode.ordinal(F.col(TARGET), TARGET_RANKS).alias("target"),
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per weather value seen in training crashes, in long form."""
    df = crashes(spark, data_dir)
    cats = encode.one_hot_categories(df.where(is_training(df)), "weather_condition")
    if not cats:
        return spark.createDataFrame([], "crash_record_id string, category string, is_set boolean")
    pairs = F.array(
        *[
            F.struct(F.lit(v).alias("category"), F.coalesce(F.col("weather_condition") == F.lit(v), F.lit(False)).alias("is_set"))
            for v in cats
        ]
    )
    return df.select("crash_record_id", F.explode(pairs).alias("p")).select("crash_record_id", "p.category", "p.is_set")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """First crash type replaced by its training share of injury crashes (2 decimals)."""
    df = crashes(spark, data_dir)
    train = df.where(is_training(df) & F.col(TARGET).isNotNull())
    shares = encode.target_shares(train, "first_crash_type", injury_flag())
    return df.select("crash_record_id", "first_crash_type").join(shares, "first_crash_type", "left").select(
        "crash_record_id", "first_crash_type", "first_crash_type_share"
    )


def cyclic_encode_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour, weekday and month scaled by their training maxima."""
    df = crashes(spark, data_dir)
    cols = ["crash_hour", "crash_day_of_week", "crash_month"]
    maxima = encode.fit_maxima(df.where(is_training(df)), cols)
    return df.select("crash_record_id", *[x for c in cols for x in encode.cyclic_by_max(F.col(c), maxima[c], c, 6)])


def impute_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (null or UNKNOWN) filled with the training mean (numbers)
    or most frequent value (text); id and date are never filled."""
    df = crashes(spark, data_dir)
    cols = [c for c in df.columns if c not in ("crash_record_id", "crash_date")]
    fitted = impute.fit_frequent(df.where(is_training(df)), cols)
    return impute.fill_values(df, fitted)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crashes forced onto the one-hot training columns, in long form.

    Both periods are one-hot encoded on the weather text as stored; the test
    frame takes exactly the training columns in training order with the
    target last: columns it lacks are 0, columns only it has are dropped.
    """
    df = crashes(spark, data_dir)
    train, test = df.where(is_training(df)), df.where(~F.coalesce(is_training(df), F.lit(False)))
    train_cats = encode.one_hot_categories(train, "weather_condition")
    test_cats = set(encode.one_hot_categories(test, "weather_condition"))
    base = [c for c in df.columns if c not in ("crash_record_id", "weather_condition", TARGET)]
    columns = [(c, F.col(c).cast("string")) for c in base]
    for v in train_cats:
        flag = F.coalesce((F.col("weather_condition") == F.lit(v)).cast("int"), F.lit(0)) if v in test_cats else F.lit(0)
        columns.append((f"weather_condition_{v}", flag.cast("string")))
    columns.append((TARGET, F.col(TARGET).cast("string")))
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), e.alias("value")) for n, e in columns])
    return test.select("crash_record_id", F.explode(pairs).alias("p")).select("crash_record_id", "p.column_name", "p.value")


def baseline_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaking columns dropped, target coded in string order, numeric columns
    kept, rows with nulls dropped; fails when fewer than two classes remain."""
    df = crashes(spark, data_dir).drop(*LEAKING)
    model = encode.fit_label_codes(df, [TARGET])
    coded = encode.label_encode(df, model, [TARGET], ["target"])
    keep = ["num_units", "crash_hour", "crash_day_of_week", "crash_month", "target"]
    out = coded.where(F.col("target") >= 0).select(*[F.col(c).cast("int") for c in keep]).na.drop()
    classes = out.select("target").distinct().limit(2).count()
    if classes < 2:
        raise ValueError("baseline cleaning left fewer than two classes")
    return out


# ---------------------------------------------------------------- sampling and splits


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded permutation of all crash rows with a 0-based position."""
    return sampling.shuffle_rows(crashes(spark, data_dir), SEED).select("position", "crash_record_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 70/30 hold-out of crashes by crash type."""
    df = crashes(spark, data_dir).where(F.col(TARGET).isNotNull())
    return sampling.stratified_split(df, F.col(TARGET), 0.7, SEED).select("crash_record_id", TARGET, "split")


def distinct_dated(df: DataFrame) -> DataFrame:
    """One row per crash id (copies are identical) with a parsable date."""
    return df.dropDuplicates(["crash_record_id"]).withColumn("crash_ts", parse_crash_date(F.col("crash_date"))).where(
        F.col("crash_ts").isNotNull()
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 70% of crashes by date (then id) train, the rest test."""
    df = distinct_dated(crashes(spark, data_dir))
    return sampling.temporal_split(df, ["crash_ts", "crash_record_id"], 0.7).select("crash_record_id", "crash_ts", "split")


# ---------------------------------------------------------------- the prepared model pair


def pair_features(df: DataFrame) -> list[Column]:
    return [
        F.col("num_units").cast("double").alias("num_units"),
        F.col("crash_hour").cast("double").alias("crash_hour"),
        F.col("crash_day_of_week").cast("double").alias("crash_day_of_week"),
        F.col("crash_month").cast("double").alias("crash_month"),
        encode.ordinal(F.col("damage"), DAMAGE_RANKS).cast("double").alias("damage"),
        encode.ordinal(F.col("lighting_condition"), LIGHTING_RANKS).cast("double").alias("lighting"),
    ]


def pair_with_nulls(df: DataFrame) -> DataFrame:
    """Distinct dated crashes with the six model features (possibly null),
    the 0/1 target and the 70/30 time split.

    Texts become numbers before copies are dropped, so they are not shuffled."""
    coded = df.select(
        "crash_record_id",
        parse_crash_date(F.col("crash_date")).alias("crash_ts"),
        *pair_features(df),
        encode.ordinal(F.col(TARGET), TARGET_RANKS).alias("target"),
    )
    return coded.dropDuplicates(["crash_record_id"]).where(F.col("crash_ts").isNotNull() & F.col("target").isNotNull())


def model_pair(df: DataFrame) -> DataFrame:
    """The prepared crash pair: complete rows, split 70/30 in time order."""
    base = pair_with_nulls(df).na.drop(subset=PAIR_FEATURES)
    split = sampling.temporal_split(base, ["crash_ts", "crash_record_id"], 0.7)
    return split.select("crash_record_id", "crash_ts", *PAIR_FEATURES, F.col("target").cast("int"), "split")


def prepared_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared pair, checkpointed: every classifier and study reads it."""
    return checkpoint(model_pair(crashes(spark, data_dir)))


def crash_model_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared crash train/test pair used by the classifiers and studies."""
    return model_pair(crashes(spark, data_dir))


def standardised_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = prepared_pair(spark, data_dir)
    fitted = scale.fit_standard(pair.where(F.col("split") == "train"), PAIR_FEATURES)
    return checkpoint(scale.apply_standard(pair, fitted))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair standardised with training mean and population deviation."""
    pair = prepared_pair(spark, data_dir)
    fitted = scale.fit_standard(pair.where(F.col("split") == "train"), PAIR_FEATURES)
    return scale.apply_standard(pair, fitted).drop("crash_ts")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing feature of the pair (before the null-row drop) filled with
    the training mode of its column (ties: smallest)."""
    base = pair_with_nulls(crashes(spark, data_dir))
    split = sampling.temporal_split(base, ["crash_ts", "crash_record_id"], 0.7)
    split = checkpoint(split)
    modes = impute.fit_modes(split.where(F.col("split") == "train"), PAIR_FEATURES, "double")
    filled = split.na.fill({c: float(v) for c, v in modes.items() if v is not None})
    return filled.select("crash_record_id", "num_units", "damage", "lighting", "split")


def zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose absolute z-score is below 3 in every feature."""
    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    return outliers.zscore_filter(train, PAIR_FEATURES, 3.0).select(
        "crash_record_id", "num_units", "crash_hour", "damage", "target"
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class of the training rows cut to the minority count."""
    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    return sampling.undersample(train, "target", SEED, key=["crash_record_id"]).select("crash_record_id", "target")


def low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each min-max scaled training feature, ranked, with
    those below 0.01 marked dropped."""
    from quarry.operators import select

    train = prepared_pair(spark, data_dir).where(F.col("split") == "train")
    scaled = scale.apply_minmax(train, scale.fit_minmax(train, PAIR_FEATURES))
    return select.low_variance(scaled, PAIR_FEATURES, 0.01, ddof=1)
