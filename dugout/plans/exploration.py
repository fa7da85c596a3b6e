"""Exploration and feature preparation over batter-game facts and the model frame:
context means, summaries, encodings, scalings, fills, correlations, chart
data, samples and splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.scalars import hot_cold, temp_bucket
from dugout.operators import features, stats
from dugout.operators.design import build_design
from dugout.plans import batting
from dugout.sources import tables

KEY = ["bat_id", "game_id"]
SCALED = ["woba10", "iso10", "temp_park_ct"]
CORRELATED = ["fantasypoints", "woba10", "iso10", "rollingpa_10", "rollinghits_10", "rollingballs_10", "eb10",
              "temp_park_ct"]
TEMP_BUCKETS = [20, 30, 40, 50, 60, 70, 80, 90]
SKY_CODES = ["0", "1", "2", "3", "4", "5"]
TEMP_BREAKS = [50, 60, 70, 80, 90]
TEMP_LABELS = ["cold", "cool", "mild", "warm", "hot", "very hot"]
SAMPLE_SEED = 2024
HOLDOUT_SEED = 123


def context_means(facts: DataFrame) -> DataFrame:
    """Mean points by stadium, by temperature bucket and by both, in one grouping-sets pass."""
    f = facts.withColumn("temp_bucket", temp_bucket("temp_park_ct"))
    g = f.groupingSets([["stadium"], ["temp_bucket"], ["stadium", "temp_bucket"]], "stadium", "temp_bucket").agg(
        F.avg("fantasypoints").alias("mean_points"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 1, F.lit("stadium")).when(F.col("gid") == 2, F.lit("temp")).otherwise(F.lit("both"))
    return g.select(level.alias("level"), "stadium", "temp_bucket", "mean_points", "rows")


def wind_park_effects(facts: DataFrame) -> DataFrame:
    """Mean points and row count by wind direction, stadium and temperature bucket."""
    f = facts.withColumn("temp_bucket", temp_bucket("temp_park_ct"))
    return f.groupBy("wind_direction_park_cd", "stadium", "temp_bucket").agg(
        F.avg("fantasypoints").alias("mean_points"), F.count(F.lit(1)).alias("rows"))


def event_value_counts(plays: DataFrame) -> DataFrame:
    """Frequency of each event code over distinct plays (NULL is its own value)."""
    return plays.distinct().groupBy("event_cd").agg(F.count(F.lit(1)).alias("frequency"))


def stadium_points_summary(facts: DataFrame) -> DataFrame:
    """Sum, mean, exact median, max and min of points per stadium."""
    f = facts.where(F.col("fantasypoints").isNotNull())
    return f.groupBy("stadium").agg(
        F.sum("fantasypoints").alias("sum_points"), F.avg("fantasypoints").alias("mean_points"),
        F.median("fantasypoints").alias("median_points"), F.max("fantasypoints").alias("max_points"),
        F.min("fantasypoints").alias("min_points"))


def summary_by_category(df: DataFrame, categories: dict[str, Column], value: str) -> DataFrame:
    """Value counts of every category with a summary of ``value``; NULL is a value of its own.

    One pass: each row is counted once per category.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("category"), c.cast("string").alias("value"))
                      for n, c in categories.items()])
    v = F.col("__v")
    return (df.select(F.inline(pairs), F.col(value).cast("double").alias("__v")).groupBy("category", "value")
            .agg(F.count(F.lit(1)).alias("frequency"), F.sum(v).alias("sum_points"), F.avg(v).alias("mean_points"),
                 F.median(v).alias("median_points"), F.max(v).alias("max_points"), F.min(v).alias("min_points")))


def points_by_category(facts: DataFrame) -> DataFrame:
    """Points by every categorical column of the batter-game facts; unknown weather codes count as NULL."""
    plain = ["stadium", "bat_lineup_id", "bat_home_id", "bat_hand_cd", "pit_hand_cd"]
    codes = ["wind_direction_park_cd", "precip_park_cd", "sky_park_cd"]
    return summary_by_category(facts, {
        **{c: F.col(c) for c in plain}, "temp_bucket": temp_bucket(F.nullif(F.col("temp_park_ct"), F.lit(0))),
        **{c: F.nullif(F.col(c), F.lit("0")) for c in codes}}, "fantasypoints")


def stadium_temperature_heatmap(facts: DataFrame) -> DataFrame:
    """Mean points by stadium (rows) and temperature bucket (columns t20..t90, t_null)."""
    f = facts.withColumn("temp_bucket", temp_bucket("temp_park_ct"))
    cells = [F.avg(F.when(F.col("temp_bucket") == b, F.col("fantasypoints"))).alias(f"t{b}") for b in TEMP_BUCKETS]
    cells.append(F.avg(F.when(F.col("temp_bucket").isNull(), F.col("fantasypoints"))).alias("t_null"))
    return f.groupBy("stadium").agg(*cells)


def model_covariates(frame: DataFrame) -> DataFrame:
    """Temperature bucket and class, squared terms and crossed labels for the count models."""
    split = F.concat(F.col("bat_hand"), F.lit("."), F.col("pit_hand"))
    f = frame.withColumns({"bat_hand": F.lit("L"), "pit_hand": F.lit("R")})
    return f.select(
        *KEY, temp_bucket("temp_park_ct").alias("temp_bucket"), hot_cold("temp_park_ct").alias("hot_cold"),
        (F.col("rollingpa_10") * F.col("rollingpa_10")).cast("bigint").alias("pa10_sq"),
        (F.col("temp_park_ct").cast("bigint") * F.col("temp_park_ct")).alias("temp_sq"),
        split.alias("split"),
        F.concat(split, F.lit("."), F.col("stadium"), F.lit("."), F.col("bat_id")).alias("split_stadium_batter"))


def feature_scaling(frame: DataFrame) -> DataFrame:
    scaled = features.scale_columns(frame, SCALED)
    return scaled.select(*KEY, *[f"{c}_{k}" for c in SCALED for k in features.SCALINGS])


def fill_missing_values(rolling: DataFrame) -> DataFrame:
    """Fill missing 10-game wOBA by mean, zero, forward, backward and interpolation."""
    keyed = rolling.select(*batting.FACT_KEY, "year_id", "game_key", "woba10")
    f = features.fill_statistic(keyed, "woba10", "mean", "woba10_mean")
    f = features.fill_statistic(f, "woba10", "zero", "woba10_zero")
    f = features.fill_sequence(f, "woba10", batting.FORM_PARTITION, **batting.FORM_BLOCKS,
                               coarse=F.substring(F.col("game_key"), 1, 6))
    return f.select(*batting.FACT_KEY, "woba10_mean", "woba10_zero", "woba10_ffill", "woba10_bfill",
                    "woba10_interp")


def column_binning(games: DataFrame) -> DataFrame:
    idx, label = features.bin_right_closed(F.col("temp_park_ct"), TEMP_BREAKS, TEMP_LABELS)
    return games.select("game_id", "temp_park_ct", idx.alias("temp_bin"), label.alias("temp_label"))


def one_hot_encoding(games: DataFrame) -> DataFrame:
    out = features.one_hot(games.select("game_id", "sky_park_cd"), "sky_park_cd", SKY_CODES, "sky")
    return out.drop("sky_park_cd")


def label_encoding(games: DataFrame) -> DataFrame:
    return features.label_encode(games.select("game_id", "park_id"), "park_id", "park_code") \
        .select("game_id", "park_id", "park_code")


def feature_correlations(frame: DataFrame) -> DataFrame:
    """Pearson and Spearman correlations of every pair of model-frame columns."""
    p = stats.pearson_pairs(frame, CORRELATED, "pearson")
    ranks = stats.average_ranks(frame, KEY, CORRELATED)
    s = stats.pearson_pairs(ranks, CORRELATED, "spearman").select("a", "b", "spearman")
    return p.join(s, ["a", "b"], "left").select("a", "b", "n", "pearson", "spearman")


def points_histogram(facts: DataFrame) -> DataFrame:
    return stats.histogram(facts, "fantasypoints", 20)


def yeo_johnson_transform(frame: DataFrame) -> DataFrame:
    lam = features.yeo_johnson_lambda(frame, "fantasypoints")
    return frame.select(*KEY, F.lit(lam).alias("lambda"),
                        features.yeo_johnson(F.col("fantasypoints").cast("double"), lam).alias("yj_fantasypoints"))


def numeric_interactions(frame: DataFrame) -> DataFrame:
    out = features.interactions(frame.select(*KEY, *SCALED), SCALED)
    return out.select(*KEY, "woba10_x_iso10", "woba10_x_temp_park_ct", "iso10_x_temp_park_ct")


def cast_weather_codes(games: DataFrame) -> DataFrame:
    """Text weather codes to integers; anything but a whole decimal integer gives NULL."""
    def code(c: str):
        t = F.regexp_replace(c, r"^\s+|\s+$", "")
        return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))

    return games.select("game_id", code("wind_direction_park_cd").alias("wind_direction_cd"),
                        code("precip_park_cd").alias("precip_cd"), code("sky_park_cd").alias("sky_cd"))


def log_transform_columns(frame: DataFrame) -> DataFrame:
    """Example of the caller-supplied transform hook: log1p copies of two form features."""
    out = features.transform_columns(frame, ["woba10", "iso10"], lambda c: F.log1p(c), "_log1p")
    return out.select(*KEY, "woba10", "iso10", "woba10_log1p", "iso10_log1p")


DESIGN_FORMULA = "fantasypoints ~ bat_lineup_id + stadium*temp + rollingpa_10 + woba10"


def design_matrix(frame: DataFrame, formula: str = DESIGN_FORMULA) -> DataFrame:
    d = build_design(frame, formula)
    return frame.select(*KEY, F.col(d.response).cast("double").alias(d.response), *d.columns())


def sample_rows(frame: DataFrame, n: int = 40000, seed: int = SAMPLE_SEED) -> DataFrame:
    s = features.sample_exact(frame, n, KEY, seed)
    return s.select(*KEY, "fantasypoints", "fpbin", "woba10", "iso10")


def random_holdout(frame: DataFrame, fraction: float = 0.2, seed: int = HOLDOUT_SEED) -> DataFrame:
    return features.exact_split(frame.select(*KEY), fraction, KEY, seed).select(*KEY, "split")


def day_holdout(frame: DataFrame) -> DataFrame:
    """Test = the greatest game key in the frame, train = every other row."""
    last = frame.agg(F.max("game_key").alias("__k"))
    tagged = frame.crossJoin(F.broadcast(last))
    return tagged.withColumn("split", F.when(F.col("game_key") == F.col("__k"), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("__k")


def modulo_folds(frame: DataFrame, k: int = 5) -> DataFrame:
    train = day_holdout(frame).where(F.col("split") == "train")
    return features.modulo_folds(train, ["game_key", "bat_id", "game_id"], k)


def smooth_trend_curves(frame: DataFrame) -> DataFrame:
    return stats.smooth_trend(frame, CORRELATED[1:], "fantasypoints")


# Jobs ------------------------------------------------------------------------------------------

def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.batter_game_facts_job(spark, data_dir)


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting.model_frame_job(spark, data_dir)


def context_means_job(spark, data_dir):
    return context_means(_facts(spark, data_dir))


def wind_park_effects_job(spark, data_dir):
    return wind_park_effects(_facts(spark, data_dir))


def event_value_counts_job(spark, data_dir):
    return event_value_counts(tables.read_plays(spark, data_dir))


def stadium_points_summary_job(spark, data_dir):
    return stadium_points_summary(_facts(spark, data_dir))


def points_by_category_job(spark, data_dir):
    return points_by_category(_facts(spark, data_dir))


def stadium_temperature_heatmap_job(spark, data_dir):
    return stadium_temperature_heatmap(_facts(spark, data_dir))


def model_covariates_job(spark, data_dir):
    return model_covariates(_frame(spark, data_dir))


def feature_scaling_job(spark, data_dir):
    return feature_scaling(_frame(spark, data_dir))


def fill_missing_values_job(spark, data_dir):
    return fill_missing_values(batting.rolling_form_job(spark, data_dir))


def column_binning_job(spark, data_dir):
    return column_binning(tables.read_games(spark, data_dir))


def one_hot_encoding_job(spark, data_dir):
    return one_hot_encoding(tables.read_games(spark, data_dir))


def label_encoding_job(spark, data_dir):
    return label_encoding(tables.read_games(spark, data_dir))


def feature_correlations_job(spark, data_dir):
    return feature_correlations(_frame(spark, data_dir))


def points_histogram_job(spark, data_dir):
    return points_histogram(_facts(spark, data_dir))


def yeo_johnson_transform_job(spark, data_dir):
    return yeo_johnson_transform(_frame(spark, data_dir))


def numeric_interactions_job(spark, data_dir):
    return numeric_interactions(_frame(spark, data_dir))


def cast_weather_codes_job(spark, data_dir):
    return cast_weather_codes(tables.read_games(spark, data_dir))


def transform_columns_job(spark, data_dir):
    return log_transform_columns(_frame(spark, data_dir))


def design_matrix_job(spark, data_dir):
    return design_matrix(_frame(spark, data_dir))


def sample_rows_job(spark, data_dir):
    return sample_rows(_frame(spark, data_dir))


def random_holdout_job(spark, data_dir):
    return random_holdout(_frame(spark, data_dir))


def day_holdout_job(spark, data_dir):
    return day_holdout(_frame(spark, data_dir)).select(*KEY, "game_key", "split")


def modulo_folds_job(spark, data_dir):
    return modulo_folds(_frame(spark, data_dir)).select(*KEY, "fold")


def smooth_trend_curves_job(spark, data_dir):
    return smooth_trend_curves(_frame(spark, data_dir))
