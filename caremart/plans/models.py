"""Learned jobs: a discharge-outcome model and a counsellor-name matcher.

Both build their features with DataFrame expressions and aggregations and
train Spark ML logistic regressions, so feature extraction, training and
scoring run on the executors.  Train/test splits are made by hashing a key,
so they do not change with partitioning or reruns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.columns import normalize_name
from caremart.operators.rows import best_per_key
from caremart.operators.similarity import jaccard, letter_groups, similar_texts
from caremart.operators.sweep import range_partitioned, running_sum
from caremart.plans import admissions as adm
from caremart.sources.tables import materialize

# Discharge types (after trimming and lower-casing) that count as an unplanned
# end of treatment: leaving against medical advice, and losing contact.
UNPLANNED_DISCHARGE_TYPES = ["ama", "lost contact"]

FIRST_DAYS = 7
CENSUS_FIELDS = ["payor", "age", "gender", "pgmname", "payortype", "sessionsind", "sessionsgroup", "staff_id", "rate"]


def holdout(key: Column, percent: int = 20, seed: int = 17) -> Column:
    """True for a stable ``percent`` share of keys."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(100)) < percent


def _clean_type(c: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def episode_features(admissions: DataFrame, census: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per episode: its latest admission row (the fact's ordering,
    without the fact's filters), facility, outcome label and census features.

    The census features cover the first FIRST_DAYS days of the stay only, so that
    closed and open episodes are described at the same point."""
    rows = admissions.filter(F.col("episode_id").isNotNull())
    latest = best_per_key(rows, ["episode_id"], adm.latest_discharge_order())
    latest = latest.join(
        adm.location_names(locations).withColumnRenamed("id", "location_id").withColumnRenamed("name", "location_name"),
        "location_id", "left",
    )
    first_day = F.min("datedoc").over(Window.partitionBy("episode_id"))
    c = census.filter(F.col("episode_id").isNotNull() & F.col("datedoc").isNotNull()).select("episode_id", "datedoc", *CENSUS_FIELDS)
    c = c.withColumn("first_day", first_day).filter(F.col("datedoc") < F.date_add("first_day", FIRST_DAYS))
    cf = c.groupBy("episode_id").agg(
        F.count_distinct("datedoc").alias("census_days"),
        F.count_distinct("payor").alias("payors"),
        F.avg("age").alias("age"),
        F.min("gender").alias("gender"),
        F.min("pgmname").alias("pgmname"),
        F.min("payortype").alias("payortype"),
        F.sum("sessionsind").alias("sessions_individual"),
        F.sum("sessionsgroup").alias("sessions_group"),
        F.count_distinct("staff_id").alias("counsellors"),
        F.avg("rate").alias("rate"),
        F.min("first_day").alias("first_day"),
    )
    f = latest.join(cf, "episode_id", "left")
    dctype = _clean_type(F.col("dctype"))
    unplanned = F.coalesce(dctype.isin(UNPLANNED_DISCHARGE_TYPES), F.lit(False)).cast("int")
    f = f.join(patient_history(f.select("episode_id", "mrn", "first_day", "datedischarge", unplanned.alias("unplanned"))),
               "episode_id", "left")
    return f.select(
        "episode_id",
        F.col("datedischarge").isNull().alias("is_open"),
        F.when(F.col("datedischarge").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(dctype.isin(UNPLANNED_DISCHARGE_TYPES), F.lit(False)).cast("double")).alias("label"),
        F.coalesce(F.col("program"), F.col("pgmname"), F.lit("unknown")).alias("program"),
        F.coalesce(F.col("location_name"), F.lit("unknown")).alias("facility"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("payortype"), F.lit("unknown")).alias("payortype"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
    )


def patient_history(episodes: DataFrame) -> DataFrame:
    """Per episode: how many of the patient's episodes were discharged before
    it started, and how many of those ended unplanned.

    A sweep over each patient's timeline (discharges as events, starts as
    queries, discharges on the start day counted after it) with running sums
    over range partitions, so no pairs of episodes are formed."""
    e = episodes.filter(F.col("mrn").isNotNull())
    ends = e.filter(F.col("datedischarge").isNotNull()).select(
        "mrn", F.col("datedischarge").alias("day"), F.lit(2).alias("slot"), F.lit(1).alias("ended"),
        F.col("unplanned"), F.lit(None).cast("bigint").alias("episode_id"),
    )
    starts = e.filter(F.col("first_day").isNotNull()).select(
        "mrn", F.col("first_day").alias("day"), F.lit(1).alias("slot"), F.lit(0).alias("ended"),
        F.lit(0).alias("unplanned"), "episode_id",
    )
    parts = range_partitioned(episodes.sparkSession, ends.unionByName(starts), "mrn", ["day", "slot"], "patient-history")
    swept = running_sum(parts, "mrn", ["day", "slot"], "ended", "prior_episodes")
    swept = running_sum(swept, "mrn", ["day", "slot"], "unplanned", "prior_unplanned")
    return swept.filter(F.col("slot") == 1).select("episode_id", "prior_episodes", "prior_unplanned")


CATEGORICAL = ["program", "facility", "gender", "payortype"]
NUMERIC = ["census_days", "payors", "age", "sessions_individual", "sessions_group", "counsellors", "rate",
           "prior_episodes", "prior_unplanned"]


def outcome_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def _positive_probability(col: str = "probability") -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]


def train_outcome_model(features: DataFrame):
    """Fit on closed episodes outside the hold-out share; return the model and
    the scored hold-out episodes."""
    closed = features.filter(~F.col("is_open"))
    train = closed.filter(~holdout(F.col("episode_id")))
    test = closed.filter(holdout(F.col("episode_id")))
    model = outcome_pipeline().fit(train)
    return model, model.transform(test)


def discharge_outcome_scores(admissions: DataFrame, census: DataFrame, locations: DataFrame) -> DataFrame:
    """Scores for every open episode: the probability that it ends against
    advice or by lost contact, from a model trained on all closed episodes,
    with the area under the ROC curve that the same pipeline reaches on a
    held-out share of closed episodes when trained on the rest."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    # Written once: the fits, the evaluation and the scoring all read it.
    feats = materialize(admissions.sparkSession, episode_features(admissions, census, locations), "outcome-features")
    _, held_out = train_outcome_model(feats)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    model = outcome_pipeline().fit(feats.filter(~F.col("is_open")))
    scored = model.transform(feats.filter(F.col("is_open")))
    return scored.select(
        "episode_id", "program", "facility", "census_days", "prior_episodes", "prior_unplanned",
        _positive_probability().alias("p_unplanned_end"),
        (F.col("prediction") == 1.0).alias("predicted_unplanned"),
        F.lit(auc).alias("holdout_auc"),
    )


# --- counsellor names --------------------------------------------------------

# Professional credentials that follow a name; they say nothing about who the
# person is, so they are not used to find candidate matches.
CREDENTIALS = ["lcsw", "lpc", "lmft", "lmhc", "lcdc", "ladc", "cadc", "md", "do", "rn", "lpn", "np", "pa",
               "phd", "psyd", "msw", "lisw", "bsn", "ma", "ms", "med", "edd"]


def name_tokens(norm: Column) -> Column:
    """Distinct tokens of a normalized name, credentials removed."""
    toks = F.array_distinct(F.split(norm, " "))
    return F.filter(toks, lambda t: (F.length(t) > 0) & ~t.isin(CREDENTIALS))


def staff_name_variants(users: DataFrame, dim: DataFrame) -> DataFrame:
    """(staff_id, key) where key is the sorted-token form of a known name of
    that staff member, from the user extract and the staff dimension."""
    u = users.select(F.col("user_id").alias("staff_id"), "name")
    d = dim.select("staff_id", "name")
    names = u.unionByName(d).filter(F.col("staff_id").isNotNull() & F.col("name").isNotNull())
    return names.select("staff_id", _name_key(normalize_name("name")).alias("key")).filter(F.col("key") != "").distinct()


def _name_key(norm: Column) -> Column:
    return F.array_join(F.array_sort(name_tokens(norm)), " ")


#: Names less similar than this in their letter groups are not compared further.
LEAST_SIMILARITY = 0.5


def candidate_pairs(names: DataFrame, staff_keys: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(key, staff_id, staff_key) pairs of similar names."""
    staff = staff_keys.withColumnRenamed("key", "staff_key")
    return similar_texts(names, staff, "key", "staff_key", least).join(staff, "staff_key").select("key", "staff_id", "staff_key")


def pair_features(pairs: DataFrame) -> DataFrame:
    a, b = F.col("key"), F.col("staff_key")
    ta, tb = F.split(a, " "), F.split(b, " ")
    return pairs.select(
        "*",
        jaccard(ta, tb).alias("f_tokens"),
        jaccard(letter_groups(a), letter_groups(b)).alias("f_trigrams"),
        (F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))).alias("f_edit"),
        (F.size(F.array_intersect(ta, tb)) / F.greatest(F.size(ta), F.size(tb))).alias("f_shared"),
        (a == b).cast("double").alias("f_exact"),
    )


MATCH_FEATURES = ["f_tokens", "f_trigrams", "f_edit", "f_shared", "f_exact"]


def labelled_name_pairs(census: DataFrame, staff_keys: DataFrame) -> DataFrame:
    """Candidate pairs for census names whose counsellor id is known, with
    features and a label (1 when the candidate is that counsellor)."""
    known = (
        census.filter(F.col("staff_id").isNotNull() & F.col("pricouns").isNotNull())
        .select(_name_key(normalize_name("pricouns")).alias("key"), F.col("staff_id").alias("true_id"))
        .filter(F.col("key") != "")
        .distinct()
    )
    pairs = pair_features(candidate_pairs(known.select("key").distinct(), staff_keys))
    labelled = pairs.join(known, "key").withColumn("label", (F.col("staff_id") == F.col("true_id")).cast("double"))
    return labelled.groupBy("key", "staff_id", "staff_key", *MATCH_FEATURES).agg(F.max("label").alias("label"))


def matcher_pipeline() -> Pipeline:
    vec = VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[vec, lr])


def train_name_matcher(census: DataFrame, staff_keys: DataFrame):
    """Fit the pair classifier on names outside the hold-out share; return the
    model and the scored hold-out pairs, to measure matching accuracy."""
    labelled = labelled_name_pairs(census, staff_keys)
    model = matcher_pipeline().fit(labelled.filter(~holdout(F.col("key"))))
    return model, model.transform(labelled.filter(holdout(F.col("key"))))


def best_matches(model, names: DataFrame, staff_keys: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The best-scoring staff member per name key, when its score clears the
    threshold; one row per key that has a match.  Where two staff members score
    best alike, the name fits both and stays unmatched."""
    scored = model.transform(pair_features(candidate_pairs(names, staff_keys)))
    scored = scored.withColumn("score", _positive_probability())
    each = scored.groupBy("key", "staff_id").agg(F.max("score").alias("score")).filter(F.col("score") >= threshold)
    top = each.groupBy("key").agg(F.max("score").alias("top"))
    best = each.join(top, "key").filter(F.col("score") == F.col("top")).groupBy("key")
    return best.agg(F.min("staff_id").alias("staff_id"), F.max("score").alias("score"), F.count("*").alias("n")).filter("n = 1").drop("n")


def counsellor_matches(census: DataFrame, users: DataFrame, dim: DataFrame) -> DataFrame:
    """Census rows without a counsellor id whose name has no exact unique
    normalized match, with the staff member the learned matcher picks."""
    # Written once: training and matching read both several times.
    spark = census.sparkSession
    staff_keys = materialize(spark, staff_name_variants(users, dim), "staff-names")
    model = matcher_pipeline().fit(materialize(spark, labelled_name_pairs(census, staff_keys), "labelled-names"))
    exact = (
        dim.filter(F.col("name_norm").isNotNull() & (F.col("name_norm") != ""))
        .groupBy("name_norm").agg(F.count_distinct("staff_id").alias("__n")).filter(F.col("__n") == 1)
        .select(F.col("name_norm").alias("__norm"))
    )
    open_rows = census.filter(F.col("staff_id").isNull()).select(
        "id", "pricouns", normalize_name("pricouns").alias("__norm")
    ).join(exact, "__norm", "left_anti")
    keyed = open_rows.withColumn("key", _name_key(F.col("__norm")))
    keys = keyed.select("key").filter(F.col("key").isNotNull() & (F.col("key") != "")).distinct()
    best = best_matches(model, keys, staff_keys)
    return keyed.join(best, "key", "left").select(
        "id", "pricouns", F.col("staff_id").alias("matched_staff_id"), F.col("score").cast(T.DoubleType())
    )
