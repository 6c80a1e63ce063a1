"""Census income: class balance, baselines, features, and the model comparison that picks boosted stumps.

The modelling jobs share one preparation (``prepare``): label and log of the
capital columns, an exact seeded 80/20 split on record_id, and scaling and
one-hot encoding fitted on the training rows only, so no test statistic leaks
into the features. Training rows also get a label-stratified fold (0..2) and
their position in record_id order, which cross-validation and training-size
samples use.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.columns import income_class, income_label, seeded_hash
from larkspur.operators.boosting import BoostedModel, BoostSpec, Stump, fit_boosted, row_scorer
from larkspur.operators.features import (
    CENSUS_CATEGORIES,
    CENSUS_NUMERIC,
    FeatureSpace,
    census_prepared,
    census_space,
    fit_feature_space,
)
from larkspur.operators.kernel_svm import KernelSvm, fit_kernel_svm
from larkspur.operators.metrics import binary_metrics, scores, threshold_curve
from larkspur.operators.ordering import exact_split, renumber_rows, running_totals
from larkspur.operators.profile import histogram
from larkspur.operators.trees import Tree, fit_tree
from larkspur.session import work_dir
from larkspur.sources.delimited import read_csv
from larkspur.tables import read_table

# Seed and test share of the train/test split.
SPLIT_SEED = 78
TEST_SHARE = 0.2
# Seed of the stratified cross-validation folds and of the random kernel features.
FOLD_SEED = 7
FOLDS = 3
# F-beta weighs precision over recall with beta = 0.5.
BETA = 0.5
# Boosting grid: numbers of rounds by learning rates.
GRID_ROUNDS = [50, 100, 200, 300]
GRID_RATES = [1.0, 0.1, 0.01]
DEFAULT_ROUNDS, DEFAULT_RATE = 50, 1.0
# Randomly drawn rows through which the RBF kernel of the support vector classifier is approximated.
SVM_LANDMARKS = 500
SVM_C = 1.0
# Settings tried when another learner than the boosted one is tuned: tree depth and least rows in a leaf; C and the factor of gamma.
TREE_GRID = [(depth, least) for depth in (5, 10, 20, None) for least in (1, 10, 50)]
SVM_GRID = [(c, factor) for c in (0.1, 1.0, 10.0, 100.0) for factor in (0.3, 1.0, 3.0)]
# Most training rows the support vector classifier learns from.
SVM_ROWS = 40_000

# Adds a 0/1 column ``prediction`` to rows with features ``x``.
Predict = Callable[[DataFrame], DataFrame]

CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("education_num", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("capital_gain", T.LongType()),
        T.StructField("capital_loss", T.LongType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("native_country", T.StringType()),
        T.StructField("income", T.StringType()),
    ]
)


def census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census")


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered, quoted CSV export of the census table read with its declared schema."""
    return read_csv(spark, path, CENSUS_SCHEMA)


# ---------------------------------------------------------------- descriptive jobs


def income_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of each income class (trimmed, one final '.' removed), with the total."""
    df = census(spark, folder)
    counts = df.groupBy(income_class("income").alias("income_class")).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(total).select(
        "income_class", "n", (F.lit(100.0) * F.col("n") / F.col("total")).alias("percent"), "total"
    )


_CLASS_SQL = "CASE WHEN trim(income) LIKE '%.' THEN left(trim(income), length(trim(income)) - 1) ELSE trim(income) END"
_LABEL_SQL = f"CASE WHEN income IS NULL THEN NULL WHEN {_CLASS_SQL} = '<=50K' THEN 0 ELSE 1 END"

INCOME_CLASS_BALANCE_SQL = f"""
SELECT {_CLASS_SQL} AS income_class, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM census) AS percent,
       (SELECT count(*) FROM census) AS total
FROM census GROUP BY 1
"""


def income_naive_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of predicting 'high earner' for everyone, over the labelled rows."""
    df = census(spark, folder).select(income_label("income").alias("label")).withColumn("prediction", F.lit(1))
    m = binary_metrics(df, beta=BETA)
    return m.select(
        (F.col("tp") + F.col("fp")).alias("n"), F.col("tp").alias("positives"), "accuracy", "precision", "recall", "f_score"
    )


def _metrics_sql(pred: str, where: str = "label IS NOT NULL") -> str:
    return f"""
WITH l AS (SELECT {_LABEL_SQL} AS label, {pred} AS prediction FROM census),
c AS (SELECT count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (label = 0 AND prediction <> 1) AS tn, count(*) FILTER (label = 1 AND prediction <> 1) AS fn
      FROM l WHERE {where}),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
             CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy FROM c)
"""


def _f_sql() -> str:
    return "CASE WHEN 0.25 * precision + recall > 0 THEN 1.25 * precision * recall / (0.25 * precision + recall) ELSE 0.0 END"


INCOME_NAIVE_BASELINE_SQL = _metrics_sql("1") + f"""
SELECT tp + fp AS n, tp AS positives, accuracy, precision, recall, {_f_sql()} AS f_score FROM r
"""


# The stand-in yes/no rule scored against the label: a degree-level education predicts a high earner.
RULE_EDUCATION_NUM = 13


def income_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and measures of the stand-in rule 'education_num >= 13' against the label."""
    df = census(spark, folder).select(
        income_label("income").alias("label"),
        F.when(F.col("education_num") >= RULE_EDUCATION_NUM, 1).otherwise(0).alias("prediction"),
    )
    return binary_metrics(df, beta=BETA)


INCOME_RULE_METRICS_SQL = _metrics_sql(f"CASE WHEN education_num >= {RULE_EDUCATION_NUM} THEN 1 ELSE 0 END") + f"""
SELECT tp, fp, tn, fn, accuracy, precision, recall, {_f_sql()} AS f_score FROM r
"""


def census_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per census row: the 0/1 label and a feature map, with scaling fitted over all rows."""
    prepared = census_prepared(census(spark, folder))
    space = fit_feature_space(prepared, CENSUS_NUMERIC, [])
    space.categories = list(CENSUS_CATEGORIES)
    return prepared.select("record_id", F.col("label").cast("int"), space.feature_map("features"))


def _census_features_sql() -> str:
    nums = ", ".join(
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
        for c in CENSUS_NUMERIC
    )
    entries = [f"{{'k': '{c}', 'v': {c}}}" for c in CENSUS_NUMERIC]
    entries += [f"{{'k': '{c}_' || trim({c}), 'v': CASE WHEN {c} IS NOT NULL THEN 1.0 END}}" for c in CENSUS_CATEGORIES]
    return f"""
WITH p AS (SELECT record_id, {_LABEL_SQL} AS label, CAST(age AS DOUBLE) AS age, CAST(education_num AS DOUBLE) AS education_num,
                  ln(1 + capital_gain) AS capital_gain, ln(1 + capital_loss) AS capital_loss,
                  CAST(hours_per_week AS DOUBLE) AS hours_per_week, {', '.join(CENSUS_CATEGORIES)} FROM census),
s AS (SELECT record_id, label, {nums}, {', '.join(CENSUS_CATEGORIES)} FROM p)
SELECT record_id, CAST(label AS INTEGER) AS label,
       map_from_entries(list_filter([{', '.join(entries)}], lambda e: e.v IS NOT NULL)) AS features
FROM s
"""


CENSUS_FEATURES_SQL = _census_features_sql()


def census_histograms(spark: SparkSession, folder: str, bins: int = 25) -> DataFrame:
    """Equal-width histograms of the five numeric census columns, 25 bins from minimum to maximum."""
    return histogram(census(spark, folder), CENSUS_NUMERIC, bins)


def _histograms_sql(bins: int = 25) -> str:
    parts = []
    for c in CENSUS_NUMERIC:
        parts.append(f"""
SELECT '{c}' AS column_name, b.bin, b.bin_lo, b.bin_hi, count(v.x) AS n
FROM (SELECT i AS bin, lo + (i - 1) * (hi - lo) / {bins} AS bin_lo, CASE WHEN i = {bins} THEN hi ELSE lo + i * (hi - lo) / {bins} END AS bin_hi, lo, hi
      FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
                   CASE WHEN min({c}) = max({c}) THEN min({c}) + 0.5 ELSE max({c}) END AS hi
            FROM census HAVING count({c}) > 0), range(1, {bins + 1}) t(i)) b
LEFT JOIN (SELECT CAST({c} AS DOUBLE) AS x FROM census WHERE {c} IS NOT NULL) v
  ON least(greatest(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / {bins})) AS INTEGER) + 1, 1), {bins}) = b.bin
GROUP BY b.bin, b.bin_lo, b.bin_hi""")
    return "\nUNION ALL\n".join(f"SELECT column_name, CAST(bin AS INTEGER) AS bin, bin_lo, bin_hi, n FROM ({p})" for p in parts)


CENSUS_HISTOGRAMS_SQL = _histograms_sql()


# ---------------------------------------------------------------- split and preparation


def labelled_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled census rows prepared for modelling, each marked 'train' or 'test' (exactly ceil(20%) test)."""
    rows = census_prepared(census(spark, folder)).filter(F.col("label").isNotNull())
    return exact_split(rows, "record_id", SPLIT_SEED, TEST_SHARE)


def income_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded exact 80/20 split of the labelled census rows by record_id."""
    return labelled_split(spark, folder).select("record_id", "split")


@dataclass
class Prepared:
    space: FeatureSpace
    train: DataFrame
    test: DataFrame

    @property
    def names(self) -> list[str]:
        return self.space.names


def prepare(spark: SparkSession, folder: str) -> Prepared:
    """Split, fit the feature space on training rows, and persist the encoded train and test rows.

    Training rows carry ``fold`` (label-stratified: the rows of each class,
    ranked by a seeded hash, go to folds 0, 1, 2 in turn, counted by a
    distributed prefix sum) and ``position`` (0-based in record_id order).
    """
    split = labelled_split(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    train_raw = split.filter(F.col("split") == "train")
    test_raw = split.filter(F.col("split") == "test")
    space = census_space(train_raw)
    # Rows are encoded last, so that the long vectors are never sorted or sent.
    enc = lambda df: df.select("record_id", F.col("label").cast("int").alias("label"), space.vector("x"), "fold", "position")
    train = train_raw.withColumn("_h", seeded_hash(FOLD_SEED, "record_id"))
    train = running_totals(train.withColumn("_one", F.lit(1)), "label", ["_h", "record_id"], {"before": ("_one",)}, hashed=True)
    folded = train.withColumn("fold", (F.col("before") % FOLDS).cast("int")).drop("_h", "_one", "before").persist(StorageLevel.MEMORY_AND_DISK)
    train = enc(renumber_rows(folded, ["record_id"], "position")).persist(StorageLevel.MEMORY_AND_DISK)
    test = enc(test_raw.withColumn("fold", F.lit(-1)).withColumn("position", F.lit(-1).cast("bigint"))).persist(StorageLevel.MEMORY_AND_DISK)
    train.count()
    test.count()
    folded.unpersist()
    split.unpersist()
    return Prepared(space, train, test)


# ---------------------------------------------------------------- learners


def _evaluate_boosted(data: DataFrame, jobs: list[tuple[object, BoostedModel, int | None, int | None]]) -> dict:
    """Confusion counts of many boosted models in one pass: {key: (n, accuracy, f_score)}.

    Each job is (key, model, fold or None for every row, max_position or None).
    Scores are computed with NumPy per partition; only four counts per job
    and partition leave a task.
    """
    steps = [(m.steps(), fold, maxpos) for _, m, fold, maxpos in jobs]
    schema = "job int, tp long, fp long, tn long, fn long"
    score_rows = row_scorer()

    def run(batches):
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        x = np.stack(pdf["x"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy()
        fold = pdf["fold"].to_numpy()
        pos = pdf["position"].to_numpy()
        out = []
        for j, (st, f, mp) in enumerate(steps):
            mask = np.ones(len(x), dtype=bool)
            if f is not None:
                mask &= fold == f
            if mp is not None:
                mask &= (pos >= 0) & (pos < mp)
            p = (score_rows(x[mask], st) > 0).astype(int)
            yy = y[mask]
            out.append((j, int(((p == 1) & (yy == 1)).sum()), int(((p == 1) & (yy == 0)).sum()),
                        int(((p == 0) & (yy == 0)).sum()), int(((p == 0) & (yy == 1)).sum())))
        yield pd.DataFrame(out, columns=["job", "tp", "fp", "tn", "fn"])

    sums = data.select("x", "label", "fold", "position").mapInPandas(run, schema).groupBy("job").sum().collect()
    out = {}
    for r in sums:
        tp, fp, tn, fn = r["sum(tp)"], r["sum(fp)"], r["sum(tn)"], r["sum(fn)"]
        n = tp + fp + tn + fn
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        b2 = BETA * BETA
        f = (1 + b2) * prec * rec / (b2 * prec + rec) if b2 * prec + rec > 0 else 0.0
        out[jobs[r["job"]][0]] = (n, (tp + tn) / n if n else 0.0, f)
    return out


def predict_tree(model: Tree, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction``: the class of most training rows in the leaf that a row reaches, 0 when they tie."""
    return model.predict(df, "x", "_share").withColumn("prediction", (F.col("_share") > 0.5).cast("int")).drop("_share")


def fit_svm(train: DataFrame, n_features: int, c: float = SVM_C, landmarks: int = SVM_LANDMARKS, most_rows: int = SVM_ROWS) -> KernelSvm:
    """RBF-kernel SVM through ``landmarks`` random rows, gamma = 1 / n_features, learned from at most ``most_rows`` rows."""
    return fit_kernel_svm(train, "record_id", 1.0 / n_features, c, landmarks, most_rows, FOLD_SEED)


def fit_default_boosted(p: Prepared, rounds: int = DEFAULT_ROUNDS, rate: float = DEFAULT_RATE, **kw) -> BoostedModel:
    return fit_boosted(p.train, [BoostSpec(rate, rounds, **kw)], p.names)[0]


def predict_boosted(model: BoostedModel, df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", model.predict_column("x"))


# ---------------------------------------------------------------- modelling jobs


def income_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    """A Gini decision tree without a depth limit: accuracy and F0.5 on training and test rows."""
    p = prepare(spark, folder)
    model = fit_tree(p.train, "x", "label")
    rows = []
    for side, df in [("train", p.train), ("test", p.test)]:
        n, acc, f = scores(predict_tree(model, df), beta=BETA)
        rows.append((side, n, acc, f))
    return spark.createDataFrame(rows, "side string, n bigint, accuracy double, f_score double")


def income_adaboost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty real-valued boosting rounds of single splits: each round's split, and test accuracy and F0.5."""
    p = prepare(spark, folder)
    model = fit_default_boosted(p)
    n, acc, f = scores(predict_boosted(model, p.test), beta=BETA)
    rows = [(0, None, None, acc, f)]
    rows += [(i + 1, p.names[s.feature], s.threshold, None, None) for i, s in enumerate(model.stumps)]
    return spark.createDataFrame(rows, "round int, feature string, threshold double, accuracy double, f_score double")


def donor_prospects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Everyone in the census, ranked by how likely they earn over 50K, so that the likeliest donors are written to first.

    The fitted encoding and the fifty-round boosted model are stored under
    ``out_dir``, read back, and applied to every row, labelled or not; rows are
    ranked by score, ties by record_id.
    """
    out_dir = out_dir or work_dir(spark, "donor_prospects")
    p = prepare(spark, folder)
    store_model(spark, f"{out_dir}/model", p.space, fit_default_boosted(p))
    space, model = load_model(spark, f"{out_dir}/model")
    rows = census_prepared(census(spark, folder)).select("record_id", space.vector("x"))
    rows.select("record_id", model.score_column("x").alias("score")).write.parquet(f"{out_dir}/scores")
    ranked = renumber_rows(spark.read.parquet(f"{out_dir}/scores"), [("score", False), "record_id"], "before")
    return ranked.select(
        "record_id", "score", (F.col("score") > 0).cast("int").alias("prediction"), (F.col("before") + 1).alias("rank")
    )


def store_model(spark: SparkSession, path: str, space: FeatureSpace, model: BoostedModel) -> None:
    """Write a fitted encoding and boosted model as one row of JSON text."""
    row = (json.dumps(asdict(space)), json.dumps(asdict(model)))
    spark.createDataFrame([row], "space string, model string").write.parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[FeatureSpace, BoostedModel]:
    """The encoding and model that ``store_model`` wrote."""
    row = spark.read.parquet(path).first()
    space, model = json.loads(row["space"]), json.loads(row["model"])
    model["stumps"] = [Stump(**stump) for stump in model["stumps"]]
    return FeatureSpace(**space), BoostedModel(**model)


def income_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F0.5 of the fifty-round boosted model at every distinct test score.

    The boosted model predicts 1 where its score is positive; the curve shows
    what each other cut-off of the same score would trade between precision
    and recall on test rows.
    """
    p = prepare(spark, folder)
    model = fit_default_boosted(p)
    scored = p.test.select(model.score_column("x").alias("score"), "label")
    return threshold_curve(scored, "score", "label", beta=BETA)


def income_svm_model(spark: SparkSession, folder: str) -> DataFrame:
    """RBF-kernel SVM, approximated through 500 random rows: test accuracy and F0.5."""
    p = prepare(spark, folder)
    svm = fit_svm(p.train, len(p.names))
    n_train = p.train.count()
    n, acc, f = scores(svm.predict(p.test), beta=BETA)
    return spark.createDataFrame([(n_train, n, acc, f)], "n_train bigint, n_test bigint, accuracy double, f_score double")


def income_learning_curve(spark: SparkSession, folder: str, first_scored: int = 300) -> DataFrame:
    """Tree, boosted and SVM fitted on the first 1%, 10% and 100% of training rows, with wall-clock times."""
    p = prepare(spark, folder)
    n_train = p.train.count()
    sizes = [n_train // 100, n_train // 10, n_train]
    scored_train = p.train.filter(F.col("position") < first_scored)
    rows = []
    for learner in ["tree", "boosted", "svm"]:
        for size in sizes:
            sample = p.train.filter(F.col("position") < size)
            t0 = time.time()
            if learner == "tree":
                model = fit_tree(sample, "x", "label")
                predict = lambda df, m=model: predict_tree(m, df)
            elif learner == "boosted":
                model = fit_boosted(sample, [BoostSpec(DEFAULT_RATE, DEFAULT_ROUNDS)], p.names)[0]
                predict = lambda df, m=model: predict_boosted(m, df)
            else:
                model = fit_svm(sample, len(p.names))
                predict = model.predict
            fit_s = time.time() - t0
            t1 = time.time()
            _, test_acc, test_f = scores(predict(p.test), beta=BETA)
            predict_s = time.time() - t1
            _, tr_acc, tr_f = scores(predict(scored_train), beta=BETA)
            rows.append((learner, size, tr_acc, tr_f, test_acc, test_f, fit_s, predict_s))
    return spark.createDataFrame(
        rows,
        "learner string, n_sample bigint, train_accuracy double, train_f_score double, test_accuracy double, "
        "test_f_score double, fit_seconds double, predict_seconds double",
    )


@dataclass
class GridResult:
    cv: dict  # (rounds, rate) -> mean F0.5 over folds
    best: tuple[int, float]
    full: dict  # rate -> model fitted on all training rows with max(GRID_ROUNDS) rounds
    top: dict  # rate -> the same on the untuned model's most important features only, if asked for


def boosted_grid(p: Prepared, rounds=GRID_ROUNDS, rates=GRID_RATES, features=None, refit_top: bool = False) -> GridResult:
    """3-fold cross-validated F0.5 of every (rounds, rate), all folds and rates boosted in the same jobs.

    A model with fewer rounds is the prefix of the longest one at the same
    rate, so each (rate, fold) is trained once for ``max(rounds)`` rounds;
    the full-data model of every rate is trained alongside for the refit. With
    ``refit_top``, so is one on the untuned model's five most important
    features, which begins once that model has its ``DEFAULT_ROUNDS`` rounds.
    """
    top = max(rounds)
    specs, keys = [], []
    for rate in rates:
        for fold in range(FOLDS):
            specs.append(BoostSpec(rate, top, held_out_fold=fold, features=features))
            keys.append((rate, fold))
        specs.append(BoostSpec(rate, top, features=features))
        keys.append((rate, None))
    if refit_top:
        untuned = keys.index((DEFAULT_RATE, None))
        important = lambda models: [p.names.index(name) for name, _ in top_features(models[untuned].prefix(DEFAULT_ROUNDS))]
        specs += [BoostSpec(rate, top, features=important, start=DEFAULT_ROUNDS) for rate in rates]
        keys += [(rate, "top") for rate in rates]
    models = dict(zip(keys, fit_boosted(p.train, specs, p.names)))
    jobs = [((n, rate, fold), models[(rate, fold)].prefix(n), fold, None) for rate in rates for fold in range(FOLDS) for n in rounds]
    res = _evaluate_boosted(p.train, jobs)
    cv = {(n, rate): float(np.mean([res[(n, rate, f)][2] for f in range(FOLDS)])) for rate in rates for n in rounds}
    best = max(cv, key=lambda k: (cv[k], -k[0], k[1]))
    full, few = ({rate: models[(rate, which)] for rate in rates if (rate, which) in models} for which in (None, "top"))
    return GridResult(cv, best, full, few)


def income_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """4 x 3 boosting settings by 3-fold cross-validated F0.5, and tuned against untuned on test rows."""
    p = prepare(spark, folder)
    g = boosted_grid(p)
    untuned = g.full[DEFAULT_RATE].prefix(DEFAULT_ROUNDS)
    tuned = g.full[g.best[1]].prefix(g.best[0])
    test = _evaluate_boosted(p.test, [("untuned", untuned, None, None), ("tuned", tuned, None, None)])
    rows = [("setting", n, rate, g.cv[(n, rate)], (n, rate) == g.best, None, None) for n in GRID_ROUNDS for rate in GRID_RATES]
    rows.append(("untuned", DEFAULT_ROUNDS, DEFAULT_RATE, None, None, test["untuned"][1], test["untuned"][2]))
    rows.append(("tuned", g.best[0], g.best[1], None, None, test["tuned"][1], test["tuned"][2]))
    return spark.createDataFrame(
        rows,
        "kind string, n_estimators int, learning_rate double, cv_f_score double, best boolean, test_accuracy double, test_f_score double",
    )


def top_features(model: BoostedModel, k: int = 5) -> list[tuple[str, float]]:
    imp = model.importances()
    return sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def income_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The five most important features of the untuned boosted model with their running total."""
    p = prepare(spark, folder)
    top = top_features(fit_default_boosted(p))
    cum = np.cumsum([v for _, v in top])
    rows = [(i + 1, name, float(v), float(c)) for i, ((name, v), c) in enumerate(zip(top, cum))]
    return spark.createDataFrame(rows, "rank int, feature string, importance double, cumulative double")


def income_top_feature_refit(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned boosted settings refit on all features and on the untuned model's five most important."""
    p = prepare(spark, folder)
    g = boosted_grid(p, refit_top=True)
    n, rate = g.best
    full, top5 = g.full[rate].prefix(n), g.top[rate].prefix(n)
    n_top = len(top_features(g.full[DEFAULT_RATE].prefix(DEFAULT_ROUNDS)))
    res = _evaluate_boosted(p.test, [("full", full, None, None), ("top5", top5, None, None)])
    rows = [("full", len(p.names), res["full"][1], res["full"][2]), ("top5", n_top, res["top5"][1], res["top5"][2])]
    return spark.createDataFrame(rows, "variant string, n_features int, accuracy double, f_score double")


def tune_boosted(p: Prepared) -> list[tuple]:
    """(model, accuracy, F0.5, features) on test rows of the tuned boosted model and of its refit on its top five features."""
    g = boosted_grid(p)
    n, rate = g.best
    tuned = g.full[rate].prefix(n)
    idx = [p.names.index(name) for name, _ in top_features(tuned)]
    top5 = fit_boosted(p.train, [BoostSpec(rate, n, features=idx)], p.names)[0]
    res = _evaluate_boosted(p.test, [("tuned", tuned, None, None), ("top5", top5, None, None)])
    return [("tuned", *res["tuned"][1:], len(p.names)), ("top5", *res["top5"][1:], len(idx))]


def tune_by_folds(p: Prepared, fit: Callable[..., Predict], grid: Sequence[tuple]) -> list[tuple]:
    """The same for any learner: ``fit(rows, *setting)`` learns and returns a function that adds ``prediction``.

    The setting with the best mean F0.5 over the folds wins. A feature's
    importance is the number of training rows whose prediction changes when the
    feature is set to 0.
    """
    def fold_score(setting: tuple) -> float:
        folds = [(p.train.filter(F.col("fold") != k), p.train.filter(F.col("fold") == k)) for k in range(FOLDS)]
        return float(np.mean([scores(fit(rest, *setting)(held), beta=BETA)[2] for rest, held in folds]))

    best = max(grid, key=fold_score)
    predict = fit(p.train, *best)
    _, acc, f = scores(predict(p.test), beta=BETA)
    without = F.transform("x", lambda v, i: F.when(i == F.col("feature"), 0.0).otherwise(v))
    features = F.explode(F.sequence(F.lit(0), F.lit(len(p.names) - 1)))
    changed = predict(predict(p.train).withColumnRenamed("prediction", "before").withColumn("feature", features).withColumn("x", without))
    counts = changed.groupBy("feature").agg(F.count_if(F.col("prediction") != F.col("before")).alias("n"))
    idx = [r["feature"] for r in counts.orderBy(F.col("n").desc(), "feature").limit(5).collect()]
    only = F.array(*[F.element_at("x", i + 1) for i in idx])
    _, acc5, f5 = scores(fit(p.train.withColumn("x", only), *best)(p.test.withColumn("x", only)), beta=BETA)
    return [("tuned", acc, f, len(p.names)), ("top5", acc5, f5, len(idx))]


def tree_predictor(rows: DataFrame, depth: int, least_rows: int) -> Predict:
    model = fit_tree(rows, "x", "label", max_depth=depth, least_rows=least_rows)
    return lambda df: predict_tree(model, df)


def svm_predictor(rows: DataFrame, c: float, gamma: float) -> Predict:
    return fit_kernel_svm(rows, "record_id", gamma, c, SVM_LANDMARKS, SVM_ROWS, FOLD_SEED).predict


def income_model_selection(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole comparison: naive, tree, boosted and SVM on test rows, then the tuned winner and its top-5 refit.

    The learner with the best untuned F0.5 is tuned over 4 x 3 settings by
    3-fold F0.5. The per-model score table is written as Parquet under
    ``out_dir`` and returned read back.
    """
    out_dir = out_dir or work_dir(spark, "income_model_selection")
    p = prepare(spark, folder)
    boosted = fit_default_boosted(p)
    predictions = {
        "naive": p.test.withColumn("prediction", F.lit(1)),
        "tree": predict_tree(fit_tree(p.train, "x", "label"), p.test),
        "boosted": predict_boosted(boosted, p.test),
        "svm": fit_svm(p.train, len(p.names)).predict(p.test),
    }
    rows = [(name, *scores(df, beta=BETA)[1:], len(p.names) if name != "naive" else 0) for name, df in predictions.items()]
    winner = max(rows[1:], key=lambda row: row[2])[0]
    if winner == "boosted":
        rows += tune_boosted(p)
    elif winner == "tree":
        rows += tune_by_folds(p, tree_predictor, TREE_GRID)
    else:
        rows += tune_by_folds(p, svm_predictor, [(c, g / len(p.names)) for c, g in SVM_GRID])
    table = spark.createDataFrame(rows, "model string, accuracy double, f_score double, n_features int")
    table.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")
