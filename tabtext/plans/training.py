"""Training, tuning, scoring and model checks for the campaign-success classifier.

The model: TF-IDF of the campaign text (20,000 terms by total count), the campaign
length, preparation time and goal, and the one-hot country and currency, fed to a
binary logistic regression with intercept, standardised features and an L1 penalty
(none by default), tolerance 1e-6, at most 20 iterations. Class 1 is predicted when
p1 > 0.3.

Splits use a stable per-row key, so a rerun on the same files draws the same rows
whatever the cluster layout. Only fitted artefacts (vocabulary, category labels,
coefficients) and metric rows ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, OneHotEncoderModel, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.functions import epoch_date
from tabtext.operators.features import assembler, category_stages, text_stages, vector_entries
from tabtext.operators.metrics import predicted_class
from tabtext.operators.modeling import (
    PENALTIES,
    choose_best,
    evaluate,
    featurize,
    fit_on_features,
    fit_with_features,
    logistic_regression,
    metric_rows,
    stage_of,
    tune_holdout,
    with_p1,
)
from tabtext.operators.sampling import holdout_split, spread, stratified_sample, train_test_split
from tabtext.plans.campaign_frames import CLEAN_COLUMNS, LABEL, clean_campaigns_frame, clean_parsed, parse_campaigns
from tabtext.plans.cleaning import require_valid, written_campaigns
from tabtext.sources.files import load_model, model_exists, save_model, write_parquet
from tabtext.sources.tables import ROW_KEY, job_folder, read_table, read_table_with_row_key, with_row_key

SEED = 1492
TRAIN_FRACTIONS = {0: 0.9, 1: 0.9}
HOLDOUT_RATIO = 0.7
VOCABULARY_SIZE = 20000
CATEGORIES = (("country2", "country"), ("currency2", "currency"))
NUMERIC_FEATURES = ("days_campaign", "hours_prep", "goal")
FEATURE_ORDER = ("tfidfFeatures", *NUMERIC_FEATURES, "CAT_country", "CAT_currency")


def campaign_feature_stages(vocab_size: int = VOCABULARY_SIZE) -> list:
    """Text, category and assembly stages of the campaign model, in fitting order."""
    return [*text_stages("text", vocab_size), *category_stages(CATEGORIES), assembler(FEATURE_ORDER)]


def campaign_pipeline(vocab_size: int = VOCABULARY_SIZE, reg_param: float = 0.0) -> Pipeline:
    """The nine-stage campaign model: tokens, stop words, counts, IDF, two indexers,
    one-hot, assembly and the logistic regression."""
    return Pipeline(stages=[*campaign_feature_stages(vocab_size), logistic_regression(LABEL, reg_param=reg_param)])


def keyed_cleaned_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned campaigns with the stable row key used by every seeded split."""
    return clean_campaigns_frame(read_table_with_row_key(spark, folder, "campaigns"))


def campaign_split(spark: SparkSession, folder: str, validate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Train (90% of each class, seed 1492, repeats as drawn) and test (distinct rest).

    With `validate`, the cleaned rows are first checked against the cleaning job's
    guarantees and the job stops (CleanedTableInvalid) if any is broken.
    """
    cleaned = keyed_cleaned_campaigns(spark, folder)
    if validate:
        require_valid(cleaned)
    return train_test_split(cleaned, LABEL, TRAIN_FRACTIONS, SEED, ROW_KEY, CLEAN_COLUMNS)


def stratified_sample_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """About 90% of the cleaned rows of each outcome class, drawn with seed 1492."""
    cleaned = keyed_cleaned_campaigns(spark, folder)
    return stratified_sample(cleaned, LABEL, TRAIN_FRACTIONS, SEED, ROW_KEY).select(*CLEAN_COLUMNS)


def split_campaigns_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows labelled 'train' (the stratified sample) or 'test' (distinct rest)."""
    train, test = campaign_split(spark, folder)
    return train.select(*CLEAN_COLUMNS, F.lit("train").alias("split")).unionByName(
        test.select(*CLEAN_COLUMNS, F.lit("test").alias("split"))
    )


def _fit(stages: list, estimator, rows: DataFrame, label: str = LABEL, features: str = "features") -> tuple[PipelineModel, int]:
    """Fit feature stages and the estimator on `rows`; return the pipeline and row count."""
    return fit_with_features(stages, estimator, rows, label, features)


def train_evaluate_campaign_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the campaign model on the 90% train split and report test metrics.

    Rows: f1, auc, tp, fp, tn, fn, n_train (rows fitted) and n_test (test rows scored). Rows
    with a NULL or unseen category are dropped by the indexers and count in neither.
    """
    train, test = campaign_split(spark, folder, validate=True)
    model, n_train = _fit(campaign_feature_stages(), logistic_regression(LABEL), train)
    report = evaluate(model.transform(test), LABEL)
    return metric_rows(report, {"n_train": n_train}, with_count="n_test")


def model_path(spark: SparkSession, folder: str) -> str:
    """Where the tuned campaign model for the tables in `folder` is saved."""
    return job_folder(spark, "tune_save_campaign_model", folder) + "/model"


def tune_campaign_model(train: DataFrame, with_baseline: bool = False) -> tuple[list[dict], dict, PipelineModel, PipelineModel | None]:
    """Search penalty x vocabulary cap on a 70/30 hold-out of `train` and refit the best setting on all of it.

    Returns every setting's score, the chosen setting, its model and, if asked for, the model without
    penalty on the largest vocabulary. The features of all of train do not depend on the chosen setting, so
    they are fitted (with the largest cap) while the grid runs; the refits then fit only regressions.
    Texts are cut into words once, before all that.
    """
    stages = campaign_feature_stages(VOCABULARY_SIZE)
    words, fitted = stages[:2], stages[2:]
    train = PipelineModel(stages=words).transform(spread(train)).drop("text", "tokens").persist(StorageLevel.MEMORY_AND_DISK)
    table = baseline = None
    try:
        fit_part, score_part = holdout_split(train, HOLDOUT_RATIO, SEED, ROW_KEY)
        with ThreadPoolExecutor(max_workers=1) as pool:
            full = pool.submit(featurize, fitted, train, LABEL)
            results = tune_holdout(fitted, LABEL, fit_part, score_part, len(NUMERIC_FEATURES))
            feature_model, table, n = full.result()
        feature_model = PipelineModel(stages=[*words, *feature_model.stages])
        best = choose_best(results)
        lr = logistic_regression(LABEL, reg_param=best["reg_param"])
        model = fit_on_features(feature_model, table, n, lr, best["vocab_size"], len(NUMERIC_FEATURES))
        if with_baseline:
            baseline = fit_on_features(feature_model, table, n, logistic_regression(LABEL))
    finally:
        if table is not None:
            table.unpersist()
        train.unpersist()
    return results, best, model, baseline


def tune_save_campaign_model(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search the campaign model on a hold-out of train, refit the best setting, save the model.

    Returns one row per setting: reg_param, vocab_size, validation_f1, chosen. The
    refitted model's test metrics are written beside the saved model.
    """
    train, test = campaign_split(spark, folder, validate=True)
    results, best, model, _ = tune_campaign_model(train)
    out = job_folder(spark, "tune_save_campaign_model", folder)
    report = evaluate(model.transform(test), LABEL)
    with ThreadPoolExecutor(max_workers=2) as pool:
        saved = pool.submit(save_model, model, out + "/model")
        write_parquet(metric_rows(report, {}, with_count="n_test"), out + "/test_metrics")
        saved.result()
    rows = [dict(r, chosen=(r is best)) for r in results]
    return spark.createDataFrame(rows, "reg_param double, vocab_size int, validation_f1 double, chosen boolean")


def campaign_model_results(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model without penalty and the tuned one from the written cleaned table, and test both.

    The table is checked first: if a row breaks a guarantee of the cleaning job, nothing is trained
    (CleanedTableInvalid). Both models are tested on the same rows. The tuned model is saved and replaces
    an earlier one. One row per model: its setting, n_test, tp, fp, tn, fn, f1 and auc; without test rows
    f1 and auc are NULL.
    """
    cleaned = with_row_key(written_campaigns(spark, folder))
    require_valid(cleaned)
    train, test = train_test_split(cleaned, LABEL, TRAIN_FRACTIONS, SEED, ROW_KEY, CLEAN_COLUMNS)
    _, best, tuned, baseline = tune_campaign_model(train, with_baseline=True)
    save_model(tuned, job_folder(spark, "campaign_model_results", folder) + "/model")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for name, model, reg_param, cap in (("baseline", baseline, 0.0, VOCABULARY_SIZE),
                                        ("tuned", tuned, best["reg_param"], best["vocab_size"])):
        found = evaluate(model.transform(test), LABEL).first()
        n = int(found["n"] or 0) if found else 0
        counts = [int(found[c] or 0) if n else 0 for c in ("tp", "fp", "tn", "fn")]
        rows.append((name, reg_param, cap, n, *counts, *(found[c] if n else None for c in ("f1", "auc"))))
    test.unpersist()
    return spark.createDataFrame(
        rows, "model string, reg_param double, vocab_size int, n_test long, tp long, fp long, tn long, fn long, f1 double, auc double")


def backtest_campaign_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test the model on each launch year's campaigns after training it on all earlier launches.

    Every feature stage is fitted anew on the earlier years, so later launches can't leak into a result.
    One row per year that keeps both train and test rows: test_year, n_train, n_test, tp, fp, tn, fn, f1 and
    auc (NULL if test lacks a class). Rows without a launch time, without a country, or with a country or
    currency that no train row has, are left out.
    """
    parsed = parse_campaigns(read_table(spark, folder, "campaigns"))
    launched = parsed.withColumn("launch_year", F.year(epoch_date("launched_at"))).where("launch_year is not null")
    cleaned = clean_parsed(launched).where("country2 is not null").persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        years = [r["launch_year"] for r in cleaned.select("launch_year").distinct().orderBy("launch_year").collect()]
        for year in years[1:]:
            train, test = cleaned.where(F.col("launch_year") < year), cleaned.where(F.col("launch_year") == year)
            # A category with one value tells nothing, and can't be encoded.
            values = train.agg(*[F.count_distinct(c).alias(name) for c, name in CATEGORIES]).first()
            encoded = [name for _, name in CATEGORIES if values[name] > 1]
            stages = [*text_stages("text", VOCABULARY_SIZE), *category_stages(CATEGORIES, encoded=encoded),
                      assembler([*FEATURE_ORDER[:-len(CATEGORIES)], *[f"CAT_{name}" for name in encoded]])]
            model, n_train = _fit(stages, logistic_regression(LABEL, reg_param=PENALTIES[0]), train)
            found = evaluate(model.transform(test), LABEL).first()
            if found and found["n"]:
                rows.append((year, n_train, *(found[c] for c in ("n", "tp", "fp", "tn", "fn", "f1", "auc"))))
    finally:
        cleaned.unpersist()
    return spark.createDataFrame(
        rows, "test_year int, n_train long, n_test long, tp long, fp long, tn long, fn long, f1 double, auc double")


def saved_campaign_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The tuned model for `folder`, tuning and saving it first when none is saved yet."""
    path = model_path(spark, folder)
    if not model_exists(spark, path):
        tune_save_campaign_model(spark, folder)
    return load_model(path)


def score_frame(model: PipelineModel, open_rows: DataFrame) -> DataFrame:
    """Score cleaned unlabelled rows: project_id, probability of success, prediction at 0.3.

    Rows with a NULL or unseen country2 or currency2 are dropped by the model.
    """
    scored = with_p1(model.transform(open_rows))
    return scored.select(
        "project_id", F.col("p1").alias("probability"), predicted_class("p1").cast("int").alias("prediction")
    )


def score_open_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean unlabelled campaigns like the training rows and score them with the saved model.

    The numbers of rows in, scored and left out (NULL or unseen category) are saved
    next to the scores; both counts come from Parquet metadata, not from a rescan.
    """
    model = saved_campaign_model(spark, folder)
    raw = read_table(spark, folder, "campaigns_open")
    open_rows = clean_campaigns_frame(raw, labelled=False)
    out = job_folder(spark, "score_open_campaigns", folder)
    write_parquet(score_frame(model, open_rows), out + "/scores")
    scores = spark.read.parquet(out + "/scores")
    n_in, n_out = raw.count(), scores.count()
    report = spark.createDataFrame(
        [(n_in, n_out, n_in - n_out)], "rows_in long, rows_scored long, rows_left_out long"
    )
    write_parquet(report, out + "/report")
    return scores


def fit_campaign_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the campaign model on all cleaned rows and list its coefficients by feature.

    Rows: feature (term, numeric column or category value), slot, coefficient; the
    intercept comes first with slot -1.
    """
    model, _ = _fit(campaign_feature_stages(), logistic_regression(LABEL), keyed_cleaned_campaigns(spark, folder))
    names = feature_names(model)
    lr = stage_of(model, LogisticRegressionModel)
    coefs = lr.coefficients.toArray().tolist()
    rows = [("(intercept)", -1, float(lr.intercept))] + [(n, i, float(c)) for i, (n, c) in enumerate(zip(names, coefs))]
    return spark.createDataFrame(rows, "feature string, slot int, coefficient double")


def named_features(model: PipelineModel) -> list[tuple[str, str]]:
    """(source column, feature) of each assembled slot: terms, numeric columns, then category values."""
    named = [("text", term) for term in stage_of(model, CountVectorizerModel).vocabulary]
    named += [(name, name) for name in NUMERIC_FEATURES]
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    for (column, _), indexer in zip(CATEGORIES, indexers):
        named += [(column, label) for label in indexer.labels[:-1]]
    return named


def feature_names(model: PipelineModel) -> list[str]:
    """One name for each assembled slot, such as ``term=music``, ``goal`` or ``country2=US``."""
    return [feature if source in NUMERIC_FEATURES else f"{'term' if source == 'text' else source}={feature}"
            for source, feature in named_features(model)]


def fit_penalized_null_model(spark: SparkSession, folder: str, reg_param: float = 1.0) -> DataFrame:
    """Fit at the grid's strongest L1 penalty; every coefficient should vanish.

    One row: n_rows (rows that reached the fit), n_nonzero, intercept, probability (the
    mean p1 over those rows, equal for all of them when n_nonzero is 0).
    """
    cleaned = keyed_cleaned_campaigns(spark, folder)
    model, _ = _fit(campaign_feature_stages(), logistic_regression(LABEL, reg_param=reg_param), cleaned)
    lr = stage_of(model, LogisticRegressionModel)
    n_nonzero = int(sum(1 for c in lr.coefficients.toArray() if c != 0.0))
    scored = with_p1(model.transform(cleaned))
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_nonzero).alias("n_nonzero"),
        F.lit(float(lr.intercept)).alias("intercept"),
        F.avg("p1").alias("probability"),
    )


def fit_country_only_model(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic regression on the one-hot country alone.

    Its fitted p1 per country should equal that country's success share. Rows:
    country2, n, success_share, probability.
    """
    cleaned = keyed_cleaned_campaigns(spark, folder).where(F.col("country2").isNotNull())
    stages = [*category_stages([("country2", "country")]), assembler(["CAT_country"])]
    lr = logistic_regression(LABEL, reg_param=0.0, max_iter=100, elastic_net=0.0)
    model, _ = _fit(stages, lr, cleaned)
    scored = with_p1(model.transform(cleaned))
    return scored.groupBy("country2").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("success_share"),
        F.avg("p1").alias("probability"),
    )


def index_campaign_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indices of country2 and currency2 (currency over rows with a country)."""
    cleaned = keyed_cleaned_campaigns(spark, folder).where(F.col("country2").isNotNull())
    longform = cleaned.select(
        F.explode(F.array(
            F.struct(F.lit("country2").alias("column_name"), F.col("country2").alias("value")),
            F.struct(F.lit("currency2").alias("column_name"), F.col("currency2").alias("value")),
        )).alias("_p")
    ).select("_p.*").where(F.col("value").isNotNull())
    counts = longform.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per distinct code: a few hundred at most, so the per-column window is small.
    order = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def one_hot_campaign_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Set slot of the country and currency one-hot vectors of each row (NULL = last category)."""
    cleaned = keyed_cleaned_campaigns(spark, folder).where(F.col("country2").isNotNull())
    indexed = Pipeline(stages=category_stages(CATEGORIES)).fit(spread(cleaned))
    encoder = stage_of(indexed, OneHotEncoderModel)
    c_size, k_size = (n - 1 for n in encoder.categorySizes)
    rows = indexed.transform(cleaned)

    def slot(col, size):
        return F.when(F.col(col) < size, F.col(col).cast("int"))

    return rows.select(
        "project_id",
        slot("countryIndexed", c_size).alias("country_slot"),
        slot("currencyIndexed", k_size).alias("currency_slot"),
        F.lit(c_size).cast("int").alias("country_size"),
        F.lit(k_size).cast("int").alias("currency_size"),
    )


def assemble_campaign_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned row's assembled feature vector, flattened to (project_id, slot, value).

    Feature stages are fitted on all cleaned rows; only non-zero slots are listed, read
    from the sparse vectors without densifying them.
    """
    cleaned = keyed_cleaned_campaigns(spark, folder)
    model = Pipeline(stages=campaign_feature_stages()).fit(spread(cleaned))
    return vector_entries(model.transform(cleaned), "features", ["project_id"])


def document_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Labelled documents (quality 0/1) split 90/10 per class with seed 1492."""
    docs = read_table_with_row_key(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    rows = docs.join(labels, "doc_id").where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("quality").alias("label"), ROW_KEY
    )
    return train_test_split(rows, "label", TRAIN_FRACTIONS, SEED, ROW_KEY, ["doc_id", "text", "label"])


def train_document_quality_model(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign text classifier (TF-IDF only) trained and evaluated on document quality."""
    train, test = document_split(spark, folder)
    lr = logistic_regression("label", "tfidfFeatures")
    model, n_train = _fit(text_stages("text", VOCABULARY_SIZE), lr, train, "label", "tfidfFeatures")
    report = evaluate(model.transform(test), "label")
    return metric_rows(report, {"n_train": n_train}, with_count="n_test")
