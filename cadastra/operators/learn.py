"""Models over the registry with Spark MLlib: company size imputation and
closure risk. Feature preparation is column expressions; training and scoring
are distributed MLlib pipelines (no driver-side data)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.dates import parse_yyyymmdd

SIZE_CLASSES = (1, 3, 5)


def head_office_activity(est: DataFrame) -> DataFrame:
    """One main activity per root, from its head office (smallest code if several)."""
    return est.where((F.col("matriz_filial") == 1) & F.col("cnpj_basico").isNotNull()) \
        .groupBy("cnpj_basico").agg(F.min("codigo_cnae").alias("codigo_cnae"))


def size_features(empresa: DataFrame, activity: DataFrame) -> DataFrame:
    """Company rows with features: log capital and its digits, legal nature, activity code and division."""
    j = empresa.join(activity, "cnpj_basico", "left")
    return j.select(
        "cnpj_basico", "porte_empresa",
        F.coalesce(F.log1p(F.greatest(F.col("capital_social"), F.lit(0.0))), F.lit(-1.0)).alias("log_capital"),
        F.col("capital_social").isNull().cast("double").alias("sem_capital"),
        F.coalesce(F.col("natureza_juridica"), F.lit(-1)).cast("string").alias("natureza"),
        F.coalesce((F.col("codigo_cnae") / 100000).cast("int"), F.lit(-1)).cast("string").alias("divisao"),
        F.col("codigo_cnae").cast("string").alias("atividade"),
        F.length(F.floor(F.abs("capital_social")).try_cast("decimal(38,0)").cast("string")).cast("string").alias("digitos"),
    )


def size_model(categories: int) -> Pipeline:
    """`categories`: the most values that one of the code features has; the trees need a bin for each."""
    return Pipeline(stages=[
        StringIndexer(inputCol="natureza", outputCol="natureza_i", handleInvalid="keep"),
        StringIndexer(inputCol="divisao", outputCol="divisao_i", handleInvalid="keep"),
        VectorAssembler(inputCols=["log_capital", "sem_capital", "natureza_i", "divisao_i"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8,
                               maxBins=max(32, categories + 1), seed=7),
    ])


def _size_label() -> F.Column:
    expr = None
    for i, size in enumerate(SIZE_CLASSES):
        cond = F.col("porte_empresa") == size
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def train_size_model(features: DataFrame):
    """Fit on labelled rows. The training set is checkpointed first: the forest
    scans it once per tree level, and without a cut it would recompute the whole
    cleaning and join plan on every scan."""
    labelled = features.where(F.col("porte_empresa").isin(*SIZE_CLASSES)).withColumn("label", _size_label())
    labelled = labelled.checkpoint(eager=True)
    codes = labelled.agg(F.count_distinct("natureza"), F.count_distinct("divisao")).first()
    return size_model(max(codes)).fit(labelled)


# Simple rules beside the forest: the most common class of all rows, or of those with the same value.
SIZE_RULES = ("", "natureza", "atividade", "digitos")


def by_most_common(train: DataFrame, rows: DataFrame, feature: str) -> DataFrame:
    """Predict each row's class as the most common one of its value of `feature`; of all rows where the value is new."""
    overall = train.agg(F.mode("porte_empresa", True)).first()[0]
    if not feature:
        return rows.withColumn("porte_previsto", F.lit(overall))
    common = train.where(F.col(feature).isNotNull()).groupBy(feature).agg(F.mode("porte_empresa", True).alias("_comum"))
    return rows.join(common, feature, "left").withColumn("porte_previsto", F.coalesce("_comum", F.lit(overall)))


def by_forest(model, rows: DataFrame) -> DataFrame:
    classes = F.array(*[F.lit(c) for c in SIZE_CLASSES])
    return model.transform(rows).withColumn("porte_previsto", F.element_at(classes, F.col("prediction").cast("int") + 1))


def predict_size(labelled: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `porte_previsto`, by the forest or by a simple rule: whichever was right most often on a fifth of the labelled rows.

    The forest sees activity only by division. Where one code alone tells the size, the rule of that code wins.
    """
    labelled = labelled.where(F.col("porte_empresa").isin(*SIZE_CLASSES)).checkpoint(eager=True)
    fold = F.pmod(F.xxhash64("cnpj_basico"), F.lit(5))
    train, held = labelled.where(fold != 0), labelled.where(fold == 0)
    right = F.avg((F.col("porte_previsto") == F.col("porte_empresa")).cast("double"))
    model = train_size_model(train)
    scores = {rule: by_most_common(train, held, rule).agg(right).first()[0] or 0.0 for rule in SIZE_RULES}
    best = max(SIZE_RULES, key=scores.get)
    if (by_forest(model, held).agg(right).first()[0] or 0.0) > scores[best]:
        return by_forest(model, rows)
    return by_most_common(labelled, rows, best)


def impute_company_size(empresa: DataFrame, est: DataFrame) -> DataFrame:
    """Predicted size (1, 3 or 5) for companies whose size is missing, learned from the others."""
    feats = size_features(empresa, head_office_activity(est)).checkpoint(eager=True)
    missing = feats.where(F.col("porte_empresa").isNull() & F.col("cnpj_basico").isNotNull())
    return predict_size(feats, missing).select("cnpj_basico", F.col("porte_previsto").cast("int"))


def size_holdout_accuracy(empresa: DataFrame, est: DataFrame) -> dict[str, float]:
    """Accuracy on odd roots, learned from even ones: of the predictions (`modelo`) and of each simple rule."""
    feats = size_features(empresa, head_office_activity(est)).where(F.col("porte_empresa").isin(*SIZE_CLASSES)).checkpoint(eager=True)
    train, test = feats.where(F.col("cnpj_basico") % 2 == 0), feats.where(F.col("cnpj_basico") % 2 == 1)
    right = F.avg((F.col("porte_previsto") == F.col("porte_empresa")).cast("double"))
    return {"modelo": predict_size(train, test).agg(right).first()[0]} | {r: by_most_common(train, test, r).agg(right).first()[0] for r in SIZE_RULES}


# ----------------------------------------------------------------- closure risk


def closure_features(est: DataFrame, empresa: DataFrame, simples: DataFrame, as_of: str) -> DataFrame:
    """Establishment features: age, head office, activity division, state, nature, size, capital, regime.

    The age of a closed establishment ends with its closing date, that of others on `as_of`.
    """
    closed = F.when(F.col("codigo_situacao") == 8, parse_yyyymmdd(F.col("data_situacao_cadastral")))
    start = parse_yyyymmdd(F.col("data_inicio_atividades"))
    emp = empresa.where(F.col("cnpj_basico").isNotNull()).groupBy("cnpj_basico").agg(
        F.max("natureza_juridica").alias("natureza_juridica"),
        F.max("porte_empresa").alias("porte_empresa"),
        F.max("capital_social").alias("capital_social"))
    sim = simples.where(F.col("cnpj_basico").isNotNull()).groupBy("cnpj_basico").agg(
        F.max(F.upper(F.col("opcao_simples")) == "S").alias("simples"))
    j = est.join(emp, "cnpj_basico", "left").join(sim, "cnpj_basico", "left")
    return j.select(
        "cnpj_completo", "codigo_situacao",
        F.coalesce(F.datediff(F.coalesce(closed, F.lit(as_of).cast("date")), start) / 365.25, F.lit(-1.0)).alias("idade"),
        F.coalesce((F.col("matriz_filial") == 1).cast("double"), F.lit(0.0)).alias("matriz"),
        F.coalesce((F.col("codigo_cnae") / 100000).cast("int"), F.lit(-1)).cast("string").alias("divisao"),
        F.coalesce(F.col("uf"), F.lit("?")).alias("uf"),
        F.coalesce(F.col("natureza_juridica"), F.lit(-1)).cast("string").alias("natureza"),
        F.coalesce(F.col("porte_empresa"), F.lit(0)).cast("double").alias("porte"),
        F.coalesce(F.log1p(F.greatest(F.col("capital_social"), F.lit(0.0))), F.lit(-1.0)).alias("log_capital"),
        F.coalesce(F.col("simples").cast("double"), F.lit(0.0)).alias("simples"),
    )


def closure_model() -> Pipeline:
    cats = ["divisao", "uf", "natureza"]
    return Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=["idade", "matriz", "porte", "log_capital", "simples",
                                   *[f"{c}_v" for c in cats]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def closure_risk(est: DataFrame, empresa: DataFrame, simples: DataFrame, as_of: str) -> DataFrame:
    """Probability of closure on `as_of` for each active establishment, learned from active vs closed ones."""
    feats = closure_features(est, empresa, simples, as_of).checkpoint(eager=True)
    known = feats.where(F.col("codigo_situacao").isin(2, 8)).withColumn(
        "label", (F.col("codigo_situacao") == 8).cast("double"))
    model = closure_model().fit(known)
    active = feats.where(F.col("codigo_situacao") == 2)
    scored = model.transform(active)
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select("cnpj_completo", risk.alias("risco_baixa"))
