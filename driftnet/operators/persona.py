"""User-attribute prediction from text: line parsers, label buckets, documents, TF-IDF and models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftnet.session import work_dir

SPLIT_OF_FILE = r"_(train|valid)$"
FILES = [f"{kind}_{split}" for kind in ("users", "fans", "statuses") for split in ("train", "valid")]

# Provinces (first word of a location) and the region each belongs to.
REGIONS = {
    "东北": "辽宁 吉林 黑龙江",
    "华北": "河北 山西 内蒙古 北京 天津",
    "华东": "山东 江苏 安徽 浙江 台湾 福建 江西 上海",
    "华中": "河南 湖北 湖南",
    "华南": "广东 广西 海南 香港 澳门",
    "西南": "云南 重庆 贵州 四川 西藏",
    "西北": "新疆 陕西 宁夏 青海 甘肃",
    "境外": "其他 海外",
}
UNKNOWN_LOCATION = "None"
TOKEN = r"(?U)\w\w+"


def _lines(persona_lines: DataFrame, kind: str) -> DataFrame:
    files = [f"{kind}_train", f"{kind}_valid"]
    return persona_lines.where(F.col("file").isin(*files) & (F.col("line") != "")).withColumn(
        "split", F.regexp_extract("file", SPLIT_OF_FILE, 1)
    )


def read_user_labels(persona_lines: DataFrame) -> DataFrame:
    """``uid||gender||birth_year||location`` lines; missing trailing fields are null."""
    parts = F.split("line", r"\|\|", -1)
    return _lines(persona_lines, "users").select(
        "line_id",
        "split",
        F.get(parts, 0).alias("uid"),
        F.get(parts, 1).alias("gender"),
        F.get(parts, 2).try_cast("int").alias("birth_year"),
        F.get(parts, 3).alias("location"),
    )


def read_adjacency(persona_lines: DataFrame) -> DataFrame:
    """``uid fan fan ...`` lines to ``(uid, pos, fan)``; a user's latest line replaces earlier ones."""
    parts = F.split("line", " ", -1)
    lines = _lines(persona_lines, "fans").select("line_id", F.get(parts, 0).alias("uid"), parts.alias("_p"))
    latest = lines.groupBy("uid").agg(F.max_by("_p", "line_id").alias("_p"))
    fans = latest.select("uid", F.posexplode(F.slice("_p", 2, 1 << 30)).alias("pos", "fan"))
    return fans.select("uid", F.col("pos").cast("int").alias("pos"), "fan")


def read_status_lines(persona_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status lines split at their first five commas; returns ``(statuses, rejects)``."""
    parts = F.split("line", ",", 6)
    lines = _lines(persona_lines, "statuses").withColumn("_p", parts)
    good = lines.where(F.size("_p") == 6).select(
        "line_id",
        "split",
        F.col("_p")[0].alias("uid"),
        F.col("_p")[1].try_cast("bigint").alias("retweet_cnt"),
        F.col("_p")[2].try_cast("bigint").alias("review_cnt"),
        F.col("_p")[3].alias("source"),
        F.col("_p")[4].alias("time"),
        F.col("_p")[5].alias("content"),
    )
    rejects = lines.where(F.size("_p") < 6).select("line_id", "file", "line")
    return good, rejects


def region_of(location: Column) -> Column:
    pairs = [F.lit(x) for region, names in REGIONS.items() for name in names.split() for x in (name, region)]
    lookup = F.create_map(*pairs, F.lit(UNKNOWN_LOCATION), F.lit(UNKNOWN_LOCATION))
    return F.try_element_at(lookup, F.substring_index(location, " ", 1))


def age_band(year: Column) -> Column:
    return F.when(year >= 1990, F.lit("1990+")).when(year >= 1980, F.lit("1980-1989")).when(
        year.isNotNull(), F.lit("1979-")
    )


def bucket_demographics(users: DataFrame) -> DataFrame:
    """Birth year to an age band and location to one of eight regions; null stays null."""
    return users.select(
        "line_id", "split", "uid", "gender", age_band(F.col("birth_year")).alias("age"), region_of(F.col("location")).alias("region")
    )


def latest_per_uid(labels: DataFrame) -> DataFrame:
    """One labelled row per (split, uid): the one from the largest line_id."""
    cols = [c for c in labels.columns if c not in ("split", "uid")]
    best = labels.groupBy("split", "uid").agg(F.max_by(F.struct(*cols), F.col("line_id")).alias("_r"))
    return best.select("split", "uid", *[F.col(f"_r.{c}").alias(c) for c in cols])


def user_documents(users: DataFrame, statuses: DataFrame) -> DataFrame:
    """One text per (split, uid): the split's statuses concatenated in line order, '' when none."""
    texts = statuses.groupBy("split", "uid").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_id", "content"))), lambda s: s["content"]), ""
        ).alias("text")
    )
    return users.select("split", "uid").distinct().join(texts, ["split", "uid"], "left").select(
        "split", "uid", F.coalesce("text", F.lit("")).alias("text")
    )


def combine_splits(docs: DataFrame) -> DataFrame:
    """Training then validation rows; a uid with validation text carries it in both rows."""
    valid_text = docs.where((F.col("split") == "valid") & (F.col("text") != "")).groupBy("uid").agg(
        F.first("text").alias("_v")
    )
    return docs.join(valid_text, "uid", "left").select("split", "uid", F.coalesce("_v", "text").alias("text"))


def tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def term_counts(docs: DataFrame) -> DataFrame:
    """``(split, uid, term, tf)`` of every document."""
    exploded = docs.select("split", "uid", F.explode(tokens(F.col("text"))).alias("term"))
    return exploded.groupBy("split", "uid", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(counts: DataFrame, max_features: int = 10_000) -> DataFrame:
    """The ``max_features`` terms with the largest corpus count (ties by term), indexed from 0.

    The result has at most ``max_features`` rows, which bounds what later joins broadcast.
    """
    totals = counts.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    return top.withColumn("index", (F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term").asc())) - 1).cast("int"))


def tfidf(docs: DataFrame, max_features: int = 10_000, stop_words: DataFrame | None = None) -> DataFrame:
    """L2-normalised ``tf * (ln((1+n)/(1+df)) + 1)`` per (split, uid, term) over the vocabulary.

    Terms in ``stop_words(term)`` are left out before the vocabulary is chosen.
    """
    counts = term_counts(docs)
    if stop_words is not None:
        counts = counts.join(stop_words.select(F.lower("term").alias("term")).distinct(), "term", "left_anti")
    vocab = vocabulary(counts, max_features)
    n = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    kept = counts.join(F.broadcast(vocab.select("term", "df")), "term")
    raw = kept.withColumn("_w", F.col("tf") * (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("split", "uid")))
    return raw.select("split", "uid", "term", (F.col("_w") / norm).alias("weight")).where(F.col("weight") > 0)


TARGETS = ["gender", "age", "region"]
# L-BFGS iterations per model; held-out accuracy is flat well before this.
MAX_ITER = 50


def feature_vectors(docs: DataFrame, max_features: int = 10_000) -> DataFrame:
    """``(split, uid, features)`` sparse TF-IDF vectors equal to ``tfidf``'s weights.

    The vocabulary (at most ``max_features`` terms) and its idf weights are the only values
    brought to the driver; counting, weighting and normalising run in MLlib transformers.
    """
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    counts = term_counts(docs)
    vocab = sorted(vocabulary(counts, max_features).collect(), key=lambda r: r["index"])
    n = docs.count()
    idf = Vectors.dense([math.log((1.0 + n) / (1.0 + r["df"])) + 1.0 for r in vocab]) if vocab else Vectors.dense([0.0])
    terms = [r["term"] for r in vocab] or ["\u0000"]
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf").transform(
        docs.select("split", "uid", tokens(F.col("text")).alias("_tokens"))
    )
    weighted = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_w").transform(counted)
    return Normalizer(p=2.0, inputCol="_w", outputCol="features").transform(weighted).select("split", "uid", "features")


def predict_attributes(features: DataFrame, labels: DataFrame, targets: list[str] = TARGETS) -> DataFrame:
    """Per validation uid, each target's label when known, else a logistic-regression prediction.

    One multinomial model per target, L2-regularised with strength 1 (``regParam = 1/n`` on
    unstandardised features), trained on every user labelled for that target. Fitted models are
    stored under the checkpoint root and predict as read back: a model fresh from training holds a
    summary bound to its session, which can't be sent to tasks once the session has observed metrics.
    """
    from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
    from pyspark.ml.feature import IndexToString, StringIndexer

    from concurrent.futures import ThreadPoolExecutor

    models = work_dir(features.sparkSession, "attribute_models")
    data = features.join(labels.select("split", "uid", *targets), ["split", "uid"], "left")
    valid = data.where(F.col("split") == "valid").select("uid", "features", *targets)

    def fit(target: str) -> DataFrame | None:
        known = F.col(target).isNotNull() & (F.col(target) != "")
        train = data.where(known).select("features", F.col(target).alias("_y"))
        n = train.count()
        if n == 0:
            return None
        indexer = StringIndexer(inputCol="_y", outputCol="label").fit(train)
        LogisticRegression(
            regParam=1.0 / n, elasticNetParam=0.0, standardization=False, family="multinomial", maxIter=MAX_ITER
        ).fit(indexer.transform(train)).save(f"{models}/{target}")
        model = LogisticRegressionModel.load(f"{models}/{target}")
        unknown = valid.where(~known).select("uid", "features")
        return IndexToString(inputCol="prediction", outputCol=f"_p_{target}", labels=indexer.labels).transform(
            model.transform(unknown)
        ).select("uid", f"_p_{target}")

    # The three models share the cached features and are fitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        predicted = dict(zip(targets, pool.map(fit, targets)))
    out = valid.select("uid", *targets)
    for target in targets:
        if predicted[target] is None:
            continue
        out = out.join(predicted[target], "uid", "left").withColumn(
            target, F.coalesce(F.nullif(F.col(target), F.lit("")), F.col(f"_p_{target}"))
        ).drop(f"_p_{target}")
    return out.select("uid", *targets)


def prediction_diff(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows``, ``different`` (missing on the right or any column differs, null-safe) and ``ratio``."""
    r = right.select(key, *[F.col(c).alias(f"_r_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = left.join(r, key, "left")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    differs = F.col("_hit").isNull() | ~same
    agg = joined.agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("different"))
    return agg.select(
        F.col("rows").cast("long"), F.col("different").cast("long"),
        F.try_divide(F.col("different").cast("double"), F.col("rows").cast("double")).alias("ratio"),
    )


def keywords(docs: DataFrame, stop_words: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` terms of largest weight per document, ties by term; weights compare to nine decimals."""
    best = Window.partitionBy("split", "uid").orderBy(F.round("weight", 9).desc(), "term")
    ranked = tfidf(docs, stop_words=stop_words).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= size).select("split", "uid", "rank", "term", "weight")
