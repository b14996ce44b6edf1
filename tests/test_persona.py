import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from driftnet.operators import persona
from driftnet.plans import persona as pp
from driftnet.plans import persona_sql as sql
from tests.oracle import assert_same

CASES = [
    (pp.run_read_user_labels, sql.USER_LABELS_SQL),
    (pp.run_read_adjacency, sql.ADJACENCY_SQL),
    (pp.run_read_status_lines, sql.STATUS_LINES_SQL),
    (pp.run_bucket_demographics, sql.DEMOGRAPHICS_SQL),
    (pp.run_user_documents, sql.USER_DOCUMENTS_SQL),
    (pp.run_combine_splits, sql.COMBINED_SQL),
    (pp.run_tfidf, sql.TFIDF_SQL),
]


@pytest.mark.parametrize("run,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, run, statement):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), folder, statement)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file string, line string")


def test_label_lines_and_buckets(spark):
    # Made-up label lines.
    rows = [(1, "users_train", "7||m||1989||北京 朝阳"), (2, "users_train", "8"), (3, "users_valid", "9||f||x||None"),
            (4, "users_valid", ""), (5, "users_valid", "10||f||1990||火星")]
    out = {r["line_id"]: r for r in persona.bucket_demographics(persona.read_user_labels(_lines(spark, rows))).collect()}
    assert (out[1]["age"], out[1]["region"]) == ("1980-1989", "华北")
    assert (out[2]["gender"], out[2]["age"], out[2]["region"]) == (None, None, None)
    assert (out[3]["age"], out[3]["region"]) == (None, "None")
    assert (out[5]["age"], out[5]["region"]) == ("1990+", None)
    assert 4 not in out


def test_status_lines_keep_commas(spark):
    # Made-up status lines.
    rows = [(1, "statuses_train", "7,1,2,web,2026-01-01,a,b，c"), (2, "statuses_train", "7,1,2,web"), (3, "statuses_valid", "8,x,2,,t,")]
    good, bad = persona.read_status_lines(_lines(spark, rows))
    got = {r["line_id"]: r for r in good.collect()}
    assert got[1]["content"] == "a,b，c" and got[3]["retweet_cnt"] is None and got[3]["content"] == ""
    assert [r["line_id"] for r in bad.collect()] == [2]


def test_tfidf_vectors_are_unit_length(spark, small_dir):
    weights = pp.run_tfidf(spark, small_dir)
    norms = weights.groupBy("split", "uid").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert norms and all(abs(r["n"] - 1.0) < 1e-9 for r in norms)


def test_csv_round_trip(spark, data_dir):
    rows = pp.latest_labels(spark, data_dir, "valid")
    back = pp.run_predictions_csv(spark, data_dir)
    want = sorted(tuple(r) for r in rows.select("uid", "age", "gender", F.col("region").alias("province")).collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_prediction_diff_counts(spark):
    left = spark.createDataFrame([("1", "a", None), ("2", "b", "x"), ("3", "c", "y")], "uid string, age string, gender string")
    right = spark.createDataFrame([("1", "a", None), ("2", "b", "z"), ("4", "d", "w")], "uid string, age string, gender string")
    r = persona.prediction_diff(left, right, "uid", ["age", "gender"]).first()
    assert (r["rows"], r["different"]) == (3, 2) and abs(r["ratio"] - 2 / 3) < 1e-12


def test_predictions_cover_validation_users(spark, small_dir):
    out = pp.run_predict_attributes(spark, small_dir)
    users = persona.latest_per_uid(pp.labels(spark, small_dir)).where("split = 'valid'").select("uid").distinct()
    assert out.count() == users.count()
    assert out.where(F.col("gender").isNull() | F.col("age").isNull() | F.col("region").isNull()).count() == 0


def test_predictions_learn_what_words_reveal(spark):
    # Made-up users whose words give away their gender; every fourth validation user has no label.
    rows, labels = [], []
    for i in range(240):
        gender = "mf"[i % 2]
        split = "train" if i < 120 else "valid"
        rows.append((split, str(i), f"common words {'engine' if gender == 'm' else 'garden'} number{i % 7}"))
        labels.append((split, str(i), None if split == "valid" and i % 4 < 2 else gender))
    docs = spark.createDataFrame(rows, "split string, uid string, text string")
    known = spark.createDataFrame(labels, "split string, uid string, gender string")
    found = {r["uid"]: r["gender"] for r in persona.predict_attributes(persona.feature_vectors(docs), known, ["gender"]).collect()}
    assert set(found) == {str(i) for i in range(120, 240)}
    assert all(found[uid] == "mf"[int(uid) % 2] for uid in found)


def test_predictions_after_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up users of two genders; one has no label.
    rows = [("train", "1", "engine oil"), ("train", "2", "garden rose"), ("valid", "3", "engine engine")]
    docs = spark.createDataFrame(rows, "split string, uid string, text string")
    known = spark.createDataFrame([("train", "1", "m"), ("train", "2", "f")], "split string, uid string, gender string")
    assert [tuple(r) for r in persona.predict_attributes(persona.feature_vectors(docs), known, ["gender"]).collect()] == [("3", "m")]


def test_whole_job_after_observed_metrics(spark, small_dir):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    out = pp.run_persona_attribute_job(spark, small_dir)
    assert out.count() == pp.latest_labels(spark, small_dir, "valid").count()


def test_keywords_leave_stop_words_out(spark):
    docs = spark.createDataFrame([("train", "1", "the the river mill"), ("train", "2", "the river")], "split string, uid string, text string")
    stop = spark.createDataFrame([("The",)], "term string")
    rows = [(r["uid"], r["rank"], r["term"]) for r in persona.keywords(docs, stop).sort("uid", "rank").collect()]
    assert rows == [("1", 1, "mill"), ("1", 2, "river"), ("2", 1, "river")]
