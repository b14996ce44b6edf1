import math

from pyspark.sql import functions as F

from driftnet.functions.analysis import default_tokens, han_grams
from driftnet.operators import search


def test_analysis(spark):
    row = spark.range(1).select(
        default_tokens(F.lit("Iron Man 钢铁侠 x_1")).alias("d"), han_grams(F.lit("ab钢铁侠")).alias("g")
    ).first()
    assert row["d"] == ["iron", "man", "钢", "铁", "侠", "x_1"]
    assert sorted(row["g"]) == sorted(["钢", "钢铁", "钢铁侠", "铁", "铁侠", "侠"])


def _docs(spark):
    # A made-up catalog of three movies.
    return spark.createDataFrame(
        [("1", "Iron Man", ["剧情"], "a hero"), ("2", "Iron Iron Giant", ["喜剧"], "robot"), ("3", "Up", ["剧情"], None)],
        "doc_id string, title string, genres array<string>, summary string",
    ).select(
        "doc_id", "title", "genres", "summary",
        *[F.lit(None).cast("array<string>").alias(c) for c in ["directors", "casts", "source", "lang", "runtime", "aliases"]],
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("imdb_url"),
    )


def _queries(spark, rows):
    return spark.createDataFrame(rows, "query_id long, query string")


def test_bm25_formula(spark):
    postings, stats = search.build_postings(_docs(spark))
    scored = search.scored_postings(postings, stats)
    hits = {r["doc_id"]: r["score"] for r in search.match_search(_queries(spark, [(1, "iron")]), scored).collect()}
    n, df, avg = 3, 2, (2 + 3 + 1) / 3
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    want1 = idf * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / avg))
    want2 = idf * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / avg))
    assert abs(hits["1"] - want1) < 1e-9 and abs(hits["2"] - want2) < 1e-9


def test_query_parsing(spark):
    q = _queries(spark, [(1, "%E9%92%A2 -?片名:a,b  !类型:剧情 ?x+y 演员:z --")])
    rows = [r.asDict() for r in search.parse_clauses(q).orderBy("clause").collect()]
    assert [(r["occur"], r["exact"], r["field"], r["value"]) for r in rows] == [
        ("must", False, "title", "钢"),
        ("must_not", False, "title.cn", "a b"),
        ("must", True, "genres", "剧情"),
        ("should", False, "title", "x+y"),
        ("must", False, None, "z"),
    ]


def test_boolean_semantics(spark):
    postings, stats = search.build_postings(_docs(spark))
    scored = search.scored_postings(postings, stats)
    docs = _docs(spark).select("doc_id")
    q = _queries(spark, [(1, "iron -giant"), (2, "-iron"), (3, "?up ?man"), (4, "!类型:剧情"), (5, "演员:x")])
    hits, rejects = search.search_query_log(q, scored, docs)
    got = sorted((r["query_id"], r["doc_id"]) for r in hits.collect())
    assert got == [(1, "1"), (2, "3"), (3, "1"), (3, "3"), (4, "1"), (4, "3")]
    assert [r["query_id"] for r in rejects.collect()] == [5]
    zero = [r["score"] for r in hits.where("query_id = 2").collect()]
    assert zero == [0.0]


def test_search_page_bounds(spark):
    hits = spark.createDataFrame([(1, f"d{i:02d}", float(i % 3)) for i in range(25)], "query_id long, doc_id string, score double")
    pages = spark.createDataFrame([(1, 3)], "query_id long, page int")
    rows = search.search_page(hits, pages).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(21, 26))
    r = rows[0]
    assert (r["total"], r["last"], r["pmin"], r["pmax"]) == (25, 3, 1, 3)
    first = search.search_page(hits, spark.createDataFrame([(1, None)], "query_id long, page int")).orderBy("rank").collect()
    assert [(r["score"], r["doc_id"]) for r in first] == [(2.0, f"d{i:02d}") for i in range(2, 25, 3)] + [(1.0, "d01"), (1.0, "d04")]


def test_complete_prefixes(spark):
    words = spark.createDataFrame([("apple",), ("app",), ("Apple",), ("b",)], "word string")
    prefixes = spark.createDataFrame([("app",), ("",), ("zz",)], "prefix string")
    got = sorted(tuple(r) for r in search.complete_prefixes(prefixes, words).collect())
    assert got == sorted([("app", "app"), ("app", "apple"), ("", "apple"), ("", "app"), ("", "Apple"), ("", "b")])


def test_page_far_beyond_the_end(spark):
    hits = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0)], "query_id long, doc_id string, score double")
    pages = spark.createDataFrame([(1, 2_000_000_000), (2, None)], "query_id long, page int")
    assert [r["query_id"] for r in search.search_page(hits, pages).collect()] == [2]


def test_term_stats(spark):
    queries = spark.createDataFrame(
        [(1, "-a  b"), (2, "-a%20b"), (3, "a a"), (4, ""), (5, "!-")], "query_id long, query string"
    )
    hits = spark.createDataFrame([(3, "x")], "query_id long, doc_id string")
    rows = {(r["kind"], r["text"]): (r["searches"], r["rank"]) for r in search.search_term_stats(queries, hits).collect()}
    assert rows == {
        ("term", "a"): (3, 1), ("term", "b"): (2, 2), ("no_hits", "-a b"): (2, 1), ("no_hits", ""): (1, 2), ("no_hits", "!-"): (1, 2),
    }


def test_term_search_finds_whole_values(spark):
    postings = spark.createDataFrame([("genres", "x y", "1"), ("genres", "x", "2"), ("lang", "x", "3")], "field string, term string, doc_id string")
    queries = spark.createDataFrame([(1, "类型:x"), (2, "类型:x,y"), (3, "x")], "query_id long, query string")
    assert {(r["query_id"], r["doc_id"]) for r in search.term_search(queries, postings).collect()} == {(1, "2"), (2, "1")}


def test_ratings_and_dates(spark):
    docs = spark.createDataFrame(
        [("1", 8.3, ["1999-05-01", "2000"]), ("2", None, ["1999-06"]), ("3", 8.0, None)], "doc_id string, rate double, release_date array<string>"
    )
    queries = spark.createDataFrame([(1, "评分:8.3"), (2, "日期:1999"), (3, "日期:1999-05"), (4, "评分:8 日期:1999"), (5, "-评分:8.0")], "query_id long, query string")
    clauses = search.parse_clauses(queries)
    nothing = spark.createDataFrame([], "field string, term string, doc_id string, score double")
    hits = search.boolean_search(clauses, nothing, docs, search.value_matches(clauses, docs)).collect()
    assert {(r["query_id"], r["doc_id"], r["score"]) for r in hits} == {
        (1, "1", 1.0), (2, "1", 1.0), (2, "2", 1.0), (3, "1", 1.0), (5, "1", 0.0), (5, "2", 0.0),
    }


def test_all_but_excluded_documents(spark):
    docs = spark.range(50).select(F.col("id").cast("string").alias("doc_id"))
    queries = spark.createDataFrame([(1,), (2,)], "query_id long")
    excluded = spark.createDataFrame([(1, "7"), (1, "7"), (1, "9")], "query_id long, doc_id string")
    rows = search.all_but(queries, excluded, docs)
    got = [tuple(r) for r in rows.collect()]
    want = {(q, str(d)) for q in (1, 2) for d in range(50)} - {(1, "7"), (1, "9")}
    assert len(got) == len(want) and set(got) == want


def test_common_terms_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 10)
    terms = spark.createDataFrame([(q, "a") for q in range(20)] + [(1, "b")], "query_id long, term string")
    postings = spark.createDataFrame([("a", str(d)) for d in range(5)] + [("b", "0"), ("c", "1")], "term string, doc_id string")
    got = [(r["query_id"], r["term"], r["doc_id"]) for r in search.join_postings(terms, postings, ["term"]).collect()]
    assert sorted(got) == sorted([(q, "a", str(d)) for q in range(20) for d in range(5)] + [(1, "b", "0")])


def test_matches_of_a_lot_stay_in_their_task(spark, monkeypatch):
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 10)
    postings, stats = search.build_postings(_docs(spark))
    clauses = search.parse_clauses(_queries(spark, [(i, "iron ?giant -up") for i in range(9)]))
    found = search.found_documents(clauses, search.scored_postings(postings, stats))
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    lots, tasks = {r["lot"] for r in rows}, {(r["lot"], r["task"]) for r in rows}
    assert len(lots) == len(tasks) > 1
    assert sorted((r["query_id"], r["doc_id"]) for r in rows) == [(i, d) for i in range(9) for d in ("1", "2")]
