import pytest
from pyspark.sql import functions as F

from driftnet.operators import crawl, movies
from driftnet.plans import catalog as cp


RESPONSE_SCHEMA = "seq long, fetched_at timestamp, url string, status int, body string, meta map<string,string>"


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_routing_policies(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, "u1", 400, "", {"spider": "movie_list"}),
        (2, t, "u2", 500, "", {"spider": "movie_html"}),
        (3, t, "https://x.test/account/unhuman?a", 200, "", {"spider": "people_api"}),
        (4, t, "u4", 403, "", {"spider": "people_follow"}),
        (5, t, "u5", 400, "", {"spider": "people_html"}),
        (6, t, "u6", 302, "", {"spider": "people_api"}),
        (7, t, "u7", 404, "", {"spider": "cards"}),
        (8, t, "u8", 200, "{", {"spider": "movie_api"}),
    ]
    got = {r["seq"]: (r["action"], r["not_before"]) for r in crawl.route_responses(_responses(spark, rows)).collect()}
    assert got[1] == ("backoff", t + dt.timedelta(seconds=300))
    assert got[2] == ("retry", t)
    assert got[3] == ("drop", None)
    assert got[4][0] == "backoff" and got[5][0] == "drop" and got[6][0] == "retry" and got[7][0] == "retry"
    assert got[8] == ("parse", None)


def test_listing_rejects_are_counted(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, "u", 200, '{"data":[{"id":"1","url":"a","title":" T ","rate":""},{"id":"2","rate":"7.5"}]}', {"spider": "movie_list", "tag": "x", "offset": "20"}),
        (2, t, "u", 200, '{"data":[', {"spider": "movie_list"}),
        (3, t, "u", 200, '[1,2]', {"spider": "movie_list"}),
    ]
    responses = _responses(spark, rows)
    out = sorted(crawl.explode_listings(responses).collect(), key=lambda r: r["pos"])
    assert [(r["movie_id"], r["title"], r["rate"], r["offset"]) for r in out] == [("1", " T ", None, 20), ("2", None, 7.5, 20)]
    assert crawl.listing_reject_count(responses).first()["rejected"] == 2


def test_clean_movies_example(spark):
    rows = spark.createDataFrame(
        [(1, ["2008-04-30(x/y)", "2008"], ["120分钟(导演剪辑版)", "90（国际）"]), (2, [""], [])],
        "seq long, release_date array<string>, runtime array<string>",
    )
    out = {r["seq"]: r for r in movies.clean_movies(rows).collect()}
    assert out[1]["release_date"] == ["2008-04-30", "2008"]
    assert out[1]["runtime"] == ["120分钟", "90（国际）"]
    assert out[2]["release_date"] is None


def test_detail_page_extraction(spark):
    import datetime as dt

    # A made-up detail page.
    page = (
        '<div id="info"><span>导演</span>: <a>甲 乙</a><br/>\n'
        "类型: 剧情 / 爱情<br/>\n类型: 喜剧<br/>\n上映日期: 2008-01-01(中国)<br/>\n片长: 120分钟<br/>\n"
        "无冒号行<br/>\n</div>"
        '<span property="v:summary" class="x">  Tom &amp; Jerry \n </span>'
    )
    rows = [(1, dt.datetime(2026, 1, 1), "u", 200, page, {"spider": "movie_html", "id": "42"})]
    out = movies.extract_movies_html(_responses(spark, rows), None).first()
    assert out["doc_id"] == "42"
    assert out["directors"] == ["甲乙"]
    assert out["genres"] == ["喜剧"]
    assert out["release_date"] == ["2008-01-01(中国)"]
    assert out["runtime"] == ["120分钟"]
    assert out["source"] == ["Unknown"] and out["aliases"] == [""] and out["imdb_url"] == ""
    assert out["casts"] == [] and out["summary"] == "Tom & Jerry"


def test_info_block_with_inner_blocks(spark):
    import datetime as dt

    # Made-up detail pages: blocks inside the info block, other spellings of its tag, one that ends within it.
    inner = "<DIV class='a'>导演: 甲<div>\n</div></DIV>\n<divider>类型: 喜剧</divider>\n"
    pages = [
        f'<div><div id="info">{inner}</div>\n语言: 法语</div>', f"<div data-id=info2>x</div><div class='b' id='info' >{inner}</div >",
        f'<div id="info">{inner}', '<div id="information">类型: 喜剧</div>',
    ]
    rows = [(i, dt.datetime(2026, 1, 1), "u", 200, p, {"spider": "movie_html", "id": str(i)}) for i, p in enumerate(pages)]
    found = movies.extract_movies_html(_responses(spark, rows), None).collect()
    assert {(r["seq"], *r["directors"], *r["genres"], *r["lang"]) for r in found} == {(0, "甲", "喜剧", "Unknown"), (1, "甲", "喜剧", "Unknown")}
    assert {r["seq"] for r in movies.html_rejects(_responses(spark, rows)).collect()} == {2, 3}


def test_export_counts_are_taken_while_writing(spark, tmp_path):
    rows = [("1", "a"), ("2", None), (None, "b"), ("3", "c")]
    catalog = spark.createDataFrame(rows, "doc_id string, title string")
    kinds = {f.name: f.dataType for f in cp.MOVIE_SCHEMA}
    catalog = catalog.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in kinds if c not in catalog.columns])
    exported = cp.replace_export(catalog, str(tmp_path))
    assert {r["doc_id"] for r in exported.collect()} == {"1", "3"}
    counts = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/counts/data").first()
    assert (counts["processed"], counts["total"]) == (2, 4)


def test_insert_new_keeps_first_and_is_idempotent(spark):
    batch = spark.createDataFrame([("a", 5, "x"), ("a", 3, "y"), ("b", 9, "z")], "doc_id string, seq long, title string")
    first = movies.insert_new(None, batch)
    assert sorted(tuple(r) for r in first.collect()) == [("a", 3, "y"), ("b", 9, "z")]
    assert movies.insert_new(first, batch).count() == 0


def test_facet_grid_has_423_rows(spark, small_dir):
    out = cp.run_facet_coverage(spark, small_dir)
    rows = out.collect()
    assert len(rows) == 423 and len({r["tag"] for r in rows}) == 423
    assert {r["facet"] for r in rows} == {"nation", "genre", "pair", "kind"}


def test_catalog_job_resumes_and_repeats(spark, data_dir, tmp_path):
    responses = spark.read.parquet(f"{data_dir}/responses.parquet")
    median = responses.select(F.percentile("seq", 0.5).cast("long")).first()[0]
    whole = cp.build_movie_catalog(spark, responses, str(tmp_path / "one"))["export"]
    root = str(tmp_path / "two")
    cp.build_movie_catalog(spark, responses, root, [median])
    split = cp.build_movie_catalog(spark, responses, root, [median, None])["export"]
    again = cp.build_movie_catalog(spark, responses, root, [median, None])["export"]
    assert _rows(split) == _rows(whole) == _rows(again)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_retries_keep_the_longest_backoff(spark):
    import datetime as dt

    t = [dt.datetime(2026, 1, 1, 0, m) for m in range(9)]
    movie = {"spider": "movie_html"}
    rows = [
        (1, t[0], "a", 500, "", movie), (2, t[1], "a", 200, "", movie), (3, t[2], "a", 400, "", movie), (4, t[3], "a", 503, "", movie),
        (5, t[4], "b", 500, "", movie), (6, t[5], "b", 200, "", movie),
    ]
    (row,) = crawl.retry_schedule(_responses(spark, rows)).collect()
    assert tuple(row) == ("a", 1, 1, t[7])


def test_filmographies(spark):
    catalog = spark.createDataFrame(
        [("1", 8.0, ["Ann Lee", "AnnLee"], ["Ann Lee", " "]), ("2", None, None, ["Ann Lee"]), ("3", 6.0, [], ["Bo"])],
        "doc_id string, rate double, directors array<string>, casts array<string>",
    )
    found = {tuple(r) for r in movies.filmographies(catalog).collect()}
    assert found == {("AnnLee", 1, 2, 8.0), ("Bo", 0, 1, 6.0)}


def test_export_replaces_the_table(spark, tmp_path):
    def catalog(*titles):
        rows = [(i, str(i), None, t, None, *[None] * 8, None, None) for i, t in enumerate(titles)]
        return spark.createDataFrame(rows, cp.MOVIE_SCHEMA)

    first = cp.replace_export(catalog("a", "b", None), f"{tmp_path}/export")
    second = cp.replace_export(catalog("c"), f"{tmp_path}/export")
    assert {r["title"] for r in first.collect()} == {"a", "b"}
    assert {r["title"] for r in second.collect()} == {"c"}
    counts = cp.RunStore(spark, f"{tmp_path}/export/counts", cp._COUNTS_SCHEMA).read()
    assert {tuple(r) for r in counts.collect()} == {(2, 3), (1, 1)}


def test_no_exchange_carries_page_bodies(spark, data_dir, capsys):
    batch = cp.responses_of(spark, data_dir)
    parse = batch.where(crawl.fault().isNull()).where(crawl.action() == "parse")
    crawl.explode_listings(parse).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_facets_count_each_movie_once(spark):
    rows = [("1", ["美国", "英国"], ["剧情", "电影"]), ("1", ["美国"], ["剧情"]), ("2", ["美国"], None)]
    catalog = spark.createDataFrame(rows, "doc_id string, source array<string>, genres array<string>")
    facets = movies.facet_coverage(catalog, spark).where("movies > 0")
    found = {(r["tag"], r["facet"]): r["movies"] for r in facets.withColumn("tag", F.url_decode("tag")).collect()}
    assert found == {
        ("美国", "nation"): 2, ("英国", "nation"): 1, ("剧情", "genre"): 1, ("电影", "kind"): 1, ("美国,剧情", "pair"): 1, ("英国,剧情", "pair"): 1,
    }
    assert movies.facet_coverage(catalog, spark).count() == 423
