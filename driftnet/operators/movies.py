"""Movie records from detail pages and API responses, the catalog store and its export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.functions.text import inner_markup, is_json_object, meta_get, py_strip, remove_tags, unescape
from driftnet.operators.crawl import ok_spider

MOVIE_COLUMNS = [
    "seq", "doc_id", "url", "title", "rate", "directors", "casts", "genres", "source", "lang",
    "release_date", "runtime", "aliases", "imdb_url", "summary",
]
EXPORT_COLUMNS = [c for c in MOVIE_COLUMNS if c != "seq"]

SUMMARY_SPAN = r'<span property="v:summary"[^>]*>([^<]*)'

# Labels of the detail-page info lines.
LABEL_GENRES, LABEL_SOURCE, LABEL_LANG = "类型", "制片国家/地区", "语言"
LABEL_DATE, LABEL_RUNTIME, LABEL_ALIASES, LABEL_IMDB = "上映日期", "片长", "又名", "IMDb链接"
LABEL_DIRECTORS, LABEL_CASTS = "导演", "主演"

_NAMES = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))
_STRINGS = T.ArrayType(T.StringType())
MOVIE_API_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.StructType([T.StructField("value", T.StringType())])),
        T.StructField("directors", _NAMES),
        T.StructField("actors", _NAMES),
        T.StructField("genres", _STRINGS),
        T.StructField("countries", _STRINGS),
        T.StructField("languages", _STRINGS),
        T.StructField("pubdate", _STRINGS),
        T.StructField("durations", _STRINGS),
        T.StructField("aka", _STRINGS),
        T.StructField("intro", T.StringType()),
    ]
)


def latest_listing(listings: DataFrame) -> DataFrame:
    """The most recent listing element per movie id: ``(movie_id, l_url, l_title, l_rate)``."""
    best = listings.groupBy("movie_id").agg(
        F.max_by(F.struct("url", "title", "rate"), F.struct("seq", "pos")).alias("_l")
    )
    return best.select(
        "movie_id", F.col("_l.url").alias("l_url"), F.col("_l.title").alias("l_title"), F.col("_l.rate").alias("l_rate")
    )


def info_block(body: Column | str = "body") -> Column:
    """Markup of the page's info block, null where the page has none or ends within it."""
    return inner_markup(body, "div", "id", "info")


def _info_value(entries: Column, label: str) -> Column:
    """The value of the last info line with ``label``, null when there is none."""
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == label), F.lit(-1))["v"]


def _split_or(entries: Column, label: str, default: list[str]) -> Column:
    value = _info_value(entries, label)
    fallback = F.array(*[F.lit(x) for x in default]) if default else F.array().cast("array<string>")
    return F.when(value.isNull(), fallback).otherwise(F.split(value, "/", -1))


def html_pages(responses: DataFrame) -> DataFrame:
    """200 detail pages with a complete info block."""
    return ok_spider(responses, "movie_html").where(info_block().isNotNull())


def with_listing(details: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill url, title and rate that a detail record lacks from the latest listing element."""
    listed = latest_listing(listings)
    joined = details.join(listed, details["doc_id"] == listed["movie_id"], "left")
    return joined.select(
        "seq",
        "doc_id",
        F.coalesce("url", "l_url").alias("url"),
        F.coalesce("title", "l_title").alias("title"),
        F.coalesce("rate", "l_rate").alias("rate"),
        *MOVIE_COLUMNS[5:],
    )


def extract_movies_html(responses: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Movie records from detail HTML pages, with title, url and rate from the latest listing.

    The info block's text (tags removed, spaces removed, empty lines dropped) is read as
    ``label:value`` lines; a repeated label keeps its last value. With ``listings=None`` the
    record keeps only what the page itself holds (url, title and rate stay null).
    """
    pages = html_pages(responses)
    lines = F.filter(
        F.split(F.replace(remove_tags(info_block()), F.lit(" "), F.lit("")), "\n", -1),
        lambda x: x != "",
    )
    # Each line splits at its first ':' into label and value.
    entries = F.transform(
        F.filter(lines, lambda x: x.contains(":")),
        lambda x: F.struct(
            F.substring_index(x, ":", 1).alias("k"),
            F.substring(x, F.instr(x, ":") + 1, F.lit(1 << 30)).alias("v"),
        ),
    )
    parsed = pages.select(
        "seq",
        meta_get("meta", "id").alias("doc_id"),
        entries.alias("_e"),
        unescape(py_strip(F.regexp_extract("body", SUMMARY_SPAN, 1))).alias("summary"),
    )
    e = F.col("_e")
    movies = parsed.select(
        "seq",
        "doc_id",
        _split_or(e, LABEL_DIRECTORS, []).alias("directors"),
        _split_or(e, LABEL_CASTS, []).alias("casts"),
        _split_or(e, LABEL_GENRES, ["Unknown"]).alias("genres"),
        _split_or(e, LABEL_SOURCE, ["Unknown"]).alias("source"),
        _split_or(e, LABEL_LANG, ["Unknown"]).alias("lang"),
        _split_or(e, LABEL_DATE, ["-1"]).alias("release_date"),
        F.array(F.coalesce(_info_value(e, LABEL_RUNTIME), F.lit("Unknown"))).alias("runtime"),
        _split_or(e, LABEL_ALIASES, [""]).alias("aliases"),
        F.coalesce(_info_value(e, LABEL_IMDB), F.lit("")).alias("imdb_url"),
        "summary",
    )
    own = movies.select(
        "seq", "doc_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("rate"), *[c for c in movies.columns if c not in ("seq", "doc_id")],
    )
    return with_listing(own, listings) if listings is not None else own.select(*MOVIE_COLUMNS)


def html_rejects(responses: DataFrame) -> DataFrame:
    """200 detail pages without a complete info block."""
    return ok_spider(responses, "movie_html").where(info_block().isNull()).select("seq", "url")


def extract_movies_json(responses: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Movie records from detail JSON; detail values override the latest listing key by key."""
    pages = ok_spider(responses, "movie_api").where(is_json_object("body"))
    j = F.from_json("body", MOVIE_API_SCHEMA)
    empty = F.array().cast("array<string>")
    parsed = pages.select("seq", j.alias("_j")).select(
        "seq",
        F.col("_j.id").alias("doc_id"),
        F.col("_j.url").alias("_url"),
        F.col("_j.title").alias("_title"),
        F.col("_j.rating.value").try_cast("double").alias("_rate"),
        F.coalesce(F.transform("_j.directors", lambda d: d["name"]), empty).alias("directors"),
        F.coalesce(F.transform("_j.actors", lambda d: d["name"]), empty).alias("casts"),
        F.coalesce("_j.genres", empty).alias("genres"),
        F.coalesce("_j.countries", empty).alias("source"),
        F.coalesce("_j.languages", empty).alias("lang"),
        F.coalesce("_j.pubdate", empty).alias("release_date"),
        F.coalesce("_j.durations", empty).alias("runtime"),
        F.coalesce("_j.aka", empty).alias("aliases"),
        F.lit("").alias("imdb_url"),
        F.coalesce("_j.intro", F.lit("")).alias("summary"),
    )
    own = parsed.withColumnsRenamed({"_url": "url", "_title": "title", "_rate": "rate"}).select(*MOVIE_COLUMNS)
    return with_listing(own, listings) if listings is not None else own


def json_rejects(responses: DataFrame) -> DataFrame:
    """200 movie API responses whose body is not a JSON object."""
    return ok_spider(responses, "movie_api").where(~is_json_object("body")).select("seq", "url")


_PARENS = r"\([^)]*\)"


def clean_dates(col: Column | str) -> Column:
    """Join with '/', drop ASCII-parenthesised text, split again; all-empty gives null."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.regexp_replace(F.array_join(c, "/"), _PARENS, ""), "/", -1)
    return F.when(F.forall(parts, lambda x: x == ""), F.lit(None)).otherwise(parts)


def clean_runtime(col: Column | str) -> Column:
    """Drop ASCII-parenthesised text from every element."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.regexp_replace(x, _PARENS, ""))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Normalise ``release_date`` and ``runtime``; all other columns are unchanged."""
    return movies.withColumn("release_date", clean_dates("release_date")).withColumn(
        "runtime", clean_runtime("runtime")
    )


def first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` per ``key`` (partial aggregation before the shuffle)."""
    others = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def insert_new(target: DataFrame | None, batch: DataFrame, key: str = "doc_id", order: str = "seq") -> DataFrame:
    """Rows of ``batch`` to append: the first row per key, for keys not already in ``target``."""
    fresh = first_per_key(batch.where(F.col(key).isNotNull()), key, order)
    if target is None:
        return fresh
    return fresh.join(target.select(key).distinct(), key, "left_anti")


def _flag_exportable(catalog: DataFrame) -> DataFrame:
    cleaned = clean_movies(catalog.drop("seq", "cover", "cover_x", "cover_y", "star"))
    return cleaned.withColumn("_ok", F.col("doc_id").isNotNull() & F.col("title").isNotNull())


def _processed_and_total() -> list[Column]:
    return [F.count_if(F.col("_ok")).alias("processed"), F.count(F.lit(1)).alias("total")]


def export_catalog(catalog: DataFrame, counts: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Search-ready rows and rejects (no ``doc_id`` or no title) of the stored catalog.

    ``counts`` learns the numbers of ``export_counts`` while the search-ready rows are written.
    """
    flagged = _flag_exportable(catalog)
    counted = flagged.observe(counts, *_processed_and_total()) if counts else flagged
    return counted.where("_ok").select(*EXPORT_COLUMNS), flagged.where(~F.col("_ok")).drop("_ok")


def export_counts(catalog: DataFrame) -> DataFrame:
    """One row: ``processed`` (exported rows) and ``total`` (catalog rows)."""
    return _flag_exportable(catalog).agg(*_processed_and_total())


# Facets of the listing crawl: nation tags, genre tags and kind tags, in crawl order.
NATIONS = "大陆 美国 香港 台湾 日本 韩国 英国 法国 德国 意大利 西班牙 印度 泰国 俄罗斯 伊朗 加拿大 澳大利亚 爱尔兰 瑞典 巴西 丹麦".split()
GENRES = "剧情 爱情 喜剧 科幻 动作 悬疑 犯罪 恐怖 青春 励志 战争 文艺 黑色幽默 传记 情色 暴力 音乐 家庭".split()
KINDS = "电影 电视剧 综艺 动画 纪录片 短片".split()


def facet_grid(spark) -> DataFrame:
    """The fixed 423 facets ``(facet, nation, genre)`` as a small literal table."""
    rows = [("nation", n, None) for n in NATIONS] + [("genre", None, g) for g in GENRES]
    rows += [("pair", n, g) for n in NATIONS for g in GENRES] + [("kind", None, k) for k in KINDS]
    return spark.createDataFrame(rows, "facet string, nation string, genre string")


def facet_coverage(catalog: DataFrame, spark) -> DataFrame:
    """Distinct catalog movies per facet, 0 for empty facets, keyed by the encoded tag."""
    nations = F.array(*[F.lit(n) for n in NATIONS])
    genres = F.array(*[F.lit(g) for g in GENRES])
    kinds = F.array(*[F.lit(k) for k in KINDS])
    tags = catalog.select(
        "doc_id",
        F.array_intersect(F.coalesce("source", F.array().cast("array<string>")), nations).alias("_n"),
        F.array_intersect(F.coalesce("genres", F.array().cast("array<string>")), genres).alias("_g"),
        F.array_intersect(F.coalesce("genres", F.array().cast("array<string>")), kinds).alias("_k"),
    )
    keyed = tags.select(
        "doc_id",
        F.flatten(
            F.array(
                F.transform("_n", lambda n: F.struct(F.lit("nation").alias("facet"), n.alias("nation"), F.lit(None).cast("string").alias("genre"))),
                F.transform("_g", lambda g: F.struct(F.lit("genre").alias("facet"), F.lit(None).cast("string").alias("nation"), g.alias("genre"))),
                F.flatten(F.transform("_n", lambda n: F.transform("_g", lambda g: F.struct(F.lit("pair").alias("facet"), n.alias("nation"), g.alias("genre"))))),
                F.transform("_k", lambda k: F.struct(F.lit("kind").alias("facet"), F.lit(None).cast("string").alias("nation"), k.alias("genre"))),
            )
        ).alias("_f"),
    ).select("doc_id", F.explode("_f").alias("_f"))
    counts = keyed.groupBy(F.col("_f.facet").alias("facet"), F.col("_f.nation").alias("nation"), F.col("_f.genre").alias("genre")).agg(
        F.count_distinct("doc_id").alias("movies")
    )
    grid = F.broadcast(facet_grid(spark))
    joined = grid.alias("g").join(
        counts.alias("c"),
        (F.col("g.facet") == F.col("c.facet"))
        & F.col("g.nation").eqNullSafe(F.col("c.nation"))
        & F.col("g.genre").eqNullSafe(F.col("c.genre")),
        "left",
    )
    tag = F.url_encode(F.concat_ws(",", F.col("g.nation"), F.col("g.genre")))
    return joined.select(tag.alias("tag"), F.col("g.facet").alias("facet"), F.coalesce(F.col("c.movies"), F.lit(0)).cast("long").alias("movies"))


def filmographies(catalog: DataFrame) -> DataFrame:
    """Per person, named without white space: movies directed and acted in, and their mean rate."""
    def credited(names: str, role: str) -> Column:
        known = F.coalesce(names, F.array().cast("array<string>"))
        return F.transform(known, lambda n: F.struct(n.alias("name"), F.lit(role).alias("role")))

    people = F.concat(credited("directors", "directed"), credited("casts", "acted"))
    listed = catalog.select("doc_id", "rate", F.explode(people).alias("_p")).select(
        "doc_id", "rate", F.regexp_replace("_p.name", r"[\s\p{Z}\x1c-\x1f\x85]", "").alias("name"), "_p.role"
    )
    movies = listed.where("name != ''").groupBy("name", "doc_id").agg(
        F.max((F.col("role") == "directed").cast("int")).alias("directed"), F.max((F.col("role") == "acted").cast("int")).alias("acted"),
        F.first("rate").alias("rate"),
    )
    return movies.groupBy("name").agg(F.sum("directed").alias("directed"), F.sum("acted").alias("acted"), F.avg("rate").alias("mean_rate"))
