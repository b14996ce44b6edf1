"""Fetch-log operators: validation, routing by spider policy, listings and next requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.functions.text import is_json, is_json_object, meta_get

MOVIE_SPIDERS = ["movie_list", "movie_html", "movie_api"]
PROFILE_SPIDERS = ["people_html", "people_api", "people_follow"]
JSON_SPIDERS = ["movie_list", "movie_api", "people_api", "people_follow", "account", "cards"]
BACKOFF_SECONDS = 300
LISTING_STEP = 20

LISTING_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("url", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("rate", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

FOLLOW_PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("url_token", T.StringType())])),
        ),
        T.StructField(
            "paging", T.StructType([T.StructField("is_end", T.BooleanType()), T.StructField("next", T.StringType())])
        ),
    ]
)


def spider(col: Column | str = "meta") -> Column:
    return meta_get(col, "spider")


def ok_spider(responses: DataFrame, *names: str) -> DataFrame:
    """200 responses of the given spiders."""
    return responses.where((F.col("status") == 200) & spider().isin(*names))


def fault() -> Column:
    """Why a fetch is not valid, null if it is.

    Reasons, first that applies: ``no_spider``, ``bad_status`` (outside 100-599), ``bad_json``
    (a 200 body of a JSON spider that does not parse).
    """
    sp = spider()
    return (
        F.when(sp.isNull(), F.lit("no_spider"))
        .when(F.col("status").isNull() | ~F.col("status").between(100, 599), F.lit("bad_status"))
        .when(
            (F.col("status") == 200) & sp.isin(*JSON_SPIDERS) & ~F.coalesce(is_json("body"), F.lit(False)),
            F.lit("bad_json"),
        )
    )


def ingest_responses(responses: DataFrame) -> DataFrame:
    """Validate every fetch: ``(seq, spider, valid, reason)``; repeated fetches are kept."""
    checked = responses.select("seq", spider().alias("spider"), fault().alias("reason"))
    return checked.select("seq", "spider", F.col("reason").isNull().alias("valid"), "reason")


def action() -> Column:
    """What a fetch calls for: ``parse``, ``retry``, ``backoff`` or ``drop``.

    Movie spiders back off on 400. Profile spiders drop sign-in redirects (checked first) and
    400s and back off on 401-499. Every other non-200 status is retried.
    """
    sp, status = spider(), F.col("status")
    movie = sp.isin(*MOVIE_SPIDERS)
    profile = sp.isin(*PROFILE_SPIDERS)
    return (
        F.when(profile & F.col("url").contains("/account/unhuman"), F.lit("drop"))
        .when(status == 200, F.lit("parse"))
        .when(movie & (status == 400), F.lit("backoff"))
        .when(profile & (status == 400), F.lit("drop"))
        .when(profile & status.between(401, 499), F.lit("backoff"))
        .otherwise(F.lit("retry"))
    )


def route_responses(responses: DataFrame) -> DataFrame:
    """Action per fetch, and the time before which a retry or backoff (+300 s) must not run."""
    routed = responses.select("seq", "url", spider().alias("spider"), "status", "fetched_at", action().alias("action"))
    not_before = (
        F.when(F.col("action") == "backoff", F.col("fetched_at") + F.expr(f"INTERVAL {BACKOFF_SECONDS} SECONDS"))
        .when(F.col("action") == "retry", F.col("fetched_at"))
    )
    return routed.select("seq", "url", "spider", "status", "action", not_before.alias("not_before"))


def _parsed_listings(responses: DataFrame) -> DataFrame:
    pages = ok_spider(responses, "movie_list")
    parsed = pages.select(
        "seq",
        "url",
        meta_get("meta", "tag").alias("tag"),
        meta_get("meta", "offset").try_cast("int").alias("offset"),
        F.from_json("body", LISTING_SCHEMA)["data"].alias("data"),
        is_json_object("body").alias("_obj"),
    )
    return parsed.withColumn("_ok", F.col("_obj") & F.col("data").isNotNull())


def listing_pages(responses: DataFrame) -> DataFrame:
    """Parsed movie listing pages: ``(seq, url, tag, offset, data)``; unparseable bodies are dropped."""
    return _parsed_listings(responses).where("_ok").select("seq", "url", "tag", "offset", "data")


def listing_reject_count(responses: DataFrame) -> DataFrame:
    """One row, ``rejected``: listing responses whose body is not a JSON object with a data array."""
    return _parsed_listings(responses).agg(F.count_if(~F.col("_ok")).alias("rejected"))


def listing_rejects(responses: DataFrame) -> DataFrame:
    """Listing responses whose body is not a JSON object with a data array."""
    pages = ok_spider(responses, "movie_list")
    return pages.join(listing_pages(responses).select("seq"), "seq", "left_anti")


def explode_listings(responses: DataFrame) -> DataFrame:
    """One row per listed movie: ``(seq, pos, tag, offset, movie_id, url, title, rate)``.

    Ids, urls and titles are kept as given; an empty or non-numeric rate is null.
    """
    pages = listing_pages(responses)
    rows = pages.select("seq", "tag", "offset", F.posexplode("data").alias("pos", "_e"))
    return rows.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "tag",
        "offset",
        F.col("_e.id").alias("movie_id"),
        F.col("_e.url").alias("url"),
        F.col("_e.title").alias("title"),
        F.col("_e.rate").try_cast("double").alias("rate"),
    )


def crawl_frontier(pages: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per listing page: listed count, how many are already stored, and the new ids.

    ``pages`` comes from ``listing_pages`` (empty pages included); ``catalog_ids(doc_id)`` is the
    set of stored ids. New ids are distinct and sorted as strings.
    """
    listed = pages.select("seq", F.posexplode_outer("data").alias("pos", "_e")).select(
        "seq", "pos", F.col("_e.id").alias("movie_id")
    )
    known = catalog_ids.select(F.col("doc_id").alias("movie_id")).distinct().withColumn("_known", F.lit(True))
    marked = listed.join(known, "movie_id", "left")
    return marked.groupBy("seq").agg(
        F.count("pos").cast("int").alias("seen"),
        F.count_if(F.coalesce("_known", F.lit(False))).cast("int").alias("skipped"),
        F.array_sort(
            F.collect_set(F.when(F.col("_known").isNull() & F.col("pos").isNotNull(), F.col("movie_id")))
        ).alias("new_ids"),
    )


def follow_pages(responses: DataFrame) -> DataFrame:
    """Parsed follow-list pages: ``(seq, token, direction, data, paging)``."""
    pages = ok_spider(responses, "people_follow").where(is_json_object("body"))
    j = F.from_json("body", FOLLOW_PAGE_SCHEMA)
    return pages.select(
        "seq",
        meta_get("meta", "token").alias("token"),
        meta_get("meta", "direction").alias("direction"),
        j["data"].alias("data"),
        j["paging"].alias("paging"),
    )


def crawl_next_requests(responses: DataFrame) -> DataFrame:
    """Requests to issue next: the following listing offset and the next follow-list page.

    Distinct by url, each with the smallest seq that produced it.
    """
    listings = listing_pages(responses).where(F.size("data") > 0).select(
        F.regexp_replace(
            "url", "page_start=[0-9]*", F.concat(F.lit("page_start="), (F.col("offset") + LISTING_STEP).cast("string"))
        ).alias("url"),
        F.lit("listing").alias("kind"),
        "seq",
    )
    follows = follow_pages(responses).where(F.col("paging.is_end") == F.lit(False)).select(
        F.col("paging.next").alias("url"), F.lit("follow_page").alias("kind"), "seq"
    )
    both = listings.unionByName(follows).where(F.col("url").isNotNull())
    return both.groupBy("url").agg(
        F.min_by("kind", "seq").alias("kind"), F.min("seq").alias("source_seq")
    )


def retry_schedule(responses: DataFrame) -> DataFrame:
    """Per url whose latest fetch failed: retries and backoffs since it last succeeded, and the next fetch time.

    The next fetch waits for the longest backoff among those fetches.
    """
    times = responses.select("seq", "fetched_at").dropDuplicates(["seq"])
    fetches = route_responses(responses).join(times, "seq").withColumn("_at", F.struct("fetched_at", "seq"))
    settled = fetches.where(F.col("action").isin("parse", "drop")).groupBy("url").agg(F.max("_at").alias("_last"))
    due = fetches.join(settled, "url", "left").where(F.col("_last").isNull() | (F.col("_at") > F.col("_last")))
    return due.groupBy("url").agg(
        F.count_if(F.col("action") == "retry").alias("retries"),
        F.count_if(F.col("action") == "backoff").alias("backoffs"),
        F.max("not_before").alias("next_fetch"),
    )


def crawl_error_rates(responses: DataFrame) -> DataFrame:
    """Fetches, failed ones and their share per spider and UTC hour; a fetch failed if it calls for anything but parsing."""
    fetches = responses.select(spider().alias("spider"), F.date_trunc("hour", "fetched_at").alias("hour"), (action() != "parse").alias("_bad"))
    counted = fetches.groupBy("spider", "hour").agg(F.count("*").alias("fetches"), F.count_if("_bad").alias("failed"))
    return counted.withColumn("error_rate", F.col("failed") / F.col("fetches"))
