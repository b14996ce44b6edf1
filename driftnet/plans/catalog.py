"""Movie crawl jobs: validate and route the fetch log, extract movies, store and export the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.functions.text import is_json_object, meta_get, strip_tags
from driftnet.operators import crawl, movies
from driftnet.session import checkpoint_root, work_dir
from driftnet.sources.store import RunStore
from driftnet.sources.tables import read_table

TEXT_SPIDERS = ["movie_html", "people_html", "course_program", "course_elect"]

_ARR = T.ArrayType(T.StringType())
MOVIE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        *[T.StructField(c, _ARR) for c in ["directors", "casts", "genres", "source", "lang", "release_date", "runtime", "aliases"]],
        T.StructField("imdb_url", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)


def responses_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "responses")


def catalog_ids(responses: DataFrame) -> DataFrame:
    """Ids with a 200 detail page or detail JSON that parses."""
    html = movies.html_pages(responses).select(meta_get("meta", "id").alias("doc_id"))
    api = crawl.ok_spider(responses, "movie_api").where(is_json_object("body")).select(
        meta_get("meta", "id").alias("doc_id")
    )
    return html.union(api).where(F.col("doc_id").isNotNull()).distinct()


def extracted(responses: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Records of both detail formats."""
    return movies.extract_movies_html(responses, listings).unionByName(movies.extract_movies_json(responses, listings))


def run_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every fetch; bad rows are also written to a quarantine table."""
    responses = responses_of(spark, folder)
    bad = responses.withColumn("reason", crawl.fault()).where("reason is not null")
    bad.write.mode("errorifexists").parquet(work_dir(spark, "quarantine"))
    return crawl.ingest_responses(responses)


def run_route_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Routing of the whole fetch log, written partitioned by action."""
    routed = crawl.route_responses(responses_of(spark, folder))
    out = work_dir(spark, "routed")
    routed.write.mode("errorifexists").partitionBy("action").parquet(out)
    return spark.read.parquet(out).select("seq", "url", "spider", "status", "action", "not_before")


def run_explode_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listed movies of every listing page; the count of rejected listing bodies is written."""
    responses = responses_of(spark, folder)
    crawl.listing_reject_count(responses).write.mode("errorifexists").json(work_dir(spark, "listing_rejects"))
    return crawl.explode_listings(responses)


def run_crawl_next_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Next listing offsets and follow-list pages to fetch."""
    return crawl.crawl_next_requests(responses_of(spark, folder))


def run_crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing page: listed, already stored, and new ids."""
    responses = responses_of(spark, folder)
    return crawl.crawl_frontier(crawl.listing_pages(responses), catalog_ids(responses))


def run_extract_movies_html(spark: SparkSession, folder: str) -> DataFrame:
    """Movies from detail pages merged with their latest listing element; pages without an
    info block are written as rejects."""
    responses = responses_of(spark, folder)
    movies.html_rejects(responses).write.mode("errorifexists").parquet(work_dir(spark, "movie_html_rejects"))
    return movies.extract_movies_html(responses, crawl.explode_listings(responses))


def run_extract_movies_json(spark: SparkSession, folder: str) -> DataFrame:
    """Movies from detail JSON merged with their latest listing element; bodies that are not a
    JSON object are written as rejects."""
    responses = responses_of(spark, folder)
    movies.json_rejects(responses).write.mode("errorifexists").parquet(work_dir(spark, "movie_json_rejects"))
    return movies.extract_movies_json(responses, crawl.explode_listings(responses))


def run_clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned release dates and runtimes of every extracted record."""
    responses = responses_of(spark, folder)
    cleaned = movies.clean_movies(extracted(responses, crawl.explode_listings(responses)))
    return cleaned.select("seq", "doc_id", "release_date", "runtime")


def stored_catalog(responses: DataFrame) -> DataFrame:
    """Insert-if-absent of all extracted records into an empty catalog."""
    return movies.insert_new(None, extracted(responses, crawl.explode_listings(responses)))


def run_insert_new_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Append every new id of the whole log to a catalog store (one run; a repeat appends nothing)."""
    responses = responses_of(spark, folder)
    store = RunStore(spark, f"{work_dir(spark, 'movie_catalog')}/catalog", MOVIE_SCHEMA)
    store.commit(0, movies.insert_new(store.read(), extracted(responses, None)))
    stored = movies.with_listing(store.read(), crawl.explode_listings(responses))
    return stored.select("doc_id", "seq", "title", "rate", "genres", "release_date", "summary")


def run_export_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the exported table by the cleaned catalog, and return it."""
    return replace_export(stored_catalog(responses_of(spark, folder)), f"{checkpoint_root(spark)}/catalog_export")


def replace_export(stored: DataFrame, root: str) -> DataFrame:
    """Commit the cleaned catalog as the newest snapshot of the export under ``root``.

    Readers of the table see the new snapshot from then on; who reads the one before is not
    disturbed. Rejects are replaced likewise, and the counts of every run are kept.
    """
    spark = stored.sparkSession
    export = RunStore(spark, f"{root}/export", _EXPORT_SCHEMA)
    last = export.last()
    run = last["run"] + 1 if last else 0
    commit_export(run, stored, export, RunStore(spark, f"{root}/rejects", _REJECT_SCHEMA), RunStore(spark, f"{root}/counts", _COUNTS_SCHEMA))
    return export.read(latest_only=True)


def commit_export(run: int, stored: DataFrame, export: RunStore, rejects: RunStore, counts: RunStore) -> None:
    """Write the export, its rejects and its counts, which are taken while the export is written.

    Where an earlier try wrote the export but not the counts, these are counted afresh.
    """
    seen = Observation()
    exported, rejected = movies.export_catalog(stored, seen)
    rejects.commit(run, rejected.select(*rejects.schema.fieldNames()), kind="snapshot")
    if export.commit(run, exported, kind="snapshot"):
        counts.commit(run, stored.sparkSession.createDataFrame([seen.get], _COUNTS_SCHEMA))
    elif not counts.has_run(run):
        counts.commit(run, movies.export_counts(stored))


def run_crawl_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed fetches per spider and hour."""
    return crawl.crawl_error_rates(responses_of(spark, folder))


def run_movie_catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole movie crawl job over the fetch log; returns the exported catalog."""
    result = build_movie_catalog(spark, responses_of(spark, folder), work_dir(spark, "movie_catalog"))
    return result["export"].select("doc_id", "title", "rate", "genres", "source", "release_date", "runtime", "summary")


def run_facet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog counts for all 423 crawl facets."""
    exported, _ = movies.export_catalog(stored_catalog(responses_of(spark, folder)))
    return movies.facet_coverage(exported, spark)


def run_pages_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of every stored HTML page."""
    pages = crawl.ok_spider(responses_of(spark, folder), *TEXT_SPIDERS)
    return pages.select("seq", strip_tags("body").alias("text"))


class MovieCatalogJob:
    """The stored tables of the crawl-to-catalog job under ``root`` and the step of one run.

    Every table commits by run id, so repeating a run after a stop writes nothing twice. The
    catalog keeps each record's own fields; listing fields are merged when the catalog is
    read, so a listing that arrives in a later run still reaches the export.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.progress = RunStore(spark, f"{root}/progress", T.StructType([T.StructField("seq", T.LongType())]))
        self.quarantine = RunStore(
            spark, f"{root}/quarantine", T.StructType([T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType())])
        )
        self.queues = RunStore(spark, f"{root}/queues", T.StructType(list(_ROUTE_FIELDS)))
        self.listings = RunStore(spark, f"{root}/listings", LISTING_SCHEMA)
        self.frontier = RunStore(spark, f"{root}/frontier", _FRONTIER_SCHEMA)
        self.catalog = RunStore(spark, f"{root}/catalog", MOVIE_SCHEMA)
        self.export = RunStore(spark, f"{root}/export", _EXPORT_SCHEMA)
        self.counts = RunStore(spark, f"{root}/export_counts", _COUNTS_SCHEMA)
        self.export_rejects = RunStore(spark, f"{root}/export_rejects", _REJECT_SCHEMA)

    def run(self, run: int, batch: DataFrame, last_seq: int | None = None) -> None:
        """Validate, route and extract ``batch``, append its new ids, and replace the export."""
        checked = crawl.ingest_responses(batch)
        self.quarantine.commit(run, checked.where(~F.col("valid")).select("seq", "reason"))
        valid = batch.where(crawl.fault().isNull())
        routed = crawl.route_responses(valid)
        self.queues.commit(run, routed.where(F.col("action").isin("retry", "backoff")))
        parse = valid.where(crawl.action() == "parse")
        self.listings.commit(run, crawl.explode_listings(parse))
        known = self.catalog.read().select("doc_id").unionByName(catalog_ids(parse)).distinct()
        self.frontier.commit(run, crawl.crawl_frontier(crawl.listing_pages(parse), known))
        self.catalog.commit(run, movies.insert_new(self.catalog.read(), extracted(parse, None)))
        commit_export(run, self.stored(), self.export, self.export_rejects, self.counts)
        self.progress.commit(run, None, kind="progress", last_seq=last_seq)

    def stored(self) -> DataFrame:
        """The catalog with url, title and rate filled from the latest listing element."""
        return movies.with_listing(self.catalog.read(), self.listings.read())

    def result(self) -> dict[str, DataFrame]:
        return {
            "catalog": self.stored(),
            "export": self.export.read(latest_only=True),
            "frontier": self.frontier.read(),
            "queues": self.queues.read(),
            "quarantine": self.quarantine.read(),
            "counts": self.counts.read(),
            "export_rejects": self.export_rejects.read(latest_only=True),
        }


def build_movie_catalog(
    spark: SparkSession, responses: DataFrame, root: str, bounds: Sequence[int | None] = (None,)
) -> dict[str, DataFrame]:
    """Run the crawl-to-catalog job over ``responses`` in runs ending at each seq of ``bounds``.

    Every run reads only the rows after the last committed seq, so the job resumes from
    there after a stop, and a repeated run changes nothing.
    """
    job = MovieCatalogJob(spark, root)
    last = job.progress.last()
    start_run = (last["run"] + 1) if last else 0
    lo = last["last_seq"] if last else None
    for run, hi in list(enumerate(bounds))[start_run:]:
        batch = responses
        if lo is not None:
            batch = batch.where(F.col("seq") > lo)
        if hi is not None:
            batch = batch.where(F.col("seq") <= hi)
        seen = batch.agg(F.max("seq")).first()[0]
        lo = hi if hi is not None else (seen if seen is not None else lo)
        job.run(run, batch, lo)
    return job.result()


_ROUTE_FIELDS = [
    T.StructField("seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("spider", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("not_before", T.TimestampType()),
]
_FRONTIER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("seen", T.IntegerType()),
        T.StructField("skipped", T.IntegerType()),
        T.StructField("new_ids", _ARR),
    ]
)
_EXPORT_SCHEMA = T.StructType([f for f in MOVIE_SCHEMA.fields if f.name != "seq"])
_REJECT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("title", T.StringType())])
_COUNTS_SCHEMA = T.StructType([T.StructField("processed", T.LongType()), T.StructField("total", T.LongType())])


def run_crawl_retry_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """When to fetch each url again whose latest fetch failed."""
    return crawl.retry_schedule(responses_of(spark, folder))


def run_filmographies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies and mean rate of every director and actor in the exported catalog."""
    exported, _ = movies.export_catalog(stored_catalog(responses_of(spark, folder)))
    return movies.filmographies(exported)
