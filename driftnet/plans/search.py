"""Search jobs: index the exported catalog, answer the search log, page results, complete words."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftnet.operators import exports, hitpages, languages, movies, search, spelling
from driftnet.plans import catalog
from driftnet.session import work_dir
from driftnet.sources.store import RunStore
from driftnet.sources.tables import read_table
from driftnet.streaming.sinks import VersionedTable

POSTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in exports.POSTING] + [T.StructField(c, T.IntegerType()) for c in ("tf", "length")])
WHITESPACE_RUN = r"[\s\x1c-\x1f\x85\p{Z}]+"


def exported(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows of the catalog built from the whole fetch log."""
    rows, _ = movies.export_catalog(catalog.stored_catalog(catalog.responses_of(spark, folder)))
    return rows


def index(spark: SparkSession, folder: str, out: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(docs, postings, stats)`` of the exported catalog, written once under ``out`` for all that read them."""
    out = out or work_dir(spark, "search_index")
    exported(spark, folder).write.mode("errorifexists").parquet(f"{out}/catalog")
    docs = spark.read.parquet(f"{out}/catalog")
    postings, stats = search.build_postings(docs)
    postings.write.mode("errorifexists").parquet(f"{out}/postings")
    stats.write.mode("errorifexists").parquet(f"{out}/field_stats")
    return docs, spark.read.parquet(f"{out}/postings"), spark.read.parquet(f"{out}/field_stats")


def _queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_log")


def run_build_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the exported catalog; postings and field statistics are written."""
    return index(spark, folder)[1]


def asked_postings(postings: DataFrame, stats: DataFrame, asked: DataFrame) -> DataFrame:
    """Scored postings of the asked terms, written once as several steps read them."""
    path = work_dir(postings.sparkSession, "asked_postings")
    search.scored_postings(postings, stats, asked).write.mode("errorifexists").parquet(path)
    return postings.sparkSession.read.parquet(path)


def run_match_search(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 title matches of every logged query's plain terms."""
    _, postings, stats = index(spark, folder)
    queries = _queries(spark, folder)
    asked = search.plain_tokens(queries).withColumn("field", F.lit(search.DEFAULT_FIELD))
    return search.match_search(queries, asked_postings(postings, stats, asked))


def run_term_search(spark: SparkSession, folder: str) -> DataFrame:
    """Exact field-value matches of every logged query's ``field:value`` terms."""
    _, postings, _ = index(spark, folder)
    return search.term_search(_queries(spark, folder), postings)


def answers(spark: SparkSession, folder: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Hits and rejects of the whole search log, looking up only the terms that it asks for."""
    docs, postings, stats = index(spark, folder, out)
    queries = _queries(spark, folder)
    asked = search.clause_terms(search.parse_clauses(queries))
    return search.search_query_log(queries, asked_postings(postings, stats, asked), docs.select("doc_id"))


def answer_clauses(spark: SparkSession, folder: str, clauses: DataFrame) -> DataFrame:
    """Hits of parsed queries that may also ask for ratings and release dates; unknown fields give none."""
    docs, postings, stats = index(spark, folder)
    known = clauses.join(clauses.where("field is null").select("query_id").distinct(), "query_id", "left_anti")
    scores = asked_postings(postings, stats, search.clause_terms(known))
    return search.boolean_search(known, scores, docs.select("doc_id"), search.value_matches(known, docs))


def stored_index(index: tuple[DataFrame, DataFrame], out: str) -> DataFrame:
    """Scored postings of an index, after writing it under ``out``."""
    spark = index[0].sparkSession
    for rows, name in zip(index, ("postings", "field_stats")):
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
    search.scored_postings(spark.read.parquet(f"{out}/postings"), spark.read.parquet(f"{out}/field_stats")).write.mode("errorifexists").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def search_english(spark: SparkSession, folder: str, terms: DataFrame) -> DataFrame:
    """Movies that have an English word of ``terms(query_id, term)`` in any inflected form."""
    scored = stored_index(languages.english_index(exported(spark, folder)), work_dir(spark, "english_index"))
    return languages.search_all_fields(languages.english_terms(terms), scored)


def run_search_chinese(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that have a Chinese word of each logged query's plain terms, by words learned from the catalog."""
    out = work_dir(spark, "chinese_index")
    exported(spark, folder).write.mode("errorifexists").parquet(f"{out}/catalog")
    docs = spark.read.parquet(f"{out}/catalog")
    languages.chinese_scores(docs).write.mode("errorifexists").parquet(f"{out}/words")
    scores = spark.read.parquet(f"{out}/words")
    terms = languages.chinese_terms(search.plain_terms(_queries(spark, folder)), scores)
    return languages.search_all_fields(terms, stored_index(languages.chinese_index(docs, scores), out))


def run_boolean_search(spark: SparkSession, folder: str) -> DataFrame:
    """Boolean hits of every parsed logged query."""
    hits, _ = answers(spark, folder)
    return hits


def run_search_query_log(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the whole search log; rejected queries are written with their reason."""
    hits, rejects = answers(spark, folder)
    rejects.write.mode("errorifexists").parquet(work_dir(spark, "rejected_queries"))
    return hits


def numbered_answers(spark: SparkSession, folder: str, out: str, size: int = 10) -> tuple[DataFrame, ...]:
    """What result pages are cut from, written under ``out``: clauses, rejects, best hits, scored postings, document numbers.

    The hits are those of queries with a must or should clause, as far as pages of ``size`` need them. What the others
    find is nearly the whole catalog, so their pages come from the document numbers.
    """
    docs, postings, stats = index(spark, folder, out)
    clauses, rejects = search.known_clauses(_queries(spark, folder))
    scored = asked_postings(postings, stats, search.clause_terms(clauses))
    hits = hitpages.best_hits(clauses, scored, _queries(spark, folder).select("query_id", "page"), size)
    for rows, name in ((hits, "hits"), (hitpages.numbered_documents(docs), "numbers")):
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
    return clauses, rejects, spark.read.parquet(f"{out}/hits"), scored, spark.read.parquet(f"{out}/numbers")


def run_search_page(spark: SparkSession, folder: str) -> DataFrame:
    """The requested results page of every logged query."""
    clauses, _, hits, scored, numbers = numbered_answers(spark, folder, work_dir(spark, "search_pages"))
    return hitpages.whole_pages(clauses, hits, scored, numbers, _queries(spark, folder).select("query_id", "page"))


def run_search_best_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The requested results page of every logged query, without totals, scoring only documents that can be on it."""
    out = work_dir(spark, "search_blocks")
    docs, postings, stats = index(spark, folder, out)
    clauses, _ = search.known_clauses(_queries(spark, folder))
    numbers = hitpages.numbered_documents(docs).checkpoint()
    scored = search.scored_postings(postings, stats, search.clause_terms(clauses))
    hitpages.blocked_postings(scored, numbers).repartition("field", "term").sortWithinPartitions("field", "term", "block").write.parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    hitpages.block_bests(blocks).write.parquet(f"{out}/block_bests")
    pages = _queries(spark, folder).select("query_id", "page")
    best = hitpages.best_pages(clauses, blocks, spark.read.parquet(f"{out}/block_bests"), pages)
    return best.unionByName(hitpages.excluding_pages(clauses, blocks, numbers, pages).select(*best.columns))


def run_search_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole indexing job: writes the export, postings and field statistics; returns the statistics."""
    return index(spark, folder)[2]


def run_search_service_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole search job: answers every logged query, writes result pages and rejected queries."""
    out = work_dir(spark, "search_service")
    clauses, rejects, hits, scored, numbers = numbered_answers(spark, folder, out)
    rejects.write.mode("errorifexists").parquet(f"{out}/rejected_queries")
    page = hitpages.whole_pages(clauses, hits, scored, numbers, _queries(spark, folder).select("query_id", "page"))
    titles = spark.read.parquet(f"{out}/catalog").select("doc_id", "title", "rate")
    result = page.join(titles, "doc_id", "left").select("query_id", "rank", "doc_id", "title", "rate", "score", "total")
    result.write.mode("errorifexists").parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages")


def run_complete_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored words of post bodies completing the first term of every logged query."""
    posts = read_table(spark, folder, "posts").where(F.col("body").isNotNull())
    words = posts.select(F.explode(F.split("body", WHITESPACE_RUN, -1)).alias("word")).where(F.col("word") != "")
    terms = search.query_terms(_queries(spark, folder))
    prefixes = terms.where(F.col("clause") == 0).select(F.col("term").alias("prefix"))
    return search.complete_prefixes(prefixes, words)


def run_search_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms by how often they are asked for, and the queries that find nothing."""
    docs, postings, stats = index(spark, folder, work_dir(spark, "search_stats"))
    clauses, _ = search.known_clauses(_queries(spark, folder))
    scored = asked_postings(postings, stats, search.clause_terms(clauses))
    numbers = hitpages.numbered_documents(docs).checkpoint()
    return search.search_term_stats(_queries(spark, folder), hitpages.queries_with_hits(clauses, scored, numbers))


def run_suggest_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest title word for every searched word that no title has."""
    _, postings, _ = index(spark, folder)
    titles = postings.where(F.col("field") == search.DEFAULT_FIELD).groupBy(F.col("term").alias("word")).agg(F.count("*").alias("movies"))
    words = search.plain_tokens(_queries(spark, folder)).distinct().groupBy(F.col("term").alias("word")).agg(F.count("*").alias("searches"))
    return spelling.suggest_spellings(words, titles)


def run_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Movies added, changed and gone between the last two exports."""
    return exports.catalog_changes(*exports.latest_two(read_table(spark, folder, "catalog_exports")))


def stored_postings(spark: SparkSession, root: str) -> VersionedTable:
    """The index under ``root``; a deleted posting stays as a version without ``tf``."""
    return VersionedTable(spark, f"{root}/postings", POSTING_SCHEMA, exports.POSTING)


def update_index(catalog_exports: DataFrame, root: str) -> DataFrame:
    """Bring the index stored under ``root`` up to the latest export and return the changes made to it.

    Where no index is stored yet, that of the export before is written first. Versions are named by the time of their
    export, so a repeated run changes nothing more, and one that follows several exports makes up for all of them.
    """
    spark = catalog_exports.sparkSession
    latest, second = [*exports.export_times(catalog_exports), 0, 0][:2]
    table = stored_postings(spark, root)
    earlier = [c["run"] for c in table.store.commits() if c["run"] < latest]
    base = max(earlier, default=second)
    before, after = exports.export_of(catalog_exports, base), exports.export_of(catalog_exports, latest)
    if not earlier:
        table.write(search.build_postings(before)[0], base)
    found = f"{root}/changes-{uuid.uuid4().hex[:12]}"
    exports.index_changes(before, after).write.mode("errorifexists").parquet(found)
    changes = spark.read.parquet(found)
    table.write(changes, latest)
    stats = exports.field_statistics(table.read().where("tf is not null"))
    RunStore(spark, f"{root}/field_stats", stats.schema).commit(latest, stats, kind="snapshot")
    return changes


def run_update_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Postings put or deleted to bring the index of the last export but one up to date."""
    return update_index(read_table(spark, folder, "catalog_exports"), work_dir(spark, "updated_index"))
