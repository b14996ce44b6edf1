"""Full-text search over the exported catalog: postings, BM25, boolean queries and pages.

The index is two tables: postings ``(field, term, doc_id, tf, length)`` and per-field
statistics. A whole table of queries is answered in one job by joining analysed query
terms to the postings on ``(field, term)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftnet.functions.analysis import default_tokens, han_grams, over_elements
from driftnet.functions.text import empty_strings
from driftnet.session import checkpoint_root, shuffle_partitions

K1, B = 1.2, 0.75

TEXT_FIELDS = ["title", "directors", "casts", "summary", "runtime", "url", "imdb_url"]
HAN_FIELDS = ["title", "directors", "casts", "summary"]
KEYWORD_FIELDS = ["genres", "source", "lang", "aliases"]
ARRAY_FIELDS = {"directors", "casts", "genres", "source", "lang", "release_date", "runtime", "aliases"}

# Query field aliases and the index field each one searches.
ALIASES = {
    "主演": "casts.cn",
    "片名": "title.cn",
    "类型": "genres",
    "导演": "directors",
    "评分": "rate",
    "来源": "source",
    "语言": "lang",
    "日期": "release_date",
    "片长": "runtime",
    "别名": "aliases",
    "简介": "summary",
}
DEFAULT_FIELD = "title"

#: Matches of terms in documents that a single task looks up, roughly.
MATCHES_PER_TASK = 250_000
#: Documents that a purely negative query is answered from at once.
LOT_DOCS = 1000


def _field_tokens(docs: DataFrame) -> Column:
    entries = []
    for f in TEXT_FIELDS:
        toks = over_elements(F.col(f), default_tokens) if f in ARRAY_FIELDS else default_tokens(F.col(f))
        entries.append(F.struct(F.lit(f).alias("field"), toks.alias("tokens")))
    for f in HAN_FIELDS:
        toks = over_elements(F.col(f), han_grams) if f in ARRAY_FIELDS else F.coalesce(han_grams(F.col(f)), empty_strings())
        entries.append(F.struct(F.lit(f"{f}.cn").alias("field"), toks.alias("tokens")))
    for f in KEYWORD_FIELDS:
        entries.append(F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), empty_strings()).alias("tokens")))
    return F.array(*entries)


def field_lengths(docs: DataFrame) -> DataFrame:
    """``(doc_id, field, tokens, length)`` for every non-empty field of every document."""
    rows = docs.select("doc_id", F.explode(_field_tokens(docs)).alias("_f")).select(
        "doc_id", F.col("_f.field").alias("field"), F.col("_f.tokens").alias("tokens")
    )
    return rows.withColumn("length", F.size("tokens").cast("int")).where(F.col("length") > 0)


def build_postings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings and per-field statistics ``(field, docs, avg_length, terms)`` of ``docs``."""
    fields = field_lengths(docs)
    return postings_of(fields, fields.select("doc_id", "field", "length", F.explode("tokens").alias("term")))


def postings_of(fields: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings and statistics from one row per document's field and one per term in it, each with the field's ``length``."""
    postings = (
        terms.groupBy("field", "term", "doc_id", "length")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
        .select("field", "term", "doc_id", "tf", "length")
    )
    stats = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("docs"), F.avg("length").alias("avg_length")
    ).join(postings.groupBy("field").agg(F.count_distinct("term").alias("terms")), "field", "left")
    return postings, stats.select("field", "docs", "avg_length", F.coalesce("terms", F.lit(0)).alias("terms"))


def scored_postings(postings: DataFrame, stats: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Postings with their BM25 weight ``score`` (per-field N, df and average length).

    With ``asked(field, term)`` only the postings of those terms are read on; all of a term's postings
    stay together, so its score is the same. The statistics table has one row per field, so it is broadcast.
    """
    if asked is not None:
        postings = postings.join(asked.select("field", "term").distinct(), ["field", "term"], "left_semi")
    df = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    s = F.broadcast(stats.select("field", F.col("docs").alias("_n"), F.col("avg_length").alias("_avg")))
    joined = postings.join(df, ["field", "term"]).join(s, "field")
    idf = F.log(F.lit(1.0) + (F.col("_n") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    tf = F.col("tf").cast("double")
    norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("length") / F.col("_avg"))
    return joined.select("field", "term", "doc_id", (idf * tf * F.lit(K1 + 1) / norm).alias("score"))


def decode_query(query: Column) -> Column:
    """Percent-decode a query string; '+' stays a plus, and a malformed escape keeps the text."""
    protected = F.replace(query, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), query)


def query_terms(queries: DataFrame) -> DataFrame:
    """``(query_id, clause, term)``: the non-empty space-separated terms of each decoded query."""
    terms = F.filter(F.split(decode_query(F.col("query")), " ", -1), lambda t: t != "")
    return queries.select("query_id", F.posexplode(terms).alias("clause", "term")).select(
        "query_id", F.col("clause").cast("int").alias("clause"), "term"
    )


def parse_clauses(queries: DataFrame) -> DataFrame:
    """One row per clause: occurrence, exactness, field (alias resolved) and value.

    Leading ``-`` makes must_not (it beats ``?``), ``?`` should, ``!`` exact; the rest is
    must. ``field:value`` splits at the first ':'; commas in values become spaces. Terms that
    are only prefix characters are skipped. ``field`` is null for an unknown alias.
    """
    terms = query_terms(queries)
    prefix = F.regexp_extract("term", r"^([-!?]*)", 1)
    rest = F.substring(F.col("term"), F.length(prefix) + 1, 1 << 30)
    parsed = terms.select("query_id", "clause", prefix.alias("_p"), rest.alias("_r")).where(F.col("_r") != "")
    aliases = F.create_map(*[F.lit(x) for k, v in ALIASES.items() for x in (k, v)])
    has_field = F.col("_r").contains(":")
    alias = F.substring_index("_r", ":", 1)
    value = F.when(has_field, F.substring(F.col("_r"), F.instr(F.col("_r"), ":") + 1, 1 << 30)).otherwise(F.col("_r"))
    occur = F.when(F.col("_p").contains("-"), F.lit("must_not")).when(F.col("_p").contains("?"), F.lit("should")).otherwise(
        F.lit("must")
    )
    return parsed.select(
        "query_id",
        "clause",
        occur.alias("occur"),
        F.col("_p").contains("!").alias("exact"),
        F.when(has_field, alias).alias("alias"),
        F.when(has_field, F.try_element_at(aliases, alias)).otherwise(F.lit(DEFAULT_FIELD)).alias("field"),
        F.replace(value, F.lit(","), F.lit(" ")).alias("value"),
    )


def analyse_value(field: Column, value: Column) -> Column:
    """Tokens of a match value analysed as ``field`` was indexed."""
    text_fields = F.array(*[F.lit(f) for f in TEXT_FIELDS])
    han_fields = F.array(*[F.lit(f"{f}.cn") for f in HAN_FIELDS])
    return (
        F.when(F.array_contains(text_fields, field), default_tokens(value))
        .when(F.array_contains(han_fields, field), han_grams(value))
        .otherwise(F.array(value))
    )


def clause_terms(clauses: DataFrame) -> DataFrame:
    """``(query_id, clause, occur, field, term, occurrences)`` to look up in the postings."""
    tokens = F.when(F.col("exact"), F.array(F.col("value"))).otherwise(analyse_value(F.col("field"), F.col("value")))
    exploded = clauses.select("query_id", "clause", "occur", "field", F.explode(tokens).alias("term"))
    return exploded.groupBy("query_id", "clause", "occur", "field", "term").agg(F.count(F.lit(1)).alias("occurrences"))


def join_postings(terms: DataFrame, postings: DataFrame, on: list[str]) -> DataFrame:
    """Join query terms to postings on the columns ``on``; matches of one query and document share a ``lot``.

    Matches grow with queries times documents, so they are never shuffled. Queries and documents are dealt into lots instead,
    and a task gets the terms of some queries and the postings of some documents. What is grouped by ``lot``, query and
    document afterwards stays in its task. The number of lots follows from how many matches there are.
    """
    spark = terms.sparkSession
    checkpoint_root(spark)
    terms = terms.checkpoint()
    asked = terms.groupBy(*on).agg(F.count(F.lit(1)).alias("_asked"))
    postings = postings.join(asked, on, "left_semi")
    held = postings.groupBy(*on).agg(F.count(F.lit(1)).alias("_held"))
    n_terms, n_postings, matches = asked.join(held, on).agg(F.sum("_asked"), F.sum("_held"), F.sum(F.col("_asked") * F.col("_held"))).first()
    tasks = max(shuffle_partitions(spark), (matches or 0) // MATCHES_PER_TASK)
    doc_lots = min(tasks, max(1, round(math.sqrt(tasks * (n_postings or 1) / (n_terms or 1)))))
    query_lots = math.ceil(tasks / doc_lots)

    def dealt(rows: DataFrame, own: Column, others: Column) -> DataFrame:
        return rows.withColumn("lot", F.explode(F.sequence(F.lit(0), others - 1))).withColumn("lot", own).repartition(doc_lots * query_lots, "lot")

    lot_of = lambda key, lots: F.pmod(F.xxhash64(key), F.lit(lots)).cast("int")
    asking = dealt(terms, lot_of("query_id", query_lots) * doc_lots + F.col("lot"), F.lit(doc_lots))
    holding = dealt(postings, F.col("lot") * doc_lots + lot_of("doc_id", doc_lots), F.lit(query_lots))
    return asking.join(holding, ["lot", *on])


def clause_scores(clauses: DataFrame, scored: DataFrame, about: DataFrame | None = None) -> DataFrame:
    """Matched ``(query_id, clause, occur, doc_id, score)`` of every clause, with the ``lot`` they were found in.

    With ``about(query_id, ...)`` only its queries are answered, and its columns are added.
    """
    terms = clause_terms(clauses)
    hits = join_postings(terms if about is None else terms.join(about, "query_id"), scored, ["field", "term"])
    keys = [c for c in hits.columns if c not in ("field", "term", "occurrences", "score")]
    return hits.groupBy(*keys).agg(F.sum(F.col("score") * F.col("occurrences")).alias("score"))


def value_matches(clauses: DataFrame, docs: DataFrame) -> DataFrame:
    """Scored postings ``(field, term, doc_id, score)`` of the ratings and release dates that clauses ask for, scored 1 each.

    A rating matches as a number; a year, month or day matches every date that begins with it. Dates are cut
    at these three lengths, so both lookups are equi-joins.
    """
    asked = clauses.select("field", F.col("value").alias("term")).distinct()
    rated = asked.where("field = 'rate'").withColumn("_v", F.col("term").try_cast("double")).join(
        docs.select("doc_id", F.col("rate").alias("_v")), "_v"
    )
    lengths = F.array(*map(F.lit, (4, 7, 10)))
    dates = docs.select("doc_id", F.explode("release_date").alias("_d")).select("doc_id", "_d", F.explode(lengths).alias("_n")).where(
        F.length("_d") >= F.col("_n")
    )
    starts = dates.select("doc_id", F.substring("_d", F.lit(1), F.col("_n")).alias("term")).distinct()
    dated = asked.where("field = 'release_date'").join(starts, "term")
    columns = ["field", "term", "doc_id"]
    return rated.select(*columns).unionByName(dated.select(*columns)).withColumn("score", F.lit(1.0))


def query_shapes(clauses: DataFrame) -> DataFrame:
    """How many clauses of each occurrence every query has."""
    return clauses.groupBy("query_id").agg(
        F.count_if(F.col("occur") == "must").alias("_must"),
        F.count_if(F.col("occur") == "should").alias("_should"),
        F.count_if(F.col("occur") == "must_not").alias("_not"),
    )


def matching_documents(matched: DataFrame, shape: DataFrame | None = None) -> DataFrame:
    """``(query_id, doc_id, score)`` of documents that match every must clause, or without any a should clause, and no must_not clause.

    ``shape`` may be left out where ``matched`` has its columns. Other columns of ``matched`` are kept.
    """
    per_doc = matched.groupBy(*[c for c in matched.columns if c not in ("clause", "occur", "score")]).agg(
        F.count_distinct(F.when(F.col("occur") == "must", F.col("clause"))).alias("_m"),
        F.count_if(F.col("occur") == "should").alias("_s"),
        F.count_if(F.col("occur") == "must_not").alias("_n"),
        F.sum(F.when(F.col("occur") != "must_not", F.col("score")).otherwise(F.lit(0.0))).alias("score"),
    )
    return (per_doc if shape is None else per_doc.join(shape, "query_id")).where(
        (F.col("_n") == 0) & (F.col("_m") == F.col("_must")) & ((F.col("_must") > 0) | (F.col("_s") > 0))
    ).drop("_m", "_s", "_n", "_must", "_should", "_not")


def found_documents(clauses: DataFrame, scored: DataFrame, about: DataFrame | None = None) -> DataFrame:
    """``(query_id, doc_id, score, lot)``: what queries with a must or should clause find, with the columns of ``about(query_id, ...)``."""
    shape = query_shapes(clauses).where("_must > 0 or _should > 0")
    return matching_documents(clause_scores(clauses, scored, shape if about is None else shape.join(about, "query_id")))


def only_excluding(shape: DataFrame) -> DataFrame:
    """Queries made only of must_not clauses."""
    return shape.where("_must = 0 and _should = 0 and _not > 0").select("query_id")


def boolean_search(clauses: DataFrame, scored: DataFrame, doc_ids: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Hits ``(query_id, doc_id, score)`` of boolean clause lists.

    A hit matches every must clause and no must_not clause, and at least one should clause
    when there is no must clause. The score sums matched must and should clause scores. A
    query made only of must_not clauses returns every other document with score 0.
    ``matches`` adds scored postings of fields that the index does not have.
    """
    scored = scored if matches is None else scored.unionByName(matches)
    negative = only_excluding(query_shapes(clauses))
    excluded = join_postings(clause_terms(clauses).join(negative, "query_id"), scored, ["field", "term"])
    rest = all_but(negative, excluded.select("query_id", "doc_id"), doc_ids)
    found = found_documents(clauses, scored).select("query_id", "doc_id", "score")
    return found.unionByName(rest.withColumn("score", F.lit(0.0)))


def all_but(queries: DataFrame, excluded: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``(query_id, doc_id)``: for each query every document except those in ``excluded(query_id, doc_id)``.

    That is nearly the whole catalog for each query. Documents are kept in lots and only the excluded ones are
    shuffled, so the answer itself is written out as it is made.
    """
    docs = doc_ids.select("doc_id").distinct()
    lots = max(shuffle_partitions(doc_ids.sparkSession), docs.count() // LOT_DOCS)
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(lots)).alias("_lot")
    listed = docs.groupBy(lot).agg(F.collect_list("doc_id").alias("_docs"))
    out = excluded.groupBy("query_id", lot).agg(F.collect_set("doc_id").alias("_out"))
    asked = queries.select("query_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))).alias("_lot"))
    kept = F.array_except("_docs", F.coalesce("_out", empty_strings()))
    return asked.join(out, ["query_id", "_lot"], "left").join(listed, "_lot").select("query_id", F.explode(kept).alias("doc_id"))


def search_query_log(queries: DataFrame, scored: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer a table of query strings: ``(hits, rejects)``.

    A query with an unknown field alias is rejected (reason ``unknown_field``) and has no hits.
    """
    good, rejects = known_clauses(queries)
    return boolean_search(good, scored, doc_ids), rejects


def known_clauses(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clauses of the queries that name only known fields, and the other queries with the reason."""
    clauses = parse_clauses(queries)
    bad = clauses.where(F.col("field").isNull()).groupBy("query_id").agg(F.min("alias").alias("alias"))
    rejects = queries.join(bad, "query_id").select("query_id", "query", F.lit("unknown_field").alias("reason"), "alias")
    return clauses.join(bad.select("query_id"), "query_id", "left_anti"), rejects


def plain_terms(queries: DataFrame) -> DataFrame:
    """``(query_id, clause, term)``: each query's terms without prefix and ':'."""
    return query_terms(queries).where(~F.col("term").rlike(r"^[-!?]") & ~F.col("term").contains(":"))


def plain_tokens(queries: DataFrame) -> DataFrame:
    """``(query_id, term)``: the tokens of each query's terms without prefix and ':'."""
    return plain_terms(queries).select("query_id", F.explode(default_tokens(F.col("term"))).alias("term"))


def match_search(queries: DataFrame, scored: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """BM25 hits of each query's plain terms (no prefix, no ':') matched in one text field."""
    counted = plain_tokens(queries).groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    hits = join_postings(counted, scored.where(F.col("field") == field), ["term"])
    return summed_scores(hits)


def summed_scores(hits: DataFrame) -> DataFrame:
    """``(query_id, doc_id, score)`` of joined postings, scores above 0 summed over a query's terms."""
    scores = hits.groupBy("lot", "query_id", "doc_id").agg(F.sum(F.col("score") * F.col("occurrences")).alias("score"))
    return scores.where("score > 0").drop("lot")


def term_search(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Documents holding a ``field:value`` term's value unchanged as a token of that field."""
    clauses = parse_clauses(queries).where(F.col("alias").isNotNull() & F.col("field").isNotNull())
    keys = clauses.select("query_id", "clause", "field", F.col("value").alias("term"))
    hits = join_postings(keys, postings.select("field", "term", "doc_id"), ["field", "term"])
    return hits.select("lot", "query_id", "clause", "field", "doc_id").distinct().drop("lot")


def top_k_per_key(df: DataFrame, key: str, order: list[Column], k: Column, salt_buckets: int = 16) -> DataFrame:
    """Rank rows per key and keep ranks up to ``k`` (a column), without one task per hot key.

    Rows are first ranked within ``(key, salt)`` groups and cut at ``k``, which is exact
    because a global top-k row is within the top-k of its own group; the final ranking sees at
    most ``salt_buckets * k`` rows per key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    pre = salted.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order))).where(F.col("_r") <= k)
    ranked = pre.drop("_salt", "_r").withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k)


def search_page(hits: DataFrame, pages: DataFrame, size: int = 10) -> DataFrame:
    """One results page per query with total hits and pager bounds.

    ``pages(query_id, page)``: null or below 1 means page 1. Scores are compared after
    rounding to 9 decimals, ties broken by doc_id. Where ``hits`` has only the best ones, its column
    ``found`` adds up to how many there are.
    """
    page = asked_pages(pages)
    count = F.sum("found") if "found" in hits.columns else F.count(F.lit(1))
    totals = hits.groupBy("query_id").agg(count.alias("total"))
    with_page = hits.select("query_id", "doc_id", "score").join(page, "query_id")
    order = [F.round("score", 9).desc(), F.col("doc_id").asc()]
    ranked = top_k_per_key(with_page, "query_id", order, F.col("page") * size)
    kept = ranked.where(F.col("rank") > (F.col("page") - 1) * size).join(totals, "query_id")
    return with_pager(kept, size)


def asked_pages(pages: DataFrame) -> DataFrame:
    """``(query_id, page)`` with page 1 where none or a page below 1 is asked for."""
    return pages.select("query_id", F.greatest(F.lit(1), F.coalesce("page", F.lit(1))).cast("long").alias("page"))


def with_pager(kept: DataFrame, size: int) -> DataFrame:
    """Add the last page and the pages to link to, from ``total`` hits and the ``page`` shown."""
    last = F.ceil(F.col("total") / F.lit(size)).cast("int")
    pmin = F.greatest(F.lit(1), F.col("page") - 2)
    return kept.select(
        "query_id", "rank", "doc_id", "score", "total", last.alias("last"), pmin.cast("int").alias("pmin"),
        F.least(last, pmin + 4).cast("int").alias("pmax"),
    )


def complete_prefixes(prefixes: DataFrame, words: DataFrame) -> DataFrame:
    """All distinct ``words(word)`` that start with each ``prefixes(prefix)``, exact match included.

    Each word is cut at every distinct prefix length that occurs (a small set, brought in as
    a scalar subquery), so the lookup is an equi-join on the cut rather than a nested loop.
    """
    p = prefixes.select("prefix").distinct()
    lengths = p.select(F.array_sort(F.collect_set(F.length("prefix")))).scalar()
    w = words.select("word").distinct()
    cuts = w.select("word", F.explode(lengths).alias("_n")).where(F.col("_n") <= F.length("word"))
    keyed = cuts.select("word", F.substring(F.col("word"), 1, F.col("_n")).alias("prefix"))
    return keyed.join(p, "prefix").select("prefix", "word")


def ranked_by_count(texts: DataFrame, kind: str = "kind", count: str = "searches") -> DataFrame:
    """Add ``rank``: 1 plus the number of rows of the same kind with a larger count.

    Ranks follow from how many rows have each count, so the rows themselves need no common order.
    """
    sizes = texts.groupBy(kind, count).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(kind).orderBy(F.col(count).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select(kind, count, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("rank"))
    return texts.join(ranks, [kind, count])


def search_term_stats(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """How often each term is searched (``term``), and each query that finds nothing (``no_hits``)."""
    terms = query_terms(queries)
    bare = terms.select("query_id", F.regexp_replace("term", "^[-!?]+", "").alias("text")).where("text != ''").distinct()
    texts = queries.select("query_id").join(
        terms.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("clause", "term"))).alias("_t")), "query_id", "left"
    ).select("query_id", F.coalesce(F.array_join(F.col("_t.term"), " "), F.lit("")).alias("text"))
    failed = texts.join(hits.select("query_id").distinct(), "query_id", "left_anti")
    kinds = bare.withColumn("kind", F.lit("term")).unionByName(failed.withColumn("kind", F.lit("no_hits")))
    counted = kinds.groupBy("kind", "text").agg(F.count(F.lit(1)).alias("searches"))
    return ranked_by_count(counted).select("kind", "text", "searches", "rank")
