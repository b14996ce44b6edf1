from collections import defaultdict

from driftnet.llm.mixing import drawn_documents, mixing_report, raked


def expected_tokens(rows, name):
    out = defaultdict(float)
    for r in rows:
        out[r[name] or ""] += r["tokens"] * r["probability"]
    return out


def test_probabilities_meet_given_weights(make_docs):
    docs = make_docs(["x" * 400] * 900, ["en", "en", "en", "fr", "de"])
    targets = {"source": {"s0": 1, "s1": 1, "s2": 2}, "lang": {"en": 1, "fr": 1}}
    rows = drawn_documents(docs, targets, keep=0.3).collect()
    total = sum(r["tokens"] for r in rows)
    sources, langs = expected_tokens(rows, "source"), expected_tokens(rows, "lang")
    assert all(abs(sources[s] / total - w) < 0.001 for s, w in {"s0": 0.075, "s1": 0.075, "s2": 0.15}.items())
    assert abs(langs["en"] - langs["fr"]) < 0.001 * total and langs["de"] == 0
    assert abs(sum(r["drawn"] for r in rows) / len(rows) - 0.3) < 0.05


def test_what_small_sources_cannot_give_is_shared_by_the_others(spark):
    cells = [("big", lang, 50_000) for lang in ("en", "fr")] + [(f"s{i}", ("en", "fr")[i % 2], 200) for i in range(1000)]
    rows = raked(spark.createDataFrame(cells, "source string, lang string, tokens long"), {"source": 0.7, "lang": 0.9}, 0.8).collect()
    sources, langs = expected_tokens(rows, "source"), expected_tokens(rows, "lang")
    assert abs(sum(sources.values()) - 240_000) < 240
    assert abs(sources["big"] - 40_000) < 40 and min(sources.values()) > 199.8
    assert abs(langs["en"] - langs["fr"]) < 240


def test_targets_that_exclude_each_other_are_told(spark, caplog):
    cells = spark.createDataFrame([("a", "en", 100), ("b", "fr", 100)], "source string, lang string, tokens long")
    raked(cells, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "fr": 3}}, 0.4)
    assert "miss their target" in caplog.text


def test_stored_table_keeps_its_share(spark, odd_dir):
    rows = mixing_report(spark, odd_dir).collect()
    kept = sum(r["tokens"] * r["probability"] for r in rows) / sum(r["tokens"] for r in rows)
    assert 0.75 < kept < 0.82


def test_null_values_and_no_rows(spark, make_docs):
    docs = make_docs([None, "", "a"]).selectExpr("doc_id", "text", "null as source", "null as lang", "'mine' as topic", "1 as drawn")
    assert drawn_documents(docs).count() == 3
    assert drawn_documents(docs.where("false")).count() == 0
