from driftnet.llm.language import fit_profiles, held_out, identify, language_report


def test_held_out_documents(spark, stored, odd_dir):
    docs = {r["doc_id"]: r for r in stored[0].collect()}
    rows = language_report(spark, odd_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    judged = [r for r in rows if r["held_out"] and docs[r["doc_id"]]["lang"] and (docs[r["doc_id"]]["text"] or "").strip()]
    right = [r for r in judged if r["lang_pred"] == docs[r["doc_id"]]["lang"]]
    assert len(judged) > 200 and len(right) > 0.98 * len(judged)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_and_labels_of_their_own(make_docs):
    fit = make_docs(["the cat and the dog", "le chat et le chien"] * 5, ["en", "fr"])
    profiles = fit_profiles(fit)
    rows = identify(make_docs([None, "", "12 + 3 = 15!", "the dog", "LE CHIEN"]).selectExpr("*", "1 as score"), profiles).sort("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "fr"]
    assert [r["lang_pred"] for r in identify(make_docs(["the dog"]), {}).collect()] == ["und"]
    assert fit_profiles(fit.where("false")) == {}


def test_a_third_is_held_out(spark):
    assert 250 < spark.range(1000).where(held_out("id")).count() < 420
