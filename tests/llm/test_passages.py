import hashlib
import random

from driftnet.llm.passages import passage_report, without_repeated_passages

SPACES = " \t\n\v\f\r"


def words_of(text):
    return "".join(" " if c in SPACES else c for c in text or "").split(" ")


def plainly(texts, width):
    """(words, removed, kept text) of each document, looking every passage up in all documents."""
    words = {d: [w for w in words_of(t) if w] for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - width + 1):
            first.setdefault(tuple(words[d][i : i + width]), d)
    out = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - width + 1):
            if first[tuple(own[i : i + width])] < d:
                gone.update(range(i, i + width))
        out[d] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def found(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in df.collect()}


def test_equals_looking_up_every_passage(spark, make_docs):
    rng = random.Random(5)
    pool = [[f"w{rng.randrange(9)}" for _ in range(rng.randrange(5, 40))] for _ in range(12)]
    texts = [None, "", "one two", "x " * 30_000, *(" ".join(sum(rng.choices(pool, k=rng.randrange(1, 5)), [])) for _ in range(150))]
    texts += [texts[9], "é中 \t\n " * 14, "é中 " * 13]
    for width in (4, 13):
        assert found(without_repeated_passages(make_docs(texts), width)) == plainly(dict(enumerate(texts, 1)), width)


def test_stored_texts_equal_looking_up_every_passage(spark, stored, odd_dir):
    rows = passage_report(spark, odd_dir).collect()
    want = plainly(stored[1], 13)
    digest = {d: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, (n, gone, text) in want.items()}
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == digest


def test_passages_at_the_limit(make_docs):
    base = [f"a{i}" for i in range(40)]
    texts = [" ".join(base), " ".join([*base[9:21], "end"]), " ".join(["start", *base[9:22]])]
    kept = found(without_repeated_passages(make_docs(texts)))
    assert [kept[i][1] for i in (1, 2, 3)] == [0, 0, 13]
    assert kept[3][2] == "start"


def test_missing_and_repeated_ids_and_clashing_columns(spark):
    text = " ".join(f"b{i}" for i in range(20))
    rows = [(None, text, 1, "p"), (None, "other " + text, 2, "p"), (3, text, 3, None), (3, text, 4, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc int, kept_text string")
    out = {r["_doc"]: r for r in without_repeated_passages(docs).collect()}
    assert {k: r["n_removed"] for k, r in out.items()} == {1: 20, 2: 20, 3: 0, 4: 0}
    assert out[2]["kept_text"] == "other" and out[3]["text"] == text


def test_empty_table(make_docs):
    assert without_repeated_passages(make_docs(["x"]).where("doc_id < 0")).count() == 0
