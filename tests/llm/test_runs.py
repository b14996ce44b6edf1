import hashlib
import random

from driftnet.llm.runs import periodic_runs, run_report, without_runs


def plainly(words, min_length=6, min_repeats=4):
    """All runs, trying every period from every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items() if b - a >= max(min_length, min_repeats * q))


def collapsed(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts_with_runs(number):
    rng = random.Random(3)
    out = []
    for _ in range(number):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
            words += unit * rng.randrange(1, 8) + unit[: rng.randrange(len(unit))] + [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
        out.append(" ".join(words))
    return out


def test_equals_trying_every_period():
    rng = random.Random(1)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(60))]
        for limits in ((6, 4), (2, 2), (5, 3)):
            assert periodic_runs(words, *limits) == plainly(words, *limits)


def test_texts_equal_trying_every_period(spark, make_docs):
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é 中 " * 5, *texts_with_runs(200)]
    for limits in ((6, 4), (2, 2)):
        for r in without_runs(make_docs(texts), "text", *limits).collect():
            words = (r["text"] or "").split()
            want = plainly(words, *limits)
            assert [tuple(x) for x in r["runs"]] == want
            assert (r["n_words"], r["collapsed"]) == (len(words), collapsed(words, want))


def test_very_long_texts(make_docs):
    texts = ["z " * 60_000, " ".join(f"k{i % 7_001}" for i in range(40_000)), " ".join(f"k{i}" for i in range(50_000))]
    out = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in without_runs(make_docs(texts)).collect()}
    assert out[1] == ([(0, 60_000, 1)], "z")
    assert out[2] == ([(0, 40_000, 7_001)], " ".join(f"k{i}" for i in range(7_001)))
    assert out[3] == ([], texts[2])


def test_report(make_docs):
    """Of equally long runs the first is named; a text without runs has no longest one."""
    texts = ["x y " * 4 + "- " + "p q " * 4, "plain words", None]
    rows = {r["doc_id"]: r for r in run_report(make_docs(texts)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1])[1:] == (2, 0, 8, 2, 4000, digest("0,8,2\n9,8,2\n"), digest("x y - p q"))
    assert tuple(rows[2])[1:] == (0, None, None, None, None, digest(""), digest("plain words"))
    assert tuple(rows[3])[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_clashing_columns_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a a a a a a", "x", 1), (None, "a a a a a a", "x", 1)], "doc_id long, text string, runs string, c0 int")
    out = without_runs(docs)
    assert out.columns == ["doc_id", "text", "c0", "n_words", "runs", "collapsed"]
    assert [r["collapsed"] for r in out.collect()] == ["a", "a"]
    assert without_runs(docs.where("c0 = 0")).count() == 0
