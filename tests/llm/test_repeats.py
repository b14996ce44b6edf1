import hashlib
import random

from driftnet.llm import repeats
from driftnet.llm.repeats import repeat_report, without_repeats


def kept(texts, length=50):
    """Bytes each text keeps and how many runs it loses, by looking every string up; ids in order."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(own)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def test_stored_table_equals_lookup_of_all_strings(spark, stored, odd_dir):
    expected = kept(stored[1])
    for r in repeat_report(spark, odd_dir).collect():
        data, runs = expected[r["doc_id"]]
        assert (r["kept_sha256"], r["n_spans"]) == (hashlib.sha256(data).hexdigest(), runs), r["doc_id"]
        assert r["n_bytes"] - r["n_removed"] == len(data)


def made_up_texts():
    pick = random.Random(5)
    passages = ["".join(pick.choices("abé ", k=pick.choice([49, 50, 51, 80, 300]))) for _ in range(12)]
    texts = ["".join(pick.choice(passages) if pick.random() < 0.6 else "".join(pick.choices("xyz", k=20)) for _ in range(6)) for _ in range(60)]
    return texts + [None, "", "ab" * 200, "ba" * 100, "b" + "ab" * 60, "z" * 49, "z" * 50, "z" * 120, "é" * 40_000, "é" * 30]


def test_overlaps_periods_and_odd_texts(make_docs):
    texts = made_up_texts()
    expected = kept({i + 1: t for i, t in enumerate(texts)})
    for r in without_repeats(make_docs(texts)).collect():
        assert (r["kept_bytes"], r["n_spans"]) == expected[r["doc_id"]], r["doc_id"]


def test_line_repeated_in_one_text_and_single_in_another(make_docs):
    pick = random.Random(7)
    some = lambda size: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
    texts = []
    for _ in range(150):
        line, rest = some(18), some(36)
        texts += [some(60) + line + some(8) + line + rest + some(60), some(60) + line + rest + some(60)]
    expected = kept({i + 1: t for i, t in enumerate(texts)})
    assert all(expected[i][1] for i in range(2, len(texts) + 1, 2))
    for r in without_repeats(make_docs(texts)).collect():
        assert (r["kept_bytes"], r["n_spans"]) == expected[r["doc_id"]], r["doc_id"]


def test_crowded_keys_give_the_same(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 1)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 200)
    test_overlaps_periods_and_odd_texts(make_docs)


def test_copies_of_a_common_string_are_not_sorted_together(make_docs, monkeypatch):
    sort = repeats.earlier_strings

    def few_at_once(block, doc, length):
        assert block.size <= 30
        return sort(block, doc, length)

    monkeypatch.setattr(repeats, "CROWDED", 20)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 200)
    monkeypatch.setattr(repeats, "earlier_strings", few_at_once)
    pick = random.Random(11)
    some = lambda size: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
    passage = some(120)
    texts = [some(70) + passage + some(70) for _ in range(100)]
    expected = kept({i + 1: t for i, t in enumerate(texts)})
    for r in without_repeats(make_docs(texts)).collect():
        assert (r["kept_bytes"], r["n_spans"]) == expected[r["doc_id"]], r["doc_id"]


def test_whole_characters_repeated_rows_and_no_rows(spark, make_docs):
    docs = make_docs(["é" * 40, "é" * 40 + "x"])
    rows = without_repeats(docs.unionByName(docs).selectExpr("*", "'mine' as n_spans"), characters=True).collect()
    assert sorted(r["kept_bytes"].decode() for r in rows) == ["x", "x", "é" * 40, "é" * 40]
    assert without_repeats(docs.where("false")).count() == 0
