import random
import re
from collections import Counter

from driftnet.llm.quality import BOILERPLATE, WIDE_STOPS, clean_lines, quality_report

PROSE = "The river ran past the old mill, and nobody in the valley could say who had built it number {}."


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        copies += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered), failed


def test_counts_equal_plain_python(spark, stored, odd_dir):
    texts = stored[1]
    for r in quality_report(spark, odd_dir).collect():
        assert tuple(r[1:7]) == counts(texts[r["doc_id"]]), r["doc_id"]


def test_odd_texts(make_docs):
    texts = [None, "", "\n\n", " \t", "a b a b a b", "x\ny\nx\n\nx", "é" * 70_000 + " b", "a\x1cb c"]
    for r in clean_lines(make_docs(texts)).collect():
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == counts(texts[r["doc_id"] - 1])
        assert not r["kept"]


def test_failing_lines_go_and_heavy_losses_reject(make_docs):
    prose = "\n".join(PROSE.format(i) + f" It was year {i * 7} then, and the {i}th winter came early." for i in range(8))
    menu = "\n".join(f"home{i} | about{i} | news{i} | contact{i} | help{i}" for i in range(40))
    rows = {r["doc_id"]: r for r in clean_lines(make_docs([prose, prose + "\nHome | News | Help", prose + "\n" + menu]), max_repeated=1).collect()}
    assert rows[1]["kept"] and rows[1]["clean_text"] == prose
    assert rows[2]["kept"] and rows[2]["clean_text"] == prose and rows[2]["lost_words"] == 5
    assert not rows[3]["kept"]


def test_empty_table_and_clashing_columns(spark, make_docs):
    docs = make_docs(["a b"]).selectExpr("*", "'mine' as kept", "1 as n_words")
    assert [r["n_words"] for r in clean_lines(docs).collect()] == [2]
    assert clean_lines(docs.where("false")).count() == 0


def test_sentence_ends_of_many_scripts(make_docs):
    """Lines of made-up sentences: each script's own end passes; a letter whose bytes end alike does not."""
    ends = {"हिन्दी वाक्य": "।", "جملة عربية": "؟", "اردو جملہ": "۔", "中文句子": "。", "日本語の文": "！", "ما هذا": "؛", "ខ្មែរ": "។", "fin": "»"}
    for words, end in ends.items():
        text = "\n".join(f"{words} {i}{end}" for i in range(60))
        row = clean_lines(make_docs([text, text.replace(end, "弟"), text.replace(end, "")]), max_repeated=1).sort("doc_id").collect()
        assert [r["kept"] for r in row] == [True, False, False], words


def line_fails(line, earlier):
    """The line rules in plain Python."""
    words = line.split()
    if not words:
        return False
    end = tuple(".!?\"':;)" + WIDE_STOPS)
    ended = words[-1].endswith(end) or (len(words) >= 10 and any(w.endswith(end) for w in words))
    loud = 10 * sum(line[i : i + 2] == "!!" for i in range(len(line))) > len(words)
    noisy = 10 * len(re.findall(r"[#*$%&|<>]", line)) > len(words)
    menu = 10 * len(re.findall(r"[|<>]", line)) > len(words)
    stock = any(p.decode() in re.sub("[A-Z]", lambda m: m[0].lower(), line) for p in BOILERPLATE)
    return not ended or loud or noisy or menu or stock or line in earlier


def test_verdict_equals_plain_python(make_docs):
    rng = random.Random(2)
    pieces = ["word", "Ünï", "end.", "wow!!", "a|b", "<x>", "$5", "Click here", "文。", "弟", "privacy policy", "(so)", "…", "né»"]
    texts = ["\n".join(" ".join(rng.choices(pieces[: rng.choice([3, 14])], k=rng.randrange(14))) for _ in range(rng.randrange(1, 25))) for _ in range(150)]
    for r in clean_lines(make_docs(texts), min_words=1, max_repeated=1).collect():
        lines = r["text"].split("\n")
        failed = [line_fails(line, lines[:i]) for i, line in enumerate(lines)]
        lost = sum(len(line.split()) for line, bad in zip(lines, failed) if bad)
        assert r["clean_text"] == "\n".join(line for line, bad in zip(lines, failed) if not bad)
        assert (r["lost_words"], r["kept"]) == (lost, r["n_words"] > 0 and 2 * lost <= r["n_words"])
