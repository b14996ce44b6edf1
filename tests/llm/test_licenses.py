import random
import re
from difflib import SequenceMatcher

from driftnet.llm.licenses import NOTICES, find_notices, license_report, scan_licenses

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i : i + len(p)]) == p]
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))


def test_phrases_in_the_stored_table(spark, stored, odd_dir):
    for r in license_report(spark, odd_dir).collect():
        assert tuple(r[1:6]) == places(stored[1][r["doc_id"]]), r["doc_id"]
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(",")))


def test_notices_with_changed_words(make_docs):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction"
    )
    texts = [f"Intro words. {grant}.", grant.replace("any person", "any natural person"), "permission is hereby granted to enter", None, "cc by"]
    rows = {r["doc_id"]: r for r in scan_licenses(make_docs(texts)).collect()}
    assert [rows[i]["labels"] for i in range(1, 6)] == ["mit", "mit", "", "", "cc-by"]
    assert [rows[i]["score"] for i in (1, 4, 5)] == [1.0, 0.0, 1.0]
    (span,) = find_notices(make_docs(texts[:1])).collect()
    assert (span["start"], span["end"]) == (2, 2 + len(re.findall(r"\w+", grant)))
    assert scan_licenses(make_docs(["a"]).where("false")).count() == 0


def test_creative_commons_terms_have_labels_of_their_own(make_docs):
    start = "This work is licensed under a Creative Commons Attribution"
    endings = {
        "-NonCommercial-NoDerivatives 4.0 license": "cc-by-nc-nd", "-NonCommercial 4.0 license": "cc-by-nc", "-ShareAlike 4.0": "cc-by-sa",
        "-NoDerivatives 4.0": "cc-by-nd", " 4.0 license": "cc-by", "-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
    }
    rows = scan_licenses(make_docs([start + e for e in endings])).sort("doc_id").collect()
    assert [r["labels"] for r in rows] == list(endings.values())
    both = scan_licenses(make_docs([f"{start} 4.0. Text. {start}-ShareAlike 4.0."])).first()
    assert both["labels"] == "cc-by,cc-by-sa"


def test_notices_equal_comparing_every_place(make_docs):
    """Notices with words left out, added or moved, against the longest common words at every place of the text."""
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], [words[i], "extra"]])
        texts.append(" ".join(["some", "text", *words, "and", "more"]))
    found = {}
    for r in find_notices(make_docs(texts)).collect():
        found.setdefault(r["doc_id"], set()).add(r["label"])
    for i, text in enumerate(texts, 1):
        words, shares = text.split(), {}
        for label, notice in NOTICES:
            want = notice.split()
            same = sum(b.size for b in SequenceMatcher(None, want, words, autojunk=False).get_matching_blocks())
            shares[label] = max(shares.get(label, 0), same / len(want))
        assert all(shares[label] >= 0.8 for label in found.get(i, ()))
        if any(notice in text for _, notice in NOTICES):
            assert found[i]
