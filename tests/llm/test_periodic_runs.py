"""Periodic runs against a plain search on small made-up texts."""

import hashlib
import random

from pagepulse.llm.periodic_runs import collapse_runs, run_report


def _plain(words, least_words=6, least_repeats=4):
    """Every maximal run, found by trying each period at each start."""
    found, covered = [], set()
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(all(x == y for x, y in zip(part, part[q:])) for q in range(1, period))
            if len(part) >= max(least_words, least_repeats * period) and not smaller:
                found.append((start, len(part), period))
            start = end - period + 1
    for start, length, period in found:
        covered |= set(range(start + period, start + length))
    return sorted(found, key=lambda x: (x[0], x[2])), " ".join(w for k, w in enumerate(words) if k not in covered)


def _texts():
    rng = random.Random(5)
    thue_morse = " ".join("ab"[bin(k).count("1") % 2] for k in range(300))
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [None, "", " \n\x0b", "one", "la " * 5, "la\t" * 6, "la " * 3_000, "x" * 90_000 + " b" * 9, thue_morse, " ".join(fibonacci[-1])]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(1, 90):
            block = [rng.choice(["a", "b", "ü", "dd"]) for _ in range(rng.randrange(1, 7))]
            words += (block * rng.randrange(1, 8))[: rng.randrange(1, 50)]
        texts.append(" ".join(words))
    return dict(enumerate(texts)) | {500: texts[20], 501: texts[20]}


TEXTS = _texts()


def _docs(spark):
    return spark.createDataFrame([(k, x, "clash", 1) for k, x in TEXTS.items()], "doc_id long, text string, runs string, start int")


def test_runs_and_texts_equal_the_plain_search(spark):
    for limits in ((6, 4), (4, 2), (2, 2)):
        got = {x["doc_id"]: ([tuple(r) for r in x["runs"]], x["text"]) for x in collapse_runs(_docs(spark).repartition(3), *limits).collect()}
        want = {k: _plain((x or "").split(), *limits) for k, x in TEXTS.items() if len(x or "") < 9_000}
        assert {k: got[k] for k in want} == want and len(got) == len(TEXTS)
    assert got[6] == ([(0, 3_000, 1)], "la") and got[7][0] == [(1, 9, 1)]


def test_report_names_the_longest_run(spark):
    rows = {x["doc_id"]: x for x in run_report(_docs(spark)).collect()}
    for doc_id in (1, 8, 9, 20, 33, 501):
        found, text = _plain((TEXTS[doc_id] or "").split())
        row = rows[doc_id]
        start, length, period = min(found, key=lambda x: (-x[1], x[0], x[2])) if found else (None,) * 3
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(found), start, length, period)
        assert row["exponent_milli"] == (length and 1000 * length // period)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in found)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert run_report(_docs(spark).limit(0)).count() == 0
