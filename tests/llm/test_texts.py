"""Text operators against brute force on small made-up rows: nulls, empty and long texts, repeats, ties, extra columns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from pagepulse.llm import bpe, cuckoo, decontaminate, line_dedup, pii, quality, simhash_dedup, substring_dedup, suffix_dedup
from pagepulse.llm.token_counts import TokenTotals


def _texts():
    """Made-up texts in which passages, lines and single words repeat."""
    rng = random.Random(4)
    passages = [[rng.choice("abcdefghij") + rng.choice("xyé") for _ in range(rng.randrange(15, 80))] for _ in range(12)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "same " * 300, 5: "long" * 20_000}
    for doc_id in range(6, 150):
        words = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages)
            at = rng.randrange(len(part) // 2)
            words += part[at : at + rng.randrange(10, 70)] + [str(rng.randrange(10**6)) for _ in range(rng.randrange(20))]
            words.append("\n")
        texts[doc_id] = " ".join(words)
    texts[150] = texts[149] = texts[20]
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, None if k % 7 == 0 else "en", f"s{k % 2}", 0, "extra") for k, x in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines long, names string").repartition(3)


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs):
    ranks = bpe.read_ranks(bpe.rank_path())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_texts(docs)).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_passages_that_started_earlier_go(docs):
    seen, want = set(), {}
    for doc_id, text in sorted(TEXTS.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    got = substring_dedup.remove_earlier_passages(docs).collect()
    assert {x["doc_id"]: (x["text"], x["n_words"], x["n_removed"]) for x in got} == want


@pytest.mark.parametrize("most", [suffix_dedup.NAME_BYTES, 400, 1])
def test_bytes_that_started_earlier_go(docs, most, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "NAME_BYTES", most)
    seen, want = set(), {}
    for doc_id, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        runs = len(re.findall(b"\x01+", gone.tobytes()))
        want[doc_id] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs)
    got = suffix_dedup.remove_earlier_bytes(docs).collect()
    assert {x["doc_id"]: (bytes(x["kept"]), x["n_removed"], x["n_spans"]) for x in got} == want


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(300):
        codes = [rng.randrange(1, 4) for _ in range(rng.randrange(40))]
        assert suffix_dedup.suffix_array(np.array(codes, np.int64)).tolist() == sorted(range(len(codes)), key=lambda k: codes[k:])


def _clean(texts):
    owners = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(doc_id)
    stays = lambda doc_id, k: len(k) < 20 or len(owners[k]) < 3 or max(owners[k]) == doc_id
    return {d: "\n".join(x for x in (t or "").split("\n") if stays(d, key(x))) for d, t in texts.items()}


def test_repeated_lines_go_and_come_back_after_deletions(spark, docs, scratch):
    lines = {k: f"A line that many share {k % 5}\n own {k}" for k in range(30)} | {30: None, 31: ""}
    table = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(table, f"{scratch}/whole").collect()
    assert {x["doc_id"]: x["text"] for x in got} == _clean(lines)
    index = line_dedup.RepeatedLines(spark, f"{scratch}/index")
    index.commit(0, table.where("doc_id < 20"))
    index.commit(1, table.where("doc_id >= 20"), table.where("doc_id % 5 = 1 AND doc_id < 20"))
    left = {k: x for k, x in lines.items() if k % 5 != 1 or k >= 20}
    rest = table.where("doc_id % 5 != 1 OR doc_id >= 20")
    got = line_dedup.drop_lines(rest, index.lines_to_drop(index.references(1), 1), 20).collect()
    assert {x["doc_id"]: x["text"] for x in got} == _clean(left)


def test_deletions_take_no_other_line_out_of_the_filters(spark, scratch):
    def batch(first, lines):
        """Three documents with the same lines, which no other document has."""
        text = "\n".join(f"line number {k} of the whole text" for k in range(*lines))
        return spark.createDataFrame([(first + k, text) for k in range(3)], "doc_id long, text string")

    index = line_dedup.RepeatedLines(spark, scratch, shards=2)
    index.commit(0, batch(0, (0, 60_000)))
    index.commit(1, batch(10, (60_000, 160_000)))
    index.commit(2, batch(20, (160_000, 160_010)), deleted=spark.range(10, 13).withColumnRenamed("id", "doc_id"))
    dropped = {x["doc_id"]: len(x["lines"]) for x in index.lines_to_drop(index.references(2), 2).collect()}
    assert dropped == {0: 60_000, 1: 60_000, 20: 10, 21: 10}
    index.commit(2, batch(20, (160_000, 160_010)))  # the same batch again, now without deletions
    dropped = {x["doc_id"]: len(x["lines"]) for x in index.lines_to_drop(index.references(2), 2).collect()}
    assert dropped == {0: 60_000, 1: 60_000, 10: 100_000, 11: 100_000, 20: 10, 21: 10}


def test_repeated_rows_of_a_document_count_once(spark, scratch):
    line = "a line that is long enough to count"
    rows = [(1, line), (2, line), (2, line)]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert [x["n_dropped"] for x in kept.collect()] == [0, 0, 0]


def test_cuckoo_filter_holds_what_was_not_removed():
    hashes = np.random.default_rng(2).integers(1, 2**63, 20_000, dtype=np.int64).view(np.uint64)
    table = cuckoo.build(hashes[:10_000])
    assert cuckoo.contains(table, hashes[:10_000]).all() and cuckoo.contains(table, hashes[10_000:]).mean() < 0.01
    assert cuckoo.contains(cuckoo.remove(table, hashes[:500]), hashes[500:10_000]).all()


def test_fingerprints_within_three_bits_are_linked(spark):
    rng, prints = random.Random(3), set()
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for _ in range(12)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    want = {tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    assert {(x["a"], x["b"]) for x in simhash_dedup.fingerprint_links(table).collect()} == want


def test_copies_form_one_group(docs):
    groups = {x["doc_id"]: x["component_id"] for x in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert len(groups) == len(TEXTS) and groups[150] == groups[149] == groups[20] and groups[1] == groups[2] == 0


def test_benchmark_passages_are_found(spark):
    words = [f"w{k}" for k in range(60)]
    items = [(0, " ".join(words[:40])), (1, "two words"), (2, None), (3, "")]
    changed = " ".join(["Before,", *words[:39], "other", "after"])
    texts = [(0, " ".join(words[:40]).upper()), (1, changed), (2, " ".join(words[:20])), (3, "Two words!"), (4, None), (5, "")]
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(x["doc_id"], x["item_id"]) for x in found.collect()} == {(0, 0), (1, 0), (3, 1)}


def test_personal_data_needs_valid_checksums_or_context(spark):
    # All numbers and addresses are made up or published test values.
    text = "é a.b@c.example 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 or 4111 1111 1111 1112, +49 30 1234567. " \
        "IBAN DE89370400440532013000, DE88370400440532013000; ssn 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {x["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in x["spans"]] for x in pii.find_personal_data(rows).collect()}
    assert found == {2: [], 3: [], 1: [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567"),
        ("iban", "DE89370400440532013000"), ("national_id", "123-45-6789"),
    ]}


def _luhn(digits):
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(x) <= 255 for x in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found, digits: 12 <= len(digits) <= 19 and _luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, digits: 9 <= len(digits) <= 15),
    }
    # Made-up pieces that are, or nearly are, personal data.
    pieces = ["a.b@c.example", "x@y", "@z.example", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+49 30 1234567", "+1 (2) 3", "é𝄞", "\n", " ", " ", ",", "7", "-", "."]
    rng = random.Random(5)
    texts = {k: "".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for k in range(400)}
    want = {
        doc_id: {
            (kind, found.start(), found.end())
            for kind, (pattern, holds) in patterns.items()
            for found in re.finditer(pattern, text)
            if holds(found[0], re.sub("[^0-9]", "", found[0]))
        }
        for doc_id, text in texts.items()
    }
    rows = pii.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {x["doc_id"]: {(s["kind"], s["start"], s["end"]) for s in x["spans"] if s["kind"] in patterns} for x in rows} == want


def test_spaced_account_numbers_end_before_the_next_word(spark):
    # Published sample account numbers in made-up sentences.
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "NL91 ABNA 0417 1643 00", "AT611904300234573201"]
    text = f"{accounts[0]} BIC CAIXESBB, {accounts[1]} EUR 20, {accounts[1]} {accounts[2]} 2026 {accounts[3]} OK"
    row = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = [text[x["start"] : x["end"]] for x in row["spans"] if x["kind"] == "iban"]
    assert found == [accounts[k] for k in (0, 1, 1, 2, 3)]


def test_quality_is_learned_for_texts_held_out(spark, sf001):
    scores = quality.quality_scores(spark, sf001).where("held_out")
    pairs = Counter((x["quality"], x["predicted"]) for x in scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect())
    assert pairs[0, 0] + pairs[1, 1] >= 0.95 * pairs.total()


def test_quality_without_labels_scores_a_half(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {x["score"] for x in quality.score_quality(docs, labels).collect()} == {0.5}


def test_token_totals_follow_revisions_and_repeated_commits(spark, docs, scratch):
    def total(kept):
        return tuple(kept.totals().groupBy().sum("docs", "tokens").first())

    kept, direct = TokenTotals(spark, f"{scratch}/a"), TokenTotals(spark, f"{scratch}/b")
    kept.commit(0, docs)
    revised = spark.createDataFrame([(6, "a new text", "en", "s9")], "doc_id long, text string, lang string, source string")
    for _ in range(2):
        kept.commit(1, revised, docs.where("doc_id IN (7, 8)").select("doc_id"))
    left = docs.where("doc_id NOT IN (6, 7, 8)").select("doc_id", "text", "lang", "source")
    direct.commit(0, left.unionByName(revised))
    assert total(kept) == total(direct)
