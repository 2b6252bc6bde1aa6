"""Operators over documents against brute-force versions on made-up rows."""

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubtally.llm.decontamination import benchmark_hits
from clubtally.llm.lattice import Lattice, Pieces, frequent_words, score_texts
from clubtally.llm.license_scan import scan_licenses
from clubtally.llm.line_frequency import frequent_lines
from clubtally.llm.near_duplicates import near_duplicate_groups, signatures
from clubtally.llm.packing import pack, piece_lengths
from clubtally.llm.pseudonyms import Permutation, pseudonymise, replace_values
from clubtally.llm.quality_classifier import fit, score_quality
from clubtally.llm.sharding import assign_shards, smallest_capacity
from clubtally.llm.url_filter import judge_urls, split_label
from tests.llm.rows import BLANK_WORD, PLAIN_WORD, documents, lower, pairs


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_near_duplicates_match_all_pairs(docs):
    rows = pairs(docs)
    sets = []
    for _, text in rows:
        w = BLANK_WORD.findall(lower(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    names = {}
    for g, (doc, _) in zip(group, rows):
        if doc is not None:
            names[g] = min(names.get(g, doc), doc)
    want = Counter((doc, len(s), names.get(g) if s else doc) for g, s, (doc, _) in zip(group, sets, rows))
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == want


def test_barely_similar_sets_share_a_signature():
    draw = np.random.default_rng(3)
    for n in (4, 5, 9, 20, 31, 60, 200, 900):
        for _ in range(40):
            values = draw.integers(0, 2**63, 2 * n).astype(np.uint64) * np.uint64(2)
            small, large = np.sort(values[:n]), np.sort(values[: n + n // 4])
            assert len(small) == len(large) or np.intersect1d(signatures(small), signatures(large)).size


def test_benchmark_hits_match_a_search(spark, docs):
    source = pairs(docs)[9][1].split()
    items = [(1, " ".join(source[20:45])), (2, "Known, ID"), (10, " ".join(source[40:52])), (3, None), (4, ""), (None, "x y")]
    windows = {}
    for item, text in items:
        w = PLAIN_WORD.findall(lower(text or ""))
        size = min(10, len(w))
        for i in range(len(w) - size + 1) if w and item is not None else []:
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    want = Counter()
    for doc, text in pairs(docs):
        w = PLAIN_WORD.findall(lower(text))
        hit, found = set(), set()
        for i in range(len(w)):
            for size in {len(k) for k in windows}:
                if i + size <= len(w) and (own := windows.get(tuple(w[i:i + size]))):
                    hit.update(range(i, i + size))
                    found |= own
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got) == want
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)


def test_pieces_hold_each_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack(docs, path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(len(r.ids) == r.length == 1 << r.bucket <= 2048 for r in rows)
    want = Counter()
    for doc, text in pairs(docs):
        ids, start = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for size in piece_lengths(len(ids)):
            own = np.array(ids[start:start + size], "<u4").tobytes()
            want[doc, start, size, zlib.crc32(own), len(ids)] += 1
            start += size
        assert start == len(ids)
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == want


def test_shards_are_even_and_keep_equal_texts(docs):
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    shard_of, slots = {}, {}
    for r in rows:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert smallest_capacity([3, 1, 4, 1, 5, 9, 2, 6], 3) == (14, [0, 5, 7])
    assert smallest_capacity([], 3)[1] == [0]


def test_line_counts_and_verdicts(spark):
    # Made-up pages: twelve of one host share a long line, another host has it once.
    shared = "subscribe to our letter and never miss a story again"
    own = [f"words of page {c} that nobody else {c} wrote down" for c in "abcdefghijkl"]
    rows = [(i, f"{shared}\n{x}", "h") for i, x in enumerate(own)] + [(20, f"{shared}\nshort", "h"), (21, f"{shared}\nshort", "g"),
            (22, None, "h"), (23, "", None), (24, "a b c d e " * 4, "h")]
    got = {r.doc_id: r for r in frequent_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")
                                               .withColumn("doc_id", F.col("doc_id").cast("bigint")), with_cleaned_text=True).collect()}
    assert got[0].kept and got[0].removed_lines == [0] and got[0].text == own[0]
    assert not got[20].kept and not got[20].base_failed and got[21].kept
    assert got[22].base_failed and got[23].base_failed and got[24].n_repeat_words == 20
    assert len(got) == len(rows)


def test_line_limits_follow_the_number_of_texts(spark):
    # Made-up pages: one line is in 5 texts of each of 6 hosts, another in 12 of a host's 1000 texts.
    spread, rare = "read more about this topic in our archive of stories", "it rained all day and nobody went out to play"
    own = "some plain words of page {0} which nobody else has {0}"
    rows = [(i, f"{spread}\n{own.format(chr(97 + i // 26) + chr(97 + i % 26))}", f"h{i % 6}") for i in range(30)]
    rows += [(i, f"{rare}\nnote" * (i < 112) + "\n" + own.format("".join(chr(97 + int(d)) for d in str(i))), "large") for i in range(100, 1100)]
    got = {r.doc_id: r.removed_lines for r in frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(got[i] == [0] for i in range(30))
    assert all(got[i] == [] for i in range(100, 1100))


def test_lattice_sums_all_segmentations():
    pieces = {b" ab": -1.0, b" a": -2.0, b"b": -1.5, b"a": -3.0, b" ": -4.0, b"ab": -2.5}
    want = math.log(sum(map(math.exp, (-1.0, -3.5, -6.5, -8.5))))
    assert Lattice(pieces).words([b"ab"])[0] == pytest.approx(want)


def test_long_pieces_count_in_the_lattice(spark):
    # One word that is a single piece of 17 bytes; it and the end mark are seen once, all other pieces never.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    row = score_texts(spark.createDataFrame([(1, "является")], "doc_id bigint, text string"), F.lit(False), path).first()
    assert row.score >= 2 * math.log10(2 / (len(Pieces(path).texts) + 3)) - 1e-9


def test_frequent_words_stay_within_their_number(spark):
    words = spark.createDataFrame([(i, c) for i, c in enumerate([900, 500, 40, 2, 2, 2, 0])], "word int, count bigint")
    chosen = lambda most: sorted(r["count"] for r in frequent_words(words, most).collect())
    assert chosen(7) == [0, 2, 2, 2, 40, 500, 900]
    assert chosen(5) == chosen(3) == [40, 500, 900]
    assert chosen(0) == []
    assert frequent_words(words.limit(0), 5).count() == 0


def test_word_model_matches_its_formula(docs):
    held_out = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))
    counts, ends = Counter(), 0
    for doc, text in pairs(docs):
        if doc is None or doc % 4:
            counts.update(BLANK_WORD.findall(lower(text)))
            ends += 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    log = lambda c: math.log10((c + 1) / (total + distinct + 1))
    want = sorted(sum(log(counts[w]) for w in BLANK_WORD.findall(lower(text))) + log(ends) for _, text in pairs(docs))
    rows = score_texts(docs, held_out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert sorted(r.base_score for r in rows) == pytest.approx(want)
    assert all(r.train_tokens == total and r.score < 0 for r in rows)


def test_licences(spark, docs):
    texts = ["All  rights-reserved. CC BY-NC 4.0 x_CC_BY", "Released under the MIT License.", "the mit of a license", None, ""]
    got = scan_licenses(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert (got[0].n_phrases, got[0].first_word, got[0].last_word, got[0].phrase_labels) == (3, 0, 9, "cc-by,reserved")
    assert [r.labels for r in got[1:]] == ["mit", "", "", ""] and got[3].n_words == 0
    assert scan_licenses(spark, docs).count() == docs.count()


def test_url_rules_and_words(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.example.NET/en/1?q", "http://b.net/x", "https://casinowin.org/", "https://news.org/#a", None, "none", "http://c.net"]
    pages = spark.createDataFrame([(i, u, "<p>casino win news casino win news</p>") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, html string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got[:2]] == [("a.example.net", "/en/1", "example.net/en/"), ("b.net", "/x", "net/")]
    assert got[2].words[:2] == ["casino", "win"] and got[2].verdict == "block" and got[3].verdict == "allow"
    assert [(r.host, r.verdict) for r in got[4:6]] == [("", "allow")] * 2 and got[6].rule is None


def test_labels_split_into_the_likeliest_words():
    # Every way to cut the label, with word counts made up for the test.
    counts, total = {"news": 9, "new": 30, "sport": 4, "port": 20, "s": 3, "today": 2, "to": 40, "day": 8}, 400
    cost = lambda w: math.log((total + 1) / counts[w]) if w in counts else math.log(10 * (total + 1)) + math.log(10) * len(w)
    for label in ("newsport", "newstoday", "xnewsq", "daytoday", "q"):
        cuts = [[label[a:b] for a, b in zip([0, *at], [*at, len(label)])]
                for n in range(len(label)) for at in itertools.combinations(range(1, len(label)), n)]
        assert sum(map(cost, split_label(label, counts, total))) == pytest.approx(min(sum(map(cost, words)) for words in cuts))


def test_rare_page_words_split_hosts(spark):
    # Made-up pages with more words than any table of frequent ones would hold; the host's two occur once each.
    letters = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4))
    many = " ".join(f"{letters(i)}x {letters(i)}x" for i in range(60_000))
    pages = spark.createDataFrame([(1, "http://quokkazephyr-9.org/A_b7", f"<p>quokka zephyr {many}</p>", "h"), (None, None, None, None)],
                                  "page_id bigint, url string, html string, host string")
    got = {r.page_id: r for r in judge_urls(pages, {}).collect()}
    assert got[1].words == ["quokka", "zephyr", "0", "org", "a", "b", "0"] and got[None].words == []
    assert judge_urls(pages.where("false"), {}).count() == 0


def test_quality_on_held_out_rows(spark):
    # Made-up texts: good ones are plain, bad ones full of symbols.
    rows = [(i, " ".join(f"w{i * j % 97}{'###' if i % 3 == 0 else ''}" for j in range(1, 40)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = score_quality(docs, model, "doc_id", "quality").where("doc_id >= 200").collect()
    assert sum((r.score >= 0.5) == r.quality for r in scores) >= 0.98 * len(scores)
    empty = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), model, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in empty)
    assert fit(docs.select("doc_id", "text"), docs.where("false").select("doc_id", "quality")).rules == ()


def test_pseudonyms_keep_format_and_can_be_restored(spark, docs):
    # All values are made up; the last two fail their checks.
    text = ("card 4111 1111 1111 1111, mail Ann.Lee7@mail.example.com, +1 (212) 555-0123, 10.20.30.40, born 1987-06-05, "
            "id 123-45-6789, iban GB82 WEST 1234 5698 7654 32, order 4111111111111112, day 2023-02-30")
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id bigint, text string")
    got = pseudonymise(rows, b"k", "doc_id").orderBy("doc_id").collect()
    new = got[0].text
    assert got[1].text == new and got[2].text is None and got[3].text == ""
    assert sorted(f.kind for f in got[0].found) == ["account", "address", "card", "day", "email", "phone", "social"]
    assert new.endswith("order 4111111111111112, day 2023-02-30") and "4111 1111 1111 1111" not in new
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, mail [A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}, ", new)
    assert replace_values(new, Permutation(b"k"), back=True)[0] == text
    assert pseudonymise(docs, b"k", "doc_id").count() == docs.count()
    assert sorted(Permutation(b"k").apply(i, 97, "t") for i in range(97)) == list(range(97))


def test_numbers_beside_short_neighbours_are_replaced():
    # Made-up numbers with valid check digits.
    card, grouped, account = "4111111111111111", "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    for key in (b"%d" % i for i in range(60)):
        alone = replace_values(card, Permutation(key))[0]
        for value, text in ((card, "{} 12/25"), (card, "{} 123"), (grouped, "{} 12/25"), (grouped, "no. 7 {} 123"), (account, "{} EUR"),
                            (account, "IBAN {} BIC")):
            new, found = replace_values(text.format(value), Permutation(key))
            assert len(found) == 1 and value not in new and new.endswith(text[-3:])
            assert replace_values(new, Permutation(key), back=True)[0] == text.format(value)
            assert value == account or text[0] != "{" or new.replace(" ", "").startswith(alone)


def test_long_texts_with_very_many_values():
    # Addresses and card numbers made up for the test.
    text = " ".join(f"user{i}@mail.example, 4111 1111 1111 1111; 10.0.{i % 256}.1" for i in range(10_000))
    got, found = replace_values(text, Permutation(b"k"))
    assert Counter(kind for kind, _, _ in found) == {"email": 10_000, "card": 10_000, "address": 10_000}
    assert len({got[a:b] for kind, a, b in found if kind == "card"}) == 1
    assert replace_values(got, Permutation(b"k"), back=True)[0] == text


def test_dates_keep_their_written_format():
    # Made-up dates.
    forms = {"12/25/1987": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "25/12/1987": r"\d\d/\d\d/\d{4}", "3/7/1987": r"\d/\d/\d{4}",
             "3.7.1987": r"\d\.\d\.\d{4}", "7/25/1987": r"\d/(1[3-9]|[23]\d)/\d{4}", "3/12/1987": r"\d/1[0-2]/\d{4}",
             "03/7/1987": r"0\d/\d/\d{4}", "1987-12-25": r"\d{4}-\d\d-\d\d"}
    for key in (b"%d" % i for i in range(40)):
        for text, form in forms.items():
            new, found = replace_values(f"born {text}.", Permutation(key))
            assert [f[0] for f in found] == ["day"] and re.fullmatch(f"born {form}\\.", new)
            assert replace_values(new, Permutation(key), back=True)[0] == f"born {text}."
    assert replace_values("2/30/1987 31/4/1987 13/13/1987", Permutation(b"k"))[1] == []


def test_empty_tables(spark, docs):
    none = docs.where("false")
    tokens = os.environ["TOKENIZER_DIR"]
    assert near_duplicate_groups(none).count() == assign_shards(none, 3).count() == 0
    assert pack(none, f"{tokens}/word_bpe_49k.json").count() == frequent_lines(none).count() == 0
    assert score_texts(none, F.lit(False), f"{tokens}/piece_bpe_32k.model").count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_hits(docs, items).where("n_hit > 0").count() == benchmark_hits(none, items).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit("").cast("binary"), 256)).first()[0]
