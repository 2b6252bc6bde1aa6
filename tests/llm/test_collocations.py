"""Phrase counts and scores against a count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from clubtally.llm.collocations import PhraseCounts, _merge, mine_phrases
from tests.llm.rows import lower

SCHEMA = "doc_id bigint, text string, lang string, phrase string, count int, n string"


def texts():
    draw = random.Random(8)
    common = ["new", "york", "of", "the", "é", "city", "hall", "a b", "x"]
    found = []
    for i in range(400):
        words = draw.choices(common, k=draw.randint(0, 30)) + ["San", "Jose\t", "del  ", "Monte"] * (i % 3 == 0)
        text = "".join(w + draw.choice([" ", " ", " ", ". ", ", ", "\n", "\x0b"]) for w in words)
        found.append((i, text, draw.choice(["en", "de", None, "und"]), "p", 1, "n"))
    return [*found, *found[:30], (None, None, "en", None, None, None), (7, "", "fr", None, None, None), (8, "new york " * 40, "fr", None, None, None)]


def expected(rows, min_count, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_phrases_match_a_full_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, longest, top in ((5, 5, 40), (20, 3, 2000)):
        want = expected(rows, min_count, longest, top)
        assert len(want) > 20
        assert {tuple(r) for r in mine_phrases(docs, min_count, longest, top).collect()} == want
    assert mine_phrases(docs, 10_000).count() == mine_phrases(docs.where("false")).count() == 0


def test_full_containers_leave_and_burst():
    words = [b"a", *(b"w%d" % (i % 50) for i in range(400))]
    counts, batches = PhraseCounts(3, 7, held=15, full=3), []
    for _ in range(4):
        for at in range(0, 390, 10):
            counts.add_phrases("en", [b"a", *words[at + 1:at + 11]], [0, 1, 2, 3])
            if counts.phrases > counts.held:
                batches += counts.leave(7)
    assert counts.burst == {b"a"}
    batches += counts.leave(0)
    assert counts.phrases == 0
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["part"])
    merged = [row for batch in _merge(1)([pa.RecordBatch.from_pylist(rows)]) for row in batch.to_pylist()]
    assert sum(r["count"] for r in merged) == 4 * 39 * 4
    assert len({r["phrase"] for r in merged}) == len(merged)
