"""Documents made up for these tests, odd ones among them."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, found string, row bigint"
BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(900)]
    out = [" ".join(draw.choices(vocabulary, k=n)) for n in (3, 4, 5, 9, 12, 40, 80, 150, 300, 700)]
    for base in out[4:9]:
        words = base.split()
        for at in (0, len(words) // 2, len(words) - 1):
            out.append(" ".join([*words[:at], "changed", *words[at + 1:]]))
        out.append(base.upper())
    return [*out, out[7], out[7], None, None, "", " \n\t ", "é", "Ünïcode wörds, hère", "a" * 5000,
            "one\ntwo\none\n" * 5, "x y " * 3000]


def documents(spark):
    """Also holds repeated rows, a repeated id, rows without id, and columns named as in results."""
    rows = [(i * 3, t) for i, t in enumerate(texts())]
    rows += [rows[5], (rows[6][0], "another text under a known id"), (None, "a text without an id"), (None, None), (None, rows[8][1])]
    return spark.createDataFrame([(i, t, "en", None if k % 7 == 0 else f"s{k % 2}", len(t or ""), "w", "f", k)
                                  for k, (i, t) in enumerate(rows)], SCHEMA)


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
