"""The token store against the tokenizer itself, on documents made up for the test."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clubtally.llm import token_store
from clubtally.llm.token_store import ByteLevelEncoder, read_token_store, write_token_store
from tests.llm.rows import documents, pairs

SPACES = ["a b", " a", "a ", "a  b", "a   b", "a\nb", "a\n\nb", "a\n\n\nb", "a \n b", "a \nb", "a\n b", "a\n", "a \n", "a\t b", "a  b", "a  　b",
          "\n", " ", "   ", "", "it's, John's. 'tis", "x.)\n(y", "end.\nNext", "a <|endoftext|> b", "a  <|endoftext|>", "12th 3,4 é ö", "a\x1c b", "\r\n\r\nb",
          "don't!'ll  stop' s", "b\x0b\x0c c"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_have_the_ids_of_the_whole_text(path):
    encoder, tokenizer = ByteLevelEncoder(path), Tokenizer.from_file(path)
    for text in [*SPACES, *(a + b for a in SPACES for b in SPACES)]:
        assert list(encoder.encode([text.encode()])[0]) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_come_back_in_order(spark, tmp_path, path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 2000)
    docs, tokenizer = documents(spark), Tokenizer.from_file(path)
    write_token_store(docs, path, f"{tmp_path}/store")
    got = read_token_store(spark, f"{tmp_path}/store").collect()
    want = Counter()
    for doc, text in pairs(docs):
        want[doc, tuple([*tokenizer.encode(text, add_special_tokens=False).ids, 0])] += 1
    assert Counter((r.doc_id, tuple(r["ids"])) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and r.n_tokens == len(r["ids"]) and r.ids_crc32 == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        at += r.n_tokens
    order = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order, key=lambda d: -1 if d is None else d)
    some = read_token_store(spark, f"{tmp_path}/store", only=[6, 30, 10**9]).collect()
    assert Counter((r.doc_id, r.start, tuple(r["ids"])) for r in some) == Counter((r.doc_id, r.start, tuple(r["ids"])) for r in got if r.doc_id in (6, 30))
    assert read_token_store(spark, f"{tmp_path}/store", only=[]).count() == 0


def test_empty_table(spark, tmp_path, path):
    write_token_store(documents(spark).where("false"), path, f"{tmp_path}/none")
    assert read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_a_repeated_word_is_looked_up_once(path):
    class Asked(dict):
        times = 0

        def get(self, word):
            self.times += 1
            return super().get(word)

    encoder, tokenizer = ByteLevelEncoder(path), Tokenizer.from_file(path)
    encoder.known = Asked()
    texts = ["tea tea tea", "", " tea tea", "tea\ntea", "", "tea  tea\n", ""]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    # With and without a blank before it, the line break, and what is around the two blanks.
    assert encoder.known.times <= 6
    assert [ids.tolist() for ids in encoder.encode([b"", b""])] == [[], []]
