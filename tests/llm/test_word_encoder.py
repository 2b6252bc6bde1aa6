"""Ids of texts encoded by words against those of the whole text."""

import os
import random

from tokenizers import Tokenizer

from clubtally.llm.packing import WordEncoder

# Letters, numbers, marks and white space that the tokenizer treats in special ways.
CHARACTERS = "abXY'stdl 09.,!?<|>ªµº²¼¾×÷ÀØößé́\xad\x85\xa0\x1c\x00\x7f\n\t İΣ漢"


def test_words_have_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ["", "it's <|endoftext|> I'LL We've", "x<|startoftext|>y", "Don't stop!'ll 12th", "É É J̌ ΑΣ ΑΣ."]
    texts += ["".join(rng.choices(CHARACTERS, k=rng.randrange(1, 25))) for _ in range(20_000)]
    # The second time all words are known.
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
