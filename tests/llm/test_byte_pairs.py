"""Tokens compared with those of the tokenizers library, over invented texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from wattline.llm.byte_pairs import BytePairs, decode_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.from_file(PATH)


def invented_texts():
    dice = random.Random(3)
    odd = [None, "", "  \n\t ", "It's we'll THEY'VE", "<|endoftext|> mid<|startoftext|>dle <|ENDOFTEXT|>", "ΟΔΟΣ ΣΑΣ İstanbul ǅ", "été ẞ ﬁ",
           "aaaaaaaaaaaaaaaa!!!!!!?!?!? 12345 ½ Ⅷ ٣", "日本語のテキスト 🙂🙂🏽", "a\u0085b c d​e\x1cf\x1fg\x00h", "loooooooooooong " * 300]
    letters = "aaabcdeeeefghiilmnooprsttuvy   '.,!AEST09äöéèñçßøΣ\n"
    return odd + ["".join(dice.choices(letters, k=dice.randint(1, 400))) for _ in range(300)]


def test_tokens_equal_the_library(spark, pairs):
    texts = invented_texts()
    library = Tokenizer.from_file(PATH)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "n int, text string, token_ids string").repartition(3)
    found = {r["n"]: r for r in decode_tokens(encode_texts(rows, pairs), pairs).collect()}
    for k, text in enumerate(texts):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert found[k]["token_ids"] == wanted, text
        assert found[k]["decoded_text"] == library.decode(wanted, skip_special_tokens=False)


def test_long_text_and_empty_table(spark, pairs):
    text = " ".join(f"word{k} Élan" for k in range(500_000))
    found = encode_texts(spark.createDataFrame([(text,), (text[:50],)], "text string"), pairs, keep=[]).collect()
    wanted = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    assert sorted((r["token_ids"] for r in found), key=len)[1] == wanted
    assert encode_texts(spark.createDataFrame([], "text string"), pairs).collect() == []
