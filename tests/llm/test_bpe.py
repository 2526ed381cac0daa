"""Encoding must equal the tokenizers library, and decoding must give the text back."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from densitywatch.llm import bpe

# Texts made up for the test: every blank and control character, mixed scripts, a special token, endless words.
TEXTS = [
    "",
    " ",
    "it's  we'll\n\n\tThey'RE 123 45,6!! ",
    "".join(f"a{chr(c)}b " for c in [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0xFEFF]),
    "naïve café — 日本語 текст 🙂🙂 ١٢٣ ½ é",
    "before<|endoftext|>after <|endoftext|>",
    "<|endoftext",
    "ab" * 5000 + "z" * 3001,
    " ".join("thonering" * k for k in range(1, 40)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encode_and_decode_equal_the_tokenizers_library(spark, library):
    vocabulary = bpe.load_vocabulary(spark)
    df = spark.createDataFrame([*enumerate(TEXTS), (len(TEXTS), None)], "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(df, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_both_merge_forms_agree(spark):
    vocabulary = bpe.load_vocabulary(spark).value
    for text in TEXTS:
        parts = [vocabulary.id_of_byte[b] for b in text.encode()[:1500]]
        assert vocabulary.merge_short(list(parts)) == vocabulary.merge_long(list(parts))


def test_empty_table_and_clashing_columns(spark):
    vocabulary = bpe.load_vocabulary(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(empty, vocabulary).count() == 0
    clash = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, ids string")
    assert bpe.encode_texts(clash, vocabulary).first().ids == vocabulary.value.encode("a b")
