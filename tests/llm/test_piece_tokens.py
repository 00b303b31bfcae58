import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from routehouse.llm.piece_tokens import PieceModel, _text_array, encode_documents, model_path

ODD = [None, "", " ", "  ", " a", "a ", "▁a ▁▁", "a\nb\tc", "é é ﬁ ①", "日本 語", "\0a", "<s>x</s><unk><0x41>", "x\x85y　z​", "\U0001F600 hi"]
LONG = [" " * 100_001 + "b", "=" * 50_000, "ab" * 40_000, "\n" * 100_000 + "q", "日" * 70_000]
LETTERS = ["ab", "abcde ", " ", "  x", "=-* ", "aeiou\n", "the an in er ", "日本語 の", "é①\U0001F600 z", "0123456789ABCDEF", "s.;(){}[] \n\t", "ха рн ст "]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = ODD + LONG
    for _ in range(1_500):
        letters = rng.choice(LETTERS) + rng.choice(LETTERS)
        texts.append("".join(rng.choice(letters) * rng.choice([1, 1, 1, 2, 5, 17, 40]) for _ in range(rng.choice([1, 5, 50, 200]))))
    rows = [(k % 1_000 or None, text, "clash") for k, text in enumerate(texts)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(1)).collect()
    assert len(found) == len(rows)
    for (doc_id, text, _), got in zip(rows, found):
        ids = library.encode(text or "", add_eos=True)
        assert (got.doc_id, got.ids, got.decoded) == (doc_id, ids, library.decode(ids))


def test_decodes_any_ids(library):
    rng = random.Random(6)
    model = PieceModel(model_path())
    cases = [[], [0], [1, 264], [2], [35, 264], [229, 148], [28705]]
    cases += [[rng.choice([rng.randrange(32_000), rng.randrange(260)]) for _ in range(rng.randrange(12))] for _ in range(2_000)]
    bounds = np.r_[0, np.cumsum([len(c) for c in cases])]
    texts = _text_array(*model.decode(np.array([i for c in cases for i in c], np.int32), bounds)).to_pylist()
    wrong = [(c, t, library.decode(c)) for c, t in zip(cases, texts) if t != library.decode(c)]
    assert not wrong, wrong[:5]


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
