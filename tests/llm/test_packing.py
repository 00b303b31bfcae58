import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from routehouse.llm.packing import pack_documents, plan_sequences
from routehouse.llm.tokens import byte_bpe, token_ids, tokenizer_folder

ODD = ["", " ", "  a", "a  b", "it's 'll", "x<|endoftext|> y", "é 12 3,4 \t z ", "\0 a", "日本 語", "a\x1c b", "x \x85 y", "\n\n q"]
LONG = ["\n" * 1_500_000 + "q", "q" + " " * 1_200_000, ("a" + " " * 5_000 + "b<|endoftext|>") * 30]


def test_ids_equal_the_reference_library():
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    encoding = byte_bpe(tokenizer_folder())
    for text in ODD + LONG:
        assert token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_packs_every_piece_and_few_sequences():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(1, 101, rng.integers(1, 400))
        counts = np.bincount(sizes, minlength=101)
        plan = plan_sequences(counts, 100)
        used = sum(np.bincount(layout, minlength=101) * times for layout, times in plan)
        assert (used == counts).all() and all(sum(layout) <= 100 for layout, _ in plan)
        least = -(-int(sizes.sum()) // 100)
        large = int((sizes > 50).sum())
        assert sum(times for _, times in plan) <= max(least, large) * 1.08 + 1


def test_two_smaller_pieces_replace_the_smallest():
    # 60 + 30 leaves 10 free; 25 + 15 fill the 40 that 30 and the gap make.
    counts = np.zeros(101, np.int64)
    counts[[60, 30, 25, 15]] = 1
    assert [sorted(layout) for layout, _ in plan_sequences(counts, 100)] == [[15, 25, 60], [30]]


def test_round_trip(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["word", "é", "12", "other"]) for _ in range(rng.choice([3, 20, 50, 130]))) for _ in range(150)]
    rows = list(enumerate([*texts, *ODD, None, texts[0]])) + [(0, texts[0])]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), 64).collect()
    encoding = byte_bpe(tokenizer_folder())
    ids = {k: np.append(token_ids(encoding, t), np.uint32(0)) for k, t in rows}
    pieces, sequences = {}, {}
    for r in got:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, found in pieces.items():
        found = sorted(found)[::2] if k == 0 else sorted(found)
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert sum(n for _, _, n in found) == len(ids[k]) and all(n == 64 for _, _, n in found[1:])
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 64
    assert len(pieces) == len(ids)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
