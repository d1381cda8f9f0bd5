import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.packing import best_fit, pack, read_ranks


def check(rows, texts, size):
    """Pieces rebuild every document, and every sequence is gapless and not too long."""
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(docs) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = coder.encode(text or "", add_special_tokens=False).ids + [2], 0
        for k, r in enumerate(sorted(docs[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            assert k == 0 or r.length == size
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(sequences), sum(r.length for s in sequences.values() for r in s)


def test_round_trip_over_several_rounds(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["sea", "Straße", "niño", "12", "x=1;", "😀", "\n\n", "  ", "don't"]) for _ in range(int(rnd.lognormvariate(3, 1.2))))
             for _ in range(900)] + ["", None, "<|endoftext|> a", "a" * 5000, "٣ Ⅷ ª 漢字 ꟲ \x85x", " " * 300]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, item int")
    used, tokens = check(pack(docs, read_ranks(), size=64, group_items=40, merge=3).collect(), texts, 64)
    assert used <= 1.02 * tokens / 64 + 1


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert bins[2] == bins[1] and bins[3] == bins[0] and sorted(offsets) == [0, 0, 0, 6, 7]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, None)], "doc_id bigint, text string")
    assert pack(docs, read_ranks()).select("sequence_id").distinct().count() == 1
    assert pack(docs.limit(0), read_ranks()).count() == 0
