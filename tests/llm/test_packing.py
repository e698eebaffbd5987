import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from stancetide.llm.packing import best_fit, crossover, pack_pieces
from stancetide.llm.queries import tokenizer_file
from stancetide.llm.tokens import token_pieces

ODD = ["don't STOP, it's 12.5!", "á b́ ́x", "<|endoftext|>x y<|startoftext|>", "İstanbul ǅ ﬁ 한글", "ΣΑΣ Σ.", "tab\tand\x1cother\x85space", "Été, straße. µm", "..., a.. b.,"]


def test_ids_equal_the_tokenizers(spark):
    whole = Tokenizer.from_file(tokenizer_file())
    texts = [*ODD, "".join(ODD) * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_pieces(docs, tokenizer_file(), 100).orderBy("doc_id", "piece").collect()
    for k, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == k]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == 100 for r in own[:-1])
        assert [r.start for r in own] == [100 * r.piece for r in own]


def test_crossover_keeps_every_item_once():
    rng = random.Random(1)
    lengths = [rng.randint(1, 90) for _ in range(300)]
    parents = [best_fit(rng.sample(range(300), 300), lengths, [], 100) for _ in range(2)]
    child = crossover(*parents, lengths, 100, rng)
    assert sorted(i for _, m in child for i in m) == list(range(300))
    assert all(fill == sum(lengths[i] for i in m) <= 100 for fill, m in child)


def test_places_are_gapless_and_few(spark, odd_docs, no_docs):
    rng = random.Random(2)
    pieces = [(k, 0, rng.randint(1, 64)) for k in range(3000)] + [(7, 0, 5)] * 3
    packed = pack_pieces(spark.createDataFrame(pieces, "doc_id long, piece int, length long"), 64).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in packed) == Counter(pieces)
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.02 * sum(p[2] for p in pieces) / 64 + 1
    odd = token_pieces(odd_docs, tokenizer_file(), 2048).drop("ids")
    assert pack_pieces(odd, 2048).count() == odd.count() >= odd_docs.count()
    assert pack_pieces(token_pieces(no_docs, tokenizer_file(), 2048).drop("ids"), 2048).count() == 0


def test_replaces_columns_named_like_its_own(spark):
    pieces = spark.createDataFrame([(1, 0, 9, "a", "b", "c", "d", "kept")], "doc_id long, piece int, length long, batch string, bin string, offset string, Sequence_ID string, more string")
    found = pack_pieces(pieces, 10).collect()
    assert [(r.doc_id, r.offset, r.more) for r in found] == [(1, 0, "kept")] and isinstance(found[0].sequence_id, int)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("/some/folder") == os.path.join("/some/folder", "word_bpe_49k.json")
