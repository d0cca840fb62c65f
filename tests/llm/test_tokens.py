"""Token ids, counts, packing and the token store against the libraries that own the vocabularies."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martforge.llm import token_store
from martforge.llm.packing import SHORTEST_PIECE, pack_documents, piece_lengths
from martforge.llm.token_counts import TokenCounter, count_tokens
from martforge.llm.token_store import read_tokens, write_tokens
from martforge.llm.tokens import text_encoder
from martforge.sources.storage import new_workspace
from tests.llm.rows import ODD, documents, sentence

TEXTS = [t[1] or "" for t in ODD] + [
    "a  b", " \n a\n\n b \t\x1c c", "  ", "x<|endoftext|> y", "　 a  b\x85 c", "don't  's 's ' s", "١٢ ²½ ǅ", " " * 5000 + "x",
    "the  ", " the the", "  a   b  ", "<s> x </s>",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_are_those_of_the_tokenizers_library(ids_of):
    encode = text_encoder(vocabulary("byte_bpe_50k.json")).encode
    for text in [*TEXTS, "\n" * 1_200_000]:
        assert [*encode(text).tolist(), 0] == ids_of(text)


def test_counts_are_those_of_the_sentencepiece_library(spark):
    path = vocabulary("piece_bpe_32k.model")
    whole, counter = SentencePieceProcessor(model_file=path), TokenCounter(path)
    assert {text: counter.count(text) for text in TEXTS} == {text: len(whole.encode(text)) for text in TEXTS}
    docs = documents(spark, ODD)
    counted = count_tokens(docs, path, to="size")
    assert sorted((r.text or "", r.size) for r in counted.collect()) == sorted((t[1] or "", len(whole.encode(t[1] or ""))) for t in ODD)
    assert count_tokens(docs.limit(0), path).isEmpty()


def test_pieces_cover_a_document_without_scraps():
    for capacity in (1024, 1000, 96):
        for tokens in range(1, 3 * capacity):
            pieces = list(piece_lengths(tokens, capacity))
            assert sum(pieces) == tokens and max(pieces) <= capacity
            assert len(pieces) == 1 or min(pieces) >= min(SHORTEST_PIECE, capacity // 2)


def test_packed_sequences_hold_every_id_once(spark, ids_of):
    texts = [*ODD, *((100 + i, sentence(5 * i, i)) for i in range(200))]
    pieces = pack_documents(documents(spark, texts), vocabulary("byte_bpe_50k.json")).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
        whole[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        assert held[-1].offset + held[-1].length <= 1024
    total = sum(p.length for p in pieces)
    assert total == sum(len(ids_of(t[1])) for t in texts)
    assert len(sequences) <= 1.03 * total / 1024 + 3  # at most one sequence per partition is mostly empty
    for doc_id, text, *_ in texts:
        if doc_id not in (None, 9):  # ids that several rows share
            assert [i for _, part in sorted(whole[doc_id, len(ids_of(text))]) for i in part] == ids_of(text)
    assert pack_documents(documents(spark, []), vocabulary("byte_bpe_50k.json")).isEmpty()


def test_the_token_store_gives_back_what_it_took(spark, ids_of):
    path = new_workspace(spark, "test-token-store")
    write_tokens(documents(spark, ODD), path, vocabulary("byte_bpe_50k.json"))
    found = read_tokens(spark, path).orderBy("start").collect()
    order = sorted(ODD, key=lambda t: (t[0] is not None, t[0] or 0, zlib.crc32((t[1] or "").encode())))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == [(t[0], ids_of(t[1])) for t in order]
    assert [r.start for r in found] == [sum(q.n_tokens for q in found[:i]) for i in range(len(found))]
    some = read_tokens(spark, path, doc_ids=[4, 13, 999]).collect()
    assert sorted((r.doc_id, r.start) for r in some) == sorted((r.doc_id, r.start) for r in found if r.doc_id in (4, 13))


@pytest.mark.parametrize("most_sent_parts", [0, 1000])
def test_a_store_of_several_parts_and_blocks(spark, monkeypatch, ids_of, most_sent_parts):
    monkeypatch.setattr(token_store, "MOST_SENT_PARTS", most_sent_parts)
    monkeypatch.setattr(token_store, "PART_BYTES", 4000)
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 500)
    path = new_workspace(spark, "test-token-store")
    texts = [(i % 40 if i % 3 else None, sentence(20 + i, i)) for i in range(150)]
    write_tokens(documents(spark, texts), path, vocabulary("byte_bpe_50k.json"))
    blocks = spark.read.parquet(f"{path}/blocks")
    assert blocks.where("first_id IS NULL").select("part").distinct().count() > 1  # documents without id fill several parts
    assert blocks.count() > 2 * blocks.select("part").distinct().count()
    order = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, zlib.crc32(t[1].encode())))
    found = read_tokens(spark, path).orderBy("start").collect()
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == [(t[0], ids_of(t[1])) for t in order]
    assert sorted(r.doc_id for r in read_tokens(spark, path, doc_ids=[7]).collect()) == [t[0] for t in texts if t[0] == 7]


def test_an_empty_token_store(spark):
    path = new_workspace(spark, "test-token-store")
    write_tokens(documents(spark, []), path, vocabulary("byte_bpe_50k.json"))
    assert read_tokens(spark, path).isEmpty()
