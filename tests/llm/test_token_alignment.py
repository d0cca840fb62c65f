"""Aligned tokens against walking both token sequences side by side."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martforge.llm.shared import stored
from martforge.llm.token_alignment import ByteVocabulary, PieceVocabulary, align_tokens, link_support
from tests.llm.rows import ODD, documents, sentence

TEXTS = [*ODD, (20, "x▁y"), (21, "  two   spaces \n\n and <s> \t tabs"), (22, "don't re-tokenize 12345 naïvely"), (23, " " * 3000 + "a")]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, vocabulary):
    end = 0
    for i in ids:
        start, end = end, end + len(vocabulary.bytes_of[i])
        yield start, end, i


def walk(text, a, b):
    """Tokens, groups as text, and links of one text."""
    tokens_a, tokens_b = list(spans(a.encode([" " + text])[0], a)), list(spans(b.encode([text])[0], b))
    whole = (" " + text).encode()
    if not text or b"".join(b.bytes_of[i] for *_, i in tokens_b) != whole:
        return 0, 0, "", []
    cuts = sorted({end for _, end, _ in tokens_a} & {end for _, end, _ in tokens_b})
    groups, start = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for s, e, i in own if start <= s and e <= cut) for own in (tokens_a, tokens_b)))
        start = cut
    links = [(i, j) for s, e, i in tokens_a for t, f, j in tokens_b if s < f and t < e]
    return len(tokens_a), len(tokens_b), ";".join(groups), links


def test_ids_are_those_of_the_libraries():
    a, b = paths()
    tokenizer = Tokenizer.from_file(a)
    tokenizer.encode_special_tokens = True
    texts = [t[1] or "" for t in TEXTS] + ["\n" * 1_100_000]
    assert ByteVocabulary(a).encode(texts) == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert PieceVocabulary(b).encode(texts[:5]) == SentencePieceProcessor(model_file=b).encode(texts[:5])


def test_alignments_equal_a_walk_over_both_sequences(spark):
    a, b = ByteVocabulary(paths()[0]), PieceVocabulary(paths()[1])
    texts = [t for t in TEXTS if len(t[1] or "") < 20_000] + [(50 + i, sentence(40, i)) for i in range(20)]
    walked = [(t[0], *walk(t[1] or "", a, b)) for t in texts]
    held = Counter(link for *_, links in walked for link in set(links))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    expected = Counter(
        (doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), groups,
         sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links))
        for doc_id, n_a, n_b, groups, links in walked
    )
    aligned = stored(align_tokens(documents(spark, texts), *paths()), "test-alignments")
    assert Counter(map(tuple, link_support(aligned).collect())) == expected
    assert sum(n == 0 for _, n, *_ in expected) >= 3


def test_no_documents(spark):
    assert link_support(stored(align_tokens(documents(spark, []), *paths()), "test-alignments")).isEmpty()
