"""Every corpus query over whole tables against a plain calculation of what it returns."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martforge.llm import (
    exact_dedup,
    near_dedup,
    packing,
    passage_dedup,
    source_mixing,
    token_alignment,
    token_counts,
    token_store,
    toxicity,
    url_filters,
    vector_search,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["tiny", "odd"])
def tables(request) -> str:
    """The smallest tables, and those with NULLs and repeated rows."""
    return request.getfixturevalue(request.param)


def rows_of(location: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def texts_of(location: str) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in rows_of(location, "documents")}


def by_id(df, key: str = "doc_id") -> dict:
    """Rows as tuples without the key; fails if a key repeats."""
    rows = df.collect()
    found = {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def crc(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def token_ids(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_equal_texts(spark, tables):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_of(tables).items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    assert by_id(exact_dedup.duplicate_texts(spark, tables)) == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t.encode())) for i, t in plain.items()
    }


def test_repeated_passages(spark, tables):
    data = {i: t.encode() for i, t in texts_of(tables).items()}
    count = Counter(hash(t[i : i + 200]) for t in data.values() for i in range(len(t) - 199))
    expected = {}
    for doc, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if count[hash(text[i : i + 200])] > 1:
                gone[i : i + 200] = True
        left = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        expected[doc] = (len(text), len(text) - len(left), int((np.diff(gone.astype(int)) == -1).sum()), sha(left))
    assert by_id(passage_dedup.repeated_passages(spark, tables)) == expected


def test_nearest_embeddings(spark, tables):
    vectors = {
        r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in rows_of(tables, "embeddings")
        if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    expected = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=False)), i) for i, v in vectors.items() if i != query]
        expected |= {(query, n, i, -score) for n, (score, i) in enumerate(sorted(scores)[:5], 1)}
    found = vector_search.nearest_embeddings(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_mixed_sources(spark, tables):
    docs = {r["doc_id"]: (r["source"], len(WORDS.findall(r["text"] or ""))) for r in rows_of(tables, "documents")}
    held, largest = Counter(), Counter()
    for source, size in docs.values():
        held[source] += size
        largest[source] = max(largest[source], size)
    order = sorted(held, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), 1.5 * sum(held.values())
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if share * weight[s] > 2 * held[s]}
        for s in full or open_sources:
            target[s] = 2 * held[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    taken = Counter()
    found = by_id(source_mixing.mixed_sources(spark, tables).select("doc_id", "size", "source_size", "target", "taken"))
    assert found.keys() == docs.keys()
    for doc, (size, source_size, goal, words) in found.items():
        source = docs[doc][0]
        assert (size, source_size) == (docs[doc][1], held[source]) and goal == pytest.approx(target[source])
        assert 0 <= words <= 2 * size
        taken[source] += words
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    assert by_id(source_mixing.mixed_sources(spark, tables).select("doc_id", "size", "source_size", "target", "taken")) == found


def test_packed_sequences(spark, tables):
    ids = token_ids(texts_of(tables))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_corpus(spark, tables).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, ends in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for key, own in parts.items():
            at = 0
            for start, length in sorted(own):
                assert start == at and length > 0
                at += length
            assert at == ends[key] if ends else at <= 1024
    assert pieces.keys() == ids.keys()
    assert sum(map(len, ids.values())) >= 0.95 * 1024 * (len(sequences) - 1)


def test_near_duplicate_groups(spark, tables):
    shingles = {}
    for doc, text in texts_of(tables).items():
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles[doc] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    first = {i: i for i in shingles}

    def find(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i

    for a, b in combinations(sorted(i for i, s in shingles.items() if s), 2):
        low, high = sorted((len(shingles[a]), len(shingles[b])))
        if 100 * low >= 80 * high:
            both = len(shingles[a] & shingles[b])
            if 100 * both >= 80 * (low + high - both):
                one, two = sorted((find(a), find(b)))
                first[two] = one
    found = near_dedup.near_duplicate_groups(spark, tables).select("doc_id", "n_shingles", "component_id", "kept")
    assert by_id(found) == {i: (len(s), find(i), find(i) == i) for i, s in shingles.items()}


def test_toxicity_on_held_out_labels(spark, small):
    found = by_id(toxicity.toxicity_scores(spark, small).select("doc_id", "held_out", "score", "predicted"))
    assert found.keys() == texts_of(small).keys()
    hits = defaultdict(list)
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == (score >= 0.7)
    for r in rows_of(small, "labels"):
        if r["toxic"] is not None and r["doc_id"] in found and found[r["doc_id"]][0]:
            hits[bool(r["toxic"])].append(found[r["doc_id"]][2])
    assert np.mean(hits[True]) >= 0.7 and np.mean(hits[False]) <= 0.05


def test_token_counts(spark, tables):
    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc, text in texts_of(tables).items():
        n = len(processor.encode(text))
        expected[doc] = (len(text.encode()), n, n > 4096)
    assert by_id(token_counts.document_token_counts(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit")) == expected


def test_stored_tokens(spark, tables):
    expected, start = {}, 0
    for doc, ids in sorted(token_ids(texts_of(tables)).items()):
        expected[doc] = (start, len(ids), crc(ids))
        start += len(ids)
    assert by_id(token_store.stored_token_stream(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32")) == expected


def test_page_verdicts(spark, tables):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    expected = {}
    for r in rows_of(tables, "pages"):
        after = (r["url"] or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        expected[r["page_id"]] = (host, path, rule, verdict)
    assert by_id(url_filters.page_verdicts(spark, tables), "page_id") == expected


def test_aligned_vocabularies(spark, tables):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    byte_of = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(others)}

    def spans(ids: list[int], lengths: list[int]) -> list[tuple[int, int, int]]:
        ends = np.cumsum(lengths).tolist()
        return [(i, end - n, end) for i, n, end in zip(ids, lengths, ends, strict=True)]

    aligned, held = {}, Counter()
    for doc, text in texts_of(tables).items():
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            aligned[doc] = ([], [], [], [])
            continue
        one, two = spans(ids_a, list(map(len, bytes_a))), spans(ids_b, list(map(len, bytes_b)))
        cuts = sorted({end for _, _, end in one} & {end for _, _, end in two})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((one, two)):
            at = 0
            for i, _, end in tokens:
                at += end > cuts[at]
                groups[at][side].append(i)
        links, low = [], 0
        for i, start, end in one:
            while two[low][2] <= start:
                low += 1
            at = low
            while at < len(two) and two[at][1] < end:
                links.append((i, two[at][0]))
                at += 1
        aligned[doc] = (one, two, groups, links)
        held.update(set(links))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    expected = {}
    for doc, (one, two, groups, links) in aligned.items():
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        expected[doc] = (
            len(one), len(two), len(groups), len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
            sha(written.encode()) if written else "",
        )
    assert by_id(token_alignment.aligned_vocabularies(spark, tables)) == expected
