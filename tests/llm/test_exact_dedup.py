"""Exact duplicates against grouping in Python."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from martforge.llm.exact_dedup import PerfectHash, drop_duplicates, mark_duplicates, text_digest
from tests.llm.rows import ODD, documents


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype("<u8")
    hashed = PerfectHash.unpacked(PerfectHash.build(words).packed())
    assert sorted(hashed.slots(words)) == list(range(5000))
    assert len(PerfectHash.build(words[:0]).slots(words)) == 5000


def test_groups_equal_those_of_a_dictionary(spark):
    docs = documents(spark, ODD)
    found = {
        bytes(r.digest).hex(): (r.keep_id, r.group_size)
        for r in mark_duplicates(docs.select("doc_id", text_digest(docs.text).alias("digest"))).collect()
    }
    groups = defaultdict(list)
    for doc_id, text, *_ in ODD:
        groups[hashlib.sha256(normal(text).encode()).hexdigest()].append(doc_id)
    assert found == {k: (min((i for i in v if i is not None), default=None), len(v)) for k, v in groups.items()}


def test_one_document_of_each_text_stays_with_its_columns(spark):
    docs = documents(spark, ODD)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    # Rows that repeat both id and text cannot be told apart and stay together.
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 8, 10, 12, 13, 14, 15]
    assert kept.where("size <> -1 OR score <> -1").isEmpty()


def test_an_empty_table_has_no_groups(spark):
    assert drop_duplicates(documents(spark, [])).isEmpty()
