"""Count the tokens of texts with a piece vocabulary, mostly without encoding them.

A vocabulary that marks the start of a word never merges across that mark, so
the count of a text is the sum over its words.  Most words of a text are
themselves entries of the vocabulary.  Which entries encode alone as a single
token is proved once per vocabulary; those words count one each, and only the
others are merged, once per distinct word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import table
from martforge.llm.tokens import in_steps

# Stands for a space inside the vocabulary.
MARK = "▁"
# A run of spaces with the word after it; the first of them is the word's own mark.
SPACED_WORD = re.compile(r"(?<! ) ( *[^ ]+)")
# Merged words that a worker remembers before it starts afresh.
MOST_WORDS = 300_000


def single_token_words(processor) -> frozenset[str]:
    """Vocabulary entries that start a word and encode, on their own, as one token."""
    entries = map(processor.id_to_piece, range(processor.get_piece_size()))
    words = [entry[1:] for entry in entries if entry[:1] == MARK and entry[1:] and MARK not in entry[1:]]
    return frozenset(w for w, ids in zip(words, processor.encode(words, num_threads=1), strict=True) if len(ids) == 1)


class TokenCounter(dict):
    """Token count by word; a word that is not yet known is merged."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        # Words are independent only if no entry reaches over the start of a word.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        self.single = dict.fromkeys(single_token_words(self.processor), 1)
        self.update(self.single)

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
            self.update(self.single)
        count = self[word] = len(self.processor.encode(word))
        return count

    def count(self, text: str) -> int:
        if not self.by_word or MARK in text or text[-1:] in ("", " "):
            return len(self.processor.encode(text))
        if "  " in text or text[0] == " ":
            words = SPACED_WORD.findall(" " + text)
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file, built once."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` under a sentencepiece model file, without begin or end tokens.

    The count is that of encoding the whole text.  NULL and empty texts count
    0.  Repeated rows and NULL ids are counted like any other, other columns
    stay as they are, and a column named like the new one is replaced.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) for _, run in in_steps(texts.tolist()) for t in run], dtype="int64")

    return docs.withColumn(to, counted(text))


def document_token_counts(spark: SparkSession, location: str, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it is over a context of ``limit`` tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, location, "documents"), vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
