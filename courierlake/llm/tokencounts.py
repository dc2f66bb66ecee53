"""Token counts of documents under a unigram vocabulary.

Words repeat, and different words share beginnings. Each task puts its
distinct words into a trie and computes the best segmentation score of every
prefix once: the score at a node depends only on the letters above it. The
trie is walked in sorted order, so only the current path is held, and the
token count at each word's end is kept for all later documents of the task."""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import documents

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands before every word in the vocabulary
MAX_REMEMBERED = 1_000_000  # words a task keeps the counts of


def pieces_of(model_file: str) -> dict[str, float]:
    """Log-probabilities of the vocabulary's ordinary pieces. The file only has
    their order, most frequent first; by Zipf's law the chance of a piece falls
    with its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=model.get_score, reverse=True)
    whole = sum(1 / rank for rank in range(1, len(plain) + 1))
    return {model.id_to_piece(i): -math.log(rank * whole) for rank, i in enumerate(plain, 1)}


class WordTrie:
    """Token counts of words: of all ways to cut a word into pieces the one
    with the highest sum of scores, then the fewest tokens. A character that
    is no piece costs one token for each of its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]):
        # Endings of pieces that are no pieces themselves have no score; the
        # search for a piece that ends here stops where no piece ends so.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(1, len(p))}
        self.endings.update(pieces)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def insert(self, words) -> None:
        endings = self.endings
        path, best = "", [(0.0, 0)]  # best[i]: (score, -tokens) of path[:i]
        for word in sorted(words):
            shared = len(os.path.commonprefix((path, word)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                before = best[end - 1]
                top = (before[0] + self.unknown * size, before[1] - size) if word[end - 1] not in endings else None
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None:
                        way = (best[start][0] + score, best[start][1] - 1)
                        if top is None or way > top:
                            top = way
                if top is None:  # an ending of longer pieces, but none itself
                    top = (before[0] + self.unknown * size, before[1] - size)
                best.append(top)
            path = word
            self.counts[word] = -best[-1][1]

    def count(self, words: list[str]) -> int:
        new = {w for w in words if w not in self.counts}
        if new:
            if len(self.counts) > MAX_REMEMBERED:
                self.counts.clear()
                new = set(words)
            self.insert(new)
        return sum(map(self.counts.__getitem__, words))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document row: doc_id, n_words, n_tokens. Words end at ASCII
    blanks, which are no tokens. NULL, empty and blank texts have none."""
    pieces = docs.sparkSession.sparkContext.broadcast(pieces_of(model_file))

    def run(batches):
        trie = WordTrie(pieces.value)
        for batch in batches:
            texts = [[SPACE + w.decode() for w in (t.as_py() or b"").split()] for t in batch.column(1).cast(pa.binary())]
            # All new words of the batch at once, so that they share prefixes.
            trie.count(list({w for words in texts for w in words}))
            counts = [pa.array([f(words) for words in texts], pa.int64()) for f in (len, trie.count)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return token_counts(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
