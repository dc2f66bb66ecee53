"""Documents packed into token sequences of a fixed length.

Every document becomes its token ids and an end mark; only longer ones are cut
into pieces. Which piece goes where is planned from the number of pieces of
each length (see ``binplan``), at most as many numbers as the sequence has
places. Pieces of one length are numbered in parallel, and each finds its
place from its length and number."""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.llm.binplan import plan
from courierlake.llm.common import cut, documents, numbered

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
MAX_REMEMBERED = 800_000  # words a task keeps the ids of
TEXTS_AT_ONCE = 500
AFTER_LATIN = "\u0100"
# Runs of Latin-1 characters that are no letters, digits or blanks.
SYMBOLS = re.compile("[^0-9A-Za-zª²³µ¹º¼-¾À-ÖØ-öø-ÿ\t-\r \x85\xa0]+")


def _simpler(text: str) -> str:
    """A text with the same ids and fewer different words: in Latin-1 texts
    letters are lower-cased and symbols parted from the word before them, as
    the vocabulary does itself. Others stay, as composed letters may change."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return SYMBOLS.sub(r" \g<0>", text.lower())


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    The vocabulary never joins text across a space or line feed, so each word
    is encoded once and remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # The same vocabulary without the steps that change nothing in
        # lower-case Latin letters.
        self.latin = Tokenizer.from_str(definition)
        self.latin.normalizer = None
        self.latin.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Lower-case Latin words go in as one text: each has one piece that
        ends it, so the ids can be told apart again."""
        known = self.known
        plain = [w for w in words if w.isalpha() and w.islower() and max(w) < AFTER_LATIN]
        for at in range(0, len(plain), 10_000):
            part = plain[at : at + 10_000]
            ids = np.array(self.latin.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            raw = ids.tobytes()
            known.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        others = [w for w in words if w not in known]
        known.update(zip(others, self._each(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; new words are encoded together."""
        split = [_simpler(text).replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
            self.known[""] = b""
        self._learn([w for w in set().union(*split) if w not in self.known])
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One encoder for all tasks of a Python worker: later tasks know the words
    of earlier ones."""
    return WordIds(definition)


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) for every document."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_ids(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            docs, texts = batch.column(0).to_pylist(), batch.column(1)
            encoded = (x for at in range(0, len(docs), TEXTS_AT_ONCE) for x in words.encode([t.as_py() or "" for t in texts.slice(at, TEXTS_AT_ONCE)]))
            for doc, ids in zip(docs, encoded):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc, n, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append(row + (np.frombuffer(part, "<u4").astype(np.int32),) * with_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset, in as few sequences as the plan finds.

    A NULL or empty text is its end mark alone; repeated rows are packed each;
    other columns are ignored; an empty table gives no sequences."""
    cuts = cut(pieces(docs, vocabulary, capacity))
    # One number per length: at most ``capacity`` rows reach the driver.
    placed, _ = plan({r["length"]: r["count"] for r in cuts.groupBy("length").count().collect()}, capacity)
    placed.sort(key=lambda p: (p.length, p.first))
    table = np.array([(p.length, p.first, p.bin, p.offset) for p in placed], np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]
    out_names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def look_up(batches):
        for batch in batches:
            length, item = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(keys, (length << 48) + item, side="right") - 1
            sequence = table[at, 2] + item - table[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(table[at, 3])], out_names)

    return (
        numbered(cuts, "length", None, ["doc_id", "piece", "ids_crc32"], "item")
        .select(*out_names[:5], "item")
        .mapInArrow(look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )


def sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, ids): the packed token ids themselves."""
    places = pack(docs, vocabulary, capacity).select("doc_id", "piece", "ids_crc32", "sequence_id", "offset")
    same = ["doc_id", "piece", "ids_crc32"]
    # Repeated rows are told apart by their number among equals.
    equal = F.row_number().over(Window.partitionBy(*same).orderBy(F.lit(0)))
    ids = pieces(docs, vocabulary, capacity, with_ids=True).select(*same, "ids", equal.alias("copy"))
    joined = places.withColumn("copy", equal).join(ids, [*same, "copy"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 4096 tokens."""
    return pack(documents(spark, tables_dir), vocabulary_file())
