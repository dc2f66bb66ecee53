"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a file of ranks: one line per token, its bytes in base64 and
its id. Bytes are written as visible characters for the tokenizers library,
which joins the most frequent pairs first. Tokens can end inside a character;
offsets then name the whole character for each token that holds part of it,
and decoding puts the bytes together before it reads characters."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import documents

RANKS = "byte_bpe_50k.tiktoken"
# Tokens never reach across two matches of this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 200
PIECES_AT_ONCE = 5_000
MAX_REMEMBERED = 300_000  # pieces a worker keeps the ids of
BEFORE_WORD = re.compile(r" (?=\S)")
# Letters of the Latin blocks, then ASCII marks.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where Latin-1 shows
    something, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


CHARACTERS = dict(enumerate(byte_characters()))
BYTES = {c: b for b, c in CHARACTERS.items()}
BLANK = CHARACTERS[0x20]


def written(raw: bytes) -> str:
    """Bytes as the vocabulary writes them."""
    return raw.decode("latin-1").translate(CHARACTERS)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f) if token}


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """The two tokens that are joined to ``token``: what is left when all pairs
    of lower rank are joined. None if it cannot be reached so."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def tokenizer_definition(ranks: dict[bytes, int]) -> str:
    """JSON definition of the vocabulary for the tokenizers library."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    pairs = (_halves(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1)
    model = models.BPE(
        {written(t): rank for t, rank in ranks.items()},
        [(written(a), written(b)) for a, b in filter(None, pairs)],
        ignore_merges=True,  # a whole match that is a token stays one
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


class Encoder:
    """Token ids of texts.

    A blank before a visible character always begins a token, so texts are cut
    there and each different piece is encoded once and remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)  # in bytes
        self.begins = np.zeros(len(self.sizes), bool)  # with a blank
        for token, i in vocabulary.items():
            self.sizes[i], self.begins[i] = len(token), token[0] == BLANK
        self.known: dict[str, bytes] = {}  # ids of a blank and this piece

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Latin words with or without marks at their end are one or two matches
        of the split pattern and go to the model as they are; others go through
        the whole tokenizer, many at a time. A blank in the ids begins the next."""
        model, known, others = self.tokenizer.model, self.known, []
        for piece in pieces:
            word = LATIN_WORD.fullmatch(piece)
            if word is None:
                others.append(piece)
                continue
            tokens = model.tokenize(BLANK + written(word[1].encode()))
            if word[2]:
                tokens += model.tokenize(word[2])
            known[piece] = array("i", [t.id for t in tokens]).tobytes()
        plain = [p for p in others if " " not in p]
        for at in range(0, len(plain), PIECES_AT_ONCE):
            part = plain[at : at + PIECES_AT_ONCE]
            ids = self._ids(" " + " ".join(part))
            raw, bounds = ids.tobytes(), (4 * np.flatnonzero(self.begins[ids])).tolist()
            known.update(zip(part, (raw[a:b] for a, b in zip(bounds, [*bounds[1:], len(raw)])), strict=True))
        known.update({p: self._ids(" " + p).tobytes() for p in others if " " in p})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [BEFORE_WORD.split(text) for text in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        self._learn([p for p in set().union(*(pieces[1:] for pieces in cut)) if p not in self.known])
        ids = self.known.__getitem__
        return [
            np.frombuffer(self._ids(pieces[0]).tobytes() + b"".join(map(ids, pieces[1:])), np.int32) for pieces in cut
        ]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(definition)


def _character_offsets(raw: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of tokens with ``sizes`` bytes each."""
    ends = np.cumsum(sizes)
    if len(raw) and raw.isascii():
        return ends - sizes, ends
    character = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80) - 1
    return character[ends - sizes], character[ends - 1] + 1


class ByteBPE:
    """A vocabulary of ranks, shared with all executors."""

    def __init__(self, spark: SparkSession, ranks_file: str):
        definition = tokenizer_definition(read_ranks(ranks_file))
        self.definition = spark.sparkContext.broadcast(definition)
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.tokens = spark.sparkContext.broadcast({i: bytes(BYTES[c] for c in token) for token, i in vocabulary.items()})

    def encode(self, docs: DataFrame, offsets: bool = True) -> DataFrame:
        """One row per row of ``docs``: doc_id, ``ids`` and, with ``offsets``,
        the first (``starts``) and the end (``ends``) character of each id's text.

        Special tokens written in a text are ordinary text. A NULL or empty text
        has no ids; repeated rows are encoded each; other columns are ignored."""
        definition = self.definition
        names = ["ids", "starts", "ends"] if offsets else ["ids"]

        def run(batches):
            own = encoder(definition.value)
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    texts = [t or "" for t in part.column(1).to_pylist()]
                    columns = [own.encode(texts)]
                    if offsets:
                        columns += zip(*[_character_offsets(t.encode(), own.sizes[i]) for t, i in zip(texts, columns[0])])
                    bounds = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
                    lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c), pa.int32())) for c in columns]
                    yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["doc_id", *names])

        schema = ", ".join(["doc_id long", *[f"{c} array<int>" for c in names]])
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``encoded`` with the column ``decoded``: the bytes that its ``ids``
        stand for (NULL for NULL; an own column of that name is replaced). Ids
        cut from a longer text can begin or end inside a character: join the
        bytes of neighbouring parts before reading them as UTF-8."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def joined(lists: pa.Array) -> pa.Array:
            token = tokens.value.__getitem__
            ids = lists.flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            texts = [b"".join(map(token, ids[start:end].tolist())) for start, end in zip([0, *ends], ends)]
            return pa.array(texts, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

        return encoded.withColumn("decoded", joined("ids"))


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the texts read back
    from them."""
    bpe = ByteBPE(spark, ranks_file())
    both = bpe.decode(bpe.encode(documents(spark, tables_dir), offsets=False))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
