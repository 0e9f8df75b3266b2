"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is serialised directly from a rank file (one base64 token and its rank
per line): every byte is mapped to a printable character, every token becomes a
piece scored by its negative rank, and normalisation is the identity.  Merging
the best-scored neighbours is then the same as merging by lowest rank.  Texts are
split into pre-tokens first, each encoded on its own; decoding maps ids back to
the bytes of their pieces.

Defined results: a null or empty text has no ids and decodes to no bytes; texts
of any length are encoded whole; rows are independent, so repeated rows, empty
tables and further columns need no special care.  Columns named like the result
are replaced.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from flipwise.llm.words import tidy

#: How texts are split into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered per task, the bytes for them, and what each takes beside its text and
#: ids.  Beyond that the memory starts anew.  It only saves time.
MEMORY, MEMORY_BYTES, ENTRY = 400_000, 64 << 20, 200
DOUBLE_SPACE = re.compile(r" \s| $").search
WORD_SPACE = re.compile(r" (?=\S)").finditer


def byte_characters() -> list[str]:
    """One printable character per byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


BYTE_TABLE = dict(enumerate(byte_characters()))


def as_characters(data: bytes) -> str:
    """The bytes as one character each."""
    return data.decode("latin-1").translate(BYTE_TABLE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def bpe_model(pieces: list[str | None]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``pieces``.

    Earlier pieces merge first.  None keeps an id free.
    """
    model = sentencepiece_model_pb2.ModelProto()
    for rank, text in enumerate(pieces):
        unused = text is None
        model.pieces.add(piece=f"<unused {rank}>" if unused else text, score=-rank, type=5 if unused else 1)
    model.pieces.add(piece="<unk>", score=0, type=2)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.unk_id = 2, len(pieces)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """The serialised model of a rank file's tokens."""
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = as_characters(token)
    return bpe_model(pieces)


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor()
    processor.LoadFromSerializedProto(model)
    return processor


def stretches(text: str) -> list[str]:
    """Cut a text before every single space that a word follows.

    No pre-token crosses such a cut, so stretches can be encoded apart and remembered.
    """
    if DOUBLE_SPACE(text):
        at = [0, *[m.start() for m in WORD_SPACE(text) if m.start()], len(text)]
        return [text[a:b] for a, b in zip(at, at[1:])]
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[list[str]]:
    """The texts of an Arrow array as lists of about ``size`` characters; null counts as empty."""
    block, held = [], 0
    for x in texts:
        block.append(x.as_py() or "")
        held += len(block[-1])
        if held > size:
            yield block
            block, held = [], 0
    yield block


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids, and back."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = load_model(model)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.held = 0
        characters = {c: b for b, c in BYTE_TABLE.items()}
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        tokens = [b"" if p.startswith("<unused ") else bytes(characters[c] for c in p) for p in pieces]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(t) for t in tokens])
        self.first = np.cumsum(self.length) - self.length

    def pre_tokens(self, part: str) -> list[str]:
        return [part] if part[1:].isalpha() and part[0] == " " else self.split(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; stretches not met before are encoded together."""
        if self.held > MEMORY_BYTES:
            self.known.clear()
            self.held = 0
        known, parts = self.known, [stretches(t) for t in texts]
        new = list(set().union(*parts).difference(known))
        split = [self.pre_tokens(p) for p in new]
        merged = iter(self.processor.encode([as_characters(t.encode()) for p in split for t in p], num_threads=1))
        for part, tokens in zip(new, split):
            known[part] = ids = b"".join(array("I", next(merged)).tobytes() for _ in tokens)
            self.held += len(part) + len(ids) + ENTRY
        return [b"".join(map(known.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all ids: each output byte's place in the table of pieces, read at once."""
        tokens = np.frombuffer(ids, "<u4")
        length = self.length[tokens]
        shift = self.first[tokens] - (np.cumsum(length) - length)
        return self.bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


CODED = "struct<token_ids:binary,decoded:binary>"


def round_trip(text: Column, model: bytes) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit integers, and the bytes that these ids stand for."""

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(model)
        for batch in batches:
            ids = [x for block in blocks(batch) for x in bpe.encode(block)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())], ["token_ids", "decoded"])

    return F.arrow_udf(tidy(coded), CODED)(text)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and, decoded from them again, ``decoded``."""
    coded = round_trip(F.col(text), model_from_ranks(read_ranks(vocabulary)))
    return docs.withColumns({"token_ids": coded["token_ids"], "decoded": coded["decoded"]})


def byte_bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the decoded bytes."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
