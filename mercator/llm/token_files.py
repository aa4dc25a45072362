"""Token ids of a corpus as compact files, and reading them back.

``write_token_files`` tokenizes every document once, in ascending document order,
counts the ids over the whole corpus and writes them in a canonical Huffman code:

``<path>/ids``       Parquet rows of about ``CHUNK_IDS`` ids: ``part`` and ``first``
                     (place in the corpus), ``doc_ids`` and ``has_id``, ``sizes`` (ids per
                     document), ``block_bits`` and ``payload``
``<path>/codebook``  one row: the code length of each id

``<path>/plain`` holds the uncoded ids of the same run.
"""

from __future__ import annotations

import functools
import json
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .huffman import Codebook, code_lengths

CHUNK_IDS = 1 << 18
KNOWN_PIECES = 1_000_000
#: Letters below this have one lower-case form and no parts to compose.
_PLAIN_END = "\u0130"


def _kind(code: int) -> str:
    """Of a Latin-1 character: a comma or point, a space, a letter or digit, or another mark."""
    char = chr(code)
    return "m" if char in ",." else " " if char in " \n" else "a" if char.isalnum() or char in "\t\v\f\r\x85\xa0" else "p"


_KINDS = "".join(map(_kind, range(256))).encode()


class PieceTokenizer:
    """A tokenizer that remembers the ids of the pieces of text it has seen between spaces.

    Vocabularies that mark the end of a word treat each piece by itself, so a
    text's ids are those of its pieces in order. Others get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        self.by_piece = bool(model.get("end_of_word_suffix"))
        self.spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}

    def ids(self, text: str) -> np.ndarray:
        if not self.by_piece:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        text = text.replace("\n", " ")
        try:
            kinds = text.encode("latin-1").translate(_KINDS)
            # A comma or point behind another mark belongs to it; elsewhere it is a word of its own.
            if b"pm " not in kinds and b"mm " not in kinds:
                text = text.replace(", ", " , ").replace(". ", " . ")
        except UnicodeEncodeError:
            pass  # Letters of other scripts may end in marks once they are lower-cased.
        pieces = text.split(" ")
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")
        except KeyError:
            self._learn(pieces)
            return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known = {"": b""}
        known = self.known
        for piece in pieces:
            if piece not in known:
                # A mark behind a word of plain letters is tokenized apart from it.
                stem = piece[:-1] if piece[-1] in ".,!?;:" else piece
                if not stem.isalpha() or max(stem) >= _PLAIN_END:
                    known[piece] = self._encode_one(piece)
                    continue
                word = stem.lower()
                if word not in known:
                    known[word] = self._encode_word(word)
                if stem == piece:
                    known[piece] = known[word]
                else:
                    if piece[-1] not in known:
                        known[piece[-1]] = self._encode_one(piece[-1])
                    known[piece] = known[word] + known[piece[-1]]

    def _encode_word(self, word: str) -> bytes:
        """A lower-case word of plain letters, past the steps that only other texts need."""
        if not word.isascii():
            word = self.spelled.pre_tokenize_str(word)[0][0]
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def _encode_one(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per Python process."""
    return PieceTokenizer(path)


def tokenize_in_order(documents: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Rows (part, first, doc_id, ids, counts) in ascending doc_id order.

    ``part`` numbers the ordered partitions and ``first`` counts the ids before the
    document in its part. Some rows have ``counts``: how often each id occurs in the rows
    since the last such row. A null text is empty and gives the end id alone. Documents
    without an id come first; documents that share one are ordered by their text's
    hash. Every row gives a row; other columns are ignored.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, first = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            ids = [np.concatenate([tokenizer.ids(text), end]) for text in batch["text"]]
            sizes = np.array([x.size for x in ids], np.int64)
            starts = first + np.cumsum(sizes) - sizes
            first += int(sizes.sum())
            counts = [None] * len(ids)
            if ids:
                counts[-1] = np.bincount(np.concatenate(ids)).astype("<i8").tobytes()
            doc_ids, packed = batch["doc_id"].astype("Int64"), [_pack(x) for x in ids]
            yield pd.DataFrame({"part": part, "first": starts, "doc_id": doc_ids, "ids": packed, "counts": counts})

    schema = "part long, first long, doc_id long, ids binary, counts binary"
    return rows.select("doc_id", "text").mapInPandas(tokenize, schema)


def _pack(ids: np.ndarray) -> bytes:
    """Low halves, then high halves if there are any: most vocabularies fit in 16 bits."""
    low, high = (ids & 0xFFFF).astype("<u2"), (ids >> 16).astype("<u2")
    return low.tobytes() + (b"\1" if not high.any() else high.tobytes() + b"\2")


def _unpack(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(packed, "<u2", count=(len(packed) - 1) // 2).astype(np.uint32)
    if packed[-1] == 1:
        return halves
    low, high = np.split(halves, 2)
    return low | high << np.uint32(16)


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the largest id asks for."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch["counts"]:
                found = np.frombuffer(packed, "<i8")
                longer, shorter = (found.copy(), total) if found.size > total.size else (total, found)
                longer[: shorter.size] += shorter
                total = longer
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = tokens.select("counts").where("counts is not null").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # a row per id of the vocabulary at most
    total = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    total[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Tokenize the documents and write them to a new folder; see the module's description."""
    spark = documents.sparkSession
    tokenize_in_order(documents, tokenizer_path, end_id).write.option("compression", "zstd").parquet(f"{path}/plain")
    tokens = spark.read.parquet(f"{path}/plain")
    lengths = code_lengths(id_counts(tokens))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "code_lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, held, room = Codebook(shared.value), [], 0
        for batch in batches:
            for row in zip(batch["part"], batch["first"], batch["doc_id"].astype(object), batch["ids"]):
                if held and (row[0] != held[0][0] or room >= CHUNK_IDS):
                    yield _chunk(book, held)
                    held, room = [], 0
                held.append((*row[:3], _unpack(row[3])))
                room += held[-1][3].size
        if held:
            yield _chunk(book, held)

    tokens.drop("counts").mapInPandas(
        encode,
        "part long, first long, doc_ids binary, has_id binary, sizes array<long>, block_bits binary, payload binary",
    ).write.option("compression", "none").parquet(f"{path}/ids")


def _chunk(book: Codebook, rows: list[tuple]) -> pd.DataFrame:
    payload, block_bits = book.encode(np.concatenate([ids for *_, ids in rows]))
    has_id = np.array([not pd.isna(doc_id) for _, _, doc_id, _ in rows])
    doc_ids = np.array([int(row[2]) if known else 0 for row, known in zip(rows, has_id)], "<i8")
    return pd.DataFrame(
        {
            "part": [rows[0][0]],
            "first": [rows[0][1]],
            "doc_ids": [doc_ids.tobytes()],
            "has_id": [has_id.tobytes()],
            "sizes": [[ids.size for *_, ids in rows]],
            "block_bits": [block_bits],
            "payload": [payload],
        }
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over the
    ids as little-endian unsigned 32-bit integers. No rows for an empty corpus.
    """
    code_row = spark.read.parquet(f"{path}/codebook").first()
    chunks = spark.read.parquet(f"{path}/ids")
    totals = chunks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before, total = {}, 0
    for part, n in totals.groupBy("part").agg(F.sum("n")).orderBy("part").collect():  # a row per written part
        before[part], total = total, total + n
    shared = spark.sparkContext.broadcast((np.frombuffer(bytes(code_row[0]), np.uint8), before))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, before = shared.value
        book = Codebook(lengths)
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes = np.asarray(row.sizes, np.int64)
                ends = np.cumsum(sizes)
                ids = book.decode(row.payload, row.block_bits, int(ends[-1])).astype("<u4")
                own = np.split(ids, ends[:-1])
                found = pd.DataFrame(
                    {
                        "doc_id": pd.arrays.IntegerArray(
                            np.frombuffer(row.doc_ids, "<i8").copy(), ~np.frombuffer(row.has_id, bool)
                        ),
                        "start": before[row.part] + row.first + ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": [zlib.crc32(x) for x in own],
                    }
                )
                if with_ids:
                    found["ids"] = own
                yield found

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return chunks.mapInPandas(decode, schema)
