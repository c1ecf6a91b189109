"""Token ids in binary files with random access.

Documents are tokenized in ascending doc_id order and written as directly addressable codes.
An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first chunk of every
id, level 1 the second chunk of those ids that have one, and so on.  A bitmap per level marks
the ids that go on, and counts of its set bits every 512 positions (the rank directory) tell
where they go on, so any token is read without decoding its neighbours.

File layout, little-endian: magic ``DAC1``, uint32 number of levels, uint64 documents, uint64
tokens; int64 doc_id and uint64 end position of each document; then for each level uint64 length, the
chunks, the bitmap (lowest bit first, padded to whole 512-bit blocks) and uint64 counts.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trailstar.llm.storage import gathered, new_file, open_file, shared_folder, to_batch
from trailstar.session import scratch_path

MAGIC = b"DAC1"
BLOCK = 512
#: A file is closed once it holds this many tokens.
FILE_TOKENS = 4_000_000
#: Texts of about this size are encoded at a time, which takes many times their memory.
BATCH_BYTES = 2 << 20
#: Tokens that are read back at a time, at least those of one document.
READ_TOKENS = 1_000_000
#: Stored for a null doc_id.
NO_ID = -2**63


def write_codes(out, doc_ids: list[int], ends: np.ndarray, ids: np.ndarray) -> None:
    """Write ``ids`` (uint32) of documents that end at ``ends`` in the layout above."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        levels.append((rest.astype(np.uint8), more))
        rest = rest[more] >> np.uint32(8)
    out.write(MAGIC + struct.pack("<IQQ", len(levels), len(doc_ids), len(ids)))
    out.write(np.asarray(doc_ids, "<i8").tobytes())
    out.write(np.asarray(ends, "<u8").tobytes())
    for chunks, more in levels:
        blocks = -(-len(more) // BLOCK)
        padded = np.zeros(blocks * BLOCK, bool)
        padded[:len(more)] = more
        counts = np.zeros(blocks + 1, "<u8")
        np.cumsum(padded.reshape(blocks, BLOCK).sum(1), out=counts[1:])
        out.write(struct.pack("<Q", len(chunks)))
        out.write(chunks.tobytes())
        out.write(np.packbits(padded, bitorder="little").tobytes())
        out.write(counts.tobytes())


class TokenFile:
    """Reads single tokens or documents of one file; ``file`` needs ``read_at(length, offset)``."""

    def __init__(self, file):
        self.file = file
        head = file.read_at(24, 0)
        if head[:4] != MAGIC:
            raise ValueError("not a token file")
        levels, self.n_docs, self.n_tokens = struct.unpack("<IQQ", head[4:])
        self.doc_ids = np.frombuffer(file.read_at(8 * self.n_docs, 24), "<i8")
        self.ends = np.frombuffer(file.read_at(8 * self.n_docs, 24 + 8 * self.n_docs), "<u8")
        at, self.levels = 24 + 16 * self.n_docs, []
        for _ in range(levels):
            n = struct.unpack("<Q", file.read_at(8, at))[0]
            blocks = -(-n // BLOCK)
            bitmap = at + 8 + n
            self.levels.append((at + 8, bitmap, bitmap + blocks * BLOCK // 8))
            at = bitmap + blocks * (BLOCK // 8) + 8 * (blocks + 1)

    def token(self, position: int) -> int:
        """The token at ``position``: one chunk, one bitmap block and one count per level."""
        value = 0
        for level, (chunks, bitmap, counts) in enumerate(self.levels):
            value |= self.file.read_at(1, chunks + position)[0] << 8 * level
            block, bit = divmod(position, BLOCK)
            bits = int.from_bytes(self.file.read_at(BLOCK // 8, bitmap + block * BLOCK // 8),
                                  "little")
            if not bits >> bit & 1:
                break
            before = struct.unpack("<Q", self.file.read_at(8, counts + 8 * block))[0]
            position = before + (bits & ((1 << bit) - 1)).bit_count()
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The tokens in [start, end) as uint32, read as one range per level."""
        values = np.zeros(end - start, np.uint32)
        at = np.arange(end - start)
        for level, (chunks, bitmap, counts) in enumerate(self.levels):
            if start >= end:
                break
            part = np.frombuffer(self.file.read_at(end - start, chunks + start), np.uint8)
            values[at] |= part.astype(np.uint32) << np.uint32(8 * level)
            first, last = start // BLOCK, -(-end // BLOCK)
            bits = np.unpackbits(np.frombuffer(self.file.read_at(
                (last - first) * (BLOCK // 8), bitmap + first * (BLOCK // 8)), np.uint8),
                bitorder="little")
            skip = start - first * BLOCK
            more = bits[skip:skip + end - start].astype(bool)
            before = struct.unpack("<Q", self.file.read_at(8, counts + 8 * first))[0]
            start = before + int(bits[:skip].sum())
            end = start + int(more.sum())
            at = at[more]
        return values


class WordCodes:
    """Token ids of words under 128-bit names, in arrays.

    A dictionary of as many words would take ten times the memory.
    """

    #: Words that are remembered; each takes about 40 bytes.
    LIMIT = 1_500_000

    def __init__(self):
        self.names = np.zeros((2, 0), np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.used = np.zeros(0, np.int32)  # number of the last batch with the word
        self.ids = np.zeros(0, np.uint32)
        self.batch = 0

    def find(self, names: np.ndarray) -> np.ndarray:
        """The place of each name, or -1."""
        self.batch += 1
        if not self.names.shape[1]:
            return np.full(names.shape[1], -1)
        at = np.minimum(np.searchsorted(self.names[0], names[0]), self.names.shape[1] - 1)
        known = (self.names[:, at] == names).all(0)
        self.used[at[known]] = self.batch
        return np.where(known, at, -1)

    def add(self, names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words, whose ids follow each other in ``ids``."""
        starts = np.cumsum(lengths) - lengths + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        order = np.argsort(np.concatenate([self.names[0], names[0]]), kind="stable")
        self.names = np.concatenate([self.names, names], axis=1)[:, order]
        self.starts = np.concatenate([self.starts, starts]).astype(np.int32)[order]
        self.lengths = np.concatenate([self.lengths, lengths]).astype(np.int32)[order]
        self.used = np.concatenate([self.used, np.full(len(lengths), self.batch, np.int32)])[order]
        if len(self.used) > self.LIMIT:  # keep the half that was used last
            keep = np.sort(np.argsort(self.used, kind="stable")[-self.LIMIT // 2:])
            self.ids = self.ids[ranges(self.starts[keep], self.lengths[keep])]
            self.names, self.lengths = self.names[:, keep], self.lengths[keep]
            self.used = self.used[keep]
            self.starts = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class CachedEncoder:
    """Token ids of whole texts, with the ids of repeated words remembered.

    Byte-level pre-tokenization always starts a new piece at a single space between two
    non-space characters, so texts are cut before such spaces.  Arrow finds the distinct pieces
    of a batch, and only those pass through Python.
    """

    _LONG = 64
    _AT_ONCE = 20_000  # pieces that the tokenizer gets in one call
    #: White space beyond ASCII, in UTF-8.
    _WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                             rb"|\xe2\x81\x9f|\xe3\x80\x80")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordCodes()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Flags of single spaces between two characters that are no white space."""
        solid = data > 0x20
        if (data > 0x7F).any():
            for found in self._WIDE_SPACE.finditer(data):
                solid[found.start():found.end()] = False
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-2] = (data[1:-1] == 0x20) & solid[:-2] & solid[2:]
        return cuts

    def _codes(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, lengths): where the ids of each piece stand."""
        known = self.known
        names = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pieces)), np.uint64).reshape(-1, 2).T
        at = known.find(names)
        missing = np.flatnonzero(at < 0)
        lengths, codes = np.zeros(len(missing), np.int64), array("I")
        for first in range(0, len(missing), self._AT_ONCE):
            some = missing[first:first + self._AT_ONCE].tolist()
            for i, code in enumerate(self.tokenizer.encode_batch_fast(
                    [pieces[i].decode() for i in some], add_special_tokens=False), first):
                found = code.ids  # a new list each time
                lengths[i] = len(found)
                codes.extend(found)
        codes = np.frombuffer(codes, np.uint32) if codes else np.zeros(0, np.uint32)
        ids = np.concatenate([known.ids, codes])
        new = np.cumsum(lengths) - lengths
        starts, sizes = np.zeros((2, len(pieces)), np.int64)
        old = np.flatnonzero(at >= 0)
        starts[old], sizes[old] = known.starts[at[old]], known.lengths[at[old]]
        starts[missing], sizes[missing] = new + len(known.ids), lengths
        short = np.fromiter((len(pieces[i]) <= self._LONG for i in missing.tolist()), bool, len(missing))
        if short.any():
            known.add(names[:, missing[short]], lengths[short], codes[ranges(new[short], lengths[short])])
        return ids, starts, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all ``texts`` in a row, and how many each text has.

        A null text has none.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        if not len(texts) or ends[0] == ends[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        cuts = self._cuts(data)
        cuts[ends] = True
        bounds = np.flatnonzero(cuts)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        ids, starts, lengths = self._codes(pieces.dictionary.to_pylist())
        which = pieces.indices.to_numpy()
        sizes = lengths[which]
        until = np.concatenate([[0], np.cumsum(sizes)])
        return ids[ranges(starts[which], sizes)], np.diff(until[np.searchsorted(bounds, ends)])


_ENCODERS: dict[str, CachedEncoder] = {}


def _encoder(path: str) -> CachedEncoder:
    """One encoder per Python worker, which serves many tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = CachedEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      end_id: int | None = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files under ``folder``, in ascending doc_id order.

    ``end_id`` is appended to every document.  Null texts are empty; a null doc_id comes first.
    Returns the committed list of files: path, part and seq (their order), docs, tokens and
    start, the number of tokens in all files before.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("path", pa.string()), ("seq", pa.int32()), ("docs", pa.int64()),
                        ("tokens", pa.int64())])

    def write(batches):
        encoder, seq = _encoder(tokenizer_file), 0
        doc_ids, counts, codes, size = [], [], [], 0

        def close():
            path, out = new_file(folder, ".tokens")
            with out:
                write_codes(out, doc_ids, np.cumsum(np.concatenate(counts)), np.concatenate(codes))
            return to_batch([(path, seq, len(doc_ids), size)], schema)

        for batch in gathered(batches, BATCH_BYTES):
            ids, lengths = encoder.encode(batch.column(1))
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            doc_ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
            counts.append(lengths)
            codes.append(ids)
            size += len(ids)
            if size >= FILE_TOKENS:
                yield close()
                doc_ids, counts, codes, size, seq = [], [], [], 0, seq + 1
        if doc_ids:
            yield close()

    listed = scratch_path(spark, "token-file-list")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "path string, seq int, docs long, tokens long")
     .withColumn("part", F.spark_partition_id()).write.parquet(listed))
    files = spark.read.parquet(listed)
    until = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, however many files there are.
    sums = (files.groupBy("part").agg(F.sum("tokens").alias("_sum"))
            .select("part", F.coalesce(F.sum("_sum").over(until(Window.orderBy("part"))),
                                       F.lit(0)).alias("_before")))
    inside = F.coalesce(F.sum("tokens").over(until(Window.partitionBy("part").orderBy("seq"))),
                        F.lit(0))
    return (files.withColumn("_inside", inside).join(sums, "part")
            .withColumn("start", F.col("_before") + F.col("_inside")).drop("_before", "_inside"))


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all documents before; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches):
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    tokens = TokenFile(file)
                    ends, start, rows = tokens.ends.astype(np.int64), 0, []
                    read_from = read_to = 0
                    for doc_id, end in zip(tokens.doc_ids.tolist(), ends.tolist()):
                        if end > read_to:
                            last = np.searchsorted(ends, start + READ_TOKENS, side="right") - 1
                            read_from, read_to = start, max(end, int(ends[last]) if last >= 0 else 0)
                            ids = tokens.tokens(read_from, read_to).astype("<u4", copy=False)
                        rows.append((None if doc_id == NO_ID else doc_id, first + start, end - start,
                                     zlib.crc32(ids[start - read_from:end - read_from].tobytes())))
                        start = end
                yield to_batch(rows, schema)

    return (files.select("path", "start").repartition(parts, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to token files in the shared working folder and read them back."""
    folder = scratch_path(docs.sparkSession, "tokens")
    return read_documents(write_token_files(docs, folder, tokenizer_file, end_id))
