"""Compressed token-id files: adaptive context mixing drives a range coder.

A file is a run of frames, each with whole documents, and frames decode
independently.  A frame's ids are cut into blocks of ``BLOCK`` ids, each with its
own coded words and checksum, so damage is noticed.

For each id the model holds two predictions: the id that last followed the same
two ids (order 2), and the one that last followed the same id (order 1), each
with a confidence.  Together the confidences choose a row of counts that says
how likely either prediction is to be right.  An id that neither predicts is
coded by order 0: adaptive counts of all ids.  Up to ``_LANES`` blocks take each
step together in NumPy and teach one model, which learns from all of them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.llm.storage import file_system, new_folder
from warpscore.llm.word_tokens import read_tokenizer, tokens_of
from warpscore.sources.tables import read_table

BLOCK = 1024
_LANES = 4096
_FRAME_IDS = BLOCK * _LANES
_TEXT_AT_ONCE = 8_000_000
_HEADER = struct.Struct("<4sQQQI")
_MAGIC = b"TKF2"
_SLOT_BITS = 17
_SHARE_BITS = 8
#: The steps at which counts become shares, of the first ``BLOCK``.
_RENEWALS = frozenset({0, 1, 4, 16, 64, 256, 512, 768})
_LOW = np.uint64(32)
#: Stands for a null doc_id in the files; such documents come first.
_NO_ID = -(2**63)


class _Model:
    """What the blocks coded together have taught so far."""

    def __init__(self, lanes: int, vocabulary: int):
        #: Order-0 counts add up to two to this power.
        self.bits = max(20, vocabulary.bit_length() + 3)
        self.total = np.uint64(self.bits + _SHARE_BITS)
        self.after = [np.zeros(1 << _SLOT_BITS, np.int32), np.zeros(vocabulary, np.int32)]
        self.seen = np.ones(16 * 3, np.int64)
        self.common = np.zeros(vocabulary, np.int64)
        self.last = np.zeros((2, lanes), np.int32)
        self.renewed = 0

    def renew(self, step: int, table: np.ndarray) -> None:
        """Turn what was counted before this step into shares."""
        self.common += np.bincount(table[self.renewed : step].ravel(), minlength=len(self.common))
        self.renewed = step
        spare = (1 << self.bits) - len(self.common)
        size = 1 + self.common * spare // max(1, int(self.common.sum()))
        size[size.argmax()] += (1 << self.bits) - size.sum()
        self.symbol = np.repeat(np.arange(len(size), dtype=np.int32), size)
        # Per state: the shares of order 2, order 1 and order 0.
        seen = self.seen.reshape(16, 3)
        share = 1 + seen * ((1 << _SHARE_BITS) - 3) // seen.sum(axis=1, keepdims=True)
        share[:, 2] += (1 << _SHARE_BITS) - share.sum(axis=1)
        edge = (np.cumsum(share, axis=1) - share) << self.bits
        self.edge = edge.ravel()
        # Intervals hold their begin in the upper 32 bits and their size in the lower.  A guess
        # takes its whole share; order 0 deals its share out to the ids.
        self.of_id = ((np.cumsum(size) - size) << 32 | size).view(np.uint64)
        self.of_case = (edge.view(np.uint64) << _LOW | (share * [1, 1, 0] << self.bits).view(np.uint64)).ravel()
        self.dealt = (share * [0, 0, 1]).ravel().view(np.uint64)

    def predict(self, n: int) -> None:
        """Look up both predictions for the first ``n`` lanes."""
        one, two = self.last[:, :n].view(np.uint32)
        mixed = (one * np.uint32(0x9E3779B1) ^ two * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        self.slots = ((mixed >> np.uint32(32 - _SLOT_BITS)).astype(np.int64), one.astype(np.int64))
        self.held = [table.take(slot, mode="clip") for table, slot in zip(self.after, self.slots)]
        self.guess = [held >> 2 for held in self.held]
        self.sure = [held & 3 for held in self.held]
        self.state = (self.sure[0] * 4 + self.sure[1]) * 3

    def interval(self, ids: np.ndarray, case: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the range begins, and its size; ``case`` is the state and which prediction held."""
        both = self.of_id.take(ids, mode="clip")
        both *= self.dealt.take(case, mode="clip")
        both += self.of_case.take(case, mode="clip")
        return both >> _LOW, both & np.uint64(0xFFFFFFFF)

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        self.seen += np.bincount(case, minlength=len(self.seen))
        for table, slot, held, guess, sure in zip(self.after, self.slots, self.held, self.guess, self.sure):
            table[slot] = np.where(guess == ids, held + (sure < 3), np.where(sure > 0, held - 1, ids << 2))
        n = len(ids)
        self.last[1, :n], self.last[0, :n] = self.last[0, :n], ids


def _steps(ids: int) -> tuple[np.ndarray, int]:
    """The lengths of a frame's blocks: all full but the last."""
    lengths = np.full(-(-ids // BLOCK), BLOCK)
    if ids % BLOCK:
        lengths[-1] = ids % BLOCK
    return lengths, int(lengths[0]) if len(lengths) else 0


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[np.ndarray]:
    """Each block's ids as 32-bit words of range-coder output."""
    lengths, steps = _steps(len(ids))
    lanes = len(lengths)
    table = np.zeros(lanes * BLOCK, np.int32)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, BLOCK).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words = np.zeros((lanes, 2 * BLOCK + 2), np.uint32)
    #: Where each block's next word goes among all words.
    first, flat = np.arange(lanes) * words.shape[1], words.ravel()
    free = first.copy()
    for t in range(steps):
        n = lanes if t < lengths[-1] else lanes - 1
        if t in _RENEWALS:
            model.renew(t, table)
        model.predict(n)
        own = table[t, :n]
        missed = (own != model.guess[0]).view(np.int8)
        case = (model.state + missed * (1 + (own != model.guess[1]).view(np.int8))).astype(np.int64)
        begin, size = model.interval(own, case)
        unit = width[:n] >> model.total
        at, span = low[:n] + unit * begin, unit * size
        over = free[np.flatnonzero(at < low[:n])] - 1
        while len(over):  # these sums ran over: carry into the words written
            flat[over] += 1
            over = over[flat[over] == 0] - 1
        full = np.flatnonzero(span < 1 << 32)
        out, place = at[full], free[full]
        flat[place] = out >> _LOW
        free[full] = place + 1
        at[full] = out << _LOW
        span[full] <<= _LOW
        low[:n], width[:n] = at, span
        model.learn(own, case)
    for _ in range(2):
        flat[free] = low >> _LOW
        low, free = low << _LOW, free + 1
    return [row[:n] for row, n in zip(words, free - first)]


def decode_blocks(blocks: list[np.ndarray], ids: int, vocabulary: int) -> np.ndarray:
    """The ids of a frame's blocks."""
    lengths, steps = _steps(ids)
    lanes = len(lengths)
    words = np.zeros((lanes, max(map(len, blocks), default=0) + 2), np.uint32)
    for row, block in zip(words, blocks):
        row[: len(block)] = block
    table, model = np.zeros((BLOCK, lanes), np.int32), _Model(lanes, vocabulary)
    ahead, width = (words[:, 0].astype(np.uint64) << _LOW) | words[:, 1], np.full(lanes, 2**64 - 1, np.uint64)
    last, flat = np.arange(1, lanes + 1) * words.shape[1] - 1, words.ravel()
    following = last - words.shape[1] + 3
    for t in range(steps):
        n = lanes if t < lengths[-1] else lanes - 1
        if t in _RENEWALS:
            model.renew(t, table)
        model.predict(n)
        left, unit = ahead[:n], width[:n] >> model.total
        place = np.minimum(left // unit, np.uint64((1 << int(model.total)) - 1)).view(np.int64)
        state = model.state.astype(np.int64)
        within = place - model.edge.take(state + 2, mode="clip")
        neither, second = within >= 0, place >= model.edge.take(state + 1, mode="clip")
        own = np.where(second, model.guess[1], model.guess[0])
        rest = np.flatnonzero(neither)
        own[rest] = model.symbol[(within[rest] / model.dealt[state[rest] + 2]).astype(np.int64)]
        case = state + (second.view(np.int8) + neither.view(np.int8))
        begin, size = model.interval(own, case)
        left, span = left - unit * begin, unit * size
        full = np.flatnonzero(span < 1 << 32)
        word = following[full]
        left[full] = (left[full] << _LOW) | flat[np.minimum(word, last[full])]
        span[full] <<= _LOW
        following[full] = word + 1
        ahead[:n], width[:n] = left, span
        model.learn(own, case)
        table[t, :n] = own
    return table.T.ravel()[:ids]


def pack_frame(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, vocabulary: int) -> bytes:
    """A frame: header, document ids and lengths, block sizes and checksums, coded words."""
    blocks = [b for i in range(0, len(ids), _FRAME_IDS) for b in encode_blocks(ids[i : i + _FRAME_IDS], vocabulary)]
    sums = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    parts = [doc_ids.astype("<i8"), lengths.astype("<i8"), np.array([len(b) for b in blocks], "<u4"), np.array(sums, "<u4")]
    index = zlib.compress(b"".join(p.tobytes() for p in parts))
    body = b"".join(b.astype("<u4").tobytes() for b in blocks)
    return _HEADER.pack(_MAGIC, len(doc_ids), len(ids), len(body), len(index)) + index + body


def read_frames(file, vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(document ids, lengths, ids)`` of each frame; a checksum that fails raises ``ValueError``."""
    while head := file.read(_HEADER.size):
        magic, documents, count, size, index_size = _HEADER.unpack(head)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = zlib.decompress(file.read(index_size))
        doc_ids, lengths = np.frombuffer(index, "<i8", 2 * documents).reshape(2, -1)
        sizes, sums = np.frombuffer(index, "<u4", offset=16 * documents).reshape(2, -1)
        words = np.frombuffer(file.read(size), "<u4")
        blocks, parts = np.split(words, np.cumsum(sizes)[:-1]), []
        for i in range(0, count, _FRAME_IDS):
            n = min(_FRAME_IDS, count - i)
            parts.append(decode_blocks(blocks[i // BLOCK : -(-(i + n) // BLOCK)], n, vocabulary))
        ids = np.concatenate([np.zeros(0, np.int64), *parts]).astype("<u4")
        for i, expected in enumerate(sums):
            if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
                raise ValueError(f"block {i} is damaged")
        yield doc_ids, lengths, ids


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The batch's document ids and texts, in runs of about ``_TEXT_AT_ONCE`` bytes."""
    texts = batch.column("text").fill_null("")
    run = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // _TEXT_AT_ONCE
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(run)]):
        yield batch.column("doc_id")[start:end], texts[start:end]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1, vocabulary: int = 1 << 16) -> DataFrame:
    """Write every text's ids in ascending doc_id order; returns ``(part, path, start, n_ids)`` per file.

    Null texts count as empty, and ``end_id`` follows each document.  A retried
    task writes a file of another name; only files in the returned table count.
    Rows with a null doc_id come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path, total, size = f"part-{part:05d}-{uuid.uuid4().hex}.tok", 0, 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        with system.open_output_stream(f"{root}/{path}") as file:
            for batch in batches:
                for doc_ids, texts in _runs(batch):
                    ids, lengths = tokens_of(tokenizer, texts)
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    held.append((doc_ids.to_numpy(), lengths + 1, ids))
                    size, total = size + len(ids), total + len(ids)
                    if size >= _FRAME_IDS:
                        file.write(pack_frame(*map(np.concatenate, zip(*held)), vocabulary))
                        held, size = [], 0
            if held:
                file.write(pack_frame(*map(np.concatenate, zip(*held)), vocabulary))
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{path}"], "n_ids": [total]})

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(write, "part int, path string, n_ids long").toPandas().sort_values("part")
    files["start"] = files["n_ids"].cumsum() - files["n_ids"]
    return documents.sparkSession.createDataFrame(
        list(files[["part", "path", "start", "n_ids"]].itertuples(index=False, name=None)), "part int, path string, start long, n_ids long"
    )


def read_token_files(files: DataFrame, vocabulary: int = 1 << 16) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, name = file_system(path)
                with system.open_input_stream(name) as file:
                    for doc_ids, lengths, ids in read_frames(file, vocabulary):
                        ends = np.cumsum(lengths)
                        sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, lengths)]
                        yield pd.DataFrame({"doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64)})
                        start += len(ids)

    spread = files.repartition(max(1, files.count()), "part")
    found = spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in shared storage and account for what the files hold."""
    documents = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(documents, read_tokenizer(), new_folder(spark, "token-files")))
