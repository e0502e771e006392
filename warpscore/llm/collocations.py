"""Phrases whose words stand together more often than chance, for each language.

Only a phrase whose parts are all frequent can be frequent.  Texts are stored
once as numbers of their frequent words, which tasks look up in lists: a join
would make a row for every frequent word of every block of texts.  Then, length
by length, double-array tries of the frequent phrases go to every task, which
moves all positions of its texts through them at once; where phrases of
frequent words begin at two neighbouring positions, a candidate of one word
more stands.  Tasks count their candidates, and the counts are summed.

Candidates are taken where they stand in texts.  To list them from the phrases
alone would multiply all words before a common word with all words after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warpscore.llm.phrase_trie import PhraseTrie
from warpscore.llm.storage import file_system, new_folder, stored
from warpscore.sources.tables import read_table

CHARACTERS_AT_ONCE = 6_000_000
POSITIONS_AT_ONCE = 2_000_000
_BREAK = b"\n"
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))
_PLAIN = _PLAIN.translate(bytes.maketrans(b".,;:!?\n\x0b\f\r\t", _BREAK * 10 + b" "))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their low bytes first, then the next and so on, compressed behind their count."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<i4").ravel()


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and run of texts: the different words, their counts, and each position's word.

    ``codes`` are places in ``words``, from 1, as packed numbers; 0 ends a piece.
    """

    def rows(texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            data = _BREAK.join(t.encode() for t in own).translate(_PLAIN)
            parts = pa.array(filter(None, data.replace(_BREAK, b" \n ").split(b" ")), pa.binary()).dictionary_encode()
            codes, words = parts.indices.to_numpy().astype(np.int32) + 1, parts.dictionary
            ends = words.index(_BREAK).as_py() + 1
            if ends:
                codes[codes == ends] = 0
            counts = np.bincount(codes, minlength=len(words) + 1)[1:]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang],
                    "words": pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())),
                    "counts": pa.ListArray.from_arrays([0, len(words)], pa.array(counts, pa.int64())),
                    "codes": pa.array([_packed(codes)], pa.binary()),
                }
            )

    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py()
            if text:
                held.setdefault("und" if lang is None else lang, []).append(text)
                size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from rows(held)
                held, size = {}, 0
    yield from rows(held)


@lru_cache(maxsize=2)
def _word_list(path: str) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """The words in a file and their numbers, by language."""
    system, name = file_system(path)
    with system.open_input_stream(name) as file, pa.ipc.open_stream(file) as rows:
        words = rows.read_pandas()
    return {lang: (pa.array(own["word"], pa.string()), own["id"].to_numpy()) for lang, own in words.groupby("lang")}


def _frequent_words(lists: list[str]):
    """Each block's positions as numbers of frequent words, with a 0 between runs; single words are left out."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [np.zeros(len(words) + 1, np.int32) for words in batch.column("words")]
            for path in lists:
                known = _word_list(path)
                for lang, words, own in zip(batch.column("lang").to_pylist(), batch.column("words"), numbers):
                    if lang in known:
                        frequent, ids = known[lang]
                        places = pc.index_in(words.values, frequent).fill_null(-1).to_numpy()
                        own[1:][places >= 0] = ids[places[places >= 0]]
            for packed, own in zip(batch.column("codes"), numbers):
                words = own[_unpacked(packed.as_py())]
                padded = np.concatenate([[0], words, [0]])
                joined = (words > 0) & ((padded[:-2] > 0) | (padded[2:] > 0))
                kept = joined | np.concatenate([[False], joined[:-1]])
                yield pa.RecordBatch.from_pydict({"words": pa.array([_packed(np.where(joined, words, 0)[kept])], pa.binary())})

    return of


@lru_cache(maxsize=2)
def _trie(path: str) -> PhraseTrie:
    system, name = file_system(path)
    with system.open_input_stream(name) as file:
        return PhraseTrie.from_bytes(file.read())


def _candidates(tries: list[str]):
    """Counts of the neighbouring frequent phrases in runs of blocks; without tries, of neighbouring words."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate([x for part in parts for x in (part, np.zeros(1, np.int32))])
        found = words if not tries else np.zeros(len(words), np.int32)
        for path in tries:
            found = np.maximum(found, _trie(path).search(words))
        here, after = found[:-1].astype(np.int64), found[1:]
        both = (here > 0) & (after > 0)
        pairs, counts = np.unique(here[both] << 32 | after[both], return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": pairs, "n": counts})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for words in batch.column("words"):
                held.append(_unpacked(words.as_py()))
                size += len(held[-1])
                if size >= POSITIONS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return of


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``id``, gapless from 1, without sorting all rows in one task."""
    dealt = stored(rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(256))), "phrases")
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys))
    return dealt.withColumn("place", place).join(F.broadcast(before), "bucket").withColumn("id", (F.col("place") + F.col("before")).cast("int")).drop("bucket", "place", "before")


def _write_files(phrases: DataFrame, most: int, label: str, content: Callable[[pd.DataFrame], bytes]) -> list[str]:
    """Deal numbered phrases to files of about ``most`` each in shared storage."""
    folder, shards = new_folder(phrases.sparkSession, label), max(1, -(-phrases.count() // most))

    def write(part: pd.DataFrame) -> pd.DataFrame:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        with system.open_output_stream(f"{root}/{name}") as file:
            file.write(content(part))
        return pd.DataFrame({"path": [f"{folder}/{name}"]})

    dealt = phrases.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    return sorted(r.path for r in dealt.groupBy("shard").applyInPandas(write, "path string").collect())


def _trie_file(part: pd.DataFrame) -> bytes:
    return PhraseTrie.build(np.stack(part["numbers"]), part["id"].to_numpy()).to_bytes()


def _list_file(part: pd.DataFrame) -> bytes:
    words, out = pa.Table.from_pandas(part[["lang", "word", "id"]], preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, words.schema) as file:
        file.write_table(words)
    return out.getvalue()


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, trie_phrases: int = 500_000) -> DataFrame:
    """Phrases of 2 to ``longest`` words that stand at least ``least`` times in the texts of one language.

    Words are parted by spaces and tabs, pieces by ``.,;:!?`` and line breaks; a
    phrase lies within a piece, and A-Z count as a-z.  Returned are ``lang``
    (null as ``und``), ``phrase``, ``words``, its count ``a``, all words ``n`` of the
    language, ``starts`` and ``ends`` (the counts of the phrase's first and last
    1, 2, ... words), and ``within``: the largest count of a phrase with one
    word more around it, or null.  Null and empty texts have no words.  Repeated
    rows all count; columns other than ``lang`` and ``text`` are not used.
    """
    blocks = stored(documents.select("lang", "text").mapInArrow(_word_blocks, "lang string, words array<string>, counts array<long>, codes binary"), "word-blocks")
    counts = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.words <> '\\n'")
    counts = stored(counts.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("a")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    known = _numbered(counts.where(F.col("a") >= least).join(totals, "lang"), ["lang", "word"])
    level = stored(
        known.select(
            "id", "lang", "n", "a", F.array("word").alias("words"), F.array("id").alias("numbers"), F.array("a").alias("starts"), F.array("a").alias("ends")
        ),
        "phrases",
    )
    lists = _write_files(level.select("id", "lang", F.col("words")[0].alias("word")), trie_phrases, "word-lists", _list_file)
    texts = stored(blocks.select("lang", "words", "codes").mapInArrow(_frequent_words(lists), "words binary"), "frequent-words")
    found = []
    for length in range(2, longest + 1):
        tries = _write_files(level.select("id", "numbers"), trie_phrases, "phrase-tries", _trie_file) if length > 2 else []
        pairs = texts.mapInArrow(_candidates(tries), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("a"))
        sides = F.shiftright("pair", 32).alias("left"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("right")
        pairs = _numbered(pairs.where(F.col("a") >= least).select(*sides, "a"), ["left", "right"])
        first = level.select(F.col("id").alias("left"), "lang", "n", "words", "numbers", "starts")
        last = level.select(F.col("id").alias("right"), F.element_at("words", -1).alias("word"), F.element_at("numbers", -1).alias("number"), "ends")
        longer = pairs.join(first, "left").join(last, "right").select(
            "id", "left", "right", "lang", "n", "a", F.array_append("words", F.col("word")).alias("words"), F.array_append("numbers", F.col("number")).alias("numbers"),
            F.array_append("starts", F.col("a")).alias("starts"), F.array_append("ends", F.col("a")).alias("ends"),
        )
        longer = stored(longer, "phrases")
        if length > 2:
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("within"))
            found.append(level.join(around, "id", "left"))
        level = longer
        if level.isEmpty():
            break
    found.append(level.withColumn("within", F.lit(None).cast("long")))
    columns = ["lang", F.array_join("words", " ").alias("phrase"), "words", "a", "n", "starts", "ends", "within"]
    whole = found[0].select(*columns)
    for part in found[1:]:
        whole = whole.unionByName(part.select(*columns))
    return whole


def collocations(phrases: DataFrame, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose weakest cut binds most: ``rank``, ``score``, and that cut's ``l`` and ``r``.

    A cut's score is floor(1000 * a * n / (l * r)), with l and r the counts of
    both sides.  A phrase goes if one around it stands at least ``share`` percent
    as often.  Equal scores are ranked by count, then by the phrase's bytes.
    """
    cuts = F.expr(
        """array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', cast(1000 as decimal(4,0)) * (cast(a as decimal(17,0)) * cast(n as decimal(17,0)))
                     div (cast(starts[k - 1] as decimal(19,0)) * cast(ends[size(words) - k - 1] as decimal(19,0))),
            'k', k, 'l', starts[k - 1], 'r', ends[size(words) - k - 1])))"""
    )
    kept = phrases.where(F.col("within").isNull() | (100 * F.col("within") < share * F.col("a"))).withColumn("cut", cuts)
    kept = kept.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of many parts first, so that no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading collocations of each language in all documents."""
    return collocations(frequent_phrases(read_table(spark, data_dir, "documents")))
