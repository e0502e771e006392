"""Round trips: WARC archives, token files and pieces, with damaged and odd input."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer

from warpscore.llm import pieces, storage, token_files, warc, word_tokens

ODD = ["", " ", "  a", "a  b ", "▁x ▁y", "a\nb\tc", "日本 語 é", "<s> </s>", "🙂  x", "it's don't", "<|endoftext|>", "É é.", "12 3½", "x" * 5000]


def test_archives_store_shared_payloads_once(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.1\r\n\r\n" * 3, 6: "long " * 90_000}
    rows = [(i, f"http://a.test/\n{i}" if i != 2 else None, h) for i, h in html.items()]
    whole = storage.new_folder(spark, "whole")
    warc.write_archives(warc.record_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), whole)
    index = warc.normalize_archives(spark, whole, storage.new_folder(spark, "members"))
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(index).collect()}
    size = {i: len((h or "").encode()) for i, h in html.items()}
    assert found == {i: (size[i], "revisit" if i in (2, 4) else "response", {2: 1, 4: 3}.get(i)) for i in html}


def test_cut_archives_are_noticed():
    with pytest.raises(ValueError):  # a record cut short on purpose
        list(warc.split_records(iter([b"WARC/1.1\r\ncontent-length: 9\r\n\r\nabc"])))


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 9000])
def test_token_frames_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.5, rng.integers(0, 20, n), rng.integers(0, 49_408, n)).astype("<u4")
    frame = token_files.pack_frame(np.array([5]), np.array([n]), ids, 1 << 16)
    (doc_ids, lengths, back), = token_files.read_frames(io.BytesIO(frame), 1 << 16)
    assert (doc_ids.tolist(), lengths.tolist()) == ([5], [n]) and (back == ids).all()
    if n > 4096:
        damaged = bytearray(frame)  # one bit flipped on purpose
        damaged[-2000] ^= 1
        with pytest.raises(ValueError):
            list(token_files.read_frames(io.BytesIO(bytes(damaged)), 1 << 16))


def test_blocks_learn_from_each_other():
    rng = np.random.default_rng(8)
    n = 256 * token_files.BLOCK
    ids = (rng.permutation(49_408)[rng.zipf(1.5, n) % 49_408]).astype("<u4")
    share = np.unique(ids, return_counts=True)[1] / n
    frame = token_files.pack_frame(np.array([5]), np.array([n]), ids, 1 << 16)
    (_, _, back), = token_files.read_frames(io.BytesIO(frame), 1 << 16)
    assert (back == ids).all() and 8 * len(frame) < 1.3 * n * -(share * np.log2(share)).sum()


def test_each_different_word_is_encoded_once():
    tokens, learnt = word_tokens.WordTokens(word_tokens.read_tokenizer()), []
    learn = tokens._learn
    tokens._learn = lambda parts: (learnt.extend(parts), learn(parts))
    texts = [*ODD, "Word word, WORD&&", "h\u0331 H\u0331", "<|EndOfText|> a|b", "word's &&"] * 2
    for _ in range(2):
        ids, lengths = tokens(pa.array(texts))
        found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [tokens.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(learnt) == len(set(learnt)) and learnt.count("word") == 1


def test_token_files_keep_order_and_ids(spark):
    definition = word_tokens.read_tokenizer()
    library = word_tokens.Tokenizer.from_str(definition)
    texts = [*ODD, None]
    rows = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    files = token_files.write_token_files(rows, definition, storage.new_folder(spark, "tokens"))
    found = token_files.read_token_files(files).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, reversed(texts), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_documents_without_an_id_come_first(spark):
    rows = spark.createDataFrame([(2**62 + 1, "a b"), (None, "c"), (-5, None), (None, None)], "doc_id long, text string")
    files = token_files.write_token_files(rows, word_tokens.read_tokenizer(), storage.new_folder(spark, "tokens"))
    found = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 2**62 + 1] and sorted(r.n_tokens for r in found[:2]) == [1, 2]


def test_pieces_and_spans_match_the_library(spark):
    model = pieces.read_model()
    encoder = pieces.encoder(model)
    for text in ODD:
        ids, starts, ends = encoder.encode(text)
        expected = encoder.library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in expected], text
        assert list(zip(starts.tolist(), ends.tolist())) == [(p.begin, p.end) for p in expected]
    rows = spark.createDataFrame([(1, None, 7), (2, "a b", 7)], "doc_id long, text string, ids int")
    found = {r.doc_id: (len(r.ids), r.ends) for r in pieces.encode_pieces(rows, model).collect()}
    assert found == {1: (0, []), 2: (2, [1, 3])}


def test_normaliser_follows_the_compiled_character_map():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    own = pieces.Normalizer.of_model(library.serialized_model_proto())
    for text in ["ＡＢＣ  ｶﾞ x ", "①½ ﬁ n", "  é ﷺ  ok ", "Tëst", ""]:
        assert own(text.encode())[0].decode() == library.Normalize(text), text


def test_tokenizer_folder_is_named(monkeypatch):
    monkeypatch.delitem(os.environ, "TOKENIZER_DIR")
    with pytest.raises(KeyError):
        pieces.read_model()


def test_marks_in_a_text_are_encoded_as_the_library_does():
    own = pieces.encoder(pieces.read_model())
    for text in ("a▁  b", "▁", " ▁ x", "a▁b  c"):
        assert own.ids(text).tolist() == own.library.encode(text)
