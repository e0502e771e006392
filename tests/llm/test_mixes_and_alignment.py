"""Source mixes and token alignment against plain calculations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from warpscore.llm import source_mix, token_alignment
from warpscore.llm.pieces import read_model
from warpscore.llm.word_tokens import read_tokenizer


def shared_out(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Targets by sharing the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, rest = {}, sum(sizes.values()) * share
    while True:
        unit = rest / max(1, sum(w for s, w in weight.items() if s not in full))
        over = [s for s in order if s not in full and unit * weight[s] > most * sizes[s]]
        if not over:
            return {s: full.get(s, unit * weight[s]) for s in order}
        for s in over:
            full[s] = most * sizes[s]
            rest -= full[s]


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [None, "", " \t\n ", "one", " two  words ", "é\x0bü\x85x"] + ["w " * (i % 40 + 1) for i in range(4000)]
    source = lambda i: None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}"
    rows = [(i, t, source(i), "x") for i, t in enumerate(texts)] + [(None, "a b", "odd", "x"), (None, "a b c", "odd", "x"), (7, texts[7], "hot", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    sized = documents.withColumn("size", source_mix.word_count(documents["text"]))
    sizes = Counter()
    for _, text, name, _ in rows:
        sizes[name] += len("".join(c if c.isascii() or not c.isspace() else "x" for c in text or "").split())
    rates = source_mix.source_rates(sized)
    found = {r.source: r for r in rates.collect()}
    assert {s: r.source_size for s, r in found.items()} == sizes
    assert {s: r.target for s, r in found.items()} == pytest.approx(shared_out(sizes))
    taken = source_mix.with_copies(sized, rates, ("doc_id", "text")).collect()
    assert len(taken) == len(rows) and all(0 <= r.copies <= 2 for r in taken)
    got = Counter()
    for r in taken:
        got[r.source] += r.copies * r.size
    assert all(abs(got[s] - r.target) < 0.1 * r.target + 60 for s, r in found.items())
    mix = source_mix.mixed(documents)
    assert Counter(r.doc_id for r in mix.collect()) == Counter({k: n for k, n in Counter(r.doc_id for r in taken for _ in range(r.copies)).items()})
    assert mix.columns == [*documents.columns, "copy"] and source_mix.mixed(documents.limit(0)).count() == 0
    empty = source_mix.source_rates(sized.where("size = 0")).collect()
    assert all(r.target == r.rate == 0 for r in empty)


def aligned(texts: list) -> list[tuple]:
    """Every document's figures from the byte spans of single tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    to_byte = token_alignment._byte_characters()

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return b"".join(d for _, d in tokens), out

    rows = []
    for text in texts:
        a, b = [], []
        if text:
            ids = first.encode(" " + text, add_special_tokens=False).ids
            joined_a, a = spans([(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in ids])
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            joined_b, b = spans([(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
            if not joined_a == joined_b == b" " + text.encode():
                a, b = [], []
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        rows.append((len(a), len(b), len(cuts), links, ";".join("|".join(g) for g in groups)))
    held = Counter(pair for *_, links, _ in rows for pair in set(links))
    top = Counter()
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    return [
        (a, b, n, len(links), sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for a, b, n, links, g in rows
    ]


def test_alignment_matches_single_token_spans(spark, monkeypatch):
    words = "The quick brown foxes jumped over straßenbahn naïvely 12345 <|endoftext|> don't </s> 日本語 🙂".split()
    texts = [None, "", " ", "a", "a▁b", "  two  spaces ", "\ttabs\n\nlines\r\n", "\x00nul", "<|endoftext|>", "x" * 3000, "é́ ½ ²"]
    texts += [" ".join(words[i % 5 :: i % 3 + 1]) + "." * (i % 4) for i in range(60)] + ["same text"] * 20
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", 500)
    rows = spark.createDataFrame([(i if i != 3 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = token_alignment.alignment_figures(rows.repartition(3), definition, read_model())
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}
    assert got == {i if i != 3 else None: row for i, row in enumerate(aligned(texts))}
    assert token_alignment.alignment_figures(rows.limit(0), definition, read_model()).count() == 0
    groups = token_alignment.token_groups(rows.where("doc_id = 12"), definition, read_model()).orderBy("number").collect()
    printed = ";".join(f"{','.join(map(str, g.a))}|{','.join(map(str, g.b))}" for g in groups)
    assert hashlib.sha256(printed.encode()).hexdigest() == got[12][-1]
