"""URL filter, licence scan, decontamination and language spans on small made-up rows."""

from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from warpscore.llm import decontamination, language_id, license_scan, url_filter

WORDS = [a + b + c for a in "bdfgk" for b in ("al", "er", "on", "is") for c in ("ta", "mu", "li", "po")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_urls_follow_the_longest_rule(spark):
    urls = [
        (1, "http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (2, "http://WWW.Example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "http://a.example.com/de", "a.example.com", "/de", "com/", "allow"),
        (4, "http://notexample.com", "notexample.com", "", None, "allow"),
        (5, "no address", "", "", None, "allow"),
        (6, None, "", "", None, "allow"),
        (6, "x://b.net/es/a\nb", "b.net", "/es/a\nb", "net/es/", "block"),
    ]
    rows = spark.createDataFrame([(i, u, "kept") for i, u, *_ in urls], "page_id int, url string, host string")
    model = url_filter.train_url_model(spark.createDataFrame([], "url string, label int"))
    judged = url_filter.judge_urls(rows, url_filter.CITY_RULES, model)
    got = [tuple(r) for r in judged.select("page_id", "url", "host", "path", "rule", "verdict").collect()]
    assert sorted(got, key=str) == sorted(urls, key=str)


def test_url_model_carries_over_to_new_hosts(spark):
    rng = random.Random(1)
    rows = [(f"http://{rng.choice(WORDS)}.test/{p}/{rng.randrange(999)}", int(p == "casino")) for p in ("casino", "news") for _ in range(150)]
    model = url_filter.train_url_model(spark.createDataFrame(rows, "url string, label int"))
    new = spark.createDataFrame([("http://fresh.test/casino/7",), ("http://fresh.test/news/7",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(new, [], model).orderBy("url").collect()] == ["block", "allow"]


def test_licence_phrases_and_template_spans(spark):
    template = dict(license_scan.TEMPLATES)["bsd"]
    texts = {
        1: "The MIT  License, and again: mit-license",
        2: f"{prose(1, 40)} {template.replace('source and binary', 'source or also binary')} {prose(2, 30)}",
        3: prose(3, 50),
        4: None,
        5: "",
        6: "Licensed under CC BY-NC 4.0.",
    }
    rows = spark.createDataFrame([*texts.items(), (6, texts[6])], "doc_id int, text string")
    found = license_scan.scan_licenses(rows).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 7
    assert [(p.start, p.label) for p in by_id[1].places] == [(1, "mit"), (5, "mit")]
    assert [s.label for s in by_id[2].spans] == ["bsd"]
    assert (by_id[2].spans[0].first, by_id[3].spans, by_id[3].n_words) == (40, [], 50)
    assert by_id[4].n_words == by_id[5].n_words == 0
    assert "cc-by-nc" in [s.label for s in by_id[6].spans]


def test_masks_survive_any_two_replaced_words():
    for replaced in itertools.combinations(range(decontamination.WINDOW), decontamination.REPLACED):
        starts = [(s, m) for m in decontamination.MASKS for s in range(decontamination.WINDOW - m[-1])]
        assert any(all(s + k not in replaced for k in m) for s, m in starts)


def test_leaks_are_found_with_replaced_words(spark):
    item = prose(10, 30).split()
    changed = list(item)
    changed[4], changed[11], changed[25] = "new", "other", "third"
    docs = [
        (1, f"{prose(11, 60)} {' '.join(item)} {prose(12, 20)}"),
        (2, f"{prose(13, 9)} {' '.join(changed).upper()}"),
        (3, prose(14, 300)), (4, None), (5, ""), (1, prose(15, 80)),
        (6, " ".join(item[:8])),
    ]
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, item_id string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 7): (60, 89), (2, 7): (9, 38)}
    kept = decontamination.drop_leaks(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6] and kept.columns == documents.columns
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_languages_of_spans(spark):
    speech = {
        "en": "the house and the garden were quiet when they came home from the long walk through the woods",
        "de": "das haus und der garten waren still als sie von dem langen weg durch den wald nach hause kamen",
        "ru": "дом и сад были тихими когда они вернулись домой после долгой прогулки по лесу",
    }
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(t.split(), k=30)), lang) for lang, t in speech.items() for _ in range(20)]
    model = language_id.train_language_model(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    mixed = f"{speech['en']}. {speech['de']}!"
    docs = [(1, mixed), (2, speech["ru"]), (3, None), (4, "12 34 ..."), (5, ""), (5, speech["de"])]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang_pred string")
    found = language_id.identify_languages(frame, model).collect()
    labels = sorted((r.doc_id, r.lang_pred) for r in found)
    assert labels[1:] == [(2, "ru"), (3, "und"), (4, "und"), (5, "de"), (5, "und")]
    spans = next(r.spans for r in found if r.doc_id == 1)
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[1].first - len(speech["en"].split())) <= 2
    assert {r.lang_pred for r in language_id.identify_languages(frame, None).collect()} == {"und"}


def test_unlabelled_documents_with_letters_are_kept(spark):
    texts = ["the quiet house", "дом", "家", None, "", "12 34 _ ..."]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = language_id.keep_identified(rows)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2] and kept.columns == rows.columns


@pytest.mark.parametrize("job", [url_filter.page_url_verdicts])
def test_repeated_and_missing_keys_keep_their_rows(spark, small_dir, job):
    assert job(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()


def test_held_out_languages(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, mid_dir).where("held_out").join(truth.dropna(), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_numbers_are_not_letters(spark):
    rows = [("some plain english words here", "en"), ("einige deutsche wörter stehen da", "de")] * 20
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    odd = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ ①"), (3, "m² words")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, False]


def test_one_much_copied_url_does_not_fill_the_training_rows(spark):
    urls = ["http://example.com/en/a"] * 300 + [f"http://site{i}.com/" for i in range(30)] + [f"http://site{i}.net/es/" for i in range(30)]
    picked = url_filter.labelled_by_rules(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.CITY_RULES, 50).collect()
    assert len({r.url for r in picked}) == 50 and {r.label for r in picked} == {0, 1}


def test_a_long_text_full_of_notices_takes_seconds(spark):
    text = "apache license and mit license here " * 30_000
    begun = time.monotonic()
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, "mit license")], "doc_id long, text string"))
    assert {r.doc_id: len(r.places) for r in found.collect()} == {1: 60_000, 2: 1}
    assert time.monotonic() - begun < 60


def test_one_word_of_a_short_item_may_be_replaced(spark):
    item = "when did the first bridge over this river open again".split()
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = ["so " + " ".join(item), " ".join([*item[:-1], "today"]), " ".join([*item[:4], "x", "y", *item[6:]])]
    leaks = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert {r.doc_id for r in leaks.collect()} == {0, 1}


def test_items_of_every_length_are_found_as_by_brute_force(spark):
    items = [prose(40 + n, n).split() for n in range(1, 14)]
    texts = [f"{prose(60 + n, 25)} {' '.join(item)} {prose(80 + n, 5)} {' '.join(item)}" for n, item in enumerate(items)]
    texts += [" ".join(items[5][:-1]), " ".join(items[0]).upper(), "", None]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)] + [(99, ""), (98, None)], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = set()
    for doc, text in enumerate(texts):
        words = (text or "").lower().split()
        for n, item in enumerate(items[:8]):
            places = [i for i in range(len(words) - len(item) + 1) if words[i : i + len(item)] == item]
            expected |= {(doc, n, places[0])} if places else set()
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.item_id < 8} == expected
    assert {r.item_id for r in found if r.doc_id == r.item_id} == set(range(13))
    # Phrases of up to eight words remove nothing.
    assert {r.doc_id for r in decontamination.drop_leaks(documents, benchmark).collect()} == {*range(8), 13, 14, 15, 16}
