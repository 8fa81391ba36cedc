"""URL rules, language identification, surrogates, benchmark leaks and the stages together."""

from __future__ import annotations

import math
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from carekpi.llm.decontamination import find_leaks, without_leaks
from carekpi.llm.labelled_urls import labelled_urls
from carekpi.llm.language_id import build_model, count_contexts, identify_languages, is_held_out, predict_language, training_bytes
from carekpi.llm.pii import assign_surrogates, replace_entities
from carekpi.llm.queries import page_verdicts
from carekpi.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/ads/"), Rule("block", "net", "/x/")]


def test_url_rules_and_model(spark):
    urls = ["http://A.shop.com/ads/1?q", "https://shop.com/ads", "http://myshop.com/ads/2", "http://n.net/x/1", "http://n.net#x", "no scheme", None, "http://q.com", "x://h?a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(urls))] == [
        ("a.shop.com", "/ads/1", "shop.com/ads/"), ("shop.com", "/ads", "com/"), ("myshop.com", "/ads/2", "com/"), ("n.net", "/x/1", "net/x/"),
        ("n.net", "", None), ("", "", None), ("", "", None), ("q.com", "", None), ("h", "", None),
    ]
    assert found[0].verdict == "block" and found[1].verdict == "allow" and {r.verdict for r in found.values()} <= {"allow", "block"}
    labelled = spark.createDataFrame([(f"http://{w}{i}.org/", v) for i in range(20) for w, v in (("casino", "block"), ("school", "allow"))], "url string, verdict string")
    new = spark.createDataFrame([(1, "http://casino99.org/a"), (2, "http://school99.org/a")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(new, RULES, labelled).collect()} == {1: "block", 2: "allow"}
    assert judge_urls(pages.where("page_id < 0"), RULES).isEmpty()


def test_url_model_on_held_out_hosts_and_clean_domains(spark, sf0001):
    hosts = {}
    for url, verdict in labelled_urls():
        hosts.setdefault(re.search(r"([\w-]+)\.example", url)[1], []).append((url, verdict))
    held_out = {h for h in hosts if crc32(h.encode()) % 4 == 3}
    seen = spark.createDataFrame([r for h, rows in hosts.items() if h not in held_out for r in rows], "url string, verdict string")
    unseen = [r for h in sorted(held_out) for r in hosts[h]]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(unseen)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, [], seen).collect()}
    right = [found[i] == verdict for i, (_, verdict) in enumerate(unseen)]
    bad = [r for r, (_, verdict) in zip(right, unseen, strict=True) if verdict == "block"]
    print(f"right on held-out hosts: {sum(right)} of {len(right)} URLs, {sum(bad)} of {len(bad)} to block")
    assert sum(right) > sum(verdict == "allow" for _, verdict in unseen)  # better than to allow everything
    free = [r for r in page_verdicts(spark, sf0001).collect() if r.rule is None and not re.search("adult|spam", r.host)]
    print(f"allowed without a rule: {sum(r.verdict == 'allow' for r in free)} of {len(free)}")
    assert free and sum(r.verdict == "allow" for r in free) / len(free) > 0.95


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert docs.where(is_held_out()).count() == docs.where("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2").count()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "abc", None), (5, "½ ² Ⅷ", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()} == dict.fromkeys(range(1, 6), "und")
    trained = identify_languages(docs.unionByName(docs.withColumns({"doc_id": F.col("doc_id") + 10, "text": F.lit("some words"), "lang": F.lit("en")})))
    assert {r.doc_id for r in trained.where("lang_pred = 'und'").collect()} == {1, 2, 3, 5}
    assert predict_language(docs, None).where("score > 0").isEmpty()


def test_code_lengths_against_context_counts():
    """Made-up texts: every byte's chance is worked out from plain counts of the contexts before it."""
    texts = {"a": "the cat sat on the mat", "b": "der hund und die katze"}
    model = build_model({k: count_contexts(iter([t])) for k, t in texts.items()})

    def chance(coded: bytes, i: int, known: bytes) -> float:
        for order in (3, 2, 1, 0):
            context = coded[i - order : i]
            followers = [known[j] for j in range(3, len(known)) if known[j - order : j] == context]
            if followers:
                break
        else:
            return 1 / 256
        kinds, escape = len(set(followers)), 1.0
        while True:
            total = len(followers) + kinds
            if coded[i] in followers:
                return escape * followers.count(coded[i]) / total
            escape *= kinds / total
            if not order:
                return escape / 256
            order -= 1
            context = coded[i - order : i]
            followers = [known[j] for j in range(3, len(known)) if known[j - order : j] == context]
            kinds = len(set(followers))

    for text in ("the hat", "die katze", "x"):
        coded = training_bytes(text)
        expected = [-sum(math.log2(chance(coded, i, training_bytes(t))) for i in range(3, len(coded))) for t in texts.values()]
        assert model.code_lengths([text])[0] == pytest.approx(expected, rel=1e-5)


def test_surrogates_keep_form_identity_and_clean_text(spark):
    # All persons, addresses and numbers here are invented.
    texts = [
        "Mrs. Anna Kovacs wrote anna.k@mail.test from 10.1.2.3, card 4111 1111 1111 1111, call +1 (555) 123-4567.",
        "ANNA.K@MAIL.TEST again; Mr. Kovacs, password=abcdef1234 and г-жа Анна Иванова", "Version 2.0 of 2024-01-02 costs 1,234.50", None, "",
    ]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    found = {r.doc_id: r for r in replace_entities(docs, "key").collect()}
    assert [found[i].n_replaced for i in range(5)] == [6, 5, 0, 0, 0] and [found[i].text for i in (2, 3, 4)] == texts[2:]
    first, second = found[0].text, found[1].text
    form = r"Mrs\. (\w+na) (\w+) wrote (\S+@example\.org) from (\d+\.){3}\d+, card (\d{4} \d{4} \d{4} \d{4}), call \+1 \(\d{3}\) \d{3}-\d{4}\."
    match = re.fullmatch(form, first)
    assert match and match[3].upper() in second and f"Mr. {match[2]}," in second and re.search("г-жа [А-Я][а-я]+на [А-Я][а-я]+ков", second)
    digits = [int(d) for d in reversed(match[5].replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert replace_entities(docs.where("doc_id < 0"), "key").isEmpty()


def test_surrogates_of_rows_that_share_or_lack_a_doc_id(spark):
    # The addresses are invented.
    text = "Write to first@mail.test or second@mail.test now"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "only third@mail.test")], "doc_id long, text string")
    rows = replace_entities(docs, "key").collect()
    assert sorted((r.doc_id or 0, r.n_replaced) for r in rows) == [(0, 2), (1, 1), (1, 2), (1, 2)]
    (copy,) = {r.text for r in rows if r.n_replaced == 2}
    match = re.fullmatch(r"Write to (\S+)@example\.org or (\S+)@example\.org now", copy)
    assert match and match[1] != match[2]


def test_written_forms_of_phone_and_card_numbers(spark):
    # All numbers are invented.
    numbers = [
        "555-123-4567", "555.123.4567", "1-555-123-4567", "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "0033 6 12 34 56 78", "+44 (0)20 7946 0958",
        "020 7946 0958", "0171 2345678", "612 34 56 78", "8 912 345-67-89", "+7 (495) 123-45-67", "(555) 123-4567", "3782 822463 10005", "3782-822463-10005",
    ]
    others = ["2024-01-02", "01.02.2024", "01-02-2024 10:30", "01.02.24 10.15", "1,234.50", "1 234 567,89", "12 345 678", "3.10.12", "10.15.7-2", "2019-2024", "978-0-306-40615-7"]
    docs = spark.createDataFrame([(i, f"See {n}, please.") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_entities(docs, "key").collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    for i, number in enumerate(numbers):
        assert found[i].n_replaced == 1 and number not in found[i].text and shape(found[i].text) == shape(f"See {number}, please."), (number, found[i])
    assert [found[i + len(numbers)].text for i in range(len(others))] == [f"See {n}, please." for n in others]


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # All persons are invented.
    texts = [
        "Mrs. Anna Kovacs called. Kovacs said that Anna's car, KOVACS's own, is at Kovacsville.", "Prof. Dr. Kovacs and Dr. Anna Kovacs met Mrs. Anna Horvath. The Dr. left.",
        "Anna and Kovacs without a title",
    ]
    found = {r.doc_id: r for r in replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    match = re.fullmatch(r"Mrs\. (\w+na) (\w+ler) called\. (\w+) said that (\w+)'s car, (\w+)'s own, is at Kovacsville\.", found[0].text)
    assert match and match[3] == match[2] and match[4] == match[1] and match[5] == match[2].upper() and found[0].n_replaced == 5
    given, family = match[1], match[2]
    assert re.fullmatch(rf"Prof\. Dr\. {family} and Dr\. {given} {family} met Mrs\. {given} \w+ler\. The Dr\. left\.", found[1].text)
    assert found[2].text == texts[2]


def test_a_person_keeps_one_name_whatever_the_title(spark):
    # The person is invented.
    texts = ["Mrs. Anna Kovacs called.", "Dr. Anna Kovacs called.", "Prof. Kovacs called."]
    found = {r.doc_id: r.text for r in replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    match = re.fullmatch(r"Mrs\. (\w+na) (\w+ler) called\.", found[0])
    assert match and found[1] == f"Dr. {match[1]} {match[2]} called." and found[2] == f"Prof. {match[2]} called."


def test_account_numbers_and_long_addresses(spark):
    # All numbers are invented.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "123-45-6789", "2001:db8:0:0:0:ff00:42:8329", "2001:db8::ff00:42"]
    others = ["12:30:45", "ISO27001 2013", "000-12-3456", "1:2", "std::map"]
    docs = spark.createDataFrame([(i, f"See {n}, please.") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_entities(docs, "key").collect()}
    shape = lambda text: re.sub(r"[A-Za-z0-9]", "0", text)
    for i, number in enumerate(numbers):
        assert found[i].n_replaced == 1 and number not in found[i].text and shape(found[i].text) == shape(f"See {number}, please."), found[i]
    assert [found[i + len(numbers)].text for i in range(len(others))] == [f"See {n}, please." for n in others]


def test_surrogates_are_never_shared(spark):
    values = [("email", f"{a}{b}@x.test") for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    rows = assign_surrogates(spark.createDataFrame(values, "kind string, value string"), "key").collect()
    assert len(rows) == len({r.surrogate for r in rows}) == len(values)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [("b", "One two three four five six seven eight nine ten eleven"), ("a", "One two three four five six seven eight nine ten eleven"), ("short", "quite rare!"), ("none", "..."), ("null", None)]
    return spark.createDataFrame(items, "item_id string, text string")


def test_leaks_are_found_and_cut(spark, benchmark):
    texts = [
        "Start ONE, two three-four five six seven eight nine ten; eleven end", "one two three four five six seven eight nine", "A quite\nrare, quite rare case",
        None, "", "two three four five six seven eight nine ten eleven", "clean text",
    ]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    found = {r.doc_id: (r.n_words, r.n_hit, r.leaked_items) for r in find_leaks(docs, benchmark).collect()}
    assert found == {0: (13, 11, ["a", "b"]), 1: (9, 0, []), 2: (6, 4, ["short"]), 3: (0, 0, []), 4: (0, 0, []), 5: (10, 10, ["a", "b"]), 6: (2, 0, [])}
    left = {r.doc_id: r.text for r in without_leaks(find_leaks(docs, benchmark)).collect()}
    assert left == {0: "Start  end", 1: texts[1], 2: "A  case", 3: None, 4: "", 5: "", 6: "clean text"}
    assert find_leaks(docs, benchmark.where("item_id = 'null'")).where("n_hit > 0").isEmpty()


def test_stages_in_turn(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert 0 < result.count() <= docs.count() and result.where("n_tokens = 0").isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs.where("doc_id < 0"), sf0001)
        assert kept.isEmpty(), name


def test_stages_keep_own_columns(spark, sf0001):
    """Made-up documents with columns that bear the names of what the stages add."""
    import corpus_pipeline

    names = ["n_words", "score", "n_replaced", "leaked_items", "_row", "lang_pred", "a.b"]
    own = {n: F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string")) for n in names}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names), name
