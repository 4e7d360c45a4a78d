"""Cleaning jobs compared with the row-by-row definitions in reference.py on
whole test tables, plus the edge cases of each text step."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexforge.config import CleanSettings
from lexforge.functions import text as T
from lexforge.jobs import corpus_jobs, text_jobs
from lexforge.plans.cleaning import clean_splits
from tests import reference as ref
from tests.conftest import same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_strip_html_matches_reference(spark, folder):
    want = [(r["rec_id"], ref.strip_html(r["text"])) for r in ref.load(folder, "raw_records")]
    same_rows(text_jobs.strip_html(spark, folder), want)


def test_lowercase_matches_python(spark, folder):
    want = [(r["rec_id"], None if r["text"] is None else r["text"].lower()) for r in ref.load(folder, "raw_records")]
    same_rows(text_jobs.lowercase_text(spark, folder), want)


def test_fold_accents_matches_unicode_definition(spark, folder):
    want = [(r["rec_id"], T.fold_accents_py(r["text"])) for r in ref.load(folder, "raw_records")]
    same_rows(text_jobs.fold_accents(spark, folder), want)


def test_remove_stopwords_matches_reference(spark, folder):
    stops = ref.stop_lists(folder)
    want = []
    for r in ref.load(folder, "raw_records"):
        toks = ref.before_frequent(r["text"], r["lang"], stops)
        want.append((r["rec_id"], None if toks is None else " ".join(toks)))
    same_rows(text_jobs.remove_stopwords(spark, folder), want)


def test_clean_corpus_matches_reference(spark, folder):
    same_rows(corpus_jobs.clean_corpus(spark, folder), ref.clean_corpus(folder))


def test_clean_split_train_and_val(spark, folder):
    corpus = ref.clean_corpus(folder)
    same_rows(corpus_jobs.clean_split_train(spark, folder), [(r[0], r[3]) for r in corpus if r[2] == "train"])
    same_rows(corpus_jobs.clean_split_val(spark, folder), [(r[0], r[3]) for r in corpus if r[2] == "val"])


def test_remove_frequent_words(spark, folder):
    rows = ref.load(folder, "raw_records")
    stops = ref.stop_lists(folder)
    freq = set(ref.frequent_words(rows, stops))
    want = []
    for r in rows:
        toks = ref.before_frequent(r["text"], r["lang"], stops)
        want.append((r["rec_id"], ref.split_of(r["text"]),
                     None if toks is None else " ".join(t for t in toks if t not in freq)))
    same_rows(corpus_jobs.remove_frequent_words(spark, folder), want)


def test_top_train_words(spark, folder):
    c = Counter()
    for r in ref.load(folder, "raw_records"):
        if ref.split_of(r["text"]) == "train":
            c.update(ref.tokens(ref.base_clean(r["text"])) or [])
    want = [(i + 1, t, n) for i, (t, n) in enumerate(ref.top_k(c, 20))]
    same_rows(corpus_jobs.top_train_words(spark, folder), want)


def test_frequent_words_by_lang(spark, folder):
    stops = ref.stop_lists(folder)
    per_lang: dict = {}
    for r in ref.load(folder, "raw_records"):
        if ref.split_of(r["text"]) == "train":
            per_lang.setdefault(ref.norm(r["lang"]), Counter()).update(
                ref.before_frequent(r["text"], r["lang"], stops) or [])
    want = [(lang, i + 1, t, n) for lang, c in per_lang.items() for i, (t, n) in enumerate(ref.top_k(c, 10))]
    same_rows(corpus_jobs.frequent_words_by_lang(spark, folder), want)


def test_fit_vocabulary_and_tokenize(spark, folder):
    corpus = ref.clean_corpus(folder)
    vocab = ref.vocabulary(corpus)
    got = corpus_jobs.fit_vocabulary(spark, folder)
    assert [r["token"] for r in got.orderBy("id").collect()] == vocab
    ids = {t: i for i, t in enumerate(vocab)}
    want = [(r[0], None if r[3] is None else [ids.get(t, 1) for t in r[3].split(" ")])
            for r in corpus if r[2] in ("train", "val")]
    same_rows(corpus_jobs.tokenize(spark, folder), want)


def test_subsequence_filter_matches_brute_force(spark, folder):
    want = [(r["rec_id"], r["doc_key"]) for r in ref.load(folder, "raw_records") if ref.subsequence("axc", r["text"])]
    same_rows(text_jobs.subsequence_filter(spark, folder), want)


def test_probe_counts_match_brute_force(spark, folder):
    rows = ref.load(folder, "raw_records")
    want = []
    for p in ref.load(folder, "probe_patterns"):
        ids = {r["rec_id"] for r in rows if ref.subsequence(p["pattern"], r["text"])}
        want.append((p["probe_id"], p["pattern"], len(ids)))
    same_rows(text_jobs.probe_match_counts(spark, folder), want)


EDGE_CASES = [
    (T.strip_html, '<p>a<br>b</p><script>var t="</p>";x()</script>', " a b  "),
    (T.strip_html, "1 < 2 &amp;lt; <!-- c > d -->3", "1 < 2 &lt;  3"),
    (T.strip_html, "&#39;&#x41;&nbsp;&copy;&ampx;&foo;", "'A ©&ampx;&foo;"),
    (T.strip_html, "&#" + "9" * 5000 + ";&#x110000;&#0000065;", "\ufffd\ufffdA"),
    (T.strip_html, "<a " * 300_000, "<a " * 300_000),
    (T.strip_html, "<!--a>" * 100_000 + "x", " " * 100_000 + "x"),
    (T.strip_html, "<SCRIPT>a<b>c", " a c"),
    (T.remove_punctuation, "¿qué? $5 l'eau", " qué   5 l eau"),
    (T.handle_numbers, "a1b 3.14", "a b  . "),
    (T.collapse_whitespace, "\ta  b\n", "a b"),
    (T.collapse_whitespace, "   ", ""),
    (T.base_clean, "The 2 CATS, für $5!", "the cats für"),
    (T.base_clean, "### 42", ""),
    (T.add_special_tokens, "a <end> b", "<start> a b <end>"),
    (T.add_special_tokens, "", "<start> <end>"),
    (T.lowercase, "İÉÄЁ", "i̇éäё"),
    (T.fold_accents, "éèêñüãçйёıøłß É", "eeenuacиеıøłss E"),
    (T.fold_accents, "\u1112\u1161\u11ab e\u0301", "\ud55c e"),
]


@pytest.mark.parametrize("fn,text,want", EDGE_CASES)
def test_text_step_edge_cases(spark, fn, text, want):
    df = spark.createDataFrame([(text,), (None,)], "t string")
    got = [r[0] for r in df.select(fn(F.col("t"))).collect()]
    assert got == [want, None]


def test_handle_numbers_placeholder(spark):
    df = spark.createDataFrame([("a1b ٣٤ x",)], "t string")
    assert df.select(T.handle_numbers("t", "$N\\")).first()[0] == "a $N\\ b  $N\\  x"


@pytest.mark.parametrize("pattern,text,want", [
    ("abc", "ahbgdc", True), ("", "", True), ("axc", "ahbgdc", False), ("aa", "a", False),
    ("A", "a", False), ("%", "a", False), ("a_c", "a_bc", True), ("ü", "ü", False),
])
def test_subsequence_predicate(spark, pattern, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.is_subsequence("t", pattern)).first()[0] is want
    assert ref.subsequence(pattern, text) is want


def test_optional_steps_need_their_tables_and_change_the_text(spark, sf0001):
    raw, stop = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("raw_records", "stop_words"))
    for settings in (CleanSettings(keep_tags=("VERB",)), CleanSettings(map_word_forms=True)):
        with pytest.raises(ValueError):
            clean_splits(raw, stop, settings)
    plain = corpus_jobs.clean_corpus(spark, sf0001).where("split = 'train'").select("rec_id", "text")
    options = corpus_jobs.clean_corpus_with_options(spark, sf0001)
    assert options.count() == raw.count()
    assert options.where("split = 'train'").select("rec_id", "text").exceptAll(plain).count() > 0
