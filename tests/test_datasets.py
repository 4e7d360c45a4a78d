"""Id datasets, corpus measures, estimates and the classifier on sf0.01,
checked against the row-by-row reference and the stated error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from lexforge.jobs import corpus_jobs, service_jobs
from lexforge.operators.profiles import vocabulary_coverage
from tests import reference as ref
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def corpus(sf001):
    return ref.clean_corpus(sf001)


@pytest.fixture(scope="module")
def cleaned_all(sf001):
    """Every row cleaned with the train state, test included."""
    rows = ref.load(sf001, "raw_records")
    stops = ref.stop_lists(sf001)
    freq = ref.frequent_words(rows, stops)
    return [(r, ref.split_of(r["text"]), ref.finish(ref.before_frequent(r["text"], r["lang"], stops), freq))
            for r in rows]


def test_tokenize_corpus_shapes_and_order(spark, sf001, corpus):
    out = corpus_jobs.tokenize_corpus(spark, sf001).collect()
    vocab = {t: i for i, t in enumerate(ref.vocabulary(corpus))}
    expected_ids = {}
    for rec_id, _, split, text, _, _ in corpus:
        if split in ("train", "val") and text is not None:
            ids = [vocab.get(t, 1) for t in text.split(" ")]
            ids = ids[:149] + [3] if len(ids) > 150 else ids + [0] * (150 - len(ids))
            expected_ids[rec_id] = ids
    assert all(len(r.ids) == 150 for r in out)
    assert {r.rec_id: list(r.ids) for r in out} == expected_ids
    for split in ("train", "val"):
        rows = sorted((r.position, r.rec_id) for r in out if r.split == split)
        assert [p for p, _ in rows] == list(range(len(rows)))
        keys = [k for _, k in rows]
        if split == "val":
            assert keys == sorted(keys)
        else:
            assert keys == sorted(keys, key=lambda k: (ref.unit_hash("shuffle", k), k))
    assert all(r.batch_id == r.position // 32 and r.batch_pos == r.position % 32 for r in out)


def test_batch_summary(spark, sf001):
    got = corpus_jobs.batch_summary(spark, sf001).collect()
    assert all(0 <= r.pad_share <= 1 for r in got)
    sizes = sorted((r.batch_id, r.rows) for r in got)
    assert all(n == 32 for _, n in sizes[:-1]) and 0 < sizes[-1][1] <= 32


def test_sequence_length_profile(spark, sf001, cleaned_all):
    per = {}
    for _, split, text in cleaned_all:
        per.setdefault(split, []).append(None if text is None else len(text.split(" ")))
    want = []
    for split, lens in per.items():
        ok = [n for n in lens if n is not None]
        want.append((split, len(ok), len(lens) - len(ok), min(ok), max(ok), sum(ok) / len(ok),
                     sum(n > 150 for n in ok)))
    same_rows(corpus_jobs.sequence_length_profile(spark, sf001), want)


def test_split_leakage(spark, sf001, cleaned_all):
    by_text = {}
    for _, split, text in cleaned_all:
        if text is not None:
            by_text.setdefault(text, Counter())[split] += 1
    want = [(t, c["train"], c["val"], c["test"]) for t, c in by_text.items() if len(c) >= 2]
    same_rows(corpus_jobs.split_leakage(spark, sf001), want)


def test_vocabulary_coverage(spark, sf001, corpus, cleaned_all):
    vocab = set(ref.vocabulary(corpus))
    per = {}
    for r, split, text in cleaned_all:
        toks = [t for t in (text or "<start>").split(" ") if t not in ("<start>", "<end>")]
        c = per.setdefault((split, ref.norm(r["lang"])), [0, 0])
        c[0] += len(toks)
        c[1] += sum(t not in vocab for t in toks)
    want = [(s, lang, n, u, (u / n) if n else None) for (s, lang), (n, u) in per.items()]
    same_rows(corpus_jobs.vocabulary_coverage(spark, sf001), want)


def test_approximations_within_bounds(spark, sf001, corpus, cleaned_all):
    exact = {}
    for _, split, text in cleaned_all:
        if text is not None:
            exact.setdefault(split, Counter()).update(t for t in text.split(" ") if t not in ("<start>", "<end>"))
    for r in corpus_jobs.approx_vocabulary_size(spark, sf001).collect():
        assert abs(r.distinct_tokens - len(exact[r.split])) <= 0.03 * len(exact[r.split])
        assert r.tokens == sum(exact[r.split].values())
    train = Counter()
    for _, _, split, text, _, _ in corpus:
        if split == "train" and text is not None:
            train.update(t for t in text.split(" ") if t not in ("<start>", "<end>"))
    n_total = sum(train.values())
    c20 = sorted(train.values(), reverse=True)[19]
    got = {r.token: r.n_est for r in corpus_jobs.approx_top_words(spark, sf001).collect()}
    assert len(got) == 20
    for tok, est in got.items():
        assert abs(est - train[tok]) <= 0.001 * n_total
        assert train[tok] >= c20 - 0.002 * n_total
    for tok, n in train.items():
        if n > c20 + 0.002 * n_total:
            assert tok in got
    lens = {}
    for _, split, text in cleaned_all:
        if text is not None:
            lens.setdefault(split, []).append(len(text.split(" ")))
    for r in corpus_jobs.approx_length_quantiles(spark, sf001).collect():
        vals = lens[r.split]
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * len(vals)


def test_detokenize_roundtrip(spark, sf001):
    for r in corpus_jobs.detokenize_roundtrip_check(spark, sf001).collect():
        assert r.roundtrip_equal == r.known_rows <= r.rows


def test_text_pairs_dataset(spark, sf001):
    out = corpus_jobs.tokenize_text_pairs(spark, sf001).collect()
    assert out and all(len(r.input_ids) == 150 and (r.target_ids is None or len(r.target_ids) == 50) for r in out)
    groups = {}
    for r in out:
        groups.setdefault(r.group_id, set()).add(r.split)
    assert all(len(s) == 1 for s in groups.values())
    pairs = {p["pair_id"]: p for p in ref.load(sf001, "text_pairs")}
    assert all(ref.split_of(pairs[r.pair_id]["group_id"]) == r.split for r in out)


def test_classifier_beats_majority(spark, sf001):
    preds = service_jobs.train_label_classifier(spark, sf001).collect()
    if len(preds) < 100:
        pytest.skip("too few labelled val rows for the accuracy bound")
    acc = sum(r.predicted_id == r.label_id for r in preds) / len(preds)
    majority = Counter(r.label_id for r in preds).most_common(1)[0][1] / len(preds)
    assert acc >= 0.75 and acc >= majority + 0.30, (acc, majority)
    assert math.isfinite(acc) and os.path.isdir(sf001)


def test_classifier_dataset(spark, sf0001):
    got = corpus_jobs.build_classifier_dataset(spark, sf0001).collect()
    corpus = corpus_jobs.clean_corpus(spark, sf0001).where("split <> 'test' AND text IS NOT NULL AND label_id IS NOT NULL").collect()
    ids = {r.rec_id: r.ids for r in corpus_jobs.tokenize_corpus(spark, sf0001).collect()}
    labels = {r.rec_id: r.label_id for r in corpus}
    classes = max(labels.values()) + 1
    for r in got:
        assert r.ids == ids[r.rec_id] and len(r.ids) == 150
        assert r.label_id == labels[r.rec_id] and r.one_hot == [int(i == r.label_id) for i in range(classes)]
        assert (r.batch_id, r.batch_pos) == divmod(r.position, 32)
    rows = Counter((r.split, r.rec_id) for r in corpus)
    sizes = Counter(r.label_id for r in corpus if r.split == "train")
    found = Counter((r.split, r.rec_id) for r in got)
    for (split, rec_id), n in rows.items():
        times = max(sizes.values()) / sizes[labels[rec_id]] if split == "train" else 1
        assert n * int(times) <= found[split, rec_id] <= n * -int(-times // 1)
    assert set(Counter(r.label_id for r in got if r.split == "train").values()) == {max(sizes.values())}
    for split in ("train", "val"):
        part = sorted((r for r in got if r.split == split), key=lambda r: r.position)
        assert [r.position for r in part] == list(range(len(part)))
        if split == "val":
            assert [r.rec_id for r in part] == sorted(r.rec_id for r in part) and {r.copy_idx for r in part} == {0}
    apart = [r.position for r in got if r.split == "train" and r.rec_id == max(found, key=found.get)[1]]
    assert max(apart) - min(apart) >= len(apart)  # copies don't lie side by side
