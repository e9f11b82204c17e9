"""Page text, quality selection and personal data on small tables built here."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import html_text, personal_data, quality


def page(host, n, body):
    return (f"http://{host}/{n}", f"<html><head><title>t{n}</title><script>var a='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>Home</a></li></ul></nav><div>Powered by X</div>{body}"
            f"<footer>&copy; {host}</footer></body></html>")


def test_page_text_keeps_the_article_only(spark):
    rows = [page("a.example", i, f"<article><h1>Title {i}</h1><p><b>one&amp;two\n  {i}<br><p>Same words."
                 "<div class='comments'><p>Nice!</p></div></article>") for i in range(5)]
    rows += [page("b.example", i, f"<div id=text><p>Body {i}</p></div>") for i in range(5)]
    rows += [("http://c.example/", "<p>alone"), (None, None), ("x", ""), ("x", "a < b &lt; c <!-- no")]
    df = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)],
                               "page_id long, url string, html string, text string").repartition(3)
    got = {r.page_id: r for r in html_text.extract_text(df).collect()}
    assert len(got) == len(rows)
    for i in range(5):
        assert got[i].text == f"Title {i}\n\none&two {i}\n\nSame words."
        assert got[5 + i].text == f"Body {i}"
    assert [got[i].text for i in (10, 11, 12, 13)] == ["alone", "", "", "a < b < c"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_layout_names_and_repeated_stories_keep_their_text(spark):
    wrapped = [page("w.example", i, f"<div class='content {name}'><article><p>Story {i}</p></article></div>")
               for i, name in enumerate(("has-sidebar", "no-comments", "with-header"))]
    wrapped.append(page("w.example", 3, "<article><p>Story 3</p></article><div class='left sidebar'>Links</div>"))
    repeated = [page("r.example", i, f"<div><p>{'The same story' if i < 3 else f'Story {i}'}</p></div>")
                for i in range(9)]
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(wrapped + repeated)],
                               "page_id long, url string, html string")
    got = [r.text for r in html_text.extract_text(df).orderBy("page_id").collect()]
    assert got[:4] == [f"Story {i}" for i in range(4)]
    assert got[4:] == ["The same story"] * 3 + [f"Story {i}" for i in range(3, 9)]


def test_quality_keeps_documents_like_the_good_ones(spark):
    # Made-up junk: shouting and symbols between the words.
    good = [(i, f"the river {i % 7} runs by an old mill and the road {i % 5} turns north") for i in range(200)]
    junk = [(i, " ".join(f"{w.upper()}$$" for w in t.split()) * 3) for i, t in enumerate((t for _, t in good[:60]), 200)]
    rows = good + junk + [(None, None), (900, ""), (900, "")]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, key double").repartition(3)
    ids = spark.createDataFrame([(i,) for i in range(0, 200, 2)] + [(None,), (0,)], "doc_id long")
    got = quality.select_quality(df, ids).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {i for i, _ in junk}
    assert all(r.kept for r in quality.select_quality(df, ids.limit(0)).collect())
    assert quality.select_quality(df.limit(0), ids).count() == 0


def test_kth_largest_value_is_exact(spark):
    values = [((i * 37) % 101) / 7 for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 57, 300):
        assert quality.least_of_largest(df, k, bins=8) == sorted(values)[-k]


PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_spans(text):
    out = {k: [m.span() for m in p.finditer(text)] for k, p in PLAIN.items()}
    digits = lambda s: re.sub("[^0-9]", "", text[slice(*s)])
    out["ip"] = [s for s in out["ip"] if all(int(p) <= 255 for p in text[slice(*s)].split("."))]
    out["card"] = [s for s in out["card"] if 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))]
    out["phone"] = [s for s in out["phone"] if 8 <= len(digits(s)) <= 15]
    return out


@given(st.text(alphabet="a@.-+1 0()2%", max_size=60))
@settings(max_examples=1500, deadline=None)
def test_base_spans_equal_the_plain_patterns(text):
    assert personal_data.base_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000, "1 " * 150_000):
        personal_data.base_spans(run)
        personal_data.loose_spans(run, personal_data.base_spans(run))


def test_personal_data_is_found_and_masked(spark):
    # Made-up contact details.
    texts = ["mail jo.x@mail.example.com or call +1 (456) 555-2186 now", "host 10.0.0.7 card 4111 1111 1111 1111",
             "call 456-555-2186 or write to jo (at) mail (dot) com", "", None, "nothing here 12.5 and 3-4"] * 3
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, n_chars int, spans string").repartition(3)
    got = sorted(personal_data.find_personal_data(df).collect())
    assert [tuple(r)[1:5] for r in got[:6]] == [(1, 0, 0, 1), (0, 1, 1, 0)] + [(0, 0, 0, 0)] * 4
    assert got[0].spans == "email:5:26,phone:35:52"
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(spark, df, "").collect()}
    assert masked[0].text == "mail [email] or call [phone] now" and masked[0].n_chars == 32
    assert masked[5].text == texts[5] and masked[4].text is None
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


def test_document_jobs_cover_all_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert personal_data.document_personal_data(spark, odd).count() == docs
    assert 0.8 * docs < quality.document_quality(spark, odd).count() < docs


def test_page_job_covers_all_pages(spark, odd):
    assert html_text.page_main_text(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()


def test_length_alone_never_rejects_a_text():
    rng = np.random.default_rng(4)
    ratios = rng.normal(-0.02, 0.1, quality.BUCKETS)
    buckets = rng.integers(0, quality.BUCKETS, 900)
    whole = quality.log_weight(ratios, buckets)
    assert quality.log_weight(ratios, np.tile(buckets, 30)) == pytest.approx(whole)
    assert whole == pytest.approx(ratios[buckets].mean() * quality.JUDGED_NGRAMS)
    assert quality.log_weight(ratios, buckets[:60]) == pytest.approx(ratios[buckets[:60]].sum())
    assert quality.log_weight(ratios, buckets[:0]) == 0


def test_a_rejected_text_takes_no_other_row_along(spark, tmp_path):
    # Invented words: good texts draw on other ones than bad texts, and ids are repeated or null on purpose.
    rng = np.random.default_rng(6)
    good = [" ".join(f"good{i}" for i in rng.integers(0, 60, 200)) for _ in range(120)]
    bad = [" ".join(f"bad{i}" for i in rng.integers(0, 60, 200)) for _ in range(40)]
    ids = [*range(118), None, None]
    rows = [(i, t, "x") for i, t in zip(ids, good)] + [(i, t, "y") for i, t in zip([5, None] * 20, bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, noise string")
    spark.createDataFrame([(i, 1) for i in range(10, 100)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = quality.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect() if r.noise == "x") == sorted(good)
    assert kept.where("noise = 'y'").count() < 5
