"""Row-wise corpus operators: quality ledger, URLs, licences, toxicity, pages and benchmark passages."""

from __future__ import annotations

import random
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from dugout.llm import decontamination, licences, quality_ledger, site_templates, toxicity, url_language_model

WORDS = "river stone light walk green seven under paper bridge cloud north apple table quiet water".split()
DOCUMENTS = "doc_id long, text string, lang string, n_words int, host string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n))


def documents(spark, texts, first=0):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", -1, "x") for i, t in enumerate(texts, first)], DOCUMENTS)


def test_quality_measurements_by_hand(spark):
    texts = ["a b c a b c d", "one\none\n \n \ntwo #$", None, "", " \t\n", "é #"]
    rows = {r.doc_id: r for r in quality_ledger.judge_documents(documents(spark, texts)).collect()}
    got = [(rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words)
           for i in range(len(texts))]
    assert got == [(7, 7, 0, 0, 6), (4, 11, 2, 1, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (2, 2, 1, 0, 0)]
    assert all(r.base_failed and not r.kept for r in rows.values())


def test_quality_policies_and_ablation(spark):
    noisy = " ".join(w + "%%%" for w in prose(3, 80).split())
    ledger = quality_ledger.ledger(documents(spark, [prose(1, 80), noisy, "short", prose(2, 30000)]))
    assert {r.doc_id for r in ledger.where(quality_ledger.passes("v1")).select("doc_id").collect()} == {0, 3}
    cost = {r.rule: r for r in quality_ledger.ablation(ledger, "v1").collect()}
    assert (cost["symbol_noise"].n_failed, cost["symbol_noise"].n_kept_without) == (1, 3)
    assert (cost["few_words"].n_failed_only_this, cost["repeated_lines"].n_failed) == (1, 0)
    assert quality_ledger.judge_documents(documents(spark, [])).count() == 0


def test_url_rules_and_model(spark):
    urls = [f"https://{h}.net/es/{k}" for h in ("bad", "worse") for k in range(40)] + \
           [f"https://shop{k}.com/items/{k}" for k in range(80)]
    known = ["HTTP://WWW.Example.com/en/x?q", "https://a.example.com/en/x", "https://example.com", None, "no address",
             "https://bad.net/de/es/3", "https://shops.org/items/9"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(known + urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_language_model.judge_urls(pages).collect()}
    assert len(rows) == len(known) + len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert (rows[1].rule, rows[1].verdict) == ("example.com/en/", "block")
    assert (rows[2].path, rows[2].rule) == ("", None)
    assert [(rows[i].host, rows[i].path, rows[i].verdict) for i in (3, 4)] == [("", "", "block")] * 2
    assert (rows[5].verdict, rows[6].verdict) == ("block", "allow")
    assert url_language_model.judge_urls(pages.limit(0)).count() == 0


def test_licence_lines_are_found_and_prose_is_not(spark):
    texts = [prose(i, 60) for i in range(40)] + [prose(90, 50) + "\nReleased under the MIT License.",
             "Licensed under CC BY-NC 4.0.\n" + prose(91, 9), prose(92, 9) + " a driving license is no software licence", None, ""]
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {(40, 1, "mit"), (41, 0, "cc-by-nc")}


def test_every_licence_notice_is_found_when_wrapped(spark):
    notices = [(family, text) for family, texts in licences.NOTICES.items() for text in texts]
    texts = ["\n".join(textwrap.wrap(f"{prose(k, 5)}. {text} {prose(k + 1, 4)}", 40)) for k, (_, text) in enumerate(notices)]
    first = len(texts)
    texts += ["MIT License\n\nCopyright (c) 2020\nBSD 3-Clause License", "SPDX-License-Identifier: Zlib", "Released under the Zlib License."]
    texts += [prose(i, 60) for i in range(40)]
    found = [(r.doc_id, r.family) for r in licences.scan_licences(documents(spark, texts)).collect()]
    assert sorted(found) == [*((k, family) for k, (family, _) in enumerate(notices)), (first, "bsd"), (first, "mit")]


def test_toxicity_on_held_out_texts(spark):
    # The insults are made up for this test.
    texts = [prose(i, 40) + (f" you {('blorgface', 'snurkhead')[i % 2]} " + prose(i + 500, 9) if i % 3 == 0 else "")
             for i in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_with_labels(docs, labels).collect()}
    held_out = [i for i in range(240) if rows[i].held_out]
    assert len(held_out) > 30 and all(rows[i].predicted == (i % 3 == 0) for i in held_out)
    assert rows[240].score == rows[241].score < 0.3 and len(rows) == 242


def test_negated_and_reported_insults_weigh_less():
    grammar = toxicity.Grammar({"blorg": 4.0})
    plain, aimed = grammar.text_weight("a blorg"), grammar.text_weight("you blorg")
    assert aimed > plain > grammar.text_weight("not a blorg") > 0 == grammar.text_weight("a stone")


PAGE = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Menu</a></nav>{open}"
        "<h1>Title &amp; more</h1><p>First  <b>bold<br>line<p>Second {k}</p>{extra}{close}<footer>foot</footer></body></html>")


def test_main_text_without_boilerplate(spark):
    promo = "<div><span>Join our club today</span></div>"
    article = dict(open="<article>", close="</article>")
    pages = [(k, "http://a.org/p", PAGE.format(k=k, extra=promo, **article)) for k in range(8)]
    pages += [(8, "http://b.org/p", PAGE.format(k=8, extra='<div class="comments"><p>me too</p></div>', open="", close="")),
              (9, None, None), (10, "http://b.org", ""), (11, "http://b.org", PAGE.format(k=11, extra=promo, **article))]
    rows = {r.page_id: r for r in site_templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for k in range(9):
        assert rows[k].text == f"Title & more\nFirst bold line\nSecond {k}"
    assert (rows[9].text, rows[10].text, rows[10].n_chars) == ("", "", 0)
    assert rows[11].text.endswith("Join our club today")


def test_rare_blocks_of_a_large_host_are_templates(spark):
    promo = "<div><span>Join our club today</span></div>"
    page = lambda k, extra="": PAGE.format(k=k, extra=extra, open="<article>", close="</article>")
    # 6 of 206 different pages hold the block, and one of the others is listed 100 times.
    pages = [(k, "http://a.org/p", page(k, promo if k < 6 else "")) for k in range(206)]
    pages += [(k, "http://a.org/copy", page(7)) for k in range(206, 306)]
    rows = site_templates.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert rows.count() == 306 and rows.where("text LIKE '%club%'").count() == 0


@pytest.mark.parametrize("edits", [0, 3])
def test_benchmark_passages_with_edits(spark, edits):
    item = prose(7, 40)
    leaked = list(item.upper() if edits == 0 else item)
    for k in range(edits):
        leaked[20 + 45 * k] = "#"
    docs = documents(spark, [prose(8, 300), prose(9, 100) + " " + "".join(leaked) + " " + prose(10, 50), None, ""])
    bench = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, bench).collect()} == {(1, 5)}
    kept = decontamination.without_passages(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}
    assert decontamination.without_passages(docs, bench.limit(0)).count() == 4


@pytest.mark.parametrize("size", [130, 600])
def test_quoted_parts_of_benchmark_items_are_found(spark, size):
    item = prose(20, 200)[:size].strip()
    quotes = [item[at:at + 100] for at in range(0, len(item) - 99, 7)]
    docs = documents(spark, [f"{prose(k, 40)} {quote} {prose(k + 1, 40)}" for k, quote in enumerate(quotes, 30)] + [prose(8, 300)])
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = {r.doc_id for r in decontamination.find_passages(docs, bench).collect()}
    assert found == set(range(len(quotes)))


def pages_frame(spark, bodies, host="http://a.org/p"):
    return spark.createDataFrame([(k, host, f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)],
                                 "page_id long, url string, html string")


def test_an_article_under_several_titles_keeps_its_text(spark):
    body = f"<div><section><p>{prose(1, 40)}</p></section><section><p>{prose(2, 40)}</p></section></div>"
    promo = "<div><span>Join our club</span></div>"
    rows = site_templates.extract_main_text(pages_frame(
        spark, [f"<article><h1>Title {k}</h1>{body}{promo}</article>" for k in range(6)])).collect()
    assert {r.text for r in rows} == {f"Title {k}\n{prose(1, 40)}\n{prose(2, 40)}" for k in range(6)}


def test_reader_comments_go_and_named_parts_of_the_article_stay(spark):
    page = ('<article><h1>T</h1><div class="article-notice-text">Kept</div><div class="cookie-notice box">gone</div></article>'
            '<article class="comment"><p>me too</p></article><div class="site-footer">gone</div>')
    assert site_templates.extract_main_text(pages_frame(spark, [page])).first().text == "T\nKept"


def test_deeply_nested_and_empty_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    rows = site_templates.extract_main_text(pages_frame(spark, [deep, "<b>" * 5000 + "open", ""])).collect()
    assert sorted((r.page_id, r.text) for r in rows) == [(0, "deep"), (1, "open"), (2, "")]
    assert site_templates.extract_main_text(pages_frame(spark, ["x"]).limit(0)).count() == 0


def test_template_removal_matches_brute_force(spark):
    """Pages made of paragraphs and boxes; a box on five different pages of a host goes."""
    rng = random.Random(4)
    pages = []
    for k in range(60):
        boxes = [f"box {rng.randrange(14)}" for _ in range(rng.randrange(4))]
        pages.append((k, f"http://{'ab'[k % 2]}.org/{k}", prose(rng.randrange(50), 30), boxes))
    seen = {}
    for _, url, text, boxes in pages:
        for box in boxes:
            seen.setdefault((url[7], box), set()).add((text, tuple(boxes)))
    expected = {k: "\n".join([text, *[b for b in boxes if len(seen[url[7], b]) < 5]]) for k, url, text, boxes in pages}
    frame = spark.createDataFrame([(k, url, f"<main><p>{text}</p>{''.join(f'<div>{b}</div>' for b in boxes)}</main>")
                                   for k, url, text, boxes in pages], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_templates.extract_main_text(frame).collect()} == expected


def test_benchmark_leaks_are_removed_by_row(spark):
    item = prose(7, 40)
    rows = [(None, item, 1), (None, prose(8, 40), 2), (3, "x " + item, 3), (3, prose(9, 40), 4), (4, "Yes ", 5), (5, "yes it is", 6), (6, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(1, item), (2, "yes")], "item_id long, text string")
    assert {r.item_id for r in decontamination.without_passages(docs, bench).collect()} == {2, 4, 6, 7}


def test_negation_reaches_only_the_next_words_and_threats_need_a_target():
    grammar = toxicity.Grammar({"blorg": 4.0})
    assert grammar.text_weight("a blorg is not late") == grammar.text_weight("a blorg")
    assert grammar.text_weight("burn calories") == 0 < grammar.text_weight("i will burn you")
