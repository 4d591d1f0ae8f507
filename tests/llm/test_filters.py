"""License scans, personal data, quality rules, mixing, page texts and code search on made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hamming, licenses, main_text, mixing, personal_data, quality
from riskloom.llm.queries import vocabulary


MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
              "the Software, and to permit persons to whom the Software is furnished to do so")
MIT_KEEP = (", subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.\n\n")
MIT_AS_IS = ("THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
             "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
             "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
             "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
MIT_REST = MIT_RIGHTS + MIT_KEEP + MIT_AS_IS


def test_licenses_with_the_same_opening_are_told_apart():
    opening = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
               "files (the 'Software'), to deal in the Software without restriction")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    isc_as_is = ("THE SOFTWARE IS PROVIDED 'AS IS' AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                 "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
                 "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
                 "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
    kept = ", provided that the above copyright notice and this permission notice appear in all copies. "
    texts = {opening + MIT_REST: "mit", opening + MIT_RIGHTS + ". " + MIT_AS_IS: "mit-0",
             opening + MIT_RIGHTS + MIT_KEEP + "The Software shall be used for Good, not Evil. " + MIT_AS_IS: "json",
             isc + kept + isc_as_is: "isc", isc + ". " + isc_as_is: "0bsd",
             opening: "", isc: "", opening + MIT_REST.replace("sublicense", "never sublicense"): "",
             opening + MIT_REST.replace("NONINFRINGEMENT", "NON-INFRINGEMENT"): "mit", opening + MIT_REST.replace("NONINFRINGEMENT", "PEACE"): ""}
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    assert [scanner.scan(text)[5] for text in texts] == list(texts.values())


def test_license_labels(spark):
    mit = ("Copyright (c) 2020 Some Body\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the 'Software'), to deal in the Software without restriction" + MIT_REST)
    texts = ["Released under the MIT License. under the mit license", mit, mit.replace("free of charge", "for money"),
             "cc-by-nc 4.0", "Apache License, Version 2.0", None, "", "mit sich und der welt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("labels", F.lit(1))
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (2, 1, 5, "mit")
    assert [found[i].labels for i in range(1, 8)] == ["mit", "", "cc-by-nc", "apache-2", "", "", ""]
    assert found[5].first_word is None and found[5].n_words == 0


@pytest.mark.parametrize("text, label", [
    ("under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("under the terms of the GNU General Public License version 2 as published by the Free Software Foundation", "gpl"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lgpl"),
    ("under the terms of the GNU Library General Public License as published by the Free Software Foundation", "lgpl"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "agpl"),
    ("under the terms of the GNU Simple General Public License as published by the Free Software Foundation", ""),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mpl-2"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
    ("licensed under a Creative Commons Attribution-ShareAlike License", "cc-by-sa"),
    ("licensed under the Creative Commons Attribution-NoDerivs 2.5 License", "cc-by-nd"),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 United States License", "cc-by-nc-sa"),
    ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("licensed under CC BY-SA 4.0", "cc-by-sa"), ("licensed under CC BY 4.0", "cc-by"), ("licensed under CC BY-ND-XX 4.0", "")])
def test_related_licenses_are_told_apart(text, label):
    assert licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES).scan(f"This work is {text}, see below.")[5] == label


def test_phrase_places_equal_a_plain_count(spark):
    draw = np.random.default_rng(8)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "NC", "under the mit license", "CC-BY-NC", "é", "\u0001"]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choice(parts, draw.integers(0, 60))) for _ in range(300)] + [" ".join(parts * 20_000), None]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), texts[row.doc_id] or ""))
        at = {label: [i for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()] for phrase, label in (
            ("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))}
        places = sorted(sum(at.values(), []))
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(label for label in at if at[label]))
    assert found.where("false").count() == 0 and licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict(text):
    """The strict patterns in plain Python."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if {"email": True, "ip": all(int(p) < 256 for p in match.group().split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for *_, span in sorted(found))


def test_strict_spans_and_redaction(spark):
    texts = ["mail a.b@c.de_f@g.hi now", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.255", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "🙂 call +1 (555) 555-0100 or +49", "\u0001x@y.zz\u0001", None, "", "1" * 5000, "a." * 3000 + "@b.c", "4111-1111-1111-1111 4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("strict", F.lit(0))
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i].base == strict(text or ""), text
        assert sum(found[i][f"n_{kind}"] for kind in personal_data.KINDS) == len([s for s in found[i].base.split(",") if s])
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[3] == "🙂 call [PHONE] or +49" and clean[5] is None and clean[6] == ""


def test_long_logs_are_read_whole(spark):
    # made-up log lines; 20,000 matches in one text, and the same text in short documents
    lines = [f"{i} GET /page from 10.{i % 256}.7.{i % 200} by käthe{i}@mail.example.org, +49 30 {1000000 + i} ok\n" for i in range(7000)]
    docs = spark.createDataFrame([(-1, "".join(lines)), *enumerate(lines)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    whole = found.pop(-1)
    for kind in personal_data.KINDS:
        assert whole[f"n_{kind}"] == sum(r[f"n_{kind}"] for r in found.values())
    assert whole.n_ip == whole.n_email == 7000
    at, expected = 0, []
    for i, line in enumerate(lines):
        for span in found[i].base.split(","):
            kind, start, end = span.split(":")
            expected.append(f"{kind}:{at + int(start)}:{at + int(end)}")
        at += len(line)
    assert whole.base == ",".join(expected)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[-1] == "".join(clean[i] for i in range(len(lines)))


def test_boosted_trees_find_what_strict_patterns_miss(spark):
    """Held-out accuracy: numbers without the country's sign, after training on ones with it."""
    rows = []
    for i in range(3000):
        number = f"({100 + i % 900}) 555-{1000 + i * 7 % 9000}"
        rows.append((i, [f"please call +1 {number} today", f"please call {number} today", f"order {10_000_000 + i * 997} was sent", "no number"][min(i % 10, 3) if i % 10 != 1 or i > 2900 else 0]))
        rows.append((100_000 + i, f"item {10_000_000 + i * 991} in stock"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert personal_data.train_judge(docs) is not None
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert not any(found[i] for i in found if i >= 100_000), "plain numbers are left alone"
    loose = [i for i in range(2901, 3000) if i % 10 == 1]
    assert all(found[i] == "phone:12:26" for i in loose), "numbers without the country's sign are found"


def test_loosely_written_data_is_found_in_a_small_corpus(spark):
    """The numbers and addresses are made up for this test."""
    personal = {"reach us on (555) 123-4567 today": "phone:12:26", "name (at) host (dot) com": "email:0:24",
                "you can write to jane.roe [at] mail.example [dot] org": "email:17:53", "ring 030 1234 5678 after six": "phone:5:18",
                "her phone: 5551234567": "phone:11:21", "paid with 4111.1111.1111.1111 again": "card:10:29"}
    harmless = ["born 1987-03-12 in town", "order 5551234567 was sent", "from 1990-1995 on", "ISBN 978-3-16-148410-0", "pi is 3.14159265",
                "12 345 678 people", "3 @ 4.50 each", "card 4111.1111.1111.1112"]
    docs = spark.createDataFrame(list(enumerate([*personal, *harmless])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in sorted(found)] == [*personal.values(), *[""] * len(harmless)]


def test_quality_counts_and_verdicts(spark):
    text = "a b c d e f\n#x a b c d e\n\n#x a b c d e\n"
    words = text.split()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    assert quality.count_words(text) == (18, 20, 2, 1, len(repeated))
    assert quality.count_words("") == (0, 0, 0, 0, 0)
    good = "the people of the town met in the old hall and spoke about water number {} until late that night while rain fell on roofs and streets " \
           "nobody left before the last word was said about plan {}"
    rows = [(i, good.format(i, i * 7), "en", 0) for i in range(80)]
    rows += [(100, " ".join(f"{a}#|%" for a in "qxzjkvwyqhgf"), "en", 0), (101, None, None, 0), (102, "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    kept = quality.keep_good_documents(docs, vocabulary("piece_bpe_32k.model"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), source) for i, source in enumerate((["a"] * 6 + ["b", "b", None, "c"]) * 300)]
    rows += [(None, "one", "a"), (5, "", "a"), (6, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for chunk in (4096, 16):
        mixed = mixing.mix_sources(docs) if chunk == 4096 else None
        if chunk == 4096:
            found = mixed.collect()
            assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))
            for source in ("a", "b", "c", None):
                own = [r for r in found if r.source == source]
                assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 50
                assert own[0].target <= 3 * own[0].source_size + 1e-6
                assert all(r.taken <= 3 * r["size"] for r in own)
            assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r["size"] for r in found))
        else:
            units = spark.range(1000).selectExpr("'s' source", "id doc_id", "id % 9 + 1 size", "1000L n_docs", "0.3D fraction")
            rounded = mixing.round_copies(units, 1000, chunk=chunk).collect()
            assert len(rounded) == 1000 and abs(sum(r.extra for r in rounded) - 300) <= 1
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>x</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><div class="story s{0}"><h1>Title &amp; {0}</h1><p>First <b>bold
      text</b> of a long story that goes on.<p>Second&nbsp;part<br>goes on<div class=ad>Buy</div></div>
      <div id="comments"><p>{1}</p></div><footer>(c)</footer>"""
    rows = [(i, "https://Site.example:80/a", page.format(i, "A very long comment. " * 50)) for i in range(5)]
    rows += [(9, None, None), (10, "https://site.example/b", ""), (11, "x", "plain < text")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit(1))
    found = {r.page_id: r.text for r in main_text.extract_main_text(docs).collect()}
    assert found[3] == "Title & 3\n\nFirst bold text of a long story that goes on.\n\nSecond part goes on"
    assert (found[9], found[10], found[11]) == ("", "", "plain < text")


def test_nearest_codes_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(700, 40))
    vectors[100:130] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(hamming, "INDEX_BLOCK", 200)
    monkeypatch.setattr(hamming, "QUERY_BLOCK", 5)
    found: dict = {}
    for r in hamming.nearest_codes(table, F.col("id") % 50 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.neighbour_id, r.distance))
    bits = vectors > 0
    for query in range(0, 700, 50):
        far = (bits != bits[query]).sum(axis=1)
        assert found.pop(query) == [(i, far[i]) for i in np.lexsort((np.arange(700), far)) if i != query][:7]
    assert not found


def test_quality_groups_texts_without_a_language_by_script(spark):
    rows = [("en", "Привет"), (None, "12 Привет"), ("", "hello"), (None, "שלום"), (None, "漢字"), (None, "한글"), (None, "123"), (None, None)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    groups = [row[0] for row in docs.select(quality.peer_group(F.col("lang"), F.col("text"), F.lit(8))).collect()]
    assert groups == ["en/3", "Cyrillic/3", "Latin/3", "Hebrew/3", "Han/3", "Hangul/3", "other/3", "other/3"]


def test_quality_verdicts_do_not_depend_on_the_other_documents(spark):
    """The junk is made up for this test: random letters, and Russian text decoded in the wrong encoding."""
    random = np.random.default_rng(5)
    noise = [" ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 12)) for _ in range(40)) for _ in range(60)]
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью"
    clean = ("All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience "
             "and should act towards one another in a spirit of brotherhood.")
    rows = [(i, text, "en") for i, text in enumerate(noise)] + [
        (100, clean, "en"), (101, russian, "ru"), (102, russian.encode("cp1251").decode("latin-1"), "ru"), (103, clean, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = vocabulary("piece_bpe_32k.model")
    assert sorted(r.doc_id for r in quality.keep_good_documents(docs, model).collect()) == [100, 101, 103]


def test_quality_rules_judge_single_documents_of_rare_languages(spark):
    """The hexadecimal text is made up for this test."""
    greek = "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα"
    junk = " ".join(f"{7 ** (40 + i):032x}" for i in range(12))
    docs = spark.createDataFrame([(1, greek, "el"), (2, junk, "el"), (3, junk, "is")], "doc_id long, text string, lang string")
    model = vocabulary("piece_bpe_32k.model")
    assert [r.doc_id for r in quality.keep_good_documents(docs, model).collect()] == [1]
    assert not quality.keep_good_documents(docs.where("doc_id = 2"), model).collect()


@pytest.mark.parametrize("opening, closing", [
    ("<div id='content' class='has-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"),
    ("<main class='with-header'>", "</main>"), ("<div class='widget'><div>", "</div></div>"), ("<form id='page'>", "</form>"),
    ("<div class='content-sidebar-wrap'><article>", "</article></div>")])
def test_page_text_in_containers_named_like_boiler_plate(opening, closing):
    story = "The river rose in the night and by the morning the lower town stood under water. " * 8
    page = main_text.Page(f"""<body><div class="menu">Home News Sport</div>{opening}<h1>Flood</h1><p>{story}</p>
        <div class="share">Share this</div>{closing}<div class="sidebar"><p>Other stories of the day</p></div><p>(c) 2020</p>""")
    assert page.main_text(None) == f"Flood\n\n{story.strip()}"


STORY = "The river rose in the night and by the morning the lower town stood under water. " * 8


@pytest.mark.parametrize("page, title", [
    # a neighbouring box of links, with a title before the text
    ("<div><h1>Flood</h1><div class='body'><p>{}</p></div><div class='more'><b>Most read</b><ul><li><a href=1>One thing</a><li><a href=2>Two things</a>"
     "<li><a href=3>Three things</a></ul></div></div>", "Flood"),
    # controls outside forms, also in running text
    ("<div><select><option>A<option>B</select><p>{}<button><b>Share</b> now</button></p><label>Name</label></div>", None),
    # the article's own header next to the page's
    ("<header><h1>The Daily</h1></header><article><header class='entry-header'><h1>Flood</h1><span>by A. Writer</span></header><p>{}</p></article>", "Flood"),
    ("<article><div class='post-header'><h2>Flood</h2></div><p>{}</p><div id=comments><h2>Comments</h2><p>Me too.</p></div></article>", "Flood")])
def test_page_text_without_what_surrounds_it(page, title):
    text = main_text.Page(f"<body><nav>Home</nav>{page.format(STORY)}<p>(c) 2020").main_text(None)
    assert text == "\n\n".join(filter(None, [title, STORY.strip()]))


def test_page_text_of_long_and_deep_pages():
    """Unclosed cells end where the next begins; a path to each of the nested containers would not fit in memory."""
    cells = "<table><tr>" + "".join(f"<td>cell {i}" for i in range(30_000)) + "</table>"
    page = main_text.Page(cells)
    assert len(page.main_text(None).split("\n\n")) == 30_000 and page.path(30_000) == "table/td"
    deep = main_text.Page("<div class='some-name'></section>" * 30_000 + f"<p>{STORY}")
    assert deep.main_text(deep.path(deep.best()[0])) == STORY.strip()


def test_page_text_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).collect() == []
