"""Benchmark passages, toxicity, page text and surrogates on small invented rows."""

from __future__ import annotations

import random
import time

from churnscope.llm import contamination, page_text, surrogates, toxicity


def test_benchmark_passages_are_found(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    items = [(i, words(20 + i)) for i in range(8)] + [(8, "short one"), (9, None)]
    changed = items[5][1].split()
    changed[0] = "changed"
    texts = [words(50), f"{words(30)} {items[2][1].upper()}\n{words(5)}", " ".join(changed), items[4][1][: len(items[4][1]) // 2], "a short one here", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {(1, 2), (2, 5)}
    assert (got[1, 2]["first_word"], got[1, 2]["similarity"]) == (30, 1.0) and 0.8 <= got[2, 5]["similarity"] < 1
    assert contamination.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert contamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_toxic_texts_are_scored_by_the_learned_lexicon(spark):
    """The insults below are made-up words."""
    rng = random.Random(2)
    plain = lambda: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}t" for _ in range(40))
    rows = [(i, f"{plain()} {'zarkling' if i % 5 == 0 else 'fine'} {plain()}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels, exceptions=("zarkling brook",))
    new = [(1, f"{plain()} Z4RKLІNG {plain()}", "a"), (2, plain(), "a"), (3, "a zarkling brook", "a"), (4, None, "a"), (5, "", "a"), (5, "", "a")]
    fresh = spark.createDataFrame(new, "doc_id long, text string, weight string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(fresh, lexicon).collect()}
    assert scores[1] >= toxicity.REJECTED and not any(scores[i] for i in (2, 3, 4, 5))
    assert sorted(r["doc_id"] for r in toxicity.without_toxic(fresh, lexicon).collect()) == [2, 3, 4, 5, 5]
    assert toxicity.learn_lexicon(docs.limit(0), labels).weights == {}


def test_site_templates_are_removed(spark):
    """Pages with a template that no class name gives away, broken markup and shared paragraphs."""
    page = lambda i: (
        f"<html><head><title>T{i}</title><script>var x='<p>';</script></head><body><div><p>Our site since 1999</p></div><nav>Menu</nav>"
        f"<article><h1>Title&nbsp;{i}</h1><p><b>First &amp; &lt;best&gt;<br>line {i}<p>Shared \n paragraph</p></article><div class='comments'>Nice!</div>"
    )
    rows = [(i, f"https://a.example/{i}", page(i), "x") for i in range(6)] + [(6, "https://b.example/1", page(6), "x"), (7, None, None, "x"), (7, "", "plain <3 text", "x")]
    got = page_text.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    texts = sorted((r["page_id"], r["text"]) for r in got)
    own = lambda i: f"Title {i}\nFirst & <best> line {i}\nShared paragraph"
    assert texts == [*((i, own(i)) for i in range(6)), (6, f"Our site since 1999\n{own(6)}"), (7, ""), (7, "plain <3 text")]


def test_wrappers_of_the_article_stay():
    article = "<article><div class='article-header'><h1>Headline</h1></div><div class='header'>By us</div><p>Text</p><div class='comments'>Nice!</div></article>"
    for wrapper in ("div class='content has-sidebar'", "div class='no-comments'", "div id=sidebar", "div role='side'", "form"):
        page = f"<body><div class='header'>Site</div><{wrapper}>{article}</{wrapper.split()[0]}><div class='sidebar'>More</div>"
        assert page_text.main_text(page) == "Headline\nBy us\nText"


def test_blocks_that_few_pages_of_a_large_host_share_stay(spark):
    """Pages without an article element: all have the same first line, six of forty the same heading and paragraph."""
    shared = "<h2>Opening hours</h2><p>Ask at the desk.</p>"
    page = lambda i: f"<body><div>All about our town</div><h1>Place {i}</h1>{shared if i < 6 else ''}<p>Own text {i}</p>"
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(40)]
    got = page_text.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    own = lambda i: f"Place {i}\n" + ("Opening hours\nAsk at the desk.\n" if i < 6 else "") + f"Own text {i}"
    assert {r["page_id"]: r["text"] for r in got} == {i: own(i) for i in range(40)}


def test_menus_with_other_words_on_each_page_are_templates(spark):
    """No name or tag says what the menu is, and it has from two to four links."""
    def page(i):
        links = "".join(f"<li><a href='/{i}/{j}'>Town {i * j}</a>" for j in range(2 + i % 3))
        return f"<body><div class=x1><ul>{links}</ul></div><h1>Place {i}</h1><p>Own text {i}, <a href=/a>one</a> link</p>"

    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)]
    got = page_text.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Place {i}\nOwn text {i}, one link" for i in range(12)}


def test_broken_and_deep_pages_take_linear_time():
    n = 100_000
    odd = ["<b " * n, "<" + "b" * n * 5, "<!" * n, "<b x='" * n, "<i>" * n + "</b>" * n, "<i>" * n + "<hr>" * n, "<article></article><div>" * n, "<div>" * n + "deep"]
    start = time.process_time()
    for page in odd:
        page_text.subtree_hashes(page)
        page_text.main_text(page, frozenset([1]))
    assert time.process_time() - start < 60
    assert page_text.main_text(odd[-1]) == "deep"
    assert page_text.main_text("<p title=\"open>Text</p><p>more") == "Text\nmore"


def test_surrogates_keep_kind_format_and_identity(spark):
    """All people, numbers and addresses here are made up for the test."""
    rows = [
        (1, "Write to ann.lee@mail.example.com or call +1 (216) 555-1810, Mrs. Anna Kowalska. Card 4799134681044206.", "x"),
        (2, "ANN.LEE@mail.example.com; +1 216-555-1810; Frau Kowalska; 4799-1346-8104-4206; 192.168.10.7; г-жа Анна Петрова", "x"),
        (3, "bob@mail.example.com password=e3b3ed3cc8548923 nothing else", "x"), (4, None, "x"), (5, "", "x"), (6, "Plain text, 12 words.", "x"),
    ]
    got = {r["doc_id"]: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string, kind string"), "key").collect()}
    assert [got[i]["n_entities"] for i in range(1, 7)] == [4, 6, 2, 0, 0, 0]
    assert got[4]["text"] is None and got[5]["text"] == "" and got[6]["text"] == rows[5][1]
    one, two = got[1]["text"], got[2]["text"]
    for secret in ("ann.lee", "Kowalska", "555", "4799134681044206", "192.168.10.7", "Петрова", "Анна"):
        assert secret not in one + two
    mail, card, name = one.split()[2], one.split()[-1][:-1], one.split(". Card")[0].split()[-1]
    assert mail.lower() in two.lower() and name in two and card in two.replace("-", "")
    assert sum(sum(divmod(int(d) * (1 + (i % 2)), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert all(0 < int(part) < 256 for part in two.split("; ")[4].split("."))


def test_untitled_mentions_of_a_found_name_are_replaced(spark):
    """All people here are made up for the test."""
    rows = [(1, "Kowalska's day: Mrs. Anna Kowalska wrote. Kowalska said, and KOWALSKA left. Anna Kowalska (Anna) met Peter."), (2, "Kowalska stays, Mr. O'Hara's dog too; O'Hara barks.")]
    got = {r["doc_id"]: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    given, surname = got[1]["text"].split("Mrs. ")[1].split()[:2]
    assert not {given, surname} & {"Anna", "Kowalska"}
    assert got[1]["text"] == rows[0][1].replace("Kowalska", surname).replace("KOWALSKA", surname.upper()).replace("Anna", given)
    other = got[2]["text"].split("Mr. ")[1].split("'s")[0]
    assert got[2]["text"] == f"Kowalska stays, Mr. {other}'s dog too; {other} barks." and other != "O'Hara"
    assert (got[1]["n_entities"], got[2]["n_entities"]) == (6, 2)


def test_a_full_format_still_gives_distinct_surrogates(spark):
    """All made-up addresses of single digits are real, so none of them is free."""
    digits = range(10)
    addresses = [("ip", f"{a}.{b}.{c}.{d}") for a in digits for b in digits for c in digits for d in digits]
    mails = [("email", f"{a}@{b}.de") for a in "abcdefghijklmnopqrstuvwxyz0123456789" for b in "abcdefghijklmnopqrstuvwxyz0123456789"]
    real = {plain for _, plain in addresses + mails}
    made = surrogates.surrogate_table(spark.createDataFrame(addresses + mails, "kind string, plain string"), "key").collect()
    assert {r["plain"] for r in made} == real and len(made) == len(real)
    assert len({r["surrogate"] for r in made}) == len(made) and not real & {r["surrogate"] for r in made}
    assert all(0 < int(part) < 256 for r in made if r["kind"] == "ip" for part in r["surrogate"].split("."))
