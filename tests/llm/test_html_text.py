from itertools import combinations
from time import monotonic

from hypothesis import given
from hypothesis import strategies as st

from equiscope.llm import html_text as H

WORDS = "The quick brown fox jumps over the lazy dog while every other animal sleeps in the warm sun"


def page(body, wrap="article"):
    """A made-up page with the usual parts around its text."""
    return (f"<!DOCTYPE html><html><head><title>t</title><script>if (a < b) x('</p>')</script></head><body><nav><ul>"
            f"{'<li><a href=/x>menu item</a></li>' * 8}</ul></nav><div class='cookie-banner'>We use cookies</div><{wrap}>{body}</{wrap}>"
            f"<div id=comments><p>{WORDS} says a reader</p></div><footer>All rights</footer></body></html>")


def texts(spark, pages):
    rows = spark.createDataFrame([(k, html, "old") for k, html in enumerate(pages)], "page_id int, html string, text string")
    return [r.text for r in H.with_main_text(rows).orderBy("page_id").collect()]


def test_text_without_what_stands_around_it(spark):
    body = f"<h1>Title &amp; more</h1><p>{WORDS}<br>next\n  line</p><div class='ad'>buy now</div><p>caf&eacute; &#8364;5 {WORDS}</p>"
    expected = f"Title & more\n{WORDS} next line\ncafé €5 {WORDS}"
    labelled = [page(f"<p>{WORDS}</p>" * k) for k in range(1, 6)]
    found = texts(spark, [page(body), page(body, "div"), *labelled])
    assert found[:2] == [expected, expected]  # also where no markup names the main part


def test_names_and_forms_around_the_main_part(spark):
    plain = page(f"<p>{WORDS}</p>" * 3)
    changed = [
        plain.replace("<body>", "<body class='has-sidebar'>"),
        plain.replace("<article>", "<article class='post comments-open'>"),
        plain.replace("<article>", "<div class='with sidebar'><article>").replace("</article>", "</article></div>"),
        plain.replace("<body>", "<body><form id=page action=/>").replace("</body>", "</form></body>"),
        page(f"<p>{WORDS}</p>" * 3, "div").replace("<body>", "<body><form id=page action=/>").replace("</body>", "</form></body>"),
        plain.replace("<div id=comments>", "<div id=comments><article class=comment>").replace("reader</p>", "reader</p></article>"),
        plain.replace("<footer>", f"<div class=related><article><p>{WORDS}</p></article></div><footer>"),
        plain.replace("<div id=comments>", f"<div id=comments><form>Reply</form>{f'<p>{WORDS}</p>' * 9}"),
    ]
    assert texts(spark, [*changed, plain]) == ["\n".join([WORDS] * 3)] * 9


LINKS = f"<ul>{''.join(f'<li><a href=/{k}>Some other story {k}</a></li>' for k in range(80))}</ul>"


def test_lists_of_links_without_telling_names(spark):
    labelled = [page(f"<p>{WORDS}</p>" * k) for k in range(1, 6)]
    text = f"<h1>Title</h1><p>{WORDS} <a href=/>a link</a> end</p>"
    expected = f"Title\n{WORDS} a link end"
    found = texts(spark, [f"<body><div>{LINKS}</div><div>{text}</div>{LINKS}</body>", f"<article>{text}{LINKS}{text}</article>", *labelled])
    assert found[:2] == [expected, f"{expected}\n{expected}"]


def test_elements_without_end_tags_and_sections_about_a_topic(spark):
    found = texts(spark, [
        f"<p class=notice>Old notice<p>{WORDS}",
        f"<article><ul><li class=ad>Buy<li>{WORDS}</ul></article>",
        f"<article><p>{WORDS}</p><section id=related-work><h2>Related work</h2><p>{WORDS}</p></section></article>",
        f"<article><p>{WORDS}</p><section class=related><h2>More</h2><a href=/>{WORDS}</a></section></article>",
        f"<article><p>{WORDS}</p><section class=comments><p>{WORDS}</p></section></article>"])
    assert found == [WORDS, WORDS, f"{WORDS}\nRelated work\n{WORDS}", WORDS, WORDS]


def test_learned_scores_decide():
    pages = [page(f"<p>{WORDS}</p>" * k).replace("<footer>", "<div class=rail>Weather today</div><footer>") for k in range(1, 101)]
    scores = H.learned_scores(pages)
    assert scores["a"] < scores["p"] <= 0 < scores["word"]
    unmarked = f"<body><div>{LINKS}</div><div><p>{WORDS}</p><div class=rail>{WORDS}</div></div></body>"
    assert H.main_text(unmarked, scores) == WORDS  # the name is known from the labelled pages only
    without_tags = {what: score if what == "word" else 0.0 for what, score in scores.items()}
    assert H.main_text(unmarked, without_tags) != WORDS


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_run_is_the_best_of_all(values):
    begin, end = H.best_run(values)
    assert sum(values[begin:end]) == max([0, *(sum(values[a:b]) for a, b in combinations(range(len(values) + 1), 2))])


def test_time_grows_with_the_page_only():
    begin = monotonic()
    for large in ("<p><b>x" * 200_000, "<div>" * 150_000 + "</b>" * 150_000, "<li><ul>" + "<b>" * 150_000 + "<li></li>" * 150_000):
        H.main_text(large, H.learned_scores([]))
    assert monotonic() - begin < 60  # hours if each tag looked through all open elements


def test_odd_pages(spark):
    found = texts(spark, [None, "", "<", "<p>" * 50_000, "<!-- never closed " + WORDS, f"<article><p>{WORDS}", page(f"<p>{WORDS}</p>" * 3000)])
    assert found[:5] == ["", "", "<", "", ""]
    assert found[5] == WORDS
    assert found[6] == "\n".join([WORDS] * 3000)


def test_empty_table(spark):
    assert texts(spark, [])== []
