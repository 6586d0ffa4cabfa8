"""Main text of built pages."""

import time

from motorlens.llm.main_text import extract_main_text, main_text

LONG = "This is the first paragraph of the article and it is long enough to be decided on its own."

# Made-up page with every kind of furniture around and inside an article.
PAGE = f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use
cookies and that is a long notice for the reader of this page.</div><!-- <p>hidden</p> --><article>
<h1>Short &amp; sweet</h1><p>{LONG}<p>Two<br>lines &lt;b&gt;&nbsp;here</p><aside>See also</aside>
<form><p>Your name</p></form><div id="comments"><p>I am the first and this is the best comment of all.</p></div>
</article><div class="sidebar">{LONG}</div><footer>&copy; 2024</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == f"Short & sweet\n{LONG}\nTwo lines <b> here"


def test_undecided_blocks_follow_their_neighbours_without_an_article():
    page = f"<div><a href=x>one</a> <a href=y>two</a></div><p>Note</p><h2>Title</h2><p>{LONG}</p><p>End.</p>"
    assert main_text(page).split("\n")[-3:] == ["Title", LONG, "End."]
    assert "one" not in main_text(page)


def test_any_language_without_an_article_element():
    # Made-up paragraphs; none of these languages has a list of stop words.
    polish = ("Wczoraj wieczorem mieszkańcy miasteczka spotkali się przed ratuszem, żeby wspólnie obejrzeć "
              "odnowiony zegar, który po wielu latach znowu wybija pełne godziny.")
    middle = "Burmistrz podziękował zegarmistrzom, którzy pracowali przez całą zimę."
    japanese = "昨日の夕方、町の人々は市役所の前に集まり、長い年月を経て再び時を告げるようになった時計を一緒に眺めました。"
    english = ("Yesterday evening several hundred residents gathered outside city hall, watching restored "
               "clockwork strike twelve after decades without sound.")
    for text in (polish, middle, japanese, english):
        page = f"<div><a href=x>one</a> <a href=y>two</a></div><div><p>{text}</p></div>"
        assert main_text(page) == text


def test_wrappers_named_like_furniture():
    # Made-up pages: the same article in wrappers that only look like furniture.
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    want = f"{LONG}\n{LONG}"
    around = ('<div class="site has-sidebar">', "<div class=no-sidebar>", '<div class="elementor-widget">',
              "<form action=/>", '<div id="menu-page">', '<div class="modal">')
    side = '<div class="sidebar"><p>This is a teaser for another story that is not in the article at all.</p></div>'
    for start in around:
        end = "</form>" if start.startswith("<form") else "</div>"
        for inner in (body, f"<main>{body}</main>", f"<article>{body}</article>"):
            assert main_text(f"{start}{inner}{side}{end}") == want, (start, inner)
    # Each paragraph in a widget of its own.
    assert main_text(f"<div class=elementor-widget><p>{LONG}</p></div>" * 2 + side) == want


def test_comments_longer_than_the_article_are_furniture():
    # Made-up comments.
    comments = f"<div id=comments>{f'<article><p>{LONG} I think.</p></article>' * 9}</div>"
    for start, end in (("<div>", "</div>"), ("<article>", "</article>"), ("<div class=widget><article>", "</article></div>")):
        assert main_text(f"{start}<p>{LONG}</p>{end}{comments}") == LONG


def test_names_that_come_from_headings_inside_an_article():
    # Made-up article; its headings and sections are named after what they are about.
    body = (f'<h2 id="related-work">Related work</h2><p>{LONG}</p><h2 id="search">Search</h2><p>{LONG}</p>'
            f'<div class="social-history"><h3>Social history</h3><p>{LONG}</p></div>')
    page = f'<article>{body}<div class="share-buttons"><p>{LONG}</p></div><div class="related-posts">{LONG}</div></article>'
    assert main_text(page) == f"Related work\n{LONG}\nSearch\n{LONG}\nSocial history\n{LONG}"


def test_headline_right_after_a_menu():
    menu = "<ul><li><a href=x>one</a></li><li><a href=y>two</a></li></ul>"
    assert main_text(f"{menu}<h1>Title</h1><p>{LONG}</p><h3>More</h3>{menu}") == f"Title\n{LONG}"
    assert main_text(f"{menu}<h1>Title</h1><h2>Below it</h2><p>{LONG}</p>") == f"Title\nBelow it\n{LONG}"


def test_unclosed_tags_take_no_longer():
    start = time.perf_counter()
    assert main_text(f"<p>{LONG}" + "<b>" * 100_000 + "</i>" * 100_000 + "<p>x</p>" * 1000) .startswith(LONG)
    assert time.perf_counter() - start < 5


def test_rows_with_missing_values_and_extra_columns(spark):
    rows = [(1, "u", PAGE, "x"), (None, None, None, None), (2, "v", "", "y"), (2, "v", "", "y"),
            (3, "w", "<article>" + "<p>a b</p>" * 5000 + "</article>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = sorted((r.page_id or 0, r.n_chars) for r in got.collect())
    assert found == [(0, 0), (1, len(main_text(PAGE))), (2, 0), (2, 0), (3, 4 * 5000 - 1)]
    assert extract_main_text(pages.limit(0)).count() == 0
