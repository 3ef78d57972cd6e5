import time

from docharvest.llm.main_text import block_classifier, extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site title</title><style>p > a {}</style></head><body>
<header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a><li><a href=/b>Other</a></ul></nav>
<div class="cookie-notice">We use cookies, as every site does, and tell you so at great length each time.</div>
<article><h2>A &quot;title&quot;</h2><script>var x = "<p>no</p>";</script>
<p>First   paragraph<br>with a <a title="a > b" href="x">link</a> &amp; &eacute;t&eacute;.<p>Yes.
<aside>Read more of our fine articles about things.</aside><blockquote>Quoted <b>text</blockquote>
<form>Sign up <input><button>Go</button></form><div id="comments"><p>I do not agree with any of this at all!</p></div>
</article><div class="sidebar">More</div><!-- <p>gone</p> --><footer>&copy; Us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == '"title"'.join(["A ", "\n\nFirst paragraph with a link & été.\n\nYes.\n\nQuoted text"])


def test_page_without_article_element():
    text = "This paragraph has a good number of words, as the paragraphs of articles tend to have, and no link."
    menu = "<div><a href=a>One</a></div><div><a href=b>Two</a></div>"
    assert main_text(f"{menu}<h1>A title</h1><p>{text}<p>{text}{menu}") == f"A title\n\n{text}\n\n{text}"


def test_names_of_elements_around_the_article_do_not_count():
    text = "This paragraph has a good number of words, as the paragraphs of articles tend to have, and no link."
    menu = '<div class="menu"><a href=a>One</a></div><div class="cookie-notice">We use cookies on this site.</div>'
    for inner in (f"<h1>A title</h1><p>{text}<p>{text}", f"<article><h1>A title</h1><p>{text}<p>{text}</article>"):
        for page in (
            f'<body class="has-sidebar">{menu}{inner}</body>',
            f'<body>{menu}<div class="content with-menu">{inner}</div></body>',
            f'<body><form action="/">{menu}{inner}</form></body>',
        ):
            assert main_text(page) == f"A title\n\n{text}\n\n{text}"


def test_text_beside_teasers_in_article_elements():
    text = "This paragraph has a good number of words, as the paragraphs of articles tend to have, and no link."
    cards = "".join(f"<article><a href={i}>Another story of the day</a></article>" for i in range(4))
    assert main_text(f"<body><h1>A title</h1><p>{text}<p>{text}{cards}</body>") == f"A title\n\n{text}\n\n{text}"


TEXT = "This paragraph has a good number of words, as the paragraphs of articles tend to have, and no link."


def test_paragraphs_beside_lines_of_links_stay():
    links = "<p><a href=a>One story</a> <a href=b>Another story</a></p>"
    start = f"<h1>A title</h1><p>{TEXT}<p>{TEXT}"
    for words in (1, 3, 30):
        long = " ".join([TEXT] * words)
        assert main_text(f"{start}{links}<p>{long}") == f"A title\n\n{TEXT}\n\n{TEXT}\n\n{long}"
        assert main_text(f"{start}{links}<p>{long}</p>{links}") == f"A title\n\n{TEXT}\n\n{TEXT}\n\n{long}"


def test_short_paragraphs_between_links_stay_in_an_article():
    links = "<p><a href=a>One story</a></p>"
    assert main_text(f"<article><p>{TEXT}{links}<p>A short note.</p>{links}</article>").split("\n\n") == [
        TEXT, "One story", "A short note.", "One story"
    ]


def test_names_that_only_hold_a_word_for_a_part_do_not_count():
    for name in ("share-price", "related-work", "form-factor", "searchParty", "ad-hoc"):
        for element in ("p", "section"):
            inner = f'<{element} class="{name}">{TEXT}</{element}>'
            assert main_text(f"<article><h1>A title</h1>{inner}<p>{TEXT}</article>") == f"A title\n\n{TEXT}\n\n{TEXT}"
    for name in ("share-buttons", "related articles", "relatedPosts", "comment-list", "ad-slot", "cookie-notice", "x-sidebar"):
        assert main_text(f'<article><p>{TEXT}<section class="{name}">{TEXT}</section></article>') == TEXT


def test_the_tree_asks_for_the_words_of_a_block():
    def columns(tree):
        return {tree.column} | columns(tree.below) | columns(tree.above) if tree.below else set()

    assert 0 in columns(block_classifier())


def test_unclosed_tags_take_no_longer_than_others():
    started = time.monotonic()
    for tag in ("<a ", '<a href="x" ', "<!-- ", "<p"):
        main_text(f"<p>{TEXT}</p>" + tag * (1_000_000 // len(tag)))
    assert time.monotonic() - started < 4


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (3, "u", "<p"), (None, "u", "<nav>x</nav>"), (4, "u", "<article>" + "<p>a b" * 20_000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 2), (3, 2), (4, 20_000 * 5 - 2)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
