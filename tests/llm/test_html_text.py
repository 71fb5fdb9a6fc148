from valuelens.llm.html_text import extracted, main_text

# invented pages
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy now, cheap, today.</div>
<article><h1>A &amp; B</h1><p><b>First,  part.<br><p>Second&nbsp;part, of <a href="x">it</a>.</p><p>Of.</p>
<div class="reader-comments"><p>I disagree, strongly, with all of this.</p></div><form><p>Sign up</p></form></article>
<aside>Side</aside><footer>&copy; 2024</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B First, part. Second part, of it. Of."


def test_no_article_element():
    page = ("<body><div id=menu><a href=1>One</a> <a href=2>Two</a></div><div><h2>Title</h2><div class=text>"
            + "<p>Some words, and others, in a row.</p>" * 3 + "</div></div><div class='sidebar'><p>Other, things, here, too.</p></div>")
    assert main_text(page) == "Title " + " ".join(["Some words, and others, in a row."] * 3)


def test_labels_of_wrappers():
    text = "Some words, and others, in a row."
    for label in ("content no-sidebar", "has-sidebar", "widget", "comments-off", "content-sidebar-wrap"):
        for tag in ("article", "div"):
            page = f'<nav>Menu</nav><div class="{label}"><{tag}><p>{text}</p></{tag}><div class="sidebar-left"><p>Other things.</p></div></div>'
            assert main_text(page) == text
    assert main_text(f"<form id=page><main><p>{text}</p></main></form><footer><p>End</p></footer>") == text
    assert main_text(f"<div><p>{text}</p></div><div id=comments><p>{text * 9}</p></div>") == text


def test_short_sections_without_article_element():
    long = "<p>Some words, and others, in a row, one, two, three.</p>" * 9
    rest = "<section><p>Short end.</p></section><ul><li>One</li><li>Two</li></ul><blockquote>Quoted.</blockquote>Bare <b>text</b>."
    links = "<div><ul><li><a href=1>Other page</a></li><li><a href=2>And another</a></li></ul></div>"
    text = main_text(f"<body><div><h1><a href=0>Title</a></h1><section>{long}</section>{rest}{links}</div></body>")
    assert text.startswith("Title Some words") and text.endswith("three. Short end. One Two Quoted. Bare text.")


def test_parts_in_wrappers_of_their_own():
    part = lambda n: "<div><div>" + "<p>Some words, and others, in a row.</p>" * n + "</div></div>"
    links = "<div><ul><li><a href=1>Other page</a></li><li><a href=2>And another</a></li></ul></div>"
    page = f"<body><div><a href=0>Home</a></div><div>{part(10)}{part(2)}<div><ul><li>Last</li></ul></div></div>{links}<div>All rights reserved</div></body>"
    assert main_text(page) == " ".join(["Some words, and others, in a row."] * 12 + ["Last"])


def test_formulas_are_text():
    formula = "<math><semantics><mi>x</mi><annotation encoding='application/x-tex'>x_1</annotation></semantics></math>"
    assert main_text(f"<article><p>Sum {formula} is.</p></article>") == "Sum x is."


def test_empty_table(spark):
    assert extracted(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_broken_and_odd_markup():
    assert main_text("") == "" == main_text("<html><body></body>") == main_text("<nav>a</nav>")
    assert main_text("plain text, no tags &am") == "plain text, no tags &am"
    assert main_text("<article><p>cut off &amp") == "cut off &"
    assert main_text("<article><p>cut off</p><p class=\"x") == "cut off"
    assert main_text("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert main_text("<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul>") == "a b c x y"


def test_table_with_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "t"), (2, "u", PAGE, None), (2, "u", PAGE, None), (None, "v", "", "")]
    got = extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in got] == [(1, None, 0), (2, "u", 42), (2, "u", 42), (None, "v", 0)]
