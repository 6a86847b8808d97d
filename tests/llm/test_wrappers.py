import html
import re

from tidemark.llm import wrappers

PAGES = "page_id long, url string, html string, text string, host string"


def texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", "y") for i, u, h in rows], PAGES)
    return {r.page_id: r.text for r in wrappers.main_text(pages).collect()}


def test_articles_of_the_pages(spark, sf001):
    source = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = wrappers.main_text_job(spark, sf001).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", source[r.page_id], re.S)[1]
        assert r.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        assert r.n_chars == len(r.text)


def test_constant_slots_are_template_and_varying_ones_content(spark):
    # Made-up pages of one host whose boilerplate has no telling names.
    def page(i):
        extra = "<section><h2>Part</h2><p>more %d</p></section>" % i if i % 3 else ""
        return (
            f"<html><body><div><span>All about things</span></div><table><tr><td>Call us now</td></tr></table>"
            f"<div><p>Story {i} begins.<p>It <b>goes</b>\n on &amp; on {i}.</div>{extra}<center>Made by us</center></body></html>"
        )

    got = texts(spark, [(i, f"http://h.example/{i}", page(i)) for i in range(30)])
    assert "Call us now" not in got[5] and "Made by us" not in got[5]
    assert "Story 5 begins.\n\nIt goes on & on 5." in got[5] and "more 5" in got[5] and "more" not in got[6]


def test_copies_of_a_page_do_not_make_articles_template(spark):
    # Made-up host: one page many times, and other pages with five paragraphs and a recurring subheading each.
    def page(i):
        story = "".join(f"<p>Story {i}, part {k}.</p>" for k in range(5))
        return f"<body><center>Made by us</center><h1>Title {i}</h1><h2>Part {i % 3}</h2>{story}{'<blockquote>Rare</blockquote>' if i == 1 else ''}</body>"

    got = texts(spark, [(i, f"http://h.example/{i}", page(max(i - 1000, 0))) for i in range(1081)])
    for i in (5, 1001, 1080):
        k = max(i - 1000, 0)
        parts = [f"Title {k}", f"Part {k % 3}", *(f"Story {k}, part {j}." for j in range(5)), *(["Rare"] if k == 1 else [])]
        assert got[i].split("\n\n") == parts


def test_a_recurring_paragraph_beside_the_article_is_template(spark):
    # Made-up host whose notice is a paragraph like those of the article.
    rows = [(i, f"http://h.example/{i}", f"<div><p>Story {i}.</p><p>It ends {i}.</p><p>All rights reserved.</p></div>") for i in range(8)]
    assert texts(spark, rows) == {i: f"Story {i}.\n\nIt ends {i}." for i in range(8)}


def test_marked_wrappers_and_open_elements_keep_their_article():
    # Made-up pages.
    def blocks(page):
        return [text for _, text in wrappers.read_page(page)[1]]

    side = "<div class='sidebar'>Side</div>"
    assert blocks(f"<div class='layout has-sidebar'>{side}<div class='post comments-open'><p>A long story</div></div>") == ["A long story"]
    posts = "".join(f"<div class='post comments-open' id='post-{i}'>Story {i}</div>" for i in range(3))
    assert blocks(f"<form>{side}{posts}</form>") == ["Story 0", "Story 1", "Story 2"]
    assert blocks("<head><title>t</title><body><p>A story</p><ul><li class='share'>Share<li>Item<li class='share'><b>x<li>Last</ul>") == ["A story", "Item", "Last"]
    assert blocks("<div><nav>Menu<ul><li>a</div><p>A story</p>") == ["A story"]


def test_marked_parts_are_left_out(spark):
    page = """<!doctype html><head><title>t</title><style>p{}</style></head><body><header>Top</header><nav>Menu</nav>
    <div class="side-bar sidebar"><div>Side</div></div><!-- <p>no</p> --><script>"</p>" <p>x</script>
    <article><header><h1>Head&nbsp;line</h1></header><p title="a>b">One<br>two &lt;3<div>Three</div><form>Ask</form>
    <ul><li>a<li>b</ul></article><div id='comments'><p>Nice!</p></div><footer>End</footer>"""
    assert texts(spark, [(1, "http://h/1", page)]) == {1: "Head line\n\nOne two <3\n\nThree\n\na\n\nb"}


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", ""), (3, "no url", "plain  text"), (4, "http://h/", "<p>" + "word " * 60_000), (5, "http://h/", "<" * 3000), (6, "http://h/", "<div " * 3000)]
    got = texts(spark, rows + rows[2:3])
    assert got[1] == got[2] == "" and got[3] == "plain text" and got[4] == ("word " * 60_000).strip()
    assert wrappers.main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_same_trees_match_node_by_node():
    tree, _ = wrappers.read_page("<div><p>a</p><ul><li>b</ul></div>")
    assert wrappers.align(tree, tree) == [f"#{i}" for i in range(5)]
    other, _ = wrappers.read_page("<div><h2>x</h2><p>a</p><ul><li>b</ul></div>")
    slots = wrappers.align(other, tree)
    assert slots[1:2] + slots[3:] == ["#1", "#2", "#3", "#4"] and slots[2].endswith("/div/h2")


def test_deep_pages_keep_their_text():
    # Made-up pages whose elements are never closed.
    page = "<h1>Top</h1>" + "".join(f"<div>part {i}</i>" for i in range(20_000))
    tree, blocks = wrappers.read_page(page)
    assert [text for _, text in blocks] == ["Top", *(f"part {i}" for i in range(20_000))]
    assert wrappers.align(tree, tree) == [f"#{i}" for i in range(20_002)]
    slots = wrappers.align(tree, wrappers.read_page("<div><p>a</div>")[0])
    assert len(set(slots)) == 20_002 and max(map(len, slots)) <= wrappers.LONG_PATH


def test_children_match_in_order_by_size():
    tree, template = (wrappers.read_page(page)[0] for page in ("<ul><li>a</ul><div><p>b</p><h2>c</h2></div>", "<div><p>b</p><h2>c</h2></div><ul><li>a</ul>"))
    assert wrappers.align(tree, template) == ["#0", "/#page/ul", "/#page/ul/li", "#1", "#2", "#3"]
