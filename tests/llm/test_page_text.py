"""Main texts of pages made up for the tests, and the line alignment against plain dynamic programming."""

import random

from loanflow.llm.html_lines import page_lines
from loanflow.llm.page_text import common_lines, extract_articles

SCHEMA = "page_id bigint, url string, html string, text string, Shared string"


def texts(spark, pages):
    return {r.page_id: r.text for r in extract_articles(spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(pages)], SCHEMA)).collect()}


def test_alignment_is_as_long_as_possible():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 5, 30])) for _ in range(rng.randrange(40))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got = common_lines(a, b)
        assert len(got) == best[-1][-1] and all(a[i] == b[j] for i, j in got)
        assert all(p < q and r < s for (p, r), (q, s) in zip(got, got[1:]))


def test_long_pages_align_in_little_memory():
    a = list(range(30_000))
    b = [x if x % 7 else -x for x in a]
    assert len(common_lines(a, b)) == sum(x == y for x, y in zip(a, b))


def test_marked_articles_stay_whole(spark):
    page = ('<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar"><nav><ul><li><a href="/">Home</a></ul></nav>'
            '<!-- <article>no</article> --><div class="ad">Buy\nnow</div><article><header><h1>A &lt;b&gt; &amp;amp C</h1></header><p><b>One  two&nbsp;three<br>four<p>'
            'Five<span>six</span></p><aside>See also</aside><div class="comment-list"><p>First!</p></div><p>1 < 2</article><footer>&copy; me</footer>')
    want = "A <b> &amp C\nOne two three four\nFivesix\n1 < 2"
    other = page.replace("Five", "Other")
    got = texts(spark, [("http://a.b/1", page), ("http://a.b/1?x=1", page), ("http://a.b/2", other), (None, page), ("http://c.d/", page[: page.rindex("</article")])])
    assert got == {0: want, 1: want, 2: want.replace("Five", "Other"), 3: want, 4: want}


def test_unmarked_pages_lose_what_their_neighbours_have(spark):
    page = lambda *own: "<div>Site name</div><div>Home | News</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>All rights reserved</div>"
    pages = [(f"https://Site.example/news/{i}.html#top", page(f"Story {i}", "Same words", f"End {i}") if i % 3 else page(f"Story {i}")) for i in range(40)]
    got = texts(spark, pages + [("https://alone.example/", page("Story"))])
    assert all(got[i].split("\n")[0] == f"Story {i}" and "Home" not in got[i] and "rights" not in got[i] for i in range(40))
    assert got[40] == "Site name\nHome | News\nStory\nAll rights reserved"


def test_odd_pages(spark):
    odd = [None, "", " \n ", "no markup &amp; no end <", "<p", "<a title='x>y", "<" * 50_000, "<a \"" * 50_000, "<p>" + "word " * 400_000, "<div>" * 20_000 + "deep"]
    got = texts(spark, [(None if i % 2 else f"http://h{i}.example", h) for i, h in enumerate(odd)])
    assert [got[i] for i in range(6)] == ["", "", "", "no markup & no end <", "", ""]
    assert got[6] == "<" * 50_000 and got[7] == "" and got[8] == ("word " * 400_000).strip() and got[9] == "deep"
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_of_lines():
    assert page_lines("<form><main><p>in</main><p>out</form>x<div id='main-menu'>m</div>") == [("in", 2), ("out", 0), ("x", 1), ("m", 0)]
