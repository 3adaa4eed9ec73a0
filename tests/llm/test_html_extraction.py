from pyspark.sql import functions as F

from trailkit.llm import html_extraction as html
from trailkit.llm.sample_pages import labelled_pages


def texts(page):
    return [text for _, text, _ in html.blocks(page)]


def test_blocks_of_odd_markup():
    assert texts("<p>a &amp; b&nbsp; <b>c<br>d<p>e&#233;</p><!-- <p>no</p> -->f<script>var t='</p>';</script> g") == ["a & b c d", "eé", "f g"]
    assert texts('<ul><li>one<li>two <a href="x>y">link</a></ul><img alt="a > b">three<style>p{}') == ["one", "two link", "three"]
    assert texts("") == texts("<p></p><!-- open") == []
    assert texts("a < b and &am c") == ["a < b and &am c"]
    assert len(texts("<div>" * 5000 + "deep" + "<p>x" * 3000)) == 3001


def test_heads_end_where_the_content_begins():
    head = "<html><head><title>T</title><meta charset=utf-8><script>if (a<b) x = '<p>no</p>'</script><style>p{}</style>"
    for rest in ("<body><article><p>one</article>", "<article><p>one</article>", "</head><body><p>one", "</head><p>one", "one"):
        assert texts(head + rest) == ["one"]
    assert [tag for tag, _ in html.blocks(head + "<body><p>one")[0][0]] == ["page", "html", "body", "p"]
    assert texts("<head><title>T</head><body><p>one") == texts("<head><script>open</head><body><p>one") == ["one"]
    assert texts("<head>" * 50_000 + "<header>one</header>") == ["one"]


def test_pages_of_unseen_layouts_are_labelled_well():
    model = html.train(labelled_pages(300, seed=1))
    held_out = labelled_pages(200, seed=2)
    right = [a == b for page, labels in held_out for a, b in zip(html.decode(model, page), labels)]
    assert sum(right) >= 0.98 * len(right)


def test_decoding_matches_trying_every_labelling():
    model = html.train(labelled_pages(20, seed=3), epochs=2)
    page = labelled_pages(1, seed=4)[0][0][:9]
    own = html.scores(model[0], page, {})

    def worth(labels):
        steps = zip((False, *labels), labels)
        return sum(model[1][2 * a + b] for a, b in steps) + sum(s for s, b in zip(own, labels) if b)

    every = [[bool(n >> k & 1) for k in range(len(page))] for n in range(1 << len(page))]
    assert html.decode(model, page) == max(every, key=worth)


def test_main_text_of_a_table(spark):
    model = html.train(labelled_pages(200, seed=1))
    page = "<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Title</h1><p>First  part\nof it.<p>Second.</article><footer>&copy; us</footer>"
    rows = [(1, page), (1, page), (2, None), (3, ""), (None, "<nav><a href='/'>only a menu</a></nav>")]
    table = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = [r.text for r in table.withColumn("text", html.main_text(F.col("html"), model)).collect()]
    assert found == ["Title\n\nFirst part of it.\n\nSecond."] * 2 + ["", "", ""]
