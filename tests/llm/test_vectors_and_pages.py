"""Nearest neighbours against brute force, and main text of made-up pages."""

import numpy as np

from marketframe.llm import main_text, permutation_index


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    data = centres[rng.integers(0, 12, 1500)] + rng.normal(scale=0.4, size=(1500, 16))
    data[700:760] = data[700]  # copies tie
    odd = [(1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16), (1503, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    rows = permutation_index.nearest_neighbours(table, table["vec_id"] % 50 == 0).collect()
    assert max(r["vec_id"] for r in rows) < 1500
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((data - data[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], [distance[r["vec_id"]] for r in own])
        hits += len(set(best.tolist()) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 300
    few = permutation_index.nearest_neighbours(table.where("vec_id < 4"), table["vec_id"] == 0).collect()
    assert len(few) == 3
    assert permutation_index.nearest_neighbours(table.where("vec_id > 1499"), table["vec_id"] > 0).collect() == []


def test_each_vector_length_is_searched(spark):
    rows = [(i, [float(i + 1)] * (3 if i < 20 else 5)) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(table, table["vec_id"].isin(0, 39), 2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(0, 1, 1), (0, 2, 2), (39, 1, 38), (39, 2, 37)}


def test_main_text_of_an_unseen_layout(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><ul class='main-menu'><li><a href=x>Home</a></li></ul>"
            "<div class='content'><h1>Bridge &amp; road</h1><p>The new  bridge opened on Monday after two years of work.<p>Traffic moved "
            "freely, officials said.<div class='ad'>Buy now</div></div><div class='comments'><p>I think this bridge is fine and long overdue "
            "for us.</p></div><footer>&copy; 2024</footer><!-- unclosed")
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in main_text.extract_main_text(table, main_text.train_extractor(table)).collect()}
    text = "Bridge & road\n\nThe new bridge opened on Monday after two years of work.\n\nTraffic moved freely, officials said."
    assert (found[1]["text"], found[1]["n_chars"]) == (text, len(text))
    assert found[2]["text"] == found[3]["text"] == ""


def test_class_names_of_wrappers_lose_no_article(spark):
    words = "The council met on Tuesday and agreed to repair the old harbour wall before winter comes.".split()
    paragraphs = [" ".join(words[i:] + words[:i]) + "." for i in range(7)]
    links = ["Harbour plans", "Minutes of the meeting"]
    article = "<h1>Harbour wall</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "<ul>" + "".join(f"<li><a href='/x'>{t}</a></li>" for t in links) + "</ul>"
    around = ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>{}<div class='sidebar'><p>Most read today</p></div>"
              "<ol class='comment-list'><li><article class='comment'><p>I walk there every day and the wall is fine.</p></article></li></ol><footer>&copy; Town</footer>")
    plain = around.format(f"<article>{article}</article>")
    pages = [f"<html><body{names}>{plain}</body></html>" for names in ("", " class='home page'", " class='has-sidebar'", " class='ads comments footer'")]
    pages += [f"<html class='no-js menu'><body>{around.format(f'<article class={names!r}>{article}</article>')}</body></html>"
              for names in ("post category-social", "post tag-ads has-sidebar", "page")]
    pages += [f"<body><div id='page' class='{names}'>{plain}</div></body>" for names in ("layout-sidebar-right", "container with-ads")]
    pages.append(f"<body><header>Town</header><div class='sidebar-left wrapper'>{plain}</div></body>")
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = main_text.extract_main_text(table, main_text.train_extractor(table)).orderBy("page_id").collect()
    assert [r["text"] for r in found] == ["\n\n".join(["Harbour wall", *paragraphs, *links])] * len(pages)


def test_main_text_of_an_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(table, main_text.train_extractor(table)).collect() == []
