from __future__ import annotations

import itertools

import numpy as np

from tessera.llm.html_text import Page, labelled_pages, main_texts, messages, train


def test_media_without_an_end_stop_with_the_element_that_holds_them():
    page = Page("<div><video src='a'>skipped</div><p>Goes on</p><svg><svg></svg><text>drawn</text></svg><p>to the end")
    assert ["".join(parts) for _, parts in page.texts] == ["Goes on", "to the end"]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    parent, depth = np.array([-1, 0, 0, 1, 1, 2]), np.array([0, 1, 1, 2, 2, 2])
    own, pair = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    belief, _ = messages(own, parent, depth, pair)
    total = np.zeros((6, 2))
    for labels in itertools.product((0, 1), repeat=6):
        score = sum(own[k, x] for k, x in enumerate(labels)) + sum(pair[labels[parent[k]], labels[k]] for k in range(1, 6))
        for k, x in enumerate(labels):
            total[k, x] += np.exp(score)
    assert np.allclose(np.exp(belief), total)


def test_end_tags_without_a_start_change_nothing():
    page = Page("<div>" * 2000 + "</p>" * 2000 + "text")
    assert len(page.open) == 2001 and page.texts[-1][1] == ["text"]


def test_articles_that_no_name_tells():
    models = [train(labelled_pages(plain=plain)) for plain in (False, True)]
    sentence = "The quick brown fox jumps over the lazy dog and rests beside the river bank. "
    paragraphs = [f"{k} {sentence * 3}".strip() for k in range(5)]
    article = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    menu = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul>'
    side = '<div class="sidebar"><h3>Recent</h3><ul><li><a href="/x">Other page</a></li></ul></div>'
    end = '<div class="comments"><p>First!</p></div><footer>Copyright 2020</footer>'
    pages = [
        f"<body>{menu}<div>{article}</div>{end}", f"<body>{menu}<div><div>{article}</div></div>{end}", f"<body>{menu}{article}{end}",
        f"<body>{menu}<h1>Title</h1>{'<br><br>'.join(paragraphs)}{end}", f"<body><table><tr><td>{menu}</td><td>{article}</td></tr></table>{end}",
        f"<body>{menu}<div class='container'><div class='row'><div class='col-md-8'>{article}</div><div class='col-md-4'>{side}</div></div></div>{end}",
    ]
    wanted = ["\n\n".join(["Title", *paragraphs])] * 6
    wanted[3] = "Title\n\n" + " ".join(paragraphs)
    assert main_texts(pages, *models) == wanted
    listed = f"<body>{menu}<article>{article}<ul><li><a href='/1'>See this one</a></li><li><a href='/2'>And this one</a></li></ul></article>{end}"
    assert main_texts([listed], *models) == [wanted[0] + "\n\nSee this one\n\nAnd this one"]
