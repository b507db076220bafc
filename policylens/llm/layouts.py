"""Annotated pages for training the main-text model.

Pages come without labels, so training pages are laid out here: words of a few hundred of
them are dressed in many kinds of layout, and every part is marked as main text or not.
The annotations are therefore made up; the pages that are read afterwards are not.
"""

from __future__ import annotations

import html
import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.llm import pages

SOURCE_PAGES = 700
_MAIN = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post-body">', '<div class="entry">', '<section class="story">',
         '<div class="article-text">', '<div class="text">', "<div>", '<article class="post">', '<div role="main">', '<td class="body">']
_REST = ["<nav>", "<header>", "<footer>", "<aside>", '<div class="ad">', '<div class="ads banner">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">',
         '<div class="promo">', '<div class="cookie-notice">', '<div class="notice">', '<div class="alert">', '<div id="consent">', '<div class="sidebar">', '<div id="side">',
         '<div class="menu">', '<ul class="nav-list">', '<div class="navigation">', '<div class="breadcrumbs">', '<div class="comments">', '<section id="comments">',
         '<div class="comment">', '<ol class="comment-list">', '<div class="replies">', '<form>', '<form class="login">', '<form class="search">', '<div class="newsletter subscribe">', '<div class="related">',
         '<div class="share social">', '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div class="header">', '<div id="header">', '<div class="widget">',
         '<div class="topbar">', '<div class="popup modal">', '<div role="navigation">', '<div role="complementary">', '<section class="comments">', '<aside class="sidebar">',
         '<div class="discussion">', '<div class="responses">', '<section class="reader-feedback">', '<div id="respond">', '<div class="thread">']
#: Parts that often stand within an article without belonging to its text.
_ASIDES = ["<aside>", "<aside>", '<aside class="box">', '<div class="related">', '<div class="ad">', '<div class="share">', "<nav>", "<form>", '<div class="newsletter">']


def lay_out(page_id: int, source: str) -> str:
    """One annotated page from the words of a page."""
    pick = random.Random(page_id)
    words = html.unescape(re.sub(r"<script.*?</script>|<style.*?</style>|<[^>]*>", " ", source, flags=re.S)).split() or ["a"]

    def text(most: int) -> str:
        n = pick.randint(1, most)
        at = pick.randrange(max(1, len(words) - n))
        return html.escape(" ".join(words[at:at + n]))

    def wrapped(tag: str, main: int, inside: str) -> str:
        name = re.match(r"<(\w+)", tag)[1]
        return f'{tag[:-1]} {pages.MARK}="{main}">{inside}</{name}>'

    def rest(tags: list[str] = _REST) -> str:
        tag = pick.choice(tags)
        kind = pick.random()
        if "comment" in tag or "repl" in tag or kind < 0.4:
            inside = "".join(f"<p>{text(60)}</p>" for _ in range(pick.randint(1, 5)))
        elif kind < 0.75:
            inside = "<ul>" + "".join(f'<li><a href="/x">{text(4)}</a></li>' for _ in range(pick.randint(1, 8))) + "</ul>"
        else:
            inside = text(25)
        if "form" in tag:
            inside += f'<label>{text(3)}</label><input name="q"><button>{text(2)}</button>'
        return wrapped(tag, 0, inside)

    body = [pick.choice(["<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>", "{}"]).format(text(12))]
    shapes = [lambda: f"<p>{text(90)}</p>", lambda: f"<p><b>{text(40)}<br>", lambda: f"<h2>{text(8)}</h2>", lambda: f"<ul><li>{text(20)}</li><li>{text(20)}</li></ul>",
              lambda: f"<blockquote>{text(40)}</blockquote>", lambda: f"<div>{text(60)}</div>", lambda: rest(_ASIDES)]
    for shape in pick.choices(shapes, [60, 4, 6, 5, 4, 3, 18], k=pick.randint(1, 10)):
        body.append(shape())
    main = wrapped(pick.choice(_MAIN), 1, "".join(body))
    around = [rest() for _ in range(pick.randint(1, 7))]
    cut = pick.randint(0, len(around))
    inside = "".join([*around[:cut], main, *around[cut:]])
    return f"<html><body>{inside if pick.random() < 0.6 else f'<div class={chr(34)}wrapper container page{chr(34)}>{inside}</div>'}</body></html>"


def annotated_pages(table: DataFrame) -> DataFrame:
    """``html`` of marked training pages, made from at most ``SOURCE_PAGES`` rows of a table of
    pages (``page_id``, ``html``)."""
    def run(frames):
        for frame in frames:
            yield frame.assign(html=[lay_out(k, page) for k, page in zip(frame.page_id, frame.html, strict=True)])[["html"]]

    # The same pages whatever the layout of the files.
    chosen = table.where("page_id is not null and html is not null").select("page_id", "html").orderBy(F.xxhash64("page_id"), "page_id", "html").limit(SOURCE_PAGES)
    return chosen.mapInPandas(run, "html string")
