"""Made-up web pages with known main text, to train the extraction on.

Pages differ in how they are built: semantic tags or plain containers, names in
classes and ids or none, and menus, notices, adverts, side columns, forms and
reader comments in varying places, some of them inside the article. Their words
are random letters, as only their number and punctuation matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Marks the blocks of the article in these pages.
TRUTH = "data-article"
PAGES = 700


class Layout:
    """One random page."""

    def __init__(self, draw: random.Random) -> None:
        self.draw = draw
        self.semantic = draw.random() < 0.6
        self.named = draw.random() < 0.8 or not self.semantic

    def words(self, least: int, most: int) -> str:
        found = ["".join(self.draw.choices("abcdefghilmnoprstu", k=self.draw.randint(2, 9)))
                 for _ in range(self.draw.randint(least, most))]
        return " ".join(w + self.draw.choices(("", ",", "."), (10, 1, 1))[0] for w in found) + "."

    def links(self, tag: str = "li") -> str:
        items = (f'<a href="/x">{self.words(1, 4).rstrip(".")}</a>' for _ in range(self.draw.randint(2, 9)))
        return "".join(f"<{tag}>{item}</{tag}>" for item in items)

    def part(self, tag: str, names: str, inside: str) -> str:
        """A block with its own tag or a plain one, and perhaps one of its names."""
        own = tag if self.semantic else "div"
        name = self.draw.choice(names.split())
        kind = self.draw.choice(("class", "id"))
        return f'<{own} {kind}="{name}">{inside}</{own}>' if self.named or own == "div" else f"<{own}>{inside}</{own}>"

    def menu(self) -> str:
        return self.part("nav", "nav menu main-menu navbar breadcrumb navigation", f"<ul>{self.links()}</ul>")

    def extra(self) -> str:
        """Something that is not part of the article."""
        return self.draw.choice((
            lambda: f'<div class="{self.draw.choice(("ad", "ads", "advert", "sponsored", "promo"))}">{self.words(3, 30)}</div>',
            lambda: f'<div class="{self.draw.choice(("cookie-notice", "notice", "consent", "alert", "popup"))}"><p>{self.words(5, 30)}</p></div>',
            lambda: self.part("aside", "sidebar side widget related", f"<h3>{self.words(1, 4)}</h3><ul>{self.links()}</ul><p>{self.words(3, 25)}</p>"),
            lambda: f'<form class="search">{self.words(1, 5)}<input name="q"><p>{self.words(1, 9)}</p></form>',
            lambda: f'<div class="{self.draw.choice(("share", "social", "related", "newsletter", "tags"))}">{self.links("span")}</div>',
        ))()

    def comments(self) -> str:
        each = self.draw.choice(("div", "li", "article"))
        inside = "".join(f'<{each} class="comment"><p>{self.words(3, 60)}</p></{each}>'
                         for _ in range(self.draw.randint(1, 6)))
        return self.part("section", "comments comment-list discussion replies", f"<h2>{self.words(1, 3)}</h2>{inside}")

    def article(self) -> str:
        mark, out = f" {TRUTH}", []
        if self.draw.random() < 0.8:
            out.append(f"<h1{mark}>{self.words(2, 12)}</h1>")
        for _ in range(self.draw.choice((1, 2, 3, 5, 8, 14))):
            kind = self.draw.random()
            least, most = self.draw.choice(((1, 6), (5, 40), (30, 150), (100, 400)))
            if kind < 0.8:
                text = self.words(least, most)
                out.append(f"<p{mark}>{text}</p>" if kind < 0.7 else f'<p{mark}><b>{text}<br> <a href="/y">{self.words(1, 4)}</a></b></p>')
            elif kind < 0.86:
                out.append(f"<h2{mark}>{self.words(1, 7)}</h2>")
            elif kind < 0.92:
                out.append(f"<ul{mark}>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(4)) + "</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote{mark}>{self.words(5, 50)}</blockquote>")
            else:
                out.append(self.extra())
        inside = "".join(out)
        if self.semantic:
            return f"<article{mark}>{inside}</article>"
        return f'<div class="{self.draw.choice(("content", "post", "entry-content", "article-body", "story", "box"))}"{mark}>{inside}</div>'

    def page(self) -> str:
        edge = lambda tag, names: self.part(tag, names, self.draw.choice((
            f"<p>{self.words(2, 20)}</p>", self.words(2, 25), f"<ul>{self.links()}</ul>{self.words(1, 9)}")))
        before = [f() for f in (lambda: edge("header", "header masthead top banner"), self.menu, self.extra, self.extra)
                  if self.draw.random() < 0.6]
        after = [f() for f in (self.extra, self.comments, self.extra, lambda: edge("footer", "footer bottom copyright"))
                 if self.draw.random() < 0.6]
        inside = "".join([*before, self.article(), *after])
        for _ in range(self.draw.choice((0, 0, 1, 2))):
            inside = f'<div class="{self.draw.choice(("wrapper", "page", "container", "main"))}">{inside}</div>'
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{inside}</body></html>"


def labelled_pages(count: int = PAGES, seed: int = 5) -> Iterator[str]:
    """Pages in which the article's blocks carry the attribute ``TRUTH``."""
    draw = random.Random(seed)
    for _ in range(count):
        yield Layout(draw).page()
