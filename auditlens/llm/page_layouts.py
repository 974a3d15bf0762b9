"""Made-up web pages whose main text is known, to learn from.

Each page is put together at random from sections that sites commonly have,
under the names that they commonly go by. Main text begins with ``MARK``.
Some sections have no telling name, so that a model also learns from shape.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: Where the main text stands.
MAIN = (
    "<article>", "<article>", "<main>", '<div id="content">', '<div class="post-content">', '<div class="entry-content">', '<div class="article-body">',
    '<section class="story">', '<div role="main">', '<div itemprop="articleBody">', '<div class="text">', "<td>", '<div class="post">', '<section id="main-content">',
)
#: What stands around it, or in its midst, by what it contains.
LINKS = (
    "<nav>", "<nav>", '<ul class="menu">', '<div class="navbar">', '<div id="navigation">', '<div class="breadcrumb">', '<div class="share-buttons">',
    '<div class="social">', '<div class="tags">', '<div class="related-posts">', '<aside class="sidebar">', '<div id="sidebar">', '<div class="widget">',
    '<div class="pagination">', "<footer>", "<header>", '<div class="trending">', '<section class="recommended">', '<div id="menu">',
)
SENTENCES = (
    '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', "<aside>",
    '<div class="cookie-notice">', '<div id="cookie-banner">', '<div class="notice">', '<div class="alert" role="alert">', '<div class="consent">',
    '<div class="newsletter">', "<footer>", "<footer>", '<div class="footer">', '<div id="footer">', "<header>", '<div class="header">',
    '<div class="site-header">', '<div class="masthead">', '<div class="copyright">', '<div class="disclaimer">', '<div class="author-bio">',
    '<div role="banner">', '<div role="contentinfo">', '<div class="sidebar">', '<div role="complementary">', '<div class="popup">', '<div class="subscribe">',
)
COMMENTS = (
    '<div id="comments">', '<section class="comments">', '<ol class="comment-list">', '<div class="comment">', '<div class="replies">', '<div id="respond">',
    '<div class="user-comments">', '<section id="discussion">',
)
FORMS = ('<form action="/search">', '<form class="login">', "<form>", '<form id="signup">')
WRAPPERS = ("<div>", '<div class="wrapper">', '<div class="container">', '<div id="page">', '<div class="row">', '<section>', '<div class="col-8">', '<div class="layout">')
UNNAMED = ("<div>", '<div class="x1">', '<div class="block">', "<section>")


class Layout:
    """One random page."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.named = self.draw.random() < 0.8

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.draw.choices("aeinorstlud", k=self.draw.randint(1, 9))) for _ in range(self.draw.randint(least, most)))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + "." for _ in range(self.draw.randint(1, most)))

    def within(self, tag: str, inner: str) -> str:
        name = tag[1:].split()[0].rstrip(">")
        return f"{tag}{inner}" + ("" if name == "td" else f"</{name}>")

    def link(self) -> str:
        return f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>'

    def aside(self) -> str:
        """A section that isn't main text."""
        kind = self.draw.random()
        if kind < 0.4:
            links = [self.link() for _ in range(self.draw.randint(2, 12))]
            inner = "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if self.draw.random() < 0.7 else " | ".join(links)
            names = LINKS
        elif kind < 0.82:
            inner = self.sentences(3) if self.draw.random() < 0.6 else f"<p>{self.sentences(4)}</p><p>{self.link()}</p>"
            if self.draw.random() < 0.3:
                inner = f"&copy; {self.words(1, 2)} &middot; {inner}"
            return self.within(self.draw.choice(SENTENCES), inner)
        elif kind < 0.92:
            return self.comments()
        else:
            inner = f"<label>{self.words(1, 3)}</label><input><p>{self.words(2, 9)}</p><button>{self.words(1, 2)}</button>"
            names = FORMS
        return self.within(self.draw.choice(names if self.named or names is FORMS else UNNAMED), inner)

    def comments(self) -> str:
        each = "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(5)}</p></div>" for _ in range(self.draw.randint(1, 8)))
        return self.within(self.draw.choice(COMMENTS), f"<h3>{self.words(1, 2)}</h3>{each}")

    def block(self) -> str:
        """A piece of main text."""
        kind, text = self.draw.random(), MARK + self.sentences(self.draw.choice((1, 2, 6, 12)))
        if kind < 0.7:
            return f"<p>{text}</p>"
        if kind < 0.76:
            return f"<p><b>{text}<br>"
        if kind < 0.82:
            return f"<h2>{MARK}{self.words(1, 8)}</h2>"
        if kind < 0.88:
            return "<ul>" + "".join(f"<li>{MARK}{self.words(1, 20)}</li>" for _ in range(self.draw.randint(1, 8))) + "</ul>"
        if kind < 0.92:
            return f"<blockquote>{text}</blockquote>"
        if kind < 0.95:
            rows = "".join(f"<tr><td>{MARK}{self.words(1, 3)}<td>{MARK}{self.words(1, 3)}</tr>" for _ in range(self.draw.randint(1, 6)))
            return f"<table>{rows}</table>"
        return f"<p>{text} {self.link()} {self.words(1, 9)}</p>" if kind < 0.98 else f"{text}<br><br>"

    def main(self) -> str:
        """The article, now and then with an advert or links in its midst."""
        title = f"<h1>{MARK}{self.words(1, 12)}</h1>"
        blocks = [title if self.draw.random() < 0.8 else f"<header>{title}</header>"] if self.draw.random() < 0.85 else []
        for _ in range(self.draw.choice((1, 1, 2, 4, 8, 20, 50))):
            blocks.append(self.block())
            if self.draw.random() < 0.04:
                blocks.append(self.aside())
        return self.within(self.draw.choice(MAIN if self.named else UNNAMED), "".join(blocks))

    def html(self) -> str:
        before = "".join(self.aside() for _ in range(self.draw.randint(0, 4)))
        after = "".join(self.aside() for _ in range(self.draw.randint(0, 4)))
        page = before + (self.main() if self.draw.random() < 0.97 else "") + after
        for _ in range(self.draw.randint(0, 3)):
            page = self.within(self.draw.choice(WRAPPERS), page)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{page}</body></html>"
