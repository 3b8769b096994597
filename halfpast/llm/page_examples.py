"""Synthetic HTML pages with known main text, for training the extractor without labelled data.

The pages mix common web layouts: semantic elements, ``div`` elements with class names,
uninformative class names and layout tables. The words are random strings, since the extractor only
uses text statistics.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

# Maps each page component to its semantic tags and its common class names.
_MARKUP = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu top-nav breadcrumb breadcrumbs pagination",
    ),
    "header": ("header", "header site-header masthead banner topbar top branding logo"),
    "footer": (
        "footer",
        "footer site-footer page-footer foot bottom copyright legal contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary related-posts recommended "
        "related popular trending more-stories teaser",
    ),
    "notice": (
        "dialog aside",
        "notice cookie cookies cookie-banner consent gdpr alert popup modal "
        "disclaimer paywall overlay notification",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement advertising ad-slot adsbygoogle sponsor "
        "sponsored promo promotion",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "share": ("nav footer", "share sharing social social-links tags toolbar"),
    "comments": (
        "",
        "comments comment-list comments-area discussion responses replies "
        "reader-comments disqus_thread feedback",
    ),
    "comment": ("article", "comment comment-body reply response"),
    "article": (
        "article article main",
        "article post entry story content main main-content " "blog-post primary",
    ),
    "title": (
        "header",
        "headline title heading entry-header article-header post-title",
    ),
    "body": (
        "section",
        "article-body entry-content post-content post-body story-text text prose",
    ),
    "wrapper": (
        "main",
        "wrapper wrap container page site layout row col grid inner content",
    ),
}
_BOILERPLATE_KINDS = ("menu", "sidebar", "notice", "advert", "form", "share")

# Topics used as article section ids. Most resemble boilerplate class names.
_SUBJECTS = (
    "discussion related-work feedback search cookies advertising navigation social-life legal "
    "side-effects popular-culture response introduction results history"
).split()

# Paragraph markup variants, and generic tags that give no signal about their content.
_PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div>{}</div>",
    "{}<br><br>",
    "<div><p>{}</p></div>",
    "<section><p>{}</p></section>",
)
_PLAIN_TAGS = ("div", "div", "div", "div", "section")


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for ``count`` synthetic pages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=2 + n % 8)) for n in range(2000)
    ]
    for _ in range(count):
        page = _PageGenerator(rng, words)
        yield page.html(), "\n".join(page.lines)


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self._random, self._vocabulary = rng, words
        self._semantic = rng.choice((0.0, 0.5, 1.0))
        self._nameless = rng.choice((0.0, 0.0, 0.0, 0.2, 1.0))
        self._paragraph_words = rng.choice((3, 12, 30, 30, 70))
        self._plainness = rng.choice((0.7, 0.8, 1.0))
        self._has_site_headline = self._chance(0.3)
        self._has_plain_comments = self._chance(0.2)
        self._stops = rng.choice((0.0, 0.1, 0.1, 0.2, 0.4))
        (self._paragraph_markup,) = rng.choices(_PARAGRAPH_TEMPLATES, (8, 1, 1, 1, 1))
        self.lines: list[str] = []

    def html(self) -> str:
        if self._chance(0.15):
            return self._some(0.3, "menu") + self._article(is_bare=self._chance(0.5))
        header = self._some(0.6, "header", "menu") + self._some(0.3, "notice", "advert")
        content = self._some(0.12, *_BOILERPLATE_KINDS) + (
            self._article() if self._chance(0.97) else ""
        )
        content += self._some(0.4, "comments") + self._some(0.15, *_BOILERPLATE_KINDS)
        for _ in range(self._random.choice((0, 0, 1, 2, 3))):
            content = self._marked("wrapper", content) + self._some(0.25, "sidebar")
        if self._chance(0.08):
            top_row, bottom_row = (
                f"<tr><td>{self._words(6)}" * self._chance(0.6) for _ in range(2)
            )
            content = f"<table>{top_row}<tr><td>{self._links()}<td>{content}{bottom_row}</table>"
        if self._chance(0.08) and "<h1>" in content:
            content = (
                f'<div class="has-sidebar">{content}{self._clutter("sidebar")}</div>'
            )
        page = header + content + self._some(0.8, "footer") + self._some(0.15, "notice")
        if self._chance(0.07):
            page = f'<form id="{self._random.choice(("form1", "mainForm", ""))}">{page}</form>'
        return self._marked("wrapper", page) if self._chance(0.25) else page

    def _article(self, is_bare: bool = False) -> str:
        heading_tag = (
            "h2" if self._chance(0.7 if self._has_site_headline else 0.1) else "h1"
        )
        title = self._prose(heading_tag, 7) if self._chance(0.9) else ""
        has_separate_title = "<h1>" in title and self._chance(0.12)
        if has_separate_title:
            title = f"<div>{title}</div>"
        elif "<h1>" in title and self._chance(0.2):
            title = self._marked("title", title)
        body = self._paragraph()
        n_blocks = (
            200
            if self._chance(0.03)
            else self._random.choice((0, 1, 2, 4, 6, 9, 14, 30))
        )
        for _ in range(n_blocks):
            body += (
                self._paragraph() if self._chance(self._plainness) else self._insert()
            )
        for _ in range(self._random.choice((0, 0, 0, 0, 1, 3))):
            body += self._chapter()
        if has_separate_title:
            body = self._marked("wrapper", body)
            is_bare = self._chance(0.5)
        elif self._chance(0.3):
            body = self._marked("body", body)
        article = title + body + self._some(0.1, "share", "comments", "footer")
        return (
            article
            if is_bare or self._chance(0.05)
            else self._marked("article", article)
        )

    def _chapter(self) -> str:
        inner_html = self._prose("h2", 3)
        for _ in range(self._random.randint(1, 4)):
            inner_html += self._prose("p", self._paragraph_words)
        return f'<section id="{self._random.choice(_SUBJECTS)}">{inner_html}</section>'

    def _paragraph(self) -> str:
        return self._paragraph_markup.format(self._prose("span", self._paragraph_words))

    def _insert(self) -> str:
        repeats = range(self._random.randint(2, 4))
        block_factories = (
            lambda: self._prose(self._random.choice(("h2", "h3", "h4")), 4),
            lambda: f"<section>{self._prose('h2', 4)}{self._paragraph()}</section>",
            self._chapter,
            lambda: f"<ul>{''.join(self._prose('li', 10) for _ in repeats)}</ul>",
            lambda: f"<ol>{''.join(self._prose('li', 10) for _ in repeats)}</ol>",
            lambda: f"<table><tr>{''.join(self._prose('td', 3) for _ in repeats)}</tr></table>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: self._prose(self._random.choice(("pre", "blockquote")), 20),
            lambda: f"<figure><img>{self._prose('figcaption', 8)}</figure>",
            lambda: self._clutter("advert", named=True),
            lambda: self._clutter(self._random.choice(_BOILERPLATE_KINDS), named=True),
        )
        return self._random.choice(block_factories)()

    def _prose(self, tag: str, mean_words: int) -> str:
        self.lines.append(self._words(mean_words))
        words = self.lines[-1].split()
        if len(words) > 5 and self._chance(0.2):
            words[2:4] = [f'<a href="/">{" ".join(words[2:4])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._clutter(kind) for kind in kinds if self._chance(probability)
        )

    def _clutter(self, kind: str, named: bool = False) -> str:
        heading_tag = self._random.choice(("h2", "h3", "h4"))
        inner_html = f"<{heading_tag}>{self._words(2)}</{heading_tag}>" * self._chance(
            0.25
        )
        if kind == "comments":
            comments = [self._comment() for _ in range(self._random.randint(1, 6))]
            list_html = f"<ol><li>{'<li>'.join(comments)}</ol>"
            inner_html += list_html if self._chance(0.2) else "".join(comments)
            named = named or self._has_plain_comments
        elif kind in ("menu", "share") or (kind != "notice" and self._chance(0.3)):
            inner_html += self._links()
        elif self._chance(0.5):
            inner_html += self._words(12)
        else:
            inner_html += f"<p>{self._words(25)}</p>" + self._links() * self._chance(
                0.3
            )
        if kind == "header" and self._has_site_headline:
            inner_html = f"<h1>{self._words(2)}</h1>{inner_html}"
        return self._marked(kind, inner_html, named)

    def _comment(self) -> str:
        author = f"<div><b>{self._words(2)}</b></div>" * self._chance(0.5)
        comment = f"{author}<p>{self._words(30)}</p>"
        return comment if self._has_plain_comments else self._marked("comment", comment)

    def _links(self) -> str:
        mean_words = self._random.choice((1, 1, 6))
        n_links = self._random.randint(2, 6)
        links = [f'<a href="/">{self._words(mean_words)}</a>' for _ in range(n_links)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _marked(self, kind: str, inner_html: str, named: bool = False) -> str:
        semantic_tags, class_names = (choices.split() for choices in _MARKUP[kind])
        is_semantic = semantic_tags and self._chance(self._semantic)
        plain_tags = _PLAIN_TAGS + ("p", "p") * ("<" not in inner_html)
        tag = self._random.choice(semantic_tags if is_semantic else plain_tags)
        class_name = self._random.choice(class_names)
        if self._chance(0.7 if is_semantic else self._nameless * (not named)):
            class_name = ""
        if kind == "article" and "<h1>" in inner_html and self._chance(0.08):
            _, misleading_classes = _MARKUP[
                self._random.choice(("comments", *_BOILERPLATE_KINDS))
            ]
            class_name += f" {self._random.choice(misleading_classes.split())}-on"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _words(self, mean_words: int) -> str:
        words = self._random.choices(
            self._vocabulary, k=1 + int(self._random.expovariate(1 / mean_words))
        )
        return " ".join(word + "." * self._chance(self._stops) for word in words)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
