"""Synthetic labelled pages for training the block labeller, generated from crawled text.

A crawl has no ground truth for which text is the article, so its text is placed in random layouts
where the labels are known. Articles, adverts and comments draw on the same text, and a component
may be identified by its tag, by its class name or not at all. This forces the labeller to learn
from structure and context.
"""

import random
import re
from collections.abc import Sequence
from html import escape
from string import ascii_lowercase

# The tags and the names (classes, ids and roles) that sites commonly use for each page component.
PAGE_COMPONENTS = {
    "header": (
        "header",
        "header masthead site-header topbar top head branding banner logo",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs crumbs pagination links",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary side-bar secondary",
    ),
    "related": (
        "aside",
        "related recommended popular trending teaser read-more related-posts",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice gdpr alert popup modal disclaimer hidden",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "tools": ("footer", "share sharing social tags meta byline toolbar post-meta"),
    "comments": (
        "",
        "comments comment-list replies discussion responses reader-comments thread",
    ),
    "comment": (
        "article",
        "comment reply response comment-body comment-text user-comment",
    ),
    "footer": (
        "footer",
        "footer foot site-footer bottom copyright legal colophon contentinfo",
    ),
    "article": ("article main", "article content post entry story main main-content"),
    "body": (
        "section",
        "article-body entry-content post-body story-text text body prose",
    ),
    "heading": ("header", "entry-header post-title article-header headline title"),
    "frame": (
        "section",
        "page wrapper wrap container layout row col inner site grid box",
    ),
}

# The combinations of styles a page may use to identify its components: tag, class name or none.
MARKUP_STYLES = "tag tag,name tag,name name name none tag,none tag,name,none"

# Number of synthetic paragraphs to add, so that even a tiny crawl produces varied pages.
SYNTHETIC_PARAGRAPHS = 300
# Longer strings without whitespace, as in Chinese text, are split into multiple words.
MAX_WORD_LENGTH = 30

# Phrases commonly found in page boilerplate.
BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "Subscribe to our newsletter and never miss a story.",
    "Copyright © All rights reserved.",
    "Please enable JavaScript to view this site.",
    "You must be logged in to post a comment.",
    "Advertisement",
    "Sponsored content",
    "Share this article",
    "Related articles",
    "Leave a reply",
    "Comments",
    "Read more",
    "Accept",
    "Sign in",
    "Terms of use | Privacy | Contact",
)


class SyntheticPageGenerator:
    """Generates random pages from ``paragraphs`` plus synthetic paragraphs of random words."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0):
        self._rng = random.Random(seed)
        sizes = (self._size(5, 200) for _ in range(SYNTHETIC_PARAGRAPHS))
        synthetic = [
            " ".join(self._letters(2, 9) for _ in range(size)) + "." for size in sizes
        ]
        self._prose = [
            re.findall(rf"\S{{1,{MAX_WORD_LENGTH}}}", text)
            for text in (*paragraphs, *synthetic)
        ]
        self._main: list[str] = []
        self._markings: list[str] = []

    def compose(self) -> tuple[str, str]:
        """Generate a page and return its HTML and ground-truth main text."""
        self._main = []
        self._markings = self._pick(MARKUP_STYLES).split(",")
        headline = self._words(2, 12)
        above = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        below = self._some(
            0.35, self._comments, self._related, self._advert, self._form
        )
        centre = (self._article(headline) if self._chance(0.97) else "") + below
        if self._chance(0.35):
            tag, id_attr = self._rng.choice(
                [("main", ""), ("div", " id=content"), ("div", "")]
            )
            centre = f"<{tag}{id_attr}>{centre}</{tag}>"
        left = self._some(0.15, self._sidebar, self._menu)
        right = self._some(0.35, self._sidebar)
        columns = [left, centre, right]
        if self._chance(0.08):
            columns[0] = left or self._links(2)
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        middle = (
            self._part("frame", "".join(columns))
            if self._chance(0.3)
            else "".join(columns)
        )
        page = (
            above
            + middle
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )
        if self._chance(0.3):
            page = self._part("frame", page)
        title = headline if self._chance(0.7) else self._words(1, 6)
        return f"<title>{escape(title)}</title>{page}", "\n\n".join(self._main)

    def _article(self, headline: str) -> str:
        heading = ""
        if self._chance(0.9):
            heading = self._kept(self._pick("h1 h1 h1 h1 h2 div"), headline)
        if self._chance(0.2):
            heading = self._part("heading", heading + self._some(0.4, self._tools))
        tag = self._pick("p p p p p div")
        figure_prob = self._rng.choice([0, 0.1, 0.35])
        boilerplate_prob = self._rng.choice([0, 0.1, 0.3])
        body = ""
        for _ in range(self._size(1, 150 if self._chance(0.05) else 30)):
            body += self._insert() if self._chance(boilerplate_prob) else ""
            body += (
                self._figure()
                if self._chance(figure_prob)
                else self._kept(tag, self._paragraph())
            )
        if self._chance(0.3):
            body = self._part("body", body)
        body += self._some(0.2, self._tools, self._comments, self._related)
        if self._chance(0.1):
            return heading + self._part("article", body)
        return self._part("article", heading + body)

    def _insert(self) -> str:
        """Generate boilerplate to insert between paragraphs.

        Text-heavy components are skipped if they might be unmarked, since they would then be
        indistinguishable from the article.
        """
        builders = [self._related, self._form, self._tools]
        if "none" not in self._markings:
            builders += [self._advert] * 4 + [self._notice, self._sidebar]
        return self._rng.choice(builders)()

    def _figure(self) -> str:
        """Generate main content other than a plain paragraph, such as a heading, list or table."""
        indices = range(self._size(2, 6))
        match self._pick("h2 h2 h3 h4 ul ol blockquote pre table figure section dl"):
            case "ul" | "ol" as tag:
                inner = "".join(self._kept("li", self._words(1, 20)) for _ in indices)
            case "dl" as tag:
                item_tags = ["dt", "dd"] * len(indices)
                inner = "".join(
                    self._kept(item_tag, self._words(1, 9)) for item_tag in item_tags
                )
            case "table" as tag:
                cells = (
                    self._kept(self._pick("td td th"), self._words(1, 4))
                    for _ in indices
                )
                inner = "".join(
                    f"<tr>{c}{self._kept('td', self._words(1, 6))}" for c in cells
                )
            case "blockquote" | "section" as tag if self._chance(0.6):
                inner = "".join(self._kept("p", self._paragraph()) for _ in indices[1:])
            case "figure" as tag:
                inner = self._kept("figcaption", self._words(2, 20))
            case tag:
                return self._kept(tag, self._words(1, 10 if tag[0] == "h" else 60))
        return f"<{tag}>{inner}</{tag}>"

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        words = escape(text).split()
        if len(words) > 3 and self._chance(0.2):
            start = self._rng.randrange(len(words) - 1)
            words[start] = f"<a href=/>{words[start]}"
            words[
                min(len(words) - 1, start + self._size(1, len(words) // 2) - 1)
            ] += "</a>"
        return f"<{tag}{self._own_name(0.1)}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        name = self._leaf(
            "h1 div p h2", self._link(4) if self._chance(0.5) else self._filler(1, 5)
        )
        return self._part(
            "header", name + self._some(0.4, self._line, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2) + self._some(0.1, self._line))

    def _sidebar(self) -> str:
        widgets = self._some(0.35, self._line, self._related, self._advert, self._form)
        return self._part(
            "sidebar", self._some(0.5, self._caption) + (widgets or self._line())
        )

    def _related(self) -> str:
        teasers = (
            f"<div><h3>{self._link(9)}</h3>{self._line()}</div>" for _ in range(3)
        )
        items = "".join(teasers) if self._chance(0.25) else self._links(10)
        return self._part("related", self._some(0.6, self._caption) + items)

    def _advert(self) -> str:
        inner = self._rng.choice([self._filler(1, 40), self._line(), self._link(12)])
        return self._part("advert", inner)

    def _notice(self) -> str:
        text = self._filler(4, 40, stock=0.6) + self._some(
            0.4, lambda: " " + self._link(2)
        )
        inner = f"<p>{text}</p>" if self._chance(0.5) else text
        return self._part("notice", inner + self._some(0.5, self._button))

    def _form(self) -> str:
        label = self._leaf("label", self._filler(1, 8)) * self._chance(0.4)
        inner = self._some(0.4, self._caption, self._line) + label + self._button()
        return self._part(
            "form", f"<form>{inner}</form>" if self._chance(0.6) else inner
        )

    def _tools(self) -> str:
        prompt = self._filler(1, 4) if self._chance(0.5) else ""
        return self._part("tools", f"{prompt} {self._links(2)}")

    def _comments(self) -> str:
        has_author = self._chance(0.5)
        has_reply = self._chance(0.3)
        use_list = self._chance(0.25)
        comments, use_wrapper = "", self._chance(0.75)
        for _ in range(self._size(1, 9)):
            author = self._link(2) if self._chance(0.4) else self._filler(1, 4, stock=0)
            inner = self._leaf("div p h4", author) * has_author
            inner += self._leaf("p p p div span", self._filler(3, 120, stock=0))
            inner += self._leaf("div", self._link(1)) * has_reply
            comment = self._part("comment", inner) if use_wrapper else inner
            comments += f"<li>{comment}</li>" if use_list else comment
        comments = f"<ol>{comments}</ol>" if use_list else comments
        caption_and_form = self._some(0.7, self._caption), self._some(0.3, self._form)
        return self._part("comments", comments.join(caption_and_form))

    def _footer(self) -> str:
        notice = "© " * self._chance(0.6) + self._filler(2, 30)
        notice = self._leaf("p div", notice) if self._chance(0.5) else notice
        return self._part(
            "footer", self._some(0.3, self._line, lambda: self._links(2)) + notice
        )

    def _part(self, component: str, inner: str) -> str:
        tags, class_names = PAGE_COMPONENTS[component]
        markup_style = self._rng.choice(self._markings)
        use_semantic_tag = markup_style == "tag" and tags
        tag = self._pick(tags if use_semantic_tag else "div div div section")
        use_semantic_class = markup_style != "none" and (
            not use_semantic_tag or self._chance(0.25)
        )
        attr = (
            f" class={self._pick(class_names)}"
            if use_semantic_class
            else self._own_name(0.4)
        )
        return f"<{tag}{attr}>{inner}</{tag}>"

    def _own_name(self, probability: float) -> str:
        """Return a random site-specific class attribute with the given probability, else ''."""
        return f" class={self._letters(7, 9)}" if self._chance(probability) else ""

    def _letters(self, min_length: int, max_length: int) -> str:
        return "".join(
            self._rng.choices(ascii_lowercase, k=self._size(min_length, max_length))
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._size(2, 8))]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._rng.choice([" ", " | ", " › ", "<p>"]).join(links)

    def _link(self, max_words: int) -> str:
        return f"<a href=/>{self._filler(1, max_words, stock=0.05)}</a>"

    def _line(self) -> str:
        return self._leaf("p p div", self._filler(3, 70))

    def _caption(self) -> str:
        return self._leaf("h2 h3 h3 h4 div", self._filler(1, 4))

    def _button(self) -> str:
        return self._leaf("button", self._filler(1, 2))

    def _leaf(self, tags: str, inner: str) -> str:
        tag = self._pick(tags)
        return f"<{tag}>{inner}</{tag}>"

    def _filler(self, min_words: int, max_words: int, stock: float = 0.25) -> str:
        use_phrase = self._chance(stock)
        return escape(
            self._rng.choice(BOILERPLATE_PHRASES)
            if use_phrase
            else self._words(min_words, max_words)
        )

    def _paragraph(self) -> str:
        if self._chance(0.02):
            return self._rng.choice(BOILERPLATE_PHRASES)
        return self._words(1, 12) if self._chance(0.2) else self._words(15, 250)

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._rng.choice(self._prose)
        count = self._size(min_words, max_words)
        return " ".join(
            words[-count:] if count > 12 or self._chance(0.4) else words[:count]
        )

    def _some(self, probability: float, *builders) -> str:
        """Call each builder with the given probability, in random order, and join the results."""
        shuffled = self._rng.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _size(self, min_size: int, max_size: int) -> int:
        return int(min_size * ((max_size + 1) / min_size) ** self._rng.random())

    def _pick(self, choices: str) -> str:
        return self._rng.choice(choices.split(" "))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
