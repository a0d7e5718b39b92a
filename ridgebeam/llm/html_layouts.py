"""Generate synthetic pages in common site layouts to train the extractor without labelled data.

The extractor relies on structure rather than wording, so the pages use placeholder text. Each page
combines an article with typical boilerplate, marked up with semantic tags, descriptive class names,
or neither. Its ground-truth main text is known by construction.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

# Maps each page component to its semantic tag and commonly used CSS class names.
_PARTS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header site-header masthead top"),
    "footer": ("footer", "footer site-footer bottom legal"),
    "sidebar": ("aside", "sidebar widget related-posts right-rail"),
    "notice": ("div", "cookie-notice consent alert newsletter"),
    "advert": ("aside", "ad advert sponsored promo"),
    "share": ("div", "share social tags pager"),
    "comments": ("section", "comments post-comments responses discussion"),
    "comment": ("article", "comment reply comment-body item"),
    "article": ("article", "article post entry story content"),
    "body": ("div", "entry-content article-body text prose"),
    "main": ("main", "main content container"),
    "wrapper": ("div", "wrapper page container has-sidebar"),
}


def layout_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), "\n".join(generator.blocks)


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.semantic, self.named = rng.choices((0.0, 0.6, 1.0), k=2)
        self.blocks: list[str] = []

    def html(self) -> str:
        main_html = self.article() + self.some(
            self.share, self.comments, self.form, share=0.35
        )
        columns = [self.part("main", main_html) if self.chance(0.5) else main_html]
        columns.insert(self.random.randrange(2), self.some(self.sidebar))
        if self.chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        header_html = self.some(self.header, self.menu, self.notice, self.advert)
        page = (
            header_html
            + "".join(columns)
            + self.some(self.advert, self.notice, share=0.2)
        )
        page += self.some(self.footer, share=0.85)
        return self.part("wrapper", page) if self.chance(0.4) else page

    def article(self) -> str:
        tag = self.random.choice(("h1", "h1", "h1", "h1", "h2", ""))
        title = f"<{tag}>{self.content(3, 12)}</{tag}>" if tag else ""
        if self.chance(0.25):
            title = self.part("header", title, "entry-header")
        template = self.random.choice(
            ("<p>{}</p>",) * 5 + ("<div>{}</div>", "{}<br><br>")
        )
        sections = [
            self.section(template) for _ in range(self.random.choice((1, 1, 1, 2, 3)))
        ]
        if len(sections) > 1 and self.chance(0.6):
            wrapper_tag = self.random.choice(("section", "div"))
            sections = [
                f"<{wrapper_tag}>{section}</{wrapper_tag}>" for section in sections
            ]
        body = (
            self.part("body", "".join(sections))
            if self.chance(0.3)
            else "".join(sections)
        )
        article_html = title + body + self.some(self.share, share=0.2)
        return self.part("article", article_html) if self.chance(0.9) else article_html

    def section(self, template: str) -> str:
        elements = [
            template.format(
                self.content(*self.random.choice(((2, 25), (20, 120), (20, 120))))
            )
        ]
        for _ in range(self.random.choice((0, 1, 2, 4, 6))):
            block_type = self.random.randrange(16)
            if block_type == 0:
                elements.append(
                    f"<ul>{self.several('<li>{}</li>', self.content, 2, 15)}</ul>"
                )
            elif block_type == 1:
                rows = [
                    self.several("<td>{}</td>", self.content, 1, 4) for _ in range(2)
                ]
                elements.append("<table><tr>{}</tr><tr>{}</tr></table>".format(*rows))
            elif block_type in (2, 3):
                tag = self.random.choice(
                    ("h2", "h3", "h4", "blockquote", "pre", "figcaption")
                )
                elements.append(f"<{tag}>{self.content(2, 14)}</{tag}>")
            elif block_type == 4:
                elements.append(
                    self.part("advert", self.words(3, 25), always_named=True)
                )
            elif block_type == 5:
                before = self.words(1, 30)
                link = self.words(1, 6)
                after = self.words(1, 20)
                self.blocks.append(f"{before} {link} {after}")
                elements.append(
                    template.format(f'{before} <a href="/">{link}</a> {after}')
                )
            else:
                elements.append(
                    template.format(self.content(1, self.random.choice((6, 40, 120))))
                )
        return "".join(elements)

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def header(self) -> str:
        template = self.random.choice(
            ('<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>")
        )
        tagline = f"<p>{self.words(3, 12)}</p>" * self.chance(0.4)
        return self.part(
            "header", template.format(self.words(1, 3)) + tagline + self.some(self.menu)
        )

    def footer(self) -> str:
        line = "&copy; " * self.chance(0.6) + self.words(3, 30)
        line = f"<p>{line}</p>" if self.chance(0.5) else line
        return self.part("footer", self.links(1, 3) * self.chance(0.5) + line)

    def sidebar(self) -> str:
        description = f"<p>{self.words(8, 50)}</p>" * self.chance(0.5)
        return self.part(
            "sidebar", f"<h3>{self.words(1, 3)}</h3>{description}{self.links(2, 9)}"
        )

    def notice(self) -> str:
        button = "<button>OK</button>" * self.chance(0.5)
        return self.part("notice", f"<p>{self.words(8, 40)}</p>{button}")

    def advert(self) -> str:
        template = self.random.choice(("{}", "<p>{}</p>", '<a href="/">{}</a>'))
        return self.part("advert", template.format(self.words(3, 25)))

    def share(self) -> str:
        return self.part("share", self.links(1, 6))

    def form(self) -> str:
        return f"<form><p>{self.words(2, 20)}</p><label>{self.words(1, 3)}</label><input></form>"

    def comments(self) -> str:
        author = self.random.choice(
            ('<div><a href="/">{}</a></div>', "<b>{}</b>", "<h4>{}</h4>")
        )
        comments = [
            self.part(
                "comment",
                author.format(self.words(1, 3)) + f"<p>{self.words(4, 70)}</p>",
            )
            for _ in range(self.random.randint(1, 5))
        ]
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>{''.join(comments)}")

    def part(
        self, component: str, inner: str, classes: str = "", always_named: bool = False
    ) -> str:
        tag = _PARTS[component][0] if self.chance(self.semantic) else "div"
        css_class = self.random.choice((classes or _PARTS[component][1]).split())
        return f'<{tag} class="{css_class * (always_named or self.chance(self.named))}">{inner}</{tag}>'

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance(0.4):
            return self.several(
                '<a href="/">{}</a> | ', self.words, min_words, max_words
            )
        return (
            "<ul>"
            + self.several('<li><a href="/">{}</a>', self.words, min_words, max_words)
            + "</ul>"
        )

    def several(
        self,
        template: str,
        make_text: Callable[[int, int], str],
        min_words: int,
        max_words: int,
    ) -> str:
        return "".join(
            template.format(make_text(min_words, max_words))
            for _ in range(self.random.randint(2, 4))
        )

    def some(self, *builders: Callable[[], str], share: float = 0.6) -> str:
        selected = [builder for builder in builders if self.chance(share)]
        return "".join(
            builder() for builder in self.random.sample(selected, len(selected))
        )

    def content(self, min_words: int, max_words: int) -> str:
        self.blocks.append(self.words(min_words, max_words))
        return self.blocks[-1]

    def words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text, prefixed with a random number to keep blocks distinct."""
        return f"{self.random.getrandbits(20)}" + " words" * (
            self.random.randint(min_words, max_words) - 1
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
