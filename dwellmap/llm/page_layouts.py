"""Generate labelled synthetic pages in common web layouts, filled with placeholder text.

Training only on pages labelled by their semantic markup does not generalize to pages without it.
These pages fill the gap by rendering the same regions with semantic tags, with descriptive class
names, or with no hints at all.
"""

import random

# Maps each region to its semantic tag and commonly used class names.
_REGIONS = {
    "menu": ("nav", "menu navbar breadcrumbs site-nav"),
    "header": ("header", "header masthead topbar"),
    "footer": ("footer", "footer site-footer legal"),
    "sidebar": ("aside", "sidebar widget related-content"),
    "notice": ("div", "cookie-banner notice consent"),
    "advert": ("div", "ad advert sponsored-content promo"),
    "tools": ("div", "share post-meta tags related"),
    "comments": ("section", "comments discussion post-comments"),
    "comment": ("article", "comment reply"),
    "article": ("article", "post entry story content"),
    "body": ("div", "entry-content article-body text"),
    "frame": ("main", "main container content-with-sidebar"),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "Sponsored",
)


def example_pages(count: int, seed: int = 0) -> list[str]:
    """Generate HTML pages whose main text is labelled with ``data-main-text``."""
    return [
        _PageGenerator(random.Random(f"{seed}/{idx}")).page() for idx in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.draw = rng
        self.styles = rng.choice(
            [
                ["tag"],
                ["class"],
                ["bare"],
                ["bare"],
                ["tag", "class"],
                ["tag", "class", "bare"],
            ]
        )

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.draw.random() < probability else ""

    def several(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return self.several(
            lambda: "x" * self.draw.randint(2, 9) + " ", min_words, max_words
        ).strip()

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def prose(self) -> str:
        max_words = self.draw.choice([3, 15, 40, 40, 120])
        return (
            self.words(1 + max_words // 4, max_words)
            + self.maybe(0.15, f" {self.link()}")
            + "."
        )

    def region(self, name: str, inner_html: str, label: int | None = 0) -> str:
        semantic_tag, class_names = _REGIONS[name]
        style = self.draw.choice(self.styles)
        tag = semantic_tag if style == "tag" else "div"
        attrs = "" if label is None else f' data-main-text="{label}"'
        if style == "bare":
            attrs += self.maybe(0.6, f' class="c{self.draw.randrange(99)}"')
        elif tag in ("div", "section"):
            attrs += f' class="{self.draw.choice(class_names.split())}"'
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        if self.draw.random() < 0.3:
            return self.several(lambda: self.link(max_words) + " | ", 2, 7)
        return (
            "<ul>"
            + self.several(lambda: f"<li>{self.link(max_words)}</li>", 2, 8)
            + "</ul>"
        )

    def blurb(self, name: str) -> str:
        text = self.maybe(0.5, self.draw.choice(_NOTICES)) + " " + self.words(3, 25)
        text += self.maybe(0.4, self.link())
        inner_html = self.draw.choice([text, f"<p>{text}</p>"])
        return self.region(name, inner_html + self.maybe(0.3, "<button>OK</button>"))

    def form(self) -> str:
        fields = self.maybe(0.5, f"<p>{self.words(4, 20)}</p>")
        fields += f"<label>{self.words(1, 4)}</label>"
        return f'<form data-main-text="0">{fields}<input><button>{self.words(1, 2)}</button></form>'

    def comments(self) -> str:
        author_template = self.draw.choice(
            ["<b>{}</b>", "<div>{}</div>", '<p><a href="/">{}</a></p>', ""]
        )
        comment_template = self.region("comment", "{}")

        def build_comment() -> str:
            text = self.several(lambda: f"<p>{self.prose()}</p>", 1, 2)
            return comment_template.format(
                author_template.format(self.words(1, 3)) + text
            )

        heading = self.maybe(0.7, f"<h3>{self.words(1, 2)}</h3>")
        thread = self.several(build_comment, 1, 6) + self.maybe(0.3, self.form())
        return self.region("comments", heading + thread)

    def sidebar(self) -> str:
        teaser = self.maybe(
            0.5, self.several(lambda: f"<p>{self.words(8, 40)}.</p>", 1, 2)
        )
        heading = self.maybe(0.7, f"<h3>{self.words(1, 3)}</h3>")
        return self.region("sidebar", heading + teaser + self.maybe(0.8, self.links(8)))

    def passage(self, paragraph_template: str) -> str:
        def build_items(tag: str) -> str:
            return self.several(lambda: f"<{tag}>{self.words(1, 12)}</{tag}>", 2, 4)

        factory_weights = {
            lambda: paragraph_template.format(self.prose()): 30,
            lambda: f"<h2>{self.words(1, 8)}</h2>"
            + paragraph_template.format(self.prose()): 3,
            lambda: f"<ul>{build_items('li')}</ul>": 2,
            lambda: f"<table><tr>{build_items('td')}</tr><tr>{build_items('td')}</tr></table>": 1,
            lambda: f"<blockquote><p>{self.prose()}</p></blockquote>": 1,
            lambda: self.blurb("advert"): 1.5,
            lambda: self.region("tools", self.links(5)): 1,
            self.sidebar: 0.5,
            self.form: 0.5,
        }
        return self.draw.choices(list(factory_weights), list(factory_weights.values()))[
            0
        ]()

    def article(self) -> str:
        paragraph_template = self.draw.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
        )
        (max_passages,) = self.draw.choices([0, 3, 8, 16, 80], [6, 6, 6, 4, 1])

        def build_section() -> str:
            first_paragraph = paragraph_template.format(self.prose())
            return first_paragraph + self.several(
                lambda: self.passage(paragraph_template), 0, max_passages
            )

        body_template = self.region("body", "{}", None)
        body = self.draw.choice(
            [
                build_section,
                build_section,
                lambda: self.several(
                    lambda: body_template.format(build_section()), 1, 3
                ),
            ]
        )()
        headline_template = self.maybe(
            0.9, self.draw.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>"])
        )
        header_template = self.draw.choice(
            ["{}"] * 4 + ["<header>{}</header>", "<div>{}</div>"]
        )
        headline_template = header_template.format(headline_template)
        trailing_html = self.maybe(0.1, self.region("footer", self.words(3, 12)))
        trailing_html += self.maybe(0.15, self.comments())
        return self.region(
            "article",
            headline_template.format(self.words(1, 12)) + body + trailing_html,
            1,
        )

    def page(self) -> str:
        if self.draw.random() < 0.06:
            tag = self.draw.choice(["p", "p", "div"])
            return self.several(
                lambda: f'<{tag} data-main-text="1">{self.prose()}</{tag}>', 1, 3
            )
        menu = self.region("menu", self.links())
        brands = [f"<h1>{self.link()}</h1>", self.link(), f"<p>{self.words(2, 9)}</p>"]
        brand = self.draw.choice(brands)
        headers = [
            menu,
            self.region("header", brand + menu),
            self.region("header", brand) + menu,
        ]
        top_regions = [self.draw.choice(headers)]
        top_regions += [
            self.maybe(0.4, self.blurb(name)) for name in ("notice", "advert")
        ]
        self.draw.shuffle(top_regions)
        article = self.maybe(0.96, self.article())
        article = article and article + self.maybe(0.4, self.comments())
        columns = [article, self.maybe(0.5, self.sidebar())]
        self.draw.shuffle(columns)
        columns_template = self.draw.choice(
            [
                "{}{}",
                "{}{}",
                self.region("frame", "{}{}", None),
                "<table><tr><td>{}<td>{}</table>",
            ]
        )
        legal_text = self.maybe(0.7, "© ") + self.words(2, 25)
        footer = self.draw.choice([legal_text, f"<p>{legal_text}</p>"])
        footer += self.maybe(0.4, self.links())
        bottom_html = self.maybe(0.2, self.form()) + self.region("footer", footer)
        bottom_html += self.maybe(0.2, self.blurb("notice"))
        page_template = self.draw.choice(
            ["{}"] * 8 + ["<div>{}</div>"] * 4 + ["<form>{}</form>"]
        )
        return page_template.format(
            "".join(top_regions) + columns_template.format(*columns) + bottom_html
        )
