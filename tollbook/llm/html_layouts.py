"""Generate synthetic pages with known main text to train the block labeller on varied layouts.

Crawled pages are unlabelled, and those with semantic markup are not representative of the rest.
Synthetic pages wrap articles of random syllables in semantic tags, class names or bare `div`s.
"""

from collections.abc import Iterator
from random import Random

from tollbook.llm.html_blocks import CUE_WORDS

_SYLLABLES = "a an ber che de der en er es et in ing la le o on que ra sch st the ti un é".split()
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "comments": "section",
}
# Common boilerplate phrases for each page section.
_PHRASES = {
    "header": ["Skip to content", "Sign in", "Welcome to our site"],
    "menu": ["Menu", "You are here", "Next page"],
    "footer": [
        "© 2020 All rights reserved.",
        "Privacy policy and terms of use",
        "Contact us",
    ],
    "sidebar": ["Related articles", "Most popular", "You may also like", "Read more"],
    "advert": ["Advertisement", "Sponsored content", "Buy now and save!"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search", "Log in"],
    "comments": ["Comments", "Leave a reply", "Reply", "3 comments"],
    "sharing": ["Share this article", "Follow us", "Print or email"],
}


class _SyntheticPage:
    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words
        self._markup = rng.choice(["semantic"] * 3 + ["classes"] * 2 + ["bare"] * 3)
        self._tidiness = rng.choice(
            [0, 0, 0.3] if self._markup == "bare" else [1, 1, 0.8, 0]
        )
        self._boxes = ["td"] if self._chance(0.15) else ["div", "div", "div", "section"]
        self.main: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._random.randint(1, max_words))
        )

    def _prose(self) -> str:
        return self._phrase(
            self._random.choice([3, 20, 60, 60, 150])
        ) + "." * self._chance(0.85)

    def _element(self, tag: str, inner_html: str, cue: str | None = None) -> str:
        class_attr = (
            f' class="{self._random.choice(CUE_WORDS[cue].split())}"' if cue else ""
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        if self._chance(0.3):
            return " | ".join(links)
        outer_tag, inner_tag = self._random.choice(
            [("ul", "li")] * 3 + [("div", "div"), ("div", "p")]
        )
        return self._element(
            outer_tag, "".join(self._element(inner_tag, link) for link in links)
        )

    def _comment(self, marked: bool) -> str:
        author = self._element(self._random.choice(["a", "b", "span"]), self._phrase(3))
        text = self._element(
            "p", self._prose(), "content" if self._chance(0.3 * marked) else None
        )
        tag = self._random.choice(["div", "li", "article"] if marked else ["div"])
        return self._element(tag, f"<div>{author}</div>" * self._chance(0.7) + text)

    def _furniture(self, cue: str, marked: bool | None = None) -> str:
        marked = self._chance(self._tidiness) if marked is None else marked
        parts = []
        if self._chance(0.5):
            tag = self._random.choice(["div", "p", "h2", "h3", "h4", "span"])
            parts.append(self._element(tag, self._random.choice(_PHRASES[cue])))
        if cue == "comments":
            parts += [self._comment(marked) for _ in range(self._random.randint(1, 5))]
        elif cue != "menu" and self._chance(0.75):
            tag = self._random.choice(
                ["span", "span", "div", "p"] + ["h1", "li"] * marked
            )
            for _ in range(self._random.choice([1, 1, 1, 3])):
                text = (
                    self._prose() if marked or self._chance(0.3) else self._phrase(25)
                )
                copyright_prefix = "© " if cue == "footer" and self._chance(0.5) else ""
                parts.append(self._element(tag, copyright_prefix + text))
        if cue in ("menu", "sidebar") or self._chance(0.25) or not parts:
            parts.append(self._links(9 if cue == "sidebar" else 2))
        if marked and self._markup == "semantic" and cue in _SEMANTIC_TAGS:
            class_cue = cue if cue == "comments" or self._chance(0.3) else None
            return self._element(_SEMANTIC_TAGS[cue], "".join(parts), class_cue)
        if (
            not marked
            and len(parts) == 1
            and parts[0].startswith("<ul")
            and self._chance(0.3)
        ):
            return parts[0]
        tag = self._random.choice(self._boxes)
        return self._element(tag, "".join(parts), cue if marked else None)

    def _some(self, *cues: str, chance: float = 0.5) -> str:
        sampled_cues = [
            cue for cue in self._random.sample(cues, len(cues)) if self._chance(chance)
        ]
        return "".join(map(self._furniture, sampled_cues))

    def _main_block(self, tag: str, text: str) -> str:
        link_text = (
            f" {self._phrase(3)}" if len(text) > 80 and self._chance(0.15) else ""
        )
        self.main.append(text + link_text)
        return self._element(tag, f"{text}<a>{link_text}</a>")

    def _main_part(self, paragraph_tag: str) -> str:
        if self._chance(0.8):
            return self._main_block(paragraph_tag, self._prose())
        outer_tag, inner_tag, max_items = self._random.choice(
            [("ul", "li", 5), ("ol", "li", 5), ("table", "td", 6), ("table", "th", 2)]
            + [("dl", "dd", 3), ("dl", "dt", 2), ("figure", "figcaption", 1)]
            + [("blockquote", "p", 2), ("section", "p", 3), ("div", "p", 3)]
            + [
                ("span", tag, 1)
                for tag in ("h2", "h2", "h3", "h4", "h5", "pre", "blockquote")
            ]
        )
        num_items = self._random.randint(1, max_items)
        texts = [
            self._prose() if inner_tag == "p" else self._phrase(12)
            for _ in range(num_items)
        ]
        return self._element(
            outer_tag, "".join(self._main_block(inner_tag, text) for text in texts)
        )

    def _article(self) -> str:
        marked = self._markup != "bare"
        paragraph_tag = self._random.choice(["p"] * 5 + ["div"])
        wrapper_tag = (
            self._random.choice(["div", "section"])
            if marked and self._chance(0.2)
            else None
        )
        body = ""
        if self._chance(0.85):
            body = self._main_block(
                self._random.choice(["h1", "h1", "h2"]), self._phrase(14)
            )
            if self._markup == "semantic" and self._chance(0.2):
                body = self._element("header", body)
        for _ in range(
            self._random.choice([0, 1, 1, 2, 3, 5, 8, 12, 20, 40][not marked :])
        ):
            part = self._main_part(paragraph_tag)
            body += self._element(wrapper_tag, part) if wrapper_tag else part
            if self._chance(0.08):
                inline_cues = ["advert", "sharing", "sidebar", "form", "notice", "menu"]
                body += self._furniture(self._random.choice(inline_cues), marked=True)
        for cue in ("footer", "comments"):
            body += self._furniture(cue, marked=True) if self._chance(0.12) else ""
        if self._markup == "semantic":
            return self._element(
                self._random.choice(["article", "article", "main"]), body
            )
        tag = self._random.choice(self._boxes + ["span"] * (not marked))
        return self._element(tag, body, "content" if marked else None)

    def html(self) -> str:
        """Generate the page's HTML and record the text of its main blocks in `main`."""
        middle = self._some("menu", "advert", "sidebar", chance=0.25)
        middle += self._article() if self._chance(0.97) else ""
        middle += self._some(
            "sharing", "comments", "sidebar", "advert", "form", chance=0.3
        )
        if self._chance(0.4):
            cue = "content" if self._markup != "bare" and self._chance(0.5) else None
            middle = self._element(
                "main" if cue and self._chance(0.5) else "div", middle, cue
            )
        top = self._some("header", "menu", chance=0.7) + self._some(
            "notice", "advert", chance=0.3
        )
        page = (
            top
            + middle
            + self._some("footer", chance=0.85)
            + self._some("notice", chance=0.2)
        )
        wrapper = self._random.choice(
            ["", "", "", "<div>", "<table><tr><td>", "<center>"]
        )
        return f"{'<body>' * self._chance(0.9)}{wrapper}{page}"


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield `num_pages` synthetic (html, main text) pairs."""
    rng = Random(seed)
    for _ in range(num_pages):
        vocab_size = rng.choice([3, 40, 120, 120])
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(vocab_size)
        ]
        page = _SyntheticPage(rng, words)
        yield page.html(), "\n".join(page.main)
