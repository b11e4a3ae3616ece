"""Random web pages with a known main text, to train the block labeller.

Words and texts are made up.  What matters is the layout: the names that sites give to the parts of
a page, in many orders and nestings.
"""

from __future__ import annotations

import random

# Tag and class names of the parts that belong to the article and of those that don't.
ARTICLE = ("article", "main", "div content", "div post-body", "section entry-content", "div story", "div article-text", "div#main", "article post")
MENU = ("nav", "nav menu", "div navbar", "ul menu", "div breadcrumbs", "header", "header site-header", "div masthead", "div topbar")
ASIDE = ("aside", "div sidebar", "div widget", "section related", "div recommended", "div share social", "aside toc", "div tags")
ADVERT = ("div ad", "div ads", "div advert", "div banner", "div promo", "aside sponsored", "section ad-slot", "div advertisement")
NOTICE = ("div cookie-notice", "div notice", "div alert", "div consent", "section gdpr", "div popup", "div newsletter")
COMMENTS = ("section comments", "div comments", "ol comment-list", "div#comments", "div responses", "section discussion", "article comment")
FOOTER = ("footer", "div footer", "footer site-footer", "div copyright", "div legal")
FORMS = ("form", "form search", "form subscribe", "form login", "fieldset")
STOCK = {
    "menu": "home about contact news search sign in more products help".split(),
    "notice": "we use cookies accept all your privacy settings subscribe to our newsletter".split(),
    "comments": "reply says comments leave a comment thanks great post report like".split(),
    "footer": "&copy; all rights reserved privacy terms imprint".split(),
    "ad": "advertisement sponsored buy now sale shop free offer".split(),
}


class SamplePages:
    """Draws pages from a seed."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        syllables = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "an", "er", "in", "on")]
        self.words = ["".join(self.rng.choices(syllables, k=self.rng.randint(1, 4))) for _ in range(3000)]

    def sentence(self, low: int, high: int) -> str:
        return " ".join(self.rng.choices(self.words, k=self.rng.randint(low, high))).capitalize() + self.rng.choice((".", ".", ".", "?", ""))

    def wrap(self, name: str, inside: str) -> str:
        tag, _, label = name.partition(" ")
        tag, _, mark = tag.partition("#")
        named = (f' class="{label}"' if label else "") + (f' id="{mark}"' if mark else "")
        return f"<{tag}{named}>{inside}</{tag}>"

    def aside(self, names: tuple[str, ...], stock: str) -> str:
        rng, parts = self.rng, []
        for _ in range(rng.randint(1, 5)):
            text = " ".join(rng.sample(STOCK[stock], 2)) if rng.random() < 0.4 else self.sentence(1, 30 if rng.random() < 0.4 else 6)
            if rng.random() < (0.8 if stock == "menu" else 0.3):
                text = f'<a href="/x">{text}</a>'
            parts.append(rng.choice((f"<p>{text}</p>", f"<div>{text}</div>", f"<li>{text}</li>", f"<span>{text}</span> ", f"<h3>{text}</h3>")))
        return self.wrap(rng.choice(names), "".join(parts))

    def page(self) -> str:
        """A page where every block of the main text, and no other, starts with the mark @@."""
        rng, body = self.rng, []
        if rng.random() < 0.9:
            body.append(f"<h1>@@{self.sentence(2, 12)}</h1>")
        for _ in range(rng.choice((1, 2, 3, 5, 8, 12))):
            text = "@@" + " ".join(self.sentence(1, 25) for _ in range(rng.randint(1, 5)))
            body.append(rng.choice((f"<p>{text}</p>",) * 5 + (f"<p><b>{text}<br>", f"<h2>{text[:40]}</h2>", f"<blockquote>{text}</blockquote>",
                                                             f"<ul><li>{text}</li></ul>", f'<p>{text} <a href="/y">{self.sentence(1, 3)}</a></p>')))
            if rng.random() < 0.06:
                body.append(self.aside(*rng.choice(((ADVERT, "ad"), (ASIDE, "menu"), (NOTICE, "notice")))))
        article = self.wrap(rng.choice(ARTICLE), "".join(body))
        before = [self.aside(*p) for p in ((MENU, "menu"), (NOTICE, "notice"), (ADVERT, "ad"), (ASIDE, "menu"), (FORMS, "notice")) if rng.random() < 0.4]
        after = [self.aside(*p) for p in ((COMMENTS, "comments"), (COMMENTS, "comments"), (ASIDE, "menu"), (ADVERT, "ad"), (NOTICE, "notice"), (FORMS, "notice"))
                 if rng.random() < 0.35]
        rng.shuffle(before)
        rng.shuffle(after)
        page = "".join(before) + article + "".join(after)
        if rng.random() < 0.4:
            page = self.wrap(rng.choice(("div wrapper", "div container", "div page", "div#root")), page)
        return f"<html><body>{page}{self.aside(FOOTER, 'footer') if rng.random() < 0.8 else ''}" + rng.choice(("</body></html>", ""))
