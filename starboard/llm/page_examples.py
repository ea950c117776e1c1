"""Made-up pages whose main text is known, for training the block classifier.

Pages differ in how they mark their parts: by elements, by classes, by both or hardly at
all. The words are meaningless; only their number, punctuation and links matter.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

WRAPS = {
    "main": ["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>',
             '<div id="main"><div class="entry">{}</div></div>', '<main><div class="story">{}</div></main>',
             "<div><div>{}</div></div>", "<table><tr><td>{}</td></tr></table>",
             '<article class="hentry"><header>{}</header></article>'],
    "menu": ["<nav>{}</nav>", '<div class="menu">{}</div>', '<header>{}</header>', "<div>{}</div>"],
    "footer": ["<footer>{}</footer>", '<div id="footer">{}</div>', "<div>{}</div>"],
    "sidebar": ["<aside>{}</aside>", '<div class="sidebar widget">{}</div>', '<div class="related">{}</div>'],
    "advert": ['<div class="ad">{}</div>', '<div id="banner-top">{}</div>', '<section class="sponsored">{}</section>'],
    "notice": ['<div class="cookie-consent">{}</div>', '<div role="dialog">{}</div>', '<div class="notice">{}</div>'],
    "form": ["<form>{}</form>", '<div class="newsletter"><form>{}</form></div>'],
    "comments": ['<section id="comments">{}</section>', '<div class="comment-list"><article>{}</article></div>',
                 '<ol class="commentlist"><li>{}</li></ol>'],
    "unseen": ["<div hidden>{}</div>", '<div style="display: none">{}</div>'],
}


def _sentence(rnd: random.Random, longest: int) -> str:
    words = ["".join(rnd.choices("aeinorst", k=rnd.randrange(1, 9))) for _ in range(rnd.randrange(1, longest))]
    return " ".join(words).capitalize() + "."


def _prose(rnd: random.Random) -> str:
    return " ".join(_sentence(rnd, 20) for _ in range(rnd.choice([1, 1, 2, 5, 9])))


def _part(role: str, rnd: random.Random) -> tuple[str, set[str]]:
    """Markup of one part of a page, and the texts in it."""
    if role == "main":
        texts = [("h1", _sentence(rnd, 9)[:-1])] + [
            (rnd.choice(["p"] * 9 + ["h2", "li", "blockquote"]), _prose(rnd)) for _ in range(rnd.randrange(2, 9))]
    elif role in ("menu", "sidebar"):
        texts = [("li", _sentence(rnd, 4)[:-1]) for _ in range(rnd.randrange(2, 9))]
        return "<ul>" + "".join(f'<li><a href="/">{t}</a></li>' for _, t in texts) + "</ul>", {t for _, t in texts}
    else:
        texts = [(rnd.choice(["p", "div"]), _sentence(rnd, 16)) for _ in range(rnd.randrange(1, 4))]
    return "".join(f"<{tag}>{t}</{tag}>" for tag, t in texts), {t for _, t in texts}


def example_pages(count: int = 300, seed: int = 0) -> Iterator[tuple[str, set[str]]]:
    """Pages, each with the set of texts that belong to its article."""
    rnd = random.Random(seed)
    for _ in range(count):
        others = [r for r in WRAPS if r != "main" and rnd.random() < 0.6]
        order = [r for r in others if r in ("menu", "notice", "advert")] + ["main"] + [
            r for r in others if r not in ("menu", "notice", "advert")]
        page, wanted = "", set()
        for role in order:
            markup, texts = _part(role, rnd)
            if role == "main" and rnd.random() < 0.3:  # something else stands within the article
                inner = rnd.choice(["advert", "comments", "form", "sidebar", "unseen"])
                other, _ = _part(inner, rnd)
                markup += rnd.choice(WRAPS[inner]).format(other) + f"<p>{(more := _prose(rnd))}</p>"
                texts.add(more)
            page += rnd.choice(WRAPS[role]).format(markup)
            wanted = texts if role == "main" else wanted - texts
        yield f"<html><body>{page}</body></html>", wanted
