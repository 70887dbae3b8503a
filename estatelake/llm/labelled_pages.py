"""Made-up pages with marked main text, from which the page model learns.

Each page is put together at random from parts that real sites have, with the names that their
markup usually gives them.  ``data-main`` says whether an element and what it holds belong to the
main text (1) or not (0); the model reads it as the label and never as a feature.
"""

from __future__ import annotations

import random

CONTENT = """article main section.article div.content div.article-body div.post-content div.entry-content
    div.story div.post div#content div#main-content div.text div.article div.page-content div.blog-post""".split()
OTHER = """nav nav.menu ul.menu div.menu div.navigation div.breadcrumbs header header.site-header div.header
    div.masthead div.banner footer footer.site-footer div.footer div.copyright aside aside.sidebar div.sidebar
    div.widget div.related div.recommended div.promo div.ad div.ads div.advert div.advertisement div.sponsored
    div.cookie-notice div.consent div.notice div.alert div.newsletter div.subscribe form form.search form.login
    div.share div.social div.comments section.comments div#comments ol.comment-list div.comment div.reply
    div.disclaimer div.pagination div.tags div.popup div.modal div.toolbar""".split()
INSIDE = """div.comments section.comments aside div.ad div.related div.share form div.newsletter div.notice
    nav footer div.sponsored div.promo""".split()
PLAIN = "div div.wrapper div.container div.row div.column div.inner section".split()
SYLLABLES = "ka lo mi ter an de sol vi ra pen tu gor el is no fa".split()


def _text(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "!", ""])


def _element(kind: str, inner: str, main: int | None = None) -> str:
    tag, mark, name = kind.partition("." if "." in kind else "#")
    named = f' {"class" if mark == "." else "id"}="{name}"' if name else ""
    label = "" if main is None else f' data-main="{main}"'
    return f"<{tag}{named}{label}>{inner}</{tag}>"


def _links(rng: random.Random) -> str:
    return "".join(f'<li><a href="/x">{_text(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 8)))


def _other(rng: random.Random, kinds: list[str]) -> str:
    inner = rng.choice([f"<ul>{_links(rng)}</ul>", _text(rng, 2, 30), f"<p>{_text(rng, 3, 60)}</p>" * rng.randint(1, 3),
                        f"<h3>{_text(rng, 1, 4)}</h3><p>{_text(rng, 3, 40)}</p>"])
    return _element(rng.choice(kinds), inner, 0)


def _main(rng: random.Random) -> str:
    parts = [f"<h1>{_text(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 9)):
        parts.append(rng.choice([
            f"<p>{_text(rng, 1, 120)}</p>", f"<p>{_text(rng, 10, 90)}</p>", f"<p><b>{_text(rng, 3, 40)}<br>",
            f"<p>{_text(rng, 5, 40)} <a href='/y'>{_text(rng, 1, 4)}</a> {_text(rng, 5, 30)}</p>",
            f"<h2>{_text(rng, 1, 7)}</h2>", f"<ul><li>{_text(rng, 2, 20)}</li><li>{_text(rng, 2, 20)}</li></ul>",
            f"<blockquote>{_text(rng, 5, 40)}</blockquote>", f"<div>{_text(rng, 8, 80)}</div>",
            f"<table><tr><td>{_text(rng, 1, 5)}</td><td>{_text(rng, 1, 5)}</td></tr></table>"]))
        if rng.random() < 0.12:
            parts.append(_other(rng, INSIDE))
    return "".join(parts)


def labelled_pages(pages: int = 400, seed: int = 1) -> list[str]:
    """So many pages; the same ones for the same seed."""
    rng, out = random.Random(seed), []
    for _ in range(pages):
        main = _element(rng.choice(CONTENT if rng.random() < 0.85 else PLAIN), _main(rng), 1)
        before = [_other(rng, OTHER) for _ in range(rng.randint(0, 4))]
        after = [_other(rng, OTHER) for _ in range(rng.randint(0, 4))]
        inner = "".join([*before, main, *after])
        for _ in range(rng.randint(0, 2)):
            inner = _element(rng.choice(PLAIN), inner)
        out.append(f"<html><head><title>{_text(rng, 1, 5)}</title></head><body>{inner}</body></html>")
    return out
