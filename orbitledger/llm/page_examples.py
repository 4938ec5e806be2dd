"""Labelled example pages, put together from the usual parts of web pages.

Every part of a page is a block with ``data-main="1"`` (the article) or ``data-main="0"``
(everything around it); the mark holds for all blocks inside. All text is made up. The
examples only show which kinds of blocks, names, lengths and links go with which label.
"""

from __future__ import annotations

import random

WORDS = "river stone morning letter garden window silver paper winter harbour market small bright slowly under".split()
# Tags and names that people give to the parts around an article, and to the article itself.
AROUND = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs toc topbar tabs"),
    "header": ("header div", "header masthead banner logo site top branding"),
    "footer": ("footer div", "footer copyright bottom colophon legal foot"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended trending popular more tags complementary"),
    "notice": ("div section aside dialog", "notice cookie cookies consent alert popup modal overlay gdpr message warning"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsored sponsor promo promotion banner adsense"),
    "form": ("form div", "form newsletter subscribe signup login search contact subscription"),
    "comments": ("section div ol ul", "comments comment replies reply disqus discussion responses respond feedback"),
    "share": ("div ul", "share social sharing follow buttons toolbar"),
}
# Names that say nothing about a part of an article, though some of them also stand for parts around one.
WITHIN = "message more top text intro lead body box wide note section row col first last block item highlight info module".split()
ARTICLE = ("article main div section", "article content post entry story main text body blog prose")


def example_pages(count: int = 250, seed: int = 3) -> list[str]:
    """``count`` labelled pages; the same arguments give the same pages."""
    draw = random.Random(seed)
    return [_page(draw) for _ in range(count)]


def _sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choices(WORDS, k=words)).capitalize() + draw.choice("....!?")


def _paragraph(draw: random.Random) -> str:
    if draw.random() < 0.1:  # some texts have no sentences
        return " ".join(draw.choices(WORDS, k=draw.randint(10, 150)))
    return " ".join(_sentence(draw, draw.randint(4, 18)) for _ in range(draw.randint(1, 6)))


def _open(draw: random.Random, kind: tuple[str, str], mark: int | None, named: float) -> tuple[str, str]:
    tag = draw.choice(kind[0].split())
    names = " ".join(draw.sample(kind[1].split(), draw.choice((1, 1, 2))))
    # Generic tags say little without a name; parts with a tag of their own often have none.
    attribute = f' {draw.choice(("class", "class", "id"))}="{names}"' if tag in ("div", "section", "ul", "ol") or draw.random() < named else ""
    return f"<{tag}{attribute}" + ("" if mark is None else f' data-main="{mark}"') + ">", f"</{tag}>"


def _around(draw: random.Random, part: str) -> str:
    start, end = _open(draw, AROUND[part], 0, 0.5)
    links = "".join(f'<li><a href="/x">{" ".join(draw.choices(WORDS, k=draw.randint(1, 4)))}</a></li>' for _ in range(draw.randint(2, 7)))
    if part in ("menu", "share"):
        inside = links if start.startswith("<ul") else f"<ul>{links}</ul>"
    elif part == "comments":
        inside = "".join(f"<div>{draw.choice(('<p>', '<h4>'))}{_paragraph(draw)}</div>" for _ in range(draw.randint(1, 4)))
    elif part == "sidebar":
        inside = f"<h3>{_sentence(draw, 2)}</h3>" + draw.choice((f"<ul>{links}</ul>", f"<p>{_paragraph(draw)}</p>"))
    elif part == "form":
        inside = f"<p>{_sentence(draw, 6)}</p><label>{_sentence(draw, 2)}</label><input><button>{_sentence(draw, 1)}</button>"
    else:
        text = _paragraph(draw) if draw.random() < 0.6 else _sentence(draw, 3)
        inside = draw.choice((text, f"<p>{text}</p>", f'<a href="/x">{_sentence(draw, 2)}</a> {text}'))
    return start + inside + end


def _links(draw: random.Random, count: int) -> str:
    return "".join(f'<li><a href="/x">{" ".join(draw.choices(WORDS, k=draw.randint(1, 8)))}</a></li>' for _ in range(count))


def _article(draw: random.Random) -> str:
    start, end = _open(draw, ARTICLE, 1, 0.4)
    if draw.random() < 0.25:  # all there is may be a line or two
        start, end = draw.choice(("<article", "<main")) + ' data-main="1">', ""
        parts = [f"<p>{_sentence(draw, draw.randint(2, 9))}</p>" for _ in range(draw.randint(1, 2))]
        return start + "".join(_with_parts_around(draw, parts)) + start.split()[0].replace("<", "</") + ">"
    parts = [f"<{draw.choice(('h1', 'h1', 'h2'))}>{_sentence(draw, draw.randint(2, 10))}"] if draw.random() < 0.8 else []
    if parts:
        parts[0] += f"</{parts[0][1:3]}>"
    if draw.random() < 0.25:  # verse, captions, scores: an article of short lines
        parts += [f"<p>{' '.join(draw.choices(WORDS, k=draw.randint(1, 4)))}{draw.choice(('', '.'))}</p>" for _ in range(draw.randint(5, 40))]
    for _ in range(draw.randint(1, 8)):
        text = _paragraph(draw)
        parts.append(
            draw.choices(
                (
                    f"<p>{text}</p>",
                    f"<h2>{_sentence(draw, 3)}</h2><p>{text}</p>",
                    f"<ul><li>{_sentence(draw, 5)}</li><li>{text}</li></ul>",
                    f"<blockquote><p>{text}</p></blockquote>",
                    f"<table><tr><td>{_sentence(draw, 2)}</td><td>{_sentence(draw, 3)}</td></tr></table>",
                    f"<pre>{text}</pre>",
                    f"<figure><figcaption>{_sentence(draw, 6)}</figcaption></figure>",
                    f"<div>{text}</div>",
                    text,
                    f'<p><a href="/x">{text}</a></p>',
                    f"<ul>{_links(draw, draw.randint(2, 6))}</ul>",
                    f'<{draw.choice(("div", "p", "section"))} class="{draw.choice(WITHIN)}">{text}',
                ),
                (12, 2, 1, 1, 1, 1, 1, 1, 1, 2, 2, 3),
            )[0]
        )
        if 'class="' in parts[-1]:
            parts[-1] += f"</{parts[-1][1:].split()[0]}>"
    return start + "".join(_with_parts_around(draw, parts)) + end


def _with_parts_around(draw: random.Random, parts: list[str]) -> list[str]:
    """Some articles have a header, a footer, buttons, forms or other parts inside that do not belong to the text."""
    if draw.random() < 0.3:
        parts.insert(0, f'<header data-main="0">{draw.choice(("<h1>", "<p>", "<div>"))}{_sentence(draw, draw.randint(2, 8))}</header>')
    if draw.random() < 0.3:
        parts.append(f'<footer data-main="0">{draw.choice(("", "<p>"))}{_sentence(draw, draw.randint(2, 8))}</footer>')
    if draw.random() < 0.3:
        parts.insert(draw.randint(1, len(parts)), f'<button data-main="0">{" ".join(draw.choices(WORDS, k=draw.randint(1, 3)))}</button>')
    for part in draw.sample(sorted(AROUND), draw.choice((0, 0, 0, 1, 2))):
        parts.insert(draw.randint(1, len(parts)), _around(draw, part))
    return parts


def _page(draw: random.Random) -> str:
    before = [_around(draw, p) for p in draw.sample(("menu", "header", "notice", "advert", "share", "form"), draw.randint(0, 4))]
    after = [_around(draw, p) for p in draw.sample(("footer", "sidebar", "comments", "advert", "notice", "form", "share"), draw.randint(0, 5))]
    body = "".join([*before, _article(draw), *after])
    return f'<div class="{draw.choice(("page", "wrapper", "container"))}" data-main="0">{body}</div>' if draw.random() < 0.4 else body
