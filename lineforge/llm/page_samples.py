"""Labelled web pages for fitting the main-text model, composed by rule.

Every page has an article in one of several kinds of markup, with menus, notices, adverts,
forms and comments before, inside and after it. All texts are made up of filler words.
"""

from __future__ import annotations

import random

WORDS = (
    "river light stone garden paper window summer market letter forest engine silver morning "
    "travel number music winter corner bridge island simple narrow quiet early often under"
).split()

# What holds an article, from the outside in.
ARTICLES = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'><div class='post-body'>{}</div></div>",
    "<section class='entry-content'>{}</section>",
    "<div role='main'>{}</div>",
    "<div class='page'><div class='article-text story'>{}</div></div>",
    "<article class='post'><div class='text'>{}</div></article>",
]

# What stands around an article or interrupts it. L is a list of links, S a short text, T a
# text of sentences.
AROUND = [
    "<nav><ul>{L}</ul></nav>", "<div class='menu'><ul>{L}</ul></div>", "<ul class='navigation'>{L}</ul>",
    "<div class='breadcrumbs'>{S}</div>", "<header><h2>{S}</h2><p>{S}</p></header>",
    "<div id='header'><p>{S}</p></div>", "<div class='top-banner'>{T}</div>",
]
BETWEEN = [
    "<div class='ad'>{T}</div>", "<div class='ads'><p>{T}</p></div>", "<div class='advert'>{S}</div>",
    "<aside class='advertisement'><p>{T}</p></aside>", "<div class='sponsored'><p>{T}</p></div>",
    "<div class='promo'>{T}</div>", "<aside><p>{T}</p></aside>", "<div class='sidebar'><h3>{S}</h3><p>{T}</p></div>",
    "<div class='notice'><p>{T}</p></div>", "<div class='cookie-notice'>{T}</div>",
    "<div id='cookie-consent'><p>{T}</p><button>{S}</button></div>", "<div class='newsletter'><p>{T}</p></div>",
    "<form><label>{S}</label><p>{T}</p><button>{S}</button></form>", "<form class='subscribe'><p>{S}</p></form>",
    "<div class='share social'>{S}</div>", "<div class='related'><h3>{S}</h3><ul>{L}</ul></div>",
    "<div class='widget'><p>{T}</p></div>", "<div class='popup modal'><p>{T}</p></div>",
]
AFTER = [
    "<footer>&copy; {S}</footer>", "<div class='footer'><p>{S}</p></div>", "<footer><p>{T}</p><ul>{L}</ul></footer>",
    "<div id='comments'><h3>{S}</h3><p>{T}</p><p>{T}</p></div>",
    "<section class='comments'><div class='comment'><p>{T}</p></div><div class='comment'><p>{T}</p></div></section>",
    "<ol class='comment-list'><li><p>{T}</p></li><li>{T}</li></ol>", "<div class='reply'><p>{T}</p></div>",
    "<div class='legal disclaimer'>{T}</div>",
]


def _text(pick: random.Random, sentences: int) -> str:
    return " ".join(
        " ".join(pick.choices(WORDS, k=pick.randint(1, 18))).capitalize() + "."
        for _ in range(sentences)
    )


def _filled(pick: random.Random, pattern: str, label: int) -> tuple[str, list[int]]:
    """The pattern with texts put in, and a label for each of its blocks."""
    html, labels = "", []
    for part in pattern.replace("{", "\0{").replace("}", "}\0").split("\0"):
        if part == "{L}":
            links = pick.randint(2, 6)
            html += "".join(f"<li><a href='/'>{pick.choice(WORDS)}</a></li>" for _ in range(links))
            labels += [label] * links
        elif part in ("{S}", "{T}"):
            short = " ".join(pick.choices(WORDS, k=pick.randint(1, 5)))
            html += short if part == "{S}" else _text(pick, pick.randint(1, 5))
            labels.append(label)
        else:
            html += part
    return html, labels


def _article(pick: random.Random) -> tuple[str, list[int]]:
    parts = [("<h1>{S}</h1>", 1)] if pick.random() < 0.8 else []
    for _ in range(pick.randint(1, 9)):
        kinds = ["<p>{T}</p>"] * 12 + [
            "<p>{S}</p>", "<p>{S}.</p>", "<h2>{S}</h2>", "<p><b>{T}</b><br></p>", "<p><b>{T}<br>",
            "<blockquote><p>{T}</p></blockquote>", "<ul><li>{S}</li><li>{T}</li></ul>", "<div>{T}</div>",
            "<p>{T} <a href='/'>link</a></p>", "<table><tr><td>{S}</td><td>{S}</td></tr></table>",
            "<figure><figcaption>{S}</figcaption></figure>", "<pre>{S}</pre>", "<h3>{S}</h3>",
        ]
        parts.append((pick.choice(kinds), 1))
        if pick.random() < 0.12:
            parts.append((pick.choice(BETWEEN + AFTER[3:7]), 0))
    html, labels = "", []
    for pattern, label in parts:
        piece, own = _filled(pick, pattern, label)
        html, labels = html + piece, labels + own
    return html, labels


def labelled_pages(count: int = 250, seed: int = 5) -> list[tuple[str, list[int]]]:
    """Pages with a label for each block: 1 for the article, 0 for everything else."""
    pick = random.Random(seed)
    pages = []
    for _ in range(count):
        html, labels = "<html><head><title>page</title></head><body>", []
        before = pick.sample(AROUND, pick.randint(0, 2)) + pick.sample(BETWEEN, pick.randint(0, 2))
        after = pick.sample(BETWEEN, pick.randint(0, 2)) + pick.sample(AFTER, pick.randint(0, 3))
        for pattern in before:
            piece, own = _filled(pick, pattern, 0)
            html, labels = html + piece, labels + own
        text, own = _article(pick)
        html, labels = html + pick.choice(ARTICLES).format(text), labels + own
        for pattern in after:
            piece, own = _filled(pick, pattern, 0)
            html, labels = html + piece, labels + own
        pages.append((html + "</body></html>", labels))
    return pages
