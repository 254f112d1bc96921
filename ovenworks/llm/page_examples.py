"""Small pages made up to train the extraction of main text.

Blocks that belong to the main text carry the attribute ``data-main``; it is only read for training.
"""

NAV = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact us</a></li></ul></nav>"
MENU = "<div class='{0}'><ul><li><a href='/1'>Start</a></li><li><a href='/2'>Recipes</a></li><li><a href='/3'>About</a></li></ul></div>"
SENTENCES = (
    "The dough rests for a day in the cold, and then it is shaped by hand.",
    "Nobody remembers who built the oven, but it still holds its heat until morning.",
    "Prices rose in spring. They fell again when the harvest came in.",
    "Short answer: yes.",
    "A river runs behind the mill, and in winter it carries ice down to the harbour where the boats wait.",
    "Why does it matter? Because salt slows the yeast.",
    "It works.",
    "And then",
)
HEADINGS = ("How the old mill works", "Bread and time", "Questions we hear", "Notes from the harbour")


def _prose(n: int, tag: str = "p") -> str:
    return "".join(f"<{tag} data-main>{SENTENCES[(n * 2 + i) % len(SENTENCES)]}</{tag}>" for i in range(2 + n % 3))


def _heading(n: int, tag: str = "h1") -> str:
    return f"<{tag} data-main>{HEADINGS[n % len(HEADINGS)]}</{tag}>"


def _aside(n: int) -> str:
    """What surrounds or interrupts main text, one sort after another."""
    sentence = SENTENCES[(n + 3) % len(SENTENCES)]
    return (
        f"<div class='ad'>{sentence}</div>",
        f"<div class='comments'><h3>Comments</h3><p>{sentence}</p><p>I tried this and it worked.</p></div>",
        f"<aside><h2>More stories</h2><p>{sentence}</p></aside>",
        f"<div class='cookie-notice'><p>We use cookies. {sentence}</p></div>",
        f"<form action='/s'><p>{sentence}</p><label>Your mail</label><button>Send</button></form>",
        f"<div id='sidebar'><p>{sentence}</p><ul><li><a href='/x'>Popular</a></li></ul></div>",
        f"<section class='advertisement'><p>{sentence}</p></section>",
        f"<div class='related'><ul><li><a href='/r'>{HEADINGS[n % 4]}</a></li></ul></div>",
        f"<section id='comments'><div class='comment'><p>{sentence}</p></div></section>",
        f"<div class='share'><a href='/t'>Share this page</a></div>",
        f"<div class='newsletter'><p>{sentence}</p></div>",
        f"<div role='alert'><p>{sentence}</p></div>",
    )[n % 12]


def example_pages() -> list[str]:
    """Pages of several layouts, each with different surroundings."""
    pages = []
    for n in range(36):
        before, after = _aside(n), _aside(n * 5 + 1)
        inside = _aside(n * 7 + 2) if n % 3 == 0 else ""
        top = NAV if n % 2 else MENU.format("menu" if n % 4 else "navbar")
        body = _heading(n) + _prose(n) + inside + _heading(n + 1, "h2") + _prose(n + 1)
        body += _aside(n + 4) + f"<p data-main>{SENTENCES[(n + 6) % 8]}</p>" if n % 5 < 2 else ""
        body += "<ul><li data-main>flour, water and salt</li><li data-main>a warm place</li></ul>" if n % 4 == 1 else ""
        body += "<table><tr><td data-main>Oven</td><td data-main>250 degrees</td></tr></table>" if n % 6 == 2 else ""
        main = (
            f"<article>{body}</article>",
            f"<main>{body}</main>",
            f"<div class='post-content'>{body}</div>",
            f"<div id='content'>{body}</div>",
            f"<main><article>{body}</article></main>",
            body,
        )[n % 6]
        header = f"<header><p>The Baker's Paper</p><p>{SENTENCES[n % 8]}</p></header>" if n % 3 else "<div class='header'>The Baker's Paper</div>"
        footer = (
            f"<footer>&copy; 2020 bakery.example &middot; {SENTENCES[(n + 1) % 8]}</footer>",
            f"<div class='footer'><p>All rights reserved.</p><p>{SENTENCES[(n + 2) % 8]}</p></div>",
        )[n % 2]
        pages.append(f"<html><head><title>{HEADINGS[n % 4]}</title></head><body>{header}{top}{before}{main}{after}{footer}</body></html>")
    return pages + [_framed_page(n) for n in range(12)]


def _framed_page(n: int) -> str:
    """Articles with a header of their own, sections, and layouts whose names or forms stand around the whole page."""
    byline = f"<p class='byline'>By the {('baker', 'miller', 'editor')[n % 3]}, 3 May</p>"
    head = f"<header>{_heading(n)}{byline if n % 2 else ''}</header>"
    parts = f"<section id='{('method', 'related-methods', 'results', 'history')[n % 4]}'>{_heading(n + 1, 'h2')}{_prose(n + 1)}</section>"
    foot = "<footer><p>Filed under bread</p><a href='/b'>More on bread</a></footer>" if n % 3 == 0 else ""
    article = f"<article>{head}{_prose(n)}{parts}{foot}</article>"
    body = (
        article,
        f"<div class='content with-sidebar'>{_heading(n)}{_prose(n)}{_aside(n)}{_prose(n + 1)}</div>",
        f"<div class='page has-menu'><div>{_heading(n)}{_prose(n)}{_prose(n + 2)}</div></div>",
    )[n % 3]
    page = f"<header><p>The Baker's Paper</p></header>{NAV}{body}{_aside(n * 3 + 1)}<footer>&copy; 2020 bakery.example</footer>"
    page = f"<form method='post' id='pageForm'>{page}</form>" if n % 2 else page
    return f"<html><head><title>{HEADINGS[n % 4]}</title></head><body>{page}</body></html>"
