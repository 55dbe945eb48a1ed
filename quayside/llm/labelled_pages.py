"""Made-up pages whose main text is labelled, for training the main-text model.

The words are nonsense; what matters is the layout.  Pages differ in how they wrap the
article, in what surrounds and interrupts it, and in how long the blocks are.
"""

from __future__ import annotations

from random import Random

_SYLLABLES = "ba de fi go lu mar ten sol vik ra ne tho pel sa quin or est ul ing pre".split()


def labelled_pages(count: int = 500, seed: int = 7) -> list[str]:
    """HTML pages in which an element with ``data-label="main"`` holds each part of the article."""
    return [_page(Random(f"{seed}/{k}")) for k in range(count)]


def _words(r: Random, low: int, high: int) -> str:
    text = " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high)))
    return text.capitalize()


def _sentences(r: Random, most: int = 6) -> str:
    return " ".join(_words(r, 1, 18) + r.choice("...!?") for _ in range(r.randint(1, most)))


def _links(r: Random) -> str:
    return "".join(f'<li><a href="/x">{_words(r, 1, 3)}</a></li>' for _ in range(r.randint(2, 8)))


def _box(r: Random, tag: str, names: str, inner: str) -> str:
    kind = r.choice(["class", "class", "id"])
    return f'<{tag} {kind}="{r.choice(names.split())}">{inner}</{tag}>'


def _aside(r: Random) -> str:
    """Something that isn't the article, whatever its text looks like."""
    text = r.choice([_sentences(r, 3), f"<p>{_sentences(r)}</p>", f"<p>{_sentences(r)}</p><p>{_words(r, 1, 4)}</p>"])
    return r.choice([
        lambda: _box(r, r.choice(["div", "div", "aside", "section"]), "ad ads advert advertisement sponsored promo banner", text),
        lambda: _box(r, "div", "cookie cookie-notice consent notice alert gdpr", f"{text}<button>{_words(r, 1, 2)}</button>"),
        lambda: f"<aside>{text}</aside>",
        lambda: f"<aside><h3>{_words(r, 1, 4)}</h3><ul>{_links(r)}</ul></aside>",
        lambda: _box(r, "div", "sidebar widget related recommended share social newsletter breadcrumbs", text),
        lambda: _box(r, "div", "sidebar widget related share social menu", f"<ul>{_links(r)}</ul>"),
        lambda: f"<form action='/s'><label>{_words(r, 1, 4)}</label><input name=q><p>{_sentences(r, 2)}</p>"
                f"<button>{_words(r, 1, 2)}</button></form>",
    ])()


def _comments(r: Random) -> str:
    one = lambda: r.choice([f"<p>{_sentences(r)}</p>", f"<div class=comment><b>{_words(r, 1, 2)}</b><p>{_sentences(r)}</p></div>",
                            f"<li>{_sentences(r)}</li>", f"<article class='comment'><p>{_sentences(r)}</p></article>"])
    return _box(r, r.choice(["div", "section", "ol"]), "comments comment-list discussion responses replies",
                "".join(one() for _ in range(r.randint(1, 5))))


def _article(r: Random) -> str:
    def block() -> str:
        return r.choice([
            *[lambda: f"<p>{_sentences(r)}</p>"] * 6, lambda: f"<p>{_words(r, 1, 3)}.</p>", lambda: f"<p>{_words(r, 1, 12)}</p>",
            lambda: f"<h2>{_words(r, 1, 6)}</h2>", lambda: f"<blockquote>{_sentences(r, 2)}</blockquote>",
            lambda: "<ul>" + "".join(f"<li>{_words(r, 1, 12)}</li>" for _ in range(r.randint(2, 5))) + "</ul>",
            lambda: f"<pre>{_words(r, 2, 20)}</pre>", lambda: f'<p>{_words(r, 2, 9)} <a href="/y">{_words(r, 1, 4)}</a>.</p>',
            lambda: f"<table><tr><td>{_words(r, 1, 3)}</td><td>{_words(r, 1, 3)}</td></tr></table>",
            lambda: f"<div>{_sentences(r)}</div>"])()

    parts = [f"<h1>{_words(r, 1, 10)}</h1>"] if r.random() < 0.85 else []
    parts += [block() for _ in range(r.randint(1, 10))]
    out = "".join(f'<div data-label="main">{p}</div>' for p in parts[:1])
    for part in parts[1:]:
        if r.random() < 0.12:
            out += _aside(r)
        # The label sits on the block itself, so that it adds no element.
        out += part.replace(">", ' data-label="main">', 1)
    return out


def _page(r: Random) -> str:
    article = _article(r) + (_comments(r) if r.random() < 0.15 else "")
    wrap = r.choice(["article", "article", "article", "main", "div", "section", ""])
    if wrap in ("div", "section"):
        article = _box(r, wrap, "content post entry article story text body main page-content", article)
    elif wrap:
        article = f"<{wrap}>{article}</{wrap}>"
    if r.random() < 0.25 and not article.startswith("<main"):
        article = f"<main>{article}</main>"
    menu = f"<ul>{_links(r)}</ul>"
    top = [r.choice([f"<nav>{menu}</nav>", f"<header>{_words(r, 1, 5)}<nav>{menu}</nav></header>",
                     _box(r, "div", "nav menu navbar header top", menu), f"<header><h1>{_words(r, 1, 4)}</h1><p>{_words(r, 2, 8)}</p></header>"])]
    top += [_aside(r) for _ in range(r.choice([0, 1, 1, 2]))]
    end = [_aside(r) for _ in range(r.choice([0, 0, 1, 2]))]
    if r.random() < 0.4:
        end.insert(0, _comments(r))
    end.append(r.choice([f"<footer>&copy; {_words(r, 1, 12)} &middot; {_sentences(r, 2)}</footer>",
                         f"<footer><p>{_sentences(r, 2)}</p><ul>{_links(r)}</ul></footer>",
                         _box(r, "div", "footer copyright legal bottom", f"&copy; {_sentences(r, 2)}"), ""]))
    return f"<html><head><title>{_words(r, 1, 5)}</title></head><body>{''.join(top)}{article}{''.join(end)}</body></html>"
