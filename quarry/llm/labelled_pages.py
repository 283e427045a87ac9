"""Labelled web pages to learn main text from: invented layouts, filled with invented words.

``data-main`` marks an element that holds the article, ``data-other`` one within
it that doesn't belong. In the layouts, P stands for a paragraph, S for a short
sentence, W for one to three words and L for a link.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    '<nav><ul><li>L</li><li>L</li><li>L</li></ul></nav><div class="ad">S</div><article data-main><h1>S</h1><p><b>P<br><p>P</p>'
    '<p>P</p><p>W</p></article><footer>&copy; W &middot; S</footer>',
    '<header><a href="/">W</a><ul class="menu"><li>L<li>L<li>L</ul></header><main data-main><h1>W</h1><p>P</p><h2>W</h2><p>P</p>'
    '<ul><li>S</li><li>S</li></ul><p>S</p></main><aside class="sidebar"><h3>W</h3><ul><li>L</li><li>L</li></ul></aside>'
    '<footer><p>S</p><p>L</p></footer>',
    '<div id="cookie-notice"><p>S</p><button>W</button></div><div id="top-menu">L L L L</div><div id="content" data-main><h1>S</h1>'
    '<div class="text"><p>P</p><p>P</p><blockquote>S</blockquote><p>P</p></div></div><div id="comments"><h3>W</h3>'
    '<div class="comment"><p>P</p></div><div class="comment"><p>S</p></div></div><div id="footer">S</div>',
    '<div class="header">W</div><div class="nav">L L L</div><div class="post" data-main><h2>S</h2><p>P</p><div class="advert" '
    'data-other>S</div><p>P</p><p>S</p></div><form><label>W</label><p>S</p><button>W</button></form><div class="related"><h4>W</h4>'
    '<p>L</p><p>L</p></div><div class="copyright">&copy; S</div>',
    '<div class="banner">S</div><table><tr><td class="left">L<br>L<br>L</td><td class="story" data-main><h1>W</h1><p>P<p>P<p>P</td>'
    '</tr></table><div class="bottom">L L W</div>',
    '<nav>L L L L L</nav><section class="article-body" data-main><h1>S</h1><p>S</p><p>P</p><figure><figcaption>S</figcaption>'
    '</figure><p>P</p><aside data-other><p>S</p></aside><p>P</p></section><section class="comments"><h2>W</h2><article><p>P</p>'
    '</article><article><p>S</p></article></section><footer><ul><li>L</li><li>L</li></ul></footer>',
    '<div class="notice" role="alert"><p>S</p></div><header><h1>W</h1><p>W</p></header><article data-main><h1>S</h1><p>P</p><pre>S'
    '</pre><p>P</p><form data-other><p>S</p></form></article><div class="sponsored"><p>P</p></div><div class="newsletter"><p>S</p>'
    '</div><footer>W</footer>',
    '<div><a href="/">W</a></div><div>L L L</div><div data-main><h1>S</h1><div>P</div><div>P</div><div>P</div></div><div>L L L</div>'
    '<div>&copy; W</div>',
]
_SYLLABLES = "ba den el fir gon hu ist kol lam mer no pol ras sen tu vor wi xan yel zu é ö".split()
_LABEL = re.compile(r"\b[PSWL]\b(?![^<]*>)")


def labelled_pages(copies: int = 40, seed: int = 11) -> list[str]:
    """``copies`` pages of each layout, with other words and lengths each time."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most)))

    def sentences(count: int, least: int, most: int) -> str:
        return " ".join(words(least, most).capitalize() + draw.choice("....!?") for _ in range(count))

    fill = {"P": lambda: sentences(draw.randint(1, 9), 4, 16), "S": lambda: sentences(draw.randint(1, 2), 3, 9),
            "W": lambda: words(1, 3).capitalize(), "L": lambda: f'<a href="/x">{words(1, 3)}</a>'}
    return [_LABEL.sub(lambda m: fill[m[0]](), layout) for layout in LAYOUTS for _ in range(copies)]
