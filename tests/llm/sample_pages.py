"""Fictional, hand-written HTML pages in common layouts, each paired with its expected main text."""

TITLE = "Why the river moved"
FIRST_PARAGRAPH = (
    "The river left its bed in a single night, and by morning the old bridge spanned a meadow. "
    "Nobody in the village had heard anything but rain."
)
SECOND_PARAGRAPH = (
    "Surveyors came in the spring. They measured the new banks, argued for a week, and concluded "
    "that the water had simply found a shorter way to the sea."
)
THIRD_PARAGRAPH = (
    "The ferryman bought sheep. He says that the work is much the same, only slower."
)
COMMENT = "I grew up near there and my grandmother told this story quite differently, as I recall."
AUTHOR_BIO = (
    "Marta writes about landscapes and the people who have to put up with them."
)
MENU = "".join(
    f'<li><a href="/{n}">{n}</a></li>' for n in ("Home", "World", "Science", "About us")
)
PLAIN_TEXT = "\n\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><html><head><title>{TITLE} | Gazette</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><h1>The Gazette</h1><p>News since 1901</p></header>
        <nav><ul>{MENU}</ul></nav><main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad">Buy two boats and get the third one free, this week only.</div>
        <h2>What came next</h2><p>{SECOND_PARAGRAPH}</p><ul><li>New maps</li><li>A longer walk</li></ul>
        <script>document.write("</p>")</script><p>{THIRD_PARAGRAPH}</p>
        <div class="share"><a href="#">Share</a> <a href="#">Print</a></div></article>
        <section id="comments"><h3>2 comments</h3><article class="comment"><p>{COMMENT}</p>
        </article></section></main><aside><h3>About</h3><p>{AUTHOR_BIO}</p></aside>
        <footer>&copy; Gazette &middot; {AUTHOR_BIO}</footer></body></html>""",
        "\n\n".join(
            [
                TITLE,
                FIRST_PARAGRAPH,
                "What came next",
                SECOND_PARAGRAPH,
                "New maps",
                "A longer walk",
                THIRD_PARAGRAPH,
            ]
        ),
    ),
    "named": (
        f"""<div id="cookieBanner">This site stores small files on your device.<button>OK</button>
        </div><div class="top-menu"><ul>{MENU}</ul></div><div class="wrapper">
        <div class="post"><h2 class="title">{TITLE}</h2><div class="post-content"><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div></div><div class="comments-area"><div class="comment">
        <b>ann</b><p>{COMMENT}</p></div><div class="comment"><b>bo</b><p>{COMMENT} {AUTHOR_BIO}</p></div>
        <form><label>Your name</label><input><textarea>Say it</textarea></form></div>
        <div id="right_sidebar"><p>{AUTHOR_BIO}</p></div></div><div id="footer">Imprint</div>""",
        PLAIN_TEXT,
    ),
    "unnamed": (
        f"""<div class="x1"><div><a href="/">Home</a> | <a href="/a">Archive</a></div></div>
        <div class="x2"><div class="k9"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>
        </div><div class="zq"><h4>More stories</h4><ul>{MENU}</ul></div></div>
        <div class="x3">&copy; 2019 The Gazette</div>""",
        PLAIN_TEXT,
    ),
    "table": (
        f"""<table><tr><td><a href="/">Home</a><br><a href="/l">Links</a></td><td><h1>{TITLE}</h1>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</td></tr></table><div><a href="/m">Write to us</a></div>""",
        PLAIN_TEXT,
    ),
    "bare": (
        f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}",
        PLAIN_TEXT,
    ),
    "menu only": (f"<nav><ul>{MENU}</ul></nav><footer>{AUTHOR_BIO}</footer>", ""),
}
