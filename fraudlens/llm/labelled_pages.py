"""Small web pages with their main blocks, from which the block classifier learns.

All are invented. The numbers are the places of the main blocks, from 0.
"""

LONG = "The committee published its findings on Tuesday after a review that took most of the year and drew on many sources."
MIDDLE = "Several members asked for more time to read the report."
LINKED = "A <a href='/r'>full report</a> is available to everyone who asks for it at the office in person or by letter."

LABELLED_PAGES: list[tuple[str, list[int]]] = [
    # A marked article between a menu, an advert and a footer.
    (f"<body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav><div class='ad'>Buy two, get one free today.</div>"
     f"<article><h1>Findings published</h1><p>{LONG}</p><p>Yes.</p><p>{MIDDLE}</p></article><footer>Copyright of the paper</footer></body>", [3, 4, 5, 6]),
    # The same with a long advert and a notice beside a short article.
    (f"<body><div class='cookie-notice'>{LONG} {MIDDLE}</div><main><h1>Short</h1><p>Done.</p><p>{LINKED}</p></main>"
     f"<aside><p>{LONG}</p></aside><footer><p>{MIDDLE}</p><a href='/i'>Imprint</a></footer></body>", [1, 2, 3]),
    # Lists of links inside an article belong to it.
    (f"<article><p>{LONG}</p><ul><li><a href='/1'>First source</a></li><li><a href='/2'>Second source</a></li></ul><p>Ends here.</p></article>"
     "<section id='comments'><p>I do not agree with any of this, and here is why I think so.</p><p>Me too.</p></section>", [0, 1, 2, 3]),
    # No marked main part: length and links decide.
    (f"<div><a href='/'>Start</a></div><div><a href='/a'>About us</a></div><div><p>{LONG}</p><p>{MIDDLE}</p><p>{LINKED}</p></div>"
     "<div><a href='/x'>Next page</a></div><div><a href='/y'>Terms of use</a></div>", [2, 3, 4]),
    (f"<table><tr><td><a href='/'>Index</a></td></tr></table><h2>Minutes</h2><p>{LONG}</p><p>It rained.</p><p>{LONG}</p>"
     "<p><a href='/p'>Previous</a> <a href='/q'>next</a></p>", [1, 2, 3, 4]),
    (f"<p>{MIDDLE}</p>", [0]),
    ("<p>Short.</p>", [0]),
    # Text outside a marked main part, without a telling name.
    (f"<div>Today in the region</div><article><p>{MIDDLE}</p><p>{LONG}</p></article><div>{MIDDLE}</div>", [1, 2]),
    # A form and a menu alone hold no main text.
    (f"<form><p>{MIDDLE}</p><label>Name</label></form><div class='menu'><a href='/'>Home</a></div>", []),
]
