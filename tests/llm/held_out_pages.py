"""Handwritten HTML pages modeled on common site layouts. All text is synthetic.

Square brackets mark the main content lines. These pages are held out for evaluation only: any page
used to tune the extractor must be moved to the layouts in ``test_html_extraction``.
"""

ONE, TWO, THREE, REMARK = """
The harbour wall was rebuilt last spring, after two winters of storms had loosened its stones.
Engineers expect the new wall to last a century, although the sea has risen faster than planned.
Work on the northern pier begins in May, and the ferry will use the fishing quay until autumn.
I walk there every morning and have never seen so few boats, which nobody seems to mention.
""".strip().split("\n")
LINKS = '<ul><li><a href="/a">Harbour</a></li><li><a href="/b">Weather</a></li></ul>'
HEADLINE = "A new wall for the harbour"
H1, P1, P2, P3 = f"<h1>[{HEADLINE}]</h1>", *(
    f"<p>[{text}]</p>" for text in (ONE, TWO, THREE)
)

HELD_OUT_PAGES = {
    "blog": f"""
        <div id="page" class="hfeed site"><header id="masthead"><p class="site-title">Quay Notes</p>
        <nav>{LINKS}</nav></header><div id="primary"><article class="post-41 hentry tag-ads">
        <header class="entry-header">{H1}</header><div class="entry-content">{P1}{P2}{P3}
        <div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3>{LINKS}</div></div></article>
        <div id="comments" class="comments-area"><h2>2 thoughts on this</h2><ol><li class="depth-1">
        <p>{REMARK}</p></li></ol></div></div><div id="secondary">{LINKS}</div></div>""",
    "news": f"""
        <div class="gdpr-overlay"><p>We and our partners store data on your device.</p></div>
        <main><div class="ArticleHead">{H1}</div><div class="ArticleBody">{P1}
        <div class="dfp-ad-container"><span>Advertisement</span></div>{P2}
        <div class="RelatedStories"><h2>More on this story</h2>{LINKS}</div>{P3}</div></main>
        <div class="GlobalFooter"><p>All rights reserved by the publisher.</p></div>""",
    "manual": f"""
        <div class="wy-nav-side">{LINKS}</div><div class="document" role="main">
        <section id="a-new-wall">{H1}{P1}
        <section id="navigation-lights"><h2>[Navigation lights]</h2>
        {P2}<div class="highlight"><pre>[<span class="c">tide</span> --height 4]</pre>
        </div></section>
        <section id="search-and-rescue"><h2>[Search and rescue]</h2>{P3}</section></section></div>
        <footer><p>Built with a documentation tool.</p></footer>""",
    "encyclopedia": f"""
        <div id="mw-panel">{LINKS}</div><div id="content" class="mw-body">{H1}<div id="bodyContent">
        {P1}<h2><span class="mw-headline" id="Social_history">[Social history]</span></h2>{P2}
        <table class="wikitable"><tr><td>[Length]</td><td>[410 metres]</td></tr></table>{P3}
        <div class="navbox">{LINKS}</div></div></div>
        <div id="footer">Text is freely licensed.</div>""",
    "generated classes": f"""
        <div class="sc-1x9kq">{LINKS}</div><div class="sc-7hh2p"><div class="sc-90aab">{H1}
        <p class="sc-kk31z">[{ONE}]</p><p class="sc-kk31z">[{TWO}]</p>
        <p class="sc-kk31z">[{THREE}]</p>
        </div><div class="sc-55tre"><h3>Responses</h3><div><a href="/u">Kit</a><p>{REMARK}</p></div>
        </div></div>""",
    "utility classes": f"""
        <nav class="flex gap-4">{LINKS}</nav><article class="prose mx-auto max-w-2xl">{H1}
        <p class="mt-4 text-lg">[{ONE}]</p><blockquote class="border-l-4 pl-4">{P2}</blockquote>{P3}
        <aside class="rounded bg-gray-100"><p>Get our weekly letter about the coast.</p></aside>
        </article>""",
    "old tables": f"""
        <table><tr><td colspan="2"><b>The Harbour Pages</b></td></tr><tr><td>{LINKS}</td>
        <td>{H1}{P1}{P2}{P3}</td></tr>
        <tr><td colspan="2">&copy; 1999 The webmaster</td></tr></table>""",
    "recipe": f"""
        <header>{LINKS}</header><article>{H1}{P1}<div class="recipe-ingredients"><h2>[You need]</h2>
        <ul><li>[Two fish]</li><li>[One lemon]</li></ul></div><div class="mediavine-adunit">Save on
        nets this week only.</div><div class="recipe-method"><h2>[Method]</h2>{P2}</div>
        <div class="newsletter-cta"><p>Never miss a recipe again.</p>
        <input><button>Go</button></div>
        </article>""",
    "German": f"""
        <div id="kopf">{LINKS}</div><div id="inhalt"><div class="artikel">{H1}{P1}{P2}{P3}</div>
        <div class="leserbriefe"><h3>Kommentare</h3><div><p>{REMARK}</p></div></div></div>
        <div id="fuss">&copy; Hafenblatt</div>""",
    "marked phrases": f"""
        <article>{H1}<p>[<span class="dropcap">T</span>he wall cost <span class="amount">four
        million</span>, says the <a class="social-policy" href="/c">council</a>.]</p>{P2}
        <p class="sponsored-link"><a href="/x">Cheap ferry tickets for the summer</a></p>
        {P3}</article>""",
    "paper": f"""
        <div class="journal-banner">Coastal Letters</div><main>{H1}<section class="abstract">
        <h2>[Abstract]</h2>{P1}</section><section id="sec2"><h2>[Results]</h2>{P2}</section>
        <section id="sec3"><h2>[Discussion]</h2>{P3}</section></main>
        <div class="recommendations"><h2>Similar papers</h2>{LINKS}</div>""",
    "long thread": f"""
        <article>{H1}{P1}<section class="talkback"><h2>24 Comments</h2>
        {f'<div><a href="/u">Kit</a> <time>today</time><p>{REMARK}</p></div>' * 6}
        </section></article>""",
}
