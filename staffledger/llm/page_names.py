"""Generate realistic class names, ids and headings for synthetic web pages.

These are only used in training pages. The extractor never sees the word lists directly. It learns
from random variants built from them, and from as many non-semantic or misleading names.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase, digits

# Page parts and their common name stems. The first three belong to the article.
CONTENT = "content"
PASSAGE = "passage"
PHRASE = "phrase"
_STEMS = {
    CONTENT: "article main content post entry story text body page prose",
    PASSAGE: """note callout lead intro summary paragraph text section chapter figure caption table
        quote code example tip step list heading subtitle highlight info""",
    PHRASE: "highlight term link external ref note emphasis math price date name bold caps",
    "menu": "nav menu navigation breadcrumb pagination pager toolbar tabs",
    "header": "header masthead topbar branding logo",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side widget related recommended popular teaser share social tags",
    "notice": "dialog notice cookie consent gdpr alert popup modal banner paywall",
    "advert": "ad ads ad ads advert advertisement advertising sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments comment comments reply replies discussion responses thread",
}
_OTHER_PARTS = list(_STEMS)[3:]
_AFFIXES = """
    area bar block bottom box col container inner item left list module outer panel right row
    section site slot top unit user wrap wrapper
""".split()
_STATE_CLASS_TEMPLATES = (
    "has-{} with-{} no-{} {}-open {}-closed {}-enabled tag-{} category-{}".split()
)
_HEADINGS = {
    "sidebar": """Related articles, Related, Read more, Most popular, You may also like, Share this,
        More stories, Tags, Mehr zum Thema, À lire aussi, Te puede interesar""",
    "advert": "Advertisement, Sponsored, Ad, Paid content, Anzeige, Publicité, Publicidad",
    "form": "Newsletter, Subscribe, Sign up, Search, Leave a reply",
    "comments": """Comments, Comments, 3 comments, 1 comment, Reader comments, 12 responses,
        Replies, Join the discussion, Kommentare, Commentaires, Comentarios""",
}


def generate_pseudoword(rng: Random) -> str:
    """Generate a pronounceable placeholder for a brand or topic."""
    syllables = range(rng.randint(1, 3))
    return "".join(rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in syllables)


def generate_semantic_name(part: str, rng: Random) -> str:
    """Generate a name that identifies ``part``, with optional affixes, in a common naming style."""
    words = [rng.choice(_STEMS[part].split())]
    for _ in range(rng.choice([0, 1, 1, 2])):
        affix = rng.choice(_AFFIXES) if rng.random() < 0.5 else generate_pseudoword(rng)
        words.insert(rng.choice([0, len(words), len(words)]), affix)
    if part in _OTHER_PARTS and rng.random() < 0.15:
        words.insert(0, rng.choice(_STEMS[CONTENT].split()))
    if rng.random() < 0.15:
        return words[0] + "".join(map(str.title, words[1:]))
    return rng.choice(["-", "-", "_", "__", "", "", ""]).join(words)


def generate_nonsemantic_name(rng: Random) -> str:
    """Generate a build-tool-style hashed class name or a layout-only name."""
    if rng.random() < 0.5:
        return f"css-{''.join(rng.choices(ascii_lowercase + digits, k=6))}"
    return "-".join(rng.sample(_AFFIXES, rng.randint(1, 2)))


def generate_misleading_class(rng: Random) -> str:
    """Generate an article state class containing a boilerplate stem, such as ``has-sidebar``."""
    return rng.choice(_STATE_CLASS_TEMPLATES).format(_choose_other_stem(rng))


def generate_topic_anchor(rng: Random) -> str:
    """Generate a section id whose topic words may include a boilerplate stem."""
    words = [generate_pseudoword(rng) for _ in range(rng.randint(1, 2))]
    if rng.random() < 0.6:
        words.insert(rng.randint(0, 1), _choose_other_stem(rng))
    return "-".join(words)


def choose_heading(part: str, rng: Random) -> str | None:
    """Return a random heading for ``part``, or None if it does not usually have one."""
    return rng.choice(_HEADINGS[part].split(",")).strip() if part in _HEADINGS else None


def _choose_other_stem(rng: Random) -> str:
    return rng.choice(_STEMS[rng.choice(_OTHER_PARTS)].split())
