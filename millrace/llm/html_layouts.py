"""Generate a small dataset of labelled blocks from synthetic pages with common layouts and placeholder text.

Blocks are classified on structural features only, so the placeholder word can safely encode the label.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from random import Random

from millrace.llm.html_blocks import extract_text_blocks

_MAIN, _OTHER = "story", "other"

_LAYOUTS = (
    # Semantic elements.
    "<header>{line}<nav>{menu}</nav></header>{notice}<article>{story}</article><aside>{teasers}</aside>"
    "<footer>{notice}{menu}</footer>",
    "<nav>{menu}</nav><main>{line}<article>{story}</article><section>{remarks}</section></main>{notice}",
    "<nav>{menu}</nav><article>{story}<div class=ad>{notice}</div>{passage}<aside>{remarks}</aside>{passage}{links}"
    "<section class=comments>{remarks}<form>{line}</form></section><footer>{line}</footer></article>",
    "<div>{menu}</div>{notice}<article>{brief}</article><div>{remarks}</div><footer>{notice}</footer>",
    "<article>{story}</article>",
    "<nav>{menu}</nav><main>{brief}</main>",
    "<article><header>{title}</header><div>{passage}{passage}</div>{ending}<footer>{line}</footer></article>",
    # Class names.
    "<div id=header>{line}{menu}</div><div class=cookie-notice>{notice}</div><div class=post>{story}</div>"
    "<div id=comments>{remarks}</div><div class=sidebar>{teasers}</div>{notice}",
    "<div class=menu>{menu}</div><div>{story}</div><div class=comments>{remarks}</div><div class=footer>{notice}</div>",
    "{menu}<div>{story}<div class=ad>{notice}</div>{passage}<div class=comments>{remarks}</div></div>{line}",
    # Headings.
    "{menu}<div>{story}{passage}<h2>Comments</h2>{remarks}</div>",
    # No markup hints.
    "<div>{line}{menu}</div>{notice}<div>{story}{passage}</div><div>{teasers}</div><div>{menu}{notice}</div>",
    "<table><tr><td>{menu}<td>{story}{passage}<td>{teasers}</table>{line}",
    "{menu}{story}{passage}{menu}{line}",
    "{menu}<div>{story}{passage}</div>",
    "<div>{menu}</div><div><div>{story}{passage}</div><div><div>{remarks}</div><div>{remarks}</div></div></div>",
)


def _generate_page_parts(rng: Random) -> dict[str, str]:
    def make_text(word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def make_link(word: str, min_words: int, max_words: int) -> str:
        return f"<a href=/>{make_text(word, min_words, max_words)}</a>"

    def make_paragraph() -> str:
        variants = [
            f"<p>{make_text(_MAIN, 15, 150)}</p>",
            f"<p>{make_text(_MAIN, 1, 14)}</p>",
            f"<p>{make_text(_MAIN, 2, 40)} {make_link(_MAIN, 1, 8)}</p>",
            f"<h2>{make_text(_MAIN, 1, 8)}</h2><p>{make_text(_MAIN, 20, 90)}</p>",
            f"<ul><li>{make_text(_MAIN, 1, 9)}<li>{make_text(_MAIN, 1, 4)} {make_link(_MAIN, 1, 4)}</ul>",
            f"<p>{make_text(_MAIN, 9, 80)}</p><p>{make_link(_MAIN, 2, 12)}</p><p>{make_text(_MAIN, 9, 80)}</p>",
        ]
        return rng.choices(variants, [10, 6, 4, 2, 2, 1])[0]

    def repeat(make_fragment: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(rng.randint(min_count, max_count))
        )

    title = f"<h1>{rng.choice([make_text, make_text, make_text, make_link])(_MAIN, 1, 12)}</h1>"
    links = f"<ul>{repeat(lambda: '<li>' + make_link(_OTHER, 1, 8), 2, 5)}</ul>"
    return {
        "title": title,
        "ending": f"<p>{make_text(_MAIN, 1, 20)}</p>",
        "story": title + repeat(make_paragraph, 2, 8),
        "brief": title + make_paragraph(),
        "passage": f"<p>{make_text(_MAIN, 60, 150)}</p>{make_paragraph()}",
        "links": links,
        "menu": rng.choice([links, links, f"<div>{make_link(_OTHER, 4, 12)} |</div>"]),
        "line": f"<div>{make_text(_OTHER, 1, 9)}</div>",
        "notice": f"<div>{make_text(_OTHER, 5, 40)} {make_link(_OTHER, 0, 2)}</div>",
        "teasers": repeat(
            lambda: f"<h3>{make_link(_OTHER, 2, 9)}</h3><p>{make_text(_OTHER, 4, 20)}</p>",
            1,
            3,
        ),
        "remarks": repeat(
            lambda: f"<h4>{make_text(_OTHER, 1, 3)}</h4><p>{make_text(_OTHER, 3, 90)}</p>",
            1,
            4,
        ),
    }


def generate_labelled_blocks(pages_per_layout: int = 16) -> list[tuple]:
    """Return ``(is_main, *FEATURES)`` for each block of the generated pages. The output is deterministic."""
    rng = Random(0)
    pages = (
        layout.format(**_generate_page_parts(rng))
        for layout, _ in product(_LAYOUTS, range(pages_per_layout))
    )
    return [
        (text.startswith(_MAIN), *features)
        for page in pages
        for text, *features in extract_text_blocks(page)
    ]
