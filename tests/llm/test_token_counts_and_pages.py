import random

import pytest

from followgraph.llm import page_text, token_counts

PIECES = ["word", " ", "  ", "\n", "'s", "'", "re", "é", "12", "...", "!", " the", "\t", "ll", "日本"]


def test_edited_counts_equal_full_counts():
    counter, rng = token_counts.Counter(token_counts.default_ranks()), random.Random(5)
    read = total = 0
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 30, 2000])))
        tree = counter.build(text)
        for _ in range(3):
            start = rng.randint(0, len(text))
            stop = min(len(text), start + rng.choice([0, 0, 1, 5, 200]))
            text, tree, n = counter.edit(text, tree, start, stop, "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 4]))))
            read, total = read + n, total + len(text)
            assert (tree["sums"] or [0, 0])[1] == len(counter.pieces.encoding.encode_ordinary(text))
    assert read < 0.1 * total


def labelled(rng):
    """A made-up page with its main text."""
    lines = [" ".join(rng.choice(["alba", "corto", "denim"]) for _ in range(rng.choice([1, 5, 60]))) for _ in range(rng.randint(1, 6))]
    main = rng.choice(["<article>{}</article>", '<div class="content">{}</div>']).format("".join(f"<p>{x}</p>" for x in lines))
    before = rng.choice(["<nav><ul><li><a>Home</a></li></ul></nav>", '<div class="ad"><p>Buy this now</p></div>', ""])
    after = rng.choice(["<footer>Since ever</footer>", '<div class="comments"><p>Nice words indeed</p></div>', ""])
    return f"<html><body>{before}{main}{after}</body></html>", "\n".join(lines)


@pytest.mark.parametrize("start", ["<body><p>", "<div>", "<img src=x>", "<b>", "", "</head><body>"])
def test_heads_without_an_end_tag(start):
    head = "<html><head><meta charset=utf-8><title>name</title><noscript><img src=y>off</noscript><style>p {}</style>\n"
    page = page_text.parse_page(f"{head}{start}All of <i>the</i> text<p>and more</html>")
    assert "".join(text for _, _, text in page.pieces).strip() == "All of the textand more"


@pytest.mark.parametrize(
    "inner",
    ["<script>x</script>", "<svg><g><p>z</p></g></svg>", "<button><div>b</button>", "<input type=text>", "<picture> <source srcset=a><img src=b> </picture>", "<noscript><p>n</p></noscript>"],
)
def test_elements_within_a_paragraph_keep_its_line(inner):
    for html in (f"<p>one {inner}two</p><p>three", f"<div>one {inner}two<div>three</div></div>"):
        assert [text for _, text in page_text._lines(page_text.parse_page(html))] == ["one two", "three"]
