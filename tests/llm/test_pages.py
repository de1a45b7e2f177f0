"""Page extraction: reading of markup and accuracy on held-out made-up pages."""

from itertools import product

from ledgerflow.llm.dom import leaf_blocks
from ledgerflow.llm.labelled_pages import labelled_page
from ledgerflow.llm.page_text import around, default_chain, extract_pages, shape


def test_leaf_blocks_of_careless_markup():
    html = ('<ul><li>a &amp; b<li>c</ul><p>x<br>y<p>z <i>q</i><script>if(a<b)"</p>"</script> w<!-- no -->'
            '<div class="sideBar" title=">">k <a href=x>link</a></span><table><tr><td>1<td>2')
    blocks = leaf_blocks(html)
    assert [b.text for b in blocks] == ["a & b", "c", "x y", "z q w", "k link", "1", "2"]
    assert blocks[4].names == {"side", "bar"} and blocks[4].linked == 4
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<p> </p><!-- open") == []


def test_drawings_hide_their_own_text_only_and_formulas_none():
    assert [b.text for b in leaf_blocks("<p>One</p><svg a=1 /><p>Two <svg><text>no</text></svg><math><mi>x</mi></math></p>")] == ["One", "Two x"]


def test_deep_nesting_takes_time_and_memory_in_proportion():
    blocks = leaf_blocks("<div>a<section>" * 50_000 + "<ul><li>b<li>c</ul></div>d")
    assert len(blocks) == 50_003 and blocks[-1].tags == {"div", "section"}


def test_the_best_labels_are_found():
    """Viterbi's labels score no less than any others of short pages."""
    chain = default_chain()
    (stay, enter), (leave, keep) = chain.moves
    for seed in range(60_000, 60_020):
        blocks = labelled_page(seed)[0][:9]
        local = [sum(chain.weights.get(name, 0.0) for name in around(b) + shape(b, k == 0, k == len(blocks) - 1))
                 for k, b in enumerate(blocks)]

        def score(labels):
            moves = {(0, 0): stay, (0, 1): enter, (1, 0): leave, (1, 1): keep}
            return sum(x for x, on in zip(local, labels) if on) + sum(moves[pair] for pair in zip((0, *labels), labels))

        best = max(map(score, product((0, 1), repeat=len(blocks))))
        assert abs(score(tuple(map(int, chain.label(blocks)))) - best) < 1e-6


def test_accuracy_on_held_out_pages():
    right = total = 0
    for seed in range(50_000, 50_200):
        blocks, labels = labelled_page(seed)
        right += sum(a == b for a, b in zip(default_chain().label(blocks), labels))
        total += len(labels)
    assert right / total > 0.98


def test_extracts_the_article(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy this now.</div>"
            "<article><h1>Of  rivers</h1><p>Rivers run\nto the sea&nbsp;and do not return.</p></article>"
            "<div id=comments><p>I liked this text a lot.</p></div><footer>&copy; 2020 us</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5)], "page_id long, url string, html string, n_chars int")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(rows).collect()}
    text = "Of rivers\nRivers run to the sea and do not return."
    assert found == {1: (text, len(text)), 2: ("", 0)}
