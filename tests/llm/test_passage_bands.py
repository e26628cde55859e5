"""Bands of diagonals in which passages may lie, against a plain count."""

from collections import defaultdict

import numpy as np

from grumble.llm import benchmark_overlap as B


def test_bands_equal_a_plain_count():
    rng = np.random.default_rng(3)
    # Made-up texts of few words, so that passages repeat themselves and neighbouring bands fill up.
    words = lambda n: " ".join(rng.choice(["ab", "ba", "aab", "c"], n))
    items = [(i, words(n)) for i, n in enumerate((12, 30, 80))]
    texts = [words(60), items[2][1] + words(20), "", words(9) + items[1][1][:70], "nothing of the kind"]
    passages = B.Passages(items, 0.1)
    seen = defaultdict(set)
    for row, text in enumerate(texts):
        for item, passage in enumerate(x.tobytes().decode() for x in passages.texts):
            for place in range(len(passage) - B.Q + 1):
                for position in range(len(text) - B.Q + 1):
                    if text[position : position + B.Q] == passage[place : place + B.Q]:
                        band = (position - place) // int(passages.width[item])
                        seen[row, item, band].add(place)
                        seen[row, item, band - 1].add(place)
    expected = sorted(key for key, places in seen.items() if len(places) >= passages.needed[key[1]])
    rows = np.cumsum([0, *map(len, texts)])
    found = passages.regions(np.frombuffer("".join(texts).encode(), np.uint8), rows)
    assert expected and sorted(map(tuple, found.tolist())) == expected
    assert not len(passages.regions(np.frombuffer(b"nothing of the kind", np.uint8), np.array([0, 19])))
