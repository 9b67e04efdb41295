import random
import re
from collections import Counter

import pytest

from spendlens.llm.spelling import Acceptors, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_acceptors_share_equal_endings():
    acceptors = Acceptors()
    state = acceptors.state(["binding", "finding", "winding"])
    assert len(acceptors.arcs) == 8 and len(acceptors.replaced(state)) == 3
    assert acceptors.inserted(acceptors.state(["aab"]), acceptors.state(["aaab", "aabb"]), False) == [("aab", "aaab")]


@pytest.mark.parametrize("part_letters", [1, 40, 50_000])
def test_near_words_equal_comparing_all(spark, part_letters):
    draw = random.Random(6)
    words = {"".join(draw.choices("abß", k=draw.randint(1, 7))) for _ in range(350)} | {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 149}
    rows = spark.createDataFrame([(w, i + 1) for i, w in enumerate(sorted(words))], "word string, n long")
    found = [tuple(r) for r in near_words(rows, part_letters).collect()]
    number = {w: i + 1 for i, w in enumerate(sorted(words))}
    assert sorted(found) == sorted((a, b, number[b]) for a in words for b in words if one_edit(a, b))


def test_variants_equal_brute_force(spark):
    draw = random.Random(7)
    base = ["government", "possible", "économique", "Vaccination", "possibly", "straßenbahn"]
    texts = [None, "", "short words only", "x" * 3_000, "GOVERNMENT's governement3government"]
    for _ in range(400):
        word = draw.choice(base[:2] * 10 + base)
        at = draw.randrange(len(word))
        texts.append(draw.choice([word] * 12 + [word[:at] + word[at + 1:], word[:at] + "e" + word[at:]]) + draw.choice([" ", "-", "1"]) + word)
    texts += ["governmentt " * 6 + "governmenttt"] * 2
    rows = [(i, t, "w", 0) for i, t in enumerate(texts)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string, n int"), ratio=3).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        form = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= 3 * n else None
    want = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    assert found == want and want["governmenttt"][:2] == ("governmentt", "government")
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
