import itertools
import random
import re

import numpy as np

from spendlens.llm.filter_audit import FILTERS, filter_interactions, positional_counts

DOCS = "doc_id long, text string, lang string, part string, word string, digest int"
LABELS = "doc_id long, quality int, toxic int, good string"


def test_positional_counts_equal_counting_each_bit():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 10, 1_000, 4_321):
        words = draw.integers(0, 1 << 32, size, dtype=np.uint64).astype(np.uint32)
        assert positional_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": copy}


def test_audit_equals_running_every_order(spark):
    draw = random.Random(2)
    words = [a + b + c for a in "bdgklmnprstv" for b in "aeiou" for c in ("n", "r", "st")]
    texts = [None, "", " \n", "\x0b\x0c", "É" * 5]
    for _ in range(120):
        text = " ".join(draw.sample(words, draw.choice([50, 130])) + draw.choices(words[:9], k=draw.choice([0, 60])))
        text = draw.choice([text, text, text.upper(), text + " |", text.replace("a", "*", 1)])
        texts += [text] * draw.choice([1, 1, 1, 4])
    draw.shuffle(texts)
    docs = [(i, t, draw.choice(["en", "de", None, ""]), "p", "w", 0) for i, t in enumerate(texts)]
    docs += [docs[7], (None, docs[9][1], "en", "p", "w", 0)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "g") for i in range(0, len(texts), 2)] + [(0, 1, 1, "g"), (None, 1, 1, "g")]
    found = filter_interactions(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(labels, LABELS)).collect()

    first, want = {}, {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, text, lang, *_ in docs:
        fails = failures(text or "", doc_id is not None and first[text or ""] < doc_id)
        own = [label for label in labels if label[0] == doc_id and doc_id is not None]
        rows.append((lang or "", fails, any(o[1] == 1 for o in own), any(o[2] == 1 for o in own)))
    for part in {r[0] for r in rows}:
        shares = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                failing = [r for r in rows if r[0] == part and r[1][name]]
                left = [r for r in left if not r[1][name]]
                shares[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (own, order, step), counts in want.items():
            if own == part:
                counts.append(shares[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want and len(found) == len(want)
    assert filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
