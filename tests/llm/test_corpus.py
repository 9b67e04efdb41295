import hashlib
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from spendlens.llm import (chat_windows, decontamination, filter_cascade, mixing, quality, repeated_passages,
                           similar_documents, web_archive)

DOCS = "doc_id long, text string, source string, n int"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "or", "ist", "ul")]


def sentence(draw, count):
    return " ".join(draw.choices(WORDS, k=count))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    base, passage, texts = sentence(draw, 80), sentence(draw, 40), [None, "", "  \n ", "one", "One", "two words"]
    texts += [base, base] + [base.replace(w, "changed", 1) for w in base.split()[::9]]
    texts += [sentence(draw, draw.randint(3, 60)) + "\n" + passage + " " + sentence(draw, 20) for _ in range(25)]
    texts += [sentence(draw, n) for n in (5, 7, 9, 400)] + ["ab " * 300, "ab " * 310, "x" * 5_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3), dict((r[0], r[1] or "") for r in rows)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_brute_force(documents, width, percent):
    docs, texts = documents
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.similar_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents.similar_groups(docs.limit(0)).count() == 0


def test_linked_sets_share_a_key_whatever_they_leave_out():
    draw = np.random.default_rng(1)
    for _ in range(3_000):
        percent, size = int(draw.choice([80, 85])), int(draw.integers(2, 300))
        union = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        differ = size * (100 - percent) // 100
        split = int(draw.integers(0, differ + 1))
        found = [similar_documents.segment_keys(np.sort(s), percent, None)
                 for s in (union[split:], np.concatenate([union[:split], union[differ:]]))]
        (a, spare_a), (b, spare_b) = found
        shared = np.intersect1d(a, b)
        assert max((shared & np.uint64(1) == tile).sum() for tile in (0, 1)) > max(spare_a, spare_b)


def test_a_common_footer_brings_no_unrelated_documents_together(spark, monkeypatch):
    draw, compared, stored = random.Random(4), [], similar_documents.stored

    def counted(rows, name):
        rows = stored(rows, name)
        if name == "open-tiles":
            compared.extend(r["count"] ** 2 for r in rows.groupBy("key").count().collect())
        return rows

    monkeypatch.setattr(similar_documents, "stored", counted)
    text = lambda words: " ".join(str(draw.randrange(10 ** 6)) for _ in range(words))
    footer = text(40)
    rows = [(i, f"{text(90)} {footer}", "s", 0) for i in range(1_000)]
    groups = similar_documents.similar_groups(spark.createDataFrame(rows, DOCS))
    assert groups.where("component_id != doc_id").count() == 0
    assert sum(compared) < 20 * len(rows)


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_removed_repeats_equal_brute_force(documents, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    docs, texts = documents
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data, gone = text.encode(), set()
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone.update(range(j, j + 100))
            seen.add(data[j:j + 100])
        want[i] = bytes(b for j, b in enumerate(data) if j not in gone)
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    assert all(r.n_bytes - len(r.kept) == sum(p.stop - p.start for p in r.removed) for r in found)


def test_short_benchmark_items_are_found_on_demand(spark):
    # Made-up items: one word without spaces, three words, and ten words.
    items = spark.createDataFrame([(1, "哪个城市是首都"), (2, "name the river"), (3, " ".join(WORDS[:10])), (4, "")], "item_id long, text string")
    texts = ["哪个城市是首都", "before 哪个城市是首都 after", "please name the river now", "name a river", " ".join(["x", *WORDS[:10]]), "", None, "river"]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    found = lambda **options: {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items, **options).collect()}
    assert found() == {(4, 3)}
    assert found(min_words=1) == {(0, 1), (1, 1), (2, 2), (4, 3)}


def test_edit_distance_to_any_stretch():
    draw = random.Random(3)
    for _ in range(300):
        pattern, text = (draw.choices(range(4), k=draw.randint(low, 15)) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, word in enumerate(pattern, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
            row = new
        assert decontamination.edit_distance_within(np.array(pattern), np.array(text, int)) == min(row)


def test_leaks_are_found_and_other_documents_left(spark):
    draw = random.Random(8)
    items = [sentence(draw, n) for n in (8, 15, 40, 70) for _ in range(5)] + ["too short", None, ""]
    rows = []
    for i in range(200):
        words = (items[i % 20] if i < 150 else sentence(draw, 30)).split()
        for _ in range(len(words) // 10 if i >= 50 else 0):
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, " ".join([sentence(draw, draw.randint(0, 30)), *words, sentence(draw, 9)]), "s", 0))
    docs = spark.createDataFrame([*rows, (500, None, "s", 0), (501, "", "s", 0)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert {(i, i % 20) for i in range(50)} <= found
    assert sum((i, i % 20) in found for i in range(50, 150)) >= 95
    assert not {i for i, _ in found if i >= 150}
    assert decontamination.remove_leaks(docs, benchmark.limit(0)).count() == 202


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?q", "http://net/", "http://x.net", "https://xnet/",
            "ftp://example.com/de/1#f", "http://b.org/fr/", "http://b.org/en/", "http://example.com:80/de/", "http://..net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(3, urls[3])], "page_id long, url string")
    for row in filter_cascade.judge_urls(pages).collect():
        url = urls[row.page_id] or ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in url else ("", "")
        fits = [(h + p, a) for h, p, a in filter_cascade.RULES if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, rule, verdict)


def test_hosts_with_many_labels_have_few_candidate_rules(spark):
    urls = spark.createDataFrame([("a." * 8_000 + "example.net", "/en/x"), ("net", "/")], "host string, path string")
    keys = filter_cascade.candidate_keys(urls.host, urls.path, [2, 1], [1, 4])
    assert [r[0] for r in urls.select(keys).collect()] == [["example.net/", "example.net/en/", "net/", "net/en/"], ["net/"]]


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000)
    hashed = keys.select("id", *filter_cascade.key_hashes(keys["id"])).toPandas()
    universe = keys.select(*filter_cascade.key_hashes(keys["id"]))
    listed = keys.where("id % 7 = 0").select(*filter_cascade.key_hashes(keys["id"]))
    levels = filter_cascade.build_cascade(listed, universe)
    inside = filter_cascade.in_cascade(levels, hashed.h1.to_numpy(), hashed.h2.to_numpy())
    assert (inside == (hashed.id % 7 == 0)).all() and len(levels) > 1


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages; one holds text that looks like a record.
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50, 6: "é" * 9_000, 9: "<p>a</p>"}
    pages = spark.createDataFrame([(i, f"http://x/{i}\n" if i != 6 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    manifest = web_archive.write_archive(pages, f"{tmp_path}/out", file_bytes=500).collect()
    assert sum(r.records for r in manifest) == len(html) and len(manifest) > 1
    rows = {r.page_id: r for r in web_archive.read_archive(spark, f"{tmp_path}/out").collect()}
    first = {}
    for i, text in html.items():
        row, data = rows[i], (text or "").encode()
        refers = None if first.setdefault(data, i) == i else first[data]
        assert (row.payload_bytes, row.refers_to, row.record_type) == (len(data), refers, "revisit" if refers else "response")
        assert bytes(row.payload) == (b"" if refers else data)


def test_quality_measures_and_votes(spark, documents):
    docs, texts = documents
    for row in quality.score_documents(docs, ["doc_id"]).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (row.base_failed and row.kept)
    draw = random.Random(2)
    good = [sentence(draw, 60).replace("or ", "or. ") for _ in range(300)]
    bad = [" ".join(w + "$$%" for w in sentence(draw, 60).split()) for _ in range(15)] + [t.upper() for t in good[:15]]
    rows = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(good + bad)], DOCS)
    kept = quality.keep_good_documents(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality.keep_good_documents(rows.limit(0)).count() == 0


def test_a_large_source_that_one_rule_rejects_leaves_the_others(spark):
    draw = random.Random(3)
    plain = [sentence(draw, 60).replace("or ", "or. ") for _ in range(400)]
    marked = [t.replace(" ", " | ") for t in plain[:250]]
    others = [t.upper() for t in plain[:30]] + [t.replace(".", "") for t in plain[:30]]
    rows = [(i, t, "large" if t in marked else "s", 0) for i, t in enumerate(plain + marked + others)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in kept.collect()} == set(range(400))



def test_votes_for_a_document_outweigh_a_rule_that_is_often_wrong(spark):
    # Every third document holds many symbols, whether it is prose or capitals without a stop.
    draw = random.Random(3)
    texts = [sentence(draw, 60).replace("or ", "or. ") for _ in range(1_200)]
    texts = [t.upper().replace(".", "") if i % 4 == 0 else t for i, t in enumerate(texts)]
    texts = [t.replace(" ", " | ") if i % 3 == 0 else t for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in quality.keep_good_documents(rows).collect()} == {i for i in range(1_200) if i % 4}


def test_mixing_reaches_target_shares(spark):
    sizes = {"large": 6_000, "small": 600, None: 300}
    rows = [(i, "word " * 20, s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs).groupBy("source").count().collect()
    assert all(abs(r["count"] - 2_300) < 300 for r in mixed) and len(mixed) == 3
    again = [mixing.mix_sources(docs.repartition(n), {"small": 3.0, "large": 1.0}).select("doc_id", "copy") for n in (2, 7)]
    assert again[0].exceptAll(again[1]).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["parts", "cumulative", "_source", "_order", "_copies", "copies", "place", "row", "rate", "rated_source"]
    rows = [(i, "word", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(docs.withColumn("copy", mixing.F.lit("replaced")))
    assert mixed.columns == [*docs.columns, "copy"]
    found = {tuple(r)[:-1] for r in mixed.collect()}
    assert found <= set(rows) and len(found) > 15


def test_poisson_counts_have_their_mean_and_variance(spark):
    for rate in (0.3, 3.0, 40.0):
        table = spark.range(20_000).select("id", *mixing.poisson_table(mixing.F.lit(rate)))
        counts = table.select(mixing.poisson_count(table["parts"], table["cumulative"], table["id"]).alias("n")).toPandas().n
        assert abs(counts.mean() / rate - 1) < 0.05 and abs(counts.var() / rate - 1) < 0.06


def test_chat_windows_read_back(spark):
    # Made-up turns, some of which hold the template's own marks.
    draw, turns = random.Random(4), defaultdict(list)
    tricky = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "<", "|im_end|>", "\\|", "<\\|", None, "", "é\\n"]
    for conv in range(12):
        if conv % 2:
            turns[conv].append(SimpleNamespace(role="system", text="be brief"))
        for k in range(draw.randint(1, 30)):
            text = draw.choice(tricky) if k % 3 == 0 else sentence(draw, draw.randint(1, 90))
            turns[conv].append(SimpleNamespace(role=draw.choice(["user", "assistant", None, "odd\nrole"]), text=text))
    rows = [(c, k, t.role, t.text) for c, own in turns.items() for k, t in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat_windows.format_windows(table, max_tokens=200, history_tokens=40)
    assert max(r.tokens for r in windows.collect()) <= 200 and windows.where("context_turns > 1").count()
    for row in chat_windows.conversation_digests(windows).collect():
        said = "".join(f"{t.role or ''}\n{t.text or ''}\n" for t in turns[row.conv_id])
        learned = "".join(t.text or "" for t in turns[row.conv_id] if t.role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns[row.conv_id]), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_windows_hold_no_more_bytes_than_tokens_allowed(spark):
    # Made-up turns: many short ones, and texts longer than a window.
    long = {0: "7$ " * 300, 1: "é|\\<|" * 200, 2: "word"}
    rows = [(c, k, "assistant" if k % 2 else "user", t if k == 3 else "1+1=2; " * 5) for c, t in long.items() for k in range(9)]
    rows += [(3, 0, "system", "x" * 500), (3, 1, "assistant", "y" * 500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(turns, max_tokens=200, history_tokens=40)
    assert max(len(r.text.encode()) for r in windows.collect()) <= 200
    for row in chat_windows.conversation_digests(windows).collect():
        own = [(r[2], r[3]) for r in rows if r[0] == row.conv_id]
        said, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
