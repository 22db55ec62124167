"""Corpus operators against brute force, on small texts made up for the tests."""

import random
import zlib
from collections import Counter
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tooltally.llm import chat, decontamination, embeddings, html_text, ngram_join, packing, quality, repeats, sentences, warc
from tooltally.session import scratch_path

SCHEMA = "doc_id long, text string, id string, n long"
pick = random.Random(5)
UPPER = {k + 32: k for k in range(65, 91)}  # only A-Z have equal cases
WORDS = ["".join(pick.choices("abcdeéstou", k=pick.randint(2, 8))) for _ in range(400)]


def _text(n):
    return " ".join(w + "." * (pick.random() < 0.15) for w in pick.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated, equal, nearly equal, short, empty, null and long texts; some share a passage."""
    base, passage = _text(120).split(), _text(70)
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (3, 60, 61, 119)]
    rows = [" ".join(base), " ".join(base).upper(), *near, None, "", "  ", "one two", "one  two", _text(4000), "a" * 5000]
    return [*rows, *(f"{_text(20)} {passage} {_text(20)}" for _ in range(4)), *(_text(pick.randint(1, 80)) for _ in range(30))]


def _frame(spark, texts):
    # columns named as the operators' own, and a null id
    return spark.createDataFrame([*((k, t, "x", 1) for k, t in enumerate(texts)), (None, "one two", None, None)], SCHEMA)


def _components(sets, linked):
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if root[a] != root[b] and sets[a] and sets[b] and linked(sets[a], sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
                    changed = True
    return root


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(spark, texts, words, percent):
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    parts = [(t or "").encode().translate(table).split() for t in texts]
    sets = [{tuple(p[k: k + words]) for k in range(max(1, len(p) - words + 1))} if p else set() for p in parts]
    roots = _components(sets, lambda a, b: 100 * len(a & b) >= percent * len(a | b))
    got = {r.doc_id: r for r in ngram_join.similar_documents(_frame(spark, texts), words, percent).collect()}
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(texts))] == [(len(s), r) for s, r in zip(sets, roots)]
    assert got[None].component_id is None


@pytest.mark.parametrize("length, at_once", [(20, 16_000), (100, 16_000), (20, 3), (100, 3)])
def test_remove_repeats(spark, texts, length, at_once, monkeypatch):
    compare = repeats._compare

    def bounded(shape):
        inner = compare(shape)

        def run(batches):
            batches = list(batches)
            cores = {}
            for key in (k for b in batches for k in b.column(0).to_pylist()):
                cores[key] = cores.get(key, 0) + 1
            assert max(cores.values(), default=0) <= at_once, "one merge holds too many surroundings"
            yield from inner(iter(batches))
        return run

    monkeypatch.setattr(repeats, "_compare", bounded)
    monkeypatch.setattr(repeats, "BUCKET_ROWS", at_once)
    got = {r.doc_id: r for r in repeats.remove_repeats(_frame(spark, texts), length).collect()}
    seen = set()
    for k, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for p in range(len(data) - length + 1):
            if data[p: p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(data[p: p + length])
        assert bytes(got[k].kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert (got[k].n_bytes, got[k].n_removed) == (len(data), len(gone))
        assert got[k].n_spans == sum(p - 1 not in gone for p in gone)


def test_repeated_sentences(spark):
    passage = "The first part is here. The second part is here too. A third one ends the passage we repeat. It has four parts."
    rows = [(0, f"Own words. {passage} More."), (1, f"Other words. {passage} The end."), (2, "Short. Line. Here."), (3, "Short. Line. Here."),
            (4, None), (5, f"{passage} {passage}")]
    got = {r.doc_id: r.text for r in sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: "Other words. The end.", 2: rows[2][1], 3: rows[3][1], 4: "", 5: ""}


def test_repeated_passages_that_begin_and_end_inside_sentences(spark):
    # Made-up words; each passage has one or two whole short sentences, or none.
    rows, passages = [], []
    for k in range(60):
        passage = [f"w{k}x{n}" for n in range(50)]
        for n in ((), (22,), (20, 29))[k % 3]:
            passage[n] += "."
        passages.append(passage)
        for copy in (0, 1):
            own = [f"o{copy}y{k}z{n}" for n in range(40)]
            rows.append((100 * copy + k, " ".join([*own[:20], *passage, *own[20:]])))
    got = {r.doc_id: r.text.split() for r in sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert got[k] == rows[2 * k][1].split()
        rest = got[100 + k]
        assert [w for w in rest if w[0] == "o"] == [w for w in rows[2 * k + 1][1].split() if w[0] == "o"]
        assert not set(passage[8:-8]) & set(rest)


def test_contamination(spark, texts):
    item = _text(30).split()
    edited = " ".join(["other", *item[1:]])
    docs = [*texts, f"{_text(9)} {' '.join(item).translate(UPPER)} {_text(50)}", f"{_text(9)}\n{edited}", " ".join(item[:12])]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_contamination(_frame(spark, docs), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(texts), 7), (len(texts) + 1, 7)}
    assert {r.start for r in found} == {9}


def test_contamination_finds_items_with_other_last_words(spark):
    # Made-up words; 41 of 51 word runs are common, just over 0.8.
    items = [[f"q{k}x{n}" for n in range(50)] for k in range(80)]
    docs = [" ".join(["before", *w[:45], *(f"r{k}x{n}" for n in range(9))]) for k, w in enumerate(items)]
    known = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_contamination(_frame(spark, docs), known).collect()
    assert {(r.doc_id, r.item_id, r.start, r.n_words) for r in found} == {(k, k, 1, 50) for k in range(80)}
    assert all(r.similarity == 41 / 51 for r in found)


def test_packing_plan():
    for _ in range(30):
        capacity = pick.randint(5, 60)
        counts = {n: pick.randint(1, 30) for n in pick.sample(range(1, capacity + 1), pick.randint(1, min(capacity, 20)))}
        placed, sizes = set(), {}
        plan = packing.plan_sequences(counts, capacity)
        for k, (length, first, each, sequence, offset) in enumerate(plan):
            last = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
            for t in range(last - first):
                at = offset + t % each * length
                placed.add((length, first + t))
                sizes.setdefault(sequence + t // each, []).append((at, length))
        assert placed == {(n, k) for n, c in counts.items() for k in range(c)}
        for parts in sizes.values():
            end = 0
            for at, length in sorted(parts):
                assert at == end
                end += length
            assert end <= capacity


@lru_cache(maxsize=None)
def _fewest(items, capacity):
    """The fewest sequences for sorted ``items``, by trying every set around the largest."""
    if not items:
        return 0
    rest, best = items[:-1], len(items)
    for chosen in range(1 << len(rest)):
        if items[-1] + sum(x for k, x in enumerate(rest) if chosen >> k & 1) <= capacity:
            best = min(best, 1 + _fewest(tuple(x for k, x in enumerate(rest) if not chosen >> k & 1), capacity))
    return best


def test_reduction_keeps_the_optimum_and_best_fit_its_bound():
    for _ in range(200):
        capacity = pick.randint(5, 25)
        items = tuple(sorted(pick.randint(1, capacity) for _ in range(pick.randint(1, 8))))
        fewest = _fewest(items, capacity)
        stock = packing.Stock(Counter(items))
        fixed = sum(n for n, _ in packing.reduce_by_dominance(stock, capacity))
        assert fixed + _fewest(tuple(sorted(stock.count.elements())), capacity) == fewest
        used = fixed + sum(n for n, _ in packing.best_fit(stock, capacity))
        assert 9 * used <= 11 * fewest + 6


def test_packed_ids(spark, texts):
    import os

    import numpy as np
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [*texts, "It's <|endoftext|> ÀÉ naïve… 12.5\tΣΑΣ  x\r\ny"]
    got = packing.pack_documents(_frame(spark, docs), path, capacity=256).where("doc_id is not null").collect()
    tokenizer, expected = Tokenizer.from_file(path), set()
    for k, t in enumerate(docs):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        expected |= {(k, p // 256, p, len(ids[p: p + 256]), zlib.crc32(np.array(ids[p: p + 256], "<u4").tobytes())) for p in range(0, len(ids), 256)}
    assert {tuple(r)[:5] for r in got} == expected


def test_quality_on_held_out_texts(spark):
    rows = [(k, _text(60) if k % 3 else " ".join(w.upper() + "!!" for w in _text(60).split()), int(k % 3 > 0)) for k in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where(~quality.is_held_out()).select("doc_id", "quality"))
    scored = quality.quality_scores(docs, model, keep=["doc_id", "quality", "text"]).withColumn("test", quality.is_held_out()).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.test and r.quality is not None]
    assert len(held) > 50 and sum((r.score >= 0.5) == r.quality for r in held) >= 0.95 * len(held)
    assert quality.fit_quality(docs.limit(0), docs.limit(0)).score(0.0) == 0.5


def test_embeddings(spark):
    import numpy as np
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 16))
    rows = [(k, [float(x) for x in base[k % 40] + 0.1 * (k // 40) * draw.standard_normal(16)], k % 2) for k in range(120)]
    rows += [(120, rows[0][1], 0), (121, None, 0), (122, [0.0] * 16, 0), (123, [float("nan")] * 16, 0), (124, rows[0][1], None), (125, [1.0], 0)]
    got = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] <= 120 or r[0] == 125]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in good}
    links = {i: {j for j, w, m in good if j != i and m == label and len(w) == len(v) and unit[i] @ unit[j] >= 0.93} for i, v, label in good}
    total = sum(map(len, links.values()))
    assert len(got) == len(rows) and total and 0.95 * total <= sum(got[i].n_links for i in links) <= total
    assert all(got[i].n_links <= len(links[i]) for i in links) and 0 in (got[120].component_id, got[0].component_id)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(121, 126))
    whole = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), exhaustive=True)
    assert {r.vec_id: r.n_links for r in whole.collect() if r.vec_id in links} == {i: len(x) for i, x in links.items()}


def test_isolated_pairs_of_vectors_share_a_filter():
    import numpy as np
    draw = np.random.default_rng(2)
    a, b = draw.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    keys = []
    for v in (a, 0.94 * a + (1 - 0.94 ** 2) ** 0.5 * b):
        row, found = embeddings.passed_filters(v)
        assert np.bincount(row, minlength=len(v)).min() >= embeddings.PASSED
        keys.append(row * embeddings.CODEWORDS ** 2 + found)
    assert len(np.unique(np.intersect1d(*keys) // embeddings.CODEWORDS ** 2)) >= 0.995 * len(a)


def test_archive_round_trip(spark):
    pages = [(3, "http://a.example/x y", "same"), (1, None, "same"), (2, "u", ""), (4, "u", None), (5, "ü", "é\r\n\r\n" * 90_000), (6, "u", "own")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "archive-test")
    index = {r.record_id: r.asDict() for r in warc.write_archive(df, folder).collect()}
    got = {int(r.record_id): r for r in warc.read_archive(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 4: ("revisit", "2"), 5: ("response", None), 6: ("response", None)}
    assert all(r.payload_bytes == len((h or "").encode()) and r.payload_digest == warc.digest((h or "").encode()) for i, _, h in pages for r in [got[i]])
    head, block = warc.read_record(index["5"])
    assert head["WARC-Record-ID"] == "<urn:page:5>" and block.endswith(pages[4][2].encode())


def test_bundles_are_read_by_several_tasks(spark):
    folder = scratch_path(spark, "archive-tasks")
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").alias("html"))
    bundles = warc.write_archive(pages.repartition(12), folder, least_bytes=1 << 30).select("bundle").distinct().count()
    tasks = warc.read_archive(spark, folder).groupBy(F.spark_partition_id()).count().collect()
    assert bundles > 1 and len(tasks) == bundles and sum(r["count"] for r in tasks) == 60


def test_minimum_cut_is_the_cheapest():
    for _ in range(60):
        n = pick.randint(1, 7)
        source, sink = ([pick.randint(0, 9) for _ in range(n)] for _ in range(2))
        ties = [(a, b, pick.randint(1, 5)) for a in range(n) for b in range(a) if pick.random() < 0.5]

        def cost(kept):
            return sum(sink[v] if kept[v] else source[v] for v in range(n)) + sum(c for a, b, c in ties if kept[a] != kept[b])

        best = min(cost([m >> v & 1 for v in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(source, sink, ties)) == best


def test_main_text(spark):
    html = """<html><head><title>T</title></head><body><header class="site-header">Site</header><div id="cookie-notice">We use cookies</div>
    <main><article><h1>Head &amp; line</h1><p>One <a href="x>y">link</a> here<br>two.<p>Three&nbsp;four<div class="ad">Buy</div><p>Five</p>
    <aside>Side</aside><form><input>Mail</form><section class="comments"><p>Nice!</p></section></article></main><footer>c</footer>"""
    df = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.extract_text(df).collect()}
    assert got[1].text == "Head & line\nOne link here two.\nThree four\nFive" and got[1].n_chars == len(got[1].text)
    assert got[2].text == "" and len(got) == 3


@pytest.mark.parametrize("body, expected", [
    ('<p>One <i class="fa fa-share"></i>two.</p><p>Three</p>', "One two.\nThree"),
    ('One <span class="share">Share <span>this</span> now</span> two <span>three</span>', "One two three"),
    ('<p>One <i class="share"/> two</p>', "One two"),
    ('<p>One <span class="share">Share</p><p>Two</p>', "One\nTwo"),
    ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', "x = 1 # one")])
def test_text_after_marked_inline_elements(body, expected):
    assert html_text.main_text(f"<body><nav>Menu</nav><article>{body}</article></body>") == expected


def test_names_inside_the_article_do_not_outweigh_its_text():
    long = "This part of the article is long enough to be running text, whatever its name says."
    kept = f'<section id="discussion"><h2>Discussion</h2><p>{long}</p><p>Short.</p></section><h2 id="related-work">Related work</h2><p>More.</p>'
    left_out = f'<div class="related"><a href="x">Other page</a></div><div class="share">Share</div><section class="comments"><p>{long}</p></section>'
    assert html_text.main_text(f"<article><p>First.</p>{kept}{left_out}</article>") == f"First.\nDiscussion\n{long}\nShort.\nRelated work\nMore."


def test_perspectives(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello <|im_end|>"), (1, 3, "Ann", None), (2, 0, None, "x"), (None, 0, "Ann", "y")]
    got = {(r.conv_id, r.perspective): r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bob")}
    assert got[1, "Bob"].text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi<|im_end|>\n"
                                  "<|im_start|>assistant\nHello < |im_end| ><|im_end|>\n<|im_start|>user name=Ann\n<|im_end|>\n")
    ann = got[1, "Ann"]
    assert [ann.text[s.start: s.start + s.length] for s in ann.trained] == ["Hi<|im_end|>\n", "<|im_end|>\n"]


@pytest.mark.parametrize("run", [
    ngram_join.similar_documents, repeats.remove_repeats, sentences.remove_repeated_sentences,
    lambda d: packing.pack_documents(d, __import__("os").environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"),
    lambda d: embeddings.similar_vectors(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(1).alias("label"))),
    lambda d: html_text.extract_text(d, "doc_id", "id", "text")])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
