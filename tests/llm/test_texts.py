"""Text operators against brute force and exact round trips, odd rows included.

All texts, pages and credentials here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabstat.llm import curriculum, language, ngram_join, order_minhash, packing, page_text, secrets, suffix_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, white space, a very long text, repeated rows and clashing extra columns."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéf"), rng.integers(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, n)) for n in (60, 80, 300, 5, 1, 2, 20_000)]
    texts += [texts[0] + " extra", texts[0], texts[1].upper(), None, "", " \t\n", "a  b\n\n c<|endoftext|> d ", texts[2] + " x y", " é"]
    rows = [(i * 7, t, "en" if i % 2 else None, [None, "s", "s", "t"][i % 4], None, "p", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[2:4], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_pieces_hold_every_token_once(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).toPandas()
    for doc_id, text in {(r["doc_id"], r["text"]) for r in docs.collect()}:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (filled.cumsum() - ordered.length == ordered.offset).all() and filled.sum().max() <= packing.WINDOW
    assert packing.pack_documents(none).count() == 0


def test_plan_uses_every_length_and_fills_windows():
    counts = np.zeros(2049, np.int64)
    lengths, n = np.unique(np.random.default_rng(1).integers(1, 2049, 50_000), return_counts=True)
    counts[lengths] = n
    used, windows = Counter(), 0
    for row, repeats in packing.plan_windows(counts):
        assert sum(row) <= 2048
        windows += repeats
        used.update({k: v * repeats for k, v in Counter(row).items()})
    assert used == dict(zip(lengths.tolist(), n.tolist()))
    assert (counts * np.arange(2049)).sum() > 0.98 * 2048 * windows


def components(docs, words, percent):
    sets = {}
    for r in docs.collect():
        found = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [400, 6])
@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, docs, none, monkeypatch, block, words, percent):
    """Small blocks make one neighbourhood span several searches."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    base = [f"w{i}" for i in range(130)]
    chain = [(1000 + i, " ".join([*base[2 * i :], *(f"n{j}" for j in range(2 * i))])) for i in range(24)]
    near = [(2000 + i, " ".join(["near", *base[:i], f"m{i}", *base[i + 1 :]])) for i in range(40)]  # a large group of near copies
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(chain + near, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_components(rows, words, percent).collect()}
    assert got == components(rows, words, percent)
    if block == 400:
        assert ngram_join.similar_components(none).count() == 0


@pytest.mark.parametrize("size", [16, 19, 39, 79, 159, 639])
def test_links_at_the_threshold_share_a_class(size):
    """Odds that all classes of all tries differ, with the most differences allowed."""
    bits, tries, most = ngram_join._classes(size, 80)
    classes = 1 << bits
    filled = np.eye(1, classes + 1)[0]  # odds of each number of classes with differences
    for _ in range(most):
        share = np.arange(classes + 1) / classes
        filled = filled * share + np.roll(filled * (1 - share), 1)
    assert filled[-1] ** tries < 1e-6


def test_near_copies_meet_in_few_rows(spark, monkeypatch):
    """Texts in groups that share four classes, and many more with all other groups."""
    made, tied = [], ngram_join._tied

    def counted(own):
        made.append(tied(own).count())
        return tied(own)

    monkeypatch.setattr(ngram_join, "_tied", counted)
    rows = [(i, [i // 20 * 100 + c for c in range(4)] + list(range(5000, 5040))) for i in range(80)]
    areas = ngram_join._neighbourhoods(spark.createDataFrame(rows, "doc_id long, classes array<long>")).collect()
    assert sorted((r["doc_id"], r["area"]) for r in areas) == [(i, 0) for i in range(80)]
    assert sum(made) < 80 * 6


def test_near_duplicates_leave_one(docs):
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {c for _, c in components(docs, 5, 80).values()}


def test_scores_match_counts(docs, none):
    held = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0 for r in docs.collect()}
    tokens = [(r["doc_id"], [*(r["text"] or "").encode().lower().split(), None]) for r in docs.collect()]
    counts = Counter(w for i, ws in tokens if not held[i] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i, len(ws), sum(w in counts for w in ws), sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)) for i, ws in tokens)
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in suffix_tree.score_texts(docs).collect())
    for a, b in zip(want, got, strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3])
    assert suffix_tree.score_texts(none).count() == 0


def test_contexts_help_on_repeated_passages(spark):
    rows = [(i, "one two three four five six seven eight nine ten " * 5 + f"u{i} v{i % 7} w{i % 11}") for i in range(300)]
    scores = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").toPandas()
    assert len(scores) and (scores.score > scores.base_score + 10).all() and (scores.score < 0).all()


def test_scores_match_a_tree_of_dictionaries(spark):
    """States, their words' probabilities and the longest one's choice, without arrays or numbers for contexts."""
    rng = np.random.default_rng(11)
    words, rows = list("abcdefgh"), []
    for i in range(400):
        text = ["a", "b"]
        while len(text) < 40:  # the next word follows from the last three, most of the time
            text.append(words[(ord(text[-1]) + 3 * ord(text[-2]) + 5 * ord(text[-3 % len(text)])) % 8] if rng.random() < 0.8 else rng.choice(words))
        rows.append((i, " ".join(text)))
    texts = {i: [*t.split(), None] for i, t in rows}
    training = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10]
    root = Counter(w for t in training for w in t)
    total = sum(root.values())
    least = max(2, suffix_tree.FREQUENT * total**0.5)
    tree: dict[tuple, dict] = {}

    def probability(past: tuple, word) -> float:
        state = next((past[i:] for i in range(len(past)) if past[i:] in tree), None)
        if state is None:
            return (root[word] + 0.1) / (total + 0.1 * (len(root) + 1))
        shares = tree[state]
        below = probability(state[1:], word)
        return suffix_tree.TRUST * shares.get(word, 0) + (1 - suffix_tree.TRUST * sum(shares.values())) * below

    for depth in range(1, suffix_tree.LONGEST + 1):
        size = Counter(tuple(t[i : i + depth]) for t in training for i in range(len(t) - depth))
        grams = Counter(tuple(t[i : i + depth + 1]) for t in training for i in range(len(t) - depth))
        level = {}
        for context, n in size.items():
            shares = {w: grams[(*context, w)] / n for w in root if grams[(*context, w)] >= least}
            rest = 1 - suffix_tree.TRUST * sum(shares.values())
            saved = sum(n * s * np.log(suffix_tree.TRUST * s / probability(context[1:], w) + rest) for w, s in shares.items())
            if shares and saved + max(0, 1 - sum(shares.values())) * n * np.log(rest) >= suffix_tree.DIVERGENCE:
                level[context] = shares
        tree |= level
    assert {len(c) for c in tree} >= {1, 2, 3}
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(0, 400, 20):
        want = sum(log10(probability(tuple(texts[i][max(0, j - suffix_tree.LONGEST) : j]), w)) for j, w in enumerate(texts[i]))
        assert got[i] == pytest.approx(want)


@pytest.mark.parametrize(
    "wrap",
    [
        lambda s: s.replace(" ", "%20").replace("=", "%3D"),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: base64.b64encode(s.encode("utf-16")).decode(),
        lambda s: base64.b64encode(s.encode("utf-16-be")).decode(),
        lambda s: base64.b64encode(base64.b64encode(s.encode())).decode(),
    ],
)
def test_secrets_in_layers_point_to_their_source(wrap):
    hidden = wrap("password = Zq8xLmNop123")
    text = f"é before {hidden} after"
    base, found = secrets.find_secrets(text)
    assert base == [] and ("assign", 9, 9 + len(hidden)) in found
    assert secrets.redact(text) == "é before [secret] after"


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("width", [64, 76])
def test_secrets_in_base64_of_several_lines(pack, width):
    """The credential is made up; the words around it are random so that packed data fills several lines."""
    words = np.random.default_rng(5).integers(10**6, 10**7, 30).astype(str)
    clear = " ".join([*words[:5], "password = Zq8xLmNop123", *words[5:]])
    code = base64.b64encode(pack(clear.encode())).decode()
    lines = "\n".join(code[i : i + width] for i in range(0, len(code), width))
    for before in ("see\n\n", "data: "):
        assert secrets.redact(f"{before}{lines}\n\nafter") == f"{before}[secret]\n\nafter"


@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
@pytest.mark.parametrize("path", ["https://host.example/reset/", "/a/", "id_", "key-", "/ab/cde-f_"])
def test_secrets_in_base64_behind_a_path(pack, path):
    """The credential is made up."""
    code = base64.b64encode(pack(b"password = Zq8xLmNop123")).decode()
    left = secrets.redact(f"see {path}{code} after")
    assert left.startswith("see ") and left.endswith("[secret] after") and code[8:-8] not in left


def test_secret_rules(docs, none):
    assert secrets.scan("token=abc token=abcdef") == [("assign", 10, 22)]
    assert secrets.scan("token=token:abcdef") == []
    assert [s[0] for s in secrets.scan("AKIA" + "A1" * 8 + " " + "0f" * 12)] == ["access", "hex"]
    assert secrets.scan("AKIA" + "A" * 15 + " " + "f" * 23) == []
    assert secrets.scan_secrets(docs).where("n_assign + n_access + n_hex > 0").count() == 0
    assert sorted(map(str, secrets.redact_secrets(docs).drop("n_chars").collect())) == sorted(map(str, docs.drop("n_chars").collect()))
    assert secrets.scan_secrets(none).count() == 0


def test_main_text_leaves_surroundings_out(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body class='has-sidebar'><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='ad'>Buy</div><article class='post-{n}'><h1>A &amp; B</h1><p>one\n two<br>three<p class='notice'>Cookies</p><p><b>four</p>"
        "<aside>side</aside><form><p>mail</p></form><div class='comments'><p>nice</p></div></article><footer>&copy; x</footer></body></html>"
    )
    rows = [(i, f"https://h.example/{i}", page.replace("{n}", str(i))) for i in range(3)] + [(7, None, None), (8, "bad", ""), (9, "https://h.example/9", "<p>plain")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: ("A & B\none two three\nfour", 24), 1: got[0], 2: got[0], 7: ("", 0), 8: ("", 0), 9: ("plain", 5)}


def main_text(page, path=None):
    blocks = page_text.page_blocks(page)
    return page_text.text_below(blocks, path or page_text.best_container(blocks)[0])


@pytest.mark.parametrize("inner, text", [
    ("<section id='search-methods'><p>Inner</p></section>", "Inner"),
    ("<div data-id='comment'><p>Inner</p></div>", "Inner"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x{=}2</annotation></math> holds", "so x=2 holds"),
    ("<div id='comments'><p>Inner</p></div><div class='ad-slot'><p>Buy</p></div>", ""),
])
def test_main_text_keeps_sections_and_formulas(inner, text):
    page = f"<body><article data-title='The hidden valley'><h1>Head</h1><p>lead</p>{inner}</article></body>"
    assert main_text(page) == "\n".join(filter(None, ["Head", "lead", text]))


def test_main_text_of_odd_tables(spark):
    rows = [(1, "https://h.example/1", "<p>plain", "a", "b", 5)] * 2 + [(None, None, "<p>x", None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, path string, text long")
    got = page_text.extract_main_text(pages)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "https://h.example/1", "plain", 5)] * 2 + [(None, None, "x", 1)], key=repr)
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_main_text_keeps_the_whole_article():
    long = "word " * 60
    for inner in (f"<div class=content><p>{long}</p></div>", f"<ul><li>{long}</ul>", f"<blockquote>{long}</blockquote>"):
        assert main_text(f"<body><div><p>x</div><article><h1>Head</h1><p>lead</p>{inner}</article></body>") == f"Head\nlead\n{long.strip()}"
    page = f"<body><div class=a><p>small</div><div class=b><p>{long}</div></body>"
    assert main_text(page, "/body/div.a") == long.strip()


@pytest.mark.parametrize("wrap", ["<article class='post comments-open'>{}</article>", "<div class='layout has-sidebar'>{}</div>", "<form id=page>{}</form>", "<form><div class='no-sidebar'><article>{}</article></div></form>"])
def test_main_text_inside_marked_wrappers(wrap):
    body = "<h1>Head</h1><p>" + "word " * 60 + "</p><div class=sidebar>side</div><div class=comments><p>nice</div>"
    assert main_text(f"<body>{wrap.format(body)}<footer>x</footer></body>") == "Head\n" + ("word " * 60).strip()
    thread = "<div class=comments>" + "<article class=comment><p>" + "reply " * 90 + "</article></div>"
    assert main_text(f"<body><article><h1>Head</h1><p>text</article>{thread}</body>") == "Head\ntext"


def test_mix_meets_targets(spark, docs, none):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), ["a", "b", "c", "d", None][min(4, int(rng.exponential(1)))]) for i in range(3000)]
    plan = curriculum.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (plan.taken <= 2 * plan["size"]).all() and plan.position.dropna().is_monotonic_increasing
    by = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(1.5 * plan["size"].sum()) and (by.target <= 2 * by.index + 1e-6).all()
    assert (abs(by.taken - by.target) <= 60).all()
    assert curriculum.plan_mix(docs).count() == docs.count() and curriculum.mix_documents(docs).columns == docs.columns
    assert curriculum.plan_mix(none).count() == 0


def test_fingerprints_follow_edits(docs, none):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = sorted(rows)
    import hashlib

    for r in order_minhash.compare_with_edits(docs).collect():
        text, after = rows[r["doc_id"]], rows[ids[(ids.index(r["doc_id"]) + 1) % len(ids)]]
        half = len(text) // 2
        assert r["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    prints = {r["doc_id"]: r["fingerprint"] for r in order_minhash.compare_with_edits(docs).collect()}
    assert prints[0] == prints[56] != prints[7]
    assert order_minhash.compare_with_edits(none).count() == 0


def test_fingerprints_tell_how_often_a_passage_is_repeated(spark):
    passage = " ".join(f"w{i}" for i in range(40)) + " "
    rows = spark.createDataFrame([(passage * 2, passage * 50, passage * 49 + "end")], "a string, b string, c string")
    for name in "abc":
        rows = order_minhash.with_sketch(rows, name, f"of_{name}")
    few, nearly = rows.select(order_minhash.likeness(F.col("of_a"), F.col("of_b")), order_minhash.likeness(F.col("of_b"), F.col("of_c"))).first()
    assert few < 0.3 and nearly > 0.8


def test_languages_of_held_out_texts(spark, sf01, docs, none):
    table = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    hidden = table.selectExpr("doc_id", "text", "if(doc_id % 5 = 0, NULL, lang) AS lang", "source")
    found = language.identify_languages(language.document_rows(hidden)).join(table.selectExpr("doc_id AS row_id", "lang"), "row_id").where("row_id % 5 = 0")
    assert found.where("language = lang AND accepted").count() >= 0.98 * found.count()
    assert language.identify_languages(language.document_rows(docs)).where("accepted").count() < docs.count()
    assert language.identify_languages(language.document_rows(none)).count() == 0
