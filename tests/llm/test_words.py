"""Word operators against brute force and the tokenizers library.

All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabstat.llm import collocations, spelling, word_bpe

SCHEMA = "doc_id long, text string, lang string, n long, f int, phrase string, word string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    """Frequent phrases, one very long text, NULLs, white space, marks of tokens,
    repeated rows and extra columns with clashing names."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(2, 10))) for _ in range(60)]
    set_phrases = ["in spite of it", "United States", "as well as", "spite of", "qu'il"]
    pool = words + set_phrases * 3
    texts = [" ".join(rng.choice(pool, n)) for n in (500, 700, 900, 30_000, 3, 1)]
    texts += [f"{texts[0]}.{texts[1]}!\n{texts[4]}\r\x0b{texts[5]}\t,, ;x", None, "", " \t\n.", "漢字カナ" * 300, "a" * 3000, "ΑΣ ΑΣΑ İi é ²5½ 1234", "x<|endoftext|>y <|startoftext|>"]
    rows = [(i, t, ["en", "fr", None][i % 3], 1, 2, "p", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no number", "en", 1, 2, "p", "w")], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_tokens_equal_the_library_s(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        want.append((r["doc_id"], len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert sorted(map(tuple, word_bpe.token_digests(docs).collect()), key=repr) == sorted(want, key=repr)
    assert word_bpe.token_digests(none).count() == 0


def test_merges_take_the_lowest_rank_first():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = word_bpe.Words(word_bpe.Vocabulary(file.read()))
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("aabehnrst' é1.́"), rng.integers(0, 40))) for _ in range(4000)]
    ids, sizes = words.encode(texts)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def all_collocations(rows, longest, least, absorbed, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, found in counts.items():
        f = {p: n for p, n in found.items() if n >= least}
        parts = {p[i:j] for p in f for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= absorbed * f[p[i:j]]}
        rows = []
        for p, a in f.items():
            if len(p) > 1 and p not in parts:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return out


@pytest.mark.parametrize("longest, least, best", [(4, 30, 2000), (3, 5, 40)])
def test_collocations_match_all_counts(docs, none, longest, least, best):
    got = collocations.mine_collocations(docs, longest=longest, least=least, best=best).collect()
    want = all_collocations([(r["lang"], r["text"]) for r in docs.collect()], longest, least, collocations.ABSORBED, best)
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert collocations.mine_collocations(none).count() == 0


def all_variants(texts, shortest, least, ratio):
    counts = Counter(w for t in texts for w in re.findall(spelling.WORD, (t or "").translate(LOWER)) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    beside = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in beside.items() if v and counts[v[0]] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(beside[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_variants_match_all_pairs(spark, docs, none, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [r["text"] for r in docs.collect()]
    for base, n in (("necessary", 4000), ("government", 900), ("Éléphant", 300), ("a" * 400, 50)):
        texts.append(" ".join([base] * n))
        slips = []
        for _ in range(120):
            at, kind = rng.integers(len(base)), rng.integers(3)
            slip = base[:at] + "xy"[rng.integers(2)] * int(kind > 0) + base[at + int(kind < 2) :]
            slips += [slip] * rng.integers(1, 60)
        texts.append("-".join(slips))
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    want = all_variants(texts, 7, 2, 10)
    assert sum(f is not None for _, f, *_ in want) > 20
    assert set(map(tuple, spelling.spelling_variants(table).collect())) == want
    # Buckets that must be cut into many blocks give the same.
    monkeypatch.setattr(spelling, "BLOCK", 50)
    monkeypatch.setattr(spelling, "BUCKET", 1000)
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=repr) == sorted(want, key=repr)
    assert spelling.spelling_variants(none).count() == 0
