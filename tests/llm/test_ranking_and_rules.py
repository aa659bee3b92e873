"""Hard negatives, quality limits, ranked search and language labels against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from strewn.llm import hard_negatives, language_id, lexical_search, quality_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(count: int = 150) -> list[str | None]:
    """Null, empty, very long, repeated and odd texts beside random ones."""
    random.seed(4)
    words = ["the", "of", "and", "Zürich", "ça", "a1b2", "x-y", "#tag", "$$$", "İstanbul", "ǅ", *("w%d" % i for i in range(60))]
    texts = [" ".join(random.choices(words, k=random.randrange(1, 160))) for _ in range(count)]
    lines = "\n".join(["one line of the text", "one line of the text", "", " \t", "another line"] * 12)
    return [None, "", " \n\t ", "½ ² ①", "long " * 30_000, lines, "a b c a b c", "a a a a", texts[0], texts[0], "\x00\x1f\x7f ~", *texts]


def documents(spark, texts):
    """Rows with extra columns whose names operations also use."""
    rows = [(i, t, "s", i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words long, kept string")


def test_text_counts_and_verdicts(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in quality_table.judged(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_table.judged(documents(spark, [])).count() == 0


def test_clean_prose_is_kept_and_junk_is_not(spark):
    prose = " ".join(f"the first{a}{b} of {b}{a} and a third{a}{b} thing" for a in "abcdefgh" for b in "xyz")
    menu = " | ".join(f"entry{i}" for i in range(80))
    verdicts = quality_table.judged(documents(spark, [prose, menu, prose.replace(" ", "$$$ ")]))
    assert [r.kept for r in verdicts.orderBy("doc_id").collect()] == [True, False, False]


def plain_ranking(texts, items, top):
    found = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))) for t in texts]
    sizes = [sum(c.values()) for c in found]
    count, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(term for c in found for term in c)
    for item, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        scores = []
        for doc_id, (held, size) in enumerate(zip(found, sizes)):
            m = 75 + 25 * size * count // max(total, 1)
            weights = (math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in asked)
            scores.append((-sum(weights), doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1))


@pytest.mark.parametrize("leaf, item_bytes", [(64, 1 << 20), (2, 40)])
def test_ranked_search_equals_scoring_everything(spark, monkeypatch, leaf, item_bytes):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    texts = made_up_texts()
    items = [(1, "The w1 w2 w2 ZÜRICH"), (2, "nowhere"), (3, "long a1b2 w7, w8; w9"), (4, "W5"), (5, "")]
    asked = spark.createDataFrame([*items, items[0], (6, None), (None, "w1")], "item_id long, text string")
    got = sorted(map(tuple, lexical_search.ranked_documents(documents(spark, texts), asked, 7).collect()))
    assert got == sorted(plain_ranking(texts, items, 7))
    assert lexical_search.ranked_documents(documents(spark, []), asked).count() == 0


@pytest.mark.parametrize("block", [1024, 30])
def test_hard_negatives_equal_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 40)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(200, 6)) * rng.choice([0.2, 1, 3], (200, 1)), 2)
    vectors[50:90] = vectors[50]  # many equal rows, one hot length
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (210, [1.0] * 6, None), (220, [float("nan")] * 6, 1), (230, [None, *[1.0] * 5], 1), (240, [float("inf")] * 6, 0), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for anchor, _, label in rows[::10]:
        scores = (whole @ whole[anchor]).tolist()
        ranked = sorted((i for i in range(200) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][2] == label][:5]:
            most = scores[positive]
            near = [i for i in ranked if rows[i][2] != label and 30 * most <= 100 * scores[i] <= 90 * most][:4]
            want += [(anchor, positive, rank, i, most, scores[i]) for rank, i in enumerate(near, 1)]
    got = hard_negatives.hard_negatives(frame, anchors_every=10, most=4)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(frame.limit(0)).count() == 0


def test_language_of_texts_without_letters_is_unknown(spark):
    network = language_id.train(["the cat and the dog " * 5, "der hund und die katze " * 5] * 20, ["en", "de"] * 20)
    texts = [None, "", "½ ² ① 12 _", "the cat and the dog", "der hund und die katze", "the dog " * 50_000]
    got = documents(spark, texts).select("doc_id", language_id.predicted_language(quality_table.F.col("text"), network).alias("p")).orderBy("doc_id")
    assert [r.p.lang_pred for r in got.collect()] == ["und", "und", "und", "en", "de", "en"]
