"""Collocations against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from weblex.llm.collocations import collocations


def expected(rows, limit, least, absorbed):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        gone = {part for q, n in found.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                for part in [q[i:i + size]] if 100 * n >= absorbed * f[part]}
        ranked = []
        for p, a in found.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:limit])]
    return sorted(out)


def texts():
    """Made-up texts with words of very different frequency and fixed phrases among them."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["é", "\x1cx", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["new york city", "in spite of the", "Of Course", "ad hoc", "a b c d e", "york city hall"]
    rows = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.15 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (" .\n", "de"), ("a b " * 3000, "de"), ("single", "fr")] + rows[:20]


def test_phrases_are_those_of_a_full_count(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    sizes = []
    for limit, least, absorbed in ((2000, 10, 80), (12, 5, 80), (3, 10, 50)):
        got = sorted(tuple(r) for r in collocations(docs, limit=limit, least=least, absorbed=absorbed).collect())
        assert got == expected(rows, limit, least, absorbed)
        sizes.append(len(got))
    assert sizes[0] > 100 and sizes[1:] == [36, 9]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
