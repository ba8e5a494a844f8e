"""Phrase mining against plain counts of every run of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cadastra.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, size string"
UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows, least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i : i + n]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], p))
        best = sorted(s for s in scored if s[-1] not in covered)[:top]
        found += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right, _) in enumerate(best)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Set phrases between random words; odd rows: null and empty texts, null language, other blanks and capitals, repeated rows, a very long word."""
    rng, made = random.Random(4), []
    words = [f"{a}{b}" for a in "bdfkÉé" for b in ("a", "en", "ok", "UR")]
    for i in range(120):
        text = " ".join(rng.choice(("New  York\tcity", "in spite of the", "da da da da", *words)) + rng.choice(("", "", "", ",", ".\n", " ")) for _ in range(rng.randrange(1, 90)))
        made.append((i, text, ("en", "pt", None)[i % 3], "n", "s"))
    huge = "y" * ((1 << 20) + 5)
    return [*made, made[0], made[0], (1, None, "en", "n", "s"), (2, "", None, "n", "s"), (3, f"a {huge} b {huge} b", "long", "n", "s"), (4, " \t\n..", "blank", "n", "s")]


@pytest.mark.parametrize(("least", "top"), [(2, 5000), (9, 7)])
def test_phrases_equal_plain_counts(spark, rows, least, top):
    got = phrases.mined_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, top)


def test_long_texts_are_cut_at_breaks_only(rows):
    reader, text = phrases.PhraseReader(), " ".join(r[1] or "" for r in rows[:100]).encode()
    whole = phrases.np.frombuffer(text, phrases.np.uint8)
    parts = [bytes(part) for part, _, _ in reader.parts(whole, phrases.np.array([0, len(whole)]), most=50)]
    assert b"".join(parts) == text and len(parts) > 50
    assert all(part[-1:] in (b".", b",", b"\n") for part in parts[:-1])


def test_no_rows(spark, rows):
    assert not phrases.mined_phrases(spark.createDataFrame(rows, SCHEMA).filter("false")).count()
    assert not phrases.mined_phrases(spark.createDataFrame(rows[-2:], SCHEMA)).count()
