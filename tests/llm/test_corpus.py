"""Operators on text corpora, each against a brute-force version, an exact round trip or known cases. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.llm import decontaminate, html_text, near_copies, packing, private_data, quality, repeated_passages, repeated_strings, similar_vectors, tokens

SCHEMA = "doc_id long, text string, n_tokens string, part string, label string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "rt", "") for c in ("a", "el", "ov", "i", "um")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.12 else "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and blank texts, copies, a very long word, special strings; columns that clash with operators' own."""
    long = prose(1, 300)
    texts = [None, "", "  \n ", long, long, long.replace("ka", "KA", 1), prose(2, 6000), "x" * 5000, "a <|endoftext|> b  c\n\n d", "one", prose(3, 120) + " " + long[200:1100], prose(4, 90)]
    return spark.createDataFrame([(i, t, "n", "p", "l") for i, t in enumerate(texts)], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokens.byte_bpe_path())
    want = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in texts_of(docs).items()}
    for chunk, overlap in ((1 << 15, 1 << 10), (300, 8)):
        got = tokens.count_tokens(docs, tokens.byte_bpe_path(), chunk=chunk, overlap=overlap).collect()
        assert {r.doc_id: r.n_tokens for r in got} == want


def test_packing_is_a_round_trip_without_gaps(docs):
    from tokenizers import Tokenizer

    whole, sequences = Tokenizer.from_file(tokens.byte_bpe_path()), {}
    rows = packing.pack_documents(docs, tokens.byte_bpe_path(), capacity=256).collect()
    ids = {i: [*whole.encode(t, add_special_tokens=False).ids, 0] for i, t in texts_of(docs).items()}
    for r in rows:
        assert crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    lengths = np.array([r.length for r in rows])
    assert len(sequences) >= packing.fewest_bins(lengths, 256)


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(40):
        words = prose(100 + i, 150).split()
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for t in texts for w in [re.findall(r"\w+", t)]]
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                assert classes[i] == classes[j]
            elif i // 4 != j // 4:
                assert classes[i] != classes[j]


def test_rare_shingles_miss_no_pair_of_one_large_group(spark):
    rng, base, texts = random.Random(6), prose(12, 150).split(), []
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(150)] = f"changed{rng.randrange(40)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for t in texts for w in [re.findall(r"\w+", t)]]
    want = {(j, i) for i in range(120) for j in range(i) if i % 9 != j % 9 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingled = near_copies.shingle_sets(docs, 5)
    pairs = near_copies.rare_shingle_pairs(docs.selectExpr("doc_id", "doc_id % 9 AS class_id"), shingled, 0.8)
    assert {(r.a, r.b) for r in near_copies.verified(pairs, shingled, 0.8).collect()} == want and 500 < len(want) < 7000


def test_near_copies_of_odd_rows(docs):
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert got[3] == got[4] == got[5] == 3
    assert all(got[i] == i for i in (0, 1, 2, 7, 9))


def test_benchmark_items_are_found_natively(spark, docs):
    text = texts_of(docs)[6]
    items = spark.createDataFrame([(1, " ".join(text.split()[40:80]).upper()), (2, prose(99, 40)), (3, None), (4, "too short")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, items)
    assert [(r.doc_id, r.item_id, r.similarity) for r in found.collect()] == [(6, 1, 1.0)]
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()


def test_patterns_and_added_spans():
    text = "x.y@mail.example.com, 10.0.0.1 or 999.1.1.1; 4111 1111 1111 1111 and +1 (555) 010-0199 or (555) 010-0142 end"  # invented data
    base, more = private_data.find_spans([text], private_data.train_field())[0]
    assert [(private_data.KINDS[k], text[a:b]) for k, a, b in base] == [("email", "x.y@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert ("phone", "(555) 010-0142") in [(private_data.KINDS[k], text[a:b]) for k, a, b in more]


def test_every_number_of_a_long_list_is_found():
    numbers = [f"(555) 010-{i:04}" for i in range(100, 200)]  # invented numbers
    text = f"call {' '.join(numbers)} today"
    (base, more), (_, one) = private_data.find_spans([text, f"call {numbers[0]} today"], private_data.train_field())
    assert len(one) == 1 and not base and [text[a:b] for _, a, b in more] == numbers
    assert private_data.masked(text, more) == f"call {' '.join(['<phone>'] * 100)} today"


def test_masking_keeps_columns_and_nulls(docs):
    hidden = private_data.mask_documents(docs)
    assert hidden.schema == docs.schema and hidden.filter("text is null").count() == 1


def test_repeated_passages_stay_once(spark):
    passage = "Lorem kano mirtel tuna. Resum loni kartov misa tuel reni. Kasa lovi mirtum tuni resov kael loni misum tuna rei."
    rows = [(1, f"{prose(7, 60)}.\n{passage}\n{prose(8, 60)}"), (2, f"{prose(9, 60)}.\n{passage}\n{prose(10, 60)}"), (3, None), (4, prose(11, 80))]
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[3].text == ""
    assert passage not in got[2].text and got[2].text == rows[1][1].replace(passage + "\n", "")


def test_short_last_sentences_of_repeated_passages_go_too(spark):
    rng = random.Random(13)
    passage = " ".join(" ".join(rng.choice(WORDS) for _ in range(n)) + "." for n in (20, 15, 12, 9, 6))
    rows = [(1, f"{prose(14, 60)}.\n{passage}\n{prose(15, 60)}"), (2, f"{prose(16, 60)}.\n{passage}\n{prose(17, 60)}"), (3, passage), (4, f"{passage}\n{prose(18, 60)}")]
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert got[2].text == rows[1][1].replace(passage + "\n", "") and got[4].text == prose(18, 60)
    assert got[3].text == "" and got[3].n_removed == got[3].n_sentences == 5


def test_repeated_passages_equal_brute_force(spark):
    """All runs of sentences that count, looked up in all documents; few distinct sentences, so that runs repeat and overlap."""
    rng = random.Random(3)
    pool = [" ".join(f"w{rng.randrange(40)}" for _ in range(n)) + "." for n in (2, 3, 5, 7, 9, 10, 12, 15, 20, 30, 51)]
    texts = {i: [rng.choice(pool) for _ in range(rng.randrange(12))] for i in range(120)}
    runs = [(" ".join(t[a:b]), (i, a, b)) for i, t in texts.items() for a in range(len(t)) for b in range(a + 1, len(t) + 1)]
    runs = [(run, place) for run, place in runs if len(run.split()) >= (20 if place[2] - place[1] > 1 else 50)]
    first = {}
    for run, place in runs:
        first[run] = min(place, first.get(run, place))
    gone = {(i, k) for run, (i, a, b) in runs if first[run] != (i, a, b) for k in range(a, b)}
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")).collect()
    assert len(got) == 120 and 100 < len(gone) < sum(map(len, texts.values())) - 100
    for r in got:
        kept = [s for k, s in enumerate(texts[r.doc_id]) if (r.doc_id, k) not in gone]
        assert r.text.split() == " ".join(kept).split() and r.n_removed == len(texts[r.doc_id]) - len(kept)


def test_repeated_strings_equal_brute_force(docs):
    texts, size = {i: t.encode() for i, t in texts_of(docs).items()}, 400
    starts: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - size + 1):
            starts[t[i : i + size]] = starts.get(t[i : i + size], 0) + 1
    for r in repeated_strings.drop_repeated_strings(docs).collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - size + 1) if starts[t[i : i + size]] > 1 for j in range(i, i + size)}
        left = bytes(b for i, b in enumerate(t) if i not in gone)
        assert (r.n_removed, r.kept_sha256) == (len(gone), hashlib.sha256(left).hexdigest())


def test_quality_separates_shouting_from_prose(spark):
    rows = [(i, prose(i, 80).upper() if i % 2 else prose(i, 80)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train_quality(made.filter("doc_id < 120").select("doc_id", (1 - F.col("doc_id") % 2).alias("label")), made)
    got = {r.doc_id: r.predicted for r in quality.score_quality(made, model).collect()}
    assert sum(got[i] == 1 - i % 2 for i in range(120, 200)) >= 78
    assert quality.keep_good_documents(made, model).columns == made.columns


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = np.repeat(centres, 10, 0) + rng.normal(size=(300, 16)) * np.repeat(rng.uniform(0, 0.4, 30), 10)[:, None]
    x[5] = x[4]
    rows = [(i, v.tolist(), int(i // 10 % 3)) for i, v in enumerate(x)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[4].tolist(), None)]
    got = {r.vec_id: r for r in similar_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    kinds = np.arange(300) // 10 % 3
    links = (unit @ unit.T >= 0.93) & (kinds[:, None] == kinds[None, :])
    np.fill_diagonal(links, False)
    assert [got[i].n_links for i in range(300)] == links.sum(1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 904))


def beside(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random unit vectors at cosine 0.94 from the given ones."""
    y = rng.normal(size=x.shape)
    y -= (y * x).sum(-1, keepdims=True) * x
    return 0.94 * x + (1 - 0.94**2) ** 0.5 * y / np.linalg.norm(y, axis=-1, keepdims=True)


def linked_rows(spark, x: np.ndarray) -> list:
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    return similar_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()


@pytest.mark.parametrize("block_bytes", [1 << 23, 1 << 13])
def test_links_between_two_groups_of_near_copies(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(similar_vectors, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(8)
    centre = np.eye(64)[0]
    x = np.repeat([centre, beside(centre, rng)], 40, 0) + rng.normal(size=(80, 64)) * 0.002
    assert [(r.n_links, r.component_id) for r in linked_rows(spark, x)] == [(79, 0)] * 80


def test_no_lone_pair_is_missed(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = linked_rows(spark, np.concatenate([x, beside(x[:1000], rng)]))
    assert [(r.n_links, r.component_id) for r in got] == [(int(i % 4000 < 1000), i % 4000) for i in range(5000)]


def test_main_text_of_a_page(spark):
    html = "<html><head><title>T</title></head><body><nav><ul><li><a href=/a>Menu one</a></li><li><a href=/b>Menu two</a></li></ul></nav><article><h1>A tale &amp; more</h1><p>First  part.\n Goes <b>on</b>.</p><p>Second part, a little longer than the first.</p></article><script>var x='<p>no</p>';</script><footer>&copy; somebody</footer></body></html>"
    got = {r.page_id: r for r in html_text.main_text(spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")).collect()}
    assert got[1].text == "A tale & more\nFirst part. Goes on.\nSecond part, a little longer than the first."
    assert got[2].text == got[3].text == "" and got[2].n_chars == 0


def test_a_huge_page_is_read_apart_from_small_ones(spark):
    sizes = sorted([3] * 200 + [40_000, 9, 700])
    batches = list(html_text.padded_batches(sizes))
    assert [i for a, b in batches for i in range(a, b)] == list(range(len(sizes))) and batches[-1] == (202, 203)
    assert all(b - a == 1 or (b - a) * sizes[b - 1] <= html_text.PADDED_BLOCKS for a, b in batches) and not list(html_text.padded_batches([]))
    small = "<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><p>The river rose again in spring, and the town moved its market uphill.</p></article></body>"
    table = "<body><article><table>" + "<tr><td>cell</td><td>and its value</td></tr>" * 25_000 + "</table></article></body>"
    rows = [(0, table)] + [(i, small) for i in range(1, 128)]
    got = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, html string").coalesce(1)).collect()}
    assert len(got) == 128 and {got[i].text for i in range(1, 128)} == {"The river rose again in spring, and the town moved its market uphill."}


def test_empty_tables(docs):
    none = docs.filter("false")
    assert not tokens.count_tokens(none, tokens.byte_bpe_path()).count()
    assert not packing.pack_documents(none, tokens.byte_bpe_path()).count()
    assert not near_copies.near_copy_classes(none).count()
    assert not repeated_passages.drop_repeated_passages(none).count()
    assert not repeated_strings.drop_repeated_strings(none).count()
    assert not private_data.private_spans(none).count()


def test_quality_without_labels_or_documents(spark, docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    for labelled, texts in ((labels, docs.filter("false")), (labels.filter("false"), docs), (labels.filter("label = 1"), docs)):
        model = quality.train_quality(labelled, texts)
        assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
        assert quality.keep_good_documents(docs, model).count() == docs.count()
        assert not quality.score_quality(docs.filter("false"), model).count()
