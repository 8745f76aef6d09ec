"""Whitening, decontamination and collocations against plain Python versions. All texts and vectors are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm import collocations, decontamination, whitening

LOWER = {code: code + 32 for code in range(65, 91)}
DOCUMENTS = "doc_id long, text string, lang string, items int"
#: Odd texts: none, no words, only separators, a break inside a repeated phrase, other alphabets, words with dotted I and sharp S.
ODD = [None, "", " \t\n", "...", "one two. one two", "ΣΊΣΥΦΟΣ Σίσυφος İstanbul straße STRASSE", "x" * 5000]


def _texts(seed, count):
    rng = random.Random(seed)
    words = "Alpha beta gamma delta river STONE light under over é9 walks sings".split()
    joined = lambda n: "".join(rng.choice(words) + rng.choice((" ", " ", " ", "  ", ", ", ".\n", "\t", " - ")) for _ in range(n))
    return [joined(rng.choice((2, 9, 30, 300))) for _ in range(count)]


def test_whitening_matches_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 60)) @ np.diag(np.linspace(3, 1, 60))).astype(np.float32)
    table = [(i, row.tolist(), 0) for i, row in enumerate(rows)]
    odd = [(900, None, 0), (901, [None] * 60, 0), (902, [float("nan")] * 60, 0), (903, [float("inf")] * 60, 0), (904, [], 0), (905, [1.0, 2.0], 0), table[0]]
    found = whitening.whiten(spark.createDataFrame([*table, *odd], "vec_id long, embedding array<float>, n int"), 5).toPandas()
    assert len(found) == 301 * 5  # the repeated row stays, a vector alone of its length has no directions

    x = np.floor(rows.astype(float) * 64).astype(np.int64) + 1_000_000
    scaled = len(x) * x - x.sum(0)
    variances, directions = np.linalg.eigh((scaled / len(x)).T @ (scaled / len(x)) / len(x))
    expected = scaled / len(x) @ directions[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    own = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((own * expected).sum(0))
    assert np.allclose(own * signs, expected, atol=1e-9)
    first = found[found.component == 1].drop_duplicates("vec_id").sort_values("vec_id")
    assert first.deviation.tolist() == (scaled ** 2).sum(1).tolist() and set(found.n) == {300}
    assert np.allclose(sorted(set(found.explained), reverse=True), variances[::-1][:5] / variances.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 0.0, -float(i)]) for i in range(9)], schema)).toPandas()
    assert set(line.component) == {1} and line.explained.min() == pytest.approx(1)


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = _texts(8, 12)
    rows = [(i, text) for i, text in enumerate([*texts, texts[0], None, "", "?!", "River stone!", "straSSe", "σίσυφος"])]
    return spark.createDataFrame([*rows, rows[1], (None, "beta BETA beta")], "item_id long, text string")


@pytest.fixture(scope="module")
def documents(spark, benchmark):
    texts = [*_texts(4, 30), *ODD]
    rng = random.Random(1)
    for i, item in enumerate(benchmark.collect()[:12]):
        words = texts[i].split(" ")
        texts[i] = " ".join([*words[:4], item["text"].upper() if i % 2 else item["text"], *words[4:]])
    rows = [(i, text, (None, "und", "xx")[rng.randrange(3)], 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[3], None, None)], DOCUMENTS).repartition(3)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 40_000])
def test_contamination_matches_all_windows(documents, benchmark, broadcast_bytes):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in benchmark.collect():
        own = words(item["text"])
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i:i + size])].add("" if item["item_id"] is None else str(item["item_id"]))
    expected = Counter()
    for row in documents.collect():
        own, hit, items = words(row["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(own[i:i + size])]
        expected[row["doc_id"], len(own), tuple(sorted(hit)), tuple(sorted(items))] += 1
    found = Counter()
    for r in decontamination.find_contamination(documents, benchmark, broadcast_bytes=broadcast_bytes).collect():
        found[r["doc_id"], r["n_words"], tuple(sorted(r["hit_words"])), tuple(r["items"])] += r["copies"]
    assert found == expected


def test_passages_are_cut_out(spark):
    passage = "Which of these eleven words, in this order, is the last?"
    texts = [f"Before that. {passage.upper()} After it; and so on, and so on, with enough other words.", passage, "Clean: which of these?", None]
    documents = spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)], DOCUMENTS)
    kept = decontamination.remove_contamination(documents, spark.createDataFrame([(1, passage)], "item_id int, text string"))
    assert kept.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        0: "Before that. After it; and so on, and so on, with enough other words.", 2: texts[2], 3: None}
    nothing = decontamination.remove_contamination(documents, spark.createDataFrame([], "item_id int, text string"))
    assert nothing.count() == 4


def _collocations(rows, minimum, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    for lang, all_counts in counts.items():
        f = {phrase: times for phrase, times in all_counts.items() if times >= minimum}
        inside = {p[i:i + n] for p, times in f.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if times >= f[p[i:i + n]]}
        ranked = []
        for phrase, a in f.items():
            if len(phrase) > 1 and phrase not in inside:
                score, k = min((1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("minimum, top", [(4, 2000), (8, 30)])
def test_collocations_match_full_counts(documents, minimum, top):
    expected = set(_collocations([(r["text"], r["lang"]) for r in documents.collect()], minimum, top))
    assert {tuple(r) for r in collocations.collocations(documents, minimum, top).collect()} == expected and expected


def test_summaries_keep_every_frequent_value():
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.integers(0, 1 << 40, 20_000), np.repeat(np.arange(40), 300)]).astype(np.uint64)
    rng.shuffle(values)
    capacity, lowered = len(values) // 300 + 1, 0
    hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for part in np.array_split(values, 50):
        hashes, counts, cut = collocations.merge_summaries(np.concatenate([hashes, part]), np.concatenate([counts, np.ones(len(part), np.int64)]), capacity)
        lowered += cut
        assert len(hashes) <= capacity
    assert lowered < 300 and set(range(40)) <= set(hashes.tolist())


def test_texts_longer_than_a_chunk(spark):
    long = "alpha beta gamma " * 60_000
    documents = spark.createDataFrame([(1, long, "en", 0), (2, "alpha beta", "en", 0)], DOCUMENTS)
    found = {r["phrase"]: r["a"] for r in collocations.collocations(documents).collect()}
    assert found["alpha beta gamma alpha beta"] == 59_999
    row = decontamination.find_contamination(documents, spark.createDataFrame([(5, "beta gamma")], "item_id int, text string")).where("doc_id = 1").first()
    assert (row["n_words"], len(row["hit_words"])) == (180_000, 120_000)


def test_empty_documents(spark):
    empty, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert collocations.collocations(empty).count() == 0
    assert decontamination.find_contamination(empty, items).count() == decontamination.remove_contamination(empty, items).count() == 0
