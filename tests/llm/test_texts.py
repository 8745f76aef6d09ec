"""Corpus operators on small tables, against plain Python versions and worked-out values. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from marketframe.llm import host_rules, mixing, ngram_join, personal_data, pieces, quality, repeated_text, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng, words=40):
    return " ".join(rng.choice("alpha beta gamma delta river stone light under over green walks sings".split()) + str(rng.randrange(9)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    base = [_sentence(rng, rng.choice((3, 20, 60, 200))) for _ in range(20)]
    texts = [*base, *base[:5], None, "", "   \n\t", "Same words same words same words same words same words same words", "word"]
    for text in base[5:15]:  # near copies with a few words changed
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += ["x" * 3000, "ab" * 600, "Mail ann.lee@mail.example.com, +1 (555) 010-9999 or 4111 1111 1111 1111 at 10.0.0.7; 300.1.1.1 and 1234 are none.",
              "é" * 500 + " end", base[3] + "\n" + base[3]]
    rows = [(i, text, "en", (None, "a", "b", "c")[i % 4], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


def _texts(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for i, text in _texts(documents):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_passages_match_all_positions(documents):
    texts = _texts(documents)
    seen = Counter(t.encode()[i:i + 400] for _, t in texts for i in range(len(t.encode()) - 399))
    expected = []
    for i, text in texts:
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - 399):
            if seen[data[k:k + 400]] > 1:
                gone[k:k + 400] = [True] * 400
        runs = sum(x and not (k and gone[k - 1]) for k, x in enumerate(gone))
        kept = bytes(b for b, x in zip(data, gone) if not x)
        expected.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    assert sorted(map(tuple, repeated_text.remove_repeats(documents).collect())) == sorted(expected)


def test_personal_data_positions_and_redaction(spark, documents):
    text = next(t for _, t in _texts(documents) if t.startswith("Mail"))
    row = next(r for r in personal_data.find_personal_data(documents).collect() if (r["text"] or "").startswith("Mail"))
    found = {kind: [text[s["start"]:s["end"]] for s in row[kind]] for kind in personal_data.KINDS}
    assert found == {"email": ["ann.lee@mail.example.com"], "ip": ["10.0.0.7"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    clashing = spark.createDataFrame([(1, text, "kept", 7), (2, None, None, None)], "doc_id long, text string, email string, row int")
    masked = {r["doc_id"]: r for r in personal_data.redact(clashing).collect()}
    assert masked[1]["text"] == "Mail <email>, <phone> or <card> at <ip>; 300.1.1.1 and 1234 are none."
    assert (masked[1]["email"], masked[1]["row"], masked[2]["text"]) == ("kept", 7, None)


def test_credentials_are_learned_from_votes(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    texts = [f'set token = "{k}" and go' for k in keys] + [f"see the long-winded-section-name{i} here" for i in range(30)]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(bool(r["secret"]) == ("token" in r["text"]) for r in rows)


def test_short_credentials_need_a_context_word_that_assigns_them(spark):
    """All credentials are made up for the test."""
    rng = random.Random(2)
    texts = [f'set token = "{rng.randrange(16 ** 39, 16 ** 40):x}" and go' for _ in range(30)] + [f"see the long-winded-section-name{i} here" for i in range(30)]
    short = {"my password = hunter2 ok": ["hunter2"], 'passwd: "x9" or Passport: X1234567.': ["X1234567"], "password = unknown": [],
             "the key 2024001 report, session 2024-05-12, hunter2 = password": []}
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate([*texts, *short])), "doc_id long, text string")).collect()
    assert {r["text"]: [s["value"] for s in r["secret"]] for r in rows if r["text"] in short} == short


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    sizes = {i: len(WORD.findall(t)) for i, t in _texts(documents)}
    assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for total in {r["source_size"] for r in rows}:
        own = [r for r in rows if r["source_size"] == total]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r["copies"] for r in rows)


def _rule_counts(text):
    """Words, code points in them, symbols, repeated lines and words in repeated windows, counted one by one."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}))


def test_host_rule_counts(spark):
    rng = random.Random(8)
    texts = [None, "", "\n \n", "a b c d e a b c d e", "a a a a a a a", "x\r\nx\r\nx\n", "\u00a0 \u2003 #|<>\n#|<>\n", "\U0001f600 é ß"]
    texts += ["".join(rng.choice("ab#% \n\t\x0b") + rng.choice(" a") for _ in range(rng.randrange(120))) for _ in range(150)]
    table = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = host_rules.judge_documents(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = _rule_counts(texts[r["doc_id"]] or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, texts[r["doc_id"]]
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r["base_failed"] and r["kept"])


def test_small_hosts_are_judged_like_the_average_host(spark):
    rng = random.Random(6)
    symbols = lambda: " ".join(f"{w}%%%" for w in _sentence(rng, 20).split())  # made up, like all texts here
    texts = [(f"large{i % 5}", _sentence(rng, 20)) for i in range(60)] + [("code", symbols()) for _ in range(30)]
    texts += [(f"junk{i}", symbols()) for i in range(60)] + [(f"small{i}", _sentence(rng, 20)) for i in range(10)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in host_rules.judge_documents(table).where("kept").collect()}
    assert kept == set(range(90)) | set(range(150, 160))


def test_host_sets_which_failures_are_normal(spark):
    rng = random.Random(5)
    symbols = lambda: " ".join(f"{w}%%%" for w in _sentence(rng, 20).split())  # made up, like all texts here
    texts = [("prose", symbols() if i < 4 else _sentence(rng, 20)) for i in range(40)]
    texts += [("code", _sentence(rng, 20) if i < 4 else symbols()) for i in range(40)]
    texts += [("junk", _sentence(rng, 20) if i < 4 else "too short") for i in range(40)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in host_rules.judge_documents(table).where("kept").collect()}
    assert kept == set(range(4, 80))


def test_pieces_decode_to_the_text(documents):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first, again, other, plain = (
        {r["doc_id"]: (r["text"] or "", r["pieces"], r["decoded"]) for r in pieces.decode_pieces(
            pieces.encode_texts(documents, model, dropout, seed), model).collect()} for dropout, seed in ((0.2, 1), (0.2, 1), (0.2, 2), (0.0, 0)))
    assert first == again != other
    assert all(text == decoded for table in (first, other, plain) for text, _, decoded in table.values())
    import sentencepiece
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(found == own.encode(text) for text, found, _ in plain.values())


def test_grades_order_held_out_texts(spark):
    rng = random.Random(9)
    make = lambda grade: " ".join(_sentence(rng, 12) if rng.random() < grade / 3 else "BUY!! NOW!! $$$ CLICK!!" for _ in range(12))
    rows = [(i, make(i % 4), i % 4) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train_quality(table, table.where("doc_id < 300"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    found = {r["doc_id"]: r["expected_grade"] for r in quality.grade_documents(table, model).collect()}
    mean = lambda g: sum(found[i] for i in range(300, 400) if i % 4 == g) / 25
    assert mean(0) < mean(1) < mean(2) < mean(3)


def test_machine_learns_that_only_the_pair_is_toxic(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [*_sentence(rng, 8).split(), *["vermin"] * insult, *["foreigners"] * group]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.where("doc_id < 900"))
    right = [r["predicted"] == r["toxic"] for r in toxicity.score_toxicity(table, model).join(table, "doc_id").where("doc_id >= 900").collect()]
    assert sum(right) >= 0.97 * len(right)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for result in (ngram_join.near_duplicates(empty), repeated_text.remove_repeats(empty), personal_data.redact(empty), mixing.mix_sources(empty),
                   mixing.mixed_documents(empty), host_rules.judge_documents(empty), pieces.encode_texts(empty, model),
                   quality.grade_documents(empty, quality.train_quality(empty, empty.selectExpr("doc_id", "1 grade"))),
                   toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, empty.selectExpr("doc_id", "1 toxic")))):
        assert result.collect() == []
