"""Text operators against brute-force versions, exact round trips and planted cases.

All texts, chats and labels are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.llm import (benchmark_leaks, chat_format, language_id, line_rules, repeated_passages, repeated_sentences,
                          similar_texts, source_mixing, text_quality, token_counts)
from taxilens.llm.components import connected_components
from taxilens.llm.suffix_intervals import repeated_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, long, copied, nearly copied, empty and odd texts."""
    rng = random.Random(4)
    plain = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(40)]
    near = plain[0].split()
    near[len(near) // 2] = "changed"
    passage = " ".join(words(rng, 120))
    odd = [None, "", " \n\t ", "one", "A b c É ß 日本語 \U0001f600", "x " * 5000, "<|endoftext|> a<|endoftext|>b", "tab\tline\nline\nline\r\n",
           plain[1], plain[1], " ".join(near), plain[2].upper(), "#$% " * 60, " ".join(words(rng, 20_000)), passage, "é" + passage + " end", f"{passage} {passage}"]
    return dict(enumerate(plain + odd))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, ["en", "fr", None][k % 3], ["a", "b", None][k % 3]) for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_token_counts_equal_the_tokenizer(documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(documents.withColumn("n_tokens", F.lit("clash")), path, entries=50))
    for key, text in texts.items():
        assert got[key]["n_tokens"] == len(encoder.encode(text or "", add_special_tokens=False).ids), key
        assert got[key]["n_bytes"] == len((text or "").encode())


def test_line_measures_equal_brute_force(documents, texts):
    got = by_id(line_rules.apply_line_rules(documents))
    for key, text in texts.items():
        text = text or ""
        found = WORD.findall(text)
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        counts = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        row = got[key]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want, key
        assert row["base_failed"] == (len(found) < 50 or 100 * len(covered) > 50 * len(found))


def test_documents_of_common_lines_are_rejected(spark):
    rng = random.Random(1)
    own = [" ".join(words(rng, 60)) for _ in range(30)]
    footer = " ".join(words(rng, 70))
    rows = [(k, f"{own[k]}\n{own[k][::-1]}\n{footer}", None, "host") for k in range(15)] + [(k, footer + "\n" + footer.upper() + " x", None, "host") for k in range(15, 30)]
    got = by_id(line_rules.apply_line_rules(spark.createDataFrame(rows, DOCUMENTS), max_documents=10))
    assert all(got[k]["kept"] and got[k]["common_words"] == 70 for k in range(15))
    assert all(got[k]["left_text"] == f"{own[k]}\n{own[k][::-1]}" for k in range(15))
    assert all(got[k]["left_text"] == "" for k in range(15, 30))
    elsewhere = by_id(line_rules.apply_line_rules(spark.createDataFrame([(k, t, g, f"host {k}") for k, t, g, _ in rows], DOCUMENTS), max_documents=10))
    assert all(r["common_words"] == 0 and r["left_text"] == r["text"] for r in elsewhere.values())


def linked_groups(texts: dict[int, str | None]) -> tuple[dict[int, int], dict[int, int]]:
    sets = {}
    for key, text in texts.items():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root, {k: len(s) for k, s in sets.items()}


def test_similar_groups_equal_brute_force(spark, documents, texts):
    rng = random.Random(7)
    more = dict(texts)
    for size in (6, 12, 30, 90, 400):
        base = words(rng, size)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.randrange(size)] = "new" + str(rng.random())
            more[len(more)] = " ".join(copy)
    frame = spark.createDataFrame([(k, t) for k, t in more.items()], "doc_id long, text string")
    root, sizes = linked_groups(more)
    got = by_id(similar_texts.similar_groups(frame))
    assert {k: r["component_id"] for k, r in got.items()} == root
    assert {k: r["n_shingles"] for k, r in got.items()} == sizes


def test_a_repeated_row_survives_the_stages_once(spark):
    text = " ".join(words(random.Random(5), 200))
    frame = spark.createDataFrame([(1, text), (1, text), (2, "something else"), (3, text)], "doc_id long, text string")
    left = repeated_passages.cut_repeats(spark, similar_texts.keep_one_per_group(spark, frame, ""), "")
    assert sorted(map(tuple, left.collect())) == [(1, text), (2, "something else")]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 160)}, 200: 200, 201: 200}


@pytest.mark.parametrize("length", [1, 2, 5, 9])
def test_repeated_starts_equal_brute_force(length):
    draw = np.random.default_rng(length)
    for _ in range(40):
        symbols = draw.integers(0, draw.integers(2, 6), draw.integers(1, 200)).astype(np.uint16)
        text = symbols.tolist()
        counts = Counter(tuple(text[k:k + length]) for k in range(len(text) - length + 1))
        want = [k + length <= len(text) and 0 not in text[k:k + length] and counts[tuple(text[k:k + length])] > 1 for k in range(len(text))]
        assert repeated_starts(symbols, length).tolist() == want


@pytest.mark.parametrize("group_bytes", [4 << 20, 1000])
def test_removed_bytes_equal_brute_force(documents, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    length, counts = repeated_passages.LENGTH, Counter()
    data = {k: (t or "").encode() for k, t in texts.items()}
    for text in data.values():
        counts.update(text[k:k + length] for k in range(len(text) - length + 1))
    got = by_id(repeated_passages.remove_repeats(documents))
    for key, text in data.items():
        gone = np.zeros(len(text) + 1, int)
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone[k] += 1
                gone[k + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        assert got[key]["kept"] == bytes(b for b, g in zip(text, gone, strict=True) if not g), key
        assert len(got[key]["removed"]) == int((np.diff(gone.astype(int), prepend=0) == 1).sum())


@pytest.mark.parametrize("group_bytes", [4 << 20, 1000])
def test_first_copies_stay(spark, documents, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    length, seen, want = 150, set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k] += 1
                gone[k + length] -= 1
            seen.add(data[k:k + length])
        gone = np.cumsum(gone)[:-1] > 0
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g).decode(errors="ignore")
        if left.strip() or not gone.any():
            want[key] = left
    got = repeated_passages.cut_repeats(spark, documents.withColumn("doc", F.lit("clash")).withColumn("spans", F.lit(1)), "", length)
    assert {r["doc_id"]: r["text"] or "" for r in got.collect()} == want
    assert got.columns == ["doc_id", "text", "lang", "source", "doc", "spans"]


def test_a_passage_of_sixty_words_stays_in_one_document(spark):
    rng = random.Random(21)
    passage = " ".join(words(rng, 60))
    frame = spark.createDataFrame([(k, " ".join([*words(rng, 40), passage, *words(rng, 40)])) for k in range(30)], "doc_id long, text string")
    left = by_id(repeated_passages.cut_repeats(spark, frame, ""))
    assert len(left) == 30 and [k for k, r in left.items() if passage in r["text"]] == [0]


def test_extra_columns_do_not_clash(spark, documents):
    names = ["line_words", "common_words", "common_lines", "source_size", "target", "draws", "passes", "wanted", "block_size", "class", "root", "spans", "removed", "perplexity", "n_words"]
    odd = documents.withColumns({name: F.lit("clash") for name in names})
    plain = line_rules.apply_line_rules(documents).select("doc_id", "kept", "common_words")
    assert sorted(line_rules.apply_line_rules(odd).select(plain.columns).collect()) == sorted(plain.collect())
    size = source_mixing.word_count(F.col("text"))
    want = source_mixing.plan_mix(documents, size).select("doc_id", "target", "draws")
    got = source_mixing.plan_mix(odd, size)
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect()) and len(set(got.columns)) == len(got.columns)
    assert got.first()["passes"] == "clash"
    for operator in (similar_texts.similar_groups, repeated_passages.remove_repeats, repeated_sentences.remove_repeated_sentences):
        assert sorted(map(str, operator(odd).collect())) == sorted(map(str, operator(documents).collect()))


def test_repeated_sentences_stay_once(spark):
    rng = random.Random(12)
    own = [" ".join(words(rng, 5)) + rng.choice([".", "!", '?"', ".)", "”", "。", "\n"]) for _ in range(60)]
    said = {k: [rng.choice(own[:12] if k % 3 else own) for _ in range(rng.randint(0, 12))] for k in range(40)}
    said |= {50: own[20:23], 51: own[40:44] + own[20:23], 52: own[20:22]}
    pieces = {k: [x if x[-1] in "。\n" else x.replace("”", ".”") + " " for x in s] for k, s in said.items()}
    seen, want = set(), {}
    for key, own_pieces in pieces.items():
        gone = set()
        for at in range(len(own_pieces) - 2):
            run = tuple(own_pieces[at:at + 3])
            gone |= set(range(at, at + 3)) if run in seen else set()
            seen.add(run)
        want[key] = "".join(p for k, p in enumerate(own_pieces) if k not in gone)
    frame = spark.createDataFrame([(k, "".join(p)) for k, p in pieces.items()], "doc_id long, text string")
    assert {k: r["kept"] for k, r in by_id(repeated_sentences.remove_repeated_sentences(frame)).items()} == want
    long = "A b c d e f. G h i j k. L m n o p."
    twice = spark.createDataFrame([(1, "A b. C d. E f."), (1, "A b. C d. E f."), (1, None), (None, "G. H. I."), (2, long), (2, long)], "doc_id long, text string")
    kept = [r["kept"] for r in repeated_sentences.remove_repeated_sentences(twice).collect()]
    assert sorted(kept) == ["", "", long, "A b. C d. E f.", "A b. C d. E f.", "G. H. I."]


def test_one_long_repeated_sentence_goes_and_short_ones_stay(spark):
    rng = random.Random(31)
    long, short = " ".join(words(rng, 20)) + ". ", "Yes. No. Read more. "
    chinese = "我们今天在城市的公园里看见很多鸟。"
    frame = spark.createDataFrame([(k, f"{k} begins. {short}{k} goes on. {long}{k} ends. {chinese}") for k in range(3)], "doc_id long, text string")
    got = by_id(repeated_sentences.remove_repeated_sentences(frame))
    assert [got[k]["kept"] for k in range(3)] == [frame.collect()[0]["text"], *(f"{k} begins. {short}{k} goes on. {k} ends. " for k in (1, 2))]


def test_texts_are_cut_into_few_runs(spark):
    text = " ".join(words(random.Random(8), 20_000))
    runs = repeated_passages.anchored_runs(spark.createDataFrame([(1, text)], "doc long, text string"), repeated_passages.SHORT_LENGTH)
    assert runs.agg(F.sum("windows")).first()[0] == len(text) - repeated_passages.SHORT_LENGTH + 1
    assert runs.count() < len(text) / 50


def test_language_is_told_on_held_out_text(spark):
    rng = random.Random(9)
    alphabets = {"aa": "abcdeo", "bb": "uvwxyo", "cc": "klmnio"}
    rows = [(" ".join(words(rng, 60, letters)), lang) for lang, letters in alphabets.items() for _ in range(80)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(k, " ".join(words(rng, 40, letters)), lang, 0.0) for k, (lang, letters) in enumerate(alphabets.items())] + [(8, None, "", 0.0), (9, "12 !? 3", "", 0.0), (10, "a", "", 0.0)]
    got = by_id(language_id.predict(spark.createDataFrame(asked, "doc_id long, text string, truth string, score double"), model))
    assert all(got[k]["lang_pred"] == got[k]["truth"] and not got[k]["ambiguous"] for k in range(3))
    assert got[8]["lang_pred"] == got[9]["lang_pred"] == "und" and got[10]["lang_pred"] in alphabets
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_codewords_differ_in_many_bits():
    for classes in (1, 2, 4, 7, 12, 40):
        code = language_id.codewords(classes)
        apart = [(code[a] != code[b]).sum() for a in range(classes) for b in range(a)]
        assert len(code) == classes and min(apart, default=9) >= (1 if classes < 4 else code.shape[1] // 5)


def test_edited_benchmark_items_are_found():
    rng = random.Random(3)
    items = [(k, " ".join(words(rng, rng.randint(10, 60)))) for k in range(60)]
    matcher = benchmark_leaks.Matcher(items, 20, 0.99)
    asked = []
    for _ in range(400):
        key, text = rng.choice(items)
        copy = text.split()
        for _ in range(rng.randint(0, len(copy) * 15 // 100)):
            place = rng.randrange(len(copy))
            rng.choice([lambda: copy.pop(place), lambda: copy.insert(place, "new"), lambda: copy.__setitem__(place, "new")])()
        asked.append((key, " ".join(words(rng, 30) + copy + words(rng, 30))))
    hits = {(first + row, matcher.keys[item]) for first, found, offsets in benchmark_leaks.text_words(pa.array([t for _, t in asked]), matcher.hasher)
            for row, item, *_ in matcher.find(found, offsets)}
    assert hits <= set(enumerate(k for k, _ in asked))
    assert len(hits) >= 0.97 * len(asked)


def test_short_and_rounded_items_are_found():
    rng = random.Random(13)
    short, long = words(rng, 5), [f"w{k}" for k in range(20)]
    changed = ["new" if k % 5 == 2 else w for k, w in enumerate(long)]
    matcher = benchmark_leaks.Matcher([(1, " ".join(short)), (2, " ".join(long)), (3, " ".join(f"v{k}" for k in range(19)))], 20, 0.9999)
    asked = ["x y " + " ".join(short).upper() + " z", " ".join(short[:3]), " ".join(short[3:]), "x " * 30 + " ".join(changed) + " y" * 30]
    hits = {(first + row, matcher.keys[item], *rest) for first, found, offsets in benchmark_leaks.text_words(pa.array(asked), matcher.hasher)
            for row, item, *rest in matcher.find(found, offsets)}
    assert {h[:3] for h in hits} == {(0, 1, 0), (3, 2, 4)} and (0, 1, 0, 2, 7) in hits


def test_short_items_equal_brute_force():
    rng = random.Random(31)
    items = [(k, " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 7)))) for k in range(60)]
    asked = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 25))) for _ in range(60)]
    matcher = benchmark_leaks.Matcher(items, 20, 0.99)
    got = {(first + row, matcher.keys[item]): edits for first, found, offsets in benchmark_leaks.text_words(pa.array(asked), matcher.hasher)
           for row, item, edits, *_ in matcher.find(found, offsets)}
    want = {}
    for row, text in enumerate(asked):
        passage = np.array([ord(c) for c in text.split()])
        for key, item in items:
            edits = benchmark_leaks.align(np.array([ord(c) for c in item.split()]), passage)[0]
            if edits <= len(item.split()) * 20 // 100:
                want[row, key] = edits
    assert got == want and any(want.values())


def test_leaks_of_odd_tables(spark, documents, texts):
    items = spark.createDataFrame([(1, " ".join(texts[3].split()[:20])), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    got = benchmark_leaks.find_leaks(documents, items).collect()
    if len(texts[3].split()) >= 20:
        assert {(r["doc_id"], r["item_id"], r["edits"]) for r in got} == {(3, 1, 0)}
    assert benchmark_leaks.find_leaks(documents, items.limit(0)).count() == 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(k, rng.choices(["a", "b", "c", None], [1, 2, 30, 30])[0], rng.randint(0, 40)) for k in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    planned = source_mixing.plan_mix(frame, F.col("size")).collect()
    held, taken, target = defaultdict(int), defaultdict(int), {}
    for r in planned:
        held[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["draws"])
        target[r["source"]] = r["target"]
        assert len(r["draws"]) <= 3
    assert sum(target.values()) == pytest.approx(sum(held.values()))
    assert all(target[s] <= 3 * held[s] + 1e-6 and abs(taken[s] - target[s]) <= 80 for s in held)
    assert target["a"] == 3 * held["a"] and target["c"] == pytest.approx(3 * target[None])
    mixed = source_mixing.mix_sources(frame, F.col("size"))
    assert mixed.agg(F.sum("size")).first()[0] == sum(taken.values())
    again = source_mixing.mix_sources(frame.repartition(7), F.col("size"))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))


def test_chats_come_back_from_the_template(spark):
    rng = random.Random(2)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\/s>", "<|im_end|>", "<|im_sep|>", "<", "[", "é", "\n", "ok", "<\\|im_end|>"]
    said = [(k // 3, k % 3, rng.choice(["user", "assistant", "system", "<|im_sep|>", None]), rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 8)))])) for k in range(300)]
    turns = chat_format.canonical_turns(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    pieces = chat_format.format_turns(turns)
    back = {(r["conv_id"], r["turn"]): (r["role"], r["text"], r["loss_text"]) for r in chat_format.read_turns(pieces).collect()}
    assert back == {(c, t): (r or "", x or "", (x or "") if r == "assistant" else "") for c, t, r, x in said}
    for row in chat_format.digest_conversations(pieces).collect():
        own = [(r or "", x or "") for c, _, r, x in said if c == row["conv_id"]]
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256("".join(x for r, x in own if r == "assistant").encode()).hexdigest()


def test_layouts_map_to_the_same_turns(spark):
    want = [("user", "hi"), ("assistant", "ho")]
    layouts = [
        ("conv_id long, prompt string, response string, extra int", (1, "hi", "ho", 3)),
        ("conv_id long, instruction string, output string", (1, "hi", "ho")),
        ("conv_id long, instruction string, input string, output string", (1, "hi", "", "ho")),
        ("conv_id long, messages array<struct<role: string, content: string, n: int>>", (1, [("user", "hi", 1), ("assistant", "ho", 2)])),
        ("conv_id long, conversations array<struct<from: string, value: string>>", (1, [("human", "hi"), ("gpt", "ho")])),
    ]
    for schema, row in layouts:
        got = chat_format.canonical_turns(spark.createDataFrame([row], schema)).orderBy("turn").collect()
        assert [(r["role"], r["text"]) for r in got] == want
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, unheard string"))


def test_unseen_strings_get_no_probability_of_others(spark):
    draw = np.random.default_rng(3)
    seen = np.unique(draw.integers(0, 1 << 40, 1_500_000, dtype=np.uint64))
    rows = spark.createDataFrame(pa.table({"gram": seen.view(np.int64)})).select(F.lit("p").alias("kind"), F.lit(5).alias("order"), "gram", F.lit(0.5).alias("value"))
    tables = text_quality.model_tables(rows, 5)
    data = draw.integers(1, 256, 50_000).astype(np.uint8)
    offsets = np.array([0, len(data)])
    known = np.isin(text_quality.packed_grams(data, offsets, 5), seen)
    bits = text_quality.surprise(data, offsets, tables, 5)
    assert (bits[~known] == 8).all()


def test_quality_model_rejects_noise_and_marked_words(spark):
    rng = random.Random(8)
    known = words(rng, 400)
    rows, labels = [], []
    for k in range(500):
        text, kind = rng.choices(known, k=80), k % 10
        if kind == 0:
            text[10:40:10] = ["abcde", "fghab", "hgfed"]  # stand for insults
        if kind == 1:
            text = [w.upper() + "!!" for w in text]
        rows.append((k, " ".join(text), "en", None))
        if k < 400:
            labels.append((k, int(kind != 1), int(kind == 0)))
    rows += [(900, None, None, None), (901, "", "en", None), (902, " ".join(rng.choices(known, k=80)), "unheard", None)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = by_id(text_quality.judge_quality(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert not any(r["kept"] for k, r in got.items() if k < 500 and k % 10 < 2)
    clean = [r["kept"] for k, r in got.items() if k < 500 and k % 10 > 1]
    assert sum(clean) >= 0.95 * len(clean)
    assert not got[900]["kept"] and not got[901]["kept"]


def test_few_documents_do_not_set_a_limit_alone(spark):
    draw = np.random.default_rng(6)
    rows = [("many", *x) for x in draw.normal(5, 1, (3000, 3)).tolist()]
    rare = {f"rare {k}": draw.normal(9, 1, (6, 3)) for k in range(40)}
    rows += [(lang, *x) for lang, found in rare.items() for x in found.tolist()]
    limits = text_quality.language_limits(spark.createDataFrame(rows, ["lang", *text_quality.MEASURES]), 0.99).collect()
    lost = [(draw.normal(9 if r["lang"] in rare else 5, 1, 2000) > r["most_perplexity"]).mean() for r in limits]
    assert np.mean(lost) < 0.04


def test_marked_words_count_by_length(spark):
    # Made-up measures: clean text has one marked word in 10,000.
    draw = np.random.default_rng(2)
    schema = "doc_id long, lang string, marked_words double, n_words double"
    sound = spark.createDataFrame([(k, "en", float(draw.poisson(n / 10_000)), float(n)) for k, n in enumerate(draw.integers(50, 2000, 2000).tolist())], schema)
    asked = [(1, "en", 4.0, 20_000.0), (2, "en", 14.0, 100_000.0), (3, None, 3.0, 20_000.0), (4, "en", 1.0, 60.0), (5, "en", 3.0, 900.0), (6, "en", 0.0, 60.0)]
    got = by_id(text_quality.with_mark_surprise(spark.createDataFrame(asked, schema), sound))
    assert {k for k, r in got.items() if r["surprise"] > -np.log(0.01)} == {4, 5}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [token_counts.count_tokens(none, path), line_rules.apply_line_rules(none), similar_texts.similar_groups(none),
               repeated_passages.remove_repeats(none), language_id.predict(none, language_id.train(none)), text_quality.judge_quality(none, labels),
               source_mixing.mix_sources(none, F.length("text")), repeated_passages.cut_repeats(spark, none, "")]
    for result in results:
        assert isinstance(result.schema, StructType) and result.count() == 0
