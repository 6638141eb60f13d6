"""Each operator against a plain version on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from unifeed.llm import decontaminate, exact_dedup, jaccard_join, language_id, lattice_lm, mixing, pii, quality, token_counts, toxicity, word_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(300)]


def prose(n: int, rng: random.Random) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def changed(text: str, n: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "other"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    base = [prose(n, rng) for n in (1, 3, 5, 9, 40, 120, 400, 3000)]
    texts = [None, "", " \t\n", *base, *base[3:], base[4].upper(), base[4] + " \n", base[5].replace(" ", "  "), "é" * 50_000]
    texts += [changed(t, n, rng) for t in base[4:] for n in (1, 2, 5, 20)] + [prose(60, rng) for _ in range(30)]
    found = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", 0, "clash") for i, t in enumerate(texts)]
    return found + [found[7], found[7], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_duplicates(docs, rows, spark):
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    want = Counter((i, min(g)[3], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for *_, i in g)
    found = exact_dedup.duplicate_classes(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter({h: 1 for *_, h in want})
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_classes(docs.limit(0)).collect() == []


def test_golomb_code_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, (1 << 40) / 5000)) == values).all()
    assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(np.array([0]), 1)).tolist() == [0]


def test_similar_documents(docs, rows):
    def shingles(t):
        w = [x.lower() for x in WORD.findall(t or "")]
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = jaccard_join.similar_documents(docs).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), find(i)) for i, s in sets.items()}
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    left = Counter(r["doc_id"] for r in kept.collect())
    assert set(left) - {None} == {i for i in sets if find(i) == i}
    assert {i: n for i, n in left.items() if i is not None and sets[i]} == {i: 1 for i in left if i is not None and sets[i]}
    blank = docs.where("doc_id < 3")
    assert jaccard_join.one_of_each(blank.union(blank)).count() == 2 * blank.count()
    assert jaccard_join.similar_documents(docs.limit(0)).collect() == []


def test_a_set_keeps_a_key_in_common_with_any_similar_one():
    rng = np.random.default_rng(2)
    for n in (1, 2, 4, 5, 9, 30, 200, 900):
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
            gone = rng.integers(0, len(a) // 5 + 1)
            assert np.intersect1d(jaccard_join.segments(a)[0], jaccard_join.segments(np.sort(rng.permutation(a)[gone:]))[0]).size


def test_token_counts_and_prefixes(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = lambda t: len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False))
    found = token_counts.token_counts(docs, path).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == Counter((i, len((t or "").encode()), size(t)) for i, t, *_ in rows)
    text = "We'll  see é<|endoftext|>x, don't\x0bwe? 12345 İstanbul"
    one = docs.sparkSession.createDataFrame([(1, text)], "doc_id long, text string")
    row = token_counts.token_counts(one, path, prefixes=True).withColumn("cut", token_counts.bytes_within(7)).withColumn(
        "cost", token_counts.tokens_up_to(F.col("cut"))).first()
    assert row["prefix_tokens"] == [size(text.encode()[:end].decode()) for end in row["ends"]]
    assert row["cost"] == max(n for n in row["prefix_tokens"] if n <= 7)


def test_personal_data(spark):
    texts = ["a@b.c_d@e.f mail x@y.example.com.", "1.2.3.4.5.6.7.8 and 300.1.1.1, 010.0.0.255", "4111 1111-1111 1111 4111111111111112",
             "+1 (555) 555-0100 or +12", None, "", "1" * 20_000, "a" * 20_000 + "@", "é +49 30 1234567 é@x.org"]
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    want = {i: sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) if len(t or "") < 20_000 for m in re.finditer(p, t or "") if ok(m[0]))
            for i, t in enumerate(texts)}
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in found} == want
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in found)


def test_personal_data_of_texts_with_many_matches(spark):
    """Addresses made up for the test; more than one block of them, in rows of which some are repeated or odd."""
    parts = [f"10.{i % 250}.{i // 250}.{i % 7}" for i in range(3000)]
    text = " é ".join(parts)
    want, at = [], 0
    for part in parts:
        want.append((at, 1, at + len(part)))
        at += len(part) + 3
    rows = [(1, text, 5, "x"), (1, text, 5, "x"), (2, " ".join(parts[:64]), None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, base string")
    found = sorted(pii.personal_data(docs).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert [[tuple(s) for s in r["base"]] for r in found[:2]] == [want, want]
    assert [len(r["base"]) for r in found] == [3000, 3000, 64, 0]
    assert pii.personal_data(docs.limit(0)).collect() == []


def test_best_of_overlapping_candidates(spark):
    rng, lists = random.Random(9), []
    for n in (0, 1, 5, 31, 32, 33, 200):
        starts = [rng.randrange(6 * n) for _ in range(n)]
        lists.append((n, [(s, rng.randrange(4), s + rng.randint(1, 9), rng.randrange(5) / 4) for s in starts]))
    kind = "array<struct<start:int,kind:int,end:int,p:double>>"
    table = spark.createDataFrame(lists, f"n int, good {kind}")
    for r in table.select("n", pii._chosen(F.col("good")).alias("chosen")).collect():
        taken = []
        for p, start, k, end in sorted((p, s, k, e) for s, k, e, p in dict(lists)[r["n"]]):
            if all(end <= a or b <= start for a, _, b in taken):
                taken.append((start, k, end))
        assert sorted(map(tuple, r["chosen"])) == sorted(taken)


def test_personal_data_learns_from_every_candidate(spark, monkeypatch):
    # Made-up numbers. However little all candidates weigh together, none is left out.
    monkeypatch.setattr(pii, "WEIGHT", 0.001)
    texts = [(i, f"Call +1 (555) 010-{i:04d} or phone 555-010-{i:04d} now") for i in range(50)]
    spans = pii._spans(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text")
    assert pii.train(spans).thresholds[3] <= 1


def test_personal_data_without_the_usual_marks(spark):
    """The numbers and addresses are made up for the test."""
    rng, texts, missing = random.Random(6), [], {}
    for i in range(600):
        number = f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        day = f"{rng.randint(1990, 2024)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} {rng.randint(10, 23)}"
        data = ["+1 " + number, number, f"{rng.choice(VOCABULARY)}{i} [at] host{i % 7}.example.org", f"{rng.choice(VOCABULARY)}@example.org", day, "order 77-" + str(rng.randint(10**7, 10**8 - 1))][i % 6]
        before = prose(rng.randint(3, 9), rng) + " "
        texts.append((i, f"{before}{data}{rng.choice([' ', '. Then '])}{prose(4, rng)}"))
        if i % 6 in (1, 2):
            missing[i] = (len(before), 3 if i % 6 == 1 else 0, len(before) + len(data))
    found = {r["doc_id"]: r for r in pii.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert not any(found[i]["base"] for i in missing)
    assert all(span in [tuple(s) for s in found[i]["spans"]] for i, span in missing.items())
    assert sum(len(found[i]["spans"]) for i in range(600) if i % 6 > 3) <= 20


def test_mixture_meets_its_targets(docs, rows):
    found = mixing.mixture(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    source = {i: s for i, _, _, s, *_ in rows}
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len(WORD.findall(t or ""))) for i, t, *_ in rows)
    for r in found:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_to, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_to:
        level = left / sum(weights[s] for s in open_to)
        full = {s for s in open_to if 2 * sizes[s] <= level * weights[s]}
        want |= {s: 2 * sizes[s] if full else level * weights[s] for s in full or open_to}
        left -= sum(want[s] for s in full)
        open_to = open_to - full if full else set()
    assert all(math.isclose(target[s], want[s]) for s in sizes)
    assert all(abs(taken[s] - target[s]) <= 3 and target[s] <= 2 * sizes[s] for s in sizes)
    assert sorted(map(str, mixing.mixture(docs.repartition(3)).collect())) == sorted(map(str, found))
    assert mixing.mixture(docs.limit(0)).collect() == []


def test_large_mixes_have_more_shards():
    assert [mixing.levels_for(*x) for x in ((0, 0), (10**6, 30), (10**9, 20_000), (10**10, 200_000), (10**13, 10**6))] == [4, 4, 5, 8, 17]


def test_likelihood_sums_over_all_segmentations(docs, rows):
    lattice = lattice_lm.Lattice({"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -2.5, "b": -3.0, "": -1.0}, [-5.0] * 256)
    ways = [-2.0 - 3.0, -1.0 - 2.5, -1.0 - 1.5 - 3.0]
    assert math.isclose(lattice.word("ab"), math.log(sum(map(math.exp, ways))))
    assert math.isclose(lattice.word("é"), -1.0 - 10.0)
    learn = F.col("doc_id") % 3 != 0
    words = lambda t: [w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + [None]
    seen = Counter(w for i, t, *_ in rows if i is not None and i % 3 for w in words(t))
    total, distinct = sum(seen.values()), len(seen)
    want = Counter((i, len(words(t)), sum(w in seen for w in words(t)), round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words(t)), 4))
                   for i, t, *_ in rows)
    found = lattice_lm.score(docs, learn, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == want
    assert all(r["score"] < 0 for r in found)


def test_benchmark_passages(spark, docs):
    rng = random.Random(8)
    items = [prose(n, rng) for n in (15, 30, 31, 60)]
    texts = [f"{prose(200, rng)} {changed(t, n, rng)} {prose(50, rng)}" for t in items[1:] for n in (0, 1)] + [items[0], prose(400, rng)]
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")).collect()
    assert {(0, 1), (2, 2), (4, 3), (5, 3), (6, 0)} <= {(r["doc_id"], r["item_id"]) for r in found}
    assert 7 not in {r["doc_id"] for r in found}
    exact = next(r for r in found if r["doc_id"] == 0)
    assert (exact["similarity"], exact["first_word"], exact["n_words"]) == (1.0, 200, 30)
    benchmark = spark.createDataFrame([(0, items[0])], "item_id long, text string")
    assert decontaminate.without_contaminated(docs, benchmark).count() == docs.count()


def test_language_toxicity_and_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    lexicon = {"aa": ["der", "und", "nicht", "ich", "haus"], "bb": ["the", "and", "not", "house", "is"], "cc": ["el", "que", "los", "casa", "muy"]}
    made = [(i, " ".join(rng.choice(lexicon[k] + VOCABULARY[:40]) for _ in range(60)), k) for i, k in enumerate(list(lexicon) * 60)]
    texts = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train(texts.where("doc_id < 120"))
    odd = spark.createDataFrame([(1000, None), (1001, "123 !?")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(texts.where("doc_id >= 120").select("doc_id", "text").union(odd), model).collect()}
    assert found.pop(1000) == found.pop(1001) == "und"
    assert sum(found[i] == k for i, _, k in made if i >= 120) >= 57

    toxic = [(i, t + (" vilewordx nastywordy" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t, _ in made]
    labelled = spark.createDataFrame(toxic, "doc_id long, text string, label int")
    scored = toxicity.score(labelled.where("doc_id >= 120"), toxicity.train(labelled.where("doc_id < 120").select("text", "label"))).collect()
    assert sum(r["predicted"] == toxic[r["doc_id"]][2] for r in scored) >= 57
    assert toxicity.train(labelled.where("label = 0").select("text", "label")) is None

    fitted = quality.QualityFilter(texts, texts.select("doc_id"))
    junk = spark.createDataFrame([(-1, "Q#7 ZX!! " * 30, "bb"), (-2, None, None), (-3, "", "bb")], texts.schema)
    judged = {r["doc_id"]: r["kept"] for r in fitted.judge(texts.union(junk)).collect()}
    assert not (judged.pop(-1) or judged.pop(-2) or judged.pop(-3)) and sum(judged.values()) >= 174
    assert fitted.keep(texts.union(junk)).count() == sum(judged.values())


def test_probabilities_of_the_character_model_add_up():
    counts = np.random.default_rng(0).poisson(0.7, (6, 6, 6))
    assert np.allclose(np.exp(quality.kneser_ney(counts)).sum(axis=-1), 1)


def test_texts_of_the_word_model_have_at_most_probability_one(spark):
    rng = random.Random(5)
    known = VOCABULARY[:12]
    taught = [(0, " ".join(rng.choice(known) for _ in range(200))) for _ in range(3)]
    values, (unknown, none) = word_model.train(spark.createDataFrame(taught, "key long, text string"))
    value = {r["gram"]: r["value"] for r in values.collect()}

    def score(text):
        data = np.frombuffer(text.encode(), np.uint8)
        one, two, three, *_ = word_model.grams(data, np.array([0, len(data)]), np.zeros(1, int))
        found = np.concatenate([one[1:], two[:-1], three[:-2]]).view(np.int64).tolist()
        return math.exp((len(one) - 1) * unknown + sum(value.get(g, 0.0) for g in found))
    assert none is None
    # Longer texts have the rest.
    totals = [sum(score(" ".join(ws)) for ws in product([*dict.fromkeys(known), "unheard"], repeat=n)) for n in (1, 2, 3)]
    assert 0 < sum(totals) < 1


def test_repeated_words_are_rejected(spark):
    """Texts are made up: sentences in a fixed order of words, and the same words repeated."""
    rng = random.Random(9)
    frames = [prose(6, rng) for _ in range(12)]
    good = [(i, " ".join(rng.choice(frames) for _ in range(12)), "en") for i in range(200)]
    bad = [(1000 + i, " ".join([rng.choice(rng.choice(frames).split())] * 70), "en") for i in range(20)]
    schema = "doc_id long, text string, lang string"
    fitted = quality.QualityFilter(spark.createDataFrame(good, schema), spark.createDataFrame(good, schema).select("doc_id"))
    kept = {r["doc_id"] for r in fitted.keep(spark.createDataFrame(good + bad, schema)).collect()}
    assert len(kept & {i for i, *_ in good}) >= 190 and not kept & {i for i, *_ in bad}
