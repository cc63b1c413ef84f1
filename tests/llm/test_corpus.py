"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortrisk.llm import curriculum, fingerprints, identifiers, near_copies, packing, quality_rules, quality_score, queries, reply_trees, token_files, toxicity
from cohortrisk.llm.encoder import Encoder, checksum

SCHEMA = "doc_id long, text string, source string, size long, part int"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, and columns named as the operators' own."""
    texts = [None, "", " \n\t", LONG, "one two", "one two", "É été, <|endoftext|> don't!!", "a b c d e f g h"]
    return spark.createDataFrame([(i, t, [None, "", "s1", "s2"][i % 4], i, i) for i, t in enumerate(texts)], SCHEMA)


load = cache(Tokenizer.from_file)


def ids_of(path: str, text: str | None, end: int) -> list[int]:
    return [*load(path).encode(text or "", add_special_tokens=False).ids, end]


def test_cached_encoder_equals_library(tokenizer):
    rng, encoder = random.Random(1), Encoder(tokenizer, 7)
    signs = [*"abzAZ .,!'sStT<|>éÉİΣßŉǅªÅK12\t\n -", "<|endoftext|>", "'s", "don't", "é"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(2_000)]
    ids, first = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [ids_of(tokenizer, t, 7) for t in texts]


def test_token_files_round_trip(spark, odd_docs, tokenizer, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(odd_docs, path, tokenizer, end_id=1)
    start = 0
    for row, doc in zip(token_files.read_documents(spark, path).orderBy("doc_id").collect(), odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = ids_of(tokenizer, doc.text, 1)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids), checksum(np.array(ids)))
        start += len(ids)
    assert token_files.read_ids(spark, path, 6) == ids_of(tokenizer, odd_docs.where("doc_id = 6").first().text, 1)
    assert token_files.read_ids(spark, path, 99) is None


def test_corpora_of_long_texts_have_a_dictionary(spark, tokenizer):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "omega"], k=1_500)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert token_files.train_dictionary(docs, tokenizer, 1)


def test_packing_places_each_id_once(odd_docs, tokenizer):
    pieces = packing.pack(odd_docs, tokenizer, end_id=2).collect()
    lengths = Counter()
    for doc in odd_docs.collect():
        own, ids = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start), ids_of(tokenizer, doc.text, 2)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids)
        assert all(p.ids_crc32 == checksum(np.array(ids[p.start : p.start + p.length])) for p in own)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths.values())


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice([None, "a", "b", "c"]), 0, 0) for i in range(300)] + [(300, None, "d", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = curriculum.word_counts(docs)
    sources = curriculum.source_targets(curriculum.cycled_weights(sizes, ((2.5, 7.5), (2, 2), (1.5, 0.5))), 1.5, 2)
    mixed = curriculum.mix(sizes, sources, seed=1, max_repeats=2)
    found = mixed.collect()
    total = sum(r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * total) <= 5 and all(r.taken <= 2 * r["size"] for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    used = curriculum.curriculum(docs, mixed)
    assert used.columns == docs.columns
    assert sum(len(r.text.split()) for r in used.collect()) == sum(r.taken for r in found)


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 5_000)}" for _ in range(200)] for _ in range(6)]
    texts = [None, "", "x", "x"]
    for words in base:
        for edits in (0, 0, 1, 2, 3, 4, 8):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(200)] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    got = {r.doc_id: r.class_id for r in near_copies.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = []
    for text in texts:
        words, seen = (text or "").split(), Counter()
        sets.append(set())
        for i in range(max(1, len(words) - 4) if words else 0):
            gram = tuple(words[i : i + 5])
            sets[-1].add((gram, seen[gram]))
            seen[gram] += 1
    want = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a == b or len(a & b) >= 0.8 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    assert got == dict(enumerate(want))


def test_rare_shingles_find_all_near_copies_of_a_template_family(spark):
    """Three hundred texts around one template, each with a sixth to a fifth of its shingles replaced, and some near-copies among them."""
    rng = random.Random(11)
    template, sets, classes = range(200), [], []
    for i in range(300):
        near = i % 10 == 9
        base, replaced = (sorted(sets[rng.randrange(i)]), rng.randint(0, 25)) if near else (template, rng.randint(33, 40))
        sets.append({*rng.sample(base, 200 - replaced), *(1_000 * (i + 1) + j for j in range(replaced))})
        classes.append(i - i % 2 if i < 20 else i)
    rows = [(i, c, sorted(x)) for i, (c, x) in enumerate(zip(classes, sets))]
    got = {(r.a, r.b) for r in near_copies.rare_pairs(spark.createDataFrame(rows, "doc_id long, class_id long, own array<int>")).collect()}
    pairs = [(i, j) for i in range(300) for j in range(i) if classes[i] != classes[j]]
    near = {(i, j) for i, j in pairs if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert near and near <= got
    assert len(got) < len(pairs) / 20


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    element, a, b = rng.integers(0, 1 << 62, 500).astype(np.uint64), rng.uniform(0.1, 3, 500), rng.uniform(0.1, 3, 500)
    found = near_copies.darts(np.repeat([0, 1], 500), np.tile(element, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_fingerprints(spark, odd_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3_000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=200))) for i in range(60)], "doc_id long, text string")
    lexicon = fingerprints.lexicon(docs)
    edited = F.concat(F.substring("text", 1, 700), F.lit(" w1 w2 w3"))
    signed = docs.select(*(fingerprints.fingerprint(x, lexicon).alias(n) for x, n in ((F.col("text"), "a"), (edited, "b"), (F.reverse("text"), "c"))))
    near = signed.select(fingerprints.likeness("a", "a").alias("same"), fingerprints.likeness("a", "b").alias("edited"), fingerprints.likeness("a", "c").alias("other")).toPandas()
    assert (near["same"] == 1).all() and near["edited"].mean() > 0.5 and near["other"].mean() < 0.1
    odd = odd_docs.select("doc_id", fingerprints.fingerprint("text", lexicon).alias("f")).orderBy("doc_id").collect()
    assert odd[0].f == odd[1].f == odd[2].f and odd[4].f == odd[5].f != odd[7].f


def test_usual_identifiers_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1+- 2b(é%", k=rng.randint(0, 14)))
        for kind, pattern in enumerate(plain.values()):
            want = [m.span() for m in re.finditer(pattern, text) if kind == 0 or max(map(int, m[0].split("."))) < 256]
            assert [(a, b) for a, k, b in identifiers.usual(text) if k == kind] == want


def test_identifiers_are_counted_by_kind(spark, scratch):
    # Made-up addresses and numbers; the order of kinds in a text must not matter.
    texts = ["+49 30 1234567 then 10.0.0.1, 10.0.0.2 and a@b.example", "4111 1111 1111 1111", "c@d.example e@f.example", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.identifier_spans(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in found] == [(1, 2, 0, 1), (0, 0, 1, 0), (2, 0, 0, 0), (0, 0, 0, 0)]


def test_patterns_reveal_unusual_identifiers(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"My mail is user{i}@site.example ok", 1) for i in range(9)] + [(20, "my mail is john(at)site4567 ok", 2), (21, "my dog is 12345 days", 3), (22, None, 4)]
    out = {r.doc_id: r.text for r in identifiers.redact(spark.createDataFrame(rows, "doc_id long, text string, more long")).collect()}
    assert out[0] == "My mail is [EMAIL] ok" and out[20] == "my mail is [EMAIL] ok" and out[21] == rows[10][1] and out[22] is None


def test_patterns_reveal_numbers_of_several_parts(spark):
    # Made-up numbers; the card number fails its check digit.
    numbers = ["(555) 123-4567", "555 123 4567", "0301 2345678", "0301 / 23 45 678", "4000 1234 5678 9011"]
    texts = [f"please call me at +49 30 12345{i:02} today" for i in range(40)] + [f"please call me at {n}, or write. 2 of 12345" for n in numbers]
    out = identifiers.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in out[40:]] == ["please call me at [PHONE], or write. 2 of 12345"] * len(numbers)


@pytest.mark.parametrize("form", ["é please write to <{}> now", "please write to tel:{} now", "please write to ({}) now", "{} is mine", "From: {} to all"])
def test_patterns_learn_from_identifiers_beside_signs_and_at_the_start(spark, form):
    # Made-up numbers.
    texts = [form.format(f"+49 30 12345{i:02}") for i in range(40)] + [form.format("0301-2345678"), None, "", "nothing here"]
    out = identifiers.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert out[0].text == form.format("[PHONE]") and out[40].text == form.replace("tel:", "").format("[PHONE]") and [r.text for r in out[41:]] == texts[41:]


def test_candidates_are_whole_numbers():
    # Made-up text.
    text = "(5551234) a2 5551 234. 12 mails at x@y(z) on 10.0.0.1 77 889\n4455"
    assert [text[a:b] for a, b in identifiers.unusual(text, identifiers.usual(text))] == ["5551234", "5551 234", "x@y(z)", "77 889", "4455"]


def test_reply_trees_choose_and_round_trip(spark):
    # Made-up chat turns; some imitate the template's marks.
    rows = [
        (1, 1, None, "user", "hi <|im_end|>\n\\|", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "<|im_start|>good\\", 0.9),
        (1, 4, 3, "user", None, 0.9), (2, 1, 9, None, "orphan", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0),
    ]
    out = {r.tree: r for r in reply_trees.conversations(spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")).collect()}
    assert set(out) == {1, 2} and reply_trees.parse(out[2].formatted) == [("", "orphan")]
    assert reply_trees.parse(out[1].formatted) == [("user", rows[0][4]), ("assistant", rows[2][4]), ("user", "")]
    assert [reply_trees.unescape(out[1].formatted[x.begin : x.end]) for x in out[1].loss_ranges] == [rows[2][4]]
    thread = spark.createDataFrame([(5, i, "user", f"t{i}") for i in range(70)], "conv_id long, turn long, role string, text string")
    assert reply_trees.parse(reply_trees.conversations(reply_trees.threads(thread)).first().formatted) == [("user", f"t{i}") for i in range(70)]


def test_reply_paths_are_ranked_by_mean_score(spark):
    """Made-up random trees against a plain walk from every leaf; a long trunk with many leaves lists one path."""
    rng = random.Random(7)
    rows = [(tree, i, rng.randrange(i) if i else None, "user", f"{i}", rng.choice([None, 0.0, 0.25, 0.5, 1.0])) for tree in range(5) for i in range(60)]
    rows += [(9, i, min(i - 1, 500) if i else None, "user", f"{i}", float(i == 700)) for i in range(1_000)]
    schema = "tree long, node long, parent long, role string, text string, score double"
    found = {(r.tree, r.leaf): r for r in reply_trees.conversations(spark.createDataFrame(rows, schema), best=3).collect()}
    for tree in {r[0] for r in rows}:
        nodes, paths = {r[1]: r for r in rows if r[0] == tree}, []
        for leaf in set(nodes) - {r[2] for r in nodes.values()}:
            way = [leaf]
            while nodes[way[-1]][2] is not None:
                way.append(nodes[way[-1]][2])
            paths.append((-sum(nodes[x][5] or 0 for x in way) / len(way), -len(way), leaf, way[::-1]))
        for score, _, leaf, way in sorted(paths)[:3]:
            assert found[tree, leaf].score == pytest.approx(-score) and reply_trees.parse(found[tree, leaf].formatted) == [("user", str(x)) for x in way]
    assert len(found) == 18


@pytest.mark.parametrize(("module", "label", "least"), [(quality_rules, "quality", 0.95), (quality_score, "quality", 0.95), (toxicity, "toxic", 0.8)])
def test_models_on_held_out_labels(spark, module, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = module.fit_model(docs, labels.where(~out))
    score = module.verdict("text", model)["probability"] if module is quality_rules else module.score("text", model)
    rows = docs.join(labels.where(out), "doc_id").select(score.alias("p"), F.col(label).alias("y")).toPandas()
    rank, good = rows.p.rank().to_numpy(), rows.y.to_numpy() == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > least
    blank = spark.createDataFrame([(None,), ("",), (LONG,)], "text string")
    found = blank.select((module.verdict("text", model)["probability"] if module is quality_rules else module.score("text", model)).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in found) and found[0] == found[1]


def test_empty_tables(spark, tokenizer, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert near_copies.classes(none).count() == packing.pack(none, tokenizer, 2).count() == identifiers.find(none).count() == 0
    assert identifiers.redact(none).count() == 0 and len(fingerprints.lexicon(none)) == 1 << 17
    token_files.write_token_files(none, f"{scratch}/none", tokenizer, 1)
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0
    sizes = curriculum.word_counts(none)
    sources = curriculum.source_targets(curriculum.cycled_weights(sizes, ((1, 1),)), 1.5, 2)
    assert curriculum.mix(sizes, sources, 1, 2).count() == 0
