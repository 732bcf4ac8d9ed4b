"""Corpus operators against brute force on small tables, odd rows included. All texts are made up."""

import random
from collections import Counter
from itertools import combinations
from math import lgamma, log, pi

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labflow.llm import (
    context_tree, decontamination, language, line_dedup, neighbours, packing, simhash, substring_dedup, token_counts, toxicity,
)
from labflow.llm.queries import byte_level_vocabulary
from labflow.llm.tokens import load_encoder, load_encoding

DOCS = "doc_id long, text string, lang string, first string, length int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = prose(70), prose(4000)
    rows = {1: prose(60) + " " + passage, 2: passage + " " + prose(30), 3: prose(20) + "\n" + passage + "\t" + prose(5), 4: None,
            5: "", 6: long, 7: long + " end", 8: "same same " * 80, 9: "same same " * 90, 10: passage, 11: " \n ", 12: "one", 13: "ONE"}
    return rows


def table(spark, rows):
    """Documents with other columns whose names the operators use inside."""
    return spark.createDataFrame([(k, v, "en", "x", 1) for k, v in rows.items()], DOCS)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages(spark, texts):
    docs = table(spark, texts)
    seen = {}
    for doc, text in texts.items():
        w = split(text)
        for i in range(len(w) - 49):
            seen.setdefault(tuple(w[i : i + 50]), doc)
    expected = {}
    for doc, text in texts.items():
        w = split(text)
        gone = {j for i in range(len(w) - 49) if seen[tuple(w[i : i + 50])] < doc for j in range(i, i + 50)}
        expected[doc] = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
    found = substring_dedup.remove_repeated_passages(docs.union(docs.where("doc_id = 3"))).collect()
    assert len(found) == len(texts) + 1
    assert all(r.kept_text == expected[r.doc_id] and r.n_words == len(split(texts[r.doc_id])) for r in found)
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_packing_round_trip(spark, texts):
    encode = load_encoding(byte_level_vocabulary()).encode_ordinary
    pieces = packing.token_pieces(table(spark, texts), byte_level_vocabulary(), capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    for doc, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist() == encode(text or "") + [2]
        assert all(r.length == 64 for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 64
    assert packing.pack_pieces(pieces.limit(0), capacity=64).count() == 0


def test_long_runs_of_blanks_are_encoded():
    tokenizer = Tokenizer.from_file(byte_level_vocabulary())
    for blank in (" ", "\n"):
        text = "before" + blank * 1_100_000 + "after"
        assert load_encoder(byte_level_vocabulary())(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_texts_keep_their_ids():
    tokenizer, encode = Tokenizer.from_file(byte_level_vocabulary()), load_encoder(byte_level_vocabulary())
    for text in ("one <|endoftext|> two", "a  <|endoftext|>\n\n<|endoftext|>b", "<|endoftext|", "<|endoftext|>"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode("<|endoftext|>") == [50256]


def test_sequence_plan_places_every_document_once():
    rng = random.Random(1)
    counts = Counter(min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(5000))
    plan = packing.plan_sequences(counts, 100)
    last = plan.groupby("length")["rank"].apply(list)
    assert all(ranks == sorted(ranks) and ranks[0] == 0 for ranks in last)
    bound = -(-sum(n * c for n, c in counts.items()) // 100)
    assert plan["first"].max() < 1.02 * bound + 1


def test_context_totals(spark, texts):
    encode = load_encoding(byte_level_vocabulary()).encode_ordinary
    sizes = np.array([len(encode(t or "")) for t in texts.values()])
    rows = token_counts.context_totals(token_counts.length_histogram(table(spark, texts), byte_level_vocabulary())).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(sizes.tolist())
    for r in rows:
        assert r.truncated_tokens == np.minimum(sizes, r.n_tokens).sum() and r.docs_longer == (sizes > r.n_tokens).sum()
        assert r.tokens_longer == sizes[sizes > r.n_tokens].sum() and abs(r.quantile - (sizes <= r.n_tokens).mean()) < 1e-12


def test_near_duplicate_groups(spark, texts, monkeypatch):
    for full in (32, 1):
        monkeypatch.setattr(simhash, "FULL_BUCKET", full)
        rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
        prints = {d: simhash.fingerprint(t or "", 3) for d, t in texts.items()}
        group = {d: d for d in texts}
        for _ in texts:
            for a, b in combinations(texts, 2):
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        assert {d: r.component_id for d, r in rows.items()} == group
        assert group[5] == group[11] == 4 and group[13] == 12


def test_thresholds_leave_no_pair_unseen():
    both = np.full((64, 64), 250.0) + 250 * np.eye(64)
    groups = simhash.split_bits(1000, both, 3)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert sum(simhash.allocate(1000, both, groups, 2)) == 2 - 3 + 1


def test_seeds_meet_windows_with_two_replaced_words():
    for gone in combinations(range(decontamination.WINDOW), 2):
        assert any(not {at + i for i in mask} & set(gone) for mask in decontamination.MASKS for at in range(decontamination.REACH + 1))


def test_benchmark_overlaps(spark, texts):
    item = "The quick brown fox, jumps over the lazy dog while seven wizards box their gloves!"
    words = item.split()
    swapped = " ".join("other" if i in (3, 9) else w for i, w in enumerate(words))
    rows = texts | {20: f"before {item} after", 21: f"x {swapped} y", 22: " ".join(reversed(words)), 23: item.upper()}
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(table(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(20, 1), (21, 1), (23, 1)}
    assert {r.doc_id for r in decontamination.without_benchmark(table(spark, rows), benchmark).collect()} == set(texts) | {22}
    assert decontamination.benchmark_overlaps(table(spark, rows), benchmark.limit(0)).count() == 0


def test_large_benchmarks_read_documents_once(spark, texts, monkeypatch, capsys):
    """Invented items, one of them three times, with more seeds than are sent whole."""
    rng = random.Random(8)
    items = [" ".join("".join(rng.choices("klmnop", k=4)) for _ in range(20)) for _ in range(30)]
    docs = table(spark, texts | {100 + i: f"before {item} after" for i, item in enumerate(items)})
    benchmark = spark.createDataFrame([*enumerate(items), (90, items[0]), (91, items[0].upper())], "item_id long, text string")
    want = {(100 + i, i, 12) for i in range(30)} | {(100, 90, 12), (100, 91, 12)}
    assert {tuple(r) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == want
    monkeypatch.setattr(decontamination, "SEEDS_SENT", 100)
    found = decontamination.benchmark_overlaps(docs, benchmark)
    assert {tuple(r) for r in found.collect()} == want and len(found.collect()) == len(want)
    found.explain()
    assert "Union" not in capsys.readouterr().out
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == set(texts)


def test_items_of_eight_words_match_with_any_word_replaced(spark):
    words = "seven wizards box their gloves before every dawn".split()
    docs = spark.createDataFrame([(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(8)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.matches) for r in found} == {(i, 7) for i in range(8)}


def test_repeated_lines(spark):
    line = "a line of nine words that comes back later"
    rows = {1: f"{line}\nshort one\n\nshort one", 2: f"new\n{line.replace('nine', 'ten')}\nshort two", 3: f"{line} again", 4: None, 5: "",
            6: line.replace("nine ", ""), 7: line.replace("nine", "x").replace("later", "y"), 8: f"  {line}  "}
    found = {(r.doc_id, r.number): (r.first_doc_id, r.first_number) for r in line_dedup.repeated_lines(table(spark, rows)).collect()}
    assert found == {(1, 3): (1, 1), (2, 1): (1, 0), (3, 0): (1, 0), (6, 0): (1, 0), (8, 0): (1, 0)}
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, rows)).collect()}
    assert kept[1] == f"{line}\nshort one\n" and kept[2] == "new\nshort two" and kept[4] is None and kept[3] == ""


def test_languages(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ein", "ung", "lich"]}
    prose = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)] + [(90, None, "aa"), (91, "12 34 !", "bb"), (92, prose("aa"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 40 OR doc_id > 80"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[:60])
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[92].lang_pred == "aa"
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_toxicity(spark):
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(plain, k=25) + ["vile"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 600"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[600:]) and 0 <= found[1000] < 0.7
    assert len(toxicity.score(docs, toxicity.train(docs, docs.limit(0))).collect()) == 901


def test_text_likelihoods(spark, texts):
    learned = {d for d in texts if d % 3}
    rows = {r.doc_id: r for r in context_tree.score(table(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    tokens = {d: [w.lower() for w in split(t)] + [None] for d, t in texts.items()}
    counts = Counter(w for d in learned for w in tokens[d])
    size = sum(counts.values()) + len(counts) + 1
    for d, r in rows.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[d]), sum(w in counts for w in tokens[d]), sum(counts.values()))
        assert abs(r.base_score - sum(np.log10((counts[w] + 1) / size) for w in tokens[d])) < 1e-6 * len(tokens[d])
        assert r.score < 0
    assert len(rows) == len(texts)


def test_groups_are_even_when_ids_cluster(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id").union(spark.createDataFrame([(2**60,)], "doc_id long"))
    sizes = [r["count"] for r in context_tree.in_groups(docs, 8).groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 400


def byte_grams(texts):
    """Every byte of the texts as scored with the bytes before it, and how often it occurs."""
    n = context_tree.DEPTH
    data = [bytes(n) + b"".join(w.lower() + b" " for w in split(t)) + b"\n" for t in texts]
    return Counter(int.from_bytes(d[i : i + n + 1], "big") for d in data for i in range(len(d) - n))


def test_byte_decisions_are_probabilities(spark, texts):
    after = int.from_bytes(b"same", "big") << 8
    counts = byte_grams(texts.values())
    grams = spark.createDataFrame([(g, counts[g]) for g in {*counts, *range(after, after + 256)}], "key long, n long")
    rows = context_tree.gram_scores(grams).where(f"key BETWEEN {after} AND {after + 255}").collect()
    assert len(rows) == 256 and abs(sum(10**r.score for r in rows) - 1) < 1e-4


def test_every_context_counts(spark, texts, monkeypatch):
    monkeypatch.setattr(context_tree, "GROUP_GRAMS", 2000)
    rng, top = random.Random(5), context_tree.DEPTH
    counts = byte_grams(texts.values()) + Counter(rng.getrandbits(8 * top + 8) for _ in range(6000))
    code = lambda gram, depth, k: (gram & ((1 << (8 * depth + 8)) - 1)) >> (8 - k)
    nodes = {}
    for gram, n in counts.items():
        for k in range(8):
            for depth in range(top + 1):
                nodes.setdefault((depth, k, code(gram, depth, k)), [0, 0])[gram >> (7 - k) & 1] += n
    below, share = Counter(), {}
    for (depth, k, c), (zeros, ones) in sorted(nodes.items(), reverse=True):
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
        deeper = below[depth, k, c] if depth < top else -np.inf
        total = np.logaddexp(own, deeper)
        share[depth, k, c] = np.exp(own - total)
        if depth:
            below[depth - 1, k, c & ((1 << (8 * depth - 8 + k)) - 1)] += total - (log(2) if depth < top else 0)
    found = context_tree.gram_scores(spark.createDataFrame(list(counts.items()), "key long, n long")).collect()
    assert len(found) == len(counts)
    for r in found:
        score = 0
        for k in range(8):
            chance = 0
            for depth in range(top, -1, -1):
                node = depth, k, code(r.key, depth, k)
                chance = share[node] * (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1) + (1 - share[node]) * chance
            score += np.log10(chance if r.key >> (7 - k) & 1 else 1 - chance)
        assert abs(r.score - score) < 1e-3


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(600, 8)).astype(np.float32)
    data[100:160] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (704, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = data.astype(np.float64)
    hits = 0
    for q in range(0, 600, 20):
        scores = np.einsum("ij,j->i", exact, exact[q])
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(found[q]))
    assert hits >= 0.9 * 300 and set(found) == set(range(0, 600, 20))
    copies = [v for v in found[100] if v == 7 or 100 <= v < 160]
    assert copies == [7, *range(101, 160)][: len(copies)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0
