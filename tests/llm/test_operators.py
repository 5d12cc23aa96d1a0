"""Each corpus operator against a brute-force version on rows made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import (mixing, packing, quality_model, quality_rules, repeated_text, sharding, simhash,
                          token_counts, tokenizing, vector_search, warc)
from hirelake.llm.common import word_count

# Some names clash with columns that operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, key int, size string"


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = prose(120), prose(6000)
    texts = [None, "", " \n\t ", "one", "two words", "Tab\tand space  twice \n", "<|endoftext|> x", long, long]
    texts += [prose(rng.randint(3, 200)) for _ in range(40)]
    texts += [prose(30) + " " + shared + " " + prose(20) for _ in range(5)] + [shared + shared]
    texts += ["again and again and again and again and again and again and again"] * 3
    texts += [shared.replace(words[0], "changed", 1), "line\nline\nother\n\nline"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None if t is None else len(t), "x", 1, "y")
            for i, t in enumerate(texts)]
    return rows + [rows[20], (None, texts[12], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def same_rows(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_mix_meets_targets(docs, rows, empty):
    found = mixing.mix(docs, word_count(F.col("text"))).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while True:  # share by weight; fix those above their limit and share again
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    target |= {s: level * weights[s] for s in free}
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r.copies * r["size"] for r in own) - target[source]) <= max(r["size"] for r in own)
    assert max(r.copies for r in found) <= 3
    repeated = mixing.repeat_documents(docs, word_count(F.col("text")))
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in found)
    assert mixing.mix(empty, word_count(F.col("text"))).count() == 0


def test_packing_is_gapless_and_exact(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer, limit = Tokenizer.from_file(path.replace(".tiktoken", ".json")), 512
    packed = packing.pack(packing.cut_documents(docs, path, limit), packing.Capacity(tokens=limit)).collect()
    expected = []
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)]
        expected += [(r[0], i, a, b - a, np.array(ids[a:b], dtype="<u4").tobytes())
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    same_rows([(*r[:4], bytes(r.ids)) for r in packed], expected)
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
    assert len(by_sequence) <= 1.05 * sum(r.length for r in packed) / limit + 1
    assert packing.pack(packing.cut_documents(empty, path, limit)).count() == 0


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    encoding = tokenizing.load(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(8)
    marks = ["<|endoftext|>", "I'll", "'S", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u3000", "é", "e\u0301", "漢字",
             "🙂", "²", "12", "%%", "the", "Quality", "\0", "_"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += [a + " " * 30_000 + b for a in ("", "x", "\n") for b in ("", "y", "\n", "\x1c", "<|endoftext|>")]
    texts += ["a" * 50_000, "word " * 20_000, (" " * 20_000 + "z") * 3]
    for text in texts:
        assert tokenizing.encode(encoding, text) == np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    # Beyond what the splitter takes at once.
    assert len(tokenizing.encode(encoding, " " * 3_000_000 + "a")) == 4 * 3_000_000


def test_packing_respects_every_capacity():
    rng = random.Random(2)
    counts = Counter(rng.randint(1, 100) for _ in range(3000))
    limits = packing.Capacity(tokens=100, documents=4, attention=4000 + 6000, weights=(1.0, 0.5, 0.5))
    plan = sorted(packing.plan_sequences(counts, limits).tolist())
    bins: dict[int, list[int]] = {}
    for place, after in zip(plan, [*plan[1:], None]):
        length, rank, inside, first, _ = place
        upto = after[1] if after and after[0] == length else counts[length]
        for k in range(upto - rank):
            bins.setdefault(first + k // inside, []).append(length)
    assert sum(map(len, bins.values())) == 3000
    for parts in bins.values():
        assert sum(parts) <= 100 and len(parts) <= 4 and sum(p * p for p in parts) <= 10_000


def test_quality_counts_and_verdicts(spark, docs, rows, empty):
    trusted = spark.createDataFrame([(i,) for i in range(9, 49)], "doc_id long")
    found = quality_rules.judge(docs, trusted)
    expected = []
    for r in rows:
        words, lines = words_of(r[1]), [x for x in (r[1] or "").split("\n") if words_of(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        expected.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r[1] or "")),
                         len(lines) - len(set(lines)), len(covered),
                         len(words) < 10 or 100 * len(covered) > 20 * len(words)))
    same_rows(found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed").collect(), expected)
    assert found.where("kept and base_failed").count() == 0
    assert found.where("kept").select("row.*").columns == docs.columns
    assert quality_rules.judge(empty, trusted).count() == 0
    assert quality_rules.judge(docs, trusted.limit(0)).where("kept = base_failed").count() == 0


def test_quality_rules_reject_text_unlike_the_trusted(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    good = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    bad = [" ".join(w + "###" for w in rng.choices(words, k=60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    kept = quality_rules.judge(docs, docs.where("doc_id < 40")).where("kept").select("row.doc_id").collect()
    assert {r.doc_id for r in kept} == set(range(80))


def test_random_words_fail_with_any_share_of_trusted_text(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(600)]
    good = [" ".join(words[int(rng.random() ** 2 * 600)] for _ in range(90)) for _ in range(80)]
    junk = [" ".join(f"{rng.getrandbits(32):08x}" for _ in range(90)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    for trusted in (10, 40, 60):
        kept = quality_rules.judge(docs, docs.where(F.col("doc_id") < trusted)).where("kept").select("row.doc_id").collect()
        kept = {r.doc_id for r in kept}
        assert not kept & set(range(80, 100)) and len(kept) >= 76


def test_quality_scores_equal_exact_counts_in_a_large_vocabulary(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.15)) % 400_000}" for _ in range(800)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, texts[0])], "doc_id long, text string")
    trusted = docs.where("doc_id between 100 and 199")
    corpus, good = (Counter(w for t in some for w in t.split()) for some in ([*texts, texts[0]], texts[100:200]))
    assert len(corpus) > 1 << 16
    new = (sum(n == 1 for n in good.values()) + 1) / (good.total() + 2)
    all_good, everything = good.total(), corpus.total()
    ratio = {w: good[w] / all_good / (n / everything) for w, n in corpus.items()}
    expected = [np.mean([np.log((1 - new) * ratio[w] + new) for w in t.split()]) for t in [*texts, texts[0]]]
    for rules in (quality_rules.QualityRules(), quality_rules.QualityRules(frequent=1000)):
        found = quality_rules.judge(docs, trusted, rules).select("row.doc_id", "score").collect()
        assert [r.score for r in sorted(found)] == pytest.approx(expected, abs=1e-9)


def test_the_quality_threshold_comes_from_every_trusted_text(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.randint(1, 90))) for _ in range(120)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    corpus, good = (Counter(w for t in some for w in t.split()) for some in (texts, texts[:70]))
    new = (sum(n == 1 for n in good.values()) + 1) / (good.total() + 2)
    left_out = []
    for words in map(str.split, texts[:70]):
        others = good - Counter(words)
        left_out.append(np.mean([np.log((1 - new) * others[w] / others.total() / (corpus[w] / corpus.total()) + new) for w in words]))
    for rules in (quality_rules.QualityRules(lowest=0.0), quality_rules.QualityRules(lowest=0.0, frequent=50)):
        _, least = quality_rules.text_scores(docs, docs.where("doc_id < 70"), rules)
        low = min(left_out)
        assert least == pytest.approx(low + rules.strangeness * min(np.log(new) - low, 0), abs=1e-9)


def test_ngrams_new_to_trusted_text_are_not_shuffled_for_a_lookup(spark):
    grams = spark.range(60_000).select("id", F.xxhash64("id").alias("gram"))
    rare = grams.where("id < 20000").select("gram", F.lit(2).alias("corpus"), F.lit(1).alias("trusted"))
    # The last 10,000 have their counts already.
    found = grams.select("id", "gram", F.when(F.col("id") >= 50_000, 9).alias("trusted"))
    settled, others = ({r.id for r in part.select("id").collect()} for part in quality_rules.split_by_bitmap(found, rare))
    assert settled | others == set(range(60_000)) and not settled & others
    assert set(range(20_000)) <= others and len(others) < 20_100


def test_every_ngram_of_a_text_becomes_a_row(spark, docs, rows):
    for n in (1, 2, 5):
        found = quality_rules._gram_rows(docs.select("doc_id", "text"), quality_rules.QualityRules(ngram=n))
        expected = Counter()
        for r in rows:
            expected[r[0]] += max(0, len(words_of(r[1])) - n + 1)
        assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == +expected


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    found = simhash.near_duplicates(docs).collect()
    expected = []
    for r in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        expected.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    same_rows([(r.doc_id, r.print & (1 << 64) - 1) for r in found], [(r[0], p) for r, p in zip(rows, expected)])
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (expected[a] ^ expected[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    same_rows([(r.doc_id, r.component_id) for r in found], [(r[0], least[g]) for r, g in zip(rows, group)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_links_within_a_crowded_list():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 16, 3000)) << 24
    own, least = simhash._links_in_list(prints, 2)
    groups = {int(p): int(p) for p in prints}
    for _ in range(30):
        for p in groups:
            for q in [p ^ (1 << a) ^ (1 << b) for a, b in combinations(range(24, 40), 2)] + [p ^ (1 << a) for a in range(24, 40)]:
                if q in groups:
                    groups[p] = groups[q] = min(groups[p], groups[q])
    assert {int(a): int(b) for a, b in zip(own, least)} == groups


def test_repeated_bytes_match_all_strings(docs, rows, empty):
    texts, expected = [(r[1] or "").encode() for r in rows], []
    often = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for r, text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if often[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.append((r[0], len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    assert sum(e[2] for e in expected) > 0
    same_rows(repeated_text.removal_report(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect(), expected)
    assert repeated_text.removal_report(docs).where("sha2(kept, 256) != kept_sha256").count() == 0
    cut = repeated_text.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.where("n_chars <> length(text)").count() == 0
    assert repeated_text.removal_report(empty).count() == 0


def test_pipeline_cuts_shared_passages_of_over_50_words(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 6))) for _ in range(n))
    shared = prose(51)
    assert len(shared) < 400
    own = [(f"{prose(80)}{i}", f"{i}{prose(80)}") for i in range(3)]
    docs = spark.createDataFrame([(i, f"{a} {shared} {b}") for i, (a, b) in enumerate(own)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {i: a + b for i, (a, b) in enumerate(own)}


def test_shards_are_even_and_gapless(docs, rows, empty):
    found = sharding.shard_by_bytes(docs, 5).collect()
    same_rows([r[:-2] for r in found], rows)
    size = lambda r: len((r.text or "").encode()) + 8
    total, longest = sum(map(size, found)), max(map(size, found))
    for shard in range(5):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(map(size, own)) - total / 5) <= longest
    assert sharding.shard_by_bytes(empty, 5).count() == 0


def test_ranges_full_of_empty_texts_are_subdivided(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.col("id").cast("string"), F.lit(40))).alias("text"))
    found = sharding.shard_by_bytes(docs, 4, rows_per_range=500).select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("size"), "shard", "slot").collect()
    assert sorted(r.doc_id for r in found) == list(range(30_000))
    loads = [sum(r["size"] + 8 for r in found if r.shard == shard) for shard in range(4)]
    assert max(loads) - min(loads) <= 2 * (max(r["size"] for r in found) + 8)
    for shard in range(4):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    # All keys in one range, a third of them light: none of its parts may keep many rows.
    keyed = docs.select("doc_id", F.when(F.col("text").isNull(), 1).otherwise(10_000).alias("size"),
                        F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.col("doc_id") + (1 << 40)).alias("key"))
    splitters = sharding._subdivided(keyed, np.array([], dtype=np.int64), 1000, 1 << 40, 32)
    parts = np.searchsorted(splitters, [r.key for r in keyed.select("key").collect()], side="right")
    assert np.bincount(parts).max() <= 4000


def test_a_long_text_without_spaces_needs_little_memory():
    counter = token_counts.PieceCounter({"a": -1.0, "b": -1.5, "ab": -2.0, "aba": -2.2, "▁": -3.0})
    tracemalloc.start()
    assert counter.text("ab" * 200_000) == counter.text("ab" * 2_000) * 100 - 99
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6 and not counter.known


def test_token_counts_match_the_tokenizer(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=path)
    unigram = Tokenizer(models.Unigram([(pieces.id_to_piece(i), pieces.get_score(i))
                                        for i in range(pieces.get_piece_size())], unk_id=0, byte_fallback=True))
    unigram.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    same_rows(token_counts.count_tokens(docs, path).collect(), [
        (r[0], len(unigram.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows])
    assert token_counts.count_tokens(empty, path).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 2]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None, 0.0, 0.0, 0.0]), (62, [float("nan")] * 5), (63, [float("inf")] * 5),
           (None, [1.0] * 5)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(rows.where("vec_id % 10 = 0"), rows, 7, row_block=16, query_block=3)
    expected = []
    for q, a in vectors[::10]:
        scores = sorted((-sum(int(1024 * x) * int(1024 * y) for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    same_rows(found.collect(), expected)
    assert vector_search.nearest(rows.limit(0), rows, 7).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/", "<p>ü</p>"), (1, "http://b/\r\nX: y", "<p>ü</p>"), (2, None, None), (5, "u", ""), (7, "v", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table, f"{tmp_path}/a")
    found = {r.page_id: r for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    first = {"<p>ü</p>": 1, "": 2, "x": 7}
    for page, _, html in pages:
        body, r = (html or "").encode(), found[page]
        assert bytes(r.payload) == body
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = first[html or ""] != page
        assert (r.record_type, r.refers_to) == (("revisit", first[html or ""]) if again else ("response", None))
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4
    assert "\r\nX: y" not in found[1].header
    warc.write_archive(table, f"{tmp_path}/b", min_bytes=5)
    kinds = {r.page_id: r.record_type for r in warc.read_archive(spark, f"{tmp_path}/b").collect()}
    assert kinds == {3: "revisit", 1: "response", 2: "response", 5: "response", 7: "response"}


def test_classifier_on_held_out_rows(spark, docs, empty):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [" ".join(w.upper() + "!!" if i % 3 == 0 else w for w in rng.choices(words, k=rng.randint(5, 80)))
             for i in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = quality_model.train(table, labels.where("doc_id < 400"))
    scored = quality_model.score(table, model).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored) >= 0.97 * len(scored)
    assert quality_model.score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality_model.score(empty, quality_model.train(empty, labels.limit(0))).count() == 0


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(7)
    x = rng.random((4000, len(quality_model.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
