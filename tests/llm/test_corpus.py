"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from relgraph.llm import (crf_language, curriculum, lsh_forest, order_minhash, phrase_repeats, sharding, spaced_seeds,
                          token_files, token_spans, warc)
from relgraph.llm.word_tokens import WordEncoder, default_tokenizer

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(3000)]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts: dict, langs: dict | None = None, sources: dict | None = None):
    """A documents table with one more column than usual."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), None if t is None else len(t), "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string")


ODD = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "é" * 300, 6: "a b " * 3000, 7: sentence(7, 60), 8: sentence(7, 60)}


def test_hilbert_curve_moves_one_cell_at_a_time():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dims)).reshape(dims, -1)
        order = np.argsort(sharding.hilbert_index(cells, bits))
        assert (np.sort(sharding.hilbert_index(cells, bits)) == np.arange(cells.shape[1])).all()
        assert (np.abs(np.diff(cells[:, order])).sum(axis=0) == 1).all()


def test_shards_are_equal_runs(spark):
    rows = sharding.sharded(documents(spark, ODD | {i: "t" * i for i in range(10, 60)}), shards=7)
    found = rows.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")).collect()
    assert len(found) == 7 and {r["n"] for r in found} <= {8, 9}
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in found)
    assert sharding.sharded(documents(spark, {}), shards=7).count() == 0


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    texts = ODD | {9: "Don't  stop <|endoftext|> now\n\nnext line", 10: "x\x1c y\x85 z"}
    token_files.write_token_files(documents(spark, texts), f"{scratch}/tokens", default_tokenizer(), tokens_per_file=500)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    library, start = Tokenizer.from_file(default_tokenizer()), 0
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers_queries():
    ids = np.random.default_rng(0).zipf(1.3, 5000).clip(0, 70_000).astype(np.uint32)
    matrix = token_files.open_file(token_files.pack_file(0, 0, np.array([1]), np.array([5000]), ids) + b"\n")[-1]
    assert (matrix.tokens() == ids).all()
    for i in (0, 1, 511, 512, 513, 4999):
        token = int(ids[i])
        assert matrix.access(i) == token and matrix.rank(token, i) == (ids[:i] == token).sum()
        assert matrix.select(token, matrix.rank(token, i)) == i
    assert matrix.rank(1 << 20, 5000) == 0
    assert token_files.WaveletMatrix.build(np.zeros(0, np.uint32)).tokens().size == 0


def test_section_counts_add_up(spark):
    encoder = WordEncoder(default_tokenizer())
    texts = ODD | {9: "a\n\n\nb", 10: "last\n"}
    rows = token_spans.count_section_tokens(documents(spark, texts), default_tokenizer()).collect()
    for doc_id, text in texts.items():
        own = sorted((r["section"], r["start"], r["end"], r["n_tokens"]) for r in rows if r["doc_id"] == doc_id)
        lines = (text or "").splitlines(keepends=True)
        assert [r[2] - r[1] for r in own] == [len(x) for x in lines]
        assert sum(r[3] for r in own) == len(encoder.encode([text or ""])[0])
    # A token over characters 2 to 4 goes where most of it lies, on a tie to the earlier section.
    assert token_spans.owners(np.array([2, 2]), np.array([5, 4]), np.array([3, 9])).tolist() == [1, 0]


def test_words_are_kept_without_the_marks_after_them():
    encoder = WordEncoder(default_tokenizer())
    texts = ["a word, a word. A word; (a word)\nword's word", "a word! word\n\n1word", "it's  'so' \u3000 x\u00b2 <|endoftext|>'s"]
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [found.ids for found in library]
    assert sorted(piece for piece in encoder.known if "word" in piece) == [" word", "word"]


def test_tokenizers_that_cut_otherwise_get_whole_texts(tmp_path):
    from tokenizers import Tokenizer, pre_tokenizers
    library, text = Tokenizer.from_file(default_tokenizer()), "one two\nthree four"
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    library.save(str(tmp_path / "spaced.json"))
    found = WordEncoder(str(tmp_path / "spaced.json")).encode([text])[0].tolist()
    assert found == library.encode(text, add_special_tokens=False).ids


def test_encoding_starts_no_threads():
    code = """if True:
        import os
        from relgraph.llm.word_tokens import WordEncoder, default_tokenizer
        encoder, before = WordEncoder(default_tokenizer()), len(os.listdir("/proc/self/task"))
        encoder.encode([" ".join(f"w{i}x{j}" for j in range(3000)) for i in range(5)])
        print(len(os.listdir("/proc/self/task")) - before)"""
    plain = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    plain["PYTHONPATH"] = os.pathsep.join(sys.path)
    done = subprocess.run([sys.executable, "-c", code], env=plain, capture_output=True, text=True, check=True)
    assert done.stdout.split() == ["0"]


def test_repeats_match_brute_force(spark):
    random.seed(2)
    parts = [sentence(i, 25) for i in range(5)]
    texts = ODD | {i: "".join(random.choice(parts)[random.randrange(30):random.randrange(100, 150)] for _ in range(5)) for i in range(10, 40)}
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        expected[doc_id] = (len(raw), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()),
                            bytes(np.frombuffer(raw, np.uint8)[~gone]))
    found = phrase_repeats.drop_repeats(documents(spark, texts)).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected


def test_phrases_are_told_apart_by_all_bits(spark):
    places = lambda hasher, row: (np.array([7], np.uint64), np.array([row.doc_id << 32], np.uint64), np.zeros(1), np.ones(1))
    rows = phrase_repeats._repeats(documents(spark, {1: "a" * 100, 2: "b" * 100}), places, "parse").collect()
    assert {r["doc_id"] for r in rows} == {1, 2} and all(r["compare"] for r in rows)


def test_archives_round_trip(spark, scratch):
    big = "".join(random.Random(1).choices("<p>abc", k=1200))
    html = {1: big, 2: big, 3: "small", 4: "small", 5: None, 6: "é\r\n\r\n" * 400, 7: "x" * (17 << 20)}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.com/{i} a", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    for i, h in html.items():
        raw = (h or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[i]["record_type"] == ("revisit" if i == 1 else "response") and found[i]["refers_to"] == (2 if i == 1 else None)
        assert found[i]["payload"] is None if i == 1 else bytes(found[i]["payload"]) == raw
    member = warc._member(warc.record(1, None, b"x", "00" * 20, None, "2026-01-01T00:00:00Z")) + b"\0"
    with pytest.raises(ValueError):
        list(warc.read_records([member[:-9]]))


def test_leaks_are_found_through_substitutions(spark):
    items = {1: sentence(100, 20), 2: sentence(101, 14), 3: "too short", 4: None}
    changed = items[1].split()
    changed[4], changed[11] = "other", "words"
    texts = ODD | {20: sentence(1, 30) + " " + " ".join(changed) + " " + sentence(2, 30), 21: items[2].upper(),
                   22: sentence(3, 50) + " " + " ".join(items[1].split()[:8]), 23: "too short"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["at_word"]) for r in spaced_seeds.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(20, 1, 30), (21, 2, 0), (23, 3, 0)}
    kept = spaced_seeds.decontaminate(documents(spark, texts), benchmark)
    assert kept.count() == len(texts) - 3 and "found" in kept.columns


def test_items_of_one_word_drop_no_documents(spark):
    texts = {1: "the first text", 2: "the second", 3: "a third one"}
    benchmark = spark.createDataFrame([(1, "the"), (2, "third one"), (3, None), (4, "")], "item_id long, text string")
    left = lambda **options: {r["doc_id"] for r in spaced_seeds.decontaminate(documents(spark, texts), benchmark, **options).collect()}
    assert left() == {1, 2}
    assert left(least_words=1) == set()
    assert left(least_words=3) == {1, 2, 3}


def test_short_items_are_found_wherever_words_are_replaced(spark):
    items, texts, expected = {}, {}, set()
    for n in range(2, 13):
        items[n] = " ".join(f"item{n}x{i}" for i in range(n))
        for replaced in combinations(range(n), n // 5):
            doc_id = len(texts)
            texts[doc_id] = "before it " + " ".join("other" if i in replaced else w for i, w in enumerate(items[n].split())) + " behind"
            expected.add((doc_id, n, 2))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = spaced_seeds.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["at_word"]) for r in found} == expected


def test_near_duplicates_match_brute_force(spark):
    texts, rng = dict(ODD), random.Random(4)
    base = sentence(50, 150).split()
    for i in range(20, 140):  # copies with up to 6 changed words
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(150)] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    sets = {i: set(lsh_forest.shingles(t or "", 3).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = lsh_forest.group_documents(documents(spark, texts), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_link_joins_two_large_families(spark):
    base, rng = sentence(65, 300).split(), random.Random(6)

    def changed(places, tag: str, words=base) -> list[str]:
        return [f"{tag}{i}" if i in places else w for i, w in enumerate(words)]

    apart = range(5, 161, 13)  # two texts with 8 changed words between them are linked, with 10 they are not
    texts = {1: " ".join(changed(apart[:2], "other")), 2: " ".join(changed(apart[:10], "other"))}
    for start, family in ((1000, base), (2000, changed(apart, "other"))):
        for i in range(start, start + 150):
            texts[i] = " ".join(changed(rng.sample(range(170, 300), 2), f"own{i}x", family))
    sets = {i: set(lsh_forest.shingles(t, 3).tolist()) for i, t in texts.items()}
    assert [(a, b) for a in (1, *range(1000, 1150)) for b in (2, *range(2000, 2150))
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])] == [(1, 2)]
    found = lsh_forest.group_documents(documents(spark, texts), words=3, percent=85).collect()
    assert {r["component_id"] for r in found} == {1}


def test_sketches_never_hide_a_link():
    members = np.random.default_rng(7).integers(0, 1 << 63, 9000, np.uint64)
    for one, other in ((members[:8000], members[700:]), (members[:8300], members[:8000]), (members[:400], members[20:420])):
        differ = len(np.setxor1d(one, other))
        for bits in ((1024, 1024), (1024, 16384), (32768, 16384)):
            assert lsh_forest.apart(lsh_forest.sketch(one, bits[0]), lsh_forest.sketch(other, bits[1])) <= differ
        both = lsh_forest.Sketches(pd.Series([lsh_forest.sketch(x, lsh_forest.BITS) for x in (one, other, one[:100])]))
        assert both.apart(np.array([0]), np.array([1]))[0] <= differ and both.apart(np.array([2]), np.array([0]))[0] <= len(one) - 100
        shared = len(np.intersect1d(one, other))
        assert (differ <= lsh_forest.most_apart(len(one) + len(other), 85)) == (100 * shared >= 85 * (shared + differ))


def test_fingerprints_follow_edits(spark):
    a, b = sentence(1, 300), sentence(2, 300)
    half = a[:1200] + b[:len(a) - 1200]
    moved = a[900:] + a[:900]
    rows = spark.createDataFrame([(1, a, half, b), (2, a, a, None), (3, None, "", "x")], "id long, text string, edited string, other string")
    found = {r["id"]: r for r in order_minhash.compare_texts(rows, "text", {"edited": "edited", "other": "other"}).collect()}
    assert found[1]["near_edited"] > 0.1 > found[1]["near_other"] and found[1]["fingerprint"] == found[2]["fingerprint"]
    assert found[2]["near_edited"] == found[3]["near_edited"] == 1 and found[3]["near_other"] == 0
    assert order_minhash.likeness(*map(order_minhash.fingerprint, (a, moved))) < 1


def plain_fingerprint(text):
    """The fingerprint, worked out k-mer by k-mer."""
    mask, base = 2 ** 64 - 1, 0x9E3779B97F4A7C15

    def mix(x):
        x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & mask
        x = (x ^ (x >> 27)) * 0x94D049BB133111EB & mask
        return x ^ (x >> 31)

    seen, bins = Counter(), [[] for _ in range(order_minhash.BINS)]
    for place in range(max(len(text) - order_minhash.K, 0) + 1 if text else 0):
        kmer = 0
        for char in text[place:place + order_minhash.K]:
            kmer = (kmer * base + mix(ord(char) + 1)) & mask
        found = mix((kmer + seen[kmer] * base) & mask)
        seen[kmer] += 1
        bins[found >> 58].append((found, place))
    out = []
    for held in bins:
        ordered = [x for _, x in sorted((place, x) for x, place in sorted(held)[:order_minhash.TUPLE])]
        value = 0
        for i, x in enumerate([*ordered, *[0] * (order_minhash.TUPLE - len(ordered))]):
            value = mix((value * base + x + i) & mask)
        out.append(value & 0xFFFFFFFF | 1 if held else 0)
    return out


def test_fingerprints_of_repeated_short_and_odd_texts():
    for text in ("", "a", "short", "a" * 8, "a" * 900, "again and " * 90, "é\U0001F600\0 \n" * 40, sentence(3, 400)):
        assert order_minhash.fingerprint(text).tolist() == plain_fingerprint(text), text[:20]


def test_a_fingerprint_of_a_long_text_takes_little_memory():
    long = "".join(random.Random(4).choices("abcdefghij ", k=200_000))
    order_minhash.fingerprint("loads what the first call needs")
    tracemalloc.start()
    order_minhash.fingerprint(long)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 70 * len(long)  # eight numbers for each character


def test_mix_meets_targets(spark):
    texts = {i: sentence(i, 5 + i % 90) for i in range(600)} | {700: None, 701: ""}
    sources = {i: ["a", "b", None][i % 3] for i in range(600)} | {700: "empty"}
    docs = documents(spark, texts, sources=sources)
    plan = curriculum.plan_mix(docs).collect()
    assert len(plan) == len(texts)
    total = {}
    for r in plan:
        source = sources.get(r["doc_id"])
        taken, _ = total.get(source, (0, 0))
        total[source] = (taken + r["size"] * r["copies"], r["target"])
        assert r["copies"] <= 2 and all(0 <= t <= 1 for t in r["due"])
    size = sum(len((t or "").split()) for t in texts.values())
    assert sum(t for _, t in total.values()) == pytest.approx(1.5 * size)
    assert all(abs(taken - target) <= 10 for taken, target in total.values())
    mixed = curriculum.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_long_documents_do_not_end_a_source(spark):
    texts = {i: "word " * (2000 if i < 6 else 20) for i in range(606)}  # a long document in each source
    plan = curriculum.plan_mix(documents(spark, texts, sources={i: "abcdef"[i % 6] for i in texts}), weights=(1,), total=0.4).collect()
    assert sum(r["size"] * r["copies"] for r in plan) == 6 * 1600
    assert all(r["target"] == pytest.approx(1600) and r["copies"] == len(r["due"]) for r in plan)
    assert len({t for r in plan for t in r["due"]}) >= 80  # spread over the run, not all at its end


def test_languages_with_few_texts_are_learned(spark):
    texts = {i: sentence(i, 20) for i in range(30)}
    docs = documents(spark, texts, {i: "abcdef"[i % 6] for i in texts}).crossJoin(spark.range(1000))
    assert crf_language.fit_on(docs).labels == list("abcdef")


def test_languages_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = crf_language.document_languages(spark, base).where("held_out")
    labels = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_texts_without_letters_have_no_language(spark):
    model = crf_language.WordLabeller.fit(["the cat and the dog", "der hund und die katze"] * 5, ["en", "de"] * 5, chains=100)
    found = {r["doc_id"]: r for r in crf_language.label_documents(documents(spark, ODD | {9: "12 !?", 10: "und der hund"}), model).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {1, 2, 3, 9} and found[10]["lang_pred"] == "de"
    assert "found" in crf_language.keep_recognised(documents(spark, {})).columns


def test_columns_named_like_helpers_pass_through(spark):
    names = ["score", "lang_pred", "certainty", "_due", "_part", "_size", "_one", "_at", "_found"]
    texts = {i: sentence(i, 30) for i in range(40)}
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in texts}, {i: "xy"[i % 2] for i in texts})
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for step in (lambda d: crf_language.keep_recognised(d, least=0), curriculum.mix_documents, lambda d: sharding.sharded(d, shards=3)):
        out = step(docs)
        assert out.columns[:len(docs.columns)] == docs.columns
        rows = out.collect()
        assert len(rows) >= 40 and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_clean_texts_are_kept_without_labels_or_in_many_languages(spark):
    texts = ODD | {9: "12 !?"}
    assert {r["doc_id"] for r in crf_language.keep_recognised(documents(spark, texts)).collect()} == {4, 5, 6, 7, 8}
    own = {lang: ["".join(random.Random(f"{lang}{i}").choices(letters, k=6)) for i in range(40)]
           for lang, letters in (("a", "abcd"), ("b", "efgh"), ("c", "ijkl"), ("d", "mnop"))}
    texts = {i: " ".join(random.Random(i).choices(own["abcd"[i % 4]], k=80)) for i in range(80)}
    langs = {i: "abcd"[i % 4] for i in texts}
    texts[100] = " ".join(" ".join(random.Random(5).choices(words, k=40)) for words in own.values())
    kept = crf_language.keep_recognised(documents(spark, texts, langs), least=0.6)
    assert {r["doc_id"] for r in kept.collect()} == set(texts)


def test_word_sequences_are_counted_in_all_documents(spark):
    docs = spark.createDataFrame([(i, "one and the same text") for i in range(50)], "doc_id long, text string")
    counts = lsh_forest._frequencies(docs, 3)
    assert counts[lsh_forest._counter(lsh_forest.shingles("one and the same text", 3))].tolist() == [50, 50, 50]
