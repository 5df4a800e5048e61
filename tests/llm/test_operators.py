"""The training-data operators against brute force, library tokenizers and round trips.

All texts, urls and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eavcast.llm import (byte_bpe, license_scan, packing, quality_rules, repeated_bytes, shingle_join, token_counts, toxicity,
                         url_filter, vector_links)
from eavcast.llm.tables import slices

ODD = [None, "", " ", "a", "it's  'll \n\n x y é字 <|endoftext|>", "word " * 3000]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_token_counts_match_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(frame(spark, ODD), vocabulary("word_bpe_49k.json")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}


def test_byte_encoding_matches_library_and_decodes(spark):
    import base64

    import tiktoken
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_vocabulary(path).splitlines())}
    library = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(frame(spark, ODD), path)
    for row in byte_bpe.decode_texts(encoded, path).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_extreme_runs_are_encoded(spark):
    """Runs that a matcher with backtracking can't take in one go."""
    import base64

    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    counts = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [" " * 2_000_000, "\n" * 2_000_000, "a" * 2_000_000, "x <|endoftext|>" + " " * 1_000_000 + "é"]
    docs = frame(spark, texts).repartition(4)
    own = {r.doc_id: r.n for r in packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), capacity=1 << 30, end_id=2, keep_ids=True)
           .select("doc_id", F.sha2("ids", 256).alias("n")).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert own[k] == hashlib.sha256(ids.tobytes()).hexdigest()
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, vocabulary("word_bpe_49k.json")).collect()} == {
        k: len(counts.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = {int(b): base64.b64decode(a) for a, b in map(bytes.split, byte_bpe.read_vocabulary(path).splitlines())}
    for r in byte_bpe.encode_texts(docs, path, decode=True).collect():
        assert bytes(r.decoded) == texts[r.doc_id].encode() == b"".join(tokens[i] for i in np.frombuffer(r.ids, "<u4").tolist())


def test_packing_is_gapless_and_complete(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(frame(spark, ODD), vocabulary("byte_bpe_50k.json"), capacity=64, keep_ids=True).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    for i, text in enumerate(ODD):
        own = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(own, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_quality_counts_match_brute_force(spark):
    texts = [*ODD, words(1, 30) + "\nline\n" + words(1, 30) + "\nline", "a # b $ <c> | d", "a\n\f\n\f\nb", "a\nf\nf\nb"]
    for r in quality_rules.quality_rules(frame(spark, texts)).collect():
        own = re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        covered = {k for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))


def test_quality_verdict_can_be_filtered(spark):
    assert quality_rules.quality_rules(frame(spark, ODD)).where("kept").count() == 0


def test_quality_of_languages_without_reference(spark):
    languages = ["it", "pt-BR", "en", "und", None]
    docs = spark.createDataFrame([(i, words(70, 120), x) for i, x in enumerate(languages)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.quality_rules(docs).where("kept").collect()} == {0, 1}


def similar_groups(texts):
    """Smallest index reachable by links, from all pairs."""
    sets = [shingle_join.shingle_set(t, 5, shingle_join.WordHashes()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_loose_variants_of_one_text_match_all_pairs(spark):
    """Edits by the word at rising distances, so that many variants come close to the limit on both sides."""
    draw = random.Random(4)
    base, texts = words(1, 150).split(), [words(2, 80)]
    for edits in range(120):
        own = base[:draw.choice([150, 150, 120])]
        for _ in range(edits // 10):
            own[draw.randrange(len(own))] = draw.choice(["New", f"new{draw.randrange(9999)}"])
        texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = text.lower().split()
        sets.append({tuple(own[k:k + 5]) for k in range(len(own) - 4)})
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_join(frame(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert 10 < len(set(group)) < 100


def test_shingle_groups_match_all_pairs(spark):
    texts = [*ODD, "one two", "ONE two", "one three"]
    for seed in range(6):
        base = words(seed, 40 + 30 * seed).split()
        for step in range(8):  # copies that drift apart
            texts.append(" ".join(base))
            base[random.Random(step).randrange(len(base))] = f"new{step}"
    got = {r.doc_id: r.component_id for r in shingle_join.shingle_join(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == similar_groups(texts)


def test_no_range_hears_of_all_documents(spark):
    docs = frame(spark, [words(i, 5) for i in range(400)]).select(F.col("doc_id").alias("id"), "text").repartition(20)
    heard = shingle_join.dealt_shingles(docs, 5, 80).groupBy("range").agg(F.sum(F.size("ids")).alias("n"), F.sum(F.greatest(F.size("sizes"), F.lit(0))).alias("told"))
    assert heard.agg(F.max("n") < 200, F.sum("told")).first()[:] == (True, 400)


def test_different_texts_under_one_id(spark):
    base, other = words(80, 60), words(81, 300)
    docs = spark.createDataFrame([(5, base), (6, base + " end"), (6, other), (6, other)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.shingle_join(docs.distinct()).collect()} == {5: 5, 6: 5}
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [(5, base), (6, other)]


def repeated_strings_match_brute_force(spark, texts):
    own = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + 400] for t in own for i in range(len(t) - 399))
    for r in repeated_bytes.remove_repeats(frame(spark, texts)).collect():
        text, gone = own[r.doc_id], set()
        for i in range(len(text) - 399):
            if times[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_repeated_strings_match_brute_force(spark):
    shared = words(50, 120)
    repeated_strings_match_brute_force(
        spark, [*ODD, words(51, 40) + shared, shared[7:] + words(52, 40), "é" * 300, words(53, 90), words(53, 90), shared[:399]])


def test_repeated_strings_in_periodic_texts(spark):
    phrase = words(54, 9)
    repeated_strings_match_brute_force(
        spark, [" " * 900 + "x", "y" + " " * 400, " " * 399, "ab" * 350 + words(55, 80) + "ab" * 210, "c" * 401 + "d" * 401 + "c" * 400,
                phrase * 12, words(56, 20) + phrase * 8 + phrase[:5], "e" * 400, words(57, 30) + "fgh" * 133 + "f"])


def test_uniform_text_makes_few_segments():
    for unit in (" ", "ab", words(58, 9)):
        text = (unit * 1_000_000)[:1_000_000].encode()
        assert sum(piece.shape[1] for piece in repeated_bytes.Segmenter(400).cut(text)) < 20


def test_slices_keep_every_row_in_order():
    batch = pd.DataFrame({"text": ["a" * n for n in (3, 0, 9, 1, 1, 1, 1, 0, 20)] + [None], "row": range(10)})
    parts = list(slices(batch, "text", 4, 3))
    assert [list(p["row"]) for p in parts] == [[0, 1], [2], [3, 4, 5], [6, 7], [8], [9]]


def test_pipeline_removes_shared_passages_of_51_words(spark):
    for shared in (words(60, 51), " ".join(random.Random(61).choices("abcdefgh", k=51))):
        texts = [f"{words(62, 30)} 1\n{shared}\n1 {words(63, 30)}", f"{words(64, 30)} 2\n{shared}\n2 {words(65, 30)}", words(66, 60)]
        docs = frame(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
        left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_strings(spark, docs, "").collect()}
        assert left == {i: t.replace(f"\n{shared}\n", "") for i, t in enumerate(texts)}


def test_license_phrases_and_altered_statements(spark):
    texts = [*ODD, "x CC-BY cc by; All rights\nreserved", "Licensed -- under the Apache License, really, Version 2.0"]
    rows = {r.doc_id: r for r in license_scan.license_scan(frame(spark, texts)).collect()}
    assert [(p.label, p.first) for p in rows[6].places] == [("cc-by", 1), ("cc-by", 3), ("reserved", 5)]
    assert [s.label for s in rows[7].spans] == ["apache-2.0"]
    assert not any(rows[i].places or rows[i].spans for i in range(6))


def test_license_statement_behind_its_heading(spark):
    statements = {
        "Creative Commons Attribution 4.0 International": "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "GNU General Public License": "This work is licensed under the GNU General Public License, version 3",
        "Mozilla Public License Version 2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    rows = license_scan.license_scan(frame(spark, [f"{h}\n\n{s}\n{s}" for h, s in statements.items()])).orderBy("doc_id").collect()
    for row, label, (heading, statement) in zip(rows, ["cc-by-4.0", "gpl-3.0", "mpl-2.0"], statements.items()):
        first, size = (len(license_scan.words_of(t)) for t in (heading, statement))
        assert [tuple(s) for s in row.spans] == [(label, first + k * size, first + (k + 1) * size, 1.0) for k in (0, 1)]


def test_url_rules_and_templates(spark):
    urls = [None, "no url", "http://A.Example.com/en/1?q", "https://www.example.com/en/2#x", "http://net/fr/3", "http://b.org"]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/")]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_filter(df, rules).collect()}
    assert rows == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.com", "/en/1", "example.com/en/", "block"),
                    3: ("www.example.com", "/en/2", "www.example.com/en/", "allow"), 4: ("net", "/fr/3", "net/fr/", "block"),
                    5: ("b.org", "", None, "allow")}


def test_url_branches_are_judged_with_like_ones(spark):
    parts = {"a.net/fr": 40, "a.net/en": 9, "b.net/fr": 40, "b.net/ok": 40, "b.net/en": 9, "c.net/fr": 3, "c.net/en": 9, "d.org/en": 9}
    df = spark.createDataFrame([(f"http://{part}/{i}", part) for part, n in parts.items() for i in range(n)], "url string, part string")
    judged = url_filter.url_filter(df, [("block", "net/fr/"), ("allow", "b.net/ok/")])
    got = {r.part: r.verdicts for r in judged.groupBy("part").agg(F.collect_set("verdict").alias("verdicts")).collect()}
    # Only the first host's labelled urls are many and all blocked.
    assert got == {part: ["block"] if part == "a.net/en" or part.endswith("/fr") else ["allow"] for part in parts}


def test_toxicity_on_held_out_texts(spark):
    texts = [words(i, 30) + (" dreadful" if i % 3 == 0 else "") for i in range(600)]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    weights = toxicity.train(docs, labels.where("doc_id < 400"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.scorer(docs, weights).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(400, 600))


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 16))
    own = np.vstack([base, base + 0.1 * draw.normal(size=base.shape), base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(own)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    got = {r.vec_id: r.n_links for r in vector_links.vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = own / np.linalg.norm(own, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(own))[:, None] % 2 == np.arange(len(own)) % 2)
    assert [got[i] for i in range(len(own))] == (near.sum(1) - 1).tolist()
    assert [got[i] for i in range(900, 904)] == [0, 0, 0, 0]


@pytest.mark.parametrize("run", [
    lambda d: token_counts.token_counts(d, vocabulary("word_bpe_49k.json")), quality_rules.quality_rules, shingle_join.shingle_join,
    repeated_bytes.remove_repeats, license_scan.license_scan, lambda d: packing.pack_documents(d, vocabulary("byte_bpe_50k.json"))])
def test_empty_tables(spark, run):
    assert run(frame(spark, ODD).where("false")).count() == 0
