"""Corpus operators against plain versions over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casewise.llm import decontamination
from casewise.llm import near_duplicates as near_duplicates_module
from casewise.llm.co_training import classify
from casewise.llm.components import components
from casewise.llm.decontamination import find_contamination, remove_contaminated
from casewise.llm.licence_scan import scan_licences
from casewise.llm.near_duplicates import near_duplicates
from casewise.llm.quality_rules import counts, judge
from casewise.llm.repeated_passages import remove_repeated_passages
from casewise.llm.source_mix import mix_documents, mixed_words, permuted
from casewise.llm.token_files import (TokenFile, WordEncoder, pack, split_words, token_files, tokenizer_definition,
                                      write_token_files)
from casewise.llm.token_totals import TokenTotals, maintain_totals
from casewise.llm.tool_calls import link_tool_calls
from casewise.session import run_folder, setting

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, items string"
COMMON = "the of and to in is that for on with as by at from".split()


def rows(seed: int = 3) -> list[tuple]:
    """Made-up documents: fresh texts, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    fresh = lambda n: [rng.choice(COMMON) if rng.random() < 0.3 else f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, base = fresh(30), fresh(300)
    texts = [" ".join(fresh(rng.randrange(1, 200))) for _ in range(40)]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(300)] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(fresh(20) + passage + fresh(15)) for _ in range(10)]
    texts += [texts[0], texts[5].upper(), "", " \n\t", "one", "one two", None, "x " * 400, " ".join(fresh(9000)), "É ü ß 中文"]
    return [(i * 3, t, "en", rng.choice(["a", "a", "a", "b", None]), None, 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_near_duplicates(docs):
    sets = {}
    for i, text, *_ in rows():
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[p:p + 3]) for p in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_crowded_region(spark):
    # Made-up texts that share a long passage; only the first and the last have little else and are similar enough.
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = fresh(265)
    table = [(i, " ".join(passage + fresh(20 if i in (0, 299) else 40))) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(table, "doc_id long, text string").repartition(4), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 299 for i in range(300)}


def test_only_texts_that_pairs_name_are_shuffled(spark, monkeypatch):
    wanted = spark.range(0, 90, 3)
    monkeypatch.setattr(near_duplicates_module, "SIEVE_BITS", 1 << 12)
    table = spark.range(1000).selectExpr("id", "if(id % 50 = 7, null, id) key").unionByName(spark.sql("select 0L id, 0L key"))
    passed = near_duplicates_module._sieved(table, "key", wanted)
    rest = near_duplicates_module._sieved(table, "key", wanted, "left_anti")
    keys = [r.key for r in passed.collect()]
    assert {k for k in range(0, 90, 3) if k % 50 != 7} <= set(keys) and keys.count(0) == 2 and len(keys) < 80
    assert sorted(map(str, passed.unionByName(rest).collect())) == sorted(map(str, table.collect()))
    texts = spark.range(1000).selectExpr("id doc_id", "concat('word ', id) text")
    plan = near_duplicates_module._item_sets(texts, wanted, 3)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("SortMergeJoin"):]
    assert 0 < shuffled.index("Exchange hashpartitioning(doc_id") < shuffled.index("BroadcastHashJoin")


def test_distinct_sets(spark):
    table = [(5, "a"), (3, "a"), (3, "b"), (None, "c"), (4, None), (8, "d"), (8, "e"), (9, "b"), (9, "b")]
    signed = spark.createDataFrame([(i, k, 1, k, k, k) for i, k in table],
                                   "doc_id long, set_key string, n_shingles long, signature string, firsts string, sketch string")
    found = near_duplicates_module._distinct_sets(signed).select("set_key", "id", "sketch").collect()
    assert sorted(map(tuple, found)) == [("a", 3, "a"), ("b", 3, "b"), ("d", 8, "d"), ("e", 8, "e")]


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long").repartition(6)).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_small_tables_are_gathered_into_few_files(spark, docs):
    with setting(spark, "spark.sql.shuffle.partitions", 40), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stars = components(spark.range(1, 2000).selectExpr("id div 4 * 4 a", "id b").repartition(40))
        assert len(stars.inputFiles()) == 1
        links = near_duplicates(docs)
        assert sum("/labels-" in name for name in links.inputFiles()) == 1
        files = write_token_files(docs, run_folder(spark, "tokens"), tokenizer_definition(), 1)
        assert len(files.inputFiles()) == 1


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text, *_ in rows():
        w = words(text)
        covered = set()
        for p in range(len(w) - 19):
            if tuple(w[p:p + 20]) in seen:
                covered.update(range(p, p + 20))
            seen.add(tuple(w[p:p + 20]))
        expected[i] = (len(w), len(covered), " ".join(x for p, x in enumerate(w) if p not in covered))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert found == expected


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    odd = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (2, "short")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(odd).collect())
    assert found == [(0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 1, 1), (2, 60, 60)]
    kept = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(odd).collect())
    assert kept == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (2, 2, True)]


def test_contamination(spark, docs):
    every = {i: t for i, t, *_ in rows()}
    items = [(10, every[195][60:400]), (9, "One"), (None, every[0]), (8, None), (7, "..."), (6, every[195][60:400])]
    found = {r.doc_id: r for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    grams = {}
    for item, text in items:
        w = split(text)
        for p in range(len(w) - min(10, len(w)) + 1 if w else 0):
            grams.setdefault(tuple(w[p:p + 10]), set()).add(item)
    for i, text in every.items():
        w, hit, names = split(text), set(), set()
        for gram, items_with in grams.items():
            for p in range(len(w) - len(gram) + 1):
                if tuple(w[p:p + len(gram)]) == gram:
                    hit.update(range(p, p + len(gram)))
                    names |= items_with - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(map(str, names))), i
    clean = remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found.values())


def test_contamination_reads_texts_once(spark, tmp_path):
    table = [(1, "A b c d"), (1, "A b c d"), (None, "x C D"), (2, None), (3, " . "), (3, "É a B"), (4, "c D É")]
    spark.createDataFrame(table, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    items = spark.createDataFrame([(7, "c d"), (8, "é a b"), (9, "b c d e")], "item_id long, text string")
    found = find_contamination(spark.read.parquet(f"{tmp_path}/docs"), items, n=3)
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == [
        (0, 3, 2, ["7"]), (1, 4, 3, ["7", "9"]), (1, 4, 3, ["7", "9"]), (2, 0, 0, []), (3, 0, 0, []), (3, 3, 0, []), (4, 3, 2, ["7"])]
    # All that the result needs of the texts was gathered in one pass.
    assert not [name for name in found.inputFiles() if str(tmp_path) in name]


def test_contamination_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 16)
    # With few slots nearly every window passes the first sieve, so the words have to tell.
    monkeypatch.setattr(decontamination, "HASH_SLOTS", 8)
    rng = random.Random(11)
    table = [(i, " ".join(f"v{rng.randrange(40)}" for _ in range(rng.randrange(0, 90)))) for i in range(60)]
    items = [(1, " ".join(table[3][1].split()[10:40])), (2, "v1 v2"), (3, " ".join(table[7][1].split()[:12])), (4, "v3")]
    found = find_contamination(spark.createDataFrame(table, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"), n=6).collect()
    for row in found:
        text, hit = dict(table)[row.doc_id].split(), set()
        for _, item in items:
            item = item.split()
            k = min(6, len(item))
            grams = {tuple(item[p:p + k]) for p in range(len(item) - k + 1)} if item else set()
            hit.update(q for p in range(len(text) - k + 1) if tuple(text[p:p + k]) in grams for q in range(p, p + k))
        assert (row.n_words, row.n_hit) == (len(text), len(hit)), row.doc_id


def test_source_mix(docs):
    sizes = {i: (len(words(t)), s) for i, t, _, s, *_ in rows()}
    found = mixed_words(docs, block_words=64).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: n for i, (n, _) in sizes.items()}
    assert all(r.taken <= 2 * r["size"] for r in found)
    taken, targets = {}, {}
    for r in found:
        source = sizes[r.doc_id][1]
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(n for n, _ in sizes.values())) < 1e-6
    parts = {}
    for r in mix_documents(docs, block_words=64).collect():
        parts[r.doc_id] = parts.get(r.doc_id, 0) + len(words(r.text))
    assert parts == {r.doc_id: r.taken for r in found if r.taken}


def test_mixed_documents_keep_their_word_order(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    word = lambda n: "".join(chr(97 + n // 26 ** k % 26) for k in range(4))
    texts = {d: " ".join(word(n * 104729 % 99991) for n in range(size)) for d, size in enumerate((3000, 700, 5000))}
    table = spark.createDataFrame([(d, t, "a", 0) for d, t in texts.items()], "doc_id long, text string, source string, n_chars long")
    mixed = pipeline.mix_sources(spark, table, "").cache()
    files = write_token_files(mixed, str(tmp_path / "files"), tokenizer_definition(), 1).collect()
    plain, found = Tokenizer.from_str(tokenizer_definition()), {d: [] for d in texts}
    for file in files:
        with pa.OSFile(str(tmp_path / "files" / file.name)) as source:
            shard = TokenFile(source)
            for d, ids in zip(shard.doc_ids, np.split(shard.all_tokens(), np.cumsum(shard.counts)[:-1])):
                found[d].append(plain.decode(ids[:-1].tolist()).replace(" ", "").replace("</w>", " ").split())
    for d, text in texts.items():
        # One text for the full pass; at most one more for the pass that the target cuts.
        assert text.split() in found[d] and len(found[d]) <= 2
        for taken in found[d]:
            rest = iter(text.split())
            assert all(word in rest for word in taken)
    assert sum(len(w) for each in found.values() for w in each) == 1.5 * 8700


def test_index_permutation():
    for count in (1, 2, 3, 16, 17, 1000):
        assert sorted(permuted(np.arange(count), count, 5)) == list(range(count))


def test_token_file_answers():
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 3000, 200_000).astype(np.uint32)
    file = TokenFile(pa.BufferReader(pack(np.array([4, 9]), np.array([150_000, 50_000]), tokens)))
    assert (file.all_tokens() == tokens).all() and file.doc_ids.tolist() == [4, 9]
    for at in (0, 65_535, 65_536, 199_999):
        token = int(tokens[at])
        places = np.flatnonzero(tokens == token)
        assert file.token(at) == token
        assert file.count(token, 1000, 180_000) == ((places >= 1000) & (places < 180_000)).sum()
        assert [file.find(token, n) for n in (0, len(places) - 1)] == [places[0], places[-1]]
    assert file.count(4000) == 0
    assert TokenFile(pa.BufferReader(pack(np.empty(0), np.empty(0), tokens[:0]))).all_tokens().tolist() == []


def test_encoder_equals_the_tokenizer():
    definition = tokenizer_definition()
    encoder, plain, rng = WordEncoder(definition), Tokenizer.from_str(definition), random.Random(2)
    letters = list("aAbzZéİıßſ'’.,!?;:-_<>| \n\t019½中한̇ 🙂\x85s") + ["<|endoftext|>", "<|ENDOFTEXT|>", "'S", " The ", "Then. "]
    found = ["".join(rng.choice(letters) for _ in range(rng.randrange(14))) for _ in range(3000)]
    together = WordEncoder(definition).encode([text.encode() for text in found])
    for text, ids in zip(found, together, strict=True):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert [each.tolist() for each in encoder.encode([text.encode()])] == [expected], text


def test_words_are_parted_from_marks():
    words, first_words = split_words([b"Tea, (tea)\tit's", b"", b" tea!<|endoftext|>tea "])
    assert words.to_pylist() == ["tea", ",", "(", "tea", ")", "it's", "tea", "!<|endoftext|>", "tea"]
    assert first_words.tolist() == [0, 6, 6, 9]


def test_small_letters_are_encoded_as_they_are():
    letters = [chr(c) for c in range(ord("a"), 0x460) if chr(c).isalpha()]
    text = " ".join(a + b for a in letters for b in "aéωй" + a)
    expected = Tokenizer.from_str(tokenizer_definition()).encode(text, add_special_tokens=False).ids
    assert next(WordEncoder(tokenizer_definition()).encode([text.encode()])).tolist() == expected


def test_token_files(docs):
    plain, start = Tokenizer.from_str(tokenizer_definition()), 0
    found = {r.doc_id: r for r in token_files(docs).collect()}
    for i, text, *_ in rows():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        r = found[i]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_quality_counts():
    assert counts(b"") == (0, 0, 0, 0, 0)
    assert counts("a é\na é\n\n\n| # a é a".encode()) == (9, 9, 2, 1, 6)
    assert counts(b"x x x x") == (4, 4, 0, 0, 4)


def test_quality_verdicts(spark):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choice(COMMON) + str(rng.randrange(99)) for _ in range(80))) for i in range(60)]
    junk = [(100 + i, " ".join(rng.choice(COMMON).upper() + "!!$$" + str(rng.randrange(99)) for _ in range(80))) for i in range(20)]
    table = spark.createDataFrame(good + junk + [(200, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in judge(table, spark.createDataFrame([(i,) for i in range(30)], "doc_id long")).collect()}
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in junk)
    assert found[200].base_failed and found[None].n_words == 0


def test_classifier_on_documents_kept_aside(spark):
    rng = random.Random(5)
    table, labels = [], []
    for i in range(900):
        bad = i % 4 == 0
        text = [f"{rng.choice(COMMON)}{rng.randrange(300)}" for _ in range(60)] + ["awful"] * bad
        table.append((i, " ".join(text), "en", "a"))
        if i < 500:
            labels.append((i, int(not bad), 0))
    table += [(None, None, None, None)]
    found = classify(spark.createDataFrame(table, "doc_id long, text string, lang string, source string"),
                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    right = sum(r.kept == bool(r.doc_id % 4) for r in found if r.doc_id is not None and r.doc_id >= 500)
    assert len(found) == 901 and right >= 380


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted. Redistributions of "
           "source code must retain the above copyright notice. Redistributions in binary form must reproduce the above copyright notice.")
    endorse = " The name may not be used to endorse. It may be used to endorse or promote products derived from this software."
    table = [(1, bsd), (2, bsd + endorse), (3, "Text.\nLicensed under the Apache License, Version 2.0."), (4, None), (5, "licence"),
             (6, "You may obtain a copy of the License at"), (7, "Some text.\nAll rights\nreserved."),
             (8, "Copyright the authors. All rights reserved.\n" + bsd), (9, "Released under the MIT License. All rights reserved.")]
    found = {r.doc_id: (r.licences, r.unexplained) for r in scan_licences(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found == {1: (["BSD-2-Clause"], []), 2: (["BSD-3-Clause"], []), 3: (["Apache-2.0"], []), 4: ([], []), 5: ([], []),
                     6: ([], ["apache-copy"]), 7: (["Proprietary"], []), 8: (["BSD-2-Clause"], []), 9: (["MIT"], [])}


def test_token_totals(spark, docs, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    change = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, before long, after long")
    totals.commit(1, change(("a", "en", "v1", None, 5), (None, None, "v1", None, 7), ("b", "en", "v1", None, 2)))
    for _ in range(2):
        totals.commit(2, change(("a", "en", "v1", 5, 9), ("b", "en", "v1", 2, None)))
    assert sorted(tuple(r) for r in totals.read().na.fill("-").collect()) == [("-", "-", "v1", 1, 7), ("a", "en", "v1", 1, 9)]
    plain = Tokenizer.from_str(tokenizer_definition())
    texts = {t: len(plain.encode(t, add_special_tokens=False).ids) for _, t, *_ in rows() if t is not None}
    result = maintain_totals(docs, str(tmp_path / "kept")).agg({"tokens": "sum", "documents": "sum"}).first()
    assert tuple(result) in {(len(texts) + 1, sum(texts.values()) + len(texts) + 1), (sum(texts.values()) + len(texts) + 1, len(texts) + 1)}


def test_tool_calls(spark):
    # The conversation is made up for the test.
    calls = ('[{"name":"open","id":"b","after":["a"],"arguments":{"rank":"2"}},{"name":"find","id":"a","arguments":{"z":1,"query":"é"}},'
             '{"name":"find","id":"c","after":["d"],"arguments":{"query":"x"}},{"name":"find","id":"d","after":["c"],"arguments":{"query":"x"}}]')
    table = [(1, 1, "user", "hello", None, None), (1, 2, "assistant", "", calls, None), (1, 3, "tool", "found", None, "a"),
             (1, 4, "assistant", "", "not json", None), (None, 5, "assistant", "", calls, None)]
    messages = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, calls string, call_id string")
    schemas = {"find": {"query": ("STRING", True)}, "open": {"rank": ("BIGINT", True)}}
    found = {r.call_id: (r.level, r.status, r.line) for r in link_tool_calls(messages, schemas).collect()}
    assert found["a"] == (0, "linked", '{"arguments":{"query":"é","z":1},"id":"a","name":"find","result":"found"}')
    assert found["b"][:2] == (1, "invalid") and found["c"][:2] == found["d"][:2] == (None, "unanswered")


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates(empty), remove_repeated_passages(empty), find_contamination(empty, items), mixed_words(empty),
                   mix_documents(empty), token_files(empty), judge(empty, labels), classify(empty, labels), scan_licences(empty)):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:3]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns and 0.7 * documents.count() < kept.count() <= documents.count(), name
