"""Collocations, token files and Merkle proofs against plain versions, on rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jobs, merkle, token_files
from tidewater.llm.collocations import Summary, collocations, frequent_phrases

SCHEMA = "doc_id long, lang string, source string, text string, n_chars long"
ODD = [None, "", " \t\n", "One, two. one two", "a's ΣΑΣ İ é\x00日本 <|endoftext|>", "x" * 9000, "w " * 5000, ".;:"]


def corpus(spark, seed=1, rows=300):
    """Prose with common phrases, odd texts, a language that fills a third of all rows, and repeated rows."""
    rng = random.Random(seed)
    words = "the river gauge rises at dawn and falls Again over new bridge".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\t", "\n"]) for _ in range(rng.randrange(60))) for _ in range(rows)]
    texts += ODD + ["New York city hall"] * 12 + ["york city"] * 3
    langs = ["en", "en", None, "de", "fr", "é"]
    made = [(i - 3, langs[i % 6], None if i % 7 == 0 else "s", t, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(made + made[:9], SCHEMA).withColumns({"tree": F.lit(1), "phrase": F.lit("x"), "size": F.lit(2)})


def plain_collocations(rows, threshold, best):
    counts, words_in = Counter(), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            words_in[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    phrases = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= threshold}
    held = {(lang, p[i : i + 2]) for (lang, p), a in phrases.items() if len(p) == 3 for i in (0, 1) if 2 * a >= counts[lang, p[i : i + 2]]}
    ranked = defaultdict(list)
    for (lang, p), a in phrases.items():
        if (lang, p) not in held:
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k in range(1, len(p)) for l, r in [(counts[lang, p[:k]], counts[lang, p[k:]])])
            ranked[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, i, p.decode(), -a, l, r, words_in[lang], -s) for lang in ranked for i, (s, a, p, l, r) in enumerate(sorted(ranked[lang])[:best], 1)}


@pytest.mark.parametrize("threshold,best,bits", [(3, 40, 13), (10, 2000, 20)])
def test_collocations_match_a_full_count(spark, threshold, best, bits):
    docs = corpus(spark)
    found = {tuple(r) for r in collocations(docs, threshold=threshold, best=best).collect()}
    assert found == plain_collocations(docs.collect(), threshold, best) != set()
    # A map that is nearly full lets more phrases through to the second pass, not into the result.
    counts = {tuple(r) for r in frequent_phrases(docs, threshold=threshold, bits=bits).collect()}
    assert counts == {tuple(r) for r in frequent_phrases(docs, threshold=threshold).collect()}


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    stream = np.concatenate([rng.zipf(1.3, 40_000) % 50_000, np.repeat(np.arange(10) + 60_000, 25)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = Summary(len(stream) // 25 + 1)
    for part in np.array_split(stream, 60):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    keys, counts = np.unique(stream, return_counts=True)
    assert summary.lost > 0 and len(summary.keys) <= summary.room
    assert set(keys[counts >= 25]) <= set(summary.at_least(25)) < set(keys)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    file = jobs.tokenizer_file("word_bpe_49k.json") if "TOKENIZER_DIR" in os.environ else pytest.skip("TOKENIZER_DIR is not set")
    tokenizer, docs = tokenizers.Tokenizer.from_file(file), corpus(spark)
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, file, files=5)
    stored = token_files.read_token_files(spark, path)
    got = stored.withColumn("crc", token_files.ids_crc32(F.col("ids"))).orderBy("start").collect()
    wanted = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect()]
    assert sorted((r.doc_id, r.ids) for r in got) == sorted(wanted)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    assert [r.start for r in got] == [sum(len(x.ids) for x in got[:i]) for i in range(len(got))]
    assert all(r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    plan = stored.where("doc_id = 7")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan
    # The files' sizes are added up without reading the ids.
    assert "ReadSchema: struct<file_no:int,after:bigint>" in plan


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its path."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[at : at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
        nodes = [(merkle.sha(*(d for d, _ in run)), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 512])
def test_sweeps_match_a_tree_built_level_by_level(leaves):
    digests = [merkle.sha(str(i)) for i in range(leaves)]
    levels = merkle.depth(leaves)
    root, children = merkle.raise_leaves(digests, levels)
    assert (root, merkle.hand_down(children, leaves, levels, [])) == plain_tree(digests)


@pytest.fixture
def many_partitions(spark):
    """Keys meet only where they are dealt to the same of many partitions."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_manifest_matches_a_plain_tree_and_finds_changed_rows(spark, many_partitions):
    docs = corpus(spark, rows=2000)
    fields = ["doc_id", "lang", "text"]
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    made = merkle.manifest(docs, merkle.record_digest(*fields), keep={"shown": merkle.record_digest("doc_id", "lang", changed)})
    got = made.withColumn("same", merkle.fold(F.col("shown"), F.col("proof")) == F.col("root")).collect()

    def leaf(r):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.lang, r.text)).encode()).hexdigest()

    trees = defaultdict(list)
    for r in docs.collect():
        trees[r.lang].append((r.doc_id, leaf(r)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: plain_tree([d for _, d in sorted(trees[lang])]) for lang in langs}
    root, tops = plain_tree([built[lang][0] for lang in langs])
    wanted = [(d, built[lang][0], root, [*own, *top]) for lang, top in zip(langs, tops) for (_, d), own in zip(sorted(trees[lang]), built[lang][1])]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == sorted(wanted)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.same == (r.doc_id % 5 != 0 or texts[r.doc_id] is None) for r in got)


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations(none).count() == 0
    assert merkle.manifest(none, merkle.record_digest("doc_id")).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        token_files.write_token_files(none, str(tmp_path / "ids"), jobs.tokenizer_file("word_bpe_49k.json"))
        assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
