"""Text operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    chat_windows,
    decontamination,
    license_scan,
    line_quality,
    main_text,
    piece_codec,
    simhash,
    token_counts,
    url_rules,
)
from tidewater.llm.components import connected_components

ODD = [None, "", " \t\n", "one", "a b c d e f g h i j k", "x " * 3000, "tab\tand\x0bbreak\r\n\nend", "▁ é 日本 😀"]
#: Names that the operators use for results or for their own columns.
CLASHES = "_row string, _body int, fp int, leak int, quality int, licenses string"


def docs(spark, texts, schema="doc_id long, text string, source string"):
    rows = [(i, t, f"site{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def crowded(frame):
    """The frame with clashing columns and every row twice, one of them without an id."""
    for column in CLASHES.split(", "):
        name, kind = column.split()
        frame = frame.withColumn(name, F.lit("7").cast(kind))
    return frame.unionByName(frame.withColumn("doc_id", F.lit(None).cast("long")))


def prose(rng, n):
    return " ".join(rng.choice("the of river level gauge rises falls north bank water".split()) + str(rng.randrange(40)) for _ in range(n))


def test_quality_measures_match_a_count_by_hand(spark):
    rng = random.Random(1)
    passage = prose(rng, 12)
    texts = ODD + [f"{prose(rng, 30)}.\n{passage}.\n{passage}.\n{prose(rng, 20)}.\n{passage}.", "so it goes on and on " * 5]
    for row in line_quality.assess(crowded(docs(spark, texts))).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, r in enumerate(runs) if Counter(runs)[r] > 1 for k in range(5)} if len(runs) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        found = row.quality
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert (found.n_dup_lines, found.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))
        assert found.base_failed == (len(words) < 10 or len(twice) * 100 > len(words) * 20)


def test_cleaning_removes_failing_lines_and_rejects_what_loses_too_much(spark):
    rng = random.Random(2)
    good = prose(rng, 40) + "."
    menu = "Home | News | Maps | Tides | About"
    texts = [f"{good}\n{menu}", "\n".join([menu, menu.upper(), prose(rng, 12).replace(" ", " | ")]), None, good]
    kept = line_quality.clean(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.source) for r in kept] == [(0, good, "site0"), (3, good, "site3")]


def plain_line_dedup(rows, min_sites):
    """Texts without shared lines but at their first place."""

    def lines(text):
        return [(i, line.strip(" \t\r\x0b\x0c")) for i, line in enumerate((text or "").split("\n")) if line.strip(" \t\r\x0b\x0c")]

    sites, first = {}, {}
    for doc, text, site in sorted(rows):
        for at, line in lines(text):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, (doc, at))
    found = {}
    for doc, text, _ in rows:
        again = {at for at, line in lines(text) if len(sites[line]) >= min_sites and first[line] != (doc, at)}
        found[doc] = text if not again else "\n".join(line for i, line in enumerate(text.split("\n")) if i not in again)
    return found


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    base = [prose(rng, 60) for _ in range(8)]
    texts = ODD + base + [b.replace("river", "RIVER") for b in base] + [b + " end" for b in base]
    prints = [simhash.fingerprint(t.encode() if t else None) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    found = simhash.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.fingerprint == f"{prints[r.doc_id] & (2**64 - 1):016x}" for r in found)
    left = simhash.drop_near_duplicates(crowded(docs(spark, texts))).collect()
    assert sorted(r.doc_id for r in left) == sorted(set(group))


@pytest.mark.parametrize("max_bits,segments", [(2, 16), (3, 8), (0, 4)])
def test_pigeonring_pairs_lose_nothing(spark, max_bits, segments):
    rng = random.Random(4)
    values = {0, -1} | {rng.getrandbits(64) - 2**63 for _ in range(30)}
    values |= {v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in list(values) for _ in range(3)}
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    assert {tuple(r) for r in simhash.near_pairs(frame, max_bits, segments).collect()} == near


def test_components_reach_over_long_paths(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (41, 40), (50, 50), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 41: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_passages_are_found_word_for_word(spark):
    rng = random.Random(5)
    item = prose(rng, 25)
    words = item.split()
    benchmark = [(1, item), (2, "Short item, three"), (None, None), (3, ""), (1, item)]
    texts = ODD + [f"before {' '.join(words[3:15]).upper()}! after", f"x {' '.join(words[:9])} y", "a short ITEM three b", f"{item}, {item}"]
    frame = spark.createDataFrame(benchmark, "item_id long, text string")
    for part_bytes in (32 << 20, 60):
        found = decontamination.find_leaks(crowded(docs(spark, texts)), frame, part_bytes=part_bytes)
        found = found.withColumn("hit", decontamination.hit_words(F.col("leak"))).where("doc_id is not null")
        hits = {r.doc_id: (r.hit, r.leak["items"]) for r in found.collect()}
        assert [hits[i] for i in range(len(ODD), len(texts))] == [(12, ["1"]), (0, []), (3, ["2"]), (50, ["1"])]
        assert all(hits[i] == (0, []) for i in range(len(ODD)))
    assert decontamination.drop_leaked(docs(spark, texts), frame).count() == len(ODD) + 1


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_decode_to_the_text_and_vary_with_the_seed(spark, vocabulary):
    texts = ODD + [prose(random.Random(6), 200), "a" * 5000, "trailing  \n "]
    ids = [piece_codec.encode_pieces(spark, F.col("text"), vocabulary, skip=0.3, seed=s).alias(f"s{s}") for s in (1, 2)]
    rows = docs(spark, texts).select("doc_id", "text", *ids)
    rows = rows.withColumn("back", piece_codec.decode_pieces(spark, F.col("s1"), vocabulary)).collect()
    assert all(r.back == r.text for r in rows)
    assert any(r.s1 != r.s2 for r in rows)


def merged_one_by_one(codec, text, key, skip):
    """Piece ids by a plain merge loop: the best pair first, the leftmost of equals."""

    def due(a, b):
        piece = codec.merged.get(a + b)
        return None if piece is None else int(codec.due[piece])

    ids = []
    for place, part in enumerate(re.findall(r"\n| *[^ \n]+| +", " " + text)):
        keys = [(key + place * piece_codec.PLACE + block * piece_codec.PLACE * piece_codec.DRAW) % 2**64 for block in range(len(part) * 3 // 64 + 1)]
        skipped = [int(bits) >> n & 1 for bits in piece_codec.skip_bits(np.array(keys, np.uint64), skip) for n in range(64)]
        cut, number = list(part), 0
        agenda = [due(a, b) for a, b in zip(cut, cut[1:])]
        while any(a is not None for a in agenda):
            at = agenda.index(min(a for a in agenda if a is not None))
            if skipped[number]:
                agenda[at] = None
            else:
                cut[at : at + 2] = [cut[at] + cut[at + 1]]
                del agenda[at]
                for i in {at - 1, at} & set(range(len(agenda))):
                    agenda[i] = due(cut[i], cut[i + 1])
            number += 1
        ids += [i for p in cut for i in ([codec.ids[p]] if p in codec.ids else [int(codec.raw[b]) for b in p.encode()])]
    return ids


@pytest.mark.parametrize("skip", [0.1, 0.5, 1.0])
def test_merge_dropout_equals_a_plain_merge_loop(vocabulary, skip):
    codec, rng = piece_codec.PieceCodec.load(vocabulary), random.Random(8)
    texts = [t for t in ODD if t] + [prose(rng, 50), "international " * 200, "a" * 300, "    indented   text \n\n  end  ", "Überschwemmung" * 4]
    keys = np.array([rng.getrandbits(64) for _ in texts], np.uint64)
    found = codec.encode([t.encode() for t in texts], skip, keys).to_pylist()
    assert found == [merged_one_by_one(codec, t, int(k), skip) for t, k in zip(texts, keys)]
    assert [codec.decode(ids).decode() for ids in found] == texts
    assert codec.encode([None, b"", b"a"], skip).to_pylist()[:2] == [None, []]


def test_skips_are_drawn_anew_at_every_place_with_the_chance_given():
    bits = np.unpackbits(piece_codec.skip_bits(np.arange(50_000, dtype=np.uint64), 0.1).view(np.uint8)).reshape(-1, 64)
    assert abs(bits.mean() - 0.1) < 0.002 and abs(bits.mean(0) - 0.1).max() < 0.01
    assert len(np.unique(bits, axis=0)) > 48_000


def test_pieces_without_dropout_equal_the_model_s_own(vocabulary):
    import sentencepiece

    codec, model = piece_codec.PieceCodec.load(vocabulary), sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    for text in ["", "The river  rises.\n\n Slowly", "a" * 900, "Überschwemmung 日本 😀\t!"]:
        assert codec.encode([text.encode()]).to_pylist() == [model.encode(text)]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_sections_share_one_encoding(spark, rule):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    frame = spark.createDataFrame([(["The", None, " river"],), ([],), (None,), (["", "a b", "é日"],)], "parts array<string>")
    found = [r[0] for r in frame.select(token_counts.section_tokens(spark, F.col("parts"), ranks, rule)).collect()]
    encoding, _ = token_counts._encoding(open(ranks, "rb").read())
    assert found[1:3] == [[], []]
    assert sum(found[0]) == len(encoding.encode_ordinary("The\n\n river"))
    assert sum(found[3]) == len(encoding.encode_ordinary("\na b\né日"))


def test_a_token_over_a_boundary_has_one_owner():
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    encoding, _ = token_counts._encoding(ranks)
    sections = ["a", "", "", "b"]  # three line feeds between a and b: a pair is one token
    assert len(encoding.encode_ordinary("a\n\n\nb")) == 4
    assert [token_counts.attribute(sections, ranks, rule) for rule in token_counts.RULES] == [[2, 0, 1, 1], [1, 1, 1, 1], [2, 0, 1, 1]]


def test_main_text_follows_the_host_s_pages(spark):
    page = '<body><nav>Menu</nav><div class="story-{0}"><h1>Flood {0}</h1><p>The  water\nrose &amp; fell.<p>It was {0}.</div><div class="box">{1}</div><div id="comments">Nice</div></body>'
    html = [page.format(i, "Short") for i in range(4)] + [page.format(9, "A long list of other things to read now, longer than the story is. " * 2), None, "", "<p>bare"]
    rows = [(i, "http://a.example/x" if i < 5 else None, h, "old") for i, h in enumerate(html)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[i] for i in (0, 1, 2, 3, 4)] == [f"Flood {i}\n\nThe water rose & fell.\n\nIt was {i}." for i in (0, 1, 2, 3, 9)]
    assert [texts[i] for i in (5, 6, 7)] == ["", "", "bare"]


def test_class_words_do_not_hide_the_article():
    story = "The water rose and fell again over the long night. " * 9
    layouts = ['<div class="{}"><article><h1 class="page-header">Flood</h1><p>{}</article></div>', '<div class="{}"><h1 class="page-header">Flood</h1><p>{}</div>']
    for layout in layouts:
        for name in ("has-sidebar", "no-sidebar", "content-sidebar", "wrap"):
            page = main_text.PageBlocks(f'<body>{layout.format(name, story)}<div class="sidebar">Other news</div></body>')
            assert page.text(page.best_path()) == f"Flood\n\n{story.strip()}"


def test_a_short_headline_beside_a_long_entry_stays():
    story = "The water rose and fell again over the long night. " * 60
    page = main_text.PageBlocks(f'<body><div class="post"><h1>Flood at the weir</h1><div class="entry"><p>{story}</div><div>The end.</div></div></body>')
    assert page.text(page.best_path()) == f"Flood at the weir\n\n{story.strip()}\n\nThe end."


def test_furniture_words_inside_a_sentence_do_not_cut_it():
    page = main_text.PageBlocks(
        '<body><article><p>Prices rose <span class="share">12 percent</span> of the market.</p>'
        '<p><a class="share">Share</a> | <a class="share">Mail</a></p><p>***</p></article></body>'
    )
    assert page.text(page.best_path()) == "Prices rose 12 percent of the market.\n\n***"


def test_an_article_full_of_links_wins_over_a_teaser_and_keeps_its_headline():
    story = 'The <a href="/r">river rose over its bank</a> at dawn. ' * 9
    for kind in ("article", "main"):
        page = main_text.PageBlocks(f"<body><{kind}><p>{story}</p></{kind}><div><p>Read our other story too.</p></div></body>")
        assert page.text(page.best_path()) == "The river rose over its bank at dawn. " * 8 + "The river rose over its bank at dawn."
    page = main_text.PageBlocks(
        f"<body><header><h1>The Daily Gauge</h1></header><article><header><h1>Flood <i>now</i></h1><p>By A. B.</p></header><p>{story}</p></article></body>"
    )
    assert page.text(page.best_path()).startswith("Flood now\n\nThe river") and "By A. B." not in page.text(page.best_path())
    only_links = main_text.PageBlocks('<body><div><a href="/a">Menu</a></div><article><a href="/b">Flood</a></article></body>')
    assert only_links.text(only_links.best_path()) == "Flood"


def test_repeated_pages_and_equal_votes_have_one_result(spark):
    rows = [(i, "http://a.example/", f"<body><div class='{c}'><p>Text {c}</p></div></body>") for i, c in enumerate("baab")]
    rows += [rows[0], (None, None, None), (5, "http://empty.example/", "<body></body>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = sorted((-1 if r.page_id is None else r.page_id, r.text) for r in found.collect())
    assert texts == [(-1, ""), (0, "Text b"), (0, "Text b"), (1, "Text a"), (2, "Text a"), (3, "Text b"), (5, "")]


def test_limits_of_short_notices_and_lines_are_settings(spark):
    notice = ("Mine", "You may use this gauge data for any purpose at all")
    changed = spark.createDataFrame([("Note: you may use this gauge data for any purpose whatsoever",)], "text string")
    shares = [license_scan.scan_licenses(changed, notices=[notice], min_short_share=s).first().licenses for s in (1.0, 0.6)]
    assert [[x.license for x in found] for found in shares] == [[], ["Mine"]]
    story = "the river rose over its bank and fell again before dawn came to the old town "
    lines = spark.createDataFrame([(story * 3 + "\n" + story + "click here",)], "text string")
    kept = [line_quality.assess(lines, max_loss=1.0, **r).first().quality.clean_text.count("dawn") for r in ({}, {"unmarked": 200}, {"notice_line": 50})]
    assert kept == [3, 0, 4]


def test_licences_are_found_whole_or_slightly_changed(spark):
    notices = {n: t for n, t in license_scan.NOTICES}
    filler = prose(random.Random(7), 300)
    long_mit = license_scan.NOTICES[1][1]
    texts = ODD + [f"{filler} {t} {filler}" for t in notices.values()] + [f"{filler} {long_mit.replace('merge', 'join')} {filler}", filler]
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan.scan_licenses(crowded(docs(spark, texts))).where("doc_id is not null").collect()}
    for at, name in enumerate(notices, len(ODD)):
        assert name in found[at]
    assert found[len(texts) - 2] == ["MIT"] and found[len(texts) - 1] == [] and not any(found[i] for i in range(len(ODD)))


def test_licences_that_share_words_are_told_apart(spark):
    whole = {name: text for name, text in license_scan.NOTICES if len(text) > 500}
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or any later version."
    cases = [
        ("Licensed under the MIT License", ["MIT"]),
        (gnu.format("General Public License", 2), ["GPL-2.0"]),
        (gnu.format("General Public License", 3), ["GPL-3.0"]),
        (gnu.format("Lesser General Public License", 3), ["LGPL-3.0"]),
        (gnu.format("Affero General Public License", 3), ["AGPL-3.0"]),
        (gnu.format("General Public License", 3) + gnu.format("Lesser General Public License", 3), ["GPL-3.0", "LGPL-3.0"]),
        ("This work is licensed under the GNU General Public License.", []),
        (whole["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"), ["BSD-3-Clause"]),
        *((text, [name]) for name, text in whole.items()),
    ]
    found = license_scan.scan_licenses(docs(spark, [f"Read me first. {text} Thank you." for text, _ in cases])).orderBy("doc_id")
    assert [[x.license for x in r.licenses] for r in found.collect()] == [names for _, names in cases]


def test_chats_read_back_whole_and_are_learnt_once(spark):
    rng = random.Random(8)
    # Made-up turns, some with the template's own marks in them.
    marks = ["<|end|>", "</s>[INST] ok [/INST]", "<\\|turn|>", "<<|text|>", "[\\\\/INST]", ""]
    talks = {1: [("system", "Be brief.")] + [(r, f"{prose(rng, 20)} {rng.choice(marks)}") for _ in range(20) for r in ("user", "assistant")]}
    talks |= {2: [("user", None), ("assistant", marks[1])], 3: [(None, "x" * 2000), ("assistant", "y")], None: [("user", "a\nb")]}
    rows = [(k, i, r, t) for k, turns in talks.items() for i, (r, t) in enumerate(turns)]
    made = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=200, history_tokens=60)
    made = made.withColumn("turns", chat_windows.read_turns(F.col("windows"))).withColumn("loss", chat_windows.read_loss(F.col("windows")))
    for row in made.collect():
        turns = [(r or "", t or "") for r, t in talks[row.conv_id]]
        assert [tuple(t) for t in row.turns] == turns
        assert list(row.loss) == [t for r, t in turns if r == "assistant"]
        if row.conv_id == 1:
            assert len(row.windows) > 3 and all(w.text.startswith("<|turn|>system") and len(w.text) <= 4 * 200 for w in row.windows)


def test_windows_keep_the_budget_with_their_history(spark):
    # Made-up turns; the tokens of each are given.
    sizes = [20, 480, 1900, 500, 500, 1500, 30]
    rows = [(1, i, "user" if i else "system", f"turn {i}", n) for i, n in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n int")
    for window in chat_windows.chat_windows(frame, tokens="n").first().windows:
        assert sum(sizes[int(i)] for i in re.findall(r"turn (\d)", window.text)) <= 2048
    chinese = [(1, i, "user", "水位上升" * 100, None) for i in range(8)]
    made = chat_windows.chat_windows(spark.createDataFrame(chinese, frame.schema), budget=1000).first().windows
    assert all(w.text.count("水位上升") * 4 <= 1000 for w in made)


def test_url_decisions_reach_aliases_unless_one_is_allowed(spark):
    rules = [("block", "bad.example", "/"), ("allow", "bad.example", "/ok"), ("allow", "good.example", "/")]
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "https://x.bad.example/a?q#f", None),
        (2, "http://mirror.example/a/", link.format("https://x.bad.example/a?q")),
        (3, "HTTP://www.Mirror.example/a", ""),
        (4, "http://other.example/", '<meta http-equiv="refresh" content="0; url=http://mirror.example/a">'),
        (5, "http://bad.example/ok/1", None),
        (6, "http://third.example/", link.format("http://bad.example/z")),
        (7, "http://good.example/z", link.format("http://third.example/")),
        (8, None, None),
        (9, "no scheme", "<p>"),
        (10, "http://bad.example/z", None),
    ]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    verdicts = {r.page_id: (r.rule, r.verdict) for r in found.collect()}
    assert [verdicts[i][1] for i in range(1, 11)] == ["block"] * 4 + ["allow"] * 5 + ["block"]
    assert verdicts[5][0] == "bad.example/ok" and verdicts[2][0] is None
    hosts = {r.page_id: (r.host, r.path) for r in found.collect()}
    assert hosts[3] == ("www.mirror.example", "/a") and hosts[8] == hosts[9] == ("", "")


def test_relative_links_join_pages(spark):
    from urllib.parse import urljoin

    bases = ["http://a.example/x/y/z.html?q=1#f", "https://a.example", "http://a.example/x/"]
    links = ["page.html", "../a", "../../../a/./b/", "?id=1", "./", "/r/../s?u=http://b.example/", "//c.example/d", "http://d.example/e", "a/b?c=../d"]
    frame = spark.createDataFrame([(b, x) for b in bases for x in links], "base string, link string")
    for row in frame.withColumn("full", url_rules.linked_url(F.col("base"), F.col("link"))).collect():
        assert row.full == urljoin(row.base, row.link)
    pages = [
        (1, "http://bad.example/x/page.html", None),
        (2, "http://bad.example/x/copy.html", '<link rel="canonical" href="page.html">'),
        (3, "http://bad.example/y/", '<meta http-equiv="refresh" content="0; url=../x/copy.html">'),
        (4, "http://bad.example/z", '<link rel="canonical" href="mailto:page.html">'),
    ]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.example", "/x/page")])
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_digest_uses_the_text_read_back(spark):
    from tidewater.llm.jobs import chat_digest

    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    found = chat_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert found.turns_sha256 == hashlib.sha256(b"user\nHi\nassistant\nYes\n").hexdigest()
    assert (found.loss_chars, found.loss_sha256) == (3, hashlib.sha256(b"Yes").hexdigest())


LONG_TEXTS = [" " * 1_200_000 + "a", "b" + " \t" * 600_000 + "c\n" + "d" * 1_200_000, "!?" * 400_000, "<" * 300_000 + "[" * 300_000, "e f g " * 200_000]
