"""Operators of the corpus subpackage against brute-force versions on small, odd rows."""

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotawise.llm import bpe, licenses, packing, pages, passages, quality, queries, sharding, simhash, token_files, tokens, topk

# Invented filler words.
_WORDS = "sol mar tier lum ven ora pit dul sen kar élan über ñandu 7 42 Q".split()


def _filler(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(_WORDS) + str(pick.randrange(50)) for _ in range(n))


SHARED = _filler(1, 90)
# The long notice of each license.
OPENINGS = {label: words for label, words in licenses.NOTICES if len(words.split()) > 10}
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    _filler(2, 200),
    _filler(2, 200),
    _filler(3, 80) + "\n" + SHARED + "\n" + _filler(4, 80),
    SHARED + _filler(5, 60),
    "ab " * 700,
    "x" * 1500,
    _filler(6, 5000),
    "Released under the MIT License. mit   license; GNU General Public License!",
    "same line\nsame line\nsame line\n# | * |",
    "<|endoftext|> it's 12,5 x   y\r\n\n ź \x1c q",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own, to show that they don't clash.
    rows = [(i, t, "a", 1, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int, spans string")


@pytest.fixture(scope="module")
def definition():
    return lambda name: tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_measures(docs):
    got = _by_id(quality.quality_ledger(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall("[^ \t-\r]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == want, i
        assert bool(r.failed_rules & 1) == (len(words) < 50)


def test_ablation_counts_what_one_rule_rejects(docs):
    ledger = quality.quality_ledger(docs)
    bits = [r.failed_rules & quality.BASE.mask for r in ledger.collect()]
    got = {r.rule: (r.failed, r.only_rejected_by) for r in quality.ablation(ledger, quality.BASE).collect()}
    assert got == {
        "few_words": (sum(b & 1 > 0 for b in bits), bits.count(1)),
        "repeated_words": (sum(b & 2 > 0 for b in bits), bits.count(2)),
    }


def test_license_places_and_long_notices(docs, spark):
    got = _by_id(licenses.scan_licenses(docs))
    assert len(got) == len(TEXTS)
    r = got[11]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (11, 3, 3, 8, "gpl,mit")
    assert (got[0].n_words, got[0].labels, got[0].score, got[0].first_word) == (0, "", 0.0, None)
    # U+0085 is a word of its own; only ASCII marks are breaks.
    odd = spark.createDataFrame([(1, " .a \x85"), (2, "mit license" + " " * 300_000 + "b")], "doc_id long, text string")
    assert {i: (r.n_words, r.labels) for i, r in _by_id(licenses.scan_licenses(odd)).items()} == {1: (2, ""), 2: (3, "mit")}
    # A notice with two words put in still counts.
    notice = OPENINGS["mit"].replace("any person", "any other kind person")
    one = spark.createDataFrame([(1, notice)], "doc_id long, text string")
    assert licenses.scan_licenses(one).first().labels == "mit"


def test_license_spans_are_verified(spark):
    texts = {
        "Licensed CC BY-NC 4.0": "cc-by-nc",
        "cc by-sa, CC-BY": "cc-by,cc-by-sa",
        "the license " * 8: "",
        "the license " * 8 + OPENINGS["apache"]: "apache",
        OPENINGS["gpl"]: "gpl",
        OPENINGS["mit"].replace("granted", "granted, BSD license,"): "bsd,mit",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(licenses.scan_licenses(df))
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())
    assert (got[4].n_base, got[4].base_labels) == (1, "gpl")


def test_licenses_by_their_names(spark):
    """Each name gives its own label, never a more permissive one that it contains."""
    named = {
        "CC BY-ND 4.0": "cc-by-nd",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "CC BY-NC-ND": "cc-by-nc-nd",
        "CC BY 4.0": "cc-by",
        "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
        "CC0 1.0 Universal": "cc0",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-3.0-only": "gpl",
        "SPDX-License-Identifier: ISC": "isc",
        "the ISC License": "isc",
        "3-clause BSD": "bsd",
        "BSD-2-Clause": "bsd",
        "MPL-2.0": "mpl",
        "a license by Apache, version 2 of 0": "",
    }
    rows = spark.createDataFrame([(i, f"Text under {t}, see there.") for i, t in enumerate(named)], "doc_id long, text string")
    got = _by_id(licenses.scan_licenses(rows))
    assert {t: got[i].labels for i, t in enumerate(named)} == named
    assert all(r.n_base == 0 and r.base_labels == "" for r in got.values())


def test_simhash_groups_match_all_pairs(docs):
    got = _by_id(simhash.simhash_groups(docs))
    prints = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints
    }


def test_masks_cover_every_pair_within_the_radius():
    pick = random.Random(3)
    masks = simhash.covering_masks(3)
    for _ in range(3000):
        differing = sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3)))
        assert any(differing & m == 0 for m in masks)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    prints = spark.createDataFrame([(1 << b,) for b in range(40)] + [(-1,)], "print long")
    links = simhash.near_links(prints, 3)
    groups = simhash.connected_components(links).groupBy("root").count().collect()
    assert [r["count"] for r in groups] == [40]


@pytest.mark.parametrize("length", [64, 400])
def test_repeated_spans_match_all_windows(docs, length):
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    found = passages.repeated_spans(docs, length)
    got = _by_id(found.select("doc_id", "spans", passages.without_spans(F.col("text"), F.col("spans")).alias("kept")))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g), i
        assert len(got[i].spans) == len(re.findall(b"\1+", bytes(gone)))


def test_cut_repeats_keeps_columns_and_other_texts(docs):
    got = _by_id(passages.cut_repeats(docs, 400))
    assert got[0].text is None and got[10].text == TEXTS[10] and got[5].text == ""
    assert got[4].asDict().keys() == set(docs.columns) and got[4].spans is None


def test_shared_passages_of_short_words_are_cut(spark):
    passage = " ".join(f"{i:02d}" for i in range(51))
    fifty = " ".join(f"x{i:02d}" for i in range(50))
    rows = [(i, f"{_filler(30 + i, 9)} {passage} {_filler(40 + i, 9)} {fifty} {_filler(50 + i, 9)}") for i in range(2)]
    got = _by_id(corpus_pipeline.shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), ""))
    assert {i: r.text for i, r in got.items()} == {i: t.replace(passage, "") for i, t in rows}


def test_repeated_words_match_all_windows(spark):
    """Repeated passages of 20 to 80 words, some inside, across or beside longer ones."""
    pick, length, words = random.Random(70), 400, 51
    source = _filler(71, 400).split()
    texts = []
    for i in range(24):
        parts = []
        for k in range(4):
            at = pick.randrange(300)
            parts += [_filler(1000 + 10 * i + k, pick.randrange(1, 30)), " ".join(source[at : at + pick.randrange(20, 81)])]
        texts.append(" ".join(parts))
    data = [t.encode() for t in texts]
    bounds = [[m.span() for m in re.finditer(rb"[^ \t-\r]+", d)] for d in data]
    windows = [[(b[k][0], b[k + words - 1][1]) for k in range(len(b) - words + 1)] for b in bounds]
    windows = [w + [(k, k + length) for k in range(len(d) - length + 1)] for w, d in zip(windows, data)]
    count = Counter(d[a:b] for d, w in zip(data, windows) for a, b in w)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(passages.repeated_spans(rows, length, words=words))
    plain = _by_id(passages.repeated_spans(rows, length))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for a, b in windows[i]:
            if count[d[a:b]] > 1:
                gone[a:b] = b"\1" * (b - a)
        assert [(r.start, r.end) for r in got[i].passages] == [m.span() for m in re.finditer(b"\1+", gone)]
        assert got[i].spans == plain[i].spans
    assert any(r.passages != r.spans for r in got.values()) and any(r.spans for r in got.values())


def test_text_left_lacks_passages_of_over_fifty_words(spark, tmp_path):
    """A shared passage of 55 words goes from the text, though it is shorter than 400 bytes."""
    passage = " ".join(f"w{i:03d}" for i in range(55))
    texts = [f"{_filler(81 + i, 40)} {passage} {_filler(91 + i, 40)}" for i in range(2)] + [_filler(99, 90), None]
    assert len(passage.encode()) < 400
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = _by_id(queries.repeated_passages(spark, str(tmp_path)))
    assert [got[i].text for i in range(4)] == [t.replace(passage, "") if t else "" for t in texts]
    for i, text in enumerate(texts):
        whole = (text or "").encode()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(whole), 0, 0)
        assert got[i].kept_sha256 == hashlib.sha256(whole).hexdigest()


def test_long_texts_are_read_in_blocks(spark):
    """Passages across a block's edge, of 600 bytes and of 51 short words, are found in a long text."""
    edge, length = passages.BLOCK, 400
    long = _filler(60, 60_000)
    short = " ".join(f"{i:02d}" for i in range(51))
    assert len(long.encode()) > 2 * edge + 1000
    parts = [long.encode()[: edge - 70].decode("utf-8", "ignore"), f" {short} "]
    body = "".join(parts) + long[len(parts[0]) :]
    second = body.encode()[2 * edge - 300 : 2 * edge + 300].decode("utf-8", "ignore")
    texts = [body, f"{_filler(61, 30)} {short} {_filler(62, 30)}", _filler(63, 40) + second + _filler(64, 40)]
    data = [t.encode() for t in texts]
    windows = Counter(hash(d[k : k + length]) for d in data for k in range(len(d) - length + 1))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(passages.repeated_spans(rows, length))
    for i, d in enumerate(data):
        found = [k for k in range(len(d) - length + 1) if windows[hash(d[k : k + length])] > 1]
        want = [(found[0], found[-1] + length)] if found else []
        assert [(r.start, r.end) for r in got[i].spans] == want
    cut = _by_id(passages.cut_repeats(rows, length, words=51))
    assert [cut[i].text for i in range(3)] == [t.replace(short, "").replace(second, "") for t in texts]


def test_shards_are_gapless_and_move_only_to_the_new_one(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = sharding.shard_records(rows, [1.0, 1.0, 2.0], grown_by=1.0).collect()
    by = Counter(r.shard for r in got)
    assert by[2] > by[0] and by[2] > by[1]
    for shard, n in by.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {3}
    assert {(r.size, r.text_crc32) for r in got} == {(3, zlib.crc32("é".encode()))}


def test_packing_keeps_every_token_in_place(docs, definition):
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    got = packing.pack_documents(docs, definition("word_bpe_49k.json"), 0, capacity=256).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(TEXTS)}
    places = {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) and r.start == 256 * r.piece
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = sum(map(len, ids.values()))
    assert sum(r.length for r in got) == total and len(places) <= -(-total // 256) + 1
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_token_files_round_trip(docs, definition):
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    folder = token_files.write_tokens(docs, definition("word_bpe_49k.json"), 2)
    # Another session has nothing but the folder.
    got = sorted(tuple(r) for r in token_files.read_tokens(docs.sparkSession.newSession(), folder).collect())
    start, want = 0, []
    for i, t in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want


def test_number_coding_of_all_lengths():
    values = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], dtype=np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.encode_numbers(values[:n])
        assert token_files.decode_numbers(control, data, n).tolist() == values[:n].tolist()


def test_byte_pairs_match_the_library(docs, definition):
    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    got = _by_id(bpe.round_trip(docs, definition("byte_bpe_50k.json")))
    for i, t in enumerate(TEXTS):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        want = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (len(ids), *want), i


def test_main_text_of_a_page():
    # An invented page with the usual parts around its text.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><a href=x>Home</a></nav><div class="cookie-banner">We use cookies</div><article><h1>Big  &amp; small</h1>
    <p>A first paragraph with <b>some</b>\n words.<p>Short.<script>var a = "<p>no</p>"</script>
    <div class="ad-slot">Buy</div><section id="comments"><p>Nice post, I liked it a lot.</p></section></article>
    <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert pages.main_text(page) == "Big & small\nA first paragraph with some words.\nShort."
    assert [pages.main_text(x) for x in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


def test_topics_in_names_keep_the_text():
    # An invented article whose classes and ids are made from its topics.
    page = """<body><article class="post category-cookies tag-newsletter"><h1>Cookies</h1><p>Some text about baking.</p>
    <section id="related-work"><h2 id="creating-a-widget">Widgets</h2><p>More text.</p></section>
    <section id="navigation"><h2 id="comments">Comments</h2><pre><span class="comment"># code</span></pre></section>
    <div class="notice">Mind the oven.</div><div class="ad-slot">Buy</div><div class="related-posts">Read on</div>
    <div id="comments" class="comments-area">Nice</div></article></body>"""
    want = "Cookies\nSome text about baking.\nWidgets\nMore text.\nComments\n# code\nMind the oven."
    assert pages.main_text(page) == want
    divs = '<div class="post tag-newsletter"><h1>Letters</h1><p>Some text.</p></div><div class="site-footer">Us</div>'
    assert pages.main_text(divs) == "Letters\nSome text."


def test_long_paragraphs_do_not_hide_the_others():
    # Invented pages built from div elements, with one paragraph far longer than the rest.
    long, short = "long " * 400, [f"{i} " + "short " * 16 for i in range(12)]
    want = "\n".join(" ".join(x.split()) for x in ["Title", long, *short, "End."])
    around = '<body><div><a href="/">Home</a></div><div>Welcome</div>{}<div>Printed on paper</div></body>'
    for start, end in (("", ""), ("<div>", "</div>"), ("<div><div>", "</div></div>")):
        rest = "".join(f"{start}<p>{x}</p>{end}" for x in short)
        text = f"<div>{start}<h1>Title</h1><p>{long}</p>{end}{rest}<p>End.</p></div>"
        assert pages.main_text(around.format(text)) == want
    quote = f"<div><p>a</p><p>b</p><p>c</p><p>d</p><blockquote>{long}</blockquote><p>e</p><p>f</p><p>g</p><p>h</p></div>"
    assert pages.main_text(around.format(quote)).replace("\n", "") == "abcd" + long.strip() + "efgh"


def test_forms_around_the_text():
    # Invented pages inside one form, as some web frameworks write them, and forms to fill in.
    fields = '<div><input type="hidden" name="state"></div><label>Search</label><input><button>Go</button>'
    text = "<h1>Title</h1><p>A first paragraph.</p><p>A second one.</p>"
    want = "Title\nA first paragraph.\nA second one."
    for whole in (f"<article>{text}</article>", f"<main>{text}</main>", f"<div>{text}</div>", text):
        assert pages.main_text(f'<body><form id="form1">{fields}{whole}</form></body>') == want
    letter = "<form><h3>News by mail</h3><p>Leave your address.</p><p>Name <input></p><p>Mail <input></p></form>"
    assert pages.main_text(f"<body><article>{text}{letter}</article></body>") == want
    assert pages.main_text(f"<body><div>{text}</div><form>Name <input></form></body>") == want


def test_top_k_matches_a_full_sort(spark):
    pick = np.random.default_rng(5)
    rows = [(i, [int(x) for x in pick.integers(-3, 4, 5)]) for i in range(300)]
    rows += [(1000 + i, [1, 1, 1, 1, 1]) for i in range(50)] + [(2000, None), (2020, [1, None]), (None, [1]), (2040, [])]
    df = spark.createDataFrame(rows, "id long, v array<int>")
    got = {tuple(r) for r in topk.top_k(df, F.col("id") % 20 == 0, 7, "id", "v").collect()}
    good = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    want = set()
    for q, v in good:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)[:7]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert got == want


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(0, [2]), (1, [3])], "id long, v array<int>")
    assert [tuple(r) for r in topk.top_k(df, F.col("id") == 0, 20, "id", "v").collect()] == [(0, 1, 1, 6)]


def test_empty_tables(docs, definition):
    none = docs.where("false")
    word = definition("word_bpe_49k.json")
    folder = token_files.write_tokens(none, word, 2)
    for df in (
        quality.quality_ledger(none),
        licenses.scan_licenses(none),
        simhash.simhash_groups(none),
        passages.cut_repeats(none, 400),
        sharding.shard_records(none, [1.0]),
        packing.pack_documents(none, word, 0),
        token_files.read_tokens(docs.sparkSession, folder),
        bpe.round_trip(none, definition("byte_bpe_50k.json")),
        pages.extract_pages(none, "text"),
        topk.top_k(none.select("doc_id", F.array("doc_id").alias("v")), F.lit(True), 3, "doc_id", "v"),
    ):
        assert df.count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    texts = [_filler(20 + i, 60) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (9, texts[3]), (7, None), (8, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, df, "").collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in df.collect()[:4] + df.collect()[6:7])


def test_pipeline_stages_keep_the_columns(docs, spark):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    # Copies leave one document; texts of few or repeated words are gone.
    assert ids == {4, 6, 7, 10}
    assert corpus_pipeline.STAGES[-1][1](spark, kept, "").select("doc_id").distinct().count() == 4


def test_ids_of_unicode_words_before_marks(definition):
    """Random letters of many scripts, and capitals whose lower case is more than a letter."""
    text = definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(text)
    pick = random.Random(8)
    letters = [chr(c) for c in range(0x41, 0x2FFF) if chr(c).isalpha()] + ["İ"] * 300
    words = ["TARİHİ.", "İ,"] + ["".join(pick.choices(letters, k=pick.randrange(1, 7))) + pick.choice(["", ".", ",", "!"]) for _ in range(20000)]
    texts = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    for found, body in zip(tokens.WordEncoder(text).encode(texts), texts):
        assert found.tolist() == tokenizer.encode(body, add_special_tokens=False).ids, body


def test_new_words_share_their_letters(definition):
    # Made-up words: Latin ones in any case, other letters, and letters with marks behind them.
    text = "Blorfen blorfen,*** ÉLOUÇ!? élouç' blorfen's ΣΑΣ.. Ǆun) snake_case_ <|endoftext|>"
    whole = definition("word_bpe_49k.json")
    encoder = tokens.WordEncoder(whole)
    (found,) = encoder.encode([text])
    assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    # Looked up once by their letters, whatever the case and the marks.
    assert {"blorfen", "élouç", ",***", "!?"} <= encoder.words.keys()
    # Rules that may change letters are kept for all words.
    rules = json.loads(whole)
    rules["normalizer"]["normalizers"].append({"type": "Replace", "pattern": {"String": "f"}, "content": "v"})
    changed = tokens.WordEncoder(json.dumps(rules))
    (found,) = changed.encode([text])
    assert found.tolist() == changed.tokenizer.encode(text, add_special_tokens=False).ids
