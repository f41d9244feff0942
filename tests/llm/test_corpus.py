"""Corpus operators against plain versions of what they compute, on small tables with odd rows."""

import random
import time
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from strata.llm.binary_search import nearest_codes, sign_codes
from strata.llm.bpe import byte_pairs, default_vocabulary, encode_texts
from strata.llm.components import connected_components
from strata.llm.html_text import Region, extract_text, main_text, match_trees, with_host_page
from strata.llm.language_id import identify_languages, language_samples, suffix_automaton
from strata.llm.license_scan import TemplateIndex, scan_licenses, winnow
from strata.llm.license_texts import REQUIRED, TEMPLATES
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.packing import pack_documents, packing_plan
from strata.llm.simhash import BkTree, near_duplicates
from strata.llm.spot_signatures import compare_with_edits
from strata.llm.substring_dedup import _part, drop_repeated_passages
from strata.llm.token_ids import token_ids
from strata.llm.words import FOLDED, find_words, run_hashes
from strata.session import shared_dir

WORDS = [f"w{i}" for i in range(400)]


def made_up_texts() -> list[str | None]:
    """Invented texts: odd ones, and random ones with copies, near copies and shared passages."""
    pick = random.Random(7)
    run = lambda n: " ".join(pick.choices(WORDS, k=n))
    passage, line = run(30), "A line that  many documents share."
    texts = [None, "", " \n\t ", "one", "Ünïcödé  \x1cx<|endoftext|> y", "the " * 900, run(4000) + "\n" + passage]
    for i in range(60):
        body = run(pick.randint(1, 120))
        texts += [body + "\n" + (line.upper() if i % 2 else f"\t{line} ")] if i % 3 else [f"{body} {passage} {run(5)}\n\nend"]
    return texts + texts[10:16] + [x.replace("w1 ", "v1 ") for x in texts[10:20]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # further columns with names that the operators use themselves
    rows = [(3 * i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_shared_lines(docs, nothing, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(3 * i)
    for r in drop_shared_lines(docs).collect():
        lines = (texts[r.row.doc_id // 3] or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.row.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept) == (len(lines), len(lines) - len(left), "\n".join(left))
    assert drop_shared_lines(nothing).count() == 0


def test_repeated_ids_are_one_document(spark):
    line = "a line of more than twenty characters"
    out = drop_shared_lines(spark.createDataFrame([(1, line), (1, line + "\nx"), (None, line), (2, line)], "doc_id long, text string"))
    assert sorted((r.row.doc_id or 0, r.kept) for r in out.collect()) == [(0, ""), (1, ""), (1, "x"), (2, line)]
    passage = " ".join(WORDS[:25])
    rows = [(1, passage), (1, passage), (None, passage), (5, passage + " end")]
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id or 0, r.kept) for r in out) == [(0, passage), (1, ""), (1, ""), (5, "end")]


def test_repeated_passages(docs, nothing, texts):
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        wanted[3 * i] = (len(words), len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered).decode())
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()} == wanted
    assert drop_repeated_passages(nothing).count() == 0


def test_components(spark):
    pick = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(pick.randrange(90), pick.randrange(90)) for _ in range(60)] + [(None, 1), (95, 95)]
    group = {i: {i} for i in range(200)}
    for a, b in edges:
        if a is not None and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    shared_dir(spark)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: min(group[i]) for a, b in edges if a is not None and a != b for i in (a, b)}


def test_near_duplicates(docs, nothing, texts):
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(prints)))
    for _ in root:
        root = [min(root[j] for j, other in enumerate(prints) if (one ^ other).bit_count() <= 2) for one in prints]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {3 * i: (prints[i], 3 * root[i]) for i in range(len(prints))}
    assert len(set(root)) < len(root) - 5
    assert near_duplicates(nothing).count() == 0


def test_bk_tree_finds_all_within_the_radius():
    pick, tree = random.Random(1), BkTree()
    values = list({pick.getrandbits(12) for _ in range(500)})
    for value in values:
        tree.add(value)
    for value in range(0, 4096, 97):
        assert {tree.values[i] for i in tree.near(value, 2)} == {v for v in values if (v ^ value).bit_count() <= 2}


def test_token_ids_are_those_of_the_library(docs, nothing, texts):
    known = Tokenizer.from_file(default_vocabulary())
    for r in encode_texts(docs.select("doc_id", "text"), default_vocabulary()).collect():
        ids = known.encode(texts[r.row.doc_id // 3] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert encode_texts(nothing, default_vocabulary()).count() == 0


def test_token_ids_of_random_characters():
    known, own, pick = Tokenizer.from_file(default_vocabulary()), byte_pairs(default_vocabulary()), random.Random(5)
    parts = [*" \n\t\r ab'sé漢 　\x1c\x85​.!1²Ⅷ😀\x00<|>", "  ", "'ll", "the ", " token", "\r\n", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(3000)] + ["a" * 3000, " " * 500]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, repr(text)
        assert token_ids(default_vocabulary()).encode(text) == ids, repr(text)


def test_token_ids_of_very_long_white_space():
    ids = token_ids(default_vocabulary()).encode("a" + " " * 1_000_000 + "b")
    assert ids == byte_pairs(default_vocabulary()).encode(["a" + " " * 1_000_000 + "b"])[0]
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(default_vocabulary()).encode("a" + " " * 1_000_000 + "b", add_special_tokens=False).ids


def test_packing(docs, nothing, texts):
    ids = {3 * i: own + b"\x02\0\0\0" for i, own in enumerate(byte_pairs(default_vocabulary()).encode([x or "" for x in texts]))}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, default_vocabulary(), size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == ids.keys()
    for doc_id, own in pieces.items():
        at = 0
        for number, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (r.length == 256 or not number)
            at += r.length
            assert r.ids_crc32 == crc32(ids[doc_id][4 * r.start : 4 * at])
        assert 4 * at == len(ids[doc_id]) and len(own) == -(-at // 256)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack_documents(nothing, default_vocabulary()).count() == 0


@pytest.mark.parametrize("count", [0, 1, 50, 30_000])
def test_packing_plan_places_every_piece_with_little_waste(count):
    lengths = np.clip(np.random.default_rng(2).lognormal(5, 1, count).astype(int), 1, 512)
    counts = np.bincount(lengths, minlength=513)
    runs, sequences = packing_plan(counts, 512)
    placed, filled = np.zeros(513, int), np.zeros(sequences, int)
    for run in runs:
        placed[run.length] += run.count
        filled[run.sequence : run.sequence + run.count] += run.length
    assert (placed == counts).all() and (filled <= 512).all()
    assert sequences <= 1.01 * lengths.sum() / 512 + 2


def test_fingerprints_and_edits(docs, nothing, texts):
    found = {r.doc_id // 3: r for r in compare_with_edits(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(x or "" for x in texts):
        quarter, after = len(text) // 4, texts[(i + 1) % len(texts)] or ""
        assert (found[i].n_chars, found[i].edited) == (len(text), text[: len(text) - quarter] + after[:quarter])
    same = defaultdict(set)
    for i, text in enumerate(texts):
        same[text or ""].add(found[i].fingerprint)
    assert all(len(x) == 1 for x in same.values())
    long = [r for r in found.values() if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > 0.4 > 0.1 > np.mean([r.near_next for r in long])
    assert compare_with_edits(nothing).count() == 0


def test_fingerprints_of_long_texts_are_whole(spark):
    pick = random.Random(9)
    first, second = (" the ".join(pick.choices(WORDS, k=5000)) for _ in range(2))
    rows = [(1, first), (2, first + " the " + second), (3, "the w1 w2 " + second)]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    sets = []
    for r in found:
        count, digits = r.fingerprint.split(":")
        sets.append({digits[i : i + 8] for i in range(0, len(digits), 8)})
        assert len(sets[-1]) == int(count) > 1000
    for r, one, other in zip(found, sets, sets[1:] + sets[:1], strict=True):
        assert r.near_next == len(one & other) / len(one | other) > 0
    assert 0 < found[2].near_next < 0.05


def test_nearest_codes(spark):
    rows = np.random.default_rng(4).normal(size=(300, 32)).round(3)
    rows[50:70] = rows[49]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)] + [(900, None), (901, [])], "vec_id long, embedding array<double>")
    codes = sign_codes(table)
    bits = rows > 0
    found = defaultdict(list)
    for r in nearest_codes(codes, codes.where("vec_id % 50 = 0"), k=12, block_rows=90, block_queries=4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.vec_id))
    assert found == {q: sorted(zip((bits != bits[q]).sum(axis=1).tolist(), range(300), strict=True))[:12] for q in range(0, 300, 50)}
    assert nearest_codes(codes.where("false"), codes).count() == 0


def test_license_notices(spark, nothing):
    whole = TEMPLATES["MIT-text"].replace("\n", " ")
    changed = whole.replace("without limitation", "without any limit").upper()
    rows = [(1, f"Some text. {whole} More."), (2, changed), (3, None), (4, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."), (5, "The license of this place expired.")]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start_byte").collect()
    assert [(r.doc_id, r.license) for r in out] == [(1, "MIT-text"), (2, "MIT-text"), (4, "CC-BY-NC-4.0"), (4, "Apache-2.0")]
    assert out[0].coverage == 1 and 0.9 < out[1].coverage < 1
    assert all(rows[r.doc_id - 1][1].encode()[r.start_byte : r.end_byte].decode() == r.passage for r in out)
    assert scan_licenses(nothing).count() == 0


def found_licenses(text):
    index, words = TemplateIndex(TEMPLATES, REQUIRED), find_words(pa.array([text]), FOLDED).hash
    return [m.template for m in index.matches(words, winnow(words), 0.8)]


def test_related_licenses_are_told_apart():
    gpl = TEMPLATES["GPL-text"]
    for told, name in {"Affero": "AGPL-3.0-text", "Lesser": "LGPL-3.0-text"}.items():
        assert found_licenses(gpl.replace("GNU General", f"GNU {told} General")) == [name]
    assert found_licenses(gpl.replace("version 3", "version 2")) == ["GPL-2.0-text"]
    assert found_licenses("Licensed under CC BY 3.0.") == ["CC-BY-3.0"]
    assert found_licenses("Licensed under CC BY-ND 4.0.") == ["CC-BY-ND-4.0"]
    assert found_licenses("Licensed under CC BY 9.0.") == []


def test_every_license_template_finds_itself():
    assert {name: found_licenses(f"Some words. {text} More words.") for name, text in TEMPLATES.items()} == {name: [name] for name in TEMPLATES}


@pytest.mark.parametrize("name", ["MIT", "Apache-2.0", "CC-BY-4.0"])
def test_equal_notices_in_a_row(name):
    assert found_licenses("\n".join([TEMPLATES[name]] * 7)) == [name] * 7


PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="x1">Call us today for an offer</div><div class="cookie-notice">We use cookies</div><form><p>Mail</p></form>
<div id=main><h1>{0} &amp; more</h1><p>First <b>bold</b>
line {0}<br>goes on.<p>Second &lt;{0}&gt; paragraph<script>x("</p>")</script><ul><li>one {0}<li>two {0}</ul></div>
<div class="comments"><p>Nice post</p></div><!-- <p>hidden</p> --><footer>End</footer>"""


def test_page_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(name)) for i, name in enumerate(["alpha", "beta", "gamma"])] + [(7, None, "<p>x"), (8, "b", None), (9, "http://c.example", "")]
    found = {r.row.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "beta & more\n\nFirst bold line beta goes on.\n\nSecond <beta> paragraph\n\none beta\n\ntwo beta"
    assert (found[7], found[8], found[9]) == ("x", "", "")
    assert main_text("<div>" * 300 + "deep") == "deep"


@pytest.mark.parametrize("length", [1, 400])
def test_page_text_is_whole_at_any_length(length):
    inner = "<ul>" + "<li>item {0}" * length + "</ul>"
    items = ["item b"] * length
    for form in ("<article><h1>{0}</h1><p>intro {0}</p>" + inner + "</article>", "<h1>{0}</h1><p>intro {0}</p><section>" + inner + "</section>"):
        assert main_text(form.format("b"), form.format("a")).split("\n\n") == ["b", "intro b", *items]


@pytest.mark.parametrize("around", [
    '<body class="single right-sidebar">{}</body>', '<div id="content" class="no-sidebar">{}</div>', '<body class="comments-open">{}</body>',
    "<form action=/>{}</form>", '<article class="social widget">{}</article>', '<div class="search"><main>{}</main></div>',
])
def test_page_text_in_elements_named_like_asides(around):
    page = around.format('<h1>{0}</h1><p>Text of {0}.</p><div class="sidebar">Old {0}</div><form>Mail</form>')
    assert main_text(page.format("b"), page.format("a")) == main_text(page.format("b")) == "b\n\nText of b."


def test_page_text_without_template():
    page = "<body><h1>{0}</h1><p>Text of {0}.</p><div>Call us today for an offer</div></body>"
    a, b, c = map(page.format, "abc")
    assert main_text(b, a) == main_text(b, a, c) == "b\n\nText of b."
    # an article that another page has too is no template
    assert main_text(b, b, c) == "b\n\nText of b."
    copied = "<div>Seen {} times</div><main><h1>b</h1><p>Text of b.</p></main>"
    assert main_text(copied.format(5), copied.format(7)) == "Seen 5 times\n\nb\n\nText of b."


def test_asides_are_left_out_at_any_size():
    # invented pages with far more comments or menu entries than text
    comments = "<article><h1>T</h1><p>short {0}</p></article><section id=comments>" + "<article class=comment><p>comment {0}</p></article>" * 60 + "</section>"
    menu = "<h1>T</h1><p>short {0}</p><div class=menu>" + "<a>entry {0}</a>" * 60 + "</div>"
    assert main_text(comments.format(1), comments.format(2)) == main_text(comments.format(1)) == "T\n\nshort 1"
    assert main_text(menu.format(1)) == "T\n\nshort 1"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_shared_headings_of_a_text_stay(tag):
    page = f"<{tag}><h1>T {{0}}</h1><p>a {{0}}</p><h2>Summary</h2><p>b {{0}}</p></{tag}>"
    assert main_text(page.format(1), page.format(2)) == "T 1\n\na 1\n\nSummary\n\nb 1"


def test_deep_and_long_pages():
    for inner in ("<div>", "<b>", "<li>", "<ul><li>"):
        assert main_text("<p>x" + inner * 100_000 + "deep").split() in (["x", "deep"], ["xdeep"])
    assert main_text("<div>" * 50_000 + "a<p>b</p>c" + "</div>" * 50_000 + "d") == "a\n\nb\n\nc\n\nd"
    page = "".join(f"<section><h2>Summary</h2><p>text {{0}} {i}</p></section>" for i in range(8000))
    start = time.process_time()
    assert main_text(page.format("a"), page.format("b")).count("Summary") == 7999
    assert time.process_time() - start < 20


def test_matching_equals_a_plain_search():
    pick = random.Random(8)

    def tree(depth):
        if not depth or pick.random() < 0.4:
            return Region(pick.choice("pq"), pick.choice("xyz"), [], [])
        return Region(pick.choice("dd"), "", [], [tree(depth - 1) for _ in range(pick.randint(1, 4))])

    def plain(a, b):
        if a.label != b.label or a.text != b.text:
            return 0
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children, 1):
            for j, y in enumerate(b.children, 1):
                best[i][j] = max(best[i - 1][j - 1] + plain(x, y), best[i - 1][j], best[i][j - 1])
        return best[-1][-1] + 1

    for _ in range(300):
        a, b = tree(3), tree(3)
        size, pairs = match_trees(a, b)
        assert size == plain(a, b) and all(x.text == y.text for x, y in pairs)


def test_pages_of_hosts_of_any_size(spark):
    # one host with most pages, many with two, pages without a host, repeated rows and clashing names
    page = "<h1>{0}</h1><p>Text of {0}.</p><div>Call us</div>"
    rows = [(i, f"http://big.example/{i}", page.format(i), "r") for i in range(300)]
    rows += [(1000 + i, f"http://h{i // 2}.example/", page.format(i), "r") for i in range(100)]
    rows += [(2000, None, page.format("n"), "r"), (None, "http://big.example/", page.format("n"), "r"), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, `row.text` string")
    joined = with_host_page(table, pages_per_copy=50)
    assert joined.count() == len(rows) and joined.where("first is null and last is null").count() == 1
    texts = [r.text for r in extract_text(table).collect()]
    assert len(texts) == len(rows) and sum("Call us" in t for t in texts) == 1
    assert extract_text(table.where("false")).count() == 0


def test_suffix_automaton_accepts_just_the_parts():
    data = b"abcabxabcd"
    edges = suffix_automaton(data)

    def accepts(part: bytes) -> bool:
        at = 0
        for symbol in part:
            if symbol not in edges[at]:
                return False
            at = edges[at][symbol]
        return True

    parts = {data[a:b] for a in range(len(data)) for b in range(a, len(data) + 1)}
    assert all(map(accepts, parts))
    assert not any(accepts(x + bytes([c])) for x in parts for c in b"abcdx" if x + bytes([c]) not in parts)


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    samples = language_samples(docs.where(~test), passages=100)
    found = identify_languages(docs.where(test).select("lang", "text"), samples).select("row.lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ..",), ("É",)], "text string").withColumn("id", F.lit(1))
    assert [r.lang_pred for r in identify_languages(odd, samples).collect()][:3] == ["und"] * 3
    assert identify_languages(odd, ()).where("lang_pred <> 'und'").count() == 0
    assert language_samples(docs.where("false")) == ()


def test_every_character_is_split_as_by_the_library():
    library, ours = Tokenizer.from_file(default_vocabulary()), byte_pairs(default_vocabulary())
    library.no_truncation()
    library.no_padding()
    # each character stands between letters, digits and signs once
    letters = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x32000))]
    texts = ["".join(f"a{c}1{c}. {c}" for c in letters[at : at + 2000]) for at in range(0, len(letters), 2000)]
    wrong = [i for i, (text, ids) in enumerate(zip(texts, ours.encode(texts), strict=True))
             if np.frombuffer(ids, "<u4").tolist() != library.encode(text, add_special_tokens=False).ids]
    assert not wrong


def test_long_words_have_the_ids_of_the_library():
    pick = random.Random(9)
    library, ours = Tokenizer.from_file(default_vocabulary()), byte_pairs(default_vocabulary())
    library.no_truncation()
    library.no_padding()
    words = ["a" * n for n in (1025, 1026, 3001)] + ["".join(pick.choices("aaabcdehinorst", k=n)) for n in (1100, 5000, 40_000)] + ["é" * 1500]
    for word, ids in zip(words, ours.encode(words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    start = time.process_time()
    ours.encode(["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))])
    assert time.process_time() - start < 60


def test_number_signs_are_no_language(spark):
    docs = spark.createDataFrame([("½ ² ①",), ("die",)], "text string").withColumn("a.b", F.lit(1))
    assert sorted(r.lang_pred for r in identify_languages(docs, (("de", "der die das"), ("en", "the and of"))).collect()) == ["de", "und"]


def test_full_pieces_get_sequences_of_their_own(spark):
    docs = spark.createDataFrame([(i, "word " * n) for i, n in enumerate((7, 15, 15, 40, 3, 16))], "doc_id long, text string")
    rows = pack_documents(docs, default_vocabulary(), size=16).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 16
    assert [r.length for r in rows].count(16) > 2


def test_ids_with_a_common_factor_spread():
    parts = np.bincount(_part(np.arange(0, 640_000, 64), 64), minlength=64)
    assert parts.min() > 100 and (_part(np.array([-(1 << 63), -5]), 64) >= 0).all()


@pytest.mark.parametrize("text, want", [
    ("// SPDX-License-Identifier: MIT", ["MIT-spdx"]), ("SPDX-License-Identifier: GPL-2.0-only WITH x", ["GPL-2.0-only-spdx"]),
    ("SPDX-License-Identifier: GPL-2.0", ["GPL-2.0-spdx"]), ("# MIT License\n\nCopyright (c) 2020 Ann", ["MIT-heading"]),
    ("SPDX-License-Identifier: Apache-2.0\nSPDX-License-Identifier: MIT", ["Apache-2.0-spdx", "MIT-spdx"]), ("a license identifier", []),
])
def test_short_notices(text, want):
    index, words = TemplateIndex(TEMPLATES, REQUIRED), find_words(pa.array([text]), FOLDED)
    places = winnow(words.hash)
    places = places[np.isin(run_hashes(words.hash, 3)[places], index.known)]
    assert [m.template for m in index.matches(words.hash, places, 0.8)] == want
