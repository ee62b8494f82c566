"""The corpus operators against brute-force versions and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from paidlens.llm import (
    bpe, html_text, line_dedup, packing, quality, simhash, substring_dedup, token_counts, topk, warc,
)
from paidlens.operators.graph import connected_components

# Names that operators use themselves, or that need quoting.
CLASHING = ("kept", "n_words", "_id", "_hash", "_doc", "digest", "a.b")
DOCS = "doc_id long, text string, n_words string, ids string"


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts():
    """Texts that share passages and lines, with nulls, blanks, ties and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß,.", k=rng.randint(1, 6))) for _ in range(400)]
    passage = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [passage(rng.randint(18, 60)) for _ in range(12)]
    made = []
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else passage(rng.randint(1, 50)) for _ in range(rng.randint(1, 6))]
        made.append(rng.choice(["\n", " ", "\t \n"]).join(parts))
    made += [None, "", " \n ", "one", made[3], made[3], made[7] + " tail", passage(30_000), "x " * 300, "  \x1c a"]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i + 1, t, "kept", "old") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def words_of(text):
    return (text or "").encode().split()


def test_repetition_measures_match_counting(docs, texts):
    got = by_id(quality.measure_repetition(docs))
    for i, text in enumerate(texts):
        words, row = words_of(text), got[3 * i + 1]
        seen = Counter(tuple(words[s : s + 8]) for s in range(len(words) - 7))
        repeated = {p for s in range(len(words) - 7) if seen[tuple(words[s : s + 8])] > 1 for p in range(s, s + 8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row["ids"] == "old" and not (row["kept"] and row["base_failed"])


def test_packing_is_gapless_and_cuts_only_long_documents(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(packing.token_pieces(docs, path, capacity=256), capacity=256).collect()
    library, at = Tokenizer.from_file(path), {}
    for row in pieces:
        at.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in at.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
        assert sum(n for _, n in spans) <= 256
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r["doc_id"] == 3 * i + 1), key=lambda r: r["piece"])
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(bytes(r["ids"]) for r in own) == ids
        assert all(r["length"] == 256 for r in own[1:]) and own[0]["start"] == 0
        assert all(r["ids_crc32"] == zlib.crc32(bytes(r["ids"])) for r in own)


def test_pipeline_ends_with_the_ids_of_every_sequence(spark):
    path = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, f"Text {i} " + "has words " * (400 * i)) for i in range(4)], "doc_id long, text string")
    encoding, sequences = packing.byte_level_encoding(path), {}
    rows = corpus_pipeline.sequence_packing(spark, docs, "").orderBy("sequence_id", "offset").collect()
    for r in rows:
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert r["offset"] == len(sequence)
        sequence += np.frombuffer(r["ids"], "<u4").tolist()
    assert max(map(len, sequences.values())) <= packing.SEQUENCE_TOKENS
    for d in docs.collect():
        pieces = sorted((r for r in rows if r["doc_id"] == d["doc_id"]), key=lambda r: r["piece"])
        ids = [i for r in pieces for i in sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]]
        assert encoding.decode(ids[:-1]) == d["text"] and ids[-1] == packing.END_ID


def test_other_columns_survive_whatever_their_names(spark, tmp_path):
    """Made-up columns named like those that the operators add or use inside."""
    body = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{body} {i}\nline {i}", *(f"{name} {i}" for name in CLASHING)) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in CLASHING))
    results = [
        line_dedup.drop_repeated_lines(docs), substring_dedup.drop_repeated_passages(docs), quality.measure_repetition(docs),
        token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")), simhash.keep_one_per_group(docs),
        packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"))),
    ]
    for n, result in enumerate(results):
        replaced = {"n_words", "kept"} if n in (1, 2) else set()
        for row in result.collect():
            assert all(row[name] == f"{name} {row['doc_id']}" for name in CLASHING if name not in replaced), n


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, tmp_path):
    """Made-up documents: exact and near copies, shared passages, junk, a null text, repeated rows."""
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, long = prose(60), prose(3000)
    texts = [f"{prose(50)}\n{prose(30)}" for _ in range(30)] + [long, long, f"{shared} {prose(80)}", f"{prose(90)} {shared}"]
    texts += [None, "", "too short", "again " * 100, texts[0], texts[1]]
    rows = [(i, t, *(f"{name} {i}" for name in CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in CLASHING))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer("byte_bpe_50k.json")
    step = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path)).cache()
        assert step.columns == docs.columns, name
        for row in step.collect():
            assert all(row[c] == f"{c} {row['doc_id']}" for c in CLASHING), name
    left = {r["doc_id"]: r["text"] for r in step.collect()}
    assert {i for i, text in left.items() if text} == set(range(31)) | {32, 33}
    assert all(left[i] == texts[i] for i in [*range(31), 32])
    assert shared not in left[33] and left[33].split() == texts[33].split()[:90]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left)
    encoding = packing.byte_level_encoding(tokenizer("byte_bpe_50k.json"))
    for doc, text in left.items():
        pieces = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces])
        assert encoding.decode(ids[:-1].tolist()) == text


def test_long_blanks_and_special_strings_encode_as_the_library_does():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library, encoding = Tokenizer.from_file(path), packing.byte_level_encoding(path)
    special = sorted(encoding.special_tokens_set)
    for text in (" " * 1_200_000 + "a", "a  ".join(["", *special, "  b"]), "".join(special * 2), "x" * 30_000 + " \n y"):
        assert packing.encode_with_specials(encoding, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [0, 101, None])
def test_pieces_without_a_place_stop_the_job(spark, length):
    with pytest.raises(Exception, match="a piece cannot be placed"):
        packing.pack(spark.createDataFrame([(1, 5), (2, length)], "doc_id long, length long"), capacity=100)


def test_large_tables_of_offsets_are_not_broadcast(spark, monkeypatch):
    rows = spark.range(3_000, numPartitions=7).select("id", (1 + F.col("id") % 90).alias("length"))
    small = packing.pack(rows, capacity=100).orderBy("id").collect()
    monkeypatch.setattr(packing, "broadcast_if_small", lambda table: table.hint("merge"))
    assert packing.pack(rows, capacity=100).orderBy("id").collect() == small


def test_plan_uses_as_many_sequences_as_placing_piece_by_piece():
    lengths = random.Random(1).choices(range(1, 101), k=3_000)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        rooms.remove(min(fitting)) if fitting else None
        rooms.append((min(fitting) if fitting else 100) - length)
    plan = packing.best_fit_plan(dict(Counter(lengths)), 100)
    used = {s for _, a, b, each, first, _ in plan for s in range(first, first + -(-(b - a + 1) // each))}
    assert len(used) == len(rooms)


def test_repeated_line_runs(spark):
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb\nz"), (4, "p\nq\nr\np\nq\nr"), (5, None), (6, ""),
        (None, "b\nc\nd"), (7, "a\nb\nc\nd"), (7, "a\nb\nc\nd"),
    ]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in got.collect())
    assert found == Counter([
        (1, "a\nb\nc\nd", 4, 0), (2, "x\n\ny", 5, 3), (3, "a\nb\nz", 3, 0), (4, "p\nq\nr", 6, 3), (5, None, 0, 0),
        (6, "", 0, 0), (None, "", 3, 3), (7, "", 4, 4), (7, "", 4, 4),
    ])


def test_long_repeated_lines_need_no_third(spark):
    long, half, other = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in [("a", 20), ("b", 12), ("c", 19)])
    rows = [
        (1, f"{long}\n{half}\nshort\nx"), (2, long), (3, f"new\n{half}\n\n{other}"), (4, f"{half}\n{other}\nend"),
        (5, f"{other}\nshort"), (6, f"{long}\n{half}\nshort\ny"), (7, f"{half}\nnew"),
    ]
    got = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    left = {i: (row["text"], row["n_removed"]) for i, row in got.items()}
    assert left == {
        1: (rows[0][1], 0), 2: ("", 1), 3: (rows[2][1], 0), 4: ("end", 2), 5: (rows[4][1], 0), 6: ("y", 3), 7: (rows[6][1], 0),
    }


def test_line_runs_of_long_documents(spark):
    """Work grows with the lines of a document, not with their square: this would take hours otherwise."""
    lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines, "end"]))]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(got)[2] == {"doc_id": 2, "text": "new\nend", "n_lines": 100_002, "n_removed": 100_000}


def test_texts_are_cut_into_line_windows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def text(doc_id):
        read.add(1)
        return f"a\nb\nc\n{doc_id}"

    # Not deterministic, so that each reading of a text counts.
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.udf(text).asNondeterministic()("id").alias("text"))
    windows = line_dedup.repeated_line_windows(docs, "doc_id", "text", 3, 20)
    assert windows.count() == 39 and read.value == 40


def test_repeated_passages_match_comparing_all_windows(docs, texts):
    got, seen = by_id(substring_dedup.drop_repeated_passages(docs)), set()
    for i, text in enumerate(texts):
        words, covered = words_of(text), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            covered |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        row = got[3 * i + 1]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(covered)), i
        assert words_of(row["text"]) == [w for p, w in enumerate(words) if p not in covered]


def test_repeated_passages_of_rows_with_missing_and_shared_ids(spark):
    words = lambda kind, n: " ".join(f"{kind}{i}" for i in range(n))
    passage, inner, varied = words("p", 30), words("q", 30), words("v", 25)
    rows = [
        (1, f"{passage} {words('a', 5)}"), (None, f"{words('b', 40)} {passage}"), (None, words("c", 90)), (None, words("d", 45)),
        (5, f"{words('e', 3)} {inner}"), (5, f"{inner} {words('f', 60)}"), (5, words("g", 50)),
        (7, f"x1 {varied} y1"), (7, f"x1 {varied} y1"), (8, f"x2 {varied} y2"), (None, None), (None, "short"),
    ]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    left = Counter((r["doc_id"], (r["text"] or "").strip()) for r in got)
    certain = [(i, t or "") for i, t in rows if not (t and (inner in t or t.startswith(("b0", "x2"))))]
    assert not Counter(certain) - left
    assert left[None, words("b", 40)] == left[8, "x2 y2"] == 1
    assert sum(r["n_removed"] for r in got) == 30 + 30 + 25
    assert sum(inner in text for _, text in left) == 1


def test_byte_pair_round_trip(docs, texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(path)
    got = by_id(bpe.decode_ids(bpe.encode_texts(docs, path), path))
    for i, text in enumerate(texts):
        row = got[3 * i + 1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()
    assert len(bpe.encode(encoding, " " * 1_200_000 + "a")) > 1


def test_near_duplicates_match_comparing_all_pairs(docs, texts):
    prints = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[s : s + 3]) for s in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[3 * i + 1] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    got = by_id(simhash.near_duplicate_groups(docs))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in got.items()} == {
        i: (prints[i], group[i]) for i in prints
    }
    assert {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()} == set(group.values())


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_crowded_buckets_lose_no_link(spark, bits):
    rng = random.Random(bits)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for _ in range(60)})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    expected = {p: p for p in prints}
    for _ in prints:
        expected = {a: min(expected[b] for b in prints if (a ^ b).bit_count() <= bits) for a in prints}
    for limit in (1, 1000):
        found = connected_components(simhash.fingerprint_links(table, bits, dense_bucket=limit)).collect()
        assert {p: p for p in prints} | {r["node"]: r["component"] for r in found} == expected


def test_token_counts_match_the_library_and_are_stored(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, path, cache))
        for i, text in enumerate(texts):
            expected = len(library.encode(text or "", add_special_tokens=False).ids)
            assert (got[3 * i + 1]["n_tokens"], got[3 * i + 1]["n_bytes"]) == (expected, len((text or "").encode())), i
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é\r\n\r\n</p>"), (5, "http://b", "<p>é\r\n\r\n</p>"), (2, None, None), (3, "c", ""), (4, "d", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "streams"))
    assert warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "records")) == 5
    got = by_id(warc.read_archives(spark, str(tmp_path / "records")), "page_id")
    latest = {1: 5, 2: 3}
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "streams").glob("*.gz"))
    for record in re.split(rb"(?=WARC/1\.1\r\n)", whole)[1:]:
        assert (b"WARC-Type: revisit" in record) == (f"WARC-Profile: {warc.REVISIT_PROFILE}".encode() in record)
    for page, _, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_bytes"], row["refers_to"]) == (len(payload), latest.get(page))
        assert row["html"] == (None if page in latest else html or "")


def test_main_text_leaves_out_side_parts(spark):
    body = "".join(f"<p>Words of paragraph {i} &amp; <b>more</b>\n words here.</p>" for i in range(6))
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header><nav><ul><li>Home</li></ul>"
        f"</nav><div class='cookie-notice'>We use cookies on this site</div><article><h1>Title</h1>{body}"
        "<div class='ad'>Buy this now</div></article><aside>Other stories to read</aside><form>Your name</form>"
        "<div id=comments><p>I like this very much indeed</p></div><footer>Imprint</footer><script>var a='<p>no</p>'</script></body></html>"
    )
    rows = [(1, page), (2, page.replace("article>", "div>")), (3, None), (4, ""), (5, "plain words"), (6, "<p>open <b>tag")]
    got = by_id(html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")), "page_id")
    expected = "\n".join(["Title", *(f"Words of paragraph {i} & more words here." for i in range(6))])
    assert [got[i]["text"] for i in range(1, 7)] == [expected, expected, "", "", "plain words", "open tag"]


def test_main_text_keeps_short_last_blocks_and_leaves_out_comments():
    page = (
        "<div class=menu><a>Home</a><main><article><h2>Title</h2><p>Some words here.</p><ul><li><i>One</i></li><li><i>Two</i></li></ul>"
        "</article><section class='comments'><article><p>A reader wrote very many words here, more than the text.</p></article>"
        "</section></main>"
    )
    assert html_text.main_text(page, {}) == "Title\nSome words here.\nOne\nTwo"


def test_main_text_keeps_sections_named_after_their_topic():
    """Made-up pages."""
    kept = ["id=related-work", "id='search'", 'class="search-algorithms"', 'class="text notice-period"', "id=social-impact"]
    dropped = ["class=comments", 'class="wide related-posts"', "role=navigation", "class=share_buttons"]
    parts = [f"<section {name}><h2>Part {i}</h2><p>It has words.</p></section>" for i, name in enumerate(kept + dropped)]
    page = f"<div id=search-box>Find</div><article><p>First words.</p>{''.join(parts)}<p>Last words.</p></article>"
    expected = ["First words.", *(line for i in range(len(kept)) for line in (f"Part {i}", "It has words.")), "Last words."]
    assert html_text.main_text(page, {}).split("\n") == expected


def test_main_text_keeps_formulas_and_embedded_text():
    """Made-up pages."""
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x{=}1</annotation></math>"
    body = f"<p>Here {formula} holds for all.</p><object data=a.svg><p>A chart of it.</p></object><p>The end is here.</p>"
    for page in (f"<article>{body}</article>", body):
        assert html_text.main_text(page, {}) == "Here x=1 holds for all.\nA chart of it.\nThe end is here."


def test_malformed_pages_are_read_in_one_pass():
    """Made-up broken markup; reading it again from each tag would take hours."""
    size = 100_000
    assert html_text.main_text("<p>Some text" + "<a " * size, {}) == "Some text"
    assert html_text.main_text("<p>Some text" + '<a b=" ' * size, {}) == "Some text"
    assert html_text.main_text("<p>Some text" + "<!" * size, {}) == "Some text"
    assert html_text.main_text("<li>Some more words of <b>text</b>" * size, {}).count("words of text") == size
    assert html_text.main_text("<p title='a > b'>It's about <i class=x>one</i> text only</p>", {}) == "It's about one text only"


@pytest.mark.parametrize("slots", ["3", "97"])
def test_vector_search_matches_all_products(spark, slots):
    """Made-up vectors, among them very large ones, repeated ids and repeated rows."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 6) / 7).tolist()) for i in range(120)]
    rows += [(7, rows[7][1]), (50, rows[50][1]), (50, rows[3][1]), (50, rows[4][1]), (130, [1e12, 3.5]), (131, [-1e300] * 6), (150, [3e9] * 6)]
    rows += [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [9.0] * 6), (600, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", slots)
    try:
        got = topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    whole = [(i, [math.floor(Fraction(x) * 256) for x in v]) for i, v in rows if i is not None and i not in (500, 501, 502, 503)]
    limit, expected = 2**63 - 1, Counter()
    for at, (query, own) in enumerate(whole):
        if query % 50 == 0:
            scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(own, v)))), i) for n, (i, v) in enumerate(whole) if n != at]
            expected.update((query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5]))
    assert Counter(map(tuple, got)) == expected


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    results = [
        quality.measure_repetition(docs), packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"))),
        line_dedup.drop_repeated_lines(docs), substring_dedup.drop_repeated_passages(docs),
        simhash.near_duplicate_groups(docs), bpe.encode_texts(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
        token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")),
        html_text.extract_main_text(docs.withColumnRenamed("text", "html")),
        topk.top_inner_products(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_lines_match_sql(spark, small_dir):
    import duckdb

    duckdb.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed").collect()
    assert sorted(map(tuple, got)) == sorted(duckdb.execute(line_dedup.REPEATED_LINES_SQL).fetchall())
    assert docs.select(F.sum("doc_id")).first()[0] == sum(r["doc_id"] for r in got)
