"""Corpus operators against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import html_text, language
from cohortlens.llm.byte_bpe import Decoder, Encoder, Remembered, Utf8Stream, byte_bpe, read_ranks
from cohortlens.llm.decontaminate import find_contamination
from cohortlens.llm.pii import personal_data, redact, spans_as_text
from cohortlens.llm.quality_rules import apply_quality_rules
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.simhash import fingerprint_links, near_duplicates
from cohortlens.llm.site_quality import rate_documents
from cohortlens.llm.token_files import count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "x" * 50_000, "é🎉 漢字"]


def table(spark, texts):
    """Texts with ids, and columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, document_key string, id int").repartition(3)


def random_texts(pieces, n, size, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, size))) for _ in range(n)]


def test_bpe_equals_the_reference_tokenizer_and_round_trips(spark):
    ranks = read_ranks(RANKS)
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = random_texts("aaaabbeeth  \n\t\x1c\x85\xa0 ''sdrellmvé漢字🎉0123456789²½_-!?.…=#́﻿", 3000, 40)
    encoder, decoder = Encoder(ranks), Decoder(ranks)
    for text in [*texts, " " * 300 + "a" * 5000]:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == expected.encode_ordinary(text) and decoder.decode(ids, block=3) == text
    encode, decode = byte_bpe(spark, RANKS)
    rows = table(spark, ODD).withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_remembered_chunks_stay_within_their_bytes():
    chunks, most = Remembered(lambda chunk: chunk.encode() * 4, max_bytes=50_000), 0
    for i in range(5000):
        assert chunks[f" word{i}"] == f" word{i}".encode() * 4
        most = max(most, sum(map(sys.getsizeof, [*chunks, *chunks.values(), *chunks.before, *chunks.before.values()])))
    assert 0 < most <= 50_000 and len(chunks["é" * 50_000]) == 400_000 and chunks.bytes <= 50_000


def test_utf8_stream_keeps_unfinished_characters():
    data, stream = "é漢🎉a".encode(), Utf8Stream()
    assert "".join(stream.feed(data[i:i + 1]) for i in range(len(data))) == "é漢🎉a"
    assert stream.feed(b"\xf0\x9f") == "" and stream.feed(b"", last=True) == "�"


def test_contamination_equals_brute_force(spark):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [*random_texts(["a ", "B, ", "c\n", "é "], 60, 40), *ODD]
    items = [*random_texts(["a ", "b-", "C "], 8, 12, seed=2), None, "", "é"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")
    for block in (5, 10_000):
        for row in find_contamination(table(spark, texts), benchmark, window=5, block_words=block).collect():
            w, hit, ids = words(row.text), set(), set()
            for i, item in enumerate(map(words, items)):
                n = min(5, len(item))
                windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
                for at in range(len(w)):
                    if tuple(w[at:at + n]) in windows:
                        hit |= set(range(at, at + n))
                        ids.add(str(i))
            found = row.contamination
            assert (found.n_words, found.n_hit, found.item_ids) == (len(w), len(hit), sorted(ids))
            assert sum(len(words(row.text[s.start:s.end])) for s in found.spans) == len(hit)
    assert find_contamination(table(spark, ODD), benchmark.limit(0)).where("contamination.n_hit > 0").isEmpty()


def test_personal_data_equals_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def expected(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
                if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                        "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                    yield f"{kind}:{m.start()}:{m.end()}"

    texts = [*random_texts("a.b@c_%+-1 2()3.4 5 9\né🎉", 500, 60), *ODD, "a@b." * 2000, "1." * 3000]
    for row in table(spark, texts).select("text", spans_as_text(personal_data(F.col("text")), tuple(patterns)).alias("found")).collect():
        assert row.found == ",".join(expected(row.text))
    # made-up account data
    made_up = ["konto GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32", "mail a@b.example or 1.2.3.4", None, ""]
    assert [r.text for r in redact(table(spark, made_up)).orderBy("doc_id").collect()] == [
        "konto [IBAN].", "GB83 WEST 1234 5698 7654 32", "mail [EMAIL] or [IP]", None, ""]


def test_account_numbers_end_where_their_country_ends_them(spark):
    # made-up account data; the numbers are the usual specimens
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 BIC WESTGB2L", "GB82WEST12345698765432 2024", "DE89 3704 0044 0532 0130 00 BE68 5390 0754 7034 NO",
             "NO93 8601 1117 947 A", "GB82 WEST 1234 5698 7654 321"]
    assert [r.text for r in redact(table(spark, texts)).orderBy("doc_id").collect()] == [
        "IBAN [IBAN] BIC WESTGB2L", "[IBAN] 2024", "[IBAN] [IBAN] NO", "[IBAN] A", texts[4]]


def test_quality_measures_equal_brute_force(spark):
    for row in apply_quality_rules(table(spark, [*random_texts(["a", "b ", " ", "\n", "c ", "|", "d "], 300, 80), *ODD])).collect():
        text, found = row.text or "", row.quality_rules
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        assert (found.n_words, found.word_chars, found.n_dup_lines, found.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and ("too few words" in found.failed) == (len(words) < 50)


@pytest.mark.parametrize("window, name_bits", [(1, 64), (4, 64), (12, 64), (35, 64), (12, 2)])  # of 2 bits, most names are those of several windows
def test_repeats_equal_brute_force(spark, window, name_bits):
    rng = random.Random(window)
    make = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    passage = make(3 * window)
    texts = [" ".join(make(rng.randint(0, 2 * window)) + passage[rng.randrange(3 * window):] + ["x"] * rng.choice([0, 0, 2 * window])) for _ in range(40)]
    texts += texts[:2] + ODD
    split = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for row in remove_repeats(table(spark, texts), window=window, filter_bits=12, name_bits=name_bits).collect():
        words = split[row.doc_id]
        gone = {i + k for i in range(len(words) - window + 1) if count[tuple(words[i:i + window])] > 1 for k in range(window)}
        assert tuple(row.repeats) == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        assert row.document_key == "own"


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = [" ".join(w if rng.random() > 0.004 else "changed" for w in base) for _ in range(60)] + random_texts(["a ", "b ", "C "], 40, 9) + ODD

    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)][:len(words)]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    found = near_duplicates(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == list(zip(range(len(texts)), prints, part))
    assert near_duplicates(table(spark, ["a"]).limit(0)).isEmpty()


def test_long_lists_of_fingerprints_connect_like_all_pairs(spark, monkeypatch):
    from cohortlens.llm import simhash
    members = np.unique(np.random.default_rng(1).integers(0, 1 << 9, 90).astype(np.uint64))
    components = []
    for direct in (10_000, 1):
        monkeypatch.setattr(simhash, "DIRECT", direct)
        part = {int(m): int(m) for m in members}
        for a, b in zip(*simhash._links(members, tuple(range(24)), 2)):
            assert int(a ^ b).bit_count() <= 2
            low, high = sorted((part[int(a)], part[int(b)]))
            part = {k: low if p == high else p for k, p in part.items()}
        components.append(part)
    assert components[0] == components[1]
    assert fingerprint_links(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long"), 1).collect() == [(1, 3)]


def test_site_quality_keeps_ordinary_and_rejects_junk(spark):
    rng = random.Random(5)
    ordinary = lambda: " ".join(f"word{rng.randrange(900)}" for _ in range(80))
    rows = [(i, ordinary() if i % 4 else " ".join(["buy###"] * 80), f"host{i % 3}", "p") for i in range(400)]
    rows += [(1000, None, None, None), (1001, "", "new", None), (None, "some text", "host1", "p")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.quality.good for r in rate_documents(documents, labels, F.col("source"), F.col("part")).collect()}
    assert len(found) == 403 and all(found[i] == (i % 4 > 0) for i in range(400)) and found[1000] and found[1001]
    assert rate_documents(documents, labels.limit(0), F.col("source"), F.col("part")).where("not quality.good").isEmpty()


def test_site_quality_keeps_clean_documents_of_a_junk_heavy_host(spark):
    """Made-up junk shows in one measure at a time, so that clean texts share two of their three bins with every junk text."""
    rng = random.Random(6)
    words = lambda n, size: " ".join(f"word{rng.randrange(size)}" for _ in range(n))
    junk = [lambda: words(80, 900) + " #$%" * 12, lambda: words(80, 900) + "!" * 40, lambda: words(80, 4)]
    rows = [(i, words(80, 900) if i % 4 else junk[i // 4 % 3](), f"host{i % 5}") for i in range(2000)]
    rows += [(i, junk[i % 3]() if i % 20 else words(80, 900), "mostly junk") for i in range(2000, 3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2000)], "doc_id long, quality int")
    found = {r.doc_id: r.quality.good for r in rate_documents(documents, labels, F.col("source"), F.lit("en")).collect()}
    assert all(found[i] == (i % 20 == 0) for i in range(2000, 3000))
    assert all(found[i] == (i % 4 > 0) for i in range(2000))


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p>First <b>text<br>goes</b> on.<p>x &lt; y<aside>More</aside>
      <section class="comments"><p>I disagree with everything that was said here</p></section></article><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst text goes on.\n\nx < y"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_keeps_short_paragraphs_and_articles_named_by_topic_or_state():
    words = lambda n: " ".join(f"word{i}" for i in range(n))
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/n>All news</a><li><a href=/c>Contact us</a></ul></div>"
    body = f"<h1>A title</h1><p>{words(25)}</p><p>{words(24)}</p>"
    expected = f"A title\n\n{words(25)}\n\n{words(24)}"
    assert html_text.main_text(f"<body>{body}</body>") == html_text.main_text(f"<body>{menu}{body}{menu}<p>Our company</body>") == expected
    assert html_text.main_text(f"<p>{words(30)}<p>{words(20)}") == f"{words(30)}\n\n{words(20)}"
    assert html_text.main_text(f"<body>{menu}{menu}</body>") == ""
    for name in ("post category-cookies", "comments-open", "category-social", "tag-ads"):
        for tag in ("article", "div"):
            assert html_text.main_text(f"<body>{menu}<{tag} class='{name}'>{body}</{tag}></body>") == expected
    assert html_text.main_text(f"<body>{menu}<article>{body}</article><div class='cookie-notice ads'><p>{words(40)}</div></body>") == expected


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='has-sidebar'", "div class=content-sidebar-wrap"])
def test_main_text_of_pages_in_a_wrapper(wrapper):
    story = "The ferry left the harbour late because a crane had blocked the only road to the pier since early morning. " \
            "It reached the island after dark, and most of its passengers had to spend the night in the school."
    talk = "I was there and can say that nobody told the passengers anything about it for more than three hours."
    rest = f"<div class=comments><article><p>{talk}</article></div><aside><article><p>{talk}</article></aside><footer><p>{talk}</footer>"
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
    end = f"</{wrapper.split()[0]}>"
    for tag in ("article", "main", "div"):
        page = f"<body><{wrapper}>{menu}<{tag}><p>{story}<p>{story}</{tag}>{rest}{end}</body>"
        assert html_text.main_text(page) == f"{story}\n\n{story}"


def test_language_model_on_held_out_texts():
    rng = random.Random(1)
    parts = {"aa": ["the ", "ing ", "with ", "and "], "bb": ["über ", "der ", "nicht ", "schön "]}
    texts = [("".join(rng.choice(parts[k]) for _ in range(40)), k) for _ in range(40) for k in parts]
    model = language.train(texts[:60], steps=60)
    assert [found for found, _ in model.label([t for t, _ in texts[60:]])] == [k for _, k in texts[60:]]
    assert model.label([None, "", "123 !"]) == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in model.label(["x", "é" * 5000]))
    assert language.train([]).label(["some text", None]) == [("und", 0.0)] * 2


def test_language_sample_does_not_shrink_with_copies(spark):
    rows = [(f"text number {i} of few", "aa") for i in range(5)] * 2000 + [(f"another text {i}", "bb") for i in range(50)]
    samples = language.language_samples(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert Counter(name for _, name in samples) == {"aa": 5, "bb": 20}


def test_backpropagation_matches_numeric_slopes():
    rng = np.random.default_rng(0)
    way = language.Direction.new(rng, 4, 2)
    for name in ("byte_in", "gates", "candidate", "out"):
        setattr(way, name, getattr(way, name).astype(float))
    data, weight = rng.integers(0, 5, (6, 3)), rng.standard_normal((6, 3, 2))
    loss = lambda: float((np.stack(way.states(data)[2][1:]) @ way.out * weight).sum())
    slopes = way.gradients(data, weight, *way.states(data))
    for values, slope in zip(way.weights(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = values[at]
        values[at] = before + 1e-4
        up = loss()
        values[at] = before - 1e-4
        assert abs((up - loss()) / 2e-4 - slope[at]) < 1e-3 * max(1, abs(slope[at]))
        values[at] = before


def test_token_files_count_like_a_split(spark, scratch):
    rng = np.random.default_rng(2)
    expected = {}
    for name, size in (("a", 0), ("b", 1), ("c", 500), ("d", 64)):
        ids = rng.integers(0, 6, size).astype("<u2")
        ids.tofile(f"{scratch}/{name}")
        ends = np.flatnonzero(ids == 5)
        lengths = np.diff([-1, *ends, len(ids)]) - 1
        expected |= {(name, i): n for i, n in enumerate(lengths) if i < len(ends) or n}
    found = count_tokens(spark, scratch, separator=5, block_tokens=7).collect()
    assert {(r.file.rsplit("/", 1)[1], r.document): r.n_tokens for r in found} == expected and len(found) == len(expected)


def test_pipeline_keeps_different_texts_that_share_or_lack_an_id(spark):
    texts = [f"{animal} lives near the old {place} and sleeps until the {time} comes" for animal, place, time in
             (("badger", "mill", "rain"), ("heron", "harbour", "tide"), ("marten", "quarry", "frost"), ("otter", "weir", "dawn"))]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[3]), (4, texts[1]), (4, texts[1]), (4, texts[2]), (7, texts[2]), (9, None)]
    documents = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, texts[0]), (None, texts[3]), (4, texts[1]), (4, texts[2]), (9, None)], key=str)


def test_pipeline_drops_and_keeps_what_each_stage_is_for(spark, scratch):
    """Made-up documents: junk, near copies, a benchmark passage, personal data, and rows without text."""
    rng = random.Random(11)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    question = prose(40)
    texts = [prose(120) for _ in range(60)] + ["buy### " * 80] * 20 + [prose(120) + f" write to someone{i}@mail.example today" for i in range(3)]
    texts += [texts[0], texts[1].upper(), f"{prose(30)} {question}", None, ""]
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(60), 80, 81, 82, 86}  # the junk, the copies 83 and 84, the passage 85 and the second of two empty texts are gone
    assert found[86].ids == [] and found[86].n_tokens == 0
    decode = Decoder(read_ranks(RANKS)).decode
    assert decode(found[5].ids) == texts[5] and decode(found[80].ids) == re.sub(r"\S+@\S+", "[EMAIL]", texts[80])
    spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").isEmpty()
