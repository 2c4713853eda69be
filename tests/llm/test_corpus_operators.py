"""Quality rules, shards, licenses, pieces, packing, toxicity and main text on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storymetrics.llm.hilbert_shards import hilbert_index, hilbert_shards, text_cuts
from storymetrics.llm.licenses import runs, scan_licenses, words
from storymetrics.llm.main_text import MARKED, join_main, labelled_pages, main_text, read_blocks, train_field
from storymetrics.llm.packing import best_fit, pack_pieces, tokenize_pieces
from storymetrics.llm.pieces import Normalizer, encode_documents
from storymetrics.llm.quality import COUNTS, REACH, judge, keep_quality, limits, measures, rates
from storymetrics.llm.toxicity import Lexicon, density, drop_toxic, learn_lexicon, toxicity

# Invented texts with missing, empty and very long ones, repeated rows, and white space and signs of all kinds.
TEXTS = [
    "one two three four\none two three five\n\none two three four\n",
    None,
    "",
    " \t\n",
    "a b",
    "É #1 *x* <b>\x0bc\xa0d\n \nÉ #1 *x* <b>\x0bc\xa0d",
    "so it goes and so it goes and so it goes",
    "word " * 30_000,
    "word " * 30_000,
    "Released under the MIT License. Apache License, Version 2.0; cc-by-nc",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 9, t, "en" if i % 2 else None, "src", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def counted(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_match_counting(docs):
    got = measures(docs).collect()
    assert sorted(tuple(r[c] for c in COUNTS) for r in got) == sorted(map(counted, TEXTS))


def test_lines_are_compared_with_their_white_space(spark):
    texts = {"a\r\nb\r\na\r\n": 1, " a\n a": 1, "a\na ": 0}
    got = measures(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.n_dup_lines for r in got] == list(texts.values())


def test_quality_keeps_ordinary_documents_and_columns(spark):
    plain = [" ".join(f"w{(i * 7 + k) % 97}x{k}" for k in range(80)) for i in range(40)]
    noisy = "$$$ ".join(plain[0].split()) + "$$$"
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate([*plain, noisy, "too short", None])], "doc_id long, text string, lang string, source string, kept int")
    left = keep_quality(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(40))
    assert keep_quality(docs.limit(0)).count() == 0


def test_limits_follow_each_group(spark):
    draw = random.Random(4)
    groups = [("en", "a", 300), ("en", "b", 40), ("en", None, 1), ("de", "a", 150)]
    rows = [(lang, source, 100, draw.randint(300, 700), draw.choice([0, 0, i % 9]), 10, 0, draw.randint(0, 9)) for lang, source, n in groups for i in range(n)]
    measured = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    table = measured.select("lang", "source", *[v.alias(k) for k, v in rates().items()]).toPandas()
    got = {(r.of_lang, r.of_source): r for r in limits(measured, ("lang", "source")).collect()}
    for lang, source, n in groups:
        whole = table[table.lang == lang]
        own = whole[whole.source.isna() if source is None else whole.source == source]
        for name, (reach, least) in REACH.items():
            low, middle, high = (
                sum(w * np.quantile(t[name], q, method="inverted_cdf") for w, t in ((n / (n + 200), own), (200 / (n + 200), whole))) for q in (0.15, 0.5, 0.85)
            )
            up, down = (reach * s if s > 1e-12 else least for s in (high - middle, middle - low))
            # A sketch of so few values is exact up to one place.
            assert got[lang, source][f"high_{name}"] == pytest.approx(high + up, rel=0.03), name
            assert name != "word_length" or got[lang, source][f"low_{name}"] == pytest.approx(low - down, rel=0.03, abs=0.3)
    verdicts = judge(measured).collect()
    for r in verdicts:
        mine = got[r.lang, r.source]
        values = {"symbols_per_word": r.n_symbols / 100, "duplicate_line_share": 0.0, "repeated_word_share": r.n_repeat_words / 100, "word_length": r.word_chars / 100}
        assert r.kept == (all(v <= mine[f"high_{k}"] for k, v in values.items()) and values["word_length"] >= mine.low_word_length)


def test_curve_visits_neighbours(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = spark.createDataFrame([(list(c),) for c in itertools.product(range(1 << bits), repeat=n)], "c array<int>")
        walk = cells.select("c", hilbert_index(F.col("c"), n, bits).alias("h")).orderBy("h").collect()
        assert [r.h for r in walk] == list(range(len(walk)))
        assert all(sum(abs(x - y) for x, y in zip(a.c, b.c, strict=True)) == 1 for a, b in itertools.pairwise(walk))


def test_shards_are_even_and_gapless(docs):
    got = hilbert_shards(docs.withColumn("shard", F.lit("old")), ["lang", "source", "doc_id"], 4, ["doc_id"]).collect()
    sizes = Counter(r.shard for r in got)
    assert sum(sizes.values()) == len(TEXTS) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert hilbert_shards(docs.limit(0), ["lang", "doc_id"], 4, ["doc_id"]).count() == 0


def test_text_dimensions_are_cut_by_whole_values(spark):
    # Made-up source names that differ late, one of them frequent, and missing ones.
    sources = [None] * 9 + ["books"] * 20 + [f"common_crawl_{year}" for year in range(2010, 2024) for _ in range(3)] + ["common_crawl_2023_b"] * 40
    rows = [(i, s, "ba"[i % 2]) for i, s in enumerate(sources)]

    def cuts(values):
        ordered = sorted(values, key=lambda s: (s is not None, s))
        return [ordered[math.ceil(len(ordered) * j / 16) - 1] for j in range(1, 16)]

    docs = spark.createDataFrame(rows, "doc_id long, source string, other string")
    expected = cuts(sources)
    assert text_cuts(docs, ["other", "source"], 16) == {"other": cuts([r[2] for r in rows]), "source": expected}
    got = hilbert_shards(docs, ["source"], 4, ["doc_id"]).collect()
    assert {r.doc_id: r.hilbert for r in got} == {i: sum(s is not None and (cut is None or s > cut) for cut in expected) for i, s, _ in rows}


def test_licenses(spark, docs):
    got = scan_licenses(docs).collect()
    assert len(got) == len(TEXTS)
    (named,) = [r for r in got if r.n_base]
    assert (named.n_words, named.n_base, named.first_word, named.last_word, named.base_labels, named.score) == (13, 3, 1, 10, "apache-2,cc-by-nc,mit", 1.0)
    quoted = "Hello. Permission is hereby granted, free of charge, to ANY person getting hold of a copy of this software and associated documentation files (x)"
    (row,) = scan_licenses(spark.createDataFrame([(1, quoted)], "doc_id long, text string")).collect()
    assert (row.labels, row.base_labels, row.n_base, row.first_word) == ("mit", "", 0, None)
    assert 0.6 <= row.score < 1
    assert scan_licenses(docs.limit(0)).count() == 0


def test_license_scan_explodes_only_runs_of_template_words(spark):
    # Made-up texts: a license named twice, words of licenses in another order, missing and repeated identifiers.
    named = "It is under the MIT license, yes, under the MIT license"
    rows = [(None, named), (1, named), (1, named), (1, "license mit the under"), (2, None), (None, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = docs.where("doc_id = 1").limit(1).select(F.inline(runs(words(F.col("text")), 3, ["under", "the", "mit", "license"])))
    assert left.columns == ["place", "run"]
    assert [tuple(r) for r in left.collect()] == [(2, "under the mit"), (3, "the mit license"), (7, "under the mit"), (8, "the mit license")]
    scanned = scan_licenses(docs)
    # The words of a text are not copied to each of its runs.
    assert re.search(r"Generate inline\(concat.*\[row#\w+, id#\w+, n_words#\w+\], true", scanned._jdf.queryExecution().executedPlan().toString())
    found = ("mit", 1.0, 11, 2, 2, 7)
    nothing = ("", 0.0)
    got = Counter((r.doc_id, r.labels, r.score, r.n_words, r.n_base, r.first_word, r.last_word) for r in scanned.collect())
    assert got == Counter([(None, *found), (1, *found), (1, *found), (1, *nothing, 4, 0, None, None), (2, *nothing, 0, 0, None, None), (None, *nothing, 1, 0, None, None)])


def test_pieces_match_the_library_and_cover_the_text(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = encode_documents(docs, path).collect()
    assert sorted(r.ids for r in got) == sorted(model.encode([t or "" for t in TEXTS]))
    for r, text in zip(sorted(got, key=lambda r: r.ids), sorted((t or "" for t in TEXTS), key=model.encode), strict=True):
        assert r.decoded == model.decode(r.ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == raw


def test_character_map_matches_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = Normalizer(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in ("ＡＢＣ  ①ﬁ é  é ", "  a\tb\nc ", "", " ", "ｱｲｳ ㍿ ½ 가"):
        normal, begin, end = own(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(normal) == len(begin) == len(end)


def test_packing_loses_no_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, t in enumerate(TEXTS):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        cut = [ids[k : k + 500] for k in range(0, len(ids), 500)]
        expected += [(i % 9, k, k * 500, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    got = pack_pieces(tokenize_pieces(docs, path, capacity=500), 500).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    ends = Counter()
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 500 and len(ends) == -(-sum(ends.values()) // 500)


def test_ids_equal_those_of_the_library():
    from storymetrics.llm.packing import TokenIds

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = TokenIds(file.read())
    encode.runs.most = encode.words.most = 500
    # Made-up texts of control characters, signs, other alphabets, combining accents and the tokenizer's own marks.
    texts = ["", "plain words, IT'S 42", "a\0b \x1c c", "x <|endoftext|> y<|endoftext|>z", "e \u0301a caf\u00e9", "ΑΣ Σ \u2003 日本", "'RE'", "'s't"]
    draw = random.Random(1)
    signs = [chr(c) for c in [*range(0x180), *range(0x2000, 0x2070), 0x20AC]] + list("'" * 4 + "stremldvSTRE   ") * 15
    texts += ["".join(draw.choices(signs, k=draw.randrange(1, 12))) for _ in range(5000)]
    for t in texts:
        assert encode(t) == np.array(encode.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes(), t


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    bins, offsets = best_fit(lengths, (100, 4, 5000.0), (1.0, 0.1, 0.1))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own.astype(float) ** 2).sum() <= 5000
        assert sorted(offsets[bins == b]) == sorted(set(offsets[bins == b]))


def test_lexicon_folds_look_alikes_and_spares_exceptions(spark):
    lexicon = Lexicon(((" idiot", 5.0),), (" idiot savant ",))
    assert density("you 1D10T!", lexicon) == density("you idiot", lexicon) > 0
    assert density("уou іdіоts", lexicon) > 0
    assert density("an idiot savant", lexicon) == density("", lexicon) == 0
    docs = spark.createDataFrame([(1, "you idiot", "x"), (2, "you friend", "x"), (3, None, "x")], "doc_id long, text string, score string")
    left = drop_toxic(docs, lexicon)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3}
    assert docs.select(toxicity(F.col("text"), lexicon).alias("p")).where("p between 0 and 1").count() == 3


def test_lexicon_is_learned_and_holds_on_other_documents(spark):
    # Made-up labels: a text is toxic when it has the invented word "grumbol" with any ending.
    text = lambda i, bad: " ".join(f"{'abcdefghij'[(i * k) % 10]}{'klmnopqrst'[(i + k) % 10]}ene" for k in range(1, 30)) + (f" grumbol{'aeiou'[i % 5]}" if bad else "") + f" n{i}"
    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(frame.where("doc_id < 300").drop("toxic"), frame.where("doc_id < 300").drop("text"))
    scored = frame.where("doc_id >= 300").withColumn("p", toxicity(F.col("text"), lexicon)).collect()
    assert all((r.p >= 0.5) == bool(r.toxic) for r in scored)
    assert learn_lexicon(frame.drop("toxic"), frame.drop("text").limit(0)).terms == ()


def test_main_text_of_unseen_layouts(spark):
    pages = labelled_pages(["Some invented words, enough to fill a page with them."], 420)
    field = train_field(pages[:300])
    wrong = sum(a != b for blocks, labels in pages[300:] for a, b in zip(field.label(blocks), labels, strict=True))
    assert wrong <= 0.02 * sum(len(labels) for _, labels in pages[300:])
    page = '<title>T</title><nav><a href="/">Home</a></nav><article><h1>Big &amp; small</h1><p>First <b>bold</b>\n text.<p>Second<br>line.</article><script>"</p>"</script><footer>Legal'
    assert join_main(page, field) == "Big & small First bold text. Second line."
    got = spark.createDataFrame([(page,), (None,), ("",), ("<" * 5000,), ("<p " * 5000,)], "html string").select(main_text(F.col("html"), field).alias("t")).collect()
    assert got[0].t.startswith("Big") and got[1].t == got[2].t == ""
    assert [b.text for b in read_blocks("a<b>b</b> c<!-- x --><div>d")] == ["ab c", "d"]
    assert all(MARKED not in b.text for blocks, _ in pages for b in blocks)


def test_deep_and_endless_pages_are_read():
    deep = '<div class="a b">x' * 100_000
    blocks = read_blocks(deep + "</div>y &#" + "9" * 5000 + "; &#00065;")
    assert len(blocks) == 100_001 and blocks[-1].text == "y � A"
    assert sorted(blocks[-1].place) == ["name a", "name b", "tag div"]
    assert [b.text for b in read_blocks("<ul><li>a<li>b<p>c<p>d</ul>e</ul></p>f")] == ["a", "b", "c", "d", "e", "f"]
